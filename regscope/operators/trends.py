"""How the registry changes over time: growth, authors who stay, release rhythm
and support that is dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import age_days
from ..functions.versions import version_rank
from .community import OLD_AGE


def release_cadence(authors: DataFrame, releases: DataFrame, as_of: Column) -> DataFrame:
    """Per publishing author, the median days between consecutive releases of the last two years.

    Releases are first counted per author and day, so the window sees two
    years of days at most, however much one author publishes.
    """
    age = age_days("created_at", as_of)
    days = releases.groupBy("owner", age.alias("age")).agg(F.count(F.lit(1)).alias("n"))
    recent = F.col("age").between(0, OLD_AGE)
    totals = days.groupBy("owner").agg(
        F.sum("n").alias("releases"), F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)).alias("recent_releases")
    )
    earlier = F.lag("age").over(Window.partitionBy("owner").orderBy(F.desc("age")))
    same_day = F.struct(F.lit(0).alias("gap"), (F.col("n") - 1).alias("times"))
    since_last = F.struct((earlier - F.col("age")).alias("gap"), F.lit(1).cast("bigint").alias("times"))
    gaps = days.where(recent).select("owner", F.array(same_day, since_last).alias("gaps")).select("owner", F.inline("gaps"))
    medians = gaps.where("gap IS NOT NULL AND times > 0").groupBy("owner").agg(
        F.percentile("gap", F.lit(0.5), F.col("times")).alias("median_gap_days")
    )
    return (
        authors.where(F.col("module_count") != 0).withColumnRenamed("username", "owner")
        .join(totals, "owner", "left").join(medians, "owner", "left")
        .select(
            F.col("owner").alias("username"), "display_name",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("releases", "recent_releases")], "median_gap_days",
        )
    )


def author_retention(releases: DataFrame) -> DataFrame:
    """Of the authors who first released in a year, how many released in each later year."""
    years = releases.groupBy("owner").agg(F.collect_set(F.year("created_at").cast("bigint")).alias("years"))
    active = years.select(F.array_min("years").alias("cohort"), F.explode("years").alias("year")).groupBy("cohort", "year").agg(
        F.count(F.lit(1)).alias("active")
    )
    last = active.agg(F.max("year")).scalar()
    grid = active.where("cohort = year").select(
        "cohort", F.col("active").alias("authors"), F.explode(F.sequence("cohort", last)).alias("year")
    )
    counted = grid.join(active, ["cohort", "year"], "left").withColumn("active", F.coalesce("active", F.lit(0)).cast("bigint"))
    return counted.select("cohort", "year", "authors", "active", (F.col("active") / F.col("authors")).alias("retention"))


def registry_growth(releases: DataFrame) -> DataFrame:
    """Per month: releases, active authors, new authors and new modules; months without releases included."""
    rows = releases.select("owner", "name", F.trunc("created_at", "month").alias("month"))
    per_module = rows.groupBy("owner", "name", "month").agg(F.count(F.lit(1)).alias("n"))
    per_author = per_module.groupBy("owner", "month").agg(F.sum("n").alias("n"))
    active = per_author.groupBy("month").agg(F.sum("n").alias("releases"), F.count(F.lit(1)).alias("active_authors"))

    def first_seen(months: DataFrame, keys: list[str], name: str) -> DataFrame:
        return months.groupBy(*keys).agg(F.min("month").alias("month")).groupBy("month").agg(F.count(F.lit(1)).alias(name))

    span = active.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    joined = (
        months.join(active, "month", "left")
        .join(first_seen(per_author, ["owner"], "new_authors"), "month", "left")
        .join(first_seen(per_module, ["owner", "name"], "new_modules"), "month", "left")
    )
    counted = joined.select("month", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("releases", "active_authors", "new_authors", "new_modules")
    ])
    so_far = F.sum("new_modules").over(Window.orderBy("month"))  # one row for each month
    return counted.withColumn("modules_so_far", so_far)


PLATFORM_MAJORS = ("2", "3", "4", "5", "6")


def support_drops(releases: DataFrame) -> DataFrame:
    """Releases that stop supporting an operating system or platform major that
    the next lower version of the module supported."""
    flags = [f"platform_{m}x" for m in PLATFORM_MAJORS]
    ranged = F.col("platform_range")
    clear = (F.trim(ranged) != "") & ~ranged.contains("~>")
    state = F.struct("slug", "operatingsystem", F.col("_rank.major").alias("major"), clear.alias("clear"), *flags)
    ranked = releases.withColumn("_rank", version_rank(F.col("version"))).where("_rank IS NOT NULL")
    order = Window.partitionBy("owner", "name").orderBy("_rank", "slug")
    pairs = ranked.select(state.alias("now"), F.lag(state).over(order).alias("before")).where("before IS NOT NULL")
    systems = F.array_except(F.array_compact("before.operatingsystem"), F.coalesce("now.operatingsystem", F.array()))
    both_clear = F.col("before.clear") & F.col("now.clear")
    majors = F.array_compact(F.array(*[
        F.when(both_clear & F.col(f"before.platform_{m}x") & ~F.col(f"now.platform_{m}x"), F.lit(m)) for m in PLATFORM_MAJORS
    ]))
    return pairs.select(
        F.col("now.slug").alias("slug"), F.col("before.slug").alias("previous_slug"),
        F.array_sort(systems).alias("dropped_systems"), majors.alias("dropped_majors"),
        (F.col("now.major") > F.col("before.major")).alias("major_bump"),
    ).where((F.size("dropped_systems") > 0) | (F.size("dropped_majors") > 0))
