"""Community statistics: current releases, author impact, headline counts,
cohorts, faded authors and top-k rankings.

Inputs are the cleaned tables (see ``operators.clean``). Per-author figures
are aggregated by owner first and only then joined to the authors, so the
join sees one row per author however skewed the release counts are.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..defaults import TOP_K
from ..functions.timestamps import age_days

# Age thresholds in days (a year is 365 days).
YEAR = 365
OLD_AGE = 730  # older than two years
NEW_AGE = 547  # within a year and a half


def community(df: DataFrame, excluded: Iterable[str], owner: str = "owner") -> DataFrame:
    """Rows whose owner is not one of the excluded (vendor) accounts."""
    excluded = list(excluded or [])
    if not excluded:
        return df
    return df.where(~F.col(owner).isin(excluded))


def current_releases(modules: DataFrame, releases: DataFrame) -> DataFrame:
    """Each module's current release: slug + ``-`` + the first listed version.

    Modules without releases, or whose listed release has no row, drop out.
    """
    wanted = modules.where(F.size("releases") > 0).select(
        F.col("slug").alias("module_slug"),
        F.concat(F.col("slug"), F.lit("-"), F.try_element_at("releases", F.lit(1))).alias("release_slug"),
    )
    carried = [c for c in releases.columns if c != "slug"]
    rel = releases.select(F.col("slug").alias("release_slug"), *carried)
    return wanted.join(rel, "release_slug").select("module_slug", "release_slug", *carried)


def release_stats(releases: DataFrame, as_of: Column) -> DataFrame:
    """Per owner: release rows, score sum and count, newest and oldest release,
    and how many releases are old (> 730 days) or new (<= 547 days)."""
    age = age_days("created_at", as_of)
    return releases.groupBy("owner").agg(
        F.count(F.lit(1)).alias("releases"),
        F.sum("validation_score").alias("score_sum"),
        F.count("validation_score").alias("score_n"),
        F.max("created_at").alias("newest_release"),
        F.min("created_at").alias("oldest_release"),
        F.count_if(age > OLD_AGE).alias("old_releases"),
        F.count_if(age <= NEW_AGE).alias("new_releases"),
    )


def _mean(stats_sum: str = "score_sum", stats_n: str = "score_n") -> Column:
    n = F.coalesce(F.col(stats_n), F.lit(0))
    return F.when(n > 0, F.expr(f"{stats_sum} div {stats_n}")).otherwise(F.lit(0)).cast("bigint")


def author_impact(authors: DataFrame, stats: DataFrame) -> DataFrame:
    """Publishing authors (module_count <> 0) joined to their release stats."""
    publishing = authors.where(F.col("module_count") != 0)
    joined = publishing.join(stats.withColumnRenamed("owner", "username"), "username", "left")
    return joined.withColumn("average", _mean())


def author_module_impact(authors: DataFrame, current: DataFrame, as_of: Column) -> DataFrame:
    """Per publishing author: truncated mean current-release score, impact =
    mean x stated module_count, newest and oldest current release."""
    stats = release_stats(current, as_of)
    out = author_impact(authors, stats)
    return out.select(
        "username", "display_name", "module_count", "average",
        (F.col("average") * F.col("module_count")).alias("impact"),
        "newest_release", "oldest_release",
    )


def author_release_impact(authors: DataFrame, releases: DataFrame, as_of: Column,
                          stats: DataFrame | None = None) -> DataFrame:
    """Per publishing author over all releases: truncated mean score, impact =
    mean x stated release_count, newest/oldest release, release rows, and the
    old/new release counts used to find faded authors."""
    stats = stats if stats is not None else release_stats(releases, as_of)
    out = author_impact(authors, stats)
    return out.select(
        "username", "display_name", "module_count", "release_count", "average",
        (F.col("average") * F.col("release_count")).alias("impact"),
        "newest_release", "oldest_release",
        F.coalesce("releases", F.lit(0)).cast("bigint").alias("releases"),
        F.coalesce("old_releases", F.lit(0)).cast("bigint").alias("old_releases"),
        F.coalesce("new_releases", F.lit(0)).cast("bigint").alias("new_releases"),
    )


AUTHOR_RELEASE_IMPACT_COLUMNS = [
    "username", "display_name", "module_count", "release_count", "average", "impact",
    "newest_release", "oldest_release", "releases",
]


def author_summary(authors: DataFrame) -> DataFrame:
    """Ten counts of authors by stated module_count, in one aggregate."""
    m = F.col("module_count")
    return authors.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(m == 0).alias("never_published"),
        F.count_if(m == 1).alias("single_module"),
        F.count_if(m > 1).alias("multiple_modules"),
        F.count_if(m == 2).alias("two_modules"),
        F.count_if(m > 5).alias("over_5_modules"),
        F.count_if(m > 10).alias("over_10_modules"),
        F.count_if(m > 20).alias("over_20_modules"),
        F.count_if(m > 30).alias("over_30_modules"),
        F.count_if(m > 50).alias("over_50_modules"),
    )


def module_summary(modules: DataFrame, current: DataFrame, impact: DataFrame, as_of: Column) -> DataFrame:
    """Ten counts about modules: how many, current release ages, and authors'
    scores and recency. Three one-row aggregates side by side, the last two
    read as scalar subqueries (no join)."""
    d = age_days("created_at", as_of)
    n = modules.agg(F.count(F.lit(1)).alias("modules"))
    ages = current.agg(
        F.count_if(d < YEAR).alias("under_1_year"),
        F.count_if(d > YEAR).alias("over_1_year"),
        F.count_if(d > 2 * YEAR).alias("over_2_years"),
        F.count_if(d > 3 * YEAR).alias("over_3_years"),
        F.count_if(d > 4 * YEAR).alias("over_4_years"),
        F.count_if(d > 5 * YEAR).alias("over_5_years"),
    )
    newest = age_days("newest_release", as_of)
    oldest = age_days("oldest_release", as_of)
    authors = impact.agg(
        F.count_if(F.col("average") == 100).alias("perfect_authors"),
        F.count_if(F.col("newest_release").isNotNull() & (newest < YEAR)).alias("released_last_year"),
        F.count_if(F.col("oldest_release").isNotNull() & (oldest < YEAR)).alias("no_outdated_modules"),
    )
    return beside(n, ages, authors)


def release_summary(stats: DataFrame, release_impact: DataFrame, as_of: Column) -> DataFrame:
    """Sixteen counts about releases and how recently cohorts released.

    ``stats`` is ``release_stats`` over the community releases; its per-owner
    counts add up to the number of release rows.
    """
    total = stats.agg(F.coalesce(F.sum("releases"), F.lit(0)).cast("bigint").alias("releases"))
    published = F.col("releases") > 0
    multiple = published & (F.col("module_count") > 1)
    prolific = published & (F.col("module_count") > 9)
    n = age_days("newest_release", as_of)
    o = age_days("oldest_release", as_of)
    counts = release_impact.agg(
        F.count_if(~published).alias("no_releases"),
        F.count_if(published & ~multiple).alias("single_module_authors"),
        *[F.count_if(published & (n > y * YEAR)).alias(f"quiet_{y}y") for y in range(1, 6)],
        *[F.count_if(multiple & (o < d)).alias(f"multiple_new_{d}d") for d in (30, 90, 180, 365)],
        *[F.count_if(prolific & (o < d)).alias(f"prolific_new_{d}d") for d in (90, 180, 365, 730)],
    )
    return beside(total, counts)


def author_cohorts(authors: DataFrame, releases: DataFrame) -> DataFrame:
    """Cohort flags per author: publishing, casual, prolific, published,
    multiple and prolific_published; never NULL."""
    owners = releases.groupBy("owner").agg(F.lit(True).alias("published"))
    m = F.col("module_count")
    joined = authors.join(owners.withColumnRenamed("owner", "username"), "username", "left")
    published = F.coalesce(F.col("published"), F.lit(False))
    return joined.select(
        "username",
        F.coalesce(m != 0, F.lit(False)).alias("publishing"),
        F.coalesce(m.between(2, 9), F.lit(False)).alias("casual"),
        F.coalesce(m > 9, F.lit(False)).alias("prolific"),
        published.alias("published"),
        (published & F.coalesce(m > 1, F.lit(False))).alias("multiple"),
        (published & F.coalesce(m > 9, F.lit(False))).alias("prolific_published"),
    )


def faded_authors(release_impact: DataFrame) -> DataFrame:
    """Authors with over 25 old releases and over 50 times as many old as new."""
    old, new = F.col("old_releases"), F.col("new_releases")
    return release_impact.where(
        (F.col("releases") > 0) & (old > 25) & (old > F.lit(50) * new)
    ).select("username", "display_name", "old_releases", "new_releases")


def faded_annual_releases(faded: DataFrame, releases: DataFrame, as_of: Column) -> DataFrame:
    """Zero-filled yearly release counts for each faded author, oldest first.

    Releases are first counted per (owner, year of age) with a map-side
    combined aggregate, so only those counts meet the cohort; each author's
    list then holds at most one entry per year.
    """
    year = F.floor(age_days("created_at", as_of) / F.lit(YEAR)).cast("int")
    per_year = releases.groupBy("owner", year.alias("year")).agg(F.count(F.lit(1)).alias("n"))
    cohort = faded.select(F.col("username").alias("owner"))
    mine = per_year.join(cohort, "owner", "left_semi")
    span = mine.agg(F.max("year")).scalar()
    by_author = mine.groupBy("owner").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("counts")
    )
    span_col = F.col("span")
    years = F.when(span_col >= 1, F.sequence(span_col, F.lit(1), F.lit(-1))).otherwise(
        F.array().cast("array<int>")
    )
    series = F.transform(
        years, lambda y: F.coalesce(F.try_element_at(F.col("counts"), y), F.lit(0).cast("bigint"))
    )
    return by_author.select("owner", "counts", span.alias("span")).select(
        F.col("owner").alias("username"), series.cast("array<bigint>").alias("annual_releases")
    )


def beside(first: DataFrame, *others: DataFrame) -> DataFrame:
    """One-row aggregates side by side: ``first`` plus the columns of each of
    ``others``, each read as a scalar subquery. Subqueries over the same input
    are merged by the optimizer, so each input is scanned once."""
    extra = [o.select(F.struct(*o.columns)).scalar().alias(f"_s{i}") for i, o in enumerate(others)]
    return first.select("*", *extra).select(
        *first.columns, *[f"_s{i}.{c}" for i, o in enumerate(others) for c in o.columns]
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str | Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``position``.

    ``limit`` keeps at most k rows per task before the final ordering, so
    only k rows are ever numbered.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias("position"), *columns)
