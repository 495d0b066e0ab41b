"""What releases require of other modules, judged by their declared version ranges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import first_slash_to_dash
from ..functions.versions import admits, parse_range, version_rank


def ranked_releases(releases: DataFrame) -> DataFrame:
    """Releases with a valid semantic version, with the slug of their module and the version's rank."""
    module = F.concat("owner", F.lit("-"), "name")
    return releases.withColumns({"module": module, "rank": version_rank(F.col("version"))}).where("rank IS NOT NULL")


def requirements(ranked: DataFrame) -> DataFrame:
    """One row per release and other module that its metadata lists.

    ``needed`` is that module and ``ranges`` all ranges declared for it, as text; a
    missing range is empty. The other columns stay, but for the dependency list.
    """
    listed = F.transform(
        F.filter("declared_dependencies", lambda d: d["name"].isNotNull()),
        lambda d: F.struct(
            first_slash_to_dash(d["name"]).alias("module"), F.coalesce(d["version_requirement"], F.lit("")).alias("range")
        ),
    )
    rows = ranked.withColumn("_listed", listed).withColumn("needed", F.explode(F.array_distinct("_listed.module")))
    ranges = F.array_sort(F.array_distinct(F.filter("_listed", lambda d: d["module"] == F.col("needed"))["range"]))
    return rows.where("needed <> module").withColumn("ranges", ranges).drop("_listed", "declared_dependencies")


def parsed_ranges(ranges: Column | str) -> Column:
    """The ranges in a form that ``meets_all`` takes; blank ones, which every version meets, become NULL."""
    return F.transform(ranges, lambda r: parse_range(F.when(r.rlike(r"\S"), r)))


def meets_all(parsed: Column, rank: Column) -> Column:
    """Whether a version of that rank lies in all ranges; no version lies in one that cannot be read."""
    return F.forall(parsed, lambda r: r.isNull() | F.coalesce(admits(r, rank), F.lit(False)))


def deployment_conflicts(
    usage: DataFrame, modules: DataFrame, releases: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Releases that a repository deploys although none of its releases of a needed module suits them.

    A declaration without a version, or for ``latest``, stands for the module's own
    version. ``fitting_release`` is the highest published release that would suit.
    """
    ranked = ranked_releases(releases)
    current = modules.select(F.col("slug").alias("module"), F.col("version").alias("_current"))
    version = F.when(F.coalesce("version", F.lit("latest")) == "latest", F.col("_current")).otherwise(F.col("version"))
    named = usage.select("repo_name", "module", "version").distinct().join(current, "module").select(
        "repo_name", F.concat("module", F.lit("-"), version).alias("release")
    )
    deployed = checkpoint(
        named.distinct().join(ranked.select(F.col("slug").alias("release"), "module", "rank"), "release")
    )
    present = deployed.groupBy("repo_name", F.col("module").alias("needed")).agg(
        F.array_sort(F.collect_list(F.struct("release", "rank"))).alias("present")
    )
    needs = requirements(ranked).select(F.col("slug").alias("release"), "needed", "ranges")
    pairs = deployed.select("repo_name", "release").join(needs, "release").join(present, ["repo_name", "needed"])
    conflicts = checkpoint(
        pairs.withColumn("_parsed", parsed_ranges("ranges"))
        .where(~F.exists("present", lambda d: meets_all(F.col("_parsed"), d["rank"]))).drop("_parsed")
    )
    published = ranked.where("deleted_at IS NULL").select(F.col("module").alias("needed"), "rank", "slug")
    wanted = conflicts.select("needed", "ranges").distinct().withColumn("_parsed", parsed_ranges("ranges"))
    fitting = wanted.join(published, "needed").where(meets_all(F.col("_parsed"), F.col("rank"))).groupBy("needed", "ranges").agg(
        F.max(F.struct("rank", "slug"))["slug"].alias("fitting_release")
    )
    return conflicts.join(fitting, ["needed", "ranges"], "left").select(
        "repo_name", "release", F.col("needed").alias("module"), F.col("present.release").alias("deployed"), "fitting_release"
    )


def major_release_uptake(releases: DataFrame) -> DataFrame:
    """Per new major release, how many dependants it locked out and how soon they admitted it.

    A dependant is judged by its last release at that time, which is found by the
    span from each release to the module's next one.
    """
    order = Window.partitionBy("module").orderBy("created_at", "rank", "slug")
    final = F.col("rank.pre") == "~"  # no pre-release
    highest = F.max(F.when(final, F.col("rank.major"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = ranked_releases(releases).withColumns({"until": F.lead("created_at").over(order), "highest": highest})
    majors = placed.where(final & (F.col("rank.major") > F.col("highest"))).select(
        F.col("slug").alias("major"), F.col("module").alias("needed"), F.col("rank").alias("new"), F.col("created_at").alias("issued")
    )
    needs = requirements(placed.select("module", "created_at", "until", "declared_dependencies"))
    later = F.col("created_at") > F.col("issued")
    last = ~later & (F.col("until").isNull() | (F.col("until") > F.col("issued")))
    judged = majors.join(needs, "needed").where(last | later).withColumn("_parsed", parsed_ranges("ranges")).withColumn(
        "fits", meets_all(F.col("_parsed"), F.col("new"))
    )
    dependants = judged.groupBy("major", "module").agg(
        F.max(F.when(last, ~F.col("fits"))).alias("locked"),
        F.min(F.when(later & F.col("fits"), F.datediff(F.to_date("created_at"), F.to_date("issued")))).alias("days"),
    ).where("locked IS NOT NULL")
    counts = dependants.groupBy("major").agg(
        F.count(F.lit(1)).alias("dependants"), F.count_if("locked").alias("locked_out"),
        F.count_if(F.col("locked") & F.col("days").isNotNull()).alias("caught_up"),
        F.percentile(F.when(F.col("locked"), F.col("days")), F.lit(0.5)).alias("median_days"),
    )
    return majors.select("major").join(counts, "major", "left").select(
        F.col("major").alias("slug"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("dependants", "locked_out", "caught_up")], "median_days",
    )
