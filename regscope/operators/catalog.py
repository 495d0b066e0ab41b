"""Catalog views over the modules table: platform support, operating
systems, source repositories, sampling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import canonical_source_url
from ..functions.versions import PLATFORM_PROBES


def live(modules: DataFrame) -> DataFrame:
    """Modules that have not been deleted."""
    return modules.where(F.col("deleted_at").isNull())


def platform_support_summary(modules: DataFrame) -> DataFrame:
    """For each platform major, how many modules support it, do not, or do
    not say. One aggregate pass, then six rows."""
    majors = [k[:-1] for k in PLATFORM_PROBES]
    aggs = []
    for m in majors:
        flag = F.col(f"platform_{m}x")
        aggs += [
            F.count_if(flag).alias(f"s{m}"),
            F.count_if(~flag).alias(f"u{m}"),
            F.count_if(flag.isNull()).alias(f"n{m}"),
        ]
    one = modules.agg(*aggs)
    stack = ", ".join(f"'{m}', s{m}, u{m}, n{m}" for m in majors)
    return one.selectExpr(f"stack({len(majors)}, {stack}) AS (major, supported, unsupported, unknown)")


def operating_system_support(modules: DataFrame) -> DataFrame:
    """Modules per declared operating system name (exact text)."""
    names = modules.select("slug", F.explode(F.array_distinct("operatingsystem")).alias("operatingsystem"))
    return (
        names.where(F.col("operatingsystem").isNotNull())
        .groupBy("operatingsystem")
        .agg(F.count(F.lit(1)).alias("modules"))
    )


def source_url_index(modules: DataFrame, code_host: str) -> DataFrame:
    """Canonical source URL -> the greatest slug registered for it."""
    known = modules.where(F.col("source").isNotNull() & (F.col("source") != "UNKNOWN"))
    return (
        known.select(canonical_source_url("source", code_host).alias("canonical_url"), "slug")
        .groupBy("canonical_url")
        .agg(F.max("slug").alias("slug"))
    )


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, each equally likely.

    Rows are ranked by a seeded 64-bit hash of the key (ties by the key), so
    the same seed and input always give the same sample; the top-n is taken
    per task before the final merge.
    """
    rank = F.xxhash64(F.lit(int(seed)), F.col(key))
    return df.orderBy(rank, F.col(key)).limit(int(n))


def license_summary(modules: DataFrame) -> DataFrame:
    """Modules per license, spellings that differ only in case or spacing
    grouped together; NULL collects modules that declare none."""
    norm = F.lower(F.regexp_replace(F.trim(F.col("license")), r"\s+", ""))
    return (
        modules.select(norm.alias("license"), F.col("license").alias("spelling"))
        .groupBy("license")
        .agg(
            F.count(F.lit(1)).alias("modules"),
            F.sort_array(F.collect_set("spelling")).alias("spellings"),
        )
    )


def module_scorecard(
    modules: DataFrame, releases: DataFrame, validations: DataFrame, usage: DataFrame, stars: DataFrame, code_host: str
) -> DataFrame:
    """Per live module: last release, validation score, live modules that depend
    on it, repositories that deploy it and stars of its source repository."""
    live_modules = live(modules)
    tail = F.concat(F.lit("-"), F.col("version"))
    last = releases.where(F.col("slug").endswith(tail)).select(
        F.expr("left(slug, length(slug) - length(version) - 1)").alias("slug"), "created_at"
    ).groupBy("slug").agg(F.max("created_at").alias("last_release"))
    dependants = live_modules.select(F.col("slug").alias("by"), F.explode(F.array_distinct("dependencies")).alias("slug")).where(
        "by <> slug"
    ).groupBy("slug").agg(F.count(F.lit(1)).alias("dependants"))
    deployments = usage.groupBy(F.col("module").alias("slug")).agg(F.countDistinct("repo_name").alias("deployments"))
    starred = stars.groupBy(F.concat(F.lit(f"{code_host}/"), F.col("repo")).alias("url")).agg(F.max(F.trim("stars").try_cast("bigint")).alias("stars"))
    return (
        live_modules.withColumn("url", canonical_source_url("source", code_host))
        .join(last, "slug", "left")
        .join(validations.select(F.col("name").alias("slug"), F.col("total").alias("validation")), "slug", "left")
        .join(dependants, "slug", "left").join(deployments, "slug", "left").join(starred, "url", "left")
        .select(
            "slug", "owner", "version", "downloads", "deprecated_at", "last_release", "validation",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("dependants", "deployments")], "stars",
        )
    )


def registry_reconciliation(authors: DataFrame, modules: DataFrame, releases: DataFrame) -> DataFrame:
    """Where records disagree with what the registry states about them, one row per disagreement."""
    def row(check: str, subject: str, stated, found) -> list:
        return [F.lit(check).alias("check"), F.col(subject).alias("subject"), stated.cast("string").alias("stated"), found.cast("string").alias("found")]

    def miscounted(check: str, rows: DataFrame) -> DataFrame:
        counted = rows.where("owner IS NOT NULL").groupBy(F.col("owner").alias("username")).agg(F.count(F.lit(1)).alias("n"))
        both = authors.select("username", F.col(check).alias("stated")).join(counted, "username", "full")
        found = F.coalesce("n", F.lit(0))
        return both.where(~F.col("stated").eqNullSafe(found)).select(*row(check, "username", F.col("stated"), found))

    versions = F.array_compact(F.array_distinct(F.concat("releases", F.array("version"))))
    given = modules.select("slug", F.explode(versions).alias("stated")).select(F.concat_ws("-", "slug", "stated").alias("slug"), "stated")
    records = releases.select("slug", F.col("version").alias("found"), "deleted_at", F.lit(True).alias("_kept"))
    both = given.groupBy("slug").agg(F.min("stated").alias("stated")).join(records, "slug", "full")
    missing = both.where("_kept IS NULL").select(*row("missing_release", "slug", F.col("stated"), F.lit(None)))
    unlisted = both.where("stated IS NULL AND deleted_at IS NULL").select(*row("unlisted_release", "slug", F.lit(None), F.col("found")))
    first = F.try_element_at("releases", F.lit(1))
    current = modules.where(~F.col("version").eqNullSafe(first)).select(*row("current_version", "slug", F.col("version"), first))
    parts = [miscounted("release_count", releases), missing, unlisted, current]
    return reduce(DataFrame.unionByName, parts, miscounted("module_count", modules))
