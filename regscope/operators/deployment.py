"""Deployment usage: which registry modules public repositories declare in
their dependency files."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.depfile import declarations
from ..functions.names import canonical_source_url
from ..sources.batches import plain_rows, record_batches

REFS_SCHEMA = (
    "id bigint, repo_name string, md5 string, module string, type string, source string, version string"
)
_REFS = pa.schema([("id", pa.int64()), *((c, pa.string()) for c in ("repo_name", "md5", "module", "type", "source", "version"))])
USAGE_COLUMNS = ["repo_name", "module", "type", "source", "version", "md5"]
USAGE_SCHEMA = (
    "repo_name string, module string, type string, source string, version string, md5 string"
)


def depfiles(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Dependency files present in both the path and the content tables."""
    return paths.join(texts, "id").select("id", "repo_name", "path", "content", "md5")


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((*file, *found) for *file, content in plain_rows(batches) for found in declarations(content))
    return record_batches(rows, _REFS)


def extract_module_refs(files: DataFrame) -> DataFrame:
    """One row per ``mod``/``github`` declaration of every file.

    Parsing runs per Arrow batch inside the tasks that hold the files; only
    the four identifying columns cross into Python.
    """
    return files.select("id", "repo_name", "md5", "content").mapInArrow(_parse_batches, REFS_SCHEMA)


def not_boxen(df: DataFrame) -> DataFrame:
    """Files of repositories whose name does not mention ``boxen`` in any case."""
    return df.where(~F.lower(F.col("repo_name")).contains("boxen"))


def deployment_usage(
    refs: DataFrame, url_index: DataFrame, code_host: str, columns: Sequence[str] = USAGE_COLUMNS
) -> DataFrame:
    """Usage rows: short module names resolved through their source URL.

    Only names that lack a ``-`` and have a source are looked up. All other
    rows join under keys of their own that match nothing, so that they spread
    over the tasks. Every file is parsed once.
    """
    url = F.when(~F.col("module").contains("-"), canonical_source_url("source", code_host))
    no_url = F.concat(F.lit("\0"), F.xxhash64("repo_name", "module", "version", "md5").cast("string"))
    keyed = not_boxen(refs).withColumn("canonical_url", F.coalesce(url, no_url))
    index = url_index.select("canonical_url", F.col("slug").alias("_slug"))
    return keyed.join(index, "canonical_url", "left").withColumn("module", F.coalesce("_slug", "module")).select(*columns)


def pending_depfiles(files: DataFrame, usage: DataFrame) -> DataFrame:
    """Files whose usage is not yet recorded.

    A file is pending when its repo has no usage rows, or when its md5 is
    not null and no usage row of the repo has an equal or a null md5. Usage
    is first reduced to one row per repo and one per (repo, md5), so both
    joins are equi-joins against distinct keys.
    """
    files = not_boxen(files)
    per_repo = usage.groupBy("repo_name").agg(F.max(F.col("md5").isNull()).alias("_any_null"))
    seen = usage.where(F.col("md5").isNotNull()).select("repo_name", "md5").distinct().withColumn("_seen", F.lit(True))
    tagged = files.join(per_repo, "repo_name", "left").join(seen, ["repo_name", "md5"], "left")
    pending = F.col("_any_null").isNull() | (
        F.col("md5").isNotNull() & ~F.col("_any_null") & F.col("_seen").isNull()
    )
    return tagged.where(pending).select("id", "repo_name", "path", "content", "md5")


def deployment_popularity(usage: DataFrame, module_slugs: DataFrame) -> DataFrame:
    """Per declared module text: distinct repos, declarations, pinned
    declarations and whether it is a registered slug."""
    stats = usage.groupBy("module").agg(
        F.countDistinct("repo_name").alias("repos"),
        F.count(F.lit(1)).alias("declarations"),
        F.count_if(F.col("version").isNotNull() & (F.col("version") != "latest")).alias("pinned"),
    )
    known = module_slugs.select(F.col("slug").alias("module")).distinct().withColumn("registered", F.lit(True))
    return stats.join(known, "module", "left").select(
        "module", "repos", "declarations", "pinned", F.coalesce("registered", F.lit(False)).alias("registered")
    )


def deprecated_in_use(usage: DataFrame, modules: DataFrame) -> DataFrame:
    """Repositories still declaring deprecated modules, with the replacement."""
    per = usage.groupBy("module", "repo_name").agg(F.count(F.lit(1)).alias("declarations"))
    dep = modules.where(F.col("deprecated_at").isNotNull()).select(
        F.col("slug").alias("module"), "deprecated_at", "deprecated_for", "superseded_by"
    )
    return per.join(dep, "module").select(
        "module", "repo_name", "declarations", "deprecated_at", "deprecated_for", "superseded_by"
    )


def orphan_declarations(usage: DataFrame, module_slugs: DataFrame) -> DataFrame:
    """Registry-type declarations naming no registered module."""
    forge = usage.where(F.col("type") == "forge").join(
        module_slugs.select(F.col("slug").alias("module")), "module", "left_anti"
    )
    return forge.groupBy("module").agg(
        F.countDistinct("repo_name").alias("repos"), F.count(F.lit(1)).alias("declarations")
    )


def co_deployed_modules(usage: DataFrame, module_slugs: DataFrame) -> DataFrame:
    """Pairs of registered modules that at least one repository deploys both of.

    A repository counts once per module; the number of pairs it gives grows
    with the square of the modules it deploys, which is what is asked for.
    """
    slugs = module_slugs.select(F.col("slug").alias("module")).distinct()
    deployed = usage.select("repo_name", "module").distinct().join(slugs, "module", "left_semi")
    repos = deployed.groupBy("module").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        deployed.withColumnRenamed("module", "module_a").join(deployed.withColumnRenamed("module", "module_b"), "repo_name")
        .where(F.col("module_a") < F.col("module_b"))
        .groupBy("module_a", "module_b").agg(F.count(F.lit(1)).alias("repos_both"))
    )
    both = pairs.join(repos.toDF("module_a", "repos_a"), "module_a").join(repos.toDF("module_b", "repos_b"), "module_b")
    return both.select(
        "module_a", "module_b", "repos_both", "repos_a", "repos_b",
        (F.col("repos_both") / (F.col("repos_a") + F.col("repos_b") - F.col("repos_both"))).alias("jaccard"),
    )


def deployment_version_lag(usage: DataFrame, modules: DataFrame) -> DataFrame:
    """Per registered module, how its registry declarations pin it: the newest
    release, an older one, an unknown one or none, and how many releases behind."""
    counts = usage.where(F.col("type") == "forge").groupBy("module", "version").agg(F.count(F.lit(1)).alias("n"))
    pinned = F.col("version").isNotNull() & (F.col("version") != "latest")
    place = F.when(pinned, F.array_position("releases", F.col("version")))  # from 1; 0 if not listed
    placed = counts.join(modules.select(F.col("slug").alias("module"), "releases"), "module").withColumn("place", place)

    def total(condition) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    known = F.col("place") > 0
    return placed.groupBy("module").agg(
        F.sum("n").alias("declarations"),
        total(~pinned).alias("unpinned"),
        total(F.col("place") == 1).alias("newest"),
        total(F.col("place") > 1).alias("outdated"),
        total(F.col("place") == 0).alias("unknown"),
        (F.sum(F.when(known, (F.col("place") - 1) * F.col("n"))) / F.sum(F.when(known, F.col("n")))).alias("mean_behind"),
    )


def undeclared_dependencies(usage: DataFrame, modules: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Modules that a repository's declared modules need, directly or through
    others, and that it does not declare.

    A search by steps from all declared modules at once: each step follows the
    dependencies of the modules met last and keeps those that are new to the
    repository. It ends when a step finds nothing new, cycles included. The joins
    are merges: else every step would send one side to the driver and on to all tasks.
    """
    needs = checkpoint(modules.select("slug", F.explode(F.array_distinct("dependencies")).alias("needed")))
    declared = checkpoint(
        usage.where("repo_name IS NOT NULL AND module IS NOT NULL").select("repo_name", "module").distinct()
    )
    reached, last, distance = declared.withColumn("distance", F.lit(0).cast("bigint")), declared, 0
    while True:
        distance += 1
        found = last.join(needs.hint("merge"), F.col("module") == F.col("slug")).select("repo_name", F.col("needed").alias("module")).distinct()
        last = checkpoint(found.join(reached.hint("merge"), ["repo_name", "module"], "left_anti"))
        if last.isEmpty():
            break
        reached = reached.unionByName(last.withColumn("distance", F.lit(distance).cast("bigint")))
    direct = declared.join(needs.hint("merge"), F.col("module") == F.col("slug")).groupBy("repo_name", F.col("needed").alias("module")).agg(
        F.count(F.lit(1)).alias("needed_by")
    )
    known = modules.select(F.col("slug").alias("module"), F.lit(True).alias("registered"))
    return reached.where("distance > 0").join(direct.hint("merge"), ["repo_name", "module"], "left").join(known.hint("merge"), "module", "left").select(
        "repo_name", "module", "distance", F.coalesce("needed_by", F.lit(0)).cast("bigint").alias("needed_by"),
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )
