"""Analyses over the unpacked source of published releases."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..functions.manifest import elements
from ..functions.names import element_namespace, singular_kind
from ..sources.batches import plain_rows, record_batches

# Path rules: case-sensitive, and no component may start with a dot.
_PART = r"[^./][^/]*"
MANIFEST_PATH = rf"^manifests/(?:{_PART}/)*{_PART}\.pp$"
FACTER_PATH = rf"^lib/facter/{_PART}$"
EXTERNAL_FACT_PATH = rf"^facts\.d/{_PART}$"

# Fact checks; (?d) makes `.` stop only at a newline, so each match stays on one line.
DOTTED_FACT = r"(?d)Facter\.add.*\..* [do|{]"
INTERPOLATED_FACT = r'(?d)Facter\.add\("\w*#\{.*\}\w*"\)'
COLLECTOR_FLAG = "--no-external-facts"

USES_SCHEMA = "release_slug string, kind string, element string, count bigint"
ITEMIZED_SCHEMA = (
    "module string, version string, source string, kind string, element string, count bigint"
)


def analysed_releases(modules: DataFrame, archive_names: DataFrame, module_url: str) -> DataFrame:
    """Modules whose current ``slug-version`` has an archive, with the
    identifiers the analyses report."""
    keyed = modules.where(F.col("version").isNotNull()).select(
        F.concat_ws("-", "slug", "version").alias("release_slug"),
        F.concat_ws("-", "owner", "name", "version").alias("release_id"),
        F.concat(F.lit(module_url), F.col("owner"), F.lit("/"), F.col("name")).alias("url"),
        *[c for c in modules.columns if c not in ("release_slug", "release_id", "url")],
    )
    return keyed.join(archive_names, "release_slug", "left_semi")


def manifest_count(analysed: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest files per analysed release and their deepest nesting."""
    stats = (
        files.where(F.col("path").rlike(MANIFEST_PATH))
        .groupBy("release_slug")
        .agg(
            F.count(F.lit(1)).alias("manifests"),
            F.max(F.size(F.split("path", "/")) - 1).cast("bigint").alias("max_depth"),
        )
    )
    return analysed.join(stats, "release_slug", "left").select(
        "release_id", "url", "downloads",
        F.coalesce("manifests", F.lit(0)).cast("bigint").alias("manifests"), "max_depth",
    )


def matching_files(analysed: DataFrame, files: DataFrame, path_pattern: str, content_match: Column) -> DataFrame:
    """One row per file of an analysed release matching both conditions."""
    hits = files.where(F.col("path").rlike(path_pattern) & content_match).select(
        "release_slug", F.substring_index("path", "/", -1).alias("file")
    )
    return analysed.join(hits, "release_slug").select("release_id", "url", "file", "downloads")


def dotted_facts(analysed: DataFrame, files: DataFrame) -> DataFrame:
    """Fact files that create facts with dots in their names."""
    return matching_files(analysed, files, FACTER_PATH, F.col("content").rlike(DOTTED_FACT))


def interpolated_facts(analysed: DataFrame, files: DataFrame) -> DataFrame:
    """Fact files naming a fact through string interpolation."""
    return matching_files(analysed, files, FACTER_PATH, F.col("content").rlike(INTERPOLATED_FACT))


def facts_invoking_collector(analysed: DataFrame, files: DataFrame) -> DataFrame:
    """External fact scripts that run the fact collector again."""
    return matching_files(analysed, files, EXTERNAL_FACT_PATH, F.col("content").contains(COLLECTOR_FLAG))


def manifest_uses(files: DataFrame) -> DataFrame:
    """What each manifest uses and defines (kinds: classes, types, functions, own), counted per file.

    A row without a path stands for an archive that could not be read; it gives
    one row of kind ``unreadable``.
    """
    schema = to_arrow_schema(StructType.fromDDL(USES_SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def uses() -> Iterator[tuple]:
            for slug, path, content in plain_rows(batches):
                found = Counter(elements(content)) if path is not None else {("unreadable", None): 0}
                yield from ((slug, kind, element, n) for (kind, element), n in found.items())

        return record_batches(uses(), schema)

    manifests = files.where(F.col("path").isNull() | F.col("path").rlike(MANIFEST_PATH))
    return manifests.select("release_slug", "path", "content").mapInArrow(run, USES_SCHEMA)


def external_elements(uses: DataFrame) -> DataFrame:
    """Per release, how often its manifests use each external class, type and
    function. What the release's own manifests define is not external."""
    kinds = ("classes", "types", "functions")
    counts = uses.where(F.col("element").isNotNull()).groupBy("release_slug", "element").agg(
        F.bool_or(F.col("kind") == "own").alias("own"),
        *[F.sum(F.when(F.col("kind") == k, F.col("count")).otherwise(0)).alias(k) for k in kinds],
    ).where(~F.col("own"))
    return counts.unpivot(["release_slug", "element"], list(kinds), "kind", "count").where(F.col("count") > 0).select(
        "release_slug", "kind", "element", "count"
    )


def itemize_manifests(files: DataFrame) -> DataFrame:
    """Per release, how often its manifests use each external class, defined
    type and function (kinds as plurals: classes, types, functions).

    A class counts where it is included, contained, required, inherited or
    declared as a resource, each name of a list by itself. Every file is read once.
    """
    return external_elements(manifest_uses(files))


def unused_dependencies(attributed: DataFrame, releases: DataFrame) -> DataFrame:
    """Declared dependencies of ``releases`` to which no element that their manifests use is attributed."""
    declared = releases.select(F.col("slug").alias("module"), "version", F.explode("dependencies").alias("dependency")).distinct()
    used = attributed.select("module", "version", F.col("source").alias("dependency"))
    return declared.join(used, ["module", "version", "dependency"], "left_anti")


def attribute_elements(itemized: DataFrame, releases: DataFrame) -> DataFrame:
    """Itemized elements attributed to the first declared dependency whose
    last ``-`` segment equals the element's namespace (NULL if none)."""
    joined = itemized.join(releases.select("release_slug", "slug", "version", "name", "dependencies"), "release_slug")
    ns = element_namespace(F.col("element"), F.col("name"))
    deps = F.coalesce(F.col("dependencies"), F.array().cast("array<string>"))
    source = F.try_element_at(F.filter(deps, lambda d: F.substring_index(d, "-", -1) == ns), F.lit(1))
    return joined.select(
        F.col("slug").alias("module"), "version", source.alias("source"),
        singular_kind(F.col("kind")).alias("kind"), "element", F.col("count").cast("bigint").alias("count"),
    )


def version_markers(processed: DataFrame) -> DataFrame:
    """One ``admin``/``version`` row per processed release, so a release
    without manifests still counts as itemized."""
    return processed.select(
        F.col("slug").alias("module"), "version", F.lit(None).cast("string").alias("source"),
        F.lit("admin").alias("kind"), F.lit("version").alias("element"), F.lit(0).cast("bigint").alias("count"),
    )


def pending_itemizations(modules: DataFrame, itemized: DataFrame) -> DataFrame:
    """Modules whose current version has no itemized rows yet.

    A module with a NULL version is pending only while it has no rows at all.
    """
    any_rows = itemized.select(F.col("module").alias("slug")).distinct().withColumn("_any", F.lit(True))
    seen = itemized.select(F.col("module").alias("slug"), "version").distinct().withColumn("_seen", F.lit(True))
    tagged = modules.join(any_rows, "slug", "left").join(seen, ["slug", "version"], "left")
    pending = F.col("_any").isNull() | (F.col("version").isNotNull() & F.col("_seen").isNull())
    return tagged.where(pending).select("name", "slug", "version", "dependencies")


def is_version_itemized(modules: DataFrame, itemized: DataFrame) -> DataFrame:
    """slug, version and whether that exact version is itemized."""
    seen = itemized.select(F.col("module").alias("slug"), "version").distinct().withColumn("_seen", F.lit(True))
    return modules.join(seen, ["slug", "version"], "left").select(
        "slug", "version", F.coalesce("_seen", F.lit(False)).alias("itemized")
    )


def element_usage_by_source(attributed: DataFrame) -> DataFrame:
    """Per (source, kind): releases, distinct elements and total uses; a NULL
    source collects uses that no declared dependency supplies."""
    used = attributed.where(F.col("kind") != "admin")
    return used.groupBy("source", "kind").agg(
        F.countDistinct("module", "version").alias("releases"),
        F.countDistinct("element").alias("elements"),
        F.sum("count").cast("bigint").alias("uses"),
    )


CODE_PATH = r"(?s)^(?!\.)(?!.*/\.).*/"  # in a folder, and no component starts with a dot


def copied_modules(files: DataFrame, modules: DataFrame, min_share: float, checkpoint) -> DataFrame:
    """Pairs of modules where files found in both make up ``min_share`` of the smaller one's bytes.

    ``files`` has the modules' files (slug, digest, size). Files of a module are taken from
    the rarest to the most common. Once more than 1 - ``min_share`` of its bytes have been
    taken, the rest cannot reach the share alone, so a partner must hold one of those taken.
    Very common files are thus seldom looked up.
    """
    files = files.where("size > 0").distinct()
    spread = files.groupBy("digest").agg(F.count(F.lit(1)).alias("holders"))
    whole = Window.partitionBy("slug")
    before = F.sum("size").over(whole.orderBy("holders", "digest")) - F.col("size")
    held = checkpoint(files.join(spread, "digest").withColumns({"total": F.sum("size").over(whole), "before": before}))
    small = held.where(F.col("before") <= (1 - min_share + 1e-6) * F.col("total")).where("holders > 1")
    small = small.select("digest", F.col("slug").alias("small"), F.struct("total", "slug").alias("_small"))
    large = held.where("holders > 1").select("digest", F.col("slug").alias("large"), F.struct("total", "slug").alias("_large"))
    pairs = small.join(large, "digest").where("_small < _large").select("small", "large").distinct()
    mine = held.where("holders > 1").select(F.col("slug").alias("small"), "digest", "size", "total")
    both = pairs.join(mine, "small").join(held.select(F.col("slug").alias("large"), "digest"), ["large", "digest"])
    shares = both.groupBy("small", "large").agg(
        F.count(F.lit(1)).alias("shared_files"), (F.sum("size") / F.first("total")).alias("share")
    ).where(F.col("share") >= min_share)
    born = modules.select("slug", "created_at")
    dated = shares.join(born.toDF("small", "_s"), "small").join(born.toDF("large", "_l"), "large")
    older = F.when(F.col("_s") < F.col("_l"), F.col("small")).when(F.col("_l") < F.col("_s"), F.col("large"))
    return dated.select(
        F.least("small", "large").alias("module_a"), F.greatest("small", "large").alias("module_b"), "shared_files", "share",
        older.alias("older"),
    )
