"""Queries over the unpacked source of published releases.

Analysed releases are the modules (all owners) whose current
``slug-version`` has an archive. ``module_url`` is the prefix of the
registry's module pages used in the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..defaults import MODULE_URL
from ..operators import catalog
from ..operators import corpus as cp
from ..operators.analysis import Analysis, analyse_archives, file_inventory, script_analysis
from ..session import default_warehouse
from ..sources import raw
from ..sources.archives import Read, archive_failures, archive_files, as_digest, as_text, release_slug_of, unpack_archives
from ..sources.keyed import KeyedTable, replace_by_key
from ..sources.tables import checkpointer
from . import cleaned

NO_FILE = r"(?!)"  # matches no path
_MODULE_COLS = ["slug", "owner", "name", "version", "downloads", "dependencies", "updated_at", "deprecated_at"]


def _archives(spark, source_dir) -> DataFrame:
    return raw.read_release_archives(spark, source_dir)


def _archive_names(spark, source_dir) -> DataFrame:
    names = _archives(spark, source_dir).select("file_name")
    return names.select(
        F.when(F.col("file_name").endswith(".tar.gz"), F.expr("substring(file_name, 1, length(file_name) - 7)"))
        .otherwise(F.col("file_name")).alias("release_slug")
    )


def _modules(spark, source_dir) -> DataFrame:
    return cleaned.modules(spark, source_dir, _MODULE_COLS)


def _analysed(spark, source_dir, module_url) -> DataFrame:
    return cp.analysed_releases(_modules(spark, source_dir), _archive_names(spark, source_dir), module_url)


def _files(
    spark, source_dir, releases: DataFrame | None = None, path_pattern: str | None = None, content: Read | None = as_text
) -> DataFrame:
    """Files of the given releases; only those whose path matches leave the archives."""
    archives = _archives(spark, source_dir)
    if releases is not None:
        wanted = releases.select(F.concat(F.col("release_slug"), F.lit(".tar.gz")).alias("file_name"))
        archives = archives.join(wanted, "file_name", "left_semi")
    return archive_files(unpack_archives(archives, path_pattern, content))


def unpack_release_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per regular file of every release archive, top folder stripped."""
    return archive_files(unpack_archives(_archives(spark, source_dir)))


def failed_release_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives that could not be unpacked (truncated or not a gzip tar)."""
    return archive_failures(unpack_archives(_archives(spark, source_dir), NO_FILE))


def manifest_count(spark, source_dir, module_url: str = MODULE_URL) -> DataFrame:
    """Manifest files and their deepest nesting for every analysed release."""
    analysed = _analysed(spark, source_dir, module_url)
    return cp.manifest_count(analysed, _files(spark, source_dir, analysed, cp.MANIFEST_PATH, content=None))


def dotted_facts(spark, source_dir, module_url: str = MODULE_URL) -> DataFrame:
    """Facts created with dots in their names, which break fact lookup."""
    analysed = _analysed(spark, source_dir, module_url)
    return cp.dotted_facts(analysed, _files(spark, source_dir, analysed, cp.FACTER_PATH))


def interpolated_facts(spark, source_dir, module_url: str = MODULE_URL) -> DataFrame:
    """Facts whose names are built by string interpolation."""
    analysed = _analysed(spark, source_dir, module_url)
    return cp.interpolated_facts(analysed, _files(spark, source_dir, analysed, cp.FACTER_PATH))


def facts_invoking_collector(spark, source_dir, module_url: str = MODULE_URL) -> DataFrame:
    """External fact scripts that invoke the fact collector again."""
    analysed = _analysed(spark, source_dir, module_url)
    return cp.facts_invoking_collector(analysed, _files(spark, source_dir, analysed, cp.EXTERNAL_FACT_PATH))


def itemize_manifests(spark, source_dir) -> DataFrame:
    """External classes, defined types and functions used per release."""
    return cp.itemize_manifests(_files(spark, source_dir, path_pattern=cp.MANIFEST_PATH))


def _release_keys(spark, source_dir) -> DataFrame:
    return _modules(spark, source_dir).where(F.col("version").isNotNull()).select(
        F.concat_ws("-", "slug", "version").alias("release_slug"), "slug", "version", "name", "dependencies"
    )


def attribute_elements(spark, source_dir) -> DataFrame:
    """Itemized elements of every archived current release, attributed to
    the dependency that most likely supplies them."""
    return cp.attribute_elements(itemize_manifests(spark, source_dir), _release_keys(spark, source_dir))


def element_usage_by_source(spark, source_dir) -> DataFrame:
    """Which dependencies supply the most-used elements, and which uses come
    from no declared dependency."""
    return cp.element_usage_by_source(attribute_elements(spark, source_dir))


def unused_dependencies(spark, source_dir) -> DataFrame:
    """Declared dependencies whose classes, types and functions a module's manifests never use.

    Covers the current release of every module whose archive can be read; one
    without manifests uses none of its dependencies.
    """
    unpacked = unpack_archives(_archives(spark, source_dir), cp.MANIFEST_PATH)
    uses = checkpointer(spark)(cp.manifest_uses(unpacked))  # every archive is unpacked once
    readable = _release_keys(spark, source_dir).join(_archive_names(spark, source_dir), "release_slug", "left_semi").join(
        uses.where("kind = 'unreadable'"), "release_slug", "left_anti"
    )
    return cp.unused_dependencies(cp.attribute_elements(cp.external_elements(uses), readable), readable)


def copied_modules(spark, source_dir, min_share: float = 0.5) -> DataFrame:
    """Pairs of modules that share most of their code, and which came first."""
    modules = cleaned.modules(spark, source_dir, ["slug", "version", "created_at"]).where("version IS NOT NULL")
    keyed = modules.select(F.concat_ws("-", "slug", "version").alias("release_slug"), "slug")
    files = _files(spark, source_dir, keyed, cp.CODE_PATH, as_digest).select("release_slug", F.col("content").alias("digest"), "size")
    code = keyed.join(files, "release_slug").select("slug", "digest", "size")
    return cp.copied_modules(code, modules, min_share, checkpointer(spark))


def itemized_table(spark, source_dir, warehouse: str | None = None) -> KeyedTable:
    """The code-usage table that refreshes keep in the warehouse."""
    path = f"{(warehouse or default_warehouse(spark, source_dir)).rstrip('/')}/itemized"
    required = cp.ITEMIZED_SCHEMA
    for column in ("module string", "version string", "kind string", "element string", "count bigint"):
        required = required.replace(column, f"{column} NOT NULL")
    return KeyedTable(spark, path, required, "module")


def _itemized(spark, source_dir, itemized: DataFrame | None) -> DataFrame:
    """The given table, or the one that earlier refreshes left in the warehouse."""
    if itemized is not None:
        return itemized
    return itemized_table(spark, source_dir).read()


def pending_itemizations(spark, source_dir, itemized: DataFrame | None = None) -> DataFrame:
    """Modules whose current version is not yet in ``itemized`` (default: the table in the warehouse)."""
    mods = cleaned.modules(spark, source_dir, ["name", "slug", "version", "dependencies"])
    return cp.pending_itemizations(mods, _itemized(spark, source_dir, itemized))


def is_version_itemized(spark, source_dir, itemized: DataFrame | None = None) -> DataFrame:
    """Whether each module's current version appears in ``itemized``."""
    mods = cleaned.modules(spark, source_dir, ["slug", "version"])
    return cp.is_version_itemized(mods, _itemized(spark, source_dir, itemized))


@cleaned.saves_unless_dry
def mirror_itemizations(spark, source_dir, warehouse: str | None = None, dry_run: bool = False) -> DataFrame:
    """Incrementally refresh the code-usage table in the warehouse.

    Pending modules with an archive are unpacked, itemized and attributed; a
    version marker row is added for each; their earlier rows are replaced.
    Returns the table after the run (the would-be table in a dry run).
    """
    table = itemized_table(spark, source_dir, warehouse)
    if not dry_run:
        table.create()
    itemized = table.read()
    modules = cleaned.modules(spark, source_dir, ["name", "slug", "version", "dependencies"])
    pending = cp.pending_itemizations(modules, itemized).where(F.col("version").isNotNull())
    processed = pending.withColumn("release_slug", F.concat_ws("-", "slug", "version")).join(
        _archive_names(spark, source_dir), "release_slug", "left_semi"
    )
    files = _files(spark, source_dir, processed, cp.MANIFEST_PATH)
    rows = cp.attribute_elements(cp.itemize_manifests(files), processed).unionByName(cp.version_markers(processed))
    keys = processed.select(F.col("slug").alias("module"))
    if dry_run:
        return replace_by_key(itemized, rows, keys, "module")
    table.replace(keys, rows)
    return table.read()


def analyze_modules(
    spark: SparkSession,
    source_dir: str,
    analysis: Analysis = file_inventory,
    n: int | None = None,
    seed: int = 0,
    output: str | None = None,
    module_url: str = MODULE_URL,
) -> DataFrame:
    """Run ``analysis`` on each analysed module's files (optionally on a
    reproducible sample of ``n`` modules) and collect the rows it reports.

    ``analysis`` gets the module's identifiers and its files one by one. With
    ``output`` the rows are written as CSV lines; an existing path is refused.
    """
    analysed = _analysed(spark, source_dir, module_url)
    if n is not None:
        analysed = catalog.sample_rows(analysed, "release_slug", n, seed)
    info = analysed.select(
        F.concat("release_slug", F.lit(".tar.gz")).alias("file_name"),
        "release_slug", "release_id", "url", "owner", "name", "version", "downloads", "updated_at", "deprecated_at",
    )
    result = analyse_archives(_archives(spark, source_dir).join(info, "file_name"), analysis)
    if output is not None:
        result = checkpointer(spark)(result)  # the analysis runs once, for the file and for the caller

        def csv_field(x):
            return F.when(x.rlike('[",\\n\\r]'), F.concat(F.lit('"'), F.regexp_replace(x, '"', '""'), F.lit('"'))).otherwise(F.coalesce(x, F.lit("")))

        lines = result.select(F.concat_ws(",", F.transform("row", csv_field)).alias("value"))
        lines.write.mode("errorifexists").text(output)
    return result


__all__ = [
    "unpack_release_archives", "failed_release_archives", "manifest_count", "dotted_facts",
    "interpolated_facts", "facts_invoking_collector", "itemize_manifests", "attribute_elements",
    "element_usage_by_source", "unused_dependencies", "pending_itemizations", "is_version_itemized", "mirror_itemizations",
    "analyze_modules", "file_inventory", "script_analysis", "release_slug_of",
]
