"""Refreshing the core tables from raw registry records, and views over them.

Each ``mirror_*`` query rebuilds one table in the warehouse (by default a
folder under the session's ``spark.sql.warehouse.dir`` named after the
source) and returns the table as written; records that fail the table's
checks go to ``quarantine/<table>``. ``dry_run=True`` computes the same
result and writes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..defaults import CODE_HOST
from ..operators import catalog
from ..operators import clean
from ..session import default_warehouse
from ..sources import raw
from ..sources.tables import child_folders, read_table, write_table
from . import cleaned
from .registry_sql import REGISTRY_CTES, with_platform_sql


def _warehouse(spark: SparkSession, source_dir: str, warehouse: str | None) -> str:
    return (warehouse or default_warehouse(spark, source_dir)).rstrip("/")


def _refresh(spark, table: DataFrame, rejects: DataFrame | None, wh: str, name: str, schema: str, dry_run: bool):
    if dry_run:
        return table
    write_table(table, f"{wh}/{name}")
    if rejects is not None:
        write_table(rejects, f"{wh}/quarantine/{name}")
    return read_table(spark, f"{wh}/{name}", schema)


@cleaned.saves_unless_dry
def mirror_authors(spark: SparkSession, source_dir: str, warehouse: str | None = None, dry_run: bool = False) -> DataFrame:
    """Rebuild the authors table: timestamps normalised, one row per username."""
    users = raw.read_users(spark, source_dir)
    return _refresh(
        spark, cleaned.authors(spark, source_dir), clean.author_rejects(users),
        _warehouse(spark, source_dir, warehouse), "authors", clean.AUTHORS_SCHEMA, dry_run,
    )


@cleaned.saves_unless_dry
def mirror_modules(spark, source_dir, warehouse=None, dry_run=False) -> DataFrame:
    """Rebuild the modules table from nested module records, one row per slug."""
    mods = raw.read_modules(spark, source_dir)
    return _refresh(
        spark, cleaned.modules(spark, source_dir), clean.module_rejects(mods),
        _warehouse(spark, source_dir, warehouse), "modules", clean.MODULES_SCHEMA, dry_run,
    )


@cleaned.saves_unless_dry
def mirror_releases(spark, source_dir, warehouse=None, dry_run=False) -> DataFrame:
    """Rebuild the releases table (bulky texts left out), one row per slug."""
    rels = raw.read_releases(spark, source_dir)
    return _refresh(
        spark, cleaned.releases(spark, source_dir), clean.release_rejects(rels),
        _warehouse(spark, source_dir, warehouse), "releases", clean.RELEASES_SCHEMA, dry_run,
    )


@cleaned.saves_unless_dry
def mirror_validations(spark, source_dir, warehouse=None, dry_run=False) -> DataFrame:
    """Rebuild the validations table: one row of four scores per slug text."""
    scores = raw.read_validation_scores(spark, source_dir)
    return _refresh(
        spark, clean.validations_table(scores), None,
        _warehouse(spark, source_dir, warehouse), "validations", clean.VALIDATIONS_SCHEMA, dry_run,
    )


def reject_invalid_releases(spark, source_dir) -> DataFrame:
    """Raw release records failing a required-column, timestamp or metadata
    check, with the first reason, for quarantine."""
    return clean.release_rejects(raw.read_releases(spark, source_dir))


def platform_compatibility(spark, source_dir) -> DataFrame:
    """Per release, which platform majors its declared range admits."""
    cols = ["slug", "platform_range", "platform_2x", "platform_3x", "platform_4x",
            "platform_5x", "platform_6x", "platform_99x"]
    return cleaned.releases(spark, source_dir, cols)


def _all_modules(spark, source_dir, columns: Sequence[str]) -> DataFrame:
    return cleaned.modules(spark, source_dir, columns)


def platform_support_summary(spark, source_dir) -> DataFrame:
    """Live modules supporting, not supporting, or silent on each platform major."""
    flags = [f"platform_{m}x" for m in (2, 3, 4, 5, 6, 99)]
    mods = catalog.live(_all_modules(spark, source_dir, ["slug", "deleted_at", *flags]))
    return catalog.platform_support_summary(mods)


def operating_system_support(spark, source_dir) -> DataFrame:
    """How many live modules declare each operating system."""
    mods = catalog.live(_all_modules(spark, source_dir, ["slug", "deleted_at", "operatingsystem"]))
    return catalog.operating_system_support(mods)


def registry_reconciliation(spark, source_dir) -> DataFrame:
    """Records that disagree with what the registry states, so that they can be fetched again."""
    return catalog.registry_reconciliation(
        cleaned.authors(spark, source_dir, ["username", "module_count", "release_count"]),
        cleaned.modules(spark, source_dir, ["slug", "owner", "version", "releases"]),
        cleaned.releases(spark, source_dir, ["slug", "owner", "version", "deleted_at"]),
    )


def license_summary(spark, source_dir) -> DataFrame:
    """Live modules per license, case and spacing variants grouped."""
    mods = catalog.live(_all_modules(spark, source_dir, ["slug", "deleted_at", "license"]))
    return catalog.license_summary(mods)


def source_url_index(spark, source_dir, code_host: str = CODE_HOST) -> DataFrame:
    """Canonical source repository URL -> registered module slug."""
    return catalog.source_url_index(_all_modules(spark, source_dir, ["slug", "source"]), code_host)


def sample_modules(spark, source_dir, n: int = 10, seed: int = 0) -> DataFrame:
    """Exactly min(n, modules) modules chosen at random, reproducible by seed."""
    cols = ["slug", "owner", "name", "version", "downloads", "updated_at", "deprecated_at"]
    picked = catalog.sample_rows(_all_modules(spark, source_dir, cols), "slug", n, seed)
    return picked.select("owner", "name", "version", "downloads", "updated_at", "deprecated_at")


# ---------------------------------------------------------------- snapshot

CORE_TABLES = {
    "authors": clean.AUTHORS_SCHEMA,
    "modules": clean.MODULES_SCHEMA,
    "releases": clean.RELEASES_SCHEMA,
    "validations": clean.VALIDATIONS_SCHEMA,
}


def core_tables(spark, source_dir) -> dict[str, DataFrame]:
    """The four core tables derived from the raw inputs."""
    return {
        "authors": cleaned.authors(spark, source_dir),
        "modules": cleaned.modules(spark, source_dir),
        "releases": cleaned.releases(spark, source_dir),
        "validations": clean.validations_table(raw.read_validation_scores(spark, source_dir)),
    }


def read_snapshot(spark, folder: str, entity: str) -> DataFrame:
    """One entity of a JSON snapshot, read with its declared schema."""
    return spark.read.schema(CORE_TABLES[entity]).json(f"{folder.rstrip('/')}/{entity}")


def snapshot_core_tables(spark, source_dir, out_dir: str | None = None) -> DataFrame:
    """Export the core tables as JSON-lines folders, replacing the last export.

    Returns one row per entity with the row count read back from the export.
    """
    out = (out_dir or f"{_warehouse(spark, source_dir, None)}/snapshot").rstrip("/")
    counts = []
    for entity, df in core_tables(spark, source_dir).items():
        df.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").json(f"{out}/{entity}")
        counts.append(
            read_snapshot(spark, out, entity).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(entity).alias("entity"), "rows")
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# ----------------------------------------------------------- derived tables

DEFAULT_DERIVED = [
    {
        "type": "view",
        "name": "live_module_platforms",
        "query": "SELECT slug, owner, platform_range, platform_2x, platform_3x, platform_4x, "
                 "platform_5x, platform_6x, platform_99x FROM modules WHERE deleted_at IS NULL",
    },
    {
        "type": "table",
        "name": "author_release_counts",
        "query": "SELECT a.username, a.module_count, a.release_count AS stated_releases, "
                 "count(r.slug) AS release_rows FROM authors a LEFT JOIN releases r "
                 "ON r.owner = a.username GROUP BY a.username, a.module_count, a.release_count",
    },
    {
        "type": "table",
        "name": "module_validation_scores",
        "query": "SELECT m.slug, m.owner, v.total, v.parser, v.metadata, v.lint FROM modules m "
                 "JOIN validations v ON v.name = m.slug",
    },
]


@cleaned.saves_unless_dry
def derive_tables(spark, source_dir, specs: Sequence[dict] | None = None, warehouse: str | None = None,
                  dry_run: bool = False) -> DataFrame:
    """Create or replace configured views and tables from named SQL.

    The core tables are visible to the SQL as ``authors``, ``modules``,
    ``releases`` and ``validations``, and so is everything derived before it. A
    ``table`` is written under ``derived/<name>`` in the warehouse. A ``view`` is
    registered in this session, and its definition is kept in the warehouse, where
    ``open_views`` finds it in later sessions. Any other type is reported as an error,
    as is SQL that does not hold; a dry run checks the SQL and leaves nothing behind.
    Returns one status row per spec.
    """
    wh = _warehouse(spark, source_dir, warehouse)
    status, views = [], {}
    with _named(spark, core_tables(spark, source_dir)) as name_also:
        for spec in specs or DEFAULT_DERIVED:
            kind, name, query = spec.get("type"), spec.get("name"), spec.get("query")
            try:
                if kind not in ("view", "table"):
                    raise ValueError(f"unknown type {kind!r}")
                if not re.fullmatch(r"\w+", name or ""):
                    raise ValueError(f"{name!r} is no name of a table")
                derived = spark.sql(query)
                if kind == "table" and not dry_run:
                    write_table(derived, f"{wh}/derived/{name}")
                if kind == "view" and not dry_run:
                    write_table(spark.createDataFrame([(name, query)], VIEWS_SCHEMA), f"{wh}/views/{name}")
                    views[name] = derived
                name_also(name, derived)
                status.append((name, kind, "dry run" if dry_run else "created" if kind == "view" else "written", None))
            except Exception as exc:
                status.append((name, kind, "error", str(exc)))
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return spark.createDataFrame(status, "name string, type string, status string, message string")


VIEWS_SCHEMA = "name string, query string"


@contextmanager
def _named(spark, tables: dict[str, DataFrame]) -> Iterator[Callable[[str, DataFrame], None]]:
    """Lets SQL read ``tables`` by name inside, and gives the caller's own views back afterwards."""
    earlier: dict[str, DataFrame | None] = {}

    def add(name: str, table: DataFrame) -> None:
        if name not in earlier:
            own = spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
            earlier[name] = spark.table(name) if own else None
        table.createOrReplaceTempView(name)

    try:
        for name, table in tables.items():
            add(name, table)
        yield add
    finally:
        for name, table in earlier.items():
            if table is None:
                spark.catalog.dropTempView(name)
            else:
                table.createOrReplaceTempView(name)


def open_views(spark, source_dir, warehouse: str | None = None) -> list[str]:
    """Registers the views that ``derive_tables`` kept in the warehouse; returns their names."""
    folders = child_folders(spark, f"{_warehouse(spark, source_dir, warehouse)}/views")
    if not folders:
        return []
    kept = {r["name"]: r["query"] for r in spark.read.schema(VIEWS_SCHEMA).parquet(*folders).collect()}  # one small row for each
    views: dict[str, DataFrame] = {}
    derived = {f.rpartition("/")[2]: spark.read.parquet(f) for f in child_folders(spark, f"{_warehouse(spark, source_dir, warehouse)}/derived")}
    with _named(spark, core_tables(spark, source_dir) | derived) as name_also:
        while waiting := kept.keys() - views.keys():
            before = len(views)
            for name in sorted(waiting):
                try:
                    views[name] = spark.sql(kept[name])
                except AnalysisException:  # it may read a view that comes later
                    continue
                name_also(name, views[name])
            if len(views) == before:
                raise ValueError(f"these views read what is no longer there: {', '.join(sorted(waiting))}")
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return sorted(views)


# ---------------------------------------------------------- reference SQL
# DuckDB restatements of the queries above, used by the test suite.

_PLATFORM_RANGE_SQL = """CASE WHEN json_valid(metadata) THEN (list_filter(
      from_json(json_extract(metadata, '$.requirements'), '[{"name":"VARCHAR","version_requirement":"VARCHAR"}]'),
      lambda r: r.name = 'platform'))[1].version_requirement END"""

REJECT_INVALID_RELEASES_SQL = REGISTRY_CTES + """
SELECT slug, fetched_at, reason FROM releases_checked WHERE reason IS NOT NULL"""

MIRROR_AUTHORS_SQL = REGISTRY_CTES + """
SELECT module_count, release_count, created_at, display_name, username, updated_at, gravatar_id, slug, uri
FROM authors"""

MIRROR_VALIDATIONS_SQL = """
WITH piv AS (
  SELECT slug AS name,
    (list_filter(scores, lambda e: e.name = 'total'))[-1].score AS total,
    (list_filter(scores, lambda e: e.name = 'parser'))[-1].score AS parser,
    (list_filter(scores, lambda e: e.name = 'metadata'))[-1].score AS metadata,
    (list_filter(scores, lambda e: e.name = 'lint'))[-1].score AS lint
  FROM validation_scores WHERE slug IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY total DESC NULLS LAST, parser DESC NULLS LAST,
    metadata DESC NULLS LAST, lint DESC NULLS LAST) AS rn FROM piv
)
SELECT total, parser, metadata, lint, name FROM ranked WHERE rn = 1"""

OPERATING_SYSTEM_SUPPORT_SQL = REGISTRY_CTES + """,
mo AS (SELECT slug, CASE WHEN json_valid(metadata) THEN coalesce(list_transform(
  from_json(json_extract(metadata, '$.operatingsystem_support'), '[{"operatingsystem":"VARCHAR"}]'),
  lambda o: o.operatingsystem), []) ELSE [] END AS oss FROM modules WHERE deleted_at IS NULL)
SELECT os AS operatingsystem, count(*) AS modules
FROM (SELECT DISTINCT slug, unnest(oss) AS os FROM mo) WHERE os IS NOT NULL GROUP BY os"""

LICENSE_SUMMARY_SQL = REGISTRY_CTES + """,
ml AS (SELECT CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.license') END AS spelling
       FROM modules WHERE deleted_at IS NULL)
SELECT lower(regexp_replace(trim(spelling), '\\s+', '', 'g')) AS license, count(*) AS modules,
       coalesce(list_sort(list(DISTINCT spelling) FILTER (WHERE spelling IS NOT NULL)), []) AS spellings
FROM ml GROUP BY 1"""

SOURCE_URL_INDEX_SQL = REGISTRY_CTES + """,
ms AS (SELECT slug, CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.source') END AS source
       FROM modules)
SELECT regexp_replace(regexp_replace(regexp_replace(source, '^git@githost\\.example:', 'githost.example/'),
         '^(git|https?)://', ''), '\\.git$', '') AS canonical_url, max(slug) AS slug
FROM ms WHERE source IS NOT NULL AND source <> 'UNKNOWN' GROUP BY 1"""

_FLAG_COLUMNS = "platform_range, platform_2x, platform_3x, platform_4x, platform_5x, platform_6x, platform_99x"

PLATFORM_COMPATIBILITY_SQL = REGISTRY_CTES + with_platform_sql("releases", "slug") + f"""
SELECT slug, {_FLAG_COLUMNS} FROM pf"""

PLATFORM_SUPPORT_SUMMARY_SQL = REGISTRY_CTES + with_platform_sql(
    "(SELECT * FROM modules WHERE deleted_at IS NULL)", "slug") + """
""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS major, count(*) FILTER (WHERE platform_{m}x) AS supported, "
    f"count(*) FILTER (WHERE NOT platform_{m}x) AS unsupported, "
    f"count(*) FILTER (WHERE platform_{m}x IS NULL) AS unknown FROM pf"
    for m in ("2", "3", "4", "5", "6", "99")
)

MIRROR_MODULES_SQL = REGISTRY_CTES + with_platform_sql("modules", "modules.*") + f"""
SELECT name, owner, version, slug, uri, created_at, updated_at, tasks, plans, homepage_url, project_page,
  issues_url, source, supported, endorsement, module_group, premium, pdk, operatingsystem, release_count,
  downloads, feedback_score, validation_score, releases, {_FLAG_COLUMNS}, superseded_by, deprecated_for,
  deprecated_at, deleted_at, dependencies, license, metadata
FROM pf"""

MIRROR_RELEASES_SQL = REGISTRY_CTES + with_platform_sql("releases", "releases.*") + f"""
SELECT name, owner, version, slug, uri, created_at, updated_at, deleted_at, deleted_for, tasks, plans,
  project_page, issues_url, source, supported, pdk, tags, operatingsystem, downloads, feedback_score,
  validation_score, {_FLAG_COLUMNS}, dependencies, file_uri, file_md5, file_sha256, file_size, license, metadata
FROM pf"""

REGISTRY_RECONCILIATION_SQL = REGISTRY_CTES + """,
owned AS (
  SELECT 'module_count' AS "check", owner, count(*) AS n FROM modules GROUP BY owner
  UNION ALL SELECT 'release_count', owner, count(*) FROM releases GROUP BY owner
),
stated AS (
  SELECT 'module_count' AS "check", username AS owner, module_count AS n FROM authors
  UNION ALL SELECT 'release_count', username, release_count FROM authors
),
given AS (
  SELECT DISTINCT slug || '-' || v AS slug, v
  FROM (SELECT slug, unnest(list_append(releases, version)) AS v FROM modules) WHERE v IS NOT NULL
)
SELECT coalesce(s."check", o."check") AS "check", coalesce(s.owner, o.owner) AS subject,
       CAST(s.n AS VARCHAR) AS stated, CAST(coalesce(o.n, 0) AS VARCHAR) AS found
FROM stated s FULL JOIN owned o ON s."check" = o."check" AND s.owner = o.owner WHERE s.n IS DISTINCT FROM coalesce(o.n, 0)
UNION ALL SELECT 'missing_release', slug, v, NULL FROM given WHERE slug NOT IN (SELECT slug FROM releases)
UNION ALL SELECT 'unlisted_release', slug, NULL, version FROM releases WHERE deleted_at IS NULL AND slug NOT IN (SELECT slug FROM given)
UNION ALL SELECT 'current_version', slug, version, releases[1] FROM modules WHERE version IS DISTINCT FROM releases[1]"""
