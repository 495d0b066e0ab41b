"""Deployment usage queries: dependency files -> declared modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..defaults import CODE_HOST
from ..operators import catalog
from ..operators import deployment as dep
from ..operators import requirements
from ..operators.clean import validations_table
from ..session import default_warehouse
from ..sources import raw
from ..sources.keyed import KeyedTable, replace_by_key
from ..sources.tables import checkpointer
from . import cleaned


def _files(spark, source_dir) -> DataFrame:
    return dep.depfiles(raw.read_depfile_paths(spark, source_dir), raw.read_depfile_texts(spark, source_dir))


def _modules(spark, source_dir, columns) -> DataFrame:
    return cleaned.modules(spark, source_dir, columns)


def _index(spark, source_dir, code_host) -> DataFrame:
    return catalog.source_url_index(_modules(spark, source_dir, ["slug", "source"]), code_host)


def extract_module_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declaration of every dependency file, classified by source type."""
    return dep.extract_module_refs(_files(spark, source_dir))


def usage_of(spark, source_dir, files: DataFrame, code_host: str = CODE_HOST) -> DataFrame:
    """Usage rows for the given files."""
    return dep.deployment_usage(dep.extract_module_refs(files), _index(spark, source_dir, code_host), code_host)


def deployment_usage(spark, source_dir, code_host: str = CODE_HOST) -> DataFrame:
    """Every declaration of every non-boxen file, short names resolved."""
    return usage_of(spark, source_dir, _files(spark, source_dir), code_host)


def usage_table(spark, source_dir, warehouse: str | None = None) -> KeyedTable:
    """The deployment-usage table that refreshes keep in the warehouse."""
    path = f"{(warehouse or default_warehouse(spark, source_dir)).rstrip('/')}/deployment_usage"
    required = dep.USAGE_SCHEMA
    for column in ("repo_name", "module", "type"):
        required = required.replace(f"{column} string", f"{column} string NOT NULL")
    return KeyedTable(spark, path, required, "repo_name")


def pending_depfiles(spark, source_dir, usage: DataFrame | None = None) -> DataFrame:
    """Files whose usage ``usage`` (default: the table in the warehouse) lacks."""
    if usage is None:
        usage = usage_table(spark, source_dir).read()
    return dep.pending_depfiles(_files(spark, source_dir), usage)


@cleaned.saves_unless_dry
def mirror_deployment_usage(spark, source_dir, warehouse: str | None = None, dry_run: bool = False,
                            code_host: str = CODE_HOST) -> DataFrame:
    """Incrementally refresh the usage table in the warehouse.

    Every repository with a pending file has all its rows replaced, once,
    by the usage of all its files; other repositories keep theirs. Returns
    the table after the run (the would-be table in a dry run).
    """
    table = usage_table(spark, source_dir, warehouse)
    if not dry_run:
        table.create()
    usage = table.read()
    files = _files(spark, source_dir)
    affected = dep.pending_depfiles(files, usage).select("repo_name").distinct()
    fresh = usage_of(spark, source_dir, files.join(affected, "repo_name", "left_semi"), code_host)
    if dry_run:
        return replace_by_key(usage, fresh, affected, "repo_name")
    table.replace(affected, fresh)
    return table.read()


def deployment_popularity(spark, source_dir, code_host: str = CODE_HOST) -> DataFrame:
    """Modules ranked by how many repositories declare them."""
    usage = deployment_usage(spark, source_dir, code_host)
    return dep.deployment_popularity(usage, _modules(spark, source_dir, ["slug"]))


def deprecated_in_use(spark, source_dir, code_host: str = CODE_HOST) -> DataFrame:
    """Repositories still deploying deprecated modules."""
    usage = deployment_usage(spark, source_dir, code_host)
    mods = _modules(spark, source_dir, ["slug", "deprecated_at", "deprecated_for", "superseded_by"])
    return dep.deprecated_in_use(usage, mods)


def orphan_declarations(spark, source_dir, code_host: str = CODE_HOST) -> DataFrame:
    """Registry-type declarations that name no registered module."""
    usage = deployment_usage(spark, source_dir, code_host)
    return dep.orphan_declarations(usage, _modules(spark, source_dir, ["slug"]))


def co_deployed_modules(spark, source_dir, code_host: str = CODE_HOST) -> DataFrame:
    """Registered modules that public repositories deploy together."""
    return dep.co_deployed_modules(deployment_usage(spark, source_dir, code_host), _modules(spark, source_dir, ["slug"]))


def deployment_version_lag(spark, source_dir, code_host: str = CODE_HOST) -> DataFrame:
    """How far behind the newest release public repositories pin each module."""
    usage = deployment_usage(spark, source_dir, code_host)
    return dep.deployment_version_lag(usage, _modules(spark, source_dir, ["slug", "releases"]))


def undeclared_dependencies(spark, source_dir, code_host: str = CODE_HOST) -> DataFrame:
    """Modules that repositories need but do not declare, so that their deployments would break."""
    usage = deployment_usage(spark, source_dir, code_host)
    return dep.undeclared_dependencies(usage, _modules(spark, source_dir, ["slug", "dependencies"]), checkpointer(spark))


def deployment_conflicts(spark, source_dir, code_host: str = CODE_HOST) -> DataFrame:
    """Releases that repositories deploy together although their declared ranges exclude each other."""
    releases = cleaned.releases(spark, source_dir, ["slug", "owner", "name", "version", "deleted_at", "declared_dependencies"])
    return requirements.deployment_conflicts(
        deployment_usage(spark, source_dir, code_host), _modules(spark, source_dir, ["slug", "version"]), releases, checkpointer(spark)
    )


def module_scorecard(spark, source_dir, code_host: str = CODE_HOST) -> DataFrame:
    """Real use against upkeep: one row of facts for every live module."""
    return catalog.module_scorecard(
        _modules(spark, source_dir, ["slug", "owner", "version", "downloads", "deprecated_at", "deleted_at", "source", "dependencies"]),
        cleaned.releases(spark, source_dir, ["slug", "version", "created_at"]),
        validations_table(raw.read_validation_scores(spark, source_dir)),
        deployment_usage(spark, source_dir, code_host), raw.read_repo_stars(spark, source_dir), code_host,
    )


# ---------------------------------------------------------- reference SQL
# The declarations themselves come from the parser; these restate the set
# logic over files in SQL (pending files on a fresh start).

PENDING_DEPFILES_SQL = """
SELECT p.id, p.repo_name, p.path, t.content, t.md5
FROM depfile_paths p JOIN depfile_texts t ON t.id = p.id
WHERE NOT contains(lower(p.repo_name), 'boxen')"""
