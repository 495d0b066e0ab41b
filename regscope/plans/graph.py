"""Dependency graph queries over community current releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..defaults import CODE_HOST, EXCLUDED_OWNERS, TOP_K
from ..operators import graph as g
from ..operators.community import top_k
from ..operators.histogram import histogram
from ..sources.tables import checkpointer
from . import cleaned
from .deployment import deployment_usage
from .registry import Registry
from .registry_sql import REGISTRY_CTES, histogram_sql, top_sql


def _nodes(reg: Registry) -> DataFrame:
    return g.graph_nodes(reg.current(["owner", "version", "declared_name", "declared_dependencies"]))


def dependency_edges(spark: SparkSession, source_dir: str, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """One edge per declared dependency that names a current release."""
    return g.dependency_edges(_nodes(Registry(spark, source_dir, excluded)))


def dependency_version_drift(spark: SparkSession, source_dir: str, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """Whether each declared dependency range still admits the dependency's current version."""
    return g.dependency_version_drift(_nodes(Registry(spark, source_dir, excluded)))


def maintainer_exposure(spark: SparkSession, source_dir: str, code_host: str = CODE_HOST) -> DataFrame:
    """Whose modules and which repositories would suffer if an author's modules broke or vanished."""
    return g.maintainer_exposure(
        cleaned.modules(spark, source_dir, ["slug", "owner", "dependencies", "deleted_at"]),
        deployment_usage(spark, source_dir, code_host), cleaned.releases(spark, source_dir, ["owner", "created_at"]),
        checkpointer(spark),
    )


def _dependants(reg: Registry) -> DataFrame:
    nodes = _nodes(reg)
    return g.module_dependants(nodes, g.dependency_edges(nodes))


def module_dependants(spark, source_dir, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """In-degree and dependant names of every current release."""
    return _dependants(Registry(spark, source_dir, excluded))


def _author_dependants(reg: Registry) -> DataFrame:
    authors = reg.authors(["username", "display_name", "module_count", "release_count"])
    return g.author_dependants(authors, _dependants(reg))


def author_dependants(spark, source_dir, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """Mean dependants over each author's depended-upon current releases."""
    return _author_dependants(Registry(spark, source_dir, excluded))


def top_modules_by_dependants(spark, source_dir, excluded=EXCLUDED_OWNERS, k=TOP_K) -> DataFrame:
    """The k current releases with the most dependants."""
    deps = _dependants(Registry(spark, source_dir, excluded))
    return top_k(
        deps, [F.col("dependants").desc(), F.col("release_slug").asc()], k,
        ["release_slug", "name", "dependants"],
    )


def _top_connected(reg: Registry, k: int) -> DataFrame:
    ad = _author_dependants(reg)
    return top_k(
        ad, [F.col("average_dependants").desc(), F.col("username").asc()], k,
        [
            "username", "display_name", "average_dependants",
            F.floor("average_dependants").cast("bigint").alias("shown_average"),
            "module_count", "release_count",
        ],
    )


def top_connected_authors(spark, source_dir, excluded=EXCLUDED_OWNERS, k=TOP_K) -> DataFrame:
    """The k authors whose depended-upon modules have the most dependants."""
    return _top_connected(Registry(spark, source_dir, excluded), k)


def hist_low_dependants(spark, source_dir, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """Dependant counts between 2 and 10 inclusive, width 1."""
    deps = _dependants(Registry(spark, source_dir, excluded))
    return histogram(deps.where(F.col("dependants").between(2, 10)), "dependants", 1)


def hist_high_dependants(spark, source_dir, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """Dependant counts above 10, width 10."""
    deps = _dependants(Registry(spark, source_dir, excluded))
    return histogram(deps.where(F.col("dependants") > 10), "dependants", 10)


def hist_author_dependants(spark, source_dir, excluded=EXCLUDED_OWNERS, k=TOP_K) -> DataFrame:
    """Truncated average dependants of the top connected authors, width 5."""
    return histogram(_top_connected(Registry(spark, source_dir, excluded), k), "shown_average", 5)


def transitive_dependants(spark, source_dir, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """Direct and transitive dependants and depth of every current release."""
    reg = Registry(spark, source_dir, excluded)
    nodes = _nodes(reg)
    return g.transitive_dependants(nodes, g.dependency_edges(nodes), checkpointer(spark))


# ---------------------------------------------------------- reference SQL
# DuckDB restatements of the queries above, used by the test suite.


DEPENDENCY_EDGES_SQL = REGISTRY_CTES + "\nSELECT * FROM graph_edges"
MODULE_DEPENDANTS_SQL = REGISTRY_CTES + "\nSELECT * FROM module_deps"
AUTHOR_DEPENDANTS_SQL = REGISTRY_CTES + "\nSELECT * FROM author_deps"
TOP_MODULES_BY_DEPENDANTS_SQL = REGISTRY_CTES + top_sql(
    "module_deps", "dependants DESC, release_slug", "release_slug, name, dependants")
TOP_CONNECTED_AUTHORS_SQL = REGISTRY_CTES + "\nSELECT * FROM top_connected"
HIST_LOW_DEPENDANTS_SQL = REGISTRY_CTES + histogram_sql(
    "module_deps", "dependants", 1, "dependants BETWEEN 2 AND 10")
HIST_HIGH_DEPENDANTS_SQL = REGISTRY_CTES + histogram_sql("module_deps", "dependants", 10, "dependants > 10")
HIST_AUTHOR_DEPENDANTS_SQL = REGISTRY_CTES + histogram_sql("top_connected", "shown_average", 5)
