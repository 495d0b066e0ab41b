"""The dependency graph among current releases.

Nodes are current releases, named by the ``name`` in their metadata. An edge
runs from a release to the release its declared dependency names. Only the
in-degree side of the graph is reported: how many releases depend on each,
directly or through a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import first_slash_to_dash
from ..functions.versions import admits, parse_range, version_rank


def graph_nodes(current: DataFrame) -> DataFrame:
    """Current releases with their metadata name and declared dependencies."""
    return current.select(
        "release_slug", "owner", "version", F.col("declared_name").alias("name"),
        F.col("declared_dependencies").alias("deps"),
    )

EDGE_COLUMNS = ["src_release", "src_name", "dst_release", "dst_name"]


def dependency_targets(nodes: DataFrame) -> DataFrame:
    """Per metadata name, the release that receives its edges: the smallest
    release_slug among releases sharing the name (an aggregate, not a window,
    so duplicates combine before the shuffle)."""
    return (
        nodes.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("release_slug").alias("dst_release"))
    )


def dependency_edges(nodes: DataFrame) -> DataFrame:
    """One row per (source release, declared dependency that names a node).

    Dependency names have their first ``/`` made ``-`` and are compared
    exactly; entries without a name give no edge; repeats and self edges
    are kept.
    """
    targets = dependency_targets(nodes).withColumnRenamed("name", "dst_name")
    return _declared(nodes).join(targets, "dst_name").select(*EDGE_COLUMNS)


def _declared(nodes: DataFrame) -> DataFrame:
    """Every dependency entry with a name, that name normalised."""
    entries = nodes.select(
        F.col("release_slug").alias("src_release"), F.col("name").alias("src_name"), F.explode("deps").alias("dep"),
    ).where(F.col("dep.name").isNotNull())
    return entries.withColumn("dst_name", first_slash_to_dash(F.col("dep.name")))


def dependency_version_drift(nodes: DataFrame) -> DataFrame:
    """Every dependency edge with the range its entry declares, and whether that
    range admits the current version of the dependency; NULL where either cannot be read."""
    targets = nodes.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("dst_name")).agg(
        F.min("release_slug").alias("dst_release"), F.min_by("version", "release_slug").alias("current_version"),
    )
    edges = _declared(nodes).join(targets, "dst_name").select(
        *EDGE_COLUMNS, F.col("dep.version_requirement").alias("declared_range"), "current_version",
    )
    judged = edges.withColumn("_range", parse_range(F.col("declared_range"))).withColumn(
        "_version", version_rank(F.col("current_version"))
    )
    return judged.select(
        *edges.columns, F.when(F.col("_version").isNotNull(), admits(F.col("_range"), F.col("_version"))).alias("admitted"),
    )


def module_dependants(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """In-degree and sorted dependant names for every node, zeros included.

    Edges are first combined to (target, name, count), so a heavily used
    target ships one row per distinct dependant name, not one per edge.
    """
    pairs = edges.groupBy("dst_release", "src_name").agg(F.count(F.lit(1)).alias("n"))
    per_dst = pairs.groupBy("dst_release").agg(
        F.sum("n").alias("dependants"),
        F.sort_array(F.collect_list(F.struct("src_name", "n"))).alias("_names"),
    )
    names = F.flatten(F.transform("_names", lambda s: F.array_repeat(s["src_name"], s["n"].cast("int"))))
    joined = nodes.join(per_dst.withColumnRenamed("dst_release", "release_slug"), "release_slug", "left")
    return joined.select(
        "release_slug", "name", "owner",
        F.coalesce("dependants", F.lit(0)).cast("bigint").alias("dependants"),
        F.coalesce(names, F.array().cast("array<string>")).alias("dependant_names"),
    )


def author_dependants(authors: DataFrame, dependants: DataFrame) -> DataFrame:
    """Per publishing author, the mean in-degree over their depended-upon
    current releases; 0.0 when none has a dependant."""
    per_owner = (
        dependants.where(F.col("dependants") > 0)
        .groupBy("owner")
        .agg(F.avg("dependants").alias("avg"))
    )
    publishing = authors.where(F.col("module_count") != 0)
    joined = publishing.join(per_owner.withColumnRenamed("owner", "username"), "username", "left")
    return joined.select(
        "username", "display_name",
        F.coalesce("avg", F.lit(0.0)).cast("double").alias("average_dependants"),
        "module_count", "release_count",
    )


def transitive_dependants(nodes: DataFrame, edges: DataFrame, checkpoint) -> DataFrame:
    """Direct and transitive dependants of every node, with the depth.

    Breadth-first search from every node at once over distinct
    (target, source) pairs: level d holds the pairs whose shortest path has
    d edges, found by extending level d-1 by one edge and removing pairs
    already known. The edge list and each level are checkpointed
    (``checkpoint(df) -> df``), so no level recomputes the graph and the
    lineage stays short however deep it is; the loop stops when a level is
    empty, which a finite graph guarantees. The joins are merges, so that no
    level sends one side through the driver.
    """
    e = checkpoint(
        edges.select(F.col("src_release").alias("src"), F.col("dst_release").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    frontier = e.select(F.col("dst").alias("target"), F.col("src").alias("source"), F.lit(1).alias("d"))
    levels = [frontier]
    level = 1
    while True:
        level += 1
        known = levels[0]
        for previous in levels[1:]:
            known = known.unionByName(previous)
        step = checkpoint(
            frontier.join(e.hint("merge"), frontier["source"] == e["dst"])
            .select("target", F.col("src").alias("source"))
            .where(F.col("source") != F.col("target"))
            .distinct()
            .join(known.select("target", "source").hint("merge"), ["target", "source"], "left_anti")
            .withColumn("d", F.lit(level))
        )
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
    known = levels[0]
    for previous in levels[1:]:
        known = known.unionByName(previous)
    per_target = known.groupBy("target").agg(
        F.count_if(F.col("d") == 1).alias("direct"),
        F.count(F.lit(1)).alias("reach"),
        F.max("d").cast("bigint").alias("depth"),
    )
    return nodes.select("release_slug").join(
        per_target.withColumnRenamed("target", "release_slug"), "release_slug", "left"
    ).select(
        "release_slug",
        F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"),
        F.coalesce("reach", F.lit(0)).cast("bigint").alias("reach"),
        "depth",
    )


def maintainer_exposure(modules: DataFrame, usage: DataFrame, releases: DataFrame, checkpoint) -> DataFrame:
    """Per owner of live modules, whose modules and which repositories rely on them.

    A search by steps from all owners at once: each step adds the live modules that
    list a module met last and are new to the owner, so cycles end it as well. The
    joins are merges: else every step would send one side to the driver and on to all tasks.
    """
    live = checkpoint(modules.where("deleted_at IS NULL").select("slug", "owner", F.array_distinct("dependencies").alias("needs")))
    needs = checkpoint(live.select(F.col("slug").alias("user"), F.explode("needs").alias("slug")))
    met = last = live.select(F.col("owner").alias("root"), "slug")
    while True:
        users = last.join(needs.hint("merge"), "slug").select("root", F.col("user").alias("slug")).distinct()
        last = checkpoint(users.join(met.hint("merge"), ["root", "slug"], "left_anti"))
        if last.isEmpty():
            break
        met = met.unionByName(last)
    others = F.when(F.col("owner") != F.col("root"), F.col("owner"))
    hit = met.join(live.select("slug", "owner").hint("merge"), "slug").groupBy("root").agg(
        F.count_if(others.isNull()).alias("modules"), F.count(others).alias("dependants"), F.countDistinct(others).alias("owners_hit"),
    )
    deployed = usage.select("repo_name", F.col("module").alias("slug")).distinct()
    repos = met.join(deployed.hint("merge"), "slug").groupBy("root").agg(F.countDistinct("repo_name").alias("repos"))
    newest = releases.groupBy(F.col("owner").alias("root")).agg(F.max("created_at").alias("last_release"))
    return hit.join(repos, "root", "left").join(newest, "root", "left").select(
        F.col("root").alias("owner"), "modules", "dependants", "owners_hit",
        F.coalesce("repos", F.lit(0)).cast("bigint").alias("repos"), "last_release",
    )
