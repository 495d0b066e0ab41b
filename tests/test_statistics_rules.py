"""Statistics operators on small hand-built tables, boundaries included."""

import datetime as dt

from pyspark.sql import functions as F

from regscope.operators import community as comm
from regscope.operators import graph as g
from regscope.operators.histogram import histogram

AS_OF = dt.date(2020, 1, 1)


def _ts(days_ago):
    return dt.datetime.combine(AS_OF - dt.timedelta(days=days_ago), dt.time(12, 0))


def _as_of():
    return F.lit(AS_OF)


def test_module_impact_truncates_before_multiplying(spark):
    authors = spark.createDataFrame(
        [("a", "A", 3), ("b", "B", 2), ("c", "C", 0)], "username string, display_name string, module_count bigint"
    )
    current = spark.createDataFrame(
        [("a", _ts(1), 90), ("a", _ts(2), 85), ("a", _ts(3), None), ("c", _ts(1), 50)],
        "owner string, created_at timestamp_ntz, validation_score bigint",
    )
    rows = {r["username"]: r for r in comm.author_module_impact(authors, current, _as_of()).collect()}
    assert (rows["a"]["average"], rows["a"]["impact"]) == (87, 261)
    assert (rows["b"]["average"], rows["b"]["impact"], rows["b"]["newest_release"]) == (0, 0, None)
    assert "c" not in rows


def test_age_boundaries(spark):
    modules = spark.createDataFrame([("m",)], "slug string")
    current = spark.createDataFrame([(_ts(d),) for d in (364, 365, 366)], "created_at timestamp_ntz")
    impact = spark.createDataFrame([], "average bigint, newest_release timestamp_ntz, oldest_release timestamp_ntz")
    r = comm.module_summary(modules, current, impact, _as_of()).first()
    assert (r["under_1_year"], r["over_1_year"]) == (1, 1)


def test_faded_thresholds(spark):
    rows = [(f"u{o}_{n}", "x", 1, 1, 0, 0, None, None, o + n, o, n) for o, n in ((25, 0), (26, 0), (50, 1), (51, 1))]
    impact = spark.createDataFrame(
        rows,
        "username string, display_name string, module_count bigint, release_count bigint, average bigint, "
        "impact bigint, newest_release timestamp_ntz, oldest_release timestamp_ntz, releases bigint, "
        "old_releases bigint, new_releases bigint",
    )
    assert sorted(r["username"] for r in comm.faded_authors(impact).collect()) == ["u26_0", "u51_1"]


def test_old_and_new_age_limits(spark):
    rel = spark.createDataFrame([("a", _ts(d), 1) for d in (547, 548, 730, 731)],
                                "owner string, created_at timestamp_ntz, validation_score bigint")
    r = comm.release_stats(rel, _as_of()).first()
    assert (r["new_releases"], r["old_releases"]) == (1, 1)


def test_faded_series(spark):
    faded = spark.createDataFrame([("a", "A", 60, 0)], "username string, display_name string, old_releases bigint, new_releases bigint")
    rel = spark.createDataFrame([("a", _ts(3 * 365 + 10))] * 60 + [("a", _ts(5))], "owner string, created_at timestamp_ntz")
    r = comm.faded_annual_releases(faded, rel, _as_of()).collect()
    assert [(x["username"], x["annual_releases"]) for x in r] == [("a", [60, 0, 0])]
    empty = faded.where("false")
    assert comm.faded_annual_releases(empty, rel, _as_of()).count() == 0


def test_histogram_clamps_width_and_fills_gaps(spark):
    df = spark.createDataFrame([(10.0,), (14.0,), (None,)], "x double")
    assert [tuple(r) for r in histogram(df, "x", 5).collect()] == [(10.0, 1), (12.0, 0), (14.0, 1)]
    assert histogram(df.where("false"), "x", 5).count() == 0


def test_histogram_counts_sum_to_values(spark):
    df = spark.range(0, 997).select((F.col("id") * 7 % 113).cast("double").alias("x"))
    assert sum(r["count"] for r in histogram(df, "x", 10).collect()) == 997


def _nodes(spark, rows):
    return spark.createDataFrame(rows, "release_slug string, owner string, name string, deps array<struct<name:string>>")


def test_edges_normalise_only_dependency_names(spark):
    nodes = _nodes(spark, [
        ("s-1", "o", "s", [("a/b",), (None,), ("a/b",)]),
        ("t-1", "o", "a-b", []),
        ("u-1", "o", "a/b", []),
    ])
    edges = g.dependency_edges(nodes).collect()
    assert sorted((e["src_release"], e["dst_release"]) for e in edges) == [("s-1", "t-1"), ("s-1", "t-1")]


def test_first_release_of_a_shared_name_receives_edges(spark):
    nodes = _nodes(spark, [("x-2", "o", "x", []), ("x-1", "o", "x", []), ("s-1", "o", "s", [("x",)])])
    assert [e["dst_release"] for e in g.dependency_edges(nodes).collect()] == ["x-1"]


def test_in_degrees_sum_to_edges(spark):
    nodes = _nodes(spark, [("a-1", "o", "a", [("b",), ("c",)]), ("b-1", "o", "b", [("c",)]), ("c-1", "p", "c", [])])
    edges = g.dependency_edges(nodes)
    deps = g.module_dependants(nodes, edges).collect()
    assert sum(r["dependants"] for r in deps) == edges.count() == 3
    assert {r["release_slug"]: r["dependant_names"] for r in deps}["c-1"] == ["a", "b"]


def test_author_dependants_mean_over_depended_modules(spark):
    authors = spark.createDataFrame([("o", "O", 3, 5)], "username string, display_name string, module_count bigint, release_count bigint")
    deps = spark.createDataFrame([("x", "n", "o", 0, []), ("y", "n", "o", 3, []), ("z", "n", "o", 4, [])],
                                 "release_slug string, name string, owner string, dependants bigint, dependant_names array<string>")
    assert g.author_dependants(authors, deps).first()["average_dependants"] == 3.5


def test_transitive_matches_breadth_first_search(spark):
    import random

    rnd = random.Random(7)
    names = [f"m{i}" for i in range(30)]
    rows = []
    for n in names:
        deps = [(rnd.choice(names),) for _ in range(rnd.randint(0, 3))]
        rows.append((n + "-1", "o", n, deps))
    nodes = _nodes(spark, rows)
    edges = g.dependency_edges(nodes)
    got = {r["release_slug"]: (r["direct"], r["reach"], r["depth"])
           for r in g.transitive_dependants(nodes, edges, lambda df: df.checkpoint(eager=True)).collect()}
    incoming = {}
    for e in edges.collect():
        if e["src_release"] != e["dst_release"]:
            incoming.setdefault(e["dst_release"], set()).add(e["src_release"])
    for node in got:
        dist, frontier, d = {}, {node}, 0
        while frontier:
            d += 1
            nxt = set()
            for x in frontier:
                for y in incoming.get(x, ()):
                    if y != node and y not in dist:
                        dist[y] = d
                        nxt.add(y)
            frontier = nxt
        want = (len(incoming.get(node, ())), len(dist), max(dist.values()) if dist else None)
        assert got[node] == want, node
