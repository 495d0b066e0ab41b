"""Requirements between releases, copies, exposure, reconciliation and forecasts, on small hand-worked tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from regscope.operators import catalog, corpus, forecast, graph, requirements
from regscope.plans import cleaned, ingest, trends
from regscope.plans import corpus as corpus_plans
from regscope.sources.tables import checkpointer

from .compare import assert_same, plans_kept_by
from .conftest import data_root

RELEASES = (
    "slug string, owner string, name string, version string, created_at timestamp_ntz, deleted_at timestamp_ntz, "
    "declared_dependencies array<struct<name:string,version_requirement:string>>"
)


def _day(n):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


def _releases(spark, *rows):
    full = [
        (f"{module}-{version}", *module.split("-"), version, _day(day), _day(day) if gone else None, needs)
        for module, version, day, needs, gone in (r if len(r) == 5 else (*r, False) for r in rows)
    ]
    return spark.createDataFrame(full, RELEASES)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_conflicts_name_the_release_that_would_suit(spark):
    releases = _releases(
        spark,
        ("a-app", "1.0.0", 0, [("b/lib", ">= 2.0.0"), ("b-lib", "< 3.0.0"), ("c-any", None), ("a-app", "9.x"), ("d-odd", "~> 1.0"), (None, "1.x")]),
        ("b-lib", "1.0.0", 0, None), ("b-lib", "2.5.0", 0, []), ("b-lib", "2.6.0", 0, [], True), ("b-lib", "3.0.0", 0, []),
        ("c-any", "0.0.0-rc1", 0, []), ("d-odd", "1.0.0", 0, []), ("d-odd", "x", 0, []),
    )
    modules = spark.createDataFrame(
        [("a-app", "1.0.0"), ("b-lib", "3.0.0"), ("c-any", "0.0.0-rc1"), ("d-odd", "1.0.0"), ("e-gone", None)], "slug string, version string")
    usage = spark.createDataFrame([
        ("r/bad", "a-app", None), ("r/bad", "b-lib", "latest"), ("r/bad", "b-lib", "1.0.0"), ("r/bad", "b-lib", "1.0.0"), ("r/bad", "c-any", None),
        ("r/good", "a-app", "1.0.0"), ("r/good", "b-lib", "2.5.0"), ("r/good", "b-lib", "1.0.0"), ("r/good", "e-gone", None),
        ("r/odd", "a-app", "1.0.0"), ("r/odd", "d-odd", "1.0.0"), ("r/none", "a-app", "7.0.0"), ("r/none", "b-lib", "1.0.0"),
    ], "repo_name string, module string, version string")
    found = requirements.deployment_conflicts(usage, modules, releases, checkpointer(spark))
    assert _rows(found) == [
        ("r/bad", "a-app-1.0.0", "b-lib", ["b-lib-1.0.0", "b-lib-3.0.0"], "b-lib-2.5.0"),
        ("r/odd", "a-app-1.0.0", "d-odd", ["d-odd-1.0.0"], None),
    ]


def test_uptake_judges_each_dependant_by_its_last_release(spark):
    releases = _releases(
        spark,
        ("x-lib", "1.0.0", 0, []), ("x-lib", "2.0.0-rc1", 5, []), ("x-lib", "2.0.0", 10, []), ("x-lib", "1.9.0", 12, []), ("x-lib", "3.0.0", 100, []),
        ("p-slow", "1.0.0", 1, [("x/lib", "< 2.0.0")]), ("p-slow", "1.1.0", 20, [("x/lib", "1.x")]), ("p-slow", "1.2.0", 40, [("x/lib", ">= 1.0.0")]),
        ("q-fast", "1.0.0", 1, [("x-lib", "1.x")]), ("q-fast", "1.0.1", 13, [("x-lib", "< 3.0.0")]),
        ("r-open", "1.0.0", 10, [("x-lib", " ")]), ("s-left", "1.0.0", 1, [("x-lib", "1.x")]), ("s-left", "2.0.0", 9, []),
        ("t-late", "1.0.0", 50, [("x-lib", "1.x")]),
    )
    assert _rows(requirements.major_release_uptake(releases)) == [
        ("s-left-2.0.0", 0, 0, 0, None), ("x-lib-2.0.0", 3, 2, 2, 16.5), ("x-lib-3.0.0", 4, 2, 0, None),
    ]


def test_exposure_follows_chains_and_cycles(spark):
    modules = spark.createDataFrame(
        [("x-a", "x", ["z-c"], None), ("y-b", "y", ["x-a", "x-a"], None), ("z-c", "z", ["y-b"], None), ("z-d", "z", [], None),
         ("w-old", "w", ["x-a"], _day(1))],
        "slug string, owner string, dependencies array<string>, deleted_at timestamp_ntz")
    usage = spark.createDataFrame([("r/1", "z-c"), ("r/2", "x-a"), ("r/2", "x-a"), ("r/3", "w-old"), ("r/4", "z-d")], "repo_name string, module string")
    releases = spark.createDataFrame([("x", _day(1)), ("x", _day(3))], "owner string, created_at timestamp_ntz")
    assert _rows(graph.maintainer_exposure(modules, usage, releases, checkpointer(spark))) == [
        ("x", 1, 2, 2, 2, _day(3)), ("y", 1, 2, 2, 2, None), ("z", 2, 2, 2, 3, None),
    ]


def test_searches_send_no_table_to_every_task(spark):
    modules = spark.createDataFrame(
        [("x-a", "x", ["z-c"], None), ("y-b", "y", ["x-a"], None), ("z-c", "z", ["y-b"], None)],
        "slug string, owner string, dependencies array<string>, deleted_at timestamp_ntz")
    usage, releases = spark.createDataFrame([("r/1", "z-c")], "repo_name string, module string"), modules.select("owner", F.col("deleted_at").alias("created_at"))
    keep, plans = plans_kept_by(checkpointer(spark))
    graph.maintainer_exposure(modules, usage, releases, keep)
    edges = spark.createDataFrame([("a", "b"), ("b", "c")], "src_release string, dst_release string")
    graph.transitive_dependants(edges.select(F.col("src_release").alias("release_slug")), edges, keep)
    assert len(plans) > 5 and not any("Broadcast" in p for p in plans)


def test_copies_are_the_pairs_that_a_full_comparison_finds(spark):
    files = {f"o-m{k}": {f"f{(k * j) % 23}": 1 + (k * j) % 23 * 7 for j in range(1, 9)} for k in range(1, 30)}
    files |= {"a-one": {"p": 60, "q": 40}, "a-two": {"p": 60, "r": 90}, "a-three": {"empty": 0}, "a-four": {"empty": 0}}
    rows = [(m, f, n) for m, has in files.items() for f, n in has.items()] + [("a-one", "p", 60)]
    modules = spark.createDataFrame([(m, _day(k % 5)) for k, m in enumerate(files)], "slug string, created_at timestamp_ntz")
    born = {m: k % 5 for k, m in enumerate(files)}
    for least in (0.5, 0.9):
        got = corpus.copied_modules(spark.createDataFrame(rows, "slug string, digest string, size bigint"), modules, least, checkpointer(spark))
        want = []
        for a in sorted(files):
            for b in sorted(files):
                both, fewer = files[a].keys() & files[b].keys(), min(sum(files[a].values()), sum(files[b].values()))
                both = {f for f in both if files[a][f]}
                if a < b and fewer and sum(files[a][f] for f in both) / fewer >= least:
                    older = None if born[a] == born[b] else min(a, b, key=born.get)
                    want.append((a, b, len(both), sum(files[a][f] for f in both) / fewer, older))
        assert _rows(got) == sorted(want, key=repr) and want


def test_copies_are_told_by_bytes_in_whole_archives(spark):
    source = os.path.join(data_root(), "sf0.01")
    pairs = corpus_plans.copied_modules(spark, source, 0.01)
    slugs = cleaned.modules(spark, source, ["slug"])
    assert pairs.where("share > 1 OR shared_files < 1 OR module_a >= module_b").count() == 0
    assert pairs.join(slugs, F.col("module_a") == F.col("slug")).count() == pairs.count() > 0


def test_reconciliation_matches_reference_sql(spark):
    for source in ("sf0.01", "odd"):
        folder = os.path.join(data_root(), source)
        assert_same(ingest.registry_reconciliation(spark, folder), folder, ingest.REGISTRY_RECONCILIATION_SQL)


def test_reconciliation_of_unknown_owners_and_empty_lists(spark):
    authors = spark.createDataFrame([("a", 2, 0), ("b", 0, 0)], "username string, module_count bigint, release_count bigint")
    modules = spark.createDataFrame(
        [("a-m", "a", None, []), ("c-n", "c", "1.0.0", ["2.0.0", None])], "slug string, owner string, version string, releases array<string>")
    releases = spark.createDataFrame(
        [("c-n-1.0.0", "c", "1.0.0", None), ("a-m-3.0.0", "a", "3.0.0", None), ("a-m-4.0.0", "a", "4.0.0", _day(0))],
        "slug string, owner string, version string, deleted_at timestamp_ntz")
    assert _rows(catalog.registry_reconciliation(authors, modules, releases)) == [
        ("current_version", "c-n", "1.0.0", "2.0.0"), ("missing_release", "c-n-2.0.0", "2.0.0", None),
        ("module_count", "a", "2", "1"), ("module_count", "c", None, "1"),
        ("release_count", "a", "0", "2"), ("release_count", "c", None, "1"), ("unlisted_release", "a-m-3.0.0", None, "3.0.0"),
    ]


def _curve(rows, score):
    """Area under the ROC curve, by comparing all pairs."""
    good, bad = [score(r) for r in rows if r["released"]], [score(r) for r in rows if not r["released"]]
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_forecast_ranks_as_well_as_idle_time_and_is_calibrated(spark):
    rows = trends.release_forecast(spark, os.path.join(data_root(), "sf0.1")).collect()
    assert len(rows) >= 500
    assert _curve(rows, lambda r: r["probability"]) >= _curve(rows, lambda r: -r["idle_days"]) - 0.01
    assert abs(sum(r["probability"] - r["released"] for r in rows) / len(rows)) < 0.1


def test_forecast_learns_nothing_from_later_releases(spark):
    rows = [(f"o{k}", _day(d)) for k in range(40) for d in range(k * 7, 1500, 50 + 40 * (k % 9))]
    releases = spark.createDataFrame(rows, "owner string, created_at timestamp_ntz")
    as_of = _day(900).date()
    whole = {r["owner"]: r for r in forecast.release_forecast(releases, as_of).collect()}
    early = {r["owner"]: r for r in forecast.release_forecast(releases.where(F.to_date("created_at") <= F.lit(as_of)), as_of).collect()}
    assert whole.keys() == early.keys() and all(abs(whole[o]["probability"] - early[o]["probability"]) < 1e-6 for o in whole)
    assert all(r["released"] is None for r in early.values()) and any(r["released"] for r in whole.values())
    assert forecast.release_forecast(releases.limit(0)).collect() == []
    assert [r["probability"] for r in forecast.release_forecast(releases.where("owner = 'o1'"), _day(10).date()).collect()] == [0.5]
