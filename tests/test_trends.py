"""Change over time, version ranks and use of modules together, on small hand-worked tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from regscope.functions.versions import admits, parse_range, version_rank
from regscope.operators import deployment as dep
from regscope.operators import graph, trends
from regscope.plans import cleaned, community
from regscope.plans.deployment import module_scorecard

from .compare import plans_kept_by
from .conftest import data_root

TODAY = dt.date(2024, 6, 1)


def _releases(spark, rows):
    return spark.createDataFrame(
        [(o, n, dt.datetime.combine(d, dt.time(12))) for o, n, d in rows], "owner string, name string, created_at timestamp_ntz"
    )


def test_versions_rank_as_semantic_versioning(spark):
    ranked = ["1.0.0-alpha", "1.0.0-alpha.1", "1.0.0-alpha.beta", "1.0.0-beta.2", "1.0.0-beta.11", "1.0.0-rc1", "1.0.0", "1.9.0", "1.10.0"]
    df = spark.createDataFrame([(v,) for v in [*reversed(ranked), "1.0", "x", "01.0.0", None]], "v string")
    rows = df.select("v", version_rank(F.col("v")).alias("r")).where("r IS NOT NULL").orderBy("r").collect()
    assert [r["v"] for r in rows] == ranked


def test_ranges_judge_pre_releases_by_rank(spark):
    cases = [
        (">= 1.0.0 < 2.0.0", "2.1.0", False), (">= 1.0.0", "2.1.0", True), ("2.x", "2.1.0", True), ("banana", "2.1.0", None),
        (">= 2.0.0", "2.0.0-rc1", False), ("< 2.0.0", "2.0.0-rc1", True), ("<= 1.2.3", "1.2.4-rc1", False),
        ("> 1.2.3", "1.2.4-rc1", True), (">= 2.0.0-rc2", "2.0.0-rc1", False), ("2.0.0-rc1", "2.0.0-rc1", True),
    ]
    df = spark.createDataFrame(cases, "r string, v string, want boolean")
    df = df.withColumn("p", parse_range(F.col("r"))).withColumn("k", version_rank(F.col("v")))
    assert [r["got"] for r in df.select(admits(F.col("p"), F.col("k")).alias("got")).collect()] == [c[2] for c in cases]


def test_each_entry_is_judged_by_its_own_range(spark):
    nodes = spark.createDataFrame(
        [("s-1", "o", "s", "1.0.0", [("t", "< 2.0.0"), ("t", ">= 1.0.0"), ("t", None), (None, "1.x"), ("gone", "1.x")]),
         ("t-1", "o", "t", "2.1.0", []), ("t-2", "o", "t", "9.0.0", [("s", "1.x")])],
        "release_slug string, owner string, name string, version string, deps array<struct<name:string,version_requirement:string>>",
    )
    drift = [tuple(r)[2:] for r in graph.dependency_version_drift(nodes).collect()]
    assert sorted(drift, key=repr) == sorted([
        ("t-1", "t", "< 2.0.0", "2.1.0", False), ("t-1", "t", ">= 1.0.0", "2.1.0", True), ("t-1", "t", None, "2.1.0", None),
        ("s-1", "s", "1.x", "1.0.0", True),
    ], key=repr)


def test_release_cadence(spark):
    ago = [("a", "m", TODAY - dt.timedelta(days=d)) for d in (800, 42, 12, 11, 1)]
    twice = [("b", "m", TODAY)] * 2
    authors = spark.createDataFrame(
        [("a", "A", 1), ("b", "B", 1), ("c", "C", 2), ("d", "D", 0)], "username string, display_name string, module_count bigint")
    rows = trends.release_cadence(authors, _releases(spark, ago + twice), F.lit(TODAY)).collect()
    assert {tuple(r) for r in rows} == {("a", "A", 5, 4, 10.0), ("b", "B", 2, 2, 0.0), ("c", "C", 0, 0, None)}


def test_author_retention(spark):
    rows = [("a", "m", dt.date(2019, 1, 5)), ("b", "m", dt.date(2019, 3, 5)), ("a", "m", dt.date(2021, 1, 5))]
    got = sorted(tuple(r) for r in trends.author_retention(_releases(spark, rows)).collect())
    assert got == [(2019, 2019, 2, 2, 1.0), (2019, 2020, 2, 0, 0.0), (2019, 2021, 2, 1, 0.5)]
    assert trends.author_retention(_releases(spark, rows).where("false")).count() == 0


def test_registry_growth_counts_quiet_months(spark):
    rows = [("a", "m", dt.date(2020, 1, 31)), ("a", "m", dt.date(2020, 3, 1)), ("b", "m", dt.date(2020, 3, 2)), ("a", "n", dt.date(2020, 3, 2))]
    got = sorted(tuple(r) for r in trends.registry_growth(_releases(spark, rows)).collect())
    assert got == [(dt.date(2020, 1, 1), 1, 1, 1, 1, 1), (dt.date(2020, 2, 1), 0, 0, 0, 0, 1), (dt.date(2020, 3, 1), 3, 2, 1, 2, 3)]
    assert trends.registry_growth(_releases(spark, rows).where("false")).count() == 0


def test_support_drops(spark):
    flags = ", ".join(f"platform_{m}x boolean" for m in trends.PLATFORM_MAJORS)
    four_five, five = (False, False, True, True, False), (False, False, False, True, False)
    rows = [
        ("o-m-1.4.0", "o", "m", "1.4.0", ["Debian", "AIX", None], ">= 4", *four_five),
        ("o-m-1.5.0", "o", "m", "1.5.0", ["Debian"], ">= 4", *four_five),
        ("o-m-1.10.0", "o", "m", "1.10.0", ["Debian"], "~> 5", *five),
        ("o-m-2.0.0-rc1", "o", "m", "2.0.0-rc1", ["Debian"], ">= 4", *four_five),
        ("o-m-2.0.0", "o", "m", "2.0.0", [], ">= 5", *five), ("o-m-odd", "o", "m", "odd", [], None, *five),
    ]
    df = spark.createDataFrame(rows, "slug string, owner string, name string, version string, operatingsystem array<string>, "
                                     f"platform_range string, {flags}")
    assert sorted(tuple(r) for r in trends.support_drops(df).collect()) == [
        ("o-m-1.5.0", "o-m-1.4.0", ["AIX"], [], False), ("o-m-2.0.0", "o-m-2.0.0-rc1", ["Debian"], ["4"], False),
    ]


def _usage(spark, rows):
    return spark.createDataFrame([(*r, "forge") for r in rows], "repo_name string, module string, version string, type string")


def test_modules_deployed_together(spark):
    usage = _usage(spark, [("r1", "x", None), ("r1", "x", "1"), ("r1", "y", None), ("r2", "x", None), ("r2", "y", None), ("r3", "x", None), ("r3", "no", None)])
    slugs = spark.createDataFrame([("x",), ("y",)], "slug string")
    (row,) = dep.co_deployed_modules(usage, slugs).collect()
    assert tuple(row)[:5] == ("x", "y", 2, 3, 2) and round(row["jaccard"], 3) == 0.667


def test_version_lag(spark):
    usage = _usage(spark, [("r", "m", "2.0.0"), ("r", "m", "1.0.0"), ("r", "m", "9.9.9"), ("r", "m", None), ("r", "n", "latest")])
    modules = spark.createDataFrame([("m", ["2.0.0", "1.1.0", "1.0.0"]), ("n", [])], "slug string, releases array<string>")
    rows = {tuple(r) for r in dep.deployment_version_lag(usage, modules).collect()}
    assert rows == {("m", 4, 1, 1, 1, 1, 1.0), ("n", 1, 1, 0, 0, 0, None)}


def test_undeclared_dependencies_follow_chains_and_cycles(spark):
    modules = spark.createDataFrame([("a-x", ["b-y"]), ("b-y", ["c-z", "a-x"])], "slug string, dependencies array<string>")
    found = dep.undeclared_dependencies(_usage(spark, [("r", "a-x", None)]), modules, lambda df: df.checkpoint())
    assert {tuple(r) for r in found.collect()} == {("r", "b-y", 1, 1, True), ("r", "c-z", 2, 0, False)}


def test_search_for_undeclared_dependencies_sends_no_table_to_every_task(spark):
    modules = spark.createDataFrame([("a-x", ["b-y"]), ("b-y", ["c-z", "a-x"])], "slug string, dependencies array<string>")
    keep, plans = plans_kept_by(lambda df: df.checkpoint())
    dep.undeclared_dependencies(_usage(spark, [("r", "a-x", None)]), modules, keep)
    assert len(plans) > 3 and not any("Broadcast" in p for p in plans)


def test_scorecard_has_every_live_module(spark):
    source = os.path.join(data_root(), "sf0.001")
    cards = module_scorecard(spark, source)
    live = cleaned.modules(spark, source, ["slug", "deleted_at"]).where("deleted_at IS NULL")
    assert cards.select("slug").exceptAll(live.select("slug")).count() == 0 and cards.count() == live.count()
    assert cards.where("last_release IS NOT NULL").count() > 0 and cards.where("deployments > 0").count() > 0


def test_statistics_read_only_the_columns_they_need(spark):
    plan = community.author_cohorts(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and "ReadSchema: struct<owner:string>" in plan
