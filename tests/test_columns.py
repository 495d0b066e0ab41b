"""Column rules on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from regscope.functions.metadata import with_metadata_columns
from regscope.functions.names import (
    canonical_source_url,
    element_namespace,
    first_slash_to_dash,
    report_date,
    singular_kind,
)
from regscope.functions.timestamps import api_timestamp
from regscope.operators.clean import validations_table


def test_api_timestamp_keeps_wall_clock(spark):
    df = spark.createDataFrame(
        [("2019-12-31 20:30:00 -0800",), ("2019-12-31T20:30:00-08:00",), ("2019-12-31 20:30:00.000 +1300",),
         ("0000-00-00 00:00:00 +0000",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(api_timestamp("t")).collect()]
    want = dt.datetime(2019, 12, 31, 20, 30)
    assert got == [want, want, want, None, None]


def test_metadata_lists(spark):
    rows = [
        ('{"dependencies":[{"name":"a/b"},{"name":"c/d/e"}]}',),
        ('{"dependencies":[{"name":"a/b"},{}]}',),
        ('{"operatingsystem_support":[{"operatingsystem":"Debian"},{}]}',),
        ("{}",),
    ]
    df = spark.createDataFrame(rows, "metadata string")
    out = with_metadata_columns(df, "metadata", ["dependencies", "operatingsystem"]).collect()
    assert out[0]["dependencies"] == ["a-b", "c-d/e"]
    assert out[1]["dependencies"] == []
    assert out[2]["operatingsystem"] == ["Debian", None]
    assert out[3]["dependencies"] == [] and out[3]["operatingsystem"] == []


def _flags(spark, ranges):
    reqs = [
        (None if r is None else '{"requirements":[{"name":"platform","version_requirement":%s}]}' % (
            '"' + r + '"'),)
        for r in ranges
    ]
    df = spark.createDataFrame(reqs, "metadata string")
    cols = ["platform_2x", "platform_3x", "platform_4x", "platform_5x", "platform_6x", "platform_99x"]
    out = with_metadata_columns(df, "metadata", ["platform_range", *cols]).collect()
    return [tuple(r[c] for c in cols) for r in out]


def test_platform_ranges(spark):
    got = _flags(spark, [">= 4.7.0 < 6.1.0", ">= 3.0.0", "3.x", "4.10.0", "banana", None,
                         "5.x || 6.x", "~4.2.0", "^5.1.0", "4.0.0 - 5.2", "*", ">= 4.2", "> 5.x", "<= 3"])
    assert got[0] == (False, False, True, True, False, False)
    assert got[1] == (False, True, True, True, True, True)
    assert got[2] == (False, True, False, False, False, False)
    assert got[3] == (False,) * 6
    assert got[4] == (None,) * 6
    assert got[5] == (None,) * 6
    assert got[6] == (False, False, False, True, True, False)
    assert got[7] == (False,) * 6
    assert got[8] == (False, False, False, True, False, False)
    assert got[9] == (False, False, True, False, False, False)
    assert got[10] == (True,) * 6
    assert got[11] == (False, False, True, True, True, True)
    assert got[12] == (False, False, False, False, True, True)
    assert got[13] == (True, True, False, False, False, False)


def test_validation_pivot_last_entry_wins(spark):
    df = spark.createDataFrame(
        [("acme-web", [("lint", 10), ("total", 80), ("lint", 20)]), ("acme-db", None), ("acme-db ", [])],
        "slug string, scores array<struct<name:string,score:bigint>>",
    )
    rows = {r["name"]: r for r in validations_table(df).collect()}
    assert (rows["acme-web"]["total"], rows["acme-web"]["lint"]) == (80, 20)
    assert rows["acme-web"]["parser"] is None and rows["acme-web"]["metadata"] is None
    assert rows["acme-db"]["total"] is None and "acme-db " in rows


def test_name_rules(spark):
    df = spark.createDataFrame(
        [("owner/name/x", "git@githost.example:acme/cache.git", "classes", "mysql::server", "web")],
        "n string, u string, k string, e string, s string",
    )
    r = df.select(
        first_slash_to_dash("n"), canonical_source_url("u", "githost.example"), singular_kind("k"),
        singular_kind(F.lit("types")), element_namespace("e", "s"),
        element_namespace(F.lit("mysql_password"), "s"), element_namespace(F.lit("web"), "s"),
        report_date(F.lit(dt.date(2019, 3, 5))),
    ).first()
    assert tuple(r) == ("owner-name/x", "githost.example/acme/cache", "class", "type", "mysql", "mysql", "web",
                        " 5-MAR-2019")
    urls = spark.createDataFrame([("https://githost.example/a/b.git",), ("git://h/x/",), ("HTTP://h/y",)], "u string")
    assert [x[0] for x in urls.select(canonical_source_url("u", "githost.example")).collect()] == [
        "githost.example/a/b", "h/x/", "HTTP://h/y"]
