"""Tables replaced key by key: what is written, what a stop leaves, and what is rejected."""

import os

import pytest

from regscope.sources import keyed

SCHEMA = "k string NOT NULL, n bigint, day date"


def rows(spark, values):
    return spark.createDataFrame([(k, str(n), "2020-01-02") for k, n in values], "k string, n string, day string")


def content(table):
    return sorted((r.k, r.n) for r in table.read().collect())


def test_only_touched_buckets_are_written(spark, scratch_dir):
    table = keyed.KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, "k", buckets=16)
    assert content(table) == [] and table.create() and not table.create()
    start = [(f"key{i}", i) for i in range(100)] + [("key1", 5)]
    assert table.replace(rows(spark, start), rows(spark, start)) == 16
    before = table._folders()
    keys = rows(spark, [("key1", 0), ("key2", 0), ("new", 0)])
    assert 1 <= table.replace(keys, rows(spark, [("key1", 7), ("new", 8), ("new", 9)])) <= 3
    assert content(table) == sorted([r for r in start if r[0] not in ("key1", "key2")] + [("key1", 7), ("new", 8), ("new", 9)])
    after = table._folders()
    assert sum(before.get(b) != after.get(b) for b in range(16)) <= 3
    assert table.replace(keys.limit(0), rows(spark, [])) == 0
    table.delete(table.read())
    assert content(table) == []
    assert len(table.read(table.versions()[1]).collect()) == 101  # earlier versions stay


def test_a_stop_leaves_the_old_table_and_the_next_run_goes_on(spark, scratch_dir, monkeypatch):
    table = keyed.KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, "k")
    table.replace(rows(spark, [("a", 1), ("b", 2)]), rows(spark, [("a", 1), ("b", 2)]))

    def stopped(folders):
        os.makedirs(f"{scratch_dir}/t/versions/{len(table.versions()):09d}/_temporary")  # what a killed commit leaves
        raise KeyboardInterrupt

    with monkeypatch.context() as during:
        during.setattr(table, "_commit", stopped)
        with pytest.raises(KeyboardInterrupt):
            table.replace(rows(spark, [("a", 9)]), rows(spark, [("a", 9)]))
    assert content(table) == [("a", 1), ("b", 2)]
    table.replace(rows(spark, [("a", 9)]), rows(spark, [("a", 9)]))
    assert content(table) == [("a", 9), ("b", 2)]


def test_rows_that_do_not_fit_are_set_aside_with_column_and_reason(spark, scratch_dir):
    given = spark.createDataFrame(
        [("a", "1", "2020-01-02", "x"), ("b", "many", "2020-01-02", "x"), ("c", None, "2020-13-02", "x"), (None, "1", None, "x")],
        "k string, n string, day string, extra string",
    )
    reasons = {r.k: r.reason for r in keyed.checked_rows(given, SCHEMA).collect()}
    assert reasons == {"a": None, "b": "bad n", "c": "bad day", None: "missing k"}
    assert {r.reason for r in keyed.checked_rows(given.drop("k"), SCHEMA).collect()} == {"missing k"}
    table = keyed.KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, "k")
    table.replace(given, given)
    assert content(table) == [("a", 1)]
    assert spark.read.parquet(f"{scratch_dir}/t/rejects").count() == 3
    table.replace(given.limit(0), given.limit(0))
    assert content(table) == [("a", 1)]
