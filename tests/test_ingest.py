"""Core tables, catalog views, snapshot, outreach and the refresh pipeline."""

import glob
import os

import pytest

from regscope.plans import ingest, outreach, pipeline
from regscope.streaming.depfiles import stream_depfile_usage
from regscope.sources import raw
from regscope.streaming.releases import add_releases, stream_release_ingest, streamed_releases
from regscope.plans import deployment

from .compare import assert_same
from .conftest import data_root

SQL_CASES = [
    ("mirror_authors", lambda s, d: ingest.mirror_authors(s, d, dry_run=True), ingest.MIRROR_AUTHORS_SQL),
    ("mirror_validations", lambda s, d: ingest.mirror_validations(s, d, dry_run=True), ingest.MIRROR_VALIDATIONS_SQL),
    ("reject_invalid_releases", ingest.reject_invalid_releases, ingest.REJECT_INVALID_RELEASES_SQL),
    ("operating_system_support", ingest.operating_system_support, ingest.OPERATING_SYSTEM_SUPPORT_SQL),
    ("source_url_index", ingest.source_url_index, ingest.SOURCE_URL_INDEX_SQL),
    ("license_summary", ingest.license_summary, ingest.LICENSE_SUMMARY_SQL),
    ("outreach_report", outreach.outreach_report, outreach.OUTREACH_REPORT_SQL),
    ("platform_compatibility", ingest.platform_compatibility, ingest.PLATFORM_COMPATIBILITY_SQL),
    ("platform_support_summary", ingest.platform_support_summary, ingest.PLATFORM_SUPPORT_SUMMARY_SQL),
    ("mirror_modules", lambda s, d: ingest.mirror_modules(s, d, dry_run=True), ingest.MIRROR_MODULES_SQL),
    ("mirror_releases", lambda s, d: ingest.mirror_releases(s, d, dry_run=True), ingest.MIRROR_RELEASES_SQL),
]


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, source, name, query, sql):
    src = os.path.join(data_root(), source)
    assert_same(query(spark, src), src, sql)


def test_refresh_twice_gives_the_same_table(spark, scratch_dir):
    src = os.path.join(data_root(), "odd")
    first = sorted(map(repr, ingest.mirror_modules(spark, src, warehouse=scratch_dir).collect()))
    second = sorted(map(repr, ingest.mirror_modules(spark, src, warehouse=scratch_dir).collect()))
    assert first == second and len(first) == len({r.split("slug=")[1].split(",")[0] for r in first})
    assert os.path.isdir(os.path.join(scratch_dir, "quarantine", "modules"))


def test_snapshot_round_trip(spark, scratch_dir):
    src = os.path.join(data_root(), "odd")
    counts = {r["entity"]: r["rows"] for r in ingest.snapshot_core_tables(spark, src, scratch_dir).collect()}
    again = {r["entity"]: r["rows"] for r in ingest.snapshot_core_tables(spark, src, scratch_dir).collect()}
    assert counts == again and set(counts) == {"authors", "modules", "releases", "validations"}
    tables = ingest.core_tables(spark, src)
    for entity, df in tables.items():
        back = ingest.read_snapshot(spark, scratch_dir, entity)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect())), entity


def test_sample_is_exact_and_reproducible(spark):
    src = os.path.join(data_root(), "sf0.01")
    a = ingest.sample_modules(spark, src, n=7, seed=3).collect()
    b = ingest.sample_modules(spark, src, n=7, seed=3).collect()
    c = ingest.sample_modules(spark, src, n=7, seed=4).collect()
    assert a == b and len(a) == 7 and len({(r["owner"], r["name"]) for r in a}) == 7 and a != c
    total = ingest.mirror_modules(spark, src, dry_run=True).count()
    assert ingest.sample_modules(spark, src, n=total + 5).count() == total


def test_outreach_csv_refuses_existing_path(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.01")
    out = os.path.join(scratch_dir, "outreach")
    rows = outreach.outreach_report(spark, src, output=out).collect()
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        lines += open(part).read().splitlines()
    assert [line.split(",")[0] for line in lines] == [str(r["position"]) for r in sorted(rows, key=lambda r: r["position"])]
    with pytest.raises(Exception):
        outreach.outreach_report(spark, src, output=out)


def files_below(*folders):
    return {os.path.join(d, f) for folder in folders for d, _, names in os.walk(folder) for f in names}


def test_pipeline_dry_run_writes_nothing(spark, scratch_dir):
    # Links give the same data a path of its own, for which no earlier query left cleaned tables.
    src = os.path.join(scratch_dir, "fresh")
    os.makedirs(src)
    for name in os.listdir(os.path.join(data_root(), "odd")):
        os.symlink(os.path.join(data_root(), "odd", name), os.path.join(src, name))
    target, own = os.path.join(scratch_dir, "wh"), spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    before = files_below(own, scratch_dir)
    steps = pipeline.mirror_all(spark, src, warehouse=target, dry_run=True).collect()
    assert [r["step"] for r in steps] == [
        "authors", "modules", "releases", "validations", "itemized", "derived", "deployment_usage"]
    assert all(r["status"] == "dry run" for r in steps)
    assert files_below(own, scratch_dir) == before and not os.path.exists(target)
    assert not spark.catalog.tableExists("live_module_platforms")


def test_a_rerun_starts_at_the_step_that_failed(spark, scratch_dir, monkeypatch):
    src = os.path.join(data_root(), "odd")

    def broken(*args, **options):
        raise RuntimeError("no disk")

    with monkeypatch.context() as during:
        during.setitem(pipeline.STEPS, "validations", broken)
        first = {r["step"]: (r["status"], r["message"]) for r in pipeline.mirror_all(spark, src, warehouse=scratch_dir).collect()}
    assert first["releases"] == ("written", None) and first["validations"] == ("error", "no disk") and first["derived"][0] == "skipped"
    second = pipeline.mirror_all(spark, src, warehouse=scratch_dir).collect()
    assert [r["status"] for r in second] == ["kept"] * 3 + ["written"] * 4
    third = pipeline.mirror_all(spark, src, warehouse=scratch_dir).collect()
    assert [r["status"] for r in third] == ["written"] * 7 and [r["rows"] for r in third] == [r["rows"] for r in second]
    assert deployment.usage_table(spark, src, scratch_dir).read().count() == third[-1]["rows"]


def test_one_target(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.001")
    (row,) = pipeline.mirror_all(spark, src, warehouse=scratch_dir, target="authors").collect()
    assert (row["step"], row["status"]) == ("authors", "written") and sorted(os.listdir(scratch_dir)) == ["authors", "quarantine"]
    with pytest.raises(ValueError, match="unknown target"):
        pipeline.mirror_all(spark, src, warehouse=scratch_dir, target="people")


def test_derived_tables_and_views(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.001")
    specs = [{"type": "view", "name": "v1", "query": "SELECT slug FROM modules"},
             {"type": "table", "name": "t1", "query": "SELECT username FROM authors"},
             {"type": "view", "name": "a1", "query": "SELECT count(*) AS n FROM v1 CROSS JOIN t1"},
             {"type": "table", "name": "t2", "query": "SELECT nothing FROM authors"},
             {"type": "view", "name": "../x", "query": "SELECT 1"},
             {"type": "index", "name": "x", "query": "SELECT 1"}]
    spark.range(3).createOrReplaceTempView("authors")  # the caller's own
    derive = lambda dry: {r["name"]: r["status"] for r in ingest.derive_tables(spark, src, specs, scratch_dir, dry).collect()}
    wrong = {"t2": "error", "../x": "error", "x": "error"}
    assert derive(True) == {"v1": "dry run", "t1": "dry run", "a1": "dry run", **wrong}
    assert not spark.catalog.tableExists("v1") and os.listdir(scratch_dir) == []
    assert derive(False) == {"v1": "created", "t1": "written", "a1": "created", **wrong}
    modules = ingest.mirror_modules(spark, src, dry_run=True).count()
    assert spark.table("v1").count() == modules and spark.table("authors").count() == 3
    later = spark.newSession()
    assert not later.catalog.tableExists("v1")
    assert ingest.open_views(later, src, scratch_dir) == ["a1", "v1"]
    assert later.table("v1").count() == modules and later.table("a1").first()["n"] > modules
    assert not later.catalog.tableExists("modules")
    spark.catalog.dropTempView("authors")


def test_streams_settle_to_the_batch_tables(spark, scratch_dir):
    src = os.path.join(data_root(), "odd")
    staged = os.path.join(scratch_dir, "in")
    spark.read.parquet(os.path.join(src, "registry_releases.parquet")).repartition(4).write.parquet(staged + "/rel")
    spark.read.parquet(os.path.join(src, "depfile_texts.parquet")).repartition(3).write.parquet(staged + "/txt")
    wh = os.path.join(scratch_dir, "wh")
    got = stream_release_ingest(spark, src, warehouse=wh, source_path=staged + "/rel", max_files_per_trigger=1)
    want = ingest.mirror_releases(spark, src, dry_run=True)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    again = stream_release_ingest(spark, src, warehouse=wh, source_path=staged + "/rel")
    assert again.count() == want.count()
    usage = stream_depfile_usage(spark, src, warehouse=wh, texts_path=staged + "/txt", max_files_per_trigger=1)
    assert sorted(map(repr, usage.collect())) == sorted(map(repr, deployment.deployment_usage(spark, src).collect()))


def test_a_replayed_batch_changes_nothing(spark, scratch_dir):
    batch = raw.read_releases(spark, os.path.join(data_root(), "sf0.001"))
    state, quarantine = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "rejects")
    late, early = batch.where("downloads % 2 = 0"), batch.where("downloads % 2 = 1")
    for batch_id, rows in ((0, late), (1, early), (1, early), (2, late)):
        add_releases(rows, batch_id, state, quarantine)
    want = ingest.mirror_releases(spark, os.path.join(data_root(), "sf0.001"), dry_run=True)
    assert sorted(map(repr, streamed_releases(spark, state).collect())) == sorted(map(repr, want.collect()))
