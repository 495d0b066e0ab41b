"""Rules for odd input: dependency files, timestamps, metadata texts and damaged archives, all made up."""

import gzip
import io
import tarfile

import pytest
from pyspark.sql import functions as F

from regscope.functions.depfile import declarations
from regscope.functions.metadata import is_json_object, with_metadata_columns
from regscope.functions.timestamps import api_timestamp
from regscope.operators.outreach import outreach_candidates
from regscope.plans import corpus, deployment
from regscope.sources.archives import unpack

from .conftest import data_root


def test_options_without_spaces_and_one_line_conditionals():
    assert declarations("mod 'acme/a', :git=>'https://h/a.git'") == [("acme-a", "git", "https://h/a.git", "latest")]
    both = declarations("if x then mod 'a/b' else mod 'c/d' end")
    assert [d[0] for d in both] == ["a-b", "c-d"]


def test_only_full_timestamps_count(spark):
    texts = ["2019", "2019-12-31", "2019-12-31 20:30", "2019-12-31 20:30:00 -0800", "2019-12-31T20:30:00.000Z", "2019-13-31 20:30:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(api_timestamp("t").isNotNull()).collect()
    assert [r[0] for r in rows] == [False, False, False, True, True, False]


def test_metadata_is_one_whole_object(spark):
    texts = ['{"a":1}', ' {"a":{"b":[]}}\n', '{"a":1} x', "{'a':1}", "[1]", '{"a":', "", None, "{}", '{"a":1,"a":2}', '{"a":1}]']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_object(F.col("t"))).collect()
    assert [r[0] for r in rows] == [True, True, False, False, False, False, False, False, True, True, False]


def test_outreach_needs_a_name_that_is_text(spark):
    metadata = [("o/a", '{"name":"o/a"}'), ("o/b", '{"name":123}'), ("o/c", '{"name":{"x":1}}'), ("o/d", "{}"), ("o/e", '{"v":1,"v":2,"name":"o/e"}')]
    found = outreach_candidates(
        spark.createDataFrame([(r, "5") for r, _ in metadata], "repo string, stars string"),
        spark.createDataFrame(metadata, "repo string, metadata string"),
        spark.createDataFrame([], "slug string"), "host", lambda df: df,
    )
    assert [r.url for r in found.collect()] == ["https://host/o/a", "https://host/o/e"]


def test_only_text_names_a_module(spark):
    texts = ['{"name":5,"dependencies":[{"name":"a/b","x":1,"x":2},{"name":7}]}', '{"name":"a-b","license":"MIT"}']
    rows = with_metadata_columns(spark.createDataFrame([(t,) for t in texts], "t string"), "t", []).collect()
    assert [r.declared_name for r in rows] == [None, "a-b"] and rows[1].license == "MIT"
    assert [d.name for d in rows[0].declared_dependencies] == ["a/b", None]


def packed(end: bool = True) -> bytes:
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w") as tar:
        for name in ("top/a.pp", "top/b.pp"):
            info = tarfile.TarInfo(name)
            info.size = 5
            tar.addfile(info, io.BytesIO(b"hello"))
    return gzip.compress(out.getvalue() if end else out.getvalue()[:1024])


@pytest.mark.parametrize("blob", [packed()[:-1], packed()[:-20], packed(end=False)])
def test_cut_archives_give_one_failure_and_no_files(blob):
    assert [(r[1], r[4] is not None) for r in unpack("o-m-1.0.0.tar.gz", blob)] == [(None, True)]


def test_whole_archives_give_their_files():
    assert [r[1] for r in unpack("o-m-1.0.0.tar.gz", packed())] == ["a.pp", "b.pp"]


def test_refreshed_tables_are_known_afterwards(spark):
    folder = f"{data_root()}/sf0.001"
    before = corpus.pending_itemizations(spark, folder).count()
    corpus.mirror_itemizations(spark, folder)
    assert corpus.is_version_itemized(spark, folder).where("itemized").count() > 0
    assert corpus.pending_itemizations(spark, folder).count() < before
    deployment.mirror_deployment_usage(spark, folder)
    assert deployment.pending_depfiles(spark, folder).count() < spark.read.parquet(f"{folder}/depfile_paths.parquet").count()


def test_list_entries_are_judged_one_by_one(spark):
    text = """{"name": "a-b", "dependencies": ["zz", {"name": "c/d", "version_requirement": ">= 1.0.0"}, {"name": 5}],
        "operatingsystem_support": ["plain", {"operatingsystem": "Debian"}],
        "requirements": [7, {"name": "platform", "version_requirement": ">= 4.0.0"}]}"""
    row = with_metadata_columns(spark.createDataFrame([(text,)], "metadata string"), "metadata", []).first()
    assert [tuple(d) for d in row["declared_dependencies"]] == [(None, None), ("c/d", ">= 1.0.0"), (None, None)]
    assert row["dependencies"] == [] and row["operatingsystem"] == [None, "Debian"] and row["platform_range"] == ">= 4.0.0"


def test_archives_that_unpack_to_absurd_sizes_fail():
    bomb = io.BytesIO()
    with tarfile.open(fileobj=bomb, mode="w:gz") as tar:
        info = tarfile.TarInfo("top/zeros")
        info.size = 5_000_000
        tar.addfile(info, io.BytesIO(bytes(info.size)))
    for limits in ({"max_file": 1_000_000}, {"max_archive": 1_000_000}):
        (row,) = unpack("o-m-1.0.0.tar.gz", bomb.getvalue(), **limits)
        assert row[1] is None and "more than 1000000 bytes" in row[4]
    assert [r[3] for r in unpack("o-m-1.0.0.tar.gz", bomb.getvalue())] == [5_000_000]


def test_only_wanted_files_leave_an_archive():
    assert [r[1:4] for r in unpack("o-m-1.0.0.tar.gz", packed(), r"^b")] == [("b.pp", "hello", 5)]
    assert [r[1:4] for r in unpack("o-m-1.0.0.tar.gz", packed(), content=False)] == [("a.pp", None, 5), ("b.pp", None, 5)]
