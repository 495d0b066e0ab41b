"""Dependency-file parsing and deployment usage."""

import os

import pyarrow as pa

from regscope.defaults import COMPUTED_VALUE
from regscope.functions.depfile import declarations
from regscope.operators import deployment as dep
from regscope.plans import deployment as plans
from regscope.sources.batches import MOST_ROWS

from .compare import assert_same
from .conftest import data_root

CASES = [
    ("mod 'acme/web', '1.2.0'", [("acme-web", "forge", "forge", "1.2.0")]),
    ("mod 'acme-db'", [("acme-db", "forge", "forge", None)]),
    ("mod 'acme/ntp', :latest", [("acme-ntp", "forge", "forge", "latest")]),
    ("mod 'cache', :git => 'git@githost.example:acme/cache.git', :tag => 'v2', :ref => 'abc'",
     [("cache", "git", "git@githost.example:acme/cache.git", "abc")]),
    ("mod 'old', svn: 'svn://example.org/old'", [("old", "svn", "svn://example.org/old", "latest")]),
    ("mod 'a/b', '1.0.0', :git => 'u'", [("a-b", "forge", "forge", "1.0.0")]),
    ("mod 'a/c', :git => ENV['URL']", [("a-c", "git", COMPUTED_VALUE, "latest")]),
    ("github 'shell', '1.0.0', :repo => 'org/shell'", [("shell", "boxen", "org/shell", "1.0.0")]),
    ("github 'shell', :repo => 'org/shell'", []),
    ("mod 'a/d', :local => true\nforge 'u'\nmoduledir 'x'\n# mod 'a/e'", []),
    ("mod 'x', '1'\nmod 'y", []),
    ("mod('x', '1'", []),
    ("mod(\"p/q\", '0.2.0')  # pinned\r\nmod \"r/s\", \"1.0\"\r\n",
     [("p-q", "forge", "forge", "0.2.0"), ("r-s", "forge", "forge", "1.0")]),
    ("mod 'solr',\n  git: 'git@h:v/s.git',\n  ref: 'cd'\n", [("solr", "git", "git@h:v/s.git", "cd")]),
    ("if ENV['X'] == 'y'\n  mod 'a', :git => 'u', :branch => 'main'\nelse\n  mod 'b/c', '1'\nend\n",
     [("a", "git", "u", "main"), ("b-c", "forge", "forge", "1")]),
    ("﻿mod 'z/z', '1' # '\n", [("z-z", "forge", "forge", "1")]),
    ("mod 'k/l', :git => 'u', :commit => 'c1', :branch => 'b'", [("k-l", "git", "u", "c1")]),
    ("mod 'x', :boxen => '1.0', :repo => 'o/x'", [("x", "boxen", "o/x", "latest")]),
    ("mod 'x', boxen: true, version: '3'", [("x", "boxen", None, "3")]),
    ("mod 'a/b', VERSION", [("a-b", "forge", "forge", COMPUTED_VALUE)]),
    ("mod 'a/b', \"#{v}.0\"", [("a-b", "forge", "forge", COMPUTED_VALUE)]),
    ("github 'a', ver(1), :repo => 'o/a'", [("a", "boxen", "o/a", COMPUTED_VALUE)]),
    ("x.mod 'n/o', '1'\nmod :sym, '1'", []),
]


def test_declarations():
    for text, want in CASES:
        assert declarations(text) == want, text


def test_extract_and_resolve_short_names(spark):
    paths = spark.createDataFrame(
        [(1, "org/site", "Depfile"), (2, "org/Boxen-x", "Depfile"), (3, "org/other", "Depfile")],
        "id bigint, repo_name string, path string",
    )
    texts = spark.createDataFrame(
        [(1, "mod 'cache', :git => 'git@githost.example:acme/cache.git'\nmod 'acme/web', '1'\n", "m1"),
         (2, "mod 'acme/web', '1'", "m2"), (4, "mod 'lost/one'", "m4")],
        "id bigint, content string, md5 string",
    )
    index = spark.createDataFrame([("githost.example/acme/cache", "acme-cache")], "canonical_url string, slug string")
    refs = dep.extract_module_refs(dep.depfiles(paths, texts))
    usage = dep.deployment_usage(refs, index, "githost.example").collect()
    got = sorted((r["repo_name"], r["module"], r["type"], r["source"]) for r in usage)
    assert got == [("org/site", "acme-cache", "git", "git@githost.example:acme/cache.git"),
                   ("org/site", "acme-web", "forge", "forge")]


def test_declarations_leave_python_a_few_at_a_time():
    files = pa.RecordBatch.from_pydict({
        "id": [1, 2], "repo_name": ["r/1", "r/2"], "md5": ["a", None], "content": ["mod 'acme/web', '1'\n" * 3000] * 2,
    })
    sizes = [batch.num_rows for batch in dep._parse_batches(iter([files]))]
    assert sum(sizes) == 6000 and max(sizes) <= MOST_ROWS


def test_pending_files_respect_null_md5(spark):
    files = spark.createDataFrame(
        [(1, "r1", "p", "c", "a"), (2, "r1", "p2", "c", None), (3, "r2", "p", "c", "b"), (4, "r3", "p", "c", None),
         (5, "r4", "p", "c", "z")],
        "id bigint, repo_name string, path string, content string, md5 string",
    )
    usage = spark.createDataFrame(
        [("r1", "m", "forge", "forge", None, "a"), ("r2", "m", "forge", "forge", None, "x"),
         ("r4", "m", "forge", "forge", None, None)],
        dep.USAGE_SCHEMA,
    )
    assert sorted(r["id"] for r in dep.pending_depfiles(files, usage).collect()) == [3, 4]


def test_pending_depfiles_on_a_fresh_start(spark):
    src = os.path.join(data_root(), "sf0.01")
    assert_same(plans.pending_depfiles(spark, src), src, plans.PENDING_DEPFILES_SQL)


def test_incremental_refresh_laws(spark, scratch_dir):
    src = os.path.join(data_root(), "odd")
    key = repr
    full = sorted(map(key, plans.deployment_usage(spark, src).collect()))
    first = sorted(map(key, plans.mirror_deployment_usage(spark, src, warehouse=scratch_dir).collect()))
    second = sorted(map(key, plans.mirror_deployment_usage(spark, src, warehouse=scratch_dir).collect()))
    assert first == full and second == full
    assert plans.mirror_deployment_usage(spark, src, warehouse=scratch_dir + "/dry", dry_run=True).count() == len(full)
    assert not os.path.exists(scratch_dir + "/dry")
