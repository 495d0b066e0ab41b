"""Release archives: unpacking round trip, analyses and itemization."""

import glob
import io
import os
import sys
import tarfile

from pyspark.sql import functions as F

from regscope.operators import analysis
from regscope.operators import corpus as cp
from regscope.plans import corpus
from regscope.sources.archives import archive_failures, archive_files, unpack_archives

from .conftest import data_root


def _tar(members, top="acme-web-1.0.0"):
    """A gzip tar built for the test from (path, bytes or None for a folder, kind)."""
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, data, kind in members:
            info = tarfile.TarInfo(name if name.startswith("/") or name.startswith("..") else f"{top}/{name}" if name else top)
            if kind == "dir":
                info.type = tarfile.DIRTYPE
                tar.addfile(info)
            elif kind == "link":
                info.type = tarfile.SYMTYPE
                info.linkname = "/etc/passwd"
                tar.addfile(info)
            else:
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


MANIFEST = b"""class web (
  String $x = 'y',
) {
  include mysql::server
  include web::params
  file { '/tmp/x': ensure => present }
  $p = mysql_password('s')  # comment: include ignored::thing
  nginx::vhost { 'site': }
}
"""


def _archives(spark):
    good = _tar([
        ("", None, "dir"),
        ("manifests/init.pp", MANIFEST, "file"),
        ("manifests/params.pp", b"class web::params { }\n", "file"),
        ("manifests/a/b.pp", b"", "file"),
        ("manifests/.hidden.pp", b"", "file"),
        ("lib/facter/dotted.rb", b'Facter.add("a.b") do\n', "file"),
        ("lib/facter/sym.rb", b"Facter.add(n.to_sym) do\n", "file"),
        ("lib/facter/plain.rb", b"Facter.add(:ab) do\n", "file"),
        ("lib/facter/interp.rb", b'Facter.add("if#{n}") do\n', "file"),
        ("lib/facter/dash.rb", b'Facter.add("a-#{n}") do\n', "file"),
        ("lib/facter/deep/x.rb", b'Facter.add("a.b") do\n', "file"),
        ("facts.d/a.sh", b"facter --no-external-facts os\n", "file"),
        ("facts.d/sub/a.sh", b"facter --no-external-facts os\n", "file"),
        ("bad-utf8.txt", b"ok \xff end", "file"),
        ("link", None, "link"),
        ("/abs/path", b"x", "file"),
        ("../escape", b"x", "file"),
    ])
    empty = _tar([("README.md", b"# none\n", "file")], top="acme-db-0.1.0")
    # deliberately truncated archive for the test
    broken = good[: len(good) // 2]
    return spark.createDataFrame(
        [("acme-web-1.0.0.tar.gz", good), ("acme-db-0.1.0.tar.gz", empty), ("acme-cut-1.0.0.tar.gz", broken)],
        "file_name string, content binary",
    )


def test_unpack_round_trip(spark):
    unpacked = unpack_archives(_archives(spark))
    files = {(r["release_slug"], r["path"]): r for r in archive_files(unpacked).collect()}
    assert ("acme-web-1.0.0", "manifests/init.pp") in files
    assert files[("acme-web-1.0.0", "manifests/init.pp")]["content"] == MANIFEST.decode()
    assert files[("acme-web-1.0.0", "bad-utf8.txt")]["content"] == "ok � end"
    assert files[("acme-web-1.0.0", "bad-utf8.txt")]["size"] == 8
    assert not any(p in ("link", "abs/path", "escape", "") for _, p in files)
    assert not any(s == "acme-cut-1.0.0" for s, _ in files)
    assert [r["release_slug"] for r in archive_failures(unpacked).collect()] == ["acme-cut-1.0.0"]


def _analysed(spark):
    modules = spark.createDataFrame(
        [("acme-web", "acme", "web", "1.0.0", 10, ["x-mysql", "y-mysql", "x-stdlib"]),
         ("acme-db", "acme", "db", "0.1.0", 5, []), ("acme-gone", "acme", "gone", "2.0.0", 1, [])],
        "slug string, owner string, name string, version string, downloads bigint, dependencies array<string>",
    )
    names = spark.createDataFrame([("acme-web-1.0.0",), ("acme-db-0.1.0",), ("acme-cut-1.0.0",)], "release_slug string")
    return cp.analysed_releases(modules, names, "https://registry.example/modules/")


def test_manifest_count_and_facts(spark):
    files = archive_files(unpack_archives(_archives(spark)))
    analysed = _analysed(spark)
    counts = {r["release_id"]: (r["manifests"], r["max_depth"]) for r in cp.manifest_count(analysed, files).collect()}
    assert counts == {"acme-web-1.0.0": (3, 2), "acme-db-0.1.0": (0, None)}
    assert sorted(r["file"] for r in cp.dotted_facts(analysed, files).collect()) == ["dotted.rb", "sym.rb"]
    assert [r["file"] for r in cp.interpolated_facts(analysed, files).collect()] == ["interp.rb"]
    hits = cp.facts_invoking_collector(analysed, files).collect()
    assert [(r["file"], r["url"]) for r in hits] == [("a.sh", "https://registry.example/modules/acme/web")]


def test_itemize_and_attribute(spark):
    files = archive_files(unpack_archives(_archives(spark)))
    items = cp.itemize_manifests(files)
    got = {(r["kind"], r["element"]): r["count"] for r in items.collect()}
    assert got[("classes", "mysql::server")] == 1
    assert ("classes", "web::params") not in got
    assert ("classes", "ignored::thing") not in got
    assert got[("types", "file")] == 1 and got[("types", "nginx::vhost")] == 1
    assert got[("functions", "mysql_password")] == 1
    releases = _analysed(spark).select("release_slug", "slug", "version", "name", "dependencies")
    attributed = {(r["kind"], r["element"]): r["source"] for r in cp.attribute_elements(items, releases).collect()}
    assert attributed[("class", "mysql::server")] == "x-mysql"
    assert attributed[("function", "mysql_password")] == "x-mysql"
    assert attributed[("type", "file")] is None


def test_markers_and_pending(spark):
    modules = spark.createDataFrame(
        [("web", "acme-web", "1.0.0", []), ("db", "acme-db", "0.1.0", []), ("nov", "acme-nov", None, [])],
        "name string, slug string, version string, dependencies array<string>",
    )
    itemized = cp.version_markers(modules.where("slug = 'acme-web'"))
    assert [tuple(r) for r in itemized.collect()] == [("acme-web", "1.0.0", None, "admin", "version", 0)]
    pending = sorted(r["slug"] for r in cp.pending_itemizations(modules, itemized).collect())
    assert pending == ["acme-db", "acme-nov"]
    flags = {r["slug"]: r["itemized"] for r in cp.is_version_itemized(modules, itemized).collect()}
    assert flags == {"acme-web": True, "acme-db": False, "acme-nov": False}


# A manifest made up for the test.
USES = """class web inherits ext::params { $x = 1
  include apt, ntp
  include('zzz')
  contain ["a::b", 'c']
  class { 'nginx': port => 1 }
  $u = "http://host#part"
  file { "/tmp/${x}": require => Package['x'] }
  apt::source { 'q': }  # include no::thing
  $z = mysql_password('a # b') + mysql_password('c')
  if $x { $y = 2 } else { $y = 3 }
  /* include nope */
}
"""


def test_every_form_of_use_is_counted_once(spark):
    files = spark.createDataFrame([("w-1", "manifests/init.pp", USES)], "release_slug string, path string, content string")
    items = cp.itemize_manifests(files)
    assert {(r["kind"], r["element"], r["count"]) for r in items.collect()} == {
        *[("classes", c, 1) for c in ("ext::params", "apt", "ntp", "zzz", "a::b", "c", "nginx")],
        ("types", "file", 1), ("types", "apt::source", 1), ("functions", "mysql_password", 2),
    }


def test_unused_dependencies(spark):
    releases = spark.createDataFrame(
        [("w-1", "w", "1", "web", ["x-apt", "x-redis", "x-redis"])],
        "release_slug string, slug string, version string, name string, dependencies array<string>",
    )
    files = spark.createDataFrame([("w-1", "manifests/init.pp", USES)], "release_slug string, path string, content string")
    unused = cp.unused_dependencies(cp.attribute_elements(cp.itemize_manifests(files), releases), releases)
    assert [tuple(r) for r in unused.collect()] == [("w", "1", "x-redis")]


def _analysed_archives(spark):
    info = spark.createDataFrame(
        [(f"acme-{n}-{v}.tar.gz", f"acme-{n}-{v}", f"acme-{n}-{v}", "https://r/acme", "acme", n, v, None)
         for n, v in (("web", "1.0.0"), ("db", "0.1.0"), ("cut", "1.0.0"))],
        "file_name string, release_slug string, release_id string, url string, owner string, name string, version string, downloads bigint",
    )
    return _archives(spark).join(info, "file_name")


def test_a_function_gets_one_file_at_a_time(spark):
    def longest_path(info, files):
        assert iter(files) is files  # a stream, not a list
        yield [info["name"], max((f.path for f in files), key=len), None]

    rows = {r.release_slug: r.row for r in analysis.analyse_archives(_analysed_archives(spark), longest_path).collect()}
    assert rows["acme-web-1.0.0"] == ["web", "manifests/.hidden.pp", None] and rows["acme-db-0.1.0"] == ["db", "README.md", None]
    assert rows["acme-cut-1.0.0"][:2] == ["failed", "acme-cut-1.0.0"]
    whole = {r.release_slug: r.row for r in analysis.analyse_archives(_analysed_archives(spark), analysis.file_inventory).collect()}
    assert whole["acme-db-0.1.0"] == ["acme-db-0.1.0", "https://r/acme", "1", "7"]


def test_a_script_sees_the_files_and_only_its_own_environment(spark, monkeypatch):
    monkeypatch.setenv("SOME_SECRET", "made up for the test")
    script = """
import glob, json, os
if os.environ["module_name"] == "db":
    raise SystemExit("no manifests")
files = sorted(glob.glob("manifests/**/*.pp", recursive=True))
known = sorted(k for k in os.environ if k.startswith("module_") or k == "SOME_SECRET")
print(json.dumps([[f, os.environ["module_version"], os.environ["module_downloads"]] for f in files] + [known]))
"""
    run = lambda code: [tuple(r.row) for r in analysis.analyse_archives(
        _analysed_archives(spark).where("name <> 'cut'"), analysis.script_analysis([sys.executable, "-c", code])).collect()]
    found = run(script)
    assert ("manifests/a/b.pp", "1.0.0", "") in found and ("manifests/init.pp", "1.0.0", "") in found
    assert ("module_deprecated_at", "module_downloads", "module_name", "module_owner", "module_updated_at", "module_version") in found
    assert ("failed", "acme-db-0.1.0", "exit code 1: no manifests\n") in found
    assert {r[0] for r in run("print('no json')")} == {r[0] for r in run("print(5)")} == {"failed"}


def test_analysis_of_a_sample_as_csv(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.01")
    rows = corpus.analyze_modules(spark, src, n=3, output=f"{scratch_dir}/csv").collect()
    lines = [line for name in glob.glob(f"{scratch_dir}/csv/part-*") for line in open(name).read().splitlines()]
    assert len(rows) == 3 and sorted(lines) == sorted(",".join(r.row) for r in rows)
    files = {r.release_slug: (r.n, r.size) for r in corpus.unpack_release_archives(spark, src).groupBy("release_slug").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")).collect()}
    assert all(r.row[0] == "failed" or (int(r.row[2]), int(r.row[3])) == files[r.release_slug] for r in rows)
