"""The reports hold what the queries behind them return, section by section."""

import os

import pytest

from regscope.plans import community, graph, reports


@pytest.fixture(scope="module")
def source(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def sections(report):
    found = {}
    for r in sorted(report.collect(), key=lambda r: (r.section, r.position)):
        found.setdefault(r.section, []).append(r)
    for rows in found.values():
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    return found


def test_authors_report(spark, source):
    found = sections(reports.authors_report(spark, source))
    counts = community.author_summary(spark, source).first().asDict()
    assert {r.label: r.value for r in found["author_counts"]} == counts
    bins = community.hist_casual_modules(spark, source).orderBy("bin_start").collect()
    assert [(float(r.label), r.value) for r in found["casual_modules"]] == [(b.bin_start, b["count"]) for b in bins]
    top = community.top_authors_by_releases(spark, source).orderBy("position").collect()
    assert [(r.value, r.detail) for r in found["top_by_releases"]] == [(t.release_count, f"{t.module_count} modules") for t in top]


def test_releases_report_lists_all_faded_authors(spark, source):
    found = sections(reports.releases_report(spark, source))
    faded = [r.old_releases for r in community.faded_authors(spark, source).collect()]
    assert [r.value for r in found.get("faded_authors", [])] == sorted(faded, reverse=True)
    counts = community.release_summary(spark, source).first().asDict()
    assert {r.label: r.value for r in found["release_counts"]} == pytest.approx(counts)


def test_community_report_joins_the_chosen_reports(spark, source):
    found = sections(reports.community_report(spark, source, reports=("relationships",)))
    assert {s.split(".")[0] for s in found} == {"relationships"}
    top = graph.top_modules_by_dependants(spark, source).orderBy("position").collect()
    assert [(r.label, r.value, r.detail) for r in found["relationships.top_by_dependants"]] == [
        (t.release_slug, t.dependants, t.name) for t in top
    ]
