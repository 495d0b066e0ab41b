"""Statistics and graph queries agree with their reference SQL."""

import os

import pytest

from regscope.plans import community as c
from regscope.plans import graph as g

from .compare import assert_same
from .conftest import data_root

CASES = [
    ("current_releases", c.current_releases, c.CURRENT_RELEASES_SQL),
    ("author_module_impact", c.author_module_impact, c.AUTHOR_MODULE_IMPACT_SQL),
    ("author_release_impact", c.author_release_impact, c.AUTHOR_RELEASE_IMPACT_SQL),
    ("author_summary", c.author_summary, c.AUTHOR_SUMMARY_SQL),
    ("module_summary", c.module_summary, c.MODULE_SUMMARY_SQL),
    ("release_summary", c.release_summary, c.RELEASE_SUMMARY_SQL),
    ("faded_authors", c.faded_authors, c.FADED_AUTHORS_SQL),
    ("faded_annual_releases", c.faded_annual_releases, c.FADED_ANNUAL_RELEASES_SQL),
    ("author_cohorts", c.author_cohorts, c.AUTHOR_COHORTS_SQL),
    ("top_authors_by_modules", c.top_authors_by_modules, c.TOP_AUTHORS_BY_MODULES_SQL),
    ("top_authors_by_releases", c.top_authors_by_releases, c.TOP_AUTHORS_BY_RELEASES_SQL),
    ("top_authors_by_module_impact", c.top_authors_by_module_impact, c.TOP_AUTHORS_BY_MODULE_IMPACT_SQL),
    ("top_authors_by_release_impact", c.top_authors_by_release_impact, c.TOP_AUTHORS_BY_RELEASE_IMPACT_SQL),
    ("top_current_authors", c.top_current_authors, c.TOP_CURRENT_AUTHORS_SQL),
    ("hist_casual_modules", c.hist_casual_modules, c.HIST_CASUAL_MODULES_SQL),
    ("hist_prolific_modules", c.hist_prolific_modules, c.HIST_PROLIFIC_MODULES_SQL),
    ("hist_module_age", c.hist_module_age, c.HIST_MODULE_AGE_SQL),
    ("hist_author_newest_age", c.hist_author_newest_age, c.HIST_AUTHOR_NEWEST_AGE_SQL),
    ("hist_module_score", c.hist_module_score, c.HIST_MODULE_SCORE_SQL),
    ("hist_author_module_score", c.hist_author_module_score, c.HIST_AUTHOR_MODULE_SCORE_SQL),
    ("hist_module_impact", c.hist_module_impact, c.HIST_MODULE_IMPACT_SQL),
    ("hist_author_release_score", c.hist_author_release_score, c.HIST_AUTHOR_RELEASE_SCORE_SQL),
    ("hist_release_impact", c.hist_release_impact, c.HIST_RELEASE_IMPACT_SQL),
    ("dependency_edges", g.dependency_edges, g.DEPENDENCY_EDGES_SQL),
    ("module_dependants", g.module_dependants, g.MODULE_DEPENDANTS_SQL),
    ("author_dependants", g.author_dependants, g.AUTHOR_DEPENDANTS_SQL),
    ("top_modules_by_dependants", g.top_modules_by_dependants, g.TOP_MODULES_BY_DEPENDANTS_SQL),
    ("top_connected_authors", g.top_connected_authors, g.TOP_CONNECTED_AUTHORS_SQL),
    ("hist_low_dependants", g.hist_low_dependants, g.HIST_LOW_DEPENDANTS_SQL),
    ("hist_high_dependants", g.hist_high_dependants, g.HIST_HIGH_DEPENDANTS_SQL),
    ("hist_author_dependants", g.hist_author_dependants, g.HIST_AUTHOR_DEPENDANTS_SQL),
]

SOURCES = ["sf0.01", "odd"]


@pytest.mark.parametrize("source", SOURCES)
@pytest.mark.parametrize("name,query,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_reference_sql(spark, source, name, query, sql):
    src = os.path.join(data_root(), source)
    assert_same(query(spark, src), src, sql)
