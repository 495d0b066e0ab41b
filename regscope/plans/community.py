"""Community statistics queries: who publishes, who matters, who faded.

Community rows leave out the accounts in ``excluded`` (the registry's own
vendor by default). Ages are whole days from the date of ``created_at`` to
``as_of``, which defaults to the UTC date of the newest release record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..defaults import EXCLUDED_OWNERS, TOP_K
from ..functions.timestamps import age_days, years_rounded
from ..operators import community as comm
from ..operators.histogram import histogram
from .registry import Registry
from .registry_sql import REGISTRY_CTES, age, histogram_sql, top_sql


def current_releases(spark: SparkSession, source_dir: str, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """Each community module's current release (slug + '-' + releases[0])."""
    return Registry(spark, source_dir, excluded).current()


def author_module_impact(spark, source_dir, excluded=EXCLUDED_OWNERS, as_of=None) -> DataFrame:
    """Per publishing author: truncated mean current-release validation score,
    impact = mean x module_count, newest and oldest current release."""
    return Registry(spark, source_dir, excluded, as_of).module_impact()


def author_release_impact(spark, source_dir, excluded=EXCLUDED_OWNERS, as_of=None) -> DataFrame:
    """Per publishing author over all releases: mean score, impact = mean x
    release_count, newest and oldest release, release rows."""
    out = Registry(spark, source_dir, excluded, as_of).release_impact()
    return out.select(*comm.AUTHOR_RELEASE_IMPACT_COLUMNS)


def author_summary(spark, source_dir, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """Ten headline counts of community authors by module count."""
    reg = Registry(spark, source_dir, excluded)
    return comm.author_summary(reg.authors(["module_count"]))


def module_summary(spark, source_dir, excluded=EXCLUDED_OWNERS, as_of=None) -> DataFrame:
    """Ten headline counts about community modules and their authors."""
    reg = Registry(spark, source_dir, excluded, as_of)
    return comm.module_summary(reg.modules(["slug"]), reg.current(), reg.module_impact(), reg.as_of())


def release_summary(spark, source_dir, excluded=EXCLUDED_OWNERS, as_of=None) -> DataFrame:
    """Sixteen headline counts about community releases and cohort recency."""
    reg = Registry(spark, source_dir, excluded, as_of)
    return comm.release_summary(reg.release_stats(), reg.release_impact(), reg.as_of())


def faded_authors(spark, source_dir, excluded=EXCLUDED_OWNERS, as_of=None) -> DataFrame:
    """Authors with many old releases and almost no recent ones."""
    reg = Registry(spark, source_dir, excluded, as_of)
    return comm.faded_authors(reg.release_impact())


def faded_annual_releases(spark, source_dir, excluded=EXCLUDED_OWNERS, as_of=None) -> DataFrame:
    """Yearly release series (oldest year first) of each faded author."""
    reg = Registry(spark, source_dir, excluded, as_of)
    faded = comm.faded_authors(reg.release_impact())
    return comm.faded_annual_releases(faded, reg.releases(["slug", "owner", "created_at"]), reg.as_of())


def author_cohorts(spark, source_dir, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """Cohort flags the reports use, one row per community author."""
    reg = Registry(spark, source_dir, excluded)
    return comm.author_cohorts(reg.authors(["username", "module_count"]), reg.releases(["slug", "owner"]))


# ------------------------------------------------------------------ top k

def _by(metric: str, tie: str = "username"):
    return [F.col(metric).desc(), F.col(tie).asc()]


def top_authors_by_modules(spark, source_dir, excluded=EXCLUDED_OWNERS, k=TOP_K) -> DataFrame:
    """The k community authors with the most modules, with release counts."""
    a = Registry(spark, source_dir, excluded).authors(
        ["username", "display_name", "module_count", "release_count"]
    )
    return comm.top_k(a, _by("module_count"), k, ["username", "display_name", "module_count", "release_count"])


def top_authors_by_releases(spark, source_dir, excluded=EXCLUDED_OWNERS, k=TOP_K) -> DataFrame:
    """The k community authors with the most releases, with module counts."""
    a = Registry(spark, source_dir, excluded).authors(
        ["username", "display_name", "module_count", "release_count"]
    )
    return comm.top_k(a, _by("release_count"), k, ["username", "display_name", "release_count", "module_count"])


def top_authors_by_module_impact(spark, source_dir, excluded=EXCLUDED_OWNERS, k=TOP_K, as_of=None) -> DataFrame:
    """Who matters most: the k authors with the highest module impact."""
    impact = Registry(spark, source_dir, excluded, as_of).module_impact()
    return comm.top_k(
        impact, _by("impact"), k,
        ["username", "display_name", "impact", F.expr("impact div 100").alias("impact_hundreds"), "module_count"],
    )


def top_authors_by_release_impact(spark, source_dir, excluded=EXCLUDED_OWNERS, k=TOP_K, as_of=None) -> DataFrame:
    """The k authors with the highest release impact."""
    impact = Registry(spark, source_dir, excluded, as_of).release_impact()
    return comm.top_k(
        impact, _by("impact"), k,
        ["username", "display_name", "impact", F.expr("impact div 100").alias("impact_hundreds"), "release_count"],
    )


def top_current_authors(spark, source_dir, excluded=EXCLUDED_OWNERS, k=TOP_K, as_of=None) -> DataFrame:
    """The k multi-module authors whose oldest release is most recent."""
    impact = Registry(spark, source_dir, excluded, as_of).release_impact()
    cands = impact.where((F.col("releases") > 0) & (F.col("module_count") > 1)).withColumn(
        "oldest_release_date", F.to_date("oldest_release")
    )
    return comm.top_k(
        cands, _by("oldest_release_date"), k,
        ["username", "display_name", "oldest_release_date", "release_count"],
    )


# ------------------------------------------------------------- histograms

def hist_casual_modules(spark, source_dir, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """Module counts of casual authors (2 to 9 modules), width 1."""
    a = Registry(spark, source_dir, excluded).authors(["module_count"])
    return histogram(a.where(F.col("module_count").between(2, 9)), "module_count", 1)


def hist_prolific_modules(spark, source_dir, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """Module counts of prolific authors (more than 9 modules), width 5."""
    a = Registry(spark, source_dir, excluded).authors(["module_count"])
    return histogram(a.where(F.col("module_count") > 9), "module_count", 5)


def hist_module_age(spark, source_dir, excluded=EXCLUDED_OWNERS, as_of=None) -> DataFrame:
    """Current release ages in years (one decimal), width 0.5."""
    reg = Registry(spark, source_dir, excluded, as_of)
    cur = reg.current()
    return histogram(cur, years_rounded(age_days("created_at", reg.as_of())), 0.5)


def hist_author_newest_age(spark, source_dir, excluded=EXCLUDED_OWNERS, as_of=None) -> DataFrame:
    """Years since each publishing author's newest current release, width 0.5."""
    reg = Registry(spark, source_dir, excluded, as_of)
    impact = reg.module_impact().where(F.col("newest_release").isNotNull())
    return histogram(impact, years_rounded(age_days("newest_release", reg.as_of())), 0.5)


def hist_module_score(spark, source_dir, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """Validation scores of current releases, width 10."""
    return histogram(Registry(spark, source_dir, excluded).current(), "validation_score", 10)


def hist_author_module_score(spark, source_dir, excluded=EXCLUDED_OWNERS, as_of=None) -> DataFrame:
    """Authors' truncated mean current-release scores, width 10."""
    return histogram(Registry(spark, source_dir, excluded, as_of).module_impact(), "average", 10)


def hist_module_impact(spark, source_dir, excluded=EXCLUDED_OWNERS, as_of=None) -> DataFrame:
    """Module impact in hundreds among authors with raw impact over 1000, width 5."""
    impact = Registry(spark, source_dir, excluded, as_of).module_impact()
    return histogram(impact.where(F.col("impact") > 1000), F.expr("impact div 100"), 5)


def hist_author_release_score(spark, source_dir, excluded=EXCLUDED_OWNERS, as_of=None) -> DataFrame:
    """Authors' truncated mean scores over all releases, width 10."""
    return histogram(Registry(spark, source_dir, excluded, as_of).release_impact(), "average", 10)


def hist_release_impact(spark, source_dir, excluded=EXCLUDED_OWNERS, as_of=None) -> DataFrame:
    """Release impact in hundreds among authors with raw impact over 5000, width 50."""
    impact = Registry(spark, source_dir, excluded, as_of).release_impact()
    return histogram(impact.where(F.col("impact") > 5000), F.expr("impact div 100"), 50)


# ---------------------------------------------------------- reference SQL
# DuckDB restatements of the queries above, used by the test suite.


CURRENT_RELEASES_SQL = REGISTRY_CTES + "\nSELECT * FROM current_rel"

AUTHOR_MODULE_IMPACT_SQL = REGISTRY_CTES + "\nSELECT * FROM module_impact"

AUTHOR_RELEASE_IMPACT_SQL = REGISTRY_CTES + """
SELECT username, display_name, module_count, release_count, average, impact,
       newest_release, oldest_release, releases FROM release_impact"""

AUTHOR_SUMMARY_SQL = REGISTRY_CTES + """
SELECT count(*) AS users,
  count(*) FILTER (WHERE module_count = 0) AS never_published,
  count(*) FILTER (WHERE module_count = 1) AS single_module,
  count(*) FILTER (WHERE module_count > 1) AS multiple_modules,
  count(*) FILTER (WHERE module_count = 2) AS two_modules,
  count(*) FILTER (WHERE module_count > 5) AS over_5_modules,
  count(*) FILTER (WHERE module_count > 10) AS over_10_modules,
  count(*) FILTER (WHERE module_count > 20) AS over_20_modules,
  count(*) FILTER (WHERE module_count > 30) AS over_30_modules,
  count(*) FILTER (WHERE module_count > 50) AS over_50_modules
FROM community_authors"""

MODULE_SUMMARY_SQL = REGISTRY_CTES + f"""
SELECT (SELECT count(*) FROM community_modules) AS modules,
  count(*) FILTER (WHERE {age('created_at')} < 365) AS under_1_year,
  count(*) FILTER (WHERE {age('created_at')} > 365) AS over_1_year,
  count(*) FILTER (WHERE {age('created_at')} > 730) AS over_2_years,
  count(*) FILTER (WHERE {age('created_at')} > 1095) AS over_3_years,
  count(*) FILTER (WHERE {age('created_at')} > 1460) AS over_4_years,
  count(*) FILTER (WHERE {age('created_at')} > 1825) AS over_5_years,
  (SELECT count(*) FILTER (WHERE average = 100) FROM module_impact) AS perfect_authors,
  (SELECT count(*) FILTER (WHERE newest_release IS NOT NULL AND {age('newest_release')} < 365)
     FROM module_impact) AS released_last_year,
  (SELECT count(*) FILTER (WHERE oldest_release IS NOT NULL AND {age('oldest_release')} < 365)
     FROM module_impact) AS no_outdated_modules
FROM current_rel"""

RELEASE_SUMMARY_SQL = REGISTRY_CTES + f"""
SELECT (SELECT count(*) FROM community_releases) AS releases,
  count(*) FILTER (WHERE releases = 0) AS no_releases,
  count(*) FILTER (WHERE releases > 0 AND NOT module_count > 1) AS single_module_authors,
  {", ".join(f"count(*) FILTER (WHERE releases > 0 AND {age('newest_release')} > {y * 365}) AS quiet_{y}y" for y in range(1, 6))},
  {", ".join(f"count(*) FILTER (WHERE releases > 0 AND module_count > 1 AND {age('oldest_release')} < {d}) AS multiple_new_{d}d" for d in (30, 90, 180, 365))},
  {", ".join(f"count(*) FILTER (WHERE releases > 0 AND module_count > 9 AND {age('oldest_release')} < {d}) AS prolific_new_{d}d" for d in (90, 180, 365, 730))}
FROM release_impact"""

FADED_AUTHORS_SQL = REGISTRY_CTES + """
SELECT username, display_name, old_releases, new_releases FROM release_impact
WHERE releases > 0 AND old_releases > 25 AND old_releases > 50 * new_releases"""

FADED_ANNUAL_RELEASES_SQL = REGISTRY_CTES + f""",
faded AS (SELECT username FROM release_impact
          WHERE releases > 0 AND old_releases > 25 AND old_releases > 50 * new_releases),
fr AS (SELECT r.owner, {age('r.created_at')} AS a FROM community_releases r JOIN faded f ON f.username = r.owner),
span AS (SELECT CAST(floor(max(a) / 365) AS BIGINT) AS y FROM fr),
per_year AS (SELECT owner, CAST(floor(a / 365) AS BIGINT) AS yr, count(*) AS n FROM fr GROUP BY ALL),
per_author AS (SELECT owner, map_from_entries(list({{'k': yr, 'v': n}})) AS m FROM per_year GROUP BY owner)
SELECT f.username,
  CASE WHEN span.y >= 1 THEN list_transform(range(span.y, 0, -1),
    lambda yy: CAST(coalesce(pa.m[yy], 0) AS BIGINT))
  ELSE [] END AS annual_releases
FROM faded f CROSS JOIN span LEFT JOIN per_author pa ON pa.owner = f.username"""

AUTHOR_COHORTS_SQL = REGISTRY_CTES + """
SELECT a.username,
  coalesce(a.module_count <> 0, false) AS publishing,
  coalesce(a.module_count BETWEEN 2 AND 9, false) AS casual,
  coalesce(a.module_count > 9, false) AS prolific,
  (p.owner IS NOT NULL) AS published,
  (p.owner IS NOT NULL AND coalesce(a.module_count > 1, false)) AS multiple,
  (p.owner IS NOT NULL AND coalesce(a.module_count > 9, false)) AS prolific_published
FROM community_authors a LEFT JOIN (SELECT DISTINCT owner FROM community_releases) p ON p.owner = a.username"""

TOP_AUTHORS_BY_MODULES_SQL = REGISTRY_CTES + top_sql(
    "community_authors", "module_count DESC, username", "username, display_name, module_count, release_count"
)

TOP_AUTHORS_BY_RELEASES_SQL = REGISTRY_CTES + top_sql(
    "community_authors", "release_count DESC, username", "username, display_name, release_count, module_count"
)

TOP_AUTHORS_BY_MODULE_IMPACT_SQL = REGISTRY_CTES + top_sql(
    "module_impact", "impact DESC, username",
    "username, display_name, impact, impact // 100 AS impact_hundreds, module_count",
)

TOP_AUTHORS_BY_RELEASE_IMPACT_SQL = REGISTRY_CTES + top_sql(
    "release_impact", "impact DESC, username",
    "username, display_name, impact, impact // 100 AS impact_hundreds, release_count",
)

TOP_CURRENT_AUTHORS_SQL = REGISTRY_CTES + top_sql(
    "(SELECT *, CAST(oldest_release AS DATE) AS oldest_release_date FROM release_impact "
    "WHERE releases > 0 AND module_count > 1)",
    "oldest_release_date DESC, username",
    "username, display_name, oldest_release_date, release_count",
)

HIST_CASUAL_MODULES_SQL = REGISTRY_CTES + histogram_sql(
    "community_authors", "module_count", 1, "module_count BETWEEN 2 AND 9")
HIST_PROLIFIC_MODULES_SQL = REGISTRY_CTES + histogram_sql(
    "community_authors", "module_count", 5, "module_count > 9")
HIST_MODULE_AGE_SQL = REGISTRY_CTES + histogram_sql(
    "current_rel", f"round({age('created_at')} / 365.0, 1)", 0.5)
HIST_AUTHOR_NEWEST_AGE_SQL = REGISTRY_CTES + histogram_sql(
    "module_impact", f"round({age('newest_release')} / 365.0, 1)", 0.5, "newest_release IS NOT NULL")
HIST_MODULE_SCORE_SQL = REGISTRY_CTES + histogram_sql("current_rel", "validation_score", 10)
HIST_AUTHOR_MODULE_SCORE_SQL = REGISTRY_CTES + histogram_sql("module_impact", "average", 10)
HIST_MODULE_IMPACT_SQL = REGISTRY_CTES + histogram_sql("module_impact", "impact // 100", 5, "impact > 1000")
HIST_AUTHOR_RELEASE_SCORE_SQL = REGISTRY_CTES + histogram_sql("release_impact", "average", 10)
HIST_RELEASE_IMPACT_SQL = REGISTRY_CTES + histogram_sql("release_impact", "impact // 100", 50, "impact > 5000")
