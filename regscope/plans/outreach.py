"""Outreach: starred repositories whose module is not yet published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..defaults import CODE_HOST
from ..operators.outreach import outreach_candidates
from ..sources import raw
from ..sources.tables import checkpointer, write_csv_report
from . import cleaned
from .registry_sql import REGISTRY_CTES


def outreach_report(spark: SparkSession, source_dir: str, output: str | None = None,
                    code_host: str = CODE_HOST) -> DataFrame:
    """Starred repos whose declared module no registered module matches,
    most-starred first. With ``output`` the rows are also written there as
    headerless CSV in position order; an existing path is refused."""
    slugs = cleaned.modules(spark, source_dir, ["slug"])
    report = outreach_candidates(
        raw.read_repo_stars(spark, source_dir), raw.read_repo_metadata(spark, source_dir),
        slugs, code_host, checkpointer(spark),
    )
    if output is not None:
        write_csv_report(report, output, order=["position"])
    return report


OUTREACH_REPORT_SQL = REGISTRY_CTES + """,
st AS (SELECT repo, max(TRY_CAST(trim(stars, ' ') AS BIGINT)) AS stars FROM repo_stars
       WHERE regexp_matches(repo, '^[A-Za-z0-9_]+/[A-Za-z0-9_]+$') GROUP BY repo),
md AS (SELECT repo, regexp_replace(json_extract_string(metadata, '$.name'), '^([^/]*)/', '\\1-') AS module
       FROM repo_metadata WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT'
         AND json_extract_string(metadata, '$.name') IS NOT NULL),
un AS (SELECT DISTINCT repo FROM md WHERE module NOT IN (SELECT slug FROM modules)),
hits AS (SELECT 'https://githost.example/' || st.repo AS url, st.stars FROM st JOIN un USING (repo))
SELECT row_number() OVER (ORDER BY stars DESC NULLS LAST, url) AS position, url, stars FROM hits"""
