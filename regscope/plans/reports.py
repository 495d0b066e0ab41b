"""The community reports: histograms, headline counts and rankings,
assembled into one long-form DataFrame per report.

Every report row is ``(section, position, label, value, detail)``: a
histogram bin, a named count or a ranked entry. All sections are bounded
(bins, fixed counts, top-k), so a report is small however large the
registry is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..defaults import EXCLUDED_OWNERS, TOP_K
from ..functions.names import author_label, report_date
from . import community as c
from . import graph as g

REPORT_SCHEMA = "section string, position bigint, label string, value double, detail string"


def _hist(name: str, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        F.row_number().over(Window.orderBy("bin_start")).cast("bigint").alias("position"),
        F.format_number("bin_start", 1).alias("label"),
        F.col("count").cast("double").alias("value"),
        F.lit(None).cast("string").alias("detail"),
    )


def _counts(name: str, df: DataFrame) -> DataFrame:
    cols = df.columns
    stack = ", ".join(f"'{col}', CAST({col} AS DOUBLE)" for col in cols)
    long = df.selectExpr(f"stack({len(cols)}, {stack}) AS (label, value)")
    order = F.expr("array_position(array(" + ", ".join(f"'{col}'" for col in cols) + "), label)")
    return long.select(
        F.lit(name).alias("section"), order.cast("bigint").alias("position"), "label", "value",
        F.lit(None).cast("string").alias("detail"),
    )


def _ranked(name: str, df: DataFrame, label: Column, value: Column, detail: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"), "position", label.alias("label"), value.cast("double").alias("value"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _who() -> Column:
    return author_label("display_name", "username")


def authors_report(spark: SparkSession, source_dir: str, excluded=EXCLUDED_OWNERS, k: int = TOP_K) -> DataFrame:
    """Module-count histograms, ten author counts, top authors by modules and by releases."""
    return _union([
        _hist("casual_modules", c.hist_casual_modules(spark, source_dir, excluded)),
        _hist("prolific_modules", c.hist_prolific_modules(spark, source_dir, excluded)),
        _counts("author_counts", c.author_summary(spark, source_dir, excluded)),
        _ranked("top_by_modules", c.top_authors_by_modules(spark, source_dir, excluded, k), _who(),
                F.col("module_count"), F.format_string("%d releases", "release_count")),
        _ranked("top_by_releases", c.top_authors_by_releases(spark, source_dir, excluded, k), _who(),
                F.col("release_count"), F.format_string("%d modules", "module_count")),
    ])


def modules_report(spark, source_dir, excluded=EXCLUDED_OWNERS, k: int = TOP_K, as_of=None) -> DataFrame:
    """Five histograms, ten module counts and the top authors by module impact."""
    return _union([
        _hist("module_age_years", c.hist_module_age(spark, source_dir, excluded, as_of)),
        _hist("author_newest_age_years", c.hist_author_newest_age(spark, source_dir, excluded, as_of)),
        _hist("module_score", c.hist_module_score(spark, source_dir, excluded)),
        _hist("author_module_score", c.hist_author_module_score(spark, source_dir, excluded, as_of)),
        _hist("module_impact_hundreds", c.hist_module_impact(spark, source_dir, excluded, as_of)),
        _counts("module_counts", c.module_summary(spark, source_dir, excluded, as_of)),
        _ranked("top_by_module_impact", c.top_authors_by_module_impact(spark, source_dir, excluded, k, as_of),
                _who(), F.col("impact_hundreds"), F.format_string("%d modules", "module_count")),
    ])


def releases_report(spark, source_dir, excluded=EXCLUDED_OWNERS, k: int = TOP_K, as_of=None) -> DataFrame:
    """Two histograms, sixteen counts, top authors by release impact, top
    current authors and faded authors with their yearly series."""
    faded = c.faded_authors(spark, source_dir, excluded, as_of).join(
        c.faded_annual_releases(spark, source_dir, excluded, as_of), "username"
    )
    faded_ranked = faded.select(
        F.row_number().over(Window.orderBy(F.col("old_releases").desc(), "username")).cast("bigint").alias("position"),
        "username", "display_name", "old_releases",
        F.array_join(F.transform("annual_releases", lambda x: x.cast("string")), " ").alias("series"),
    )
    return _union([
        _hist("author_release_score", c.hist_author_release_score(spark, source_dir, excluded, as_of)),
        _hist("release_impact_hundreds", c.hist_release_impact(spark, source_dir, excluded, as_of)),
        _counts("release_counts", c.release_summary(spark, source_dir, excluded, as_of)),
        _ranked("top_by_release_impact", c.top_authors_by_release_impact(spark, source_dir, excluded, k, as_of),
                _who(), F.col("impact_hundreds"), F.format_string("%d releases", "release_count")),
        _ranked("top_current_authors", c.top_current_authors(spark, source_dir, excluded, k, as_of), _who(),
                F.col("release_count"), report_date("oldest_release_date")),
        _ranked("faded_authors", faded_ranked, _who(), F.col("old_releases"), F.col("series")),
    ])


def relationships_report(spark, source_dir, excluded=EXCLUDED_OWNERS, k: int = TOP_K) -> DataFrame:
    """Dependant histograms, top modules by dependants and top connected authors."""
    return _union([
        _hist("low_dependants", g.hist_low_dependants(spark, source_dir, excluded)),
        _hist("high_dependants", g.hist_high_dependants(spark, source_dir, excluded)),
        _hist("author_dependants", g.hist_author_dependants(spark, source_dir, excluded, k)),
        _ranked("top_by_dependants", g.top_modules_by_dependants(spark, source_dir, excluded, k),
                F.col("release_slug"), F.col("dependants"), F.col("name")),
        _ranked("top_connected_authors", g.top_connected_authors(spark, source_dir, excluded, k), _who(),
                F.col("shown_average"),
                F.format_string("%d modules, %d releases", "module_count", "release_count")),
    ])


REPORTS = {
    "authors": authors_report,
    "modules": modules_report,
    "releases": releases_report,
    "relationships": relationships_report,
}


def community_report(spark, source_dir, reports=("authors", "modules", "releases", "relationships"),
                     excluded=EXCLUDED_OWNERS) -> DataFrame:
    """Several reports together; ``section`` is prefixed with the report name."""
    parts = []
    for name in reports:
        part = REPORTS[name](spark, source_dir, excluded)
        parts.append(part.withColumn("section", F.concat(F.lit(f"{name}."), F.col("section"))))
    return _union(parts)
