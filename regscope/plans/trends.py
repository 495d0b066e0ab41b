"""Queries on how the registry changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..defaults import EXCLUDED_OWNERS
from ..operators import forecast, requirements, trends
from . import cleaned
from .registry import Registry


def release_cadence(spark: SparkSession, source_dir: str, excluded=EXCLUDED_OWNERS, as_of=None) -> DataFrame:
    """Release rhythm per community author, to tell active maintainers from one-off publishers."""
    reg = Registry(spark, source_dir, excluded, as_of)
    authors = reg.authors(["username", "display_name", "module_count"])
    return trends.release_cadence(authors, reg.releases(["owner", "created_at"]), reg.as_of())


def author_retention(spark: SparkSession, source_dir: str, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """How many authors of each starting year still release in later years."""
    return trends.author_retention(Registry(spark, source_dir, excluded).releases(["owner", "created_at"]))


def registry_growth(spark: SparkSession, source_dir: str, excluded=EXCLUDED_OWNERS) -> DataFrame:
    """Month by month, whether the community grows."""
    return trends.registry_growth(Registry(spark, source_dir, excluded).releases(["owner", "name", "created_at"]))


def support_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Releases that drop support for a system or platform, and whether the major version warned of it."""
    flags = [f"platform_{m}x" for m in trends.PLATFORM_MAJORS]
    columns = ["slug", "owner", "name", "version", "operatingsystem", "platform_range", *flags]
    return trends.support_drops(cleaned.releases(spark, source_dir, columns))


def major_release_uptake(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast the registry follows each new major release."""
    columns = ["slug", "owner", "name", "version", "created_at", "declared_dependencies"]
    return requirements.major_release_uptake(cleaned.releases(spark, source_dir, columns))


def release_forecast(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """How likely each author is to release anything in the year after ``as_of``."""
    return forecast.release_forecast(cleaned.releases(spark, source_dir, ["owner", "created_at"]), as_of)
