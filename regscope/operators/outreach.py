"""Starred repositories whose module is not in the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import first_slash_to_dash
from ..functions.metadata import stated_name
from .ranking import global_position

# Only plain `owner/repo` names made of ASCII word characters are considered.
REPO_NAME = r"^[A-Za-z0-9_]+/[A-Za-z0-9_]+$"


def outreach_candidates(
    stars: DataFrame, metadata: DataFrame, module_slugs: DataFrame, code_host: str, checkpoint
) -> DataFrame:
    """Repos with a metadata name that no registered module has, ranked by
    stars (descending, nulls last) then URL."""
    counted = stars.where(F.col("repo").rlike(REPO_NAME)).select(
        "repo", F.trim(F.col("stars")).try_cast("bigint").alias("stars")
    )
    per_repo = counted.groupBy("repo").agg(F.max("stars").alias("stars"))
    declared = metadata.select(
        "repo", first_slash_to_dash(stated_name(F.col("metadata"))).alias("module")
    ).where(F.col("module").isNotNull())
    unregistered = declared.join(
        module_slugs.select(F.col("slug").alias("module")), "module", "left_anti"
    ).select("repo").distinct()
    hits = per_repo.join(unregistered, "repo", "left_semi").select(
        F.concat(F.lit(f"https://{code_host}/"), F.col("repo")).alias("url"), "stars"
    )
    order = [F.col("stars").desc_nulls_last(), F.col("url").asc()]
    return global_position(hits, order, checkpoint).select("position", "url", "stars")
