"""Saved registry API pages and other text inputs.

The registry API returns pages of ``{"pagination": {"current": ..., "next": ...},
"results": [record, ...]}``, each naming the next page until the last names none. A folder of saved pages is read as JSON with a
declared schema and exploded into one row per record, in page order, so the
same cleaning operators apply as to the tabular inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import raw

ENTITIES = {
    "users": raw.USERS,
    "modules": raw.MODULES.replace("fetched_at timestamp", "fetched_at string"),
    "releases": raw.RELEASES.replace("fetched_at timestamp", "fetched_at string"),
}


def _record_struct(ddl: str) -> str:
    fields = []
    depth, cur = 0, ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            fields.append(cur.strip())
            cur = ""
        else:
            cur += ch
    fields.append(cur.strip())
    return "struct<" + ",".join(f.replace(" ", ":", 1) for f in fields) + ">"


def page_schema(entity: str) -> str:
    return f"pagination struct<current:string,next:string>, results array<{_record_struct(ENTITIES[entity])}>"


def read_registry_pages(spark: SparkSession, path: str, entity: str, multi_line: bool = True) -> DataFrame:
    """Records of ``entity`` (users, modules or releases) from saved pages.

    Each page file holds one JSON document (``multi_line``) or one page per
    line. Adds ``page_file`` and ``page_index`` so the API order is kept.
    """
    pages = spark.read.schema(page_schema(entity)).option("multiLine", multi_line).json(path)
    exploded = pages.select(
        F.input_file_name().alias("page_file"), F.posexplode("results").alias("page_index", "record")
    )
    return exploded.select("page_file", "page_index", "record.*")


def page_problems(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Where the chain of saved pages is broken, so that the pages concerned are fetched again.

    One row for each link: ``missing`` (a page names it as the next one, but it was not
    saved), ``repeated`` (saved more than once, so records repeat) or ``unlinked`` (no saved page
    leads there, other than the first). ``page_files`` are the files that hold or name
    it. A page that does not say which one it is counts as ``unnamed``.
    """
    schema = "pagination struct<current:string,next:string,previous:string>"
    pages = spark.read.schema(schema).option("multiLine", multi_line).json(path).select("pagination.*", F.input_file_name().alias("file"))
    saved = pages.groupBy(F.col("current").alias("link")).agg(
        F.count("*").alias("copies"), F.sort_array(F.collect_set("file")).alias("saved_in"), F.bool_or(F.col("previous").isNull()).alias("first"),
    )
    named = pages.where("next IS NOT NULL").groupBy(F.col("next").alias("link")).agg(F.sort_array(F.collect_set("file")).alias("named_in"))
    both = saved.join(named, "link", "full")
    problem = (
        F.when(F.col("link").isNull(), "unnamed").when(F.col("copies").isNull(), "missing")
        .when(F.col("copies") > 1, "repeated").when(F.col("named_in").isNull() & ~F.col("first"), "unlinked")
    )
    found = both.select("link", problem.alias("problem"), F.coalesce("saved_in", "named_in").alias("page_files"))
    return found.where(F.col("problem").isNotNull())


def read_star_list(spark: SparkSession, path: str) -> DataFrame:
    """A headerless ``repo,stars`` CSV star list, both columns as text."""
    return spark.read.schema(raw.REPO_STARS).option("header", False).csv(path)


def write_star_list(df: DataFrame, path: str) -> None:
    """Write ``repo, stars`` as a headerless CSV star list."""
    df.select("repo", "stars").write.mode("errorifexists").option("header", False).csv(path)
