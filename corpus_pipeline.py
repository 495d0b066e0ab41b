"""From raw documents to training ids: the stages of the corpus build, in order.

Every stage takes the documents that the one before it kept. ``run`` writes the
result of each stage as Parquet in the shared checkpoint folder and reads it
back, so a lost executor costs one stage at most. A new run starts with the first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from regscope.llm.common import read_table
from regscope.llm.contamination import drop_contaminated
from regscope.llm.fingerprints import keep_one_of_each_group
from regscope.llm.lines import drop_repeated_lines
from regscope.llm.pieces import encoded, model_bytes
from regscope.llm.quality import keep_good
from regscope.session import checkpoint_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line of the corpus."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of what is left."""
    return encoded(docs, model_bytes())


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
