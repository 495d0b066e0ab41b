"""Fixed-width histograms of a numeric series.

Nulls are dropped; with n values left the bin width is ``min(width, n)``
(short series get narrower bins); bin i covers ``[i*w, (i+1)*w)``. Rows run
densely from the lowest to the highest occupied bin, empty bins included
with count 0, so a chart can be drawn straight from the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import checkpointer


def histogram(df: DataFrame, value: str | Column, width: float) -> DataFrame:
    """Dense histogram of ``value``: columns bin_start double, count bigint.

    The series is read once and reduced to (value, count) pairs with a
    map-side combined aggregate, which is checkpointed; everything after
    that works on the distinct values only. The bin width and the lowest and
    highest bin come from one one-row aggregate over those pairs, so the
    final plan carries them as constants instead of re-reading the input.
    """
    spark = df.sparkSession
    col = F.col(value) if isinstance(value, str) else value
    counts = checkpointer(spark)(
        df.select(col.cast("double").alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy("x")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    stats = (
        counts.agg(F.sum("c").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
        .select(F.least(F.lit(float(width)), F.col("n").cast("double")).alias("w"), "lo", "hi")
        .select("w", F.floor(F.col("lo") / F.col("w")).alias("lo"), F.floor(F.col("hi") / F.col("w")).alias("hi"))
        .first()
    )
    if stats["lo"] is None:
        return spark.createDataFrame([], "bin_start double, count bigint")
    w = F.lit(stats["w"]).cast("double")
    binned = counts.groupBy(F.floor(F.col("x") / w).alias("i")).agg(F.sum("c").alias("count"))
    bins = spark.range(stats["lo"], stats["hi"] + 1).select(F.col("id").alias("i"))
    return (
        bins.join(binned, "i", "left")
        .select(
            (F.col("i") * w).alias("bin_start"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin_start")
    )
