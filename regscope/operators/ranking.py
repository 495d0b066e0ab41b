"""Global 1-based positions over a total order, computed in parallel."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(
    df: DataFrame,
    order: Sequence[Column],
    checkpoint: Callable[[DataFrame], DataFrame],
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with a ``position`` column numbering rows 1..n in ``order``.

    Rows are range-partitioned by the order, numbered within each partition,
    and shifted by the row counts of the partitions before them. Only the
    per-partition counts (one row per partition) are combined in a single
    place, so no task ever holds more than one range of rows. ``order`` must
    be total (end with a unique column).
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = checkpoint(
        df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_pid")
        .withColumn("position", (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_off")
    )
