"""Helpers shared by the document operations."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ..session import checkpoint_dir


def read_table(spark: SparkSession, source_dir: str, name: str, columns: Sequence[str] = ()) -> DataFrame:
    """One Parquet table of ``source_dir``, with only the wanted columns."""
    df = spark.read.parquet(f"{source_dir}/{name}.parquet")
    return df.select(*columns) if columns else df


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later steps neither repeat the work nor depend on a single executor."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def free_shuffles(spark: SparkSession) -> None:
    """Delete the shuffle files of finished steps now.

    Spark deletes them when the driver's JVM collects the plans that made them,
    which an idle driver may put off for half an hour. Steps that write much
    would fill the disks by then. Python lets go of its own handles first.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def add_columns(
    docs: DataFrame,
    fields: StructType,
    compute: Callable[[Iterator[pa.Array]], Iterable[Sequence[pa.Array]]],
    text_col: str = "text",
) -> DataFrame:
    """Add columns that Python computes from the text, batch by batch.

    ``compute`` takes an iterator of text columns and yields, for each of them,
    one array for each of ``fields``. Every other column passes through
    untouched; a column of ``docs`` named like a new one is replaced.
    """
    new = {f.name for f in fields}
    keep = [c for c in docs.columns if c not in new or c == text_col]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"))
    schema = StructType([StructField("row", packed.schema["row"].dataType, False), *fields.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Array] = []

        def texts() -> Iterator[pa.Array]:
            for batch in batches:
                waiting.append(batch.column(0))
                yield batch.column(0).field(text_col)

        for columns in compute(texts()):
            row = waiting.pop(0)
            made = [c.cast(f.type) if c.type != f.type else c for c, f in zip(columns, list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([row, *made], names=arrow.names)

    out = packed.mapInArrow(run, schema)
    shown = [F.col("row").getField(c).alias(c) for c in keep if c not in new]
    return out.select(*shown, *[F.col(n) for n in fields.names])


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable node of every node that has an edge: ``(node, root)``.

    Alternates two star contractions until every edge points at its
    component's smallest node. Each round moves every edge a constant number
    of times and saves its result, so hubs and long chains both settle in a
    number of rounds that grows with the logarithm of the component size.
    """
    def hooked(pairs: DataFrame) -> DataFrame:
        """Pairs (node, other) rewritten to point at the least of a node's neighbours and itself."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(least, "u")

    def signature(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    now = saved(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    )
    seen = signature(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = hooked(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        small = hooked(large)
        small = (
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v")))
            .where("u <> v").distinct()
        )
        now = saved(small)
        before, seen = seen, signature(now)
        if seen == before:
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Adds each row's place within its ``group`` (pos, from 0) and the group's size (total).

    Rows are dealt out by ranges of the whole order, so many tasks share a large
    group, and only one count for each group and task is added up. ``rows`` are
    read twice: save them first if they are costly. Rows that tie are numbered in
    any order.
    """
    ranged = saved(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_line", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    )
    runs = ranged.groupBy(F.col(group).alias("_g"), F.col("_part").alias("_p")).agg(F.min("_line").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_g")
    runs = runs.select(
        "_g", "_p", F.sum("_n").over(whole).alias("total"),
        (F.sum("_n").over(whole.orderBy("_p")) - F.col("_n") - F.col("_first")).alias("_shift"),
    )
    placed = ranged.join(runs, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")))
    return placed.withColumn("pos", F.col("_line") + F.col("_shift")).drop("_part", "_line", "_g", "_p", "_shift")
