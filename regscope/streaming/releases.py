"""Keep the releases table current from a stream of release records.

Each micro-batch adds a folder, named by its batch id, with the newest record
it holds for every slug. The table is the newest record per slug over all
folders (later ``fetched_at``, then later ``updated_at``, then more downloads),
so late and repeated records settle to the same table that the batch refresh
builds, whatever the batch sizes. Nothing written earlier is changed: a batch
that was stopped halfway is replayed into its own folder after a restart, and
no record is lost or doubled. Invalid records go to a quarantine folder per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clean
from ..session import default_warehouse
from ..sources import raw
from ..sources.tables import empty_table, stream_reader_for, table_exists


def add_releases(batch: DataFrame, batch_id: int, state_path: str, quarantine_path: str) -> None:
    """Store the newest record per slug of one batch of raw release records."""
    clean.release_rejects(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
    valid = clean.valid_releases(batch)
    newest = clean.latest_per_key(valid, "slug", clean.record_order(valid), valid.columns)
    newest.write.mode("overwrite").parquet(f"{state_path}/batch={batch_id}")


def streamed_releases(spark: SparkSession, state_path: str) -> DataFrame:
    """The releases table that the batches so far amount to."""
    if not table_exists(spark, state_path):
        return empty_table(spark, clean.RELEASES_SCHEMA)
    return clean.latest_releases(spark.read.parquet(state_path).drop("batch"), clean.RELEASE_COLUMNS)


def stream_release_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the release stream until all available records are processed and
    return the releases table it maintains.

    ``source_path`` is the folder or file of raw release records to stream
    (default: the source's ``registry_releases``); progress is kept under
    ``<warehouse>/_streams/releases``.
    """
    wh = (warehouse or default_warehouse(spark, source_dir)).rstrip("/")
    state_path = f"{wh}/releases_stream"
    src = source_path or raw.table_path(source_dir, "registry_releases")
    query = (
        stream_reader_for(spark, src, raw.RELEASES, max_files_per_trigger).writeStream
        .foreachBatch(lambda df, batch_id: add_releases(df, batch_id, state_path, f"{wh}/quarantine/releases_stream"))
        .option("checkpointLocation", f"{wh}/_streams/releases")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return streamed_releases(spark, state_path)
