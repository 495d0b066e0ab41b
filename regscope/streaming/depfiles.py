"""Keep the deployment-usage table current as dependency file contents
arrive as a stream.

File paths and registered modules are static inputs. Each micro-batch parses
the files it brings (a content without a path row gives nothing) and adds two
folders named by its batch id: the usage rows, and the ids of the files they
came from. The table holds, for every file, the rows of the last batch that
brought it, so a file that no longer declares anything has no rows. Nothing
written earlier is read or changed by a batch, and replaying one after a stop
gives the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..defaults import CODE_HOST
from ..operators import catalog, clean
from ..operators import deployment as dep
from ..plans import cleaned
from ..session import default_warehouse
from ..sources import raw
from ..sources.tables import empty_table, stream_reader_for, table_exists


def add_usage(batch: DataFrame, batch_id: int, paths: DataFrame, url_index: DataFrame, state_path: str, code_host: str) -> None:
    """Store the usage rows of one batch of file contents."""
    files = dep.depfiles(paths, batch.select("id", "content", "md5"))
    files = clean.latest_per_key(files, "id", [F.col("repo_name")], files.columns)
    usage = dep.deployment_usage(dep.extract_module_refs(files), url_index, code_host, ["id", *dep.USAGE_COLUMNS])
    usage.write.mode("overwrite").parquet(f"{state_path}/rows/batch={batch_id}")
    files.select("id").write.mode("overwrite").parquet(f"{state_path}/files/batch={batch_id}")


def streamed_usage(spark: SparkSession, state_path: str) -> DataFrame:
    """The usage table that the batches so far amount to."""
    if not table_exists(spark, f"{state_path}/files"):
        return empty_table(spark, dep.USAGE_SCHEMA)
    last = spark.read.schema("id bigint, batch bigint").parquet(f"{state_path}/files").groupBy("id").agg(F.max("batch").alias("batch"))
    rows = spark.read.schema(f"id bigint, {dep.USAGE_SCHEMA}, batch bigint").parquet(f"{state_path}/rows")
    return rows.join(last, ["id", "batch"]).select(*dep.USAGE_COLUMNS)


def stream_depfile_usage(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    texts_path: str | None = None,
    max_files_per_trigger: int | None = None,
    code_host: str = CODE_HOST,
) -> DataFrame:
    """Run the dependency-file stream over all available contents and return
    the usage table it maintains (progress under ``_streams/depfiles``)."""
    wh = (warehouse or default_warehouse(spark, source_dir)).rstrip("/")
    state_path = f"{wh}/usage_stream"
    paths = raw.read_depfile_paths(spark, source_dir)
    index = catalog.source_url_index(cleaned.modules(spark, source_dir, ["slug", "source"]), code_host)
    texts = texts_path or raw.table_path(source_dir, "depfile_texts")
    query = (
        stream_reader_for(spark, texts, raw.DEPFILE_TEXTS, max_files_per_trigger).writeStream
        .foreachBatch(lambda df, batch_id: add_usage(df, batch_id, paths, index, state_path, code_host))
        .option("checkpointLocation", f"{wh}/_streams/depfiles")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return streamed_usage(spark, state_path)
