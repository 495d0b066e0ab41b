"""Tables at rest: Parquet folders under a warehouse path that are replaced as a whole."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def checkpointer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """A function that eagerly checkpoints a DataFrame in the session's
    checkpoint folder (reliable storage, unlike a local checkpoint)."""
    checkpoint_dir(spark)

    def run(df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True)

    return run


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table (its success marker or files)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    return len(fs.listStatus(p)) > 0


def files_digest(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files at or below ``path``."""
    fs, p = _fs_path(spark, path)
    listed, files = fs.listFiles(p, True), []
    while listed.hasNext():
        f = listed.next()
        files.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode("utf-8")).hexdigest()[:16]


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """What lies directly in the folder ``path``, sorted; nothing if it does not exist."""
    fs, p = _fs_path(spark, path)
    return sorted(f.getPath().toString() for f in fs.listStatus(p)) if fs.exists(p) else []


def complete_folder(spark: SparkSession, parent: str) -> str | None:
    """The first folder directly below ``parent`` that a finished write left, if any."""
    return next((f for f in child_folders(spark, parent) if table_exists(spark, f"{f}/_SUCCESS")), None)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` if none exists."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty_table(spark, schema)


def write_csv_report(df: DataFrame, path: str, order: Sequence[str] | None = None) -> None:
    """Headerless CSV; refuses an existing ``path``. With ``order`` the part
    files are written in that global order."""
    out = df.orderBy(*order) if order else df
    out.write.mode("errorifexists").option("header", False).option("escape", '"').csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` (which must not read it)."""
    df.write.mode("overwrite").parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_reader_for(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None):
    """A streaming Parquet DataFrame over ``path``: a folder as is, or a single
    file through its folder and a file-name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")
