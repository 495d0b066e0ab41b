"""Tables whose rows are replaced key by key, without rewriting the rest.

Rows lie in a fixed number of buckets by the hash of their key. A replacement writes
new folders for the buckets that its keys fall into, and then a small version record
that says which folder holds each bucket. Readers follow the newest finished
record. Until it is finished the table is the old one, from then on the new one,
wherever a job is stopped. One job at a time may write; of two, the second fails.

Nothing is deleted: earlier versions stay readable, and their folders can be
removed once no version in use names them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import checkpointer, child_folders, empty_table, table_exists


def replace_by_key(old: DataFrame, new_rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Old rows whose key is not in ``keys``, plus ``new_rows``.

    Keys come from the set being refreshed, not from the new rows, so a key
    whose refresh yields no rows ends up with none.
    """
    gone = keys.select(F.col(key).alias("_gone")).distinct()
    kept = old.join(gone, F.col(key).eqNullSafe(F.col("_gone")), "left_anti")
    return kept.unionByName(new_rows.select(*old.columns))


def checked_rows(rows: DataFrame, schema: str) -> DataFrame:
    """``rows`` in the declared types, with a ``reason`` for each row that does not fit.

    A column declared NOT NULL must have a value (``missing <column>``), and a value must
    be readable as the declared type (``bad <column>``). Columns that ``rows`` lacks count as
    missing, columns that are not declared are left out.
    """
    fields = StructType.fromDDL(schema).fields
    given = {f.name: F.col(f"`{f.name}`") if f.name in rows.columns else F.lit(None) for f in fields}
    typed = {f.name: given[f.name].try_cast(f.dataType) for f in fields}
    reasons = [F.when(given[f.name].isNull(), F.lit(f"missing {f.name}")) for f in fields if not f.nullable]
    reasons += [F.when(given[f.name].isNotNull() & typed[f.name].isNull(), F.lit(f"bad {f.name}")) for f in fields]
    return rows.select(*[c.alias(name) for name, c in typed.items()], F.coalesce(*reasons).alias("reason"))


class KeyedTable:
    """A table at ``path`` with the declared ``schema`` (NOT NULL marks required columns)."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = 64):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.hash(key), F.lit(self.buckets))

    def versions(self) -> list[str]:
        """Finished versions, oldest first."""
        return [v for v in child_folders(self.spark, f"{self.path}/versions") if table_exists(self.spark, f"{v}/_SUCCESS")]

    def _folders(self, version: str | None = None) -> dict[int, str]:
        """The folder of each bucket that has rows: one small record for each bucket."""
        version = version or next(reversed(self.versions()), None)
        if version is None:
            return {}
        return dict(self.spark.read.schema("bucket int, folder string").json(version).collect())

    def _commit(self, folders: dict[int, str]) -> None:
        number = len(child_folders(self.spark, f"{self.path}/versions"))
        record = self.spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1)
        record.write.mode("errorifexists").json(f"{self.path}/versions/{number:09d}")

    def _rows(self, folders: Iterable[tuple[int, str]]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}/bucket={bucket}" for bucket, folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else empty_table(self.spark, self.schema)

    def create(self) -> bool:
        """Creates an empty table unless there is one; True if created."""
        if self.versions():
            return False
        self._commit({})
        return True

    def read(self, version: str | None = None) -> DataFrame:
        """The newest version, or the given one; no rows if the table does not exist."""
        return self._rows(self._folders(version).items())

    def replace(self, keys: DataFrame, rows: DataFrame) -> int:
        """Replaces all rows of ``keys`` by ``rows``, which hold no other keys, in the buckets concerned.

        Rows that do not fit the schema are added to ``rejects`` beside the table
        instead, with the reason. Returns how many buckets were written.
        """
        checkpoint = checkpointer(self.spark)
        keys = checkpoint(keys.select(self.key).distinct())
        touched = {r[0] for r in keys.select(self._bucket(F.col(self.key))).distinct().collect()}  # at most one for each bucket
        if not touched:
            return 0
        rows = checkpoint(checked_rows(rows, self.schema))
        rejects = rows.where("reason IS NOT NULL")
        if not rejects.isEmpty():
            rejects.write.mode("append").parquet(f"{self.path}/rejects")
        now = self._folders()
        old = self._rows((b, f) for b, f in now.items() if b in touched)
        fresh = replace_by_key(old, rows.where("reason IS NULL"), keys, self.key)
        folder = uuid.uuid4().hex
        dealt = fresh.withColumn("bucket", self._bucket(F.col(self.key))).hint("rebalance", "bucket")  # splits hot buckets
        dealt.write.partitionBy("bucket").parquet(f"{self.path}/data/{folder}")
        written = {int(f.rpartition("=")[2]): folder for f in child_folders(self.spark, f"{self.path}/data/{folder}") if "/bucket=" in f}
        self._commit({b: f for b, f in now.items() if b not in touched} | written)
        return len(touched)

    def delete(self, keys: DataFrame) -> int:
        """Deletes all rows of ``keys``."""
        return self.replace(keys, empty_table(self.spark, self.schema))
