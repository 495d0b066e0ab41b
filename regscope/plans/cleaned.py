"""Cleaned registry tables that all queries share.

Picking one record per key and parsing its metadata needs most columns of the
raw records. That is done once for each state of the raw files: the typed
result is kept as Parquet in the warehouse, and a query reads only the columns
it needs from there. The folder is named by the raw files' names, sizes and
times, so changed input is cleaned anew. Results of earlier states stay until
someone deletes them. Within ``saving(False)`` nothing is kept: tables that no
earlier query left are cleaned as part of the query itself.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from ..operators import clean
from ..session import default_warehouse
from ..sources import raw
from ..sources.tables import complete_folder, files_digest

RULES = 2  # raise it when the cleaning rules change, so that tables kept earlier are not used again

TABLES = {
    "authors": ("registry_users", clean.authors_table, clean.AUTHOR_COLUMNS, clean.AUTHORS_SCHEMA),
    "modules": (
        "registry_modules", clean.modules_table, clean.MODULE_COLUMNS + clean.DECLARED_COLUMNS,
        f"{clean.MODULES_SCHEMA}, {clean.DECLARED_SCHEMA}",
    ),
    "releases": (
        "registry_releases", clean.releases_table, clean.RELEASE_COLUMNS + clean.DECLARED_COLUMNS,
        f"{clean.RELEASES_SCHEMA}, {clean.DECLARED_SCHEMA}",
    ),
}


_SAVES: ContextVar[bool] = ContextVar("saves", default=True)


@contextmanager
def saving(allowed: bool) -> Iterator[None]:
    """Whether the queries built inside may keep cleaned tables in the warehouse."""
    token = _SAVES.set(allowed and _SAVES.get())
    try:
        yield
    finally:
        _SAVES.reset(token)


def saves_unless_dry(refresh: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets a refresh keep cleaned tables only if it is not called with ``dry_run``."""
    takes = signature(refresh)

    @wraps(refresh)
    def run(*args, **kwargs) -> DataFrame:
        with saving(not takes.bind(*args, **kwargs).arguments.get("dry_run", False)):
            return refresh(*args, **kwargs)

    return run


def cleaned_table(spark: SparkSession, source_dir: str, name: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the cleaned ``authors``, ``modules`` or ``releases``.

    Every build writes a folder of its own and only whole ones are read, so
    sessions may build at the same time and a build that was stopped does no harm.
    """
    raw_name, build, all_columns, schema = TABLES[name]
    state = files_digest(spark, raw.table_path(source_dir, raw_name))
    rules = hashlib.sha1(f"{RULES} {schema}".encode()).hexdigest()[:8]
    folder = f"{default_warehouse(spark, source_dir)}/cleaned/{name}-{state}-{rules}"
    found = complete_folder(spark, folder)
    if found is None and not _SAVES.get():
        return build(raw.read_raw(spark, source_dir, raw_name), list(columns))
    if found is None:
        found = f"{folder}/{uuid.uuid4().hex}"
        build(raw.read_raw(spark, source_dir, raw_name), all_columns).write.parquet(found)
    return spark.read.schema(schema).parquet(found).select(*columns)


def authors(spark: SparkSession, source_dir: str, columns: Sequence[str] = clean.AUTHOR_COLUMNS) -> DataFrame:
    """Authors, one row per username."""
    return cleaned_table(spark, source_dir, "authors", columns)


def modules(spark: SparkSession, source_dir: str, columns: Sequence[str] = clean.MODULE_COLUMNS) -> DataFrame:
    """Modules of all owners, one row per slug."""
    return cleaned_table(spark, source_dir, "modules", columns)


def releases(spark: SparkSession, source_dir: str, columns: Sequence[str] = clean.RELEASE_COLUMNS) -> DataFrame:
    """Releases of all owners, deleted ones included, one row per slug."""
    return cleaned_table(spark, source_dir, "releases", columns)
