"""Cleaned registry tables derived from one source folder.

``Registry`` gives the authors, modules and releases tables with only the
columns a query asks for, limited to community owners unless told otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from ..defaults import EXCLUDED_OWNERS
from ..functions.timestamps import as_of_column
from ..operators import clean
from ..operators import community as comm
from ..sources import raw
from . import cleaned


class Registry:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        excluded: Iterable[str] = EXCLUDED_OWNERS,
        as_of=None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.excluded = tuple(excluded or ())
        self._as_of = as_of

    @cached_property
    def _as_of_col(self) -> Column:
        return as_of_column(raw.read_releases(self.spark, self.source_dir), self._as_of)

    def as_of(self) -> Column:
        """Reporting date: the given ``as_of`` or the data's snapshot date."""
        return self._as_of_col

    def _table(self, read, columns: Sequence[str], owner: str, community: bool) -> DataFrame:
        df = read(self.spark, self.source_dir, list(dict.fromkeys([*columns, owner])))
        return (comm.community(df, self.excluded, owner) if community else df).select(*columns)

    def authors(self, columns: Sequence[str] | None = None, community: bool = True) -> DataFrame:
        return self._table(cleaned.authors, columns or clean.AUTHOR_COLUMNS, "username", community)

    def modules(self, columns: Sequence[str] | None = None, community: bool = True) -> DataFrame:
        return self._table(cleaned.modules, columns or clean.MODULE_COLUMNS, "owner", community)

    def releases(self, columns: Sequence[str] | None = None, community: bool = True) -> DataFrame:
        return self._table(cleaned.releases, columns or clean.RELEASE_COLUMNS, "owner", community)

    def current(self, columns: Sequence[str] = ("owner", "version", "created_at", "validation_score", "metadata")) -> DataFrame:
        """Community current releases with ``columns`` of the release."""
        return comm.current_releases(
            self.modules(["slug", "owner", "releases"]),
            self.releases(["slug", *columns]),
        )

    def module_impact(self) -> DataFrame:
        return comm.author_module_impact(
            self.authors(["username", "display_name", "module_count"]), self.current(), self.as_of()
        )

    def release_stats(self) -> DataFrame:
        """Per-owner release aggregates over community releases."""
        return comm.release_stats(self.releases(["slug", "owner", "created_at", "validation_score"]), self.as_of())

    def release_impact(self) -> DataFrame:
        return comm.author_release_impact(
            self.authors(["username", "display_name", "module_count", "release_count"]),
            None, self.as_of(), stats=self.release_stats(),
        )
