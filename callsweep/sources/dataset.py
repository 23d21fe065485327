"""Sources of the phone system's tables: a folder, a job's earlier output, or DataFrames."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callsweep.sinks import filesystem
from callsweep.sinks.store import Part, TableStore
from callsweep.sources.schemas import DAY_COLUMN, SCHEMAS, get_schema


class TableSource(Protocol):
    """An interface for looking up tables by name."""

    def table(self, name: str) -> DataFrame:
        """Return the table ``name`` as a DataFrame."""


@dataclass(frozen=True)
class Dataset:
    """Tables stored at ``<folder>/<name>.parquet``, each a single file or a directory of files.

    A table that a job has published into ``folder`` takes precedence, and ``locations`` overrides
    the path of individual tables. Jobs that rewrite tables set ``whole_rows`` to preserve stored
    columns that are not in the declared schema.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)
    whole_rows: bool = False
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def table(self, name: str) -> DataFrame:
        """Read the table with its declared schema.

        Its files are listed only once, so a manifest and the retained rows written after it come
        from the same snapshot, even if new files arrive in between.
        """
        if name not in self._opened:
            self._opened.setdefault(name, self._read(name))
        return self._opened[name]

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._is_published(name) or filesystem.exists(
            self.spark, self._location(name)
        )

    def day_parts(self, name: str) -> list[Part]:
        """Return the table's day partitions as external parts that a store can publish.

        The list is empty unless the table is partitioned by day.
        """
        df = self.table(name)
        if DAY_COLUMN not in df.columns:
            return []
        if self._is_published(name):
            parts = self._published.lend(name)
        else:
            day_folders = filesystem.list_child_names(self.spark, self._location(name))
            parts = [
                Part(
                    name,
                    self._location(name),
                    df.schema.json(),
                    day_folders,
                    borrowed=True,
                )
            ]
        partitions = (
            partition for part in parts for partition in part.partitions or []
        )
        is_daily = all(
            partition.startswith(f"{DAY_COLUMN}=") for partition in partitions
        )
        return (
            parts
            if is_daily and all(part.partitions is not None for part in parts)
            else []
        )

    def _is_published(self, name: str) -> bool:
        return name not in self.locations and bool(self._published.parts(name))

    def _location(self, name: str) -> str:
        return self.locations.get(name, f"{self.folder}/{name}.parquet")

    @cached_property
    def _published(self) -> TableStore:
        return TableStore(self.spark, self.folder)

    def _read(self, name: str) -> DataFrame:
        if self._is_published(name):
            return self._published.table(name)
        location = self._location(name)
        if not self.whole_rows:
            return self.spark.read.schema(SCHEMAS[name]).parquet(location)
        schema = get_schema(name)
        stored_schema = self.spark.read.parquet(location, mergeSchema=True).schema
        extra_fields = [f for f in stored_schema if f.name.lower() not in schema.names]
        return self.spark.read.schema(StructType([*schema, *extra_fields])).parquet(
            location
        )


@dataclass(frozen=True)
class LatestTables:
    """A table source that prefers tables published in ``store`` and falls back to ``original``."""

    store: TableStore
    original: TableSource

    def table(self, name: str) -> DataFrame:
        """Return the latest version of the table."""
        return (self.store if self.store.parts(name) else self.original).table(name)


@dataclass(frozen=True)
class DataFrameSource:
    """A table source backed by caller-provided batch or streaming DataFrames.

    Tables missing from ``frames`` are read from ``others``.
    """

    frames: Mapping[str, DataFrame]
    others: TableSource | None = None

    def table(self, name: str) -> DataFrame:
        """Return the DataFrame provided for ``name``, falling back to ``others``."""
        if self.others is None or name in self.frames:
            return self.frames[name]
        return self.others.table(name)
