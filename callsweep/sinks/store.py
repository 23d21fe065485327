"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet folder loses data if the job fails mid-write, and a purge has to update
several tables at once: a manifest, the retained rows and a ledger. Every write therefore goes to
a new folder, and a small versioned JSON commit file records which folders make up each table::

    <root>/<table>/<random id>/[<column>=<value>/]*.parquet
    <root>/_published/0000000007.json

Nothing is overwritten or deleted. A store supports only one writer process at a time.
"""

import dataclasses
import json
import logging
import threading
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit, when
from pyspark.sql.types import StructType

from callsweep.operators.frames import create_local_df, union_all
from callsweep.parallel import run_in_parallel
from callsweep.sinks import filesystem
from callsweep.sinks.workspace import Workspace

logger = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MERGE_METADATA_PREFIX = "merge:"


class WrongOutput(ValueError):
    """The output folder's current state is incompatible with the requested job."""


@dataclass(frozen=True)
class Part:
    """The output of one write to ``table``: a whole ``folder``, or the listed ``partitions`` of it.

    For a ``borrowed`` part, ``folder`` is a full path external to the store. ``writes`` counts the
    earlier parts that were compacted into this one.
    """

    table: str
    folder: str
    schema: str
    partitions: Sequence[str] | None = None
    borrowed: bool = False
    writes: int = 1

    def fields(self) -> StructType:
        """Return the part's schema as a ``StructType``."""
        return StructType.fromJson(json.loads(self.schema))

    def with_columns(self, names: Collection[str]) -> "Part":
        """Return a copy of this part with its schema projected to the named columns."""
        projected_schema = StructType(
            [field for field in self.fields() if field.name in names]
        )
        return dataclasses.replace(self, schema=projected_schema.json())

    def only(self, partitions: Collection[str]) -> "Part":
        """Return a copy of this part restricted to the given ``partitions`` that it contains."""
        matching_partitions = [name for name in self.partitions if name in partitions]
        return dataclasses.replace(self, partitions=matching_partitions)


def exclude_partitions(
    parts: Sequence[Part], partitions: Collection[str]
) -> list[Part]:
    """Exclude ``partitions`` from partitioned ``parts``, dropping any part left empty."""
    pruned_parts = (
        part.only(set(part.partitions).difference(partitions)) for part in parts
    )
    return [part for part in pruned_parts if part.partitions]


def partition_name(column: str, date: str | None) -> str:
    """Return the Hive-style partition folder name for ``column`` and ``date``."""
    return f"{column}={date or _NULL_PARTITION}"


def collect_partition_names(rows: DataFrame, column: str) -> set[str]:
    """Collect the distinct partition names of ``rows`` to the driver.

    Use only with a date column, whose cardinality is bounded.
    """
    values = rows.select(column).distinct().select(col(column).cast("string")).collect()
    return {partition_name(column, value) for (value,) in values}


@dataclass(frozen=True)
class MergeRule:
    """A rule for merging rows with the same ``key``, using one SQL aggregate per non-key column."""

    key: Sequence[str]
    aggregates: Mapping[str, str]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Aggregate ``rows`` to one row per key."""
        agg_exprs = (
            call_function(fn, col(c)).alias(c) for c, fn in self.aggregates.items()
        )
        return rows.groupBy(*self.key).agg(*agg_exprs)

    def note_for(self, table: str) -> dict[str, Any]:
        """Return the metadata entry that makes store readers apply this rule to ``table``."""
        return {f"{_MERGE_METADATA_PREFIX}{table}": asdict(self)}


class TableStore:
    """The published tables under ``root``, with writer progress metadata in ``notes``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.notes: Mapping[str, Any] = {}
        self._parts: list[Part] = []
        self._opened: dict[str, tuple[list[Part], DataFrame]] = {}
        self._version = self._latest_version()
        self._lock = threading.Lock()
        if self._version:
            state = json.loads(
                filesystem.read_text(spark, self._state_path(self._version))
            )
            self.notes = state["notes"]
            self._parts = [Part(**part) for part in state["parts"]]

    def stage(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> Part:
        """Write ``rows`` to a new folder, which is not visible in ``table`` until published."""
        folder = f"{table}/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        rows.write.parquet(path, partitionBy=partition_by)
        partitions = (
            filesystem.list_child_names(self.spark, path) if partition_by else None
        )
        return Part(table, folder, rows.schema.json(), partitions)

    def stage_flagged(self, table: str, rows: DataFrame, flag_column: str) -> Part:
        """Stage all ``rows`` in the partition where an added ``flag_column`` is true.

        This avoids the sort that a partitioned write performs.
        """
        schema = rows.withColumn(flag_column, lit(True)).schema
        part = Part(
            table, f"{table}/{uuid.uuid4().hex}", schema.json(), [f"{flag_column}=true"]
        )
        rows.write.parquet(*self.folders_of(part))
        return part

    def stage_all(self, tables: Mapping[str, DataFrame]) -> list[Part]:
        """Stage several tables in parallel."""
        return run_in_parallel(
            self.spark, lambda name: self.stage(name, tables[name]), tables
        )

    def stage_split(
        self,
        rows: DataFrame,
        passes: Column,
        passed: str,
        set_aside: str,
        why: Sequence[str] = (),
    ) -> list[Part]:
        """Split ``rows`` on the ``passes`` predicate and stage both tables in a single write.

        Matching rows go to ``passed`` and the rest to ``set_aside``. The ``why`` columns hold the
        rejection reason and appear only in ``set_aside``.
        """
        routed_df = rows.withColumn(
            "goes_to", when(passes, passed).otherwise(set_aside)
        )
        staged = self.stage(
            f"{passed}_and_{set_aside}", routed_df, partition_by="goes_to"
        )
        schemas = {passed: rows.drop(*why).schema, set_aside: rows.schema}
        return [
            Part(table, staged.folder, schema.json(), staged.partitions).only(
                [f"goes_to={table}"]
            )
            for table, schema in schemas.items()
        ]

    def reserve(self, table: str, schema: StructType) -> Part:
        """Reserve a new part so that its sidecar files can be written before its rows are known."""
        return Part(table, f"{table}/{uuid.uuid4().hex}", schema.json())

    def fill(self, reserved_part: Part, rows: DataFrame) -> None:
        """Stage ``rows`` in a part returned by ``reserve``."""
        rows.write.parquet(self._path(reserved_part), mode="append")

    def publish(
        self,
        replace: Sequence[Part] = (),
        append: Sequence[Part] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace some tables, append to others and update the ``notes`` metadata."""
        replaced_tables = {part.table for part in replace}
        with self._lock:
            parts = [part for part in self._parts if part.table not in replaced_tables]
            parts += [*replace, *append]
            _validate_columns(parts, added=append)
            notes = {**self.notes, **(notes or {})}
            state = json.dumps(
                {"notes": notes, "parts": [asdict(part) for part in parts]}
            )
            filesystem.create_text_file_atomically(
                self.spark, self._state_path(self._version + 1), state
            )
            self._version, self._parts, self.notes = self._version + 1, parts, notes

    def save(self, **tables: DataFrame) -> None:
        """Stage and publish the tables, replacing their previous versions."""
        self.publish(replace=self.stage_all(tables))

    def table_names(self) -> list[str]:
        """Return the sorted names of the published tables."""
        return sorted({part.table for part in self._parts})

    def parts(self, table: str) -> list[Part]:
        """Return the published parts of ``table``, or an empty list if it was never published."""
        return [part for part in self._parts if part.table == table]

    def table(self, name: str) -> DataFrame:
        """Read a published table, merging rows by key if a ``MergeRule`` is registered for it."""
        parts = self.parts(name)
        if not parts:
            raise KeyError(f"no table {name} is published in {self.root}")
        # Parts are immutable, so a table's many folders only need to be listed once per version.
        if name not in self._opened or self._opened[name][0] != parts:
            self._opened[name] = parts, self.read(*parts)
        df = self._opened[name][1]
        rule = self.notes.get(f"{_MERGE_METADATA_PREFIX}{name}")
        return MergeRule(**rule).apply(df) if rule else df

    def lend(self, table: str) -> list[Part]:
        """Return the published parts of ``table`` as external parts another store can publish."""
        return [
            dataclasses.replace(part, folder=self._path(part), borrowed=True)
            for part in self.parts(table)
        ]

    def with_published(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the published table ``name``, if it exists."""
        return rows.unionByName(self.table(name)) if self.parts(name) else rows

    def read(self, *parts: Part) -> DataFrame:
        """Read the given parts of one table, whether staged or published."""
        schema = parts[0].fields()
        scans = [
            self.spark.read.schema(schema)
            .option("basePath", self._path(part))
            .parquet(*self.folders_of(part))
            .select(schema.names)
            for part in parts
            if part.partitions
        ]
        if unpartitioned_paths := [
            self._path(part) for part in parts if part.partitions is None
        ]:
            scans.append(self.spark.read.schema(schema).parquet(*unpartitioned_paths))
        return union_all(scans) if scans else create_local_df(self.spark, [], schema)

    def folders_of(self, part: Part) -> list[str]:
        """Return the folders that contain the data files of ``part``."""
        if part.partitions is None:
            return [self._path(part)]
        return [f"{self._path(part)}/{name}" for name in part.partitions]

    def annex_of(self, part: Part) -> str:
        """Return the folder for non-Parquet sidecar files published and replaced with ``part``."""
        return f"{self._path(part)}/_annex"

    def unused_folders(self) -> list[str]:
        """List folders of published tables that contain superseded or uncommitted data.

        They still contain purged rows, so the storage owner should delete them. Call this only
        while no job is writing, because staged parts are also reported as unused.
        """
        part_paths = {self._path(part) for part in self._parts if not part.borrowed}
        in_use = {folder for part in self._parts for folder in self.folders_of(part)}
        unused = []
        for table_path in sorted({path.rpartition("/")[0] for path in part_paths}):
            for path in self._children(table_path):
                if path not in part_paths:
                    unused.append(path)
                elif path not in in_use:
                    unused += [
                        folder
                        for folder in self._children(path)
                        if folder not in in_use
                    ]
        return unused

    def _children(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in filesystem.list_child_names(self.spark, folder)
        ]

    def _path(self, part: Part) -> str:
        return part.folder if part.borrowed else f"{self.root}/{part.folder}"

    def _latest_version(self) -> int:
        """Return the latest published version, or 0 if there is none.

        Versions are contiguous from 1, so a binary search avoids listing them all.
        """

        def is_published(version: int) -> bool:
            return filesystem.exists(self.spark, self._state_path(version))

        version, step = 0, 1
        while is_published(version + step):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * is_published(version + step)
        return version

    def _state_path(self, version: int) -> str:
        return f"{self.root}/_published/{version:010d}.json"


def _validate_columns(parts: Sequence[Part], added: Sequence[Part]) -> None:
    """Reject ``added`` parts that do not match their table's schema, as reads would lose data."""
    for part in added:
        first = next(other for other in parts if other.table == part.table)
        expected, found = (
            {c.name: c.dataType for c in p.fields()} for p in (first, part)
        )
        if found != expected:
            raise WrongOutput(
                f"cannot append {found} to {part.table}, which has {expected}"
            )


def open_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    """Open the store at ``output_dir``, defaulting to a new one in the shared scratch space."""
    store = TableStore(spark, output_dir or Workspace(spark, "output").path)
    logger.info("outputs go to %s", store.root)
    return store
