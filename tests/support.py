"""Helpers for building small tables and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from callsweep.jobs.work_orders import get_order_lists_dir
from callsweep.operators.joins import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING
from callsweep.presets import AS_OF
from callsweep.sinks.store import TableStore
from callsweep.sources.schemas import SCHEMAS

ONE_MICROSECOND = timedelta(microseconds=1)

# Force the large-data code path on small tables: disable broadcast joins and salt hot keys.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_LIMIT_SETTING: 0,
    HOT_KEY_SETTING: 2,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_fixture_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def days_ago(days: float) -> datetime:
    """Return the timestamp ``days`` days before the jobs' default as-of time."""
    return AS_OF - timedelta(days=days)


def to_epoch_seconds(timestamp: datetime) -> int:
    """Convert a naive UTC timestamp to Unix epoch seconds."""
    return (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1)


def write_tables(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all twelve tables as Parquet; tables not provided are written empty.

    Each row is a mapping or a sequence of leading column values. Omitted columns are null.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name in {*SCHEMAS, *tables}:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_table(
    path: Path, table_name: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    assert all(set(row) <= set(schema.names) for row in records)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted with nulls first."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` has the query's columns, types and row multiset. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        Counter(zip(*t.to_pydict().values())) for t in (actual, expected)
    )
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{data_dir}: surplus {extra[:3]}, lacking {missing[:3]}"
    return actual.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text: initial before ``df`` is collected, final afterwards."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def snapshot_file_stats(folder: str | Path) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of every file under ``folder``."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path): (path.stat().st_size, path.stat().st_mtime_ns) for path in files}


def read_work_order_paths(store: TableStore, location: str = "shared") -> list[str]:
    """Return the sorted paths from the removal tool's work order list for ``location``."""
    text = "".join(
        path.read_text()
        for path in Path(get_order_lists_dir(store), location).glob("part-*")
    )
    return sorted(text.split("\0")[:-1])
