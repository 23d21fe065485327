"""Purge a database bulk-copy dump, producing a reloadable dump of the retained rows."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from callsweep.functions.times import UTC
from callsweep.operators.frames import create_local_df, union_all
from callsweep.operators.manifests import build_manifests
from callsweep.operators.purge import Purge
from callsweep.parallel import run_in_parallel
from callsweep.plans.retention import Policy
from callsweep.sinks.store import TableStore, WrongOutput
from callsweep.sinks.workspace import Workspace
from callsweep.sources.dataset import DataFrameSource
from callsweep.sources.schemas import (
    DEFAULT_LAYOUT,
    RECORD_TABLE_NAMES,
    RECORD_TABLES,
    StorageLayout,
    get_schema,
)
from callsweep.sources.text_export import LOADED, read_lines

DUMPED_TABLES = ("domains", "voicemails", *RECORD_TABLE_NAMES)
DUMP_REPORT = "dump_report"
DUMP_QUARANTINE = "dump_quarantine"
_REPORT_SCHEMA = "table_name string, rows_purged bigint, lines_quarantined bigint"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dump:
    """Tables in ``text_export`` format, each stored as a file or folder at ``<folder>/<table>``."""

    spark: SparkSession
    folder: str

    def lines(self, name: str) -> DataFrame:
        """Read every line of a table, with its parsed fields, ``status`` and ``raw_line``."""
        return read_lines(self.spark, f"{self.folder}/{name}", get_schema(name))

    def table(self, name: str) -> DataFrame:
        """Return the successfully parsed records of a table."""
        return _filter_loaded_lines(self.lines(name)).drop("raw_line")


def purge_dump(
    dump: Dump,
    policy: Policy,
    as_of: datetime,
    store: TableStore,
    workspace: Workspace,
    *,
    zone: str = UTC,
    layout: StorageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write file manifests for expired records and copy the retained lines to a new dump.

    Retained lines are copied verbatim, tenants and mailboxes are copied in full, and ``dump`` is
    not modified. Malformed lines go to ``DUMP_QUARANTINE`` and per-table counts to ``DUMP_REPORT``.
    All outputs are published atomically. Use ``get_retained_dump`` to read the new dump.

    Returns each parsed record line: ``table_name``, ``dump_line``, ``is_purged``, ``file_path``.
    The text is parsed once and materialised in ``workspace``, which must outlive reads of the
    result. Counts are observed during parsing and copying, so the report needs no extra scan.
    """
    if store.parts(DUMP_REPORT):
        raise WrongOutput(
            f"{store.root} already holds a purged dump: use another folder"
        )
    is_malformed = col("status") != LOADED
    parse_observations = {name: Observation() for name in DUMPED_TABLES}

    def parse_table(name: str) -> DataFrame:
        observed_df = dump.lines(name).observe(
            parse_observations[name], count_if(is_malformed).alias("lines")
        )
        return workspace.keep(observed_df)

    parsed_dfs = dict(
        zip(
            DUMPED_TABLES,
            run_in_parallel(dump.spark, parse_table, DUMPED_TABLES),
            strict=True,
        )
    )
    quarantined_counts = {
        name: observation.get["lines"]
        for name, observation in parse_observations.items()
    }
    source = DataFrameSource(
        {name: _filter_loaded_lines(df) for name, df in parsed_dfs.items()}
    )
    purge = Purge(source, policy.plan(source.table("domains"), as_of, zone))
    flagged_df = union_all(
        purge.judged(table).select(
            lit(table.name).alias("table_name"),
            col("raw_line").alias("dump_line"),
            col("purged").alias("is_purged"),
            table.file_path().alias("file_path"),
        )
        for table in RECORD_TABLES
    )
    malformed_df = union_all(
        (df.filter(is_malformed) if quarantined_counts[name] else df.limit(0)).select(
            lit(name).alias("table_name"), "raw_line"
        )
        for name, df in parsed_dfs.items()
    )
    manifests = build_manifests(purge, RECORD_TABLES, layout)
    parts = store.stage_all({DUMP_QUARANTINE: malformed_df, **manifests})

    copy_observations = {name: Observation() for name in RECORD_TABLE_NAMES}
    retained_dfs = {
        table.name: purge.survivors(table, copy_observations[table.name])
        for table in RECORD_TABLES
    }
    output_dfs = parsed_dfs | retained_dfs
    report_part = store.reserve(DUMP_REPORT, StructType.fromDDL(_REPORT_SCHEMA))
    folder = store.annex_of(report_part)
    run_in_parallel(
        dump.spark,
        lambda name: output_dfs[name].select("raw_line").write.text(f"{folder}/{name}"),
        output_dfs,
    )
    purged_counts = {
        name: observation.get["rows_purged"]
        for name, observation in copy_observations.items()
    }
    store.fill(report_part, _report(dump.spark, purged_counts, quarantined_counts))
    store.publish(append=[report_part, *parts])
    logger.info("the kept lines are in %s", folder)
    return flagged_df


def get_retained_dump(store: TableStore) -> Dump:
    """Return the dump of retained lines that ``purge_dump`` wrote to ``store``."""
    return Dump(store.spark, store.annex_of(*store.parts(DUMP_REPORT)))


def _filter_loaded_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(col("status") == LOADED).drop("status")


def _report(
    spark: SparkSession,
    purged_counts: Mapping[str, int],
    quarantined_counts: Mapping[str, int],
) -> DataFrame:
    report_rows = [
        (name, purged_counts.get(name, 0), quarantined_counts[name])
        for name in DUMPED_TABLES
    ]
    return create_local_df(spark, report_rows, _REPORT_SCHEMA).coalesce(1)
