"""Recording and fax files, which records reference by full path."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from callsweep.operators.purge import Purge
from callsweep.sources.dataset import TableSource
from callsweep.sources.schemas import MEDIA_TABLES, RecordTable


def has_file() -> Column:
    """Check whether a record references a file. An empty string counts as a path."""
    return col("file_path").isNotNull()


def media_manifest(
    purge: Purge, tables: Sequence[RecordTable] = MEDIA_TABLES
) -> DataFrame:
    """Build a manifest with one row per purged record that references a file."""
    expired_df = purge.expired_records(tables).filter(has_file())
    return expired_df.select("table_name", "row_uuid", "domain_uuid", "file_path")


def count_file_references(purge: Purge) -> DataFrame:
    """Count the purged and retained rows referencing each file, with the latest retained time."""
    is_retained = ~col("purged")
    return (
        purge.judged_records(MEDIA_TABLES)
        .filter(has_file())
        .groupBy("file_path")
        .agg(
            count_if("purged").alias("purged_rows"),
            count_if(is_retained).alias("kept_rows"),
            F.max(when(is_retained, col("row_time"))).alias("newest_kept"),
        )
    )


def get_listed_sizes(source: TableSource) -> DataFrame:
    """Return one row per stored ``file_path``, with its ``size_bytes`` and ``listed`` set to true."""
    return (
        source.table("media_files")
        .groupBy("file_path")
        .agg(F.max("size_bytes").alias("size_bytes"), lit(True).alias("listed"))
    )
