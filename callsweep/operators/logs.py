"""Retention of rotated log files. Logs have no tenant, and their age is in exact 24-hour days."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from callsweep.functions.paths import join_path
from callsweep.functions.times import age_days, days_before, instant
from callsweep.sources.schemas import StorageLayout


def is_rotated_log(layout: StorageLayout) -> Column:
    """Check whether an entry is a regular file in the log directory with the rotated log prefix."""
    return (
        col("is_file")
        & (col("dir_path") == layout.log_dir)
        & col("file_name").startswith(layout.rotated_log_prefix)
    )


def is_old_file(retention_days: int | None, as_of: datetime) -> Column:
    """Check whether ``mtime`` is at least ``retention_days`` 24-hour days before ``as_of``."""
    return col("mtime") <= days_before(instant(as_of), lit(retention_days))


def expired_logs(
    listing_df: DataFrame,
    retention_days: int | None,
    as_of: datetime,
    layout: StorageLayout,
) -> DataFrame:
    """Return expired rotated logs with ``age_days``, or no rows if ``retention_days`` is None."""
    expired_df = listing_df.filter(
        is_rotated_log(layout) & is_old_file(retention_days, as_of)
    )
    return expired_df.withColumn("age_days", age_days(col("mtime"), instant(as_of)))


def log_manifest(expired_df: DataFrame) -> DataFrame:
    """Build a deduplicated manifest from ``expired_logs``, with each file's server and full path."""
    file_path = join_path(col("dir_path"), col("file_name"))
    return expired_df.select(
        "node_name", file_path.alias("file_path"), "size_bytes", "mtime", "age_days"
    ).distinct()
