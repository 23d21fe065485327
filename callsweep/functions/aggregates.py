"""Aggregates that return 0 instead of null for empty or all-null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def total(column_name: str, where: Column | None = None) -> Column:
    """Sum a column, optionally restricted to the rows matching ``where``."""
    values = col(column_name) if where is None else when(where, col(column_name))
    return coalesce(F.sum(values), lit(0))
