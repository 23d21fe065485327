"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_literals(values: Iterable[str | int]) -> Column:
    """Explode a short list of literals, repeating each input row once per value."""
    return explode(array(*map(lit, values)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def count_each(dfs: Sequence[DataFrame]) -> list[int]:
    """Count the rows of each DataFrame in a single Spark query."""
    tagged_df = union_all(df.select(lit(n).alias("n")) for n, df in enumerate(dfs))
    counts = dict(tagged_df.groupBy("n").count().collect())
    return [counts.get(n, 0) for n in range(len(dfs))]
