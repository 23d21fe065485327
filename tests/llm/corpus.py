"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from callsweep.operators.frames import create_local_df
from tests.support import get_fixture_dir, get_physical_plan

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket",
    "class_id",
    "copies",
    "count",
    "digest",
    "doc",
    "draw",
    "host",
    "item",
    "key",
    "odd.name",
    "pool",
    "rate",
    "score",
    "shard",
    "start",
    "stays",
    "toxic",
    "weight",
)


def generate_text(seed: int, num_words: int, letters: str = "abcdefghijklmnop") -> str:
    """Generate random words; texts with different seeds share no word sequences."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, non-alphabetic, very short, non-ASCII and very long texts."""
    return [
        None,
        "",
        " \n\t",
        "?!",
        "12 34",
        "a",
        "Ünï 電話 📞 \0 İ",
        "x" * 30_000,
        generate_text(1, 120_000),
    ]


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions, adding any missing conflicting columns."""
    df = create_local_df(spark, rows, schema)
    extra_cols = [
        lit("own").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols).coalesce(3)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with ``doc_id`` starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def load_fixture_rows(scale: str, table: str) -> list[dict]:
    """Load the rows of a shared fixture table."""
    return pq.read_table(f"{get_fixture_dir(scale)}/{table}.parquet").to_pylist()


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = get_physical_plan(df)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan), plan
