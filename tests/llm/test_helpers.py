"""Tests for range partitioning, row numbering, word hashing and connected components."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from callsweep.llm.components import connected_components
from callsweep.llm.ordering import Ranges, with_row_number
from callsweep.llm.words import Words, iter_decoded_slices
from callsweep.operators.frames import create_local_df
from callsweep.sinks.workspace import Workspace
from tests.support import collect_sorted_rows


def test_ranges_are_ordered_balanced_and_independent_of_partitioning(spark):
    df = spark.range(6000).withColumn("host", when(col("id") % 3 > 0, "hot"))
    results = []
    for input_df in (df, df.repartition(7)):
        ranges = Ranges.of(input_df, ["host", "id"], 10)
        results.append(
            collect_sorted_rows(input_df.select("host", "id", ranges.number()))
        )
    range_ids = [range_id for *_, range_id in results[0]]
    assert results[0] == results[1] and range_ids == sorted(range_ids)
    assert all(250 < range_ids.count(range_id) < 1100 for range_id in range(10))


@pytest.mark.parametrize("rows, count", [(0, 1), (1, 1), (3, 3)])
def test_range_count_is_capped_by_key_count(spark, rows, count):
    assert Ranges.of(spark.range(rows), ["id"], 10).count == count


def test_row_numbers_are_consecutive_across_blocks(spark, as_if_large):
    df = spark.range(100).selectExpr("id", "id % 2 AS side", "id DIV 7 AS block")
    numbered_df = with_row_number(df, "side", "block", ["id"], "number")
    assert collect_sorted_rows(numbered_df, "id", "number") == [
        (n, n // 2) for n in range(100)
    ]


def test_word_hash_ignores_case_and_position():
    words = Words(["Été, x été!", "", "?", "y ÉTÉ"])
    assert words.offsets.tolist() == [0, 3, 3, 3, 5]
    assert words.hashes[0] == words.hashes[2] == words.hashes[4]
    assert len(set(words.hashes)) == 3


def test_decoded_slices_keep_texts_intact_and_limit_row_count():
    texts = [None] * 5000 + [b"x" * 1_000_000, b"broken \xff"]
    slices = [
        decoded for _, decoded in iter_decoded_slices(pa.array(texts, pa.binary()))
    ]
    assert sum(slices, []) == [""] * 5000 + [
        "x" * 1_000_000,
        "broken \N{REPLACEMENT CHARACTER}",
    ]
    assert max(map(len, slices)) <= 512


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(500, 600)),
        (7000, 7000),
        (None, 1),
    ]
    with Workspace(spark, "trial") as workspace:
        components_df = connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), workspace
        )
        assert collect_sorted_rows(components_df) == [
            *((node, 0) for node in range(1, 300)),
            *((node, 500) for node in (*range(501, 600), 999)),
        ]
