"""Tests for capped water-filling, checked against a reference implementation."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from callsweep.llm.mixing import Mix, assign_cyclic_weights, word_count
from callsweep.llm.queries import water_filling_mix
from tests.llm.corpus import (
    assert_native_plan,
    make_documents_df,
    make_df,
    load_fixture_rows,
    make_edge_case_texts,
)
from tests.support import get_fixture_dir, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("only_native_steps")

SIZES = "doc_id bigint, source string, size bigint"
WEIGHTS = "source string, weight double"


def words_in(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def redistribute_budget(sizes, weights, budget):
    """Allocate the budget by weight, capping one source at a time until none exceeds its cap."""
    budget_per_weight = budget / sum(weights.values())
    targets = {source: budget_per_weight * weight for source, weight in weights.items()}
    for source, target in targets.items():
        if target > 2 * sizes[source]:
            remaining_weights = {
                other: weight for other, weight in weights.items() if other != source
            }
            cap = 2 * sizes[source]
            return {
                source: cap,
                **redistribute_budget(sizes, remaining_weights, budget - cap),
            }
    return targets


def test_fixture_mix_meets_source_targets(spark):
    docs_by_id = {
        row["doc_id"]: row for row in load_fixture_rows("sf0.01", "documents")
    }
    result_df = water_filling_mix(spark, get_fixture_dir("sf0.01"))
    assert_native_plan(result_df)
    rows_by_source = defaultdict(list)
    for row in result_df.collect():
        doc = docs_by_id.pop(row.doc_id)
        assert row.size == words_in(doc["text"]) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        rows_by_source[doc["source"]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = redistribute_budget(sizes, weights, 1.5 * sum(sizes.values()))
    for source, rows in rows_by_source.items():
        assert rows[0][2:4] == (sizes[source], pytest.approx(targets[source]))
        deviation = sum(row.taken for row in rows) - targets[source]
        assert abs(deviation) <= max(row.size for row in rows) / 2
    assert not docs_by_id


def test_excess_budget_is_redistributed_and_sampling_is_deterministic_per_seed(
    spark, as_if_large
):
    counts = {"tiny": 10, None: 400, "hot": 3000, "unweighted": 90}
    sources = [source for source, count in counts.items() for _ in range(count)]
    sizes_df = make_df(
        spark, [(n, source, 1) for n, source in enumerate(sources)], SIZES
    )
    weights_df = make_df(
        spark, [("tiny", 8.0), (None, 1.0), ("hot", 1.0), ("absent", 5.0)], WEIGHTS
    )

    def apply_mix(docs_df, seed):
        return Mix.plan(docs_df, weights_df, max_epochs=2.5, seed=seed).apply(docs_df)

    mixed_df = apply_mix(sizes_df, 0)
    assert mixed_df.schema.names == sizes_df.schema.names
    assert dict(mixed_df.groupBy("source").count().collect()) == {
        "tiny": 25,
        None: 1000,
        "hot": 2475,
    }
    assert (
        collect_sorted_rows(apply_mix(sizes_df.repartition(7), 0))
        == collect_sorted_rows(mixed_df)
        != collect_sorted_rows(apply_mix(sizes_df, 1))
    )


def test_edge_case_rows_and_budget_exceeding_caps(spark):
    rows = [(1, "a", 4), (1, "a", 4), (None, "a", None), (2, "empty", 0)]
    sizes_df = make_df(spark, rows, SIZES)
    mix = Mix.plan(sizes_df, assign_cyclic_weights(sizes_df, [1]), budget_share=10)
    assert collect_sorted_rows(
        mix.copies(sizes_df), "doc.doc_id", "copies", "target"
    ) == [
        (None, 2, 16),
        (1, 2, 16),
        (1, 2, 16),
        (2, 0, 0),
    ]
    empty_df = sizes_df.limit(0)
    assert (
        Mix.plan(empty_df, assign_cyclic_weights(empty_df, [1]))
        .apply(sizes_df)
        .collect()
        == []
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a2", "\uffee", "📞", None]
    docs_df = make_df(spark, zip(sources * 2), "source string")
    assert dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect()) == dict(
        zip(sources, (3, 1, 2) * 3)
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [*make_edge_case_texts(), "a\N{NO-BREAK SPACE}b\vc\x1cd"]
    counts_df = make_documents_df(spark, texts).select(
        "doc_id", word_count(col("text"))
    )
    assert collect_sorted_rows(counts_df) == list(enumerate(map(words_in, texts)))
