"""Tests for the permutation index, checked against brute-force search."""

import math

import numpy as np
import pytest

from callsweep.llm.permutation_index import PermutationIndex, Segment
from callsweep.llm.queries import permutation_neighbours
from tests.llm.corpus import make_df, load_fixture_rows
from tests.support import get_fixture_dir, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(hits, vectors):
    """Return the fraction of ``hits`` in the true top 10, asserting that scores are exact distances."""
    true_positives = 0
    for query_id, _, neighbour_id, score in hits:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert (
            score == pytest.approx(distances[neighbour_id], rel=1e-12)
            and neighbour_id != query_id
        )
        true_positives += distances[neighbour_id] <= np.sort(distances)[10]
    return true_positives / len(hits)


def test_recall_on_fixture_embeddings(spark):
    vectors = np.array(
        [row["embedding"] for row in load_fixture_rows("sf0.1", "embeddings")]
    )
    hits = collect_sorted_rows(permutation_neighbours(spark, get_fixture_dir("sf0.1")))
    query_ids = range(0, len(vectors), 100)
    assert [hit[:2] for hit in hits] == [
        (query_id, n + 1) for query_id in query_ids for n in range(10)
    ]
    assert compute_recall(hits, vectors) >= 0.95


def test_search_results_are_independent_of_task_size(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 24)) * rng.uniform(0.5, 2, size=(6000, 1))
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = PermutationIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    hits = collect_sorted_rows(index.search(queries_df))
    assert compute_recall(hits, vectors) >= 0.9
    assert [hit[2:] for hit in hits[:10]] == [
        (duplicate_id, 0) for duplicate_id in range(3, 33, 3)
    ]
    monkeypatch.setattr("callsweep.llm.permutation_index._TASK_BYTES", 20_000)
    assert collect_sorted_rows(index.search(queries_df)) == hits


def test_inverted_index_computes_footrule_distance(spark):
    vectors = np.random.default_rng(2).normal(size=(80, 5))
    vectors_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = PermutationIndex.build(vectors_df, pivot_count=30, prefix=8)
    segment = Segment.from_bytes(index.segments.first().content)
    permutations = index.pivots.order(vectors)
    ranks = np.full((80, 30), 8)
    np.put_along_axis(ranks, permutations, np.arange(8), axis=1)
    assert (
        segment.footrule(permutations[0]).tolist()
        == np.abs(ranks - ranks[0]).sum(axis=1).tolist()
    )


def test_duplicate_rows_do_not_change_index(spark):
    vectors = np.random.default_rng(3).normal(size=(60, 5))
    unique_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    duplicated_df = make_df(spark, list(enumerate(vectors.tolist())) * 100, SCHEMA)
    settings = {"pivot_count": 20, "prefix": 8, "segment_rows": 30}
    unique_index, duplicated_index = (
        PermutationIndex.build(df, **settings) for df in (unique_df, duplicated_df)
    )
    assert duplicated_index.segment_count == 2
    assert np.array_equal(duplicated_index.pivots.points, unique_index.pivots.points)
    assert collect_sorted_rows(
        duplicated_index.search(duplicated_df)
    ) == collect_sorted_rows(unique_index.search(unique_df))


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_vector_rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (2, [3.0]),
        (1, [3.0, 8.0]),
        (None, [3.0, 4.0]),
    ]
    vectors_df = make_df(
        spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)], SCHEMA
    )
    hits = collect_sorted_rows(PermutationIndex.build(vectors_df).search(vectors_df))
    assert hits[:2] == [(0, 1, 1, 4.0), (0, 2, 2, 4.0)]
    assert [hit[0] for hit in hits] == [0, 0, 1, 1, 2, 2]
    assert (
        PermutationIndex.build(vectors_df).search(vectors_df.limit(0)).collect() == []
    )
    assert (
        PermutationIndex.build(vectors_df.limit(0)).search(vectors_df).collect() == []
    )
