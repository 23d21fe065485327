"""Tests for BagMinHash and near-duplicate clustering, checked against an all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from callsweep.llm.bag_minhash import Bags
from callsweep.llm.near_duplicates import (
    MatchingConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from callsweep.llm.queries import bag_minhash_classes
from callsweep.llm.words import counts_to_offsets, mix64
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    load_fixture_rows,
    make_edge_case_texts,
    generate_text,
)
from tests.support import get_fixture_dir, collect_sorted_rows


def signatures(num_slots, *bags):
    elements = mix64(np.array([element for bag in bags for element in bag], np.uint64))
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return Bags(elements, weights, counts_to_offsets(list(map(len, bags)))).signatures(
        num_slots
    )


def brute_force_clusters(texts):
    tokenized_texts = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    bags = [
        Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
        for words in tokenized_texts
    ]
    cluster_ids, shingle_sets = list(range(len(texts))), list(map(frozenset, bags))
    doc_freq = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    shingle_sets = [
        {hash(shingle) for shingle in shingles if doc_freq[shingle] > 1}
        for shingles in shingle_sets
    ]
    for (a, bag_a), (b, bag_b) in combinations(enumerate(bags), 2):
        if cluster_ids[a] != cluster_ids[b] and shingle_sets[a] & shingle_sets[b]:
            if 5 * (bag_a & bag_b).total() >= 4 * (bag_a | bag_b).total():
                min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return list(enumerate(cluster_ids))


def mutate_text(text, seed, num_changes):
    words = text.split()
    for position in Random(seed).sample(range(len(words)), num_changes):
        words[position] = f"new{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "one, other",
    [
        ({1: 3}, {1: 4}),
        ({1: 1000, 2: 5}, {1: 300, 2: 700}),
        (dict.fromkeys(range(3000), 1), dict.fromkeys(range(1000, 4000), 1)),
        ({n: n % 7 + 1 for n in range(200)}, {n: n % 5 + 1 for n in range(200)}),
    ],
)
def test_slot_match_rate_approximates_weighted_jaccard_similarity(one, other):
    similarity = (Counter(one) & Counter(other)).total() / (
        Counter(one) | Counter(other)
    ).total()
    signature_a, signature_b = signatures(20_000, one, other)
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.012)


def test_signatures_are_independent_of_batching():
    bags = [
        {element: seed % 3 + 1 for element in range(seed, 2 * seed)}
        for seed in range(1, 80)
    ]
    unbatched = np.concatenate([signatures(160, bag) for bag in bags])
    assert np.array_equal(signatures(160, *bags), unbatched) and unbatched.all()


def test_fixture_clusters_match_brute_force(spark):
    texts = [row["text"] for row in load_fixture_rows("sf0.01", "documents")]
    clusters_df = bag_minhash_classes(spark, get_fixture_dir("sf0.01"))
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts)


def test_skewed_buckets_do_not_lose_matches(spark, as_if_large):
    original = generate_text(1, 150)
    passage = generate_text(2, 100)
    texts = [original] * 30 + [
        mutate_text(original, seed, seed % 7) for seed in range(80)
    ]
    texts += [mutate_text(text, 100 + n, 2) for n, text in enumerate(texts[30:70])]
    texts += [f"{passage} {generate_text(200 + seed, 10 + seed)}" for seed in range(60)]
    texts += [f"{text} end" for text in texts[-20:]]
    Random(3).shuffle(texts)
    high_collision_config = MatchingConfig(bands=12, band_slots=1, tile_documents=16)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), high_collision_config
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts)


def test_threshold_is_inclusive_and_shingles_are_weighted_by_frequency(spark):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    line = f"{generate_text(3, 10)} "
    texts = [
        *map(" ".join, (words_a, words_a[:84], words_b, words_b[:83])),
        line * 9,
        line * 30,
        line * 28,
    ]
    clusters_df = cluster_near_duplicates(make_documents_df(spark, texts))
    assert [cluster_id for _, cluster_id in collect_sorted_rows(clusters_df)] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
    ]


def test_deduplicates_edge_case_rows_without_modifying_them(spark):
    texts = make_edge_case_texts()
    rows = [
        *enumerate(texts * 2),
        (5, texts[5]),
        (None, "a"),
        (99, f"{texts[-1]} more"),
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string")
    expected_df = docs_df.filter(
        f"doc_id IS NULL OR doc_id < {len(texts)} AND doc_id != 1"
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == list(
        dict.fromkeys(collect_sorted_rows(expected_df))
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
