"""Tests for closed syncmers, checked against a Python reference that uses the same hashes."""

import pytest
from pyspark.sql.functions import col, xxhash64

from callsweep.llm.__main__ import main
from callsweep.llm.syncmers import (
    closed_syncmers,
    fingerprint_digest,
    jaccard_similarity,
    find_matching_passages,
)
from callsweep.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_native_plan,
    make_documents_df,
    load_fixture_rows,
    make_edge_case_texts,
    generate_text,
)
from tests.support import get_fixture_dir, collect_sorted_rows


def collect_anchors(spark, texts, **kwargs):
    anchors_df = make_documents_df(spark, texts).select(
        "doc_id", closed_syncmers(col("text"), **kwargs)
    )
    assert_native_plan(anchors_df)
    return [anchors for _, anchors in collect_sorted_rows(anchors_df)]


@pytest.mark.parametrize("k, s", [(8, 2), (5, 1), (7, 3), (2, 1)])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, k, s):
    words = generate_text(2, 1500, letters="ab").split()
    smers = [(n, *words[n : n + s]) for n in range(len(words) - s + 1)]
    word_cols = [f"word{n}" for n in range(s)]
    smers_df = create_local_df(
        spark, smers, ", ".join(["n int", *(f"{name} string" for name in word_cols)])
    )
    hashes = [
        value
        for _, value in collect_sorted_rows(smers_df.select("n", xxhash64(*word_cols)))
    ]
    windows = [hashes[n : n + k - s + 1] for n in range(len(words) - k + 1)]
    expected = [
        n for n, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]

    (anchors,) = collect_anchors(spark, [" ".join(words)], k=k, s=s)
    assert [anchor.position for anchor in anchors] == expected
    assert max(
        current - previous for previous, current in zip(expected, expected[1:])
    ) <= max(k - s, 1)
    kmers = {
        (tuple(words[position : position + k]), value) for position, value in anchors
    }
    assert len(kmers) == len(dict(kmers)) == len({value for _, value in kmers})


def test_finds_shared_passage_offsets_in_both_texts(spark):
    passage = generate_text(3, 100)
    rows = [
        (
            1,
            f"{generate_text(4, 50)} {passage}",
            f"{generate_text(5, 200)}\n{passage.upper()} {generate_text(6, 30)}",
        )
    ]
    pairs_df = create_local_df(
        spark, [*rows, (2, passage, None)], "pair int, left string, right string"
    )
    pairs_df = pairs_df.withColumns(
        {side: closed_syncmers(col(side)) for side in ("left", "right")}
    )
    (match,) = find_matching_passages(pairs_df, ["pair"]).collect()
    assert (match.pair, match.right_start - match.left_start) == (1, 150)
    assert 50 <= match.left_start <= 55 and 145 <= match.left_start + match.words <= 150


def test_edge_case_texts(spark):
    null, empty, blank, *short, long = collect_anchors(spark, make_edge_case_texts())
    assert null == empty == blank == []
    assert [len(anchors) for anchors in short] == [1] * len(short)
    assert long[-1].position > 119_980 and len(long) == pytest.approx(
        120_000 * 2 / 7, rel=0.02
    )
    tied_anchors, cjk_anchors = collect_anchors(
        spark, ["same " * 20, "".join(map(chr, range(0x4E00, 0x4F00)))]
    )
    assert len(tied_anchors) == 13 and len(cjk_anchors) > 40
    assert collect_anchors(spark, []) == []


def test_jaccard_similarity_and_digest_reflect_text_overlap(spark):
    first, second, third = (generate_text(seed, 400) for seed in range(3))
    rows = [
        (0, first, first),
        (1, f"{first} {second}", f"{first} {third}"),
        (2, first, third),
    ]
    pairs_df = create_local_df(
        spark, [*rows, (3, None, ""), (4, "", "a")], "n int, a string, b string"
    )
    a = closed_syncmers(col("a"))
    b = closed_syncmers(col("b"))
    same_digest = fingerprint_digest(a) == fingerprint_digest(b)
    actual = collect_sorted_rows(
        pairs_df.select("n", jaccard_similarity(a, b), same_digest)
    )
    partial_overlap = (1, pytest.approx(1 / 3, abs=0.05), False)
    assert actual == [
        (0, 1, True),
        partial_overlap,
        (2, 0, False),
        (3, 1, True),
        (4, 0, False),
    ]


def test_cli_writes_equal_fingerprints_for_equal_texts(spark, output):
    main(
        [
            "document_fingerprints",
            "--data",
            get_fixture_dir("sf0.001"),
            "--output",
            output,
        ],
        spark,
    )
    texts = [row["text"] for row in load_fixture_rows("sf0.001", "documents")]
    digests = [
        digest
        for _, digest in collect_sorted_rows(
            spark.read.parquet(output), "doc_id", "fingerprint"
        )
    ]
    assert len(set(zip(texts, digests, strict=True))) == len(set(texts)) < len(texts)
