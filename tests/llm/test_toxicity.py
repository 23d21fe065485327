"""Tests for toxicity detection: segment search against brute force, and held-out model accuracy."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from callsweep.llm.queries import toxic_segments
from callsweep.llm.toxicity import fit_toxicity_model, find_maximal_segments
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    load_fixture_rows,
    make_edge_case_texts,
    generate_text,
)
from tests.support import get_fixture_dir, collect_sorted_rows

# Synthetic toxic terms.
INSULTS = ["zorq", "wuxx", "vyzz", "qrux"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def reference_maximal_segments(scores, offset=0):
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides of it."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    if not spans or max(scores) <= 0:
        return []
    start, end = max(
        spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1])
    )
    best_segment = (offset + start, offset + end - 1)
    return [
        *reference_maximal_segments(scores[:start], offset),
        best_segment,
        *reference_maximal_segments(scores[end:], offset + end),
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert [
        segment[:2] for segment in find_maximal_segments(scores)
    ] == reference_maximal_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus in which a third of the documents duplicate one toxic text."""
    texts = [generate_text(seed, 60) for seed in range(400)]
    for seed in range(60):
        texts[seed] += " " + " ".join(Random(seed).sample(INSULTS, 2))
    texts += [texts[0]] * 200
    labels = [(n, int(n < 60 or n >= 400)) for n in range(600)]
    edge_case_labels = [(0, 0), (70, None), (9999, 1), (None, 1), (600, 1), (601, 0)]
    docs_df = make_documents_df(spark, [*texts, None, ""])
    return fit_toxicity_model(
        docs_df, make_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


def predict_toxicity(spark, model, texts):
    verdicts_df = make_documents_df(spark, texts).select(
        "doc_id", model.verdict(col("text"))
    )
    return [verdict for _, verdict in collect_sorted_rows(verdicts_df)]


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, model):
    passages = ["Zorq, é wuxx vyzz QRUX", "vyzz qrux wuxx zorq"]
    text = f"📞 {generate_text(1000, 20_000)} {passages[0]}. {generate_text(1001, 20_000)} {passages[1]}"
    (verdict,) = predict_toxicity(spark, model, [text])
    assert [
        text[passage.start : passage.end] for passage in verdict.passages
    ] == passages
    assert verdict.score > 0.9 and all(
        passage.p_value < 0.01 for passage in verdict.passages
    )


def test_repeated_word_does_not_inflate_evidence(spark, model):
    single, repeated = predict_toxicity(
        spark, model, ["zorq " + "fine " * 99, "zorq fine " * 50]
    )
    assert repeated.evidence < single.evidence + 1


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, model):
    (verdict,) = predict_toxicity(spark, model, [generate_text(0, 60)])
    assert verdict.score < 0.5 and verdict.passages == []


def test_edge_case_texts_are_non_toxic_and_filter_preserves_clean_rows(spark, model):
    assert all(
        0 <= verdict.score < 0.5
        for verdict in predict_toxicity(spark, model, make_edge_case_texts())
    )
    docs_df = make_documents_df(spark, [" ".join(INSULTS), None, "fine"])
    assert collect_sorted_rows(model.keep_clean(docs_df.union(docs_df))) == sorted(
        collect_sorted_rows(docs_df)[1:] * 2
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 0)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    texts = ["zorq", "zorq wuxx"] if labels else []
    model = fit_toxicity_model(
        make_documents_df(spark, texts), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert [
        verdict.score for verdict in predict_toxicity(spark, model, ["zorq", None])
    ] == [0, 0]


def test_precision_and_recall_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in load_fixture_rows("sf0.1", "labels")
    }
    rows = toxic_segments(spark, get_fixture_dir("sf0.1")).collect()
    assert len(rows) == len(load_fixture_rows("sf0.1", "documents"))
    outcomes = [(labels.get(row.doc_id), row.predicted) for row in rows if row.held_out]
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.95
