"""Tests for language identification on held-out texts."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from callsweep.llm.language import TrainingConfig, fit_language_model
from callsweep.llm.queries import subword_languages
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    load_fixture_rows,
    make_edge_case_texts,
    generate_text,
)
from tests.support import get_fixture_dir, collect_sorted_rows

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"one": "abcdef", "two": "cdefgh", "three": "efghij", "four": "ghijab"}
SCHEMA = "doc_id bigint, lang string, text string"
FAST_TRAINING = TrainingConfig(steps=150)


@pytest.fixture(scope="module")
def docs(spark):
    labels = list(ALPHABETS) * 50
    rows = [
        (n, lang, generate_text(n, 80, ALPHABETS[lang]))
        for n, lang in enumerate(labels)
    ]
    edge_case_rows = [rows[0], (None, None, "abc"), (-1, "one", None), (-2, "x", "1")]
    return make_df(spark, rows + edge_case_rows, SCHEMA)


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs, FAST_TRAINING)


def predict_languages(spark, model, texts):
    predictions_df = make_documents_df(spark, texts).select(
        "doc_id", model.identify(col("text"))
    )
    return [result for _, result in collect_sorted_rows(predictions_df)]


def test_accuracy_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in load_fixture_rows("sf0.01", "documents")
    }
    rows = subword_languages(spark, get_fixture_dir("sf0.01")).collect()
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
    assert np.mean([row.rejected for row in rows]) <= 0.01


def test_single_word_scores_are_calibrated(spark, model):
    labels = list(ALPHABETS) * 400
    words = [
        generate_text(1000 + n, 1, ALPHABETS[lang]) for n, lang in enumerate(labels)
    ]
    predictions = predict_languages(spark, model, words)
    is_correct = np.array(
        [result.lang == lang for result, lang in zip(predictions, labels)]
    )
    is_rejected = np.array([result.rejected for result in predictions])
    assert np.mean([result.score for result in predictions]) == pytest.approx(
        is_correct.mean(), abs=0.08
    )
    assert is_correct[is_rejected].mean() < is_correct[~is_rejected].mean()


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 5000, ALPHABETS['one'])} {generate_text(2, 50_000, ALPHABETS['three'])}"
    assert predict_languages(spark, model, [text])[0].lang == "three"


def test_non_alphabetic_texts_are_undetermined_and_unknown_scripts_rejected(
    spark, model
):
    *predictions, unknown_script = predict_languages(
        spark, model, [*make_edge_case_texts(), generate_text(1, 200, "абвгдежзик")]
    )
    assert predictions[:5] == [("und", 0, True)] * 5
    assert all(
        result.lang in ALPHABETS and 0 < result.score <= 1 for result in predictions[5:]
    )
    assert unknown_script.rejected and unknown_script.lang in ALPHABETS
    docs_df = make_documents_df(spark, [generate_text(9, 40, ALPHABETS["two"]), None])
    assert (
        collect_sorted_rows(model.keep_identified(docs_df))
        == collect_sorted_rows(docs_df)[:1]
    )


def test_model_is_independent_of_partitioning(docs, model):
    assert np.array_equal(
        fit_language_model(docs.repartition(5), FAST_TRAINING).embeddings,
        model.embeddings,
    )


def test_rows_with_null_ids_are_sampled_independently(spark, docs):
    null_ids_df = docs.withColumn("doc_id", lit(None).cast("bigint"))
    model = fit_language_model(null_ids_df, TrainingConfig(steps=150, sample_rows=40))
    texts = [generate_text(7, 200, alphabet) for alphabet in ALPHABETS.values()]
    assert [result.lang for result in predict_languages(spark, model, texts)] == list(
        ALPHABETS
    )


def test_more_languages_than_dimensions(spark, docs):
    low_dim_model = fit_language_model(docs, TrainingConfig(steps=150, dimensions=3))
    texts = [generate_text(7, 200, alphabet) for alphabet in ALPHABETS.values()]
    assert [
        result.lang for result in predict_languages(spark, low_dim_model, texts)
    ] == list(ALPHABETS)


@pytest.mark.parametrize(
    "rows, result", [([], ("und", 0, True)), ([(1, "x", "a")], ("x", 1, False))]
)
def test_training_on_zero_or_one_language(spark, rows, result):
    model = fit_language_model(make_df(spark, rows, SCHEMA), FAST_TRAINING)
    assert predict_languages(spark, model, ["word"]) == [result]
