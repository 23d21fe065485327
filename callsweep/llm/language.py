"""Language identification by averaged hashed subword embeddings (Joulin et al., 2017).

The character n-grams of each word are hashed into an embedding table. Their embeddings are
averaged and passed through a linear layer and a softmax. The embeddings and the layer are trained
with stochastic gradient descent on a bounded sample. Probabilities are calibrated on a holdout
set, with lower confidence for short texts, so that low-confidence predictions can be rejected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from callsweep.llm.batches import limit_arrow_batch_size
from callsweep.llm.words import (
    LETTERS,
    Words,
    iter_decoded_slices,
    counts_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from callsweep.operators.frames import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_NGRAM_LENGTHS = (2, 3, 4, 5)
# Every example updates the linear layer, but only a few update any given embedding.
_LAYER_LEARNING_RATE_SCALE = 0.1
_CALIBRATION_SNIPPETS = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for model training, which runs in the calling process.

    Training samples at most ``sample_rows`` labelled rows, stratified evenly by language. Each row
    contributes an excerpt of up to ``excerpt_chars`` characters from a seeded random offset.
    """

    sample_rows: int = 8000
    excerpt_chars: int = 2000
    buckets: int = 1 << 18
    dimensions: int = 16
    steps: int = 400
    batch_size: int = 64
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: embeddings (one row per dimension), linear layer and calibration.

    The logits of a text of ``n`` letters are multiplied by ``gain * n / (n + half_length)``.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    layer: np.ndarray
    gain: float = 1.0
    half_length: float = 0.0

    def logits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each full text's uncalibrated logits and length (letters plus one per word)."""
        words = Words(texts, LETTERS)
        word_ids, vocabulary = pd.factorize(words.hashes)
        unique_word_indices = np.empty(len(vocabulary), np.intp)
        unique_word_indices[word_ids] = np.arange(len(word_ids))
        subwords, offsets = _hash_subwords(
            words, unique_word_indices, self.embeddings.shape[1]
        )
        text_indices = offsets_to_run_ids(words.offsets)
        lengths = np.bincount(text_indices, np.diff(offsets)[word_ids], len(texts))
        sums = np.empty((len(texts), len(self.embeddings)))
        for dimension, values in enumerate(self.embeddings):
            word_sums = np.add.reduceat(values[subwords].sum(axis=0), offsets[:-1])
            sums[:, dimension] = np.bincount(
                text_indices, word_sums[word_ids], len(texts)
            )
        return (
            sums / (len(subwords) * np.maximum(lengths, 1))[:, None] @ self.layer,
            lengths,
        )

    def identify(self, text: Column, min_confidence: float = 0.5) -> Column:
        """Return a struct of the predicted ``lang``, its probability ``score``, and ``rejected``.

        A text is rejected if it scores below ``min_confidence``, as happens with short fragments
        and scripts not seen in training. Null texts and texts without letters are labelled ``und``,
        score 0 and are rejected. Ties resolve to the first language in code point order.
        """

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            label_names = pa.array([*self.languages, UNDETERMINED])
            for batch in batches:
                predictions = np.empty(len(batch), np.intp)
                scores = np.empty(len(batch))
                for rows, texts in iter_decoded_slices(batch):
                    probs = _calibrated_probabilities(
                        *self.logits(texts), self.gain, self.half_length
                    )
                    has_letters = np.array(
                        [any(map(str.isalpha, text)) for text in texts]
                    )
                    predictions[rows] = np.where(
                        has_letters, probs.argmax(axis=1), len(self.languages)
                    )
                    scores[rows] = probs.max(axis=1) * has_letters * self.layer.any()
                fields = [
                    label_names.take(predictions),
                    scores,
                    (scores < min_confidence) | (scores == 0),
                ]
                yield pa.StructArray.from_arrays(fields, ["lang", "score", "rejected"])

        return arrow_udf(predict, "lang string, score double, rejected boolean")(
            text.cast("binary")
        )

    def keep_identified(
        self, docs: DataFrame, min_confidence: float = 0.5
    ) -> DataFrame:
        """Filter ``docs`` to the rows whose ``text`` is not rejected, leaving them unchanged."""
        return docs.where(~self.identify(col("text"), min_confidence)["rejected"])


def fit_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model that predicts ``lang`` from ``text``, deterministically for the same rows.

    ``doc_id``, or the text if the id is null, is used only to seed the sampling. Rows with a null
    language or no letters are ignored. If no rows remain, the model labels every text undetermined.
    """
    limit_arrow_batch_size(docs.sparkSession)
    excerpts = _sample_excerpts(docs, training)
    if not excerpts:
        return LanguageModel([UNDETERMINED], np.zeros((1, 1)), np.zeros((1, 1)))
    rng = np.random.default_rng(training.seed)
    train_texts = [texts[len(texts) // 8 :] for texts in excerpts.values()]
    holdout_texts = [texts[: len(texts) // 8] or texts for texts in excerpts.values()]
    embeddings, layer = _train_sgd(train_texts, training, rng)
    if len(excerpts) < training.dimensions:
        # Averaging is linear, so applying the layer first gives the same logits from a smaller table.
        embeddings = embeddings @ layer
        layer = np.eye(len(excerpts), dtype=np.float32)
    uncalibrated = LanguageModel(
        list(excerpts), np.ascontiguousarray(embeddings.T), layer
    )
    snippets, labels = _sample_snippets(
        holdout_texts, _CALIBRATION_SNIPPETS, training.excerpt_chars, rng
    )
    gain, half_length = _calibrate(*uncalibrated.logits(snippets), labels)
    return replace(uncalibrated, gain=gain, half_length=half_length)


def _sample_excerpts(docs: DataFrame, training: TrainingConfig) -> dict[str, list[str]]:
    """Sample excerpts per language, in a deterministic order independent of partitioning."""
    labelled = docs.select("doc_id", "lang", "text").where(col("lang").isNotNull())
    counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    rates = [
        (lang, training.sample_rows / len(counts) / row_count)
        for lang, row_count in counts
    ]
    fallback_key = when(col("doc_id").isNull(), col("text"))
    row_hash = shiftrightunsigned(
        xxhash64(lit(training.seed), "doc_id", fallback_key), 11
    )
    max_start = greatest(F.length("text") - training.excerpt_chars + 1, lit(1))
    excerpt = substring(
        "text", (row_hash % max_start + 1).cast("int"), training.excerpt_chars
    )
    sample = (
        labelled.join(
            broadcast(
                create_local_df(docs.sparkSession, rates, "lang string, rate double")
            ),
            "lang",
        )
        .withColumn("turn", row_hash / (1 << 53) / col("rate"))
        .where((col("turn") < 1) & col("text").isNotNull())
        .select("turn", "lang", excerpt.cast("binary").alias("excerpt"))
        .orderBy("turn", "lang", "excerpt")
    )
    excerpts: dict[str, list[str]] = {}
    for _, lang, excerpt_bytes in sample.take(training.sample_rows):
        text = excerpt_bytes.decode(errors="replace")
        if any(map(str.isalpha, text)):
            excerpts.setdefault(lang, []).append(text)
    return dict(sorted(excerpts.items()))


def _hash_subwords(
    words: Words, word_indices: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected words' n-gram buckets (one row per n-gram length) and column offsets.

    The separators around a word act as its boundary characters, and no n-gram extends past them.
    """
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    counts = ends - starts + 1
    ngram_starts = concat_ranges(starts - 1, counts)
    max_ends = np.repeat(ends + 1, counts)
    hashes = words.characters.hash(
        ngram_starts, np.minimum(np.add.outer(_NGRAM_LENGTHS, ngram_starts), max_ends)
    )
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64), counts_to_offsets(
        counts
    )


def _sample_snippets(
    texts_by_lang: Sequence[Sequence[str]],
    count: int,
    max_chars: int,
    rng: np.random.Generator,
) -> tuple[list[str], np.ndarray]:
    """Sample word spans, from one word to ``max_chars`` characters long, with their labels."""
    labels = rng.integers(len(texts_by_lang), size=count)
    snippets = []
    for label, (text_fraction, start_fraction, length_exponent) in zip(
        labels, rng.random((count, 3))
    ):
        text = texts_by_lang[label][int(text_fraction * len(texts_by_lang[label]))]
        length = int(max_chars**length_exponent)
        start = int(start_fraction * max(len(text) - length, 0))
        word_start = text.rfind(" ", max(start - 20, 0), start)
        word_end = text.find(" ", start + length, start + length + 20)
        end = max(word_end, start + length)
        snippets.append(text[start if word_start < 0 else word_start : end])
    return snippets, labels


def _train_sgd(
    texts_by_lang: Sequence[Sequence[str]],
    training: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Run minibatch SGD on the cross-entropy loss, decaying the learning rate linearly to zero."""
    batch_size = training.batch_size
    embeddings = np.zeros((training.buckets, training.dimensions), np.float32)
    layer = rng.normal(size=(training.dimensions, len(texts_by_lang))).astype(
        np.float32
    )
    for step in range(training.steps):
        snippets, labels = _sample_snippets(texts_by_lang, batch_size, 256, rng)
        words = Words(snippets, LETTERS)
        subwords, offsets = _hash_subwords(
            words, np.arange(len(words.starts)), training.buckets
        )
        codes, active_buckets = pd.factorize(subwords.ravel())
        text_indices = np.tile(
            offsets_to_run_ids(offsets[words.offsets]), len(subwords)
        )
        features = np.bincount(
            text_indices * len(active_buckets) + codes,
            minlength=batch_size * len(active_buckets),
        )
        features = features.reshape(batch_size, len(active_buckets)).astype(np.float32)
        features /= np.maximum(features.sum(axis=1, keepdims=True), 1)

        mean_embeddings = features @ embeddings[active_buckets]
        logit_grads = _softmax(mean_embeddings @ layer)
        logit_grads[np.arange(batch_size), labels] -= 1
        lr = training.learning_rate * (1 - step / training.steps)
        embeddings[active_buckets] -= features.T @ (lr * logit_grads @ layer.T)
        layer -= (
            _LAYER_LEARNING_RATE_SCALE
            * lr
            * mean_embeddings.T
            @ logit_grads
            / batch_size
        )
    return embeddings, layer


def _calibrate(
    logits: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Grid search for the gain and half length with the lowest negative log-likelihood."""

    def loss(params: tuple[float, float]) -> float:
        probs = _calibrated_probabilities(logits, lengths, *params)[
            np.arange(len(labels)), labels
        ]
        return -np.log(probs + 1e-4).sum()

    return min(
        product(np.geomspace(0.25, 32, 22).tolist(), (0, 2, 4, 8, 16, 32, 64)), key=loss
    )


def _calibrated_probabilities(
    logits: np.ndarray, lengths: np.ndarray, gain: float, half_length: float
) -> np.ndarray:
    return _softmax(
        logits * (gain * lengths / np.maximum(lengths + half_length, 1))[:, None]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
