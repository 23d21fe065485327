"""Detect toxic passages as maximal-scoring segments of word log-odds.

Each word is scored by its log-odds of occurring in toxic versus clean text, smoothed with a
Dirichlet prior. Words without significant evidence are pooled into a slightly negative background
score, so the cumulative score of clean text decreases. A single linear scan (Ruzzo and Tompa, 1999)
then finds every maximal-scoring segment, regardless of the length of the surrounding text.

The highest segment score arising by chance in ``n`` words follows an extreme-value distribution
centred near ``ln n`` (Karlin and Altschul, 1990). A document's evidence is the sum of its segments'
excess over that baseline, and a Gumbel curve fitted to the labelled documents converts it to a
probability.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from callsweep.llm.batches import limit_arrow_batch_size
from callsweep.llm.words import Words, iter_decoded_slices, offsets_to_run_ids
from callsweep.operators.joins import join_lookup
from callsweep.sinks.workspace import Workspace

_VERDICT_SCHEMA = (
    "score double, evidence double, "
    "passages array<struct<start bigint, end bigint, log_odds double, p_value double>>"
)
_NO_EVIDENCE, _AMPLE_EVIDENCE = -30.0, 70.0
_FAMILY_SHINGLE_WORDS = 5

# Fixed-point scale for weights, so their sums do not depend on summation order.
_WEIGHT_UNITS = 1 << 20


class ScoredSegment(NamedTuple):
    """An inclusive range, ``first`` to ``last``, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float


def find_maximal_segments(scores: Iterable[float]) -> list[ScoredSegment]:
    """Find all maximal-scoring segments in linear time and return them in order.

    Ties go to the shorter segment, so no segment has a zero-sum prefix or suffix.
    """
    segments: list[ScoredSegment] = []
    back_pointers: list[int] = []
    total = 0.0
    for idx, score in enumerate(scores):
        candidate = ScoredSegment(idx, idx, total, total + score)
        total += score
        while score > 0:
            # Back pointers skip to the nearest earlier segment with a lower starting total.
            prev_idx = len(segments) - 1
            while prev_idx >= 0 and segments[prev_idx].before >= candidate.before:
                prev_idx = back_pointers[prev_idx]
            if prev_idx < 0 or segments[prev_idx].after >= candidate.after:
                segments.append(candidate)
                back_pointers.append(prev_idx)
                break
            candidate = ScoredSegment(
                segments[prev_idx].first, idx, segments[prev_idx].before, total
            )
            del segments[prev_idx:], back_pointers[prev_idx:]
    return segments


@dataclass(frozen=True)
class Lexicon:
    """Word hashes with their toxic and clean document counts, plus class totals over all words."""

    words: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_total: float
    clean_total: float
    prior: float
    significance: float
    least_log_odds: float

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return each word's log-odds (0 for pooled words) and the pooled background score."""
        toxic_share = self.toxic_total / (self.toxic_total + self.clean_total)
        toxic_scaled = self.toxic / toxic_share
        clean_scaled = self.clean / (1 - toxic_share)
        scores = np.log(toxic_scaled + self.prior) - np.log(clean_scaled + self.prior)
        total_counts = np.maximum(self.toxic + self.clean, 1e-12)
        deviance = 2 * sum(
            count * np.log(np.maximum(scaled / total_counts, 1e-12))
            for count, scaled in (
                (self.toxic, toxic_scaled),
                (self.clean, clean_scaled),
            )
        )
        is_scored = (deviance >= self.significance) & (scores >= self.least_log_odds)
        background_score = math.log1p(-self.toxic[is_scored].sum() / self.toxic_total)
        background_score -= math.log1p(-self.clean[is_scored].sum() / self.clean_total)
        return np.where(is_scored, scores, 0.0), background_score

    def without_one(self, is_toxic: bool) -> "Lexicon":
        """Return a leave-one-out lexicon, with the given class's word counts reduced by one."""
        field_name = "toxic" if is_toxic else "clean"
        return replace(
            self, **{field_name: np.maximum(getattr(self, field_name) - 1, 0)}
        )

    def scan(
        self, batches: Iterable[pa.Array]
    ) -> Iterator[list[tuple[float, list[tuple]]]]:
        """Yield one list per batch with each text's evidence and significant passages."""
        scores, background_score = self.log_odds()
        word_index, scores = pd.Index(self.words[scores > 0]), scores[scores > 0]
        for batch in batches:
            results = []
            for _, texts in iter_decoded_slices(batch):
                words = Words(texts)
                score_indices = word_index.get_indexer(words.hashes)
                hits = np.flatnonzero(score_indices >= 0)
                hits_by_text = np.split(
                    hits, np.searchsorted(hits, words.offsets[1:-1])
                )
                results += [
                    _score_passages(
                        words,
                        text_idx,
                        text_hits,
                        scores[score_indices[text_hits]],
                        background_score,
                    )
                    for text_idx, text_hits in enumerate(hits_by_text)
                ]
            yield results


class GumbelCurve(NamedTuple):
    """Calibrates evidence to a probability. ``floor`` is the probability given no evidence."""

    location: float = 0.0
    scale: float = 1.0
    floor: float = 0.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """Return the probability that a document with the given evidence is toxic."""
        e_value = np.exp(np.minimum((self.location - evidence) / self.scale, 50))
        return self.floor + (1 - self.floor) * np.exp(-e_value)

    @classmethod
    def fit(
        cls, evidence: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
    ) -> "GumbelCurve":
        """Fit the maximum-likelihood curve by grid search, allowing for 0.1% label noise."""
        locations = np.arange(-8, 30, 0.25)
        candidates = []
        for scale, floor in product(
            (0.5, 1, 1.5, 2, 3, 5), (0, 0.001, 0.003, 0.01, 0.03, 0.1)
        ):
            probs = cls(locations[:, None], scale, floor).probability(evidence)
            loss = -np.log(0.001 + np.where(is_toxic, probs, 1 - probs)) @ weights
            candidates.append(
                (loss.min(), cls(float(locations[loss.argmin()]), scale, floor))
            )
        return min(candidates)[1]


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier consisting of a lexicon and its calibration curve."""

    lexicon: Lexicon
    curve: GumbelCurve

    def verdict(self, text: Column) -> Column:
        """Return a struct of a text's ``score`` (0 to 1), ``evidence`` and significant ``passages``.

        Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``p_value``
        (the probability of scoring at least as high by chance in clean text of the same length).
        Null or empty text has no passages and gets the lowest score.
        """
        schema = StructType.fromDDL(_VERDICT_SCHEMA)
        arrow_type = to_arrow_type(schema)

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for results in self.lexicon.scan(batches):
                scores = self.curve.probability(
                    np.array([evidence for evidence, _ in results])
                )
                rows = [
                    (score, *result) for score, result in zip(scores.tolist(), results)
                ]
                yield pa.array(rows, arrow_type)

        return arrow_udf(score_batches, schema)(text.cast("binary"))

    def keep_clean(self, docs_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs_df`` to the rows whose ``text`` scores below ``threshold``."""
        return docs_df.where(self.verdict(col("text"))["score"] < threshold)


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    prior: float = 2.0,
    significance: float = 10.83,
    min_log_odds: float = 1.0,
    max_words: int = 1_000_000,
) -> ToxicityModel:
    """Fit a model on the full ``text`` of every document whose ``doc_id`` has a ``toxic`` label.

    Each word gets ``prior`` pseudo-counts, split in proportion to class size. A word is scored
    individually if its G statistic is at least ``significance`` (10.83 is p = 0.001) and its
    log-odds are at least ``min_log_odds``. The model is sent to every executor and stores up to
    ``max_words`` of the most significant words, at 24 bytes each.

    Words are counted once per document, and near-duplicate documents share a total weight of one.
    Null labels are ignored, and conflicting labels resolve to toxic. If either class is missing,
    nothing can be learned and every text scores 0.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        (F.max("toxic").cast("int") > 0).alias("toxic")
    )
    labelled_df = join_lookup(
        docs_df.select("doc_id", "text"), doc_labels_df.dropna(), ["doc_id"]
    )
    with Workspace(docs_df.sparkSession, "toxicity") as workspace:
        examples_df = _downweight_near_duplicates(labelled_df, workspace)
        counts_df = workspace.keep(
            examples_df.mapInArrow(
                _count_words, "word bigint, toxic bigint, clean bigint"
            )
            .groupBy("word")
            .agg(
                *(
                    (F.sum(name) / _WEIGHT_UNITS).alias(name)
                    for name in ("toxic", "clean")
                )
            )
        )
        totals = [
            (total or 0) + 1
            for total in counts_df.groupBy().sum("toxic", "clean").first()
        ]
        candidates_df = _select_candidate_words(
            counts_df, totals[0] / sum(totals), significance, min_log_odds
        )
        table = candidates_df.limit(max_words if min(totals) > 1 else 0).toArrow()
        words, toxic, clean = (column.to_numpy() for column in table.columns)
        lexicon = Lexicon(
            words.view(np.uint64),
            toxic,
            clean,
            *totals,
            prior,
            significance,
            min_log_odds,
        )
        curve = _calibrate(lexicon, examples_df) if len(words) else GumbelCurve()
        return ToxicityModel(lexicon, curve)


def _score_passages(
    words: Words,
    text_idx: int,
    hits: np.ndarray,
    scores: np.ndarray,
    background_score: float,
) -> tuple[float, list[tuple]]:
    if not len(hits):
        return _NO_EVIDENCE, []
    # Collapse the background words between consecutive hits into a single score.
    increments = np.empty(2 * len(hits) - 1)
    increments[::2] = np.minimum(
        scores, _repeat_score_caps(words.hashes[hits], hits, background_score)
    )
    increments[1::2] = (np.diff(hits) - 1) * background_score
    baseline = math.log(words.offsets[text_idx + 1] - words.offsets[text_idx])
    excesses, passages = [], []
    for first, last, before, after in find_maximal_segments(increments.tolist()):
        excesses.append(after - before - baseline)
        if excesses[-1] > 0:
            start = int(words.starts[hits[first // 2]] - words.text_starts[text_idx])
            end = int(words.ends[hits[last // 2]] - words.text_starts[text_idx])
            passages.append(
                (start, end, after - before, -math.expm1(-math.exp(-excesses[-1])))
            )
    return sum(excess for excess in excesses if excess > 0) or max(excesses), passages


def _repeat_score_caps(
    hashes: np.ndarray, positions: np.ndarray, background_score: float
) -> np.ndarray:
    """Return the score cap for each word occurrence; first occurrences are uncapped.

    Words are bursty, so repeats are not independent evidence. A repeat can only offset the
    background penalty accumulated since the previous occurrence, so a word's net contribution
    never exceeds its own score.
    """
    order = hashes.argsort(kind="stable")
    is_repeat = hashes[order][1:] == hashes[order][:-1]
    caps = np.full(len(positions), np.inf)
    caps[order[1:][is_repeat]] = (np.diff(positions[order])[is_repeat] - 1) * abs(
        background_score
    )
    return caps


def _downweight_near_duplicates(
    labelled_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Split one unit of weight among texts with the same label and minimum shingle hash.

    These texts are mostly duplicates. Without downweighting, every word in a heavily duplicated
    toxic document would look toxic.
    """

    def compute_minhash(batch: pa.Array) -> pa.Array:
        min_hashes = [np.empty(0, np.uint64)]
        for _, texts in iter_decoded_slices(batch):
            shingles, offsets = Words(texts).shingles(_FAMILY_SHINGLE_WORDS)
            min_hashes.append(np.minimum.reduceat(shingles, offsets[:-1]))
        return pa.array(np.concatenate(min_hashes).view(np.int64))

    text = col("text").cast("binary")
    minhash = arrow_udf(compute_minhash, "bigint")(text).alias("family")
    examples_df = workspace.keep(
        labelled_df.select(text.alias("text"), "toxic", minhash)
    )
    sizes_df = workspace.keep(
        examples_df.groupBy("family", "toxic").count().where(col("count") > 1)
    )
    weight = ceil(_WEIGHT_UNITS / coalesce("count", lit(1))).alias("weight")
    return join_lookup(examples_df, sizes_df, ["family", "toxic"], "left").select(
        "text", "toxic", weight
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_toxic, weights = (
            batch["toxic"].to_numpy(zero_copy_only=False),
            batch["weight"].to_numpy(),
        )
        for rows, texts in iter_decoded_slices(batch["text"]):
            words = Words(texts)
            codes, vocabulary = pd.factorize(words.hashes)
            word_text_pairs = pd.unique(
                codes * len(texts) + offsets_to_run_ids(words.offsets)
            )
            word_idx, text_idx = np.divmod(word_text_pairs, len(texts))
            counts = (
                np.bincount(
                    word_idx, (weights[rows] * class_mask)[text_idx], len(vocabulary)
                ).astype(np.int64)
                for class_mask in (is_toxic[rows], ~is_toxic[rows])
            )
            yield pa.record_batch(
                [vocabulary.view(np.int64), *counts], ["word", "toxic", "clean"]
            )


def _select_candidate_words(
    counts_df: DataFrame, toxic_share: float, significance: float, min_log_odds: float
) -> DataFrame:
    """Select words that qualify, or would with one less clean document, most significant first."""
    toxic = col("toxic")
    clean = greatest(col("clean") - 1, lit(0.0))
    deviance = 2 * sum(
        when(count > 0, count * log(count / (class_share * (toxic + clean)))).otherwise(
            0
        )
        for count, class_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    meets_min_odds = toxic / toxic_share >= math.exp(min_log_odds) * clean / (
        1 - toxic_share
    )
    return counts_df.where(meets_min_odds & (deviance >= significance)).orderBy(
        deviance.desc(), "word"
    )


def _calibrate(lexicon: Lexicon, examples_df: DataFrame) -> GumbelCurve:
    """Fit the calibration curve to a histogram of the examples' leave-one-out evidence."""

    def score_class(is_toxic: bool) -> DataFrame:
        verdict = ToxicityModel(lexicon.without_one(is_toxic), GumbelCurve()).verdict(
            col("text")
        )
        evidence_bin = F.round(least(verdict["evidence"], lit(_AMPLE_EVIDENCE)), 1)
        return examples_df.where(col("toxic") == is_toxic).withColumn(
            "evidence", evidence_bin
        )

    histogram = sorted(
        score_class(True)
        .union(score_class(False))
        .groupBy("evidence", "toxic")
        .sum("weight")
        .collect()
    )
    return GumbelCurve.fit(*map(np.array, zip(*histogram)))
