"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

A k-mer is a sequence of ``k`` consecutive words. It is a closed syncmer if its minimum-hash s-mer
(``s`` consecutive words) is its first or its last (Edgar, 2021). Selection depends only on the
k-mer, not on its context, so a passage has the same anchors in every text that contains it. About
``2 / (k - s + 1)`` of all k-mers are selected, and any window of ``2k - s - 1`` words contains one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

KMER_WORDS = 8
SMER_WORDS = 2

# Thai, Lao, kana and Han are written without spaces, so treat each character as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"


def closed_syncmers(text: Column, k: int = KMER_WORDS, s: int = SMER_WORDS) -> Column:
    """Return a text's anchors in order, as structs of ``position`` (word offset) and ``hash``.

    Case and whitespace differences are ignored. If s-mers tie for the minimum hash, the k-mer is
    selected when its first or last s-mer is among them. Null or blank text has no anchors, and text
    too short to contain a syncmer gets a single anchor covering all its words. Runtime is linear in
    the text length.
    """
    if not 0 < s < k:
        raise ValueError("s must lie between 0 and k")
    last_offset = k - s

    def select_syncmers(smers: Column) -> Column:
        def is_closed(start: Column) -> Column:
            window = [smers[start + offset] for offset in range(last_offset + 1)]
            return least(window[0], window[-1]) == least(*window)

        def build_anchor(start: Column) -> Column:
            hashes = [
                smers[start + offset]
                for offset in (*range(0, last_offset, s), last_offset)
            ]
            return _anchor_struct(start, xxhash64(*hashes))

        return transform(
            F.filter(_window_starts(smers, last_offset + 1), is_closed), build_anchor
        )

    def extract_anchors(words: Column) -> Column:
        smers = transform(
            _window_starts(words, s),
            lambda start: xxhash64(*(words[start + n] for n in range(s))),
        )
        has_words = size(words) > 0
        fallback = array(_anchor_struct(lit(0), xxhash64(words)))
        return _bind_once(
            _bind_once(smers, select_syncmers),
            lambda anchors: when(has_words & (size(anchors) == 0), fallback).otherwise(
                anchors
            ),
        )

    lowercase_text = lower(coalesce(text, lit("")))
    return _bind_once(
        regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0), extract_anchors
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes; 1 if both are empty."""
    union_size = size(array_union(left["hash"], right["hash"]))
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def fingerprint_digest(anchors: Column) -> Column:
    """Return an order-sensitive SHA-256 digest of the anchor hashes, as 64 hex digits."""
    return sha2(
        array_join(transform(anchors["hash"], lambda value: F.hex(value)), " "), 256
    )


def find_matching_passages(
    pairs_df: DataFrame, key_cols: Sequence[str], k: int = KMER_WORDS
) -> DataFrame:
    """Find the passages each pair of texts shares, using its ``left`` and ``right`` fingerprints.

    Anchors in a shared passage have the same relative offset between the two texts. Returns one row
    per ``key_cols`` and offset, with the ``left_start``, ``right_start`` and length in ``words`` of
    the span its ``anchors`` cover. Only the first occurrence of a repeated anchor is used. Pairs
    with no shared anchors or a missing fingerprint produce no rows.
    """
    sides = posexplode(array("left", "right")).alias("side", "anchors")
    anchors_df = pairs_df.select(struct(*key_cols).alias("pair"), sides).select(
        "pair", "side", inline("anchors")
    )
    left, right = (F.min(when(col("side") == side, col("position"))) for side in (0, 1))
    return (
        anchors_df.groupBy("pair", "hash")
        .agg(left.alias("left"), right.alias("right"))
        .dropna(subset=["left", "right"])
        .groupBy("pair", col("right") - col("left"))
        .agg(
            F.min("left").alias("left_start"),
            F.min("right").alias("right_start"),
            (F.max("left") - F.min("left") + k).alias("words"),
            count("*").alias("anchors"),
        )
        .select("pair.*", "left_start", "right_start", "words", "anchors")
    )


def _anchor_struct(position: Column, hash_value: Column) -> Column:
    return struct(position.alias("position"), hash_value.alias("hash"))


def _window_starts(values: Column, window_size: int) -> Column:
    """Return the start index of every sliding window of ``window_size`` values."""
    last_start = size(values) - window_size
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if nested lambdas reuse it."""
    return transform(array(value), func)[0]
