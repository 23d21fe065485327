"""Words and shingles of a batch of texts as NumPy arrays, for use inside tasks.

Texts reach Python as binary columns, so that one with broken UTF-8 cannot fail its task.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"

# The increment of the SplitMix64 generator; being odd, it also serves as a polynomial's base.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 18
# Even an empty text needs working memory, such as for its signature.
_BYTES_PER_TEXT = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit values to well-mixed ones."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each run, ``count`` values long, one run after another."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the run that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_byte_slices(texts: pa.Array, limit: int, overhead: int = 0) -> Iterator[slice]:
    """Consecutive rows of about ``limit`` bytes, each with ``overhead``; no text is ever cut."""
    starts = counts_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + overhead
    )[:-1]
    firsts = np.unique(starts // limit, return_index=True)[1].tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def iter_decoded_slices(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Slices small enough for the processor's cache, each with its texts. Null reads as empty."""
    for rows in iter_byte_slices(texts, _SLICE_BYTES, _BYTES_PER_TEXT):
        yield rows, [
            (text or b"").decode(errors="replace") for text in texts[rows].to_pylist()
        ]


class Words:
    """The words of some texts: lower-cased runs of characters of the Unicode ``categories``.

    The texts lie end to end with a separator around each; text ``n`` begins at
    ``text_starts[n]``. Its words are those from ``offsets[n]`` to ``offsets[n + 1]`` in ``starts``
    and ``ends``.
    """

    def __init__(
        self, texts: Sequence[str], categories: str = LETTERS_AND_DIGITS
    ) -> None:
        self.texts = texts
        joined = f" {' '.join(texts)} ".encode("utf-32-le")
        codes = _normalize_code_points(
            np.frombuffer(joined, "<u4").astype(np.intp), categories
        )
        inside = codes != 1
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.characters = SpanHasher(codes)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.characters.hash(self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every run of ``width`` words, and the offsets of each text's hashes.

        A shorter text has one shingle of all its words, and one without words the hash of itself.
        """
        words = np.diff(self.offsets)
        counts = np.maximum(words - width + 1, 1)
        firsts = concat_ranges(self.offsets[:-1], counts)
        widths = np.repeat(np.minimum(words, width), counts)
        shingles = SpanHasher(self.hashes).hash(firsts, firsts + widths)
        offsets = counts_to_offsets(counts)
        for text in np.flatnonzero(words == 0):
            shingles[offsets[text]] = xxhash.xxh64_intdigest(self.texts[text].encode())
        return shingles, offsets


class SpanHasher:
    """Hashes any span of a sequence in constant time, wherever in the sequence it lies."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values) + 1, GOLDEN_GAMMA))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        self._inverse_powers = powers[::-1] * np.uint64(
            pow(int(GOLDEN_GAMMA), -len(powers), 1 << 64)
        )

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A polynomial hash of each span, scrambled."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def _normalize_code_points(codes: np.ndarray, categories: str) -> np.ndarray:
    """Lower-case code points, with 1 for every character that separates words."""
    present = np.flatnonzero(np.bincount(codes))
    table = np.ones(present[-1] + 1, np.uint64)
    for code in present.tolist():
        if unicodedata.category(chr(code))[0] in categories:
            table[code] = ord(chr(code).lower()[0])
    return table[codes]
