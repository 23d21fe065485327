"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from callsweep.llm.words import iter_byte_slices, counts_to_offsets

_SLICE_BYTES = 1 << 20
_MAX_CACHE_BYTES = 3 << 20
_ENCODE_CHUNK_BYTES = 1 << 13
# Matches an optional space followed by UTF-8 encoded Latin letters up to U+023F.
_PLAIN_WORD_PATTERN = (
    r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC8][\x80-\xBF]){1,64}$"
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the tasks so executors do not need the file.

    ``by_words`` means words can be encoded independently, because a byte-level tokenizer never
    merges tokens across the start of a word. If the token ids also match the BPE merge ranks,
    ``ranked_tokens`` holds the token bytes in rank order.
    """

    definition: str
    id_type: str
    by_words: bool
    ranked_tokens: Sequence[bytes]

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load the tokenizer file ``name`` from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        definition = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        by_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and not any(map(_can_span_words, config["added_tokens"]))
        )
        vocab_size = len(model["vocab"]) + len(config["added_tokens"])
        id_type = "<u2" if vocab_size <= 1 << 16 else "<u4"
        return cls(
            definition, id_type, by_words, _ranked_tokens(model) if by_words else []
        )


class CachingEncoder:
    """Produces the same ids as the tokenizer, several times faster where the vocabulary allows.

    Each distinct word is encoded once and cached, up to a size limit. Plain words, which only need
    BPE merges, are encoded with ``tiktoken``.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.id_type = vocabulary.id_type
        self._by_words = vocabulary.by_words
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if ranks := {
            token: rank for rank, token in enumerate(vocabulary.ranked_tokens)
        }:
            self._merger = tiktoken.Encoding(
                "a word per line",
                pat_str=".+|\n",
                mergeable_ranks=ranks,
                special_tokens={},
            )
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each binary text, packed as ``id_type``.

        No special tokens are added, and nulls are treated as empty text.
        """
        for rows in iter_byte_slices(texts, _SLICE_BYTES):
            batch = pa.concat_arrays([texts[rows].fill_null(b"").cast(pa.binary())])
            offsets, data = _get_binary_buffers(batch)
            boundaries = (
                _find_word_boundaries(data, offsets)
                if self._by_words
                else np.unique(offsets)
            )
            chunks = _to_binary_array(data, boundaries).dictionary_encode()
            id_offsets, ids = _get_binary_buffers(
                self._look_up(chunks.dictionary).take(chunks.indices)
            )
            for start, end in pairwise(
                id_offsets[np.searchsorted(boundaries, offsets)].tolist()
            ):
                yield ids[start:end].tobytes()

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``chunks``, encoding only the cache misses."""
        matches = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        ids = pa.concat_arrays([self._known_ids, self._encode_each(misses)])
        if self._known.nbytes + misses.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        return ids.take(cache_indices)

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self._merger is None or not is_plain.any():
            return self._tokenize(chunks)
        encoded = [
            self._tokenize(chunks.filter(~is_plain)),
            self._merge(chunks.filter(is_plain)),
        ]
        return pa.concat_arrays(encoded).take(is_plain.argsort(kind="stable").argsort())

    def _merge(self, words: pa.Array) -> pa.Array:
        lines = b"\n".join([*words.to_pylist(), b""]).decode()
        ids = self._merger.encode_to_numpy(lines, disallowed_special=()).astype(
            self.id_type
        )
        is_separator = ids == self._merger.encode_single_token("\n")
        counts = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return _to_binary_array(
            ids[~is_separator], counts_to_offsets(counts) * ids.itemsize
        )

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        ids = [np.empty(0, self.id_type)]
        counts = [np.empty(0, np.int64)]
        for rows in iter_byte_slices(chunks, _ENCODE_CHUNK_BYTES):
            words = [
                chunk.decode(errors="replace") for chunk in chunks[rows].to_pylist()
            ]
            encoded = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self.id_type))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.intp), minlength=len(words))
            )
        packed = np.concatenate(ids)
        return _to_binary_array(
            packed, counts_to_offsets(np.concatenate(counts)) * packed.itemsize
        )


def _ranked_tokens(model: dict) -> list[bytes]:
    """Return a byte-level model's tokens in id order, or ``[]`` if ids do not match merge ranks."""
    vocab = model["vocab"]
    merge_ids = [
        vocab.get("".join(pair).replace(" ", "")) for pair in model.get("merges", [])
    ]
    if not merge_ids or merge_ids != list(range(256, 256 + len(merge_ids))):
        return []
    # Visible Latin-1 characters map to their own byte; U+0100 onwards map to the remaining bytes.
    remapped_bytes = (
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    )
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    tokens = sorted(vocab, key=vocab.get)[: merge_ids[-1] + 1]
    return [token.translate(byte_decoder).encode("latin-1") for token in tokens]


def _can_span_words(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip")
    )
    return is_context_sensitive or any(
        char in added_token["content"] for char in " \n.,"
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a byte-level tokenizer splits regardless of context.

    Splits occur at the text ``offsets``, before a space adjacent to a visible ASCII character,
    between an ASCII letter and a full stop or comma, and after a line feed between two visible
    ASCII characters.
    """
    is_visible = data - 33 < 94
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & is_visible[:-1]
    is_boundary[1:-1] |= (data[1:] | 2 == ord(".")) & ((data[:-1] | 32) - ord("a") < 26)
    is_boundary[2:-1] |= (data[1:-1] == ord("\n")) & is_visible[:-2] & is_visible[2:]
    is_visible[offsets[offsets < len(data)]] = False
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


def _get_binary_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a binary array, which must not be a slice."""
    if not len(array):
        return np.zeros(1, np.int32), np.empty(0, np.uint8)
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(array) + 1)
    return offsets, np.frombuffer(data_buffer, np.uint8, offsets[-1])


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
