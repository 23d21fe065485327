"""Cost-balanced packing of documents into training sequences.

With attention masked to each document, a piece of ``n`` tokens costs about
``n + n * n / attention_parity`` per training step. Pieces are placed longest first, each into the
lowest-cost sequence with enough capacity, so that sequences are both full and balanced in cost.

Pieces are hash-partitioned into pools of a few hundred sequences, which are packed independently.
This takes one shuffle at any scale and also randomizes the document order. The result depends only
on the documents, not on the input partitioning.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from callsweep.llm.batches import limit_arrow_batch_size
from callsweep.llm.tokens import CachingEncoder, Vocabulary


def _build_piece_schema(*int_cols: str) -> pa.Schema:
    return pa.schema([*((name, pa.int64()) for name in int_cols), ("ids", pa.binary())])


_PIECE_SCHEMA = _build_piece_schema("doc_id", "start", "doc_tokens")
_PACKED_SCHEMA = _build_piece_schema(
    "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"
)
_PIECES_PER_BATCH = 1024


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    ``end_id`` is the token appended to every document. ``attention_parity`` is the length at which
    attention costs as much as all other layers: six times the model's hidden size. Each pool holds
    about ``pool_bytes`` of document text.
    """

    end_id: int
    sequence_tokens: int = 2048
    attention_parity: float = 6 * 1024
    pool_bytes: int = 2 << 20
    seed: int = 0

    def cost(self, num_tokens: int) -> float:
        """Return a piece's linear plus quadratic cost, in units of one token's linear cost."""
        return num_tokens + num_tokens * num_tokens / self.attention_parity


class Placement(NamedTuple):
    """A slice of a piece (``length`` tokens from index ``skip``) at ``offset`` in a sequence."""

    piece: int
    skip: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, packing: PackingConfig
) -> DataFrame:
    """Tokenize each row's ``text``, split it into pieces, and assign each piece to a sequence.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as
    little-endian 32-bit integers. Sequence ids are unique but not consecutive. Each pool leaves
    less than one sequence of capacity unused.

    Null or empty text produces only the end token. Duplicate rows are each packed, and null ids are
    preserved. Ties are broken by a seeded hash. Only ``doc_id`` and ``text`` are read.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    total_bytes = (
        texts.agg(F.sum(coalesce(F.length("text"), lit(0)) + 16)).first()[0] or 1
    )
    num_pools = math.ceil(total_bytes / packing.pool_bytes)
    piece_hash = xxhash64(lit(packing.seed), *_PIECE_SCHEMA.names)
    return (
        texts.mapInArrow(
            partial(_tokenize_and_split, vocabulary, packing),
            from_arrow_schema(_PIECE_SCHEMA),
        )
        .select(pmod(piece_hash, lit(num_pools)).alias("pool"), *_PIECE_SCHEMA.names)
        .repartition("pool")
        .sortWithinPartitions("pool", piece_hash)
        .mapInArrow(
            partial(_pack_pools, vocabulary.id_type, packing),
            from_arrow_schema(_PACKED_SCHEMA),
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_placements(lengths: Sequence[int], packing: PackingConfig) -> list[Placement]:
    """Pack pieces of the given lengths into the minimum number of sequences.

    No piece may be longer than a sequence. The few pieces that do not fit anywhere are deferred to
    the end, then split to fill the remaining gaps, largest gap first.
    """
    capacity = packing.sequence_tokens
    num_sequences = math.ceil(sum(lengths) / capacity)
    used_tokens = [0] * num_sequences
    costs = [0.0] * num_sequences
    # Sequences stay in a heap keyed by tokens used until a piece fits, then move to one keyed by cost.
    usage_heap = [(0, sequence) for sequence in range(num_sequences)]
    cost_heap = []
    placements, deferred = [], []
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        length = lengths[piece]
        while usage_heap and usage_heap[0][0] + length <= capacity:
            _, sequence = heapq.heappop(usage_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        if not cost_heap:
            deferred.append(piece)
            continue
        _, sequence = heapq.heappop(cost_heap)
        placements.append(Placement(piece, 0, length, sequence, used_tokens[sequence]))
        used_tokens[sequence] += length
        costs[sequence] += packing.cost(length)
        heapq.heappush(usage_heap, (used_tokens[sequence], sequence))

    gap_heap = sorted(zip(used_tokens, costs, range(num_sequences)))
    for piece in deferred:
        skip = 0
        while skip < lengths[piece]:
            offset, cost, sequence = gap_heap[0]
            length = min(lengths[piece] - skip, capacity - offset)
            placements.append(Placement(piece, skip, length, sequence, offset))
            heapq.heapreplace(
                gap_heap, (offset + length, cost + packing.cost(length), sequence)
            )
            skip += length
    return placements


def _tokenize_and_split(
    vocabulary: Vocabulary, packing: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    end_token = np.array(packing.end_id, vocabulary.id_type).tobytes()
    bytes_per_token = len(end_token)
    max_tokens = packing.sequence_tokens
    encoder, pieces = CachingEncoder(vocabulary), []
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids += end_token
            doc_tokens = len(ids) // bytes_per_token
            for start in range(0, doc_tokens, max_tokens):
                pieces.append(
                    (
                        doc_id,
                        start,
                        doc_tokens,
                        ids[
                            start
                            * bytes_per_token : (start + max_tokens)
                            * bytes_per_token
                        ],
                    )
                )
            if len(pieces) >= _PIECES_PER_BATCH:
                yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)
                pieces = []
    if pieces:
        yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)


def _pack_pools(
    id_type: str, packing: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for pool_id, pool_rows in groupby(rows, itemgetter(0)):
        base_sequence_id = pool_id << 32
        for pieces in _chunk_pool(pool_rows, 4 * packing.pool_bytes):
            ids = [np.frombuffer(piece[-1], id_type).astype("<u4") for piece in pieces]
            placements = plan_placements(list(map(len, ids)), packing)
            packed_rows = []
            for piece, skip, length, sequence, offset in sorted(
                placements, key=itemgetter(3, 4)
            ):
                _, doc_id, start, doc_tokens, _ = pieces[piece]
                sequence_fields = (
                    base_sequence_id + sequence,
                    offset,
                    ids[piece][skip:][:length].tobytes(),
                )
                packed_rows.append(
                    (doc_id, start + skip, length, doc_tokens, *sequence_fields)
                )
            base_sequence_id += max(placement.sequence for placement in placements) + 1
            yield pa.record_batch(list(zip(*packed_rows)), schema=_PACKED_SCHEMA)


def _chunk_pool(pieces: Iterable[tuple], max_bytes: int) -> Iterator[list[tuple]]:
    """Split a pool into bounded-size chunks. Only heavy skew from identical rows yields several."""
    chunk, chunk_bytes = [], 0
    for piece in pieces:
        chunk.append(piece)
        chunk_bytes += len(piece[-1]) + 16
        if chunk_bytes >= max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
