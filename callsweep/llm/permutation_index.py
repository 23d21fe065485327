"""Approximate Euclidean nearest neighbours with a permutation index (Amato and Savino, 2008).

Each vector is represented by a permutation prefix: its nearest pivots, sorted by distance. Nearby
vectors have similar permutations, so candidates are ranked by Spearman's footrule distance and only
the top candidates are reranked by exact distance.

The index is hash-partitioned by id into segments of a few thousand vectors, each with its own
inverted index from pivots to vectors. This avoids skew by spreading hot pivots and heavily
duplicated vectors across all segments. Blocks of queries are cogrouped with the segments, and
neither side is broadcast.
"""

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exists,
    explode,
    forall,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from callsweep.llm.words import counts_to_offsets, concat_ranges
from callsweep.operators.frames import get_shuffle_partitions

_SEGMENT_SCHEMA = "segment bigint, content binary"
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_TASK_BYTES = 64 << 20
_QUERIES_PER_BATCH = 512


@dataclass(frozen=True)
class Pivots:
    """The pivot points and the length of the permutation prefix used to represent a vector."""

    points: np.ndarray
    prefix: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's ``prefix`` nearest pivots, nearest first."""
        distances = np.square(self.points).sum(axis=1) - 2 * vectors @ self.points.T
        nearest = np.argpartition(distances, self.prefix - 1, axis=1)[:, : self.prefix]
        sort_order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        return np.take_along_axis(nearest, sort_order, axis=1)

    def matrix(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted ids in ``table`` and their vectors as a zero-padded matrix."""
        table = table.sort_by("vec_id")
        ids = table["vec_id"].to_numpy()
        embeddings = table["embedding"].combine_chunks()
        vectors = np.zeros((len(ids), self.points.shape[1]))
        value_mask = (
            np.arange(vectors.shape[1]) < embeddings.value_lengths().to_numpy()[:, None]
        )
        vectors[value_mask] = embeddings.flatten().to_numpy()
        return ids, vectors


@dataclass(frozen=True)
class PermutationIndex:
    """An index made of pivots and a lazy DataFrame of segments that can be persisted and reused."""

    pivots: Pivots
    segments: DataFrame
    segment_count: int
    segment_rows: int

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        *,
        pivot_count: int = 1024,
        prefix: int = 192,
        segment_rows: int = 2048,
        seed: int = 0,
    ) -> "PermutationIndex":
        """Build an index from the valid rows of ``vectors_df`` (``vec_id`` and ``embedding``).

        The pivots are the first ``pivot_count`` distinct vectors of a seeded sample four times that
        size. Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has
        a null or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by
        id deterministically. Other columns are not read.
        """
        valid_df, row_count, dim = _deduplicate_vectors(
            _filter_valid_vectors(vectors_df)
        )
        sample_df = valid_df.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id").limit(
            4 * pivot_count
        )
        distinct_vectors = dict.fromkeys(
            map(tuple, sample_df.toArrow()["embedding"].to_pylist())
        )
        points = np.zeros((max(1, min(len(distinct_vectors), pivot_count)), dim or 1))
        for point, vector in zip(points, distinct_vectors):
            point[: len(vector)] = vector
        pivots = Pivots(points, min(prefix, len(points)))

        def build_segment(key: tuple, table: pa.Table) -> pa.Table:
            content = Segment.of(pivots, table).to_bytes()
            return pa.table({"segment": [key[0].as_py()], "content": [content]})

        segment_count = max(1, math.ceil(row_count / segment_rows))
        keyed_df = valid_df.withColumn(
            "segment", pmod(xxhash64("vec_id"), lit(segment_count))
        )
        segments_df = keyed_df.groupBy("segment").applyInArrow(
            build_segment, _SEGMENT_SCHEMA
        )
        return cls(pivots, segments_df, segment_count, segment_rows)

    def search(
        self, queries_df: DataFrame, k: int = 10, *, rerank_share: float = 0.1
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``.

        In each segment, the top ``rerank_share`` of vectors by footrule distance (at least
        ``10 * k``, plus ties) are reranked in double precision. Ties go to the smaller id, and a
        query's own id is excluded. Queries are validated and deduplicated like indexed rows.
        Invalid queries, and those longer than every indexed vector, produce no rows.
        """
        pivots = self.pivots
        dim = self.pivots.points.shape[1]
        valid_df, query_count, _ = _deduplicate_vectors(
            _filter_valid_vectors(queries_df).filter(size("embedding") <= dim)
        )
        rows_per_task = _TASK_BYTES // (8 * dim + 6 * pivots.prefix)
        num_blocks = max(1, math.ceil(query_count / rows_per_task))
        num_slabs = math.ceil(self.segment_count * self.segment_rows / rows_per_task)
        num_slabs = min(
            max(num_slabs, get_shuffle_partitions(queries_df) // num_blocks),
            self.segment_count,
        )

        # Task id block * num_slabs + slab pairs one query block with one slab (group of segments).
        first_task = pmod(xxhash64("vec_id"), lit(num_blocks)) * num_slabs
        blocks_df = valid_df.withColumn(
            "task", explode(sequence(first_task, first_task + num_slabs - 1))
        )
        task_ids = sequence(
            col("segment") % num_slabs, lit(num_blocks * num_slabs - 1), lit(num_slabs)
        )
        slabs_df = self.segments.withColumn("task", explode(task_ids))

        def search_cogroup(block: pa.Table, slab: pa.Table) -> pa.Table:
            return _search_slab(pivots, block, slab, k, rerank_share)

        cogrouped = blocks_df.groupBy("task").cogroup(slabs_df.groupBy("task"))
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return (
            cogrouped.applyInArrow(search_cogroup, _HIT_SCHEMA)
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= k)
        )


@dataclass(frozen=True)
class Segment:
    """One partition of the index: its vectors and a posting list for each pivot.

    For each posting, ``members`` holds the vector's index and ``places`` holds the pivot's rank in
    that vector's permutation.
    """

    vec_ids: np.ndarray
    vectors: np.ndarray
    list_starts: np.ndarray
    members: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, pivots: Pivots, table: pa.Table) -> "Segment":
        """Index the vectors in ``table`` by nearest pivots, using the smallest lossless dtypes."""
        ids, vectors = pivots.matrix(table)
        pivot_ids = pivots.order(vectors).ravel()
        vector_indices, ranks = np.divmod(
            pivot_ids.argsort(kind="stable"), pivots.prefix
        )
        vectors_f32 = vectors.astype(np.float32)
        return cls(
            ids,
            vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors,
            counts_to_offsets(np.bincount(pivot_ids, minlength=len(pivots.points))),
            vector_indices.astype(np.min_scalar_type(len(ids))),
            ranks.astype(np.min_scalar_type(pivots.prefix)),
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Segment":
        """Deserialize a segment written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        """Serialize the arrays in NumPy's ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Compute each vector's footrule distance from ``permutation``.

        Only the posting lists of the pivots in ``permutation`` are read. A pivot missing from
        either prefix is ranked immediately after that prefix's last pivot.
        """
        prefix = len(permutation)
        lengths = self.list_starts[permutation + 1] - self.list_starts[permutation]
        postings = concat_ranges(self.list_starts[permutation], lengths)
        query_ranks = np.repeat(np.arange(prefix, dtype=self.places.dtype), lengths)
        overlap_weights = prefix - np.maximum(self.places[postings], query_ranks)
        return prefix * (prefix + 1) - 2 * np.bincount(
            self.members[postings], overlap_weights, len(self.vec_ids)
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    return df.filter(is_valid).select(
        col("vec_id").cast("bigint").alias("vec_id"), embedding.alias("embedding")
    )


def _deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, int, int | None]:
    """Deduplicate by id and return the result, its row count and the maximum vector length.

    Partial aggregation drops duplicates before the shuffle, so a heavily duplicated id neither
    skews a task nor dominates the pivot sample. If there are no duplicates, only ids are shuffled.
    """
    row_count, id_count, max_dim = df.agg(
        count("*"), count_distinct("vec_id"), F.max(size("embedding"))
    ).first()
    if row_count > id_count:
        embedding = min_by("embedding", xxhash64("embedding")).alias("embedding")
        df = df.groupBy("vec_id").agg(embedding)
    return df, id_count, max_dim


def _search_slab(
    pivots: Pivots, block: pa.Table, slab: pa.Table, k: int, rerank_share: float
) -> pa.Table:
    query_ids, queries = pivots.matrix(block)
    segments = [Segment.from_bytes(content.as_py()) for content in slab["content"]]
    results = [(query_ids[:0], query_ids[:0], np.empty(0))]
    for start in range(0, len(queries) if segments else 0, _QUERIES_PER_BATCH):
        batch = queries[start : start + _QUERIES_PER_BATCH]
        for query_id, query, permutation in zip(
            query_ids[start:], batch, pivots.order(batch)
        ):
            candidates = (
                _rerank(segment, query, permutation, k, rerank_share)
                for segment in segments
            )
            ids, scores = map(np.concatenate, zip(*candidates))
            top_k = np.lexsort((ids, scores))[: k + 1]
            top_k = top_k[ids[top_k] != query_id][:k]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _rerank(
    segment: Segment,
    query: np.ndarray,
    permutation: np.ndarray,
    k: int,
    rerank_share: float,
) -> tuple[np.ndarray, np.ndarray]:
    footrule = segment.footrule(permutation)
    cutoff = (
        min(max(math.ceil(rerank_share * len(footrule)), 10 * k), len(footrule)) - 1
    )
    candidates = np.flatnonzero(footrule <= np.partition(footrule, cutoff)[cutoff])
    return segment.vec_ids[candidates], np.sqrt(
        np.square(segment.vectors[candidates] - query).sum(axis=1)
    )
