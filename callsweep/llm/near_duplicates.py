"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Compute a BagMinHash signature for each text and split it into LSH bands. Texts with identical
   shingle multisets are deduplicated to one representative.
2. Texts that match in a band share a bucket. Each is verified only against the bucket's most
   central member, which resolves a group of near duplicates of any size in linear time.
3. Buckets that still span several clusters are compared exhaustively, so no edge is missed. Texts
   with too many unique shingles to match anything are pruned first, which eliminates buckets
   caused by shared boilerplate. The rest are compared in tiles of bounded size, which emit cluster
   merges rather than document pairs.

Every edge is verified against the actual multisets. The texts are scanned twice and are not
shuffled as long as the candidate list is small. Only the candidates' shingles are shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from callsweep.llm.bag_minhash import Bags
from callsweep.llm.batches import limit_arrow_batch_size
from callsweep.llm.components import connected_components
from callsweep.llm.words import iter_decoded_slices, mix64
from callsweep.operators.joins import join_lookup, join_skewed
from callsweep.sinks.workspace import Workspace

_SKETCH_SCHEMA = "doc_id bigint, digest binary, weight bigint, buckets array<bigint>"
_COLUMNS_PER_CHUNK = 8192
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MatchingConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair of similarity ``s`` shares no bucket with probability ``(1 - s ** band_slots) ** bands``:
    by default 3 in a million at 0.8, and under one in a trillion at 0.9. A tile holds about
    ``tile_shingles`` shingles or ``tile_documents`` documents; neither affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    tile_shingles: int = 1 << 18
    tile_documents: int = 256


def cluster_near_duplicates(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its cluster.

    Matches are transitive. Words are case-insensitive runs of letters and digits. A text shorter
    than a shingle matches texts with the same words, and a text without words matches only
    identical texts. Null text is treated as empty. Duplicate rows share a cluster. A row with a
    null id takes the cluster of an exact duplicate that has an id, or null if there is none. Only
    ``doc_id`` and ``text`` are read.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.keep(
            texts.mapInArrow(partial(_compute_sketches, matching), _SKETCH_SCHEMA)
        )
        exact_duplicates = workspace.keep(
            sketches.groupBy("digest")
            .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
            .filter(col("copies") > 1)
            .drop("copies")
        )
        sketches = join_lookup(
            sketches, exact_duplicates, ["digest"], "left"
        ).withColumn("original", coalesce("original", "doc_id"))
        members = _find_shared_buckets(
            sketches.filter(col("doc_id") == col("original")), workspace
        )
        shingle_sets = workspace.keep(
            _filter_to_candidates(texts, members, workspace)
            .mapInArrow(
                partial(_compute_shingle_sets, matching),
                "doc_id bigint, shingles array<bigint>",
            )
            .distinct()
        )
        clusters = connected_components(
            _find_leader_edges(members, shingle_sets, matching, workspace), workspace
        )
        cross_edges = workspace.keep(
            _find_cross_cluster_edges(
                members, clusters, shingle_sets, matching, workspace
            )
        )
        if not cross_edges.isEmpty():
            clusters = connected_components(clusters.union(cross_edges), workspace)
        result = _with_cluster_id(sketches, clusters, "original", "class_id").select(
            "doc_id", "class_id"
        )
        return Workspace(docs.sparkSession, "duplicate-classes").keep(result)


def drop_near_duplicates(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each cluster unchanged.

    If several rows share that id, one is kept. Rows with a null id cannot be distinguished, so all
    of them are kept.
    """
    duplicate_ids = Workspace(docs.sparkSession, "duplicates").keep(
        cluster_near_duplicates(docs, matching)
        .groupBy("doc_id")
        .agg(
            count("*").alias("rows"),
            F.max(col("doc_id") == col("class_id")).alias("stays"),
        )
        .filter((col("rows") > 1) | ~col("stays"))
        .drop("rows")
    )
    keyed = docs.select("doc_id", struct(docs["*"]).alias("doc"))
    deduplicated = join_lookup(keyed, duplicate_ids, ["doc_id"], "left_anti")
    if not duplicate_ids.filter("stays").isEmpty():
        tied_rows = join_lookup(
            keyed, duplicate_ids.filter("stays"), ["doc_id"], "left_semi"
        )
        canonical_doc = min_by("doc", xxhash64(to_json("doc"))).alias("doc")
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("doc_id").agg(canonical_doc)
        )
    return deduplicated.select("doc.*")


def _compute_sketches(
    matching: MatchingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_decoded_slices(batch["text"]):
            bags = Bags.of_shingles(texts, matching.shingle_words)
            signatures = bags.signatures(matching.bands * matching.band_slots)
            # Each value can occur in only one slot, so the sum identifies the band and its contents.
            buckets = mix64(signatures.reshape(-1, matching.band_slots).sum(axis=1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "digest": [digest.tobytes() for digest in bags.digests()],
                    "weight": bags.totals(),
                    "buckets": _to_list_array(
                        buckets, np.arange(len(texts) + 1) * matching.bands
                    ),
                }
            )


def _compute_shingle_sets(
    matching: MatchingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_decoded_slices(batch["text"]):
            shingle_sets = _to_list_array(
                *Bags.of_shingles(texts, matching.shingle_words).as_sets()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][rows], "shingles": shingle_sets}
            )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def _filter_to_candidates(
    df: DataFrame, members: DataFrame, workspace: Workspace
) -> DataFrame:
    """Filter ``df`` to the rows whose ``doc_id`` appears in ``members``."""
    candidate_ids = workspace.keep(members.select("doc_id").distinct())
    return join_lookup(df, candidate_ids, ["doc_id"], "left_semi")


def _with_cluster_id(
    df: DataFrame, clusters: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    joined = join_lookup(df, clusters.toDF(node_col, output_col), [node_col], "left")
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _find_shared_buckets(sketches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the members of all multi-document buckets, each with its bucket's ``leader``.

    The leader is the member whose shared buckets have the largest total size. In a group of edited
    copies, this is the one closest to the original, which most other members will match.
    """
    members = sketches.select("doc_id", "weight", explode("buckets").alias("bucket"))
    bucket_sizes = workspace.keep(
        members.groupBy("bucket").count().filter(col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    candidates = workspace.keep(
        join_lookup(members, bucket_sizes, ["bucket"])
        .distinct()
        .withColumn("company", centrality)
    )
    leaders = (
        candidates.groupBy("bucket")
        .agg(F.max(struct("company", "doc_id", "weight")).alias("best"))
        .select("bucket", "best.doc_id", "best.weight")
        .toDF("bucket", "leader", "leader_weight")
    )
    return join_lookup(candidates, workspace.keep(leaders), ["bucket"]).drop(
        "count", "company"
    )


def _meets_threshold(
    overlap: Column | np.ndarray,
    total_size: Column | np.ndarray,
    matching: MatchingConfig,
) -> Column | np.ndarray:
    """Check whether two sets whose sizes sum to ``total_size`` meet the Jaccard threshold."""
    return overlap >= (matching.threshold - _ROUNDING_TOLERANCE) * (
        total_size - overlap
    )


def _find_leader_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    matching: MatchingConfig,
    workspace: Workspace,
) -> DataFrame:
    max_overlap = least("weight", "leader_weight")
    total_size = col("weight") + col("leader_weight")
    candidate_pairs = workspace.keep(
        members.filter(
            (col("doc_id") != col("leader"))
            & _meets_threshold(max_overlap, total_size, matching)
        )
        .select("doc_id", "leader")
        .distinct()
    )
    overlap = size(array_intersect("shingles", "leader_shingles"))
    return (
        join_skewed(
            candidate_pairs,
            shingle_sets.toDF("leader", "leader_shingles"),
            ["leader"],
            "inner",
        )
        .join(shingle_sets, "doc_id")
        .filter(
            _meets_threshold(
                overlap, size("shingles") + size("leader_shingles"), matching
            )
        )
        .select("doc_id", "leader")
    )


def _find_cross_cluster_edges(
    members: DataFrame,
    clusters: DataFrame,
    shingle_sets: DataFrame,
    matching: MatchingConfig,
    workspace: Workspace,
) -> DataFrame:
    """Find edges between ``clusters`` by comparing the members of each bucket pairwise."""
    non_leaders = members.filter(col("doc_id") != col("leader"))
    non_leaders = _with_cluster_id(non_leaders, clusters, "doc_id", "class_id")
    non_leaders = _with_cluster_id(non_leaders, clusters, "leader", "main_class")
    unresolved_buckets = workspace.keep(
        _find_unresolved_buckets(non_leaders, matching).select("bucket")
    )
    non_leaders = join_lookup(non_leaders, unresolved_buckets, ["bucket"], "left_semi")
    shingle_sets = _filter_to_candidates(shingle_sets, non_leaders, workspace)
    unmatchable_ids = workspace.keep(_find_unmatchable_docs(shingle_sets, matching))
    non_leaders = join_lookup(non_leaders, unmatchable_ids, ["doc_id"], "left_anti")
    tile_assignments = _assign_tile_pairs(
        non_leaders, workspace.keep(_find_unresolved_buckets(non_leaders, matching))
    )

    def merge(table: pa.Table) -> pa.Table:
        return _merge_clusters(table, matching)

    tiled_docs = tile_assignments.join(shingle_sets, "doc_id").select(
        "bucket", explode("tile_pairs").alias("tile_pair"), "class_id", "shingles"
    )
    return tiled_docs.groupBy("bucket", "tile_pair").applyInArrow(
        merge, "high bigint, low bigint"
    )


def _find_unresolved_buckets(members: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Return tile counts for the buckets that span several clusters, deduplicated by membership.

    In a large bucket, the leader's cluster gets its own tiles, which need not be compared with
    each other.
    """
    load = greatest(
        col("weight") / matching.tile_shingles, lit(1 / matching.tile_documents)
    )
    other_load, main_load = (
        F.sum(when(condition, load).otherwise(0))
        for condition in (~_is_main_cluster(), _is_main_cluster())
    )
    fits_one_tile = other_load + main_load <= 1
    tiling = struct(
        "bucket",
        when(fits_one_tile, 1).otherwise(ceil(other_load)).alias("mixed_tiles"),
        when(fits_one_tile, 0).otherwise(ceil(main_load)).alias("main_tiles"),
    )
    return (
        members.groupBy("bucket")
        .agg(
            F.min("class_id").alias("least"),
            F.max("class_id").alias("greatest"),
            bit_xor(xxhash64("doc_id")).alias("roster"),
            tiling.alias("tiling"),
        )
        .filter(col("least") < col("greatest"))
        .groupBy("least", "greatest", "roster")
        .agg(F.min("tiling").alias("tiling"))
        .select("tiling.*")
    )


def _is_main_cluster() -> Column:
    return col("class_id") == col("main_class")


def _find_unmatchable_docs(
    shingle_sets: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Find documents that share too few shingles with all others combined to match any of them."""
    shingles = shingle_sets.select("doc_id", explode("shingles").alias("shingle"))
    unique_counts = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter(col("holders") == 1)
        .groupBy("doc_id")
        .count()
    )
    sizes = shingle_sets.groupBy("doc_id").agg(
        F.sum(size("shingles")).alias("total"), F.min(size("shingles")).alias("size")
    )
    max_overlap = col("total") - col("count")
    is_unmatchable = ~_meets_threshold(max_overlap, col("size") + max_overlap, matching)
    return unique_counts.join(sizes, "doc_id").filter(is_unmatchable).select("doc_id")


def _assign_tile_pairs(members: DataFrame, tilings: DataFrame) -> DataFrame:
    """Hash each bucket member to a tile and list the tile pairs in which it is compared."""
    num_mixed_tiles = col("mixed_tiles")
    doc_hash = xxhash64("doc_id")
    in_main_tile = _is_main_cluster() & (col("main_tiles") > 0)
    tile = when(in_main_tile, num_mixed_tiles + pmod(doc_hash, "main_tiles")).otherwise(
        pmod(doc_hash, num_mixed_tiles)
    )
    num_tiles = num_mixed_tiles + col("main_tiles")
    tile_pairs = transform(
        sequence(lit(0), when(in_main_tile, num_mixed_tiles).otherwise(num_tiles) - 1),
        lambda other_tile: least(tile, other_tile) * num_tiles
        + greatest(tile, other_tile),
    )
    return join_lookup(members, tilings, ["bucket"]).select(
        "bucket", "doc_id", "class_id", tile_pairs.alias("tile_pairs")
    )


def _merge_clusters(table: pa.Table, matching: MatchingConfig) -> pa.Table:
    """Compare the documents in a tile pair and link each cluster to the minimum reachable id."""
    shingle_sets = table["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy()
    cluster_ids = table["class_id"].to_numpy()
    adjacency = _meets_threshold(
        _pairwise_intersection_sizes(shingle_sets.flatten().to_numpy(), sizes),
        sizes[:, None] + sizes,
        matching,
    )
    prev_labels, labels = None, cluster_ids
    while not np.array_equal(prev_labels, labels):
        prev_labels = labels
        labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
    changed = labels != cluster_ids
    return pa.table({"high": cluster_ids[changed], "low": labels[changed]})


def _pairwise_intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes for all pairs of different sets as an incidence matrix product."""
    order = values.argsort()
    values = values[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    equals_previous = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    set_indices = set_indices[is_shared]
    overlaps = np.zeros((len(sizes), len(sizes)))
    for first_column in range(
        0, columns[-1] + 1 if len(columns) else 0, _COLUMNS_PER_CHUNK
    ):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _COLUMNS_PER_CHUNK]
        )
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] - first_column] = 1
        overlaps += incidence @ incidence.T
    return overlaps
