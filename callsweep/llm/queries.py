"""Jobs that take ``(spark, data_dir)`` and run the corpus operators with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    log,
    octet_length,
    to_json,
    xxhash64,
)

from callsweep.llm.host_reputation import HostReputation, UrlRule, contains_any_term
from callsweep.llm.kd_sharding import shard_by_kd_tree
from callsweep.llm.language import LanguageModel, fit_language_model
from callsweep.llm.mixing import Mix, assign_cyclic_weights, word_count
from callsweep.llm.near_duplicates import cluster_near_duplicates
from callsweep.llm.packing import PackingConfig, pack_documents
from callsweep.llm.permutation_index import PermutationIndex
from callsweep.llm.syncmers import closed_syncmers, fingerprint_digest
from callsweep.llm.tables import assign_fold, read_table
from callsweep.llm.tokens import Vocabulary
from callsweep.llm.toxicity import ToxicityModel, fit_toxicity_model
from callsweep.llm.warc import read_archive, write_archive
from callsweep.sinks.workspace import Workspace

NUM_SHARDS = 40
SOURCE_WEIGHT_CYCLE = (3, 1, 2)
TOKENIZER_FILE = "byte_bpe_50k.json"
PACKING_CONFIG = PackingConfig(end_id=1, sequence_tokens=2048)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's syncmer ``anchors`` and their digest."""
    anchors = closed_syncmers(col("text")).alias("anchors")
    anchors_df = read_table(spark, data_dir, "documents").select("doc_id", anchors)
    return anchors_df.withColumn("fingerprint", fingerprint_digest(col("anchors")))


def permutation_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of those with an id divisible by 100."""
    df = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(df).search(df.filter(col("vec_id") % 100 == 0), k=10)


def train_toxicity_model(docs_df: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs_df``, holding out the labels of the first of five folds."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs_df, labels_df.filter(assign_fold(5) != 0))


def toxic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic passages and held-out flag."""
    docs_df = read_table(spark, data_dir, "documents")
    verdict = train_toxicity_model(docs_df, data_dir).verdict(col("text"))
    return docs_df.select("doc_id", verdict.alias("verdict")).select(
        "doc_id",
        (assign_fold(5) == 0).alias("held_out"),
        "verdict.score",
        (col("verdict.score") >= 0.5).cast("int").alias("predicted"),
        "verdict.evidence",
        to_json("verdict.passages").alias("passages"),
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal byte size, split by language, source and length.

    A document's size is its text plus 16 bytes of overhead. Identical texts are co-located where
    shard balance allows.
    """
    size_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint") + 16
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        size_bytes.alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    dimensions = [col("lang"), col("source"), log("size")]
    return shard_by_kd_tree(
        docs_df, dimensions, shards=NUM_SHARDS, group=col("text_hash")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def build_mix_plan(docs_df: DataFrame) -> tuple[Mix, DataFrame]:
    """Return a mix plan (150% of total words, at most two epochs) and the word counts it uses."""
    word_counts_df = Workspace(docs_df.sparkSession, "word-counts").keep(
        docs_df.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    weights = assign_cyclic_weights(word_counts_df, SOURCE_WEIGHT_CYCLE)
    return (
        Mix.plan(word_counts_df, weights, budget_share=1.5, max_epochs=2),
        word_counts_df,
    )


def water_filling_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mix, word_counts_df = build_mix_plan(read_table(spark, data_dir, "documents"))
    sampled_words = (col("doc.size") * col("copies")).alias("taken")
    return mix.copies(word_counts_df).select(
        "doc.doc_id", "doc.size", "source_size", "target", sampled_words, "copies"
    )


def bag_minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def train_language_model(docs_df: DataFrame) -> LanguageModel:
    """Train a language identification model, holding out the third of four folds."""
    return fit_language_model(docs_df.filter(assign_fold(4) != 2))


def subword_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    prediction = train_language_model(docs_df).identify(col("text"))
    return docs_df.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        (assign_fold(4) == 2).alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``output`` (default: a scratch directory) and read them back."""
    output_dir = output or Workspace(spark, "warc").path
    write_archive(read_table(spark, data_dir, "pages"), output_dir)
    return read_archive(spark, output_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def build_packed_pieces(docs_df: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences; return each piece with its token ids and CRC."""
    return pack_documents(
        docs_df, Vocabulary.load(TOKENIZER_FILE), PACKING_CONFIG
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def cost_balanced_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus and return the sequence and offset of each document piece."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def host_reputation_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's spam rate."""
    pages_df = read_table(spark, data_dir, "pages")
    spam_flags_df = pages_df.select("url", contains_any_term(col("html")).alias("bad"))
    return HostReputation.fit(spam_flags_df).judge(pages_df, URL_RULES)
