"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return rows of
``documents`` unchanged; the mixing stage emits a row once for each time it is sampled.
"""

from pyspark.sql import DataFrame, SparkSession

from callsweep.llm import queries
from callsweep.llm.near_duplicates import drop_near_duplicates
from callsweep.llm.tables import read_table
from callsweep.sinks.workspace import Workspace


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no confident language prediction, including null or letterless text."""
    return queries.train_language_model(docs).keep_identified(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``; no-op without labels."""
    return queries.train_toxicity_model(docs, sf_dir).keep_clean(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each group of duplicates, near-duplicates and repeats."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that every source, including null, meets its target."""
    mix_plan, _ = queries.build_mix_plan(docs)
    return mix_plan.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the pieces with their IDs and positions in packed sequences."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("language_id", identify_language),
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared storage.

    Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark, "corpus-stages") as workspace:
        for _, stage in filter_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return Workspace(spark, "corpus").keep(final_stage(spark, docs, sf_dir))
