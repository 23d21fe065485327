"""Estimate recording sizes from duration and format, for files with no size in the listing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    regexp_extract,
    when,
)

from callsweep import presets
from callsweep.functions.text import ascii_lower
from callsweep.functions.times import days_before, instant
from callsweep.operators.joins import join_skewed
from callsweep.operators.media import has_file, get_listed_sizes
from callsweep.sinks.store import TableStore, open_store
from callsweep.sinks.workspace import Workspace
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import RECORDINGS

_MIN_EXAMPLES_PER_FORMAT = 3


def estimate_recording_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    test_days: int = presets.STANDARD_POLICY.days,
    as_of: datetime = presets.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Estimate each recording's size as its duration times its format's bytes per second.

    The rate is the median over the ``train`` rows, making it robust to empty and overwritten
    files; rare formats fall back to the overall median. Recordings from the last ``test_days``
    with a known size are held out as a test set. Also writes ``size_errors`` with the mean
    absolute test error of the model and of a baseline that always predicts the mean size.
    """
    store = open_store(spark, output)
    with Workspace(spark, "sizes") as workspace:
        examples = workspace.keep(
            _build_examples(Dataset(spark, data_dir), test_days, as_of)
        )
        _publish_estimates(examples, store)
    return store.table("size_estimates")


def _publish_estimates(examples: DataFrame, store: TableStore) -> None:
    training_set = examples.filter(col("row_use") == "train")
    median_rate = percentile_approx(col("listed_bytes") / col("seconds"), 0.5)
    overall_rate, mean_size = training_set.agg(median_rate, avg("listed_bytes")).first()
    staged_rates = store.stage(
        "format_rates",
        training_set.groupBy("format")
        .agg(median_rate.alias("bytes_per_second"), count("*").alias("examples"))
        .filter(col("examples") >= _MIN_EXAMPLES_PER_FORMAT),
    )
    rate = greatest(coalesce("bytes_per_second", lit(overall_rate)), lit(0.0))
    staged_estimates = store.stage(
        "size_estimates",
        join_skewed(examples, store.read(staged_rates), ["format"], "left").select(
            RECORDINGS.key,
            "row_use",
            "listed_bytes",
            (rate * col("seconds")).alias("estimated_bytes"),
        ),
    )
    errors = (
        store.read(staged_estimates)
        .filter(col("row_use") == "test")
        .agg(
            count("*").alias("test_rows"),
            avg(F.abs(col("estimated_bytes") - col("listed_bytes"))).alias(
                "model_error"
            ),
            avg(F.abs(lit(mean_size) - col("listed_bytes"))).alias("baseline_error"),
        )
    )
    store.publish(
        replace=[staged_rates, staged_estimates, store.stage("size_errors", errors)]
    )


def _build_examples(dataset: Dataset, test_days: int, as_of: datetime) -> DataFrame:
    """Return recordings that have a file and a duration, with their listed size and ``row_use``."""
    recordings = (
        dataset.table(RECORDINGS.name)
        .withColumn("file_path", RECORDINGS.file_path())
        .filter(has_file() & (col("call_recording_length") > 0))
    )
    split_label = (
        when(col("size_bytes").isNull(), "unlabelled")
        .when(RECORDINGS.time() > days_before(instant(as_of), lit(test_days)), "test")
        .otherwise("train")
    )
    extension = regexp_extract("call_recording_name", r"\.(\w+)\s*\z", 1)
    return join_skewed(
        recordings, get_listed_sizes(dataset), ["file_path"], "left"
    ).select(
        RECORDINGS.key,
        ascii_lower(extension).alias("format"),
        col("call_recording_length").alias("seconds"),
        split_label.alias("row_use"),
        col("size_bytes").alias("listed_bytes"),
    )
