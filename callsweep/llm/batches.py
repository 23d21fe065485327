"""Arrow batch size configuration for sending text to Python workers."""

from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MiB, unless a limit is already configured.

    Each running task holds several copies of a batch off-heap. At Spark's default batch size,
    this uses hundreds of megabytes without improving throughput.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 << 20)
