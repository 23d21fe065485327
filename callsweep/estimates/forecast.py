"""Forecast each tenant's call record volume from its historical trend."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, when

from callsweep import presets
from callsweep.functions.aggregates import total
from callsweep.functions.times import age_days, instant
from callsweep.operators.joins import join_tenants
from callsweep.sinks.store import open_store
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import CDR

# Prior on the slope: a typical trend adds or subtracts the tenant's current volume in two years.
_DEFAULT_DOUBLING_DAYS = 730


def forecast_tenant_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = presets.STANDARD_POLICY.days,
    history_start: datetime = presets.HISTORY_START,
    as_of: datetime = presets.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Forecast each tenant's CDR count for the ``days`` before ``as_of`` using only earlier data.

    This is the volume kept under a retention period of ``days``. The result includes actual and
    forecast counts. Also writes ``forecast_errors`` with the mean absolute error of the model and
    of a baseline that assumes no trend.
    """
    dataset = Dataset(spark, data_dir)
    split_time = as_of - timedelta(days=days)
    history_days = -((history_start - split_time) // timedelta(days=1))
    is_training = col("day") < 0
    daily_counts = (
        join_tenants(dataset.table(CDR.name), dataset.table("domains"), "left_semi")
        .filter((CDR.time() >= instant(history_start)) & (CDR.time() < instant(as_of)))
        .select(
            CDR.key,
            "domain_uuid",
            age_days(instant(split_time), CDR.time()).alias("day"),
        )
        .distinct()
        .groupBy("domain_uuid", "day")
        .agg(F.count("*").alias("legs"))
    )
    forecasts = (
        daily_counts.groupBy("domain_uuid")
        .agg(
            total("legs", where=is_training).alias("training_rows"),
            total("legs", where=~is_training).alias("actual_rows"),
            trend_forecast(col("day"), col("legs"), history_days, days).alias(
                "forecast_rows"
            ),
        )
        .filter(col("training_rows") > 0)
    )
    store = open_store(spark, output)
    staged_forecasts = store.stage("forecasts", forecasts)
    baseline = col("training_rows") * days / history_days
    errors = store.read(staged_forecasts).agg(
        F.count("*").alias("tenants"),
        avg(F.abs(col("forecast_rows") - col("actual_rows"))).alias("model_error"),
        avg(F.abs(baseline - col("actual_rows"))).alias("baseline_error"),
    )
    store.publish(replace=[staged_forecasts, store.stage("forecast_errors", errors)])
    return store.table("forecasts")


def trend_forecast(
    day: Column, count: Column, history_days: int, horizon_days: int
) -> Column:
    """Build an aggregate that forecasts the sum of ``count`` over ``horizon_days`` from day 0.

    Fits a line to the ``history_days`` before day 0 by exponentially weighted least squares, with
    a half-life of two horizons and missing days counted as 0. The slope is shrunk toward zero to
    the extent that Poisson noise outweighs a typical trend, so a few calls do not produce a
    spurious trend. The fit is linear in the counts, so Spark only aggregates two weighted sums.
    """
    if history_days < 2 or horizon_days < 1:
        raise ValueError("a forecast needs two days of history and one day to predict")
    decay = 0.5 ** (1 / (2 * horizon_days))
    days = np.arange(-history_days, 0)
    weights = decay**-days
    mean_day = float(np.average(days, weights=weights))
    sum_of_squares = float(np.sum(weights * (days - mean_day) ** 2))
    slope_variance_factor = (
        float(np.sum((weights * (days - mean_day)) ** 2)) / sum_of_squares**2
    )

    def weighted_sum(term: Column) -> Column:
        # Decimal addition is exact, so the result does not depend on row order.
        weighted_term = when(day < 0, F.pow(lit(decay), -day) * term)
        return F.sum(weighted_term.cast("decimal(28, 9)")).cast("double")

    level = weighted_sum(count) / float(weights.sum())
    slope = weighted_sum(count * (day - mean_day)) / sum_of_squares
    shrinkage_factor = level / (
        level + slope_variance_factor * _DEFAULT_DOUBLING_DAYS**2
    )
    horizon_midpoint = (horizon_days - 1) / 2
    daily_rate = level + shrinkage_factor * slope * (horizon_midpoint - mean_day)
    return greatest(daily_rate * horizon_days, lit(0.0))
