"""Replay the purge request history to find which request deleted each call record.

A request matches a call leg of a covered tenant if two conditions hold: it was made at or after
the time the leg was stored, and its cutoff is at or after the leg's start. Comparing each leg with
all of its tenant's requests is quadratic, so the search uses as-of lookups instead.

Only one of the two conditions needs checking for any given request. If the leg had already expired
under the request's retention period when it was stored, the first implies the second; otherwise
the second implies the first. A leg therefore looks up *short* periods by request time and *long*
periods by cutoff. The threshold varies by leg, so the periods are ranked and grouped into the
nested ranges (bands) of a Fenwick tree (Fenwick, 1994). A request belongs to about log2(periods)
bands, a leg stored on time probes two, and a late-arriving leg probes a few more.
"""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    getbit,
    greatest,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)

from callsweep.functions.times import age_days, epoch_micros
from callsweep.operators.asof import aggregate_as_of
from callsweep.operators.joins import join_lookup, join_tenants
from callsweep.plans.requests import load_requested_policies
from callsweep.plans.scope import TenantGroupTree
from callsweep.sinks.workspace import Workspace
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import CDR


def replay_purge_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call record deleted by a valid request, with the earliest matching request."""
    dataset = Dataset(spark, data_dir)
    legs = dataset.table(CDR.name)
    (min_start_micros,) = legs.agg(epoch_micros(F.min(CDR.time()))).first()
    can_match = epoch_micros(col("cutoff")) >= lit(min_start_micros)
    candidate_policies = load_requested_policies(dataset).filter(can_match)
    with Workspace(spark, "replay-steps") as scratch:
        first_matches = find_first_matching_request(
            legs, scratch.keep(candidate_policies), dataset.table("domains"), scratch
        )
        return Workspace(spark, "replay").keep(first_matches)


def find_first_matching_request(
    legs: DataFrame, policies: DataFrame, domains: DataFrame, scratch: Workspace
) -> DataFrame:
    """Return the ``request_id`` and time of the earliest request that matches each leg.

    Ties are broken by the lowest ``request_id``, and unmatched legs are omitted.

    ``policies`` holds the rows from ``load_requested_policies`` whose cutoff is not before the
    earliest leg, so the length of the history bounds the number of distinct retention periods.
    """
    periods = {
        days for (days,) in policies.select("retention_days").distinct().collect()
    }
    bands = _PeriodBands(sorted(periods | {0}))
    join_keys = ["audience", "band"]

    tenant_tree = TenantGroupTree(domains)
    request_audiences = tenant_tree.covered_by(policies).select(
        "audience",
        struct("requested_at", "request_id").alias("value"),
        *_band_lookup_columns(
            col("retention_days"), col("requested_at"), col("cutoff")
        ),
    )
    points = scratch.keep(bands.points(request_audiences))
    min_positions = scratch.keep(
        points.groupBy(*join_keys).agg(F.min("position").alias("furthest"))
    )

    started_at = CDR.time()
    stored_at = greatest(started_at, "insert_date")
    members = tenant_tree.members().drop("domain_name")
    timestamped_legs = legs.filter(started_at.isNotNull()).select(
        CDR.key,
        "domain_uuid",
        *_band_lookup_columns(age_days(started_at, stored_at), stored_at, started_at),
    )
    leg_audiences = join_tenants(timestamped_legs, members, sized_by=domains).drop(
        "domain_uuid"
    )
    # Filter out probes that cannot match any request in their band to avoid shuffling them.
    probes = scratch.keep(
        join_lookup(bands.probes(leg_audiences), min_positions, join_keys)
        .filter(col("position") >= col("furthest"))
        .drop("furthest")
    )
    return (
        aggregate_as_of(probes, points, join_keys, F.min)
        .groupBy(CDR.key)
        .agg(F.min("value").alias("first"))
        .select(
            CDR.key, "first.request_id", col("first.requested_at").alias("purged_at")
        )
    )


def _band_lookup_columns(
    days: Column, timestamp: Column, cutoff: Column
) -> list[Column]:
    """Build the input columns for ``_PeriodBands``, negating times so lookups search forward."""
    return [
        days.alias("days"),
        (-epoch_micros(timestamp)).alias("by_time"),
        (-epoch_micros(cutoff)).alias("by_cutoff"),
    ]


class _PeriodBands:
    """Fenwick tree bands over ranks 1 to n of the sorted ``periods``, which must start with 0.

    Band ``b > 0`` is a node of a tree over the ranks in ascending period order, and band ``-b`` is
    a node of a second tree in descending order. The second tree is padded to a power of two, so
    that all non-zero periods form a single band.
    """

    def __init__(self, periods: Sequence[int]) -> None:
        splits = [float("-inf"), *periods, float("inf")]
        self._ranker = Bucketizer(splits=splits, inputCol="days", outputCol="rank")
        self._width = 1 << max(len(periods) - 2, 0).bit_length()
        self._bits = range((self._width + 1).bit_length())

    def points(self, requests: DataFrame) -> DataFrame:
        """Explode each request into one row per ``band`` containing its retention period's rank."""

        def iter_update_nodes(index: Column, max_index: int) -> Iterator[Column]:
            for bit in self._bits:
                node = shiftleft(shiftright(index - 1, bit) + 1, bit)
                yield when((getbit(node, lit(bit)) == 1) & (node <= max_index), node)

        rank = col("rank").cast("int")
        width = self._width
        return self._placed(
            requests,
            iter_update_nodes(rank, width + 1),
            iter_update_nodes(width + 2 - rank, width),
        )

    def probes(self, legs: DataFrame) -> DataFrame:
        """Explode each leg into one row per ``band`` to query.

        Positive bands partition the ranks up to the leg's age, and negative bands those above it.
        """

        def iter_query_nodes(prefix_length: Column) -> Iterator[Column]:
            for bit in self._bits:
                node = shiftleft(shiftright(prefix_length, bit), bit)
                yield when(getbit(node, lit(bit)) == 1, node)

        rank = col("rank").cast("int")
        return self._placed(
            legs, iter_query_nodes(rank), iter_query_nodes(self._width + 1 - rank)
        )

    def _placed(
        self, df: DataFrame, short_bands: Iterable[Column], long_bands: Iterable[Column]
    ) -> DataFrame:
        position = when(col("band") > 0, col("by_time")).otherwise(col("by_cutoff"))
        return (
            self._ranker.transform(df)
            .withColumn(
                "band", explode(array(*short_bands, *(-node for node in long_bands)))
            )
            .filter(col("band").isNotNull())
            .withColumn("position", position)
            .drop("days", "rank", "by_time", "by_cutoff")
        )
