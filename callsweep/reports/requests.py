"""Reports on ad hoc purge requests: normalization, unknown tenant names and impact."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from callsweep.functions.aggregates import total
from callsweep.functions.times import epoch_micros
from callsweep.operators.asof import aggregate_as_of
from callsweep.operators.joins import join_tenants
from callsweep.plans.requests import load_requested_policies, find_unknown_tenants
from callsweep.plans.scope import ALL, EXCLUDE, INCLUDE, name_audience
from callsweep.sinks.workspace import Workspace
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import CDR

_NAMED = "named"
_UNNAMED = "unnamed"
_MIN_TIMESTAMP = -(2**63)


def normalize_purge_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request as a typed policy with a scope mode and normalized tenant list."""
    return load_requested_policies(Dataset(spark, data_dir)).select(
        "request_id",
        "retention_days",
        "scope_mode",
        when(col("scope_mode") != ALL, array_join("names", ", ")).alias("domain_list"),
        size(array_distinct("names")).alias("distinct_names"),
    )


def unknown_requested_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unknown tenant name with its position, flagging the first one in each list."""
    dataset = Dataset(spark, data_dir)
    argument_window = Window.partitionBy("request_id", "argument_name")
    unknown_tenants = find_unknown_tenants(
        dataset.table("purge_requests"), dataset.table("domains")
    )
    return unknown_tenants.withColumn(
        "is_first", col("item_position") == F.min("item_position").over(argument_window)
    )


def purge_request_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tenants covered and call records deleted by each valid request in isolation.

    A request's scope is expressed as a signed sum of tenant sets: the listed names (``include``),
    all named tenants minus the listed names (``exclude``), or named plus unnamed tenants (``all``).
    Each term is one as-of count of that set's records, so the cost scales with the length of the
    lists rather than the number of tenants or records that a request matches.
    """
    dataset = Dataset(spark, data_dir)
    domains = dataset.table("domains")
    name = col("domain_name")
    tenant_sets = when(name.isNull(), array(lit(_UNNAMED))).otherwise(
        array(lit(_NAMED), name_audience(name))
    )
    members = domains.select("domain_uuid", explode(tenant_sets).alias("tenant_set"))
    set_sizes = members.groupBy("tenant_set").agg(count("*").alias("tenants"))
    legs = dataset.table(CDR.name).filter(CDR.time().isNotNull())
    points = join_tenants(legs, members, sized_by=domains).select(
        "tenant_set", epoch_micros(CDR.time()).alias("position"), lit(1).alias("value")
    )
    cutoff = coalesce(epoch_micros(col("cutoff")), lit(_MIN_TIMESTAMP))
    terms = load_requested_policies(dataset).select(
        "request_id", cutoff.alias("position"), inline(_signed_scope_terms())
    )
    terms_with_sizes = join_tenants(
        terms, set_sizes, "left", on="tenant_set", sized_by=domains
    )
    with Workspace(spark, "request-terms") as scratch:
        return Workspace(spark, "request-impact").keep(
            aggregate_as_of(
                scratch.keep(terms_with_sizes), points, ["tenant_set"], F.sum
            )
            .withColumns(
                {name: col("sign") * col(name) for name in ("tenants", "value")}
            )
            .groupBy("request_id")
            .agg(
                total("tenants").alias("tenants_covered"),
                total("value").alias("cdr_rows"),
            )
        )


def _signed_scope_terms() -> Column:
    """Return a policy's scope as an array of (``tenant_set``, ``sign``) structs."""

    def build_term(tenant_set: Column, sign: Column | int) -> Column:
        return struct(tenant_set.alias("tenant_set"), lit(sign).alias("sign"))

    mode = col("scope_mode")
    list_sign = when(mode == EXCLUDE, -1).otherwise(1)
    name_terms = transform(
        array_distinct("names"), lambda name: build_term(name_audience(name), list_sign)
    )
    global_terms = array(
        when(mode != INCLUDE, build_term(lit(_NAMED), 1)),
        when(mode == ALL, build_term(lit(_UNNAMED), 1)),
    )
    return concat(name_terms, array_compact(global_terms))
