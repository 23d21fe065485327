"""Validate manually entered purge requests against known tenants and parse them into policies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from callsweep.functions import arguments
from callsweep.functions.times import days_before
from callsweep.operators.frames import create_local_df
from callsweep.operators.joins import join_tenants
from callsweep.plans.retention import MAX_RETENTION_DAYS, Policy
from callsweep.plans.scope import ALL, EXCLUDE, INCLUDE
from callsweep.sources.dataset import TableSource
from callsweep.sources.schemas import SCHEMAS

STATUS_OK = "ok"


class PolicyRejected(ValueError):
    """Raised when purge arguments fail validation; ``status`` holds the error code."""

    def __init__(self, status: str, first_unknown: str | None) -> None:
        super().__init__(f"{status}: {first_unknown}" if first_unknown else status)
        self.status = status
        self.first_unknown = first_unknown


def parse_policy(
    tenants: DataFrame,
    days: int | str | None,
    domains: str | None,
    exclude: str | None = None,
) -> Policy:
    """Parse purge arguments into a ``Policy``. Raises ``PolicyRejected`` if invalid."""
    raw_args = (None if days is None else str(days), domains, exclude)
    request = create_local_df(
        tenants.sparkSession, [(0, None, *raw_args)], SCHEMAS["purge_requests"]
    )
    (validated,) = (
        validate_requests(request, tenants).withColumns(_policy_columns()).collect()
    )
    if validated.status != STATUS_OK:
        raise PolicyRejected(validated.status, validated.first_unknown)
    retention_days = (
        MAX_RETENTION_DAYS
        if validated.retention_days is None
        else validated.retention_days
    )
    return Policy(retention_days, validated.scope_mode, tuple(validated.names))


def find_unknown_tenants(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """Return the items in well-formed tenant lists that do not match any tenant.

    Columns: ``request_id``, ``argument_name``, ``item_position`` (1-based) and ``item_name``.
    """
    tenant_lists = create_map(
        lit("domains"),
        when(~_targets_all_tenants(), _single_line_argument("domains_arg")),
        lit("exclude"),
        _single_line_argument("exclude_arg"),
    )
    items = (
        requests.select(
            "request_id", explode(tenant_lists).alias("argument_name", "text")
        )
        .filter(arguments.is_tenant_list(col("text")))
        .select(
            "request_id",
            "argument_name",
            posexplode(arguments.split_comma_list(col("text"))).alias(
                "offset", "domain_name"
            ),
        )
    )
    return join_tenants(
        items, domains.select("domain_name"), "left_anti", on="domain_name"
    ).select(
        "request_id",
        "argument_name",
        (col("offset") + 1).alias("item_position"),
        col("domain_name").alias("item_name"),
    )


def validate_requests(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """Validate ``requests``, adding the ``status`` and ``first_unknown`` columns.

    ``status`` is the first validation error, or ``ok``. If that error is an unknown tenant,
    ``first_unknown`` holds the first unknown name.
    """
    # 'domains' sorts before 'exclude', which matches the validation order.
    first_unknown_by_request = (
        find_unknown_tenants(requests, domains)
        .groupBy("request_id")
        .agg(
            F.min(struct("argument_name", "item_position", "item_name")).alias(
                "unknown"
            )
        )
    )
    has_days, has_domains, has_exclude = (
        col(name).isNotNull() for name in ("days_arg", "domains_arg", "exclude_arg")
    )
    targets_all = _targets_all_tenants()
    domains_well_formed = targets_all | arguments.is_tenant_list(
        _single_line_argument("domains_arg")
    )
    status = (
        when(
            has_days & ~arguments.is_day_count(_single_line_argument("days_arg")),
            "bad_days",
        )
        .when(has_domains & ~domains_well_formed, "bad_domains")
        .when(col("unknown.argument_name") == "domains", "unknown_domain")
        .when(
            has_exclude
            & ~arguments.is_tenant_list(_single_line_argument("exclude_arg")),
            "bad_exclude",
        )
        .when(col("unknown.argument_name") == "exclude", "unknown_exclude")
        .when(~has_days, "missing_days")
        .when(~has_domains, "missing_domains")
        .when(has_exclude & ~targets_all, "exclude_without_all")
        .otherwise(STATUS_OK)
    )
    first_unknown = when(col("status").startswith("unknown_"), col("unknown.item_name"))
    return (
        requests.join(first_unknown_by_request, "request_id", "left")
        .withColumn("status", status)
        .select(*requests.columns, "status", first_unknown.alias("first_unknown"))
    )


def requests_to_policies(valid_requests: DataFrame) -> DataFrame:
    """Convert requests that passed ``validate_requests`` to policies.

    Columns: ``request_id``, ``requested_at``, ``retention_days``, ``scope_mode``, ``names`` and
    ``cutoff``. Days and cutoff are null when the retention period is too long to match any record.
    """
    policy_columns = _policy_columns()
    cutoff = days_before(col("requested_at"), col("retention_days"))
    return valid_requests.withColumns(policy_columns).select(
        "request_id", "requested_at", *policy_columns, cutoff.alias("cutoff")
    )


def load_requested_policies(source: TableSource) -> DataFrame:
    """Load the valid purge requests from ``source``, converted by ``requests_to_policies``."""
    validated = validate_requests(
        source.table("purge_requests"), source.table("domains")
    )
    return requests_to_policies(validated.filter(col("status") == STATUS_OK))


def _single_line_argument(column_name: str) -> Column:
    return arguments.null_if_multiline(col(column_name))


def _targets_all_tenants() -> Column:
    return arguments.is_all_keyword(_single_line_argument("domains_arg"))


def _policy_columns() -> dict[str, Column]:
    targets_all = _targets_all_tenants()
    tenant_list = when(targets_all, col("exclude_arg")).otherwise(col("domains_arg"))
    return {
        "retention_days": arguments.parse_day_count(col("days_arg")),
        "scope_mode": when(~targets_all, INCLUDE)
        .when(tenant_list.isNull(), ALL)
        .otherwise(EXCLUDE),
        "names": coalesce(arguments.split_comma_list(tenant_list), array()),
    }
