"""Resolve which tenants a policy covers.

A policy here is any row with a ``scope_mode`` and an array of ``names``. Policies are matched to
tenants with an equi-join on the ``audience`` key. Each tenant has one join key for its name, and
one for its group at each level of a tree built on the hash of its name. Include lists join on name
keys, while ``all`` and ``exclude`` join on group keys.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    lit,
    negative,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from callsweep.operators.joins import estimate_size_bytes, join_tenants

ALL = "all"
INCLUDE = "include"
EXCLUDE = "exclude"
SCOPE_MODES = (ALL, INCLUDE, EXCLUDE)

# Groups are numbered like a heap: the root is 1, and the children of n are 32n to 32n + 31.
_BITS_PER_LEVEL = 5
_FAN_OUT = 2**_BITS_PER_LEVEL
_ROOT_GROUP = 1
_UNNAMED_GROUP = 0
_MAX_LEVELS = 4
_STORED_BYTES_PER_TENANT = 32


def is_in_scope(scope_mode: Column, names: Column, domain_name: Column) -> Column:
    """Return whether a tenant is in scope. Only ``all`` matches a tenant with a null name."""
    is_listed = array_contains(names, domain_name)
    return ((scope_mode == ALL) | (is_listed == (scope_mode == INCLUDE))).eqNullSafe(
        True
    )


def name_audience(domain_name: Column) -> Column:
    """Return the ``audience`` join key shared by all tenants named ``domain_name``."""
    return concat(lit("name:"), domain_name)


def get_covered_tenants(policies: DataFrame, domains: DataFrame) -> DataFrame:
    """Return one row per policy and covered tenant (``domain_uuid``, ``domain_name``)."""
    policy_audiences = _explode_audiences(
        policies, if_excluding=_children(lit(_ROOT_GROUP))
    )
    members = TenantGroupTree(domains, levels=1).members()
    return (
        join_tenants(policy_audiences, members, on="audience", sized_by=domains)
        .filter(is_in_scope(col("scope_mode"), col("names"), col("domain_name")))
        .drop("audience", "names")
    )


class TenantGroupTree:
    """A compact alternative to ``get_covered_tenants`` for large numbers of policies.

    By default the tree is just deep enough for each leaf group to hold a few dozen names. Each
    excluded name then adds a few dozen join keys per level, regardless of the tenant count.
    """

    def __init__(self, domains: DataFrame, levels: int | None = None) -> None:
        self._domains = domains
        self._levels = levels or _estimate_tree_depth(domains)

    def members(self) -> DataFrame:
        """Return one row per tenant (``domain_uuid``, ``domain_name``) and ``audience`` key."""
        name = col("domain_name")
        groups = (
            _hash_group(name, level).cast("string")
            for level in range(1, self._levels + 1)
        )
        audiences = when(name.isNull(), array(lit(str(_UNNAMED_GROUP)))).otherwise(
            array(name_audience(name), *groups)
        )
        return self._domains.select(
            "domain_uuid", name, explode(audiences).alias("audience")
        )

    def covered_by(self, policies: DataFrame) -> DataFrame:
        """Return one row per policy and fully covered ``audience``.

        Each covered tenant belongs to exactly one of the policy's audiences. A group containing an
        excluded name is split into its children or, at the leaf level, into its remaining names.
        """
        partial_groups = array(lit(_ROOT_GROUP))
        covered_groups = []
        for level in range(1, self._levels + 1):
            children = flatten(transform(partial_groups, _children))
            partial_groups = _hash_groups_for_names(level)
            covered_groups.append(array_except(children, partial_groups))
        # Negate the IDs of leaf groups with exclusions so only they join to their members below.
        groups = concat(*covered_groups, transform(partial_groups, negative))
        member = col("member")
        members = (
            self._domains.select(col("domain_name").alias("member"))
            .dropna()
            .distinct()
            .withColumn("audience", (-_hash_group(member, self._levels)).cast("string"))
        )
        policy_audiences = _explode_audiences(policies, if_excluding=groups)
        return (
            join_tenants(
                policy_audiences, members, "left", on="audience", sized_by=self._domains
            )
            .filter(member.isNull() | ~array_contains("names", member))
            .withColumn("audience", coalesce(name_audience(member), "audience"))
            .drop("names", "member")
        )


def _estimate_tree_depth(domains: DataFrame) -> int:
    """Estimate the tree depth from the table's stored size. Depth does not affect correctness."""
    tenant_count = max(estimate_size_bytes(domains) // _STORED_BYTES_PER_TENANT, 1)
    return min(max(math.ceil(math.log(tenant_count, _FAN_OUT)) - 1, 1), _MAX_LEVELS)


def _hash_group(domain_name: Column, level: int) -> Column:
    bits = level * _BITS_PER_LEVEL
    return shiftrightunsigned(xxhash64(domain_name), 64 - bits) + (_ROOT_GROUP << bits)


def _hash_groups_for_names(level: int) -> Column:
    return array_distinct(transform("names", lambda name: _hash_group(name, level)))


def _children(group: Column) -> Column:
    first_child = group.cast("bigint") * _FAN_OUT
    return sequence(first_child, first_child + _FAN_OUT - 1)


def _explode_audiences(policies: DataFrame, if_excluding: Column) -> DataFrame:
    """Explode each policy into one row per ``audience`` join key.

    The keys are the listed names for ``include``, all top-level groups for ``all``, and the
    ``if_excluding`` groups for ``exclude``.
    """
    all_groups = concat(_children(lit(_ROOT_GROUP)), array(lit(_UNNAMED_GROUP)))
    audiences = (
        when(col("scope_mode") == ALL, all_groups.cast("array<string>"))
        .when(col("scope_mode") == EXCLUDE, if_excluding.cast("array<string>"))
        .otherwise(transform(array_distinct("names"), name_audience))
    )
    return policies.withColumn("audience", explode(audiences))
