"""Tests for the generic operators, checked against brute-force reference implementations."""

from collections import defaultdict
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from callsweep.operators.asof import aggregate_as_of, build_quantile_blocks
from callsweep.operators.chains import label_chains
from callsweep.operators.frames import count_each, create_local_df
from callsweep.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    HOT_KEY_SETTING,
    join_skewed,
    join_tenants,
    salt_hot_keys,
)
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    key = when(col("id") % 3 == 0, 1).when(col("id") % 7 > 0, col("id") % 150)
    df = spark.range(300, numPartitions=6).select(
        key.alias("key"), (col("id") % 2).alias("n")
    )
    lookup_df = create_local_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key long, text string"
    )
    salted_df = join_skewed(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_salting_distributes_duplicate_rows_and_replicates_only_hot_keys(
    spark, configure
):
    configure({HOT_KEY_SETTING: 100})
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("id")
    salted_df, lookup_df, salt_cols = salt_hot_keys(
        spark.range(2400, numPartitions=8).select(key), spark.range(2400), ["id"]
    )
    assert (
        salted_df.groupBy("id", *salt_cols).count().agg(F.max("count")).first()[0]
        == 200
    )
    assert lookup_df.count() == 2400 + 3


def test_tenant_table_is_broadcast_only_within_size_limit(spark, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_LIMIT_SETTING: 1000}
    )
    df = spark.range(10)
    small_df = spark.range(10)
    large_df = spark.range(1000)
    assert "Broadcast" in get_physical_plan(join_tenants(df, small_df, on="id"))
    assert "Broadcast" not in get_physical_plan(join_tenants(df, large_df, on="id"))
    assert "Broadcast" not in get_physical_plan(
        join_tenants(df, small_df, on="id", sized_by=large_df)
    )


def test_count_each_includes_empty_dataframes(spark):
    assert count_each([spark.range(3), spark.range(0), spark.range(5)]) == [3, 0, 5]


@pytest.mark.parametrize(
    ("combine", "brute_force"), [(F.sum, sum), (F.min, min), (F.max, max)]
)
def test_as_of_aggregate_matches_brute_force(spark, as_if_large, combine, brute_force):
    rng = Random(7)

    def random_position():
        return rng.choice([-5, -1, 0, 1, 2, 40]) * 2**30 + rng.randrange(-3, 4)

    points = [
        (rng.choice("aab"), random_position(), rng.randrange(100)) for _ in range(60)
    ]
    probes = [
        (rng.choice("aabc"), random_position(), probe_id) for probe_id in range(200)
    ]
    probes += [("a", -(2**63), 200), ("a", 20 * 2**30, 201), ("a", 2**63 - 1, 202)]
    probes += [
        (rng.choice("ab"), points[0][1], probe_id) for probe_id in range(203, 400)
    ]
    # These positions are indistinguishable at double precision.
    points += [("b", 2**60, 1000), ("b", 2**60 + 2, -2000)]
    probes += [("b", 2**60 + offset - 1, 400 + offset) for offset in range(4)]
    result_df = aggregate_as_of(
        create_local_df(spark, probes, "key string, position long, probe int"),
        create_local_df(spark, points, "key string, position long, value long"),
        ["key"],
        combine,
    )
    assert "_salt" in get_physical_plan(result_df)
    assert result_df.columns == ["key", "position", "probe", "value"]
    as_of_values = [
        [v for k, p, v in points if k == key and p <= position]
        for key, position, _ in probes
    ]
    expected = [
        (n, brute_force(values) if values else None)
        for n, values in enumerate(as_of_values)
    ]
    assert collect_sorted_rows(result_df, "probe", "value") == expected


def test_quantile_blocks_are_balanced_for_skewed_positions(spark):
    bucket = col("id") % 3
    position = when(bucket == 0, 777).when(bucket == 1, 10**12 + col("id"))
    df = spark.range(30_000).select(
        position.otherwise(col("id") * 10**9).alias("position")
    )
    bucketizer, salt_counts = build_quantile_blocks(df)
    block_sizes = dict(bucketizer.transform(df).groupBy("block").count().collect())
    assert [block_sizes[block] for block in salt_counts] == [10_000]
    assert (
        max(size / salt_counts.get(block, 1) for block, size in block_sizes.items())
        <= 2 * 30_000 / 16
    )


def reference_connected_components(edges):
    """Compute connected components by merging node sets one edge at a time."""
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(map(sorted, set(component_by_node.values())))


def spark_connected_components(spark, edges):
    components = defaultdict(list)
    for node, chain_id in label_chains(
        create_local_df(spark, edges, "node int, parent int")
    ).collect():
        components[chain_id].append(node)
    return sorted(map(sorted, components.values()))


def test_label_chains_handles_deep_chains_stars_and_cycles_with_tails(spark):
    deep_chain = [(node, node + 1) for node in range(1000, 1300)]
    star = [(node, 2000) for node in range(2001, 2100)]
    cycle = [(3000 + step, 3000 + (step + 5) % 37) for step in range(37)]
    tail_with_lower_ids = [(node, node + 1) for node in range(2950, 3000)]
    edges = [*deep_chain, *star, *cycle, *tail_with_lower_ids, (1, 1), (2, 3), (3, 2)]
    assert spark_connected_components(spark, edges) == reference_connected_components(
        edges
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)
@given(st.dictionaries(st.integers(0, 80), st.integers(0, 90), min_size=40))
def test_label_chains_matches_reference_on_random_graphs(spark, parents):
    edges = list(parents.items())
    assert spark_connected_components(spark, edges) == reference_connected_components(
        edges
    )
