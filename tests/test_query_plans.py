"""Tests for the physical plan properties that determine how the jobs scale."""

import inspect
import re

import pytest

from callsweep.audits.volume import purge_audit_sample
from callsweep.catalog import NAMED_JOBS
from callsweep.jobs.manifests import voicemail_files_to_remove
from callsweep.operators.frames import create_local_df
from callsweep.operators.media import media_manifest
from callsweep.operators.purge import Purge
from callsweep.operators.voicemail import match_files, extract_candidate_ids
from callsweep.presets import AS_OF, STANDARD_POLICY
from callsweep.reports.previews import purge_preview_by_tenant
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import CDR, DAY_COLUMN, MESSAGES, RECORD_TABLES
from tests.support import get_fixture_dir, get_physical_plan, collect_sorted_values

REPORTS = [
    name
    for name, job in NAMED_JOBS.items()
    if "output" not in inspect.signature(job).parameters
]


@pytest.fixture
def data_dir(configure):
    """Return the fixture directory, with automatic broadcast joins disabled to mimic large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 1000})
    return get_fixture_dir("sf0.001")


def find_table_scan(plan: str, table: str) -> str:
    (scan,) = (line for line in plan.splitlines() if f"/{table}.parquet" in line)
    return scan


def get_scanned_columns(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: struct<")[2]))


@pytest.mark.parametrize("table", RECORD_TABLES, ids=lambda table: table.name)
def test_purge_avoids_shuffle_and_pushes_down_age_filter(spark, data_dir, table):
    purge = Purge.by_policy(Dataset(spark, data_dir), STANDARD_POLICY, AS_OF)
    purged_plan = get_physical_plan(purge.purged(table))
    survivors_plan = get_physical_plan(purge.survivors(table))
    assert "hashpartitioning" not in purged_plan + survivors_plan
    assert f"LessThanOrEqual({table.time_column}," in find_table_scan(
        purged_plan, table.name
    )


def test_media_manifest_prunes_unused_columns(spark, data_dir):
    purge = Purge.by_policy(Dataset(spark, data_dir), STANDARD_POLICY, AS_OF)
    scan = find_table_scan(
        get_physical_plan(media_manifest(purge).select("file_path")), CDR.name
    )
    assert get_scanned_columns(scan) == {
        "domain_uuid",
        "start_stamp",
        "record_path",
        "record_name",
    }


def test_schedule_preview_has_no_shuffle_before_partial_aggregation(spark, data_dir):
    plan = get_physical_plan(purge_preview_by_tenant(spark, data_dir))
    assert get_scanned_columns(find_table_scan(plan, CDR.name)) == {
        "domain_uuid",
        "start_stamp",
    }
    partial_agg_plan = plan[
        plan.index("partial_count") : plan.index("/voicemail_messages.")
    ]
    assert (
        "BroadcastHashJoin" in partial_agg_plan and "Exchange" not in partial_agg_plan
    )


def test_schedule_prunes_partitions_by_shortest_valid_retention_period(
    spark, data_dir, tmp_path
):
    legs_df = (
        Dataset(spark, data_dir)
        .table(CDR.name)
        .limit(3)
        .withColumn(DAY_COLUMN, CDR.day())
    )
    legs_df.write.partitionBy(DAY_COLUMN).parquet(f"{tmp_path}/xml_cdr.parquet")
    partitioned_dataset = Dataset(
        spark, data_dir, {CDR.name: f"{tmp_path}/xml_cdr.parquet"}
    )
    plan = get_physical_plan(
        media_manifest(Purge.by_schedule(partitioned_dataset, "daily", AS_OF))
    )
    assert re.search(
        r"PartitionFilters: [^]]*<= 2024-12-02", find_table_scan(plan, CDR.name)
    )


def test_nonstandard_message_id_adds_candidates_only_in_its_directory(spark):
    message_id = "00000000-1111-2222-3333-444444444444"
    files = [
        (directory, f"msg_{message_id}.wav", 1) for directory in ("/usual", "/odd")
    ]
    files_df = create_local_df(
        spark, files, "dir_path string, file_name string, size_bytes bigint"
    )
    message_dirs = [(message_id, "/usual"), ("1111", "/odd")]
    message_dirs = create_local_df(
        spark, message_dirs, f"{MESSAGES.key} string, mailbox_dir string"
    )
    candidate_counts = dict(
        extract_candidate_ids(message_dirs, files_df)
        .groupBy("dir_path")
        .count()
        .collect()
    )
    assert candidate_counts["/usual"] == 1 < candidate_counts["/odd"]
    assert collect_sorted_values(match_files(message_dirs, files_df), MESSAGES.key) == [
        message_id,
        "1111",
    ]


def test_voicemail_join_key_includes_message_id_and_directory(spark, data_dir):
    plan = get_physical_plan(voicemail_files_to_remove(spark, data_dir))
    assert re.search(r"Join \[voicemail_message_uuid#\d+, dir_path#\d+\]", plan)


def test_match_files_uses_skew_join_for_message_with_many_files(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    message_id = "00000000-1111-2222-3333-444444444444"
    files_df = spark.range(20_000).selectExpr(
        "'/vm' AS dir_path", f"id || '_{message_id}' AS file_name", "id AS size_bytes"
    )
    message_dirs = create_local_df(
        spark, [(message_id, "/vm")], f"{MESSAGES.key} string, mailbox_dir string"
    )
    matches_df = match_files(message_dirs, files_df)
    assert len(matches_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(matches_df)


def test_audit_sample_applies_group_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(purge_audit_sample(spark, data_dir))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, data_dir, name):
    plan = get_physical_plan(NAMED_JOBS[name](spark, data_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all("partial_" in node for node in single_partition_inputs)
