"""Tests for purge verification, removal audits and audit sampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from callsweep.audits.removal import removal_findings
from callsweep.audits.verification import audit_purge
from callsweep.audits.volume import purge_audit_sample
from callsweep.operators.frames import create_local_df
from callsweep.operators.purge import Purge
from callsweep.plain_sql import prepend_rules
from callsweep.plans.retention import Policy
from callsweep.presets import AS_OF, STANDARD_POLICY
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import CDR, RECORD_TABLES
from tests.support import (
    ONE_MICROSECOND,
    days_ago,
    get_fixture_dir,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.mark.parametrize("table", RECORD_TABLES, ids=lambda table: table.name)
def test_audit_purge_has_no_findings_for_correct_output(spark, awkward_dir, table):
    purge = Purge.by_policy(Dataset(spark, awkward_dir), STANDARD_POLICY, AS_OF)
    before_df = purge.source.table(table.name)
    after_df = purge.survivors(table).select(before_df.columns[::-1])
    assert audit_purge(before_df, after_df, table, purge.plan).isEmpty()


def test_audit_purge_detects_each_mismatch_type(spark, tmp_path):
    duplicate = ("twice", "a", AS_OF)
    before = [duplicate, duplicate, ("old", "a", days_ago(90)), ("tick", "a", AS_OF)]
    before += [
        ("moved", "a", AS_OF, "x", None),
        ("blank", "a", AS_OF, None),
        ("fine", None, None),
    ]
    after = [
        duplicate,
        ("old", "a", days_ago(90)),
        ("tick", "a", AS_OF + ONE_MICROSECOND),
    ]
    after += [
        ("moved", "a", AS_OF, None, "x"),
        ("blank", "a", AS_OF, ""),
        ("fine", None, None),
    ]
    source = Dataset(
        spark, write_tables(tmp_path / "1", domains=[("a", "a")], xml_cdr=before)
    )
    output_df = Dataset(spark, write_tables(tmp_path / "2", xml_cdr=after)).table(
        CDR.name
    )
    plan = Policy(90).plan(source.table("domains"), AS_OF)
    assert collect_sorted_rows(
        audit_purge(source.table(CDR.name), output_df, CDR, plan)
    ) == [
        ("blank", 1, 1, "altered"),
        ("moved", 1, 1, "altered"),
        ("old", 0, 1, "left_over"),
        ("tick", 1, 1, "altered"),
        ("twice", 2, 1, "missing"),
    ]
    with pytest.raises(ValueError, match="columns"):
        audit_purge(
            source.table(CDR.name), output_df.withColumn("extra", lit(1)), CDR, plan
        )


def test_audit_removals_reconciles_listings_with_work_orders(spark):
    def make_listing_df(*names):
        rows = [("log", "one", name) for name in names] + [("log", "two", "done")]
        return create_local_df(
            spark, rows * 2, "file_kind string, node_name string, file_path string"
        )

    decisions = dict.fromkeys(["done", "absent", "stuck"], "remove")
    decisions |= dict.fromkeys(["held", "held and lost"], "still_needed")
    orders_df = create_local_df(
        spark,
        [("log", "one", *order) for order in decisions.items()],
        "file_kind string, node_name string, file_path string, decision string",
    )
    before_df = make_listing_df(
        "done", "stuck", "held", "held and lost", "bystander", "lost"
    )
    after_df = make_listing_df("stuck", "held", "bystander", "new")
    assert collect_sorted_rows(
        removal_findings(orders_df, before_df, after_df), "file_path", "finding"
    ) == [
        ("held and lost", "removed_despite_hold"),
        ("lost", "removed_unasked"),
        ("stuck", "not_removed"),
    ]


def test_sample_has_expected_size_and_is_unbiased(spark):
    data_dir = get_fixture_dir("sf0.01")
    ranking_sql = """
        SELECT xml_cdr_uuid, domain_uuid, start_stamp, count(*) OVER tenant AS population,
            row_number() OVER (tenant ORDER BY start_stamp, xml_cdr_uuid) AS place
        FROM legs WHERE purged WINDOW tenant AS (PARTITION BY domain_uuid)
    """
    rows = zip(*run_sql(prepend_rules(ranking_sql), data_dir).to_pydict().values())
    percentiles = {row[:4]: (row[4] - 0.5) / row[3] for row in rows}
    sample = collect_sorted_rows(purge_audit_sample(spark, data_dir))
    assert len(set(sample)) == len(sample)
    assert Counter(row[1] for row in sample) == {
        row[1]: min(row[3], 20) for row in percentiles
    }
    mean_percentile = sum(percentiles[row] for row in sample) / len(sample)
    assert abs(mean_percentile - 0.5) <= 1.5 / len(sample) ** 0.5


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, tmp_path):
    legs = [(f"leg{i}", "a", days_ago(100 + i)) for i in range(100)]
    baseline_dir, reordered_dir = (
        write_tables(tmp_path / name, domains=[("a", None)], xml_cdr=rows)
        for name, rows in {
            "plain": legs,
            "shuffled": legs[::-1] + legs[:30] * 9,
        }.items()
    )
    sample = collect_sorted_rows(purge_audit_sample(spark, baseline_dir))
    assert collect_sorted_rows(purge_audit_sample(spark, reordered_dir)) == sample
    assert (
        collect_sorted_rows(purge_audit_sample(spark, baseline_dir, seed=1)) != sample
    )
