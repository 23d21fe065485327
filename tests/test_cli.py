"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from callsweep.cli import main
from callsweep.sinks.store import TableStore
from callsweep.sources.dataset import Dataset
from tests.small_system import SMALL_SYSTEM
from tests.support import collect_sorted_rows, collect_sorted_values, write_table


@pytest.fixture
def data_dir(tables):
    return tables(**SMALL_SYSTEM)


@pytest.fixture
def command(spark, data_dir, output):
    """Provide a function that runs a CLI command on ``SMALL_SYSTEM`` and returns its exit code."""
    common_args = [
        "--data",
        data_dir,
        "--output",
        output,
        "--as-of",
        "2025-01-01T01:00+01:00",
    ]
    return lambda *args: main([*args, *common_args], spark)


@pytest.fixture
def published(spark, output):
    return lambda table, column: collect_sorted_values(
        TableStore(spark, output).table(table), column
    )


def test_run_accepts_policy_and_layout_options(
    spark, command, published, output, capsys
):
    policy_args = ["--days", "90", "--domains", "all", "--exclude", "b.test"]
    assert command("run", *policy_args, "--rotated-log-prefix", "other.") == 0
    assert published("xml_cdr", "xml_cdr_uuid") == ["other", "young"]
    assert published("log_manifest", "file_path") == []
    capsys.readouterr()
    assert main(["folders", "--output", output], spark) == 0
    folders = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert spark.read.parquet(folders["xml_cdr"]).count() == 2


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "--domains", "all"],
        ["run", "--days", "90", "--domains", "typo.test"],
        ["run", "--days", "90", "--domains", "a.test", "--exclude", "b.test"],
        ["job", "clean_fax"],
    ],
)
def test_invalid_policy_exits_with_code_3_before_writing(command, output, arguments):
    assert command(*arguments) == 3
    assert not Path(output).exists()


def test_failed_job_exits_with_code_4_and_can_be_resumed(
    spark, command, published, data_dir, output
):
    logs_path = Path(data_dir, "log_files.parquet")
    logs_path.write_text("damage made up for the test")
    assert command("schedule") == 4
    assert published("job_outcomes", "status") == ["failed", "ok", "ok", "ok"]
    write_table(logs_path, "log_files", SMALL_SYSTEM["log_files"])
    assert main(["resume", "--output", output], spark) == 0
    assert sum(published("policy_report", "rows_purged")) == sum(
        published("report", "rows_purged")
    )


def test_failed_named_job_exits_with_code_4(command, data_dir):
    Path(data_dir, "log_files.parquet").write_text("damage made up for the test")
    assert command("job", "retention_run", "--days", "90", "--domains", "all") == 4


def test_verify_compares_run_output_with_input(
    spark, command, published, data_dir, output
):
    assert command("run", "--days", "90", "--domains", "all") == 0
    assert main(["verify", "--output", output], spark) == 0
    write_table(Path(data_dir, "fax_logs.parquet"), "fax_logs", [("unseen",)])
    assert main(["verify", "--output", output], spark) == 4
    assert published("findings", "finding") == ["left_over", "missing"]


def test_work_orders_require_completed_run(spark, command, published, data_dir, output):
    faxes_path = Path(data_dir, "fax_files.parquet")
    faxes_path.write_text("damage made up for the test")
    assert command("run", "--days", "90", "--domains", "all") == 4
    write_table(faxes_path, "fax_files", SMALL_SYSTEM["fax_files"])
    assert main(["orders", "--output", output], spark) == 4
    assert not TableStore(spark, output).parts("work_orders")
    assert main(["resume", "--output", output], spark) == 0
    assert main(["orders", "--output", output], spark) == 0
    assert published("work_orders", "decision").count("remove") == 3
    assert main(["confirm", "--later-scan", data_dir, "--output", output], spark) == 4
    assert published("removal_findings", "finding") == ["not_removed"] * 3


def test_daily_job_purges_only_as_of_day_unless_offsets_are_set(command, published):
    daily_args = ["job", "consecutive_daily_runs", "--days", "90", "--domains", "all"]
    assert command(*daily_args) == 0
    assert published("xml_cdr", "xml_cdr_uuid") == ["young"]
    assert command(*daily_args, "--set", "day_offsets=[1]") == 0
    assert published("xml_cdr", "xml_cdr_uuid") == []


def test_archive_and_restore(command, published):
    assert command("archive", "xml_cdr", "--days", "0", "--domains", "all") == 0
    assert published("xml_cdr", "xml_cdr_uuid") == []
    assert command("restore", "xml_cdr", "--days", "365", "--domains", "b.test") == 0
    assert published("xml_cdr", "xml_cdr_uuid") == ["other"]


def test_scan_fails_on_missing_mount(spark, tmp_path, output):
    mount_args = [
        "--shared-mount",
        f"{tmp_path}/",
        "--nodes-mount",
        f"{tmp_path}/nodes",
    ]
    layout_args = ["--media-root", "/media", "--voicemail-root", "/vm"]
    scan_args = ["scan", *mount_args, *layout_args, "--output", output]
    assert main(scan_args, spark) == 4
    for name in ("nodes", "media", "vm"):
        (tmp_path / name).mkdir()
    assert main(scan_args, spark) == 0


def test_named_job_uses_policy_from_cli_options(command, published):
    assert command("job", "clean_fax", "--days", "1", "--domains", "a.test") == 0
    assert published("clean_fax", "row_uuid") == ["old", "old", "young", "young"]
    assert published("fax_logs", "fax_log_uuid") == []


def test_job_without_tenant_scope_requires_only_days(command, published):
    assert command("job", "clean_rotated_logs", "--days", "95") == 0
    assert published("clean_rotated_logs", "age_days") == [100]


def test_follow_processes_inbox_files(command, published, tmp_path):
    write_table(
        tmp_path / "inbox" / "xml_cdr" / "1.parquet", "xml_cdr", SMALL_SYSTEM["xml_cdr"]
    )
    assert command("follow", "cdr_manifest", "--inbox", str(tmp_path / "inbox")) == 0
    assert published("cdr_manifest", "xml_cdr_uuid") == ["old"]


def test_loads_and_daily_purges_can_share_data_dir(spark, data_dir, tmp_path, caplog):
    in_place_args = [
        "--data",
        data_dir,
        "--output",
        data_dir,
        "--days",
        "90",
        "--domains",
        "all",
    ]
    for day in ("2024-01-01", "2024-06-01"):
        export_path = tmp_path / f"{day}.txt"
        export_path.write_text(f"{day}|a|{day} 00:00:00|/fax.tif|true|done\n")
        assert (
            main(
                [
                    "load",
                    "fax_logs",
                    "--export",
                    str(export_path),
                    "--output",
                    data_dir,
                ],
                spark,
            )
            == 0
        )
        daily_args = [
            "consecutive_daily_runs",
            "--as-of",
            day,
            "--set",
            'table_names=["fax_logs"]',
        ]
        assert main(["job", *daily_args, *in_place_args], spark) == 0
        assert collect_sorted_values(
            Dataset(spark, data_dir).table("fax_logs"), "fax_log_uuid"
        ) == [day]
    assert main(["run", *in_place_args], spark) == 2
    assert "folder of its own" in caplog.text


def test_load_appends_export(spark, tmp_path, output):
    export_path = tmp_path / "export.txt"
    export_path.write_text("a|a.test|true\n")
    assert (
        main(
            ["load", "domains", "--export", str(export_path), "--output", output], spark
        )
        == 0
    )
    assert collect_sorted_rows(TableStore(spark, output).table("domains")) == [
        ("a", "a.test", True)
    ]
