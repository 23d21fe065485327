"""Tests for WARC archive round trips, file layout and commits."""

import gzip
import hashlib
import io
import re
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PythonException

from callsweep.llm.queries import warc_round_trip
from callsweep.llm.warc import ArchiveConfig, read_archive, write_archive
from callsweep.llm.warc_records import Capture, format_record, parse_records
from callsweep.plain_sql import get_sql_path
from callsweep.sinks.workspace import Workspace
from tests.llm.corpus import (
    make_df,
    load_fixture_rows,
    make_edge_case_texts,
    generate_text,
)
from tests.support import collect_sorted_rows

SCHEMA = "page_id bigint, url string, html string"
SMALL_FILE_LAYOUT = ArchiveConfig(file_bytes=8000, min_shards=3)
PAGES = [
    (n, f"https://hot.test/{n % 40}", generate_text(n % 70, 100)) for n in range(120)
]


def read_archive_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in Path(archive_dir).glob("*.warc.gz")
    }


def test_report_matches_reference_sql(spark, tmp_path):
    pages = [tuple(row.values()) for row in load_fixture_rows("sf0.01", "pages")]
    duplicate_payloads = [None, "", "x" * 99, "x" * 99, "é" * 50, "é" * 50, pages[0][2]]
    pages += [(-n, None, html) for n, html in enumerate(duplicate_payloads, 1)]
    make_df(spark, pages, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view(
            "pages"
        )
        expected = connection.sql(get_sql_path(warc_round_trip).read_text()).fetchall()
    assert collect_sorted_rows(warc_round_trip(spark, str(tmp_path))) == sorted(
        expected
    )
    assert [row[3] for row in expected].count("revisit") == 2


def test_payloads_round_trip_via_response_or_revisit_records(spark, tmp_path):
    # The URL and payload mimic WARC headers to test for header injection.
    injection_page = (
        50,
        "http://a.test/ é\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\n" * 20,
    )
    pages = [(n, None, html) for n, html in enumerate(make_edge_case_texts() * 2)]
    pages += [injection_page, injection_page, (None, "", "no id")]
    archive_dir = f"{tmp_path}/an archive"
    write_archive(make_df(spark, pages, SCHEMA), archive_dir)
    records = read_archive(spark, archive_dir).collect()
    payloads_by_id = {record.record_id: record.payload for record in records}
    actual = [
        (row.page_id, payloads_by_id[row.refers_to_record or row.record_id])
        for row in records
    ]
    assert len(payloads_by_id) == len(pages)
    assert Counter(actual) == Counter(
        (n, (html or "").encode()) for n, _, html in pages
    )
    assert {(row.url, row.record_type) for row in records if row.page_id == 50} == {
        ("http://a.test/%20%C3%A9%0D%0AWARC-Type:%20x", record_type)
        for record_type in ("response", "revisit")
    }


def test_files_are_sorted_size_capped_in_manifest_and_independent_of_partitioning(
    spark, tmp_path, as_if_large
):
    manifest_df = write_archive(
        make_df(spark, PAGES, SCHEMA), f"{tmp_path}/a", SMALL_FILE_LAYOUT
    )
    write_archive(
        make_df(spark, PAGES[::-1], SCHEMA).repartition(5),
        f"{tmp_path}/b",
        SMALL_FILE_LAYOUT,
    )
    files = dict(sorted(read_archive_files(f"{tmp_path}/a").items()))
    assert files == read_archive_files(f"{tmp_path}/b")
    assert collect_sorted_rows(manifest_df, "name", "bytes", "sha256") == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert len(files) > 9 and 7000 < max(map(len, files.values())) <= 8000
    decompressed = gzip.decompress(b"".join(files.values()))
    target_uris = re.findall(rb"\r\nWARC-Target-URI: (\S+)", decompressed)
    assert target_uris == sorted(url.encode() for _, url, _ in PAGES)
    assert decompressed.count(b"WARC-Type: warcinfo") == len(files)


def test_archive_exists_only_after_manifest_commit(spark, output, monkeypatch):
    def fail_commit(*_):
        raise OSError("failure made up for the test")

    pages_df = make_df(spark, PAGES, SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Workspace, "__exit__", fail_commit)
        write_archive(pages_df, output, SMALL_FILE_LAYOUT)
    written_files = read_archive_files(output)
    assert written_files and not Path(output, "manifest").exists()
    write_archive(pages_df, output, SMALL_FILE_LAYOUT)
    assert read_archive_files(output) == written_files and not list(
        Path(output).glob("*.open")
    )
    Path(output, "stray.warc.gz").write_bytes(written_files.popitem()[1])
    assert read_archive(spark, output).count() == len(PAGES)
    with pytest.raises(FileExistsError):
        write_archive(pages_df, output)
    Path(output, written_files.popitem()[0]).write_bytes(b"")
    with pytest.raises(PythonException, match="has 0 records"):
        read_archive(spark, output).collect()


def test_rejects_corrupt_records():
    record = format_record(
        Capture(1, b"http://a.test/"), b"<p>text</p>", ArchiveConfig.date
    )
    for corrupt_record in (
        record[:-9],
        record.replace(b"text<", b"test<"),
        b"junk" + record,
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupt_record)))


def test_empty_input(spark, output):
    assert write_archive(make_df(spark, [], SCHEMA), output).collect() == []
    assert read_archive(spark, output).collect() == []
