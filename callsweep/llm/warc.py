"""A deterministic, sharded WARC archive: the same pages always produce byte-identical files.

Pages are range-partitioned and sorted by URL and id, with shard bounds that depend only on the
input. Each task streams its shard into files with one gzip member per record, rolling over to a new
file before the size limit is exceeded. Each file is written to a temporary path and renamed on
completion to a name that includes its digest, so retried and speculative tasks are idempotent. The
archive is committed by renaming its manifest into place, and consists only of the files it lists.

Tasks write through PyArrow, so the directory must be accessible to both PyArrow and Spark.
"""

import gzip
import hashlib
import io
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callsweep.llm.batches import limit_arrow_batch_size
from callsweep.llm.ordering import Ranges
from callsweep.llm.warc_records import (
    Capture,
    format_record,
    format_warcinfo,
    parse_records,
)
from callsweep.operators.frames import get_shuffle_partitions, union_all
from callsweep.operators.joins import join_lookup
from callsweep.sinks import filesystem
from callsweep.sinks.workspace import Workspace

MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "shard bigint, name string, records bigint, bytes bigint, sha256 string"
)
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, payload binary, "
    "payload_bytes bigint, payload_digest string, refers_to bigint, refers_to_record string"
)
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing an archive.

    One shard is created per ``shard_bytes`` of payload, with at least ``min_shards`` if the input
    allows. A compressed file exceeds ``file_bytes`` only if it holds a single page. Payloads of at
    least ``min_revisit_bytes`` are deduplicated. Every record is stamped with ``date``.
    """

    file_bytes: int = 1_000_000_000
    shard_bytes: int = 4 << 30
    min_shards: int = 32
    min_revisit_bytes: int = 100
    compression_level: int = 4
    date: str = "2025-01-01T00:00:00Z"


def write_archive(
    pages_df: DataFrame, archive_dir: str, layout: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) and return the manifest.

    Among pages with identical payloads, the one with the lowest id (nulls first, ties broken by
    URL) is written as a response. The rest, including duplicates of its row, are revisits of it.
    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Empty input
    produces an empty manifest. Other columns are not read. Raises ``FileExistsError`` if
    ``archive_dir`` already contains an archive.
    """
    spark = pages_df.sparkSession
    limit_arrow_batch_size(spark)
    hadoop_fs, manifest_path = filesystem.resolve_hadoop_path(
        spark, f"{archive_dir}/{MANIFEST}"
    )
    if hadoop_fs.exists(manifest_path):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records_df = pages_df.select(
        col("url").cast("binary"),
        col("page_id").cast("bigint"),
        unhex(sha2(payload, 256)).alias("digest"),
        payload.alias("payload"),
    )
    with Workspace(spark, "warc-index") as workspace:
        index_df = workspace.keep(
            records_df.withColumn("bytes", length("payload")).drop("payload")
        )
        num_shards = math.ceil(
            (index_df.agg(F.sum("bytes")).first()[0] or 0) / layout.shard_bytes
        )
        ranges = Ranges.of(
            index_df, ["url", "page_id"], max(num_shards, layout.min_shards)
        )
        # Each page with a duplicate payload gets a small marker row that identifies the original
        # and sorts just before the page. This way payloads are shuffled once and need no join.
        sorted_df = (
            union_all(
                [records_df, _find_duplicate_payloads(index_df, layout, workspace)]
            )
            .withColumn("shard", ranges.number())
            .repartitionById(ranges.count, "shard")
            .sortWithinPartitions(
                "url", "page_id", "digest", col("payload").isNotNull()
            )
            .select("shard", "page_id", "url", "digest", "payload", "original")
        )
        temp_path = f"{archive_dir}/_{MANIFEST}-{uuid.uuid4().hex}"
        write_partition = partial(
            _write_shards, _resolve_uri(spark, archive_dir), layout
        )
        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(temp_path)
    if hadoop_fs.exists(manifest_path) or not hadoop_fs.rename(
        filesystem.resolve_hadoop_path(spark, temp_path)[1], manifest_path
    ):
        raise FileExistsError(f"{archive_dir} was written by another process")
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive's file list: ``shard``, ``name``, ``records``, ``bytes`` and ``sha256``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_dir}/{MANIFEST}")


def read_archive(
    spark: SparkSession, archive_dir: str, *, payloads: bool = True
) -> DataFrame:
    """Read an archive's response and revisit records, with the fields of ``warc_records.Record``.

    Files are streamed and validated against their record digests and the manifest's record counts.
    If ``payloads`` is false, payloads are still read and validated, but returned as null.
    """
    manifest_df = read_manifest(spark, archive_dir)
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    read_partition = partial(
        _read_files, _resolve_uri(spark, archive_dir), to_arrow_schema(schema), payloads
    )
    return manifest_df.repartition(get_shuffle_partitions(manifest_df)).mapInArrow(
        read_partition, schema
    )


def _resolve_uri(spark: SparkSession, archive_dir: str) -> str:
    hadoop_fs, path = filesystem.resolve_hadoop_path(spark, archive_dir)
    return hadoop_fs.makeQualified(path).toUri().toASCIIString()


def _find_duplicate_payloads(
    index_df: DataFrame, layout: ArchiveConfig, workspace: Workspace
) -> DataFrame:
    """Return each page with a duplicate payload, with the ``original`` page that stores it."""
    eligible_df = index_df.where(col("bytes") >= layout.min_revisit_bytes).drop("bytes")
    originals_df = workspace.keep(
        eligible_df.groupBy("digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        .where(col("pages") > 1)
        .drop("pages")
    )
    return join_lookup(eligible_df, originals_df, ["digest"])


def _write_shards(
    uri: str, layout: ArchiveConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for offset in range(0, len(batch), 256)
        for row in zip(*batch.slice(offset, 256).to_pydict().values())
    )
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        members = (
            _gzip_member(record, layout) for record in _format_pages(shard_rows, layout)
        )
        pending_member = next(members, None)
        file_index = 0
        while pending_member:
            entry, pending_member = _write_file(
                uri, f"{shard:05d}-{file_index:05d}", pending_member, members, layout
            )
            yield pa.RecordBatch.from_pylist([{"shard": shard, **entry}])
            file_index += 1


def _format_pages(rows: Iterable[tuple], layout: ArchiveConfig) -> Iterator[bytes]:
    for (page_id, url, _), page_rows in groupby(rows, itemgetter(1, 2, 3)):
        page = Capture(page_id, url)
        original = None
        occurrence = 0
        for *_, payload, original_fields in page_rows:
            if payload is None:
                original = Capture(**original_fields)
                continue
            refers_to = None if original == page and not occurrence else original
            yield format_record(page, payload, layout.date, refers_to, occurrence)
            occurrence += 1


def _gzip_member(record: bytes, layout: ArchiveConfig) -> bytes:
    return zlib.compress(record, layout.compression_level, wbits=31)


def _write_file(
    uri: str,
    stem: str,
    first_member: bytes,
    members: Iterator[bytes],
    layout: ArchiveConfig,
) -> tuple[dict, bytes | None]:
    """Write and commit one file. Return its manifest entry and the next unwritten gzip member."""
    arrow_fs, archive_dir = fs.FileSystem.from_uri(uri)
    arrow_fs.create_dir(archive_dir)
    temp_path = f"{archive_dir}/_{stem}-{uuid.uuid4().hex}.open"
    warcinfo = format_warcinfo(
        f"{stem} {hashlib.sha256(first_member).hexdigest()}", layout.date
    )
    member = _gzip_member(warcinfo, layout) + first_member
    record_count = 0
    size = 0
    digest = hashlib.sha256()
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        while member and (not record_count or size + len(member) <= layout.file_bytes):
            stream.write(member)
            digest.update(member)
            record_count, size = record_count + 1, size + len(member)
            member = next(members, None)
    file_name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
    if arrow_fs.get_file_info(f"{archive_dir}/{file_name}").size == size:
        arrow_fs.delete_file(temp_path)
    else:
        arrow_fs.move(temp_path, f"{archive_dir}/{file_name}")
    return {
        "name": file_name,
        "records": record_count,
        "bytes": size,
        "sha256": digest.hexdigest(),
    }, member


def _read_files(
    uri: str, schema: pa.Schema, payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, archive_dir = fs.FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        rows, buffered_bytes, record_count = [], 0, 0
        with arrow_fs.open_input_stream(
            f"{archive_dir}/{entry['name']}", compression=None
        ) as stream:
            for record in parse_records(
                gzip.open(io.BufferedReader(stream, _BUFFER_BYTES))
            ):
                rows.append(record if payloads else record._replace(payload=None))
                buffered_bytes, record_count = (
                    buffered_bytes + record.payload_bytes + len(record.url) + 256,
                    record_count + 1,
                )
                if buffered_bytes >= _BATCH_BYTES or record_count == entry["records"]:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, buffered_bytes = [], 0
        if record_count != entry["records"]:
            raise ValueError(
                f"{entry['name']} has {record_count} records, not {entry['records']}"
            )
