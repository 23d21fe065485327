"""Manifests that must be written before a table's rows can be deleted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from callsweep.operators.media import media_manifest
from callsweep.operators.purge import Purge
from callsweep.operators.voicemail import voicemail_manifest
from callsweep.sources.schemas import MESSAGES, RecordTable, StorageLayout

MEDIA_MANIFEST = "media_manifest"
VOICEMAIL_MANIFEST = "voicemail_manifest"
VOICEMAIL_FILE_MANIFEST = "voicemail_file_manifest"
LOG_MANIFEST = "log_manifest"
CDR_MANIFEST = "cdr_manifest"
MEDIA_PATH_MANIFESTS = (MEDIA_MANIFEST, CDR_MANIFEST, "removal_manifest")


def build_manifests(
    purge: Purge, tables: Sequence[RecordTable], layout: StorageLayout
) -> dict[str, DataFrame]:
    """Build the manifests that map the purged rows of ``tables`` to their files, keyed by name."""
    manifests = {}
    if media_tables := [table for table in tables if table.file_columns]:
        manifests[MEDIA_MANIFEST] = media_manifest(purge, media_tables)
    if MESSAGES in tables:
        manifests[VOICEMAIL_MANIFEST] = voicemail_manifest(purge, layout)
    return manifests
