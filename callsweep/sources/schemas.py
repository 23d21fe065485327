"""The phone system's data model: table schemas, record tables and storage layout."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, when
from pyspark.sql.types import StructType

from callsweep.functions import times
from callsweep.functions.paths import join_path

SCHEMAS = {
    "domains": "domain_uuid string, domain_name string, domain_enabled boolean",
    "retention_policies": (
        "policy_id bigint, schedule_name string, retention_days int, scope_mode string, "
        "domain_list string"
    ),
    "purge_requests": (
        "request_id bigint, requested_at timestamp_ntz, days_arg string, domains_arg string, "
        "exclude_arg string"
    ),
    "xml_cdr": (
        "xml_cdr_uuid string, domain_uuid string, start_stamp timestamp_ntz, record_path string, "
        "record_name string, direction string, caller_id_name string, caller_id_number string, "
        "billsec int, originating_leg_uuid string, call_flow string, insert_date timestamp_ntz"
    ),
    "call_recordings": (
        "call_recording_uuid string, domain_uuid string, call_recording_date timestamp_ntz, "
        "call_recording_path string, call_recording_name string, call_recording_length int"
    ),
    "fax_files": (
        "fax_file_uuid string, domain_uuid string, fax_date timestamp_ntz, fax_file_path string, "
        "fax_mode string, fax_caller_id_number string"
    ),
    "fax_logs": (
        "fax_log_uuid string, domain_uuid string, fax_date timestamp_ntz, fax_file string, "
        "fax_success boolean, fax_result_text string"
    ),
    "voicemails": "voicemail_uuid string, domain_uuid string, voicemail_id string",
    "voicemail_messages": (
        "voicemail_message_uuid string, voicemail_uuid string, domain_uuid string, "
        "created_epoch bigint, caller_id_number string, message_length int, message_status string"
    ),
    "media_files": "file_path string, size_bytes bigint, mtime timestamp_ntz",
    "voicemail_files": "dir_path string, file_name string, size_bytes bigint, mtime timestamp_ntz",
    "log_files": (
        "node_name string, dir_path string, file_name string, is_file boolean, size_bytes bigint, "
        "mtime timestamp_ntz"
    ),
}

# Optional extra partition column for record tables: the UTC date of the row's timestamp.
DAY_COLUMN = "start_day"


def get_schema(table_name: str) -> StructType:
    """Return the declared schema for ``table_name``."""
    return StructType.fromDDL(SCHEMAS[table_name])


@dataclass(frozen=True)
class RecordTable:
    """A table of timestamped rows that belong to a tenant and may reference a file.

    ``domain_uuid`` identifies the tenant. Rows with the same ``key`` are duplicates.
    """

    name: str
    key: str
    time_column: str
    time_is_epoch: bool = False
    file_columns: tuple[str, ...] = ()
    caller_column: str | None = None

    def time(self) -> Column:
        """Return the row's timestamp."""
        raw_time = col(self.time_column)
        return times.from_epoch(raw_time) if self.time_is_epoch else raw_time

    def day(self) -> Column:
        """Return the row's ``DAY_COLUMN`` value.

        Far-future values, such as epoch milliseconds read as seconds, are clamped to ``date.max``.
        """
        day = self.time().cast("date")
        return when(day > lit(date.max), lit(date.max)).otherwise(day)

    def age_days(self, now: Column) -> Column:
        """Return the row's age in whole days."""
        age_fn = times.epoch_age_days if self.time_is_epoch else times.age_days
        return age_fn(col(self.time_column), now)

    def at_or_before(self, cutoff: Column) -> Column:
        """Return a ``<= cutoff`` filter on the raw time column to allow predicate pushdown."""
        upper_bound = times.epoch_seconds(cutoff) if self.time_is_epoch else cutoff
        return col(self.time_column) <= upper_bound

    def file_path(self) -> Column:
        """Return the full path of the row's file, or null if it has none."""
        if not self.file_columns:
            return lit(None).cast("string")
        return join_path(*map(col, self.file_columns))

    def caller_number(self) -> Column:
        """Return the caller's number, or null if it is missing or empty."""
        if self.caller_column is None:
            return lit(None).cast("string")
        return nullif(col(self.caller_column), lit(""))


RECORDINGS = RecordTable(
    "call_recordings",
    key="call_recording_uuid",
    time_column="call_recording_date",
    file_columns=("call_recording_path", "call_recording_name"),
)
CDR = RecordTable(
    "xml_cdr",
    key="xml_cdr_uuid",
    time_column="start_stamp",
    file_columns=("record_path", "record_name"),
    caller_column="caller_id_number",
)
FAX_FILES = RecordTable(
    "fax_files",
    key="fax_file_uuid",
    time_column="fax_date",
    file_columns=("fax_file_path",),
    caller_column="fax_caller_id_number",
)
FAX_LOGS = RecordTable("fax_logs", key="fax_log_uuid", time_column="fax_date")
MESSAGES = RecordTable(
    "voicemail_messages",
    key="voicemail_message_uuid",
    time_column="created_epoch",
    time_is_epoch=True,
    caller_column="caller_id_number",
)

RECORD_TABLES = (RECORDINGS, CDR, FAX_FILES, FAX_LOGS, MESSAGES)
MEDIA_TABLES = tuple(table for table in RECORD_TABLES if table.file_columns)
CALLER_TABLES = tuple(table for table in RECORD_TABLES if table.caller_column)
AUDIO_TABLES = (RECORDINGS, CDR)
RECORD_TABLES_BY_NAME = {table.name: table for table in RECORD_TABLES}
RECORD_TABLE_NAMES = tuple(RECORD_TABLES_BY_NAME)
VOICEMAIL_FILES = "voicemail_files"
LOG_FILES = "log_files"


@dataclass(frozen=True)
class StorageLayout:
    """The phone system's file locations. Directory paths have no trailing ``/``."""

    media_root: str = "/var/lib/switch"
    voicemail_root: str = "/var/lib/switch/storage/voicemail/default"
    log_dir: str = "/var/log/switch"
    live_log_name: str = "switch.log"
    rotated_log_prefix: str = "switch.log."


DEFAULT_LAYOUT = StorageLayout()
