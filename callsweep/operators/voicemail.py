"""Matching of voicemail files to messages, by directory and the message id in the file name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    transform,
)

from callsweep.functions.paths import join_path
from callsweep.operators.joins import join_skewed
from callsweep.operators.purge import Purge
from callsweep.sources.schemas import MESSAGES, StorageLayout

UUID_PATTERN = (
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)


def with_mailbox_dir(
    messages_df: DataFrame, mailboxes_df: DataFrame, layout: StorageLayout
) -> DataFrame:
    """Add ``mailbox_dir`` to messages, dropping those whose mailbox is missing or has no number.

    The path uses the message's own ``domain_name``, not that of its mailbox's tenant, and is null
    if that name is null.
    """
    mailbox_ids_df = mailboxes_df.select("voicemail_uuid", "voicemail_id").dropna()
    mailbox_dir = join_path(
        lit(layout.voicemail_root), col("domain_name"), col("voicemail_id")
    )
    return join_skewed(messages_df, mailbox_ids_df, ["voicemail_uuid"], "inner").select(
        messages_df["*"], mailbox_dir.alias("mailbox_dir")
    )


def voicemail_manifest(purge: Purge, layout: StorageLayout) -> DataFrame:
    """Return the id and ``mailbox_dir`` of each purged message that has a mailbox."""
    messages_df = with_mailbox_dir(
        purge.expired(MESSAGES), purge.source.table("voicemails"), layout
    )
    return messages_df.select(MESSAGES.key, "mailbox_dir")


def match_files(message_dirs_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Return each distinct pair of a message and a matching listed file.

    A file matches a message if it is directly in the message's directory, is not hidden, and
    contains the message id anywhere in its name. A pairwise check is quadratic in a large mailbox,
    so candidate ids are extracted from each file name and equi-joined instead. The candidates are
    all UUID substrings and, in directories with non-UUID ids, all substrings of the same length as
    one of those ids. If one message has very many files, adaptive query execution splits the skewed
    join partition.
    """
    candidates_df = extract_candidate_ids(message_dirs_df, listing_df)
    messages_df = message_dirs_df.withColumnRenamed("mailbox_dir", "dir_path")
    return candidates_df.join(messages_df, [MESSAGES.key, "dir_path"])


def extract_candidate_ids(
    message_dirs_df: DataFrame, listing_df: DataFrame
) -> DataFrame:
    """Pair each non-hidden file with every name substring that could be an id in its directory."""
    columns = ["dir_path", "file_name", "size_bytes"]
    files_df = (
        listing_df.filter(~col("file_name").startswith(".")).select(columns).distinct()
    )
    non_uuid_df = message_dirs_df.filter(
        ~col(MESSAGES.key).rlike(rf"\A{UUID_PATTERN}\z")
    )
    length_cols = []
    if not non_uuid_df.isEmpty():
        id_lengths_df = non_uuid_df.groupBy(col("mailbox_dir").alias("dir_path")).agg(
            collect_set(F.length(MESSAGES.key)).alias("lengths")
        )
        files_df = join_skewed(files_df, id_lengths_df, ["dir_path"], "left")
        length_cols = ["lengths"]
    candidate_ids = _candidate_substrings(
        col("file_name"), coalesce(*length_cols, array().cast("array<int>"))
    )
    return files_df.select(*columns, explode(candidate_ids).alias(MESSAGES.key))


def _candidate_substrings(file_name: Column, non_uuid_lengths: Column) -> Column:
    def extract_substrings(length: Column) -> Column:
        starts = sequence(lit(1), F.length(file_name) - length + 1)
        return transform(starts, lambda start: file_name.substr(start, length))

    # Try each dash as the ninth character of a UUID. The regex consumes only the dash, so
    # overlapping UUIDs are also matched.
    uuids = regexp_extract_all(file_name, lit(f"-(?<=(?=({UUID_PATTERN})).{{9}})"), 1)
    valid_lengths = F.filter(
        non_uuid_lengths, lambda length: length <= F.length(file_name)
    )
    return array_union(uuids, flatten(transform(valid_lengths, extract_substrings)))
