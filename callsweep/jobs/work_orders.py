"""Build work orders for the external removal tool from a store's manifests.

The library never deletes files referenced by the data. Paths in records are untrusted input, and
an analytics cluster should not have delete permissions on the storage.

Files come only from published manifests, whichever job wrote them, and stay in a backlog until
their removal is confirmed. Each run orders the removal of the entire open backlog, except files
still referenced by a live record. As a result, failed removals are retried, held files are released
once no record references them, and confirmed files are never ordered again.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    struct,
    substring_index,
    when,
)

from callsweep import presets
from callsweep.functions.paths import (
    join_path,
    normalised,
    parent_directory,
    path_problem,
)
from callsweep.functions.times import instant
from callsweep.operators.frames import create_local_df, union_all
from callsweep.operators.joins import join_tenants
from callsweep.operators.listings import FILE_KEY
from callsweep.operators.logs import expired_logs, log_manifest
from callsweep.operators.manifests import (
    LOG_MANIFEST,
    MEDIA_PATH_MANIFESTS,
    VOICEMAIL_FILE_MANIFEST,
    VOICEMAIL_MANIFEST,
    build_manifests,
)
from callsweep.operators.media import get_listed_sizes
from callsweep.operators.purge import Purge
from callsweep.operators.voicemail import with_mailbox_dir, match_files
from callsweep.parallel import run_in_parallel
from callsweep.plans.retention import Policy
from callsweep.sinks.store import (
    Part,
    TableStore,
    WrongOutput,
    open_store,
    exclude_partitions,
)
from callsweep.sinks.workspace import Workspace
from callsweep.sources.dataset import Dataset, DataFrameSource, TableSource
from callsweep.sources.schemas import (
    DEFAULT_LAYOUT,
    LOG_FILES,
    MEDIA_TABLES,
    MESSAGES,
    RECORD_TABLES,
    VOICEMAIL_FILES,
    StorageLayout,
)

WORK_ORDERS = "work_orders"
BACKLOG = "removal_backlog"
REMOVE, STILL_NEEDED = "remove", "still_needed"
HELD, ORDERED = "held", "ordered"
CONFIRMED = "confirmed"
FAILED = "failed"
UNVERIFIED = "unverified"

_BACKLOG_SCHEMA = (
    "file_kind string, node_name string, file_path string, mtime timestamp_ntz, "
    "times_ordered int, last_ordered timestamp_ntz, confirmed_on date, status string"
)
_BACKLOG_COLUMNS = [column.split()[0] for column in _BACKLOG_SCHEMA.split(", ")]
_MANIFESTS = (
    *MEDIA_PATH_MANIFESTS,
    VOICEMAIL_MANIFEST,
    VOICEMAIL_FILE_MANIFEST,
    LOG_MANIFEST,
)
_ORDERS_PLANNED_KEY = "orders_planned_for"
_INGESTED_MANIFESTS_KEY = "manifests_in_backlog"
_OPEN_PARTITIONS = {"is_open=true"}


def removal_work_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.STANDARD_POLICY,
    as_of: datetime = presets.AS_OF,
    layout: StorageLayout = DEFAULT_LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Write a policy's manifests and the work orders to execute after its rows are purged.

    Rerunning on the same ``output``, e.g. with a corrected policy, cancels the previous orders.
    """
    dataset = Dataset(spark, data_dir)
    store = open_store(spark, output)
    if store.table_names() and _ORDERS_PLANNED_KEY not in store.notes:
        raise WrongOutput(
            f"{store.root} holds other tables: use another folder, or 'orders'"
        )
    purge = Purge.by_policy(dataset, policy, as_of)
    logs_df = log_manifest(
        expired_logs(dataset.table(LOG_FILES), policy.days, as_of, layout)
    )
    manifests = store.stage_all(
        {**build_manifests(purge, RECORD_TABLES, layout), LOG_MANIFEST: logs_df}
    )
    closed_parts = [
        part.only(set(part.partitions) - _OPEN_PARTITIONS)
        for part in store.parts(BACKLOG)
    ]
    store.publish(
        replace=[*manifests, *closed_parts], notes={_ORDERS_PLANNED_KEY: repr(policy)}
    )
    live_source = DataFrameSource(
        {table.name: purge.survivors(table) for table in RECORD_TABLES}, dataset
    )
    return publish_work_orders(store, live_source, as_of, layout)


def publish_work_orders(
    store: TableStore,
    live_source: TableSource,
    as_of: datetime,
    layout: StorageLayout = DEFAULT_LAYOUT,
    *,
    trust_listing: bool = False,
) -> DataFrame:
    """Publish and return ``WORK_ORDERS``, with a ``decision`` for each open file in ``BACKLOG``.

    The decision is ``remove``, ``still_needed`` if a record in ``live_source`` references the file
    after path normalisation, or the reason its path is unsafe. With ``trust_listing``, paths are
    compared verbatim and are not validated; a media path is then included only if it appears in
    the file listing of ``live_source``.

    The paths to remove are also written as NUL-terminated text for ``xargs -0``; see
    ``get_order_lists_dir``. The lists, orders and backlog are replaced atomically. Rerunning with
    the same ``as_of`` does not increment the attempt count.
    """
    if not any(map(store.parts, _MANIFESTS)):
        raise WrongOutput(f"{store.root} holds no manifest")
    new_files_df = _read_new_manifest_files(store, live_source)
    if trust_listing:
        joined_df = new_files_df.join(
            get_listed_sizes(live_source), "file_path", "left"
        )
        new_files_df = joined_df.filter(col("listed") | ~_is_file_kind("media")).select(
            new_files_df.columns
        )
    with Workspace(store.spark, "open-files") as workspace:
        files_df = workspace.keep(_merge_open_backlog(store, new_files_df))
        orders_df = _with_updated_order_count(
            _with_decision(files_df, live_source, layout, trust_listing), as_of
        )
        orders_part = store.stage_flagged(WORK_ORDERS, orders_df, "is_open")

    _write_order_lists(
        store.read(orders_part).filter(col("decision") == REMOVE),
        store.annex_of(orders_part),
    )
    ingested_dirs = [part.folder for name in _MANIFESTS for part in store.parts(name)]
    # The work orders and the open backlog contain the same rows, so they share data files.
    store.publish(
        replace=[
            orders_part.with_columns([*FILE_KEY, "decision"]),
            *_stage_backlog(store, orders_part),
        ],
        notes={_INGESTED_MANIFESTS_KEY: ingested_dirs},
    )
    return store.table(WORK_ORDERS)


def get_order_lists_dir(store: TableStore) -> str:
    """Return the current lists' directory: paths in ``shared``, ``<server><path>`` in ``nodes``."""
    return store.annex_of(*store.parts(WORK_ORDERS))


def record_outcomes(
    store: TableStore, outcomes_df: DataFrame, outcome_date: date
) -> DataFrame:
    """Merge removal outcomes into ``BACKLOG`` and return the updated table.

    ``outcomes_df`` has ``FILE_KEY`` and an ``outcome``: ``confirmed``, ``failed`` or ``unverified``.
    Other values count as unverified, and a file is confirmed only if all its outcomes are. Outcomes
    for files without an active order are ignored, so the merge is idempotent.
    """
    if not store.parts(BACKLOG):
        raise WrongOutput(f"{store.root} holds no orders")
    outcome = col("outcome")
    worst_outcome = (
        when(bool_and(outcome.eqNullSafe(CONFIRMED)), CONFIRMED)
        .when(bool_or(outcome == FAILED), FAILED)
        .otherwise(UNVERIFIED)
    )
    file_outcomes_df = outcomes_df.groupBy(_file_key_struct()).agg(
        worst_outcome.alias("outcome")
    )
    status = coalesce(when(col("status") != HELD, outcome), "status")
    backlog_df = (
        _read_backlog(store, is_open=True)
        .withColumn("file", _file_key_struct())
        .join(file_outcomes_df, "file", "left")
        .withColumns(
            {
                "status": status,
                "confirmed_on": when(status == CONFIRMED, lit(outcome_date)),
            }
        )
        .select(*_BACKLOG_COLUMNS, (col("status") != CONFIRMED).alias("is_open"))
    )
    merged_part = store.stage(BACKLOG, backlog_df, partition_by="is_open")
    store.publish(replace=_stage_backlog(store, merged_part))
    return store.table(BACKLOG)


def exclude_confirmed_removals(store: TableStore, files_df: DataFrame) -> DataFrame:
    """Return the rows of ``files_df`` whose removal has not been confirmed."""
    confirmed_df = _read_backlog(store, is_open=False).select(_file_key_struct())
    return (
        files_df.withColumn("file", _file_key_struct())
        .join(confirmed_df, "file", "left_anti")
        .drop("file")
    )


def _read_new_manifest_files(store: TableStore, live_source: TableSource) -> DataFrame:
    """Return the files listed in manifests published since the last work orders."""
    ingested_dirs = set(store.notes.get(_INGESTED_MANIFESTS_KEY, []))
    new_parts = {
        name: [part for part in store.parts(name) if part.folder not in ingested_dirs]
        for name in _MANIFESTS
    }
    new_manifests = {
        name: store.read(*new_parts[name]) for name in _MANIFESTS if new_parts[name]
    }
    # Some jobs write only a message manifest, so resolve the matching voicemail files here.
    if len(new_parts[VOICEMAIL_MANIFEST]) > len(new_parts[VOICEMAIL_FILE_MANIFEST]):
        matched_df = match_files(
            new_manifests[VOICEMAIL_MANIFEST], live_source.table(VOICEMAIL_FILES)
        )
        existing_df = new_manifests.get(VOICEMAIL_FILE_MANIFEST, matched_df.limit(0))
        new_manifests[VOICEMAIL_FILE_MANIFEST] = matched_df.unionByName(existing_df)
    full_path = join_path(col("dir_path"), col("file_name")).alias("file_path")
    projections = {
        **dict.fromkeys(MEDIA_PATH_MANIFESTS, ("media", "file_path")),
        VOICEMAIL_FILE_MANIFEST: ("voicemail", full_path),
        LOG_MANIFEST: ("log", "node_name", "file_path", "mtime"),
    }
    file_dfs = (
        new_manifests[name].select(lit(kind).alias("file_kind"), *columns)
        for name, (kind, *columns) in projections.items()
        if name in new_manifests
    )
    empty_df = create_local_df(store.spark, [], _BACKLOG_SCHEMA)
    return (
        union_all([empty_df, *file_dfs])
        .groupBy(*FILE_KEY)
        .agg(F.max("mtime").alias("mtime"))
    )


def _merge_open_backlog(store: TableStore, new_files_df: DataFrame) -> DataFrame:
    """Return one row per file pending removal. A reused log file name counts as a new file."""
    version_key = struct(*FILE_KEY, "mtime").alias("version")
    confirmed_df = _read_backlog(store, is_open=False).select(version_key)
    unconfirmed_df = new_files_df.select("*", version_key).join(
        confirmed_df, "version", "left_anti"
    )
    backlog_df = _read_backlog(store, is_open=True)
    return (
        union_all([backlog_df, unconfirmed_df])
        .groupBy(*FILE_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in backlog_df.columns
                if name not in FILE_KEY
            )
        )
        .fillna({"times_ordered": 0, "status": HELD})
    )


def _with_decision(
    files_df: DataFrame,
    live_source: TableSource,
    layout: StorageLayout,
    trust_listing: bool,
) -> DataFrame:
    normalise_path = (lambda path: path) if trust_listing else normalised
    join_keys = ["file_kind", "file_path"] if trust_listing else ["file_path"]
    referenced_df = (
        _find_referenced_files(files_df, live_source, layout, normalise_path)
        .select(*join_keys)
        .distinct()
    )
    referenced_df = referenced_df.withColumn("hold", lit(STILL_NEEDED))
    unsafe_reasons = [] if trust_listing else [_unsafe_path_reason(layout)]
    decision = coalesce(*unsafe_reasons, "hold", lit(REMOVE)).alias("decision")
    return files_df.join(referenced_df, join_keys, "left").select(
        *files_df.columns, decision
    )


def _with_updated_order_count(decisions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Update each file's attempt count, last order time and status based on its decision."""
    order_time = instant(as_of)
    should_remove = col("decision") == REMOVE
    is_new_attempt = should_remove & (
        col("last_ordered").isNull() | (col("last_ordered") < order_time)
    )
    return decisions_df.withColumns(
        {
            "times_ordered": col("times_ordered") + is_new_attempt.cast("int"),
            "last_ordered": when(is_new_attempt, order_time).otherwise(
                col("last_ordered")
            ),
            "status": when(
                is_new_attempt | (should_remove & (col("status") == HELD)), ORDERED
            )
            .when(should_remove, col("status"))
            .otherwise(HELD),
        }
    )


def _find_referenced_files(
    files_df: DataFrame,
    live_source: TableSource,
    layout: StorageLayout,
    normalise_path: Callable[[Column], Column],
) -> DataFrame:
    """Return the media paths referenced by live records, plus their voicemail files in ``files_df``."""
    media_dfs = (
        live_source.table(table.name).select(
            lit("media").alias("file_kind"), table.file_path()
        )
        for table in MEDIA_TABLES
    )
    media_paths_df = union_all(
        df.toDF("file_kind", "file_path") for df in media_dfs
    ).dropna()
    messages_df = live_source.table(MESSAGES.name).select(
        MESSAGES.key, "voicemail_uuid", "domain_uuid"
    )
    tenants_df = live_source.table("domains").select("domain_uuid", "domain_name")
    message_dirs_df = with_mailbox_dir(
        join_tenants(messages_df, tenants_df), live_source.table("voicemails"), layout
    )
    path = col("file_path")
    listing_df = files_df.filter(_is_file_kind("voicemail")).select(
        parent_directory(path).alias("dir_path"),
        substring_index(path, "/", -1).alias("file_name"),
        lit(0).alias("size_bytes"),
    )
    matched_df = match_files(
        message_dirs_df.withColumn("mailbox_dir", normalise_path(col("mailbox_dir"))),
        listing_df,
    )
    voicemail_paths_df = matched_df.select(
        lit("voicemail"), join_path(col("dir_path"), col("file_name"))
    )
    return media_paths_df.withColumn("file_path", normalise_path(path)).union(
        voicemail_paths_df
    )


def _unsafe_path_reason(layout: StorageLayout) -> Column:
    path = col("file_path")
    # Only messages determine whether a voicemail file is needed, so reject media paths to them.
    voicemail_area_reason = when(
        path.startswith(f"{layout.voicemail_root}/"), "voicemail_area"
    )
    # The node name is used as a directory in the order list, so guard against path traversal.
    is_invalid_node = ~col("node_name").rlike(r"\A\w[\w.-]*\z")
    return (
        when(
            _is_file_kind("media"),
            coalesce(path_problem(path, layout.media_root), voicemail_area_reason),
        )
        .when(_is_file_kind("voicemail"), path_problem(path, layout.voicemail_root))
        .when(is_invalid_node, "odd_node_name")
        .otherwise(path_problem(path, layout.log_dir))
    )


def _write_order_lists(removals_df: DataFrame, output_dir: str) -> None:
    order_lists = {
        "shared": removals_df.filter(~_is_file_kind("log")).select("file_path"),
        "nodes": removals_df.filter(_is_file_kind("log")).select(
            concat("node_name", "file_path")
        ),
    }
    run_in_parallel(
        removals_df.sparkSession,
        lambda name: order_lists[name].write.text(f"{output_dir}/{name}", lineSep="\0"),
        order_lists,
    )


def _read_backlog(store: TableStore, is_open: bool) -> DataFrame:
    if not store.parts(BACKLOG):
        return create_local_df(store.spark, [], _BACKLOG_SCHEMA)
    return store.table(BACKLOG).filter(col("is_open") == is_open).drop("is_open")


def _stage_backlog(store: TableStore, updated_part: Part) -> list[Part]:
    """Return backlog parts that replace the open partition and preserve the confirmed partitions."""
    confirmed_parts = exclude_partitions(store.parts(BACKLOG), _OPEN_PARTITIONS)
    projected_part = updated_part.with_columns([*_BACKLOG_COLUMNS, "is_open"])
    return [*confirmed_parts, replace(projected_part, table=BACKLOG)]


def _is_file_kind(file_kind: str) -> Column:
    return col("file_kind") == file_kind


def _file_key_struct() -> Column:
    """Pack ``FILE_KEY`` into a struct so that joins are null-safe on the node name."""
    return struct(*FILE_KEY).alias("file")
