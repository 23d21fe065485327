"""Build file listings by traversing storage that is mounted on every executor.

Spark's built-in file index is unsuitable here: it skips empty files and names that start with ``.``
or ``_``, and holds the entire listing in a single process.
"""

import os
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    split,
    substr,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callsweep.functions.paths import parent_directory
from callsweep.operators.frames import (
    create_local_df,
    get_shuffle_partitions,
    union_all,
)
from callsweep.sinks.store import TableStore
from callsweep.sinks.workspace import Workspace
from callsweep.sources.schemas import DEFAULT_LAYOUT, StorageLayout

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = (
    "path string, kind string, error string, size_bytes bigint, mtime timestamp_ntz"
)
# An entry deferred to a later task has only its kind and, in ``handed_back``, its raw path.
_LISTING_SCHEMA = f"{_ENTRY_SCHEMA}, handed_back binary"
_UNVISITED = "unvisited"
_EXTRA_DIRECTORIES_PER_TASK = 2_000
_DESCENT_ENTRY_LIMIT = 20_000
_INLINE_STAT_LIMIT = 1_000
_MIN_PATHS_PER_TASK = 5_000
_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class Mounts:
    """Executor mount points for the phone system's files.

    ``shared`` maps to the ``/`` of the media and voicemail paths. ``nodes`` contains one directory
    per server, named after it, which maps to the ``/`` of that server's log paths.
    """

    shared: str
    nodes: str


def scan_storage(
    store: TableStore, mounts: Mounts, layout: StorageLayout = DEFAULT_LAYOUT
) -> None:
    """Scan the storage and publish ``media_files``, ``voicemail_files`` and ``log_files``.

    Unreadable entries are published to ``scan_errors``, with their executor ``path`` and the
    ``node_name`` and ``file_path`` they would have in the listings. On each server, only the log
    directories and their ancestors are traversed.
    """
    roots = [mounts.shared + layout.media_root, mounts.nodes]
    if not layout.voicemail_root.startswith(f"{layout.media_root}/"):
        roots.append(mounts.shared + layout.voicemail_root)
    nodes_prefix = f"{mounts.nodes}/"
    log_dir = layout.log_dir
    shared_prefixes = tuple(f"{root}/" for root in roots if root != mounts.nodes)

    def is_wanted(path: str) -> bool:
        if path.startswith(shared_prefixes) or "/" not in path.removeprefix(
            nodes_prefix
        ):
            return True
        node_path = f"/{path.removeprefix(nodes_prefix).partition('/')[2]}"
        return node_path.startswith(log_dir) or log_dir.startswith(f"{node_path}/")

    with Workspace(store.spark, "walk") as workspace:
        store.save(
            **_build_listing_tables(
                walk(store.spark, roots, workspace, is_wanted), mounts, layout
            )
        )


def _build_listing_tables(
    entries: DataFrame, mounts: Mounts, layout: StorageLayout
) -> dict[str, DataFrame]:
    entries = entries.withColumn("is_file", col("kind") == "file")

    def get_entries_under(mount: str, root: str = "") -> DataFrame:
        relative_path = substr("path", lit(len(mount) + 1))
        return entries.where(_is_under_directory(mount + root)).withColumn(
            "path", relative_path
        )

    path = col("path")
    file_name = substring_index(path, "/", -1).alias("file_name")
    node_name = get(split(path, "/"), 1)
    log_dir = parent_directory(substr(path, length(node_name) + 2))
    is_shared = lit(False)
    for root in (layout.media_root, layout.voicemail_root):
        is_shared |= concat(path, lit("/")).startswith(f"{mounts.shared}{root}/")
    nodes_relative_path = substr(path, lit(len(mounts.nodes) + 2))
    error_node_name = substring_index(nodes_relative_path, "/", 1)
    return dict(
        media_files=get_entries_under(mounts.shared, layout.media_root)
        .where(col("is_file") & ~_is_under_directory(layout.voicemail_root))
        .select(path.alias("file_path"), "size_bytes", "mtime"),
        voicemail_files=get_entries_under(mounts.shared, layout.voicemail_root)
        .where("is_file")
        .select(
            parent_directory(path).alias("dir_path"), file_name, "size_bytes", "mtime"
        ),
        log_files=get_entries_under(mounts.nodes)
        .where(log_dir.startswith(layout.log_dir) & (col("kind") != "unreadable"))
        .select(
            node_name.alias("node_name"),
            log_dir.alias("dir_path"),
            file_name,
            "is_file",
            "size_bytes",
            "mtime",
        ),
        scan_errors=entries.where(col("error").isNotNull()).select(
            "path",
            "error",
            when(~is_shared, error_node_name).alias("node_name"),
            when(is_shared, substr(path, lit(len(mounts.shared) + 1)))
            .otherwise(substr(nodes_relative_path, length(error_node_name) + 1))
            .alias("file_path"),
        ),
    )


def walk(
    spark: SparkSession,
    roots: Sequence[str],
    workspace: Workspace,
    is_wanted: Callable[[str], bool] = lambda path: True,
) -> DataFrame:
    """List entries under ``roots`` as ``path``, ``kind``, ``size_bytes``, ``mtime`` and ``error``.

    ``kind`` is ``file``, ``directory`` or ``other``; symlinks are not followed. A directory that
    cannot be listed produces an extra row of kind ``unreadable``. Entries rejected by ``is_wanted``
    are neither returned nor traversed. Invalid UTF-8 bytes in a path are replaced with U+FFFD.

    In each pass, a task lists its partition of the pending directories, descends up to a limit,
    and defers the rest to be repartitioned. Fetching size and mtime costs one request per file,
    which is cheap only while the storage has the directory cached, so stat calls are made during
    listing. For a very large directory, most stat calls are deferred and range-partitioned by path
    instead, to avoid a straggler task.
    """
    frontier_df = create_local_df(spark, zip(map(str.encode, roots)), "path binary")
    num_pending_dirs = len(roots)
    list_fn = partial(_list_directories, is_wanted)
    deferred_path = col("handed_back")
    pass_dfs = []
    while not pass_dfs or num_pending_dirs:
        partitioned_df = frontier_df.repartition(
            _get_num_tasks(frontier_df, num_pending_dirs), "path"
        )
        listing_df = workspace.keep(
            _map_sorted_partitions(partitioned_df, list_fn, _LISTING_SCHEMA)
        )
        pass_dfs.append(listing_df.where(col("kind") != _UNVISITED))
        frontier_df = listing_df.where(col("kind") == _UNVISITED).select(
            deferred_path.alias("path")
        )
        num_pending_dirs = frontier_df.count()
    entries_df = union_all(pass_dfs)
    completed_df = entries_df.where(deferred_path.isNull()).drop("handed_back")
    deferred_df = entries_df.where(deferred_path.isNotNull()).select(
        deferred_path.alias("path"), "kind"
    )
    ranges_df = deferred_df.repartitionByRange(
        _get_num_tasks(deferred_df, deferred_df.count()), "path"
    )
    return completed_df.unionByName(
        workspace.keep(_map_sorted_partitions(ranges_df, _stat_entries, _ENTRY_SCHEMA))
    )


def _get_num_tasks(paths_df: DataFrame, num_paths: int) -> int:
    """Return the task count, exceeding the core count only if each task gets enough paths.

    Every task incurs a Python call and an output file, regardless of its input size.
    """
    num_cores = paths_df.sparkSession.sparkContext.defaultParallelism
    target_tasks = max(num_cores, num_paths // _MIN_PATHS_PER_TASK)
    return max(1, min(num_paths, target_tasks, get_shuffle_partitions(paths_df)))


def _is_under_directory(directory: str) -> Column:
    return col("path").startswith(f"{directory}/")


def _map_sorted_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterable[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Sort each partition of ``df`` by path and stream its rows through ``partition_fn``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = partition_fn(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.sortWithinPartitions("path").mapInArrow(map_batches, schema)


def _list_directories(
    is_wanted: Callable[[str], bool], directories: Iterable[tuple]
) -> Iterator[tuple]:
    queue: deque[bytes] = deque()
    directory_budget = _EXTRA_DIRECTORIES_PER_TASK
    num_listed = 0

    def drain_queue() -> Iterator[bytes]:
        while queue and num_listed < _DESCENT_ENTRY_LIMIT:
            yield queue.popleft()

    for directory in chain((path for (path,) in directories), drain_queue()):
        inline_stat_cutoff = num_listed + _INLINE_STAT_LIMIT
        try:
            with os.scandir(directory) as entries:
                for entry in entries:
                    if not is_wanted(entry.path.decode(errors="replace")):
                        continue
                    path, kind = entry.path, _get_entry_kind(entry)
                    num_listed += 1
                    if num_listed <= inline_stat_cutoff:
                        yield *_stat_path(path, kind), None
                    else:
                        yield _make_deferred_entry(path, kind)
                    if kind == "directory" and directory_budget > 0:
                        directory_budget -= 1
                        queue.append(path)
                    elif kind == "directory":
                        yield _make_deferred_entry(path, _UNVISITED)
        except OSError as error:
            yield *_stat_path(directory, "unreadable", error.strerror), None
    for directory in queue:
        yield _make_deferred_entry(directory, _UNVISITED)


def _make_deferred_entry(raw_path: bytes, kind: str) -> tuple:
    return None, kind, None, None, None, raw_path


def _get_entry_kind(entry: os.DirEntry) -> str:
    if entry.is_file(follow_symlinks=False):
        return "file"
    return "directory" if entry.is_dir(follow_symlinks=False) else "other"


def _stat_entries(entries: Iterable[tuple]) -> Iterator[tuple]:
    return (_stat_path(raw_path, kind) for raw_path, kind in entries)


def _stat_path(raw_path: bytes, kind: str, listing_error: str | None = None) -> tuple:
    path = raw_path.decode(errors="replace")
    try:
        stat_result = os.lstat(raw_path)
    except OSError as error:
        return path, kind, error.strerror, None, None
    return (
        path,
        kind,
        listing_error,
        stat_result.st_size,
        stat_result.st_mtime_ns // 1_000,
    )
