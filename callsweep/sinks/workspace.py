"""Scratch space on storage shared by all executors."""

import tempfile
import threading
import uuid
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from callsweep.sinks import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SINGLE_PROCESS_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session without separate executors may leave it unset. It then gets a temporary folder
    that lasts as long as this process.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    with _SINGLE_PROCESS_LOCK:
        return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="callsweep-", ignore_cleanup_errors=True)


class Workspace:
    """A scratch folder private to this run, and the only place where the library deletes files.

    When used as a context manager, the folder is deleted on exit. Otherwise it is retained, so
    that results can be read lazily.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self.path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error: object) -> None:
        self._remove(self.path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` by writing it to Parquet and reading it back.

        The result has no lineage, survives executor loss and has size statistics for join planning.
        """
        folder = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return self._spark.read.schema(df.schema).parquet(folder)

    def discard(self, folders: Iterable[str]) -> None:
        """Delete ``folders``, raising ``ValueError`` for any that is outside this workspace."""
        for folder in folders:
            relative_path = folder.removeprefix(f"{self.path}/")
            if relative_path == folder or ".." in relative_path.split("/"):
                raise ValueError(f"{folder} is not inside the workspace {self.path}")
            self._remove(folder)

    def _remove(self, folder: str) -> None:
        fs, hadoop_path = filesystem.resolve_hadoop_path(self._spark, folder)
        fs.delete(hadoop_path, True)
