"""The media, voicemail and log file listings in a common schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from callsweep.functions.paths import join_path
from callsweep.operators.frames import union_all
from callsweep.sources.dataset import TableSource
from callsweep.sources.schemas import LOG_FILES, VOICEMAIL_FILES

FILE_KEY = ("file_kind", "node_name", "file_path")


def read_all_listings(source: TableSource) -> DataFrame:
    """Union all listings, selecting ``FILE_KEY``, ``is_file``, ``size_bytes`` and ``mtime``.

    ``file_kind`` is ``media``, ``voicemail`` or ``log``, and only logs have a ``node_name``.
    """
    full_path = join_path(col("dir_path"), col("file_name"))
    columns_by_table = {
        "media_files": {"file_kind": lit("media")},
        VOICEMAIL_FILES: {"file_kind": lit("voicemail"), "file_path": full_path},
        LOG_FILES: {
            "file_kind": lit("log"),
            "file_path": full_path,
            "is_file": col("is_file"),
        },
    }
    return union_all(
        source.table(table_name).withColumns({"is_file": lit(True), **columns})
        for table_name, columns in columns_by_table.items()
    ).select(*FILE_KEY, "is_file", "size_bytes", "mtime")
