"""String operations on file paths. Paths are normalised only to protect files from deletion."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    concat,
    left,
    length,
    lit,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)


def join_path(base: Column, *segments: Column) -> Column:
    """Join path segments with ``/``. Unlike ``concat_ws``, return null if any is null."""
    return concat(
        base, *(token for segment in segments for token in (lit("/"), segment))
    )


def parent_directory(path: Column) -> Column:
    """Return the substring before the last ``/``, or an empty string if there is none."""
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def directory_and_ancestors(directory: Column) -> Column:
    """Return ``directory`` and its ancestors, e.g. ``['/a', '/a/b']`` for ``/a/b``."""
    depths = sequence(lit(1), size(split(directory, "/")))
    prefixes = transform(
        depths,
        lambda depth: call_function("substring_index", directory, lit("/"), depth),
    )
    return array_remove(prefixes, "")


def normalised(path: Column) -> Column:
    """Resolve empty, ``.`` and ``..`` segments. Relative paths are returned unchanged."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", parent_directory(acc))
            .otherwise(join_path(acc, segment))
        )

    needs_normalising = path.startswith("/") & path.rlike(r"/\.{0,2}(/|\z)")
    return when(
        needs_normalising, aggregate(split(path, "/"), lit(""), apply_segment)
    ).otherwise(path)


def path_problem(path: Column, root: str) -> Column:
    """Return a reason code if ``path`` is unsafe to delete, otherwise null.

    A path is unsafe if it could refer to anything other than a file under ``root``.
    """
    return (
        when(~path.startswith("/"), "relative")
        .when(path.rlike(r"/\.\.(/|\z)"), "parent_step")
        .when(~path.startswith(f"{root}/"), "outside_root")
        .when(path.rlike(r"/\.?(/|\z)"), "not_normal")
        .when(path.rlike(r"[\x00-\x1f]") | path.endswith(" "), "odd_text")
    )
