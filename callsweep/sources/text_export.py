r"""Read and write lossless delimited text exports in PostgreSQL's ``COPY`` text format.

Each record is one UTF-8 line of ``|``-separated fields, so large files are splittable across tasks.
Null is ``\N`` and booleans are ``t`` and ``f``. In strings, the backslash, the separator and U+0008
to U+000D are escaped as ``\\ \| \b \t \n \v \f \r``; the reader also accepts their octal escapes.
Values are never trimmed or quoted.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    is_valid_utf8,
    left,
    lit,
    replace,
    size,
    split,
    substr,
    when,
)
from pyspark.sql.types import StructField, StructType

from callsweep.operators.frames import union_all
from callsweep.sinks.store import Part, TableStore, WrongOutput

LOADED = "loaded"
QUARANTINED = "quarantined"

_SEPARATOR = "|"
_NULL = r"\N"
_CONTROLS = {
    "\b": r"\b",
    "\t": r"\t",
    "\n": r"\n",
    "\v": r"\v",
    "\f": r"\f",
    "\r": r"\r",
}
_ESCAPES = {"\\": r"\\", _SEPARATOR: r"\|", **_CONTROLS}
# Readers strip a byte order mark (BOM) at the start of a file, so a leading BOM must be escaped.
_MARK = "\N{BYTE ORDER MARK}"
_OCTAL_MARK = r"\357\273\277"

# Lines are decoded in two steps. The first leaves backslashes and separators as octal escapes, so
# that every remaining separator is a field delimiter.
_LINE_UNESCAPES = {
    r"\\": r"\134",
    r"\|": r"\174",
    _OCTAL_MARK: _MARK,
    **{escaped: char for char, escaped in _CONTROLS.items()},
    **{rf"\{ord(char):03o}": char for char in _CONTROLS},
}
_FIELD_UNESCAPES = {r"\174": _SEPARATOR, r"\134": "\\"}
_UNKNOWN_ESCAPE_PATTERN = r"\\(?!134|174|(?<![^|]\\)N(?![^|]))"
# A cast alone would accept a bare year and silently drop a time zone.
_TIMESTAMP_PATTERN = r"\A[+-]?\d{4,}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def write_export(df: DataFrame, export_dir: str) -> None:
    """Write all columns of ``df`` as text files to ``export_dir``, which must not exist yet."""
    lines_df = df.select(concat_ws(_SEPARATOR, *map(_encode, df.schema)).alias("line"))
    line = col("line")
    bom_escaped = concat(lit(_OCTAL_MARK), substr(line, lit(2)))
    lines_df.select(
        when(line.startswith(_MARK), bom_escaped).otherwise(line)
    ).write.text(export_dir)


def read_export(spark: SparkSession, export_dir: str, schema: StructType) -> DataFrame:
    """Read an export with ``read_lines``, keeping ``raw_line`` only for quarantined records."""
    raw_line = when(col("status") == QUARANTINED, col("raw_line"))
    return read_lines(spark, export_dir, schema).withColumn("raw_line", raw_line)


def read_lines(spark: SparkSession, export_dir: str, schema: StructType) -> DataFrame:
    """Parse each line into ``schema``, adding ``status`` and ``raw_line`` columns.

    A record is quarantined if it has invalid UTF-8, the wrong number of fields, an unknown escape,
    or a field that cannot be cast to its type. Unparseable fields become null; the rest are kept.
    """
    lines_df = (
        spark.read.text(export_dir)
        .select(col("value").alias("raw_line"))
        .withColumn("line", _unescape(col("raw_line"), _LINE_UNESCAPES))
        # The generator blocks predicate pushdown, so filters do not decode and split the line again.
        .withColumn("fields", explode(array(split("line", rf"\{_SEPARATOR}"))))
    )
    decoded_cols = [_decode(get("fields", index)) for index in range(len(schema))]
    parsed_cols = [
        _parse(text, field) for text, field in zip(decoded_cols, schema, strict=True)
    ]
    cast_failures = [
        text.isNotNull() & value.isNull()
        for text, value, field in zip(decoded_cols, parsed_cols, schema, strict=True)
        if field.dataType.typeName() != "string"
    ]
    is_malformed = (size("fields") != len(schema)) | col("line").rlike(
        _UNKNOWN_ESCAPE_PATTERN
    )
    is_invalid = reduce(or_, cast_failures, is_malformed | ~is_valid_utf8("raw_line"))
    return lines_df.select(
        *(
            value.alias(name)
            for value, name in zip(parsed_cols, schema.names, strict=True)
        ),
        when(is_invalid, QUARANTINED).otherwise(LOADED).alias("status"),
        "raw_line",
    )


def load_export(
    export_dir: str,
    schema: StructType,
    store: TableStore,
    table: str,
    layout_fn: Callable[[Part], Part] = lambda part: part,
) -> DataFrame:
    """Append an export's valid records to the typed ``table`` and quarantine the invalid ones.

    Returns this export's records as stored, with their ``status``. An export can be loaded only
    once, so a retry does not duplicate rows. ``layout_fn`` may change the physical layout of the
    staged rows before they are appended.
    """
    loaded_key = f"loaded:{table}:{export_dir.rstrip('/')}"
    if loaded_key in store.notes:
        raise WrongOutput(f"{export_dir} has already been loaded into {table}")
    parts = store.stage_split(
        read_export(store.spark, export_dir, schema),
        passes=col("status") == LOADED,
        passed=table,
        set_aside=f"{table}_quarantine",
        why=["status", "raw_line"],
    )
    store.publish(append=[layout_fn(parts[0]), parts[1]], notes={loaded_key: True})
    return union_all(
        store.read(part).select(*schema.names, lit(status).alias("status"))
        for part, status in zip(parts, (LOADED, QUARANTINED), strict=True)
    )


def _encode(field: StructField) -> Column:
    text = col(f"`{field.name}`").cast("string")
    if field.dataType.typeName() == "boolean":
        text = left(text, lit(1))
    elif field.dataType.typeName() == "string":
        text = _replace_all(text, _ESCAPES)
    return coalesce(text, lit(_NULL))


def _decode(field: Column) -> Column:
    return when(field != _NULL, _unescape(field, _FIELD_UNESCAPES))


def _parse(text: Column, field: StructField) -> Column:
    value = text.try_cast(field.dataType)
    is_timestamp = field.dataType.typeName() == "timestamp_ntz"
    return when(text.rlike(_TIMESTAMP_PATTERN), value) if is_timestamp else value


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    return when(text.contains("\\"), _replace_all(text, escapes)).otherwise(text)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
