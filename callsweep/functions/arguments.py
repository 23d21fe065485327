"""Parsing and validation of user-supplied retention periods and tenant lists."""

from pyspark.sql import Column
from pyspark.sql.functions import forall, split, transform, when

from callsweep.functions.text import trimmed

# The accepted syntax: the all-tenants keyword, a number of days, and a tenant name.
ALL_KEYWORD = "all"
_DAYS_PATTERN = r"\A[0-9]+\z"
_NAME_PATTERN = r"\A[A-Za-z0-9.-]+\z"


def null_if_multiline(text: Column) -> Column:
    """Return ``text``, or null if it contains a line feed."""
    return when(~text.contains("\n"), text)


def is_day_count(text: Column) -> Column:
    """Check whether the trimmed ``text`` consists of one or more ASCII digits. Never null."""
    return trimmed(text).rlike(_DAYS_PATTERN).eqNullSafe(True)


def parse_day_count(text: Column) -> Column:
    """Parse ``text`` as a base-10 integer (``010`` is ten); null if it overflows an ``int``."""
    return trimmed(text).try_cast("int")


def is_all_keyword(text: Column) -> Column:
    """Check whether the trimmed ``text`` equals the all-tenants keyword. Never null."""
    return trimmed(text).eqNullSafe(ALL_KEYWORD)


def is_tenant_name(text: Column) -> Column:
    """Check whether ``text``, without trimming, is a syntactically valid tenant name."""
    return text.rlike(_NAME_PATTERN)


def split_comma_list(text: Column) -> Column:
    """Split a comma-separated list into trimmed items, preserving order and duplicates."""
    return transform(split(text, ","), trimmed)


def is_tenant_list(text: Column) -> Column:
    """Check whether every comma-separated item is a valid tenant name. Never null.

    Items are checked individually because a repeated group in a Java regex overflows the stack
    on a list of thousands of names.
    """
    return forall(split_comma_list(text), is_tenant_name).eqNullSafe(True)
