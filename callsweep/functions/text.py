"""String operations that affect only ASCII characters and leave all others unchanged."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, translate


def trimmed(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace from ``text``."""
    return btrim(text, lit(string.whitespace))


def ascii_lower(text: Column) -> Column:
    """Convert the ASCII letters in ``text`` to lowercase."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
