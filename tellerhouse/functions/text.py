"""Normalization of codes and free text. Only spaces count as padding; tabs are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerhouse.functions.columns import ColumnOrName, as_column

UNKNOWN = "UNKNOWN"


def normalize_code(code: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and convert the code to uppercase."""
    return F.upper(F.trim(code))


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace empty or space-only strings with null; return other values unchanged, without trimming."""
    return F.when(F.trim(text) != "", as_column(text))


def default_if_blank(text: ColumnOrName, default: str = UNKNOWN) -> Column:
    """Replace null, empty or space-only strings with ``default``."""
    return F.coalesce(null_if_blank(text), F.lit(default))
