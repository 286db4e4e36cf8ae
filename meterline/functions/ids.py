"""Parsing of the zone lookup's text location ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A location id is a decimal integer, optionally signed, once the spaces
# around it are removed.
DECIMAL_INTEGER = r"^[+-]?[0-9]+$"


def is_decimal_id(text: str | Column) -> Column:
    """True when the text, spaces around it ignored, is a decimal integer."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.trim(c).rlike(DECIMAL_INTEGER), F.lit(False))


def location_id(text: str | Column) -> Column:
    """The integer a lookup id reads as, or NULL when it reads as none."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(is_decimal_id(c), F.trim(c).try_cast("int"))
