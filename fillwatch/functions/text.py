"""How findings print numbers and missing values in their messages.

Messages follow one fixed form: whole numbers print plainly, other numbers are
rounded half up to two decimals and then lose one trailing zero (550.00 prints
as 550.0, 2.50 as 2.5, 30.95 as 30.95), and a missing value prints as None.
Everything stays a JVM-side column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NONE_TEXT = "None"


def text_or_none(col: Column) -> Column:
    """Text of a value, or None for NULL."""
    return F.coalesce(col.cast("string"), F.lit(NONE_TEXT))


def whole_number(col: Column) -> Column:
    """A whole number printed plainly (e.g. -30), NULL as None."""
    return text_or_none(col.cast("bigint"))


def two_places(col: Column) -> Column:
    """A decimal rounded half up to two places, one trailing zero dropped."""
    rounded = F.round(col, 2).cast("decimal(38,2)").cast("string")
    return F.coalesce(F.regexp_replace(rounded, r"(\.\d)0$", "$1"), F.lit(NONE_TEXT))


def seconds_from_micros(micros: Column) -> Column:
    """An exact decimal number of seconds from whole microseconds."""
    return micros.cast("decimal(20,0)") / F.lit(1000000).cast("decimal(7,0)")


def named_ids(ids: str) -> Column:
    """The distinct IDs in comma-separated text; empty parts and None name nothing."""
    return F.array_distinct(F.filter(F.split(F.col(ids), ","), lambda part: (part != "") & (part != NONE_TEXT)))
