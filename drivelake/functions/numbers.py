"""Numeric column helpers: NaN handling and fixed-decimal text.

``format_string('%.2f')`` rounds the shortest decimal form of a double half up, so 0.125
prints as 0.13 and 2.675 as 2.68. Segment descriptions need the exact binary value rounded
with ties to even (0.12 and 2.67), as C ``printf`` and Python's ``format`` do.
``format_number`` formats through ``java.text.DecimalFormat``, which rounds the exact
binary value half-even; :func:`format_fixed` uses it without grouping separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NULL where the value is NaN; aggregates then skip it, as pandas skips NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str) -> Column:
    """True when a double is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def format_fixed(value: Column | str, places: int) -> Column:
    """Text of ``value`` with ``places`` decimals, rounding the exact binary value.

    Exact ties go to the even digit. NULL and NaN print ``nan``, infinities ``inf`` and
    ``-inf``, and the sign of negative values (including -0.0) is kept.
    """
    x = _col(value).cast("double")
    text = F.regexp_replace(F.format_number(x, places), ",", "")
    return (F.when(x.isNull() | F.isnan(x), F.lit("nan"))
            .when(x == F.lit(float("inf")), F.lit("inf"))
            .when(x == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(text))
