"""Rounding helpers.

``round_half_even_exact`` rounds the exact binary value of a double with ties to
even, the way Python's ``round`` does. Spark's ``round``/``bround`` first turn the
double into its shortest decimal text, so ``bround(2.675, 2)`` gives 2.68 where
the exact value 2.67499999... rounds to 2.67. ``format_number`` formats the exact
value with half-even rounding, so formatting and parsing back gives Python's answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_exact(col: Column, places: int) -> Column:
    text = F.regexp_replace(F.format_number(col, places), ",", "")
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(text.cast("double"))


def round_half_up(col: Column, places: int = 0) -> Column:
    """Round halves away from zero (SQL ``ROUND``)."""
    return F.round(col, places)
