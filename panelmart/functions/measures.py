"""Measure expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def fraction_to_percent(c) -> Column:
    """Fraction to percent in 32-bit float arithmetic; NULL and NaN pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return c * F.lit(100.0).cast("float")


def is_valid(c) -> Column:
    """True when the measure is neither NULL nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)
