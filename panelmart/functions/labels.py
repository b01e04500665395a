"""Label expressions: income bands, event labels and industry codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelmart.spec import HIGH_INCOME_ABOVE, LOW_INCOME_BELOW


def income_band(amount, low_below: float = LOW_INCOME_BELOW, high_above: float = HIGH_INCOME_ABOVE) -> Column:
    """'low' below the lower bound, 'middle' between the bounds inclusive, 'high' above.

    NULL or NaN amounts give NULL.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    return (
        F.when(a.isNull() | F.isnan(a), F.lit(None).cast("string"))
        .when(a < F.lit(low_below), F.lit("low"))
        .when(a <= F.lit(high_above), F.lit("middle"))
        .otherwise(F.lit("high"))
    )


def normalize_event_label(label) -> Column:
    """Trimmed, lower-cased, each run of spaces or '-' turned into one '_'."""
    c = F.col(label) if isinstance(label, str) else label
    return F.regexp_replace(F.lower(F.trim(c)), "[ -]+", "_")


# A plain decimal number, such as '65', '65.0' or '+65.00'.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def normalize_sector(industry) -> Column:
    """Industry code trimmed of spaces; a number with a zero fraction becomes its integer digits."""
    t = F.trim(F.col(industry) if isinstance(industry, str) else industry)
    as_num = t.try_cast("decimal(38,10)")
    whole = t.rlike(_DECIMAL) & as_num.isNotNull() & (as_num == F.floor(as_num))
    return F.when(whole, F.floor(as_num).cast("decimal(38,0)").cast("string")).otherwise(t)
