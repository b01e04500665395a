"""The star model: two fact tables cut from the panel and two dimensions.

Facts are single projections over the panel (no shuffle); the Date dimension is
the only shuffle, a distinct over one column that map-side aggregation shrinks
to at most one row per calendar day per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.functions import calendar_quarter, date_from_parts, fraction_to_percent
from panelmart.spec import NATIONAL, SECTOR, FactSpec


def panel_date():
    """The observation date of a panel row (NULL when the parts are not a real date)."""
    return date_from_parts("year", "month", "day")


def fact_columns(spec: FactSpec) -> list:
    """The fact's columns as expressions over panel columns: key, date, measures as percentages."""
    return [
        F.col("statefips").alias(spec.key),
        panel_date().alias("date"),
        *[fraction_to_percent(src).alias(name) for name, src in spec.measures.items()],
    ]


def build_fact(panel: DataFrame, spec: FactSpec) -> DataFrame:
    """Key, date and the spec's measures as percentages; one row per panel row."""
    return panel.select(*fact_columns(spec))


def income_fact(panel: DataFrame) -> DataFrame:
    """National: stateFips, date, combinedEmployment, lowIncome, middleIncome, highIncome."""
    return build_fact(panel, NATIONAL)


def sector_fact(panel: DataFrame) -> DataFrame:
    """Sector: statefips, date and the four industry percentages."""
    return build_fact(panel, SECTOR)


def date_dimension(fact: DataFrame) -> DataFrame:
    """Distinct dates of a fact with their calendar quarter (one NULL row if any date is NULL)."""
    dates = fact.select("date").distinct()
    return dates.select("date", calendar_quarter("date").alias("quarter"))
