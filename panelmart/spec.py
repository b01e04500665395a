"""The panel layout: publisher schema, measure maps and published table names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The publisher's 12 fields, in delivery order. CSV files are bound by position.
PANEL_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("statefips", T.IntegerType()),
    ("emp_combined", T.FloatType()),
    ("emp_combined_inclow", T.FloatType()),
    ("emp_combined_incmiddle", T.FloatType()),
    ("emp_combined_inchigh", T.FloatType()),
    ("emp_combined_ss40", T.FloatType()),
    ("emp_combined_ss60", T.FloatType()),
    ("emp_combined_ss65", T.FloatType()),
    ("emp_combined_ss70", T.FloatType()),
)
PANEL_COLUMNS: tuple[str, ...] = tuple(name for name, _ in PANEL_FIELDS)
KEY_PARTS: tuple[str, ...] = PANEL_COLUMNS[:4]
MEASURE_COLUMNS: tuple[str, ...] = PANEL_COLUMNS[4:]

PANEL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PANEL_FIELDS])

# Published measure names of the income fact, mapped to the delivered columns.
INCOME_MEASURES: dict[str, str] = {
    "combinedEmployment": "emp_combined",
    "lowIncome": "emp_combined_inclow",
    "middleIncome": "emp_combined_incmiddle",
    "highIncome": "emp_combined_inchigh",
}
# Published measure names of the sector fact, mapped to the delivered columns.
SECTOR_MEASURES: dict[str, str] = {
    "TradeTransportationUtilities": "emp_combined_ss40",
    "ProfessionalandBusinessServices": "emp_combined_ss60",
    "EducationandHealthServices": "emp_combined_ss65",
    "LeisureandHospitality": "emp_combined_ss70",
}
INCOME_BANDS: tuple[str, ...] = ("lowIncome", "middleIncome", "highIncome")
SECTORS: tuple[str, ...] = tuple(SECTOR_MEASURES)

# Annual pay bounds of the income bands, in dollars; both bounds are "middle".
LOW_INCOME_BELOW = 27_000.0
HIGH_INCOME_ABOVE = 60_000.0


@dataclass(frozen=True)
class FactSpec:
    """How one fact table is cut from the panel."""

    table: str
    key: str
    measures: dict[str, str]


# The published key of National is camel case, that of Sector stays lower case.
NATIONAL = FactSpec("National", "stateFips", INCOME_MEASURES)
SECTOR = FactSpec("Sector", "statefips", SECTOR_MEASURES)

STAR_TABLES: tuple[str, ...] = ("National", "Sector", "Date", "State")
