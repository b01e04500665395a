"""Column expressions (Column -> Column); all run inside Spark's code generation."""

from panelmart.functions.dates import (
    calendar_quarter,
    concat_date_parts,
    date_from_parts,
    month_index,
    parse_date_text,
)
from panelmart.functions.labels import income_band, normalize_event_label, normalize_sector
from panelmart.functions.measures import fraction_to_percent, is_valid

__all__ = [
    "calendar_quarter",
    "concat_date_parts",
    "date_from_parts",
    "fraction_to_percent",
    "income_band",
    "is_valid",
    "month_index",
    "normalize_event_label",
    "normalize_sector",
    "parse_date_text",
]
