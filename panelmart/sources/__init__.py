"""Readers of the landed tables, delivered CSV text and literal dimensions; table writers."""

from panelmart.sources.tables import (
    read_earnings,
    read_panel_files,
    read_panel_text,
    read_state_daily,
    read_state_events,
    read_table,
)

__all__ = [
    "read_earnings",
    "read_panel_files",
    "read_panel_text",
    "read_state_daily",
    "read_state_events",
    "read_table",
]
