"""Readers for the planner's inputs: landed tables, exports and service responses."""

from mailplan.sources.tables import (
    REQUIRED_COLUMNS, read_table, read_inputs, PlannerInputs, read_inventory_export,
)
from mailplan.sources.envelopes import (
    REPORT_FIELDS, CAMPAIGN_FIELDS, classify_envelopes, ingest_envelopes, envelope_quarantine,
)

__all__ = [
    "REQUIRED_COLUMNS", "read_table", "read_inputs", "PlannerInputs", "read_inventory_export",
    "REPORT_FIELDS", "CAMPAIGN_FIELDS", "classify_envelopes", "ingest_envelopes", "envelope_quarantine",
]
