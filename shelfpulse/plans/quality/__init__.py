"""Data quality checks and cleansing jobs for the source data."""

from shelfpulse.plans.quality.audit import report_fetch_gaps, source_audit
from shelfpulse.plans.quality.consistency import dangling_references, unresolved_ids
from shelfpulse.plans.quality.fields import clean_iso_dates, infer_export_fields
from shelfpulse.plans.quality.reconciliation import (
    browse_view_reconciliation,
    collection_view_reconciliation,
    detail_view_reconciliation,
)

__all__ = [
    "browse_view_reconciliation",
    "clean_iso_dates",
    "collection_view_reconciliation",
    "dangling_references",
    "detail_view_reconciliation",
    "infer_export_fields",
    "report_fetch_gaps",
    "source_audit",
    "unresolved_ids",
]
