"""Reusable DataFrame operators."""

from wardlens.operators.dedup import latest_version, one_per_id
from wardlens.operators.ordering import latest_rows, number_rows, report_order, severity_rank, with_headings

__all__ = [
    "latest_rows", "latest_version", "number_rows", "one_per_id", "report_order", "severity_rank", "with_headings",
]
