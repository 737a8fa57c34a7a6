"""Sinks: text outputs of the batch jobs and replay-safe keyed snapshot tables."""

from tierbook.sinks.text import (
    order_by_key,
    read_customer_totals_text,
    read_tier_report,
    totals_lines_text,
    write_customer_totals,
    write_tier_report,
)

__all__ = [
    "order_by_key",
    "read_customer_totals_text",
    "read_tier_report",
    "totals_lines_text",
    "write_customer_totals",
    "write_tier_report",
]
