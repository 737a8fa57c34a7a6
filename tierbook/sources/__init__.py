"""Sources: Parquet tables and text-file folders."""

from tierbook.sources.tables import (
    ACTIVITY_LINES,
    FLIGHT_ACTIVITY,
    MEMBERS,
    ORDERS,
    TIER_SCHEMES,
    TOTALS_LINES,
    activity_lines,
    flight_activity,
    members,
    orders,
    read_table,
    table_path,
    tier_schemes,
    totals_lines,
)
from tierbook.sources.text import scan_customer_totals, scan_ledger_lines, scan_lines, scan_totals_lines

__all__ = [
    "ACTIVITY_LINES",
    "FLIGHT_ACTIVITY",
    "MEMBERS",
    "ORDERS",
    "TIER_SCHEMES",
    "TOTALS_LINES",
    "activity_lines",
    "flight_activity",
    "members",
    "orders",
    "read_table",
    "scan_customer_totals",
    "scan_ledger_lines",
    "scan_lines",
    "scan_totals_lines",
    "table_path",
    "tier_schemes",
    "totals_lines",
]
