"""DataFrame-to-DataFrame operators, composable with `DataFrame.transform`."""

from tierbook.operators.feed import (
    counted_rows,
    current_counted,
    feed_customer_totals,
    latest_versions,
    rejected_rows,
    rounded_points,
)
from tierbook.operators.ledger import (
    classify_ledger_lines,
    drop_header_lines,
    drop_short_ledger_rows,
    extract_ledger,
    kept_ledger_lines,
    parse_ledger_lines,
    round_points,
    rounded_ledger_lines,
    split_ledger,
)
from tierbook.operators.tiers import (
    assign_tier,
    assign_tier_number,
    format_tier_report,
    redemption_rate,
    scheme_list,
    tier_summary,
    tier_summary_by_scheme,
    tier_totals,
    with_redemption_rate,
)
from tierbook.operators.totals import classify_totals_lines, customer_totals, drop_short_totals_rows, parse_totals_lines

__all__ = [
    "assign_tier",
    "assign_tier_number",
    "classify_ledger_lines",
    "classify_totals_lines",
    "counted_rows",
    "current_counted",
    "customer_totals",
    "drop_header_lines",
    "drop_short_ledger_rows",
    "drop_short_totals_rows",
    "extract_ledger",
    "feed_customer_totals",
    "format_tier_report",
    "kept_ledger_lines",
    "latest_versions",
    "parse_ledger_lines",
    "parse_totals_lines",
    "redemption_rate",
    "rejected_rows",
    "round_points",
    "rounded_ledger_lines",
    "rounded_points",
    "scheme_list",
    "split_ledger",
    "tier_summary",
    "tier_summary_by_scheme",
    "tier_totals",
    "with_redemption_rate",
]
