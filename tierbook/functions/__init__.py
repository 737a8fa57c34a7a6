"""Column expressions: number parsing, rounding, line splitting and tiers."""

from tierbook.functions.numbers import (
    DECIMAL_PATTERN,
    WHOLE_PATTERN,
    is_decimal,
    is_whole,
    parse_decimal,
    parse_whole,
    round_half_up,
    round_half_up_or_null,
    strip_edges,
)
from tierbook.functions.text import (
    HEADER_MARKER,
    LEDGER_MIN_FIELDS,
    TOTALS_MIN_FIELDS,
    field,
    is_header,
    ledger_fields,
    run_of,
    totals_fields,
)
from tierbook.functions.tiers import (
    STANDARD_BOUNDS,
    STANDARD_LABELS,
    SUMMARY_FORMAT,
    redeemed_pct,
    summary_text,
    tier_label,
    tier_number,
)

__all__ = [
    "DECIMAL_PATTERN",
    "HEADER_MARKER",
    "LEDGER_MIN_FIELDS",
    "STANDARD_BOUNDS",
    "STANDARD_LABELS",
    "SUMMARY_FORMAT",
    "TOTALS_MIN_FIELDS",
    "WHOLE_PATTERN",
    "field",
    "is_decimal",
    "is_header",
    "is_whole",
    "ledger_fields",
    "parse_decimal",
    "parse_whole",
    "redeemed_pct",
    "round_half_up",
    "round_half_up_or_null",
    "run_of",
    "strip_edges",
    "summary_text",
    "tier_label",
    "tier_number",
    "totals_fields",
]
