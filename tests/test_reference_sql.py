"""Each query agrees with its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from rowcompare import assert_same_rows, duck_rows, rows_of
from tierbook.plans import archive, bookings, cohorts, cube, exports, feed, matching, members, reconcile, stand_in

ALL_TABLES = ["activity_lines", "totals_lines", "flight_activity", "members", "tier_schemes", "orders"]

CASES = {
    "parse_ledger_lines": (exports.parse_ledger_lines, exports.PARSE_LEDGER_LINES_SQL),
    "rounded_ledger": (exports.rounded_ledger, exports.ROUNDED_LEDGER_SQL),
    "export_customer_totals": (exports.export_customer_totals, exports.CUSTOMER_TOTALS_SQL),
    "loyalty_segmentation": (exports.loyalty_segmentation, exports.LOYALTY_SEGMENTATION_SQL),
    "over_redemption_audit": (exports.over_redemption_audit, exports.OVER_REDEMPTION_AUDIT_SQL),
    "top_customers": (exports.top_customers, exports.TOP_CUSTOMERS_SQL),
    "points_histogram": (exports.points_histogram, exports.POINTS_HISTOGRAM_SQL),
    "duplicate_ledger_lines": (exports.duplicate_ledger_lines, exports.DUPLICATE_LEDGER_LINES_SQL),
    "file_reconciliation": (exports.file_reconciliation, exports.FILE_RECONCILIATION_SQL),
    "tier_summary_by_scheme": (exports.tier_summary_by_scheme, exports.TIER_SUMMARY_BY_SCHEME_SQL),
    "ledger_line_validation": (exports.ledger_line_validation, exports.LEDGER_LINE_VALIDATION_SQL),
    "customer_tiers": (exports.customer_tiers, exports.CUSTOMER_TIERS_SQL),
    "monthly_export_points": (exports.monthly_export_points, exports.MONTHLY_EXPORT_POINTS_SQL),
    "lines_without_headers": (exports.lines_without_headers, exports.LINES_WITHOUT_HEADERS_SQL),
    "lines_with_enough_fields": (exports.lines_with_enough_fields, exports.LINES_WITH_ENOUGH_FIELDS_SQL),
    "export_tier_totals": (exports.export_tier_totals, exports.EXPORT_TIER_TOTALS_SQL),
    "totals_lines_with_enough_fields": (archive.totals_lines_with_enough_fields, archive.TOTALS_LINES_WITH_ENOUGH_FIELDS_SQL),
    "parse_totals_lines": (archive.parse_totals_lines, archive.PARSE_TOTALS_LINES_SQL),
    "assign_tier": (archive.assign_tier, archive.ASSIGN_TIER_SQL),
    "tier_summary_from_totals": (archive.tier_summary_from_totals, archive.TIER_SUMMARY_FROM_TOTALS_SQL),
    "tier_summary_by_archive_run": (archive.tier_summary_by_archive_run, archive.TIER_SUMMARY_BY_ARCHIVE_RUN_SQL),
    "repeated_totals_ids": (archive.repeated_totals_ids, archive.REPEATED_TOTALS_IDS_SQL),
    "totals_line_validation": (archive.totals_line_validation, archive.TOTALS_LINE_VALIDATION_SQL),
    "customer_totals_from_feed": (feed.customer_totals_from_feed, feed.CUSTOMER_TOTALS_FROM_FEED_SQL),
    "loyalty_segmentation_from_feed": (feed.loyalty_segmentation_from_feed, feed.LOYALTY_SEGMENTATION_FROM_FEED_SQL),
    "monthly_customer_points": (feed.monthly_customer_points, feed.MONTHLY_CUSTOMER_POINTS_SQL),
    "yearly_tier_summary": (feed.yearly_tier_summary, feed.YEARLY_TIER_SUMMARY_SQL),
    "tier_migration": (feed.tier_migration, feed.TIER_MIGRATION_SQL),
    "cumulative_points_balance": (feed.cumulative_points_balance, feed.CUMULATIVE_POINTS_BALANCE_SQL),
    "rolling_status_tier": (feed.rolling_status_tier, feed.ROLLING_STATUS_TIER_SQL),
    "redemption_value_by_year": (feed.redemption_value_by_year, feed.REDEMPTION_VALUE_BY_YEAR_SQL),
    "redemption_rate_by_channel": (feed.redemption_rate_by_channel, feed.REDEMPTION_RATE_BY_CHANNEL_SQL),
    "points_liability_by_month": (feed.points_liability_by_month, feed.POINTS_LIABILITY_BY_MONTH_SQL),
    "late_activity_report": (feed.late_activity_report, feed.LATE_ACTIVITY_REPORT_SQL),
    "activity_after_cancellation": (members.activity_after_cancellation, members.ACTIVITY_AFTER_CANCELLATION_SQL),
    "cancelled_member_balances": (members.cancelled_member_balances, members.CANCELLED_MEMBER_BALANCES_SQL),
    "enrollment_cohort_summary": (members.enrollment_cohort_summary, members.ENROLLMENT_COHORT_SUMMARY_SQL),
    "inactive_members": (members.inactive_members, members.INACTIVE_MEMBERS_SQL),
    "member_points_profile": (members.member_points_profile, members.MEMBER_POINTS_PROFILE_SQL),
    "orphan_activity_report": (members.orphan_activity_report, members.ORPHAN_ACTIVITY_REPORT_SQL),
    "tier_summary_by_card_type": (members.tier_summary_by_card_type, members.TIER_SUMMARY_BY_CARD_TYPE_SQL),
    "tier_summary_by_country": (members.tier_summary_by_country, members.TIER_SUMMARY_BY_COUNTRY_SQL),
    "reconcile_exports_with_feed": (reconcile.reconcile_exports_with_feed, reconcile.RECONCILE_EXPORTS_WITH_FEED_SQL),
    "outstanding_points_by_earning_month": (bookings.outstanding_points_by_earning_month, bookings.OUTSTANDING_POINTS_BY_EARNING_MONTH_SQL),
    "points_booking_journal": (bookings.points_booking_journal, bookings.POINTS_BOOKING_JOURNAL_SQL),
    "retention_by_first_month": (cohorts.retention_by_first_month, cohorts.RETENTION_BY_FIRST_MONTH_SQL),
    "membership_survival_curve": (cohorts.membership_survival_curve, cohorts.MEMBERSHIP_SURVIVAL_CURVE_SQL),
    "promotion_effect": (cohorts.promotion_effect, cohorts.PROMOTION_EFFECT_SQL),
    "points_cube": (cube.points_cube, cube.POINTS_CUBE_SQL),
    "match_orphan_ids": (matching.match_orphan_ids, matching.MATCH_ORPHAN_IDS_SQL),
    "repeated_export_files": (matching.repeated_export_files, matching.REPEATED_EXPORT_FILES_SQL),
    "segmentation_on_orders_stand_in": (stand_in.segmentation_on_orders_stand_in, stand_in.SEGMENTATION_ON_ORDERS_STAND_IN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    query, sql = CASES[name]
    df = query(spark, sf001)
    cols, expected = duck_rows(sql, sf001, ALL_TABLES)
    assert df.columns == cols
    assert_same_rows(rows_of(df), expected)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The same agreement on the copy of the tables with nulls, repeated rows and repeated keys."""
    query, sql = CASES[name]
    df = query(spark, odd)
    cols, expected = duck_rows(sql, odd, ALL_TABLES)
    assert df.columns == cols
    assert_same_rows(rows_of(df), expected)
