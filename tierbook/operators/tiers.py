"""Tier assignment and tier summaries (counts, sums and redemption percentage)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.functions.tiers import STANDARD_BOUNDS, STANDARD_LABELS, redeemed_pct, summary_text, tier_label, tier_number


def assign_tier(
    totals: DataFrame,
    column: str = "accumulated",
    bounds: Sequence[int] = STANDARD_BOUNDS,
    labels: Sequence[str] = STANDARD_LABELS,
    out: str = "tier",
) -> DataFrame:
    """Add the tier label of each row by its accumulated points (inclusive upper bounds)."""
    return totals.withColumn(out, tier_label(F.col(column), bounds, labels))


def assign_tier_number(
    totals: DataFrame, column: str = "accumulated", bounds: Sequence[int] = STANDARD_BOUNDS, out: str = "tier"
) -> DataFrame:
    """Add the 1-based tier number of each row by its accumulated points."""
    return totals.withColumn(out, tier_number(F.col(column), bounds))


def tier_totals(tiered: DataFrame, by: Sequence[str] = ("tier",)) -> DataFrame:
    """Per group: customer_count (rows, not distinct ids), accumulated and redeemed sums."""
    return tiered.groupBy(*by).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("accumulated").cast("bigint").alias("accumulated"),
        F.sum("redeemed").cast("bigint").alias("redeemed"),
    )


def with_redemption_rate(summary: DataFrame) -> DataFrame:
    """Add redeemed_pct = 100 x redeemed / accumulated (0.0 unless accumulated > 0)."""
    return summary.withColumn("redeemed_pct", redeemed_pct(F.col("accumulated"), F.col("redeemed")))


def redemption_rate(tier_sums: DataFrame) -> DataFrame:
    """Tier sums to the tier summary: adds redeemed_pct (the name used in the job's description)."""
    return with_redemption_rate(tier_sums)


def tier_summary(
    totals: DataFrame,
    by: Sequence[str] = (),
    bounds: Sequence[int] = STANDARD_BOUNDS,
    labels: Sequence[str] = STANDARD_LABELS,
) -> DataFrame:
    """Customer totals to one row per (group, non-empty tier) with the redemption rate.

    Columns: *by, tier, customer_count, accumulated, redeemed, redeemed_pct. There
    are at most a handful of tiers, so the aggregation shuffles only one partial
    row per tier and task.
    """
    return (
        totals.transform(assign_tier, "accumulated", bounds, labels)
        .transform(tier_totals, (*by, "tier"))
        .transform(with_redemption_rate)
    )


def format_tier_report(summary: DataFrame) -> DataFrame:
    """Tier summary to report rows: tier, summary text with two-decimal percentage."""
    return summary.select(
        "tier", summary_text(F.col("customer_count"), F.col("accumulated"), F.col("redeemed_pct")).alias("summary")
    )


def scheme_list(schemes: DataFrame) -> DataFrame:
    """A tier-scheme table as one row: an array of schemes, each with its tiers sorted by rank.

    Of repeated rows for one scheme and rank the smallest bound counts, an open one first.
    """
    tiers = schemes.groupBy("scheme_id", "tier_rank").agg(F.min(F.struct("upper_bound", "tier_label")).alias("t"))
    tier = F.struct("tier_rank", "t.upper_bound", "t.tier_label")
    by_scheme = tiers.groupBy("scheme_id").agg(F.sort_array(F.collect_list(tier)).alias("tiers"))
    return by_scheme.agg(F.collect_list(F.struct("scheme_id", "tiers")).alias("schemes"))


def tier_summary_by_scheme(totals: DataFrame, schemes: DataFrame) -> DataFrame:
    """Tier summary of customer totals under every scheme, in one pass over the totals.

    `schemes` has scheme_id, tier_rank, upper_bound and tier_label, in any number
    of rows. Spark reads it first, as one array value, so the totals are read once
    whatever the number of schemes.
    A customer falls in the lowest-ranked tier whose upper bound is at least its
    accumulated total; a NULL bound takes everything left. A customer above every
    non-NULL bound of a scheme without a NULL bound gets no tier in that scheme.
    """
    acc = F.col("accumulated")

    def placed(scheme: Column) -> Column:
        fitting = F.filter(scheme["tiers"], lambda t: t["upper_bound"].isNull() | (acc <= t["upper_bound"]))
        return F.struct(scheme["scheme_id"].alias("scheme_id"), F.get(fitting, F.lit(0)).alias("tier"))

    entries = totals.withColumn("schemes", scheme_list(schemes).scalar())
    entries = entries.select(F.explode(F.transform("schemes", placed)).alias("e"), "accumulated", "redeemed")
    keys = [F.col("e.scheme_id").cast("int").alias("scheme_id"), F.col("e.tier.tier_rank").cast("int").alias("tier_rank"), "e.tier.tier_label"]
    return (
        entries.where("e.tier is not null")
        .select(*keys, "accumulated", "redeemed")
        .transform(tier_totals, ("scheme_id", "tier_rank", "tier_label"))
        .transform(with_redemption_rate)
    )
