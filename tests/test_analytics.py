"""Distribution analytics against brute-force answers, stated error bounds and held-out data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierbook.plans import analytics
from tierbook.plans.exports import export_customer_totals


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_select_ranks_matches_sorting(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([0, 0, 0, -5, 10**12]) if rng.random() < 0.1 else rng.randint(-2000, 60000) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "a bigint")
    ranks = [1, 7, 300, 1500, 2999, 3000]
    got = analytics.select_ranks(df, "a", ranks, buckets=16)
    ordered = sorted(values)
    assert got == [ordered[k - 1] for k in ranks]


def test_nearest_rank_is_exact_integer_arithmetic():
    assert analytics.nearest_rank(10, 30) == 3
    assert analytics.nearest_rank(99, 100) == 99
    assert analytics.nearest_rank(10, 1) == 1
    assert analytics.nearest_rank(50, 3) == 2


def _exact_totals(spark, folder):
    return {r.customer_id: r.accumulated for r in export_customer_totals(spark, folder).collect()}


def test_point_percentiles_equal_nearest_rank(spark, sf001):
    totals = sorted(_exact_totals(spark, sf001).values())
    n = len(totals)
    got = {r.percentile: r.accumulated for r in analytics.point_percentiles(spark, sf001).collect()}
    for p in analytics.PERCENTS:
        assert got[p / 100.0] == totals[-(-p * n // 100) - 1]


def test_approx_percentiles_within_rank_error(spark, sf001):
    totals = sorted(_exact_totals(spark, sf001).values())
    n = len(totals)
    rows = sorted(analytics.approx_point_percentiles(spark, sf001).collect(), key=lambda r: r.percentile)
    assert [r.accumulated for r in rows] == sorted(r.accumulated for r in rows)
    for r in rows:
        assert r.accumulated in totals
        lo = totals.index(r.accumulated) + 1
        hi = len(totals) - totals[::-1].index(r.accumulated)
        target = r.percentile * n
        assert min(abs(k - target) for k in (lo, hi)) <= 0.01 * n + 1 or lo <= target <= hi


def test_heavy_customers_meet_their_bounds(spark, sf001):
    from tierbook import sources
    from tierbook.operators.ledger import rounded_ledger_lines

    weights = sources.activity_lines(spark, sf001).select("line").transform(rounded_ledger_lines).where(F.col("accumulated") > 0)
    exact = {r.customer_id: r.w for r in weights.groupBy("customer_id").agg(F.sum("accumulated").alias("w")).collect()}
    total = sum(exact.values())
    got = {r.customer_id: r.share for r in analytics.approx_heavy_customers(spark, sf001).collect()}
    for cid, w in exact.items():
        if w / total >= 0.001:
            assert cid in got
    for cid, share in got.items():
        assert exact[cid] / total >= 0.0009
        assert abs(share - exact[cid] / total) <= 0.0001


def test_heavy_customer_summary_is_bounded_with_many_keys(spark):
    """With more keys than counters per task, estimates stay within W / (counters + 1)."""
    rng = random.Random(7)
    rows = [(f"k{rng.randint(0, 5000)}", rng.randint(1, 20)) for _ in range(20000)] + [("hot", 5)] * 4000
    df = spark.createDataFrame(rows, "customer_id string, weight bigint").repartition(3)
    counters = 200
    out = df.mapInPandas(analytics._misra_gries(counters), "customer_id string, weight bigint")
    est = {r.customer_id: r.w for r in out.groupBy("customer_id").agg(F.sum("weight").alias("w")).collect()}
    exact: dict[str, int] = {}
    for k, w in rows:
        exact[k] = exact.get(k, 0) + w
    total = sum(exact.values())
    for k, w in exact.items():
        e = est.get(k, 0)
        assert e <= w
        assert w - e <= total / (counters + 1)
    assert "hot" in est


def _lloyd(values, start):
    v = np.asarray(values, dtype=float)
    c = np.asarray(start, dtype=float)
    prev = None
    while True:
        order = np.argsort(c, kind="stable")
        d = np.abs(v[:, None] - c[order][None, :])
        a = order[d.argmin(1)]
        if prev is not None and (a == prev).all():
            return c, a
        c = np.array([v[a == i].mean() if (a == i).any() else c[i] for i in range(len(c))])
        prev = a


def test_kmeans_matches_brute_force_lloyd(spark, sf001):
    totals = list(_exact_totals(spark, sf001).values())
    centres, assign = _lloyd(totals, analytics.KMEANS_START)
    got = analytics.kmeans_point_segments(spark, sf001).orderBy("segment").collect()
    order = np.argsort(centres)
    for seg, i in zip(got, order):
        members = np.asarray(totals)[assign == i]
        assert seg.centre == pytest.approx(centres[i])
        assert seg.customers == len(members)
        assert seg.min_accumulated == members.min() and seg.max_accumulated == members.max()


def test_kmeans_ties_go_to_the_lower_centre(spark):
    df = spark.createDataFrame([(0,), (10,), (5,)], "a bigint")
    result = analytics.kmeans_1d(df, "a", (0.0, 10.0))
    assert result[0][1] == 2 and result[1][1] == 1


def test_kmeans_splits_cells_of_large_values(spark):
    """Borders between centres fall among values that share their first digits."""
    rng = np.random.default_rng(11)
    values = np.r_[rng.integers(10**9, 10**9 + 60_000, 300), rng.integers(-(10**6), 10**6, 300), 10**9 + 5, 10**9 + 5]
    start = (1e9, 1e9 + 50_000.0, -5.0, 7e12)
    centres, assign = _lloyd(values.tolist(), start)
    result = analytics.kmeans_1d(spark.createDataFrame([(int(v),) for v in values], "a bigint"), "a", start)
    for i, (centre, count, low, high) in enumerate(result):
        members = values[assign == i]
        assert centre == pytest.approx(centres[i], rel=1e-12) and count == len(members)
        assert (low, high) == ((members.min(), members.max()) if len(members) else (None, None))


def test_forecast_covers_customers_without_recent_activity(spark):
    monthly = spark.createDataFrame([("now", 99, 120), ("long ago", 10, 500)], "customer_id string, m int, y bigint")
    rows = {r.customer_id: r for r in analytics.forecast_next_month(monthly, 100).collect()}
    assert rows["long ago"].forecast_accumulated == 0 and rows["long ago"].months == 0
    assert rows["now"].forecast_accumulated > 10 and rows["now"].months == 1


def test_forecast_beats_zero_on_held_out_month(spark, sf001):
    """On the feed's last month, held out, the forecast has a lower squared error than forecasting zero."""
    from tierbook import sources
    from tierbook.operators.feed import month_index

    feed = sources.flight_activity(spark, sf001)
    monthly = analytics.monthly_accumulated(feed)
    last = feed.select(F.max(month_index())).first()[0]
    forecast = analytics.forecast_next_month(monthly.where(F.col("m") < last), last)
    actual = monthly.where(F.col("m") == last).select("customer_id", F.col("y").alias("actual"))
    joined = forecast.join(actual, "customer_id", "full_outer").fillna(0.0, ["forecast_accumulated"]).fillna(0, ["actual"])
    rows = joined.select("forecast_accumulated", "actual").collect()
    sse_model = sum((r.forecast_accumulated - r.actual) ** 2 for r in rows)
    sse_zero = sum(r.actual**2 for r in rows)
    assert sse_model < sse_zero


def test_churn_model_scores_active_members(spark, sf001):
    from tierbook import sources

    scored = analytics.churn_propensity_model(spark, sf001)
    rows = scored.collect()
    active = sources.members(spark, sf001).where(F.col("cancelled_at").isNull()).count()
    assert len(rows) == active
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)


def test_churn_model_ranks_later_cancellations(spark, sf001):
    """A model of earlier months ranks those who cancel afterwards well above the others."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from tierbook import sources
    from tierbook.operators.feed import month_index

    feed, members = sources.flight_activity(spark, sf001), sources.members(spark, sf001)
    end = feed.select(F.max(month_index())).first()[0] + 1
    horizon = 12
    model = analytics.fit_churn_model(analytics.member_features(feed, members, end - 2 * horizon, horizon))
    later = analytics.member_features(feed, members, end - horizon, horizon)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(later))
    assert auc > 0.5


def test_churn_features_know_nothing_of_later_months(spark, sf001):
    from tierbook import sources

    feed, members = sources.flight_activity(spark, sf001), sources.members(spark, sf001)
    month = 2024 * 12
    known = analytics.member_features(feed, members, month).drop("label")
    later = "ingest_ts >= '2024-01-01' or activity_year >= 2024"
    spared = members.withColumn("cancelled_at", F.when(F.col("cancelled_at") < F.lit("2024-01-01").cast("timestamp_ntz"), F.col("cancelled_at")))
    assert sorted(known.collect()) == sorted(analytics.member_features(feed.where(f"not ({later})"), spared, month).drop("label").collect())


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    from tierbook import sources
    from tierbook.plans import feed

    exact = {
        (r.activity_year, r.activity_month): (r.n, r.rows)
        for r in sources.flight_activity(spark, sf001)
        .where(F.col("loyalty_number").isNotNull())
        .groupBy("activity_year", "activity_month")
        .agg(F.count_distinct("loyalty_number").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    got = feed.approx_distinct_customers_by_month(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, rows = exact[(r.activity_year, r.activity_month)]
        assert abs(r.customers - n) <= 0.05 * n
        assert r.rows == rows
