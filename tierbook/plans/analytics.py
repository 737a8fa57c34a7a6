"""Distribution analytics of customer totals: percentiles, heavy customers, k-means segments,
a churn model and a next-month forecast.

Iterative methods (exact percentile selection, k-means) run one distributed
aggregation per round and bring only a fixed number of rows to the driver per
round (bucket counts or per-segment sums), never the data itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tierbook import sources
from tierbook.functions.numbers import strip_edges
from tierbook.operators.feed import current_counted, month_index
from tierbook.operators.ledger import rounded_ledger_lines
from tierbook.plans.exports import LEDGER_CTES_SQL, export_customer_totals

# Percentiles reported by the percentile queries, as whole hundredths so the
# nearest rank ceil(p x N) is computed in exact integer arithmetic.
PERCENTS = (10, 25, 50, 75, 90, 99)

_PERCENTILE_SCHEMA = StructType([StructField("percentile", DoubleType()), StructField("accumulated", LongType())])


def nearest_rank(percent: int, n: int) -> int:
    """1-based nearest rank ceil(percent / 100 x n), at least 1."""
    return max(1, -(-percent * n // 100))


def select_ranks(
    values: DataFrame, column: str, ranks: Sequence[int], buckets: int = 4096, bounds: tuple[int, int] | None = None
) -> list[int]:
    """Exact k-th smallest values of an integer column for several ranks, by distributed radix selection.

    Each round counts the values of every still-open target in `buckets` equal
    ranges of its current bracket (one aggregation for all targets, at most
    len(ranks) x buckets rows to the driver) and narrows each bracket to the
    range holding its rank. A 64-bit range closes in at most six rounds.
    """
    v = F.col(column)
    if bounds is None:
        row = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
        if row.lo is None:
            return []
        bounds = (int(row.lo), int(row.hi))
    state = [[bounds[0], bounds[1], int(k)] for k in ranks]  # bracket [lo, hi] and rank within it
    while any(lo < hi for lo, hi, _ in state):
        open_targets = [(i, lo, hi, -(-(hi - lo + 1) // buckets)) for i, (lo, hi, _) in enumerate(state) if lo < hi]
        entries = [
            F.when((v >= F.lit(lo)) & (v <= F.lit(hi)), F.struct(F.lit(i).alias("t"), F.floor((v - F.lit(lo)) / F.lit(width)).alias("b")))
            for i, lo, hi, width in open_targets
        ]
        counts = (
            values.select(F.explode(F.array(*entries)).alias("e"))
            .where(F.col("e").isNotNull())
            .groupBy("e.t", "e.b")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        per_target: dict[int, dict[int, int]] = {}
        for row in counts:
            per_target.setdefault(row.t, {})[int(row.b)] = int(row.n)
        for i, lo, hi, width in open_targets:
            k = state[i][2]
            seen = 0
            for b in sorted(per_target.get(i, {})):
                n = per_target[i][b]
                if seen + n >= k:
                    new_lo = lo + b * width
                    state[i] = [new_lo, min(hi, new_lo + width - 1), k - seen]
                    break
                seen += n
    return [lo for lo, _, _ in state]


def point_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank percentiles of customers' accumulated totals in the raw exports."""
    totals = export_customer_totals(spark, folder).select("accumulated").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row = totals.agg(F.count(F.lit(1)).alias("n"), F.min("accumulated").alias("lo"), F.max("accumulated").alias("hi")).first()
        n = int(row.n)
        if n == 0:
            return spark.createDataFrame([], _PERCENTILE_SCHEMA)
        ranks = [nearest_rank(p, n) for p in PERCENTS]
        values = select_ranks(totals, "accumulated", ranks, bounds=(int(row.lo), int(row.hi)))
    finally:
        totals.unpersist()
    return spark.createDataFrame([(p / 100.0, int(x)) for p, x in zip(PERCENTS, values)], _PERCENTILE_SCHEMA)


def approx_point_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of customers' accumulated totals (rank error about N / accuracy).

    `percentile_approx` keeps a fixed-size quantile summary per task and merges
    them, so memory does not grow with the number of customers.
    """
    totals = export_customer_totals(spark, folder)
    fractions = F.array(*[F.lit(p / 100.0) for p in PERCENTS])
    q = totals.agg(F.percentile_approx("accumulated", fractions, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "accumulated")).select(
        F.element_at(fractions, F.col("i") + 1).alias("percentile"), F.col("accumulated").cast("bigint").alias("accumulated")
    )


def _misra_gries(counters: int):
    """Per-partition weighted Misra-Gries summary with at most `counters` entries.

    Only positive weights count. Weights are pre-summed per Arrow batch, merged
    into the running summary, and
    whenever more than `counters` keys remain the (counters+1)-th largest count is
    subtracted from all and non-positive keys dropped. Every estimate is an
    underestimate by at most (weight seen) / (counters + 1).
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            pdf = pdf[pdf["weight"] > 0]
            if pdf.empty:
                continue
            batch = pdf.groupby("customer_id", sort=False)["weight"].sum()
            summary = summary.add(batch, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        if len(summary):
            yield pd.DataFrame({"customer_id": summary.index.astype(object), "weight": summary.values.astype("int64")})

    return summarise


def approx_heavy_customers(
    spark: SparkSession, folder: str, report_share: float = 0.00095, counters: int = 20_000
) -> DataFrame:
    """Customers holding a large share of all positive accumulated weight, found with bounded memory.

    Each task keeps a Misra-Gries summary of `counters` keys; the summaries are
    merged by a shuffle on the customer id. With total positive weight W the
    estimate of each customer is at most W / (counters + 1) below its true
    weight, so reporting estimates at or above `report_share` x W finds every
    customer of share >= report_share + 1/(counters+1) and none below
    report_share, each share within 1/(counters+1).
    """
    rounded = sources.activity_lines(spark, folder).select("line").transform(rounded_ledger_lines)
    # Positivity is applied inside the summary and the total rather than as a
    # filter: a filter on the parsed weight would be pushed below the parsing
    # projection and repeat the whole parse inside the predicate.
    weights = rounded.select("customer_id", F.col("accumulated").alias("weight"))
    total = weights.select(F.sum(F.when(F.col("weight") > 0, F.col("weight")))).scalar()
    summary_schema = StructType([StructField("customer_id", StringType()), StructField("weight", LongType())])
    summaries = weights.mapInPandas(_misra_gries(counters), summary_schema)
    merged = summaries.groupBy("customer_id").agg(F.sum("weight").alias("estimate"))
    return merged.where(F.col("estimate") >= F.lit(report_share) * total).select(
        "customer_id", (F.col("estimate") / total).cast("double").alias("share")
    )


# Start centres of the one-dimensional k-means over accumulated totals.
KMEANS_START = (1000.0, 6000.0, 15000.0)

_SEGMENT_SCHEMA = StructType(
    [
        StructField("segment", IntegerType()),
        StructField("centre", DoubleType()),
        StructField("customers", LongType()),
        StructField("min_accumulated", LongType()),
        StructField("max_accumulated", LongType()),
    ]
)


def _nearest(values: np.ndarray, centres: Sequence[float]) -> np.ndarray:
    """Index of the nearest centre for each value; ties go to the centre with the lower value."""
    order = np.argsort(centres, kind="stable")
    return order[np.abs(values[:, None] - np.asarray(centres, float)[order]).argmin(axis=1)]


def kmeans_1d(values: DataFrame, column: str, start: Sequence[float]) -> list[tuple[float, int, int | None, int | None]]:
    """Lloyd's k-means on one integer column; returns (centre, members, min, max) per centre, in start order.

    Values that agree in their first 14 binary digits form a cell, so there are at
    most some hundred thousand cells, whatever the number of customers. Their
    counts, sums and ranges are all that the rounds need, except where the border
    between two centres cuts a cell: its single values are then fetched. Stops when
    no assignment changes between two rounds.
    """
    unit = F.expr("cast(pow(2, greatest(floor(log2(abs(v) + 1)) - 13, 0)) as bigint)")
    hist = values.groupBy(F.col(column).cast("bigint").alias("v")).agg(F.count(F.lit(1)).alias("n")).where("v is not null")
    hist = hist.withColumn("unit", unit).withColumn("head", F.expr("v div unit")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        grouped = hist.groupBy("unit", "head").agg(F.sum("n"), F.sum(F.col("v") * F.col("n")), F.min("v"), F.max("v"))
        cells = np.array([column.to_numpy() for column in grouped.toArrow().columns], np.int64).reshape(6, -1)
        centres, previous = list(start), None
        while True:
            cut = _nearest(cells[4], centres) != _nearest(cells[5], centres)
            if cut.any():  # at most one cell for each border
                wanted = F.lit(False)
                for cell in cells[:2, cut].T.tolist():
                    wanted |= (F.col("unit") == cell[0]) & (F.col("head") == cell[1])
                single = hist.where(wanted).select("unit", "head", "n", F.col("v") * F.col("n"), F.col("v").alias("low"), F.col("v").alias("high")).toArrow()
                cells = np.c_[cells[:, ~cut], np.array([column.to_numpy() for column in single.columns], np.int64)]
            segment = _nearest(cells[4], centres)
            if previous is not None and (segment == _nearest(cells[4], previous)).all():
                break
            previous = centres
            centres = [cells[3, segment == i].sum() / cells[2, segment == i].sum() if (segment == i).any() else centre for i, centre in enumerate(centres)]
        members = [cells[:, segment == i] for i in range(len(centres))]
        return [(c, int(m[2].sum()), int(m[4].min()), int(m[5].max())) if m.size else (c, 0, None, None) for c, m in zip(centres, members, strict=True)]
    finally:
        hist.unpersist()


def kmeans_point_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Three customer segments by accumulated totals from one-dimensional k-means (start 1000, 6000, 15000)."""
    result = kmeans_1d(export_customer_totals(spark, folder), "accumulated", KMEANS_START)
    ordered = sorted(result, key=lambda r: r[0])
    rows = [(i + 1, float(c), int(n), lo, hi) for i, (c, n, lo, hi) in enumerate(ordered)]
    return spark.createDataFrame(rows, _SEGMENT_SCHEMA)


def monthly_accumulated(feed: DataFrame) -> DataFrame:
    """Rounded accumulated points per customer and month index from the current feed rows."""
    return (
        feed.transform(current_counted)
        .groupBy("customer_id", month_index().alias("m"))
        .agg(F.sum("accumulated").alias("y"))
    )


# Weight of the least-squares trend in the forecast. Chosen on held-out months
# (the last six months of the feed, each forecast from the months before it):
# half the trend gave the lowest squared error, against the plain mean and the full trend.
TREND_WEIGHT = 0.5


def forecast_next_month(monthly: DataFrame, target: int, window: int = 12, trend_weight: float = TREND_WEIGHT) -> DataFrame:
    """Per customer with any earlier month, forecast accumulated points for month index `target` from the `window` months before it.

    Months without activity count as zero. The forecast is the window mean plus
    `trend_weight` times the least-squares trend extrapolated to the target
    month, floored at zero. Only sums per customer are needed (no month
    densification): with x = 0..window-1 the sums of x and x^2 are constants.
    """
    first = target - window
    recent = F.col("m") >= first
    points = F.when(recent, F.col("y")).otherwise(0)
    agg = monthly.where(F.col("m") < target).groupBy("customer_id").agg(
        F.sum(points).cast("double").alias("sy"),
        F.sum((F.col("m") - F.lit(first)) * points).cast("double").alias("sxy"),
        F.count(F.when(recent, 1)).alias("months"),
    )
    n = float(window)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    mean = F.col("sy") / F.lit(n)
    trend_at_target = slope * F.lit(n - (n - 1) / 2)
    forecast = F.greatest(F.lit(0.0), mean + F.lit(trend_weight) * trend_at_target)
    return agg.select("customer_id", forecast.alias("forecast_accumulated"), "months", mean.alias("window_mean"), slope.alias("trend"))


def next_month_points_forecast(spark: SparkSession, folder: str, window: int = 12, trend_weight: float = TREND_WEIGHT) -> DataFrame:
    """Forecast of each customer's accumulated points for the month after the feed's last month.

    The forecast is the mean of the trailing `window` months plus a damped
    least-squares trend, an estimate of expected points suited to summing into
    programme totals. Customers without activity in these months are expected to
    earn nothing.
    """
    feed = sources.flight_activity(spark, folder)
    monthly = monthly_accumulated(feed)
    last = feed.select(F.max(month_index())).first()[0]
    target = last + 1
    out = forecast_next_month(monthly, target, window, trend_weight)
    return out.select(
        "customer_id",
        F.lit(target // 12).cast("int").alias("forecast_year"),
        F.lit(target % 12 + 1).cast("int").alias("forecast_month"),
        "forecast_accumulated",
        F.col("months").cast("bigint").alias("active_months"),
        "trend",
    )


#: Months after the reference month in which a cancellation counts as churn.
CHURN_HORIZON = 6


def member_features(feed: DataFrame, members: DataFrame, month: int, horizon: int = CHURN_HORIZON) -> DataFrame:
    """Per member enrolled and not cancelled when `month` begins: features known by then, and the churn label.

    `month` counts from year 0 (see `month_index`). Deliveries and activity from that
    month on are left out for everyone alike; the label is 1 for a cancellation
    within the following `horizon` months. The feed is summed per customer and
    month before it meets the members.
    """

    def begin(of: int):
        return F.lit(f"{of // 12:04d}-{of % 12 + 1:02d}-01 00:00:00").cast("timestamp_ntz")

    known = feed.where(F.col("ingest_ts") < begin(month)).transform(current_counted).where(month_index() < month)
    monthly = known.groupBy("loyalty_number", month_index().alias("m")).agg(F.sum("accumulated").alias("a"), F.sum("redeemed").alias("r"))
    recent = F.when(F.col("m") >= month - 6, F.col("a"))
    per_member = monthly.groupBy("loyalty_number").agg(
        F.sum("a").alias("a"), F.sum("r").alias("r"), F.sum(recent).alias("recent"), F.count(F.lit(1)).alias("n"), F.max("m").alias("last_m")
    )
    present = members.where((F.col("enrolled_at") < begin(month)) & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") >= begin(month))))

    def log_points(name: str):
        return F.log1p(F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0)).cast("double"))

    return present.join(per_member, "loyalty_number", "left").select(
        "loyalty_number",
        F.coalesce(F.col("cancelled_at") < begin(month + horizon), F.lit(False)).cast("double").alias("label"),
        log_points("a").alias("log_accumulated"),
        log_points("r").alias("log_redeemed"),
        log_points("recent").alias("log_recent"),
        F.coalesce("n", F.lit(0)).cast("double").alias("active_months"),
        F.coalesce((F.lit(month - 1) - F.col("last_m")).cast("double"), F.lit(120.0)).alias("months_since_active"),
        (F.lit(month) - (F.year("enrolled_at") * 12 + F.month("enrolled_at") - 1)).cast("double").alias("tenure_months"),
        (F.col("enrollment_type") == "Promotion").cast("double").alias("promotion"),
        F.coalesce(F.lower(strip_edges(F.col("card_type"))).isin("gold", "platinum").cast("double"), F.lit(0.0)).alias("premium_card"),
    )


CHURN_FEATURES = (
    "log_accumulated",
    "log_redeemed",
    "log_recent",
    "active_months",
    "months_since_active",
    "tenure_months",
    "promotion",
    "premium_card",
)


def fit_churn_model(features: DataFrame):
    """Logistic regression of the churn label on the member features (distributed L-BFGS)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    assembler = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr]).fit(features)


def churn_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores how likely each active member is to cancel in the months after the feed's last one.

    The model learns from the members and activity known CHURN_HORIZON months
    before the end, and from who cancelled since then.
    """
    from pyspark.ml.functions import vector_to_array

    feed, members = sources.flight_activity(spark, folder), sources.members(spark, folder)
    end = (feed.select(F.max(month_index())).first()[0] or 0) + 1
    # Kept while the optimizer passes over the features.
    cached = member_features(feed, members, end - CHURN_HORIZON).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_churn_model(cached)
    finally:
        cached.unpersist()
    active = members.where(F.col("cancelled_at").isNull())
    scored = model.transform(member_features(feed, active, end))
    return scored.select(
        "loyalty_number",
        vector_to_array("probability")[1].alias("churn_probability"),
        *[F.col(c) for c in CHURN_FEATURES],
    )


# Reference SQL (DuckDB) over the view `activity_lines`: nearest-rank percentiles of customer totals.
POINT_PERCENTILES_SQL = f"""
WITH {LEDGER_CTES_SQL}, ranked AS (
  SELECT accumulated, row_number() OVER (ORDER BY accumulated) AS pos, count(*) OVER () AS n FROM totals
), ps AS (
  SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9, 0.99]) AS p, unnest([10, 25, 50, 75, 90, 99]) AS pct100
)
SELECT CAST(ps.p AS DOUBLE) AS percentile, ranked.accumulated
FROM ps JOIN ranked ON ranked.pos = greatest(1, (ps.pct100 * ranked.n + 99) // 100)
"""
