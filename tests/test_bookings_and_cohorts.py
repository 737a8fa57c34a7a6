"""Ageing, booking, cohort and matching reports against brute force and their own laws. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from tierbook import sources
from tierbook.plans import bookings, cohorts, feed, matching

FEED = "activity_id long, loyalty_number string, activity_year int, activity_month int, points_accumulated double, points_redeemed double, ingest_ts timestamp_ntz"


def delivery(activity_id, customer, month, earned, spent=0.0, arrived=None):
    """A delivery for a month counted from January 2022, by default arriving in that month."""
    arrived = month if arrived is None else arrived
    return activity_id, customer, 2022 + month // 12, month % 12 + 1, earned, spent, dt.datetime(2022 + int(arrived) // 12, int(arrived) % 12 + 1, 2 + int(arrived % 1 * 20))


def best_levels(series: list[float]) -> list[int]:
    """First months of later levels, by trying every set of cuts."""
    n = len(series)
    mean = sum(series) / n
    variance = sum((x - mean) ** 2 for x in series) / n
    found = []
    for count in range(n // 6):
        for cuts in combinations(range(6, n - 5), count):
            edges = [0, *cuts, n]
            if all(b - a >= 6 for a, b in zip(edges, edges[1:], strict=False)):
                parts = [series[a:b] for a, b in zip(edges, edges[1:], strict=False)]
                cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 2 * math.log(n) * variance * count
                found.append((round(cost, 6), count, cuts))
    return list(min(found)[2])


def test_earning_levels_equal_exhaustive_search(spark):
    rng, rows, series = random.Random(4), [], {}
    shapes = [[5] * 24, [0] * 8 + [90] * 16, [10] * 6 + [70] * 6 + [10] * 12, [1] * 11, [3] * 12, [0] * 12 + [8] * 12]
    shapes += [[rng.choice((0, 100, 100 * (m // 7))) for m in range(rng.randint(6, 24))] for _ in range(25)]
    for i, points in enumerate(shapes):
        first = 24 - len(points)
        points[0] = points[0] or 1
        series[str(i)] = first, points
        rows += [delivery(100 * i + m, str(i), first + m, float(p)) for m, p in enumerate(points) if p]
    rows.append(delivery(9000, None, 23, 1.0))
    rows.append(delivery(9001, "null points", 3, None))
    found = defaultdict(list)
    for r in bookings.build_earning_level_changes(spark.createDataFrame(rows, FEED)).collect():
        found[r.customer_id].append(((r.activity_year - 2022) * 12 + r.activity_month - 1, r.level_before, r.level_after))
    for customer, (first, points) in series.items():
        cuts = best_levels(points) if len(points) >= 12 else []
        edges = [0, *cuts, len(points)]
        means = [sum(points[a:b]) / (b - a) for a, b in zip(edges, edges[1:], strict=False)]
        assert sorted(found[customer]) == [(first + c, pytest.approx(means[k]), pytest.approx(means[k + 1])) for k, c in enumerate(cuts)], customer


def test_journal_adds_up_to_monthly_points(spark, odd):
    changes = defaultdict(lambda: [0, 0])
    for r in bookings.points_booking_journal(spark, odd).collect():
        changes[r.customer_id, r.activity_year, r.activity_month][0] += r.accumulated_change
        changes[r.customer_id, r.activity_year, r.activity_month][1] += r.redeemed_change
    monthly = {(r.customer_id, r.activity_year, r.activity_month): [r.accumulated, r.redeemed] for r in feed.monthly_customer_points(spark, odd).collect()}
    assert {k: v for k, v in changes.items() if any(v)} == {k: v for k, v in monthly.items() if any(v)}


def test_journal_books_corrections_as_differences(spark):
    rows = [
        delivery(1, "a", 0, 10.0),
        delivery(1, "a", 0, 10.0),
        delivery(1, "a", 0, 12.5, arrived=0.5),
        delivery(1, "a", 0, 4.0, arrived=2),
        delivery(1, "b", 1, 4.0, arrived=3),
        delivery(1, None, 1, 4.0, arrived=5),
        delivery(2, "a", 1, None, arrived=1),
    ]
    found = sorted(tuple(r) for r in bookings.build_booking_journal(spark.createDataFrame(rows, FEED)).collect())
    assert found == [("a", 2022, 1, 2022, 1, 13, 0), ("a", 2022, 1, 2022, 3, -9, 0), ("a", 2022, 1, 2022, 4, -4, 0), ("b", 2022, 2, 2022, 4, 4, 0), ("b", 2022, 2, 2022, 6, -4, 0)]


def test_cohorts_add_up_to_all_customers(spark, odd):
    rows = cohorts.retention_by_first_month(spark, odd).where("months_after = 0").collect()
    customers = sources.flight_activity(spark, odd).groupBy("activity_id").agg({"ingest_ts": "max"}).count() and len(
        {r.loyalty_number for r in feed.latest_versions(sources.flight_activity(spark, odd)).collect() if r.loyalty_number is not None}
    )
    assert sum(r.cohort_customers for r in rows) == customers and all(r.retention_pct == 100 for r in rows)


def test_month_overlap_is_within_its_error(spark, sf001):
    active = defaultdict(set)
    for r in sources.flight_activity(spark, sf001).where("loyalty_number is not null").select("activity_year", "activity_month", "loyalty_number").collect():
        active[r.activity_year, r.activity_month].add(r.loyalty_number)
    rows = cohorts.customers_kept_between_months(spark, sf001).collect()
    assert len(rows) == len(active) * (len(active) - 1) // 2
    for r in rows:
        a, b = active[r.from_year, r.from_month], active[r.to_year, r.to_month]
        assert (r.from_year, r.from_month) < (r.to_year, r.to_month)
        for estimate, exact in ((r.kept, a & b), (r.lost, a - b), (r.won, b - a)):
            assert estimate >= 0 and abs(estimate - len(exact)) <= 0.03 * len(a | b)


def test_large_months_are_estimated(spark):
    rows = spark.range(200_000).selectExpr("cast(id as string) loyalty_number", "2022 activity_year", "cast(if(id < 120000, 1, 2) as int) activity_month")
    both = rows.union(spark.range(60_000, 120_000).selectExpr("cast(id as string)", "2022", "2"))
    path = f"{cohorts.fresh_folder(spark, 'month-summaries')}"
    cohorts.write_month_summaries(both, path)
    (row,) = cohorts.compare_months(spark.read.parquet(path)).collect()
    assert all(abs(found - exact) <= 6000 for found, exact in ((row.kept, 60_000), (row.lost, 60_000), (row.won, 80_000)))


def test_padded_ids(spark):
    ids = spark.createDataFrame([(x,) for x in ("7", "007", " 7", "7 ", "0 07", "", "000", " ", "8", "08 ", "70", None, "007")], "id string")
    members = spark.createDataFrame([("7",), ("8",), ("0008",), ("00",)], "loyalty_number string")
    found = {r.customer_id: (r.matches, r.loyalty_number) for r in matching.match_ids(ids, members).collect()}
    seven, nobody = (1, "7"), (0, None)
    assert found == {"007": seven, " 7": seven, "7 ": seven, "0 07": seven, "": nobody, "000": nobody, " ": nobody, "08 ": (2, None), "70": nobody}


def test_repeated_files_equal_brute_force(spark):
    rng = random.Random(6)
    pool = [f"{i},2022,1,0,0,0,0,1,1,x" for i in range(60)]
    files = {f"f{i}": set(rng.sample(pool[: rng.choice((12, 30, 60))], rng.randint(1, 12))) for i in range(60)}
    files |= {"copy": set(files["f3"]), "whole": set(pool), "half": set(pool[:30])}
    rows = [(name, line) for name, lines in files.items() for line in [*lines, *list(lines)[:2], "Customer,header", "short,line"]]
    rows.append(("nothing kept", "Customer"))
    expected = {(a, b, len(x), len(x & y)) for a, x in files.items() for b, y in files.items() if a != b and 5 * len(x & y) >= 4 * len(x)}
    found = matching.build_repeated_files(spark.createDataFrame(rows, "file_name string, line string")).collect()
    assert {(r.file_name, r.repeated_file, r.lines, r.common_lines) for r in found} == expected and len(found) == len(expected)
