"""Change feeds, demand levels, document structures and returning users, compared with plain computations."""

import json
import random
from collections import Counter
from itertools import combinations
from math import log
from statistics import median

from pyspark.sql import functions as F

from feedcraft.operators.changes import apply_changes, change_feed, same_rows
from feedcraft.plans import clickstream, levels


def test_change_feed_leads_from_one_version_to_the_other(spark):
    rng = random.Random(1)
    version = lambda: [(k, rng.choice([None, 1, 2]), rng.choice([None, "x"])) for k in rng.sample(range(40), 30)]
    old, new = (spark.createDataFrame(version(), "k int, a int, b string") for _ in range(2))
    feed = change_feed(old, new, ["k"], ["a", "b"])
    before, after = ({r.k: (r.a, r.b) for r in rows.collect()} for rows in (old, new))
    want = {(k, "insert" if k not in before else "delete" if k not in after else "update", *after.get(k, before.get(k)))
            for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    assert {tuple(r) for r in feed.collect()} == want
    once = apply_changes(old, feed, ["k"])
    assert same_rows(once, new) and same_rows(apply_changes(once, feed, ["k"]), new)
    assert change_feed(new, new, ["k"], ["a", "b"]).isEmpty()


def plain_periods(values, shortest):
    """The best of all ways to cut a series."""
    n, ways = len(values), []
    penalty = 2 * log(n) * sum(abs(a - b) for a, b in zip(values, values[1:])) / max(1, n - 1)
    for count in range(max(1, n // shortest)):
        for cuts in combinations(range(1, n), count):
            starts = [0, *cuts]
            parts = [values[a:b] for a, b in zip(starts, [*cuts, n])]
            if count == 0 or min(map(len, parts)) >= shortest:
                cost = sum(sum(abs(v - median(part)) for v in part) for part in parts)
                ways.append((cost + count * penalty, count, starts))
    return min(ways)[2]


def test_periods_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(300):
        values = [max(0, rng.choice([0, 0, 1, 5]) + 9 * (i > 7) * rng.choice([0, 1, 1])) for i in range(rng.randrange(1, 15))]
        assert levels.periods(values, 3) == plain_periods(values, 3), values


def test_planted_level_shifts_are_found(spark):
    days = [(vendor, day) for vendor, shift in (("a", 60), (None, None), ("c", 200)) for day in range(300)
            for _ in range(4 + (shift is not None and day >= shift) * 9 + day % 2)]
    trips = spark.createDataFrame(days, "vendor_id string, day int").select("vendor_id", F.expr("date_add(date'2023-01-01', day)").alias("trip_date"))
    got = {(r.vendor_id, (r.first_day - r.first_day.replace(month=1, day=1)).days, r.trips_per_day) for r in levels.demand_levels(trips).collect()}
    assert {(v, d) for v, d, _ in got} == {("a", 0), ("a", 60), (None, 0), ("c", 0), ("c", 200)}


def test_returning_users_are_near_the_exact_numbers(spark, tmp_path):
    rng = random.Random(4)
    clicks = [(f"u{rng.randrange(30_000)}", f"2023-{month:02d}-{day:02d} 10:00:00") for month in (1, 2, 4) for day in range(1, 29) for _ in range(800)]
    rows = spark.createDataFrame([*clicks, (None, "2023-05-01 10:00:00")], "user_id string, ts string").select("user_id", F.to_timestamp("ts").alias("click_ts"))
    clickstream.store_daily_users(rows, str(tmp_path / "days"))
    got = {r.month.month: (r.active_users, r.returning_users) for r in clickstream.returning_users(spark.read.parquet(str(tmp_path / "days"))).collect()}
    users = {month: {u for u, ts in clicks if ts[5:7] == f"{month:02d}"} for month in range(5)}
    assert got.keys() == {1, 2, 4}
    for month, (active, returning) in got.items():
        known, before = users[month], users[month - 1]
        assert abs(active - len(known)) <= 0.05 * len(known) and abs(returning - len(known & before)) <= 0.05 * len(known | before)
        assert before or returning == 0
