"""Capped sessions against a plain sequential walk over each user's clicks."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedcraft.operators import sessions as S
from feedcraft.plans.clickstream import load_clicks


def walk(rows, gap, cap):
    """Expected: sort each user's clicks and start a session on a long gap or a full cap."""
    by_user = defaultdict(list)
    for user, ts in rows:
        if user is not None and ts is not None:
            by_user[user].append(ts)
    out = []
    for user, times in by_user.items():
        times.sort()
        start = last = None
        for t in times:
            secs = int(t.timestamp())
            if last is None:
                g, start = 0, secs
            else:
                g = secs - last
                if g >= gap or secs - start >= cap:
                    start = secs
            last = secs
            import datetime as dt
            text = dt.datetime.fromtimestamp(start, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.000") + "Z"
            sid = hashlib.md5((text + user).encode()).hexdigest()
            out.append((user, sid, t.replace(tzinfo=None), g if g <= gap else 0))
    return sorted(out)


@pytest.mark.parametrize("gap,cap", [(3600, 7200), (43200, 86400), (600, 900)])
def test_sessions_match_sequential_walk(spark, sf_small, gap, cap):
    clicks = load_clicks(spark, sf_small)
    raw = [(r.user_id, r.click_ts) for r in clicks.collect()]
    got = S.sessionize(clicks, gap, cap).where(F.col("session_id").isNotNull()).collect()
    assert sorted((r.user_id, r.session_id, r.click_ts, r.activity_time) for r in got) == walk(raw, gap, cap)
    assert S.sessionize(clicks, gap, cap).count() == clicks.count()


def test_cap_restarts_at_the_crossing_click(spark):
    # Made-up clicks every 3000 s: starts fall at 0, 9000 and 18000, not on 7200-s buckets.
    rows = [("u1", f"2023-01-01 {h:02d}:{m:02d}:00") for h, m in
            [(0, 0), (0, 50), (1, 40), (2, 30), (3, 20), (4, 10), (5, 0)]]
    clicks = S.parse_clicks(spark.createDataFrame(rows, "user_id string, click_ts string"))
    got = S.sessionize(clicks).orderBy("click_ts").collect()
    ids = [r.session_id for r in got]
    assert ids[0] == ids[1] == ids[2] and ids[3] == ids[4] == ids[5] and ids[6] not in ids[:6]
    assert [r.activity_time for r in got] == [0, 3000, 3000, 3000, 3000, 3000, 3000]


def test_gap_boundaries_and_invalid_rows(spark):
    # Made-up clicks: gaps of 3599, 3600 and 3601 s for three users, plus unusable rows.
    rows = [("a", "2023-01-01 00:00:00"), ("a", "2023-01-01 00:59:59"),
            ("b", "2023-01-01 00:00:00"), ("b", "2023-01-01 01:00:00"),
            ("c", "2023-01-01 00:00:00"), ("c", "2023-01-01 01:00:01"),
            (None, "2023-01-01 00:00:00"), ("d", "2023/01/01 00:00:00"), ("a", "2023-01-01 00:59:59")]
    clicks = S.parse_clicks(spark.createDataFrame(rows, "user_id string, click_ts string"))
    out = S.sessionize(clicks).collect()
    assert len(out) == len(rows)
    by = defaultdict(list)
    for r in out:
        by[r.user_id].append(r)
    a = sorted(by["a"], key=lambda r: r.click_ts)
    assert len({r.session_id for r in a}) == 1 and sorted(r.activity_time for r in a) == [0, 0, 3599]
    assert len({r.session_id for r in by["b"]}) == 2 and sorted(r.activity_time for r in by["b"]) == [0, 3600]
    assert len({r.session_id for r in by["c"]}) == 2 and sorted(r.activity_time for r in by["c"]) == [0, 0]
    assert all(r.session_id is None and r.activity_time is None for r in by[None] + by["d"])


@pytest.mark.parametrize("cap", [900, 7200, 100_000, 300_000])
def test_users_who_never_pause(spark, cap):
    # Made-up clicks over nine days without a pause: one user at irregular times, one every 50 seconds.
    rng = random.Random(cap)
    times = {"u1": [], "u2": list(range(0, 9 * 86_400, 50))}
    at = 0
    while at < 9 * 86_400:
        times["u1"].append(at)
        at += rng.choice([0, 1, 7, 300, 1700, 3599])
    rows = [(user, at + 1_700_000_000) for user, some in times.items() for at in some]
    clicks = spark.createDataFrame(rows, "user_id string, at long").select("user_id", F.timestamp_seconds("at").alias("click_ts"))
    got = S.sessionize(clicks, 3600, cap).collect()
    want = walk([(r.user_id, r.click_ts) for r in clicks.collect()], 3600, cap)
    assert sorted((r.user_id, r.session_id, r.click_ts, r.activity_time) for r in got) == want


def test_session_id_format(spark):
    clicks = S.parse_clicks(spark.createDataFrame([("u1", "2023-01-01 11:00:00")], "user_id string, click_ts string"))
    (row,) = S.sessionize(clicks).collect()
    assert row.session_id == hashlib.md5(b"2023-01-01T11:00:00.000Zu1").hexdigest()
