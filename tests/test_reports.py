"""Reports without a statement in SQL, worked out again in plain Python over the same tables."""

import datetime as dt
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedcraft.plans import clickstream, demand, feeds, fleet, people


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_activity_reports_add_up_stored_sessions(spark, folder):
    sessions = [r for r in clickstream.clickstream_sessions(spark, folder).collect() if r.session_id]
    daily, monthly, single = Counter(), Counter(), defaultdict(list)
    for r in sessions:
        daily[r.user_id, r.click_ts.year, r.click_ts.month, r.click_ts.day] += r.activity_time
        monthly[r.user_id, r.click_ts.year, r.click_ts.month] += r.activity_time
        single[r.user_id, r.session_id].append((r.click_ts, r.activity_time))
    assert {tuple(r)[:-1]: r.activity_time for r in clickstream.active_time_daily(spark, folder).collect()} == daily
    assert {tuple(r)[:-1]: r.activity_time for r in clickstream.active_time_monthly(spark, folder).collect()} == monthly
    got = {tuple(r)[:2]: tuple(r)[2:] for r in clickstream.session_summary_query(spark, folder).collect()}
    assert got == {k: (min(v)[0], max(v)[0], len(v), sum(t for _, t in v)) for k, v in single.items()}
    top = set()
    for user, yr, mm in monthly:
        above = {t for (_, y, m), t in monthly.items() if (y, m) == (yr, mm) and t > monthly[user, yr, mm]}
        if len(above) < 10:
            top.add((yr, mm, user, monthly[user, yr, mm], len(above) + 1))
    assert {tuple(r) for r in clickstream.top_users_by_activity(spark, folder).collect()} == top


def test_people_have_one_row_per_name_and_birth_date(spark):
    # Made-up people, some of them with impossible dates.
    rows = [("A", "1", "2", "19"), ("A", "01", "02", "2019"), ("A", "1", "2", "20"), ("B", "31", "2", "99"), ("B", None, "1", "5"), (None, "3", "4", "100")]
    got = people.clean_birth_records(spark.createDataFrame(rows, "name string, day string, month string, year string")).collect()
    assert [(r.name, r.dob) for r in got] == [
        ("A", dt.date(2019, 2, 1)), ("A", dt.date(1920, 2, 1)), (None, dt.date(100, 4, 3)), ("B", None)
    ]
    assert len({r.id for r in got}) == 4


def test_distance_quantiles_are_near_the_exact_ones(spark, folder):
    by_hour = defaultdict(list)
    for r in feeds.trip_quality(spark, folder).select("trip_hour", "trip_distance").dropna().collect():
        by_hour[r.trip_hour].append(r.trip_distance)
    got = demand.trip_distance_quantiles_query(spark, folder).collect()
    assert {r[0] for r in got} == set(by_hour)
    for hour, median, high in [tuple(r)[:3] for r in got]:
        share = lambda x: (np.mean(np.array(by_hour[hour]) < x), np.mean(np.array(by_hour[hour]) <= x))
        for value, wanted in ((median, 0.5), (high, 0.9)):
            below, upto = share(value)
            assert below - 0.02 <= wanted <= upto + 0.02


def test_fares_are_learned_from_earlier_trips(spark, data_root):
    trips = feeds.trip_quality(spark, os.path.join(data_root, "sf0.01"))
    got = fleet.fare_estimate(trips).collect()
    past = trips.where(F.col("trip_date") < fleet.FARES_KNOWN_BEFORE).select("fare_amount").dropna().toPandas()["fare_amount"]
    fare, estimate = (np.array([r[c] for r in got]) for c in ("fare_amount", "estimated_fare"))
    assert len(got) and (estimate >= 0).all()
    assert np.abs(estimate - fare).mean() <= np.abs(past.median() - fare).mean() / 2


def test_regression_equals_a_direct_fit(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    days = demand.daily_trip_weather_query(spark, folder).select("trips", *demand.REGRESSORS).dropna().collect()
    values = np.array([[float(v) for v in day] for day in days])
    want, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(days)), values[:, 1:]]), values[:, 0], rcond=None)
    got = {r.term: r.coefficient for r in demand.weather_demand_regression_query(spark, folder).collect()}
    assert got == pytest.approx(dict(zip(["intercept", *demand.REGRESSORS], want)), rel=1e-6, abs=1e-6)
