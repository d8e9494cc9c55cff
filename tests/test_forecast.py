"""The demand forecast on made-up history and on a held-out week."""

import datetime as dt
import os

import pytest

from feedcraft.plans import forecast
from feedcraft.plans import trips as TR

HISTORY, WET = "trip_date date, trip_hour int, trips long", "trip_date date, wet boolean"


def test_weekdays_hours_and_wet_seasons(spark):
    # Made-up demand: Saturdays double, a third of the trips at 8 and the rest at 18, half as many when it rains.
    days = [dt.date(2023, 1, 1) + dt.timedelta(i) for i in range(365)]
    wet = {day: day.month in (1, 2) or day.day % 10 == 0 for day in days}
    trips = {day: 300 * (2 if day.weekday() == 5 else 1) // (2 if wet[day] else 1) for day in days}
    trips[days[200]] = 1_000_000  # one extreme day
    rows = [(day, hour, n * part // 3) for day, n in trips.items() for hour, part in ((8, 1), (18, 2))]
    history, rain = spark.createDataFrame(rows, HISTORY), spark.createDataFrame(list(wet.items()), WET)
    got = {r.forecast_hour: r.expected_trips for r in forecast.demand_forecast(history, rain).collect()}
    assert len(got) == 168 and min(got) == dt.datetime(2024, 1, 1)
    monday, friday, saturday = (dt.datetime(2024, 1, day) for day in (1, 5, 6))
    at = lambda day, hour: got[day + dt.timedelta(hours=hour)]
    assert at(monday, 9) == 0 and at(monday, 18) == pytest.approx(2 * at(monday, 8))
    july = {r.forecast_hour: r.expected_trips for r in forecast.demand_forecast(history, rain, "2023-07-02").collect()}
    assert at(monday, 8) < 0.85 * july[dt.datetime(2023, 7, 3, 8)]  # the coming week is in the wet season
    assert at(saturday, 8) > 1.8 * at(friday, 8)  # their season is nearly the same


def test_no_history_or_no_weather(spark):
    none, dry = spark.createDataFrame([], HISTORY), spark.createDataFrame([], WET)
    assert forecast.demand_forecast(none, dry).count() == 0
    one = spark.createDataFrame([(dt.date(2023, 5, 1), 7, 70)], HISTORY)
    got = [r.expected_trips for r in forecast.demand_forecast(one, dry).collect()]
    assert len(got) == 168 and sum(got) == 70


def test_held_out_week_beats_the_plain_average(spark, data_root):
    trips, weather = TR.load_feeds(spark, os.path.join(data_root, "sf0.01"))
    history = forecast.hourly_history(TR.validate_trips(trips).accepted).cache()
    wet = forecast.wet_days(TR.validate_weather(weather).accepted)
    until = "2024-11-30"
    expected = {r.forecast_hour: r.expected_trips for r in forecast.demand_forecast(history, wet, until).collect()}
    count = {dt.datetime.combine(r.trip_date, dt.time(r.trip_hour)): r.trips for r in history.collect()}
    known = [n for at, n in count.items() if str(at.date()) <= until]
    first = min(count)
    average = sum(known) / ((min(expected) - first.replace(hour=0)).days * 24)
    error = lambda guess: sum((count.get(at, 0) - guess(at)) ** 2 for at in expected)
    assert error(expected.get) < error(lambda at: average)
