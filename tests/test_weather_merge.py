"""Deliveries of weather merged into a stored table."""

import datetime as dt
import os

from feedcraft.plans import feeds
from feedcraft.plans import trips as TR


def delivery(spark, tmp_path, number, readings):
    """Made-up weather rows as a delivered file: date text and highest temperature."""
    rows = [(day, high, "10", "15", "0", "0", "0") for day, high in readings]
    path = str(tmp_path / f"delivery{number}")
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TR.WEATHER_COLUMNS)).coalesce(1).write.parquet(path)
    return feeds.with_arrival_order(spark.read.parquet(path))


def highs(table):
    return {r.weather_date: int(r.maximumtemperature) for r in table.collect()}


def test_later_readings_replace_earlier_ones_and_failed_writes_do_not(spark, tmp_path):
    table = str(tmp_path / "table")
    first = delivery(spark, tmp_path, 1, [("1-1-2023", "40"), ("2-1-2023", "41"), ("1-1-2023", "42")])
    assert highs(feeds.merge_latest_readings(spark, table, first)) == {dt.date(2023, 1, 1): 42, dt.date(2023, 1, 2): 41}
    os.makedirs(f"{table}/version=2")  # a merge that was cut off
    second = delivery(spark, tmp_path, 2, [("2-1-2023", "50"), ("3-1-2023", "51")])
    want = {dt.date(2023, 1, 1): 42, dt.date(2023, 1, 2): 50, dt.date(2023, 1, 3): 51}
    assert highs(feeds.merge_latest_readings(spark, table, second)) == want
    assert highs(feeds.merge_latest_readings(spark, table, second)) == want  # replayed
