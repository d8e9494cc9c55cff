"""Streams stopped and restarted between deliveries end equal to the batch jobs."""

import functools
import os
import uuid
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from feedcraft.plans import trips as TR
from feedcraft.plans.access_log import parse_access_log, referrer_counts
from feedcraft.sources.readers import read_table
from feedcraft.streaming import access_log as stream_log
from feedcraft.streaming import clicks as stream_clicks
from feedcraft.streaming import session_table, two_feeds
from feedcraft.streaming import trips as stream_trips
from feedcraft.operators import sessions as S


def deliver(df, root, i):
    df.coalesce(1).write.parquet(f"{root}/chunk={i:04d}")


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def split_rows(spark, df, parts):
    rows = df.collect()
    size = -(-len(rows) // parts)
    return [spark.createDataFrame(rows[i * size:(i + 1) * size], df.schema) for i in range(parts)]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def test_trip_stream_restart(spark, sf_small, tmp_path):
    trips = read_table(spark, sf_small, "trip_records").limit(3000)
    trips = spark.createDataFrame(trips.collect(), trips.schema)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    chunks = split_rows(spark, trips, 4)
    for i, chunk in enumerate(chunks[:2]):
        deliver(chunk, src, i)
    stream_trips.validate_trip_stream(spark, f"{src}/chunk=*/part-*", out)
    for i, chunk in enumerate(chunks[2:], start=2):
        deliver(chunk, src, i)
    accepted, rejects = stream_trips.validate_trip_stream(spark, f"{src}/chunk=*/part-*", out)
    batch = TR.validate_trips(trips)
    assert bag(spark.read.parquet(accepted)) == bag(batch.accepted)
    assert bag(spark.read.parquet(rejects)) == bag(batch.rejected)


def test_hourly_stream_keeps_late_rows(spark, sf_small, tmp_path):
    trips = read_table(spark, sf_small, "trip_records")
    trips = spark.createDataFrame(trips.collect(), trips.schema)
    src = str(tmp_path / "src")
    for i, chunk in enumerate(split_rows(spark, trips, 3)):
        deliver(chunk, src, i)
    path = stream_trips.hourly_pickups_stream(spark, f"{src}/chunk=*/part-*", str(tmp_path / "out"))
    got = {r.window_start: r.trips for r in stream_trips.read_hourly_pickups(spark, path).collect()}
    accepted = TR.validate_trips(trips).accepted
    from pyspark.sql import functions as F
    want = {r.w: r.n for r in accepted.groupBy(F.date_trunc("hour", "pickup_datetime").alias("w"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])  # the latter's clicks arrive up to two years late
def test_click_session_stream_equals_batch(spark, data_root, tables, tmp_path):
    if not os.path.isdir(os.path.join(data_root, tables)):
        pytest.skip(f"no tables at {tables}")
    raw = read_table(spark, os.path.join(data_root, tables), "click_events")
    raw = spark.createDataFrame(raw.collect(), raw.schema)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    chunks = split_rows(spark, raw, 5)
    for i, chunk in enumerate(chunks[:3]):
        deliver(chunk, src, i)
    stream_clicks.session_stream(spark, f"{src}/chunk=*/part-*", out)
    for i, chunk in enumerate(chunks[3:], start=3):
        deliver(chunk, src, i)
    path = stream_clicks.session_stream(spark, f"{src}/chunk=*/part-*", out)
    got = stream_clicks.read_sessions(spark, path)
    want = S.sessionize(S.parse_clicks(raw))
    assert sorted(got.collect(), key=_key) == sorted(want.collect(), key=_key)


def test_busy_user_is_handed_on_in_small_frames(monkeypatch):
    monkeypatch.setattr(stream_clicks, "FRAME_ROWS", 1000)
    secs = [20 * i for i in range(4500)]
    state = SimpleNamespace(exists=False, update=lambda value: None, getCurrentWatermarkMs=lambda: 80_000_000)
    frames = list(stream_clicks._session_step(3600, 7200)(("u",), iter([pd.DataFrame({"sec": secs[::-1]})]), state))
    assert [len(frame) for frame in frames] == [1000] * 4 + [501]
    rows = pd.concat(frames)
    assert rows["sec"].tolist()[:-1] == secs and rows["start"].tolist()[:-1] == [s // 7200 * 7200 for s in secs]
    assert rows["kind"].tolist() == ["final"] * 4000 + ["tail"] * 500 + ["mark"]


def test_referrer_stream_equals_batch(spark, sf_small, tmp_path):
    lines = read_table(spark, sf_small, "access_log_lines")
    src = str(tmp_path / "src")
    for i, chunk in enumerate(split_rows(spark, spark.createDataFrame(lines.collect(), lines.schema), 3)):
        chunk.coalesce(1).write.text(f"{src}/chunk={i:04d}")
    path = stream_log.referrer_count_stream(spark, f"{src}/chunk=*/part-*", str(tmp_path / uuid.uuid4().hex))
    assert bag(stream_log.read_referrer_counts(spark, path)) == bag(referrer_counts(parse_access_log(lines)))


def test_session_table_is_right_after_every_batch(spark, data_root, tmp_path):
    raw = read_table(spark, os.path.join(data_root, "odd"), "click_events")  # clicks arrive up to two years late
    raw = spark.createDataFrame(raw.collect(), raw.schema)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    chunks, so_far = split_rows(spark, raw, 3), None
    for i, chunk in enumerate(chunks):  # each run starts anew from the checkpoint
        deliver(chunk, src, i)
        session_table.session_table_stream(spark, f"{src}/chunk=*/part-*", out)
        so_far = chunk if so_far is None else so_far.union(chunk)
        assert session_table.differing_sessions(session_table.read_session_table(spark, out), S.parse_clicks(so_far)).isEmpty()


def test_late_clicks_join_split_and_shift_long_stretches(spark, tmp_path):
    start = 1_700_000_000
    steady = [start + 3000 * i for i in range(200)]  # a week without a pause of an hour
    batches = [steady[::2], [start + 3600 * 400, start - 3600], steady[1:100:2] + steady[:3], steady[101::2] + [start - 7200, start + 1]]
    path, seen = str(tmp_path / "sessions"), []
    for number, seconds in enumerate(batches):
        rows = [(user, sec + shift) for sec in seconds for user, shift in (("a", 0), ("b", 7))]
        new = spark.createDataFrame(rows, "user_id string, sec long").selectExpr("user_id", "timestamp_seconds(sec) as click_ts")
        session_table.merge_clicks(new.where("user_id = 'a'"), path, number)  # cut short, then repeated in full
        session_table.merge_clicks(new, path, number)
        seen.append(new)
        stored = session_table._stored(spark, path).select("user_id", "session_id", "click_ts", "activity_time")
        assert session_table.differing_sessions(stored, functools.reduce(DataFrame.union, seen)).isEmpty()


@pytest.mark.parametrize("first", ["trips", "weather"])
def test_trips_and_weather_meet_whichever_comes_first(spark, data_root, first, tmp_path):
    trips, weather = (read_table(spark, os.path.join(data_root, "odd"), name) for name in ("trip_records", "weather_days"))
    trips, weather = (spark.createDataFrame(feed.collect(), feed.schema) for feed in (trips, weather))
    arrivals = [("trips", part) for part in split_rows(spark, trips, 2)] + [("weather", part) for part in split_rows(spark, weather, 2)]
    arrivals.sort(key=lambda arrival: arrival[0] != first)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for feed, part in (("trips", trips.limit(0)), ("weather", weather.limit(0))):
        deliver(part, f"{src}/{feed}", 0)
    for i, (feed, part) in enumerate(arrivals, start=1):  # each run starts anew from the checkpoint
        deliver(part, f"{src}/{feed}", i)
        two_feeds.trip_weather_stream(spark, f"{src}/trips/chunk=*/part-*", f"{src}/weather/chunk=*/part-*", out)
    checked = TR.validate_trips(trips), TR.validate_weather(weather)
    assert bag(two_feeds.read_enriched(spark, out)) == bag(TR.enrich_by_day(checked[0].accepted, checked[1].accepted))
    for name, feed in zip(("trip_rejects", "weather_rejects"), checked):
        assert bag(two_feeds.read_batches(spark, f"{out}/{name}")) == bag(feed.rejected)


def test_differing_sessions_are_counted_from_both_sides(spark):
    clicks = spark.sql("select 'a' as user_id, timestamp'2024-01-01 00:00:00' as click_ts from range(3) union all select null, null")
    sessions = S.sessionize(clicks).collect()
    table = lambda rows: spark.createDataFrame(rows, "user_id string, session_id string, click_ts timestamp, activity_time bigint")
    first = next(r for r in sessions if r.user_id)
    assert session_table.differing_sessions(table(sessions), clicks).isEmpty()
    assert session_table.differing_sessions(table([first]), clicks).count() == 3  # two copies and the row of nulls
    compared = session_table.differing_sessions(table([*sessions, first]), clicks)
    assert compared.collect() == [first]
    assert compared._jdf.queryExecution().optimizedPlan().toString().count("md5(") == 1  # sessions are worked out once
