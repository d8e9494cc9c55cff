"""Limits on written files, guards on what is read, and jobs that run again into the same folder."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedcraft.operators import sessions as S
from feedcraft.operators.schema import MissingColumnsError, rename_checked
from feedcraft.plans import clickstream, trips as TR
from feedcraft.sinks.writers import write_csv, write_json_partitioned
from feedcraft.sources.readers import read_csv_by_header


def files(folder, suffix) -> list[Path]:
    return sorted(Path(folder).rglob(f"*.{suffix}"))


def test_single_file_csv_holds_all_rows_under_one_header(spark, tmp_path):
    table = spark.range(1000).repartition(7).withColumn("text", F.lit(" a, b "))
    write_csv(table, str(tmp_path / "one"), single_file=True)
    write_csv(table, str(tmp_path / "many"))
    (only,) = files(tmp_path / "one", "csv")
    lines = only.read_text().splitlines()
    assert lines[0] == "id,text" and sorted(int(line.split(",")[0]) for line in lines[1:]) == list(range(1000))
    assert len(files(tmp_path / "many", "csv")) > 1


def test_json_files_stay_below_their_row_limit(spark, tmp_path):
    table = spark.range(25_001).withColumn("part", (F.col("id") == 0).cast("int"))
    write_json_partitioned(table, str(tmp_path / "out"), ["part"], 10_000)
    sizes = [len(f.read_text().splitlines()) for f in files(tmp_path / "out", "json")]
    assert max(sizes) == 10_000 and sum(sizes) == 25_001


def test_rename_names_every_missing_column_and_keeps_the_order(spark):
    table = spark.range(1).selectExpr("id AS a", "id AS b", "id AS c")
    assert rename_checked(table, {"b": "x", "a": "b"}).columns == ["b", "x", "c"]
    with pytest.raises(MissingColumnsError) as error:
        rename_checked(table, {"A": "x", "b": "y", "d": "z"})
    assert error.value.missing == ["A", "d"]


def test_headers_of_compressed_and_empty_files(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a,b\n1,2\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("﻿b,a\n4,3\n".encode()))
    assert sorted(tuple(r) for r in read_csv_by_header(spark, str(tmp_path), ["a", "b"]).collect()) == [("1", "2"), ("3", "4")]


def test_rerun_of_the_trip_job_replaces_all_three_outputs(spark, tmp_path):
    def feeds(day: str, below_zero: str):
        """One good and one bad row in each feed, made up for the test."""
        trip = {c: "1" for c in TR.TRIP_COLUMNS} | {"pickup_datetime": f"2024-01-{day} 10:00:00", "dropoff_datetime": f"2024-01-{day} 10:09:00"}
        weather = {c: "1" for c in TR.WEATHER_COLUMNS} | {"date": f"{int(day)}-1-2024", "minimumtemperature": "0"}
        frame = lambda rows, columns: spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))
        return (
            frame([trip, trip | {"fare_amount" if below_zero == "first" else "surcharge": "-1"}], TR.TRIP_COLUMNS),
            frame([weather, weather | {"snowfall" if below_zero == "first" else "snowdepth": "-1"}], TR.WEATHER_COLUMNS),
        )

    for day, run in (("02", "first"), ("03", "second")):
        outputs = TR.run_trip_weather_job(*feeds(day, run), str(tmp_path / "out"))
    (enriched,) = TR.read_enriched(spark, outputs.enriched).collect()
    assert str(enriched.trip_date) == str(enriched.weather_date) == "2024-01-03"
    assert [r.rejectreason for r in TR.read_rejects(spark, outputs.trip_rejects, TR.TRIP_COLUMNS).collect()] == ["surcharge is negative"]
    assert [r.rejectreason for r in TR.read_rejects(spark, outputs.weather_rejects, TR.WEATHER_OUTPUT).collect()] == ["snowdepth is negative"]


def test_sessions_do_not_scan_the_clicks_again(spark, sf_small):
    plan = S.sessionize(clickstream.load_clicks(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert "click_gaps" in plan and "click_events" not in plan


def test_activity_reports_take_a_stored_session_table(spark, sf_small, tmp_path):
    table = str(tmp_path / "sessions")
    clickstream.run_clickstream_job(clickstream.load_clicks(spark, sf_small), table)
    for report in (clickstream.active_time_daily, clickstream.active_time_monthly, clickstream.session_summary_query, clickstream.top_users_by_activity):
        stored, fresh = report(spark, sf_small, table), report(spark, sf_small)
        assert stored.exceptAll(fresh).isEmpty() and fresh.exceptAll(stored).isEmpty()
