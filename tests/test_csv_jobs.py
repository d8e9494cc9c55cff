"""Jobs over CSV files that each have a header of their own.  All rows are made up for the tests."""

import pytest

from feedcraft.operators.schema import MissingColumnsError
from feedcraft.plans import clickstream, trips as TR
from feedcraft.sources.readers import read_csv_by_header


def write(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def test_values_follow_the_names_in_each_header(spark, tmp_path):
    path = write(tmp_path / "in", one='a,b\n1,2\n,""\n', two='x, b ,a\n9," say ""hi"", ok",\\1\n', three="b,A,a\n4,5,6\n")
    got = {tuple(r) for r in read_csv_by_header(spark, path, ["a", "b"]).collect()}
    assert got == {("1", "2"), (None, ""), ("\\1", ' say "hi", ok'), ("6", "4")}


def test_a_file_without_a_column_stops_the_job(spark, tmp_path):
    path = write(tmp_path / "in", one="click_ts,user_id\n2024-01-01 00:00:00,u\n", two="user,click_TS\nu,2024-01-01 00:00:00\n")
    with pytest.raises(MissingColumnsError) as error:
        clickstream.run_clickstream_job_from_csv(spark, path, str(tmp_path / "out"))
    assert error.value.missing == ["click_ts", "user_id"] and not (tmp_path / "out").exists()


def test_rerun_replaces_stored_sessions_and_reports(spark, tmp_path):
    out = str(tmp_path / "out")
    first = write(tmp_path / "one", a="click_ts,user_id\n2024-01-01 00:00:00,u\n", b="user_id,click_ts\nu,2024-01-01 00:10:00\n")
    reports = clickstream.run_clickstream_job_from_csv(spark, first, out)
    assert [r.activity_time for r in reports["daily"].collect()] == [600]
    assert len({r.session_id for r in reports["sessions"].collect()}) == 1
    second = write(tmp_path / "two", a="click_ts,user_id\n2024-03-01 00:00:00,v\n2024-03-01 00:00:05,v\n")
    reports = clickstream.run_clickstream_job_from_csv(spark, second, out)
    assert [tuple(r) for r in reports["monthly"].collect()] == [("v", 2024, 3, 5)]


def test_trip_job_names_missing_columns_of_a_feed_and_writes_nothing(spark, tmp_path):
    trips = write(tmp_path / "trips", a=",".join(TR.TRIP_COLUMNS) + "\n")
    weather = write(tmp_path / "weather", a=",".join(c for c in TR.WEATHER_COLUMNS if c != "date") + "\n")
    with pytest.raises(MissingColumnsError, match="date"):
        TR.run_trip_weather_job_from_csv(spark, trips, weather, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_checking_files_with_different_headers_keeps_the_plan_small(spark, tmp_path):
    one = write(tmp_path / "one", a=",".join(TR.TRIP_COLUMNS) + "\n")
    two = write(tmp_path / "two", a=",".join(TR.TRIP_COLUMNS) + "\n", b=",".join(reversed(TR.TRIP_COLUMNS)) + "\n")
    rejected = [TR.validate_trips(read_csv_by_header(spark, path, TR.TRIP_COLUMNS)).rejected for path in (one, two)]
    plans = [len(df._jdf.queryExecution().optimizedPlan().toString()) for df in rejected]
    assert plans[1] < 3 * plans[0]
