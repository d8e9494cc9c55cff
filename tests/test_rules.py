"""Staged rule semantics, bands, cleaning and parsing on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from feedcraft.functions.bands import rain_band, snow_band, temperature_band
from feedcraft.functions.categories import normalize_category
from feedcraft.functions.text import access_log_fields
from feedcraft.operators import quality as Q
from feedcraft.operators.schema import MissingColumnsError, require_columns
from feedcraft.plans import trips as TR
from feedcraft.plans.words import word_counts


def trip(**over):
    """A made-up trip row, all text, valid unless ``over`` changes it."""
    row = {c: "1" for c in TR.TRIP_COLUMNS}
    row.update(vendor_id="VNA", pickup_datetime="2023-01-09 20:45:25", dropoff_datetime="2023-01-09 20:52:25",
               trip_distance="0.7")
    row.update(over)
    return row


def validate(spark, rows, on_null="drop"):
    df = spark.createDataFrame([tuple(r[c] for c in TR.TRIP_COLUMNS) for r in rows],
                               ", ".join(f"{c} string" for c in TR.TRIP_COLUMNS))
    return TR.validate_trips(df, on_null)


def test_first_failing_stage_only(spark):
    v = validate(spark, [trip(fare_amount="-0.5", pickup_datetime="bad")])
    assert [r.rejectreason for r in v.rejected.collect()] == ["fare_amount is negative"]
    assert v.accepted.count() == 0


def test_null_operand_neither_accepted_nor_rejected(spark):
    v = validate(spark, [trip(fare_amount=None)])
    assert v.accepted.count() == 0 and v.rejected.count() == 0
    v = validate(spark, [trip(fare_amount=None, tip_amount="-1")])
    assert [r.rejectreason for r in v.rejected.collect()] == ["tip_amount is negative"]
    v = validate(spark, [trip(fare_amount=None)], on_null="reject")
    assert [r.rejectreason for r in v.rejected.collect()] == ["fare_amount is negative"]


def test_stage_three_shows_typed_values(spark):
    v = validate(spark, [trip(trip_distance="5000", dropoff_datetime="2023-01-09 20:00:00")])
    got = sorted((r.rejectreason, r.trip_distance) for r in v.rejected.collect())
    assert got == [("pickup_datetime is not < dropoff_datetime", "5000.0"), ("trip_distance is not <= 100", "5000.0")]


def test_accepted_features_and_types(spark):
    (r,) = validate(spark, [trip(passenger_count="2")]).accepted.collect()
    assert (r.trip_hour, r.trip_day_of_week, str(r.trip_date), r.passenger_count) == (20, 2, "2023-01-09", 2)
    (r,) = validate(spark, [trip(passenger_count="1.0")]).accepted.collect()
    assert r.passenger_count is None


def test_header_contract_names_missing_columns(spark):
    df = spark.createDataFrame([("x", "y")], "` vendor_id ` string, other string")
    assert require_columns(df, ["vendor_id"]).columns == ["vendor_id", "other"]
    with pytest.raises(MissingColumnsError, match="total_amount, fare_amount"):
        require_columns(df, ["vendor_id", "total_amount", "fare_amount"])


def test_compare_rejects_unknown_operator():
    with pytest.raises(ValueError):
        Q.compare("a", "<>", 1)


@pytest.mark.parametrize("fn,values,labels", [
    (temperature_band, [-22, 28, 32, 44, 59, 62, 77, 84, 95, 105, None],
     ["verycold", "verycold", "cold", "cold", "normal", "normal", "hot", "hot", "veryhot", "veryhot", None]),
    (snow_band, [-2, 0.0001, 0.7, 2, 4, 10, 15, 30], ["nosnow"] * 2 + ["moderate"] * 2 + ["heavy"] * 2 + ["violent"] * 2),
    (rain_band, [-1, 0, 0.1, 0.25, 0.3, 1.5, 2, 12], ["norain"] * 2 + ["moderate"] * 2 + ["heavy"] * 2 + ["violent"] * 2),
])
def test_band_boundaries(spark, fn, values, labels):
    df = spark.createDataFrame([(v if v is None else float(v),) for v in values], "x double")
    assert [r.b for r in df.select(fn("x").alias("b")).collect()] == labels


def test_gender_labels(spark):
    df = spark.createDataFrame([(g,) for g in ["woman", "maile", "other", None, "F", "Male ", "female"]], "g string")
    got = [r.g for r in df.select(normalize_category("g").alias("g")).collect()]
    assert got == ["Female", "Male", "Unknown", "Unknown", "Female", "Male", "Female"]


def test_words_fuse_across_newline_and_drop_accents(spark):
    df = spark.createDataFrame([("Café\nNoir and  more",), (None,)], "value string")
    got = {r.lower_cased: r["count"] for r in word_counts(df).collect()}
    assert got == {"cafnoir": 1, "and": 1, "more": 1}


def test_unmatched_log_line_gives_empty_fields(spark):
    df = spark.createDataFrame([("ERROR worker 12 stalled",)], "value string")
    assert df.select(access_log_fields("value")["referrer"].alias("r")).first().r == ""


def test_one_scan_per_validation_output(spark, sf_small):
    trips, _ = TR.load_feeds(spark, sf_small)
    plan = TR.validate_trips(trips).accepted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
