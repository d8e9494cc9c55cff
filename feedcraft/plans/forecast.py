"""Next week's hourly trip demand from past demand and weather.

All history counts.  For each weekday the usual number of trips is the median
over all its dates, so that a single extreme day does not shift it, and it is
spread over the hours as the average day spreads them.  Wet and dry days are
then compared with what their weekday would lead one to expect, and each
forecast day is scaled by how wet its time of the year has been.

Demand is first reduced to one row per date and hour, so the model works on at
most 24 rows per day however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.plans import trips as TR

FORECAST_DAYS = 7
SEASON_DAYS = 10  # days before and after a date that tell its usual weather


def hourly_history(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("trip_date", "trip_hour").agg(F.count(F.lit(1)).alias("trips"))


def wet_days(weather: DataFrame) -> DataFrame:
    """``trip_date`` and whether it rained, one row per date with a precipitation reading."""
    wet = F.max(F.col("precipitation") > 0).alias("wet")
    return weather.groupBy(F.col("weather_date").alias("trip_date")).agg(wet).where("wet is not null")


def demand_forecast(history: DataFrame, wet: DataFrame, until: str | None = None) -> DataFrame:
    """``forecast_hour, day_of_week, hour, expected_trips`` for the week after the last history date.

    ``history`` comes from :func:`hourly_history` and ``wet`` from :func:`wet_days`.  ``until`` (a date text)
    cuts both first, for tests on a held-out week.  Days without weather readings near their date are not
    scaled; an empty history gives no rows.
    """
    if until is not None:
        history, wet = (df.where(F.col("trip_date") <= F.lit(until).cast("date")) for df in (history, wet))
    weekday = F.dayofweek("trip_date").alias("day_of_week")
    totals = history.groupBy("trip_date").agg(F.sum("trips").alias("total"))
    span = totals.agg(F.min("trip_date").alias("first"), F.max("trip_date").alias("last")).where("last is not null")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("trip_date"))
    daily = dates.join(totals, "trip_date", "left").select("trip_date", weekday, F.coalesce("total", F.lit(0)).alias("total"))
    usual = daily.groupBy("day_of_week").agg(F.median("total").alias("usual"), F.count_if(F.col("total") > 0).alias("days"))
    shares = history.join(totals, "trip_date").groupBy(weekday, F.col("trip_hour").alias("hour")).agg(
        F.sum(F.col("trips") / F.col("total")).alias("share")
    )

    compared = daily.join(usual, "day_of_week").where("usual > 0").join(wet, "trip_date")
    effect = compared.groupBy("wet").agg(F.median(F.col("total") / F.col("usual")).alias("effect"))
    scaled = wet.join(effect, "wet").select("trip_date", "effect")
    near = F.explode(F.sequence(F.lit(-SEASON_DAYS), F.lit(SEASON_DAYS))).alias("shift")
    season = scaled.select("effect", F.dayofyear("trip_date").alias("at"), near).groupBy(
        F.pmod(F.col("at") + F.col("shift"), F.lit(366)).alias("season")
    ).agg(F.avg("effect").alias("expected"))
    whole_year = scaled.agg(F.avg("effect").alias("average"))

    coming = span.select(F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", FORECAST_DAYS))).alias("trip_date"))
    coming = coming.select("trip_date", weekday, F.pmod(F.dayofyear("trip_date"), F.lit(366)).alias("season"))
    coming = coming.join(season, "season", "left").crossJoin(whole_year)  # one row
    slots = coming.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    scale = F.coalesce(F.try_divide("expected", "average"), F.lit(1.0))
    expected = F.col("usual") * F.col("share") / F.col("days") * scale
    return slots.join(usual, "day_of_week", "left").join(shares, ["day_of_week", "hour"], "left").select(
        (F.col("trip_date").cast("timestamp") + F.make_dt_interval(hours=F.col("hour"))).alias("forecast_hour"),
        "day_of_week", "hour", F.coalesce(expected, F.lit(0.0)).cast("double").alias("expected_trips"),
    )


def demand_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    trips, weather = TR.load_feeds(spark, folder)
    return demand_forecast(hourly_history(TR.validate_trips(trips).accepted), wet_days(TR.validate_weather(weather).accepted))
