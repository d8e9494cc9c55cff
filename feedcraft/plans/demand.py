"""Demand reports over enriched trips, and daily trip summaries beside weather.

The reports count *enriched rows*, so a trip on a day the weather feed holds
twice counts twice.  Each report is one aggregate: the trip side is never
shuffled whole, only its partial aggregates are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcraft.functions.bands import rain_band, temperature_band
from feedcraft.plans import trips as TR

WEEKDAYS = (2, 3, 4, 5, 6)  # Monday to Friday, with Sunday = 1
WEEKEND = (1, 7)


def trips_per_day(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("trip_date").agg(F.count(F.lit(1)).alias("totaltrips"))


def trips_per_week(enriched: DataFrame) -> DataFrame:
    """Rows per ISO week number of the pickup date; the same number in different years is one group."""
    return enriched.groupBy(F.weekofyear("trip_date").alias("week_of_yr")).agg(
        F.count(F.lit(1)).alias("totaltrips")
    )


def hourly_demand(enriched: DataFrame, days_of_week: tuple[int, ...] | None = None) -> DataFrame:
    """Trips per hour of day divided by the number of distinct trip dates among the same rows.

    Both numbers come from one (date, hour) aggregate, so the enriched rows are
    read once; the denominator is a one-row aggregate joined to every hour.
    """
    rows = enriched if days_of_week is None else enriched.where(F.col("trip_day_of_week").isin(*days_of_week))
    per_date_hour = rows.groupBy("trip_date", "trip_hour").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_date_hour.groupBy("trip_hour").agg(F.sum("n").alias("n"))
    days = per_date_hour.agg(F.count_distinct("trip_date").alias("days"))
    return per_hour.crossJoin(F.broadcast(days)).select(
        "trip_hour", (F.col("n") / F.col("days")).cast("double").alias("avg_trips_per_hour")
    )


def trips_by_condition(enriched: DataFrame, condition: str) -> DataFrame:
    """Rows per weather band value; trips without weather form the NULL group."""
    return enriched.groupBy(condition).agg(F.count(F.lit(1)).alias("total_trips"))


# ------------------------------------------------------------ daily summaries

def daily_trip_totals(accepted: DataFrame, keys: list[str]) -> DataFrame:
    return accepted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("mean_distance"),
    )


def vendor_daily_revenue(accepted: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per vendor (exact text, NULL its own group) and pickup date."""
    return daily_trip_totals(accepted, ["vendor_id", "trip_date"])


def daily_trip_weather(accepted: DataFrame, current_weather: DataFrame) -> DataFrame:
    """Per trip date: trips, revenue and mean distance beside that day's single current reading."""
    daily = daily_trip_totals(accepted, ["trip_date"])
    reading = current_weather.select(
        F.col("weather_date").alias("trip_date"), "averagetemperature", "precipitation", "snowfall"
    )
    joined = daily.join(reading, "trip_date", "left")
    return joined.select(
        "trip_date", "trips", "revenue", "mean_distance", "averagetemperature", "precipitation", "snowfall",
        temperature_band("averagetemperature").alias("temperature_condition"),
        rain_band("precipitation").alias("rain_condition"),
    )


def trailing_revenue(accepted: DataFrame, seconds: int = 3600) -> DataFrame:
    """Each vendor's trips and revenue over the ``seconds`` up to every pickup, that second included.

    Trips are added up per second first.  Each second then belongs to a slot of time and is also seen by the next one, so
    every frame lies within one slot, and a large vendor is spread over as many tasks as there are slots.
    """
    second = F.unix_timestamp("pickup_datetime")
    per_second = accepted.groupBy("vendor_id", "pickup_datetime").agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    own = F.floor(second / seconds)
    seen = per_second.select("*", second.alias("second"), own.alias("own"), F.explode(F.array(own, own + 1)).alias("slot"))
    frame = Window.partitionBy("vendor_id", "slot").orderBy("second").rangeBetween(1 - seconds, Window.currentRow)
    sums = seen.withColumns({"trips": F.sum("n").over(frame), "revenue": F.sum("amount").over(frame)})
    return sums.where("slot = own").select("vendor_id", "pickup_datetime", "trips", "revenue")


def distance_quantiles(accepted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of trip distance per pickup hour.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a busy hour costs no more memory than a quiet one;
    rank error is at most ``1 / accuracy`` of the hour's count.
    """
    q = F.percentile_approx("trip_distance", [0.5, 0.9], accuracy)
    return (
        accepted.where(F.col("trip_distance").isNotNull())
        .groupBy("trip_hour")
        .agg(q.alias("q"))
        .select("trip_hour", F.col("q")[0].alias("median_distance"), F.col("q")[1].alias("p90_distance"))
    )


REGRESSORS = ["averagetemperature", "precipitation", "snowfall"]


def least_squares(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Ordinary least squares ``label ~ 1 + features`` over all rows with every value present.

    The cross-product sums X'X and X'y are aggregated by Spark; only those
    (k+1)^2 + (k+1) numbers reach the driver, which solves the small system.
    A rank-deficient system has no unique fit and raises.
    """
    cols = ["_one", *features]
    present = [F.col(c).isNotNull() for c in [label, *features]]
    x = df.where(reduce(lambda a, b: a & b, present)).select(
        F.lit(1.0).alias("_one"), *[F.col(c).cast("double").alias(c) for c in features],
        F.col(label).cast("double").alias("_y"),
    )
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols)
            if j >= i]
    sums += [F.sum(F.col(a) * F.col("_y")).alias(f"xy_{i}") for i, a in enumerate(cols)]
    row = x.agg(*sums).first()
    k = len(cols)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        xty[i] = row[f"xy_{i}"] or 0.0
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    if np.linalg.matrix_rank(xtx) < k:
        raise ValueError("least-squares fit is not unique: the design matrix is rank deficient")
    coef = np.linalg.solve(xtx, xty)
    terms = ["intercept", *features]
    spark = df.sparkSession
    return spark.createDataFrame([(t, float(c)) for t, c in zip(terms, coef)], "term string, coefficient double")


# ------------------------------------------------------------------- queries

def enriched_for(spark: SparkSession, folder: str) -> DataFrame:
    return TR.enriched_trips(spark, folder)


def trips_per_day_query(spark: SparkSession, folder: str) -> DataFrame:
    return trips_per_day(enriched_for(spark, folder))


def trips_per_week_query(spark: SparkSession, folder: str) -> DataFrame:
    return trips_per_week(enriched_for(spark, folder))


def hourly_demand_query(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_demand(enriched_for(spark, folder))


def hourly_demand_weekday_query(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_demand(enriched_for(spark, folder), WEEKDAYS)


def hourly_demand_weekend_query(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_demand(enriched_for(spark, folder), WEEKEND)


def trips_by_snowfall_query(spark: SparkSession, folder: str) -> DataFrame:
    return trips_by_condition(enriched_for(spark, folder), "snowfall_condition")


def trips_by_snowdepth_query(spark: SparkSession, folder: str) -> DataFrame:
    return trips_by_condition(enriched_for(spark, folder), "snowdepth_condition")


def trips_by_temperature_query(spark: SparkSession, folder: str) -> DataFrame:
    return trips_by_condition(enriched_for(spark, folder), "temperature_condition")


def trips_by_rain_query(spark: SparkSession, folder: str) -> DataFrame:
    return trips_by_condition(enriched_for(spark, folder), "rain_condition")


def accepted_trips_for(spark: SparkSession, folder: str) -> DataFrame:
    trips, _ = TR.load_feeds(spark, folder)
    return TR.validate_trips(trips).accepted


def vendor_daily_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return vendor_daily_revenue(accepted_trips_for(spark, folder))


def vendor_trailing_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trailing_revenue(accepted_trips_for(spark, folder))


def trip_distance_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return distance_quantiles(accepted_trips_for(spark, folder))


def daily_trip_weather_query(spark: SparkSession, folder: str) -> DataFrame:
    from feedcraft.plans.feeds import current_weather

    trips, weather = TR.load_feeds(spark, folder)
    return daily_trip_weather(TR.validate_trips(trips).accepted, current_weather(weather))


def weather_demand_regression_query(spark: SparkSession, folder: str) -> DataFrame:
    return least_squares(daily_trip_weather_query(spark, folder), "trips", REGRESSORS)


# ------------------------------------------------------ expected-result SQL

def _from_enriched(select: str) -> str:
    return TR.FEEDS_SQL_PRELUDE + "\n" + select


TRIPS_PER_DAY_SQL = _from_enriched("SELECT trip_date, count(*) AS totaltrips FROM enriched GROUP BY 1")
TRIPS_PER_WEEK_SQL = _from_enriched(
    "SELECT CAST(weekofyear(trip_date) AS INTEGER) AS week_of_yr, count(*) AS totaltrips FROM enriched GROUP BY 1")


def _hourly_sql(days: tuple[int, ...] | None) -> str:
    where = "" if days is None else f"WHERE trip_day_of_week IN ({', '.join(map(str, days))})"
    return _from_enriched(f""", rows AS (SELECT * FROM enriched {where})
SELECT trip_hour, CAST(count(*) AS DOUBLE) / (SELECT count(DISTINCT trip_date) FROM rows) AS avg_trips_per_hour
FROM rows GROUP BY 1""").replace("\n, rows AS", ", rows AS", 1)


HOURLY_DEMAND_SQL = _hourly_sql(None)
HOURLY_DEMAND_WEEKDAY_SQL = _hourly_sql(WEEKDAYS)
HOURLY_DEMAND_WEEKEND_SQL = _hourly_sql(WEEKEND)


def _by_condition_sql(condition: str) -> str:
    return _from_enriched(f"SELECT {condition}, count(*) AS total_trips FROM enriched GROUP BY 1")


TRIPS_BY_SNOWFALL_SQL = _by_condition_sql("snowfall_condition")
TRIPS_BY_SNOWDEPTH_SQL = _by_condition_sql("snowdepth_condition")
TRIPS_BY_TEMPERATURE_SQL = _by_condition_sql("temperature_condition")
TRIPS_BY_RAIN_SQL = _by_condition_sql("rain_condition")
VENDOR_TRAILING_REVENUE_SQL = _from_enriched("""
SELECT DISTINCT vendor_id, pickup_datetime, count(*) OVER hour AS trips, sum(total_amount) OVER hour AS revenue FROM trip_accepted
WINDOW hour AS (PARTITION BY vendor_id ORDER BY pickup_datetime RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW)""")
VENDOR_DAILY_REVENUE_SQL = _from_enriched(
    "SELECT vendor_id, trip_date, count(*) AS trips, sum(total_amount) AS revenue, avg(trip_distance) AS mean_distance "
    "FROM trip_accepted GROUP BY ALL")


def _daily_trip_weather_sql() -> str:
    from feedcraft.functions.bands import RAIN_BANDS, TEMPERATURE_BANDS
    from feedcraft.plans.feeds import CURRENT_WEATHER_CTE

    return TR.FEEDS_SQL_PRELUDE + "," + CURRENT_WEATHER_CTE + f"""
SELECT d.trip_date, d.trips, d.revenue, d.mean_distance, w.averagetemperature, w.precipitation, w.snowfall,
  {TR._band_sql("w.averagetemperature", TEMPERATURE_BANDS)} AS temperature_condition,
  {TR._band_sql("w.precipitation", RAIN_BANDS)} AS rain_condition
FROM (SELECT trip_date, count(*) AS trips, sum(total_amount) AS revenue, avg(trip_distance) AS mean_distance
      FROM trip_accepted GROUP BY 1) d
LEFT JOIN weather_current w ON w.weather_date = d.trip_date"""


DAILY_TRIP_WEATHER_SQL = _daily_trip_weather_sql()
