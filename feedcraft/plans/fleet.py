"""Where and when taxis are needed: trips under way at once, demand per map cell, and what a trip will cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcraft.plans import trips as TR

#: Fares are learned from trips before this day and estimated from it on.
FARES_KNOWN_BEFORE = dt.date(2024, 12, 1)
#: Width in miles of the distance steps whose usual fare is learned, and the longest accepted trip.
FARE_STEP, LONGEST_TRIP = 0.25, 100


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Per clock hour with pickups: their number and the most trips under way at once.

    Arrivals and departures are summed per second, so the ordered part of the work is at most 3,600 rows an
    hour; how many trips enter an hour comes from one row per hour.
    """
    ends = F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")),
    )
    hour = F.date_trunc("hour", "at").alias("hour_start")
    seconds = trips.select(F.explode(ends).alias("end")).select("end.*").groupBy(hour, "at").agg(
        F.sum("change").alias("change"), F.sum((F.col("change") > 0).cast("long")).alias("pickups")
    )
    within = Window.partitionBy("hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = seconds.withColumn("level", F.sum("change").over(within)).groupBy("hour_start").agg(
        F.sum("pickups").alias("pickups"), F.sum("change").alias("change"), F.max("level").alias("top"), F.min("at").alias("first")
    )
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    entering = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    # Before the first change of an hour, the trips that entered it are under way.
    top = F.when(F.col("first") > F.col("hour_start"), F.greatest("top", F.lit(0))).otherwise(F.col("top"))
    return hours.select("hour_start", "pickups", (entering + top).alias("peak_trips")).where("pickups > 0")


def _cell(text: str, limit: int, kind: str) -> Column:
    """A coordinate rounded down to two decimals; NULL if it is no number, zero or out of range."""
    number = F.col(text).try_cast("decimal(38,30)")
    return F.when((F.abs(number) <= limit) & (number != 0), F.floor(number, F.lit(2)).cast(kind))


def zone_demand(trips: DataFrame) -> DataFrame:
    """Pickups, drop-offs and their surplus per map cell and hour of the day."""
    def end(name: str) -> Column:
        return F.struct(
            _cell(f"{name}_longitude", 180, "decimal(5,2)").alias("cell_lon"),
            _cell(f"{name}_latitude", 90, "decimal(4,2)").alias("cell_lat"),
            F.hour(f"{name}_datetime").alias("hour"),
            F.lit(int(name == "pickup")).alias("pickup"),
        )

    ends = trips.select(F.explode(F.array(end("pickup"), end("dropoff"))).alias("end")).select("end.*")
    return ends.dropna().groupBy("cell_lon", "cell_lat", "hour").agg(
        F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs")
    ).withColumn("surplus", F.col("dropoffs") - F.col("pickups"))


def usual_fares(past: DataFrame) -> DataFrame:
    """Median fare of each distance step; a step without trips takes the fare of the next shorter one, else longer one."""
    step = F.floor(F.col("trip_distance") / FARE_STEP).alias("step")
    known = past.groupBy(step).agg(F.percentile_approx("fare_amount", 0.5, 10_000).alias("fare"))
    steps = past.sparkSession.range(int(LONGEST_TRIP / FARE_STEP) + 1).withColumnRenamed("id", "step").join(known, "step", "left")
    shorter = F.last("fare", True).over(Window.orderBy("step"))
    longer = F.first("fare", True).over(Window.orderBy("step").rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return steps.select("step", F.coalesce(shorter, longer, F.lit(0.0)).alias("estimated_fare"))


def fare_estimate(trips: DataFrame, known_before: dt.date = FARES_KNOWN_BEFORE) -> DataFrame:
    """Trips from ``known_before`` on with the fare that earlier trips of their distance let expect."""
    priced = trips.dropna(subset=["trip_distance", "fare_amount"])
    fares = usual_fares(priced.where(F.col("trip_date") < known_before))  # 401 rows, however many trips
    later = priced.where(F.col("trip_date") >= known_before).withColumn("step", F.floor(F.col("trip_distance") / FARE_STEP))
    return later.join(F.broadcast(fares), "step").select("pickup_datetime", "trip_distance", "fare_amount", "estimated_fare")


def _accepted_trips(spark: SparkSession, folder: str) -> DataFrame:
    return TR.validate_trips(TR.load_feeds(spark, folder)[0]).accepted


def trips_in_progress_query(spark: SparkSession, folder: str) -> DataFrame:
    return trips_in_progress(_accepted_trips(spark, folder))


def zone_demand_query(spark: SparkSession, folder: str) -> DataFrame:
    return zone_demand(_accepted_trips(spark, folder))


def fare_estimate_query(spark: SparkSession, folder: str) -> DataFrame:
    return fare_estimate(_accepted_trips(spark, folder))


# ------------------------------------------------------ expected-result SQL

TRIPS_IN_PROGRESS_SQL = TR.FEEDS_SQL_PRELUDE + """,
hours AS (SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS pickups FROM trip_accepted GROUP BY 1),
moments AS (SELECT hour_start, hour_start AS moment FROM hours
            UNION SELECT date_trunc('hour', pickup_datetime), pickup_datetime FROM trip_accepted),
levels AS (SELECT hour_start, moment, count(*) AS trips FROM moments
           JOIN trip_accepted ON pickup_datetime <= moment AND dropoff_datetime > moment GROUP BY 1, 2)
SELECT hour_start, pickups, max(trips) AS peak_trips FROM hours JOIN levels USING (hour_start) GROUP BY 1, 2"""
ZONE_DEMAND_SQL = TR.FEEDS_SQL_PRELUDE + """,
ends AS (
  SELECT TRY_CAST(pickup_longitude AS DECIMAL(38,30)) AS lon, TRY_CAST(pickup_latitude AS DECIMAL(38,30)) AS lat,
         hour(pickup_datetime) AS hour, 1 AS pickup FROM trip_accepted
  UNION ALL
  SELECT TRY_CAST(dropoff_longitude AS DECIMAL(38,30)), TRY_CAST(dropoff_latitude AS DECIMAL(38,30)),
         hour(dropoff_datetime), 0 FROM trip_accepted),
cells AS (
  SELECT CAST(lon AS DECIMAL(38,2)) AS near_lon, CAST(lat AS DECIMAL(38,2)) AS near_lat, * FROM ends
  WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND lon <> 0 AND lat <> 0)
SELECT near_lon - CASE WHEN near_lon > lon THEN 0.01 ELSE 0 END AS cell_lon,
       near_lat - CASE WHEN near_lat > lat THEN 0.01 ELSE 0 END AS cell_lat, hour,
       sum(pickup) AS pickups, sum(1 - pickup) AS dropoffs, sum(1 - 2 * pickup) AS surplus
FROM cells GROUP BY 1, 2, 3"""
