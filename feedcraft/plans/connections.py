"""Journeys with one change: flights between which a traveller can change planes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.functions.dates import parse_slash_date
from feedcraft.plans.flights import load_flight_text, minutes_of_day

#: Shortest and longest time in minutes between an arrival and the next departure.
SHORTEST_WAIT, LONGEST_WAIT = 45, 180

_FLIGHT = ["carrier", "number", "origin", "dest", "departure", "arrival"]


def _minute(flight_date: Column, minutes: Column) -> Column:
    """Minutes since 1970 of a local time on a date."""
    return F.unix_date(flight_date).cast("long") * 1440 + minutes


def scheduled_flights(flights: DataFrame) -> DataFrame:
    """Each scheduled flight once, with departure and arrival as local minutes since 1970.

    A flight whose arrival lies earlier in the day than its departure arrives the next day.  Cancelled flights and those
    without a valid date and times are left out.
    """
    day, leaves, lands = parse_slash_date("FL_DATE"), minutes_of_day(F.col("CRS_DEP_TIME")), minutes_of_day(F.col("CRS_ARR_TIME"))
    flown = flights.where(~F.coalesce(F.col("CANCELLED").try_cast("int") == 1, F.lit(False)))
    rows = flown.select(
        F.col("OP_CARRIER").alias("carrier"), F.col("OP_CARRIER_FL_NUM").alias("number"), F.col("ORIGIN").alias("origin"),
        F.col("DEST").alias("dest"), _minute(day, leaves).alias("departure"),
        (_minute(day, lands) + F.when(lands < leaves, 1440).otherwise(0)).alias("arrival"),
    )
    return rows.where("departure is not null and arrival is not null").distinct()


def flight_connections(flights: DataFrame, shortest: int = SHORTEST_WAIT, longest: int = LONGEST_WAIT) -> DataFrame:
    """Every pair of scheduled flights with ``shortest`` to ``longest`` minutes between them at the same airport.

    Flights meet by airport and slot of time.  A slot is as long as the span of waits, so an arrival looks into two
    slots at most, and the flights of a busy airport are spread over as many tasks as there are slots.
    """
    known, slot = scheduled_flights(flights), longest - shortest + 1
    first_slot, last_slot = (F.floor((F.col("first.arrival") + wait) / slot) for wait in (shortest, longest))
    first = known.select(F.struct(*_FLIGHT).alias("first")).select("first", F.col("first.dest").alias("hub"), F.explode(F.sequence(first_slot, last_slot)).alias("slot"))
    second = known.select(F.struct(*_FLIGHT).alias("second"), F.col("origin").alias("hub"), F.floor(F.col("departure") / slot).alias("slot"))
    wait = F.col("second.departure") - F.col("first.arrival")
    pairs = first.join(second, ["hub", "slot"]).where(wait.between(shortest, longest))
    at = lambda name: F.timestamp_seconds(F.col(name) * 60).alias(name.replace(".", "_"))
    return pairs.select(
        F.col("first.origin").alias("from_airport"), "hub", F.col("second.dest").alias("to_airport"),
        F.col("first.carrier").alias("first_carrier"), F.col("first.number").alias("first_number"), at("first.departure"), at("first.arrival"),
        F.col("second.carrier").alias("second_carrier"), F.col("second.number").alias("second_number"), at("second.departure"), at("second.arrival"),
        wait.cast("int").alias("wait_minutes"),
    )


def flight_connections_query(spark: SparkSession, folder: str) -> DataFrame:
    return flight_connections(load_flight_text(spark, folder))


# ------------------------------------------------------ expected-result SQL

FLIGHT_CONNECTIONS_SQL = """
WITH text AS (
  SELECT *, CASE WHEN regexp_full_match(FL_DATE, '\\d{1,2}/\\d{1,2}/\\d{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END AS day,
         CASE WHEN regexp_full_match(CRS_DEP_TIME, '\\d{1,4}') THEN CAST(CRS_DEP_TIME AS INTEGER) END AS dep,
         CASE WHEN regexp_full_match(CRS_ARR_TIME, '\\d{1,4}') THEN CAST(CRS_ARR_TIME AS INTEGER) END AS arr
  FROM flight_records WHERE coalesce(TRY_CAST(CANCELLED AS INTEGER), 0) <> 1),
f AS (
  SELECT DISTINCT OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, day + to_minutes(dep // 100 * 60 + dep % 100) AS leaves,
         day + to_minutes(arr // 100 * 60 + arr % 100 + CASE WHEN arr < dep THEN 1440 ELSE 0 END) AS lands
  FROM text WHERE day IS NOT NULL AND dep <= 2400 AND dep % 100 < 60 AND arr <= 2400 AND arr % 100 < 60)
SELECT a.ORIGIN, a.DEST, b.DEST, a.OP_CARRIER, a.OP_CARRIER_FL_NUM, a.leaves, a.lands, b.OP_CARRIER, b.OP_CARRIER_FL_NUM,
       b.leaves, b.lands, date_diff('minute', a.lands, b.leaves) AS wait_minutes
FROM f a JOIN f b ON a.DEST = b.ORIGIN AND b.leaves BETWEEN a.lands + INTERVAL 45 MINUTE AND a.lands + INTERVAL 180 MINUTE"""
