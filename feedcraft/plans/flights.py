"""Flight records: typed reads from CSV, JSON and Parquet, and the data-sink jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcraft.functions.dates import parse_slash_date
from feedcraft.sinks import writers as W
from feedcraft.sources.readers import read_csv_typed, read_json_typed, read_table
from feedcraft.workspace import scratch_dir

FLIGHT_DATE_PATTERN = "M/d/y"
# Declared flight schema: a date, text codes and names, whole-number times and counts.
FLIGHT_DDL = (
    "FL_DATE DATE, OP_CARRIER STRING, OP_CARRIER_FL_NUM INT, ORIGIN STRING, ORIGIN_CITY_NAME STRING, "
    "DEST STRING, DEST_CITY_NAME STRING, CRS_DEP_TIME INT, DEP_TIME INT, WHEELS_ON INT, TAXI_IN INT, "
    "CRS_ARR_TIME INT, ARR_TIME INT, CANCELLED INT, DISTANCE INT"
)
_DDL_TYPES = {"DATE": T.DateType(), "STRING": T.StringType(), "INT": T.IntegerType()}
FLIGHT_SCHEMA = T.StructType(
    [T.StructField(name, _DDL_TYPES[kind]) for name, kind in (f.split() for f in FLIGHT_DDL.split(", "))]
)
FLIGHT_COLUMNS = FLIGHT_SCHEMA.names
SINK_PARTITIONS = 5
MAX_ROWS_PER_FILE = 10_000
FLIGHTS_DATABASE = "flights_db"
FLIGHTS_TABLE = "flight_data"


def load_flight_text(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_records")


def with_parsed_dates(flights: DataFrame, column: str = "FL_DATE") -> DataFrame:
    """``M/d/y`` text dates parsed in place (one- or two-digit month and day, four-digit year)."""
    return flights.withColumn(column, parse_slash_date(column))


def type_flights(text: DataFrame) -> DataFrame:
    """Text flights cast to the declared schema; values that do not fit become NULL."""
    cols = []
    for f in FLIGHT_SCHEMA.fields:
        if isinstance(f.dataType, T.DateType):
            cols.append(parse_slash_date(f.name).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return text.select(*cols)


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Flight CSV files with a header, by the declared schema; a malformed row fails the read."""
    return read_csv_typed(spark, path, FLIGHT_SCHEMA, FLIGHT_DATE_PATTERN, mode="FAILFAST")


def read_flights_json(spark: SparkSession, path: str) -> DataFrame:
    """Flight JSON lines typed by the DDL schema text and date pattern."""
    return read_json_typed(spark, path, FLIGHT_DDL, FLIGHT_DATE_PATTERN)


def read_flights_by_carrier(spark: SparkSession, path: str) -> DataFrame:
    """Flights stored in one directory per carrier, the carrier restored from directory names as text."""
    return (
        spark.read.option("basePath", path)
        .schema(FLIGHT_SCHEMA)
        .parquet(path)
        .select(*FLIGHT_COLUMNS)
    )


def typed_flights(spark: SparkSession, folder: str) -> DataFrame:
    return type_flights(load_flight_text(spark, folder))


def minutes_of_day(hhmm: Column) -> Column:
    """Minutes since midnight of a local time such as 5 (00:05), 1730 or 2400; NULL for anything else."""
    number = F.when(hhmm.rlike(r"^\d{1,4}$"), hhmm).try_cast("int")
    valid = ((number < 2400) & (number % 100 < 60)) | (number == 2400)
    return F.when(valid, F.floor(number / 100) * 60 + number % 100)


def delay_minutes(actual: str, scheduled: str) -> Column:
    """Minutes from the scheduled to the actual time across midnight, from -720 to 719."""
    late = minutes_of_day(F.col(actual)) - minutes_of_day(F.col(scheduled))
    return F.pmod(late + 720, F.lit(1440)) - 720


def flight_punctuality(flights: DataFrame, on_time_below: int = 15) -> DataFrame:
    """Per carrier and month: flights, cancellations, mean delays and the share of arrivals on time."""
    cancelled = F.coalesce(F.col("CANCELLED").try_cast("int") == 1, F.lit(False))
    dated = flights.withColumn("_date", parse_slash_date("FL_DATE")).where("_date is not null").select(
        "OP_CARRIER", F.year("_date").alias("yr"), F.month("_date").alias("mm"), cancelled.alias("_cancelled"),
        F.when(~cancelled, delay_minutes("DEP_TIME", "CRS_DEP_TIME")).alias("_departure"),
        F.when(~cancelled, delay_minutes("ARR_TIME", "CRS_ARR_TIME")).alias("_arrival"),
    )
    return dated.groupBy("OP_CARRIER", "yr", "mm").agg(
        F.count("*").alias("flights"),
        F.sum(F.col("_cancelled").cast("long")).alias("cancelled"),
        F.avg("_departure").alias("mean_dep_delay"),
        F.avg("_arrival").alias("mean_arr_delay"),
        F.avg((F.col("_arrival") < on_time_below).cast("int")).alias("on_time_share"),
    )


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def delay_seasons(flights: DataFrame) -> DataFrame:
    """Each carrier's mean arrival delay in every calendar month and over all its flights, side by side.

    The months are fixed, so all columns exist whatever the data holds, and one pass makes them all.
    """
    flown = flights.where(~F.coalesce(F.col("CANCELLED").try_cast("int") == 1, F.lit(False))).select(
        "OP_CARRIER", F.month(parse_slash_date("FL_DATE")).alias("month"), delay_minutes("ARR_TIME", "CRS_ARR_TIME").alias("delay")
    ).dropna(subset=["month", "delay"])
    months = [F.avg(F.when(F.col("month") == n, F.col("delay"))).alias(name) for n, name in enumerate(MONTHS, 1)]
    return flown.groupBy("OP_CARRIER").agg(*months, F.avg("delay").alias("all_year"))


# ------------------------------------------------------------------ queries

def flight_delay_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return delay_seasons(load_flight_text(spark, folder))


def flight_punctuality_query(spark: SparkSession, folder: str) -> DataFrame:
    return flight_punctuality(load_flight_text(spark, folder))


def flight_dates_parse(spark: SparkSession, folder: str) -> DataFrame:
    return with_parsed_dates(load_flight_text(spark, folder))


def flights_to_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Rebalance typed flights into five partitions, write Avro, read it back."""
    path = scratch_dir(spark, "flights_avro")
    W.write_avro(typed_flights(spark, folder), path, partitions=SINK_PARTITIONS)
    return W.read_avro(spark, path).select(*FLIGHT_COLUMNS)


def flights_json_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Write typed flights as JSON per carrier and origin, at most 10,000 rows a file, read them back."""
    path = scratch_dir(spark, "flights_json")
    W.write_json_partitioned(typed_flights(spark, folder), path, ["OP_CARRIER", "ORIGIN"], MAX_ROWS_PER_FILE)
    return read_json_partitioned_flights(spark, path)


def read_json_partitioned_flights(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(FLIGHT_SCHEMA.fields)
    return (
        spark.read.schema(schema)
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
        .select(*FLIGHT_COLUMNS)
    )


def flights_managed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store typed flights as a managed table in their own database and read the table by name."""
    location = scratch_dir(spark, "flights_db")
    tables = W.save_managed_table(spark, typed_flights(spark, folder), FLIGHTS_DATABASE, FLIGHTS_TABLE, location)
    if FLIGHTS_TABLE not in tables:
        raise RuntimeError(f"{FLIGHTS_TABLE} missing from {FLIGHTS_DATABASE}: {tables}")
    return spark.table(f"{FLIGHTS_DATABASE}.{FLIGHTS_TABLE}").select(*FLIGHT_COLUMNS)


def flights_partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    return W.partition_profile(load_flight_text(spark, folder), SINK_PARTITIONS)


def write_flights_by_carrier(flights: DataFrame, path: str) -> None:
    W.write_parquet_partitioned(flights, path, ["OP_CARRIER"])


def flights_parquet_read(spark: SparkSession, folder: str) -> DataFrame:
    """Store typed flights partitioned by carrier and read the directory back."""
    path = scratch_dir(spark, "flights_by_carrier")
    write_flights_by_carrier(typed_flights(spark, folder), path)
    return read_flights_by_carrier(spark, path)


# ------------------------------------------------------ expected-result SQL

_SLASH_DATE = ("CASE WHEN regexp_full_match(FL_DATE, '\\d{1,2}/\\d{1,2}/\\d{4}') "
               "THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END")


def _typed_flights_sql() -> str:
    cols = []
    for f in FLIGHT_SCHEMA.fields:
        if isinstance(f.dataType, T.DateType):
            cols.append(f"{_SLASH_DATE} AS {f.name}")
        elif isinstance(f.dataType, T.StringType):
            cols.append(f.name)
        else:
            cols.append(f"CASE WHEN regexp_full_match(trim({f.name}), '[+-]?\\d+') "
                        f"THEN TRY_CAST(trim({f.name}) AS INTEGER) END AS {f.name}")
    return "SELECT " + ", ".join(cols) + " FROM flight_records"


TYPED_FLIGHTS_SQL = _typed_flights_sql()
FLIGHT_DATES_PARSE_SQL = "SELECT * REPLACE (" + _SLASH_DATE + " AS FL_DATE) FROM flight_records"


def _minutes_sql(column: str) -> str:
    hhmm = f"CAST({column} AS INTEGER)"
    return (f"CASE WHEN regexp_full_match({column}, '\\d{{0,2}}[0-5]?\\d|2400') AND {hhmm} <= 2400 "
            f"THEN {hhmm} // 100 * 60 + {hhmm} % 100 END")


def _delay_sql(actual: str, scheduled: str) -> str:
    return f"({_minutes_sql(actual)} - {_minutes_sql(scheduled)} + 2160) % 1440 - 720"


FLIGHT_PUNCTUALITY_SQL = f"""
WITH dated AS (SELECT *, {_SLASH_DATE} AS day FROM flight_records),
flown AS (
  SELECT OP_CARRIER, day, coalesce(TRY_CAST(CANCELLED AS INTEGER) = 1, false) AS off,
         CASE WHEN NOT off THEN {_delay_sql("DEP_TIME", "CRS_DEP_TIME")} END AS dep,
         CASE WHEN NOT off THEN {_delay_sql("ARR_TIME", "CRS_ARR_TIME")} END AS arr
  FROM dated WHERE day IS NOT NULL)
SELECT OP_CARRIER, year(day) AS yr, month(day) AS mm, count(*) AS flights, count(*) FILTER (WHERE off) AS cancelled,
       avg(dep) AS mean_dep_delay, avg(arr) AS mean_arr_delay, avg(CAST(arr < 15 AS INTEGER)) AS on_time_share
FROM flown GROUP BY 1, 2, 3"""

FLIGHT_DELAY_SEASONS_SQL = f"""
WITH flown AS (
  SELECT OP_CARRIER, month({_SLASH_DATE}) AS m, {_delay_sql("ARR_TIME", "CRS_ARR_TIME")} AS delay
  FROM flight_records WHERE coalesce(TRY_CAST(CANCELLED AS INTEGER), 0) <> 1)
SELECT OP_CARRIER, {", ".join(f"avg(delay) FILTER (WHERE m = {n})" for n in range(1, 13))}, avg(delay) AS all_year
FROM flown WHERE m IS NOT NULL AND delay IS NOT NULL GROUP BY 1"""
