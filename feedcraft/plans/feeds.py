"""Trip and weather feed jobs: quality outputs, the enrichment job, refreshes and audits."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcraft.operators import quality as Q
from feedcraft.operators.schema import cast_by_spec
from feedcraft.plans import trips as TR
from feedcraft.sinks.writers import write_csv, write_parquet_partitioned
from feedcraft.workspace import scratch_dir


def trip_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trips: typed, with pickup date, hour and weekday."""
    trips, _ = TR.load_feeds(spark, folder)
    return TR.validate_trips(trips).accepted


def weather_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted daily weather rows, typed and banded."""
    _, weather = TR.load_feeds(spark, folder)
    return TR.validate_weather(weather).accepted


def trip_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The trip quarantine, written partitioned by reason and read back."""
    trips, _ = TR.load_feeds(spark, folder)
    path = scratch_dir(spark, "trip_rejects")
    write_parquet_partitioned(TR.validate_trips(trips).rejected, path, ["rejectreason"])
    return TR.read_rejects(spark, path, TR.TRIP_COLUMNS)


def weather_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The weather quarantine, written partitioned by reason and read back."""
    _, weather = TR.load_feeds(spark, folder)
    path = scratch_dir(spark, "weather_rejects")
    write_parquet_partitioned(TR.validate_weather(weather).rejected, path, ["rejectreason"])
    return TR.read_rejects(spark, path, TR.WEATHER_OUTPUT)


def trip_weather_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job over the feeds in ``folder`` and return the stored enriched table."""
    trips, weather = TR.load_feeds(spark, folder)
    outputs = TR.run_trip_weather_job(trips, weather, scratch_dir(spark, "trip_weather_etl"))
    return TR.read_enriched(spark, outputs.enriched)


def csv_sink(spark: SparkSession, folder: str, single_file: bool = False) -> DataFrame:
    """Enriched trips written as CSV with a header and read back with the enriched schema."""
    path = scratch_dir(spark, "enriched_csv")
    write_csv(TR.enriched_trips(spark, folder), path, single_file=single_file)
    return spark.read.schema(TR.enriched_schema()).option("header", True).csv(path)


# ------------------------------------------------------------ partition refresh

def refresh_enriched_partitions(trips_batch: DataFrame, weather_raw: DataFrame, table_path: str) -> None:
    """Validate and enrich one delivery, replacing only the trip-date partitions it holds.

    Dynamic partition overwrite replaces exactly the ``trip_date`` directories
    present in the batch's enriched rows and leaves every other date alone,
    so re-running a batch reproduces the same table.
    """
    enriched = TR.enrich_by_day(TR.validate_trips(trips_batch).accepted, TR.validate_weather(weather_raw).accepted)
    (
        enriched.hint("rebalance", "trip_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trip_date")
        .parquet(table_path)
    )


def read_refreshed(spark: SparkSession, table_path: str) -> DataFrame:
    return TR.read_enriched(spark, table_path)


def refresh_in_batches(spark: SparkSession, batches: Iterable[DataFrame], weather_raw: DataFrame,
                       table_path: str) -> DataFrame:
    for batch in batches:
        refresh_enriched_partitions(batch, weather_raw, table_path)
    return read_refreshed(spark, table_path)


# ----------------------------------------------------------------- audits

def reject_reason_counts(trip_rejected: DataFrame, weather_rejected: DataFrame) -> DataFrame:
    """Quarantined rows per feed and exact reason."""
    both = trip_rejected.select(F.lit("trip").alias("feed"), "rejectreason").unionByName(
        weather_rejected.select(F.lit("weather").alias("feed"), "rejectreason")
    )
    return both.groupBy("feed", "rejectreason").agg(F.count(F.lit(1)).alias("rejects"))


def reject_reason_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    trips, weather = TR.load_feeds(spark, folder)
    return reject_reason_counts(TR.validate_trips(trips).rejected, TR.validate_weather(weather).rejected)


def delivered_copies(raw: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with the number of times it was delivered.

    A grouping aggregate, so repeats are counted map-side before the shuffle.
    """
    return raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def trip_dedup(spark: SparkSession, folder: str) -> DataFrame:
    trips, _ = TR.load_feeds(spark, folder)
    return delivered_copies(trips.select(*TR.TRIP_COLUMNS), TR.TRIP_COLUMNS)


def unaccounted_rows(validated: TR.Validated, columns: list[str]) -> DataFrame:
    """Distinct raw rows that produced no accepted row, with fate 'rejected' or 'dropped'."""
    return (
        validated.annotated.where(F.col(Q.VERDICT) != Q.ACCEPTED)
        .select(*columns, F.col(Q.VERDICT).alias("fate"))
        .distinct()
    )


def trips_unaccounted(spark: SparkSession, folder: str) -> DataFrame:
    trips, _ = TR.load_feeds(spark, folder)
    return unaccounted_rows(TR.validate_trips(trips), TR.TRIP_COLUMNS)


def trips_per_date(accepted_trips: DataFrame) -> DataFrame:
    return accepted_trips.groupBy("trip_date").agg(F.count(F.lit(1)).alias("trips"))


def unmatched_trip_days(accepted_trips: DataFrame, accepted_weather: DataFrame) -> DataFrame:
    """Trip dates with accepted trips but no accepted weather row of that date."""
    dates = accepted_weather.where(F.col("weather_date").isNotNull()).select(
        F.col("weather_date").alias("trip_date")
    ).distinct()
    return trips_per_date(accepted_trips).join(dates, "trip_date", "left_anti")


def unmatched_trip_days_query(spark: SparkSession, folder: str) -> DataFrame:
    trips, weather = TR.load_feeds(spark, folder)
    return unmatched_trip_days(TR.validate_trips(trips).accepted, TR.validate_weather(weather).accepted)


def repeated_weather_days(accepted_trips: DataFrame, accepted_weather: DataFrame) -> DataFrame:
    """Weather dates accepted more than once, with the trips each would multiply."""
    repeated = (
        accepted_weather.where(F.col("weather_date").isNotNull())
        .groupBy("weather_date").agg(F.count(F.lit(1)).alias("readings"))
        .where(F.col("readings") >= 2)
    )
    per_date = trips_per_date(accepted_trips).withColumnRenamed("trip_date", "weather_date")
    joined = repeated.join(per_date, "weather_date", "left")  # both have one row per date
    return joined.select("weather_date", "readings", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))


def repeated_weather_days_query(spark: SparkSession, folder: str) -> DataFrame:
    trips, weather = TR.load_feeds(spark, folder)
    return repeated_weather_days(TR.validate_trips(trips).accepted, TR.validate_weather(weather).accepted)


# -------------------------------------------------------------- feed profile

def column_profile(raw: DataFrame, feed: str) -> DataFrame:
    """One row per column of a text feed: rows, gaps, distinct values, extremes and the commonest value.

    Values are counted once per column in a partial aggregate; everything else comes from those counts.
    """
    values = raw.unpivot([], raw.columns, "column_name", "value").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    known = F.col("value").isNotNull()
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value")))
    return values.groupBy(F.lit(feed).alias("feed"), "column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        top["value"].alias("top_value"), F.coalesce(-top["n"], F.lit(0)).alias("top_count"),
    )


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of both raw feeds, to be read before rules for them are set."""
    trips, weather = TR.load_feeds(spark, folder)
    trips, weather = trips.select(*TR.TRIP_COLUMNS), weather.select(*TR.WEATHER_COLUMNS)
    return column_profile(trips, "trip").unionByName(column_profile(weather, "weather"))


# ------------------------------------------------------------ weather upsert

ARRIVAL = "_arrival"


def with_arrival_order(scan: DataFrame) -> DataFrame:
    """Tag rows of a file scan with their arrival order: file name, then row position in the file."""
    return scan.withColumn(ARRIVAL, F.struct(F.col("_metadata.file_name").alias("file"),
                                             F.col("_metadata.row_index").alias("row")))


def typed_readings(weather_raw: DataFrame) -> DataFrame:
    """Weather rows with a parseable date, traces replaced and measures cast, arrival order kept."""
    keep = (ARRIVAL,) if ARRIVAL in weather_raw.columns else ()
    prepared = TR.prepare_weather(weather_raw, keep)
    return cast_by_spec(prepared, TR.WEATHER_TYPES).where(F.col("weather_date").isNotNull())


def latest_per_key(rows: DataFrame, key: str, order: str, values: list[str]) -> DataFrame:
    """The values of the last row per key in ``order``, NULL values included.

    ``max_by`` is a partial aggregate: each task keeps one candidate per key,
    so a key repeated many times costs no more than one held once.
    """
    pick = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_last")
    return rows.groupBy(key).agg(pick).select(key, *[F.col(f"_last.{v}").alias(v) for v in values])


def current_weather(weather_raw: DataFrame) -> DataFrame:
    """One reading per date: the last delivered row of that date (file order, then row order)."""
    if ARRIVAL not in weather_raw.columns:
        weather_raw = with_arrival_order(weather_raw)
    return latest_per_key(typed_readings(weather_raw), "weather_date", ARRIVAL, TR.WEATHER_MEASURES)


def weather_calendar(readings: DataFrame) -> DataFrame:
    """Every day from the first to the last of ``readings`` (one row per date), with missing measures estimated.

    A measure that is NULL or negative where it may not be lies on the straight line between its nearest known
    days, rounded to its scale; before the first and after the last known day it keeps that day's value.
    ``estimated`` counts such measures.  The ordered part has one row per calendar day, however large the feeds.
    """
    span = readings.agg(F.min("weather_date").alias("first"), F.max("weather_date").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("weather_date")).join(readings, "weather_date", "left")
    scale = TR.WEATHER_DECIMAL[1]
    up_to_now, from_now = (Window.orderBy("weather_date").rowsBetween(*frame) for frame in
                           ((Window.unboundedPreceding, Window.currentRow), (Window.currentRow, Window.unboundedFollowing)))
    sides, values, missing = [], [], []
    for m in TR.WEATHER_MEASURES:
        known = F.col(m).isNotNull() & ((F.col(m) >= 0) if m in TR.WEATHER_NON_NEGATIVE else F.lit(True))
        # Whole steps of the last decimal place keep the arithmetic exact.
        steps = F.struct(F.col("weather_date").alias("day"), (F.col(m) * 10**scale).cast("decimal(20,0)").alias("steps"))
        reading = F.when(known, steps)
        sides += [F.last(reading, True).over(up_to_now).alias(f"{m}_before"), F.first(reading, True).over(from_now).alias(f"{m}_after")]
        before, after = f"{m}_before", f"{m}_after"
        length = f"datediff({after}.day, {before}.day)"
        sum_ = f"({before}.steps * datediff({after}.day, weather_date) + {after}.steps * datediff(weather_date, {before}.day))"
        between = f"CAST(sign({sum_}) AS INT) * ((2 * abs({sum_}) + {length}) div (2 * {length}))"
        value = f"CASE WHEN {length} > 0 THEN {between} ELSE coalesce({before}.steps, {after}.steps) END"
        values.append(F.expr(f"CAST(CAST({value} AS DECIMAL(20,0)) * {10**-scale:.{scale}f} AS DECIMAL({TR.WEATHER_DECIMAL[0]},{scale}))").alias(m))
        missing.append(F.expr(f"CAST(NOT ({before}.day <=> weather_date) AS INT)"))
    return days.select("weather_date", *sides).select("weather_date", *values, reduce(add, missing).alias("estimated"))


def weather_calendar_query(spark: SparkSession, folder: str) -> DataFrame:
    return weather_calendar(current_weather(TR.load_feeds(spark, folder)[1]))


def merge_latest_readings(spark: SparkSession, table_path: str, delivery: DataFrame) -> DataFrame:
    """Merge a delivery of weather rows into the keyed table at ``table_path``.

    Rows of the delivery replace stored rows of the same date, and among
    themselves the last arrival wins; replaying a delivery leaves the table
    unchanged.  Each merge writes a new version beside the old ones, and the
    newest complete version is the table, so a failed write changes nothing.
    """
    merged = current_weather(delivery)
    complete, newest = _versions(spark, table_path)
    if complete is not None:
        stored = spark.read.parquet(f"{table_path}/version={complete}").withColumn("_batch", F.lit(0))
        both = stored.unionByName(merged.withColumn("_batch", F.lit(1)))
        merged = latest_per_key(both, "weather_date", "_batch", TR.WEATHER_MEASURES)
    written = f"{table_path}/version={newest + 1}"
    merged.write.parquet(written)
    return spark.read.parquet(written)


def _versions(spark: SparkSession, table_path: str) -> tuple[int | None, int]:
    """The newest complete version of a table, or None, and the newest that was begun, or 0."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(table_path).getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(path(f"{table_path}/version=*")) or []
    begun = sorted(int(status.getPath().getName().split("=")[1]) for status in found)
    complete = [n for n in begun if files.exists(path(f"{table_path}/version={n}/_SUCCESS"))]
    return (complete or [None])[-1], (begun or [0])[-1]


def weather_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole weather feed into an empty keyed table and return the table."""
    _, weather = TR.load_feeds(spark, folder)
    return merge_latest_readings(spark, scratch_dir(spark, "weather_current"), with_arrival_order(weather))


# ------------------------------------------------------ expected-result SQL

def _shown(c: str) -> str:
    return f"CASE WHEN stop_stage = 3 THEN CAST(t_{c} AS VARCHAR) ELSE {c} END AS {c}" if c in {
        s.name for s in TR.TRIP_TYPES} else c


_TRIP_REASONS = "CASE stop_stage WHEN 1 THEN r1 WHEN 2 THEN r2 ELSE r3 END"
_WEATHER_REASONS = "CASE stop_stage WHEN 1 THEN r1 ELSE r2 END"

TRIP_QUALITY_SQL = TR.FEEDS_SQL_PRELUDE + "\nSELECT * FROM trip_accepted"
WEATHER_QUALITY_SQL = TR.FEEDS_SQL_PRELUDE + "\nSELECT * FROM weather_accepted"
ENRICHED_TRIPS_SQL = TR.FEEDS_SQL_PRELUDE + "\nSELECT * FROM enriched"
TRIP_REJECTS_SQL = TR.FEEDS_SQL_PRELUDE + f"""
SELECT {", ".join(_shown(c) for c in TR.TRIP_COLUMNS)}, unnest({_TRIP_REASONS}) AS rejectreason
FROM trip_annotated WHERE stop_stage > 0"""
WEATHER_REJECTS_SQL = TR.FEEDS_SQL_PRELUDE + f"""
SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in TR.WEATHER_OUTPUT)},
       unnest({_WEATHER_REASONS}) AS rejectreason
FROM weather_annotated WHERE stop_stage > 0"""
REJECT_REASON_COUNTS_SQL = TR.FEEDS_SQL_PRELUDE + f""",
reasons AS (
  SELECT 'trip' AS feed, unnest({_TRIP_REASONS}) AS rejectreason FROM trip_annotated WHERE stop_stage > 0
  UNION ALL
  SELECT 'weather', unnest({_WEATHER_REASONS}) FROM weather_annotated WHERE stop_stage > 0)
SELECT feed, rejectreason, count(*) AS rejects FROM reasons GROUP BY ALL"""
TRIP_DEDUP_SQL = f"""
SELECT {", ".join(TR.TRIP_COLUMNS)}, count(*) AS copies FROM trip_records GROUP BY ALL"""
TRIPS_UNACCOUNTED_SQL = TR.FEEDS_SQL_PRELUDE + f"""
SELECT DISTINCT {", ".join(TR.TRIP_COLUMNS)},
       CASE WHEN len({_TRIP_REASONS}) > 0 THEN 'rejected' ELSE 'dropped' END AS fate
FROM trip_annotated WHERE stop_stage > 0"""
UNMATCHED_TRIP_DAYS_SQL = TR.FEEDS_SQL_PRELUDE + """
SELECT trip_date, count(*) AS trips FROM trip_accepted
WHERE trip_date NOT IN (SELECT weather_date FROM weather_accepted WHERE weather_date IS NOT NULL)
GROUP BY trip_date"""
REPEATED_WEATHER_DAYS_SQL = TR.FEEDS_SQL_PRELUDE + """
SELECT w.weather_date, w.readings, coalesce(t.trips, 0) AS trips
FROM (SELECT weather_date, count(*) AS readings FROM weather_accepted
      WHERE weather_date IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) w
LEFT JOIN (SELECT trip_date, count(*) AS trips FROM trip_accepted GROUP BY 1) t ON t.trip_date = w.weather_date"""
CURRENT_WEATHER_CTE = f"""
weather_arrivals AS (
  SELECT row_number() OVER () AS arrival,
    CASE WHEN regexp_full_match(date, '\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}')
         THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS weather_date,
    {", ".join(f"TRY_CAST(CASE WHEN {m} = 'T' THEN '0.0001' ELSE {m} END AS DECIMAL(14,4)) AS {m}"
               for m in TR.WEATHER_MEASURES)}
  FROM weather_days),
weather_current AS (
  SELECT weather_date, {", ".join(TR.WEATHER_MEASURES)} FROM weather_arrivals WHERE weather_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY weather_date ORDER BY arrival DESC) = 1)"""
WEATHER_UPSERT_SQL = "WITH " + CURRENT_WEATHER_CTE.strip() + "\nSELECT * FROM weather_current"


def _profile_sql(feed: str, table: str, column: str) -> str:
    return f"""
SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS nulls,
       count(DISTINCT {column}) AS distinct_values, min({column}) AS min_value, max({column}) AS max_value,
       (SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value,
       coalesce((SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY n DESC LIMIT 1), 0) AS top_count
FROM {table}"""


FEED_PROFILE_SQL = " UNION ALL ".join(
    [_profile_sql("trip", "trip_records", c) for c in TR.TRIP_COLUMNS]
    + [_profile_sql("weather", "weather_days", c) for c in TR.WEATHER_COLUMNS]
)
WEATHER_CALENDAR_SQL = f"""
WITH {CURRENT_WEATHER_CTE.strip()},
days AS (SELECT CAST(unnest(generate_series(min(weather_date), max(weather_date), INTERVAL 1 DAY)) AS DATE) AS weather_date FROM weather_current),
known AS (SELECT weather_date AS day, measure, CAST(value * 10000 AS HUGEINT) AS steps
          FROM (UNPIVOT weather_current ON {", ".join(TR.WEATHER_MEASURES)} INTO NAME measure VALUE value)
          WHERE value >= 0 OR measure NOT IN ({", ".join(f"'{m}'" for m in TR.WEATHER_NON_NEGATIVE)})),
grid AS (SELECT weather_date, unnest({TR.WEATHER_MEASURES}) AS measure FROM days),
sides AS (SELECT g.weather_date, g.measure, a.day AS d0, a.steps AS s0, b.day AS d1, b.steps AS s1, b.day - a.day AS n,
                 a.steps * (b.day - g.weather_date) + b.steps * (g.weather_date - a.day) AS total
          FROM grid g ASOF LEFT JOIN known a ON g.measure = a.measure AND g.weather_date >= a.day
          ASOF LEFT JOIN known b ON g.measure = b.measure AND g.weather_date <= b.day),
filled AS (SELECT weather_date, measure, d0 IS DISTINCT FROM weather_date AS guessed,
                  CASE WHEN n > 0 THEN sign(total) * ((2 * abs(total) + n) // (2 * n)) ELSE coalesce(s0, s1) END AS steps FROM sides)
SELECT weather_date, {", ".join(f"CAST(max(steps) FILTER (WHERE measure = '{m}') AS DECIMAL(20,0)) * 0.0001 AS {m}" for m in TR.WEATHER_MEASURES)},
       count(*) FILTER (WHERE guessed) AS estimated
FROM filled GROUP BY 1"""
