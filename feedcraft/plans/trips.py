"""Taxi trip and daily weather feeds: validation, quarantine and enrichment.

Both feeds arrive as text.  Each is checked against its header, validated in
stages (see ``feedcraft.operators.quality``), cast to its declared types and
given derived columns; rejected rows are quarantined with a reason.  Accepted
trips are then left-joined to accepted weather by calendar day.

One ``annotate`` projection per feed computes the casts and every rule, so
the accepted rows, the rejects and the audits below are filters and
aggregates over the same scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcraft.functions.bands import rain_band, snow_band, temperature_band
from feedcraft.operators import quality as Q
from feedcraft.operators.schema import CastSpec, cast_by_spec, cast_expression, rename_checked, replace_token, require_columns
from feedcraft.sinks.writers import write_parquet_partitioned
from feedcraft.sources.readers import read_csv_by_header, read_table

# The trip feed's columns, in file order.
TRIP_COLUMNS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "pickup_longitude", "pickup_latitude", "rate_code", "store_and_fwd_flag", "dropoff_longitude",
    "dropoff_latitude", "payment_type", "fare_amount", "surcharge", "mta_tax", "tip_amount",
    "tolls_amount", "total_amount",
]
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Declared trip types; columns not listed stay text.
TRIP_TYPES = [
    CastSpec("pickup_datetime", "datetime", TIME_PATTERN),
    CastSpec("dropoff_datetime", "datetime", TIME_PATTERN),
    CastSpec("passenger_count", "int"),
    CastSpec("trip_distance", "double"),
    CastSpec("fare_amount", "double"),
    CastSpec("surcharge", "double"),
    CastSpec("mta_tax", "double"),
    CastSpec("tip_amount", "double"),
    CastSpec("tolls_amount", "double"),
    CastSpec("total_amount", "double"),
]
# Counts, distance and money may not be negative.
TRIP_NON_NEGATIVE = [
    "passenger_count", "trip_distance", "fare_amount", "surcharge", "mta_tax", "tip_amount",
    "tolls_amount", "total_amount",
]
TRIP_TIMES = ["pickup_datetime", "dropoff_datetime"]
MAX_TRIP_DISTANCE = 100

# The weather feed: a date and six measures.
WEATHER_MEASURES = [
    "maximumtemperature", "minimumtemperature", "averagetemperature", "precipitation", "snowfall", "snowdepth",
]
WEATHER_COLUMNS = ["date", *WEATHER_MEASURES]
WEATHER_DATE_PATTERN = "d-M-y"
WEATHER_DECIMAL = (14, 4)
TRACE_TOKEN = "T"  # a trace amount, stored as the smallest decimal step
TRACE_VALUE = "0.0001"
WEATHER_NON_NEGATIVE = ["precipitation", "snowfall", "snowdepth"]
WEATHER_TYPES = [CastSpec("weather_date", "date", WEATHER_DATE_PATTERN)] + [
    CastSpec(m, "decimal", WEATHER_DECIMAL) for m in WEATHER_MEASURES
]
BAND_COLUMNS = ["temperature_condition", "snowfall_condition", "snowdepth_condition", "rain_condition"]

_TYPED = "_typed_"


def _typed(name: str):
    return F.col(_TYPED + name)


def _trip_kind(name: str) -> str:
    for spec in TRIP_TYPES:
        if spec.name == name:
            return spec.kind
    return "string"


@dataclass
class Validated:
    """A feed after validation: the annotated rows and their two outputs."""

    annotated: DataFrame
    accepted: DataFrame
    rejected: DataFrame


# --------------------------------------------------------------------- trips

def trip_stages() -> list[Q.Stage]:
    shown_typed = {s.name: _typed(s.name) for s in TRIP_TYPES}
    return [
        Q.Stage(Q.non_negative(TRIP_NON_NEGATIVE)),
        Q.Stage(Q.timestamp_format(TRIP_TIMES, TIME_PATTERN)),
        Q.Stage(
            [
                Q.Rule(_typed("pickup_datetime") < _typed("dropoff_datetime"),
                       "pickup_datetime is not < dropoff_datetime"),
                Q.Rule(_typed("trip_distance") <= MAX_TRIP_DISTANCE,
                       f"trip_distance is not <= {MAX_TRIP_DISTANCE}"),
            ],
            shown=shown_typed,
        ),
    ]


def trip_features(pickup) -> list:
    """Pickup calendar date, hour 0-23 and weekday (Sunday 1 to Saturday 7)."""
    return [
        F.to_date(pickup).alias("trip_date"),
        F.hour(pickup).alias("trip_hour"),
        F.dayofweek(pickup).alias("trip_day_of_week"),
    ]


def validate_trips(raw: DataFrame, on_null: str = "drop") -> Validated:
    """Header check, staged rules, casts and features for a text trip feed."""
    df = require_columns(raw, TRIP_COLUMNS, "trip feed").select(*TRIP_COLUMNS)
    typed = [cast_expression(F.col(s.name), s).alias(_TYPED + s.name) for s in TRIP_TYPES]
    stages = trip_stages()
    annotated = Q.annotate(df.select(*TRIP_COLUMNS, *typed), stages, on_null)
    out_cols = [(_typed(c) if _trip_kind(c) != "string" else F.col(c)).alias(c) for c in TRIP_COLUMNS]
    accepted = Q.accepted_rows(annotated, [*out_cols, *trip_features(_typed("pickup_datetime"))])
    rejected = Q.rejected_rows(annotated, stages, TRIP_COLUMNS, {c: F.col(c) for c in TRIP_COLUMNS})
    return Validated(annotated, accepted, rejected)


# ------------------------------------------------------------------- weather

def prepare_weather(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Header check, ``date`` renamed ``weather_date``, trace tokens replaced, still text.

    ``keep`` names extra columns carried through unchanged.
    """
    df = require_columns(raw, WEATHER_COLUMNS, "weather feed").select(*WEATHER_COLUMNS, *keep)
    return replace_token(rename_checked(df, {"date": "weather_date"}), WEATHER_MEASURES, TRACE_TOKEN, TRACE_VALUE)


def weather_bands() -> list:
    return [
        temperature_band("averagetemperature").alias("temperature_condition"),
        snow_band("snowfall").alias("snowfall_condition"),
        snow_band("snowdepth").alias("snowdepth_condition"),
        rain_band("precipitation").alias("rain_condition"),
    ]


def weather_stages() -> list[Q.Stage]:
    return [
        Q.Stage(Q.non_negative(WEATHER_NON_NEGATIVE, value=F.col)),
        Q.Stage([Q.Rule(F.col("minimumtemperature") < F.col("maximumtemperature"),
                        "minimumtemperature is not < maximumtemperature")]),
    ]


WEATHER_OUTPUT = ["weather_date", *WEATHER_MEASURES]


def validate_weather(raw: DataFrame, on_null: str = "drop") -> Validated:
    """Rename, trace replacement, casts, staged rules and bands for a text weather feed."""
    typed = cast_by_spec(prepare_weather(raw), WEATHER_TYPES)
    stages = weather_stages()
    annotated = Q.annotate(typed, stages, on_null)
    accepted = Q.accepted_rows(annotated, [*[F.col(c) for c in WEATHER_OUTPUT], *weather_bands()])
    rejected = Q.rejected_rows(annotated, stages, WEATHER_OUTPUT, {c: F.col(c) for c in WEATHER_OUTPUT})
    return Validated(annotated, accepted, rejected)


# ---------------------------------------------------------------- enrichment

def enrich_by_day(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Accepted trips left-joined to accepted weather on ``trip_date = weather_date``.

    Every trip is kept; a date repeated in the weather feed repeats its trips.
    Spark broadcasts the weather side while it is below its size limit, and the
    trip side is then not shuffled for the join.
    """
    joined = trips.join(weather, trips["trip_date"] == weather["weather_date"], "left")
    return joined.select(*trips.columns, *weather.columns)


def enriched_schema() -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in TRIP_COLUMNS]
    kinds = {"datetime": T.TimestampType(), "int": T.IntegerType(), "double": T.DoubleType()}
    for i, c in enumerate(TRIP_COLUMNS):
        kind = _trip_kind(c)
        if kind != "string":
            fields[i] = T.StructField(c, kinds[kind])
    fields += [
        T.StructField("trip_date", T.DateType()),
        T.StructField("trip_hour", T.IntegerType()),
        T.StructField("trip_day_of_week", T.IntegerType()),
        T.StructField("weather_date", T.DateType()),
    ]
    fields += [T.StructField(m, T.DecimalType(*WEATHER_DECIMAL)) for m in WEATHER_MEASURES]
    fields += [T.StructField(b, T.StringType()) for b in BAND_COLUMNS]
    return T.StructType(fields)


def load_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The raw trip and weather feeds stored as text tables in ``folder``."""
    return read_table(spark, folder, "trip_records"), read_table(spark, folder, "weather_days")


def enriched_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, enriched trips from the raw feeds in ``folder`` (lazy, nothing written)."""
    trips, weather = load_feeds(spark, folder)
    return enrich_by_day(validate_trips(trips).accepted, validate_weather(weather).accepted)


# ------------------------------------------------------------------ the job

@dataclass
class JobOutputs:
    enriched: str
    trip_rejects: str
    weather_rejects: str


def run_trip_weather_job(trips_raw: DataFrame, weather_raw: DataFrame, out_dir: str) -> JobOutputs:
    """Validate both feeds, quarantine rejects and write the enriched table.

    Headers are checked for both feeds before anything is written, so a feed
    missing a column stops the job with no output.  Each output is written in
    overwrite mode, replacing whatever an earlier (possibly stopped) run left:
    rejects partitioned by reason, enriched trips by weather date.
    """
    require_columns(trips_raw, TRIP_COLUMNS, "trip feed")
    require_columns(weather_raw, WEATHER_COLUMNS, "weather feed")
    trips = validate_trips(trips_raw)
    weather = validate_weather(weather_raw)
    outputs = JobOutputs(f"{out_dir}/enriched", f"{out_dir}/trip_rejects", f"{out_dir}/weather_rejects")
    # Each output scans its feed anew: checking rows again costs less than keeping a copy of the whole feed.
    write_parquet_partitioned(trips.rejected, outputs.trip_rejects, ["rejectreason"])
    write_parquet_partitioned(weather.rejected, outputs.weather_rejects, ["rejectreason"])
    write_parquet_partitioned(enrich_by_day(trips.accepted, weather.accepted), outputs.enriched, ["weather_date"])
    return outputs


def run_trip_weather_job_from_csv(spark: SparkSession, trips_path: str, weather_path: str, out_dir: str) -> JobOutputs:
    """The job over CSV feeds with a header line in every file, every column read as text by its name."""
    trips = read_csv_by_header(spark, trips_path, TRIP_COLUMNS)
    weather = read_csv_by_header(spark, weather_path, WEATHER_COLUMNS)
    return run_trip_weather_job(trips, weather, out_dir)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The stored enriched table, partition column restored and columns in their declared order."""
    schema = enriched_schema()
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_rejects(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "rejectreason"]])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


# ------------------------------------------------------ expected-result SQL
# DuckDB statements over tables registered under their feed names, used by the
# tests to check the Spark jobs.  Layouts are pinned with regular expressions
# where DuckDB's parsers are looser than the documented formats.

_NUM = "TRY_CAST({c} AS DOUBLE)"
_TS = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
       "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")
_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?\\d+') THEN TRY_CAST(trim({c}) AS INTEGER) END"


def _trip_annotated_sql() -> str:
    typed = {
        "pickup_datetime": _TS.format(c="pickup_datetime"),
        "dropoff_datetime": _TS.format(c="dropoff_datetime"),
        "passenger_count": _INT.format(c="passenger_count"),
    }
    for c in ["trip_distance", "fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount", "total_amount"]:
        typed[c] = _NUM.format(c=c)
    typed_cols = ", ".join(f"{e} AS t_{c}" for c, e in typed.items())
    s1 = [(f"coalesce({_NUM.format(c=c)} >= 0, false)", f"coalesce({_NUM.format(c=c)} < 0, false)", f"{c} is negative")
          for c in TRIP_NON_NEGATIVE]
    s2 = [(f"t_{c} IS NOT NULL", f"t_{c} IS NULL", f"{c} datetime format is incorrect") for c in TRIP_TIMES]
    s3 = [("coalesce(t_pickup_datetime < t_dropoff_datetime, false)",
           "coalesce(NOT (t_pickup_datetime < t_dropoff_datetime), false)", "pickup_datetime is not < dropoff_datetime"),
          ("coalesce(t_trip_distance <= 100, false)", "coalesce(NOT (t_trip_distance <= 100), false)",
           "trip_distance is not <= 100")]

    def ok(stage):
        return " AND ".join(o for o, _, _ in stage)

    def reasons(stage):
        return "list_filter([" + ", ".join(f"CASE WHEN {f} THEN '{r}' END" for _, f, r in stage) + "], lambda x: x IS NOT NULL)"

    return f"""
trip_typed AS (SELECT *, {typed_cols} FROM trip_records),
trip_annotated AS (
  SELECT *,
    CASE WHEN NOT ({ok(s1)}) THEN 1 WHEN NOT ({ok(s2)}) THEN 2 WHEN NOT ({ok(s3)}) THEN 3 ELSE 0 END AS stop_stage,
    {reasons(s1)} AS r1, {reasons(s2)} AS r2, {reasons(s3)} AS r3
  FROM trip_typed),
trip_accepted AS (
  SELECT vendor_id, t_pickup_datetime AS pickup_datetime, t_dropoff_datetime AS dropoff_datetime,
    t_passenger_count AS passenger_count, t_trip_distance AS trip_distance, pickup_longitude, pickup_latitude,
    rate_code, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type,
    t_fare_amount AS fare_amount, t_surcharge AS surcharge, t_mta_tax AS mta_tax, t_tip_amount AS tip_amount,
    t_tolls_amount AS tolls_amount, t_total_amount AS total_amount,
    CAST(t_pickup_datetime AS DATE) AS trip_date, CAST(hour(t_pickup_datetime) AS INTEGER) AS trip_hour,
    CAST(dayofweek(t_pickup_datetime) + 1 AS INTEGER) AS trip_day_of_week
  FROM trip_annotated WHERE stop_stage = 0)"""


def _band_sql(col: str, bands) -> str:
    *steps, last = bands
    whens = " ".join(f"WHEN {col} {op} {v} THEN '{label}'" for op, v, label in steps)
    return f"CASE WHEN {col} IS NULL THEN NULL {whens} ELSE '{last}' END"


def _weather_annotated_sql() -> str:
    from feedcraft.functions.bands import RAIN_BANDS, SNOW_BANDS, TEMPERATURE_BANDS

    measures = ", ".join(
        f"TRY_CAST(CASE WHEN {m} = 'T' THEN '0.0001' ELSE {m} END AS DECIMAL(14,4)) AS {m}" for m in WEATHER_MEASURES
    )
    s1 = " AND ".join(f"coalesce({c} >= 0, false)" for c in WEATHER_NON_NEGATIVE)
    r1 = "list_filter([" + ", ".join(
        f"CASE WHEN coalesce({c} < 0, false) THEN '{c} is negative' END" for c in WEATHER_NON_NEGATIVE
    ) + "], lambda x: x IS NOT NULL)"
    return f"""
weather_typed AS (
  SELECT CASE WHEN regexp_full_match(date, '\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}')
              THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS weather_date, {measures}
  FROM weather_days),
weather_annotated AS (
  SELECT *,
    CASE WHEN NOT ({s1}) THEN 1
         WHEN NOT coalesce(minimumtemperature < maximumtemperature, false) THEN 2 ELSE 0 END AS stop_stage,
    {r1} AS r1,
    CASE WHEN coalesce(minimumtemperature >= maximumtemperature, false)
         THEN ['minimumtemperature is not < maximumtemperature'] ELSE [] END AS r2
  FROM weather_typed),
weather_accepted AS (
  SELECT weather_date, maximumtemperature, minimumtemperature, averagetemperature, precipitation, snowfall, snowdepth,
    {_band_sql("averagetemperature", TEMPERATURE_BANDS)} AS temperature_condition,
    {_band_sql("snowfall", SNOW_BANDS)} AS snowfall_condition,
    {_band_sql("snowdepth", SNOW_BANDS)} AS snowdepth_condition,
    {_band_sql("precipitation", RAIN_BANDS)} AS rain_condition
  FROM weather_annotated WHERE stop_stage = 0),
enriched AS (
  SELECT t.*, w.* FROM trip_accepted t LEFT JOIN weather_accepted w ON t.trip_date = w.weather_date)"""


FEEDS_SQL_PRELUDE = "WITH " + _trip_annotated_sql().strip() + "," + _weather_annotated_sql()
