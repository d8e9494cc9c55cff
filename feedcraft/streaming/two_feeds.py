"""Trips enriched with the weather of their day while both feeds stream in, whichever comes first and however late.

Both feeds are one stream, so each batch knows exactly which rows came before it.  It joins its own trips with all
readings so far, and its own readings with all earlier trips of their dates; every pair is written once.  Trips that have
met no reading yet are written apart.  They belong to the result only as long as their date has none, which readers
check against the stored weather, so a first reading replaces such rows without any file being changed.

No row is too late, since nothing is forgotten: earlier rows are stored tables, not state.  A batch that is repeated after
a failure replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcraft.plans import trips as TR
from feedcraft.streaming.sinks import BATCH, finished_batches, run_to_end
from feedcraft.streaming.trips import TRIP_TEXT_SCHEMA, read_trip_stream

WEATHER_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TR.WEATHER_COLUMNS])


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The rows of all finished batches below ``path``, or of those before one; None if there are none."""
    folders = finished_batches(spark, path, before)
    return spark.read.parquet(*folders) if folders else None


def _with_earlier(spark: SparkSession, path: str, batch_id: int, own: DataFrame) -> DataFrame:
    earlier = read_batches(spark, path, batch_id)
    return own if earlier is None else earlier.unionByName(own)


def enrich_batch(trips_raw: DataFrame, weather_raw: DataFrame, out_dir: str, batch_id: int) -> None:
    """Validate the text rows of one batch of both feeds and add what they bring to the tables in ``out_dir``."""
    spark = trips_raw.sparkSession
    at = lambda name: f"{out_dir}/{name}/{BATCH}={batch_id}"
    trips, weather = TR.validate_trips(trips_raw), TR.validate_weather(weather_raw)
    trips.rejected.write.mode("overwrite").parquet(at("trip_rejects"))
    weather.rejected.write.mode("overwrite").parquet(at("weather_rejects"))
    # Files in order of date let later batches skip most of them when a reading asks for the trips of its day.
    trips.accepted.sortWithinPartitions("trip_date").write.mode("overwrite").parquet(at("trips"))
    weather.accepted.write.mode("overwrite").parquet(at("weather"))
    new_trips, new_weather = spark.read.parquet(at("trips")), spark.read.parquet(at("weather"))

    readings = _with_earlier(spark, f"{out_dir}/weather", batch_id, new_weather)
    enriched = TR.enrich_by_day(new_trips, readings)
    earlier = read_batches(spark, f"{out_dir}/trips", batch_id)
    dates = [row[0] for row in new_weather.select("weather_date").distinct().collect()]  # no more than the calendar has
    if earlier is not None and dates:
        of_these_days = earlier.where(F.col("trip_date").isin(dates))
        enriched = enriched.unionByName(TR.enrich_by_day(of_these_days, new_weather).where("weather_date is not null"))
    enriched.write.mode("overwrite").parquet(at("enriched"))


def trip_weather_stream(spark: SparkSession, trips_source: str, weather_source: str, out_dir: str, files_per_batch: int = 1) -> None:
    """Enrich arriving trip files with arriving weather files; goes on from its checkpoint when run again."""
    weather = spark.readStream.schema(WEATHER_TEXT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(weather_source)
    trips = read_trip_stream(spark, trips_source, files_per_batch=files_per_batch)
    rows = {"trip": F.struct(*TR.TRIP_COLUMNS), "weather": F.struct(*TR.WEATHER_COLUMNS)}
    feeds = trips.select(rows["trip"].alias("trip")).unionByName(weather.select(rows["weather"].alias("weather")), allowMissingColumns=True)

    def enrich(batch: DataFrame, batch_id: int) -> None:
        received = []
        for feed, schema in (("trip", TRIP_TEXT_SCHEMA), ("weather", WEATHER_TEXT_SCHEMA)):
            path = f"{out_dir}/received/{feed}/{BATCH}={batch_id}"  # written once, read by each output of the feed
            batch.where(f"{feed} is not null").select(f"{feed}.*").write.mode("overwrite").parquet(path)
            received.append(spark.read.schema(schema).parquet(path))
        enrich_batch(*received, out_dir, batch_id)

    run_to_end(feeds.writeStream.foreachBatch(enrich).option("checkpointLocation", f"{out_dir}/_checkpoint"))


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    """The enriched trips so far; trips without weather only while their date has no accepted reading."""
    rows = read_batches(spark, f"{out_dir}/enriched")
    if rows is None:
        return spark.createDataFrame([], TR.enriched_schema())
    dates = read_batches(spark, f"{out_dir}/weather").select(F.col("weather_date").alias("trip_date")).distinct()
    alone = rows.where("weather_date is null").join(dates, "trip_date", "left_anti").select(rows.columns)
    return rows.where("weather_date is not null").union(alone)
