"""Streaming trip jobs: validation with quarantine, enrichment, hourly pickup counts.

The trip feed arrives as files of text rows.  Validation is stateless, so the
batch rules (``feedcraft.plans.trips``) apply unchanged to the stream; each
output is its own exactly-once streaming query with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcraft.plans import trips as TR
from feedcraft.streaming.sinks import append_files, batch_summaries, run_to_end

TRIP_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TR.TRIP_COLUMNS])


def read_trip_stream(spark: SparkSession, source: str, fmt: str = "parquet", files_per_batch: int = 1) -> DataFrame:
    """The trip feed as a stream of arriving files, every column declared as text."""
    return (
        spark.readStream.schema(TRIP_TEXT_SCHEMA)
        .format(fmt)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("header", True)
        .load(source)
    )


def validate_trip_stream(spark: SparkSession, source: str, out_dir: str, fmt: str = "parquet",
                         files_per_batch: int = 1) -> tuple[str, str]:
    """Append accepted trips and quarantined rejects as they arrive; restartable from ``out_dir``."""
    validated = TR.validate_trips(read_trip_stream(spark, source, fmt, files_per_batch))
    accepted, rejects = f"{out_dir}/accepted", f"{out_dir}/rejects"
    run_to_end(append_files(validated.accepted, accepted, f"{out_dir}/_checkpoints/accepted"))
    run_to_end(append_files(validated.rejected, rejects, f"{out_dir}/_checkpoints/rejects"))
    return accepted, rejects


def enrich_trip_stream(spark: SparkSession, source: str, weather_raw: DataFrame, out_dir: str,
                       fmt: str = "parquet", files_per_batch: int = 1) -> str:
    """Accepted streaming trips left-joined to the static accepted weather, appended as they arrive."""
    trips = TR.validate_trips(read_trip_stream(spark, source, fmt, files_per_batch)).accepted
    weather = TR.validate_weather(weather_raw).accepted
    enriched = TR.enrich_by_day(trips, weather)
    path = f"{out_dir}/enriched"
    run_to_end(append_files(enriched, path, f"{out_dir}/_checkpoints/enriched"))
    return path


def hourly_pickups_stream(spark: SparkSession, source: str, out_dir: str, fmt: str = "parquet",
                          files_per_batch: int = 1) -> str:
    """Accepted trips per one-hour pickup window of each micro-batch, however late its rows arrive."""
    trips = TR.validate_trips(read_trip_stream(spark, source, fmt, files_per_batch)).accepted

    def hourly(batch: DataFrame) -> DataFrame:
        counts = batch.groupBy(F.window("pickup_datetime", "1 hour")).agg(F.count(F.lit(1)).alias("trips"))
        return counts.select(F.col("window.start").alias("window_start"), "trips")

    path = f"{out_dir}/hourly"
    run_to_end(batch_summaries(trips, hourly, path, f"{out_dir}/_checkpoints/hourly"))
    return path


def read_hourly_pickups(spark: SparkSession, path: str) -> DataFrame:
    """Accepted trips per hour over all micro-batches."""
    return spark.read.parquet(path).groupBy("window_start").agg(F.sum("trips").alias("trips"))
