"""Referrer counts over an access log read as a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedcraft.plans.access_log import parse_access_log, referrer_counts
from feedcraft.streaming.sinks import keyed_snapshot, read_keyed_snapshot, run_to_end


def referrer_count_stream(spark: SparkSession, source: str, out_dir: str, files_per_batch: int = 1) -> str:
    """Running requests per referring site, updated every micro-batch; restartable from ``out_dir``."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(source)
    counts = referrer_counts(parse_access_log(lines))
    path = f"{out_dir}/referrers"
    run_to_end(keyed_snapshot(counts, path, f"{out_dir}/_checkpoints/referrers"))
    return path


def read_referrer_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed_snapshot(spark, path, ["referrer"], ["count"])
