"""Streaming sinks that survive restarts without losing or repeating rows.

* Appends go through Spark's file sink: its commit log under the query's
  checkpoint makes every micro-batch land exactly once, and readers of the
  output see committed files only.
* Running aggregates (update mode) go through ``keyed_snapshot``: each
  micro-batch's changed rows are written to a directory named after the
  batch id, in overwrite mode, so a batch replayed after a failure replaces
  its own output.  The current table is the newest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BATCH = "batch_id"


def append_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> DataStreamWriter:
    """Exactly-once append of a streaming frame to files at ``path``."""
    return stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode(
        "append"
    )


def keyed_snapshot(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Update-mode rows written per micro-batch to ``path/batch_id=N`` (idempotent on replay)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode("update")


def read_keyed_snapshot(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest row per key over all committed batches."""
    rows = spark.read.parquet(path)
    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH)).alias("_last")
    return rows.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def batch_summaries(
    stream: DataFrame, summarise: Callable[[DataFrame], DataFrame], path: str, checkpoint: str
) -> DataStreamWriter:
    """A summary of each micro-batch, written to ``path/batch_id=N`` (idempotent on replay).

    No state is kept between batches, so no row can come too late; readers add the summaries up.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def finished_batches(spark: SparkSession, path: str, before: int | None = None) -> list[str]:
    """Folders ``path/batch_id=N`` that were written to their end, only with N below ``before`` if it is given."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration())
    done = [status.getPath().getParent().getName() for status in files.globStatus(hadoop(f"{path}/{BATCH}=*/_SUCCESS")) or []]
    numbers = sorted(int(name.split("=")[1]) for name in done)
    return [f"{path}/{BATCH}={n}" for n in numbers if before is None or n < before]


def run_to_end(writer: DataStreamWriter):
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
