"""Writers. Every writer overwrites its target, as a rerun of a batch job should.

Files are written in parallel by default; ``single_file=True`` funnels the
output through one task and is meant for small reports only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's built-in Avro format, addressed by class name so no short-name
# registration is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header line in every file; text keeps its leading and trailing blanks."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, single_file: bool = False) -> None:
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").parquet(path)


def write_parquet_partitioned(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Parquet in one directory per key value.

    Rows are first clustered by the keys (a rebalance, not a plain
    repartition) so each task writes few files, while adaptive execution
    splits a key value holding a large share of the rows over several tasks
    instead of funnelling it through one.
    """
    writer = df.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*keys).parquet(path)


def write_json_partitioned(df: DataFrame, path: str, keys: Sequence[str], max_records_per_file: int) -> None:
    """JSON lines in one directory per key combination, no file above ``max_records_per_file`` rows.

    Rows are first clustered by the keys, as for Parquet, so that a directory gets few files.
    """
    (
        df.hint("rebalance", *keys).write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*keys)
        .option("maxRecordsPerFile", max_records_per_file)
        .json(path)
    )


def write_avro(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Avro files, from ``partitions`` evenly rebalanced partitions when given."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("overwrite").format(AVRO_FORMAT).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def save_managed_table(
    spark: SparkSession, df: DataFrame, database: str, table: str, location: str | None = None
) -> list[str]:
    """Create ``database`` if absent, make it current, overwrite ``table`` and list the database's tables."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    spark.catalog.setCurrentDatabase(database)
    df.write.mode("overwrite").saveAsTable(f"{database}.{table}")
    return [t.name for t in spark.catalog.listTables(database)]


def partition_profile(df: DataFrame, partitions: int) -> DataFrame:
    """Rebalance into ``partitions`` partitions and count rows in each (0 for an empty one)."""
    counts = (
        df.repartition(partitions)
        .groupBy(F.spark_partition_id().alias("partition_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    ids = df.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(F.broadcast(counts), "partition_id", "left").select(
        "partition_id", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
