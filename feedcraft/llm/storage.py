"""Intermediate tables in the shared folder that the session names for checkpoints.

A written table cuts the lineage: when an executor is lost, later steps read the files again instead of
repeating the work that made them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcraft.workspace import scratch_dir


#: Column that numbers rows while decisions on them are made.
ROW = "_row_of_this_stage"
_FILE, _PLACE, _BEFORE = "_file_of_this_stage", "_place_in_file", "_rows_in_files_before"


class Stored:
    """A table that this run has written; ``rows`` reads it, ``remove`` deletes its files."""

    def __init__(self, df: DataFrame, purpose: str):
        self.spark = df.sparkSession
        self.path = scratch_dir(self.spark, purpose)
        df.write.parquet(self.path)
        self.rows = self.spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        """Delete the files; call it only when nothing will read ``rows`` any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and return it as read back from its files."""
    return Stored(df, purpose).rows


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes the shuffle files of every query as soon as the query has ended.

    Otherwise they stay until the driver happens to collect garbage, so a job of many steps holds the files of all.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, also for rows that are alike or have no id.

    Whole Parquet files need no copy: file and place in it tell their rows apart, however often they are read.
    Rows of anything else are stored with their numbers.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.row_index").alias(_PLACE))
        counts = placed.groupBy(_FILE).agg(F.max(_PLACE).alias("last"), F.count("*").alias("n"), F.count_distinct(_PLACE).alias("places"))
        before = F.sum("n").over(Window.orderBy(_FILE)) - F.col("n")
        files = stored(counts.withColumn(_BEFORE, before), "numbered_files")
        whole = files.where("n <> last + 1 OR places <> n").isEmpty()
    except AnalysisException:  # the rows do not come from Parquet files
        whole = False
    if not whole:
        return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered_documents")
    rows = placed.join(F.broadcast(files.select(_FILE, _BEFORE)), _FILE)
    return rows.withColumn(ROW, F.col(_BEFORE) + F.col(_PLACE)).drop(_FILE, _PLACE, _BEFORE)


def by_row(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of :func:`numbered` rows with the row's number as ``doc_id``, for decisions on single rows."""
    return rows.select(F.col(ROW).alias("doc_id"), *columns)


def only(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Those :func:`numbered` rows whose number is a ``doc_id`` in ``chosen``, without their numbers."""
    return rows.join(chosen.select(F.col("doc_id").alias(ROW)), ROW, "left_semi").drop(ROW)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one Parquet file or folder for each table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
