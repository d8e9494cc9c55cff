"""Exact duplicates by a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by digest.  A delivery is reduced to
one row per digest, joined against the index by a sort-merge anti-join that does not move the index, and
what is new is appended; the next delivery meets it there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.llm.storage import ROW, numbered, only, read_table, stored
from feedcraft.workspace import scratch_dir

#: Characters that do not count when texts are compared.
BLANKS = r"[\x20\x09-\x0D]+"

_COLUMNS = "digest BINARY, keep_id BIGINT, group_size BIGINT"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without blanks; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, ""), 256))


class DigestIndex:
    """The digests seen so far, kept in ``path``; opening an existing folder goes on with its content."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} ({_COLUMNS}) USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
            f"INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def unseen(self, digests: DataFrame) -> DataFrame:
        """The rows whose digest is not in the index."""
        return digests.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")

    def append(self, digests: DataFrame) -> None:
        """Add rows of ``digest, keep_id, group_size`` that are not in the index yet."""
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))  # one task per bucket: one new file each
        digests.repartition(self.buckets, bucket).write.insertInto(self.table)

    def rows(self) -> DataFrame:
        """All digests, read without their buckets so that a join on a very common digest can be split."""
        return self.spark.read.schema(_COLUMNS).parquet(self.path)


def deduplicate(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for each document of a delivery whether its text is new.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Among equal new texts the row
    with the most characters stays, then the one with the smallest id; rows without one come last.  Texts that an earlier delivery
    brought are dropped in favour of the row kept then.  Returns ``doc_id``, ``keep_id``, ``group_size``
    (copies in the delivery that brought the text first), ``kept`` and ``digest``, one row per document;
    an empty delivery gives an empty result and leaves the index as it is.
    """
    keys = stored(
        documents.select("doc_id", text_digest(F.col("text")).alias("digest"), F.length("text").alias("chars")), "digests"
    )
    best = F.min(F.struct(-F.coalesce("chars", F.lit(0)), F.isnull("doc_id"), "doc_id"))["doc_id"]
    found = keys.groupBy("digest").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    index.append(stored(index.unseen(found), "new_digests"))
    return keys.join(index.rows(), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the session's shared folder."""
    return DigestIndex(spark, scratch_dir(spark, "digest_index"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal text that stays, the size of its group and the text's digest."""
    decided = deduplicate(read_table(spark, folder, "documents"), new_index(spark))
    return decided.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: the longest, then the one with the smallest id.

    Rows without an id come last, and of rows that repeat an id and text one stays.
    """
    rows = numbered(docs)
    place = F.struct(F.isnull("doc_id"), F.col("doc_id"), F.col(ROW).alias("row"))
    keys = rows.select(text_digest(F.col("text")).alias("digest"), F.length("text").alias("chars"), place.alias("place"))
    best = F.min(F.struct(-F.coalesce("chars", F.lit(0)), "place"))["place"]["row"]
    found = stored(keys.groupBy("digest").agg(best.alias("keep_id"), F.count("*").alias("group_size")), "digests")
    index = new_index(spark)
    new = stored(index.unseen(found), "new_digests")
    index.append(new)
    return only(rows, new.withColumnRenamed("keep_id", "doc_id"))
