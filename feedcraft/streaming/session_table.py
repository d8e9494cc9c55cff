"""A table of click sessions that stays right while clicks stream in, however late they come.

A late click can join two sessions, split one or shift all that follow it, but only within its user's *stretch* of
activity, in which no pause is longer than the inactivity gap.  Each batch therefore loads the stored clicks around its
own, works out the stretches that its clicks belong to, and cuts just those into sessions again.

The table is stored in parts by week and group of users.  A batch writes the parts that it changes anew, in a folder
with its number; the newest one of each part counts.  A batch that is repeated after a failure starts from the parts of
the batches before it and replaces its own, so no click is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.operators import sessions as S
from feedcraft.sinks.writers import write_parquet_partitioned
from feedcraft.streaming.clicks import CLICK_TEXT_SCHEMA
from feedcraft.streaming.sinks import BATCH, finished_batches, run_to_end
from feedcraft.workspace import checkpoint_root

#: Days and groups of users in a part of the table.
SPAN_DAYS, USER_GROUPS = 7, 4

_PART = ["span", "user_group"]
_SESSION = "user_id string, session_id string, click_ts timestamp, activity_time bigint"
_COLUMNS = ["user_id", "session_id", "click_ts", "activity_time"]


def _day(seconds: Column) -> Column:
    return F.floor(seconds / S.DAY_SECONDS)


def _in_parts(rows: DataFrame) -> DataFrame:
    """Rows with ``user_id`` and ``day``, and the part of the table that they belong to."""
    return rows.withColumns({"span": F.floor(F.col("day") / SPAN_DAYS).cast("int"), "user_group": F.pmod(F.hash("user_id"), F.lit(USER_GROUPS))})


def _stored(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest version of every part, from finished batches only."""
    folders = finished_batches(spark, path, before)
    schema = f"{_SESSION}, {BATCH} int, span int, user_group int"
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.option("basePath", path).schema(schema).parquet(*folders)
    newest = rows.groupBy(*_PART).agg(F.max(BATCH).alias(BATCH))
    return rows.join(newest, [BATCH, *_PART], "left_semi")


def _stretches(old: DataFrame, new: DataFrame, gap: int) -> tuple[DataFrame, DataFrame]:
    """All clicks of the stretches that ``new`` clicks belong to, and where each stretch starts and ends.

    A stretch that may go on beyond the days loaded makes the search go on with twice as many.
    """
    reach = 1
    while True:
        around = F.explode(F.sequence(F.col("day") - reach, F.col("day") + reach)).alias("day")
        days = _in_parts(new.select("user_id", around).distinct())
        near = old.join(days, [*_PART, "user_id", "day"], "left_semi").select("user_id", "click_ts", F.lit(None).cast("long").alias("new_day"))
        both = near.unionByName(new.select("user_id", "click_ts", F.col("day").alias("new_day")))
        # Two clicks exactly one gap apart lie in different sessions, but the second one's active time depends on the first.
        clicks = S.with_gaps(both, gap + 1).select("user_id", "click_ts", "new_day", F.col("_sec").alias("sec"), F.col("_island").alias("stretch")).checkpoint()
        ends = clicks.groupBy("user_id", "stretch").agg(
            F.min("sec").alias("first"), F.max("sec").alias("last"), F.min("new_day").alias("from_day"), F.max("new_day").alias("to_day")
        ).where("from_day is not null").checkpoint()
        unknown = (_day(F.col("first") - gap) < F.col("from_day") - reach) | (_day(F.col("last") + gap) > F.col("to_day") + reach)
        if ends.where(unknown).isEmpty():
            return clicks, ends
        reach *= 2


def merge_clicks(clicks: DataFrame, path: str, batch_id: int, gap: int = 3600, cap: int = 7200) -> None:
    """Work parsed valid ``clicks`` into the table at ``path`` as its batch ``batch_id``."""
    checkpoint_root(clicks.sparkSession)
    day = _day(F.unix_timestamp("click_ts")).alias("day")
    new = clicks.select("user_id", "click_ts", day)
    old = _stored(clicks.sparkSession, path, batch_id).select("*", day)
    around, ends = _stretches(old, new, gap)
    affected = around.join(ends.select("user_id", "stretch"), ["user_id", "stretch"], "left_semi").select("user_id", "click_ts")
    sessions = _in_parts(S.sessionize(affected, gap, cap).select("*", day))
    covered = ends.select("user_id", "first", "last", F.explode(F.sequence(_day(F.col("first")), _day(F.col("last")))).alias("day"))
    changed = _in_parts(covered.select("user_id", "day")).select(*_PART).distinct()
    replaced = F.expr("a.user_id = b.user_id and a.day = b.day and unix_timestamp(a.click_ts) between b.first and b.last")
    others = old.alias("a").join(covered.alias("b"), replaced, "left_anti").join(changed, _PART, "left_semi")
    write_parquet_partitioned(sessions.select(*_COLUMNS, *_PART).unionByName(others.select(*_COLUMNS, *_PART)), f"{path}/{BATCH}={batch_id}", _PART)


def session_table_stream(spark: SparkSession, source: str, out_dir: str, gap: int = 3600, cap: int = 7200, files_per_batch: int = 1) -> None:
    """Work arriving click files into the session table in ``out_dir``; goes on from its checkpoint when run again."""
    raw = spark.readStream.schema(CLICK_TEXT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        clicks = S.parse_clicks(batch)
        clicks.where(~S.is_valid_click()).write.mode("overwrite").parquet(f"{out_dir}/unusable/{BATCH}={batch_id}")
        merge_clicks(clicks.where(S.is_valid_click()), f"{out_dir}/sessions", batch_id, gap, cap)

    run_to_end(raw.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out_dir}/_checkpoint"))


def read_session_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every click so far with its session; those without a user or a valid time have none."""
    sessions = _stored(spark, f"{out_dir}/sessions").select(*_COLUMNS)
    folders = finished_batches(spark, f"{out_dir}/unusable")
    if not folders:
        return sessions
    unusable = spark.read.schema("user_id string, click_ts timestamp").parquet(*folders)
    none = {"session_id": F.lit(None).cast("string"), "activity_time": F.lit(None).cast("bigint")}
    return sessions.unionByName(unusable.withColumns(none))


def differing_sessions(table: DataFrame, clicks: DataFrame, gap: int = 3600, cap: int = 7200) -> DataFrame:
    """Rows that only the table has, or only the sessions worked out from all ``clicks`` at once."""
    sessions = S.sessionize(clicks, gap, cap).select(table.columns)
    # Counting both at once moves each row once; subtracting either from the other would move it twice.
    both = table.withColumn("_n", F.lit(1)).unionByName(sessions.withColumn("_n", F.lit(-1)))
    uneven = both.groupBy(*table.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return uneven.select(*table.columns, F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("_n")).drop("_n")
