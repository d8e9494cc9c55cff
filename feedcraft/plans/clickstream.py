"""The clickstream job: capped sessions stored by day, and activity reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcraft.operators import sessions as S
from feedcraft.operators.schema import require_columns
from feedcraft.sinks.writers import write_parquet_partitioned
from feedcraft.sources.readers import read_csv_by_header, read_table
from feedcraft.workspace import scratch_dir

CLICK_COLUMNS = ["click_ts", "user_id"]
SESSION_GAP = 3600  # seconds of inactivity that end a session
SESSION_CAP = 7200  # longest a session may run from its first click
CALENDAR_KEYS = ["yr", "mm", "dd"]

STORED_SESSIONS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("click_ts", T.TimestampType()),
    T.StructField("activity_time", T.LongType()),
    T.StructField("yr", T.IntegerType()),
    T.StructField("mm", T.IntegerType()),
    T.StructField("dd", T.IntegerType()),
])


def load_clicks(spark: SparkSession, folder: str) -> DataFrame:
    raw = require_columns(read_table(spark, folder, "click_events"), CLICK_COLUMNS, "click feed")
    return S.parse_clicks(raw)


def with_calendar_keys(df: DataFrame, ts: str = "click_ts") -> DataFrame:
    return df.withColumns({"yr": F.year(ts), "mm": F.month(ts), "dd": F.dayofmonth(ts)})


def run_clickstream_job(clicks: DataFrame, out_path: str, gap: int = SESSION_GAP, cap: int = SESSION_CAP) -> None:
    """Sessionize parsed clicks and store them as Parquet partitioned by ``yr, mm, dd`` (replacing any earlier run)."""
    write_parquet_partitioned(with_calendar_keys(S.sessionize(clicks, gap, cap)), out_path, CALENDAR_KEYS)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SESSIONS).parquet(path).select(*STORED_SESSIONS.names)


def stored_sessions(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_dir(spark, "click_sessions")
    run_clickstream_job(load_clicks(spark, folder), path)
    return read_sessions(spark, path)


def active_time(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Seconds of activity per user and calendar keys; a gap counts on the later click's day."""
    return (
        sessions.where(F.col("session_id").isNotNull())
        .groupBy("user_id", *keys)
        .agg(F.sum("activity_time").cast("bigint").alias("activity_time"))
    )


def session_summary(sessions: DataFrame) -> DataFrame:
    return (
        sessions.where(F.col("session_id").isNotNull())
        .groupBy("user_id", "session_id")
        .agg(
            F.min("click_ts").alias("session_start"),
            F.max("click_ts").alias("session_end"),
            F.count(F.lit(1)).alias("clicks"),
            F.sum("activity_time").cast("bigint").alias("activity_time"),
        )
    )


def top_users(monthly: DataFrame, n: int = 10) -> DataFrame:
    """Per month, users ranked by activity (dense rank, ties kept) up to rank ``n``."""
    w = Window.partitionBy("yr", "mm").orderBy(F.desc("activity_time"))
    return monthly.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= n).select(
        "yr", "mm", "user_id", "activity_time", "rank"
    )


def daily_active_users(clicks: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct users per click date, by mergeable sketches that err by less than 1%."""
    return (
        clicks.where(S.is_valid_click())
        .groupBy(F.to_date("click_ts").alias("click_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).alias("active_users"))
    )


def store_daily_users(clicks: DataFrame, path: str, sketch_bits: int = 14) -> None:
    """Store one summary of each day's users: a sketch of at most ``2 ** sketch_bits`` hashed ids."""
    days = clicks.where(S.is_valid_click()).groupBy(F.to_date("click_ts").alias("day"))
    days.agg(F.theta_sketch_agg("user_id", sketch_bits).alias("users")).write.mode("overwrite").parquet(path)


def users_in_both(summaries: DataFrame, periods: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate from :func:`store_daily_users` how many users were active in a period and how many of them in another too.

    ``periods`` has ``period`` (any key), ``first_day`` and ``last_day``, and the other period as ``other_first`` and
    ``other_last``.  Returns ``period``, ``active_users`` and ``returning_users``; periods without clicks have no row.
    """
    def users(first: str, last: str, name: str) -> DataFrame:
        met = periods.join(summaries, F.col("day").between(F.col(first), F.col(last)))
        return met.groupBy("period").agg(F.theta_union_agg("users", sketch_bits).alias(name))

    both = users("first_day", "last_day", "users").join(users("other_first", "other_last", "others"), "period", "left")
    shared = F.when(F.col("others").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("users", "others"))).otherwise(F.lit(0))
    return both.select("period", F.theta_sketch_estimate("users").alias("active_users"), shared.cast("bigint").alias("returning_users"))


def returning_users(summaries: DataFrame) -> DataFrame:
    """Users of each calendar month, and those who were also active in the month before."""
    months = summaries.select(F.trunc("day", "month").alias("period")).distinct()
    earlier = F.add_months("period", -1)
    periods = months.select("period", F.col("period").alias("first_day"), F.last_day("period").alias("last_day"), earlier.alias("other_first"), F.last_day(earlier).alias("other_last"))
    return users_in_both(summaries, periods).withColumnRenamed("period", "month")


def rolling_active_users(clicks: DataFrame) -> DataFrame:
    """Per date with clicks: distinct users of that day and of the 7 and 30 days that end with it.

    A user counts from a day of activity until the trailing days run out or the next such day takes over, so
    each active day adds one user and removes one; the running sums go over one row per calendar date.
    """
    days = clicks.where(S.is_valid_click()).select("user_id", F.to_date("click_ts").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    change = lambda day, daily, weekly, monthly: F.struct(
        day.alias("click_date"), F.lit(daily).alias("daily"), F.lit(weekly).alias("weekly"), F.lit(monthly).alias("monthly")
    )
    changes = days.withColumn("following", following).select(F.explode(F.array(
        change(F.col("day"), 1, 1, 1),
        change(F.least(F.date_add("day", 7), "following"), 0, -1, 0),
        change(F.least(F.date_add("day", 30), "following"), 0, 0, -1),
    )).alias("change"))
    dates = changes.select("change.*").groupBy("click_date").agg(*[F.sum(c).alias(c) for c in ("daily", "weekly", "monthly")])
    so_far = Window.orderBy("click_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dates.select(
        "click_date", F.col("daily").alias("daily_users"),
        F.sum("weekly").over(so_far).alias("weekly_users"), F.sum("monthly").over(so_far).alias("monthly_users"),
    ).where("daily_users > 0").withColumn("stickiness", F.col("daily_users") / F.col("monthly_users"))


def run_clickstream_job_from_csv(spark: SparkSession, clicks_path: str, out_path: str) -> dict[str, DataFrame]:
    """The job over CSV files with header lines: stores the sessions and reports active time per day and month.

    A file without one of the columns stops the job before anything is written; a rerun replaces the sessions.
    """
    run_clickstream_job(S.parse_clicks(read_csv_by_header(spark, clicks_path, CLICK_COLUMNS)), out_path)
    sessions = read_sessions(spark, out_path)
    return {
        "sessions": sessions,
        "daily": active_time(sessions, ["yr", "mm", "dd"]),
        "monthly": active_time(sessions, ["yr", "mm"]),
    }


# ------------------------------------------------------------------ queries

def returning_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_dir(spark, "daily_users")
    store_daily_users(load_clicks(spark, folder), path)
    return returning_users(spark.read.parquet(path))


def rolling_active_users_query(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_active_users(load_clicks(spark, folder))


def clickstream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return stored_sessions(spark, folder)


def sessionize_half_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with a twelve-hour inactivity gap and a one-day cap."""
    return S.sessionize(load_clicks(spark, folder), gap=43_200, cap=86_400)


def sessions_for_reports(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The stored session table at ``table`` or, without one, the sessions of the clicks in ``folder``, not stored by day."""
    if table:
        return read_sessions(spark, table)
    return with_calendar_keys(S.sessionize(load_clicks(spark, folder), SESSION_GAP, SESSION_CAP))


def active_time_daily(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    return active_time(sessions_for_reports(spark, folder, table), ["yr", "mm", "dd"])


def active_time_monthly(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    return active_time(sessions_for_reports(spark, folder, table), ["yr", "mm"])


def session_summary_query(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    return session_summary(sessions_for_reports(spark, folder, table))


def top_users_by_activity(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    return top_users(active_time(sessions_for_reports(spark, folder, table), ["yr", "mm"]))


def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return S.event_gaps(load_clicks(spark, folder))


def click_history(spark: SparkSession, folder: str) -> DataFrame:
    return S.click_history(load_clicks(spark, folder))


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return daily_active_users(load_clicks(spark, folder))


# ------------------------------------------------------ expected-result SQL

VALID_CLICKS_CTE = """
clicks AS (
  SELECT user_id, CASE WHEN regexp_full_match(click_ts, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                       THEN try_strptime(click_ts, '%Y-%m-%d %H:%M:%S') END AS click_ts
  FROM click_events),
gaps AS (
  SELECT user_id, click_ts,
         coalesce(epoch(click_ts) - epoch(lag(click_ts) OVER (PARTITION BY user_id ORDER BY click_ts)), 0) AS gap
  FROM clicks WHERE user_id IS NOT NULL AND click_ts IS NOT NULL)"""
EVENT_GAPS_SQL = "WITH " + VALID_CLICKS_CTE.strip() + "\nSELECT user_id, click_ts, CAST(gap AS BIGINT) AS gap FROM gaps"
CLICK_HISTORY_SQL = "WITH " + VALID_CLICKS_CTE.strip() + """
SELECT user_id, list(click_ts ORDER BY click_ts, gap DESC) AS clicks,
       list(CAST(gap AS BIGINT) ORDER BY click_ts, gap DESC) AS gaps
FROM gaps GROUP BY 1"""
ROLLING_ACTIVE_USERS_SQL = "WITH " + VALID_CLICKS_CTE.strip() + """,
days AS (SELECT DISTINCT user_id, CAST(click_ts AS DATE) AS day FROM gaps),
dates AS (SELECT DISTINCT day AS click_date FROM days)
SELECT click_date, count(DISTINCT user_id) FILTER (WHERE day = click_date) AS daily_users,
       count(DISTINCT user_id) FILTER (WHERE day > click_date - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users, daily_users / monthly_users AS stickiness
FROM dates JOIN days ON day <= click_date AND day > click_date - 30 GROUP BY 1"""
