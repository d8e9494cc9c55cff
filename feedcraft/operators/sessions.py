"""Click gaps and capped sessionization.

A click opens a new session when it comes ``gap`` seconds or more after the
user's previous click, or ``cap`` seconds or more after the current
session's first click.  Such sessions cannot be expressed with
``session_window`` (which merges events exactly one gap apart and has no
cap), so they are built from ordinary window functions and aggregates:

1. **Gaps and islands, skew-safe.**  Each click's gap to the user's previous
   click and its *island* number (islands are separated by gaps >= ``gap``)
   are computed inside ``(user, day)`` windows.  A per-user window over the
   much smaller summary of each day's pieces between such gaps carries the
   last click and the island count across day boundaries.  A user holding a large share of
   all clicks is therefore spread over many tasks instead of one.
2. **Cap inside islands.**  An island shorter than ``cap`` is one session
   starting at its first click, which is the common case and needs no more
   work.  In a longer one the next session starts at the first click at least
   ``cap`` after the last start.  Each of its days is summed up on its own: for
   every click that may open the day's first session, where the day's last one
   starts.  A walk over these summaries tells which start each day begins with,
   and the days are then cut into sessions independently.  A user who never
   pauses is thus spread over as many tasks as there are days.
3. **Ids.**  A session id is the MD5 of its first click's wall-clock time
   (``yyyy-MM-dd'T'HH:mm:ss.SSS`` plus ``Z``) followed by the user id.

Clicks with a NULL user or unparseable time take no part and get NULL
session columns; every input row comes out once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedcraft.functions.dates import wall_clock_format
from feedcraft.workspace import stored

CLICK_PATTERN = "yyyy-MM-dd HH:mm:ss"
DAY_SECONDS = 86_400

_SEC, _DAY, _LGAP, _PIECE, _ISLAND = "_sec", "_day", "_lgap", "_piece", "_island"
_PIECE_KEYS = ["user_id", _DAY, _PIECE]


def parse_clicks(raw: DataFrame, ts_col: str = "click_ts", user_col: str = "user_id",
                 pattern: str = CLICK_PATTERN) -> DataFrame:
    """Raw text clicks with the time parsed in place; bad times become NULL."""
    return raw.select(F.col(user_col).alias("user_id"),
                      F.try_to_timestamp(F.col(ts_col), F.lit(pattern)).alias("click_ts"))


def is_valid_click() -> Column:
    return F.col("user_id").isNotNull() & F.col("click_ts").isNotNull()


def _gaps_within_days(clicks: DataFrame, gap: int, bucket_seconds: int) -> DataFrame:
    """Valid clicks with the gap to their user's click before on the same day, and the day's pieces between long gaps numbered."""
    valid = clicks.where(is_valid_click()).withColumn(_SEC, F.unix_timestamp("click_ts"))
    valid = valid.withColumn(_DAY, F.floor(F.col(_SEC) / F.lit(bucket_seconds)))
    in_day = Window.partitionBy("user_id", _DAY).orderBy(_SEC)
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = valid.withColumn(_LGAP, F.col(_SEC) - F.lag(_SEC).over(in_day))
    return within.withColumn(_PIECE, F.count_if(F.col(_LGAP) >= gap).over(so_far))


def _islands(within: DataFrame, gap: int) -> DataFrame:
    """One row per piece of :func:`_gaps_within_days`: its first and last second, the gap before it and its island."""
    in_time = Window.partitionBy("user_id").orderBy("_first")
    pieces = within.groupBy(*_PIECE_KEYS).agg(F.min(_SEC).alias("_first"), F.max(_SEC).alias("_last"))
    pieces = pieces.withColumn("_first_gap", F.coalesce(F.col("_first") - F.lag("_last").over(in_time), F.lit(0)))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pieces.withColumn(_ISLAND, F.count_if(F.col("_first_gap") >= gap).over(so_far))


def with_gaps(clicks: DataFrame, gap: int, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Valid clicks with ``gap`` (seconds since the user's previous click, 0 for the first)
    and an island number that grows by one at each gap of at least ``gap`` seconds.

    Extra input columns are kept.
    """
    within = _gaps_within_days(clicks, gap, bucket_seconds)
    joined = within.join(_islands(within, gap).select(*_PIECE_KEYS, "_first_gap", _ISLAND), _PIECE_KEYS)
    return joined.withColumn("gap", F.coalesce(_LGAP, "_first_gap")).drop(_LGAP, _PIECE, "_first_gap")


def _entering_starts(days: DataFrame, cap: int) -> DataFrame:
    """For each day of an island, the session start that its first click finds.

    ``days`` has the sorted distinct seconds of one user, island and day in each row, and the island's first
    second.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            openers, lasts = [], []
            for secs in batch.pop("_secs"):
                following = np.searchsorted(secs, secs + cap)
                last = np.where(following < len(secs), following, np.arange(len(secs)))
                while not np.array_equal(last, last[last]):
                    last = last[last]
                # A start before the day ends less than a cap after the day's first click.
                reached = secs[last[: following[0] + 1]]
                differs = np.append(reached[1:] != reached[:-1], True)
                openers.append(secs[: following[0] + 1][differs])
                lasts.append(reached[differs])
            yield batch.assign(_openers=openers, _lasts=lasts)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        island, start = None, 0
        for batch in batches:
            entering = []
            for user, number, opened, openers, lasts in zip(
                batch["user_id"], batch["_island"], batch["_opened"], batch["_openers"], batch["_lasts"]
            ):
                if island != (user, number):
                    island, start = (user, number), opened
                entering.append(start)
                at = np.searchsorted(openers, start + cap)
                if at < len(openers):
                    start = lasts[at]
            yield batch[["user_id", "_island", "_day"]].assign(_entering=entering)

    key = f"user_id string, {_ISLAND} long, {_DAY} long"
    summaries = days.mapInPandas(summarise, f"{key}, _opened long, _openers array<long>, _lasts array<long>")
    in_order = summaries.repartition("user_id", _ISLAND).sortWithinPartitions("user_id", _ISLAND, _DAY)
    return in_order.mapInPandas(walk, f"{key}, _entering long")


def _session_starts(entering: Column, secs: Column, cap: int) -> Column:
    """The start that a day begins with and those within it, from its sorted distinct seconds."""
    zero = F.struct(entering.alias("last"), F.array(entering).alias("starts"))

    def step(acc: Column, x: Column) -> Column:
        opened = F.struct(x.alias("last"), F.concat(acc["starts"], F.array(x)).alias("starts"))
        return F.when(x - acc["last"] >= cap, opened).otherwise(acc)

    return F.aggregate(secs, zero, step, lambda acc: acc["starts"])


def _latest_at_or_before(starts: Column, sec: Column) -> Column:
    return F.aggregate(starts, F.lit(None).cast("bigint"), lambda acc, s: F.when(s <= sec, s).otherwise(acc))


def sessionize(clicks: DataFrame, gap: int = 3600, cap: int = 7200,
               bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """``user_id, session_id, click_ts, activity_time`` for every row of parsed ``clicks``.

    ``activity_time`` is the gap when it is at most ``gap``, else 0; both are
    NULL for clicks with a NULL user or time.  The clicks are read at once and kept with their gaps in a table
    of their own, from which everything else is worked out.
    """
    within = _gaps_within_days(clicks, gap, bucket_seconds)
    within = stored(within.unionByName(clicks.where(~is_valid_click()), allowMissingColumns=True), "click_gaps")
    valid = within.where(F.col(_SEC).isNotNull())
    island_w = Window.partitionBy("user_id", _ISLAND)
    pieces = _islands(valid, gap).withColumn("_opened", F.min("_first").over(island_w))
    pieces = stored(pieces.withColumn("_long", F.max("_last").over(island_w) - F.col("_opened") >= cap), "click_islands")

    # An island has one piece a day, since within a day only a long gap ends a piece.
    keys = ["user_id", _ISLAND, _DAY]
    days = valid.join(pieces.where("_long"), _PIECE_KEYS).groupBy(*keys).agg(
        F.first("_opened").alias("_opened"), F.array_sort(F.collect_set(_SEC)).alias("_secs")
    )
    cut = days.join(_entering_starts(days, cap), keys).select(
        *keys, _session_starts(F.col("_entering"), F.col("_secs"), cap).alias("_starts")
    )
    starts = pieces.join(cut, keys, "left").select(
        *_PIECE_KEYS, "_first_gap", F.coalesce("_starts", F.array("_opened")).alias("_starts")
    )
    assigned = valid.join(starts, _PIECE_KEYS).withColumn("gap", F.coalesce(_LGAP, "_first_gap")).withColumn(
        "_start", _latest_at_or_before(F.col("_starts"), F.col(_SEC))
    )
    session_id = F.md5(F.concat(wall_clock_format(F.timestamp_seconds("_start")), F.col("user_id")))
    activity = F.when(F.col("gap") <= gap, F.col("gap")).otherwise(F.lit(0)).cast("bigint")
    sessions = assigned.select("user_id", session_id.alias("session_id"), "click_ts", activity.alias("activity_time"))
    invalid = within.where(F.col(_SEC).isNull()).select(
        "user_id", F.lit(None).cast("string").alias("session_id"), "click_ts",
        F.lit(None).cast("bigint").alias("activity_time"),
    )
    return sessions.unionByName(invalid)


def event_gaps(clicks: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """``user_id, click_ts, gap`` for every valid click."""
    return with_gaps(clicks, bucket_seconds, bucket_seconds).select("user_id", "click_ts", F.col("gap").cast("bigint"))


def click_history(clicks: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Per user, time-ordered ``clicks`` and the aligned ``gaps``.

    Equal times are ordered with the larger gap first: of clicks in the same
    second, only the first can have a non-zero gap.
    """
    gapped = with_gaps(clicks, bucket_seconds, bucket_seconds)
    items = F.array_sort(F.collect_list(F.struct(F.col(_SEC), (-F.col("gap")).alias("_neg"),
                                                 F.col("click_ts"), F.col("gap").cast("bigint").alias("gap"))))
    return gapped.groupBy("user_id").agg(items.alias("_items")).select(
        "user_id",
        F.transform("_items", lambda x: x["click_ts"]).alias("clicks"),
        F.transform("_items", lambda x: x["gap"]).alias("gaps"),
    )
