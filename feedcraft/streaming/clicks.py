"""Capped sessionization of a click stream, with late clicks and restarts.

State is kept per user by ``applyInPandasWithState``: the last click and
session start that are final, plus the user's clicks that may still be
preceded by a late arrival (those not older than the watermark).  On every
micro-batch that touches a user:

* clicks older than the watermark can no longer gain an earlier neighbour,
  so their session is final and they are emitted once as ``final`` rows;
* the remaining clicks are emitted as a ``tail`` snapshot with the next
  version number, together with a ``mark`` row carrying that version.

A click that arrives before its user's last final one is kept as a ``late``
row.  It may join, split or shift sessions that are already stored, so readers
work out the sessions of such users anew from all their clicks.

The stored table is therefore: every ``final`` row, plus the ``tail`` rows
of each user's latest version, with late clicks worked in.  It equals the batch
result once all input is consumed, whatever the batch boundaries and however
late a click comes, and the state a user holds is bounded by the lateness
allowance.  Output goes through the exact-once file sink, and invalid clicks
(NULL user or unparseable time) bypass the state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedcraft.functions.dates import wall_clock_format
from feedcraft.operators.sessions import is_valid_click, parse_clicks, sessionize
from feedcraft.streaming.sinks import append_files, run_to_end

# The per-user step runs in Python workers; ship this module's code with the
# task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLICK_TEXT_SCHEMA = T.StructType([T.StructField("click_ts", T.StringType()), T.StructField("user_id", T.StringType())])
LATENESS = "3 days"  # few clicks arrive later than this; each makes readers redo its user's sessions
FRAME_ROWS = 50_000  # most rows that the per-user step hands on at once
_KINDS = np.array(["final", "tail", "late", "mark"], object)

_STEP_OUT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("sec", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("activity_time", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("version", T.LongType()),
])
_STATE = T.StructType([
    T.StructField("anchor_start", T.LongType()),
    T.StructField("anchor_last", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("pending", T.ArrayType(T.LongType())),
])


def _assign(secs: np.ndarray, anchor_start, anchor_last, gap: int, cap: int):
    """Session start and active seconds of each of the sorted ``secs`` that follow the anchor, and the new anchor."""
    if not len(secs):
        return secs, secs, anchor_start, anchor_last
    start = secs[0] if anchor_last is None else anchor_start
    gaps = np.diff(secs, prepend=secs[0] if anchor_last is None else anchor_last)
    pauses = np.append(np.flatnonzero(gaps >= gap), len(secs))
    starts, at = np.empty_like(secs), 0
    following = min(pauses[0], secs.searchsorted(start + cap))  # the click that opens the next session
    while following < len(secs):
        starts[at:following] = start
        at, start = following, secs[following]
        following = min(pauses[pauses.searchsorted(at, "right")], secs.searchsorted(start + cap))
    starts[at:] = start
    return starts, np.where(gaps <= gap, gaps, 0), int(start), int(secs[-1])


def _frames(user: str, version: int, secs: np.ndarray, starts: np.ndarray, activity: np.ndarray, sizes: list[int]) -> Iterator[pd.DataFrame]:
    """Output rows in frames of limited size, so that a user with very many clicks takes little memory.

    ``sizes`` tells how many rows of each of ``_KINDS`` there are; those beyond the end of a column are null there.
    """
    kinds = np.repeat(_KINDS, sizes)
    for i in range(0, len(kinds), FRAME_ROWS):
        kind = kinds[i : i + FRAME_ROWS]
        columns = []
        for values in (secs, starts, activity):
            known = values[i : i + FRAME_ROWS]
            filled = np.zeros(len(kind), np.int64)
            filled[: len(known)] = known
            columns.append(pd.arrays.IntegerArray(filled, np.arange(len(kind)) >= len(known)))
        yield pd.DataFrame(dict(zip(_STEP_OUT.names, (user, *columns, kind, version))), copy=False)


def _session_step(gap: int, cap: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user = key[0]
        anchor_start, anchor_last, version, pending = state.get if state.exists else (None, None, 0, None)
        secs = np.concatenate([np.array(pending or [], np.int64), *(pdf["sec"].to_numpy(np.int64) for pdf in batches)])
        secs.sort()
        in_order = 0 if anchor_last is None else secs.searchsorted(anchor_last)
        late, secs = secs[:in_order], secs[in_order:]
        still_open = secs.searchsorted(state.getCurrentWatermarkMs() // 1000)
        final, tail = secs[:still_open], secs[still_open:]
        starts, activity, anchor_start, anchor_last = _assign(final, anchor_start, anchor_last, gap, cap)
        open_starts, open_activity, _, _ = _assign(tail, anchor_start, anchor_last, gap, cap)
        version += 1
        state.update((anchor_start, anchor_last, version, tail.tolist()))
        starts, activity = np.append(starts, open_starts), np.append(activity, open_activity)
        yield from _frames(user, version, np.concatenate([final, tail, late]), starts, activity, [len(final), len(tail), len(late), 1])

    return step


def session_stream(spark: SparkSession, source: str, out_dir: str, gap: int = 3600, cap: int = 7200,
                   lateness: str = LATENESS, files_per_batch: int = 1) -> str:
    """Sessionize arriving click files into ``out_dir``; restartable from its checkpoints."""
    raw = spark.readStream.schema(CLICK_TEXT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    clicks = parse_clicks(raw)
    valid = clicks.where(is_valid_click()).withColumn("sec", F.unix_timestamp("click_ts"))
    steps = (
        valid.withWatermark("click_ts", lateness)
        .groupBy("user_id")
        .applyInPandasWithState(_session_step(gap, cap), _STEP_OUT, _STATE, "append", GroupStateTimeout.NoTimeout)
    )
    invalid = clicks.where(~is_valid_click()).select(
        "user_id", F.lit(None).cast("long").alias("sec"), F.lit(None).cast("long").alias("start"),
        F.lit(None).cast("long").alias("activity_time"), F.lit("final").alias("kind"),
        F.lit(0).cast("long").alias("version"), F.col("click_ts").alias("invalid_ts"),
    )
    steps = steps.withColumn("invalid_ts", F.lit(None).cast("timestamp"))
    path = f"{out_dir}/sessions"
    run_to_end(append_files(steps, f"{path}/valid", f"{out_dir}/_checkpoints/valid"))
    run_to_end(append_files(invalid, f"{path}/invalid", f"{out_dir}/_checkpoints/invalid"))
    return path


def read_sessions(spark: SparkSession, path: str, gap: int = 3600, cap: int = 7200) -> DataFrame:
    """Current sessions: final rows and each user's latest tail, worked out anew for users with late clicks.

    ``gap`` and ``cap`` must be those that the stream was started with.
    """
    valid = spark.read.parquet(f"{path}/valid")
    latest = valid.where(F.col("kind") == "mark").groupBy("user_id").agg(F.max("version").alias("version"))
    tails = valid.where(F.col("kind") == "tail").join(latest, ["user_id", "version"], "left_semi")
    rows = valid.where(F.col("kind").isin("final", "late")).unionByName(tails.select(valid.columns))
    late_users = valid.where(F.col("kind") == "late").select("user_id").distinct()
    in_order = rows.join(late_users, "user_id", "left_anti").select(
        "user_id",
        F.md5(F.concat(wall_clock_format(F.timestamp_seconds("start")), F.col("user_id"))).alias("session_id"),
        F.timestamp_seconds("sec").alias("click_ts"),
        "activity_time",
    )
    disturbed = rows.join(late_users, "user_id", "left_semi").select("user_id", F.timestamp_seconds("sec").alias("click_ts"))
    sessions = in_order.unionByName(sessionize(disturbed, gap, cap))
    invalid = spark.read.parquet(f"{path}/invalid").select(
        "user_id", F.lit(None).cast("string").alias("session_id"), F.col("invalid_ts").alias("click_ts"),
        F.lit(None).cast("long").alias("activity_time"),
    )
    return sessions.unionByName(invalid)
