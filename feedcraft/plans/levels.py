"""Lasting breaks in daily demand: each vendor's trips per day, cut into periods that kept one level."""

from __future__ import annotations

from bisect import insort
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.plans.demand import accepted_trips_for

#: Shortest period in days; a shorter series is a period of its own.
SHORTEST_PERIOD = 7


def periods(values: list[int], shortest: int = SHORTEST_PERIOD) -> list[int]:
    """Where the periods of a series begin.

    The periods are those with the least sum of distances to their medians, plus a penalty for each after the first that
    grows with the usual change from day to day.  Of equal costs the fewest periods win, then the earliest starts.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    penalty = 2 * log(n) * float(np.abs(np.diff(values)).mean())
    # Best ways to cover the first ``end`` days: whole distances, number of periods and their starts.
    best: dict[int, tuple[int, int, list[int]]] = {0: (0, 0, [])}
    offers: list[dict[int, tuple]] = [{} for _ in range(n + 1)]
    for start in [0, *range(shortest, n - shortest + 1)]:
        if start:
            best[start] = min(offers[start].values(), key=_order(penalty))
            offers[start] = {}
        distance, count, starts = best[start]
        low, high, spread = [], [], 0  # the halves of the period's days, so far; the lower half is negated
        for end in range(start + 1, n + 1):
            spread += _add(low, high, values[end - 1])
            if end - start >= shortest and (end == n or end <= n - shortest):
                way = (distance + spread, count + 1, [*starts, start])
                known = offers[end].get(count + 1)
                if known is None or (way[0], way[2]) < (known[0], known[2]):
                    offers[end][count + 1] = way
    return min(offers[n].values(), key=_order(penalty))[2]


def _order(penalty: float):
    return lambda way: (way[0] + (way[1] - 1) * penalty, way[1], way[2])


def _add(low: list[int], high: list[int], value: int) -> int:
    """Add a value to the sorted halves of a set; returns by how much the sum of distances to the median grows."""
    if len(low) == len(high):
        median_low = low[-1] if low else value
        median_high = high[0] if high else value
        growth = max(median_low - value, value - median_high, 0)
        if high and value > high[0]:
            insort(high, value)
            low.append(high.pop(0))
        else:
            insort(low, value)
    else:
        growth = abs(value - low[-1])
        if value < low[-1]:
            insort(low, value)
            high.insert(0, low.pop())
        else:
            insort(high, value)
    return growth


def demand_levels(accepted: DataFrame, shortest: int = SHORTEST_PERIOD) -> DataFrame:
    """Each vendor's periods of one level, with the median of their trips per day; days without trips count as 0.

    Trips are counted per day first, so a task gets one row for each day of a vendor, however many trips it had.
    """
    daily = accepted.groupBy("vendor_id", "trip_date").agg(F.count("*").alias("trips"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        series = days.set_index(pd.to_datetime(days["trip_date"]))["trips"].sort_index().asfreq("D", fill_value=0)
        starts = periods([int(n) for n in series], shortest)
        ends = [*starts[1:], len(series)]
        return pd.DataFrame({
            "vendor_id": [days["vendor_id"].iloc[0]] * len(starts), "first_day": [series.index[s].date() for s in starts],
            "last_day": [series.index[e - 1].date() for e in ends],
            "trips_per_day": [float(np.median(series.iloc[s:e])) for s, e in zip(starts, ends)],
        })

    return daily.groupBy("vendor_id").applyInPandas(cut, "vendor_id string, first_day date, last_day date, trips_per_day double")


def demand_levels_query(spark: SparkSession, folder: str) -> DataFrame:
    return demand_levels(accepted_trips_for(spark, folder))
