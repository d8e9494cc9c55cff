"""Threshold banding: turn a numeric column into a small set of labels.

A band list is read top to bottom; the first threshold the value satisfies
gives the label, and a value that satisfies none takes the last label.
NULL in gives NULL out, so a missing reading never lands in an extreme band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARATORS = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
}

# Mean temperature in degrees Fahrenheit.
TEMPERATURE_BANDS = (("<", 32, "verycold"), ("<", 59, "cold"), ("<", 77, "normal"), ("<", 95, "hot"), "veryhot")
# Snowfall and snow depth in inches; 0.0001 is the value a trace ("T") is stored as.
SNOW_BANDS = (("<=", 0.0001, "nosnow"), ("<", 4, "moderate"), ("<", 15, "heavy"), "violent")
# Precipitation in inches; a trace counts as moderate rain.
RAIN_BANDS = (("<=", 0, "norain"), ("<", 0.3, "moderate"), ("<", 2, "heavy"), "violent")


def band(column: Column | str, bands: Sequence) -> Column:
    """Label ``column`` by ``bands``: ``(op, threshold, label)`` triples then a final label."""
    col = F.col(column) if isinstance(column, str) else column
    *steps, last = bands
    out = None
    for op, threshold, label in steps:
        cond = _COMPARATORS[op](col, F.lit(threshold))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    out = F.lit(last) if out is None else out.otherwise(F.lit(last))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(out)


def temperature_band(column: Column | str) -> Column:
    return band(column, TEMPERATURE_BANDS)


def snow_band(column: Column | str) -> Column:
    return band(column, SNOW_BANDS)


def rain_band(column: Column | str) -> Column:
    return band(column, RAIN_BANDS)
