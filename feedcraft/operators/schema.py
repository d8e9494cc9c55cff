"""Schema guards and casts for feeds that arrive as text.

* ``require_columns`` - the header contract: every expected name present.
* ``rename_checked`` - rename after a guard that reports all missing names.
* ``cast_by_spec`` - cast columns in place from ``(name, type, detail)`` specs,
  all in one projection, turning unparseable text into NULL.
* ``replace_token`` - replace one exact cell value (a trace ``T``) in chosen columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when a frame lacks columns a step needs."""

    def __init__(self, missing: Sequence[str], where: str = "frame"):
        self.missing = list(missing)
        super().__init__(f"{where} is missing expected columns: {', '.join(self.missing)}")


def check_columns(df: DataFrame, names: Iterable[str], where: str = "frame") -> None:
    """Case-sensitive presence check; raises listing every missing name."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(missing, where)


def require_columns(df: DataFrame, expected: Sequence[str], where: str = "feed") -> DataFrame:
    """Header contract: trim the frame's column names, then require every expected name.

    Order and extra columns do not matter; names compare case-sensitively.
    """
    trimmed = df.toDF(*[c.strip() for c in df.columns])
    check_columns(trimmed, [e.strip() for e in expected], where)
    return trimmed


def rename_checked(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename columns (old name to new); an error lists every old name that the frame lacks."""
    check_columns(df, renames.keys())
    return df.withColumnsRenamed(renames)


@dataclass(frozen=True)
class CastSpec:
    """How one column is typed: ``kind`` is string, int, long, double, decimal, datetime or date.

    ``detail`` is ``(precision, scale)`` for decimal and the pattern for datetime and date.
    """

    name: str
    kind: str
    detail: object = None


def cast_expression(column: Column, spec: CastSpec) -> Column:
    kind = spec.kind
    if kind == "string":
        return column.cast("string")
    if kind in ("int", "long", "double"):
        return column.try_cast({"int": "int", "long": "bigint", "double": "double"}[kind])
    if kind == "decimal":
        precision, scale = spec.detail
        return column.try_cast(f"decimal({precision},{scale})")
    if kind == "datetime":
        return F.try_to_timestamp(column, F.lit(spec.detail))
    if kind == "date":
        return F.try_to_date(column, spec.detail)
    raise ValueError(f"unknown type {kind!r} for column {spec.name}")


def cast_by_spec(df: DataFrame, specs: Sequence[CastSpec]) -> DataFrame:
    """Cast the listed columns in place, keeping column order, in a single projection."""
    by_name = {s.name: s for s in specs}
    check_columns(df, by_name.keys())
    return df.select(
        *[cast_expression(F.col(c), by_name[c]).alias(c) if c in by_name else F.col(c) for c in df.columns]
    )


def replace_token(df: DataFrame, columns: Sequence[str], token: str, value: str) -> DataFrame:
    """Replace cells exactly equal to ``token`` with ``value`` in ``columns``; other text is untouched."""
    check_columns(df, columns)
    return df.replace({token: value}, subset=list(columns))
