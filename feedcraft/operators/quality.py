"""Staged data-quality rules with a quarantine, evaluated in one pass.

A feed is checked in *stages*.  A row reaches a stage only if every rule of
every earlier stage held.  Within a stage each rule is three-valued:

* true - the rule holds;
* false - the rule fails, and the row is quarantined with the rule's reason;
* NULL - an operand is NULL: the rule neither holds nor fails (unless the rule
  says NULL fails, as a format check does).

A row is accepted when every rule of every stage holds.  A row is rejected
once per failed rule of the *first* stage that does not fully hold.  A row
whose first non-holding stage has only NULL outcomes is in neither output;
``on_null="reject"`` turns such outcomes into failures instead.

All rules become columns of one projection, so the accepted and rejected
outputs are two filters over the same annotated frame: the scan and the
casts are shared, and callers that write both sides can persist it once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"
REJECTED = "rejected"
DROPPED = "dropped"

VERDICT = "_verdict"
REASONS = "_reasons"
STOP_STAGE = "_stop_stage"
HOLDS = "_holds"


@dataclass(frozen=True)
class Rule:
    """A named condition; ``reason`` is the quarantine text when it is false."""

    condition: Column
    reason: str
    null_fails: bool = False


@dataclass
class Stage:
    """Rules checked together; ``shown`` renders reject columns for rows stopped here."""

    rules: Sequence[Rule]
    shown: dict[str, Column] = field(default_factory=dict)


_OPERATORS: dict[str, Callable[[Column, Column], Column]] = {
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}


def as_number(column: str) -> Column:
    """A text or numeric column read as a double; non-numeric text is NULL."""
    return F.col(column).try_cast("double")


def non_negative(columns: Sequence[str], value: Callable[[str], Column] = as_number) -> list[Rule]:
    """``<col> >= 0`` for each column, reason ``<col> is negative``."""
    return [Rule(value(c) >= 0, f"{c} is negative") for c in columns]


def timestamp_format(columns: Sequence[str], pattern: str = "yyyy-MM-dd HH:mm:ss") -> list[Rule]:
    """Text parses with ``pattern``; NULL fails. Reason ``<col> datetime format is incorrect``."""
    return [
        Rule(F.try_to_timestamp(F.col(c), F.lit(pattern)).isNotNull(), f"{c} datetime format is incorrect", True)
        for c in columns
    ]


def compare(left: str, op: str, right: str | int | float, right_is_column: bool | None = None) -> Rule:
    """``left <op> right`` where right is a column name or a literal. Reason ``<left> is not <op> <right>``."""
    if op not in _OPERATORS:
        raise ValueError(f"unsupported comparison operator {op!r}")
    if right_is_column is None:
        right_is_column = isinstance(right, str)
    rhs = F.col(right) if right_is_column else F.lit(right)
    return Rule(_OPERATORS[op](F.col(left), rhs), f"{left} is not {op} {right}")


def _outcome(rule: Rule, on_null: str) -> tuple[Column, Column]:
    """(holds, fails) booleans that are never NULL."""
    holds = F.coalesce(rule.condition, F.lit(False))
    if rule.null_fails or on_null == "reject":
        fails = ~holds
    else:
        fails = F.coalesce(~rule.condition, F.lit(False))
    return holds, fails


def annotate(df: DataFrame, stages: Sequence[Stage], on_null: str = "drop") -> DataFrame:
    """Add the verdict, the reasons of the stopping stage and that stage's number."""
    if on_null not in ("drop", "reject"):
        raise ValueError("on_null must be 'drop' or 'reject'")
    stage_ok: list[Column] = []
    stage_reasons: list[Column] = []
    for stage in stages:
        outcomes = [_outcome(r, on_null) for r in stage.rules]
        stage_ok.append(reduce(lambda a, b: a & b, [h for h, _ in outcomes], F.lit(True)))
        stage_reasons.append(
            F.filter(F.array(*[F.when(f, F.lit(r.reason)) for r, (_, f) in zip(stage.rules, outcomes)]),
                     lambda x: x.isNotNull())
        )
    # First stage that does not fully hold; len(stages) means accepted.
    stop = F.lit(len(stages))
    for i in reversed(range(len(stages))):
        stop = F.when(~stage_ok[i], F.lit(i)).otherwise(stop)
    reasons = F.array().cast("array<string>")
    for i in reversed(range(len(stages))):
        reasons = F.when(F.col(STOP_STAGE) == i, stage_reasons[i]).otherwise(reasons)
    # Accepted rows are filtered by the plain conjunction, so that the filter holds each rule once.
    staged = df.withColumns({STOP_STAGE: stop, HOLDS: reduce(lambda a, b: a & b, stage_ok, F.lit(True))})
    return staged.withColumn(REASONS, reasons).withColumn(
        VERDICT,
        F.when(F.col(STOP_STAGE) == len(stages), F.lit(ACCEPTED))
        .when(F.size(F.col(REASONS)) > 0, F.lit(REJECTED))
        .otherwise(F.lit(DROPPED)),
    )


def accepted_rows(annotated: DataFrame, columns: Sequence[Column]) -> DataFrame:
    return annotated.where(F.col(HOLDS)).select(*columns)


def rejected_rows(
    annotated: DataFrame, stages: Sequence[Stage], columns: Sequence[str], raw: dict[str, Column],
    reason_column: str = "rejectreason",
) -> DataFrame:
    """One row per failed rule, columns as text: the stopping stage's ``shown`` value, else ``raw``."""
    out = []
    for name in columns:
        value = raw[name].cast("string")
        for i, stage in enumerate(stages):
            if name in stage.shown:
                value = F.when(F.col(STOP_STAGE) == i, stage.shown[name].cast("string")).otherwise(value)
        out.append(value.alias(name))
    # Accepted and dropped rows have no reasons, so explode() leaves them out.  A filter on the verdict would say the
    # same again, and the optimizer's copies of such a long condition can fill the driver's memory.
    return annotated.select(*out, F.explode(F.col(REASONS)).alias(reason_column))
