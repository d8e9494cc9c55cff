"""Free text to a fixed label set by ordered regular expressions.

The mapping is a plain ``CASE WHEN`` over ``rlike``, so it runs inside
whole-stage code generation; the same rules can also be registered as a SQL
function in the session catalog and called from SQL text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Answers to a gender question, searched in lower case in this order.  Female
# goes first because "female" and "woman" also contain "ma".
GENDER_RULES = (
    ("Female", ("^f$", "f.m", "w.m")),
    ("Male", ("^m$", "ma", "m.l")),
)
GENDER_DEFAULT = "Unknown"


def _alternation(patterns: Sequence[str]) -> str:
    return "|".join(f"(?:{p})" for p in patterns)


def normalize_category(
    column: Column | str, rules: Sequence = GENDER_RULES, default: str = GENDER_DEFAULT
) -> Column:
    """Label of the first rule with a pattern found in the lower-cased text; NULL gives ``default``."""
    col = F.lower(F.col(column) if isinstance(column, str) else column)
    out = None
    for label, patterns in rules:
        cond = F.coalesce(col.rlike(_alternation(patterns)), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_category_function(
    spark: SparkSession, name: str, rules: Sequence = GENDER_RULES, default: str = GENDER_DEFAULT
) -> str:
    """Register the mapping as a temporary SQL function ``name(text STRING) -> STRING``.

    The body is SQL, so calls stay in the JVM; the function is visible in the
    session's function catalog until the session ends.
    """
    branches = " ".join(
        f"WHEN lower(text) RLIKE {_sql_literal(_alternation(p))} THEN {_sql_literal(label)}" for label, p in rules
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS STRING "
        f"RETURN CASE {branches} ELSE {_sql_literal(default)} END"
    )
    if not spark.catalog.functionExists(name):
        raise RuntimeError(f"function {name} was not registered")
    return name
