"""Change feeds between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def change_feed(old: DataFrame, new: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The inserts, updates and deletes that turn ``old`` into ``new``.

    Both hold each ``key`` once at most.  Returns the key, ``change`` and the new values, for a delete the old ones; rows
    that are alike in both versions, nulls equal to nulls, are absent.
    """
    side = lambda version, name: version.select(*key, F.struct(*values).alias(name))
    both = side(old, "was").join(side(new, "is"), list(key), "full_outer")
    change = F.when(F.col("was").isNull(), INSERT).when(F.col("is").isNull(), DELETE).when(~F.col("was").eqNullSafe(F.col("is")), UPDATE)
    changed = both.select(*key, change.alias("change"), F.coalesce("is", "was").alias("row")).where("change is not null")
    return changed.select(*key, "change", *[F.col("row").getField(v).alias(v) for v in values])


def apply_changes(old: DataFrame, feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """The version that results when ``feed`` is applied to ``old``; applying a feed again changes nothing."""
    untouched = old.join(feed, list(key), "left_anti").select(old.columns)
    return untouched.union(feed.where(F.col("change") != DELETE).select(old.columns))


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often."""
    return one.exceptAll(other).union(other.exceptAll(one)).isEmpty()
