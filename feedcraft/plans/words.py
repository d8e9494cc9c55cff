"""Word counts over free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.functions.text import NOT_ASCII_WORDS, clean_token
from feedcraft.sources.readers import read_table


def clean_text(df: DataFrame, column: str, out: str, drop_pattern: str = NOT_ASCII_WORDS) -> DataFrame:
    """``column`` without the characters that match ``drop_pattern``, in lower case; other columns are dropped."""
    # Lower case comes last: some letters outside ASCII have an ASCII one as their lower case.
    return df.select(F.lower(clean_token(column, drop_pattern)).alias(out))


def tokenize(df: DataFrame, column: str, out: str, separator: str = " ") -> DataFrame:
    """One row per piece of ``column`` between separators (a regex) that is not empty; other columns are dropped."""
    return df.select(F.explode(F.split(F.col(column), separator)).alias(out)).where(F.col(out) != "")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Occurrences of each value; the NULL group counts 0 because the column itself is counted."""
    return df.groupBy(column).agg(F.count(F.col(column)).alias("count"))


def word_counts(df: DataFrame, column: str = "value", separator: str = " ",
                drop_pattern: str = NOT_ASCII_WORDS) -> DataFrame:
    """Split on spaces, keep ASCII letters and digits, lower-case, count: ``lower_cased, count``.

    A text is cleaned as a whole before it is split, so ``drop_pattern`` must spare the separators.  Counting is
    a grouping aggregate: every task pre-counts its own words and only distinct words per task are shuffled.
    """
    return (
        df.transform(clean_text, column, "_clean", drop_pattern)
        .transform(tokenize, "_clean", "lower_cased", separator)
        .transform(value_counts, "lower_cased")
    )


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return word_counts(read_table(spark, folder, "documents"), "text")


# ------------------------------------------------------ expected-result SQL

WORD_COUNT_SQL = """
WITH t AS (SELECT unnest(string_split(text, ' ')) AS piece FROM documents WHERE text IS NOT NULL),
c AS (SELECT lower(regexp_replace(piece, '[^a-zA-Z0-9]', '', 'g')) AS lower_cased FROM t)
SELECT lower_cased, count(*) AS count FROM c WHERE lower_cased <> '' GROUP BY 1"""
