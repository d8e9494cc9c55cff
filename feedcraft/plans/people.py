"""Birth records: ids, short-year expansion, assembled birth dates, one row per person and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.functions.dates import assemble_date, expand_short_year
from feedcraft.sources.readers import read_table


def clean_birth_records(people: DataFrame, pivot: int = 20) -> DataFrame:
    """``id, name, dob`` with one row per (name, dob), NULL equal to NULL, newest dob first.

    Ids are unique but depend on partitioning, and which duplicate survives is
    not fixed.  The duplicate removal is a grouping aggregate, so a name
    repeated many times is reduced map-side first.
    """
    parts = people.select(
        F.monotonically_increasing_id().alias("id"),
        "name",
        F.col("day").try_cast("int").alias("_d"),
        F.col("month").try_cast("int").alias("_m"),
        expand_short_year(F.col("year").try_cast("int"), pivot).alias("_y"),
    )
    dated = parts.select("id", "name", assemble_date("_d", "_m", "_y").alias("dob"))
    return dated.dropDuplicates(["name", "dob"]).orderBy(F.desc_nulls_last("dob"))


def birth_records_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_birth_records(read_table(spark, folder, "birth_records"))
