"""Retail invoice reports: whole-table summaries, invoice totals, weekly sales and their window reports.

Money is summed exactly: unit prices are taken as decimals (by their shortest
decimal spelling) before multiplying, and rounded half away from zero to cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcraft.sinks.writers import write_parquet
from feedcraft.sources.readers import read_table
from feedcraft.workspace import scratch_dir

INVOICE_DATE_PATTERN = "dd-MM-yyyy H.mm"
PRICE = "decimal(20,6)"
CANCELLATION_PREFIX = "C"


def load_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def line_value() -> Column:
    return F.col("Quantity").cast("decimal(20,0)") * F.col("UnitPrice").cast(PRICE)


def money(total: Column) -> Column:
    """Exact decimal sum rounded half away from zero to cents, as a double."""
    return F.round(total, 2).cast("double")


def invoice_date() -> Column:
    return F.try_to_date(F.col("InvoiceDate"), INVOICE_DATE_PATTERN)


def sales_summary(lines: DataFrame) -> DataFrame:
    return lines.agg(
        F.count(F.lit(1)).alias("count_all"),
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
        F.avg("UnitPrice").alias("AvgPrice"),
        F.count_distinct("InvoiceNo").alias("CountDistinct"),
    )


def non_null_summary(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "count(1) as count_1",
        "count(StockCode) as count_field",
        "cast(sum(Quantity) as bigint) as TotalQuantity",
        "avg(UnitPrice) as AvgPrice",
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("Country", "InvoiceNo").agg(
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
        money(F.sum(line_value())).alias("InvoiceValue"),
    )


def sales_subtotals(lines: DataFrame) -> DataFrame:
    """Lines, invoices, quantity and value per country and product, per country, per product and in total.

    ``level`` names the grouping of a row, so that lines without a stock code stay apart from subtotals.  Lines are first
    added up per invoice: the levels then share one small table, and each invoice counts once in each of them.
    """
    per_invoice = lines.groupBy("Country", "StockCode", "InvoiceNo").agg(
        F.count("*").alias("lines"), F.sum("Quantity").alias("quantity"), F.sum(line_value()).alias("value")
    )
    grouped = per_invoice.groupingSets(
        [("Country", "StockCode"), ("Country",), ("StockCode",), ()], "Country", "StockCode"
    ).agg(
        F.grouping_id().alias("without"), F.sum("lines").alias("lines"), F.count_distinct("InvoiceNo").alias("invoices"),
        F.sum("quantity").cast("bigint").alias("quantity"), money(F.sum("value")).alias("value"),
    )
    level = F.element_at(F.array(*map(F.lit, ("country_product", "country", "product", "total"))), (F.col("without") + 1).cast("int"))
    # Without any line there is no total either.
    return grouped.where("lines > 0").select(level.alias("level"), "Country", "StockCode", "lines", "invoices", "quantity", "value")


INVOICE_TOTALS_SQL_TEXT = """
SELECT Country, InvoiceNo,
       CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
       CAST(round(sum(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(20,6))), 2) AS DOUBLE) AS InvoiceValue
FROM {view}
GROUP BY Country, InvoiceNo
"""


def invoice_totals_sql(spark: SparkSession, lines: DataFrame, view: str = "invoice_lines") -> DataFrame:
    """The same totals expressed as SQL text over a named view."""
    lines.createOrReplaceTempView(view)
    return spark.sql(INVOICE_TOTALS_SQL_TEXT.format(view=view))


def weekly_sales(lines: DataFrame, year: int) -> DataFrame:
    """Per country and ISO week of ``year``: distinct invoices, quantity and value."""
    dated = lines.withColumn("_date", invoice_date()).where(F.year("_date") == year)
    return dated.groupBy("Country", F.weekofyear("_date").alias("WeekNumber")).agg(
        F.count_distinct("InvoiceNo").alias("NumInvoices"),
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
        money(F.sum(line_value())).alias("InvoiceValue"),
    )


def running_total(weekly: DataFrame, preceding: int = 2) -> DataFrame:
    """Each row's value plus the ``preceding`` rows before it per country (a row frame, not cumulative)."""
    w = Window.partitionBy("Country").orderBy("WeekNumber").rowsBetween(-preceding, Window.currentRow)
    return weekly.withColumn("RunningTotal", F.sum("InvoiceValue").over(w))


def top_weeks(weekly: DataFrame, n: int = 1) -> DataFrame:
    """Per country, the weeks of dense rank <= ``n`` by value, ties kept."""
    w = Window.partitionBy("Country").orderBy(F.desc("InvoiceValue"))
    return weekly.withColumn("Rank", F.dense_rank().over(w)).where(F.col("Rank") <= n)


def customer_value(lines: DataFrame) -> DataFrame:
    known = lines.where(F.col("CustomerID").isNotNull())
    cancelled = F.col("InvoiceNo").startswith(CANCELLATION_PREFIX)
    return known.groupBy("CustomerID").agg(
        F.count_distinct(F.when(~cancelled, F.col("InvoiceNo"))).alias("invoices"),
        F.count_distinct(F.when(cancelled, F.col("InvoiceNo"))).alias("cancellations"),
        money(F.sum(line_value())).alias("net_value"),
        F.min(invoice_date()).alias("first_purchase"),
        F.max(invoice_date()).alias("last_purchase"),
    )


def cancellation_share(lines: DataFrame) -> DataFrame:
    """Distinct invoices per country, how many are cancellations, and their share.

    Invoices are first reduced to distinct (country, invoice) pairs, so the
    count needs no distinct aggregate and a dominant country costs one
    partial aggregate per task.
    """
    pairs = lines.select("Country", "InvoiceNo").distinct()
    cancelled = F.col("InvoiceNo").startswith(CANCELLATION_PREFIX).cast("int")
    return pairs.groupBy("Country").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum(cancelled).cast("bigint").alias("cancelled")
    ).withColumn("share", (F.col("cancelled") / F.col("invoices")).cast("double"))


# ------------------------------------------------------------------ queries

SUMMARY_YEAR = 2024


def sales_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return sales_summary(load_invoices(spark, folder))


def non_null_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return non_null_summary(load_invoices(spark, folder))


def invoice_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_totals(load_invoices(spark, folder))


def stored_weekly_sales(spark: SparkSession, folder: str, year: int = SUMMARY_YEAR) -> DataFrame:
    """Run the weekly summary job: store it as Parquet and return the stored table."""
    path = scratch_dir(spark, "weekly_sales")
    write_parquet(weekly_sales(load_invoices(spark, folder), year), path)
    return spark.read.parquet(path)


def weekly_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    return stored_weekly_sales(spark, folder)


def weekly_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return running_total(stored_weekly_sales(spark, folder))


def top_week_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return top_weeks(stored_weekly_sales(spark, folder))


def customer_value_query(spark: SparkSession, folder: str) -> DataFrame:
    return customer_value(load_invoices(spark, folder))


def cancellation_share_query(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_share(load_invoices(spark, folder))


def sales_subtotals_query(spark: SparkSession, folder: str) -> DataFrame:
    return sales_subtotals(load_invoices(spark, folder))


# ------------------------------------------------------ expected-result SQL

_VALUE = "CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(20,6))"
_DATE = ("CASE WHEN regexp_full_match(InvoiceDate, '\\d{2}-\\d{2}-\\d{4} \\d{1,2}\\.\\d{2}') "
         "THEN CAST(try_strptime(InvoiceDate, '%d-%m-%Y %H.%M') AS DATE) END")
SALES_SUMMARY_SQL = """
SELECT count(*) AS count_all, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, avg(UnitPrice) AS AvgPrice,
       count(DISTINCT InvoiceNo) AS CountDistinct FROM invoice_lines"""
NON_NULL_SUMMARY_SQL = """
SELECT count(*) AS count_1, count(StockCode) AS count_field, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
       avg(UnitPrice) AS AvgPrice FROM invoice_lines"""
INVOICE_TOTALS_SQL = f"""
SELECT Country, InvoiceNo, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
       CAST(round(sum({_VALUE}), 2) AS DOUBLE) AS InvoiceValue
FROM invoice_lines GROUP BY ALL"""
WEEKLY_SALES_SQL = f"""
WITH d AS (SELECT *, {_DATE} AS d FROM invoice_lines)
SELECT Country, CAST(weekofyear(d) AS INTEGER) AS WeekNumber, count(DISTINCT InvoiceNo) AS NumInvoices,
       CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, CAST(round(sum({_VALUE}), 2) AS DOUBLE) AS InvoiceValue
FROM d WHERE year(d) = {SUMMARY_YEAR} GROUP BY ALL"""
WEEKLY_RUNNING_TOTAL_SQL = f"""
WITH w AS ({WEEKLY_SALES_SQL})
SELECT *, sum(InvoiceValue) OVER (PARTITION BY Country ORDER BY WeekNumber
                                  ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS RunningTotal FROM w"""
TOP_WEEK_PER_COUNTRY_SQL = f"""
WITH w AS ({WEEKLY_SALES_SQL})
SELECT * FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY Country ORDER BY InvoiceValue DESC) AS INTEGER) AS Rank
               FROM w) WHERE Rank = 1"""
CUSTOMER_VALUE_SQL = f"""
SELECT CustomerID,
       count(DISTINCT CASE WHEN NOT starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS invoices,
       count(DISTINCT CASE WHEN starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS cancellations,
       CAST(round(sum({_VALUE}), 2) AS DOUBLE) AS net_value, min({_DATE}) AS first_purchase,
       max({_DATE}) AS last_purchase
FROM invoice_lines WHERE CustomerID IS NOT NULL GROUP BY 1"""
CANCELLATION_SHARE_SQL = """
SELECT Country, count(DISTINCT InvoiceNo) AS invoices,
       count(DISTINCT CASE WHEN starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS cancelled,
       CAST(count(DISTINCT CASE WHEN starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS DOUBLE)
         / count(DISTINCT InvoiceNo) AS share
FROM invoice_lines GROUP BY 1"""
SALES_SUBTOTALS_SQL = " UNION ALL ".join(
    f"""
SELECT '{level}' AS level, {country} AS Country, {product} AS StockCode, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices,
       CAST(sum(Quantity) AS BIGINT) AS quantity,
       CAST(round(sum(CAST(Quantity AS DECIMAL(18,0)) * CAST(UnitPrice AS DECIMAL(18,6))), 2) AS DOUBLE) AS value
FROM invoice_lines GROUP BY {keys} HAVING count(*) > 0"""
    for level, country, product, keys in (
        ("country_product", "Country", "StockCode", "Country, StockCode"), ("country", "Country", "NULL", "Country"),
        ("product", "NULL", "StockCode", "StockCode"), ("total", "NULL", "NULL", "()"),
    )
)
