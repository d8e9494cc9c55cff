"""Customers and products over time: retention, returns and products bought together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcraft.plans.invoices import CANCELLATION_PREFIX, INVOICE_DATE_PATTERN, invoice_date, load_invoices

MIN_SUPPORT = Decimal("0.01")


def customer_retention(lines: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy again, by months since then.

    Lines are first reduced to one row per customer and month, so that neither a busy customer nor a busy
    month weighs on the rest of the plan.
    """
    bought = lines.where(F.col("CustomerID").isNotNull() & ~F.col("InvoiceNo").startswith(CANCELLATION_PREFIX))
    months = bought.select("CustomerID", F.trunc(invoice_date(), "month").alias("month")).where("month is not null").distinct()
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("CustomerID")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counted = months.groupBy("cohort_month", since).agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def returns_matched(lines: DataFrame) -> DataFrame:
    """Every returned line with the latest purchase of the product by the customer, and the quantity bought before.

    Purchases are summed per customer, product and minute before they are put in order, so a customer who
    buys one product all the time is a short sequence.  The return lines themselves only take part in a join.
    """
    keys = ["CustomerID", "StockCode", "returned_at"]
    timed = lines.withColumn("returned_at", F.try_to_timestamp("InvoiceDate", F.lit(INVOICE_DATE_PATTERN)))
    timed = timed.dropna(subset=keys)
    returned = F.col("InvoiceNo").startswith(CANCELLATION_PREFIX)
    before = Window.partitionBy("CustomerID", "StockCode").orderBy("returned_at").rowsBetween(Window.unboundedPreceding, -1)
    moments = timed.groupBy(*keys).agg(
        F.sum(F.when(~returned, F.col("Quantity"))).alias("_bought"),
        F.max(F.when(~returned, F.col("returned_at"))).alias("_purchase"),
        F.max(returned).alias("_returned"),
    )
    moments = moments.select(
        *keys, "_returned",
        F.max("_purchase").over(before).alias("last_purchase"),
        F.coalesce(F.sum("_bought").over(before), F.lit(0)).alias("bought_before"),
    )
    return timed.where(returned).join(moments.where("_returned"), keys).select(
        "InvoiceNo", "CustomerID", "StockCode", "Quantity", "returned_at", "last_purchase", "bought_before"
    )


def product_associations(lines: DataFrame, min_support: Decimal = MIN_SUPPORT) -> DataFrame:
    """Ordered pairs of products that share at least ``min_support`` of all baskets.

    Both products of such a pair are in that many baskets themselves, so rarer ones are left out before
    baskets are paired.  What remains of a basket is short however long the basket is.
    """
    held = lines.where(~F.col("InvoiceNo").startswith(CANCELLATION_PREFIX) & F.col("StockCode").isNotNull())
    held = held.select("InvoiceNo", "StockCode").distinct()
    total = held.agg(F.count_distinct("InvoiceNo").alias("n"))
    enough = F.col("baskets") >= F.col("n") * F.lit(min_support)
    common = held.groupBy("StockCode").agg(F.count("*").alias("baskets")).crossJoin(total).where(enough)
    kept = held.join(common, "StockCode").select("InvoiceNo", F.struct("StockCode", "baskets").alias("product"), "n")
    one, other = kept.withColumnRenamed("product", "one"), kept.drop("n").withColumnRenamed("product", "other")
    pairs = one.join(other, "InvoiceNo").where("one.StockCode < other.StockCode")
    pairs = pairs.groupBy("one", "other", "n").agg(F.count("*").alias("baskets")).where(enough)
    ways = F.array(F.struct(F.col("one").alias("a"), F.col("other").alias("c")), F.struct(F.col("other").alias("a"), F.col("one").alias("c")))
    both = pairs.select(F.explode(ways).alias("way"), "baskets", "n").select("way.*", "baskets", "n")
    confidence = F.col("baskets") / F.col("a.baskets")
    return both.select(
        F.col("a.StockCode").alias("antecedent"), F.col("c.StockCode").alias("consequent"), "baskets",
        (F.col("baskets") / F.col("n")).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("c.baskets") / F.col("n"))).alias("lift"),
    )


def customer_retention_query(spark: SparkSession, folder: str) -> DataFrame:
    return customer_retention(load_invoices(spark, folder))


def returns_matched_query(spark: SparkSession, folder: str) -> DataFrame:
    return returns_matched(load_invoices(spark, folder))


def product_associations_query(spark: SparkSession, folder: str) -> DataFrame:
    return product_associations(load_invoices(spark, folder))


# ------------------------------------------------------ expected-result SQL

_TIMED_LINES = r"""
lines AS (
  SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '\d{2}-\d{2}-\d{4} \d{1,2}\.\d{2}')
                 THEN try_strptime(InvoiceDate, '%d-%m-%Y %H.%M') END AS moment
  FROM invoice_lines)"""
CUSTOMER_RETENTION_SQL = "WITH " + _TIMED_LINES.strip() + """,
months AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', moment) AS DATE) AS month FROM lines
           WHERE CustomerID IS NOT NULL AND moment IS NOT NULL AND InvoiceNo NOT LIKE 'C%'),
firsts AS (SELECT CustomerID, min(month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS customers, cohort_size,
       count(*) / cohort_size AS retention
FROM months JOIN firsts USING (CustomerID) JOIN sizes USING (cohort_month) GROUP BY 1, 2, cohort_size"""
RETURNS_MATCHED_SQL = "WITH " + _TIMED_LINES.strip() + """,
numbered AS (SELECT *, row_number() OVER () AS line FROM lines)
SELECT r.InvoiceNo, r.CustomerID, r.StockCode, r.Quantity, r.moment AS returned_at, max(p.moment) AS last_purchase,
       CAST(coalesce(sum(p.Quantity), 0) AS BIGINT) AS bought_before
FROM numbered r LEFT JOIN lines p ON p.CustomerID = r.CustomerID AND p.StockCode = r.StockCode AND p.moment < r.moment
  AND p.InvoiceNo NOT LIKE 'C%'
WHERE r.InvoiceNo LIKE 'C%' AND r.CustomerID IS NOT NULL AND r.StockCode IS NOT NULL AND r.moment IS NOT NULL
GROUP BY r.line, 1, 2, 3, 4, 5"""
PRODUCT_ASSOCIATIONS_SQL = """
WITH held AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines WHERE InvoiceNo NOT LIKE 'C%' AND StockCode IS NOT NULL),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM held),
products AS (SELECT StockCode, count(*) AS held_by FROM held GROUP BY 1),
pairs AS (SELECT a.StockCode AS antecedent, c.StockCode AS consequent, count(*) AS baskets
          FROM held a JOIN held c ON a.InvoiceNo = c.InvoiceNo AND a.StockCode <> c.StockCode GROUP BY 1, 2)
SELECT antecedent, consequent, baskets, baskets / n AS support, baskets / a.held_by AS confidence,
       (baskets / a.held_by) / (c.held_by / n) AS lift
FROM pairs JOIN total ON baskets * 100 >= n JOIN products a ON a.StockCode = antecedent JOIN products c ON c.StockCode = consequent"""
