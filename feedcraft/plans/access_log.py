"""Web access logs: parse combined-format lines, count referring sites, count hosts per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.functions.text import access_log_fields, url_origin
from feedcraft.sources.readers import read_table

LOG_DATE_PATTERN = "dd/MMM/yyyy"
LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"


def load_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_log_lines")


def parse_access_log(lines: DataFrame, column: str = "value") -> DataFrame:
    """``ip, date, request, referrer`` per line; all empty strings when a line does not match."""
    fields = access_log_fields(column)
    return lines.select(*[fields[name].alias(name) for name in ("ip", "date", "request", "referrer")])


def daily_traffic(lines: DataFrame, column: str = "value") -> DataFrame:
    """Requests, errors and bytes sent per calendar day in UTC; malformed lines and times are left out."""
    fields = access_log_fields(column)
    seconds = F.unix_seconds(F.try_to_timestamp(fields["date"], F.lit(LOG_TIME_PATTERN)))
    day = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))
    size = F.when(fields["size"].rlike(r"^\d+$"), fields["size"]).try_cast("bigint")
    requests = lines.select(day.alias("log_date"), fields["status"].alias("status"), size.alias("size"))
    errors = lambda digit: F.sum(F.col("status").startswith(digit).cast("long"))
    return requests.where("log_date is not null").groupBy("log_date").agg(
        F.count("*").alias("requests"), errors("4").alias("client_errors"), errors("5").alias("server_errors"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"),
    ).withColumn("error_share", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))


def referrer_counts(parsed: DataFrame) -> DataFrame:
    """Requests per referring site (scheme and host), leaving out the '-' referrer."""
    return (
        parsed.where(F.trim("referrer") != "-")
        .groupBy(url_origin("referrer").alias("referrer"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def daily_hosts(parsed: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct client hosts per calendar day written in the line.

    A sketch of ``2 ** sketch_bits`` registers errs by less than 1%, and hardly ever on small counts.
    """
    day = F.try_to_date(F.substring("date", 1, 11), LOG_DATE_PATTERN)
    return (
        parsed.where(F.col("ip") != "")
        .groupBy(day.alias("log_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ip", sketch_bits)).alias("hosts"))
    )


def access_log_table(spark: SparkSession, folder: str) -> DataFrame:
    return parse_access_log(load_log_lines(spark, folder))


def approx_daily_log_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return daily_hosts(parse_access_log(load_log_lines(spark, folder)))


def log_traffic_daily(spark: SparkSession, folder: str) -> DataFrame:
    return daily_traffic(load_log_lines(spark, folder))


# ------------------------------------------------------ expected-result SQL

_LOG_SECTIONS = """
SELECT string_split(q[1], ' ') AS who, string_split(q[2], ' ') AS asked, string_split(q[3], ' ') AS outcome, q[4] AS source,
       coalesce(len(q) >= 6 AND len(who) = 6 AND len(asked) = 3 AND len(outcome) = 4 AND list_contains(['['], who[4][1]) AND q[5] = ' '
                AND NOT list_contains(who[:5], '') AND NOT list_contains(asked, '') AND who[6] = '' AND outcome[1] || outcome[4] = ''
                AND regexp_full_match(who[4][2:], '[A-Za-z0-9_:/]+') AND regexp_full_match(who[5], '[+-][0-9]{4}.') AND who[5][6] = ']'
                AND regexp_full_match(outcome[2], '[0-9]{3}') AND outcome[3] <> '' AND source <> ''
                AND NOT regexp_matches(concat(q[1], q[2], q[3], replace(source, ' ', chr(9))), '[\t-\r]'), false) AS ok
FROM (SELECT string_split(value, '"') AS q FROM access_log_lines)"""
ACCESS_LOG_TABLE_SQL = f"""
SELECT CASE WHEN ok THEN who[1] ELSE '' END AS ip, CASE WHEN ok THEN who[4][2:] || ' ' || who[5][:5] ELSE '' END AS date,
       CASE WHEN ok THEN asked[2] ELSE '' END AS request, CASE WHEN ok THEN source ELSE '' END AS referrer
FROM ({_LOG_SECTIONS})"""
REFERRER_REPORT_SQL = f"""
WITH p AS ({ACCESS_LOG_TABLE_SQL})
SELECT CASE WHEN len(string_split(referrer, '/')) >= 3
            THEN array_to_string(string_split(referrer, '/')[1:3], '/') ELSE referrer END AS referrer,
       count(*) AS count
FROM p WHERE trim(referrer) <> '-' GROUP BY 1"""
LOG_TRAFFIC_DAILY_SQL = f"""
WITH p AS (SELECT outcome, try_strptime(who[4][2:] || ' ' || who[5][:5], '%d/%b/%Y:%H:%M:%S %z') AS moment FROM ({_LOG_SECTIONS}) WHERE ok)
SELECT CAST(moment AS DATE) AS log_date, count(*) AS requests, count(*) FILTER (WHERE outcome[2][1] = '4') AS client_errors,
       count(*) FILTER (WHERE outcome[2][1] = '5') AS server_errors,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(outcome[3], '\\d+') THEN TRY_CAST(outcome[3] AS BIGINT) END), 0) AS BIGINT) AS bytes,
       (client_errors + server_errors) / requests AS error_share
FROM p WHERE moment IS NOT NULL GROUP BY 1"""
