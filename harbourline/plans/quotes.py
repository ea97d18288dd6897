"""Quote-level extracts: calendar parts, lead times, keys, de-duplication, staging.

All of these are narrow per-row projections or one partial aggregation,
so they scale with the scan; filters are written on the raw columns so
they reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.functions.codes import product_key
from harbourline.functions.dates import (
    calendar_parts,
    clamp_at_zero,
    date_literal,
    day_boundaries,
    resolve_run_window,
    ts_literal,
)
from harbourline.operators.joins import join_current_dim
from harbourline.session import work_path
from harbourline.tables import read_table

DAY_MICROS = 86_400_000_000


def quote_calendar_parts(quotes: DataFrame, zone: str = "Australia/Sydney") -> DataFrame:
    """Year, month, day, hour, date, local time and prior month of each creation time."""
    parts = calendar_parts(F.col("CreateTime"), zone)
    return quotes.select("QuoteKey", *[c.alias(n) for n, c in parts.items()])


def quote_lead_time(quotes: DataFrame) -> DataFrame:
    """Calendar-day boundaries from creation to departure, raw and clamped at 0."""
    lead = day_boundaries(F.col("CreateTime"), F.col("DepartureDate"))
    return quotes.select("QuoteKey", lead.alias("LeadDays"), clamp_at_zero(lead).alias("ClampedLeadDays"))


def quote_product_key(quotes: DataFrame) -> DataFrame:
    """Composite product key of each quote row."""
    key = product_key(
        F.col("CountryKey"), F.col("CompanyKey"), F.col("DomainID"), F.col("ProductCode"),
        F.col("ProductName"), F.col("ProductDisplayName"), F.col("PlanName"),
    )
    return quotes.select("QuoteKey", key.alias("ProductKey"))


def quote_dedup_rows(quotes: DataFrame) -> DataFrame:
    """Each distinct quote row once (NULLs compare equal); rows differing anywhere are kept."""
    return quotes.distinct()


def late_quote_arrivals(quotes: DataFrame) -> DataFrame:
    """Rows loaded more than 24 hours after creation, per load day and outlet."""
    delay = F.timestamp_diff("MICROSECOND", F.col("CreateTime"), F.col("LoadTime"))
    late = quotes.select("OutletAlphaKey", "LoadTime", delay.alias("_delay")).filter(F.col("_delay") > DAY_MICROS)
    return late.groupBy(F.to_date("LoadTime").alias("LoadDay"), "OutletAlphaKey").agg(
        F.count(F.lit(1)).alias("LateRows"),
        F.max(F.floor(F.col("_delay") / F.lit(DAY_MICROS))).cast("bigint").alias("MaxDelayDays"),
    )


def daily_quote_extract(quotes: DataFrame, start: str, end: str) -> DataFrame:
    """Quote rows and converted rows per creation day and outlet in ``[start, end)``."""
    rows = quotes.filter((F.col("CreateDate") >= ts_literal(start)) & (F.col("CreateDate") < ts_literal(end)))
    converted = F.col("PolicyKey").isNotNull() & (F.col("PolicyKey") != "")
    return rows.groupBy(F.to_date("CreateDate").alias("QuoteDate"), "OutletAlphaKey").agg(
        F.count(F.lit(1)).alias("QuoteCount"), F.count_if(converted).alias("Converted")
    )


def materialize_query(spark: SparkSession, result: DataFrame, table_path: str, day_col: str | None = None) -> DataFrame:
    """Overwrite a staging table with a query result and return the stored rows.

    With ``day_col`` the table is partitioned by that column and only the
    days present in the result are replaced; otherwise the whole table is.
    A rerun with the same bounds leaves the same table.
    """
    writer = result.write.mode("overwrite")
    if day_col:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(day_col)
    writer.parquet(table_path)
    stored = spark.read.schema(result.schema).parquet(table_path)
    return stored.select(*result.columns)


def run_window_count(quotes: DataFrame, start, end) -> DataFrame:
    """One row: the resolved dates and quote rows created between their midnights, inclusive."""
    lo = ts_literal(start)
    hi = ts_literal(end)
    rows = quotes.filter((F.col("CreateTime") >= lo) & (F.col("CreateTime") <= hi))
    return rows.agg(F.count(F.lit(1)).alias("QuoteRows")).select(
        date_literal(start).alias("StartDate"), date_literal(end).alias("EndDate"), "QuoteRows"
    )


def current_outlet_quotes(quotes: DataFrame, outlets: DataFrame) -> DataFrame:
    """Quote rows with the group and channel of their current outlet version."""
    joined = join_current_dim(quotes.select("QuoteKey", "OutletAlphaKey"), outlets, "OutletAlphaKey", ["GroupName", "Channel"])
    return joined.select("QuoteKey", "OutletAlphaKey", "GroupName", "Channel")


def run_quote_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    return quote_calendar_parts(read_table(spark, folder, "quotes"))


def run_quote_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return quote_lead_time(read_table(spark, folder, "quotes"))


def run_quote_product_key(spark: SparkSession, folder: str) -> DataFrame:
    return quote_product_key(read_table(spark, folder, "quotes"))


def run_quote_dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quote_dedup_rows(read_table(spark, folder, "quotes"))


def run_late_quote_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return late_quote_arrivals(read_table(spark, folder, "quotes"))


def run_daily_quote_extract(
    spark: SparkSession, folder: str, start: str = "2024-08-01", end: str = "2024-09-01", table_path: str | None = None
) -> DataFrame:
    """Bound-date extract of daily quote counts, overwriting the staging table."""
    result = daily_quote_extract(read_table(spark, folder, "quotes"), start, end)
    return materialize_query(spark, result, table_path or work_path(spark, "daily_quote_extract"))


def run_run_window_dates(
    spark: SparkSession,
    folder: str,
    as_of: str = "2024-09-16",
    interval: str | None = "last3days",
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    lo, hi = resolve_run_window(as_of, interval, start, end)
    return run_window_count(read_table(spark, folder, "quotes"), lo, hi)


def run_current_outlet_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return current_outlet_quotes(read_table(spark, folder, "quotes"), read_table(spark, folder, "outlet_versions"))


QUOTE_CALENDAR_PARTS_SQL = """
SELECT QuoteKey, year(CreateTime) AS Year, month(CreateTime) AS Month, day(CreateTime) AS Day,
       hour(CreateTime) AS Hour, CAST(CreateTime AS DATE) AS CreateDay,
       CAST(timezone('Australia/Sydney', timezone('UTC', CreateTime)) AS TIMESTAMP) AS LocalTime,
       CreateTime - INTERVAL 1 MONTH AS PriorMonth
FROM quotes
"""

QUOTE_LEAD_TIME_SQL = """
SELECT QuoteKey, CAST(date_diff('day', CAST(CreateTime AS DATE), CAST(DepartureDate AS DATE)) AS INTEGER) AS LeadDays,
       CAST(CASE WHEN date_diff('day', CAST(CreateTime AS DATE), CAST(DepartureDate AS DATE)) < 0 THEN 0
            ELSE date_diff('day', CAST(CreateTime AS DATE), CAST(DepartureDate AS DATE)) END AS INTEGER) AS ClampedLeadDays
FROM quotes
"""

QUOTE_PRODUCT_KEY_SQL = """
SELECT QuoteKey, coalesce(CountryKey, '') || '-' || coalesce(CompanyKey, '') || CAST(coalesce(DomainID, 0) AS VARCHAR)
       || '-' || coalesce(ProductCode, '') || '-' || coalesce(ProductName, '') || '-' || coalesce(ProductDisplayName, '')
       || '-' || coalesce(PlanName, '') AS ProductKey
FROM quotes
"""

QUOTE_DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM quotes"

LATE_QUOTE_ARRIVALS_SQL = """
SELECT CAST(LoadTime AS DATE) AS LoadDay, OutletAlphaKey, count(*) AS LateRows,
       CAST(max(floor(epoch_us(LoadTime) - epoch_us(CreateTime)) // 86400000000) AS BIGINT) AS MaxDelayDays
FROM quotes WHERE epoch_us(LoadTime) - epoch_us(CreateTime) > 86400000000
GROUP BY 1, 2
"""

DAILY_QUOTE_EXTRACT_SQL = """
SELECT CAST(CreateDate AS DATE) AS QuoteDate, OutletAlphaKey, count(*) AS QuoteCount,
       count(*) FILTER (WHERE coalesce(PolicyKey, '') <> '') AS Converted
FROM quotes WHERE CreateDate >= TIMESTAMP '2024-08-01' AND CreateDate < TIMESTAMP '2024-09-01'
GROUP BY 1, 2
"""

RUN_WINDOW_DATES_SQL = """
SELECT DATE '2024-09-13' AS StartDate, DATE '2024-09-16' AS EndDate, count(*) AS QuoteRows
FROM quotes WHERE CreateTime >= TIMESTAMP '2024-09-13' AND CreateTime <= TIMESTAMP '2024-09-16'
"""

CURRENT_OUTLET_QUOTES_SQL = """
SELECT q.QuoteKey, q.OutletAlphaKey, o.GroupName, o.Channel
FROM quotes q JOIN outlet_versions o ON q.OutletAlphaKey = o.OutletAlphaKey
WHERE o.OutletStatus = 'Current'
"""
