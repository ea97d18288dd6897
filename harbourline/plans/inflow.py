"""Inflow monitors: is a partner sending an unusual daily volume?

A partner is an outlet group.  Its daily series is the number of policies
(or quotes) per calendar day joined through the current outlet version.
Control limits come from an IQR-trimmed month of history; the monitored
day is compared with them and the result is appended to an alert table.

Scale notes: the daily series is aggregated with map-side partial
aggregation before any shuffle, so a hot outlet is combined early.  The
outlet dimension is a reference table joined by Spark's size-checked
broadcast (sort-merge beyond the threshold).  Percentiles run over one
partner's daily rows, a few dozen per partner regardless of data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.functions.dates import minus_days, minus_months, ts_literal
from harbourline.operators.aggregates import control_limits, population_moments, iqr_trim
from harbourline.operators.joins import join_current_dim, left_join_zero_fill
from harbourline.session import work_path
from harbourline.tables import read_table

MONITOR_COLUMNS = ["Date", "Partner", "UpperThreshold", "LowerThreshold", "IncomingDataCount"]


def partner_facts(facts: DataFrame, outlets: DataFrame) -> DataFrame:
    """Facts with their partner (``GroupName`` of the current outlet version)."""
    joined = join_current_dim(facts, outlets, "OutletAlphaKey", ["GroupName"])
    return joined.withColumnRenamed("GroupName", "Partner")


def daily_outlet_volume(policies: DataFrame, outlets: DataFrame) -> DataFrame:
    """Policies per issue day and partner: non-null numbers, and distinct numbers."""
    joined = partner_facts(policies.select("PolicyNumber", "OutletAlphaKey", "IssueDateUTC"), outlets)
    return joined.groupBy(F.to_date("IssueDateUTC").alias("Day"), "Partner").agg(
        F.count("PolicyNumber").alias("PolicyCount"),
        F.count_distinct("PolicyNumber").alias("DistinctPolicies"),
    )


def _partner_series(facts: DataFrame, outlets: DataFrame, time: str, counted: Column, lo=None, hi=None) -> DataFrame:
    """Daily volume per partner; the facts are counted per outlet and day before the outlets are joined."""
    if lo is not None:
        facts = facts.filter(F.col(time) >= lo)
    if hi is not None:
        facts = facts.filter(F.col(time) <= hi)
    per_outlet = facts.groupBy(F.to_date(time).alias("Day"), "OutletAlphaKey").agg(F.count(counted).alias("Volume"))
    return partner_facts(per_outlet, outlets).groupBy("Day", "Partner").agg(F.sum("Volume").alias("Volume"))


def _policy_series(policies: DataFrame, outlets: DataFrame, lo=None, hi=None) -> DataFrame:
    return _partner_series(policies, outlets, "IssueDateUTC", F.col("PolicyNumber"), lo, hi)


def _quote_series(quotes: DataFrame, outlets: DataFrame, lo=None, hi=None) -> DataFrame:
    return _partner_series(quotes, outlets, "CreateTime", F.lit(1), lo, hi)


def partner_control_limits(policies: DataFrame, outlets: DataFrame, k: float = 3.0) -> DataFrame:
    """IQR-trimmed limits per partner over its whole daily policy series."""
    series = _policy_series(policies, outlets)
    trimmed = iqr_trim(series, ["Partner"], "Volume")
    stats = trimmed.groupBy("Partner").agg(*population_moments(F.col("Volume")))
    return stats.select(
        "Partner",
        "Days",
        "MeanCount",
        "StdDev",
        F.floor(F.col("MeanCount") + F.lit(float(k)) * F.col("StdDev")).cast("bigint").alias("UpperThreshold"),
        F.floor(F.col("MeanCount") - F.col("StdDev")).cast("bigint").alias("LowerThreshold"),
    )


def _monitor(series_fn, facts: DataFrame, outlets: DataFrame, as_of: str, k: float, lag: int) -> DataFrame:
    now = ts_literal(as_of)
    day = F.date_sub(F.to_date(now), int(lag))
    history = series_fn(facts, outlets, minus_months(now, 1), minus_days(now, lag))
    limits = control_limits(history, ["Partner"], "Volume", k=k).select(
        "Partner", "UpperThreshold", "LowerThreshold"
    )
    # The monitored day is read as one whole calendar day.
    lo = F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd"))
    today = (
        series_fn(facts, outlets, lo, lo + F.make_dt_interval(F.lit(1)))
        .filter(F.col("Day") == day)
        .select("Partner", F.col("Volume").alias("IncomingDataCount"))
    )
    out = left_join_zero_fill(limits, today, ["Partner"], ["IncomingDataCount"])
    return out.select(
        day.alias("Date"),
        "Partner",
        "UpperThreshold",
        "LowerThreshold",
        F.col("IncomingDataCount").cast("bigint").alias("IncomingDataCount"),
    )


def inflow_monitor(policies: DataFrame, outlets: DataFrame, as_of: str, k: float = 3.0) -> DataFrame:
    """Limits from ``as_of - 1 month`` to ``as_of - 1 day`` against yesterday's count.

    One row per partner with history; a partner silent yesterday gets 0,
    a partner seen only yesterday is absent.
    """
    return _monitor(_policy_series, policies, outlets, as_of, k, 1)


def quote_inflow_monitor(
    quotes: DataFrame, outlets: DataFrame, as_of: str, k: float = 3.0, lag: int = 1
) -> DataFrame:
    """The same limits over daily quote rows, monitoring ``as_of - lag`` days."""
    return _monitor(_quote_series, quotes, outlets, as_of, k, lag)


def threshold_breaches(monitor: DataFrame) -> DataFrame:
    """Monitor rows strictly above the upper or strictly below the lower limit."""
    upper = F.col("IncomingDataCount") > F.col("UpperThreshold")
    lower = F.col("IncomingDataCount") < F.col("LowerThreshold")
    return monitor.filter(upper | lower).select(
        "Date",
        "Partner",
        F.when(upper, F.lit("upper")).otherwise(F.lit("lower")).alias("Direction"),
        F.when(upper, F.col("UpperThreshold")).otherwise(F.col("LowerThreshold")).alias("Threshold"),
        "IncomingDataCount",
    )


def append_alerts(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append monitor rows to the alert table at ``path``, one partition per date.

    Dynamic partition overwrite replaces only the dates being written, so
    rerunning a day replaces its rows instead of duplicating them, and a
    failed write can simply be retried.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Date")
        .parquet(path)
    )
    schema = "Partner string, UpperThreshold bigint, LowerThreshold bigint, IncomingDataCount bigint, Date date"
    return spark.read.schema(schema).parquet(path).select(*MONITOR_COLUMNS)


def run_inflow_monitor(
    spark: SparkSession, folder: str, as_of: str = "2024-09-15 06:00", k: float = 3.0, alert_path: str | None = None
) -> DataFrame:
    """Policy inflow monitor over the extracts in ``folder``; appends to the alert table."""
    rows = inflow_monitor(read_table(spark, folder, "policies"), read_table(spark, folder, "outlet_versions"), as_of, k)
    path = alert_path or work_path(spark, "inflow_alerts")
    stored = append_alerts(spark, rows, path)
    return stored.filter(F.col("Date") == F.date_sub(F.to_date(ts_literal(as_of)), 1))


def run_quote_inflow_monitor(
    spark: SparkSession, folder: str, as_of: str = "2024-09-15 06:00", k: float = 3.0, lag: int = 1
) -> DataFrame:
    """Quote inflow monitor over the extracts in ``folder``."""
    return quote_inflow_monitor(
        read_table(spark, folder, "quotes"), read_table(spark, folder, "outlet_versions"), as_of, k, lag
    )


def run_inflow_breaches(spark: SparkSession, folder: str, as_of: str = "2024-09-15 06:00", k: float = 3.0) -> DataFrame:
    """Partners breaching their policy limits on the monitored day."""
    rows = inflow_monitor(read_table(spark, folder, "policies"), read_table(spark, folder, "outlet_versions"), as_of, k)
    return threshold_breaches(rows)


def run_partner_control_limits(spark: SparkSession, folder: str, k: float = 3.0) -> DataFrame:
    """Limits per partner over the whole policy history in ``folder``."""
    return partner_control_limits(read_table(spark, folder, "policies"), read_table(spark, folder, "outlet_versions"), k)


def run_daily_outlet_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily policy volume per partner over the extracts in ``folder``."""
    return daily_outlet_volume(read_table(spark, folder, "policies"), read_table(spark, folder, "outlet_versions"))


# DuckDB statements stating the same results, used by the tests.
_SERIES_SQL = """
  SELECT CAST(p.IssueDateUTC AS DATE) AS Day, o.GroupName AS Partner, count(p.PolicyNumber) AS Volume
  FROM policies p JOIN outlet_versions o ON p.OutletAlphaKey = o.OutletAlphaKey
  WHERE o.OutletStatus = 'Current' {where}
  GROUP BY 1, 2
"""

_LIMITS_SQL = """
  bounds AS (
    SELECT Partner, quantile_cont(Volume, 0.25) AS q1, quantile_cont(Volume, 0.75) AS q3
    FROM series GROUP BY Partner),
  kept AS (
    SELECT s.* FROM series s JOIN bounds b USING (Partner)
    WHERE s.Volume BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1)),
  limits AS (
    SELECT Partner, count(*) AS Days, avg(Volume) AS MeanCount, stddev_pop(Volume) AS StdDev,
           CAST(floor(avg(Volume) + {k} * stddev_pop(Volume)) AS BIGINT) AS UpperThreshold,
           CAST(floor(avg(Volume) - stddev_pop(Volume)) AS BIGINT) AS LowerThreshold
    FROM kept GROUP BY Partner)
"""

INFLOW_MONITOR_SQL = (
    "WITH series AS ("
    + _SERIES_SQL.format(
        where="AND p.IssueDateUTC BETWEEN TIMESTAMP '2024-09-15 06:00' - INTERVAL 1 MONTH "
        "AND TIMESTAMP '2024-09-15 06:00' - INTERVAL 1 DAY"
    )
    + "), today AS ("
    + _SERIES_SQL.format(where="AND CAST(p.IssueDateUTC AS DATE) = DATE '2024-09-14'")
    + "),"
    + _LIMITS_SQL.format(k=3)
    + """
SELECT DATE '2024-09-14' AS Date, l.Partner, l.UpperThreshold, l.LowerThreshold,
       CAST(coalesce(t.Volume, 0) AS BIGINT) AS IncomingDataCount
FROM limits l LEFT JOIN today t USING (Partner)
"""
)

PARTNER_CONTROL_LIMITS_SQL = (
    "WITH series AS ("
    + _SERIES_SQL.format(where="")
    + "),"
    + _LIMITS_SQL.format(k=3)
    + "SELECT Partner, Days, MeanCount, StdDev, UpperThreshold, LowerThreshold FROM limits"
)

INFLOW_BREACHES_SQL = (
    "WITH m AS (" + INFLOW_MONITOR_SQL + """)
SELECT Date, Partner,
       CASE WHEN IncomingDataCount > UpperThreshold THEN 'upper' ELSE 'lower' END AS Direction,
       CASE WHEN IncomingDataCount > UpperThreshold THEN UpperThreshold ELSE LowerThreshold END AS Threshold,
       IncomingDataCount
FROM m WHERE IncomingDataCount > UpperThreshold OR IncomingDataCount < LowerThreshold
"""
)

DAILY_OUTLET_VOLUME_SQL = """
SELECT CAST(p.IssueDateUTC AS DATE) AS Day, o.GroupName AS Partner,
       count(p.PolicyNumber) AS PolicyCount, count(DISTINCT p.PolicyNumber) AS DistinctPolicies
FROM policies p JOIN outlet_versions o ON p.OutletAlphaKey = o.OutletAlphaKey
WHERE o.OutletStatus = 'Current'
GROUP BY 1, 2
"""

QUOTE_INFLOW_MONITOR_SQL = """
WITH series AS (
  SELECT CAST(q.CreateTime AS DATE) AS Day, o.GroupName AS Partner, count(*) AS Volume
  FROM quotes q JOIN outlet_versions o ON q.OutletAlphaKey = o.OutletAlphaKey
  WHERE o.OutletStatus = 'Current'
    AND q.CreateTime BETWEEN TIMESTAMP '2024-09-15 06:00' - INTERVAL 1 MONTH
                         AND TIMESTAMP '2024-09-15 06:00' - INTERVAL 1 DAY
  GROUP BY 1, 2),
today AS (
  SELECT o.GroupName AS Partner, count(*) AS Volume
  FROM quotes q JOIN outlet_versions o ON q.OutletAlphaKey = o.OutletAlphaKey
  WHERE o.OutletStatus = 'Current' AND CAST(q.CreateTime AS DATE) = DATE '2024-09-14'
  GROUP BY 1),
""" + _LIMITS_SQL.format(k=3) + """
SELECT DATE '2024-09-14' AS Date, l.Partner, l.UpperThreshold, l.LowerThreshold,
       CAST(coalesce(t.Volume, 0) AS BIGINT) AS IncomingDataCount
FROM limits l LEFT JOIN today t USING (Partner)
"""
