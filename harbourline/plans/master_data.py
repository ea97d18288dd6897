"""Master data upkeep: unmapped outlets and products, change detection, dated refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.functions.codes import CHANNEL_CODES, map_codes, product_key
from harbourline.functions.dates import date_literal
from harbourline.operators.joins import join_latest
from harbourline.operators.state import snapshot_changed
from harbourline.session import work_path
from harbourline.sources.snapshots import dated_snapshot, snapshot_exists, snapshot_path
from harbourline.tables import read_table

RUN_DATE = "2024-09-16"


def unmapped_outlets(outlets: DataFrame, as_of: str = RUN_DATE) -> DataFrame:
    """Latest outlet versions without a super group, with the group's newest super group and channel code."""
    sg = F.col("SuperGroupName")
    todo = outlets.filter(
        (F.col("isLatest") == "Y")
        & F.col("OutletKey").isNotNull()
        & F.col("JV").isNotNull()
        & F.col("CountryKey").isNotNull()
        & (sg.isNull() | (sg == ""))
    )
    mapped = outlets.filter(sg.isNotNull() & (sg != "")).select(
        "GroupCode", F.col("OutletStartDate").alias("_start"), F.col("OutletKey").alias("_okey"),
        F.col("SuperGroupName").alias("LatestSuperGroup"),
    )
    enriched = join_latest(todo, mapped, "GroupCode", [F.col("_start"), F.col("_okey")], ["_start", "_okey", "LatestSuperGroup"])
    return enriched.select(
        "OutletKey", "OutletAlphaKey", "CountryKey", "DomainID", "GroupCode", "GroupName", "JV", "Channel",
        "LatestSuperGroup",
        map_codes(F.col("Channel"), CHANNEL_CODES).cast("int").alias("ChannelCode"),
        F.date_format(date_literal(as_of), "yyyyMMdd").alias("ExtractDate"),
    )


def unmapped_products(quotes: DataFrame, mapping: DataFrame | None = None, as_of: str = RUN_DATE) -> DataFrame:
    """Quoted product plans with no mapped row in the product mapping (all of them without one).

    ``mapping`` carries ``ProductKey`` and ``isMapped``; a plan counts as
    mapped only when a mapping row has ``isMapped = 1``.
    """
    key = product_key(
        F.col("CountryKey"), F.col("CompanyKey"), F.col("DomainID"), F.col("ProductCode"),
        F.col("ProductName"), F.col("ProductDisplayName"), F.col("PlanName"),
    )
    plans = quotes.groupBy(
        "CountryKey", "CompanyKey", key.alias("ProductKey"), "ProductCode", "ProductName", "ProductDisplayName",
        "DomainID", "PlanName", "PlanCode", "PlanType",
    ).agg(F.count(F.lit(1)).alias("QuoteRows"), F.max("CreateTime").alias("LastQuoted"))
    if mapping is not None:
        done = mapping.filter(F.coalesce(F.col("isMapped"), F.lit(0)) == 1).select("ProductKey")
        plans = plans.join(done, on="ProductKey", how="left_anti")
    return plans.withColumn("Updated", F.date_format(date_literal(as_of), "yyyyMMdd"))


def outlets_without_venture(outlets: DataFrame, policies: DataFrame, group: str) -> DataFrame:
    """Latest outlet versions of one group that have no joint venture, with the outlet's first and last sale."""
    missing = outlets.filter(
        (F.col("GroupCode") == group) & (F.col("isLatest") == "Y") & (F.coalesce(F.col("JV"), F.lit("")) == "")
    )
    sales = policies.groupBy("OutletAlphaKey").agg(F.min("IssueDateUTC").alias("FirstSell"), F.max("IssueDateUTC").alias("LastSell"))
    return missing.join(sales, on="OutletAlphaKey", how="left").select(
        "OutletKey", "OutletAlphaKey", "CountryKey", "DomainID", "SuperGroupName", "GroupCode", "GroupName", "SubGroupCode",
        "SubGroupName", "AlphaCode", "OutletName", "Channel",
        F.date_format("OutletStartDate", "yyyy-MM-dd'T'HH:mm:ss").alias("CommencementDate"),
        "TradingStatus", "FirstSell", "LastSell",
    )


def product_master_refresh(spark: SparkSession, first: DataFrame, extract: DataFrame, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """Append products that the master lacks and return the master.

    The master is kept below ``root`` as numbered versions; before the first
    one it is ``first``.  A run with new products snapshots the master under its
    date, then writes the next version.  Only complete versions count, so a
    failed run can be repeated, and a run without new products writes nothing.
    """
    root = root.rstrip("/")
    number = 0
    while snapshot_exists(spark, f"{root}/master/{number + 1}"):
        number += 1
    master = spark.read.parquet(f"{root}/master/{number}") if number else first.withColumn("Updated", F.lit(None).cast("string"))
    added = extract.join(master.select("ProductKey"), on="ProductKey", how="left_anti")
    added = added.withColumn("Updated", F.date_format(date_literal(as_of), "yyyyMMdd"))
    if added.isEmpty():
        return master
    dated_snapshot(spark, master, f"{root}/snapshots", as_of)
    path = f"{root}/master/{number + 1}"
    master.unionByName(added).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def master_changed(old: DataFrame, new: DataFrame) -> DataFrame:
    return snapshot_changed(old, new, "OutletKey").select("OldRows", "NewRows", "SharedKeys", "Additions", "Changed")


def master_data_refresh(
    spark: SparkSession, old: DataFrame, new: DataFrame, root: str, as_of: str = RUN_DATE
) -> DataFrame:
    """Snapshot, append and replace when the master changed and today has no snapshot.

    Steps, each safe to repeat: (1) the unmapped list is overwritten,
    (2) the additions go to the master under the run's own load-day
    partition (a retry replaces it), (3) the dated snapshot is written
    last and serves as the day's commit marker.  A run that failed before
    step 3 therefore runs again to the same end state; a run after it
    writes nothing.
    """
    root = root.rstrip("/")
    day = str(as_of)[:10]
    snapshot = snapshot_path(f"{root}/snapshots", day)
    unmapped = unmapped_outlets(new, as_of)
    if snapshot_exists(spark, snapshot):
        changed, additions = False, 0
    else:
        outcome = master_changed(old, new).first()
        changed, additions = bool(outcome.Changed), int(outcome.Additions)
    written = False
    if changed:
        unmapped.write.mode("overwrite").parquet(f"{root}/unmapped")
        adds = new.join(old.select("OutletKey").distinct(), on="OutletKey", how="left_anti")
        (
            adds.withColumn("LoadDay", F.lit(day))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("LoadDay")
            .parquet(f"{root}/master")
        )
        written = dated_snapshot(spark, new, f"{root}/snapshots", day)
    n_unmapped = (spark.read.parquet(f"{root}/unmapped") if changed else unmapped).count()
    return spark.createDataFrame(
        [(written, additions if written else 0, n_unmapped)],
        "SnapshotWritten boolean, AppendedRows bigint, UnmappedRows bigint",
    )


def run_unmapped_outlets(spark: SparkSession, folder: str) -> DataFrame:
    return unmapped_outlets(read_table(spark, folder, "outlet_versions"))


def run_outlets_without_venture(spark: SparkSession, folder: str, group: str = "G001", dest: str | None = None) -> DataFrame:
    """Write one group's list, in place of the previous one, and return it."""
    rows = outlets_without_venture(read_table(spark, folder, "outlet_versions"), read_table(spark, folder, "policies"), group)
    dest = dest or work_path(spark, f"outlets_without_venture/{group}")
    rows.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def run_unmapped_products(spark: SparkSession, folder: str) -> DataFrame:
    return unmapped_products(read_table(spark, folder, "quotes"))


UNMAPPED_OUTLETS_SQL = """
WITH todo AS (
  SELECT * FROM outlet_versions
  WHERE isLatest = 'Y' AND OutletKey IS NOT NULL AND JV IS NOT NULL AND CountryKey IS NOT NULL
    AND (SuperGroupName IS NULL OR SuperGroupName = '')),
latest AS (
  SELECT GroupCode, SuperGroupName FROM (
    SELECT GroupCode, SuperGroupName,
           row_number() OVER (PARTITION BY GroupCode ORDER BY OutletStartDate DESC, OutletKey DESC) AS rn
    FROM outlet_versions WHERE SuperGroupName IS NOT NULL AND SuperGroupName <> '') WHERE rn = 1)
SELECT t.OutletKey, t.OutletAlphaKey, t.CountryKey, t.DomainID, t.GroupCode, t.GroupName, t.JV, t.Channel,
       l.SuperGroupName AS LatestSuperGroup,
       CAST(CASE lower(rtrim(t.Channel)) WHEN 'retail' THEN 70 WHEN 'call centre' THEN 71
            WHEN 'website white-label' THEN 72 WHEN 'integrated' THEN 73 WHEN 'mobile' THEN 74
            WHEN 'point of sale' THEN 75 END AS INTEGER) AS ChannelCode,
       '20240916' AS ExtractDate
FROM todo t LEFT JOIN latest l USING (GroupCode)
"""

UNMAPPED_PRODUCTS_SQL = """
SELECT CountryKey, CompanyKey,
       coalesce(CountryKey, '') || '-' || coalesce(CompanyKey, '') || CAST(coalesce(DomainID, 0) AS VARCHAR) || '-'
       || coalesce(ProductCode, '') || '-' || coalesce(ProductName, '') || '-' || coalesce(ProductDisplayName, '')
       || '-' || coalesce(PlanName, '') AS ProductKey,
       ProductCode, ProductName, ProductDisplayName, DomainID, PlanName, PlanCode, PlanType,
       count(*) AS QuoteRows, max(CreateTime) AS LastQuoted, '20240916' AS Updated
FROM quotes GROUP BY ALL
"""

OUTLETS_WITHOUT_VENTURE_SQL = """
SELECT OutletKey, o.OutletAlphaKey, CountryKey, DomainID, SuperGroupName, GroupCode, GroupName, SubGroupCode, SubGroupName,
       AlphaCode, OutletName, Channel, strftime(OutletStartDate, '%Y-%m-%dT%H:%M:%S') AS CommencementDate, TradingStatus,
       (SELECT min(IssueDateUTC) FROM policies p WHERE p.OutletAlphaKey = o.OutletAlphaKey) AS FirstSell,
       (SELECT max(IssueDateUTC) FROM policies p WHERE p.OutletAlphaKey = o.OutletAlphaKey) AS LastSell
FROM outlet_versions o WHERE GroupCode = 'G001' AND isLatest = 'Y' AND (JV IS NULL OR JV = '')
"""
