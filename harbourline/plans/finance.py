"""Finance reconciliation: variance files read exactly, and premiums compared with the ledger's postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.functions.codes import variance_status
from harbourline.operators.joins import first_rows
from harbourline.sources.utf16 import utf16_tsv_scan

VARIANCE_FIELD = 6


def reconciliation_variance_status(lines: DataFrame) -> DataFrame:
    """Status of the seventh field of each reconciliation line, other fields kept as text."""
    variance = F.col(lines.columns[VARIANCE_FIELD])
    return lines.select(
        F.col(lines.columns[0]).alias(lines.columns[0]),
        variance.alias("Variance"),
        variance_status(variance).alias("Status"),
    )


def premium_reconciliation(policies: DataFrame, postings: DataFrame) -> DataFrame:
    """Each policy's premium against what the ledger posted for it: ``PolicyID, Premium, Postings, Posted, Variance, Status``.

    ``postings`` has ``PostingID, Version, PolicyID, Amount``: of the lines with
    one PostingID only the latest version counts, so a posting sent again
    changes nothing.  Policies that only one side knows are listed too.
    """
    latest = first_rows(postings.select("PostingID", "Version", "PolicyID", "Amount"), ["PostingID"], [F.col("Version")], pick="max")
    posted = latest.filter(F.col("PolicyID").isNotNull()).groupBy("PolicyID").agg(
        F.count(F.lit(1)).alias("Postings"), F.sum("Amount").cast("decimal(28,2)").alias("Posted")
    )
    premiums = policies.select("PolicyID", F.col("GrossPremium").alias("Premium"))
    variance = (F.col("Premium") - F.col("Posted")).cast("decimal(29,2)")
    return premiums.join(posted, on="PolicyID", how="full").select(
        "PolicyID", "Premium", F.coalesce("Postings", F.lit(0)).cast("bigint").alias("Postings"), "Posted",
        variance.alias("Variance"), variance_status(variance.cast("string")).alias("Status"),
    )


def scan_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return utf16_tsv_scan(spark, path)
