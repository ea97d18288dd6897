"""Loads that set misfitting lines aside, premiums against postings, and conversion without bots, on hand-worked rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from harbourline.plans import bots, finance

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DecimalType(8, 2)), T.StructField("memo", T.StringType())])


@pytest.fixture()
def extract(scratch):
    """Made-up files: one fits in part, one changed its layout."""
    folder = f"{scratch}/extract"
    os.makedirs(folder)
    for name, lines in {"good": ["1|2.50| a\"b ", "2||", "3|(1.00)|x", "4|1|a|b", "x|1|c"], "changed": ["5|1|a|new", "6|1|b|new", "7|1|c"]}.items():
        with open(f"{folder}/{name}.txt", "w") as file:
            file.write("\n".join(lines) + "\n")
    return folder


def test_only_the_latest_posting_counts(spark):
    policies = spark.createDataFrame([(1, Decimal("10.00")), (2, Decimal("5.00")), (3, None)], "PolicyID long, GrossPremium decimal(18,2)")
    postings = spark.createDataFrame(
        [(7, 1, 1, Decimal("99.00")), (7, 2, 1, Decimal("4.00")), (8, 1, 1, Decimal("7.00")), (9, 1, 3, Decimal("1.00")), (6, 1, 4, None)],
        "PostingID long, Version long, PolicyID long, Amount decimal(18,2)",
    )
    found = {r.PolicyID: (r.Postings, r.Posted, r.Variance, r.Status) for r in finance.premium_reconciliation(policies, postings).collect()}
    assert found == {
        1: (2, Decimal("11.00"), Decimal("-1.00"), "red"), 2: (0, None, None, "none"), 3: (1, Decimal("1.00"), None, "none"), 4: (1, None, None, "none"),
    }


def test_conversion_without_bots(spark):
    day = dt.date(2024, 9, 2)
    features = spark.createDataFrame(
        [("a", "G", day), ("a", "G", day), ("b", "G", day), ("c", "G", day), ("c", None, day), ("d", "G", dt.date(2024, 9, 16))],
        "QuoteKey string, GroupName string, Day date",
    )
    scores = spark.createDataFrame([("a", 0, 1), ("b", 0, 0), ("c", 1, 0), ("d", 0, 1)], "QuoteKey string, BotFlag int, ConvertedFlag int")
    found = bots.conversion_without_bots(features, scores, "2024-09-01", "2024-09-16").collect()
    assert {r.GroupName: (r.Quotes, r.BotQuotes, r.Converted, round(r.Rate, 3), r.RateWithoutBots) for r in found} == {
        "G": (3, 1, 1, 0.333, 0.5), None: (1, 1, 0, 0.0, None),
    }
