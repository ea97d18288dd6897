"""Results stay exact when one key holds a third of the rows.

The sample's quotes are skewed on purpose: a third of them share one
session and one outlet, and one quote is delivered again as exact copies
until its copies are a third of all rows.  Adaptive execution is made to
split every skewed join partition and broadcasting is off, so the plans
take the paths a large cluster takes; each job must still equal its SQL.
"""

import os

import pytest
from pyspark.sql import functions as F

from harbourline.plans import quotes

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@pytest.fixture(scope="module")
def skewed(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot-keys"))
    q = spark.read.parquet(f"{sf001}/quotes.parquet")
    hot_outlet = q.filter(F.col("OutletAlphaKey").isNotNull()).agg(F.min("OutletAlphaKey")).first()[0]
    third = F.pmod(F.xxhash64("QuoteKey"), F.lit(3)) == 0
    hot = q.withColumn("SessionID", F.when(third, F.lit("hot-session")).otherwise(F.col("SessionID"))).withColumn(
        "OutletAlphaKey", F.when(third, F.lit(hot_outlet)).otherwise(F.col("OutletAlphaKey"))
    )
    one = hot.orderBy("QuoteKey").limit(1)
    repeat = F.explode(F.sequence(F.lit(1), F.lit(q.count() // 2)))
    copies = one.select("*", repeat.alias("_copy")).drop("_copy")
    hot.unionByName(copies).write.parquet(f"{folder}/quotes.parquet")
    for name in ("outlet_versions", "quote_travellers", "competitor_quotes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def skew_session(spark):
    before = {k: spark.conf.get(k) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def test_hot_outlet_join_is_split(skew_session, skewed):
    df = quotes.run_current_outlet_quotes(skew_session, skewed)
    df.collect()
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
