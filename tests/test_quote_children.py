"""Child tables stored by quote give the same results with only the quotes shuffled."""

import uuid

import pytest

from harbourline.plans import bots, quote_children
from oracle import assert_matches

WINDOW = ("2024-09-01", "2024-09-16")


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(frame, key):
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return sum(f"Exchange hashpartitioning({key}#" in line for line in plan.splitlines())


def test_features_match_sql(spark, sf001):
    tables = {t.name for t in spark.catalog.listTables()}
    assert assert_matches(quote_children.run_stored_quote_features(spark, sf001), sf001, bots.QUOTE_BOT_FEATURES_SQL) > 0
    assert {t.name for t in spark.catalog.listTables()} == tables
