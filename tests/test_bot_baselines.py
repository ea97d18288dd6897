"""Refreshed daily counts equal a full count, also after quotes arrive late or change their flag."""

import os

from pyspark.sql import functions as F

from harbourline.plans import bot_baselines, bots
from oracle import assert_matches

START, END = "2024-09-01", "2024-09-16"


def test_refresh_equals_a_full_count(spark, sf001, scratch):
    quotes, outlets, travellers = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("quotes", "outlet_versions", "quote_travellers"))
    refresh = lambda rows, **options: bot_baselines.refresh_daily_counts(spark, f"{scratch}/counts", rows, outlets, travellers, START, END, **options)
    refresh(quotes.filter("LoadTime < '2024-09-10'"))
    files = lambda: {name: os.listdir(f"{scratch}/counts/{name}") for name in os.listdir(f"{scratch}/counts") if name.startswith("Day=")}
    before = files()
    flagged = quotes.filter("CreateDate = '2024-05-02'").select("QuoteKey").distinct().withColumn("BotFlag", F.lit(1))
    changed = bot_baselines.changed_flags(None, flagged)
    found = refresh(quotes, loaded_since="2024-09-10", scores=flagged, reflagged=changed)
    whole = bots.dimension_daily_counts(bots.quote_bot_features(quotes, outlets, travellers, START, END, flagged)).select(found.columns)
    assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()
    assert found.agg(F.sum("BotQuotes")).first()[0] > 0
    rewritten = {day for day, names in files().items() if before.get(day) != names}
    assert "Day=2024-05-02" in rewritten and "Day=2024-06-20" not in rewritten and len(rewritten) < len(before) / 4


def test_default_refresh_matches_sql(spark, sf001):
    assert assert_matches(bot_baselines.run_bot_baselines_refresh(spark, sf001), sf001, bots.DIMENSION_DAILY_COUNTS_SQL) > 0


def test_changed_flags(spark):
    scores = lambda rows: spark.createDataFrame(rows, "QuoteKey string, BotFlag int")
    before, now = scores([("a", 1), ("b", 0), ("c", 1), ("e", 0)]), scores([("a", 1), ("a", 0), ("b", 1), ("c", 0), ("d", 0)])
    assert {r.QuoteKey for r in bot_baselines.changed_flags(before, now).collect()} == {"b", "c"}
