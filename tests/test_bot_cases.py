import datetime as dt
import os

from pyspark.sql import functions as F

from harbourline.operators.windows import trimmed_moving_average
from harbourline.plans import bots
from harbourline.session import local_path, shared_root, written


def _series(spark, counts, key="a", start=dt.date(2024, 1, 1)):
    rows = [(key, start + dt.timedelta(days=i), c, 0) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "k string, Day date, Quotes long, BotQuotes long")


def test_rank_outlier_cases(spark):
    ten = trimmed_moving_average(_series(spark, [10, 20, 30, 40, 50, 60, 70, 80, 90, 100]), ["k"])
    ranks = {r.MonthRank: r.Outlier for r in ten.collect()}
    assert sorted(k for k, v in ranks.items() if v == 1) == [1, 8, 9, 10]
    for n, expected in ((2, 0), (6, 0), (7, 1)):
        flat = trimmed_moving_average(_series(spark, [5] * n), ["k"]).collect()
        assert {r.Outlier for r in flat} == {expected}


def test_moving_average_fallbacks(spark):
    df = _series(spark, [4, 6, 8])
    df = df.unionByName(_series(spark, [3, 5], key=None))
    out = {(r.k, r.Day.day): (r.Outlier, r.MA) for r in trimmed_moving_average(df, ["k"]).collect()}
    # one month of three days: rank 3 (the 4) is an outlier and uses up its slot
    assert out[("a", 1)] == (1, 4.0)
    assert out[("a", 2)] == (0, 6.0)
    assert out[("a", 3)] == (0, 6.0)
    assert out[(None, 2)] == (0, 5.0)


def test_frame_is_sixty_observed_rows(spark):
    counts = [1] * 2 + [100] + [2] * 70
    df = spark.createDataFrame(
        [("a", dt.date(2020, 1, 1) + dt.timedelta(days=31 * i), c, 0) for i, c in enumerate(counts)],
        "k string, Day date, Quotes long, BotQuotes long",
    )
    out = {r.Day: r.MA for r in trimmed_moving_average(df, ["k"]).collect()}
    days = sorted(out)
    assert out[days[61]] == (1 + 100 + 2 * 58) / 60
    assert out[days[62]] == (100 + 2 * 59) / 60
    assert out[days[63]] == 2.0


def _factor_frame(spark, duration, quotes, ma):
    feats = spark.createDataFrame(
        [("Q", "S", "AU", "G", dt.date(2024, 9, 10), "X", duration, 3, 30, 9, 0, 0)],
        "QuoteKey string, SessionID string, Unit string, GroupName string, Day date, Destination string, "
        "Duration int, LeadTime int, Age int, Hour int, Converted int, PriorBot int",
    )
    avgs = spark.createDataFrame(
        [("Duration", "AU", "G", str(duration), dt.date(2024, 9, 10), quotes, ma)],
        "Dimension string, Unit string, GroupName string, Value string, Day date, Quotes long, MA double",
    )
    return bots.deviation_factors(feats, avgs, "2024-09-01", "2024-09-16").first()


def test_round_duration_rule(spark):
    assert [_factor_frame(spark, d, 8, 8.0).DurationMA for d in (28, 30, 60)] == [7.0, 0.0, 7.0]
    assert _factor_frame(spark, 5, 8, 0.0).DurationMA == 0.0
    row = _factor_frame(spark, 5, 8, 4.0)
    assert row.DurationMA == 1.0 and row.DestinationMA is None and row.SameSessionQuoteCount == 1


def test_score_cut(spark):
    f = spark.createDataFrame(
        [("A", 0.0, 0.0, 3.0, 0.0, 0.0, 1, 0), ("B", 0.0, 0.0, 3.0, 1.5, 0.0, 1, 0), ("C", 0.0, 0.0, 3.0, 1.5, 0.0, 1, 1),
         ("D", None, None, None, None, None, None, 0)],
        "QuoteKey string, DestinationMA double, DurationMA double, LeadTimeMA double, AgeMA double, "
        "TransactionHourMA double, SameSessionQuoteCount long, ConvertedFlag int",
    )
    got = {r.QuoteKey: (r.Score, r.BotFlag) for r in bots.bot_scores(f).collect()}
    assert got == {"A": (2.0, 0), "B": (2.25, 1), "C": (2.25, 0), "D": (0.0, 0)}


def test_second_run_uses_first_flags(spark, sf001, scratch):
    scores, registry = bots.bot_detection(spark, sf001, scores_path=f"{scratch}/s1", registry_path=f"{scratch}/r1")
    flagged = scores.filter("BotFlag = 1").select("QuoteKey").distinct().count()
    assert flagged > 0 and registry.count() == scores.filter("BotFlag = 1").count()
    quotes = spark.read.parquet(f"{sf001}/quotes.parquet")
    outlets = spark.read.parquet(f"{sf001}/outlet_versions.parquet")
    travellers = spark.read.parquet(f"{sf001}/quote_travellers.parquet")
    feats = bots.quote_bot_features(quotes, outlets, travellers, bots.RUN_START, bots.RUN_END, scores)
    assert feats.filter("PriorBot = 1").select("QuoteKey").distinct().count() == flagged
    counts = bots.dimension_daily_counts(feats)
    assert counts.agg(F.sum("BotQuotes")).first()[0] > 0
    s2, r2 = bots.bot_detection(
        spark, sf001, prior_scores_path=f"{scratch}/s1", prior_registry_path=f"{scratch}/r1",
        scores_path=f"{scratch}/s2", registry_path=f"{scratch}/r2",
    )
    assert s2.count() == scores.count()
    assert r2.select("QuoteKey").distinct().count() >= 1


def test_run_removes_its_feature_table(spark, sf001, scratch):
    root = local_path(shared_root(spark))
    before = {n for n in os.listdir(root) if n.startswith("bot_features")}
    bots.bot_detection(spark, sf001, scores_path=f"{scratch}/s", registry_path=f"{scratch}/r")
    after = {n for n in os.listdir(root) if n.startswith("bot_features")}
    assert after == before


def test_recent_quotes_join_all_averages_at_once(spark, sf001):
    quotes, outlets, travellers = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("quotes", "outlet_versions", "quote_travellers"))
    features = written(spark, bots.quote_bot_features(quotes, outlets, travellers, bots.RUN_START, bots.RUN_END), "bot_features")
    averages = bots.dimension_moving_averages(bots.dimension_daily_counts(features))
    factors = bots.deviation_factors(features, averages, bots.RUN_START, bots.RUN_END)
    # The averages, and the sizes of the sessions.
    assert factors._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 2
