from harbourline.plans import bots
from oracle import assert_matches


def test_features_and_counts_match_sql(spark, sf001):
    assert assert_matches(bots.run_quote_bot_features(spark, sf001), sf001, bots.QUOTE_BOT_FEATURES_SQL) > 0
    assert assert_matches(bots.run_dimension_daily_counts(spark, sf001), sf001, bots.DIMENSION_DAILY_COUNTS_SQL) > 0


def test_session_counts_match_sql(spark, sf001):
    assert assert_matches(bots.run_session_quote_counts(spark, sf001), sf001, bots.SESSION_QUOTE_COUNTS_SQL) > 0
