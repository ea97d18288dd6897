import pytest

from harbourline.functions.dates import resolve_run_window
from harbourline.plans import quotes
from oracle import assert_matches, rows_of, _key


@pytest.mark.parametrize(
    "name",
    [
        "quote_calendar_parts", "quote_lead_time", "quote_product_key", "quote_dedup_rows",
        "late_quote_arrivals", "daily_quote_extract", "run_window_dates", "current_outlet_quotes",
    ],
)
def test_quote_extracts_match_sql(spark, sf001, name):
    fn = getattr(quotes, f"run_{name}")
    sql = getattr(quotes, f"{name.upper()}_SQL")
    assert assert_matches(fn(spark, sf001), sf001, sql) > 0


def test_dedup_on_odd_rows(spark, odd):
    df = quotes.run_quote_dedup_rows(spark, odd)
    assert assert_matches(df, odd, quotes.QUOTE_DEDUP_ROWS_SQL) > 0


def test_run_window_rules():
    import datetime as dt

    d = dt.date
    assert resolve_run_window("2024-03-15", "last3days") == (d(2024, 3, 12), d(2024, 3, 15))
    assert resolve_run_window("2024-03-15", "last2months") == (d(2024, 1, 1), d(2024, 3, 1))
    assert resolve_run_window("2024-01-15", "lastmonth") == (d(2023, 12, 1), d(2024, 1, 1))
    assert resolve_run_window("2024-03-15", None, "2024-01-01", "2024-02-01") == (d(2024, 1, 1), d(2024, 2, 1))
    with pytest.raises(ValueError):
        resolve_run_window("2024-03-15", "yesterday")
    with pytest.raises(ValueError):
        resolve_run_window("2024-03-15", "Last3Days")


def test_staging_rerun_is_stable(spark, sf001, scratch):
    path = f"{scratch}/staging"
    first = sorted(rows_of(quotes.run_daily_quote_extract(spark, sf001, table_path=path)), key=_key)
    again = sorted(rows_of(quotes.run_daily_quote_extract(spark, sf001, table_path=path)), key=_key)
    assert first == again
