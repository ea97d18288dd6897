
from harbourline.operators.aggregates import control_limits
from harbourline.plans import inflow
from oracle import assert_matches


def test_inflow_monitor_matches_sql(spark, sf001):
    out = inflow.run_inflow_monitor(spark, sf001)
    assert assert_matches(out, sf001, inflow.INFLOW_MONITOR_SQL) > 0


def test_rerun_replaces_alerts(spark, sf001, scratch):
    path = f"{scratch}/alerts"
    first = inflow.run_inflow_monitor(spark, sf001, alert_path=path).count()
    inflow.run_inflow_monitor(spark, sf001, alert_path=path)
    assert spark.read.parquet(path).count() == first


def test_quote_inflow_monitor_matches_sql(spark, sf001):
    out = inflow.run_quote_inflow_monitor(spark, sf001)
    assert assert_matches(out, sf001, inflow.QUOTE_INFLOW_MONITOR_SQL) > 0


def test_breaches_and_limits_match_sql(spark, sf001):
    assert_matches(inflow.run_inflow_breaches(spark, sf001), sf001, inflow.INFLOW_BREACHES_SQL)
    assert assert_matches(inflow.run_partner_control_limits(spark, sf001), sf001, inflow.PARTNER_CONTROL_LIMITS_SQL) > 0
    assert assert_matches(inflow.run_daily_outlet_volume(spark, sf001), sf001, inflow.DAILY_OUTLET_VOLUME_SQL) > 0


def test_hand_worked_limits(spark):
    rows = [("a", v) for v in (10, 12, 14, 16, 100)] + [("b", 7)] + [("c", v) for v in (1, 1, 1, 100, 100)]
    df = spark.createDataFrame(rows, "Partner string, Volume long")
    got = {r.Partner: (r.UpperThreshold, r.LowerThreshold) for r in control_limits(df, ["Partner"], "Volume", k=3).collect()}
    assert got == {"a": (19, 10), "b": (7, 7), "c": (186, -8)}


def test_both_breach_directions(spark):
    monitor = spark.createDataFrame(
        [("2024-01-30", "p0", 10, 2, 11), ("2024-01-30", "p4", 10, 2, 0), ("2024-01-30", "p1", 10, 2, 10)],
        "Date string, Partner string, UpperThreshold long, LowerThreshold long, IncomingDataCount long",
    )
    got = {r.Partner: r.Direction for r in inflow.threshold_breaches(monitor).collect()}
    assert got == {"p0": "upper", "p4": "lower"}
