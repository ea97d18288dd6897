import datetime as dt
import json
import os

import pytest

from harbourline.operators.outcomes import FailedRecords, summarize_outcomes
from harbourline.operators.state import replace_by_key, update_buckets
from harbourline.plans import crm
from harbourline.session import discard, local_path, work_path
from harbourline.sources.snapshots import dated_snapshot, materialize_sql


def test_snapshot_once_per_day(spark, scratch):
    df = spark.range(3)
    assert dated_snapshot(spark, df, scratch, "2024-09-16")
    assert not dated_snapshot(spark, df, scratch, "2024-09-16")
    assert spark.read.parquet(f"{scratch}/year=2024/day=2024-09-16").count() == 3


def test_materialize_sql_binds_dates(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/quotes.parquet").createOrReplaceTempView("quotes_extract")
    sql = ("SELECT to_date(CreateDate) AS QuoteDate, count(*) AS n FROM quotes_extract "
           "WHERE to_date(CreateDate) >= :start_date AND to_date(CreateDate) < :end_date GROUP BY 1")
    out = materialize_sql(spark, sql, "2024-08-01", "2024-08-08", f"{scratch}/t", day_col="QuoteDate")
    days = sorted(r.QuoteDate for r in out.collect())
    assert days and days[0] >= dt.date(2024, 8, 1) and days[-1] < dt.date(2024, 8, 8)


def test_full_load_and_acks(spark, sf001):
    outbox = spark.read.parquet(f"{sf001}/crm_accounts.parquet")
    remote = spark.read.parquet(f"{sf001}/remote_records.parquet")
    full = crm.account_sync(outbox, remote, "Full")
    assert {r.action for r in full.collect()} == {"insert"}
    responses = spark.createDataFrame(
        [(1, json.dumps({"id": "r-1"}), None), (2, None, "HTTP 500")], "OutboxID long, body string, error string"
    )
    assert [(r.OutboxID, r.RemoteID) for r in crm.acks_from_responses(responses).collect()] == [(1, "r-1")]


def test_run_summary_lists_failed_keys_and_fails_last(spark, scratch):
    rows = [("Accounts", "insert", "a", False), ("Accounts", "insert", "b", True), ("Accounts", "update", "c", False)]
    outcomes = spark.createDataFrame(rows, "Module string, Operation string, Key string, Failed boolean")
    operations = [("Accounts", "insert"), ("Accounts", "update"), ("Months", "insert")]
    expected = {("Accounts", "insert", None, 1, 1), ("Accounts", "update", None, 1, 0), ("Accounts", "insert", "b", 0, 1)}
    assert {tuple(r) for r in summarize_outcomes(outcomes, operations, f"{scratch}/a").collect()} == expected
    with pytest.raises(FailedRecords):
        summarize_outcomes(outcomes, operations, f"{scratch}/b", fail_run=True)
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/b/summary").collect()} == expected
    assert summarize_outcomes(outcomes.filter("not Failed"), operations, f"{scratch}/c", fail_run=True).count() == 2
    with pytest.raises(ValueError):
        summarize_outcomes(outcomes, operations[:1], f"{scratch}/d")
    assert summarize_outcomes(outcomes.limit(0), operations, f"{scratch}/e", fail_run=True).count() == 0


def bucket_files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_state_updates_rewrite_only_touched_buckets(spark, scratch):
    path = f"{scratch}/scores"
    replace = lambda state, batch: replace_by_key(state, batch, "QuoteKey")
    start = spark.range(5_000).selectExpr("concat('q', id) QuoteKey", "id Score")
    update_buckets(spark, path, start, "QuoteKey", replace)
    before = bucket_files(path)
    batch = spark.createDataFrame([("q7", -7), ("q7", -8), ("new", 1), (None, 2)], "QuoteKey string, Score long")
    for _ in range(2):  # the same batch again changes nothing
        found = update_buckets(spark, path, batch, "QuoteKey", replace)
        whole = replace_by_key(start, batch, "QuoteKey")
        if _ == 0:
            assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()
            assert len(before - bucket_files(path)) <= 3 and len(before) == 64
    assert found.filter("QuoteKey in ('q7', 'new')").count() == 3


def test_discard_refuses_paths_outside_the_shared_folder(spark, scratch):
    keep = os.path.join(scratch, "keep.txt")
    with open(keep, "w") as fh:
        fh.write("not made by a job")
    with pytest.raises(ValueError):
        discard(spark, scratch)
    assert os.path.exists(keep)
    made = work_path(spark, "discard_case", fresh=True)
    spark.range(3).write.parquet(made)
    discard(spark, made)
    assert not os.path.exists(local_path(made))
