import json
import os

from pyspark.sql import functions as F

from harbourline.plans import crm
from oracle import assert_matches


def test_sync_plan_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        plan = crm.run_account_sync_plan(spark, folder)
        assert assert_matches(plan, folder, crm.ACCOUNT_SYNC_PLAN_SQL) > 0
    actions = {r.action for r in crm.run_account_sync_plan(spark, sf001).select("action").distinct().collect()}
    assert {"insert", "update"} <= actions


def test_zero_one_two_matches(spark):
    outbox = spark.createDataFrame(
        [(1, "A", "2024-01-01 00:00:00", None), (2, "B", "2024-01-01 00:00:00", None), (3, "C", "2024-01-01 00:00:00", None),
         (4, "C", "2024-01-02 00:00:00", None), (5, "D", "2024-01-03 00:00:00", "Y")],
        "OutboxID long, UniqueIdentifier string, ChangeTime string, isSynced string",
    ).withColumn("ChangeTime", F.col("ChangeTime").cast("timestamp_ntz"))
    remote = spark.createDataFrame(
        [("r1", "B", 0), ("r1", "B", 0), ("r2", "C", 0), ("r3", "C", 0), ("r4", "A", 1), ("r5", "b", 0), ("r6", None, 0)],
        "id string, key string, deleted int",
    )
    got = {r.UniqueIdentifier: (r.OutboxID, r.action, r.remote_id, r.matches) for r in crm.account_sync_plan(outbox, remote).collect()}
    assert got == {"A": (1, "insert", None, 0), "B": (2, "update", "r1", 1), "C": (4, "ambiguous", None, 2)}


def test_update_only_plan_skips(spark, sf001):
    plan = crm.account_sync_plan(
        spark.read.parquet(f"{sf001}/crm_accounts.parquet"), spark.read.parquet(f"{sf001}/remote_records.parquet"),
        allow_insert=False,
    )
    assert "insert" not in {r.action for r in plan.collect()}


def test_parent_link_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_matches(crm.run_remote_parent_link(spark, folder), folder, crm.REMOTE_PARENT_LINK_SQL) > 0


def test_payloads_parse_back_with_swapped_addresses(spark, sf001):
    rows = crm.run_account_sync_payloads(spark, sf001).collect()
    assert rows
    accounts = {r.OutboxID: r for r in spark.read.parquet(f"{sf001}/crm_accounts.parquet").collect()}
    for r in rows:
        record = json.loads(r.payload)
        assert len(record) == 43
        src = accounts[r.OutboxID]
        assert record["shipping_address_street"] == src.BillingStreet
        assert record["billing_address_street"] == src.ShippingStreet
        assert r.method == ("POST" if r.action == "insert" else "PUT")


def test_batches_cover_each_record_once(spark):
    items = spark.range(601).select(
        F.format_string("K%05d", "id").alias("UniqueIdentifier"), F.lit("/x").alias("url"),
        F.lit("POST").alias("method"), F.lit("{}").alias("payload"),
    )
    batched = crm.request_batches(items, "UniqueIdentifier", size=300, bucket_rows=10_000)
    rows = batched.collect()
    assert len({r.UniqueIdentifier for r in rows}) == 601 == len(rows)
    sizes = sorted({(r.BatchId, r.BatchSize) for r in rows}, key=lambda t: t[1])
    assert [s for _, s in sizes] == [1, 300, 300]
    docs = crm.request_envelopes(batched, "UniqueIdentifier").collect()
    assert sum(len(json.loads(d.document)["requests"]) for d in docs) == 601
    assert all(0 < d.BatchSize <= 300 for d in docs)


def test_account_batches_job(spark, sf001, scratch):
    out = crm.run_account_request_batches(spark, sf001, envelopes_path=f"{scratch}/env").collect()
    inserts = crm.run_account_sync_plan(spark, sf001).filter("action = 'insert'").count()
    assert len(out) == inserts == len({r.UniqueIdentifier for r in out})
    assert spark.read.parquet(f"{scratch}/env").count() >= 1


def test_payloads_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_matches(crm.run_account_sync_payloads(spark, folder), folder, crm.ACCOUNT_SYNC_PAYLOADS_SQL) > 0


def test_request_batches_match_sql(spark, sf001, odd, scratch):
    for folder in (sf001, odd):
        out = crm.run_account_request_batches(spark, folder, envelopes_path=f"{scratch}/{os.path.basename(folder)}")
        assert assert_matches(out, folder, crm.ACCOUNT_REQUEST_BATCHES_SQL) > 0
