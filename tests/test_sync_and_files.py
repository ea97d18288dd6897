"""Hand-made rows for record matching, acknowledgements, files and dates."""

from __future__ import annotations

import datetime as dt
from harbourline.functions.payloads import json_ids
from harbourline.plans import claims, crm, crm_modules
from pyspark.sql import functions as F

SNAPSHOT = "id string, key string, date_modified timestamp_ntz, deleted int"


def test_financial_records_are_inserted_updated_or_ambiguous(spark):
    records = spark.createDataFrame(
        [("r1", "K000001/Mar/2024", None, 0), ("r2", "K000002/Mar/2024", None, 0), ("r3", "K000002/Mar/2024", None, 0)], SNAPSHOT
    )
    rows = [(f"AU.C.K00000{i}", "2024-03-01", 5, 100.0, "AUD", 0.5) for i in (1, 2, 3)]
    months = spark.createDataFrame(rows, "UniqueIdentifier string, Month string, PolicyCount long, SalesTarget double, CurrencyCode string, StrikeRate double")
    targets = {r.UniqueIdentifier[-1]: r for r in crm_modules.financial_target_sync(months, records).collect()}
    assert {i: r.action for i, r in targets.items()} == {"1": "update", "3": "insert"}  # two records for 2: nothing is sent
    assert targets["1"].url.endswith("/r1")
    rates = {r.UniqueIdentifier[-1]: r for r in crm_modules.strike_rate_sync(months, records).collect()}
    assert rates["1"].url.endswith("/r1") and rates["3"].payload is None


def test_acknowledging_twice_changes_nothing(spark):
    outbox = spark.createDataFrame([(1, None, None), (2, None, None)], "OutboxID long, isSynced string, SyncedDateTime timestamp_ntz")
    acks = spark.createDataFrame([(1, "r1")], "OutboxID long, RemoteID string")
    once = crm.mark_synced(outbox, acks, "2024-09-16 01:00")
    twice = crm.mark_synced(once, acks, "2024-09-16 01:00")
    assert once.columns == twice.columns and sorted(once.collect()) == sorted(twice.collect())


def test_comments_without_a_policy_number_are_marked(spark):
    comments = spark.createDataFrame([("A", None, 1, None, None), (None, "P", 2, None, None)], "UniqueIdentifier string, PolicyNumber string, CallCommentID long, isSynced string, SyncedDateTime timestamp_ntz")
    marked = crm_modules.mark_comments_synced(comments, comments, "2024-09-16 01:00")
    assert [r.isSynced for r in marked.collect()] == ["Y", "Y"]


def test_ids_of_one_and_of_many_records(spark):
    bodies = spark.createDataFrame([('{"records":[{"id":"a"}]}',), ('{"records":[{"id":"a"},{"id":"b"}]}',)], "body string")
    assert [r[0] for r in bodies.select(json_ids(F.col("body"))).collect()] == [["a"], ["a", "b"]]


def test_every_open_claim_keeps_its_whole_text(spark):
    notes = spark.range(12_000).select(F.col("id").cast("string").alias("ClaimKey"), F.lit(None).cast("timestamp_ntz").alias("CreateDate"), F.repeat(F.lit("x"), F.lit(10_000)).alias("EventDescription"))
    results = spark.createDataFrame([], "ClaimKey string, Classification string, ClassificationText string, UpdateTime timestamp_ntz")
    found = claims.classify_claims(claims.open_claims(notes, results), lambda text: str(len(text)), "TAGS", "2024-09-16 01:00")
    assert found.where("ClassificationText = '10000'").count() == 12_000
