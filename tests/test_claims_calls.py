import datetime as dt
import os

from pyspark.sql import functions as F

from harbourline.operators.enrich import enrich_rows, fetch_manifest
from harbourline.plans import calls, claims
from oracle import assert_matches, rows_of, _key


def test_queue_and_segments_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_matches(claims.run_claim_tagging_queue(spark, folder), folder, claims.CLAIM_TAGGING_QUEUE_SQL) > 0
        assert assert_matches(calls.run_call_transcript_queue(spark, folder), folder, calls.CALL_TRANSCRIPT_QUEUE_SQL) > 0
        segments = calls.transcript_segments(spark.read.parquet(f"{folder}/call_recognitions.parquet"))
        assert assert_matches(segments, folder, calls.TRANSCRIPT_SEGMENTS_SQL) > 0


def test_valid_result_rules(spark):
    t = dt.datetime(2024, 9, 16, 0, 30)
    y = dt.datetime(2024, 9, 15, 23, 0)
    results = spark.createDataFrame(
        [("A", "TAGS", "OK", t), ("B", "TAGS", "OK error", t), ("C", "TAGS", "OK", y), ("D", "TAGS", None, t),
         ("E", "tags", "ok: x", t), ("F", "Mental Health", "OK", t)],
        "ClaimKey string, Classification string, ClassificationText string, UpdateTime timestamp_ntz",
    )
    valid = {r.ClaimKey for r in claims.valid_results(results, "TAGS", "2024-09-16 01:00").collect()}
    assert valid == {"A", "E"}
    ten_days = {r.ClaimKey for r in claims.valid_results(results, "TAGS", "2024-09-16 01:00", fresh_days=10).collect()}
    assert ten_days == {"A", "C", "E"}


def test_upsert_updates_inserts_and_is_idempotent(spark):
    t0 = dt.datetime(2024, 1, 1)
    t1 = dt.datetime(2024, 9, 16, 1)
    target = spark.createDataFrame(
        [("A", "tags", "old", t0), ("A", "tags", "old", t0), ("A", "Mental Health", "mh", t0), ("B", "TAGS", "x", t0)],
        "ClaimKey string, Classification string, ClassificationText string, UpdateTime timestamp_ntz",
    )
    batch = spark.createDataFrame([("A", "TAGS", "new", t1), ("C", "TAGS", "c", t1)], target.schema)
    once = claims.claim_tags_upsert(target, batch)
    got = sorted(rows_of(once), key=_key)
    assert got == sorted(
        [("A", "tags", "new", t1), ("A", "tags", "new", t1), ("A", "Mental Health", "mh", t0), ("B", "TAGS", "x", t0),
         ("C", "TAGS", "c", t1)], key=_key)
    twice = claims.claim_tags_upsert(once, batch)
    assert sorted(rows_of(twice), key=_key) == got


def test_enrichment_isolates_failures(spark):
    # made-up claim texts for the test
    df = spark.createDataFrame([("1", "lost bag"), ("2", None), ("3", "boom")], "ClaimKey string, Text string")

    def classify(text):
        if text is None:
            raise ValueError("no text")
        if text == "boom":
            raise RuntimeError("service down")
        return "OK: " + text

    got = {r.key: (r.result, r.error is not None) for r in enrich_rows(df, "ClaimKey", "Text", classify, 2).collect()}
    assert got == {"1": ("OK: lost bag", False), "2": (None, True), "3": (None, True)}


def test_fetch_retries_once(spark):
    manifest = spark.createDataFrame([(0, "u0"), (1, "u1"), (2, "u2")], "index long, url string")

    def fetch(url):
        # fails on the first call per task for u1 only, always for u2
        if url == "u2":
            raise OSError("unreachable")
        if url == "u1" and not fetch.seen:
            fetch.seen = True
            return 503, b""
        return 200, url.encode()

    fetch.seen = False
    got = {r["index"]: (r.status, r.body, r.error, r.attempts) for r in fetch_manifest(manifest, fetch, 1, 1).collect()}
    assert got[0] == (200, b"u0", None, 1)
    assert got[1] == (200, b"u1", None, 2)
    assert got[2][0] is None and got[2][2].startswith("OSError") and got[2][3] == 2


def test_transcripts_append_once(spark, sf001, scratch):
    path = f"{scratch}/transcripts"
    calls_df = spark.read.parquet(f"{sf001}/call_recognitions.parquet")
    first = calls.append_transcripts(spark, calls_df, path)
    again = calls.append_transcripts(spark, calls_df, path)
    assert first == again > 0


def test_claim_tagging_run_logs_merges_and_fails_at_end(spark, sf001, scratch):
    import pytest

    notes = spark.read.parquet(f"{sf001}/claim_notes.parquet")
    results = spark.read.parquet(f"{sf001}/claim_results.parquet")

    def classify(text):
        if not text or not text.strip():
            raise ValueError("empty text")
        return "OK: tagged"

    with pytest.raises(claims.EnrichmentErrors):
        claims.claim_tagging(spark, notes, results, classify, f"{scratch}/log", f"{scratch}/state")
    log = spark.read.parquet(f"{scratch}/log")
    open_claims = claims.open_claims(notes, results).count()
    assert log.count() == open_claims - claims.open_claims(notes, results).filter("Text is null").count()
    state = spark.read.parquet(f"{scratch}/state")
    merged = state.filter("ClassificationText = 'OK: tagged'").select("ClaimKey").distinct().count()
    assert merged == log.filter("error IS NULL").count()


def test_a_stopped_run_goes_on_without_repeating_calls(spark, scratch):
    # made-up claim texts for the test
    texts = [f"lost bag {i}" for i in range(40)] + [None, " "]
    notes = spark.createDataFrame([(f"C{i}", t, dt.datetime(2024, 9, 1)) for i, t in enumerate(texts)],
                                  "ClaimKey string, EventDescription string, CreateDate timestamp_ntz")
    results = spark.createDataFrame([("C0", "TAGS", "OK", dt.datetime(2024, 9, 16))],
                                    "ClaimKey string, Classification string, ClassificationText string, UpdateTime timestamp_ntz")
    calls_made, broken = f"{scratch}/calls", f"{scratch}/broken"
    os.makedirs(calls_made)
    open(broken, "w").close()

    def classify(text):
        with open(os.path.join(calls_made, text), "a") as file:
            file.write("x")
        if text == "lost bag 5" and os.path.exists(broken):
            raise OSError("service down")
        return "OK: " + text

    run = lambda **options: claims.claim_tagging(spark, notes, results, classify, f"{scratch}/log", f"{scratch}/state", portion_rows=8, **options)
    first = run(most_portions=2, fail_on_error=False).collect()
    sent = {name: os.path.getsize(f"{calls_made}/{name}") for name in os.listdir(calls_made)}
    assert 0 < len(sent) < 40 and set(sent.values()) == {1}
    assert {r.Run for r in first} == {1, None} and len(first) == 41
    run(fail_on_error=False)
    os.rename(broken, f"{scratch}/mended")
    rows = {r.ClaimKey: r for r in run().collect()}
    assert len(os.listdir(calls_made)) == 40
    for i, text in enumerate(texts[1:], 1):
        row = rows[f"C{i}"]
        if text is None:
            assert (row.Calls, row.Run, row.ClassificationText) == (0, None, None)
        else:
            assert row.ClassificationText == "OK: " + text and row.Calls == os.path.getsize(f"{calls_made}/{text}")
            assert row.Calls == 1 or text == "lost bag 5"
    state = spark.read.parquet(f"{scratch}/state")
    assert state.filter("ClassificationText like 'OK: %'").count() == 40 and state.count() == 41
