
from pyspark.sql import functions as F

from harbourline.plans import crm, inflow
from harbourline.streaming.policy_volume import run_daily_policy_volume_stream
from harbourline.streaming.sync_plan import run_stream_sync_plan
from oracle import rows_of, _key


def _arrive(df, col, dest, cuts):
    prev = None
    for cut in cuts + [None]:
        cond = F.lit(True)
        if prev is not None:
            cond = cond & (F.col(col) >= F.lit(prev).cast("timestamp_ntz"))
        if cut is not None:
            cond = cond & (F.col(col) < F.lit(cut).cast("timestamp_ntz"))
        df.filter(cond).coalesce(1).write.mode("append").parquet(dest)
        prev = cut


def test_stream_volume_equals_batch_on_closed_days(spark, sf001, scratch):
    policies = spark.read.parquet(f"{sf001}/policies.parquet")
    outlets = spark.read.parquet(f"{sf001}/outlet_versions.parquet")
    src = f"{scratch}/src"
    _arrive(policies, "LoadTime", src, ["2024-03-01", "2024-05-01", "2024-07-01", "2024-09-01"])
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    got = run_daily_policy_volume_stream(spark, src, policies.schema, outlets, sink, ckpt)
    batch = inflow.daily_outlet_volume(policies, outlets).select("Day", "Partner", "PolicyCount")
    last_closed = got.agg(F.max("Day")).first()[0]
    assert last_closed is not None
    want = batch.filter(F.col("Day") <= F.lit(last_closed))
    assert sorted(rows_of(got), key=_key) == sorted(rows_of(want), key=_key)
    again = run_daily_policy_volume_stream(spark, src, policies.schema, outlets, sink, ckpt)
    assert again.count() == got.count()


def test_stream_plan_keeps_one_entry_per_account(spark, scratch):
    outbox = "UniqueIdentifier string, OutboxID long, isSynced string, ChangeTime timestamp_ntz"
    remote = lambda *keys: spark.createDataFrame([(f"r{k}", k, 0) for k in keys], "id string, key string, deleted int")
    plan = f"{scratch}/plan"

    def run(rows, remote, checkpoint="ckpt"):
        frame = spark.createDataFrame(rows, outbox.replace("timestamp_ntz", "string"))
        frame.withColumn("ChangeTime", F.col("ChangeTime").cast("timestamp_ntz")).write.mode("append").parquet(f"{scratch}/src")
        found = run_stream_sync_plan(spark, f"{scratch}/src", outbox, remote, plan, f"{scratch}/{checkpoint}")
        return {r.UniqueIdentifier: (r.OutboxID, r.action) for r in found.collect()}

    assert run([("a", 1, "Y", "2024-01-01")], remote("a")) == {}  # nothing pending
    assert run([("a", 2, None, "2024-01-03"), ("b", 3, None, "2024-01-03")], remote("a")) == {"a": (2, "update"), "b": (3, "insert")}
    # A late older change, and a tie that the greater id wins.
    latest = {"a": (2, "update"), "b": (5, "insert")}
    assert run([("a", 4, None, "2024-01-02"), ("b", 5, None, "2024-01-03")], remote("a")) == latest
    # A lost checkpoint replays every change: entries are replaced, not repeated, and follow the new remote records.
    assert run([("a", 6, "Y", "2024-01-09")], remote("a", "b"), "new") == latest | {"b": (5, "update")}
    assert spark.read.parquet(plan).count() == 2


def test_stream_plan_equals_batch_and_survives_restart(spark, sf001, scratch):
    outbox = spark.read.parquet(f"{sf001}/crm_accounts.parquet")
    remote = spark.read.parquet(f"{sf001}/remote_records.parquet")
    src = f"{scratch}/src"
    _arrive(outbox, "ChangeTime", src, ["2024-03-01", "2024-06-01"])
    log, ckpt = f"{scratch}/log", f"{scratch}/ckpt"
    first = run_stream_sync_plan(spark, src, outbox.schema, remote, log, ckpt)
    batch = crm.account_sync_plan(outbox, remote)
    assert sorted(rows_of(first), key=_key) == sorted(rows_of(batch), key=_key)
    restarted = run_stream_sync_plan(spark, src, outbox.schema, remote, log, ckpt)
    assert sorted(rows_of(restarted), key=_key) == sorted(rows_of(batch), key=_key)
