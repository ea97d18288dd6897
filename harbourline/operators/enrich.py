"""Row enrichment through a caller-supplied function, run on the executors.

Calls to an outside service (a classifier, a download, a speech
recognizer) are per-row side effects; they run inside ``mapInPandas`` so
the work is spread over the partitions and Arrow moves the batches.  A
failing row becomes an error row instead of failing the task, and the
raw response is kept.  Calls that cost something run in portions, each of
which is kept as soon as it is done (``enrich_in_portions``); only a task
that Spark has to run again repeats its own calls.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.session import discard, path_exists, work_path

RESULT_SCHEMA = "key string, result string, error string"
FETCH_SCHEMA = "index bigint, url string, status int, body binary, error string, attempts int"


def enrich_rows(
    df: DataFrame, key_col: str, text_col: str, fn: Callable[[str | None], str], partitions: int | None = None
) -> DataFrame:
    """Apply ``fn`` to each row's text: ``(key, result, error)`` per input row.

    ``partitions`` spreads the rows over that many tasks first, which
    bounds the calls made by any one task.
    """
    src = df.select(F.col(key_col).cast("string").alias("key"), F.col(text_col).cast("string").alias("text"))
    if partitions:
        src = src.repartition(partitions, "key")

    def run(batches):
        for pdf in batches:
            results, errors = [], []
            for text in pdf["text"]:
                try:
                    results.append(fn(None if pd.isna(text) else text))
                    errors.append(None)
                except Exception as exc:
                    results.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"key": pdf["key"], "result": results, "error": errors})

    return src.mapInPandas(run, RESULT_SCHEMA)


def call_log(spark: SparkSession, path: str) -> DataFrame:
    """All outcomes kept so far below ``path``: key, result, error, run.  A folder without any gives no rows."""
    schema = f"{RESULT_SCHEMA}, run int"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def enrich_in_portions(
    df: DataFrame,
    key_col: str,
    text_col: str,
    fn: Callable[[str | None], str],
    path: str,
    portion_rows: int = 10_000,
    most_portions: int | None = None,
) -> DataFrame:
    """Apply ``fn`` to every row without a result below ``path`` yet, keep each portion once done, and return the log.

    A run that was stopped leaves its finished portions, so the next run sends
    only the other rows, and those that failed.  ``most_portions`` bounds what
    one run sends.  Rows with a null text are never sent.  Keys are unique.
    """
    spark = df.sparkSession
    log = call_log(spark, path)
    run = (log.agg(F.max("run")).first()[0] or 0) + 1
    rows = df.select(F.col(key_col).cast("string").alias("key"), F.col(text_col).alias("text")).filter(F.col("text").isNotNull())
    todo = rows.join(log.filter(F.col("error").isNull()).select("key"), on="key", how="left_anti")
    portions = -(-todo.count() // portion_rows)
    if portions:
        # Dealt once, so that each portion reads its own rows only.
        waiting = work_path(spark, "waiting_calls", fresh=True)
        dealt = todo.withColumn("portion", F.pmod(F.xxhash64("key"), F.lit(portions)).cast("int"))
        dealt.repartition("portion").write.partitionBy("portion").parquet(waiting)
        for portion in range(portions if most_portions is None else min(portions, most_portions)):
            mine = spark.read.schema("key string, text string, portion int").parquet(waiting).filter(F.col("portion") == portion)
            done = enrich_rows(mine, "key", "text", fn, spark.sparkContext.defaultParallelism)
            done.withColumn("run", F.lit(run)).write.mode("append").parquet(path)
        discard(spark, waiting)
    return call_log(spark, path)


def fetch_manifest(
    manifest: DataFrame, fetch: Callable[[str], tuple[int, bytes]], retries: int = 1, partitions: int | None = None
) -> DataFrame:
    """Fetch the body behind each ``(index, url)``: one row per address.

    A failed fetch is retried ``retries`` times; the body of the last
    attempt is kept and a final failure is recorded in ``error`` for that
    row only.
    """
    src = manifest.select(F.col("index").cast("bigint"), F.col("url").cast("string"))
    if partitions:
        src = src.repartition(partitions, "index")

    def run(batches):
        for pdf in batches:
            out = {"index": [], "url": [], "status": [], "body": [], "error": [], "attempts": []}
            for index, url in zip(pdf["index"], pdf["url"]):
                status, body, error, attempts = None, None, None, 0
                for _ in range(retries + 1):
                    attempts += 1
                    try:
                        status, body = fetch(url)
                        error = None
                        if status is not None and status < 400:
                            break
                        error = f"HTTP {status}"
                    except Exception as exc:
                        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                out["index"].append(index)
                out["url"].append(url)
                out["status"].append(status)
                out["body"].append(body)
                out["error"].append(error)
                out["attempts"].append(attempts)
            frame = pd.DataFrame(out)
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    return src.mapInPandas(run, FETCH_SCHEMA)
