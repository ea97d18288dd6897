"""Claim classification: the queue of claims to send, the classifier step, the merge of results.

The queue is an anti join against valid, fresh results followed by a
top-k on creation time (the cap is the job's own batch size).  Results
are merged into the result table as one set-based upsert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.functions.dates import ts_literal
from harbourline.operators.enrich import enrich_in_portions, enrich_rows
from harbourline.operators.state import merge_upsert, update_buckets
from harbourline.session import path_exists
from harbourline.tables import read_table

# Result texts that mark a failed classification (matched ignoring case).
ERROR_PHRASES = ["request rate", "Model not supported", "error", "Credits per subscription exceeded"]
TEXT_LIMIT = 3000
QUEUE_LIMIT = 10_000
RUN_AS_OF = "2024-09-16 01:00"


def successful_results(results: DataFrame, kind: str) -> DataFrame:
    """Results of ``kind`` that hold ``OK`` and no error phrase."""
    text = F.col("ClassificationText")
    ok = text.ilike("%OK%")
    for phrase in ERROR_PHRASES:
        ok = ok & ~text.ilike(f"%{phrase}%")
    return results.filter((F.lower(F.col("Classification")) == F.lit(kind.lower())) & ok)


def valid_results(results: DataFrame, kind: str, as_of: str, fresh_days: int = 0) -> DataFrame:
    """Successful results of ``kind`` that are fresh enough."""
    cut = F.to_timestamp_ntz(F.date_format(F.date_sub(F.to_date(ts_literal(as_of)), int(fresh_days)), "yyyy-MM-dd"))
    return successful_results(results, kind).filter(F.col("UpdateTime") >= cut)


def open_claims(claims: DataFrame, results: DataFrame, kind: str = "TAGS", as_of: str = RUN_AS_OF, fresh_days: int = 0) -> DataFrame:
    """Every claim without a valid result of ``kind``, with its whole text."""
    done = valid_results(results, kind, as_of, fresh_days).select("ClaimKey")
    return claims.join(done, on="ClaimKey", how="left_anti").select("ClaimKey", "CreateDate", F.col("EventDescription").alias("Text"))


def claim_tagging_queue(
    claims: DataFrame,
    results: DataFrame,
    kind: str = "TAGS",
    as_of: str = RUN_AS_OF,
    fresh_days: int = 0,
    k: int = QUEUE_LIMIT,
) -> DataFrame:
    """Newest ``k`` claims with no valid result of ``kind``, text cut to 3,000 characters.

    The newest are picked by key alone, so each task sends ``k`` short rows and
    not their texts to the final sort.
    """
    todo = open_claims(claims, results, kind, as_of, fresh_days)
    newest_first = [F.col("CreateDate").desc(), F.col("ClaimKey").asc()]
    newest = todo.select("CreateDate", "ClaimKey").orderBy(*newest_first).limit(k)
    newest = newest.select(F.col("CreateDate").alias("_date"), F.col("ClaimKey").alias("_key"))
    same = F.col("ClaimKey").eqNullSafe(F.col("_key")) & F.col("CreateDate").eqNullSafe(F.col("_date"))
    short = todo.join(newest, on=same, how="left_semi").withColumn("Text", F.substring("Text", 1, TEXT_LIMIT))
    return short.orderBy(*newest_first).limit(k)


def classify_claims(
    queue: DataFrame, classify: Callable[[str | None], str], kind: str, as_of: str, partitions: int | None = None
) -> DataFrame:
    """Run the classifier on each queued claim: ``ClaimKey, Classification, ClassificationText, UpdateTime, Error``."""
    out = enrich_rows(queue, "ClaimKey", "Text", classify, partitions)
    return out.select(
        F.col("key").alias("ClaimKey"),
        F.lit(kind).alias("Classification"),
        F.col("result").alias("ClassificationText"),
        ts_literal(as_of).alias("UpdateTime"),
        F.col("error").alias("Error"),
    )


def claim_tags_upsert(results: DataFrame, batch: DataFrame) -> DataFrame:
    """Next result state: same claim (exact) and classification (any case) updated, else inserted."""
    return merge_upsert(
        results.select("ClaimKey", "Classification", "ClassificationText", "UpdateTime"),
        batch.select("ClaimKey", "Classification", "ClassificationText", "UpdateTime"),
        key_exact=["ClaimKey"],
        key_folded=["Classification"],
        update_cols=["ClassificationText", "UpdateTime"],
    )


def claim_tag_trends(claims: DataFrame, results: DataFrame) -> DataFrame:
    """Claims per month and tag, by each claim's latest successful classification.

    Tags are the parts between ``;`` after the text's first ``:``.  A claim
    without tags counts under a NULL tag.
    """
    latest = successful_results(results, "TAGS").groupBy("ClaimKey").agg(F.max(F.struct("UpdateTime", "ClassificationText")).alias("_last"))
    listed = F.split(F.get(F.split("_last.ClassificationText", ":", 2), 1), ";")
    tags = F.array_distinct(F.filter(F.transform(listed, lambda t: F.lower(F.trim(t))), lambda t: t != ""))
    months = claims.select("ClaimKey", F.trunc("CreateDate", "month").alias("Month")).distinct()
    tagged = months.join(latest, on="ClaimKey").select("Month", F.explode_outer(tags).alias("Tag"))
    return tagged.groupBy("Month", "Tag").agg(F.count(F.lit(1)).alias("Claims"))


class EnrichmentErrors(RuntimeError):
    """Some claims could not be classified; their rows are in the written log."""


def claim_tagging(
    spark: SparkSession,
    claims: DataFrame,
    results: DataFrame,
    classify: Callable[[str | None], str],
    log_path: str,
    state_path: str,
    kind: str = "TAGS",
    as_of: str = RUN_AS_OF,
    fresh_days: int = 0,
    portion_rows: int = 10_000,
    most_portions: int | None = None,
    fail_on_error: bool = True,
) -> DataFrame:
    """Classify every open claim by its whole text and merge the results: one row per open claim.

    ``ClaimKey, ClassificationText, Calls, Run, Error``: the result, how often
    the claim was sent and by which run it was answered.  Outcomes are kept at
    ``log_path`` portion by portion, so a run that was stopped goes on where it
    ended and repeats no answered call; a claim without text is never sent.
    The answers are then merged into the bucketed result table at
    ``state_path``, which starts from ``results``.  With ``fail_on_error`` the
    run fails at its end, after everything is written, when a claim's last
    call failed.
    """
    queue = open_claims(claims, results, kind, as_of, fresh_days)
    log = enrich_in_portions(queue, "ClaimKey", "Text", classify, log_path, portion_rows, most_portions)
    answers = log.filter(F.col("error").isNull())
    batch = answers.select(
        F.col("key").alias("ClaimKey"), F.lit(kind).alias("Classification"), F.col("result").alias("ClassificationText"),
        ts_literal(as_of).alias("UpdateTime"),
    )
    if not path_exists(spark, state_path):
        update_buckets(spark, state_path, results, "ClaimKey", lambda _, rows: rows)
    update_buckets(spark, state_path, batch, "ClaimKey", claim_tags_upsert)
    last = F.max_by(F.struct("result", "run", "error"), F.struct(F.col("error").isNull(), "run"))
    outcomes = log.groupBy(F.col("key").alias("ClaimKey")).agg(F.count(F.lit(1)).alias("Calls"), last.alias("_last"))
    answered = F.col("_last.error").isNull()
    summary = queue.select("ClaimKey").join(outcomes, on="ClaimKey", how="left").select(
        "ClaimKey", F.col("_last.result").alias("ClassificationText"), F.coalesce("Calls", F.lit(0)).cast("bigint").alias("Calls"),
        F.when(answered, F.col("_last.run")).alias("Run"), F.col("_last.error").alias("Error"),
    )
    failed = summary.filter(F.col("Error").isNotNull()).count() if fail_on_error else 0
    if failed:
        raise EnrichmentErrors(f"classification failed for {failed} claims: see the rows with an error in {log_path}")
    return summary


def run_claim_tagging_queue(spark: SparkSession, folder: str) -> DataFrame:
    return claim_tagging_queue(read_table(spark, folder, "claim_notes"), read_table(spark, folder, "claim_results"))


def run_claim_tag_trends(spark: SparkSession, folder: str) -> DataFrame:
    return claim_tag_trends(read_table(spark, folder, "claim_notes"), read_table(spark, folder, "claim_results"))


CLAIM_TAGGING_QUEUE_SQL = """
WITH valid AS (
  SELECT ClaimKey FROM claim_results
  WHERE lower(Classification) = 'tags' AND ClassificationText ILIKE '%OK%'
    AND NOT ClassificationText ILIKE '%request rate%' AND NOT ClassificationText ILIKE '%Model not supported%'
    AND NOT ClassificationText ILIKE '%error%' AND NOT ClassificationText ILIKE '%Credits per subscription exceeded%'
    AND UpdateTime >= TIMESTAMP '2024-09-16')
SELECT ClaimKey, CreateDate, left(EventDescription, 3000) AS Text FROM claim_notes c
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.ClaimKey = c.ClaimKey)
ORDER BY CreateDate DESC, ClaimKey LIMIT 10000
"""

CLAIM_TAG_TRENDS_SQL = """
WITH latest AS (
  SELECT ClaimKey, ClassificationText AS txt FROM claim_results
  WHERE lower(Classification) = 'tags' AND ClassificationText ILIKE '%ok%'
    AND NOT regexp_matches(ClassificationText, '(?i)request rate|model not supported|error|credits per subscription exceeded')
  QUALIFY row_number() OVER (PARTITION BY ClaimKey ORDER BY UpdateTime DESC NULLS LAST, ClassificationText DESC) = 1),
tags AS (
  SELECT ClaimKey, CASE WHEN contains(txt, ':') THEN list_distinct(list_filter(
    list_transform(string_split(substr(txt, instr(txt, ':') + 1), ';'), lambda x: lower(trim(x, ' '))), lambda x: x <> '')) ELSE [] END AS tags
  FROM latest),
months AS (SELECT DISTINCT ClaimKey, CAST(date_trunc('month', CreateDate) AS DATE) AS Month FROM claim_notes)
SELECT Month, Tag, count(*) AS Claims
FROM (SELECT Month, unnest(CASE WHEN len(tags) = 0 THEN [NULL] ELSE tags END) AS Tag FROM months JOIN tags USING (ClaimKey))
GROUP BY ALL
"""
