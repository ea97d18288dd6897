"""What a CRM sync of accounts and monthly financials achieved, and which records could not be sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.operators.outcomes import summarize_outcomes
from harbourline.plans.crm import account_sync_plan
from harbourline.plans.crm_modules import matched_financials
from harbourline.session import work_path
from harbourline.tables import read_table

OPERATIONS = [(module, operation) for module in ("Accounts", "Financials") for operation in ("insert", "update")]


def sync_outcomes(outbox: DataFrame, accounts: DataFrame, financials: DataFrame) -> DataFrame:
    """One row per record sent: ``Module, Operation, Key, Failed``.

    A record fails if its key matches several remote records or stands for
    several monthly results, or if a monthly result has no live remote account.
    """
    operation = lambda matches: F.when(matches == 0, "insert").otherwise("update").alias("Operation")
    sent = account_sync_plan(outbox, accounts).select(
        F.lit("Accounts").alias("Module"), operation(F.col("matches")), F.col("UniqueIdentifier").alias("Key"), (F.col("matches") > 1).alias("Failed")
    )
    failed = (F.col("Records") > 1) | (F.col("Actuals") > 1) | F.col("_key").isNull()
    months = matched_financials(financials, accounts).filter(F.col("Actuals") > 0)
    return sent.union(months.select(F.lit("Financials"), operation(F.col("Records")), "PeriodKey", failed))


def run_sync_run_summary(spark: SparkSession, folder: str, fail_run: bool = False) -> DataFrame:
    outcomes = sync_outcomes(*(read_table(spark, folder, name) for name in ("crm_accounts", "remote_records", "account_financials")))
    return summarize_outcomes(outcomes, OPERATIONS, work_path(spark, "sync_summary", fresh=True), fail_run)


SYNC_RUN_SUMMARY_SQL = """
WITH live AS (SELECT DISTINCT key, id FROM remote_records WHERE deleted = 0 AND key IS NOT NULL),
accounts AS (
  SELECT 'Accounts' AS Module, UniqueIdentifier AS Key, count(DISTINCT live.id) AS matches, count(DISTINCT live.id) > 1 AS bad
  FROM (SELECT DISTINCT UniqueIdentifier FROM crm_accounts WHERE isSynced IS NULL) LEFT JOIN live ON key = UniqueIdentifier
  GROUP BY UniqueIdentifier),
actuals AS (
  SELECT right(UniqueIdentifier, 7) || '/' || strftime(Month, '%b/%Y') AS Key, count(*) AS n,
         count_if(UniqueIdentifier IN (SELECT key FROM live)) AS owned
  FROM account_financials WHERE Source = 'Warehouse' AND UniqueIdentifier IS NOT NULL AND Month IS NOT NULL GROUP BY 1),
records AS (SELECT name AS Key, count(*) AS n FROM account_financials WHERE Source = 'CRM' AND deleted = 0 AND name IS NOT NULL GROUP BY 1),
sent AS (
  SELECT * FROM accounts UNION ALL
  SELECT 'Financials', a.Key, coalesce(r.n, 0), a.n > 1 OR coalesce(r.n, 0) > 1 OR owned = 0 FROM actuals a LEFT JOIN records r USING (Key)),
named AS (SELECT Module, CASE WHEN matches = 0 THEN 'insert' ELSE 'update' END AS Operation, Key, bad FROM sent)
SELECT Module, Operation, NULL AS Key, count_if(NOT bad) AS Succeeded, count_if(bad) AS Failed FROM named GROUP BY ALL
UNION ALL SELECT Module, Operation, Key, 0, 1 FROM named WHERE bad
"""
