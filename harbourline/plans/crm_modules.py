"""Sync jobs for the other CRM modules and the survey platform's contacts.

All follow the account pattern of ``crm``: reduce the remote snapshot to
one row per business key, route with a join, build JSON payloads in
Spark, and mark acknowledged outbox rows.  Financial records are matched
on a period key built from the account and the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.functions.dates import timestamp_formats, ts_literal
from harbourline.functions.payloads import money_text, to_json_keep_nulls
from harbourline.plans.crm import CONSULTANT_FIELDS, CONSULTANTS_URL, period_key, resolve_parent_id, sync_plan, sync_payloads
from harbourline.tables import read_table

FINANCIAL_URL = "/v11_1/FinancialSummaries"
NOTES_URL = "/v11_1/Notes"
# Financial summary fields filled from monthly actuals.
ACTUAL_FIELDS = {
    "account_integration_id_c": "UniqueIdentifier",
    "financial_summary_integration_id_c": "PeriodKey",
    "account_id": "ParentID",
    "policy_count_actual_c": "PolicyCountText",
    "quote_count_actual_c": "QuoteCountText",
    "gross_sales_actual_c": "GrossSalesText",
    "currency_code_c": "CurrencyCode",
    "commission_actual_c": "CommissionText",
    "financial_month_c": "MonthNo",
    "financial_year_c": "YearNo",
}
# Financial summary fields filled from account targets.
TARGET_FIELDS = {
    "account_integration_id_c": "UniqueIdentifier",
    "financial_summary_integration_id_c": "PeriodKey",
    "sales_target_c": "SalesTarget",
    "policy_count_target_c": "PolicyCount",
    "currency_code_target_c": "CurrencyCode",
}
# Note fields filled from policy call comments.
COMMENT_FIELDS = {
    "account_integration_id_c": "UniqueIdentifier",
    "policy_number_c": "PolicyNumber",
    "policy_comment_id_c": "CallCommentID",
    "comment_date_time_c": "CommentTimeText",
    "username_c": "User",
    "description": "Comment",
}
# Survey contact attributes sent as embedded data.
CONTACT_EMBEDDED = [
    "Company", "Division", "Department", "Gender", "PersonnelType", "EmploymentType", "Location", "Country", "HireDate",
]
# E-mail values that mean no address.
BLOCKED_EMAILS = ["", "-", "N/A"]


def _with_pending_flags(df: DataFrame) -> DataFrame:
    out = df
    if "isSynced" not in out.columns:
        out = out.withColumn("isSynced", F.lit(None).cast("string"))
    return out


def consultant_sync(consultants: DataFrame, remote: DataFrame, mode: str = "delta") -> DataFrame:
    """Consultant payloads: ``Full`` sends every consultant as an insert, other modes upsert."""
    rows = _with_pending_flags(consultants).withColumn("UserType", F.translate(F.col("UserType"), "()", ""))
    if mode.lower() == "full":
        plan = rows.withColumn("action", F.lit("insert")).withColumn("remote_id", F.lit(None).cast("string"))
    else:
        plan = sync_plan(rows.filter(F.col("isSynced").isNull()), remote, "UniqueIdentifier")
    return sync_payloads(plan, CONSULTANT_FIELDS, CONSULTANTS_URL)


def financial_actual_sync(actuals: DataFrame, accounts: DataFrame, records: DataFrame, mode: str = "delta") -> DataFrame:
    """Monthly actuals matched on the period key; delta links the remote account and sends text values.

    ``accounts`` and ``records`` are snapshots of the CRM's accounts and of its
    financial records, both with id, key and deleted.
    """
    parts = period_key(F.col("UniqueIdentifier"), F.col("Month"))
    keyed = actuals.select("*", *[c.alias(n) for n, c in parts.items()])
    if mode.lower() == "full":
        rows = keyed.select(
            "*",
            F.lit(None).cast("string").alias("ParentID"),
            F.col("PolicyCount").alias("PolicyCountText"),
            F.col("QuoteCount").alias("QuoteCountText"),
            F.col("GrossSales").alias("GrossSalesText"),
            F.col("Commission").alias("CommissionText"),
        )
        plan = rows.withColumn("action", F.lit("insert")).withColumn("remote_id", F.lit(None).cast("string"))
        fields = {k: v for k, v in ACTUAL_FIELDS.items() if v != "ParentID"}
    else:
        linked = resolve_parent_id(keyed, accounts)
        rows = linked.select(
            "*",
            F.col("PolicyCount").cast("string").alias("PolicyCountText"),
            F.col("QuoteCount").cast("string").alias("QuoteCountText"),
            money_text(F.col("GrossSales")).alias("GrossSalesText"),
            money_text(F.col("Commission")).alias("CommissionText"),
        )
        plan = sync_plan(rows, records, "PeriodKey")
        fields = ACTUAL_FIELDS
    out = sync_payloads(plan.withColumn("OutboxID", F.lit(None).cast("bigint")), fields, FINANCIAL_URL)
    return out.select(F.col("UniqueIdentifier"), "action", "remote_id", "method", "url", "payload")


def financial_target_sync(targets: DataFrame, records: DataFrame) -> DataFrame:
    """Monthly account targets matched with the financial record of the account's month: insert or update."""
    parts = period_key(F.col("UniqueIdentifier"), F.col("Month"))
    plan = sync_plan(targets.withColumn("PeriodKey", parts["PeriodKey"]), records, "PeriodKey").withColumn("OutboxID", F.lit(None).cast("bigint"))
    return sync_payloads(plan, TARGET_FIELDS, FINANCIAL_URL).select(
        "UniqueIdentifier", "action", "remote_id", "method", "url", "payload"
    )


def strike_rate_sync(rates: DataFrame, records: DataFrame) -> DataFrame:
    """Monthly strike rates update existing period records only; unmatched periods are skipped."""
    parts = period_key(F.col("UniqueIdentifier"), F.col("Month"))
    keyed = rates.select("*", *[c.alias(n) for n, c in parts.items()])
    plan = sync_plan(keyed, records, "PeriodKey", allow_insert=False)
    payload = to_json_keep_nulls(F.struct(F.col("StrikeRate").cast("string").alias("strike_rate_c")))
    routed = plan.select(
        "UniqueIdentifier", "Month", "PeriodKey", "action", "remote_id",
        F.when(F.col("action") == "update", F.lit("PUT")).alias("method"),
        F.when(F.col("action") == "update", F.concat(F.lit(FINANCIAL_URL + "/"), F.col("remote_id"))).alias("url"),
        F.when(F.col("action") == "update", payload).alias("payload"),
    )
    return routed


def comment_sync(comments: DataFrame, remote: DataFrame) -> DataFrame:
    """Call comments upserted on the comment id; the timestamp carries a literal +10:00."""
    iso = timestamp_formats(F.col("CommentDateTime"))["IsoAu"]
    rows = comments.withColumn("CommentTimeText", iso).withColumn("_comment_key", F.col("CallCommentID").cast("string"))
    plan = sync_plan(rows, remote, "_comment_key").withColumn("OutboxID", F.lit(None).cast("bigint"))
    out = sync_payloads(plan, COMMENT_FIELDS, NOTES_URL, keep=("PolicyNumber", "CallCommentID"))
    return out.select("UniqueIdentifier", "PolicyNumber", "CallCommentID", "action", "remote_id", "method", "url", "payload")


def mark_comments_synced(comments: DataFrame, acks: DataFrame, as_of: str) -> DataFrame:
    """Acknowledged comments, matched on account, policy and comment, get the sync flag and time."""
    keys = ["UniqueIdentifier", "PolicyNumber", "CallCommentID"]
    a = acks.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct().withColumn("_ack", F.lit(True))
    same = [comments[k].eqNullSafe(a[f"_{k}"]) for k in keys]
    joined = comments.join(a, on=same, how="left").drop(*[f"_{k}" for k in keys])
    acked = F.coalesce(F.col("_ack"), F.lit(False))
    return joined.withColumn("isSynced", F.when(acked, F.lit("Y")).otherwise(F.col("isSynced"))).withColumn(
        "SyncedDateTime", F.when(acked, ts_literal(as_of)).otherwise(F.col("SyncedDateTime"))
    ).drop("_ack")


def contact_sync(employees: DataFrame) -> DataFrame:
    """Survey contact requests from distinct pending employees with a usable e-mail.

    A NULL contact id creates the contact; otherwise the contact with that
    id is updated.  The payload nests nine attributes as embedded data.
    """
    cols = ["FirstName", "LastName", "Email", "EmployeeID", *CONTACT_EMBEDDED, "ContactID"]
    pending = employees.filter(
        F.col("isSynced").isNull() & F.col("Email").isNotNull() & ~F.col("Email").isin(*BLOCKED_EMAILS)
    ).select(*cols).distinct()
    contact = F.struct(
        F.col("FirstName").alias("firstName"),
        F.col("LastName").alias("lastName"),
        F.col("Email").alias("email"),
        F.col("EmployeeID").cast("string").alias("externalReference"),
        F.struct(*[F.col(c).cast("string").alias(c) for c in CONTACT_EMBEDDED]).alias("embeddedData"),
        F.lit("EN").alias("language"),
        F.lit(0).alias("unsubscribed"),
    )
    create = F.col("ContactID").isNull()
    payload = F.when(create, to_json_keep_nulls(F.struct(F.array(contact).alias("contacts")))).otherwise(
        to_json_keep_nulls(contact.withField("id", F.col("ContactID")))
    )
    return pending.select(
        "EmployeeID", "Email", "ContactID",
        F.when(create, F.lit("create")).otherwise(F.lit("update")).alias("action"),
        payload.alias("payload"),
    )


def mark_contacts_synced(employees: DataFrame, acks: DataFrame, as_of: str) -> DataFrame:
    """Acknowledged employees get the flag, the time and a created contact's id."""
    a = acks.select("EmployeeID", F.col("ContactID").alias("_cid")).distinct().withColumn("_ack", F.lit(True))
    joined = employees.join(a, on="EmployeeID", how="left")
    acked = F.coalesce(F.col("_ack"), F.lit(False))
    return (
        joined.withColumn("isSynced", F.when(acked, F.lit("Y")).otherwise(F.col("isSynced")))
        .withColumn("SyncedDateTime", F.when(acked, ts_literal(as_of)).otherwise(F.col("SyncedDateTime")))
        .withColumn("ContactID", F.coalesce(F.col("ContactID"), F.when(acked, F.col("_cid"))))
        .drop("_ack", "_cid")
    )


FIGURES = ["PolicyCount", "QuoteCount", "GrossSales"]


def matched_financials(financials: DataFrame, accounts: DataFrame) -> DataFrame:
    """The warehouse's actuals and the CRM's monthly records by period key, with the actual's live account.

    ``Actuals`` and ``Records`` count both sides, ``actual`` and ``record`` are
    a row of each; ``_key`` is null without a live account and ``_owner`` if the
    record is linked to another.  Both sides meet in one aggregation per key.
    """
    is_actual = (F.col("Source") == "Warehouse") & F.col("UniqueIdentifier").isNotNull() & F.col("Month").isNotNull()
    is_record = (F.col("Source") == "CRM") & (F.col("deleted") == 0) & F.col("name").isNotNull()
    side = F.struct("UniqueIdentifier", "account_id", *FIGURES)
    own_key = period_key(F.col("UniqueIdentifier"), F.col("Month"))["PeriodKey"]
    rows = financials.filter(is_actual | is_record).select(
        F.when(is_actual, own_key).otherwise(F.col("name")).alias("PeriodKey"),
        F.when(is_actual, side).alias("actual"),
        F.when(is_record, side).alias("record"),
    )
    keys = rows.groupBy("PeriodKey").agg(
        F.count("actual").alias("Actuals"), F.count("record").alias("Records"), F.max("actual").alias("actual"), F.max("record").alias("record")
    )
    live = accounts.filter((F.col("deleted") == 0) & F.col("key").isNotNull())
    known = live.select(F.col("key").alias("_key")).distinct()
    linked = live.select(F.col("key").alias("_owner"), F.col("id").alias("_id")).distinct()
    return keys.join(known, on=F.col("actual.UniqueIdentifier") == F.col("_key"), how="left").join(
        linked, on=(F.col("actual.UniqueIdentifier") == F.col("_owner")) & (F.col("record.account_id") == F.col("_id")), how="left"
    )


def financial_record_audit(financials: DataFrame, accounts: DataFrame) -> DataFrame:
    """Where the CRM's monthly records and the warehouse's actuals disagree, one row per period key.

    ``financials`` holds both sides and ``accounts`` is the CRM's account snapshot.
    """
    joined = matched_financials(financials, accounts)
    same = F.lit(True)
    for name in FIGURES:
        same = same & F.coalesce(F.col(f"actual.{name}") == F.col(f"record.{name}"), F.lit(False))
    status = (
        F.when(F.col("Actuals") == 0, "orphan")
        .when(F.col("Records") == 0, "missing")
        .when((F.col("Actuals") > 1) | (F.col("Records") > 1), "ambiguous")
        .when(F.col("_key").isNull(), "missing_parent")
        .when(F.col("_owner").isNull(), "wrong_account")
        .when(~same, "outdated")
        .otherwise("ok")
    )
    single = (F.col("Actuals") == 1) & (F.col("Records") == 1)
    gap = F.when(single, F.col("actual.GrossSales") - F.col("record.GrossSales")).cast("decimal(19,2)")
    return joined.select("PeriodKey", "Actuals", "Records", status.alias("Status"), gap.alias("SalesGap"))


def run_financial_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    return financial_record_audit(read_table(spark, folder, "account_financials"), read_table(spark, folder, "remote_records"))


FINANCIAL_RECORD_AUDIT_SQL = """
WITH a AS (
  SELECT right(UniqueIdentifier, 7) || '/' || strftime(Month, '%b/%Y') AS PeriodKey, count(*) AS n,
         any_value(UniqueIdentifier) AS owner, any_value(PolicyCount) AS p, any_value(QuoteCount) AS q, any_value(GrossSales) AS g
  FROM account_financials WHERE Source = 'Warehouse' AND UniqueIdentifier IS NOT NULL AND Month IS NOT NULL GROUP BY 1),
r AS (
  SELECT name AS PeriodKey, count(*) AS n, any_value(account_id) AS account, any_value(PolicyCount) AS p,
         any_value(QuoteCount) AS q, any_value(GrossSales) AS g
  FROM account_financials WHERE Source = 'CRM' AND deleted = 0 AND name IS NOT NULL GROUP BY 1),
live AS (SELECT key, id FROM remote_records WHERE deleted = 0)
SELECT PeriodKey, coalesce(a.n, 0) AS Actuals, coalesce(r.n, 0) AS Records,
  CASE WHEN a.n IS NULL THEN 'orphan' WHEN r.n IS NULL THEN 'missing' WHEN a.n > 1 OR r.n > 1 THEN 'ambiguous'
       WHEN NOT EXISTS (SELECT 1 FROM live WHERE key = a.owner) THEN 'missing_parent'
       WHEN NOT EXISTS (SELECT 1 FROM live WHERE key = a.owner AND id = r.account) THEN 'wrong_account'
       WHEN a.p = r.p AND a.q = r.q AND a.g = r.g THEN 'ok' ELSE 'outdated' END AS Status,
  CASE WHEN a.n = 1 AND r.n = 1 THEN a.g - r.g END AS SalesGap
FROM a FULL JOIN r USING (PeriodKey)
"""
