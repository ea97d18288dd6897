"""Record sync to the CRM and the survey platform: plans, payloads, batches, acks.

Instead of looking each record up remotely, a job joins the pending
changes to a snapshot of the remote records on the business key and
routes every change at once: no match is an insert (or a skip when the
target only allows updates), one match is an update of that record, and
several matches are ambiguous and not sent.  Payloads are JSON built by
Spark; sending is a separate step and acknowledgements come back as a
table that marks the outbox rows synced.

Scale notes: the remote snapshot is reduced to one row per key with a
partial aggregation before the join, so a key repeated many times
remotely costs one row.  The latest pending change per key is a partial
``max`` as well.  Request envelopes are cut from hash buckets whose size
is bounded, so no envelope or bucket grows with the data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harbourline.functions.dates import ts_literal
from harbourline.functions.payloads import record_struct, to_json_keep_nulls
from harbourline.operators.joins import first_rows
from harbourline.session import work_path, written
from harbourline.tables import read_table

# CRM account fields and the outbox columns they take; billing and shipping are
# deliberately swapped, as the CRM stores them the other way round.
ACCOUNT_FIELDS = {
    "account_integration_id_c": "UniqueIdentifier",
    "domain_code_c": "DomainCode",
    "company_code_c": "CompanyCode",
    "group_code_c": "GroupCode",
    "sub_group_code_c": "SubGroupCode",
    "group_name_c": "GroupName",
    "sub_group_name_c": "SubGroupName",
    "name": "AgentName",
    "alpha_code_c": "AgencyCode",
    "trading_status_c": "Status",
    "branch_c": "Branch",
    "shipping_address_street": "BillingStreet",
    "shipping_address_city": "BillingSuburb",
    "shipping_address_state": "BillingState",
    "shipping_address_postalcode": "BillingPostCode",
    "shipping_address_country": "BillingCountry",
    "phone_office": "OfficePhone",
    "email1": "EmailAddress",
    "billing_address_street": "ShippingStreet",
    "billing_address_city": "ShippingSuburb",
    "billing_address_state": "ShippingState",
    "billing_address_postalcode": "ShippingPostCode",
    "billing_address_country": "ShippingCountry",
    "bdm_c": "BDM",
    "ownership": "AccountManager",
    "bdm_call_frequency_c": "BDMCallFrequency",
    "agent_call_frequency_c": "AccountCallFrequency",
    "sales_tier_c": "SalesTier",
    "outlet_type_c": "OutletType",
    "flight_centre_area_c": "FCArea",
    "flight_centre_nation_c": "FCNation",
    "flight_centre_egm_nation_c": "EGMNation",
    "agency_grading_c": "AgencyGrading",
    "salutation_c": "Title",
    "agency_first_name_c": "FirstName",
    "agency_last_name_c": "LastName",
    "agency_email_c": "ManagerEmail",
    "credit_card_sales_only_c": "CCSaleOnly",
    "payment_type_c": "PaymentType",
    "account_email_c": "AccountEmail",
    "sales_segment_c": "SalesSegment",
    "related_outlet_c": "PreviousUniqueIdentifier",
    "account_type": "AccountType",
}
# CRM consultant fields and their source columns (user type loses its brackets).
CONSULTANT_FIELDS = {
    "consultant_id_c": "UniqueIdentifier",
    "first_name_c": "FirstName",
    "last_name_c": "LastName",
    "user_name_c": "UserName",
    "user_type_c": "UserType",
    "account_integration_id_c": "OutletUniqueIdentifier",
    "status_c": "Status",
    "inactive_status_date_c": "InactiveStatusDate",
    "email_c": "Email",
    "dob_c": "DateOfBirth",
}
# REST endpoints of the CRM modules.
ACCOUNTS_URL = "/v11_1/Accounts"
CONSULTANTS_URL = "/v11_1/Consultants"
BATCH_SIZE = 300
DELETE_BATCH_SIZE = 1_000
PLAN_COLUMNS = ["UniqueIdentifier", "OutboxID", "action", "remote_id", "matches"]


def pending_latest(outbox: DataFrame, key: str = "UniqueIdentifier") -> DataFrame:
    """Per key, the pending row (``isSynced`` NULL) with the latest change; ties by greatest id."""
    pending = outbox.filter(F.col("isSynced").isNull())
    return first_rows(pending, [key], [F.col("ChangeTime"), F.col("OutboxID")], pick="max")


def remote_matches(remote: DataFrame, remote_key: str = "key") -> DataFrame:
    """Live remote records per key: distinct ids counted, and the id when there is one."""
    live = remote.filter((F.col("deleted") == 0) & F.col(remote_key).isNotNull()).select(remote_key, "id").distinct()
    return live.groupBy(F.col(remote_key).alias("_rkey")).agg(
        F.count("id").alias("matches"), F.min("id").alias("_one_id")
    )


def sync_plan(
    pending: DataFrame, remote: DataFrame, key: str, remote_key: str = "key", allow_insert: bool = True
) -> DataFrame:
    """Route each pending row to insert, update, ambiguous (or skip)."""
    return route_pending(pending, remote_matches(remote, remote_key), key, allow_insert)


def route_pending(pending: DataFrame, matches: DataFrame, key: str, allow_insert: bool = True) -> DataFrame:
    """Route pending rows against ``remote_matches`` output, which may be computed once and reused."""
    joined = pending.join(matches, on=pending[key] == matches["_rkey"], how="left")
    n = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    action = (
        F.when(n == 0, F.lit("insert" if allow_insert else "skip"))
        .when(n == 1, F.lit("update"))
        .otherwise(F.lit("ambiguous"))
    )
    return joined.select(
        "*", action.alias("action"), F.when(n == 1, F.col("_one_id")).alias("remote_id"), n.alias("_n")
    ).drop("matches", "_one_id", "_rkey").withColumnRenamed("_n", "matches")


def account_sync_plan(outbox: DataFrame, remote: DataFrame, allow_insert: bool = True) -> DataFrame:
    plan = sync_plan(pending_latest(outbox), remote, "UniqueIdentifier", allow_insert=allow_insert)
    return plan.select(*PLAN_COLUMNS)


def sync_payloads(plan: DataFrame, fields: Mapping[str, str], url: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Request items for planned inserts and updates: method, url and JSON record (plus ``keep`` columns)."""
    sendable = plan.filter(F.col("action").isin("insert", "update"))
    record = record_struct(sendable, fields)
    method = F.when(F.col("action") == "insert", F.lit("POST")).otherwise(F.lit("PUT"))
    target = F.when(F.col("action") == "insert", F.lit(url)).otherwise(F.concat(F.lit(url + "/"), F.col("remote_id")))
    return sendable.select(
        "UniqueIdentifier", "OutboxID", "action", "remote_id", method.alias("method"), target.alias("url"),
        to_json_keep_nulls(record).alias("payload"), *keep,
    )


def account_sync(outbox: DataFrame, remote: DataFrame, mode: str = "delta") -> DataFrame:
    """Account requests: ``Full`` inserts every pending account (sent in envelopes); other modes upsert."""
    pending = pending_latest(outbox)
    if mode.lower() == "full":
        plan = pending.withColumn("action", F.lit("insert")).withColumn("remote_id", F.lit(None).cast("string"))
    else:
        plan = sync_plan(pending, remote, "UniqueIdentifier")
    return sync_payloads(plan, ACCOUNT_FIELDS, ACCOUNTS_URL)


def acks_from_responses(responses: DataFrame, key: str = "OutboxID", body: str = "body") -> DataFrame:
    """Acknowledgements from send results: rows without error, with the id returned in the body."""
    ok = responses.filter(F.col("error").isNull())
    return ok.select(F.col(key).alias("OutboxID"), F.get_json_object(F.col(body), "$.id").alias("RemoteID"))


def account_sync_payloads(outbox: DataFrame, remote: DataFrame) -> DataFrame:
    """The 43-field account record for each planned insert or update."""
    pending = pending_latest(outbox)
    plan = sync_plan(pending, remote, "UniqueIdentifier")
    return sync_payloads(plan, ACCOUNT_FIELDS, ACCOUNTS_URL)


def request_batches(items: DataFrame, key: str, size: int = BATCH_SIZE, bucket_rows: int = 100_000) -> DataFrame:
    """Assign each item to an envelope of at most ``size`` items.

    Items are spread over hash buckets of about ``bucket_rows`` items (the
    bucket count comes from one count), numbered within their bucket and
    cut every ``size``.  Every item lands in exactly one envelope, none is
    empty, and each bucket may end in a short one.
    """
    n = items.count()
    buckets = max(1, math.ceil(n / bucket_rows))
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    with_bucket = items.withColumn("_bucket", bucket)
    rn = F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col(key)))
    numbered = with_bucket.withColumn("_rn", rn - 1)
    batch_id = (F.col("_bucket") * F.lit(1_000_000_000) + F.floor(F.col("_rn") / size)).cast("bigint")
    batched = numbered.withColumn("BatchId", batch_id).drop("_bucket", "_rn")
    size_of = F.count(F.lit(1)).over(Window.partitionBy("BatchId")).cast("int")
    return batched.withColumn("BatchSize", size_of)


def request_envelopes(batched: DataFrame, key: str) -> DataFrame:
    """One ``{"requests": [{url, method, data}, ...]}`` document per envelope; without ``payload`` there is no data.

    An envelope holds at most the batch size, so collecting its items is
    bounded; items are ordered by key inside the document.
    """
    item = F.to_json(F.struct("url", "method"))
    if "payload" in batched.columns:
        item = F.concat(F.substr(item, F.lit(1), F.length(item) - 1), F.lit(',"data":'), F.col("payload"), F.lit("}"))
    grouped = batched.groupBy("BatchId").agg(F.sort_array(F.collect_list(F.struct(F.col(key).alias("k"), item.alias("j")))).alias("_items"))
    body = F.array_join(F.transform(F.col("_items"), lambda x: x["j"]), ",")
    return grouped.select(
        "BatchId", F.size("_items").alias("BatchSize"), F.concat(F.lit('{"requests":['), body, F.lit("]}")).alias("document")
    )


def delete_requests(remote: DataFrame, module: str = "Accounts") -> DataFrame:
    """A delete request for each live record of a module: id, url, method."""
    live = remote.filter((F.col("deleted") == 0) & F.col("id").isNotNull()).select("id").distinct()
    return live.select("id", F.concat(F.lit(f"/v10/{module}/"), "id").alias("url"), F.lit("DELETE").alias("method"))


def mark_synced(outbox: DataFrame, acks: DataFrame, as_of: str) -> DataFrame:
    """Next outbox state: acknowledged rows get ``isSynced = 'Y'``, the time and the remote id.

    ``acks`` holds ``OutboxID`` and ``RemoteID``.  Other rows keep their
    flag, time and remote id, if the outbox has one.  Applying the same acks again
    gives the same state.
    """
    a = acks.select("OutboxID", F.col("RemoteID").alias("_rid"), F.lit(True).alias("_ack")).distinct()
    joined = outbox.join(a, on="OutboxID", how="left")
    acked = F.coalesce(F.col("_ack"), F.lit(False))
    earlier = F.col("RemoteID") if "RemoteID" in outbox.columns else F.lit(None).cast("string")
    return joined.select(
        *[c for c in outbox.columns if c not in ("isSynced", "SyncedDateTime", "RemoteID")],
        F.when(acked, F.lit("Y")).otherwise(F.col("isSynced")).alias("isSynced"),
        F.when(acked, ts_literal(as_of)).otherwise(F.col("SyncedDateTime")).alias("SyncedDateTime"),
        F.when(acked, F.col("_rid")).otherwise(earlier).alias("RemoteID"),
    )


def resolve_parent_id(rows: DataFrame, remote: DataFrame, key: str = "UniqueIdentifier") -> DataFrame:
    """Attach the remote parent id by business key: the greatest live id per key.

    ``ParentStatus`` reports rows without a parent as ``missing_parent``;
    no value is carried over from a neighbouring row, and the input's own
    columns (an account ``Status`` among them) are kept as they are.
    """
    parents = (
        remote.filter((F.col("deleted") == 0) & F.col("key").isNotNull())
        .groupBy(F.col("key").alias("_pkey"))
        .agg(F.max("id").alias("ParentID"))
    )
    joined = rows.join(parents, on=rows[key] == parents["_pkey"], how="left").drop("_pkey")
    return joined.withColumn(
        "ParentStatus", F.when(F.col("ParentID").isNotNull(), F.lit("linked")).otherwise(F.lit("missing_parent"))
    )


def period_key(ident, month_text):
    """``<last 7 of id>/<Mon>/<yyyy>`` with the two-digit month and the year."""
    month = F.to_date(month_text, "yyyy-MM-dd")
    return {
        "PeriodKey": F.concat(F.substring(ident, -7, 7), F.lit("/"), F.date_format(month, "MMM"), F.lit("/"),
                              F.date_format(month, "yyyy")),
        "MonthNo": F.date_format(month, "MM"),
        "YearNo": F.date_format(month, "yyyy"),
    }


def run_account_sync_plan(spark: SparkSession, folder: str) -> DataFrame:
    return account_sync_plan(read_table(spark, folder, "crm_accounts"), read_table(spark, folder, "remote_records"))


def run_account_sync_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return account_sync_payloads(read_table(spark, folder, "crm_accounts"), read_table(spark, folder, "remote_records"))


def run_account_request_batches(spark: SparkSession, folder: str, envelopes_path: str | None = None) -> DataFrame:
    """Envelopes for the planned inserts; writes one JSON document per envelope.

    The planned inserts are written once to the shared folder: counting
    them, cutting the envelopes and returning the assignment all read that
    table instead of re-planning the sync three times.
    """
    items = written(spark, run_account_sync_payloads(spark, folder).filter(F.col("action") == "insert"), "account_inserts")
    batched = request_batches(items, "UniqueIdentifier")
    path = envelopes_path or work_path(spark, "account_envelopes", fresh=True)
    request_envelopes(batched, "UniqueIdentifier").write.mode("overwrite").parquet(path)
    return batched.select("UniqueIdentifier", "BatchId", "BatchSize")


def run_record_delete_requests(spark: SparkSession, folder: str, module: str = "Accounts", envelopes_path: str | None = None) -> DataFrame:
    """Envelopes that clear a module before a full load; writes one JSON document per envelope."""
    requests = written(spark, delete_requests(read_table(spark, folder, "remote_records"), module), "delete_requests")
    batched = request_batches(requests, "id", DELETE_BATCH_SIZE)
    path = envelopes_path or work_path(spark, "delete_envelopes", fresh=True)
    request_envelopes(batched, "id").write.mode("overwrite").parquet(path)
    return batched.select("id", F.col("url").alias("Url"), F.col("method").alias("Method"), "BatchId", "BatchSize")


def run_remote_parent_link(spark: SparkSession, folder: str) -> DataFrame:
    out = resolve_parent_id(read_table(spark, folder, "crm_accounts"), read_table(spark, folder, "remote_records"))
    return out.select("OutboxID", "UniqueIdentifier", "ParentID", F.col("ParentStatus").alias("Status"))


ACCOUNT_SYNC_PLAN_SQL = """
WITH pending AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY UniqueIdentifier ORDER BY ChangeTime DESC, OutboxID DESC) AS rn
    FROM crm_accounts WHERE isSynced IS NULL) WHERE rn = 1),
m AS (
  SELECT key, count(DISTINCT id) AS n, min(id) AS one_id
  FROM remote_records WHERE deleted = 0 AND key IS NOT NULL GROUP BY key)
SELECT p.UniqueIdentifier, p.OutboxID,
       CASE WHEN coalesce(m.n, 0) = 0 THEN 'insert' WHEN m.n = 1 THEN 'update' ELSE 'ambiguous' END AS action,
       CASE WHEN m.n = 1 THEN m.one_id END AS remote_id, CAST(coalesce(m.n, 0) AS BIGINT) AS matches
FROM pending p LEFT JOIN m ON m.key = p.UniqueIdentifier
"""

REMOTE_PARENT_LINK_SQL = """
WITH parents AS (
  SELECT key, max(id) AS ParentID FROM remote_records WHERE deleted = 0 AND key IS NOT NULL GROUP BY key)
SELECT a.OutboxID, a.UniqueIdentifier, p.ParentID,
       CASE WHEN p.ParentID IS NOT NULL THEN 'linked' ELSE 'missing_parent' END AS Status
FROM crm_accounts a LEFT JOIN parents p ON p.key = a.UniqueIdentifier
"""


# Columns the account outbox extract carries; payload fields mapped to any
# other column are sent as NULL.
OUTBOX_COLUMNS = [
    "OutboxID", "UniqueIdentifier", "DomainCode", "CompanyCode", "GroupCode", "GroupName", "SubGroupName",
    "AgentName", "AgencyCode", "Status", "BillingStreet", "BillingSuburb", "BillingState", "BillingPostCode",
    "BillingCountry", "ShippingStreet", "ShippingSuburb", "ShippingState", "ShippingPostCode", "ShippingCountry",
    "OfficePhone", "EmailAddress", "BDM", "AccountManager", "SalesTier", "OutletType", "Title", "FirstName",
    "LastName", "AccountEmail", "AccountType", "PreviousUniqueIdentifier", "ChangeTime", "isSynced", "SyncedDateTime",
]


def payload_json_sql(fields: Mapping[str, str], present: list[str]) -> str:
    """DuckDB expression of the same JSON record: fields in order, absent columns as NULL."""
    parts = [f"{dst} := {src if src in present else 'CAST(NULL AS VARCHAR)'}" for dst, src in fields.items()]
    return "to_json(struct_pack(" + ", ".join(parts) + "))"


ACCOUNT_SYNC_PAYLOADS_SQL = f"""
WITH pending AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY UniqueIdentifier ORDER BY ChangeTime DESC, OutboxID DESC) AS rn
    FROM crm_accounts WHERE isSynced IS NULL) WHERE rn = 1),
m AS (
  SELECT key, count(DISTINCT id) AS n, min(id) AS one_id
  FROM remote_records WHERE deleted = 0 AND key IS NOT NULL GROUP BY key),
plan AS (
  SELECT p.*, CASE WHEN coalesce(m.n, 0) = 0 THEN 'insert' WHEN m.n = 1 THEN 'update' ELSE 'ambiguous' END AS action,
         CASE WHEN m.n = 1 THEN m.one_id END AS remote_id
  FROM pending p LEFT JOIN m ON m.key = p.UniqueIdentifier)
SELECT UniqueIdentifier, OutboxID, action, remote_id,
       CASE WHEN action = 'insert' THEN 'POST' ELSE 'PUT' END AS method,
       CASE WHEN action = 'insert' THEN '{ACCOUNTS_URL}' ELSE '{ACCOUNTS_URL}/' || remote_id END AS url,
       {payload_json_sql(ACCOUNT_FIELDS, OUTBOX_COLUMNS)} AS payload
FROM plan WHERE action IN ('insert', 'update')
"""

# Envelopes of the planned inserts while they fit one hash bucket (fewer than
# 100,000 items): items numbered by key and cut every 300.
ACCOUNT_REQUEST_BATCHES_SQL = f"""
WITH p AS ({ACCOUNT_SYNC_PAYLOADS_SQL}),
numbered AS (
  SELECT UniqueIdentifier,
         CAST(floor((row_number() OVER (ORDER BY UniqueIdentifier NULLS FIRST) - 1) / {BATCH_SIZE}) AS BIGINT) AS BatchId
  FROM p WHERE action = 'insert')
SELECT UniqueIdentifier, BatchId, CAST(count(*) OVER (PARTITION BY BatchId) AS INTEGER) AS BatchSize FROM numbered
"""
