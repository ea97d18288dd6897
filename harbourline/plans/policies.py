"""Policy and outlet extracts: export formats, window backups, shape audits, loads."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.functions.dates import timestamp_formats, ts_literal
from harbourline.operators.aggregates import shape_audit
from harbourline.session import work_path
from harbourline.sources.delimited import text_export
from harbourline.tables import read_table

POLICY_COLUMNS = ["PolicyID", "PolicyNumber", "OutletAlphaKey", "IssueDateUTC", "LoadTime", "PolicyStatus", "GrossPremium"]
AUDIT_TABLES = ["quotes", "policies", "sanction_listings", "claim_notes", "call_recognitions", "crm_accounts"]
EXPORT_COLUMNS = ["OutletKey", "OutletAlphaKey", "GroupCode", "GroupName", "Channel"]


class AuditGateError(RuntimeError):
    """A table's row count missed its expected value."""


def policy_timestamp_formats(policies: DataFrame) -> DataFrame:
    parts = timestamp_formats(F.col("IssueDateUTC"))
    return policies.select("PolicyID", *[c.alias(n) for n, c in parts.items()])


def window_backup(df: DataFrame, col: str, start: str, end: str, dest: str) -> DataFrame:
    """Copy rows with ``start <= col < end`` to ``dest``, replacing the previous backup."""
    rows = df.filter((F.col(col) >= ts_literal(start)) & (F.col(col) < ts_literal(end)))
    rows.write.mode("overwrite").parquet(dest)
    return rows.sparkSession.read.parquet(dest)


def audited_shapes(
    spark: SparkSession, tables: Mapping[str, DataFrame], audit_path: str, expected: Mapping[str, int] | None = None
) -> DataFrame:
    """Append this run's shape rows to the audit table; fail afterwards if a gate was missed."""
    run_id = uuid.uuid4().hex
    rows = shape_audit(tables, expected)
    stamped = rows.withColumn("RunID", F.lit(run_id)).withColumn("AuditTime", F.current_timestamp())
    stamped.write.mode("append").parquet(audit_path)
    stored = spark.read.parquet(audit_path).filter(F.col("RunID") == run_id)
    result = stored.select("TableName", "RowCount", "ColumnCount", "Passed")
    failed = result.filter(~F.col("Passed")).select("TableName").collect()
    if failed:
        raise AuditGateError("row count gate missed for " + ", ".join(r.TableName for r in failed))
    return result


def run_policy_timestamp_formats(spark: SparkSession, folder: str) -> DataFrame:
    return policy_timestamp_formats(read_table(spark, folder, "policies"))


def run_policy_window_backup(
    spark: SparkSession, folder: str, start: str = "2024-06-01", end: str = "2024-07-01", dest: str | None = None
) -> DataFrame:
    out = window_backup(read_table(spark, folder, "policies"), "IssueDateUTC", start, end,
                        dest or work_path(spark, "policy_backup"))
    return out.select(*POLICY_COLUMNS)


def run_table_shape_audit(
    spark: SparkSession, folder: str, expected: Mapping[str, int] | None = None, audit_path: str | None = None
) -> DataFrame:
    tables = {name: read_table(spark, folder, name) for name in AUDIT_TABLES}
    return audited_shapes(spark, tables, audit_path or work_path(spark, "shape_audit", fresh=True), expected)


def run_space_joined_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    outlets = read_table(spark, folder, "outlet_versions")
    return text_export(outlets, EXPORT_COLUMNS, path or work_path(spark, "outlet_lines", fresh=True))


POLICY_TIMESTAMP_FORMATS_SQL = """
SELECT PolicyID, strftime(IssueDateUTC, '%Y%m%d') AS Compact, strftime(IssueDateUTC, '%Y-%m-%d') AS DateText,
       strftime(IssueDateUTC, '%Y-%m-%dT%H:%M:%S') AS Iso, strftime(IssueDateUTC, '%Y-%m-%dT%H:%M:%S') || '+10:00' AS IsoAu
FROM policies
"""

POLICY_WINDOW_BACKUP_SQL = """
SELECT * FROM policies WHERE IssueDateUTC >= TIMESTAMP '2024-06-01' AND IssueDateUTC < TIMESTAMP '2024-07-01'
"""

TABLE_SHAPE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS TableName, count(*) AS RowCount, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS ColumnCount, true AS Passed FROM {t}"
    for t in AUDIT_TABLES
)

SPACE_JOINED_EXPORT_SQL = """
SELECT coalesce(OutletKey, '') || ' ' || coalesce(OutletAlphaKey, '') || ' ' || coalesce(GroupCode, '') || ' '
       || coalesce(GroupName, '') || ' ' || coalesce(Channel, '') AS value
FROM outlet_versions
"""
