import codecs
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harbourline.functions.codes import variance_status
from harbourline.plans import master_data, pages, policies
from harbourline.sources.utf16 import utf16_tsv_scan
from oracle import assert_matches


def test_master_and_policy_extracts_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_matches(master_data.run_unmapped_outlets(spark, folder), folder, master_data.UNMAPPED_OUTLETS_SQL) > 0
        assert assert_matches(policies.run_policy_timestamp_formats(spark, folder), folder, policies.POLICY_TIMESTAMP_FORMATS_SQL) > 0
        assert assert_matches(policies.run_space_joined_export(spark, folder), folder, policies.SPACE_JOINED_EXPORT_SQL) > 0
        assert assert_matches(pages.run_page_download_links(spark, folder), folder, pages.PAGE_DOWNLOAD_LINKS_SQL) > 0


def test_window_backup_replaces(spark, sf001, scratch):
    dest = f"{scratch}/backup"
    policies.run_policy_window_backup(spark, sf001, dest=dest)
    second = policies.run_policy_window_backup(spark, sf001, "2024-07-01", "2024-07-15", dest=dest)
    sql = "SELECT * FROM policies WHERE IssueDateUTC >= TIMESTAMP '2024-07-01' AND IssueDateUTC < TIMESTAMP '2024-07-15'"
    assert assert_matches(second, sf001, sql) > 0
    assert spark.read.parquet(dest).count() == second.count()


def test_shape_gate_fails_after_writing(spark, sf001, scratch):
    path = f"{scratch}/audit"
    with pytest.raises(policies.AuditGateError):
        policies.run_table_shape_audit(spark, sf001, expected={"policies": 1}, audit_path=path)
    assert spark.read.parquet(path).count() == len(policies.AUDIT_TABLES)
    ok = policies.run_table_shape_audit(spark, sf001, audit_path=path)
    assert ok.count() == len(policies.AUDIT_TABLES)


def test_links_first_and_last(spark):
    # made-up page markup for the test
    html = """<a href='/a/Data.XLSX'>x</a><A HREF="/b/data.xlsx">y</A><a href="/c">z</a>"""
    df = spark.createDataFrame([(1, html), (2, None)], "page_id long, html string")
    got = df.select(
        pages.extract_link(F.col("html"), "xlsx").alias("first"),
        pages.extract_link(F.col("html"), "xlsx", pick="last", base="https://host").alias("last"),
    ).collect()
    assert (got[0].first, got[0].last) == ("/a/Data.XLSX", "https://host/b/data.xlsx")
    assert (got[1].first, got[1].last) == (None, None)


def test_variance_status_cases(spark):
    df = spark.createDataFrame([("5",), ("-1",), ("0",), ("abc",), (None,), ("nan",), (" NaN ",), ("",), ("5d",), ("7f",)], "v string")
    got = [r.s for r in df.select(variance_status(F.col("v")).alias("s")).collect()]
    assert got == ["yellow", "red", "green", "none", "none", "green", "green", "none", "none", "none"]


def test_utf16_scan_keeps_fields(spark, scratch):
    os.makedirs(f"{scratch}/in")
    rows = ['a\tb\tc', ' x \t"q,1"\t', 'é\t\t-0']
    for i, part in enumerate((rows[:2], rows[2:])):
        with codecs.open(f"{scratch}/in/part{i}.tsv", "w", encoding="utf-16") as fh:
            fh.write("\n".join(["A\tB\tC"] + part) + "\n")
    got = sorted(tuple(r) for r in utf16_tsv_scan(spark, f"{scratch}/in").collect())
    assert got == sorted([("a", "b", "c"), (" x ", '"q,1"', ""), ("é", "", "-0")])


def test_one_utf16_file_is_read_by_many_tasks(spark, scratch):
    # "\u0a05\u0100" holds the bytes of a line end across its two letters.
    rows = [(str(i), "\u0a05\u0100\U0001f600" * (i % 7), "" if i % 3 else " end ") for i in range(100)]
    text = "\r\n".join("\t".join(row) for row in [("id", "letters", "note"), *rows])
    for name, encoding in (("little", "utf-16-le"), ("big", "utf-16-be")):
        with open(f"{scratch}/{name}.tsv", "wb") as fh:
            fh.write(("\ufeff" + text).encode(encoding))
        whole = utf16_tsv_scan(spark, f"file:{scratch}/{name}.tsv")
        assert whole.columns == ["id", "letters", "note"] and sorted(map(tuple, whole.collect())) == sorted(rows)
        for size in (101, 500):
            parts = utf16_tsv_scan(spark, f"{scratch}/{name}.tsv", range_bytes=size).withColumn("task", F.spark_partition_id()).collect()
            assert sorted(tuple(row)[:3] for row in parts) == sorted(rows)
            assert len({row.task for row in parts}) > 5
    assert utf16_tsv_scan(spark, scratch).count() == 2 * len(rows)


def test_utf16_lines_of_other_widths(spark, scratch):
    with open(f"{scratch}/a.tsv", "w", encoding="utf-16", newline="") as fh:
        fh.write("A\tB\n1\n\n1\t2\t3\n")
    assert sorted(map(tuple, utf16_tsv_scan(spark, scratch).collect())) == [("1", ""), ("1", "2\t3")]
    with open(f"{scratch}/b.tsv", "w", encoding="utf-16") as fh:
        fh.write("A\tB")
    assert utf16_tsv_scan(spark, f"{scratch}/b.tsv").collect() == []


def test_master_refresh_once_per_day(spark, sf001, scratch):
    new = spark.read.parquet(f"{sf001}/outlet_versions.parquet")
    old = new.filter(F.col("OutletStartDate") < F.to_date(F.lit("2022-01-01")))
    first = master_data.master_data_refresh(spark, old, new, scratch).first()
    assert first.SnapshotWritten and first.AppendedRows > 0
    again = master_data.master_data_refresh(spark, old, new, scratch).first()
    assert (again.SnapshotWritten, again.AppendedRows) == (False, 0)
    assert spark.read.parquet(f"{scratch}/master").count() == first.AppendedRows


def test_change_rule_edge_cases(spark):
    cols = "OutletKey string, Name string"
    old = spark.createDataFrame([("a", "x"), ("b", "y")], cols)
    edited = spark.createDataFrame([("a", "x2"), ("b", "y")], cols)
    assert not master_data.master_changed(old, edited).first().Changed
    dup_old = spark.createDataFrame([("a", "x"), ("a", "x")], cols)
    assert master_data.master_changed(dup_old, dup_old).first().Changed
