import datetime as dt
import json

import pytest

from harbourline.plans import agents, claims, crm, crm_modules, master_data, screening
from oracle import assert_matches


@pytest.mark.parametrize("run, sql", [
    (agents.run_agent_quote_conversion, agents.AGENT_QUOTE_CONVERSION_SQL),
    (claims.run_claim_tag_trends, claims.CLAIM_TAG_TRENDS_SQL),
    (crm_modules.run_financial_record_audit, crm_modules.FINANCIAL_RECORD_AUDIT_SQL),
    (master_data.run_outlets_without_venture, master_data.OUTLETS_WITHOUT_VENTURE_SQL),
])
def test_jobs_match_sql(spark, sf001, odd, run, sql):
    assert assert_matches(run(spark, sf001), sf001, sql) > 0
    assert_matches(run(spark, odd), odd, sql)


def test_screening_cases(spark):
    # made-up people and listed parties
    born = dt.date(1970, 5, 17)
    customers = spark.createDataFrame(
        [(1, 10, "Jean-Luc", "O'NEIL", born), (2, 10, "oneil", " jeanluc ", None), (3, 11, "Ali", "Ali", dt.date(1970, 1, 1)),
         (4, 11, None, "Ali", None), (5, 12, "Jeanluc", "Oneil", dt.date(1980, 1, 1)), (6, 12, "Ali", "Omar", born), (7, 12, "-", "Ali", None)],
        "CustomerID long, PolicyID long, FirstName string, LastName string, BirthDate date",
    )
    parties = spark.createDataFrame(
        [("UK", 1, "JeanLuc Marie  O'Neil", dt.date(1970, 1, 1)), ("UK", 1, "Oneil Jeanluc", born), ("US", 1, "HASSAN Ali", born), ("AU", 2, None, None)],
        "Country string, SanctionID long, Name string, DOB date",
    )
    got = {tuple(r) for r in screening.screen_customers(customers, parties).collect()}
    assert got == {(1, 10, "UK", 1, "date"), (2, 10, "UK", 1, "name"), (3, 11, "US", 1, "year")}


def test_screening_equals_comparing_everyone(spark, sf001):
    parties = screening.all_parties(spark.read.parquet(f"{sf001}/foreign_sanction_entries.parquet"), spark.read.parquet(f"{sf001}/sanction_listings.parquet"))
    words = lambda name: {w for w in (name or "").replace("-", "").replace("'", "").lower().split(" ") if w}
    listed = [(r.Country, r.SanctionID, words(r.Name), r.DOB) for r in parties.collect()]
    customers = spark.read.parquet(f"{sf001}/policy_customers.parquet")
    want = {}
    for c in customers.collect():
        first, last = words(c.FirstName), words(c.LastName)
        for country, number, name, dob in listed:
            if first and last and first <= name and last <= name:
                rank = 2 if not (dob and c.BirthDate) else 0 if dob == c.BirthDate else 1 if dob.year == c.BirthDate.year else 3
                if rank < 3:
                    key = (c.CustomerID, c.PolicyID, country, number)
                    want[key] = min(rank, want.get(key, 3))
    got = {tuple(r)[:4]: screening.STRENGTHS.index(r.Strength) for r in screening.screen_customers(customers, parties).collect()}
    assert want and got == want


def test_delete_requests_fill_envelopes(spark, sf001, scratch):
    rows = crm.run_record_delete_requests(spark, sf001, envelopes_path=f"{scratch}/out").collect()
    live = spark.read.parquet(f"{sf001}/remote_records.parquet").filter("deleted = 0").select("id").distinct().count()
    assert len(rows) == live and max(r.BatchSize for r in rows) <= 1_000
    documents = [json.loads(r.document)["requests"] for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(item["url"] for d in documents for item in d) == sorted(r.Url for r in rows)
    assert {tuple(item) for d in documents for item in d} == {("url", "method")}


def test_product_master_grows_once(spark, scratch):
    cols = "ProductKey string, Name string"
    first = spark.createDataFrame([("a", "x")], cols)
    extract = spark.createDataFrame([("a", "other"), ("A", "y")], cols)
    run = lambda rows, day: sorted(tuple(r) for r in master_data.product_master_refresh(spark, first, rows, scratch, day).collect())
    assert run(first, "2024-09-15") == [("a", "x", None)]
    grown = [("A", "y", "20240916"), ("a", "x", None)]
    assert run(extract, "2024-09-16") == grown
    assert run(extract, "2024-09-17") == grown
    assert spark.read.parquet(f"{scratch}/snapshots/year=2024/day=2024-09-16").count() == 1
    assert len(run(spark.createDataFrame([("b", "z")], cols), "2024-09-16")) == 3
