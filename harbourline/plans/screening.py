"""Screening of insured people against the national sanctions lists.

A person matches a listed party if all words of their name are among the
party's, whatever the order.  Comparing everyone with every party would grow
with the product of both tables, so they meet on a pair of words: one of the
first name with one of the last name.  A match always shares that pair, and few
others do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.functions.birthdates import parse_partial_date
from harbourline.functions.text import remove_chars
from harbourline.plans.sanctions import uk_parties
from harbourline.plans.sanctions_lists import listed_parties
from harbourline.tables import read_table

#: How well a birth date supports a match, best first.
STRENGTHS = ["date", "year", "name"]


def name_words(name: Column) -> Column:
    """Distinct lower-case words of a name, sorted; hyphens and apostrophes join their parts."""
    words = F.split(F.lower(remove_chars(name, "-'")), " ")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != "")))


def all_parties(foreign: DataFrame, listings: DataFrame) -> DataFrame:
    """Country, SanctionID, Name and DOB of every individual on the US, AU, NZ and UK lists."""
    columns = ["Country", F.col("SanctionID").cast("bigint").alias("SanctionID"), "Name", "DOB"]
    parties = uk_parties(listings).withColumn("DOB", parse_partial_date(F.col("DOBString"))).select(*columns)
    for country in ("US", "AU", "NZ"):
        parties = parties.union(listed_parties(foreign, country).select(*columns))
    return parties


def screen_customers(customers: DataFrame, parties: DataFrame) -> DataFrame:
    """Matches of customers with listed parties: the strongest of a party's aliases counts.

    A customer without a first or last name matches nobody.  A missing birth
    date on either side leaves a match by name; different years rule it out.
    """
    first, last = name_words(F.col("FirstName")), name_words(F.col("LastName"))
    pair = F.array_sort(F.array(F.get("_first", F.lit(0)), F.get("_last", F.lit(0))))
    people = (
        customers.select("CustomerID", "PolicyID", "BirthDate", first.alias("_first"), last.alias("_last"))
        .filter((F.size("_first") > 0) & (F.size("_last") > 0))
        .select("CustomerID", "PolicyID", "BirthDate", F.array_union("_first", "_last").alias("_own"), pair.alias("_pair"))
    )
    # All pairs of a party's words, each word with itself too: first and last name can be the same.
    pairs = F.flatten(F.transform("_words", lambda a: F.transform(F.filter("_words", lambda b: a <= b), lambda b: F.array(a, b))))
    listed = parties.select("Country", "SanctionID", "DOB", name_words(F.col("Name")).alias("_words")).distinct()
    listed = listed.select("*", F.explode(pairs).alias("_pair"))
    born, dob = F.col("BirthDate"), F.col("DOB")
    rank = F.when(born == dob, 0).when(F.year(born) == F.year(dob), 1).when(born.isNull() | dob.isNull(), 2)
    found = people.join(listed, on="_pair").filter(F.size(F.array_except("_own", "_words")) == 0).withColumn("_rank", rank)
    best = found.filter("_rank is not null").groupBy("CustomerID", "Country", "SanctionID").agg(F.min(F.struct("_rank", "PolicyID")).alias("_best"))
    strength = F.get(F.array(*map(F.lit, STRENGTHS)), F.col("_best._rank"))
    return best.select("CustomerID", F.col("_best.PolicyID").alias("PolicyID"), "Country", "SanctionID", strength.alias("Strength"))


def run_sanctions_screening(spark: SparkSession, folder: str) -> DataFrame:
    parties = all_parties(read_table(spark, folder, "foreign_sanction_entries"), read_table(spark, folder, "sanction_listings"))
    return screen_customers(read_table(spark, folder, "policy_customers"), parties)
