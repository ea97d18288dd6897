"""The US, AU and NZ sanctions lists normalized to the same three outputs as the UK list.

Each list has its own layout; an adapter maps it to one row per listed
party with a display name, birth-date text, birth country and address,
and the shared steps then build the names (one row per name token, and
per address for the US list), birth-date and entity tables.  Everything
is per source row, so a repeated id does not multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.functions.birthdates import birth_parts, lenient_date, worded_date
from harbourline.functions.text import blank_to_null, scrub_address, scrub_text, title_words, value_to_null
from harbourline.plans.sanctions import clean_name, name_fragments
from harbourline.session import work_path, written
from harbourline.tables import read_table

# Missing-address marker of the US address file.
US_NO_ADDRESS = "-0- "


def us_birth_text(details):
    """Birth date text: the first ';' segment when it holds ``DOB``, less ``DOB `` and ``circa ``."""
    first = F.get(F.split(details, ";"), 0)
    text = F.when(first.contains("DOB"), first)
    return F.replace(F.replace(text, F.lit("DOB "), F.lit("")), F.lit("circa "), F.lit(""))


def us_birth_country(details):
    """Last word of the text after the first ``POB``, up to ``; `` or the next ``POB``."""
    after = F.get(F.split(details, "POB"), 1)
    place = F.get(F.split(after, "; "), 0)
    words = F.split(F.trim(place), r"\s+")
    return F.when(after.isNotNull(), F.get(words, F.size(words) - 1))


def us_parties(entries: DataFrame) -> DataFrame:
    """Individuals of the US list (exact ``individual``) with birth details from the free text."""
    rows = entries.filter(F.col("isIndividual") == "individual")
    dob_text = us_birth_text(F.col("details"))
    return rows.select(
        F.lit("US").alias("Country"),
        F.col("SanctionID").cast("bigint").alias("SanctionID"),
        clean_name(F.col("Name")).alias("Name"),
        scrub_text(dob_text).alias("DOBString"),
        F.when(~dob_text.contains("to"), lenient_date(dob_text)).alias("DOB"),
        scrub_text(us_birth_country(F.col("details"))).alias("COB"),
    )


def sanctions_us(entries: DataFrame, addresses: DataFrame) -> dict[str, DataFrame]:
    """Names (per token and address), birth dates and entities of the US list."""
    parties = us_parties(entries)
    addr = addresses.select(
        F.col("SanctionID").cast("bigint").alias("SanctionID"),
        scrub_address(F.when(F.col("Address") != US_NO_ADDRESS, F.col("Address"))).alias("Address"),
    )
    names = name_fragments(parties).join(addr, on="SanctionID", how="left")
    return _outputs(parties, names, [])


def au_parties(entries: DataFrame) -> DataFrame:
    rows = entries.filter(F.lower(F.col("Type")) == "individual")
    return rows.select(
        F.lit("AU").alias("Country"),
        F.col("SanctionID").cast("string").alias("SanctionID"),
        clean_name(F.col("Name")).alias("Name"),
        scrub_text(F.col("DOBString")).alias("DOBString"),
        lenient_date(F.col("DOBString")).alias("DOB"),
        scrub_text(value_to_null(blank_to_null(title_words(F.col("COB"))), "Unknown")).alias("COB"),
        scrub_address(blank_to_null(F.col("Address"))).alias("Address"),
        F.col("Control Date").alias("Control Date"),
    )


def sanctions_au(entries: DataFrame) -> dict[str, DataFrame]:
    """Names, birth dates and entities of the AU list; entities add the control date."""
    parties = au_parties(entries)
    return _outputs(parties, name_fragments(parties), ["Control Date"], entity_only=True)


def nz_parties(entries: DataFrame) -> DataFrame:
    name = F.concat_ws(" ", F.col("Name_1"), F.col("LastName"))
    return entries.select(
        F.lit("NZ").alias("Country"),
        F.col("Sanctions_List_Permanent_Reference_Number").cast("string").alias("SanctionID"),
        F.col("ID").alias("Reference"),
        clean_name(name).alias("Name"),
        scrub_text(F.col("DOB_1")).alias("DOBString"),
        lenient_date(F.col("DOB_1")).alias("DOB"),
        scrub_text(F.col("POB_1_Country")).alias("COB"),
        scrub_address(blank_to_null(F.col("Address"))).alias("Address"),
    )


def sanctions_nz(entries: DataFrame) -> dict[str, DataFrame]:
    """Names, birth dates and entities of the NZ list, each carrying the reference number."""
    parties = nz_parties(entries)
    return _outputs(parties, name_fragments(parties), ["Reference"])


def _outputs(parties: DataFrame, names: DataFrame, extra: list[str], entity_only: bool = False) -> dict[str, DataFrame]:
    in_all = [] if entity_only else extra
    parts = birth_parts(F.col("DOB"))
    return {
        "names": names.select(
            "Country", "SanctionID", "Name", "NameFragment", F.col("LastName").cast("int"), "COB", "Address",
            F.col("FragmentIndex").cast("int"), *in_all,
        ),
        "birth_dates": parties.select(
            "Country", "SanctionID", "DOBString", "DOB", *[c.alias(n) for n, c in parts.items()], *in_all
        ),
        "entities": parties.select("Country", "SanctionID", "Name", "DOBString", *extra),
    }


def write_outputs(outputs: dict[str, DataFrame], root: str) -> None:
    """Write each output table under ``root/<name>``."""
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}")


def publish(spark: SparkSession, outputs: dict[str, DataFrame], label: str) -> DataFrame:
    """Write the three tables to the shared folder and return the stored names table."""
    root = work_path(spark, label, fresh=True)
    write_outputs(outputs, root)
    return spark.read.parquet(f"{root}/names")


def listed_parties(entries: DataFrame, country: str) -> DataFrame:
    """Birth and entity details of every individual on the US, AU or NZ list, a row per list entry."""
    rows = entries.filter(F.col("List") == country)
    text, extra = F.col("DOBString"), []
    if country == "US":
        rows = rows.filter(F.col("isIndividual") == "individual")
        text = us_birth_text(F.col("details"))
    elif country == "AU":
        rows = rows.filter(F.lower("Type") == "individual")
        extra = [F.col("ControlDate")]
    else:
        text = F.col("DOB_1")
    name = F.concat_ws(" ", "Name_1", "LastName") if country == "NZ" else F.col("Name")
    reference = [F.col("EntryID").alias("Reference")] if country == "NZ" else []
    parties = rows.select(
        F.lit(country).alias("Country"), "SanctionID", *reference, clean_name(name).alias("Name"), scrub_text(text).alias("DOBString"), *extra
    )
    dated = worded_date(F.col("DOBString"))
    dob = F.when(~F.col("DOBString").contains("to"), dated) if country == "US" else dated
    parties = parties.withColumn("DOB", dob)
    parts = [c.alias(n) for n, c in birth_parts(F.col("DOB")).items()]
    return parties.select("Country", "SanctionID", *(["Reference"] if reference else []), "Name", "DOBString", "DOB", *parts, *(["ControlDate"] if extra else []))


def publish_parties(spark: SparkSession, folder: str, country: str) -> DataFrame:
    """Write the birth-date and entity tables of one list and return the rows that both are taken from."""
    parties = written(spark, listed_parties(read_table(spark, folder, "foreign_sanction_entries"), country), f"parties_{country}")
    write_outputs({"birth_dates": parties.drop("Name", "ControlDate"), "entities": parties.drop("DOB", "MOB", "YOBStart", "YOBEnd")},
                  work_path(spark, f"sanctions_{country}", fresh=True))
    return parties


def run_us_parties(spark: SparkSession, folder: str) -> DataFrame:
    return publish_parties(spark, folder, "US")


def run_au_parties(spark: SparkSession, folder: str) -> DataFrame:
    return publish_parties(spark, folder, "AU")


def run_nz_parties(spark: SparkSession, folder: str) -> DataFrame:
    return publish_parties(spark, folder, "NZ")
