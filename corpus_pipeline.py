"""Turns raw documents into packed training sequences.

Each stage reads what the one before kept, as a written table: documents in an
unknown language go, then those that the learned quality rules reject, then all
but one of each class of near copies; secrets are blanked out; the rest is
tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.llm import byte_pairs, languages, packing, quality_rules, secret_scan, similar_documents
from harbourline.session import discard, temporary_tables, work_path
from harbourline.tables import read_table

#: A document whose likeliest language has a lower score is rejected.
LEAST_LANGUAGE_SCORE = 0.4


def nested(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one, so that their names cannot clash with an operator's results."""
    return docs.select("text", F.struct(*(name for name in docs.columns if name != "text")).alias("others"))


def flat(frame: DataFrame, docs: DataFrame) -> DataFrame:
    return frame.select("text", "others.*").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language the network recognises."""
    judged = languages.identify(nested(docs), languages.train(docs), "text", "others")
    return flat(judged.where((F.col("lang_pred") != languages.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)), docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the fixed limits and the learned rules."""
    rules = quality_rules.train(docs, read_table(spark, sf_dir, "labels"))
    return flat(quality_rules.apply_rules(nested(docs), rules, "text", "others").where("kept"), docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return similar_documents.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out every secret in the texts."""
    clean = flat(secret_scan.redact_secrets(nested(docs), secret_scan.fit(docs), "others"), docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and place them in sequences."""
    return packing.pack_documents(docs, byte_pairs.share_ranks(spark, "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("quality rules", good_quality),
    ("near copies", without_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; only the last stage's table stays on the shared storage."""
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"), fresh=True)
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if before:
            discard(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
