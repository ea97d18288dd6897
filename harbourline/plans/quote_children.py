"""Jobs over the quotes' child tables, kept in buckets by quote.

Travellers, add-ons and competitor prices have no date, so a run over a few
months of quotes cannot prune them.  Stored by quote they are reduced to a row
per quote where they lie, and only the run's own quotes are shuffled to them.
Each load appends its new rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from harbourline.plans import bot_summary, bots
from harbourline.session import written
from harbourline.sources.keyed import append_by_key
from harbourline.tables import read_table

#: The child tables, with the column that names the quote.
CHILDREN = {"quote_travellers": "QuoteCountryKey", "quote_addons": "QuoteCountryKey", "competitor_quotes": "QuoteKey"}


@contextmanager
def children_by_quote(spark: SparkSession, folder: str, names: Iterable[str] = CHILDREN) -> Iterator[list[DataFrame]]:
    """Store extracts of child tables by quote for the time of the block; results must be written within it."""
    tables = {name: f"{name}_{uuid.uuid4().hex}" for name in names}
    try:
        yield [append_by_key(read_table(spark, folder, name), table, CHILDREN[name]) for name, table in tables.items()]
    finally:
        for table in tables.values():
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def run_stored_quote_features(spark: SparkSession, folder: str, start: str = bots.RUN_START, end: str = bots.RUN_END) -> DataFrame:
    """The bot features of a run's quotes, with the travellers stored by quote first."""
    quotes, outlets = read_table(spark, folder, "quotes"), read_table(spark, folder, "outlet_versions")
    with children_by_quote(spark, folder, ["quote_travellers"]) as (travellers,):
        return written(spark, bots.quote_bot_features(quotes, outlets, travellers, start, end), "bot_features")


def run_stored_bot_summary(
    spark: SparkSession, folder: str, start: str = bots.RUN_START, end: str = bots.RUN_END, registry_path: str | None = None
) -> DataFrame:
    """The summary of flagged quotes, with all three child tables stored by quote first."""
    registry = spark.read.parquet(registry_path) if registry_path else bots.run_bot_registry_accumulate(spark, folder)
    quotes, outlets, users = (read_table(spark, folder, name) for name in ("quotes", "outlet_versions", "agent_users"))
    with children_by_quote(spark, folder) as children:
        return written(spark, bot_summary.bot_quote_summary(quotes, *children, outlets, registry, start, end, users), "bot_summary")
