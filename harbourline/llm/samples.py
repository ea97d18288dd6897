"""Bounded training samples and gapless numbering, shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers together, on average.
ROWS_PER_PART = 100_000
#: Parts a key is split into at least, so that a frequent key spreads over tasks.
LEAST_PARTS = 64


def sample_rows(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``frame`` (all, if it has fewer), picked by a hash of ``key``.

    The same rows come out whatever the partitioning.  Rows with a null key
    hash alike, so they are left out.
    """
    total = frame.count()
    frame = frame.where(F.col(key).isNotNull())
    if total <= rows:
        return frame
    unit = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return frame.where(unit < F.lit(rows / total))


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row is kept for evaluation: its id's checksum falls into ``fold`` of ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def number_within(frame: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, as column ``name``.

    A key may hold any share of the rows: its rows are dealt into parts by a
    hash of ``order``, each part is numbered on its own, and the parts' sizes
    (one small row each) give the offsets.
    """
    parts = LEAST_PARTS + frame.count() // ROWS_PER_PART
    dealt = frame.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = dealt.groupBy(key, "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(key).alias("_key"),
        F.col("_part").alias("_at"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(key, "_part").orderBy(*order)
    numbered = dealt.withColumn("_row", F.row_number().over(within) - 1)
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_at"))
    return (
        numbered.join(offsets, same)
        .withColumn(name, (F.col("_row") + F.col("_offset")).cast("long"))
        .drop("_part", "_row", "_key", "_at", "_offset")
    )
