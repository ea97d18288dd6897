"""Joins used by the jobs: current-dimension, zero-filled, latest, sync."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def current_rows(dim: DataFrame, status_col: str = "OutletStatus", current: str = "Current") -> DataFrame:
    """Rows of a versioned dimension marked as the current version."""
    return dim.filter(F.col(status_col) == F.lit(current))


def join_current_dim(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    dim_cols: Sequence[str],
    status_col: str = "OutletStatus",
) -> DataFrame:
    """Inner equi-join of facts to the current dimension version.

    NULL keys never match.  A key with two current versions joins twice,
    as the warehouse does.  The dimension is a reference table; Spark
    broadcasts it when its measured size is below the broadcast threshold
    and falls back to a shuffle join otherwise.
    """
    d = current_rows(dim, status_col).select(key, *dim_cols)
    return fact.join(d, on=key, how="inner")


def left_join_zero_fill(left: DataFrame, right: DataFrame, keys: Sequence[str], fill_cols: Sequence[str]) -> DataFrame:
    """Left join that turns a missing measure into 0."""
    out = left.join(right, on=list(keys), how="left")
    for c in fill_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return out


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], pick: str = "min") -> DataFrame:
    """One whole row per key: the smallest (or largest) by the ``order`` columns.

    Written as ``min``/``max`` over a struct of the order columns and the
    row, which Spark aggregates partially on the map side: each partition
    keeps one candidate per key before the shuffle, so even a key holding a
    large share of the rows never has to meet in one sorted task.  Put a
    NULL flag before a column in ``order`` to sort its NULLs last.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*others).alias("_row"))
    agg = F.min(packed) if pick == "min" else F.max(packed)
    best = df.groupBy(*keys).agg(agg.alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in others]).select(*df.columns)


def join_latest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    order: Sequence[Column],
    right_cols: Sequence[str],
) -> DataFrame:
    """Left join to the single right row per key with the greatest ``order`` (``OUTER APPLY TOP 1``)."""
    latest = first_rows(right.select(key, *right_cols), [key], order, pick="max")
    return left.join(latest, on=key, how="left")
