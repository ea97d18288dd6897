"""Window operators for daily series: index, monthly rank, outliers, trimmed MA."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def monthly_rank(df: DataFrame, keys: Sequence[str], day: str = "Day", value: str = "Quotes") -> DataFrame:
    """Dense rank of ``value`` (descending) and day count per series and calendar month."""
    month = F.date_format(F.col(day), "yyyy-MM")
    ranked = Window.partitionBy(*keys, month).orderBy(F.col(value).desc())
    whole = Window.partitionBy(*keys, month)
    return df.withColumn("MonthRank", F.dense_rank().over(ranked).cast("int")).withColumn(
        "MonthDays", F.count(F.lit(1)).over(whole)
    )


def rank_outliers(df: DataFrame, top: float = 0.15, bottom: float = 0.75) -> Column:
    """Outlier flag from ``MonthRank``/``MonthDays``: 0 under 3 days, else the rank cut."""
    n = F.col("MonthDays")
    r = F.col("MonthRank")
    return (
        F.when(n < 3, F.lit(0))
        .when(r <= F.lit(top) * n, F.lit(1))
        .when(r >= F.lit(bottom) * n, F.lit(1))
        .otherwise(F.lit(0))
    )


def trimmed_moving_average(
    df: DataFrame,
    keys: Sequence[str],
    day: str = "Day",
    quotes: str = "Quotes",
    bots: str = "BotQuotes",
    frame: int = 60,
) -> DataFrame:
    """Monthly rank, outlier flag and trimmed moving average per series day.

    ``MA`` is the mean of ``quotes - bots`` over the non-outlier rows among
    the ``frame`` observed rows before this one (outliers use up slots);
    with no such row, or a NULL series key, it is the row's own count.

    The input is repartitioned by the series once; both windows (series
    and month, series alone) then run on that partitioning without a
    second shuffle.  A series holds one row per observed day, so a window
    partition stays small however many quotes the day had.
    """
    base = df.repartition(*keys)
    ranked = monthly_rank(base, keys, day, quotes)
    flagged = ranked.withColumn("Outlier", rank_outliers(ranked).cast("int"))
    prev = Window.partitionBy(*keys).orderBy(day).rowsBetween(-frame, -1)
    clean = F.when(F.col("Outlier") == 0, F.col(quotes) - F.col(bots))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    ma = F.when(any_null, F.col(quotes).cast("double")).otherwise(
        F.coalesce(F.avg(clean).over(prev), F.col(quotes).cast("double"))
    )
    return flagged.withColumn("MA", ma)
