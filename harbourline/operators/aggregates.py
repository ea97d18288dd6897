"""Aggregations: daily volumes, IQR trimming, control limits, audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def iqr_trim(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Keep values within [q1 - 1.5 IQR, q3 + 1.5 IQR] of their group.

    Quartiles are exact and interpolate linearly, as NumPy's default.  The
    window only spans one group's series of daily values, and the
    following per-group aggregation reuses its partitioning.
    """
    w = Window.partitionBy(*group_cols)
    q1 = F.percentile(F.col(value_col), 0.25).over(w)
    q3 = F.percentile(F.col(value_col), 0.75).over(w)
    return (
        df.withColumn("_q1", q1)
        .withColumn("_q3", q3)
        .filter(
            (F.col(value_col) >= F.col("_q1") - 1.5 * (F.col("_q3") - F.col("_q1")))
            & (F.col(value_col) <= F.col("_q3") + 1.5 * (F.col("_q3") - F.col("_q1")))
        )
        .drop("_q1", "_q3")
    )


def population_moments(value: Column) -> list[Column]:
    """Count, mean and population deviation of an integral column.

    The deviation is computed from exact integer sums,
    ``sqrt(n * sum(x^2) - sum(x)^2) / n``, so a series whose variance is a
    perfect square gives an exact deviation and floors at the limits do
    not move by a last-bit rounding.
    """
    x = value.cast("decimal(38,0)")
    n = F.count(value)
    s1 = F.sum(x)
    s2 = F.sum(x * x)
    spread = (n.cast("decimal(38,0)") * s2 - s1 * s1).cast("double")
    return [
        n.alias("Days"),
        (s1.cast("double") / n).alias("MeanCount"),
        (F.sqrt(spread) / n).alias("StdDev"),
    ]


def control_limits(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    k: float = 1.0,
    trim: bool = True,
) -> DataFrame:
    """Upper ``floor(mean + k sd)`` and lower ``floor(mean - sd)`` per group.

    Values are IQR-trimmed first (``trim``).  The deviation is the
    population one; the lower limit may be negative.
    """
    base = iqr_trim(df, group_cols, value_col) if trim else df
    stats = base.groupBy(*group_cols).agg(*population_moments(F.col(value_col)))
    return stats.withColumn(
        "UpperThreshold", F.floor(F.col("MeanCount") + F.lit(float(k)) * F.col("StdDev")).cast("bigint")
    ).withColumn("LowerThreshold", F.floor(F.col("MeanCount") - F.col("StdDev")).cast("bigint"))


def shape_audit(tables: Mapping[str, DataFrame], expected: Mapping[str, int] | None = None) -> DataFrame:
    """Row and column counts per named table with an optional row gate.

    Each count is a distributed aggregate; the per-table rows are unioned
    into one small result.
    """
    expected = dict(expected or {})
    parts = []
    for name, df in tables.items():
        gate = expected.get(name)
        counted = df.agg(F.count(F.lit(1)).alias("RowCount")).select(
            F.lit(name).alias("TableName"),
            F.col("RowCount"),
            F.lit(len(df.columns)).cast("int").alias("ColumnCount"),
            (F.lit(True) if gate is None else (F.col("RowCount") == F.lit(int(gate)))).alias("Passed"),
        )
        parts.append(counted)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
