import pytest

from harbourline.functions.codes import price_gap_bucket


def test_price_gap_halves_away_from_zero(spark):
    from decimal import Decimal as D

    df = spark.createDataFrame(
        [(D("100"), D("76")), (D("100"), D("75")), (D("75"), D("100")), (None, D("10"))], "q decimal(18,2), c decimal(18,2)"
    )
    got = [r.g for r in df.select(price_gap_bucket(df.q, df.c).alias("g")).collect()]
    assert got == [0, 50, -50, 0]
