"""JSON payloads and response parsing for record sync."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_struct(df: DataFrame, fields: Mapping[str, str]) -> Column:
    """A struct named by the remote field names, taking the mapped source columns.

    A source column the input does not carry is sent as an explicit NULL.
    """
    present = set(df.columns)
    return F.struct(
        *[(F.col(src) if src in present else F.lit(None).cast("string")).alias(dst) for dst, src in fields.items()]
    )


def to_json_keep_nulls(value: Column) -> Column:
    """JSON text of a struct or array that writes NULL fields explicitly."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def money_text(value: Column) -> Column:
    """Money as plain decimal text (never exponent notation), e.g. ``12345678.9``.

    Mirrors ``str(float(x))``: trailing zeros after the first decimal are
    dropped but one decimal always remains.
    """
    plain = F.regexp_replace(value.cast("decimal(38,2)").cast("string"), r"0$", "")
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(plain)


def json_ids(body: Column) -> Column:
    """Ids of the records listed in a JSON response body, one or many."""
    return F.from_json(body, "records array<struct<id: string>>")["records"]["id"]
