"""Business codes and keys built from columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel names and their reporting codes (compared ignoring case and trailing spaces).
CHANNEL_CODES = {
    "Retail": 70,
    "Call Centre": 71,
    "Website White-Label": 72,
    "Integrated": 73,
    "Mobile": 74,
    "Point of Sale": 75,
}


def map_codes(value: Column, mapping: dict[str, int], fold: bool = True) -> Column:
    """A ``CASE`` chain from text to code; anything else, or NULL, is NULL."""
    probe = F.lower(F.rtrim(value)) if fold else value
    expr = None
    for name, code in mapping.items():
        key = name.lower() if fold else name
        cond = probe == F.lit(key)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def product_key(
    country: Column, company: Column, domain: Column, code: Column, name: Column, display: Column, plan: Column
) -> Column:
    """``Country-CompanyDomain-Code-Name-DisplayName-Plan``.

    NULL text becomes '' and its separators stay, a NULL domain becomes 0;
    there is no dash between company and domain.
    """
    def txt(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))

    return F.concat(
        txt(country), F.lit("-"), txt(company), F.coalesce(domain, F.lit(0)).cast("string"), F.lit("-"),
        txt(code), F.lit("-"), txt(name), F.lit("-"), txt(display), F.lit("-"), txt(plan),
    )


def price_gap_bucket(quoted: Column, competitor: Column, width: int = 50) -> Column:
    """Price gap rounded to the nearest ``width`` (halves away from zero); 0 if a price is NULL."""
    gap = F.round((quoted - competitor) / F.lit(width), 0) * F.lit(width)
    return F.when(quoted.isNull() | competitor.isNull(), F.lit(0)).otherwise(gap).cast("bigint")


def variance_status(text: Column) -> Column:
    """Sign of a variance field: positive yellow, negative red, zero green, else none.

    The field is trimmed of spaces and parsed as a number; ``nan`` (any
    case) parses as a float that is neither above nor below zero, so it is
    green.  Blank, NULL and other text is none.
    """
    t = F.trim(text)
    is_nan = F.lower(t) == F.lit("nan")
    num = F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))
    return (
        F.when(is_nan, F.lit("green"))
        .when(num.isNull() | F.isnan(num), F.lit("none"))
        .when(num > 0, F.lit("yellow"))
        .when(num < 0, F.lit("red"))
        .otherwise(F.lit("green"))
    )
