"""Selling agents: which warehouse and CRM user made a quote, and how their quotes convert.

Logins come from two systems.  Both user tables are small next to the
quotes, so the quotes are counted per login and session before any user is
joined; a web outlet with a tenth of all quotes shrinks on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.operators.joins import current_rows
from harbourline.tables import read_table


def with_user_keys(quotes: DataFrame, users: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add UserKey and CRMUserKey to rows with UserName, OutletAlphaKey and CRMUserName.

    The warehouse user is a current one with exactly that login at the quote's
    outlet (in any case), whose outlet version is current; several such users
    give a row each.  The CRM user is the lowest one with exactly that login,
    where a missing login matches a missing one.
    """
    sales = (
        users.filter((F.col("System") == "Sales") & (F.col("UserStatus") == "Current"))
        .join(current_rows(outlets).select("OutletKey"), on="OutletKey", how="left_semi")
        .select("UserKey", F.col("Login").alias("_login"), F.upper("OutletAlphaKey").alias("_outlet"))
        .distinct()
    )
    crm = users.filter(F.col("System") == "CRM").groupBy(F.col("Login").alias("_crm_login")).agg(F.min("UserKey").alias("CRMUserKey"))
    at_outlet = (F.col("UserName") == F.col("_login")) & (F.upper(quotes["OutletAlphaKey"]) == F.col("_outlet"))
    named = quotes.join(sales, on=at_outlet, how="left")
    return named.join(crm, on=F.col("CRMUserName").eqNullSafe(F.col("_crm_login")), how="left").drop("_login", "_outlet", "_crm_login")


def agent_quote_conversion(quotes: DataFrame, users: DataFrame, outlets: DataFrame) -> DataFrame:
    """Quotes, conversions, quoted price and sessions per day, outlet and agent."""
    converted = F.coalesce(F.col("PolicyKey"), F.lit("")) != ""
    per_login = quotes.groupBy(
        F.to_date("CreateDate").alias("QuoteDate"), "OutletAlphaKey", "UserName", "CRMUserName", "SessionID"
    ).agg(
        F.count_if(F.col("ParentQuoteID").isNull()).alias("quotes"),
        F.count_if(converted).alias("converted"),
        F.sum(F.coalesce("QuotedPrice", F.lit(0))).alias("price"),
    )
    keys = ["QuoteDate", "OutletAlphaKey", "UserKey", "CRMUserKey"]
    sums = lambda: [F.sum(name).alias(name) for name in ("quotes", "converted", "price")]
    per_session = with_user_keys(per_login, users, outlets).groupBy(*keys, "SessionID").agg(*sums())
    return per_session.groupBy(*keys).agg(*sums(), F.count("SessionID").alias("SessionCount")).select(
        *keys,
        F.col("quotes").alias("QuoteCount"),
        F.col("converted").alias("ConvertedCount"),
        F.col("price").cast("decimal(28,2)").alias("QuotedPrice"),
        "SessionCount",
    )


def run_agent_quote_conversion(spark: SparkSession, folder: str) -> DataFrame:
    tables = (read_table(spark, folder, name) for name in ("quotes", "agent_users", "outlet_versions"))
    return agent_quote_conversion(*tables)


AGENT_QUOTE_CONVERSION_SQL = """
WITH u AS (
  SELECT DISTINCT UserKey, Login, lower(OutletAlphaKey) AS outlet FROM agent_users
  WHERE System = 'Sales' AND UserStatus = 'Current'
    AND EXISTS (SELECT 1 FROM outlet_versions o WHERE o.OutletKey = agent_users.OutletKey AND o.OutletStatus = 'Current'))
SELECT CAST(q.CreateDate AS DATE) AS QuoteDate, q.OutletAlphaKey, u.UserKey, c.CRMUserKey,
       count(*) FILTER (q.ParentQuoteID IS NULL) AS QuoteCount,
       count(*) FILTER (q.PolicyKey <> '') AS ConvertedCount,
       sum(coalesce(q.QuotedPrice, 0)) AS QuotedPrice, count(DISTINCT q.SessionID) AS SessionCount
FROM quotes q
LEFT JOIN u ON u.Login = q.UserName AND u.outlet = lower(q.OutletAlphaKey)
LEFT JOIN (SELECT Login, min(UserKey) AS CRMUserKey FROM agent_users WHERE System = 'CRM' GROUP BY Login) c
  ON c.Login IS NOT DISTINCT FROM q.CRMUserName
GROUP BY ALL
"""
