"""Bot detection: flag scripted quotes by how far their attributes spike.

For five dimensions of a quote (destination, duration, lead time, first
traveller's age, hour of day) the job builds a daily series of distinct
quotes per business unit, outlet group and dimension value.  Each day is
compared with a trimmed moving average of the previous 60 observed days,
and the five deviation factors are scored.  A quote that is not converted
and scores above 2 is a bot.  Two state tables carry the result: the quote
scores (replaced per rescored quote) and the bot registry (accumulated).

Scale notes: the five dimensions are stacked into one aggregation instead
of five scans; distinct counting first reduces to one row per quote and
series day, so a scripted burst in a hot outlet does not meet in one task.
Windows run over daily series (one row per observed day), never over raw
quotes.  The averages of the scored days are written once and gathered by
outlet group and day, so the recent quotes join all five dimensions at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harbourline.functions.dates import date_literal, day_boundaries, minus_days, minus_months, ts_literal
from harbourline.operators.state import replace_by_key
from harbourline.operators.windows import trimmed_moving_average
from harbourline.session import discard, work_path, written
from harbourline.tables import read_table

# Dimension name and the feature column holding its value.
DIMENSIONS = ["Destination", "Duration", "LeadTime", "Age", "Hour"]
# Output name of each dimension's deviation factor in the score table.
FACTOR_COLUMNS = {
    "Destination": "DestinationMA",
    "Duration": "DurationMA",
    "LeadTime": "LeadTimeMA",
    "Age": "AgeMA",
    "Hour": "TransactionHourMA",
}
# Scoring tiers per factor: weight, then (bound, inclusive, points) from the top.
SCORE_TIERS = {
    "LeadTimeMA": (2.0, [(18, True, 2.0), (3, True, 1.0), (1, False, 0.125)]),
    "DurationMA": (1.0, [(24, True, 3.0), (18, True, 2.0), (9, True, 1.5), (3, True, 1.0), (1, False, 0.25)]),
    "AgeMA": (1.0, [(18, True, 3.0), (9, True, 2.0), (3, True, 1.0), (1, False, 0.25)]),
    "DestinationMA": (0.5, [(18, True, 2.0), (3, True, 1.0), (1, False, 0.5)]),
    "TransactionHourMA": (0.25, [(18, True, 2.0), (3, True, 1.0)]),
}
SCORE_CUTOFF = 2.0
FEATURE_COLUMNS = [
    "QuoteKey", "SessionID", "Unit", "GroupName", "Day",
    "Destination", "Duration", "LeadTime", "Age", "Hour", "Converted", "PriorBot",
]
SERIES_KEYS = ["Dimension", "Unit", "GroupName", "Value"]
SCORE_TABLE_COLUMNS = [
    "QuoteKey", "DestinationMA", "DurationMA", "LeadTimeMA", "AgeMA", "TransactionHourMA",
    "SameSessionQuoteCount", "ConvertedFlag", "BotFlag", "UpdateTime",
]


def first_traveller_age(travellers: DataFrame) -> DataFrame:
    """Age of the traveller with the lowest id per quote (that traveller's value, even NULL)."""
    return travellers.groupBy("QuoteCountryKey").agg(F.min_by("Age", "QuoteCustomerID").alias("Age"))


def history_window(rows: DataFrame, start: str, end: str, column: str = "CreateDate") -> DataFrame:
    """Rows from six months and 15 days before ``start`` to before ``end``."""
    lo = minus_months(minus_days(ts_literal(start), 15), 6)
    return rows.filter((F.col(column) >= lo) & (F.col(column) < ts_literal(end)))


def quote_bot_features(
    quotes: DataFrame,
    outlets: DataFrame,
    travellers: DataFrame,
    start: str,
    end: str,
    prior_scores: DataFrame | None = None,
) -> DataFrame:
    """One feature row per quote and outlet version over the history window.

    The window runs from ``start - 15 days - 6 months`` to before ``end``.
    Every outlet version joins (as the warehouse's dimension does), and
    rows equal in all columns collapse to one; ``PriorBot`` is the greatest
    earlier flag of the quote, 0 without prior state.
    """
    q = history_window(quotes, start, end).select(
        "QuoteKey", "QuoteCountryKey", "SessionID", "OutletAlphaKey", "CreateDate", "CreateTime",
        "DepartureDate", "Destination", "Duration", "PolicyKey",
    )
    groups = outlets.select("OutletAlphaKey", "GroupName")
    joined = q.join(groups, on="OutletAlphaKey", how="left").join(
        first_traveller_age(travellers), on="QuoteCountryKey", how="left"
    )
    if prior_scores is not None:
        prior = prior_scores.groupBy("QuoteKey").agg(F.max("BotFlag").alias("_prior"))
        joined = joined.join(prior, on="QuoteKey", how="left")
        prior_flag = F.coalesce(F.col("_prior"), F.lit(0))
    else:
        prior_flag = F.lit(0)
    rows = joined.select(
        "QuoteKey",
        "SessionID",
        F.substring("QuoteKey", 1, 2).alias("Unit"),
        "GroupName",
        F.to_date("CreateDate").alias("Day"),
        "Destination",
        "Duration",
        day_boundaries(F.col("CreateDate"), F.col("DepartureDate")).alias("LeadTime"),
        "Age",
        F.hour("CreateTime").alias("Hour"),
        F.when(F.col("PolicyKey").isNotNull() & (F.col("PolicyKey") != ""), F.lit(1)).otherwise(F.lit(0)).alias("Converted"),
        prior_flag.cast("int").alias("PriorBot"),
    )
    return rows.groupBy(*FEATURE_COLUMNS[:-1]).agg(F.max("PriorBot").alias("PriorBot"))


def dimension_daily_counts(features: DataFrame) -> DataFrame:
    """Distinct quotes and distinct prior-bot quotes per dimension series and day."""
    pairs = F.array(*[F.struct(F.lit(d).alias("Dimension"), F.col(d).cast("string").alias("Value")) for d in DIMENSIONS])
    stacked = features.select("QuoteKey", "Unit", "GroupName", "Day", "PriorBot", F.inline(pairs))
    per_quote = stacked.groupBy(*SERIES_KEYS, "Day", "QuoteKey").agg(F.max("PriorBot").alias("_bot"))
    return per_quote.groupBy(*SERIES_KEYS, "Day").agg(
        F.count(F.lit(1)).alias("Quotes"),
        F.count_if(F.col("_bot") == 1).alias("BotQuotes"),
    )


def dimension_moving_averages(counts: DataFrame) -> DataFrame:
    """Monthly rank, outlier flag and trimmed moving average per series day."""
    tma = trimmed_moving_average(counts, SERIES_KEYS, day="Day", quotes="Quotes", bots="BotQuotes", frame=60)
    return tma.select(*SERIES_KEYS, "Day", "Quotes", "BotQuotes", "MonthRank", "MonthDays", "Outlier", "MA")


def _duration_scaled(duration: Column) -> Column:
    return ((duration >= 28) & (duration % 7 == 0)) | ((duration > 30) & (duration % 30 == 0))


def _scored_days(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows from 15 days before the run window to its end."""
    return df.filter((F.col("Day") >= F.date_sub(date_literal(start), 15)) & (F.col("Day") < date_literal(end)))


def averages_by_day(averages: DataFrame) -> DataFrame:
    """One row per unit, outlet group and day: for each dimension a map from value to its quotes and average.

    A map has at most as many entries as the dimension has values.
    """
    entry = F.struct("Value", F.struct("Quotes", "MA"))
    of_dimension = {d: F.collect_list(F.when(F.col("Dimension") == d, entry)) for d in DIMENSIONS}
    return averages.filter(F.col("Value").isNotNull()).groupBy("Unit", "GroupName", "Day").agg(
        *[F.map_from_entries(entries).alias(f"_{d}") for d, entries in of_dimension.items()]
    )


def deviation_factors(features: DataFrame, averages: DataFrame, start: str, end: str) -> DataFrame:
    """Five deviation factors and the session size per recent feature row.

    Factor = (day's quotes - MA) / MA, 0 when MA is 0; round durations
    (weeks from 28 days, months above 30) compare with MA / 8.  A NULL in
    any series key matches no average and gives a NULL factor.
    """
    per_row = _scored_days(features, start, end).join(averages_by_day(averages), on=["Unit", "GroupName", "Day"], how="left")
    factors = {}
    for dimension, name in FACTOR_COLUMNS.items():
        series = F.try_element_at(F.col(f"_{dimension}"), F.col(dimension).cast("string"))
        ma = series["MA"]
        if dimension == "Duration":
            ma = F.when(_duration_scaled(F.col("Duration")), ma / 8).otherwise(ma)
        factors[name] = F.when(ma == 0, F.lit(0.0)).otherwise((series["Quotes"] - ma) / ma)
    per_row = per_row.select("QuoteKey", "SessionID", "Converted", *[factor.alias(name) for name, factor in factors.items()])
    sessions = (
        features.filter(F.col("SessionID").isNotNull())
        .groupBy("SessionID")
        .agg(F.count(F.lit(1)).alias("SameSessionQuoteCount"))
    )
    # Quotes without a session match nothing; a key of their own keeps them from meeting in one task.
    per_row = per_row.withColumn("SessionID", F.coalesce("SessionID", F.concat(F.lit("\0"), "QuoteKey")))
    out = per_row.join(sessions, on="SessionID", how="left")
    return out.select(
        "QuoteKey",
        *[F.col(FACTOR_COLUMNS[d]).cast("double").alias(FACTOR_COLUMNS[d]) for d in DIMENSIONS],
        F.col("SameSessionQuoteCount").cast("bigint").alias("SameSessionQuoteCount"),
        F.col("Converted").cast("int").alias("ConvertedFlag"),
    )


def conversion_without_bots(features: DataFrame, scores: DataFrame, start: str, end: str) -> DataFrame:
    """Daily conversion rate per outlet group, over all quotes and over those that no script made.

    ``scores`` holds each quote's flags (see ``bot_scores``).  A quote counts
    once in each day and group; the rate without bots is null if all are.
    """
    days = _scored_days(features, start, end).select("Day", "GroupName", "QuoteKey").distinct()
    sold = days.join(scores.select("QuoteKey", "BotFlag", "ConvertedFlag"), on="QuoteKey").groupBy("Day", "GroupName").agg(
        F.count(F.lit(1)).alias("Quotes"), F.count_if(F.col("BotFlag") == 1).alias("BotQuotes"), F.count_if(F.col("ConvertedFlag") == 1).alias("Converted")
    )
    people = F.nullif(F.col("Quotes") - F.col("BotQuotes"), F.lit(0))
    return sold.withColumns({"Rate": F.col("Converted") / F.col("Quotes"), "RateWithoutBots": F.col("Converted") / people})


def tier_points(factor: Column, tiers) -> Column:
    """Points of the first matching tier; no match or NULL gives 0."""
    expr = None
    for bound, inclusive, points in tiers:
        cond = factor >= bound if inclusive else factor > bound
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(0.0))


def weighted_score(df: DataFrame) -> Column:
    total = F.lit(0.0)
    for col, (weight, tiers) in SCORE_TIERS.items():
        total = total + F.lit(weight) * tier_points(F.col(col), tiers)
    return total


def bot_scores(factors: DataFrame, cutoff: float = SCORE_CUTOFF) -> DataFrame:
    """Greatest score and converted flag per quote, and the bot flag."""
    scored = factors.withColumn("Score", weighted_score(factors))
    per_quote = scored.groupBy("QuoteKey").agg(
        F.max("Score").alias("Score"), F.max("ConvertedFlag").alias("ConvertedFlag")
    )
    return per_quote.withColumn("BotFlag", _bot_flag(F.col("Score"), F.col("ConvertedFlag"), cutoff)).select("QuoteKey", F.col("Score").cast("double"), F.col("ConvertedFlag").cast("int"), F.col("BotFlag").cast("int"))


def _bot_flag(score: Column, converted: Column, cutoff: float) -> Column:
    return F.when((converted == 0) & (score > cutoff), F.lit(1)).otherwise(F.lit(0))


def score_batch(factors: DataFrame, as_of: str, cutoff: float = SCORE_CUTOFF) -> DataFrame:
    """Rows for the quote score table: factors, the quote's bot flag and the run time.

    The flag is the one ``bot_scores`` gives the quote, computed over a
    window of the quote's rows: one shuffle by quote, and the factors are
    computed once instead of once per side of a self-join.  A quote has a
    row per outlet version, so its window stays small.
    """
    quote = Window.partitionBy("QuoteKey")
    score = F.max(weighted_score(factors)).over(quote)
    converted = F.max(F.col("ConvertedFlag")).over(quote)
    out = factors.withColumn("BotFlag", _bot_flag(score, converted, cutoff).cast("int"))
    return out.withColumn("UpdateTime", ts_literal(as_of)).select(*SCORE_TABLE_COLUMNS)


def registry_batch(score_state: DataFrame, as_of: str) -> DataFrame:
    """Flagged rows updated on the run date, factors renamed ``...MAFactor``."""
    rows = score_state.filter((F.col("BotFlag") == 1) & (F.to_date("UpdateTime") == F.to_date(ts_literal(as_of))))
    return rows.select(
        "QuoteKey",
        *[F.col(c).alias(f"{c}Factor") for c in FACTOR_COLUMNS.values()],
        "SameSessionQuoteCount",
        "ConvertedFlag",
        "BotFlag",
    )


def accumulate_flagged(registry: DataFrame | None, score_state: DataFrame, as_of: str) -> DataFrame:
    """Next registry: today's flagged quotes replace their earlier entries; others stay."""
    return replace_by_key(registry, registry_batch(score_state, as_of), "QuoteKey")


def flagged_quotes_in_window(
    quotes: DataFrame, registry: DataFrame, start: str, end: str, excluded_prefixes=("MY-", "SG-")
) -> DataFrame:
    """Quote rows of registered bots created from ``start`` to ``end`` inclusive, less excluded prefixes."""
    day = F.to_date("CreateDate")
    rows = quotes.filter((day >= date_literal(start)) & (day <= date_literal(end)))
    for prefix in excluded_prefixes:
        rows = rows.filter(~F.col("QuoteKey").startswith(prefix))
    flagged = registry.filter(F.col("BotFlag") == 1).select("QuoteKey")
    return rows.join(flagged, on="QuoteKey", how="left_semi")


def session_quote_counts(quotes: DataFrame, start: str, end: str) -> DataFrame:
    """Quote rows, distinct quotes and first/last time per session in ``[start, end)``."""
    rows = quotes.filter(
        (F.col("CreateTime") >= ts_literal(start)) & (F.col("CreateTime") < ts_literal(end)) & F.col("SessionID").isNotNull()
    )
    return rows.groupBy("SessionID").agg(
        F.count(F.lit(1)).alias("Quotes"),
        F.count_distinct("QuoteKey").alias("DistinctQuotes"),
        F.min("CreateTime").alias("FirstTime"),
        F.max("CreateTime").alias("LastTime"),
    )


# Default run: scoring 2024-09-01 to 2024-09-16, stamped early on the 16th.
RUN_START = "2024-09-01"
RUN_END = "2024-09-16"
RUN_AS_OF = "2024-09-16 02:00"


def _inputs(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "quotes"),
        read_table(spark, folder, "outlet_versions"),
        read_table(spark, folder, "quote_travellers"),
    )


def _chain(spark, folder, start, end, prior_scores=None, features_path=None, averages_path=None):
    """Features and the scored days' averages (both written once, since several branches read them), and factors."""
    quotes, outlets, travellers = _inputs(spark, folder)
    rows = quote_bot_features(quotes, outlets, travellers, start, end, prior_scores)
    if features_path is None:
        features = written(spark, rows, "bot_features")
    else:
        rows.write.parquet(features_path)
        features = spark.read.parquet(features_path)
    averages = dimension_moving_averages(dimension_daily_counts(features))
    if averages_path is None:
        averages = written(spark, _scored_days(averages, start, end), "bot_averages")
    else:
        _scored_days(averages, start, end).write.parquet(averages_path)
        averages = spark.read.parquet(averages_path)
    factors = deviation_factors(features, averages, start, end)
    return features, averages, factors


def run_quote_bot_features(spark: SparkSession, folder: str, start: str = RUN_START, end: str = RUN_END) -> DataFrame:
    return quote_bot_features(*_inputs(spark, folder), start, end)


def run_dimension_daily_counts(spark: SparkSession, folder: str, start: str = RUN_START, end: str = RUN_END) -> DataFrame:
    return dimension_daily_counts(run_quote_bot_features(spark, folder, start, end)).select(
        *SERIES_KEYS, "Day", "Quotes", "BotQuotes"
    )


def run_trimmed_moving_average(spark: SparkSession, folder: str, start: str = RUN_START, end: str = RUN_END) -> DataFrame:
    counts = run_dimension_daily_counts(spark, folder, start, end)
    return dimension_moving_averages(counts).drop("BotQuotes")


def run_deviation_factors(spark: SparkSession, folder: str, start: str = RUN_START, end: str = RUN_END) -> DataFrame:
    return _chain(spark, folder, start, end)[2]


def run_bot_scores(spark: SparkSession, folder: str, start: str = RUN_START, end: str = RUN_END) -> DataFrame:
    return bot_scores(run_deviation_factors(spark, folder, start, end))


def run_partner_conversion_without_bots(spark: SparkSession, folder: str, start: str = RUN_START, end: str = RUN_END) -> DataFrame:
    features, _, factors = _chain(spark, folder, start, end)
    return conversion_without_bots(features, bot_scores(factors), start, end)


def bot_detection(
    spark: SparkSession,
    folder: str,
    start: str = RUN_START,
    end: str = RUN_END,
    as_of: str = RUN_AS_OF,
    prior_scores_path: str | None = None,
    prior_registry_path: str | None = None,
    scores_path: str | None = None,
    registry_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Score the run window and write both next state tables.

    The feature table is written once to the shared folder and read back,
    which cuts the lineage and lets the series and the factors reuse it;
    it is deleted once both state tables are written.  Each next state
    goes to a new location; the prior tables are only read.  Returns the
    written (scores, registry).
    """
    prior_scores = spark.read.parquet(prior_scores_path) if prior_scores_path else None
    prior_registry = spark.read.parquet(prior_registry_path) if prior_registry_path else None
    features_path = work_path(spark, "bot_features", fresh=True)
    averages_path = work_path(spark, "bot_averages", fresh=True)
    _, _, factors = _chain(spark, folder, start, end, prior_scores, features_path, averages_path)
    batch = score_batch(factors, as_of)
    batch_path = None
    if prior_scores is not None:
        # Replacing reads the batch twice (its keys and its rows): write it once.
        batch_path = work_path(spark, "score_batch", fresh=True)
        batch.write.parquet(batch_path)
        batch = spark.read.parquet(batch_path)
    scores_path = scores_path or work_path(spark, "quote_scores", fresh=True)
    replace_by_key(prior_scores, batch, "QuoteKey").write.parquet(scores_path)
    scores = spark.read.parquet(scores_path)
    registry_path = registry_path or work_path(spark, "bot_registry", fresh=True)
    accumulate_flagged(prior_registry, scores, as_of).write.parquet(registry_path)
    discard(spark, features_path)
    discard(spark, averages_path)
    if batch_path:
        discard(spark, batch_path)
    return scores, spark.read.parquet(registry_path)


def run_bot_detection(spark: SparkSession, folder: str) -> DataFrame:
    """The scored quotes of the default run, after both state tables are written."""
    return bot_detection(spark, folder)[0]


def run_bot_detection_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Two consecutive runs: the second reads the first run's score and registry tables as prior state.

    Quotes flagged by the first run count as prior bots in the second
    run's baselines (their day's count less its bots), so a burst that was
    caught stops inflating the moving average it is compared with.
    """
    first_scores = work_path(spark, "quote_scores", fresh=True)
    first_registry = work_path(spark, "bot_registry", fresh=True)
    bot_detection(spark, folder, scores_path=first_scores, registry_path=first_registry)
    scores, _ = bot_detection(spark, folder, prior_scores_path=first_scores, prior_registry_path=first_registry)
    discard(spark, first_scores)
    discard(spark, first_registry)
    return scores


def run_quote_scores_replace(spark: SparkSession, folder: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Next quote score state written to a new location (no prior state)."""
    factors = run_deviation_factors(spark, folder)
    path = work_path(spark, "quote_scores", fresh=True)
    replace_by_key(None, score_batch(factors, as_of), "QuoteKey").write.parquet(path)
    return spark.read.parquet(path)


def run_bot_registry_accumulate(spark: SparkSession, folder: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Next bot registry written to a new location (empty prior registry)."""
    scores = run_quote_scores_replace(spark, folder, as_of)
    path = work_path(spark, "bot_registry", fresh=True)
    accumulate_flagged(None, scores, as_of).write.parquet(path)
    return spark.read.parquet(path)


def run_flagged_quotes_in_window(
    spark: SparkSession, folder: str, start: str = RUN_START, end: str = RUN_END, registry_path: str | None = None
) -> DataFrame:
    """Flagged quotes by the registry at ``registry_path``; without one, the default detection runs first."""
    registry = spark.read.parquet(registry_path) if registry_path else run_bot_registry_accumulate(spark, folder)
    out = flagged_quotes_in_window(read_table(spark, folder, "quotes"), registry, start, end)
    return out.select("QuoteKey", "QuoteCountryKey", "OutletAlphaKey", "CreateDate")


def run_session_quote_counts(spark: SparkSession, folder: str, start: str = "2024-03-01", end: str = "2024-09-16") -> DataFrame:
    return session_quote_counts(read_table(spark, folder, "quotes"), start, end)


# DuckDB statements of the same chain.  The moving average is written as
# the correlated subquery over row numbers, independent of the window form.
_FEATURES_SQL = """
q AS (
  SELECT * FROM quotes
  WHERE CreateDate >= (TIMESTAMP '2024-09-01' - INTERVAL 15 DAY) - INTERVAL 6 MONTH
    AND CreateDate < TIMESTAMP '2024-09-16'),
trav AS (
  SELECT QuoteCountryKey, Age FROM (
    SELECT QuoteCountryKey, Age, row_number() OVER (PARTITION BY QuoteCountryKey ORDER BY QuoteCustomerID) AS rn
    FROM quote_travellers) WHERE rn = 1),
features AS (
  SELECT DISTINCT q.QuoteKey, q.SessionID, substr(q.QuoteKey, 1, 2) AS Unit, o.GroupName,
         CAST(q.CreateDate AS DATE) AS Day, q.Destination, q.Duration,
         CAST(date_diff('day', CAST(q.CreateDate AS DATE), CAST(q.DepartureDate AS DATE)) AS INTEGER) AS LeadTime,
         trav.Age, CAST(hour(q.CreateTime) AS INTEGER) AS Hour,
         CASE WHEN coalesce(q.PolicyKey, '') <> '' THEN 1 ELSE 0 END AS Converted, 0 AS PriorBot
  FROM q LEFT JOIN outlet_versions o ON q.OutletAlphaKey = o.OutletAlphaKey
         LEFT JOIN trav ON trav.QuoteCountryKey = q.QuoteCountryKey)
"""

_COUNTS_SQL = """
stacked AS (
  SELECT 'Destination' AS Dimension, Unit, GroupName, Destination AS Value, Day, QuoteKey, PriorBot FROM features
  UNION ALL SELECT 'Duration', Unit, GroupName, CAST(Duration AS VARCHAR), Day, QuoteKey, PriorBot FROM features
  UNION ALL SELECT 'LeadTime', Unit, GroupName, CAST(LeadTime AS VARCHAR), Day, QuoteKey, PriorBot FROM features
  UNION ALL SELECT 'Age', Unit, GroupName, CAST(Age AS VARCHAR), Day, QuoteKey, PriorBot FROM features
  UNION ALL SELECT 'Hour', Unit, GroupName, CAST(Hour AS VARCHAR), Day, QuoteKey, PriorBot FROM features),
counts AS (
  SELECT Dimension, Unit, GroupName, Value, Day, count(DISTINCT QuoteKey) AS Quotes,
         count(DISTINCT CASE WHEN PriorBot = 1 THEN QuoteKey END) AS BotQuotes
  FROM stacked GROUP BY Dimension, Unit, GroupName, Value, Day)
"""


QUOTE_BOT_FEATURES_SQL = "WITH " + _FEATURES_SQL + "SELECT * FROM features"
DIMENSION_DAILY_COUNTS_SQL = "WITH " + _FEATURES_SQL + "," + _COUNTS_SQL + "SELECT * FROM counts"

SESSION_QUOTE_COUNTS_SQL = """
SELECT SessionID, count(*) AS Quotes, count(DISTINCT QuoteKey) AS DistinctQuotes,
       min(CreateTime) AS FirstTime, max(CreateTime) AS LastTime
FROM quotes
WHERE CreateTime >= TIMESTAMP '2024-03-01' AND CreateTime < TIMESTAMP '2024-09-16' AND SessionID IS NOT NULL
GROUP BY SessionID
"""
