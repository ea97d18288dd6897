"""Secret scanning with character Markov models, in DataFrame expressions only.

Fixed patterns find the credentials whose form is known.  For the others, two
first-order Markov models over characters, one of random strings and one of
ordinary identifiers, are compared: a token whose log-likelihood ratio favours
the random model is reported as a ``random`` span.  Both models are trained
from labelled samples.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.llm.samples import sample_rows
from harbourline.tables import read_table

#: Known forms, each with a cheap test that every text holding a match passes.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: What the models score: unbroken tokens as long as a secret's value, outside of the known forms.
TOKEN = f"{ASSIGN}|{ACCESS}|{HEX}|([A-Za-z0-9+/_=-]{{8,}})"
KINDS = ["assign", "access", "hex", "random"]
LEAST_VALUE = 8

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
SAMPLE_DOCUMENTS, SAMPLE_RANDOM = 1_000, 5_000
#: Matches whose places are worked out together.
GROUP = 64
#: Log-likelihood ratio from which a token counts as random, in total and per character.
LEAST_RATIO, LEAST_RATIO_PER_CHARACTER = 12.0, 0.4

REDACTED = "[secret]"


def random_samples(spark: SparkSession, rows: int = SAMPLE_RANDOM) -> DataFrame:
    """Labelled random strings in the alphabets that keys use, made from hashes of a counter."""
    digest = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    upper = F.upper(F.regexp_replace(mixed, "[+/]", "7"))
    forms = F.array(F.substring(digest, 1, 40), F.substring(mixed, 1, 40), F.substring(upper, 1, 24))
    return spark.range(rows).select(F.explode(forms).alias("token"), F.lit(True).alias("is_random"))


def ordinary_samples(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Labelled ordinary identifiers: the words of about ``sample`` texts without their known secrets."""
    text = F.col("text")
    for pattern in (ASSIGN, ACCESS, "[0-9a-f]{24,}"):
        text = F.regexp_replace(text, pattern, " ")
    chosen = sample_rows(documents.select("doc_id", "text").where("text is not null"), "doc_id", sample)
    words = F.regexp_extract_all(text, F.lit("[A-Za-z0-9+/_=-]{4,}"), F.lit(0))
    return chosen.select(F.explode(words).alias("token"), F.lit(False).alias("is_random"))


def folded(token: Column) -> Column:
    """A token without small letters in small ones, so that a shouted word looks like any other."""
    return F.when(token == F.upper(token), F.lower(token)).otherwise(token)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs from rows of ``token`` and ``is_random``.

    Entry ``a * len(ALPHABET) + b`` says how much likelier character b follows
    a in random strings than in ordinary identifiers.  A pair's chance leans on
    how frequent b is at all, which decides where a was hardly seen.
    """
    pairs = samples.where("length(token) > 1").withColumn("token", folded(F.col("token"))).select(
        "is_random", F.expr("explode(transform(sequence(1, length(token) - 1), i -> substring(token, i, 2)))").alias("pair")
    )
    seen, before, after, total = Counter(), Counter(), Counter(), Counter()
    for is_random, pair, n in pairs.groupBy("is_random", "pair").count().collect():
        seen[is_random, pair] += n
        before[is_random, pair[0]] += n
        after[is_random, pair[1]] += n
        total[is_random] += n

    def chance(is_random: bool, pair: str) -> float:
        alone = (after[is_random, pair[1]] + 0.5) / (total[is_random] + 0.5 * len(ALPHABET))
        return (seen[is_random, pair] + 5 * alone) / (before[is_random, pair[0]] + 5)

    return [round(log(chance(True, a + b) / chance(False, a + b)), 3) for a in ALPHABET for b in ALPHABET]


def log_ratio(token: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token, random against ordinary."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total"))

    def step(state: Column, code: Column) -> Column:
        found = F.get(table, state["last"] * len(ALPHABET) + code)
        return F.struct(code.alias("last"), (state["total"] + F.when(state["last"] >= 0, found).otherwise(0.0)).alias("total"))

    return F.aggregate(codes, start, step, lambda state: state["total"])


def matches(text: Column, pattern: str, value: int = 0) -> Column:
    """All matches in order: structs of the text before each (``gap``), the match (``whole``) and its group ``value``.

    The last one holds the rest of the text; its match is null.
    """
    return F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value)).alias("value"),
    )


def located(name: str) -> Column:
    """Places of the matches in column ``name``: structs of start, end (code points, end exclusive) and value.

    Adding a span to an array copies the array, so spans are gathered in small
    groups, which are then moved to their places: the work follows the number
    of matches.
    """
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def move(state: Column, group: Column) -> Column:
        at = state["at"]
        moved = F.transform(group["spans"], lambda s: F.struct((at + s["start"]).alias("start"), (at + s["end"]).alias("end"), s["value"].alias("value")))
        return F.struct((at + group["at"]).alias("at"), F.concat(state["groups"], F.array(moved)).alias("groups"))

    groups = F.sequence(F.lit(0), F.floor(F.size(name) / GROUP).cast("int"))
    first = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    near = F.transform(groups, lambda g: F.aggregate(F.slice(name, g * GROUP + 1, GROUP), first, step))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,value:string>>>").alias("groups"))
    spans = F.flatten(F.aggregate(near, start, move, lambda state: state["groups"]))
    return F.filter(spans, lambda s: s["value"].isNotNull())


def spans_of(kind: str, matches: Column) -> Column:
    rank = KINDS.index(kind)
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end")))


def is_random(token: Column, ratios: list[float]) -> Column:
    """Whether the models favour a random string; a token that holds a known form is left to that."""
    score = log_ratio(folded(token), ratios)
    return ~token.rlike(f"{ACCESS}|{HEX}") & (score >= F.greatest(F.lit(LEAST_RATIO), LEAST_RATIO_PER_CHARACTER * F.length(token)))


def is_value(token: Column) -> Column:
    return F.length(token) >= LEAST_VALUE


def find_secrets(documents: DataFrame, ratios: list[float], *keep: str) -> DataFrame:
    """Every secret of every whole text: ``keep`` columns, text, ``known`` and ``spans``.

    Both are arrays of (start, rank, end), sorted, with ``rank`` the place of
    the kind in KINDS; ``spans`` also has the tokens outside of the known forms
    that the models judge random.  A null text counts as empty.
    """
    text = F.col("text")
    nothing = F.array().cast("array<struct<gap:string,whole:string,value:string>>")
    frame = documents.select(*keep, F.coalesce(text, F.lit("")).alias("text"))
    frame = frame.withColumns({
        "_assign": F.when(text.contains("=") | text.contains(":"), matches(text, ASSIGN, 2)).otherwise(nothing),
        "_access": F.when(text.contains("AKIA"), matches(text, ACCESS)).otherwise(nothing),
        "_hex": F.when(text.rlike(HEX), matches(text, HEX)).otherwise(nothing),
        "_random": matches(text, TOKEN, 3),
    })
    frame = frame.withColumn("known", F.sort_array(F.concat(
        spans_of("assign", F.filter(located("_assign"), lambda m: is_value(m["value"]))),
        spans_of("access", located("_access")),
        spans_of("hex", located("_hex")),
    )))
    random = F.filter(located("_random"), lambda m: (m["value"] != "") & is_random(m["value"], ratios))
    return frame.withColumn("spans", F.sort_array(F.concat("known", spans_of("random", random)))).select(*keep, "text", "known", "spans")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])))


def redact_secrets(documents: DataFrame, ratios: list[float], *keep: str) -> DataFrame:
    """The texts with every secret replaced: ``keep`` columns and text.

    One kind is replaced after the other, so overlapping secrets go too.  A
    null text becomes an empty one.
    """
    frame = documents.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    frame = frame.withColumn("text", replaced("text", ASSIGN, 2, is_value))
    frame = frame.withColumn("text", F.regexp_replace(F.regexp_replace("text", ACCESS, REDACTED), HEX, REDACTED))
    return frame.withColumn("text", replaced("text", TOKEN, 3, lambda token: (token != "") & is_random(token, ratios)))


def replaced(text: str, pattern: str, value: int, judge: Callable[[Column], Column]) -> Column:
    """The text with those matches replaced whose group ``value`` is judged a secret."""
    keep = lambda m: F.coalesce(m["whole"], F.lit(""))
    piece = lambda m: F.concat(m["gap"], F.when(judge(m["value"]), F.lit(REDACTED)).otherwise(keep(m)))
    return F.array_join(F.transform(matches(F.col(text), pattern, value), piece), "")


def fit(documents: DataFrame) -> list[float]:
    """Ratios trained on random strings and on the documents' own words."""
    return train(random_samples(documents.sparkSession).union(ordinary_samples(documents)))


def run_secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the secrets of every document."""
    documents = read_table(spark, folder, "documents")
    found = find_secrets(documents, fit(documents), "doc_id")
    count = lambda kind: F.size(F.filter("known", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(F.col("known")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
