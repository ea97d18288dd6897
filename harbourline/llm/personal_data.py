"""Personal data in text: fixed patterns, extended by a semi-Markov conditional random field.

The patterns find addresses, cards and phone numbers in their usual form.  The
random field scores whole candidate segments (their length, grouping, separators
and surroundings) and a dynamic program over segments of bounded length picks
boundaries and types together, which also finds other ways of writing them.
Only segments with a digit or an ``@`` can be personal data, so the program runs
on the stretches around these; everywhere else the best labelling is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
OTHER = "other"

#: Runs that cannot start a match are read once, so long ones cost no more than their length.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Where a stretch for the random field can be, how far it reaches, its tokens, and the most tokens of a segment.
ANCHOR = re.compile("[0-9@]")
REACH = re.compile(r"\S*+(?: [(+-]*[0-9]\S*+)*+")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
LONGEST, LEAST_DIGITS, MOST_DIGITS = 24, 7, 20

Span = tuple[int, int, str]


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by start, then kind: leftmost and non-overlapping within each kind."""
    spans = []
    if "@" in text:
        spans += [(m.start(), m.end(), "email") for m in EMAIL.finditer(text) if m[1]]
    if "." in text:
        small = lambda part: len(part.lstrip("0")) <= 3 and int(part) <= 255 if len(part) < 4_000 else not part.strip("0")
        spans += [(m.start(), m.end(), "ip") for m in IP.finditer(text) if m[1] and all(map(small, m[0].split(".")))]
    for m in CARD.finditer(text):
        number = digits(m[0]) if m.end() - m.start() <= 37 else ""
        if 14 <= len(number) <= 19 and passes_luhn(number):
            spans.append((m.start(), m.end(), "card"))
    if "+" in text:
        spans += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def stretches(text: str) -> Iterator[tuple[int, str]]:
    """Where each stretch starts, and its text: words with a digit or ``@`` and the numbers that follow them."""
    at = 0
    while anchor := ANCHOR.search(text, at):
        start = max(at, *(text.rfind(blank, at, anchor.start()) + 1 for blank in " \n\t"))
        at = REACH.match(text, anchor.start()).end()
        yield start, text[start:at]


def segments(stretch: str, before: str) -> tuple[list[int], list[tuple[int, int, list[str]]]]:
    """Token boundaries, and the candidate segments as (first token, token after the last, features).

    A segment starts and ends at word boundaries and has an ``@`` or as many
    digits as a number worth protecting.  ``before`` is the text in front.
    """
    tokens = TOKEN.findall(stretch)
    bounds = [0]
    for token in tokens:
        bounds.append(bounds[-1] + len(token))
    context = re.findall(r"[^\W\d_]+", before[-24:])
    near = f"after:{context[-1].lower()}" if context else "after:"
    found = []
    for i, first in enumerate(tokens):
        if not (first.isalnum() or first in "+(") or (i and first.isalnum() and tokens[i - 1].isalnum()):
            continue
        count, at_signs = 0, 0
        for j in range(i, min(i + LONGEST, len(tokens))):
            token = tokens[j]
            count += len(token) if token.isdecimal() else 0
            at_signs += token == "@"
            if count > MOST_DIGITS and not at_signs or token.isspace() and at_signs:
                break
            inner_end = token.isalnum() and j + 1 < len(tokens) and tokens[j + 1].isalnum()
            if (count >= LEAST_DIGITS or at_signs) and (token.isalnum() or token == ")") and not inner_end:
                found.append((i, j + 1, [*span_features(tokens[i : j + 1], count), near, f"left:{tokens[i - 1][-1] if i else ''}", f"right:{tokens[j + 1][0] if j + 1 < len(tokens) else ''}"]))
    return bounds, found


def span_features(tokens: list[str], count: int) -> list[str]:
    """What a whole segment looks like: grouping, separators, counts and checksums."""
    groups = [t for t in tokens if t.isdecimal()]
    marks = "".join(sorted({t for t in tokens if not t.isalnum()}))
    shape = "".join(str(len(t)) if t.isdecimal() else "a" if t.isalpha() else t for t in tokens)
    features = [f"digits:{count}", f"groups:{len(groups)}", f"marks:{marks}", f"first:{tokens[0] if not tokens[0].isalnum() else 'w'}", f"letters:{any(t.isalpha() for t in tokens)}"]
    if "@" in tokens:
        at = tokens.index("@")
        host = "".join(tokens[at + 1 :])
        return [*features[2:], f"ats:{tokens.count('@')}", f"host dots:{min(host.count('.'), 3)}", f"domain:{len(tokens[-1]) >= 2 and tokens[-1].isalpha()}", f"local:{at > 0}"]
    if 13 <= count <= 19:
        features.append(f"luhn:{passes_luhn(''.join(groups))}")
    if len(groups) == 4 and marks == ".":
        features.append(f"octets:{all(len(g) < 4 and int(g) < 256 for g in groups)}")
    return [*features, f"shape:{shape[:24]}"]


class SpanField:
    """Semi-Markov conditional random field: weights of (kind, feature); tokens outside entities score 0."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = {}

    def scored(self, found: list[tuple[int, int, list[str]]]) -> list[tuple[int, int, str, float, list[str]]]:
        return [(i, j, kind, sum(self.weights.get((kind, f), 0.0) for f in features) - 2.0, features) for i, j, features in found for kind in KINDS]

    def best(self, stretch: str, before: str = "") -> list[Span]:
        """The likeliest segmentation: its entities as offsets in the stretch."""
        bounds, found = segments(stretch, before)
        if not found:
            return []
        ending: dict[int, list] = {}
        for segment in self.scored(found):
            if segment[3] > 0:  # others never beat leaving their tokens out
                ending.setdefault(segment[1], []).append(segment)
        totals, chosen = [0.0], [None]
        for j in range(1, len(bounds)):
            total, segment = totals[-1], None
            for candidate in ending.get(j, ()):
                if totals[candidate[0]] + candidate[3] > total:
                    total, segment = totals[candidate[0]] + candidate[3], candidate
            totals.append(total)
            chosen.append(segment)
        spans, j = [], len(bounds) - 1
        while j:
            if segment := chosen[j]:
                spans.append((bounds[segment[0]], bounds[j], segment[2]))
                j = segment[0]
            else:
                j -= 1
        return spans[::-1]

    def learn(self, stretch: str, before: str, truth: set[Span], rate: float) -> None:
        """One step up the log-likelihood: observed features minus expected ones, by forward and backward sums."""
        bounds, found = segments(stretch, before)
        scored = self.scored(found)
        size = len(bounds)
        ahead, back = [0.0] + [-np.inf] * (size - 1), [-np.inf] * (size - 1) + [0.0]
        by_end: dict[int, list] = {}
        by_start: dict[int, list] = {}
        for segment in scored:
            by_end.setdefault(segment[1], []).append(segment)
            by_start.setdefault(segment[0], []).append(segment)
        for j in range(1, size):
            ahead[j] = log_sum([ahead[j - 1], *(ahead[s[0]] + s[3] for s in by_end.get(j, ()))])
        for i in range(size - 2, -1, -1):
            back[i] = log_sum([back[i + 1], *(back[s[1]] + s[3] for s in by_start.get(i, ()))])
        for i, j, kind, score, features in scored:
            gap = ((bounds[i], bounds[j], kind) in truth) - exp(min(ahead[i] + score + back[j] - ahead[-1], 0.0))
            if abs(gap) > 1e-4:
                for feature in features:
                    self.weights[kind, feature] = self.weights.get((kind, feature), 0.0) * (1 - 0.002 * rate) + rate * gap


def log_sum(values: list[float]) -> float:
    top = max(values)
    return top + log(sum(exp(v - top) for v in values))


def examples(count: int = 1_500, seed: int = 7) -> Iterator[tuple[str, Span | None]]:
    """Made-up labelled lines: personal data in many spellings, and numbers and handles that are none."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]
    number = lambda size: "".join(map(str, rng.integers(0, 10, size)))
    name = lambda: "".join(pick(list("abcdefghijklmnoprstuvwzéüñ")) for _ in range(rng.integers(3, 9)))

    def card() -> str:
        start = pick("3456") + number(14)
        return start + next(d for d in "0123456789" if passes_luhn(start + d))

    def grouped(text: str, sizes: list[int], mark: str) -> str:
        cuts = np.cumsum([0, *sizes])
        return mark.join(text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))

    makers = {
        "email": [lambda: f"{name()}{pick(['.', '_', ''])}{name()}@{name()}.{pick(['com', 'org', 'de', 'example'])}", lambda: f"{name()}{number(2)}@{name()}.{name()}.com"],
        "ip": [lambda: ".".join(str(rng.integers(0, 256)) for _ in range(4))],
        "card": [card, lambda: grouped(card(), [4, 4, 4, 4], pick([" ", "-", ".", "/"]))],
        "phone": [
            lambda: f"({number(3)}) {number(3)}-{number(4)}", lambda: grouped(number(10), [3, 3, 4], pick(["-", ".", " "])),
            lambda: f"+{number(2)} {number(3)} {number(7)}", lambda: f"+1 ({number(3)}) {number(3)}-{number(4)}",
        ],
        OTHER: [
            lambda: number(rng.integers(7, 20)), lambda: f"{number(4)}-{number(2)}-{number(2)}", lambda: f"{number(2)}.{number(2)}.{number(4)}", lambda: f"@{name()}",
            lambda: f"{name()}@{name()}", lambda: f"{number(3)}.{number(3)},{number(2)}", lambda: f"{number(6)}.{number(4)}", lambda: f"{number(4)}{name()}{number(5)}",
            lambda: f"{number(3)}-{number(1)}-{number(2)}-{number(6)}-{number(1)}", lambda: f"{number(4)} {number(4)}", lambda: f"{number(2)}:{number(2)}:{number(2)}.{number(3)}",
            lambda: " ".join(number(rng.integers(1, 5)) for _ in range(rng.integers(3, 9))), lambda: f"{number(4)}-{number(4)}-{number(4)}-{number(4)}",
            lambda: f"{number(4)}-{number(2)}-{number(2)} {number(2)}:{number(2)}", lambda: ".".join(number(rng.integers(1, 4)) for _ in range(3)), lambda: f"{number(3)} {number(3)} {number(3)}",
        ],
    }
    for _ in range(count):
        kind = pick([*KINDS, OTHER, OTHER, OTHER, OTHER])
        value = pick(makers[kind])()
        front = f"{name()} {name()} "
        line = f"{front}{value}{pick([' ', ', ', '. ', ''])}"
        yield (line if line.endswith(value) else line + name()), (None if kind == OTHER else (len(front), len(front) + len(value), kind))


def train(lines: Iterator[tuple[str, Span | None]], epochs: int = 4, rate: float = 0.3) -> SpanField:
    """Fit the random field on labelled lines: a text and its one span, or None."""
    field, known = SpanField(), list(lines)
    for epoch in range(epochs):
        for text, span in known:
            for start, stretch in stretches(text):
                truth = {(span[0] - start, span[1] - start, span[2])} if span else set()
                field.learn(stretch, text[:start], truth, rate / (1 + epoch))
    return field


def field_spans(text: str, field: SpanField, known: list[Span]) -> list[Span]:
    """Entities that the random field finds and no known span touches."""
    taken = iter(sorted(known))
    spans, last = [], next(taken, None)
    reach = 0
    for start, stretch in stretches(text):
        for a, b, kind in field.best(stretch, text[max(0, start - 24) : start]):
            while last and last[0] < start + b:
                reach, last = max(reach, last[1]), next(taken, None)
            if reach <= start + a:
                spans.append((start + a, start + b, kind))
    return spans


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(documents: DataFrame, field: SpanField) -> DataFrame:
    """Spans in every whole text: doc_id, ``known`` (fixed patterns) and ``spans`` (all).

    Both are lists ``kind:start:end`` in code points, end exclusive, by start.
    A null text counts as empty.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, spans = [], []
            for text in batch.column("text").to_pylist():
                fixed = pattern_spans(text) if text and ANCHOR.search(text) else []
                more = field_spans(text, field, fixed) if text else []
                known.append(listed(fixed))
                spans.append(listed(sorted(fixed + more, key=lambda s: (s[0], KINDS.index(s[2])))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(known, pa.string()), pa.array(spans, pa.string())], names=["doc_id", "known", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, known string, spans string")


def run_personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the personal data of every document."""
    found = find_personal_data(read_table(spark, folder, "documents"), train(examples()))
    count = lambda kind: F.size(F.filter(F.split("known", ","), lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.col("known").cast("binary"), 256).alias("base_sha256"), "spans")
