"""Quality rules learned as a decision list.

Sequential covering grows one conjunction of thresholds at a time on half of
the labelled statistics, prunes it on the other half, and repeats on the rows
it leaves.  The list comes out as one ordered Spark conditional expression that
can be read, reviewed and stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from harbourline.llm.samples import sample_rows
from harbourline.llm.words import Vocabulary, small_batches, utf8
from harbourline.tables import read_table

SYMBOLS = "#*$%&|<>"
LABELLED_ROWS = 12_000
#: A document below this many words, or with a larger share of repeated words, always fails.
LEAST_WORDS, MOST_REPEATED = 50, 0.5

STATISTICS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_upper", "n_letters", "n_distinct", "n_marks", "n_digits", "n_lines",
]
#: Ratios the rules may test, as SQL over the statistics.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(n_letters, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "n_words": "double(n_words)",
}
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))


def repeated_words(words: np.ndarray, distinct: int) -> int:
    """Words inside a 3-word window that occurs at least twice in the text, its first occurrence included."""
    if len(words) < 4:
        return 0
    pairs = words[:-1] * distinct + words[1:]
    if distinct >= 1 << 20:  # three numbers would not fit 63 bits: number the pairs first
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * distinct + words[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    inside = np.zeros(len(words), bool)
    for starts in (order[1:][same], order[:-1][same]):
        for step in range(3):
            inside[starts + step] = True
    return int(inside.sum())


def repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines))


def text_statistics(text: bytes | None, vocabulary: Vocabulary) -> tuple[int, ...]:
    """The STATISTICS of one whole text; all 0 for a null or empty one."""
    text = text or b""
    words = text.split()
    numbers = vocabulary.numbers(words)
    joined = b"".join(words)
    points = len(joined.decode("utf-8", "replace"))
    count = lambda kept: len(joined) - len(joined.translate(None, kept))
    return (
        len(words), points, count(SYMBOLS.encode()), repeated_lines(text), repeated_words(numbers, len(vocabulary)),
        count(UPPER), count(LETTERS), len(set(words)), count(b"!?.,;:"), count(b"0123456789"), text.count(b"\n") + 1,
    )


def measure(documents: DataFrame, *keep: str) -> DataFrame:
    """The columns named in ``keep`` and the STATISTICS of every whole text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary()
        for batch in small_batches(batches):
            rows = []
            for text in utf8(batch.column("text")):
                rows.append(text_statistics(text, vocabulary))
                if vocabulary.full():
                    vocabulary = Vocabulary()
            vocabulary.take_fresh()
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * len(STATISTICS)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), *columns], names=[*keep, *STATISTICS])

    frame = documents.select(*dict.fromkeys([*keep, "text"]))
    return frame.mapInArrow(work, StructType([*(frame.schema[name] for name in keep), *(StructField(name, LongType()) for name in STATISTICS)]))


@dataclass(frozen=True)
class Test:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values >= self.threshold if self.above else values < self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>=' if self.above else '<'} {self.threshold!r}D"


def covered(rule: list[Test], table: dict[str, np.ndarray], size: int) -> np.ndarray:
    rows = np.ones(size, bool)
    for test in rule:
        rows &= test.holds(table)
    return rows


def grow(table: dict[str, np.ndarray], bad: np.ndarray, cuts: int, most_tests: int) -> list[Test]:
    """Add the test with the largest information gain until no good row is covered."""
    rule: list[Test] = []
    rows = np.ones(len(bad), bool)
    while len(rule) < most_tests and (rows & ~bad).any():
        hits, size = (rows & bad).sum(), rows.sum()
        best, gained = None, 1e-6
        for feature, values in table.items():
            for threshold in np.unique(np.quantile(values[rows], np.linspace(0, 1, cuts + 1)[1:-1])):
                for above in (True, False):
                    inside = rows & ((values >= threshold) if above else (values < threshold))
                    caught = (inside & bad).sum()
                    if caught:
                        gain = caught * (np.log2(caught / inside.sum()) - np.log2(hits / size))
                        if gain > gained:
                            best, gained = Test(feature, above, round(float(threshold), 6)), gain
        if best is None:
            break
        rule.append(best)
        rows &= best.holds(table)
    return rule


def prune(rule: list[Test], table: dict[str, np.ndarray], bad: np.ndarray) -> list[Test]:
    """Drop final tests while that does not lower (caught - harmed) / covered on unseen rows."""

    def worth(tests: list[Test]) -> float:
        rows = covered(tests, table, len(bad))
        return (2 * (rows & bad).sum() - rows.sum()) / max(rows.sum(), 1)

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth)


def learn(table: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.9, most_rules: int = 12, cuts: int = 24, most_tests: int = 4, seed: int = 7) -> list[list[Test]]:
    """Ordered rejecting rules from labelled feature columns.

    A rule is kept if at least ``least_precision`` of the unseen rows it
    covers are bad and it catches some; learning ends when rules grown on four
    different halves fail in a row.
    """
    rules: list[list[Test]] = []
    rng = np.random.default_rng(seed)
    failed = 0
    while bad.any() and len(rules) < most_rules and failed < 4:
        first = rng.random(len(bad)) < 0.6
        halves = [({k: v[h] for k, v in table.items()}, bad[h]) for h in (first, ~first)]
        rule = grow(*halves[0], cuts, most_tests) if halves[0][1].any() else []
        rule = prune(rule, *halves[1]) if rule else []
        rows = covered(rule, halves[1][0], len(halves[1][1]))
        if not rule or not rows.any() or halves[1][1][rows].mean() < least_precision:
            failed += 1
            continue
        failed = 0
        rules.append(rule)
        left = ~covered(rule, table, len(bad))
        table, bad = {k: v[left] for k, v in table.items()}, bad[left]
    return rules


def verdict(rules: list[list[Test]]) -> Column:
    """The list as one conditional expression over the STATISTICS: the first rule that holds rejects."""
    kept = F.lit(True)
    for rule in reversed(rules):
        kept = F.when(F.expr(" AND ".join(f"({test.sql()})" for test in rule)), F.lit(False)).otherwise(kept)
    return kept


def train(documents: DataFrame, labels: DataFrame, sample: int = LABELLED_ROWS) -> list[list[Test]]:
    """Learn the rules from about ``sample`` documents with a non-null ``quality`` (1 good, 0 bad).

    An id labelled twice counts once, by its lower label.  Without labels of
    both kinds there are no rules.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = documents.select("doc_id", "text").join(sample_rows(known, "doc_id", sample), "doc_id")
    rows = measure(labelled, "quality").select("quality", *(F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items())).toPandas()
    bad = rows["quality"].to_numpy() == 0
    if not bad.any() or bad.all():
        return []
    order = np.lexsort([rows[name].to_numpy() for name in FEATURES])  # the rows' order of arrival must not matter
    return learn({name: rows[name].to_numpy()[order] for name in FEATURES}, bad[order])


def apply_rules(documents: DataFrame, rules: list[list[Test]], *keep: str) -> DataFrame:
    """The columns in ``keep``, the STATISTICS, and the verdict of every document: base_failed, kept.

    Null and empty texts have no words, so they fail.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measure(documents, *keep).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def run_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Learn rules from the labelled documents and judge all of them."""
    documents = read_table(spark, folder, "documents")
    rules = train(documents, read_table(spark, folder, "labels"))
    return apply_rules(documents, rules, "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
