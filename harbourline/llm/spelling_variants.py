"""Grouping a corpus's words with their more frequent spellings.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words share their first or their second half, so words meet
only in buckets of equal halves, which are dealt into blocks of bounded size.
Within a block, an index holds for each position and letter the set of words
that have it there, as bits.  A word is looked up by running through its
letters: one bit set follows the words that agree so far, others those with one
error, read at the same, the next or the previous position.  Each step handles
64 words at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.llm.words import small_batches, utf8
from harbourline.session import written

#: Letters of a word, and its occurrences, at least.
LEAST_LETTERS, LEAST_OCCURRENCES = 5, 3
#: How many times as frequent as a word its correct form must be.
LEAST_FACTOR = 2
#: Words of a block, on average and at most.
BLOCK_WORDS, LARGEST_BLOCK = 8_192, 16_384
#: Bits of intermediate sets that one lookup step holds.
STEP_WORDS = 1 << 20

#: A-Z fold to lower case; in UTF-8, U+00C0 to U+00FF are the byte C3 and one from 80 to BF.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def word_counts(documents: DataFrame) -> DataFrame:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF in all whole texts, with A-Z folded: word, n.

    A null text has none.  Each batch of texts sends a word once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in small_batches(batches):
            for text in utf8(batch.column("text")):
                counts.update(RUN.findall((text or b"").translate(LOWER)))
            if len(counts) > 200_000:
                yield counted(counts)
                counts.clear()
        yield counted(counts)

    def counted(counts: Counter) -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class LetterSets:
    """For each position and letter, the bit set of the words that have this letter there."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray, letters: int) -> None:
        """``codes`` has a row of letter numbers per word, 0 behind its end; ``letters`` is the highest number asked for."""
        self.words = -(-len(codes) // 64)
        self.sets = np.zeros((codes.shape[1] + 1, letters + 1, self.words * 8), np.uint8)
        for position, column in enumerate(codes.T):
            for letter in np.unique(column):
                self.sets[position, letter] = self.packed(column == letter)
        self.sets = self.sets.view(np.uint64)
        self.by_length = {int(n): self.packed(lengths == n).view(np.uint64) for n in np.unique(lengths)}

    def packed(self, mask: np.ndarray) -> np.ndarray:
        return np.packbits(np.pad(mask, (0, self.words * 64 - len(mask))), bitorder="little")

    def of_length(self, length: int) -> np.ndarray:
        return self.by_length.get(length, np.zeros(self.words, np.uint64))

    def near(self, queries: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) at one error, for queries of equal length and words of the given lengths."""
        size = queries.shape[1]
        same = np.full((len(queries), self.words), np.uint64(0xFFFFFFFFFFFFFFFF))
        replaced, longer, shorter = (np.zeros_like(same) for _ in range(3))
        for position, letters in enumerate(queries.T):
            here = self.sets[position, letters]
            # The word has one letter more than the query so far: both go on one position further.
            longer = (longer | same) & self.sets[position + 1, letters]
            # The word lacks one of the query's letters: this one, or it goes on one position before.
            shorter = same | (shorter & self.sets[position - 1, letters] if position else shorter)
            replaced = replaced & here | same & ~here
            same = same & here
        found = np.zeros_like(same)
        for length, hits in ((size - 1, shorter), (size, replaced), (size + 1, longer | same)):
            if length in lengths:
                found |= hits & self.of_length(length)
        return np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, bitorder="little"))


def letter_table(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' letters as small numbers, one row each, padded with 0; and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    table = np.zeros((len(words), lengths.max(initial=0)), np.int64)
    table[np.arange(table.shape[1]) < lengths[:, None]] = np.unique(points, return_inverse=True)[1] + 1
    return table, lengths


def near_in_block(block: pa.Table) -> pa.Table:
    """All near pairs between a block's asking and held words: word, near.

    ``base`` is the length of the shorter word of a pair, so words of that
    length meet those of the same and the next one.
    """
    asked, held = [], []
    for base in block["base"].unique().to_pylist():
        rows = block.filter(pa.compute.equal(block["base"], base))
        words = rows["word"].to_pylist()
        codes, lengths = letter_table(words)
        asks = np.array(rows["asks"].to_pylist())
        own = np.flatnonzero(~asks)
        index = LetterSets(codes[own], lengths[own], int(codes.max()))
        for size in (base, base + 1):
            chosen = np.flatnonzero(asks & (lengths == size))
            for part in np.array_split(chosen, 1 + len(chosen) * index.words // STEP_WORDS):
                if len(part) and len(own):
                    queries, found = index.near(codes[part][:, :size], (base, base + 1) if size == base else (base,))
                    asked += [words[i] for i in part[queries]]
                    held += [words[i] for i in own[found]]
    return pa.table({"word": pa.array(asked, pa.string()), "near": pa.array(held, pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of distinct words that differ by one letter: word, near.

    ``words`` has distinct words of at least two letters and is read more than
    once, so pass a written table.  However many words share a half, a block
    stays below a fixed size: full buckets are cut into parts that all meet.
    """
    size = F.length("word")
    keys = [
        F.struct(base.alias("base"), F.lit(side).alias("side"), half.alias("half"))
        for base in (size - 1, size)
        for side, half in (
            (0, F.substr("word", F.lit(1), F.floor(base / 2).cast("int"))),
            (1, F.substr("word", (size - F.ceil(base / 2) + 1).cast("int"), size)),
        )
    ]
    buckets = 1 + 4 * words.count() // BLOCK_WORDS
    keyed = words.select("word", F.explode(F.array(*keys)).alias("key"))
    dealt = keyed.select("word", "key.base", F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket"))
    parts = dealt.groupBy("bucket").agg(F.ceil(F.count("*") / LARGEST_BLOCK).cast("int").alias("parts"))
    own, every = F.pmod(F.xxhash64("word", F.lit(1)), "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = dealt.join(parts, "bucket")
    held = rows.select("bucket", "base", "word", F.lit(False).alias("asks"), own.alias("i"), every.alias("j"))
    asking = rows.select("bucket", "base", "word", F.lit(True).alias("asks"), every.alias("i"), own.alias("j"))
    return held.union(asking).groupBy("bucket", "i", "j").applyInArrow(near_in_block, "word string, near string").distinct()


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Each frequent word with its correct form: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word (the first in code-point order
    among equals) if that is at least LEAST_FACTOR times as frequent as the
    word, else null.  ``root`` is where following the forms ends; the word
    itself has no form then.  ``n_near`` counts near words.  Repeated rows
    count each time; without texts the result is empty.
    """
    spark = documents.sparkSession
    enough = (F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_OCCURRENCES)
    words = written(spark, word_counts(documents).where(enough), "words")
    # The least of (-n, word) is the most frequent near word.
    others = words.select(F.col("word").alias("near"), F.struct((-F.col("n")).alias("minus"), "word").alias("rank"))
    best = near_words(words).join(others, "near").groupBy("word").agg(F.count("*").alias("n_near"), F.min("rank").alias("best"))
    chosen = F.when(-F.col("best.minus") >= LEAST_FACTOR * F.col("n"), F.struct(F.col("best.word").alias("form"), (-F.col("best.minus")).alias("form_n")))
    formed = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), chosen.alias("chosen"))
    formed = written(spark, formed.select("word", "chosen.form", "n", "n_near", "chosen.form_n"), "forms")
    roots = followed(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def followed(steps: DataFrame) -> DataFrame:
    """Where each word of (word, root) ends up when its root is followed again and again.

    Each round doubles the steps taken.  Counts at least double with each step,
    so even the longest chain takes few rounds.
    """
    spark = steps.sparkSession
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(spark, steps.join(further, "root", "left"), "roots")
        if joined.where("next is not null").isEmpty():
            return joined.select("word", "root")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
