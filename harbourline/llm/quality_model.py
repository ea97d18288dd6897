"""A quality classifier over subword embeddings.

A document is the average of the learned vectors of its words, their character
n-grams and its word pairs, all hashed into one table, followed by a softmax.
Training is stochastic gradient descent in numpy on a bounded labelled sample.
Since everything before the softmax is linear, scoring adds up one number per
distinct word instead of whole vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.llm.samples import held_out, sample_rows
from harbourline.llm.words import Vocabulary, small_batches, utf8
from harbourline.tables import read_table

BUCKETS, DIMENSIONS = 1 << 16, 8
SIZES = (3, 4)
LABELLED_DOCUMENTS = 2_500
#: Bytes whose n-grams are hashed together.
PIECE = 1 << 18
#: What crc32 adds for each value of a byte.
CRC_TABLE = np.array([crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)


def word_features(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words and of all their character n-grams, their ends marked: (numbers of the words, buckets).

    The n-grams come a piece of the joined words at a time, so that memory
    does not follow the length of a word: a text without white space is one.
    """
    yield np.arange(len(words)), np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS
    marked = np.frombuffer(b"".join(b"<%b>" % word for word in words), np.uint8)
    ends = np.cumsum([len(word) + 2 for word in words])
    for start in range(0, len(marked), PIECE):
        piece = marked[start : start + PIECE + max(SIZES) - 1]
        places = np.arange(start, min(start + PIECE, len(marked)))
        owners = np.searchsorted(ends, places, "right")
        left = ends[owners] - places
        state = np.full(len(places), 0xFFFFFFFF, np.uint32)
        for n in range(1, max(SIZES) + 1):
            state = state[: max(len(piece) - n + 1, 0)]
            state = CRC_TABLE[(state ^ piece[n - 1 : n - 1 + len(state)]) & 0xFF] ^ (state >> 8)
            if n in SIZES:
                inside = left[: len(state)] >= n
                yield owners[: len(state)][inside], (~state[inside] % BUCKETS).astype(np.int64)


def pair_features(hashes: np.ndarray) -> np.ndarray:
    """Buckets of the adjacent word pairs; a word followed by itself has a bucket that all such pairs share."""
    mixed = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(0xD6E8FEB86659FD93)
    return np.where(hashes[:-1] == hashes[1:], 0, (mixed >> np.uint64(48)).astype(np.int64) % BUCKETS)


def lowered_hash(word: bytes) -> int:
    return crc32(word.lower()) + 1


def document_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct buckets and the share of each among its features."""
    words = text.split()
    vocabulary = Vocabulary()
    counts = np.bincount(vocabulary.numbers(words), minlength=0)
    total = np.zeros(BUCKETS)
    if words:
        for owners, buckets in word_features(list(vocabulary)):
            total += np.bincount(buckets, counts[owners], BUCKETS)
        np.add.at(total, pair_features(np.array([lowered_hash(word) for word in words], np.uint64)), 1)
    used = np.flatnonzero(total)
    return used.astype(np.int32), (total[used] / max(total.sum(), 1)).astype(np.float32)


class SubwordClassifier:
    """Averaged bucket vectors and a softmax over two classes."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
        self.output, self.bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 10, rate: float = 1.0, seed: int = 7) -> None:
        """Descend along one document at a time; both classes weigh the same.

        The vectors' step is limited so that a document of few distinct
        features does not overshoot.
        """
        rng = np.random.default_rng(seed)
        labels = np.array([label for _, _, label in rows])
        weight = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
        steps = epochs * len(rows)
        for step, i in enumerate(np.concatenate([rng.permutation(len(rows)) for _ in range(epochs)])):
            used, shares, label = rows[i]
            hidden = shares @ self.vectors[used]
            scores = hidden @ self.output + self.bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            error *= min(weight[label], 4) * rate * (1 - step / steps)
            pull = self.output @ error
            self.vectors[used] -= np.outer(shares * min(20, 0.5 / max(shares @ shares, 1e-9)), pull / max(np.linalg.norm(pull), 1))
            self.output -= np.outer(hidden / max(np.linalg.norm(hidden), 1), error) + 3e-4 * self.output
            self.bias -= 0.1 * error

    def slopes(self) -> tuple[np.ndarray, float]:
        """What each bucket adds to the difference of the two classes' scores, and the constant."""
        return self.vectors @ (self.output[:, 1] - self.output[:, 0]), float(self.bias[1] - self.bias[0])


def train(documents: DataFrame, labels: DataFrame, sample: int = LABELLED_DOCUMENTS) -> SubwordClassifier:
    """Fit on about ``sample`` documents with a non-null ``quality`` (1 good, 0 bad).

    An id labelled twice counts once, by its lower label.  Without labels the
    classifier gives every text 0.5.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = documents.select("doc_id", "text").join(sample_rows(known, "doc_id", sample), "doc_id").where("text is not null")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [document_features(text) for text in utf8(batch.column("text"))]
            features = [pa.array([f[k].tobytes() for f in found], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality").cast(pa.int64()), *features], names=["doc_id", "quality", "used", "shares"])

    rows = chosen.mapInArrow(work, "doc_id long, quality long, used binary, shares binary").collect()
    rows = sorted((r.doc_id, bytes(r.used), bytes(r.shares), r.quality) for r in rows)
    classifier = SubwordClassifier()
    classifier.fit([(np.frombuffer(used, np.int32), np.frombuffer(shares, np.float32), int(label > 0)) for _, used, shares, label in rows])
    return classifier


def score(documents: DataFrame, classifier: SubwordClassifier) -> DataFrame:
    """Probability that each whole text is good: doc_id, score.

    Null and empty texts get what the classifier gives a text without features.
    """
    slopes, constant = classifier.slopes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = lambda: (Vocabulary(), np.zeros((0, 2)), np.zeros(0, np.uint64))
        vocabulary, sums, hashes = start()
        for batch in small_batches(batches):
            numbers = [vocabulary.numbers((text or b"").split()) for text in utf8(batch.column("text"))]
            if fresh := vocabulary.take_fresh():
                own = np.zeros((len(fresh), 2))
                for owners, buckets in word_features(fresh):
                    if len(owners):  # in order, so a piece only touches its own words
                        low, high = owners[0], owners[-1] + 1
                        own[low:high, 0] += np.bincount(owners - low, slopes[buckets], high - low)
                        own[low:high, 1] += np.bincount(owners - low, minlength=high - low)
                sums = np.concatenate((sums, own))
                hashes = np.concatenate((hashes, np.fromiter(map(lowered_hash, fresh), np.uint64, len(fresh))))
            margins = []
            for words in numbers:
                total, count = sums[words].sum(0)
                if len(words) > 1:
                    total += slopes[pair_features(hashes[words])].sum()
                    count += len(words) - 1
                margins.append(constant + total / max(count, 1))
            scores = 0.5 + 0.5 * np.tanh(np.array(margins, float) / 2)
            if vocabulary.full():
                vocabulary, sums, hashes = start()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, score double")


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier that never saw the held-out third."""
    documents = read_table(spark, folder, "documents")
    fold = held_out("doc_id", 3, 1)
    classifier = train(documents, read_table(spark, folder, "labels").where(~fold))
    return score(documents, classifier).select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
