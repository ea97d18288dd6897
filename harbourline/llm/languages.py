"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word's bytes in both directions and gives every byte
position a distribution over the languages; a document's distribution pools
the log-probabilities of all its positions.  A word's positions depend on that
word alone, so each distinct word is run once per task however often it occurs.
Training is backpropagation through time in numpy on a bounded sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from harbourline.llm.samples import held_out, sample_rows
from harbourline.llm.words import Vocabulary, small_batches, utf8
from harbourline.tables import read_table

#: Label of a text without any letter.
UNDETERMINED = "und"
#: Bytes the network reads at once; longer words are read in pieces.
LONGEST = 24
TRAINING_DOCUMENTS = 4_000
TRAINING_WORDS = 60_000
HIDDEN, EMBEDDED = 16, 12

#: Upper case folds to lower case; ASCII bytes that are not letters separate words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
ASCII_LETTER = re.compile(rb"[A-Za-z]")


def letter_runs(text: bytes) -> list[bytes]:
    """The text's words: runs of letters (and non-ASCII bytes), in pieces of at most LONGEST bytes."""
    words = text.translate(FOLD).split()
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [w[i : i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "ignore")))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """Bidirectional GRU that labels every byte of equally long words."""

    def __init__(self, labels: list[str], hidden: int = HIDDEN, embedded: int = EMBEDDED, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.labels = labels
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"bytes": draw(256, embedded) * 16, "out": draw(2 * hidden, len(labels)), "bias": np.zeros(len(labels), np.float32)}
        for side in ("ahead", "back"):
            self.weights |= {f"{side}_in": draw(embedded, 3 * hidden), f"{side}_rec": draw(hidden, 3 * hidden), f"{side}_b": np.zeros(3 * hidden, np.float32)}

    def _run(self, side: str, codes: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, (steps, words, hidden); ``keep`` saves what backpropagation needs."""
        w = self.weights
        table = w["bytes"] @ w[f"{side}_in"] + w[f"{side}_b"]
        rec, size = w[f"{side}_rec"], w[f"{side}_rec"].shape[0]
        state = np.zeros((codes.shape[1], size), np.float32)
        states, saved = np.empty((*codes.shape, size), np.float32), []
        for t, step in enumerate(codes):
            given, carried = table[step], state @ rec
            gates = sigmoid(given[:, : 2 * size] + carried[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size :] + reset * carried[:, 2 * size :])
            if keep:
                saved.append((state, update, reset, new, carried[:, 2 * size :]))
            state = new + update * (state - new)
            states[t] = state
        return states, saved

    def log_probabilities(self, words: np.ndarray) -> np.ndarray:
        """Log-probability of each label at each position, (steps, words, labels)."""
        ahead, _ = self._run("ahead", words.T, False)
        back, _ = self._run("back", words.T[::-1], False)
        scores = np.concatenate((ahead, back[::-1]), 2) @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(2, keepdims=True))

    def gradients(self, words: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all positions and its gradients, by backpropagation through time."""
        w, codes = self.weights, words.T
        runs = {"ahead": self._run("ahead", codes, True), "back": self._run("back", codes[::-1], True)}
        size = w["ahead_rec"].shape[0]
        both = np.concatenate((runs["ahead"][0], runs["back"][0][::-1]), 2)
        scores = both @ w["out"] + w["bias"]
        scores -= scores.max(2, keepdims=True)
        chances = np.exp(scores)
        chances /= chances.sum(2, keepdims=True)
        rows = np.arange(len(targets))
        loss = -np.log(chances[:, rows, targets] + 1e-9).mean()
        error = chances
        error[:, rows, targets] -= 1
        error /= codes.size
        flat = error.reshape(-1, error.shape[2])
        grads = {"out": both.reshape(-1, 2 * size).T @ flat, "bias": flat.sum(0), "bytes": np.zeros_like(w["bytes"])}
        outer = error @ w["out"].T
        for side, order in (("ahead", 1), ("back", -1)):
            steps, above = codes[::order], (outer[:, :, :size] if order == 1 else outer[::-1, :, size:])
            rec, saved = w[f"{side}_rec"], runs[side][1]
            d_rec, d_table, later = np.zeros_like(rec), np.zeros((256, 3 * size), np.float32), np.zeros((len(words), size), np.float32)
            for t in range(len(steps) - 1, -1, -1):
                before, update, reset, new, carried = saved[t]
                d_state = above[t] + later
                d_new = d_state * (1 - update) * (1 - new * new)
                d_update = d_state * (before - new) * update * (1 - update)
                d_reset = d_new * carried * reset * (1 - reset)
                d_given = np.concatenate((d_update, d_reset, d_new), 1)
                d_carried = np.concatenate((d_update, d_reset, d_new * reset), 1)
                d_rec += before.T @ d_carried
                later = d_state * update + d_carried @ rec.T
                np.add.at(d_table, steps[t], d_given)
            grads |= {f"{side}_rec": d_rec, f"{side}_b": d_table.sum(0), f"{side}_in": w["bytes"].T @ d_table}
            grads["bytes"] += d_table @ w[f"{side}_in"].T
        return float(loss), grads

    def fit(self, samples: list[tuple[bytes, int, int]], steps: int = 500, batch: int = 384, rate: float = 0.01, seed: int = 7) -> float:
        """Train on (word, label number, count) samples with Adam; return the last loss.

        Labels are drawn equally often, so a frequent language does not drown
        a rare one.
        """
        rng = np.random.default_rng(seed)
        by_length: dict[int, list[tuple[bytes, int, int]]] = {}
        for sample in samples:
            by_length.setdefault(len(sample[0]), []).append(sample)
        totals = Counter()
        for _, label, count in samples:
            totals[label] += count
        groups = []
        for length, group in sorted(by_length.items()):
            odds = np.array([count / totals[label] for _, label, count in group])
            codes = np.frombuffer(b"".join(word for word, _, _ in group), np.uint8).reshape(-1, length)
            groups.append((odds.sum() * length, odds / odds.sum(), codes, np.array([label for _, label, _ in group])))
        share = np.array([g[0] for g in groups])
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        loss = 0.0
        for step in range(1, steps + 1):
            _, odds, codes, labels = groups[rng.choice(len(groups), p=share / share.sum())]
            rows = rng.choice(len(codes), batch, p=odds)
            loss, grads = self.gradients(codes[rows], labels[rows])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, grad in grads.items():
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.01 * (grad * grad - second[name])
                ahead = first[name] / (1 - 0.9**step)
                self.weights[name] -= (pace * ahead / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return loss

    def word_evidence(self, words: list[bytes]) -> np.ndarray:
        """Per word, the sum over its positions of each label's log-probability, then its length."""
        evidence = np.zeros((len(words), len(self.labels) + 1))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            for rows in np.array_split(found := np.flatnonzero(lengths == length), 1 + len(found) // 8192):
                codes = np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(-1, length)
                evidence[rows, :-1] = self.log_probabilities(codes).sum(0)
                evidence[rows, -1] = length
        return evidence


def train(documents: DataFrame, sample: int = TRAINING_DOCUMENTS, words: int = TRAINING_WORDS) -> ByteTagger | None:
    """Fit a tagger on ``text`` and ``lang`` of about ``sample`` documents.

    Only word counts leave the executors, ``words`` distinct words at most:
    each language's most frequent one, then its second, and so on, so that a
    rare language keeps its words.
    Rows with a null text or lang teach nothing; without any word the result
    is None.
    """
    known = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    chosen = sample_rows(known, "doc_id", sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts: Counter = Counter()
            for text, lang in zip(utf8(batch.column("text")), batch.column("lang").to_pylist(), strict=True):
                counts.update((lang, word) for word in letter_runs(text))
            rows = [(lang, word, n) for (lang, word), n in counts.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.int64())],
                names=["lang", "word", "n"],
            )

    counted = chosen.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    rows = counted.withColumn("place", place).orderBy("place", "lang").limit(words).collect()
    if not rows:
        return None
    labels = sorted({r.lang for r in rows})
    tagger = ByteTagger(labels)
    tagger.fit(sorted((bytes(r.word), labels.index(r.lang), r.n) for r in rows))
    return tagger


def identify(documents: DataFrame, tagger: ByteTagger | None, *keep: str) -> DataFrame:
    """Predict the language of every whole text: the columns in ``keep``, lang_pred, score.

    A null text, one without a letter, and any text without a trained model
    give ``und`` with score 0.  Repeated rows are judged one by one.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, evidence = Vocabulary(), np.zeros((0, 1))
        for batch in small_batches(batches):
            texts = utf8(batch.column("text"))
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            usable = [i for i, text in enumerate(texts) if tagger and text and has_letter(text)]
            numbers = [vocabulary.numbers(letter_runs(texts[i])) for i in usable]
            if fresh := vocabulary.take_fresh():
                new = tagger.word_evidence(fresh)
                evidence = np.concatenate((evidence, new)) if len(evidence) else new
            for i, words in zip(usable, numbers, strict=True):
                total = evidence[words].sum(0)
                pooled = total[:-1] / total[-1]
                chances = np.exp(pooled - pooled.max())
                langs[i], scores[i] = tagger.labels[int(chances.argmax())], chances.max() / chances.sum()
            if vocabulary.full():
                vocabulary, evidence = Vocabulary(), np.zeros((0, 1))
            kept = [batch.column(name) for name in keep]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(langs, pa.string()), pa.array(scores)], names=[*keep, "lang_pred", "score"])

    frame = documents.select(*dict.fromkeys([*keep, "text"]))
    result = StructType([*(frame.schema[name] for name in keep), StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return frame.mapInArrow(judge, result)


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    fold = held_out("doc_id", 4, 2)
    tagger = train(documents.where(~fold))
    return identify(documents, tagger, "doc_id").select("doc_id", fold.alias("held_out"), "lang_pred", "score")
