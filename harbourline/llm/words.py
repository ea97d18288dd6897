"""Words of a text as numbers, so that per-word work is done once per distinct word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts that a task holds as Python objects at once.
TEXTS_AT_ONCE = 1_000


class Vocabulary(dict):
    """Numbers words in order of first appearance; ``fresh`` lists those not yet worked on.

    ``limit`` bounds the memory: a caller that finds more words than that
    after a batch starts over with an empty vocabulary.
    """

    def __init__(self, limit: int = 200_000) -> None:
        super().__init__()
        self.limit = limit
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def take_fresh(self) -> list[bytes]:
        fresh, self.fresh = self.fresh, []
        return fresh

    def full(self) -> bool:
        return len(self) > self.limit


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that memory does not follow Spark's batch size."""
    for batch in batches:
        for start in range(0, max(batch.num_rows, 1), rows):
            yield batch.slice(start, rows)


def utf8(column) -> list[bytes | None]:
    """An Arrow string column as bytes; splitting bytes cuts at ASCII white space only."""
    return column.cast("large_binary").to_pylist()
