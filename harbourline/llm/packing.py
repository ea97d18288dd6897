"""Packing tokenised documents into fixed-length training sequences.

Pieces of equal length are interchangeable, so the packing is decided on their
counts by length: at most one number per length, whatever the corpus size.
Dominance reduction first fixes small sets that some best packing must
contain, largest pieces first; best fit packs the rest.  Spark then numbers the
pieces of each length and joins them to their places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.llm.byte_pairs import byte_pairs, share_ranks
from harbourline.llm.samples import number_within
from harbourline.session import written
from harbourline.tables import read_table

CAPACITY = 2048
#: Id that ends a document.
END = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(documents: DataFrame, ranks: Broadcast, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise every whole text, end it with END and cut it: doc_id, piece, start, length, ids_crc32.

    Only texts over ``capacity`` tokens are cut; all their pieces but the
    first are full.  A null text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks.value)
        end = END.to_bytes(4, "little")
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = coder.ids(text or "") + end
                total = len(ids) // 4
                first = total % capacity or capacity
                starts = [0, *range(first, total, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


@dataclass
class Pattern:
    """``times`` sequences that each hold the same lengths."""

    lengths: list[int]
    times: int


class Stock:
    """Counts of pieces by length, with the lengths that are left in order."""

    def __init__(self, counts: dict[int, int]) -> None:
        self.counts = {length: n for length, n in counts.items() if n > 0}
        self.lengths = sorted(self.counts)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length]
            self.lengths.remove(length)

    def largest(self, room: int, used: tuple[int, ...] = ()) -> int:
        """The largest length that fits ``room`` besides the pieces in ``used``; 0 if none does."""
        for i in range(bisect_right(self.lengths, room) - 1, -1, -1):
            if self.counts[self.lengths[i]] > used.count(self.lengths[i]):
                return self.lengths[i]
        return 0

    def smallest(self, n: int, used: tuple[int, ...]) -> list[int]:
        """The ``n`` smallest pieces besides those in ``used``."""
        found: list[int] = []
        for length in self.lengths:
            found += [length] * min(n - len(found), self.counts[length] - used.count(length))
            if len(found) == n:
                break
        return found


def dominating(stock: Stock, length: int, capacity: int) -> list[int] | None:
    """Pieces that some best packing puts with one of ``length``, or None if none provably dominate.

    Whatever else shares its sequence in a best packing can be exchanged for
    them without opening another sequence.
    """
    room, own = capacity - length, (length,)
    one = stock.largest(room, own)
    if not one:
        return []
    if one == room:
        return [one]
    least = stock.smallest(3, own)
    if len(least) < 2 or sum(least[:2]) > room:
        return [one]
    if len(least) == 3 and sum(least) <= room:
        return None
    # At most two pieces fit.  The pair (one, two) dominates if no pair has a smaller part over `two`.
    two = stock.largest(room - one, (length, one))
    half = stock.largest(room // 2, own)
    partner = stock.largest(room - half, (length, half))
    best_small = min(half, partner)
    if two and two >= best_small:
        return [one, two]
    widest = max((a + stock.largest(room - a, (length, a)) for a in stock.lengths if a <= room // 2 and stock.largest(room - a, (length, a))), default=0)
    return [one] if one >= widest else None


def reduce_by_dominance(stock: Stock, capacity: int) -> list[Pattern]:
    """Fix dominating sets, from the largest pieces down, until a pass finds none."""
    fixed: list[Pattern] = []
    found = True
    while found:
        found = False
        for length in stock.lengths[::-1]:
            while length in stock.counts and (others := dominating(stock, length, capacity)) is not None:
                lengths = [length, *others]
                times = min(stock.counts[x] // lengths.count(x) for x in lengths)
                for x in lengths:
                    stock.take(x, times)
                fixed.append(Pattern(lengths, times))
                found = True
    return fixed


def best_fit(stock: Stock, capacity: int) -> list[Pattern]:
    """Place the pieces, largest first, where they leave the least room; like sequences move together."""
    rooms: dict[int, list[Pattern]] = {}
    order: list[int] = []

    def keep(room: int, pattern: Pattern) -> None:
        if room not in rooms:
            rooms[room] = []
            insort(order, room)
        rooms[room].append(pattern)

    for length in stock.lengths[::-1]:
        left = stock.counts[length]
        while left:
            at = bisect_left(order, length)
            if at == len(order):
                each = capacity // length
                full, rest = divmod(left, each)
                if full:
                    keep(capacity - each * length, Pattern([length] * each, full))
                if rest:
                    keep(capacity - rest * length, Pattern([length] * rest, 1))
                break
            room = order[at]
            pattern = rooms[room].pop()
            if not rooms[room]:
                del rooms[room], order[at]
            each = min(room // length, left)
            times = min(pattern.times, left // each)
            if times < pattern.times:
                keep(room, Pattern(pattern.lengths, pattern.times - times))
            keep(room - each * length, Pattern([*pattern.lengths, *[length] * each], times))
            left -= each * times
    return [pattern for same in rooms.values() for pattern in same]


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """The sequences for so many pieces of each length."""
    stock = Stock(counts)
    return reduce_by_dominance(stock, capacity) + best_fit(stock, capacity)


def places(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: length, first and last number, sequence, pieces in each sequence, offset."""
    rows, used, sequence = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length in sorted(set(pattern.lengths), reverse=True):
            each = pattern.lengths.count(length)
            first = used.get(length, 0)
            used[length] = first + each * pattern.times
            rows.append((length, first, used[length] - 1, sequence, each, offset))
            offset += each * length
        sequence += pattern.times
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence_id and an offset; the sequences hold at most ``capacity`` tokens.

    ``pieces`` has doc_id, piece and length and is read more than once, so
    pass a written table.  Equal rows get places of their own.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    schema = "_length long, first long, last long, sequence long, each long, base long"
    where = spark.createDataFrame(places(plan(counts, capacity)), schema)
    numbered = number_within(pieces, "length", ["doc_id", "piece"], "_number")
    step = F.col("_number") - F.col("first")
    return (
        numbered.join(where, (F.col("length") == F.col("_length")) & F.col("_number").between(F.col("first"), F.col("last")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(step / F.col("each")).cast("long"))
        .withColumn("offset", F.col("base") + step % F.col("each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(documents: DataFrame, ranks: Broadcast, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack whole documents."""
    pieces = written(documents.sparkSession, cut_documents(documents, ranks, capacity), "pieces")
    return pack(pieces, capacity)


def run_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), share_ranks(spark, "byte_bpe_50k.tiktoken"))
