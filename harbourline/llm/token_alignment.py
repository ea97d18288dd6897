"""Alignment of two tokenizers over a corpus, with an inverted index of token pairs.

A text's tokens from both tokenizers are laid over its bytes; two tokens whose
bytes overlap are linked.  For every pair of linked ids the index keeps in which
documents it occurs: a compressed bitmap of the documents, and further bitmaps
(planes) with the binary digits of how often it is linked beyond once.  Counting
bits gives each pair's documents and links in the whole corpus; reading the
bitmaps backwards returns these scores to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from harbourline.llm.byte_pairs import byte_pairs, share_ranks
from harbourline.session import written
from harbourline.tables import read_table

#: Documents of a block at most: a bitmap has up to 64 words of 64 bits.
BLOCK = 64 * 64
#: Documents and characters that are aligned together, and links from which a block ends early.
PORTION, PORTION_CHARACTERS, BLOCK_LINKS = 512, 1 << 21, 1 << 23
#: Bitmap words that are unpacked at once.
UNPACKED = 1 << 18

BLOCKS = """block long,
documents array<struct<place:int,doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>,
postings array<struct<a:int,b:int,plane:int,bits:binary,held:long>>"""


class Aligner:
    """Lays the tokens of a byte-level BPE (``ranks``) and of a sentence-piece model over the same texts."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        self.first, self.second = byte_pairs(ranks).encoding, SentencePieceProcessor(model_proto=model)
        pieces = enumerate(map(self.second.id_to_piece, range(self.second.vocab_size())))
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.first_lengths = np.array([len(self.first.decode_single_token_bytes(i)) for i in range(self.first.n_vocab)])
        self.second_lengths = np.array([len(b) for b in self.second_bytes])
        ids = range(max(len(self.first_lengths), len(self.second_lengths)))
        #: Every id in decimal before each separator: within a group's side, between its sides, after it.
        self.written = [b"%d%c" % (i, mark) for i in ids for mark in b",|;"]

    def encode(self, text: str | None) -> tuple[int, list[int], list[int]]:
        """Bytes of a space and the text, and their ids; nothing unless the pieces spell the same bytes, as byte pairs always do."""
        whole = (" " + text).encode() if text else b""
        pieces = self.second.encode(text) if text else []
        if b"".join(map(self.second_bytes.__getitem__, pieces)) != whole:
            return 0, [], []
        return len(whole), self.first.encode_ordinary(whole.decode()) if text else [], pieces

    def align(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[str], np.ndarray]:
        """Counts (first tokens, second tokens, groups, links) and the digest of the groups by text; all links as pair numbers.

        The texts lie behind one another on one line of bytes.  A link ends
        wherever a token of either side ends, a group where two end together.
        """
        sizes, first, second = zip(*map(self.encode, texts), strict=True)
        n_first, n_second = (np.fromiter(map(len, side), np.int64, len(texts)) for side in (first, second))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in ((first, n_first), (second, n_second)))
        ends_here = np.zeros(sum(sizes) + 1, np.uint8)
        ends_here[np.cumsum(self.first_lengths[a])] = 1
        ends_here[np.cumsum(self.second_lengths[b])] |= 2
        places = np.flatnonzero(ends_here)
        a_ends, b_ends = (ends_here[places] & side > 0 for side in (1, 2))
        closed = np.concatenate(([0], np.cumsum(a_ends & b_ends)))
        links = a[np.cumsum(a_ends) - a_ends] * len(self.second_bytes) + b[np.cumsum(b_ends) - b_ends]
        last = np.searchsorted(places, np.cumsum(sizes), "right")
        n_links, n_groups = np.diff(last, prepend=0), np.diff(closed[last], prepend=0)

        # Tokens in the order of their groups, the first side before the second.
        of_a, of_b = closed[:-1][a_ends], closed[:-1][b_ends]
        many_a, many_b = (np.bincount(side, minlength=closed[-1]) for side in (of_a, of_b))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + (np.cumsum(many_b) - many_b)[of_a]] = a * 3 + (np.diff(of_a, append=-1) != 0)
        order[np.arange(len(b)) + np.cumsum(many_a)[of_b]] = b * 3 + 2 * (np.diff(of_b, append=-1) != 0)
        cuts = np.cumsum(n_first + n_second)
        digests = []
        for start, end in zip([0, *cuts.tolist()], cuts.tolist(), strict=False):
            groups = b"".join(map(self.written.__getitem__, order[start:end].tolist()))
            digests.append(sha256(groups[:-1]).hexdigest() if groups else "")
        return [n_first, n_second, n_groups, n_links], digests, links


def spread(starts: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Places ``start``, ``start + 1`` ... of each row, ``many`` of them."""
    return np.repeat(starts - np.cumsum(many) + many, many) + np.arange(many.sum())


def bitmaps(pairs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Compressed bitmaps of the places of each pair, from rows sorted by pair and place: pairs, bitmaps, bits set.

    A bitmap is a word that marks which of its 64 words hold any bit, then
    those words.
    """
    one = np.uint64(1)
    cells = pairs * 64 + places // 64
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    words = np.bitwise_or.reduceat(one << (places % 64).astype(np.uint64), starts)
    owners, marks = pairs[starts], one << (cells[starts] % 64).astype(np.uint64)
    firsts = np.flatnonzero(np.diff(owners, prepend=-1))
    many = np.diff(firsts, append=len(owners))
    data = np.zeros(len(words) + len(firsts), np.uint64)
    heads = firsts + np.arange(len(firsts))
    data[heads] = np.bitwise_or.reduceat(marks, firsts)
    data[spread(heads + 1, many)] = words
    ends = np.append(heads, len(data)).astype(np.int32) * 8
    packed = pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return owners[firsts], packed, np.add.reduceat(np.bitwise_count(words).astype(np.int64), firsts)


def set_bits(packed: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bits of many bitmaps, some at a time: (number of the bitmap, place)."""
    lengths = pa.compute.binary_length(packed).to_numpy(zero_copy_only=False) // 8
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint64)
    heads = np.cumsum(lengths) - lengths
    owners, cells = np.nonzero(np.unpackbits(data[heads].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    words = np.delete(data, heads)
    for start in range(0, len(words), UNPACKED):
        chunk = words[start : start + UNPACKED]
        rows, bits = np.nonzero(np.unpackbits(chunk.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield owners[start + rows], cells[start + rows] * 64 + bits


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str | None]]]:
    """doc_id and text, in portions of bounded size (a longer text is one of its own)."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= PORTION_CHARACTERS or len(texts) == PORTION:
                yield ids, texts
                ids, texts, size = [], [], 0
    if texts:
        yield ids, texts


class Block:
    """Documents that are indexed together."""

    def __init__(self, aligner: Aligner) -> None:
        self.aligner, self.documents, self.cells, self.links = aligner, [], [], 0

    def add(self, ids: list[int | None], texts: list[str | None]) -> None:
        counts, digests, links = self.aligner.align(texts)
        places = np.arange(len(self.documents), len(self.documents) + len(ids))
        self.documents += zip(places.tolist(), ids, *(c.tolist() for c in counts), digests, strict=True)
        self.cells.append(links * BLOCK + np.repeat(places, counts[-1]))
        self.links += len(links)

    def full(self) -> bool:
        return len(self.documents) + PORTION > BLOCK or self.links >= BLOCK_LINKS

    def postings(self) -> Iterator[tuple[int, np.ndarray, pa.Array, np.ndarray]]:
        """Bitmaps of the documents that hold each pair (plane 0), and of the binary digits of its further links."""
        cells, times = np.unique(np.concatenate(self.cells), return_counts=True)
        pairs, places, further = cells // BLOCK, cells % BLOCK, times - 1
        for plane in range(1 + int(further.max(initial=-1)).bit_length() if len(cells) else 0):
            has = np.flatnonzero(further >> (plane - 1) & 1) if plane else slice(None)
            yield plane, *bitmaps(pairs[has], places[has])

    def row(self, number: int) -> pa.RecordBatch:
        posting = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("bits", pa.binary()), ("held", pa.int64())])
        postings = [pa.array([], posting)]
        for plane, pairs, packed, held in self.postings():
            ids = (part.astype(np.int32) for part in np.divmod(pairs, len(self.aligner.second_bytes)))
            columns = [*map(pa.array, ids), pa.array(np.full(len(pairs), plane, np.int32)), packed, pa.array(held)]
            postings.append(pa.StructArray.from_arrays(columns, fields=list(posting)))
        types = [pa.int32(), *[pa.int64()] * 5, pa.string()]
        names = ["place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
        documents = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*self.documents, strict=True), types, strict=True)], names=names)
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), whole(documents), whole(pa.concat_arrays(postings))], names=["block", "documents", "postings"])


def build_index(documents: DataFrame, ranks: Broadcast, model: Broadcast) -> DataFrame:
    """Align every whole text and index the linked pairs, in blocks of documents: block, documents, postings.

    Texts that are null, empty, or that a tokenizer doesn't reproduce have no
    tokens.  Each row is a document of its own, whatever its id.  Tasks that run
    again may deal documents otherwise, so write the result before using it.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks.value, model.value)
        block, number = Block(aligner), TaskContext.get().partitionId() << 32
        for ids, texts in portions(batches):
            block.add(ids, texts)
            if block.full():
                yield block.row(number)
                block, number = Block(aligner), number + 1
        if block.documents:
            yield block.row(number)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, BLOCKS)


def pair_counts(index: DataFrame) -> DataFrame:
    """How many documents hold each linked pair of ids, and how many links they have: a, b, documents, links."""
    weight = F.when(F.col("plane") == 0, 1).otherwise(F.pow(F.lit(2), F.col("plane") - 1)).cast("long")
    held = F.when(F.col("plane") == 0, F.col("held")).otherwise(0)
    return index.select(F.inline("postings")).groupBy("a", "b").agg(F.sum(held).alias("documents"), F.sum(F.col("held") * weight).alias("links"))


def document_scores(index: DataFrame) -> DataFrame:
    """Each document's alignment, and how common its links are: the columns of ``documents``, n_best, count_sum.

    A pair's count is the number of documents that hold it.  ``count_sum`` adds
    up the counts of a document's links; ``n_best`` counts those whose pair is the
    commonest of its first id.
    """
    counts = pair_counts(index).select("a", "b", "documents", (F.col("documents") == F.max("documents").over(Window.partitionBy("a"))).alias("best"))
    scored = index.select("block", F.inline("postings")).join(counts, ["a", "b"]).select("block", "plane", "bits", "documents", "best")

    def give_back(postings: pa.Table) -> pa.Table:
        sums, best = np.zeros(BLOCK), np.zeros(BLOCK)
        weights = 2.0 ** np.maximum(postings["plane"].to_numpy() - 1, 0)
        counts, commonest = postings["documents"].to_numpy() * weights, np.array(postings["best"].to_pylist()) * weights
        for rows, places in set_bits(postings["bits"].combine_chunks()):
            sums += np.bincount(places, counts[rows], BLOCK)
            best += np.bincount(places, commonest[rows], BLOCK)
        places = np.flatnonzero(sums)
        whole = lambda values: pa.array(values[places].astype(np.int64))
        return pa.table({"block": pa.array(np.full(len(places), postings["block"][0].as_py())), "place": pa.array(places.astype(np.int32)), "n_best": whole(best), "count_sum": whole(sums)})

    scores = scored.groupBy("block").applyInArrow(give_back, "block long, place int, n_best long, count_sum long")
    joined = index.select("block", F.inline("documents")).join(scores, ["block", "place"], "left")
    return joined.drop("block", "place").fillna(0, ["n_best", "count_sum"])


def run_aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and the sentence-piece tokens of all documents."""
    documents = read_table(spark, folder, "documents")
    index = written(spark, build_index(documents, share_ranks(spark, "byte_bpe_50k.tiktoken"), share_ranks(spark, "piece_bpe_32k.model")), "pair-index")
    return document_scores(index).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
