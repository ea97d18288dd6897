"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel pieces.

Tokens never cross the boundaries that the split pattern sets, so a text can
be encoded in pieces that begin at such boundaries.  A long text is divided
into overlapping chunks; each overlap is pre-tokenised from several starts, and
the chunks are stitched at the first boundary where all of these agree, since
from there on the split no longer depends on what came before.  The resulting
pieces are spread over the cluster, encoded, and put together again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.tables import read_table

#: How text is split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
#: A space before white space or the end of the text: there a word does not start at its space.
LOOSE_SPACE = regex.compile(r" (?:\s|$)")
#: Characters of a chunk, and how far beyond its end its neighbour may be stitched.
CHUNK, OVERLAP = 1 << 16, 1 << 10


class BytePairs:
    """Encoder and decoder for the content of a ranks file; each distinct word is merged once.

    ``remembered`` bounds the words kept.
    """

    def __init__(self, content: bytes, remembered: int = 150_000) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.words: dict[str, bytes] = _Remembered(self.encoding)
        self.remembered = remembered

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers; special tokens are ordinary text."""
        if len(self.words) > self.remembered:
            self.words.clear()
        if LOOSE_SPACE.search(text):
            return array("I", self.encoding.encode_ordinary(text)).tobytes()
        first, space, rest = text.partition(" ")
        head = array("I", self.encoding.encode_ordinary(first)).tobytes()
        return head + b"".join(map(self.words.__getitem__, rest.split(" "))) if space else head

    def decode(self, ids: bytes) -> bytes:
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


class _Remembered(dict):
    def __init__(self, encoding: tiktoken.Encoding) -> None:
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("I", self.encoding.encode_ordinary(" " + word)).tobytes()
        return ids


_loaded: dict[bytes, BytePairs] = {}


def byte_pairs(content: bytes) -> BytePairs:
    """The encoder of a ranks file's content, kept by the Python worker for its next tasks."""
    key = hashlib.sha256(content).digest()
    if key not in _loaded:
        _loaded[key] = BytePairs(content)
    return _loaded[key]


def share_ranks(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """Send a ranks file (about 1 MB) to the executors, which need not see its folder.

    ``folder`` defaults to the one that TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def resynchronised(text: str, at: int, overlap: int) -> int | None:
    """The first pre-token boundary after ``at`` that holds whatever stands before, and after a visible character.

    The split from every start between ``at`` and the end of the pre-token
    found there is followed until all meet; the true split passes one of these
    starts.  White space is split by what follows it, so no cut is made after
    it.  None: there is no such boundary within ``overlap`` characters.
    """
    stop = min(len(text), at + overlap)
    starts = set(range(at, min(SPLIT.match(text, at).end(), stop) + 1))
    while len(starts) > 1 or text[min(starts) - 1].isspace():
        first = min(starts)
        if first >= stop:
            return None
        starts.remove(first)
        starts.add(SPLIT.match(text, first).end())
    return starts.pop()


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """The text cut into pieces of about ``chunk`` characters that can be encoded on their own.

    A chunk whose overlap does not resynchronise stays joined to the one before.
    """
    cuts = [0]
    for at in range(chunk, len(text), chunk):
        cut = resynchronised(text, at, overlap)
        if cut is not None and cuts[-1] < cut < len(text):
            cuts.append(cut)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def summary(coder: BytePairs, ids: bytes) -> tuple[int, str, str]:
    """Count of the ids, and digests of their decimal list and of the bytes they decode to."""
    decimals = ",".join(map(str, np.frombuffer(ids, "<u4").tolist()))
    return len(ids) // 4, hashlib.sha256(decimals.encode()).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()


def summarised(doc_ids: pa.Array, rows: list[tuple[int, str, str]]) -> pa.RecordBatch:
    counts, ids, decoded = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
        names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    )


def encode_long(documents: DataFrame, ranks: Broadcast, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Encode texts piece by piece: doc_id, copies, and ids as one binary per distinct document.

    ``copies`` counts equal rows, which are encoded once.
    """

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, copies, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "copies", "text")), strict=True):
                parts = pieces(text, chunk, overlap)
                digest = hashlib.sha256(text.encode()).digest()
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": [doc_id] * len(parts), "digest": [digest] * len(parts), "copies": [copies] * len(parts), "piece": range(len(parts)), "text": parts},
                    pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("copies", pa.int64()), ("piece", pa.int64()), ("text", pa.string())]),
                )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks.value)
        for batch in batches:
            ids = [coder.ids(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "digest", "copies", "piece")), pa.array(ids, pa.binary())], names=["doc_id", "digest", "copies", "piece", "ids"])

    key = "doc_id long, digest binary, copies long, piece long"
    distinct = documents.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    spread = distinct.mapInArrow(divide, f"{key}, text string").repartition("doc_id", "digest", "piece")
    encoded = spread.mapInArrow(encode, f"{key}, ids binary")
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("piece", "ids"))), lambda part: part["ids"])
    return encoded.groupBy("doc_id", "digest", "copies").agg(ordered.alias("ids")).drop("digest")


def encode_documents(documents: DataFrame, ranks: Broadcast, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Encode and decode every whole text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    A null text counts as empty.  Repeated rows give a row each.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > chunk

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks.value)
        for batch in batches:
            yield summarised(batch.column("doc_id"), [summary(coder, coder.ids(text)) for text in batch.column("text").to_pylist()])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks.value)
        for batch in batches:
            yield summarised(batch.column("doc_id"), [summary(coder, b"".join(ids)) for ids in batch.column("ids").to_pylist()])

    long = encode_long(texts.where(is_long), ranks, chunk, overlap)
    repeated = long.select("doc_id", "ids", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
    return texts.where(~is_long).mapInArrow(whole, RESULT).union(repeated.mapInArrow(joined, RESULT))


def run_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the multilingual ranks and decode them again."""
    return encode_documents(read_table(spark, folder, "documents"), share_ranks(spark, "byte_bpe_multi_50k.tiktoken"))
