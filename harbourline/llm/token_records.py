"""Token ids in length-delimited binary records, with an offset index beside them.

Each record frames one document's ids, as little-endian unsigned numbers of 16
bits (32 if the vocabulary needs it): the payload's length (8 bytes), a checksum
of the length (4), the payload, a checksum of the payload (4).  The checksums
are CRC-32C, masked so that data which itself holds checksums stays well mixed;
record readers of common training frameworks read these files as they are.

The files hold the documents in ascending order of their ids.  The index is a
Parquet table with a row per record, so a training job can shuffle that small
table and read the records in its order.  Only files that the index names count:
a task that ran twice leaves a second file, which nothing refers to.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from harbourline.llm.byte_pairs import share_ranks
from harbourline.llm.words import small_batches, utf8
from harbourline.session import work_path
from harbourline.tables import read_table

#: Id that ends a document.
END = 1
#: Stands for a text's end; no UTF-8 text holds this byte.
STOP = b"\xff"
#: ASCII white space.
WHITE = np.frombuffer(b" \t\n\r\v\f", np.uint8)
#: Bytes around a payload: before it, and in all.
HEAD, FRAME = 12, 16
#: Bytes of neighbouring records that are read together.
SPAN = 8 << 20
#: Two-byte units of a payload whose checksums are first merged pairwise.
LANES = 64

INDEX = "part int, file string, doc_id long, offset long, size long, start long, n_tokens long"


def _advance_tables() -> np.ndarray:
    """How a CRC-32C register changes over 2, 4, 8 ... zero bytes, by each of its bytes: (steps, 4, 256)."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(0x82F63B78), one >> 1)
    table = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    for _ in range(2):
        table = one[table & 255] ^ table >> 8
    tables = [table]
    for _ in range(LANES.bit_length() - 1):
        tables.append(advance(tables[-1], tables[-1]))
    return np.array(tables)


def advance(table: np.ndarray, register: np.ndarray) -> np.ndarray:
    return table[0][register & 255] ^ table[1][register >> 8 & 255] ^ table[2][register >> 16 & 255] ^ table[3][register >> 24]


ADVANCE = _advance_tables()


def masked_checksums(units: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of consecutive payloads, given as 16-bit ``units`` and each payload's number of them.

    A checksum is linear in the data and ignores leading zeros.  So the
    payloads are padded in front to whole rows of LANES units, the units of all
    rows are merged pairwise, and only the rows of a payload follow one another.
    """
    rows = -(-counts // LANES)
    begins, ends = np.cumsum(counts) - counts, np.cumsum(rows) * LANES
    padded = np.zeros(rows.sum() * LANES, np.uint32)
    padded[np.arange(len(units)) + np.repeat(ends - counts - begins, counts)] = units
    filled = counts > 0
    padded[(ends - counts)[filled]] ^= np.uint32(0xFFFFFFFF)
    merged = padded.reshape(-1, LANES)
    for table in ADVANCE[:-1]:
        merged = advance(table, merged[:, ::2]) ^ merged[:, 1::2]
    merged = merged[:, 0]
    first = np.cumsum(rows) - rows
    register = np.zeros(len(counts), np.uint32)
    for step in range(rows.max(initial=0)):
        live = np.flatnonzero(rows > step)
        register[live] = advance(ADVANCE[-1], register[live]) ^ merged[first[live] + step]
    # The last unit still has to pass through the register.
    plain = np.where(filled, ~advance(ADVANCE[0], register), np.uint32(0))
    return (plain >> 15 | plain << 17) + np.uint32(0xA282EAD8)


def framed(payloads: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The payloads as records, one after another, and the length of each record."""
    lengths = np.fromiter(map(len, payloads), np.int64, len(payloads))
    heads = lengths.astype("<u8")
    head_sums = masked_checksums(heads.view("<u2"), np.full(len(payloads), 4))
    sums = masked_checksums(np.frombuffer(b"".join(payloads), "<u2"), lengths // 2)
    parts = zip(heads.tolist(), head_sums.tolist(), payloads, sums.tolist(), strict=True)
    return b"".join(h.to_bytes(8, "little") + c.to_bytes(4, "little") + p + s.to_bytes(4, "little") for h, c, p, s in parts), lengths + FRAME


def unframed(data: bytes, lengths: list[int]) -> list[bytes]:
    """The payloads of consecutive records; a wrong length or checksum raises an error."""
    payloads, place = [], 0
    for length in lengths:
        payloads.append(data[place + HEAD : place + length - 4])
        place += length
    if framed(payloads)[0] != data:
        raise ValueError("damaged record: its length or checksum is wrong")
    return payloads


def piece_cuts(tokenizer: Tokenizer) -> np.ndarray:
    """Between which two bytes a text may be cut without changing its ids, as a table of 256 times 256.

    These are white space, a text's end, and two ASCII characters that the
    tokenizer parts.  After an apostrophe nothing is cut: the letters that
    follow decide whether it belongs to them ('re, 'rx).
    """
    cuts = np.zeros((256, 256), bool)
    cuts[WHITE] = cuts[STOP[0]] = cuts[:, STOP[0]] = True
    parts = tokenizer.pre_tokenizer.pre_tokenize_str
    for first, second in product(range(33, 127), repeat=2):
        cuts[first, second] = first != ord("'") and len(parts(chr(first) + chr(second))) > 1
    return cuts


def plain_letters(tokenizer: Tokenizer) -> dict[str, str]:
    """Latin, Greek and Cyrillic letters that the tokenizer neither changes nor parts, each as its merges spell it."""
    normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    parts = tokenizer.pre_tokenizer.pre_tokenize_str
    letters = [letter for letter in map(chr, range(ord("a"), 0x530)) if letter.islower()]
    return {letter: parts(letter)[0][0] for letter in letters if normal(letter) == letter and len(parts(letter + "a")) == 1}


class PieceIds:
    """Ids of texts, of which each distinct piece is encoded once; special tokens' names are plain text.

    A piece is a word, a digit or a run of signs.  Of more pieces than
    ``remembered``, those seen first are kept, which are the frequent ones.
    """

    def __init__(self, content: bytes, remembered: int = 400_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has a core of its own
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.encode_special_tokens = True
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.width = array(self.code).itemsize
        self.known = {STOP: array(self.code, [END]).tobytes()}
        self.remembered = remembered
        self.cuts = piece_cuts(self.tokenizer).ravel()
        self.black = ~np.isin(np.arange(256), WHITE)
        # Words of plain letters need no normalising and no splitting, which take longer than the merges.
        self.merges = Tokenizer(self.tokenizer.model)
        spelled = plain_letters(self.tokenizer)
        self.letters, self.spelling = frozenset(spelled), str.maketrans(spelled)

    def learn(self, pieces: list[bytes]) -> None:
        words, others = {}, {}
        for piece in pieces:
            text = piece.decode()
            if self.letters.issuperset(text):
                words[piece] = text.translate(self.spelling)
            else:
                others[piece] = text
        for tokenizer, texts in ((self.merges, words), (self.tokenizer, others)):
            encoded = tokenizer.encode_batch_fast(list(texts.values()), add_special_tokens=False)
            self.known.update((piece, array(self.code, ids.ids).tobytes()) for piece, ids in zip(texts, encoded, strict=True))

    def look_up(self, pieces: list[bytes]) -> list[bytes]:
        if len(self.known) > self.remembered:
            for piece in list(self.known)[self.remembered // 2 :]:
                del self.known[piece]
        self.learn([piece for piece in pieces if piece not in self.known])
        return list(map(self.known.__getitem__, pieces))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text and the end id."""
        if not texts:
            return []
        # The tokenizer folds case as well; doing it first makes fewer pieces.
        letters = np.frombuffer(STOP.join([*texts, b""]).lower(), np.uint8)
        begins = np.ones(len(letters), bool)
        begins[1:] = self.cuts.take(letters[:-1].astype(np.uint16) << 8 | letters[1:])
        black = self.black.take(letters)
        letters, begins = letters[black], np.flatnonzero(begins[black])
        buffers = [None, pa.py_buffer(np.append(begins, len(letters))), pa.py_buffer(letters)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(begins), buffers).dictionary_encode()
        found = self.look_up(pieces.dictionary.to_pylist())
        # Each piece's ids are copied from where they stand in ``known`` to the piece's places in the texts.
        known, sizes = np.frombuffer(b"".join(found), self.code), np.fromiter(map(len, found), np.int64, len(found)) // self.width
        numbers = pieces.indices.to_numpy()
        counts = sizes[numbers]
        ends = np.cumsum(counts)
        ids = known[np.repeat((np.cumsum(sizes) - sizes)[numbers] - ends + counts, counts) + np.arange(ends[-1])].tobytes()
        stops = ends[numbers == numbers[-1]] * self.width  # the last piece is a text's end
        return [ids[begin:end] for begin, end in pairwise([0, *stops.tolist()])]


_loaded: dict[bytes, PieceIds] = {}


def piece_ids(content: bytes) -> PieceIds:
    """The encoder of a tokenizer file's content, kept by the Python worker for its next tasks."""
    key = sha256(content).digest()
    if key not in _loaded:
        _loaded[key] = PieceIds(content)
    return _loaded[key]


def store(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or address that Spark uses, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pa.fs.FileSystem.from_uri(path)


def write_records(documents: DataFrame, tokenizer: Broadcast, folder: str) -> DataFrame:
    """Encode every whole text, write the records below ``folder`` and return the index.

    ``tokenizer`` holds the content of a tokenizer file that drops white space,
    folds case and adds no tokens but special ones.
    A null text counts as empty and gives the end id alone.  Rows without an id
    come first; rows that share an id follow one another, by their texts.
    ``start`` counts the ids before a record.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = piece_ids(tokenizer.value)
        part, offset, start = TaskContext.get().partitionId(), 0, 0
        files, inside = store(folder)
        files.create_dir(f"{inside}/records", recursive=True)
        name = f"records/part-{part:05d}-{uuid.uuid4().hex}.tfrecord"
        with files.open_output_stream(f"{inside}/{name}") as file:
            for batch in small_batches(batches):
                payloads = ids.encode([text or b"" for text in utf8(batch.column("text"))])
                data, lengths = framed(payloads)
                file.write(data)
                tokens = (lengths - FRAME) // ids.width
                columns = [
                    pa.array([part] * len(payloads), pa.int32()),
                    pa.array([name] * len(payloads), pa.string()),
                    batch.column("doc_id"),
                    pa.array(offset + np.cumsum(lengths) - lengths),
                    pa.array(lengths),
                    pa.array(start + np.cumsum(tokens) - tokens),
                    pa.array(tokens),
                ]
                offset, start = offset + len(data), start + int(tokens.sum())
                yield pa.RecordBatch.from_arrays(columns, names=["part", "file", "doc_id", "offset", "size", "start", "n_tokens"])

    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    texts.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a folder's records; its starts count from the first record of all."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))  # a row per file
    before = F.sum("_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("_before"))
    return index.join(offsets, "part").withColumn("start", F.col("start") + F.col("_before")).drop("_before")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, checksums verified: doc_id, start, n_tokens, ids.

    ``ids`` is binary, of unsigned 32-bit numbers.  Any part of an index will do, in any order; records that lie side by side
    are read together.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, inside = store(folder)
        for batch in batches:
            rows = list(zip(*(batch.column(name).to_pylist() for name in ("file", "offset", "size", "doc_id", "start", "n_tokens")), strict=True))
            at = 0
            while at < len(rows):
                name, begin = rows[at][:2]
                end, last, lengths = begin, at, []
                while last < len(rows) and rows[last][:2] == (name, end) and end - begin < SPAN:
                    lengths.append(rows[last][2])
                    end, last = end + lengths[-1], last + 1
                with files.open_input_file(f"{inside}/{name}") as file:
                    payloads = unframed(file.read_at(end - begin, begin), lengths)
                ids = [np.frombuffer(p, f"<u{len(p) // row[5]}").astype("<u4").tobytes() for p, row in zip(payloads, rows[at:last], strict=True)]
                columns = [pa.array([row[i] for row in rows[at:last]], pa.int64()) for i in (3, 4, 5)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])
                at = last

    return index.select("file", "offset", "size", "doc_id", "start", "n_tokens").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def run_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as records and describe what the files hold."""
    target = work_path(spark, "token-records", fresh=True)
    index = write_records(read_table(spark, folder, "documents"), share_ranks(spark, "word_bpe_49k.json"), target)
    # The index is small against its records, so Spark would read it in few tasks: as many as there are files share the reading.
    spread = index.repartitionByRange(max(index.select("file").distinct().count(), 1), "part", "offset").sortWithinPartitions("part", "offset")
    records = read_records(spread, target)
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
