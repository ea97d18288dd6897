"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

The overlap counts are a product of the sparse document by n-gram matrix with
its transpose.  Most of that matrix cannot matter, so it is cut down first:

1. A document can only link if enough of its n-grams occur elsewhere.  A prefix
   of each set, in hash order, bounds that from below.
2. Among the documents left, n-grams are ordered from rare to frequent.  Two
   linked documents share one of the first few, so documents connected by these
   form neighbourhoods, and links never leave one.
3. In each neighbourhood, one hub is compared with all members.  Members close
   to the hub are linked through it; only the others need the product, which
   runs in blocks of bounded size.

All bounds follow from the set sizes and the least similarity: no link is lost.
Equal sets are compared once.  Sets and n-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.llm.components import connected_components
from harbourline.llm.words import utf8
from harbourline.session import written
from harbourline.tables import read_table

WORDS, PERCENT = 5, 75
#: Documents whose prefixes one block of the first step holds, on average.
DOCUMENTS_PER_BUCKET = 5_000
#: The prefixes of the first step are longer than needed by this part of the set, and must share as much.
SPARE_PART = 5
#: Candidates up to this number are sent to all tasks (16 MB); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Most documents, and most n-grams, of either side of a block of the product.
BLOCK_DOCUMENTS, BLOCK_GRAMS = 1_024, 2_000_000
#: Owner of an n-gram that its batch has counted already.
NOBODY = (1 << 32) - 1
#: Bytes of text hashed together.
CHUNK = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_random = np.random.default_rng(20).integers(1, 1 << 63, 256 + 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE, PLACE = _random[:256], _random[256:]
BASE = PLACE[-1]


def mix(numbers: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xA0761D6478BD642F)):
        numbers = (numbers ^ (numbers >> np.uint64(shift))) * np.uint64(factor)
    return numbers ^ (numbers >> np.uint64(32))


def powers(places: np.ndarray) -> np.ndarray:
    """BASE to the power of each place, by tables of 2^16 entries."""
    low = _powers_of(BASE)
    result = low[places & 0xFFFF]
    if len(places) and places.max() > 0xFFFF:
        result *= _powers_of(low[-1] * BASE)[places >> 16]
    return result


_tables: dict[int, np.ndarray] = {}


def _powers_of(base: np.uint64) -> np.ndarray:
    if int(base) not in _tables:
        table = np.full(1 << 16, base, np.uint64)
        table[0] = 1
        _tables[int(base)] = np.multiply.accumulate(table)
    return _tables[int(base)]


def gram_sets(texts: list[bytes | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams as sorted 64-bit hashes.

    Words are split at ASCII white space, A-Z folded.  A shorter text is one
    n-gram; a text without words, or null, has none.
    """
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append(text or b"")
        size += len(group[-1])
        if size >= CHUNK:
            yield from _gram_sets(group, words)
            group, size = [], 0
    yield from _gram_sets(group, words)


def _gram_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    data = LOWER[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = BYTE[data[inside[1:-1]]] * powers(places)
    hashed = mix(np.add.reduceat(letters, first) + lengths.astype(np.uint64)) if len(first) else np.zeros(0, np.uint64)
    windows = np.zeros(max(len(hashed) - words + 1, 0), np.uint64)
    for k in range(words):
        windows += hashed[k : k + len(windows)] * PLACE[k]
    windows = mix(windows)
    ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    begin = 0
    for end in ends.tolist():
        if end - begin >= words:
            yield np.unique(windows[begin : end - words + 1])
        elif end > begin:
            own = np.append(hashed[begin:end] * PLACE[: end - begin], PLACE[words + end - begin])
            yield mix(own.sum(keepdims=True, dtype=np.uint64))
        else:
            yield np.zeros(0, np.uint64)
        begin = end


def set_key(grams: np.ndarray) -> int:
    """One signed 64-bit number for a set."""
    return int(mix(mix(grams + PLACE[0]).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def least_shared(size, percent: int = PERCENT):
    """How many of its ``size`` n-grams a document must share with one that it links to."""
    return -(-size * percent // 100)


def spare(size):
    """By how much the first step lengthens the prefixes, which is also how many shared n-grams it asks for."""
    return np.maximum(1, size // SPARE_PART)


def row_key() -> Column:
    """Tells rows apart by id and text, as ids can be null or repeated."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def describe(documents: DataFrame) -> DataFrame:
    """doc_id, row key, key of the n-gram set, and its size, for every document; without n-grams the set's key is the id's own."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(set_key(grams), len(grams)) for grams in gram_sets(utf8(batch.column("text")))]
            keys, sizes = zip(*found, strict=True) if found else ([], [])
            columns = [batch.column("doc_id"), batch.column("row"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "key", "size"])

    described = documents.select(F.col("doc_id").cast("long"), row_key().alias("row"), "text").mapInArrow(work, "doc_id long, row long, key long, size long")
    return described.withColumn("key", F.when(F.col("size") > 0, F.col("key")).otherwise(F.xxhash64("doc_id")))


def shared_counts(documents: DataFrame, buckets: int) -> DataFrame:
    """For each set, how many n-grams of its lengthened prefix other documents' prefixes hold: key, shared.

    Postings travel in blocks, one for each Arrow batch and range of hashes,
    and the counts travel back to their batch in blocks too, so neither step
    makes a row per document and range.  An n-gram that a batch holds several
    times is counted there and sent once: a frequent one costs one posting a
    batch.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            prefixes: dict[int, np.ndarray] = {}
            for grams in gram_sets(utf8(batch.column("text"))):
                if size := len(grams):
                    prefixes[set_key(grams)] = grams[: size - least_shared(size) + spare(size)]
            if not prefixes:
                continue
            source = (TaskContext.get().partitionId() << 32) + number
            keys = np.fromiter(prefixes, np.int64, len(prefixes))
            grams = np.concatenate(list(prefixes.values()))
            owners = np.repeat(np.arange(len(keys), dtype=np.uint32), [len(p) for p in prefixes.values()])
            order = np.argsort(grams, kind="stable")
            grams, owners = grams[order], owners[order]
            new = np.concatenate(([True], grams[1:] != grams[:-1]))
            again = ~new | np.concatenate((~new[1:], [False]))
            counted = np.bincount(owners[again], minlength=len(keys)).astype(np.uint32)
            # The batch has counted its repeated n-grams itself: they are sent without an owner.
            grams, owners = grams[new], np.where(again, np.uint32(NOBODY), owners)[new]
            cuts = np.searchsorted(grams, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64))
            parts = enumerate(zip(np.split(grams, cuts), np.split(owners, cuts), strict=True))
            rows = [(bucket, source, g.tobytes(), o.tobytes(), None, None) for bucket, (g, o) in parts if len(g)]
            rows.append((source % buckets, source, None, None, keys.tobytes(), counted.tobytes()))
            types = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "source", "grams", "owners", "keys", "counted"])

    def count(table: pa.Table) -> pa.Table:
        """For each block of one bucket, the owners of n-grams that other batches hold too, once per n-gram."""
        given = table.filter(table["keys"].is_valid()).select(["source", "owners", "keys", "counted"])
        posted = table.filter(table["grams"].is_valid())
        blocks = [np.frombuffer(g, np.uint64) for g in posted["grams"].to_pylist()]
        if not blocks:
            return given
        grams = np.concatenate(blocks)
        order = np.argsort(grams, kind="stable")
        same = grams[order[1:]] == grams[order[:-1]]
        shared = np.zeros(len(grams), bool)
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        found = []
        for own, hit in zip(posted["owners"].to_pylist(), np.split(shared, np.cumsum([len(b) for b in blocks])[:-1]), strict=True):
            owners = np.frombuffer(own, np.uint32)[hit]
            found.append(owners[owners != NOBODY].tobytes())
        nothing = pa.nulls(len(found), pa.binary())
        answers = pa.table({"source": posted["source"], "owners": pa.array(found, pa.binary()), "keys": nothing, "counted": nothing})
        return pa.concat_tables([answers, given])

    def total(table: pa.Table) -> pa.Table:
        """Add up the counts of one batch."""
        keys, counted = (np.frombuffer(table[c].drop_null()[0].as_py(), t) for c, t in (("keys", np.int64), ("counted", np.uint32)))
        counts = counted.astype(np.int64)
        for owners in table["owners"].drop_null().to_pylist():
            counts += np.bincount(np.frombuffer(owners, np.uint32), minlength=len(keys))
        found = np.flatnonzero(counts)
        return pa.table({"key": keys[found], "shared": counts[found]})

    texts = documents.select("text").where("text is not null")
    postings = texts.mapInArrow(post, "bucket int, source long, grams binary, owners binary, keys binary, counted binary")
    answers = postings.groupBy("bucket").applyInArrow(count, "source long, owners binary, keys binary, counted binary")
    return answers.groupBy("source").applyInArrow(total, "key long, shared long").groupBy("key").agg(F.sum("shared").alias("shared"))


def candidate_sets(documents: DataFrame, described: DataFrame) -> DataFrame:
    """The n-gram sets that can link at all, once each: key, size, grams."""
    total = described.count()
    sets = described.where("size > 0").groupBy("key").agg(F.min("row").alias("row"), F.min("size").alias("size"))
    smallest_partner = F.ceil(F.col("size") * PERCENT / 100)
    enough = F.col("shared") >= F.greatest(F.lit(1), F.floor(smallest_partner / SPARE_PART))
    counts = shared_counts(documents, 1 + total // DOCUMENTS_PER_BUCKET)
    chosen = written(documents.sparkSession, sets.join(counts, "key").where(enough).select("row", "key"), "candidates")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {}
            for key, grams in zip(batch.column("key").to_pylist(), gram_sets(utf8(batch.column("text"))), strict=True):
                if len(grams) and set_key(grams) == key:  # another text can have the same row key
                    rows[key] = grams.view(np.int64)
            yield pa.RecordBatch.from_pydict(
                {"key": list(rows), "size": [len(g) for g in rows.values()], "grams": list(rows.values())},
                pa.schema([("key", pa.int64()), ("size", pa.int64()), ("grams", pa.list_(pa.int64()))]),
            )

    side = F.broadcast(chosen) if chosen.count() <= BROADCAST_ROWS else chosen
    texts = documents.select(row_key().alias("row"), "text").join(side, "row").select("key", "text")
    return texts.mapInArrow(work, "key long, size long, grams array<long>").dropDuplicates(["key"])


def neighbourhoods(sets: DataFrame) -> DataFrame:
    """Groups that contain all links of their members: key, place (the group), support.

    ``support`` is the share of the n-grams that other candidates have too;
    the text that others were copied from has the most.
    """
    postings = sets.select("key", "size", F.explode("grams").alias("gram"))
    frequent = postings.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    shared = postings.join(frequent, "gram").groupBy("key", "size").agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("grams"))
    # N-grams that nobody shares come first in the prefix and link nothing.
    length = F.size("grams") - F.ceil(F.col("size") * PERCENT / 100) + 1
    prefix = shared.where(length > 0).select("key", (F.size("grams") / F.col("size")).alias("support"), F.expr(f"slice(grams, 1, int(size(grams) - ceil(size * {PERCENT} / 100) + 1))").alias("grams"))
    prefix = written(sets.sparkSession, prefix, "prefixes")
    rare = prefix.select("key", F.explode("grams.gram").alias("gram"))
    heads = rare.groupBy("gram").agg(F.min("key").alias("head"), F.count("*").alias("n")).where("n > 1")
    places = connected_components(rare.join(heads, "gram").select(F.col("key").alias("a"), F.col("head").alias("b")))
    members = places.select(F.col("node").alias("key"), F.col("root").alias("place")).union(places.select("root", "root").distinct())
    return members.join(prefix.select("key", "support"), "key")


def overlap_links(block: pd.DataFrame) -> pd.DataFrame:
    """Multiply one block: count the n-grams that each query shares with each member, keep the links.

    The result joins every linked set to one root of its linked group.
    """
    members, queries = block[~block["query"]], block[block["query"]]
    if members.empty or queries.empty:
        return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
    sizes = members["size"].to_numpy()
    grams, owners = np.concatenate(members["grams"].to_list()), np.repeat(np.arange(len(members)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owners = grams[order], owners[order]
    keys = np.concatenate((members["key"].to_numpy(), queries["key"].to_numpy()))
    labels = np.arange(len(keys))
    for number, (size, wanted) in enumerate(zip(queries["size"], queries["grams"], strict=True), len(members)):
        low, high = np.searchsorted(grams, wanted, "left"), np.searchsorted(grams, wanted, "right")
        many = high - low
        at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        overlap = np.bincount(owners[at], minlength=len(members))
        linked = np.flatnonzero(100 * overlap >= PERCENT * (size + sizes - overlap))
        joined = np.unique(labels[np.append(linked, number)])
        if len(joined) > 1:
            labels[np.isin(labels, joined)] = joined[0]
    hung = np.flatnonzero(labels != np.arange(len(keys)))
    return pd.DataFrame({"a": keys[hung], "b": keys[labels[hung]]})


def similar_sets(sets: DataFrame) -> DataFrame:
    """Edges (a, b) between the keys of similar sets; they connect all that is linked."""
    spark = sets.sparkSession
    members = sets.join(neighbourhoods(sets), "key")
    members = written(spark, members, "members")
    hubs = members.groupBy("place").agg(F.max_by(F.struct("key", "size", "grams"), F.struct("support", "key")).alias("hub"))
    overlap = F.size(F.array_intersect("grams", F.col("hub.grams")))
    near = 100 * overlap >= PERCENT * (F.col("size") + F.col("hub.size") - overlap)
    compared = written(spark, members.join(hubs, "place").select("place", "key", "size", F.col("hub.key").alias("hub"), near.alias("near")), "compared")

    parts = lambda number: F.ceil(F.greatest(number / BLOCK_DOCUMENTS, number * F.col("largest") / BLOCK_GRAMS)).cast("int")
    open_places = (
        compared.groupBy("place")
        .agg(F.count("*").alias("all"), F.count_if(~F.col("near")).alias("far"), F.max("size").alias("largest"))
        .where("far > 0 and all > 2")
        .select("place", parts(F.col("all")).alias("member_parts"), parts(F.col("far")).alias("query_parts"))
    )
    left = members.join(compared.select("key", "near"), "key").join(open_places, "place")
    own = lambda count: F.pmod(F.xxhash64("key"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["place", "key", "size", "grams"]
    held = left.withColumn("i", own("member_parts")).select(*columns, F.lit(False).alias("query"), "i", every("query_parts").alias("j"))
    asked = left.where("not near").withColumn("j", own("query_parts")).select(*columns, F.lit(True).alias("query"), every("member_parts").alias("i"), "j")
    links = held.union(asked).groupBy("place", "i", "j").applyInPandas(overlap_links, "a long, b long")
    return compared.where("near and key <> hub").select(F.col("key").alias("a"), F.col("hub").alias("b")).union(links)


def placed_rows(documents: DataFrame) -> DataFrame:
    """Every row with the key of its class of near copies: doc_id, row, size, class."""
    spark = documents.sparkSession
    described = written(spark, describe(documents), "described")
    roots = connected_components(similar_sets(written(spark, candidate_sets(documents, described), "sets")))
    placed = described.join(roots, F.col("key") == F.col("node"), "left").select("doc_id", "row", "size", F.coalesce("root", "key").alias("class"))
    return written(spark, placed, "classes")


def document_classes(documents: DataFrame) -> DataFrame:
    """Every document's class of near copies: doc_id, n_shingles, component_id (its smallest doc_id).

    Null and empty texts link with nothing.  Rows that share an id keep a row
    each; rows without an id can join a class but not name one.
    """
    placed = placed_rows(documents)
    names = placed.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "class").select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each class the one with the smallest id stays, all columns kept.

    Rows without an id take part, after all others; those without words too
    stay.  Rows that share an id but not a class stay apart.
    """
    placed = placed_rows(documents).where("doc_id is not null or size > 0")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = placed.groupBy("class").agg(F.min(order).alias("first")).select(F.col("first.row").alias("row"))
    kept = documents.join(first, row_key() == first["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    blank = documents.where(F.col("doc_id").isNull() & ~F.coalesce(F.col("text").rlike(r"[^\x09-\x0d\x20]"), F.lit(False)))
    return kept.union(blank)


def run_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the classes of near copies among all documents."""
    return document_classes(read_table(spark, folder, "documents"))
