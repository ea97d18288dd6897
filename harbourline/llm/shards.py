"""Sharding by a k-d tree over document metadata, in DataFrame expressions only.

Each node is split along the dimension in which its documents spread widest, at
the weighted median of their sizes, until every leaf holds the target number of
bytes.  Documents that are alike in metadata end up together, so a reader that
wants some of them opens few shards.  Medians come from histograms that are
refined until exact; only their bins reach the driver.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.llm.samples import number_within
from harbourline.session import written
from harbourline.tables import read_table

SHARDS = 40
#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: A split key has 15 bits of the coordinate, 32 of the text's checksum and 16 of the id's hash.
LEVELS, BITS = 1 << 15, 63
#: Bits by which one pass refines a histogram, and the share of a leaf that a cut may miss to keep equal texts together.
STEP, TOLERANCE = 9, 0.02


def coordinate(frame: DataFrame, name: str) -> Column:
    """A column as a number: logarithms of numbers, the first six bytes of strings; null comes first."""
    if frame.schema[name].dataType.simpleString() == "string":
        start = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 6)), 12, "0")
        return F.coalesce(F.conv(start, 16, 10).cast("double"), F.lit(-1.0))
    return F.coalesce(F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))), F.lit(-1.0))


def chosen(values: dict[int, int], node: Column, default: int) -> Column:
    """The value that belongs to a row's node."""
    return F.coalesce(F.get(F.array(*(F.lit(values.get(i, default)) for i in range(max(values) + 1))), node), F.lit(default))


def weighted_cuts(rows: DataFrame, wanted: dict[int, float], slack: float) -> dict[int, int]:
    """Per node, the least key from which its rows go right, so that about ``wanted`` bytes stay left.

    ``rows`` has node, key and size.  Each pass sums the sizes by the next few
    bits of the keys inside the bin that holds the cut.  A cut may fall short
    by ``slack`` bytes if that leaves equal texts together.
    """
    prefix, left = dict.fromkeys(wanted, 0), dict(wanted)
    shift, cuts = BITS, {}
    while prefix and shift:
        step = min(STEP, shift)
        inside = F.shiftright("key", shift) == chosen(prefix, F.col("node"), -1).cast("long") if shift < BITS else F.col("node").isin(list(prefix))
        shift -= step
        bins = rows.where(inside).groupBy("node", F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("size")).collect()
        found = defaultdict(list)
        for r in bins:
            found[r["node"]].append((r["bin"], r["size"]))
        for node in list(prefix):
            at = 0
            for at, size in sorted(found[node]):
                if size > left[node]:
                    break
                left[node] -= size
            else:
                at += 1
                size = 0
            ends = min((left[node], at), (abs(size - left[node]), at + 1))
            if ends[0] <= (slack if shift >= 16 else slack / 100) or not shift:
                cuts[node] = ends[1] << shift
                del prefix[node]
            else:
                prefix[node] = at
    return cuts


def split_by_metadata(sized: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) to rows with doc_id, size and text_crc32; sizes come out near equal.

    ``sized`` is read for each level of the tree, so pass a written table.
    Equal texts stay together where their dimensions agree and the sizes allow.
    """
    rows = sized.withColumns({f"_c{i}": coordinate(sized, name) for i, name in enumerate(dimensions)}).withColumn("node", F.lit(0))
    ends = rows.agg(F.sum("size").alias("total"), *(f(f"_c{i}").alias(f"{f.__name__}{i}") for i in range(len(dimensions)) for f in (F.min, F.max))).first()
    if not ends["total"]:
        return sized.withColumn("shard", F.lit(0))
    target = ends["total"] / shards
    tie = F.shiftleft(F.coalesce("text_crc32", F.lit(0)).cast("long"), 16) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 16))
    for i in range(len(dimensions)):
        low, width = ends[f"min{i}"], (ends[f"max{i}"] - ends[f"min{i}"]) or 1.0
        level = F.floor((F.col(f"_c{i}") - low) / width * (LEVELS - 1)).cast("long")
        rows = rows.withColumn(f"_c{i}", F.shiftleft(level, 48) + tie)
    names = [f"_c{i}" for i in range(len(dimensions))]
    rows = written(sized.sparkSession, rows.select(*sized.columns, *names, "node"), "coordinates")

    leaves = {0: (0, shards)}  # node: first shard and number of shards
    while any(count > 1 for _, count in leaves.values()):
        open_nodes = {node: count for node, (_, count) in leaves.items() if count > 1}
        width = [(F.max(F.shiftright(name, 48)) - F.min(F.shiftright(name, 48))).alias(name) for name in names]
        spread = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("size"), *width).collect()}
        widest = {node: max(range(len(names)), key=lambda i: spread[node][names[i]]) if node in spread else 0 for node in open_nodes}
        keyed = rows.withColumn("key", F.get(F.array(*names), chosen(widest, F.col("node"), 0)))
        wanted = {node: spread[node]["size"] * (count // 2) / count for node, count in open_nodes.items() if node in spread}
        cuts = weighted_cuts(keyed, wanted, TOLERANCE * target)
        right = F.coalesce(F.col("key") >= chosen(cuts, F.col("node"), (1 << 63) - 1).cast("long"), F.lit(False))
        rows = written(sized.sparkSession, keyed.withColumn("node", F.col("node") * 2 + right.cast("int")).drop("key"), "nodes")
        grown = {}
        for node, (first, count) in leaves.items():
            half = count // 2 if count > 1 else count
            grown[2 * node] = (first, half)
            if count > 1:
                grown[2 * node + 1] = (first + half, count - half)
        leaves = grown
    return rows.withColumn("shard", chosen({node: first for node, (first, _) in leaves.items()}, F.col("node"), 0)).select(*sized.columns, "shard")


def shard_documents(documents: DataFrame, dimensions: list[str], shards: int = SHARDS) -> DataFrame:
    """Place every document: doc_id, size, text_crc32, the dimensions, shard, slot (gapless from 0).

    A null text has no bytes besides the overhead.  Repeated rows get slots of
    their own.  The dimension ``size`` is the document's size.
    """
    text = F.coalesce("text", F.lit(""))
    others = [name for name in dimensions if name != "size"]
    size = (F.octet_length(text) + OVERHEAD).cast("long").alias("size")
    sized = documents.select("doc_id", size, F.crc32(text.cast("binary")).alias("text_crc32"), *others)
    placed = split_by_metadata(written(documents.sparkSession, sized, "sizes"), dimensions, shards)
    return number_within(written(documents.sparkSession, placed, "placed"), "shard", ["doc_id", "text_crc32"], "slot")


def run_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 40 shards of near equal size, by language and length."""
    placed = shard_documents(read_table(spark, folder, "documents"), ["lang", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard"))
