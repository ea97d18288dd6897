"""Approximate nearest neighbours with randomly rotated one-bit codes.

Vectors are grouped into cells around centres.  Each is taken relative to its
cell's centre, rotated at random and reduced to the signs of its coordinates,
packed into bits, plus two scalars: its length and how well the signs agree with
it.  From these an inner product can be estimated with a known error bound.

A query visits the cells nearest to it, as many as a measured share of the true
neighbours needs.  There it estimates all distances from the codes and computes
the exact distance only where the bound leaves a chance to be among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harbourline.llm.samples import sample_rows
from harbourline.session import written
from harbourline.tables import read_table

NEAREST = 10
#: Vectors in a cell, on average, until there are as many cells as the driver can fit.
CELL_VECTORS, MOST_CELLS = 8_192, 2_048
#: Rows that the centres are fitted to: so many for each cell, and in all at least.
ROWS_PER_CELL, LEAST_ROWS = 16, 5_000
#: Vectors and queries that one task compares.
BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 1_024
#: Standard deviations of the estimate that the error bound covers.
CONFIDENCE = 4.0
#: Share of the true neighbours that must lie in the visited cells, and queries that it is measured with.
RECALL, TRIALS = 0.98, 200


def usable(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """id and vector (doubles) of the rows that can take part.

    Vectors that are null, all zero, hold a null or non-finite number, or
    have another length than most, are left out, as are rows without an id.
    """
    finite = lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))
    named = vectors.select(F.col(key).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"))
    fit = named.where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    lengths = fit.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return fit.where(F.size("vector") == (lengths[0]["n"] if lengths else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres, less each point's own square."""
    return (centres**2).sum(1) - 2 * points @ centres.T


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """``count`` centres of the sample, by k-means."""
    if count == 1:
        return sample.mean(0, keepdims=True)
    centres = sample[np.random.default_rng(seed).choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        nearest_one = np.concatenate([squares(sample[i : i + 4_096], centres).argmin(1) for i in range(0, len(sample), 4_096)])
        order = np.argsort(nearest_one, kind="stable")
        filled, first, rows = np.unique(nearest_one[order], return_index=True, return_counts=True)
        centres[filled] = np.add.reduceat(sample[order], first) / rows[:, None]
    return centres


class SignCodes:
    """Rotation and cell centres shared by an index and its queries."""

    def __init__(self, sample: np.ndarray, cells: int = 1, seed: int = 7) -> None:
        size = sample.shape[1]
        self.centres = fit_centres(sample, min(cells, len(sample)))
        self.rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]

    def turned(self, vectors: np.ndarray, cells: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Unit directions from the cells' centres after the rotation, and the distances to them."""
        moved = (vectors - self.centres[cells]) @ self.rotation
        lengths = np.linalg.norm(moved, axis=1)
        return moved / np.maximum(lengths, 1e-300)[:, None], lengths

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cell, packed signs, distance to the centre, and agreement of signs and direction."""
        cells = squares(vectors, self.centres).argmin(1)
        units, lengths = self.turned(vectors, cells)
        agreement = np.abs(units).sum(1) / np.sqrt(units.shape[1])
        return cells, np.packbits(units > 0, axis=1), lengths, agreement

    def least_squares(self, cell: int, bits: np.ndarray, lengths: np.ndarray, agreement: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Lower bounds of the squared distances, (queries, vectors of the cell), from codes alone."""
        units, own = self.turned(queries, cell)
        size = units.shape[1]
        signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
        agreement = np.maximum(agreement, 1e-6)
        estimate = (units.astype(np.float32) @ signs.T) / np.sqrt(size) / agreement
        error = CONFIDENCE * np.sqrt(np.maximum(1 - agreement**2, 0)) / agreement / np.sqrt(max(size - 1, 1)) + 1e-5
        both = lengths**2 + (own**2)[:, None]
        return both * (1 - 1e-12) - 2 * own[:, None] * lengths * np.minimum(estimate + error, 1)


def fit_codes(vectors: DataFrame, cell_vectors: int = CELL_VECTORS) -> SignCodes | None:
    """Rotation and centres for cells of about ``cell_vectors`` rows, from a bounded sample; None without rows."""
    cells = min(1 + vectors.count() // cell_vectors, MOST_CELLS)
    sample = sample_rows(vectors, "id", max(cells * ROWS_PER_CELL, LEAST_ROWS)).orderBy("id", "vector").toArrow()
    return SignCodes(matrix(sample["vector"]), cells) if sample.num_rows else None


def build_index(vectors: DataFrame, codes: SignCodes, count: int = NEAREST) -> DataFrame:
    """The rows of ``id`` and ``vector`` with their codes: cell, bits, length and agreement.

    Of equal vectors, the ``count`` + 1 smallest ids are held: no search for
    ``count`` neighbours can return another, as ties go to smaller ids.
    """
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    held = vectors.select("id", "vector").dropDuplicates().withColumn("n", F.row_number().over(same)).where(F.col("n") <= count + 1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells, bits, lengths, agreement = codes.encode(matrix(batch.column("vector")))
                columns = [*batch.columns, pa.array(cells, pa.int32()), pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(lengths), pa.array(agreement)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "cell", "bits", "length", "agreement"])

    return held.select("id", "vector").mapInArrow(work, "id long, vector array<double>, cell int, bits binary, length double, agreement double")


def cells_to_visit(index: DataFrame, queries: DataFrame, codes: SignCodes, count: int = NEAREST, recall: float = RECALL) -> int:
    """How many of its nearest cells a query must visit to meet ``recall`` of its true neighbours.

    Measured with up to TRIALS queries, each compared with every row of the index.
    """
    if len(codes.centres) == 1:
        return 1
    trial = queries.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(TRIALS).toArrow()
    if not trial.num_rows:
        return 1
    own, points = trial["id"].to_numpy(), matrix(trial["vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's nearest rows of each trial query."""
        best, cells = np.full((len(own), count), np.inf), np.zeros((len(own), count), np.int32)
        for batch in batches:
            if batch.num_rows:
                distances = squares(points, matrix(batch.column("vector")))
                distances[own[:, None] == batch.column("id").to_numpy()] = np.inf
                best = np.concatenate((best, distances), axis=1)
                cells = np.concatenate((cells, np.broadcast_to(batch.column("cell").to_numpy(), distances.shape)), axis=1)
                order = np.argpartition(best, count - 1, axis=1)[:, :count]
                best, cells = np.take_along_axis(best, order, 1), np.take_along_axis(cells, order, 1)
        query, place = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(cells[query, place]), pa.array(best[query, place])], names=["query", "cell", "distance"])

    found = index.select("id", "vector", "cell").mapInArrow(compare, "query long, cell int, distance double")
    ranked = found.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy("distance", "cell")))
    true = ranked.where(F.col("n") <= count).select("query", "cell").toPandas()
    places = squares(points, codes.centres).argsort(1).argsort(1)[true["query"], true["cell"]]
    return int(np.quantile(places, recall, method="higher")) + 1 if len(places) else 1


def nearest(index: DataFrame, queries: DataFrame, codes: SignCodes, count: int = NEAREST, visits: int | None = None) -> DataFrame:
    """The ``count`` nearest rows of the index for each query: query_id, rank, vec_id, score (the distance).

    A query visits its ``visits`` nearest cells, or all.  Ties go to the smaller
    id; a row with the query's own id is no candidate.  Of rows with equal ids
    the nearest counts.  A cell's vectors and queries meet in blocks of bounded
    size.
    """
    visits = min(visits or len(codes.centres), len(codes.centres))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = squares(matrix(batch.column("vector")), codes.centres).argsort(1, kind="stable")[:, :visits]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells.astype(np.int32)), pa.list_(pa.int32()))], names=["id", "vector", "cells"])

    routed = queries.select("id", "vector").mapInArrow(route, "id long, vector array<double>, cells array<int>")
    routed = routed.select("id", "vector", F.explode("cells").alias("cell"))
    blocks = lambda frame, most, name: frame.groupBy("cell").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    # At most MOST_CELLS rows.
    sizes = F.broadcast(blocks(index, BLOCK_VECTORS, "parts").join(blocks(routed, BLOCK_QUERIES, "blocks"), "cell"))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = index.join(sizes, "cell").withColumn("part", deal("parts")).withColumn("block", every("blocks")).drop("parts", "blocks")
    asked = routed.join(sizes, "cell").withColumn("block", deal("blocks")).withColumn("part", every("parts")).drop("parts", "blocks")

    def search(here: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if here.num_rows and asking.num_rows:
            ids, vectors = here["id"].to_numpy(), matrix(here["vector"])
            wanted, points = asking["id"].to_numpy(), matrix(asking["vector"])
            bits = np.frombuffer(b"".join(here["bits"].to_pylist()), np.uint8).reshape(len(ids), -1)
            bounds = codes.least_squares(here["cell"][0].as_py(), bits, here["length"].to_numpy(), here["agreement"].to_numpy(), points)
            for query, point, least in zip(wanted, points, bounds, strict=True):
                order = np.argsort(least, kind="stable")
                best: dict[int, float] = {}
                limit = np.inf
                for start in range(0, len(order), 256):
                    rows = order[start : start + 256]
                    if least[rows[0]] > limit:
                        break
                    distances = np.sqrt(((vectors[rows] - point) ** 2).sum(1))
                    for i, distance in zip(ids[rows].tolist(), distances.tolist(), strict=True):
                        if i != query and distance <= best.get(i, np.inf):
                            best[i] = distance
                    best = dict(sorted(best.items(), key=lambda item: (item[1], item[0]))[:count])
                    limit = max(best.values()) ** 2 * (1 + 1e-9) if len(best) == count else np.inf
                found += [(int(query), i, distance) for i, distance in best.items()]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns, (pa.int64(), pa.int64(), pa.float64())), strict=True)))

    keys = ("cell", "part", "block")
    local = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    single = local.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = single.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, find its 10 nearest among all; of vectors that share a query's id, the smallest asks."""
    vectors = usable(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    codes = fit_codes(vectors)
    if codes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = written(spark, build_index(vectors, codes), "codes")
    queries = vectors.where("id % 100 = 0").groupBy("id").agg(F.min("vector").alias("vector"))
    return nearest(index, queries, codes, visits=cells_to_visit(index, queries, codes))
