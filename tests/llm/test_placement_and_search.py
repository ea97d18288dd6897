"""Shards, nearest vectors and the whole pipeline on small rows."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import numpy as np
from harbourline.llm import nearest, samples, shards
from harbourline.session import local_path, shared_root, written
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, node int"


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(1)
    rows = [(i, "x" * rng.randint(0, 300), rng.choice(["aa", "bb", None]), 1) for i in range(2_000)] + [(i, "copy", "aa", 1) for i in range(3_000, 4_000)]
    rows += [(None, None, None, None), (5, "again", "aa", 1), (5, "again", "aa", 1)]
    placed = shards.shard_documents(spark.createDataFrame(rows, SCHEMA), ["lang", "size"], 7).toPandas()
    assert len(placed) == len(rows)
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() <= 1.06 * sizes.mean() and sizes.min() >= 0.94 * sizes.mean()
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_no_documents_give_no_shards(spark):
    assert shards.shard_documents(spark.createDataFrame([], SCHEMA), ["lang", "size"], 7).count() == 0


def test_numbers_are_gapless_within_a_frequent_key(spark):
    frame = spark.range(5_000).selectExpr("id", "if(id % 3 = 0, id, -1) as k")
    numbered = samples.number_within(frame, "k", ["id"], "n").groupBy("k").agg({"n": "max", "*": "count"}).collect()
    assert all(r["max(n)"] == r["count(1)"] - 1 for r in numbered)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((900, 24)).round(3)
    points[100:140] = points[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None, *[1.0] * 23]), (904, [1.0]), (None, points[1].tolist()), (7, points[7].tolist())]
    vectors = nearest.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    queries = vectors.where("id % 100 = 0").groupBy("id").agg(F.min("vector").alias("vector"))
    for cell_vectors in (10_000, 100):
        codes = nearest.fit_codes(vectors, cell_vectors)
        found = nearest.nearest(nearest.build_index(vectors, codes, 5), queries, codes, 5).toPandas()
        for query in range(0, 900, 100):
            distances = np.sqrt(((points - points[query]) ** 2).sum(1))
            expected = sorted((d, i) for i, d in enumerate(distances) if i != query)[:5]
            got = found[found["query_id"] == query].sort_values("rank")
            assert got["vec_id"].tolist() == [i for _, i in expected]
            assert np.allclose(got["score"], [d for d, _ in expected])
    assert nearest.fit_codes(vectors.where("id < 0")) is None


def test_grouped_vectors_need_few_cells(spark):
    rng = np.random.default_rng(4)
    points = np.repeat(rng.standard_normal((40, 16)) * 5, 100, axis=0) + rng.standard_normal((4_000, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "id long, vector array<double>")
    codes = nearest.fit_codes(vectors, 100)
    index, queries = written(spark, nearest.build_index(vectors, codes), "codes"), vectors.where("id % 50 = 0")
    visits = nearest.cells_to_visit(index, queries, codes)
    assert visits <= 10 < len(codes.centres)
    found = nearest.nearest(index, queries, codes, visits=visits).toPandas().groupby("query_id")["vec_id"].agg(set)
    hits = 0
    for query in range(0, 4_000, 50):
        order = np.argsort(((points - points[query]) ** 2).sum(1))
        hits += len(found[query] & set(order[1:11].tolist()))
    assert hits >= 0.95 * 10 * len(found) and len(found) == 80


def test_pipeline_of_clashing_columns_leaves_one_table(spark, scratch):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["the", "and", "other", "house", "river", "stone"], k=80)), "en", "s", 1, "x", 2) for i in range(60)]
    rows += [(60, None, "en", "s", 1, None, 2), (61, "", None, None, None, "y", 2), (7, rows[7][1], "en", "s", 1, "z", 2)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, kept int"
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    for name, count in (("some", 100), ("none", 0)):
        spark.createDataFrame(rows, schema).limit(count).write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.limit(count).write.parquet(f"{scratch}/{name}/labels.parquet")
        before = set(os.listdir(local_path(shared_root(spark))))
        packed = corpus_pipeline.run(spark, f"{scratch}/{name}")
        assert packed.select("doc_id").distinct().count() <= 60
        assert len(set(os.listdir(local_path(shared_root(spark)))) - before) == 1


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(spark, stage(spark, docs, odd), "test-stage")
        assert docs.columns == columns, name
        assert 0.5 * before < docs.count() <= before
        before = docs.count()
    assert corpus_pipeline.packed(spark, docs, odd).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
