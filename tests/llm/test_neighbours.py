import numpy as np
from recibo.llm import neighbours


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, shard int")


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    rows = frame(spark, [(i, v.tolist(), 0) for i, v in enumerate(vectors)])
    found = neighbours.nearest(rows, rows.filter("vec_id % 20 = 0"), k=20, shard_rows=600).toPandas()
    exact = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    np.fill_diagonal(exact, -np.inf)
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own["score"], exact[query, own["vec_id"]], rtol=1e-12)
        assert (np.diff(own["score"]) <= 0).all()
        hits += len(set(own["vec_id"]) & set(np.argsort(-exact[query])[:20]))
    assert hits / (75 * 20) >= 0.9


def test_blocks_of_queries_find_the_same(spark):
    rng = np.random.default_rng(4)
    rows = frame(spark, [(i, rng.normal(size=8 + 4 * (i % 3 == 0)).tolist(), 0) for i in range(400)])
    asked = rows.filter("vec_id % 20 = 0")
    once = neighbours.nearest(rows, asked, k=5, shard_rows=150)
    blocks = neighbours.nearest(rows, asked.union(asked), k=5, shard_rows=150, block_bytes=300)
    assert once.count() == 100
    assert sorted(once.collect()) == sorted(blocks.collect())


def test_ties_copies_and_unusable_vectors(spark):
    same = [1.0, 0.0]
    rows = frame(spark, [(i, same, 0) for i in range(40)] + [(50, [2.0, 0.0], 0), (60, None, 0), (61, [0.0, 0.0], 0), (62, [1.0, None], 0), (63, [float("nan"), 1.0], 0), (64, [float("inf"), 1.0], 0), (65, [], 0), (66, [1.0], 0)])
    found = neighbours.nearest(rows, rows.filter("vec_id % 20 = 0"), k=5).collect()
    got = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 20, 60)}
    assert got == {0: [50, 1, 2, 3, 4], 20: [50, 0, 1, 2, 3], 60: []}
    assert neighbours.nearest(frame(spark, []), frame(spark, [])).isEmpty()
