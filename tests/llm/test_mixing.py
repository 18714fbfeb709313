import pytest
from pyspark.sql import functions as F

from recibo.llm import mixing


def fill(sizes, weights, total, epochs):
    """Clamp and share again until no source is above its limit."""
    fixed, free = {}, set(sizes)
    while free:
        left, weight = total - sum(fixed.values()), sum(weights[s] for s in free)
        over = {s for s in free if weight and left * weights[s] / weight >= epochs * sizes[s]}
        if not over:
            return fixed | {s: left * weights[s] / weight if weight else 0.0 for s in free}
        fixed |= {s: epochs * sizes[s] for s in over}
        free -= over
    return fixed


def test_targets_and_words_taken(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = mixing.mix(docs, (3.0, 1.0, 2.0)).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode().split()) for r in rows)
    sizes = {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    weights = {s: (3.0, 1.0, 2.0)[i % 3] for i, s in enumerate(sorted(sizes))}
    want = fill(sizes, weights, 1.5 * sum(sizes.values()), 2.0)
    for source in sizes:
        own = [r for r in rows if r["source"] == source]
        assert {r["source_size"] for r in own} == {sizes[source]}
        assert own[0]["target"] == pytest.approx(want[source])
        assert sum(r["taken"] for r in own) == int(own[0]["target"])
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    assert sorted(mixing.mix(docs.repartition(5), (3.0, 1.0, 2.0)).collect()) == sorted(rows)


def test_given_weights_null_source_and_repeats(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x"), (1, "a b c d", "x"), (2, "e f", None), (3, None, None), (None, "g", "y")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("x", 1.0), (None, 3.0), ("gone", 9.0)], "source string, weight double")
    rows = mixing.mix(docs, weights, share=0.5, max_epochs=1.0).collect()
    taken = {s: sum(r["taken"] for r in rows if r["source"] == s) for s in ("x", None, "y")}
    assert taken == {"x": 3, None: 2, "y": 0} and len(rows) == 5


def test_mixture_repeats_texts(docs, odd_docs):
    few = docs([(i, " ".join(f"w{i}x{k}" for k in range(i))) for i in range(1, 9)])
    taken = mixing.mix(few, (1.0,), share=1.4, max_epochs=2.0)
    mixture = mixing.repeat_documents(few, taken)
    words = mixture.select("doc_id", F.size(F.split("text", " ")).alias("n")).groupBy("doc_id").agg(F.sum("n").alias("n"))
    assert {r["doc_id"]: r["n"] for r in words.collect()} == {r["doc_id"]: r["taken"] for r in taken.collect() if r["taken"]}
    odd = mixing.repeat_documents(odd_docs, mixing.mix(odd_docs, (3.0, 1.0, 2.0)))
    assert odd.columns == [*odd_docs.columns, "repetition"] and odd.count() > 0
    assert mixing.mix(docs([]), (1.0,)).isEmpty()
