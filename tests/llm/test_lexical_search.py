import math
import re
from collections import Counter

import pytest

from recibo.llm.lexical_search import query_tiles, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, queries, k=20):
    held = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    having = Counter(t for _, c in held for t in c)
    out = []
    for query, text in set(queries):
        scores = []
        for i, c in held:
            m = 75 + 25 * c.total() * n_docs // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in _terms(text) if c[t]
            )
            if score and i is not None:
                scores.append((-score, i))
        out += [(query, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


DOCS = [
    (1, "The cat sat. THE CAT!"), (2, "a dog and a cat"), (3, None), (4, ""), (5, "... --- ..."), (6, "Über élan ÉLAN x1y2"),
    (None, "cat cat cat"), (-7, "the cat sat. the cat!"), (8, "cat " * 5000 + "dog"), (9, "a dog and a cat"), (9, "a dog and a cat"),
]
QUERIES = [(1, "cat"), (1, "cat"), (2, "the dog the dog"), (3, None), (4, "nowhere"), (5, "élan x1y2 ÉLAN"), (None, "sat, cat"), (7, "dog " * 3000)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 8000])
def test_equals_scores_computed_one_by_one(spark, block_bytes):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "'clash' AS id", "'clash' AS rank", "'clash' AS size")
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    for k in (2, 20):
        assert _rows(rank_documents(docs, queries, k, block_bytes)) == plain_ranking(DOCS, QUERIES, k)


def test_equals_scores_computed_one_by_one_over_all_documents(spark, odd):
    docs, queries = (spark.read.parquet(f"{odd}/{n}.parquet") for n in ("documents", "benchmark"))
    plain = plain_ranking([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in queries.collect()])
    assert _rows(rank_documents(docs, queries)) == plain


def test_empty_tables(spark):
    docs, queries = (spark.createDataFrame(r, s) for r, s in ((DOCS, "doc_id long, text string"), (QUERIES, "item_id int, text string")))
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0


def test_tiles_add_up_to_the_weights_with_bounded_sums():
    queries = [{t: 3 + t for t in range(10_000)}, {5: 2**45 + 1}, {}]
    total = [Counter() for _ in queries]
    for first, columns, shift, weights in query_tiles(queries):
        assert weights.sum(axis=1).max() * 10**6 < 2**53
        for row, column in zip(*weights.nonzero()):
            total[first + row][int(columns[column])] += int(weights[row, column]) << shift
    assert [dict(t) for t in total] == queries
