"""Ranked lexical search: the documents that score highest for each query text.

A document's score for a query sums weight times impact over the query's
terms.  That is a matrix product, so it is computed as one:

1. Each document is read once and keeps how often it holds the queries' terms.
2. Queries come in tiles with a compact vocabulary of their own, documents in
   tiles of a thousand or so.  Two dense float64 tiles are multiplied by BLAS.
   All values are whole numbers and every partial sum stays below 2**53, so the
   products are exact.
3. Each task keeps its best ``k`` documents per query, ties by document id;
   Spark ranks what the tasks kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from recibo.llm.columns import written

# Bytes to term characters: A-Z in lower case, other letters, digits and all
# bytes beyond ASCII as they are, everything else a space.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
# A weight is split into digits of this many bits.  With impacts of a million at
# most and tiles of 4096 terms, sums stay below 4096 * 2**20 * 10**6 < 2**53.
_DIGIT, _COLUMNS = 20, 4096
_QUERIES, _DOCS = 256, 1024


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included."""
    return (text or b"").translate(_FOLD).split()


def _count_terms(vocabulary: dict[bytes, int]):
    """Per document: how many terms it has, and which known ones how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, known, times = [], [], []
            for text in batch.column("text"):
                found = Counter(map(vocabulary.get, terms(text.as_py())))
                sizes.append(found.total())
                found.pop(None, None)
                known.append(list(found.keys()))
                times.append(list(found.values()))
            yield pa.record_batch(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(known, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["id", "size", "terms", "times"],
            )

    return count


def query_tiles(queries: list[dict[int, int]]) -> Iterator[tuple[int, np.ndarray, int, np.ndarray]]:
    """``first query, terms, shift, weights``: dense tiles of sparse query weights.

    A query's weight of a term is the sum of ``weights << shift`` over the tiles.
    """
    for first in range(0, len(queries), _QUERIES):
        tile = queries[first : first + _QUERIES]
        vocabulary = np.unique(np.fromiter((t for q in tile for t in q), np.int64))
        for low in range(0, len(vocabulary), _COLUMNS):
            columns = vocabulary[low : low + _COLUMNS]
            place = {t: i for i, t in enumerate(columns.tolist())}
            weights = np.zeros((len(tile), len(columns)), np.int64)
            for row, query in enumerate(tile):
                for term in query.keys() & place.keys():
                    weights[row, place[term]] = query[term]
            for shift in range(0, 63, _DIGIT):
                digit = (weights >> shift) & ((1 << _DIGIT) - 1)
                if digit.any():
                    yield first, columns, shift, digit.astype(np.float64)


class _Best:
    """The best ``k`` documents of each query so far."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.kept = k, np.zeros((3, 0), np.int64)  # query, score, id
        self.least, self.last = np.zeros(queries, np.int64), np.full(queries, np.iinfo(np.int64).min)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores (queries x documents) of further documents."""
        least, last = self.least[:, None], self.last[:, None]
        query, doc = np.nonzero((scores > least) | ((scores == least) & (ids < last)))
        rows = np.concatenate([self.kept, [query, scores[query, doc], ids[doc]]], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.kept, full = rows[:, place < self.k], rows[:, place == self.k - 1]
        self.least[full[0]], self.last[full[0]] = full[1], full[2]


def _best_documents(queries: list[dict[int, int]], vocabulary: int, docs: int, words: int, k: int):
    """The ``k`` best documents of a task for each query."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, best, place = list(query_tiles(queries)), _Best(len(queries), k), np.full(vocabulary, -1)
        for batch in batches:
            for start in range(0, len(batch), _DOCS):
                part = batch.slice(start, _DOCS)
                size, ids = (part.column(c).to_numpy(zero_copy_only=False) for c in ("size", "id"))
                doc = np.repeat(np.arange(len(part)), np.diff(part.column("terms").offsets.to_numpy()))
                term, times = (part.column(c).flatten().to_numpy() for c in ("terms", "times"))
                length = 75 + 25 * size * docs // words
                impact = 1_000_000_000 * times // (1000 * times + 12 * length[doc])
                scores = np.zeros((len(queries), len(part)), np.int64)
                columns = None
                for first, known, shift, weights in tiles:
                    if known is not columns:
                        columns = known
                        place[known] = np.arange(len(known))
                        held = place[term] >= 0
                        dense = np.zeros((len(known), len(part)))
                        dense[place[term[held]], doc[held]] = impact[held]
                        place[known] = -1
                    scores[first : first + len(weights)] += (weights @ dense).astype(np.int64) << shift
                best.add(scores, ids)
        yield pa.record_batch([pa.array(column) for column in best.kept], ["query", "score", "id"])

    return rank


def _rank_block(docs: DataFrame, queries: list[bytes], k: int) -> DataFrame:
    """``query, rank, id, score``: the best documents for a block of query texts."""
    held = [Counter(terms(text)) for text in queries]
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for q in held for t in q))}
    counted = written(docs.mapInArrow(_count_terms(vocabulary), "id long, size long, terms array<int>, times array<long>"), "terms")
    total = counted.agg(F.count_if(F.col("size") > 0).alias("docs"), F.sum("size").alias("words")).first()
    found = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * n + 1))) for t, n in found.items()}
    weighted = [{i: n * weight[i] for t, n in q.items() if (i := vocabulary[t]) in weight} for q in held]
    best = counted.filter("id IS NOT NULL AND size(terms) > 0").mapInArrow(
        _best_documents(weighted, len(vocabulary), total["docs"], total["words"], k), "query long, score long, id long"
    )
    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", ranked).filter(F.col("rank") <= k)


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, block_bytes: int = 4 << 20,
    id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` best documents of each query, best first.

    Terms are runs of letters and digits; only A-Z is put in lower case, and
    every character beyond ASCII belongs to a term.  A term counts more the
    fewer documents hold it, and less in documents longer than the mean.  Only
    scores above 0 are ranked, equal scores by ascending ``id``, so a query may
    have fewer than ``k`` rows or none.

    Null and empty texts have no terms.  Documents with a null ``id`` count in
    the statistics but are not ranked.  Each row of ``docs`` is a document of
    its own; equal rows of ``queries`` count once.  Queries are sent to the
    documents in blocks of about ``block_bytes``, with one pass over the
    documents for each block.
    """
    asked = queries.select(F.col(query_id).alias("asked"), F.col(query_text).cast("binary").alias("text")).distinct()
    asked = asked.filter(F.length("text") > 0)
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes
    block = F.pmod(F.xxhash64("asked", "text"), F.lit(blocks))
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    key = StructType([StructField("query", LongType()), StructField("asked", queries.schema[query_id].dataType)])
    found = []
    for number in range(blocks):
        rows = asked.filter(block == number).collect()
        names = docs.sparkSession.createDataFrame([(i, r["asked"]) for i, r in enumerate(rows)], key)
        found.append(_rank_block(texts, [r["text"] for r in rows], k).join(F.broadcast(names), "query"))
    return reduce(DataFrame.unionByName, found).select(
        F.col("asked").alias(query_id), "rank", F.col("id").alias(id), "score"
    )
