"""Approximate nearest neighbours over robust-pruned directed graphs.

Vectors are dealt into one shard for each core.  Each shard grows a graph: a
greedy search proposes neighbours for every new vector, and relaxed distance
pruning keeps those that lead in different directions.  Queries visit every
shard with a beam search, and the best of all shards are ranked together.

Largest inner product is searched as nearest distance: a further coordinate
puts all vectors of a shard on one sphere, where both orders are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recibo.llm.columns import written

# Queries searched side by side; bounds the memory of a step.
_QUERY_BLOCK = 256


class NeighbourGraph:
    """A directed graph over distinct vectors, searched with a beam."""

    def __init__(self, vectors: np.ndarray, degree: int = 32, beam: int = 64, relax: float = 1.2) -> None:
        norms = np.einsum("nd,nd->n", vectors, vectors)
        self.reach = float(norms.max(initial=0.0))
        lift = np.sqrt(np.maximum(self.reach - norms, 0.0))
        self.points = np.column_stack((vectors, lift)).astype(np.float32)
        self.degree, self.beam, self.relax = degree, beam, relax
        # Spare slots take backward edges between two prunings.
        self.edges = np.full((len(vectors), degree + degree // 2), -1, np.int64)
        self.start = int(np.argmax(self.points @ self.points.mean(axis=0))) if len(vectors) else 0
        self._grow()

    def _grow(self) -> None:
        order = np.random.default_rng(5).permutation(len(self.points))
        order = np.concatenate(([self.start], order[order != self.start])) if len(order) else order
        done = 1
        while done < len(order):
            new = order[done : done + min(done, _QUERY_BLOCK)]
            near, scores = self.search(self.points[new], self.beam)
            chosen = self._prune(new, near, scores)
            self.edges[new, : self.degree] = chosen
            self._link_back(np.repeat(new, self.degree), chosen.ravel())
            done += len(new)

    def _link_back(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Add ``target -> source`` edges; nodes without a free slot are pruned again."""
        real = targets >= 0
        sources, targets = sources[real], targets[real]
        while len(targets):
            order = np.argsort(targets, kind="stable")
            sources, targets = sources[order], targets[order]
            nodes, first, counts = np.unique(targets, return_index=True, return_counts=True)
            rank = np.arange(len(targets)) - np.repeat(first, counts)
            slots = (self.edges[targets] >= 0).sum(axis=1) + rank
            fits = slots < self.edges.shape[1]
            self.edges[targets[fits], slots[fits]] = sources[fits]
            sources, targets = sources[~fits], targets[~fits]
            full = np.unique(targets)
            if len(full):
                near = self.edges[full]
                kept = self._prune(full, near, np.einsum("nd,nmd->nm", self.points[full], self.points[near]))
                self.edges[full] = -1
                self.edges[full, : self.degree] = kept

    def _prune(self, nodes: np.ndarray, near: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Up to ``degree`` of each node's proposed neighbours.

        The nearest is taken, then every candidate much nearer to it than to
        the node is dropped, and so on.
        """
        points = self.points[near]
        away = np.where((near >= 0) & (near != nodes[:, None]), 2 * (self.reach - scores), np.inf)
        kept, rows = np.full((len(nodes), self.degree), -1, np.int64), np.arange(len(nodes))
        for slot in range(self.degree):
            best = away.argmin(axis=1)
            open_rows = np.isfinite(away[rows, best])
            if not open_rows.any():
                break
            kept[open_rows, slot] = near[rows, best][open_rows]
            between = 2 * (self.reach - np.einsum("nd,nmd->nm", points[rows, best], points))
            away[self.relax**2 * between <= away] = np.inf
            away[rows, best] = np.inf
        return kept

    def search(self, queries: np.ndarray, beam: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for each query, -1 where fewer, and their scores."""
        rows = np.arange(len(queries))[:, None]
        ids = np.full((len(queries), beam), -1, np.int64)
        scores = np.full((len(queries), beam), -np.inf, np.float32)
        ids[:, 0], scores[:, 0] = self.start, queries @ self.points[self.start]
        waiting = np.zeros(ids.shape, bool)
        waiting[:, 0] = True
        seen = np.zeros((len(queries), len(self.points) + 1), bool)  # the last column stands for no node
        seen[:, self.start] = seen[:, -1] = True
        step = min(step, beam)
        while waiting.any():
            at = np.argpartition(np.where(waiting, -scores, np.inf), step - 1, axis=1)[:, :step]
            from_ids = np.where(waiting[rows, at], ids[rows, at], -1)
            waiting[rows, at] = False
            fresh = np.where(from_ids[:, :, None] >= 0, self.edges[from_ids], -1).reshape(len(queries), -1)
            fresh.sort(axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            fresh[seen[rows, fresh]] = -1
            seen[rows, fresh] = True
            found = np.where(fresh >= 0, np.einsum("qd,qmd->qm", queries, self.points[fresh]), -np.inf)
            ids, scores = np.hstack((ids, fresh)), np.hstack((scores, found.astype(np.float32)))
            waiting = np.hstack((waiting, fresh >= 0))
            top = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
            ids, scores, waiting = ids[rows, top], scores[rows, top], waiting[rows, top]
        return ids, scores


class _Shard:
    """The graph of a shard's distinct vectors, with the rows that hold each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, beam: int) -> None:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order]) + np.float32(0)  # -0.0 becomes 0.0
        _, first, group = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
        self.vectors, self.beam, self.k = vectors[first], max(beam, k + 1), k
        by_group = np.argsort(group, kind="stable")
        starts = np.searchsorted(group[by_group], np.arange(len(first)))
        # Of equal vectors only the k + 1 least ids can rank among the k nearest.
        kept = np.arange(len(ids)) - starts[group[by_group]] <= k
        self.ids, self.group = ids[by_group][kept], group[by_group][kept]
        self.starts = np.searchsorted(self.group, np.arange(len(first) + 1))
        self.graph = NeighbourGraph(self.vectors, beam=self.beam)

    def nearest(self, ids: np.ndarray, queries: np.ndarray) -> pd.DataFrame:
        near, _ = self.graph.search(np.column_stack((queries, np.zeros(len(queries)))).astype(np.float32), self.beam)
        at, column = np.nonzero(near >= 0)
        node = near[at, column]
        score = np.einsum("nd,nd->n", queries[at].astype(np.float64), self.vectors[node].astype(np.float64))
        copies = self.starts[node + 1] - self.starts[node]
        at, score = np.repeat(at, copies), np.repeat(score, copies)
        member = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies) + np.repeat(self.starts[node], copies)
        found = pd.DataFrame({"query_id": ids[at], "vec_id": self.ids[member], "score": score})
        found = found[found["query_id"] != found["vec_id"]]
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found[found.groupby("query_id").cumcount() < self.k]


def usable(vectors: DataFrame, id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``id, vector`` of the rows that can be compared: not null or zero, all components finite."""
    values = F.col("vector")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select(F.col(id).cast("long").alias("id"), F.col(embedding).cast("array<float>").alias("vector")).filter(
        F.col("id").isNotNull() & finite & F.exists(values, lambda x: x != 0)
    )


def _query_blocks(asked: DataFrame, block_bytes: int) -> Iterator[pd.DataFrame]:
    """Distinct queries in blocks of about ``block_bytes``."""
    size = asked.agg(F.sum(F.size("vector") * 4 + 8)).first()[0] or 0
    blocks = 1 + size // block_bytes
    for number in range(blocks if size else 0):
        yield asked.filter(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == number).distinct().toArrow().to_pandas()


def _search_shards(queries: pd.DataFrame, k: int, beam: int):
    """The ``k`` nearest vectors of each shard for each query."""
    asked = {length: part for length, part in queries.groupby(queries["vector"].str.len())}

    def search(length: int, held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if length in asked:
            whole, own = pd.concat(held), asked[length]
            shard = _Shard(whole["id"].to_numpy(), np.stack(whole["vector"]), k, beam)
            for at in range(0, len(own), _QUERY_BLOCK):
                block = own.iloc[at : at + _QUERY_BLOCK]
                yield shard.nearest(block["id"].to_numpy(), np.stack(block["vector"]))

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, of = [], None
        for frame in frames:
            for key, part in frame.groupby(["shard", "length"], sort=False):
                if key != of and held:
                    yield from search(of[1], held)
                    held = []
                of = key
                held.append(part[["id", "vector"]])
        if held:
            yield from search(of[1], held)

    return visit


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id: str = "vec_id",
    embedding: str = "embedding",
    shard_rows: int = 1 << 13,
    most_rows: int = 1 << 18,
    beam: int = 96,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest inner product found per query.

    A row is no neighbour of its own id.  Ties go to the lesser id, equal
    vectors included.  Scores are summed in double precision on the vectors as
    given.  Null, zero and non-finite vectors take no part, and vectors are
    compared only with those of the same length.  A wider ``beam`` finds more and
    takes longer.

    There is a shard for each core, or fewer if that leaves them under
    ``shard_rows``, so more vectors make larger shards and not more visits.  Only
    beyond ``most_rows`` does their number grow, as a task holds a whole shard.
    Queries are sent to all shards in blocks of ``block_bytes``.  Each block grows
    the graphs again, which costs no more than searching them for so many queries.
    """
    base = usable(vectors, id, embedding).withColumn("length", F.size("vector"))
    n, cores = base.count(), vectors.sparkSession.sparkContext.defaultParallelism
    shards = min(1 + n // shard_rows, max(cores, 1 + n // most_rows))
    dealt = base.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)))
    dealt = dealt.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "length")
    result = "query_id long, vec_id long, score double"
    found = [
        written(dealt.mapInPandas(_search_shards(block, k, beam), result), "near")
        for block in _query_blocks(usable(queries, id, embedding), block_bytes)
    ]
    found = reduce(DataFrame.unionByName, found, vectors.sparkSession.createDataFrame([], result))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
