"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in few bits agree on whole blocks of bits, so
documents are dealt into shards by the value of some blocks: every near pair
meets in a shard.  Each shard grows a BK-tree and follows only the edges that
can lead within the radius.  A shard reports a spanning set of links, never
all pairs, and shards that hold too much are dealt again by more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recibo.operators.components import connected_components

_BLOCK_WORDS = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned number.

    ASCII letters are lower-cased and words end at ASCII white space.  A bit is
    set when it is set in over half of the shingles' XXH64 hashes, repeats
    included.  Fewer words than a shingle make one shingle; none give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - width + 1].tolist()
    ends = (ends[width - 1 :] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK_WORDS):
        hashes = np.array(
            [hashed(joined[a:b], seed) for a, b in zip(starts[at : at + _BLOCK_WORDS], ends[at : at + _BLOCK_WORDS])], "<u8"
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(starts)))


class BKTree:
    """Values under their parent by the number of bits in which they differ."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, value: int, tag: int) -> None:
        if self.root is None:
            self.root = (value, tag, {})
            return
        node = self.root
        while (below := node[2].get(far := (node[0] ^ value).bit_count())) is not None:
            node = below
        node[2][far] = (value, tag, {})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Tags of values that differ from ``value`` in at most ``radius`` bits."""
        open_nodes = [self.root] if self.root else []
        while open_nodes:
            own, tag, children = open_nodes.pop()
            far = (own ^ value).bit_count()
            if far <= radius:
                yield tag
            open_nodes += [c for d, c in children.items() if far - radius <= d <= far + radius]


def spanning_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Positions of near values, as few links as keep every group connected."""
    tree, parent = BKTree(), list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, value in enumerate(values):
        for j in tree.within(value, radius):
            if (a := root(i)) != (b := root(j)):
                parent[a] = b
                yield i, j
        tree.add(value, i)


def _shard_links(radius: int):
    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by shard; the last shard of a batch may go on in the next."""
        held: list[pd.DataFrame] = []
        for frame in frames:
            if frame.empty:
                continue
            shards = frame["shard"].to_numpy()
            if held and shards[0] == shards[-1] == held[0]["shard"].iat[0]:
                held.append(frame)
                continue
            whole = pd.concat([*held, frame]) if held else frame
            cut = int(np.searchsorted(whole["shard"].to_numpy(), shards[-1]))
            yield of_whole(whole.iloc[:cut])
            held = [whole.iloc[cut:]]
        if held:
            yield of_whole(pd.concat(held))

    def of_whole(frame: pd.DataFrame) -> pd.DataFrame:
        shards, ids = frame["shard"].to_numpy(), frame["first_id"].to_numpy()
        prints = frame["fingerprint"].to_numpy().astype(np.uint64)
        edges = np.concatenate(([0], np.flatnonzero(shards[1:] != shards[:-1]) + 1, [len(shards)]))
        found = []
        for at in np.flatnonzero(np.diff(edges) > 1):
            a, b = int(edges[at]), int(edges[at + 1])
            found += [(ids[a + i], ids[a + j]) for i, j in spanning_links(prints[a:b].tolist(), radius)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def _deal(prints: DataFrame, radius: int, blocks: int) -> DataFrame:
    """A row for each shard of each fingerprint.

    The 64 bits are cut into ``blocks`` blocks.  Up to ``radius`` differing
    bits leave ``blocks - radius`` blocks alike, so each choice of that many
    blocks makes a shard of the fingerprints that agree on them.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for n, chosen in enumerate(combinations(parts, blocks - radius)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long"))))
    return prints.select("fingerprint", "first_id", F.explode(F.array(*keys)).alias("shard"))


def near_links(prints: DataFrame, radius: int = 3, shard_rows: int = 2000) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits.

    ``prints`` has distinct ``fingerprint`` values, each with its ``first_id``.
    Shards over ``shard_rows`` are dealt again by more and smaller blocks; the
    last dealing fixes most bits, which bounds its shards.
    """
    schema, links = "a long, b long", None
    for blocks in (radius + 2, radius + 5, radius + 9):
        dealt = _deal(prints, radius, blocks)
        if blocks < radius + 9:
            crowded = dealt.groupBy("shard").count().filter(F.col("count") > shard_rows).select("shard").checkpoint()
            prints = dealt.join(crowded, "shard", "left_semi").select("fingerprint", "first_id").distinct().checkpoint()
            dealt = dealt.join(crowded, "shard", "left_anti")
        found = dealt.repartition("shard").sortWithinPartitions("shard").mapInPandas(_shard_links(radius), schema)
        links = found if links is None else links.unionByName(found)
        if blocks == radius + 9 or prints.isEmpty():
            return links


def group_near_copies(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits.  ``component_id`` is the least
    id that can be reached over links between fingerprints that differ in at
    most ``radius`` bits.  Texts without words share fingerprint zero, which
    links like any other.  Ids are whole numbers; a row with a null id gets the
    component of its fingerprint, or null if no row with an id shares it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("id"), pa.array(prints.astype(np.int64))], ["id", "fingerprint"])

    printed = (
        docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
        .mapInArrow(read, "id long, fingerprint long")
        .checkpoint()
    )
    distinct = printed.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    linked = connected_components(near_links(distinct.filter("first_id IS NOT NULL"), radius))
    classes = distinct.join(linked, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return printed.join(classes, "fingerprint", "left").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without near copies: of each group the row with the least id stays.

    Rows that repeat an id count as one document, of which the row with the
    least text stays (null first).  Rows with a null id belong to no group and
    all stay.
    """
    grouped = group_near_copies(docs, shingle_words, radius, id, text)
    kept = grouped.filter(F.col(id) == F.col("component_id")).select(F.col(id).alias("_kept")).distinct()
    named = docs.join(kept, docs[id] == kept["_kept"], "left_semi")
    least = F.min_by(F.struct(*docs.columns), F.struct(text)).alias("row")
    return named.groupBy(F.col(id).alias("of")).agg(least).select("row.*").unionByName(docs.filter(F.col(id).isNull()))
