"""Removing byte strings that occur more than once in a corpus.

A string of ``length`` bytes that starts at two places is cut from both.
Sorting every suffix would move hundreds of bytes for each byte of text, so:

1. Every such string holds an anchor: the stretch of ``anchor`` bytes in it
   with the least hash.  Equal strings have equal anchors at equal distance,
   so only the neighbourhoods of anchors that occur again matter.  A
   neighbourhood that occurs again as a whole is decided by its hash.
2. What is left is sorted as suffixes that start at anchors.  Tasks exchange
   sorted, front-coded runs.  A loser tree merges them and compares two
   suffixes only behind the prefix they are known to share.
3. The prefixes that neighbours in that order share tell which strings around an
   anchor occur twice, together with what the texts share before it.

An anchor with very many different neighbourhoods is not gathered: there the
strings themselves are counted by hash, with partial sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recibo.llm.columns import written

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(1).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 20  # bytes of text looked at in one numpy call


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (2**64 - 1), np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@dataclass(frozen=True)
class Rule:
    """Sizes in bytes: of the repeated strings and of their anchors."""

    length: int = 400
    anchor: int = 100

    @property
    def before(self) -> int:
        """How far a string can start before its anchor."""
        return self.length - self.anchor


class _Hashes:
    """Hash of any stretch of a byte array, from sums over its prefixes."""

    up, down = _powers(_BASE, _BLOCK + 4096), _powers(pow(_BASE, -1, 2**64), _BLOCK + 4096)

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self.up[: len(data)], dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.down[start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def anchors(text: bytes, rule: Rule) -> Iterator[tuple[np.ndarray, ...]]:
    """``at, core, around, after`` of the anchors of a text, block by block.

    ``core`` hashes the anchor and ``around`` its neighbourhood, all bytes that
    a string with this anchor can reach; ``after`` is how many bytes of it the
    text has from the anchor on.
    """
    data = np.frombuffer(text, np.uint8)
    known = -1
    for base in range(0, len(data) - rule.length + 1, _BLOCK - 4 * rule.length):
        left = max(0, base - rule.before)
        part = data[left : base + _BLOCK - 2 * rule.length]
        hashes = _Hashes(part)
        starts = np.arange(len(part) - rule.anchor + 1)
        core = hashes.of(starts, starts + rule.anchor)
        # The place in the low bits makes the first of equal hashes the least.
        ranked = (core & ~np.uint64((1 << 21) - 1)) | starts.astype(np.uint64)
        chosen = _least(ranked, rule.before + 1) & np.uint64((1 << 21) - 1)
        stop = len(chosen) if left + len(part) == len(data) else min(len(chosen), base - left + _BLOCK - 4 * rule.length)
        at = np.unique(chosen[base - left : stop]).astype(np.int64)
        at = at[at + left > known]
        if len(at):
            known = int(at[-1]) + left
            low, high = np.maximum(at - rule.before, 0), np.minimum(at + rule.length, len(part))
            shape = ((at - low) * 4096 + high - at).astype(np.uint64) * np.uint64(_BASE)
            yield at + left, core[at], hashes.of(low, high) ^ shape, high - at


def _shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are sure."""
    low, high = known, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def encode_run(suffixes: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """Front-code a sorted run: bytes shared with the suffix before, and the rest."""
    last = b""
    for suffix in suffixes:
        shared = _shared(last, suffix, 0)
        yield shared, suffix[shared:]
        last = suffix


def merge_runs(runs: list[list[tuple[int, bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """``run, place, shared, suffix`` of all front-coded runs in sorted order.

    ``shared`` counts the bytes shared with the suffix before.  The tree keeps
    for each loser what it shares with the winner it lost to.  Of two suffixes,
    the one that shares more with the last output comes first; only if both
    share as much are bytes compared, and only behind that prefix.
    """
    size = 1 << max(1, (len(runs) - 1).bit_length())
    places, current = [0] * len(runs), [b""] * len(runs)
    empty = (-1, -1, b"")

    def following(run: int) -> tuple[int, int, bytes]:
        at = places[run]
        if at == len(runs[run]):
            return empty
        shared, rest = runs[run][at]
        current[run] = current[run][:shared] + rest
        places[run] = at + 1
        return shared, run, current[run]

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser; the loser's count becomes what it shares with the winner."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        shared = _shared(a[2], b[2], a[0])
        first, second = (a, b) if a[2][shared : shared + 1] <= b[2][shared : shared + 1] else (b, a)
        return first, (shared, second[1], second[2])

    losers = [empty] * size

    def build(node: int) -> tuple:
        if node >= size:
            return following(node - size) if node - size < len(runs) else empty
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while winner[0] >= 0:
        shared, run, suffix = winner
        yield run, places[run] - 1, shared, suffix
        winner, node = following(run), (run + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _string_hashes(before: list[bytes], after: list[bytes], rule: Rule) -> np.ndarray:
    """Hash of the string at each distance before each anchor; 0 where the text ends."""
    width, distance = rule.before + rule.length, np.arange(rule.before + 1)
    start, found = rule.before - distance, np.zeros((len(before), len(distance)), np.uint64)
    for low in range(0, len(before), 1024):
        own, rest = before[low : low + 1024], after[low : low + 1024]
        padded = b"".join(b.rjust(rule.before, b"\0") + a.ljust(rule.length, b"\0") for b, a in zip(own, rest))
        codes = _BYTE_CODES[np.frombuffer(padded, np.uint8).reshape(-1, width)]
        sums = np.zeros((len(own), width + 1), np.uint64)
        np.cumsum(codes * _Hashes.up[:width], axis=1, dtype=np.uint64, out=sums[:, 1:])
        hashes = (sums[:, start + rule.length] - sums[:, start]) * _Hashes.down[start]
        inside = distance <= np.array([[len(b)] for b in own])
        inside &= rule.length - distance <= np.array([[len(a)] for a in rest])
        found[low : low + 1024] = np.where(inside, hashes | np.uint64(1), np.uint64(0))
    return found


def reach(shared: list[int], before: list[bytes], length: int) -> tuple[list[int], list[int]]:
    """How far strings of ``length`` bytes that occur twice reach before and after each anchor; 0, 0 if there are none.

    The anchors are equal and their suffixes sorted; ``shared`` has the bytes that
    each suffix shares with the one before it.  Suffixes sharing as many bytes stand
    together.  Among them, the neighbours in the order of the texts before the
    anchors, read backwards, share most on that side.
    """
    backwards = [b[::-1] for b in before]
    order = sorted(range(len(before)), key=backwards.__getitem__)
    rank = {member: place for place, member in enumerate(order)}
    left, right = [0] * len(before), [0] * len(before)
    together = [(0, len(before))]
    while together:
        low, high = together.pop()
        inner = shared[low + 1 : high]
        after = min(inner)
        members = sorted(range(low, high), key=rank.__getitem__)
        for pair in zip(members, members[1:]):
            common = _shared(backwards[pair[0]], backwards[pair[1]], 0)
            if common + after >= length:
                for member in pair:
                    left[member], right[member] = max(left[member], common), max(right[member], after)
        cuts = [low, *(low + 1 + i for i, s in enumerate(inner) if s == after), high]
        together += [(a, b) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
    return left, right


_RUN_SCHEMA = "part long, run long, place long, shared int, rest binary, before binary, row long, at long, open boolean"


def _write_runs(rule: Rule, parts: int):
    """Sorted, front-coded runs of the suffixes at undecided anchors, one per part and task."""

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, number = [], 0, 0

        def runs() -> Iterator[pd.DataFrame]:
            held.sort(key=lambda x: (x[0], x[1]))
            keys = np.array([x[0] for x in held])
            for a, b in zip(*(lambda e: (e[:-1], e[1:]))(np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)])))):
                run = held[a:b]
                coded = list(encode_run([x[1] for x in run]))
                yield pd.DataFrame(
                    {
                        "part": run[0][0], "run": TaskContext.get().partitionId() * 100_000 + number, "place": range(len(run)),
                        "shared": [c[0] for c in coded], "rest": [c[1] for c in coded], "before": [x[2] for x in run],
                        "row": [x[3] for x in run], "at": [x[4] for x in run], "open": [x[5] for x in run],
                    }
                )

        for frame in frames:
            for row, text, marks in zip(frame["row"], frame["text"], frame["marks"]):
                data = text.encode("utf-8", "surrogatepass")
                for mark in marks:
                    at = mark["at"]
                    held.append((mark["core"] % parts, data[at : at + rule.length], data[max(0, at - rule.before) : at], row, at, mark["open"]))
                    size += rule.length + rule.before
            if size >= 64 << 20:
                yield from runs()
                held, size, number = [], 0, number + 1
        if held:
            yield from runs()

    return write


def _merge_parts(rule: Rule):
    """Spans of bytes to remove, from the merged runs of each part."""

    def spans(members: list[tuple]) -> list[tuple[int, int, int]]:
        """``members`` of one anchor: shared, before, row, at, open."""
        left, right = reach([m[0] for m in members], [m[1] for m in members], rule.length)
        return [(m[2], m[3] - a, m[3] + b) for m, a, b in zip(members, left, right) if m[4] and b]

    def merged(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        by_run = [r for _, r in part.groupby("run", sort=True)]
        columns = [list(zip(r["before"], r["row"], r["at"], r["open"])) for r in by_run]
        found, members = [], []
        for run, place, shared, _ in merge_runs([list(zip(r["shared"], r["rest"])) for r in by_run]):
            if shared < rule.anchor:
                found += spans(members) if len(members) > 1 else []
                members = []
            members.append((shared, *columns[run][place]))
        found += spans(members) if len(members) > 1 else []
        yield pd.DataFrame(found, columns=["row", "low", "high"], dtype="int64")

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            for key, rows in frame.groupby("part", sort=True):
                if held and held[0]["part"].iat[0] != key:
                    yield from merged(pd.concat(held))
                    held = []
                held.append(rows)
        if held:
            yield from merged(pd.concat(held))

    return merge


def _count_strings(texts: DataFrame, rule: Rule) -> DataFrame:
    """Spans around crowded anchors, from counts of the hashed strings themselves."""

    def strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, text, marks in zip(frame["row"], frame["text"], frame["marks"]):
                data, at = text.encode("utf-8", "surrogatepass"), np.array([m["at"] for m in marks])
                before, after = [data[max(0, a - rule.before) : a] for a in at], [data[a : a + rule.length] for a in at]
                found = _string_hashes(before, after, rule)
                member, far = np.nonzero(found)
                yield pd.DataFrame({"row": row, "low": at[member] - far, "string": found[member, far].astype(np.int64)})

    met = texts.mapInPandas(strings, "row long, low long, string long").distinct()
    again = met.groupBy("string").count().filter("count > 1").select("string")
    return met.join(again, "string", "left_semi").select("row", "low", (F.col("low") + rule.length).alias("high"))


def repeated_spans(rows: DataFrame, rule: Rule, crowd: int = 20_000, part_bytes: int = 32 << 20) -> DataFrame:
    """``row, low, high``: byte spans of ``rows`` (``row, text``) that repeated strings cover."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row"), batch.column("text")):
                for at, core, around, after in anchors((text.as_py() or "").encode("utf-8", "surrogatepass"), rule):
                    yield pa.record_batch(
                        [pa.array([row.as_py()] * len(at), pa.int64()), pa.array(at), pa.array(core.astype(np.int64)),
                         pa.array(around.astype(np.int64)), pa.array(after.astype(np.int32))],
                        ["row", "at", "core", "around", "after"],
                    )

    found = written(rows.mapInArrow(read, "row long, at long, core long, around long, after int"), "anchors")
    tag = F.xxhash64("row", "at")
    kinds = found.groupBy("core", "around").agg(F.count(F.lit(1)).alias("n"), F.min(tag).alias("first"))
    cores = kinds.groupBy("core").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds")).filter("total > 1")
    state = written(kinds.join(cores, "core"), "states")
    placed = found.join(state, ["core", "around"])
    low = F.greatest(F.col("at") - rule.before, F.lit(0))
    whole = placed.filter((F.col("n") > 1) & (F.col("at") - low + F.col("after") >= rule.length)).select(
        "row", low.alias("low"), (F.col("at") + F.col("after")).alias("high")
    )
    # Of equal neighbourhoods one stands for all when others are compared with it.
    compared = placed.filter((F.col("kinds") > 1) & ((F.col("n") == 1) | (tag == F.col("first"))))
    marks = compared.groupBy("row").agg(
        F.collect_list(F.struct("at", "core", (F.col("n") == 1).alias("open"), (F.col("kinds") > crowd).alias("crowded"))).alias("marks")
    )
    texts = rows.join(marks, "row")
    parts = 1 + compared.count() * (rule.length + rule.before) // part_bytes
    few = texts.withColumn("marks", F.filter("marks", lambda m: ~m["crowded"])).filter("size(marks) > 0")
    sorted_spans = (
        few.mapInPandas(_write_runs(rule, parts), _RUN_SCHEMA)
        .repartition(parts, "part")
        .sortWithinPartitions("part", "run", "place")
        .mapInPandas(_merge_parts(rule), "row long, low long, high long")
    )
    spans = whole.unionByName(sorted_spans)
    if not state.filter(F.col("kinds") > crowd).isEmpty():
        many = texts.withColumn("marks", F.filter("marks", lambda m: m["crowded"])).filter("size(marks) > 0")
        spans = spans.unionByName(_count_strings(many, rule))
    return spans


def remove_repeats(
    docs: DataFrame, length: int = 400, anchor: int = 100, crowd: int = 20_000, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    Texts are UTF-8 bytes (null counts as empty).  Every byte goes that a string
    of ``length`` bytes covers which also starts anywhere else, in the same row
    or another; overlaps count and all strings are judged on the input.
    ``kept`` has the remaining bytes and ``n_spans`` the removed stretches.
    Rows equal in id and text are copies of each other and lose everything that
    is long enough.  ``crowd`` only chooses between two exact ways.
    """
    rule = Rule(length, anchor)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    spans = repeated_spans(rows.select("row", "text").filter(F.octet_length("text") >= length), rule, crowd)
    cuts = written(spans.groupBy("row").agg(F.collect_set(F.struct("low", "high")).alias("cuts")), "cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text"), batch.column("cuts")):
                data, kept, end, removed, runs = (text.as_py() or "").encode("utf-8", "surrogatepass"), [], 0, 0, 0
                for low, high in sorted((c["low"], c["high"]) for c in found.as_py() or []):
                    if low > end or not runs:
                        kept.append(data[end:low])
                        runs, end = runs + 1, low
                    removed, end = removed + max(0, high - end), max(end, high)
                out.append((len(data), removed, runs, b"".join([*kept, data[end:]])))
            sizes = [pa.array([o[k] for o in out], pa.int64()) for k in range(3)]
            yield pa.record_batch(
                [batch.column("id"), *sizes, pa.array([o[3] for o in out], pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    kind = docs.schema[id].dataType.simpleString()
    return (
        rows.join(cuts, "row", "left")
        .select("id", "text", "cuts")
        .mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("id", id)
    )
