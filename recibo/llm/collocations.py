"""Phrase collocations: pairs and triples of words that belong together.

A phrase scores high when its parts rarely stand without each other.  Counting
every triple of a corpus would move far more data than the text has, so
phrases grow best first:

1. One pass counts all words and pairs.  A triple occurs no more often than
   the pair it begins with, which bounds its score.  The same bound holds for
   the pair's own score.
2. The pairs with the highest bounds are expanded: another pass counts the
   triples that begin or end with them.  That also tells which pairs a triple
   replaces.
3. The last score that would now be listed, ties included, rules out all pairs
   whose bound is below it.  Expansion goes on until none is left above.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recibo.llm.columns import written

# A-Z in lower case, tabs as spaces, and marks that end a piece as line feeds.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_BLOCK = 1 << 19  # words counted at a time
_KEYS = 1 << 22  # pairs sent to the tasks at a time
_COUNTS = "lang string, words int, phrase string, n long"


def _numbering() -> defaultdict[bytes, int]:
    """Numbers words as they are looked up; what ends a piece is 0.

    It must not refer to itself: only the garbage collector would free it then, which runs too seldom here.
    """
    numbers = defaultdict(itertools.count().__next__)
    numbers[b"\n"]
    return numbers


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], dict[str, np.ndarray]]]:
    """``words, texts``: per language the word numbers of its texts; 0 ends a piece."""
    numbers, texts, size = _numbering(), defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            parts = text.as_py().translate(_FOLD).replace(b"\n", b" \n ").split(b" ")
            parts.append(b"\n")
            texts[lang].append(np.fromiter(map(numbers.__getitem__, filter(None, parts)), np.int64))
            size += len(texts[lang][-1])
            if size >= _BLOCK:
                yield list(numbers), {k: np.concatenate(v) for k, v in texts.items()}
                numbers, texts, size = _numbering(), defaultdict(list), 0
    if size:
        yield list(numbers), {k: np.concatenate(v) for k, v in texts.items()}


def _rows(lang: str, names: pa.Array, words: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
    """Counted phrases; ``words`` has the numbers of their first, second... words."""
    phrases = pc.binary_join_element_wise(*[names.take(pa.array(w)) for w in words], " ")
    return pa.record_batch(
        [pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), len(words), np.int32)), phrases, pa.array(n.astype(np.int64))],
        ["lang", "words", "phrase", "n"],
    )


def _names(words: list[bytes]) -> pa.Array:
    return pa.array(words, pa.binary()).view(pa.string())


def _count_words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, texts in _blocks(batches):
        names = _names(words)
        for lang, text in texts.items():
            n = np.bincount(text)
            n[0] = 0
            met = np.flatnonzero(n)
            yield _rows(lang, names, [met], n[met])
            first, second = text[:-1], text[1:]
            inside = (first > 0) & (second > 0)
            pairs, n = np.unique(first[inside] * len(words) + second[inside], return_counts=True)
            yield _rows(lang, names, [pairs // len(words), pairs % len(words)], n)


def _pair_key(first: Column, second: Column) -> Column:
    return F.shiftleft(F.xxhash64(first), 1).bitwiseXOR(F.xxhash64(second))


def _count_triples(keys: np.ndarray):
    """Counts of the triples that begin or end with a pair whose key is in ``keys`` (sorted)."""
    near = np.zeros(1 << 24, bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near[keys >> np.uint64(40)] = True
        for words, texts in _blocks(batches):
            names, hashes = _names(words), np.array([xxhash.xxh64_intdigest(w, 42) for w in words], np.uint64)
            for lang, text in texts.items():
                pair = (hashes[text[:-1]] << np.uint64(1)) ^ hashes[text[1:]]
                wanted = near[pair >> np.uint64(40)] & (text[:-1] > 0) & (text[1:] > 0)
                at = np.flatnonzero(wanted)
                found = np.minimum(np.searchsorted(keys, pair[at]), len(keys) - 1)
                wanted[at] = keys[found] == pair[at]
                at = np.flatnonzero((wanted[:-1] | wanted[1:]) & (text[:-2] > 0) & (text[1:-1] > 0) & (text[2:] > 0))
                pairs, place = np.unique(text[at] * len(words) + text[at + 1], return_inverse=True)
                triples, n = np.unique(place * len(words) + text[at + 2], return_counts=True)
                pairs, third = pairs[triples // len(words)], triples % len(words)
                yield _rows(lang, names, [pairs // len(words), pairs % len(words), third], n)

    return count


def association(together: Column, left: Column, right: Column) -> Column:
    """``1000000 * together**2 / (left * right)``, rounded down, in exact decimals."""
    a, l, r = (c.cast("decimal(19,0)") for c in (together, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a).cast("decimal(31,0)"), l * r).cast("long")


def _with_count(phrases: DataFrame, counts: DataFrame, part: Column, name: str) -> DataFrame:
    """Adds how often ``part`` of each phrase occurs."""
    known = counts.select("lang", F.col("phrase").alias("_part"), F.col("n").alias(name))
    return phrases.withColumn("_part", part).join(known, ["lang", "_part"]).drop("_part")


def _best_first(phrases: DataFrame, score: str, k: int) -> DataFrame:
    """The first ``k`` phrases of each language with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc(score), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _expand(texts: DataFrame, wave: DataFrame, counts: DataFrame, least: int) -> DataFrame:
    """Scored triples that begin or end with a pair of ``wave``."""
    blocks, found = 1 + wave.count() // _KEYS, []
    for block in range(blocks):
        rows = wave.filter(F.pmod("key", F.lit(blocks)) == block).select("key").distinct().toArrow()
        keys = np.sort(rows.column("key").to_numpy().astype(np.int64).view(np.uint64))
        if len(keys):
            counted = texts.mapInArrow(_count_triples(keys), _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
            found.append(written(counted.filter(F.col("a") >= least), "triples"))
    triples = reduce(DataFrame.unionByName, found).distinct()
    head, tail = F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)
    for name, part in {
        "l1": F.substring_index("phrase", " ", 1), "r1": tail, "l2": head, "r2": F.substring_index("phrase", " ", -1),
    }.items():
        triples = _with_count(triples, counts, part, name)
    cuts = [
        F.struct(association(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
        for k in (1, 2)
    ]
    return written(triples.withColumn("cut", F.least(*cuts)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), "scored")


def find_phrases(
    docs: DataFrame, top: int = 2000, least: int = 10, replaced: int = 50, first_wave: int = 10_000,
    lang: str = "lang", text: str = "text",
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of two or three words.

    Texts are split at ``. , ; : ! ?`` and line ends into pieces, pieces at spaces
    and tabs into words; only A-Z is put in lower case.  ``a`` counts the phrase's
    occurrences within pieces, ``l`` and ``r`` those of its two parts and ``n`` all
    words of the language.  The score is ``1000000 * a * a / (l * r)`` rounded
    down, for the cut that scores least (ties: the earlier one).  Phrases with
    ``a`` below ``least`` are left out, and so are pairs inside a triple that
    occurs at least ``replaced`` percent as often.  Order: score, then ``a``, then
    the phrase's bytes.

    A null language counts as ``und``; null and empty texts have no words.  Equal
    rows count as often as they occur.  ``first_wave`` is how many pairs of each
    language are expanded first; it changes the work, not the result.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text")).dropna()
    every = texts.mapInArrow(_count_words_and_pairs, _COUNTS).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    # Words rarer than that are in no phrase, but they count in the total.
    kept = written(every.filter((F.col("n") >= least) | (F.col("words") == 1)), "counts")
    total = kept.filter("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    counts = kept.filter(F.col("n") >= least)
    first, second = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    pairs = counts.filter("words = 2").select("lang", "phrase", F.col("n").alias("a"), _pair_key(first, second).alias("key"))
    words = counts.filter("words = 1")
    pairs = _with_count(_with_count(pairs, words, first, "l"), words, second, "r")
    scores = {"score": association(F.col("a"), F.col("l"), F.col("r")), "bound": association(F.col("a"), F.col("l"), F.col("a"))}
    pairs = written(pairs.withColumns(scores), "pairs")

    columns = ["lang", "phrase", "a", "l", "r", "score"]
    expanded, triples = pairs.limit(0), pairs.select(*columns).limit(0)
    best, size = triples.withColumn("rank", F.lit(0)), first_wave
    while True:
        # What the last listed phrase of a language beats need not be expanded.
        last = best.filter(F.col("rank") == top).select("lang", F.struct("score", "a").alias("last"))
        wave = pairs.join(expanded.select("lang", "phrase"), ["lang", "phrase"], "left_anti").join(last, "lang", "left")
        wave = wave.filter(F.col("last").isNull() | (F.struct(F.col("bound").alias("score"), "a") >= F.col("last")))
        wave = written(_best_first(wave.select(*pairs.columns), "bound", size).drop("rank"), "wave")
        if wave.isEmpty():
            break
        expanded = expanded.unionByName(wave)
        triples = triples.unionByName(_expand(texts, wave, counts, least)).distinct()
        inside = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
        longer = triples.select("lang", inside.alias("phrase"), F.col("a").alias("longer"))
        longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        alone = expanded.join(longer, ["lang", "phrase"], "left").filter(
            F.col("longer").isNull() | (100 * F.col("longer") < replaced * F.col("a"))
        )
        best = written(_best_first(alone.select(*columns).unionByName(triples), "score", top), "best")
        size *= 32
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
