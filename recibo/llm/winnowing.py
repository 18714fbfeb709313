"""Document fingerprints by winnowing: few hashes that still show every longer match.

Every ``gram`` neighbouring words of a text are hashed.  Of every ``window``
neighbouring hashes the least is kept, the rightmost of equal ones.  Two texts
that share ``gram + window - 1`` words in a row have a whole window in common,
so they keep at least one common hash; its positions tell where.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recibo.llm.columns import let

# Hashes share a number with their place in a stretch of text: place in the low
# bits, counted down so that the least number is the rightmost of equal hashes.
_PLACE_BITS = 17
_LAST = (1 << _PLACE_BITS) - 1
_STRETCH = 1 << 16


def _least_of_windows(values: Column, window: int) -> Column:
    """Least value of every ``window`` neighbours (of all, if fewer), by doubling."""

    def with_neighbour(step: int):
        return lambda v: F.transform(v, lambda x, i: F.least(x, F.get(v, i + step)))

    least, width = values, 1
    while width < window:
        step = min(width, window - width)
        least, width = let(least, with_neighbour(step)), width + step
    return let(least, lambda v: F.slice(v, 1, F.greatest(F.size(v) - window + 1, F.lit(1))))


def fingerprint(text: Column, gram: int = 4, window: int = 4) -> Column:
    """``array<struct<at int, hash long>>``: the kept hashes of a text and the word, from 0, where each begins.

    Words are separated by white space.  A text of fewer than ``gram`` words is
    hashed whole, and one with fewer than ``window`` hashes keeps the least.  Null
    texts and texts without a word have an empty fingerprint.  Equal texts have
    equal fingerprints.
    """

    def stretch(words: Column, start: Column) -> Column:
        last = F.least(start + _STRETCH + window - 2, F.greatest(start, F.size(words) - gram))
        hashes = F.transform(
            F.sequence(start, last),
            lambda i: F.shiftleft(F.xxhash64(F.slice(words, i + 1, gram)), _PLACE_BITS).bitwiseOR(start + _LAST - i),
        )
        return F.transform(
            F.array_distinct(_least_of_windows(hashes, window)),
            lambda x: F.struct(
                (start + _LAST - x.bitwiseAND(F.lit(_LAST)).cast("int")).alias("at"), F.shiftrightunsigned(x, _PLACE_BITS).alias("hash")
            ),
        )

    def whole(words: Column) -> Column:
        windows = F.greatest(F.size(words) - gram - window + 2, F.lit(1))
        return F.flatten(F.transform(F.sequence(F.lit(0), windows - 1, F.lit(_STRETCH)), lambda start: stretch(words, start)))

    def fingerprint_of(words: Column) -> Column:
        # Neighbouring stretches may both keep the hash between them.
        kept = let(whole(words), lambda f: F.filter(f, lambda x, i: (i == 0) | (x["at"] != F.get(f, i - 1)["at"])))
        return F.when(F.size(words) > 0, kept).otherwise(F.array().cast("array<struct<at:int,hash:bigint>>"))

    return let(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), ""), fingerprint_of)


def likeness(a: Column, b: Column) -> Column:
    """Share of different hashes that two fingerprints have in common (Dice), 1 for two empty ones."""

    def share(x: Column, y: Column) -> Column:
        total = F.size(x) + F.size(y)
        return F.when(total == 0, 1.0).otherwise(2 * F.size(F.array_intersect(x, y)) / total)

    return let(F.array_distinct(a["hash"]), lambda x: let(F.array_distinct(b["hash"]), lambda y: share(x, y)))


def as_text(found: Column) -> Column:
    """A fingerprint's hashes in text order, as hexadecimal numbers."""
    return F.array_join(F.transform(found["hash"], F.hex), " ")
