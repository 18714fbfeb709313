"""Text column helpers: Unicode trimming, ASCII folding, digit stripping.

Every helper takes and returns a ``Column`` and compiles to native Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace (Java's UNICODE_CHARACTER_CLASS makes
# \s match no-break spaces, ideographic spaces and the like, not only ASCII).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Latin letters that have no canonical decomposition, with the ASCII text a
# reader expects for them.
_LATIN_EXTRAS = {
    "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "ß": "ss", "Þ": "Th", "þ": "th",
    "Ð": "D", "ð": "d", "Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ħ": "H", "ħ": "h",
    "ı": "i", "Ł": "L", "ł": "l", "Ŧ": "T", "ŧ": "t", "ſ": "s", "ƀ": "b",
}


def _build_fold_tables() -> tuple[str, str, dict[str, str]]:
    """Derive the accent-folding tables from Unicode decompositions.

    Every letter of Latin-1 Supplement, Latin Extended-A/B and Latin Extended
    Additional whose compatibility decomposition starts with ASCII letters folds to those
    letters (so ``º`` gives ``o`` and ``ª`` gives ``a``).  One-to-one pairs go
    to ``translate``; one-to-many pairs go to ``replace``.
    """
    src, dst, multi = [], [], {}
    for cp in (*range(0xAA, 0x250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        if ch in _LATIN_EXTRAS:
            continue
        base = "".join(
            c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c)
        )
        if base == ch or not base or not base.isascii() or not base.isalpha():
            continue
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        else:
            multi[ch] = base
    for ch, base in _LATIN_EXTRAS.items():
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        else:
            multi[ch] = base
    return "".join(src), "".join(dst), multi


_FOLD_FROM, _FOLD_TO, _FOLD_MULTI = _build_fold_tables()


def utrim(c: Column) -> Column:
    """Trim Unicode whitespace from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def fold_ascii(c: Column) -> Column:
    """Map accented Latin letters to their ASCII base letters.

    Composed and decomposed input give the same result: precomposed letters
    are translated, and combining marks after a Latin letter are deleted.
    Other characters, with their marks, pass through unchanged.
    """
    out = F.translate(c, _FOLD_FROM, _FOLD_TO)
    for ch, base in _FOLD_MULTI.items():
        out = F.replace(out, F.lit(ch), F.lit(base))
    return F.regexp_replace(out, r"(?<=\p{IsLatin})\p{M}+", "")


def ascii_upper(c: Column) -> Column:
    """Fold to ASCII and upper-case; null stays null; not trimmed."""
    return F.upper(fold_ascii(c))


def normalize_label(c: Column) -> Column:
    """Header label key: ASCII-folded, lower-cased, Unicode-trimmed."""
    return utrim(F.lower(fold_ascii(c)))


def digits_only(c: Column) -> Column:
    """Delete every character other than ASCII 0-9; null stays null."""
    return F.regexp_replace(c, r"[^0-9]", "")


def starts_with_http(c: Column) -> Column:
    """True when the text starts with ``http`` in any letter case."""
    return F.lower(F.substring(c, 1, 4)) == F.lit("http")
