"""Removing repeated lines, exact or one word apart, from whole corpora.

Two lines are one word edit apart when dropping one word makes them equal.
So each line gives a hashed key for every word it could lose, lines with equal
keys are joined, the edit distance is verified and the earliest line stays.

Most lines have no near copy, and one test finds them cheaply: lines one word
apart share the words of their first or their last half.  Only lines that
share a half with a different line give deletion keys.  Keys are combined from
hashes of neighbouring words, so a line of n words gives n keys in n steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recibo.llm.columns import is_flagged, let, row_flags, written

# Sums of word-pair hashes are kept below this prime, so they cannot overflow.
_PRIME = (1 << 61) - 1
_DOC = ["_id", "_version"]
_LINE = ["h1", "h2"]


def _lines(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``_id, _version, at, line, h1, h2`` of all lines that are not blank."""
    # The text is hashed before its lines become rows, not once for each of them.
    versions = docs.select(F.col(id).alias("_id"), F.xxhash64(text).alias("_version"), F.split(text, "\n").alias("lines"))
    lines = versions.select(*_DOC, F.posexplode("lines").alias("at", "line"))
    lines = lines.withColumn("line", F.trim(F.lower("line"))).filter(F.col("line").rlike(r"[^\s\p{Z}]"))
    return lines.withColumns({"h1": F.xxhash64("line"), "h2": F.hash("line")})


def _halves(line: Column, least_chars: int) -> Column:
    """Hashes of the line's first and last halves; null for lines too short to have near copies.

    A line one word shorter or longer may put the middle one word aside, so an
    even number of words gives halves of two lengths.
    """

    def of_words(words: Column) -> Column:
        n = F.size(words)
        long, short = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
        hashes = [
            F.xxhash64(F.lit(side), F.slice(words, start, size))
            for size in (long, short)
            for side, start in ((0, F.lit(1)), (1, n - size + 1))
        ]
        return F.when(n >= 5, F.array_distinct(F.array(*hashes)))

    return F.when(F.length(line) >= least_chars, let(F.split(line, " "), of_words))


def _deletion_keys(line: Column) -> Column:
    """Keys under which lines one word apart meet: structs of ``key, role``.

    Role 0 is the line as it is and role 1 the line without one word; they meet
    when one line has a word more.  Role 2 also holds the place of the lost
    word; there lines meet that differ in that word.
    """

    def pair(a: Column, b: Column) -> Column:
        return F.pmod(F.xxhash64(a, b), F.lit(_PRIME))

    def of_parts(p: Column) -> Column:
        n, total = p["n"], p["total"]

        def without(i: Column) -> Column:
            rest = F.pmod(total - p["pairs"][i] - p["pairs"][i + 1] + p["skips"][i], F.lit(_PRIME))
            return F.array(
                F.struct(F.xxhash64(rest, n - 1).alias("key"), F.lit(1).alias("role")),
                F.struct(F.xxhash64(rest, n - 1, i).alias("key"), F.lit(2).alias("role")),
            )

        whole = F.struct(F.xxhash64(total, n).alias("key"), F.lit(0).alias("role"))
        return F.concat(F.array(whole), F.flatten(F.transform(F.sequence(F.lit(0), n - 1), without)))

    def of_words(words: Column) -> Column:
        n = F.size(words) - 2
        pairs = F.transform(F.sequence(F.lit(0), n), lambda i: pair(words[i], words[i + 1]))
        skips = F.transform(F.sequence(F.lit(0), n - 1), lambda i: pair(words[i], words[i + 2]))
        return let(
            F.struct(n.alias("n"), pairs.alias("pairs"), skips.alias("skips")),
            lambda p: let(
                F.struct(
                    p["n"].alias("n"),
                    p["pairs"].alias("pairs"),
                    p["skips"].alias("skips"),
                    F.aggregate(p["pairs"], F.lit(0).cast("long"), lambda s, x: (s + x) % F.lit(_PRIME)).alias("total"),
                ),
                of_parts,
            ),
        )

    edge = F.array(F.lit("\n"))
    return let(F.concat(edge, F.split(line, " "), edge), of_words)


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether one word inserted, lost or replaced turns line ``a`` into ``b``."""

    def alike(x: Column, y: Column) -> Column:
        differs = F.zip_with(x, y, lambda u, v: ~u.eqNullSafe(v))
        at = F.array_position(differs, True)
        return F.when(at > 0, at - 1).otherwise(F.size(differs))

    def compare(p: Column) -> Column:
        longer = F.greatest(F.size(p["a"]), F.size(p["b"]))
        ends = alike(p["a"], p["b"]) + alike(F.reverse(p["a"]), F.reverse(p["b"]))
        return (F.abs(F.size(p["a"]) - F.size(p["b"])) <= 1) & (ends >= longer - 1)

    return let(F.struct(F.split(a, " ").alias("a"), F.split(b, " ").alias("b")), compare)


def _near_copies(docs: DataFrame, firsts: DataFrame, id: str, text: str) -> DataFrame:
    """``h1, h2`` of the lines that have an earlier line one word apart."""
    halves = firsts.select("h1", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("h1").alias("a"), F.max("h1").alias("b")).filter("a != b").select("half")
    asked = firsts.join(halves.join(shared, "half", "left_semi").select("h1").distinct(), "h1").select("first.*")
    # The texts of those lines, each read where it stands first.
    asked = row_flags(asked, _DOC, "at").withColumnsRenamed({"_id": "of", "_version": "of_version"})
    rows = docs.select(F.col(id).alias("_id"), F.xxhash64(text).alias("_version"), F.col(text).alias("text"))
    rows = rows.join(asked, F.col("_id").eqNullSafe(F.col("of")) & (F.col("_version") == F.col("of_version")))
    found = written(
        rows.select(*_DOC, "bits", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .filter(is_flagged(F.col("bits"), F.col("at")))
        .select(F.struct(*_DOC, "at").alias("first"), F.trim(F.lower("line")).alias("line"))
        .distinct(),
        "near-lines",
    )
    keyed = found.select("first", F.explode(_deletion_keys(F.col("line"))).alias("k")).select("first", "k.key", "k.role")
    earliest = keyed.groupBy("key").agg(
        *[F.min(F.when(F.col("role") == r, F.col("first"))).alias(f"role{r}") for r in (0, 1, 2)]
    )
    earlier = F.when(F.col("role") == 0, F.col("role1")).when(F.col("role") == 1, F.col("role0")).otherwise(F.col("role2"))
    pairs = (
        keyed.join(earliest, "key").select("first", earlier.alias("earlier")).filter("earlier < first").distinct()
    )
    near = (
        pairs.join(found, "first")
        .join(found.select(F.col("first").alias("earlier"), F.col("line").alias("earlier_line")), "earlier")
        .filter(_one_word_apart(F.col("line"), F.col("earlier_line")))
    )
    return near.select(F.xxhash64("line").alias("h1"), F.hash("line").alias("h2")).distinct()


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", least_chars: int = 20) -> DataFrame:
    """Places of lines to remove: ``_id, _version, at`` (``at`` from 0).

    ``_version`` is the hash of the text, so rows that share an id but not
    their text are told apart.
    """
    # Order in the corpus: by id (null first), then by place in the text.
    firsts = written(
        _lines(docs, id, text)
        .groupBy(*_LINE)
        .agg(F.min(F.struct(*_DOC, "at")).alias("first"), F.any_value(_halves(F.col("line"), least_chars)).alias("halves")),
        "lines",
    )
    near = written(_near_copies(docs, firsts, id, text), "near-copies").withColumn("near", F.lit(True))
    kept = firsts.select(*_LINE, "first").join(near, _LINE, "left")
    lines = _lines(docs, id, text).select(*_DOC, "at", *_LINE)
    return lines.join(kept, _LINE).filter(F.col("near") | (F.struct(*_DOC, "at") != F.col("first"))).select(*_DOC, "at")


def remove_repeated_lines(
    docs: DataFrame, id: str = "doc_id", text: str = "text", least_chars: int = 20
) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; all rows and columns stay.

    Of lines that are equal but for case and outer spaces, the earliest by id
    and place stays, however short they are; blank lines always stay.  A line of
    five or more words also goes if an earlier one is one word apart and both
    have ``least_chars`` characters: in shorter lines one word is most of what
    they say.  Null texts stay null, and a text that loses all its lines becomes empty.
    Repeated rows count as one document and lose the same lines.
    """
    flags = written(row_flags(repeated_lines(docs, id, text, least_chars), _DOC, "at"), "removed-lines")
    removed = flags.withColumnsRenamed({"_id": "_of", "_version": "_of_version", "bits": "_bits"})
    same = docs[id].eqNullSafe(removed["_of"]) & (F.xxhash64(docs[text]) == removed["_of_version"])
    kept = F.filter(F.split(docs[text], "\n"), lambda line, i: ~is_flagged(removed["_bits"], i))
    joined = docs.join(removed, same, "left")
    shorter = F.when(removed["_bits"].isNull(), docs[text]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[shorter.alias(c) if c == text else docs[c] for c in docs.columns])
