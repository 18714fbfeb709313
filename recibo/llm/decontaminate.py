"""Finding benchmark questions in training text, also with changed details.

Numbers, names and units are replaced by typed placeholders, so a question
asked again with other values keeps its template.  Windows of template words
are joined by hash.  Where the templates meet, the values must be exchanged
consistently: each value of the question for one value of the document.

Only capitals tell names, and they also begin sentences.  So every window has
up to three templates: without names, with the capitalised words inside
sentences as names, and with all capitalised words as names.  The first finds
a passage in whatever letter case, the last finds names that begin a sentence.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recibo.llm.columns import let
from recibo.operators.joins import bounded_broadcast

# Units that follow a number, singular and plural, as written in questions.
UNITS = (
    "mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces oz "
    "pound pounds lb lbs ml l litre litres liter liters second seconds sec minute minutes min hour hours day days week "
    "weeks month months year years percent degree degrees dollar dollars cent cents euro euros mph kmh"
).split()

# Marks in front of capitalised words: inside a sentence, and anywhere else.
_INNER, _OUTER = "\ue000", "\ue001"
# The patterns look back only behind a character that can match: a look-behind
# in front of it would run at every character of the text.
# A capitalised word inside a sentence: what stands before it ends no sentence.
_INNER_NAME = r"\p{Lu}(?<=[\p{Ll}\p{N},;:)] \p{Lu})[\p{L}'’-]*"
_OUTER_NAME = rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}{_INNER}]\p{{Lu}})"
_BETWEEN_WORDS = rf"(?:[^\p{{L}}\p{{N}}{_INNER}{_OUTER}.,]|[.,](?:(?!\p{{N}})|(?<!\p{{N}}[.,])))+"


def _words(text: Column) -> Column:
    """The text's words in lower case with single spaces; capitalised ones carry a mark."""
    inner = F.regexp_replace(text, _INNER_NAME, _INNER + "$0")
    marked = F.regexp_replace(inner, _OUTER_NAME, _OUTER + "$0")
    return F.trim(F.lower(F.regexp_replace(marked, _BETWEEN_WORDS, " ")))


def _templates(text: Column) -> Column:
    """The text word for word, as arrays of equal length.

    ``own`` has the words in lower case.  ``plain`` has placeholders for numbers
    and units, ``inner`` also for capitalised words inside sentences and
    ``every`` for all capitalised words.
    """

    def unmarked(words: Column, *marks: str) -> Column:
        for mark in marks:
            words = F.replace(words, F.lit(mark), F.lit(""))
        return words

    def of_both(p: Column) -> Column:
        inner = unmarked(F.regexp_replace(p["template"], f"{_INNER}[^ ]+", "<name>"), _OUTER)
        every = F.regexp_replace(p["template"], f"[{_INNER}{_OUTER}][^ ]+", "<name>")
        return F.struct(
            F.split(unmarked(p["words"], _INNER, _OUTER), " ").alias("own"),
            F.split(unmarked(p["template"], _INNER, _OUTER), " ").alias("plain"),
            F.split(inner, " ").alias("inner"),
            F.split(every, " ").alias("every"),
        )

    def of_words(words: Column) -> Column:
        numbers = F.regexp_replace(words, r"\p{N}(?<![^ ]\p{N})[^ ]*", "<number>")
        unit = rf"<number> [{_INNER}{_OUTER}]?(?:{'|'.join(UNITS)})(?![^ ])"
        template = F.regexp_replace(numbers, unit, "<number> <unit>")
        return let(F.struct(words.alias("words"), template.alias("template")), of_both)

    return let(_words(text), of_words)


def template_windows(text: Column, size: int) -> Column:
    """Array of ``windows, values`` for every ``size`` words of the text.

    ``windows`` hashes the window's different templates, the one without names
    first; ``values`` has the words themselves where a template holds a
    placeholder, else null.  Shorter texts have no window.
    """
    # Capitalised words alone are no template: they would match any headline.
    headline = F.xxhash64(*[F.xxhash64(F.lit("<name>"))] * size)

    def at(p: Column, i: Column) -> Column:
        plain, inner, every = (F.xxhash64(*[p[t][i + k] for k in range(size)]) for t in ("plain", "inner", "every"))
        filled = reduce(or_, [p["filled"][i + k] for k in range(size)])
        named = F.array_distinct(F.array_compact(F.array(plain, inner, F.nullif(every, headline))))
        return F.when(filled, F.struct(named.alias("windows"), F.slice(p["own"], i + 1, size).alias("values"))).otherwise(
            F.struct(F.array(plain).alias("windows"), F.lit(None).cast("array<string>").alias("values"))
        )

    def of_templates(t: Column) -> Column:
        hashes = [F.transform(t[name], lambda word: F.xxhash64(word)).alias(name) for name in ("plain", "inner", "every")]
        filled = F.zip_with(t["own"], t["every"], lambda a, b: a != b)
        return let(
            F.struct(t["own"].alias("own"), *hashes, filled.alias("filled")),
            lambda p: F.when(
                F.size(p["own"]) >= size,
                F.transform(F.sequence(F.lit(0), F.size(p["own"]) - size), lambda i: at(p, i)),
            ),
        )

    return let(_templates(text), of_templates)


def _slots(text: Column) -> Column:
    """``old, fixed`` for every word of a question.

    ``fixed`` words must be exchanged consistently: numbers, units and names.  A
    capitalised word is a name if it is also capitalised inside a sentence.
    """

    def of_names(t: Column, names: Column) -> Column:
        def slot(old: Column, i: Column) -> Column:
            name = (t["every"][i] != t["plain"][i]) & F.array_contains(names, old)
            return F.struct(old.alias("old"), ((t["plain"][i] != old) | name).alias("fixed"))

        return F.transform(t["own"], slot)

    def of_templates(t: Column) -> Column:
        names = F.filter(t["own"], lambda word, i: t["inner"][i] != t["plain"][i])
        return let(names, lambda n: of_names(t, n))

    return let(_templates(text), of_templates)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 5,
    least_share: float = 0.8,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``id, item, share, changed`` for every benchmark item found in a document.

    ``share`` is the part of the item's distinct windows that the document holds
    by any of their templates, ``least_share`` or more.  ``changed`` tells that
    values were exchanged.  Items are no leak if one of their values became
    several; different values may become the same.
    Null texts and items shorter than a window match nothing.
    """
    questions = benchmark.select(
        F.col(item).alias("item"),
        _slots(F.col(item_text)).alias("slots"),
        F.posexplode(template_windows(F.col(item_text), window_words)).alias("item_at", "w"),
    )
    asked = questions.select(
        "item",
        "item_at",
        F.col("w.windows")[0].alias("item_window"),
        F.slice("slots", F.col("item_at") + 1, window_words).alias("slots"),
        F.explode("w.windows").alias("window"),
    ).checkpoint()
    totals = asked.groupBy("item").agg(F.count_distinct("item_window").alias("windows"))
    found = docs.select(
        F.col(id).alias("id"), F.posexplode(template_windows(F.col(text), window_words)).alias("at", "w")
    ).select("id", "at", "w.values", F.explode("w.windows").alias("window"))
    # Benchmarks are small; a larger set than this bound is joined by shuffle.
    met = found.join(bounded_broadcast(asked, 500_000), "window").checkpoint()
    covered = (
        met.groupBy("id", "item").agg(F.count_distinct("item_window").alias("met"))
        .join(totals, "item")
        .withColumn("share", F.col("met") / F.col("windows"))
        .filter(F.col("share") >= least_share)
    )
    # Windows of one occurrence stand at the same distance from the item's.
    place = ["id", "item", (F.col("at") - F.col("item_at")).alias("place")]
    values = (
        met.filter("values IS NOT NULL")
        .select(*place, F.explode(F.arrays_zip("slots", "values")).alias("v"))
        .select("id", "item", "place", "v.slots.old", "v.slots.fixed", F.col("v.values").alias("new"))
        .distinct()
        .groupBy("id", "item", "place")
        .agg(
            (F.count_if("fixed") == F.count_distinct(F.when(F.col("fixed"), F.col("old")))).alias("consistent"),
            F.bool_or(F.col("old") != F.col("new")).alias("changed"),
        )
    )
    places = met.groupBy(*place).agg(F.count_distinct("item_at").alias("n")).join(values, ["id", "item", "place"], "left")
    consistent = F.coalesce("consistent", F.lit(True))
    best = places.groupBy("id", "item").agg(
        F.max(F.struct("n", consistent.alias("consistent"), F.coalesce("changed", F.lit(False)).alias("changed"))).alias("best")
    )
    return (
        covered.join(best.filter("best.consistent"), ["id", "item"])
        .select(F.col("id").alias(id), F.col("item").alias(item), "share", F.col("best.changed").alias("changed"))
    )


def drop_leaking(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    Rows with a null id cannot be told apart and stay.
    """
    leaking = find_leaks(docs, benchmark, id=id, text=text).select(F.col(id).alias("_leaking")).distinct()
    return docs.join(leaking, docs[id] == leaking["_leaking"], "left_anti")
