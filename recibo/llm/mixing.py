"""Mixing sources to target weights by capped water-filling.

Every source asks for its weighted share of the wanted total.  Sources that
would need more than ``max_epochs`` passes over their text are clamped there,
and what they leave is shared again by weight until no source is above its
limit.  Documents then fill each target: whole passes over the source first,
then documents in the order of a seeded hash, the last of them in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Hash ranges in which a source's partial pass is summed before single
# documents are looked at, so no source is ever ordered as a whole.
_RANGES = 4096


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source, source_size, weight``).

    Targets are in proportion to ``weight`` except where clamped at
    ``max_epochs * source_size``, and add up to ``total`` if the sources can
    give that much.  Null or negative weights count as zero.
    """
    sources = sources.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).cast("double"))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        clamped = limit <= F.lit(level) * F.col("weight")
        held, free = sources.agg(
            F.coalesce(F.sum(F.when(clamped, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~clamped, F.col("weight"))), F.lit(0.0)),
        ).first()
        raised = max(level, (total - held) / free) if free > 0 else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))
        level = raised


def rotating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources the ``weights`` in turn, by code point of their names, null last.

    ``sources`` has one row per source, so numbering them in one window is small.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    options = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(options, (turn % len(weights) + 1).cast("int")))


def mix(
    docs: DataFrame,
    weights: DataFrame | tuple[float, ...],
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 11,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How many words the mixture takes of each document.

    Returns one row per row of ``docs``: ``id, source, size, source_size,
    target, taken``.  ``size`` counts words (0 for null or empty text) and
    ``taken`` counts repetitions, so twice the size is two passes.  The mixture
    has ``share`` times the words of the corpus.  ``weights`` is a table
    ``source, weight`` (a missing source has weight 0) or a tuple dealt out in
    turn.  A null source is a source of its own.  Each source's ``taken`` adds
    up to its target rounded down; reruns agree.
    """
    sized = docs.select(
        F.col(id).alias("id"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id), F.lit(seed)).alias("turn"),
    ).checkpoint()
    sized = sized.withColumn("range", F.pmod("turn", F.lit(_RANGES)))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words")).checkpoint()
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size")).checkpoint()
    if isinstance(weights, DataFrame):
        given = weights.groupBy(F.col("source").alias("given")).agg(F.sum("weight").alias("weight"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("given")), "left").drop("given")
    else:
        sources = rotating_weights(sources, weights)
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = (
        water_fill(sources.checkpoint(), total, max_epochs)
        .withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
        .withColumn("rest", F.floor("target") - F.col("passes") * F.col("source_size"))
        .select(F.col("source").alias("of"), "source_size", "target", "passes", "rest")
    )
    # The hash range in which each source's partial pass ends.
    upto = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        ranges.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .filter("before <= rest AND rest < before + words")
        .select(F.col("of").alias("ending"), F.col("range").alias("last"), "before")
    )
    ends = targets.join(last, F.col("of").eqNullSafe(F.col("ending")), "left").drop("ending").checkpoint()
    dealt = sized.join(ends, F.col("source").eqNullSafe(F.col("of")))
    within = Window.partitionBy("source").orderBy("turn", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ending = dealt.filter(F.col("range") == F.col("last")).withColumn(
        "left", F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(within), F.lit(0))
    )
    others = dealt.filter("last IS NULL OR range != last").withColumn(
        "left", F.when(F.col("range") < F.col("last"), F.col("size")).otherwise(F.lit(0))
    )
    part = F.greatest(F.lit(0), F.least("size", "left"))
    return ending.unionByName(others).select(
        F.col("id").alias(id),
        F.col("source").alias(source),
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + part).cast("long").alias("taken"),
    )


def repeat_documents(docs: DataFrame, taken: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The mixture itself: each document as often as ``taken`` (from :func:`mix`) says.

    Adds ``repetition`` (from 1; an input column of that name is replaced).
    Only the last repetition of one document per source can be cut short, at a
    word.  Rows that share an id are repeated alike; documents of which nothing
    is taken are left out.
    """
    takes = taken.filter("taken > 0").groupBy(F.col(id).alias("of")).agg(
        F.max("taken").alias("taken"), F.max("size").alias("size")
    )
    columns, doc = [c for c in docs.columns if c != "repetition"], F.col("doc")
    rows = docs.select(F.struct(*columns).alias("doc")).join(takes, doc[id].eqNullSafe(F.col("of")))
    rows = rows.withColumn("repetition", F.explode(F.expr("sequence(1, CAST(ceil(taken / size) AS INT))")))
    words = F.regexp_extract_all(doc[text], F.lit(WORD), F.lit(0))
    short = F.array_join(F.slice(words, F.lit(1), (F.col("taken") % F.col("size")).cast("int")), " ")
    cut = F.when(F.col("repetition") * F.col("size") > F.col("taken"), short).otherwise(doc[text])
    return rows.select(*[(cut if c == text else doc[c]).alias(c) for c in columns], "repetition")
