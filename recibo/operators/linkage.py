"""The same product under the names different stores give it, without barcodes.

Stores shorten, reorder and misspell names, and write pack sizes in several
ways or not at all.  This is probabilistic record linkage:

1. A name becomes a set of words and a pack size.  Equal names are one row from
   here on, however many stores use them.
2. Blocking: names are compared only if all their words begin alike, or if all
   but one do and that one differs by a letter.  Within a block each name meets
   its nearest neighbours in sorted order, so pairs grow with the names and not
   with the square of a block.
3. Each pair gives a pattern of agreements in words, size and price.  Expectation
   maximisation over the patterns' counts fits how often true matches and other
   pairs show each agreement, and with it the chance that a pair matches.
4. Likely pairs are joined to groups.  A listing without a pack size goes to the
   group of its name whose price is nearest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recibo.functions import text
from recibo.operators.components import connected_components

# Pack sizes: an amount and its unit in capitals, as printed on labels.  Grams and
# millilitres are the base units; other packs are counted in pieces.
_AMOUNT = r"(?<![\d,.])(\d+(?:[.,]\d+)?) ?(KG|K|GRS|GR|G|LTS|LT|L|ML|UND|UN|ROLOS|ROLO)(?![A-Z0-9])"
_PIECES = r"(?<![A-Z])C/ ?(\d+)(?![A-Z0-9])"
_DOZEN = r"\bDUZIA\b"
_BASE_UNITS = {
    "KG": ("G", 1000), "K": ("G", 1000), "GRS": ("G", 1), "GR": ("G", 1), "G": ("G", 1),
    "LTS": ("ML", 1000), "LT": ("ML", 1000), "L": ("ML", 1000), "ML": ("ML", 1),
    "UND": ("UN", 1), "UN": ("UN", 1), "ROLOS": ("UN", 1), "ROLO": ("UN", 1),
}
# Letters that shortened words keep at least.
_STEM = 3
AGREEMENTS = ("brand", "words", "size", "price")


def _clean(description: Column) -> Column:
    return F.regexp_replace(text.utrim(text.ascii_upper(F.coalesce(description, F.lit("")))), r"\s+", " ")


def pack_size(description: Column, unit: Column) -> Column:
    """Pack size in base units, such as ``500 G``; ``KG`` for goods sold by weight; null if unknown."""
    name = _clean(description)
    amount, measure = F.regexp_extract(name, _AMOUNT, 1), F.regexp_extract(name, _AMOUNT, 2)
    units = F.create_map(*[F.lit(x) for k, v in _BASE_UNITS.items() for x in (k, v[0])])
    factors = F.create_map(*[F.lit(x) for k, v in _BASE_UNITS.items() for x in (k, v[1])])
    in_base = F.round(F.replace(amount, F.lit(","), F.lit(".")).try_cast("double") * factors[measure]).cast("long")
    pieces = F.regexp_extract(name, _PIECES, 1)
    return (
        F.when(amount != "", F.concat_ws(" ", in_base.cast("string"), units[measure]))
        .when(pieces != "", F.concat(pieces.try_cast("long").cast("string"), F.lit(" UN")))
        .when(name.rlike(_DOZEN), F.lit("12 UN"))
        .when(text.utrim(F.upper(unit)) == "KG", F.lit("KG"))
    )


def name_words(description: Column) -> Column:
    """The name's words in their order, without pack sizes and marks."""
    bare = F.replace(_clean(description), F.lit("-"))
    for size in (_AMOUNT, _PIECES, _DOZEN):
        bare = F.regexp_replace(bare, size, " ")
    return F.array_distinct(F.array_remove(F.split(F.regexp_replace(bare, r"[^\p{L}\p{N}]+", " "), " "), ""))


def with_brands(rows: DataFrame) -> DataFrame:
    """Adds ``brand``, a word of ``words``: brands stand first or last in a name, never between other words.

    Of a name's first and last word it is the one that other names have between
    words less often; if neither tells, the one that fewer names have.
    """
    inner = F.transform("words", lambda w, i: F.struct(F.left(w, F.lit(_STEM)).alias("stem"), ((i > 0) & (i < F.size("words") - 1)).alias("between")))
    places = rows.select(F.explode(inner).alias("w")).groupBy("w.stem").agg(
        F.struct(F.avg(F.col("w.between").cast("int")).alias("between"), F.count(F.lit(1)).alias("n")).alias("place")
    )
    for end, at in (("first", 1), ("last", -1)):
        rows = rows.withColumn(end, F.element_at("words", at)).withColumn("stem", F.left(end, F.lit(_STEM)))
        rows = rows.join(places.withColumnRenamed("place", f"{end}_place"), "stem").drop("stem")
    brand = F.when(F.col("first_place") < F.col("last_place"), F.col("first")).otherwise(F.col("last"))
    return rows.withColumn("brand", brand).drop("first", "last", "first_place", "last_place")


def _stems(words: Column) -> Column:
    return F.array_join(F.array_sort(F.transform(words, lambda w: F.left(w, F.lit(_STEM)))), " ")


def _block_keys(words: Column) -> Column:
    """Keys that two names share if their words begin alike, or but for one letter of one word."""

    def near_misses(word: Column) -> Column:
        others = _stems(F.array_remove(words, word))
        cut = F.transform(
            F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))
        )
        return F.transform(F.array_append(cut, word), lambda w: F.concat(others, F.lit("|"), w))

    long_words = F.filter(words, lambda w: F.length(w) > _STEM)
    return F.array_distinct(F.array_append(F.flatten(F.transform(long_words, near_misses)), _stems(words)))


def _begins_alike(a: Column, b: Column) -> Column:
    return F.startswith(a, b) | F.startswith(b, a)


def _without_partner(words: Column, others: Column) -> Column:
    """Words that neither shorten nor lengthen a word of the other name."""
    return F.filter(words, lambda w: ~F.exists(others, lambda o: _begins_alike(w, o)))


def _agreements(a: str, b: str) -> dict[str, Column]:
    """Levels of agreement of two names, greater being better."""
    brand, other = F.col(f"{a}.brand"), F.col(f"{b}.brand")
    apart = F.abs(F.col(f"{a}.price") - F.col(f"{b}.price"))

    def goods(side: str) -> Column:
        return F.array_remove(f"{side}.words", F.col(f"{side}.brand"))

    alike = (F.size(_without_partner(goods(a), goods(b))) == 0) & (F.size(_without_partner(goods(b), goods(a))) == 0)
    one_letter = F.levenshtein(brand, other) <= 1
    return {
        # A lost letter is a likelier slip than another letter, which mostly is another brand.
        "brand": F.when(brand == other, 3).when(one_letter & (F.length(brand) != F.length(other)), 2).when(one_letter, 1).otherwise(0),
        "words": F.when(alike, 1).otherwise(0),
        "size": F.when(F.col(f"{a}.size") == F.col(f"{b}.size"), 1).otherwise(0),
        "price": F.when(apart < 0.2, 2).when(apart < 0.5, 1).otherwise(0),
    }


def fit_match_weights(counts: list[tuple[tuple[int, ...], int]], rounds: int = 200) -> dict[tuple[int, ...], float]:
    """Chance of a match for each pattern of agreements, from how often the patterns occur.

    Fits a mixture of matches and other pairs by expectation maximisation; given
    which of the two a pair is, its agreements are taken as independent.
    """
    if not counts:
        return {}
    patterns, n = np.array([p for p, _ in counts]), np.array([c for _, c in counts], float)
    levels = patterns.max() + 1
    # Matches begin as pairs that agree.
    match = np.clip((patterns / np.maximum(patterns.max(axis=0), 1)).mean(axis=1), 0.05, 0.95) ** 4
    for _ in range(rounds):
        likely = []
        for chance in (match, 1 - match):
            weight = n * chance
            by_level = np.array([np.bincount(column, weight, levels) + 0.01 for column in patterns.T])
            by_level /= by_level.sum(axis=1, keepdims=True)
            agreements = np.prod([row[column] for row, column in zip(by_level, patterns.T)], axis=0)
            likely.append(weight.sum() / n.sum() * agreements)
        match = likely[0] / (likely[0] + likely[1])
    return {tuple(p): float(m) for p, m in zip(patterns.tolist(), match)}


def match_names(names: DataFrame, neighbours: int = 12) -> DataFrame:
    """``a, b, probability``: pairs of names with the chance that they mean the same product.

    ``names`` has ``name`` (an id), ``words``, ``brand``, ``size`` and ``price`` (its logarithm).
    """
    row = F.struct("name", "words", "brand", "size", "price")
    blocks = names.select(F.explode(_block_keys(F.col("words"))).alias("key"), row.alias("left"))
    following = Window.partitionBy("key").orderBy("left.size", "left.words", "left.name").rowsBetween(1, neighbours)
    pairs = blocks.withColumn("near", F.collect_list("left").over(following)).select("left", F.explode("near").alias("right"))
    compared = pairs.select(
        F.col("left.name").alias("a"), F.col("right.name").alias("b"), *[c.alias(k) for k, c in _agreements("left", "right").items()]
    )
    compared = compared.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), *AGREEMENTS).distinct().checkpoint()
    counts = [(tuple(r[:-1]), r[-1]) for r in compared.groupBy(*AGREEMENTS).count().collect()]
    weights = [(*pattern, chance) for pattern, chance in fit_match_weights(counts).items()]
    fitted = names.sparkSession.createDataFrame(weights, ", ".join(f"{k} int" for k in AGREEMENTS) + ", probability double")
    return compared.join(F.broadcast(fitted), list(AGREEMENTS)).select("a", "b", "probability", *AGREEMENTS)


def _nearest_groups(unsized: DataFrame, names: DataFrame) -> DataFrame:
    """``listing, group, chance``: for listings without a pack size, the group of their name with the nearest price."""
    known = names.withColumn("stems", _stems(F.col("words"))).select("stems", "brand", "group", F.col("price").alias("usual"), "n")
    met = unsized.withColumn("stems", _stems(F.col("words"))).join(known, ["stems", "brand"])
    # Prices of one product differ by about a tenth between stores.
    fit = F.exp(-F.pow((F.col("price") - F.col("usual")) / 0.1, 2) / 2) + 1e-9
    by_group = met.groupBy("listing", "group").agg(F.sum(F.col("n") * fit).alias("weight"))
    best = by_group.groupBy("listing").agg(
        F.max(F.struct("weight", (-F.col("group")).alias("least"))).alias("best"), F.sum("weight").alias("total")
    )
    return best.select("listing", (-F.col("best.least")).alias("group"), (F.col("best.weight") / F.col("total")).alias("chance"))


def match_store_products(listings: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """``listing_id, grupo, probabilidade, menor_preco, cnpj_menor_preco``: one row per listing.

    Listings with equal ``grupo`` name the same product: same goods, brand and pack
    size.  ``probabilidade`` is the estimated chance that the listing belongs
    there.  Also given are the group's lowest price and its store, the smallest
    tax id if several tie.  Barcodes take no part.  Letter case, accents, the
    order of rows and surplus spaces do not matter.  Listings without any word
    stay alone.
    """
    rows = listings.select(
        F.col("listing_id").alias("listing"), name_words("descricao").alias("words"),
        pack_size(F.col("descricao"), F.col("unidade")).alias("size"), F.ln(F.greatest("valor_unitario", F.lit(0.01))).alias("price"),
    )
    named = with_brands(rows.filter("size(words) > 0")).withColumn("words", F.array_sort("words")).checkpoint()
    sized = named.filter("size IS NOT NULL")
    names = sized.groupBy("words", "brand", "size").agg(F.min("listing").alias("name"), F.avg("price").alias("price"), F.count(F.lit(1)).alias("n"))
    names = names.checkpoint()
    likely = match_names(names).filter(F.col("probability") >= least_probability).checkpoint()
    groups = connected_components(likely, "a", "b").withColumnsRenamed({"node": "name", "component": "group"})
    ends = likely.select(F.explode(F.array("a", "b")).alias("name"), "probability")
    chances = ends.groupBy("name").agg(F.max("probability").alias("chance"))
    names = names.join(groups, "name", "left").join(chances, "name", "left").withColumn("group", F.coalesce("group", "name"))
    names = names.checkpoint()

    placed = sized.join(names.select("words", "brand", "size", "group", "chance"), ["words", "brand", "size"]).select("listing", "group", "chance")
    unsized = named.filter("size IS NULL")
    nearest = _nearest_groups(unsized, names)
    # Names that no store gives a size for.
    rest = unsized.join(nearest, "listing", "left_anti").withColumn("stems", _stems(F.col("words")))
    own = rest.groupBy("stems").agg(F.min("listing").alias("group"))
    placed = placed.unionByName(nearest).unionByName(rest.join(own, "stems").select("listing", "group", F.lit(None).cast("double").alias("chance")))

    grouped = listings.withColumnRenamed("listing_id", "listing").join(placed, "listing", "left").withColumn("group", F.coalesce("group", "listing"))
    cheapest = grouped.groupBy("group").agg(F.min(F.struct("valor_unitario", "cnpj")).alias("best"))
    return grouped.join(cheapest, "group").select(
        F.col("listing").alias("listing_id"), F.col("group").cast("string").alias("grupo"),
        F.coalesce("chance", F.lit(1.0)).alias("probabilidade"), F.col("best.valor_unitario").alias("menor_preco"),
        F.col("best.cnpj").alias("cnpj_menor_preco"),
    )


def pair_quality(groups: DataFrame, listings: DataFrame) -> DataFrame:
    """``precision, recall`` of the groups over all pairs of listings with a 13-digit barcode.

    Of the pairs in one group, the share with equal barcodes; of the pairs with
    equal barcodes, the share in one group.  Pairs are counted, never listed.
    """
    coded = listings.filter(F.col("ean").rlike("^[0-9]{13}$")).select("listing_id", "ean").join(groups.select("listing_id", "grupo"), "listing_id")

    def pairs(*keys: str) -> Column:
        n = F.col("n")
        return coded.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.sum(n * (n - 1) / 2).alias("_".join(keys)))

    counted = pairs("grupo", "ean").join(pairs("grupo")).join(pairs("ean"))
    return counted.select(
        F.try_divide("grupo_ean", "grupo").alias("precision"), F.try_divide("grupo_ean", "ean").alias("recall")
    )
