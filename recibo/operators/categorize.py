"""Suggest workbook categories for products the category workbook misses.

A multinomial naive Bayes model over description words, trained and applied
with DataFrame aggregations:

* words: the description folded to lower-case ASCII and split on anything
  that is not a letter or digit; one-letter tokens are dropped;
* training: word counts per category over products the workbook covers,
  plus the number of such products per category (the prior);
* scoring: for each product, only categories that share at least one word
  with it are scored (a sparse join on word); a product sharing no word
  with any category gets the most frequent category.

With Laplace smoothing the log-likelihood of category ``c`` for a product of
``n`` words is ``log P(c) - n log(T_c + V) + sum over its words w seen in c
of log(count(w, c) + 1)``, where ``T_c`` is the word total of ``c`` and
``V`` the vocabulary size, so unseen (word, category) pairs need no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recibo.functions.text import fold_ascii
from recibo.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from recibo.operators.model import category_lookup_dedup


def description_words(df: DataFrame, id_col: str = "uid") -> DataFrame:
    """``(id, word)`` tokens of each description, repeats kept."""
    tokens = F.split(F.lower(fold_ascii(F.col("descricao"))), r"[^a-z0-9]+")
    return (
        df.select(id_col, F.explode(tokens).alias("word"))
        .filter(F.length("word") >= 2)
    )


def train(labelled: DataFrame, label_col: str = "categoria") -> tuple[DataFrame, DataFrame, int]:
    """Word counts per category, per-category stats and the vocabulary size.

    ``labelled`` has ``uid, descricao`` and the label column.
    """
    words = description_words(labelled).join(labelled.select("uid", label_col), "uid")
    word_counts = words.groupBy(label_col, "word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = word_counts.select("word").distinct().count()
    docs = labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("docs"))
    totals = word_counts.groupBy(label_col).agg(F.sum("n").alias("total"))
    n_docs = docs.agg(F.sum("docs").alias("n")).first()["n"] or 0
    stats = docs.join(totals, label_col, "left").select(
        label_col,
        (F.log("docs") - F.log(F.lit(max(n_docs, 1)))).alias("log_prior"),
        F.log(F.coalesce("total", F.lit(0)) + F.lit(vocabulary)).alias("log_norm"),
        "docs",
    )
    return word_counts, stats, vocabulary


def predict(
    products: DataFrame,
    word_counts: DataFrame,
    stats: DataFrame,
    label_col: str = "categoria",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Most likely category per product: ``uid, categoria_sugerida, score,
    palavras`` (words shared with the chosen category)."""
    words = description_words(products)
    n_words = words.groupBy("uid").agg(F.count(F.lit(1)).alias("n_words"))
    evidence = (
        words.join(bounded_broadcast(word_counts, broadcast_rows), "word")
        .groupBy("uid", label_col)
        .agg(F.sum(F.log(F.col("n") + 1)).alias("gain"), F.count(F.lit(1)).alias("shared"))
    )
    scored = (
        evidence.join(n_words, "uid")
        .join(bounded_broadcast(stats, broadcast_rows), label_col)
        .withColumn("score", F.col("log_prior") - F.col("n_words") * F.col("log_norm") + F.col("gain"))
    )
    best = scored.groupBy("uid").agg(F.max(F.struct("score", label_col, "shared")).alias("b"))
    fallback = stats.orderBy(F.desc("docs"), label_col).select(label_col).first()
    fallback_label = fallback[label_col] if fallback else None
    return (
        products.select("uid").distinct().join(best, "uid", "left")
        .select(
            "uid",
            F.coalesce(F.col(f"b.{label_col}"), F.lit(fallback_label)).alias("categoria_sugerida"),
            F.col("b.score").alias("score"),
            F.coalesce(F.col("b.shared"), F.lit(0)).alias("palavras"),
        )
    )


def predict_product_category(
    products: DataFrame, lookup: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Suggested ``categoria`` for products whose description the workbook
    lacks, learned from the products it covers."""
    cats = category_lookup_dedup(lookup).select("descricao", "categoria")
    matched = products.select("uid", "codigo", "descricao").join(
        bounded_broadcast(cats, broadcast_rows), "descricao", "left"
    )
    covered = matched.filter(F.col("categoria").isNotNull())
    missing = matched.filter(F.col("categoria").isNull()).drop("categoria")
    word_counts, stats, _ = train(covered)
    suggested = predict(missing, word_counts, stats, broadcast_rows=broadcast_rows)
    return missing.join(suggested, "uid").select(
        "uid", "codigo", "descricao", "categoria_sugerida", "score", "palavras"
    )
