"""Checking fetched receipt pages against the raw files they became."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recibo.functions import text
from recibo.operators.cleaning import ITEM_CELLS, KEY_TERM, latest_landing, lookup_label
from recibo.operators.numbering import number_within


def _with_text(cells: list[Column]) -> Column:
    """The cells as an array, empty texts as null; null if no cell has text."""
    values = F.array(*[F.nullif(c, F.lit("")) for c in cells])
    return F.when(F.exists(values, lambda c: c.isNotNull()), values)


def audit_landing(parts: DataFrame, raw: DataFrame) -> DataFrame:
    """``chave_de_acesso, source_file, linhas_pagina, linhas_gravadas, situacao`` of every receipt key on a page.

    ``situacao`` is ``not_landed`` if no file holds the key, ``same`` if page and
    file have the same lines in the same order, else ``different``.  Of several
    pages with a key the latest fetched counts, of several files the latest landed.
    ``parts`` are parsed pages and should be materialised, as they are read twice.
    """
    key = F.nullif(text.digits_only(F.col("page_key")), F.lit(""))
    keyed = parts.withColumn("chave_de_acesso", key).filter("chave_de_acesso IS NOT NULL")
    pages = keyed.groupBy("chave_de_acesso").agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))
    page_lines = (
        keyed.join(pages, ["chave_de_acesso", "page_id"], "left_semi")
        .select("chave_de_acesso", F.filter(F.transform("items", lambda r: _with_text([F.get(r, i) for i in range(4)])), lambda r: r.isNotNull()).alias("lines"))
        .select("chave_de_acesso", F.posexplode("lines").alias("n", "on_page"))
    )
    landed = latest_landing(raw)
    times = raw.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    files = (
        lookup_label(raw, [KEY_TERM]).select("source_file", text.digits_only(F.col("value")).alias("chave_de_acesso"))
        .join(pages, "chave_de_acesso", "left_semi").join(times, "source_file")
        .groupBy("chave_de_acesso").agg(F.max(F.struct("landed_at", "source_file"))["source_file"].alias("source_file"))
    )
    lines = landed.withColumn("in_file", _with_text([F.col(c) for c in ITEM_CELLS])).filter("in_file IS NOT NULL")
    file_lines = number_within(lines.join(files, "source_file").select("source_file", "chave_de_acesso", "row_pos", "in_file"), "source_file", "row_pos", "n")
    compared = page_lines.join(file_lines.select("chave_de_acesso", "n", "in_file"), ["chave_de_acesso", "n"], "full").groupBy("chave_de_acesso").agg(
        F.count("on_page").alias("linhas_pagina"), F.count("in_file").alias("linhas_gravadas"),
        F.bool_and(F.col("on_page").eqNullSafe(F.col("in_file"))).alias("same"),
    )
    none = F.lit(0).cast("long")
    return pages.join(files, "chave_de_acesso", "left").join(compared, "chave_de_acesso", "left").select(
        "chave_de_acesso", "source_file", F.coalesce("linhas_pagina", none).alias("linhas_pagina"), F.coalesce("linhas_gravadas", none).alias("linhas_gravadas"),
        F.when(F.col("source_file").isNull(), "not_landed").when(F.coalesce("same", F.lit(True)), "same").otherwise("different").alias("situacao"),
    )
