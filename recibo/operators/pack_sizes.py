"""Prices per kilo and litre, so that packs of different sizes can be compared.

Goods sold by weight or volume have the price of a kilo or litre already.  For
packs the size stands in the description: ``ARROZ 5KG``, ``SUCO UVA 1,5 L``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recibo.operators.reports import PURCHASES_SQL

MEASURE_COLUMNS = ("reference_date", "mercado", "descricao", "tipo_produto", "unidade", "valor_unitario")
# A number and its unit.  Cleaning turns a decimal comma into a space, which is
# told from the space between two numbers only for kilos and litres.
_SIZE = r"(?i)(?:[0-9]+(?:[,. ][0-9]+)? ?(?:KG|L)|[0-9]+(?:[,.][0-9]+)? ?(?:G|ML))(?![\p{L}\p{N}_])"
_GROUP = ["tipo_produto", "medida"]


def pack_size(unit: Column, description: Column) -> Column:
    """``struct<medida, tamanho>``: ``KG`` or ``L`` and how many of them a price is for; null if unknown."""
    sold_by = F.upper(F.trim(unit))
    found = F.upper(F.try_element_at(F.regexp_extract_all(description, F.lit(_SIZE), F.lit(0)), F.lit(-1)))
    number = F.translate(F.regexp_extract(found, r"^[0-9]+(?:[,. ][0-9]+)?", 0), ", ", "..").try_cast("decimal(20,6)")
    small = found.rlike("[0-9 ]G$|ML$")
    size = F.when(small, (number / 1000).cast("decimal(20,6)")).otherwise(number)
    named = F.struct(F.when(found.endswith("G"), "KG").otherwise("L").alias("medida"), size.alias("tamanho"))
    whole = F.struct(sold_by.alias("medida"), F.lit(1).cast("decimal(20,6)").alias("tamanho"))
    return F.when(sold_by.isin("KG", "L"), whole).when(size > 0, named)


def price_per_measure(purchases: DataFrame) -> DataFrame:
    """Latest price per kilo or litre of each product at each store, ranked within its product type.

    Lines without a size are left out.  Of several lines at the latest time the
    lowest price counts.  Products without a type have no rank.
    """
    sized = purchases.withColumn("pack", pack_size(F.col("unidade"), F.col("descricao"))).filter("pack IS NOT NULL")
    price = (F.col("valor_unitario") / F.col("pack.tamanho")).try_cast("decimal(16,2)")
    latest = F.max(F.struct("reference_date", (-price).alias("minus_price")))
    rows = sized.groupBy("tipo_produto", F.col("pack.medida").alias("medida"), "descricao", "mercado").agg(
        (-latest["minus_price"]).cast("decimal(16,2)").alias("preco_medida")
    )
    # Ranks come from one row per price, so a type with very many products stays small.
    ranked_by = [*_GROUP, "preco_medida"]
    prices = rows.groupBy(*ranked_by).agg(F.count(F.lit(1)).alias("n"))
    # Products without a type get no rank, so their prices need not meet in one task.
    apart = F.when(F.col("tipo_produto").isNull(), F.col("preco_medida"))
    lower = F.sum("n").over(Window.partitionBy(*_GROUP, apart).orderBy("preco_medida").rowsBetween(Window.unboundedPreceding, -1))
    ranks = prices.select(*[F.col(c).alias(f"_{c}") for c in ranked_by], (F.coalesce(lower, F.lit(0)) + 1).alias("posicao"))
    # Nulls match too: leaving them out on one side would make Spark compute the rows once for each side.
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ranked_by])
    has_rank = F.col("tipo_produto").isNotNull() & F.col("preco_medida").isNotNull()
    return rows.join(ranks, same, "left").select(
        "tipo_produto", "medida", "descricao", "mercado", "preco_medida", F.when(has_rank, F.col("posicao")).alias("posicao")
    )


# Reference SQL (DuckDB dialect) over the serving tables.
PRICE_PER_MEASURE_SQL = f"""
WITH found AS (
  SELECT *, upper(trim(unidade)) AS sold_by,
    upper(regexp_extract_all(descricao,
      '(?i)((?:[0-9]+(?:[,. ][0-9]+)? ?(?:KG|L)|[0-9]+(?:[,.][0-9]+)? ?(?:G|ML)))(?:[^\\pL\\pN_]|$)', 1)[-1]) AS size_text
  FROM ({PURCHASES_SQL})
), sized AS (
  SELECT *,
    CASE WHEN sold_by IN ('KG', 'L') THEN sold_by WHEN size_text LIKE '%G' THEN 'KG' ELSE 'L' END AS medida,
    CASE WHEN sold_by IN ('KG', 'L') THEN 1
         ELSE CAST(translate(regexp_extract(size_text, '^[0-9]+(?:[,. ][0-9]+)?'), ', ', '..') AS DOUBLE)
              / CASE WHEN regexp_matches(size_text, '[0-9 ]G$|ML$') THEN 1000 ELSE 1 END END AS tamanho
  FROM found WHERE sold_by IN ('KG', 'L') OR size_text <> ''
), latest AS (
  SELECT tipo_produto, medida, descricao, mercado, reference_date,
    CAST(round(CAST(min(valor_unitario / tamanho) AS DECIMAL(30,12)), 2) AS DECIMAL(16,2)) AS preco_medida
  FROM sized WHERE tamanho > 0 GROUP BY tipo_produto, medida, descricao, mercado, reference_date
  QUALIFY row_number() OVER (PARTITION BY tipo_produto, medida, descricao, mercado ORDER BY reference_date DESC) = 1
)
SELECT tipo_produto, medida, descricao, mercado, preco_medida,
  CASE WHEN tipo_produto IS NOT NULL THEN rank() OVER (PARTITION BY tipo_produto, medida ORDER BY preco_medida) END AS posicao
FROM latest
"""
