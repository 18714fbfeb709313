"""Spend at every level of the catalogue, and over rolling years from stored monthly parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recibo.operators.reports import PURCHASES_SQL, SUM_SPEND, product_key

LEVELS = ("categoria", "sub_categoria", "descricao")
DRILLDOWN_COLUMNS = (*LEVELS, "valor_total_item")
PART_COLUMNS = ("mes_compra", "mercado", "valor_total_item", "chave_de_acesso", "descricao", "ean")
# Sketches of 2**14 registers: distinct counts within 1% in two cases of three.
_SKETCH_BITS = 14


def spend_drilldown(purchases: DataFrame) -> DataFrame:
    """Lines and spend of everything, each category, subcategory and product, with the share of the level above.

    ``nivel`` is 0 for everything and 3 for products.  Columns that a level does not
    group by are null; a null category in the data is a group of its own there.
    """
    sets = [[F.col(c) for c in LEVELS[:n]] for n in range(len(LEVELS) + 1)]
    # Three bits tell which columns a row does not group by: 7, 3, 1 and 0.
    level = F.lit(3) - F.length(F.replace(F.bin(F.grouping_id()), F.lit("0")))
    levels = purchases.groupingSets(sets, *[F.col(c) for c in LEVELS]).agg(
        level.cast("int").alias("nivel"), F.count(F.lit(1)).alias("itens"), F.sum("valor_total_item").cast(SUM_SPEND).alias("gasto_total")
    ).filter("itens > 0")
    above = levels.select((F.col("nivel") + 1).alias("of"), F.col("categoria").alias("c"), F.col("sub_categoria").alias("s"), F.col("gasto_total").alias("whole"))
    inside = (
        (F.col("nivel") == F.col("of"))
        & F.when(F.col("nivel") > 1, F.col("categoria")).eqNullSafe(F.col("c"))
        & F.when(F.col("nivel") > 2, F.col("sub_categoria")).eqNullSafe(F.col("s"))
    )
    share = F.col("gasto_total").cast("double") / F.nullif(F.col("whole").cast("double"), F.lit(0.0))
    return levels.join(above.filter("of < 4"), inside, "left").select("nivel", *LEVELS, "itens", "gasto_total", share.alias("participacao"))


def monthly_parts(purchases: DataFrame) -> DataFrame:
    """Spend, and sketches of receipts and products, per month and store: parts that can be merged."""
    return purchases.groupBy("mes_compra", "mercado").agg(
        F.sum("valor_total_item").cast(SUM_SPEND).alias("gasto"),
        F.hll_sketch_agg("chave_de_acesso", _SKETCH_BITS).alias("notas"), F.hll_sketch_agg(product_key(), _SKETCH_BITS).alias("produtos"),
    )


def rolling_year_report(parts: DataFrame) -> DataFrame:
    """Spend, receipts and different products of the twelve months that end with each month, per store.

    Reads only the monthly parts.  Something bought in several months counts once.
    """
    reached = F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.add_months("mes_compra", i)))
    spread = parts.withColumn("month", reached)
    years = spread.groupBy("month", "mercado").agg(
        F.sum("gasto").cast(SUM_SPEND).alias("gasto_12m"),
        F.hll_sketch_estimate(F.hll_union_agg("notas")).alias("notas_12m"),
        F.hll_sketch_estimate(F.hll_union_agg("produtos")).alias("produtos_12m"),
        F.bool_or(F.col("month") == F.col("mes_compra")).alias("bought"),
    )
    return years.filter("bought").select(F.col("month").alias("mes_compra"), "mercado", "gasto_12m", "notas_12m", "produtos_12m")


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their own names; the second gives the exact counts that the report estimates.
SPEND_DRILLDOWN_SQL = f"""
WITH purchases AS ({PURCHASES_SQL}),
levels AS (
  SELECT 3 - bit_count(grouping_id(categoria, sub_categoria, descricao)::INT)::INT AS nivel, categoria, sub_categoria, descricao,
         count(*) AS itens, sum(valor_total_item)::DECIMAL(35,5) AS gasto_total
  FROM purchases GROUP BY GROUPING SETS ((), (categoria), (categoria, sub_categoria), (categoria, sub_categoria, descricao))
)
SELECT a.nivel::INT AS nivel, a.categoria, a.sub_categoria, a.descricao, a.itens, a.gasto_total,
       a.gasto_total::DOUBLE / nullif(b.gasto_total::DOUBLE, 0) AS participacao
FROM levels a LEFT JOIN levels b ON b.nivel = a.nivel - 1
  AND (a.nivel < 2 OR a.categoria IS NOT DISTINCT FROM b.categoria) AND (a.nivel < 3 OR a.sub_categoria IS NOT DISTINCT FROM b.sub_categoria)
WHERE a.itens > 0
"""

ROLLING_YEAR_SQL = f"""
WITH purchases AS ({PURCHASES_SQL}), months AS (SELECT DISTINCT mes_compra, mercado FROM purchases)
SELECT m.mes_compra, m.mercado, sum(p.valor_total_item)::DECIMAL(35,5) AS gasto_12m, count(DISTINCT p.chave_de_acesso) AS notas_12m,
       count(DISTINCT coalesce(nullif(p.ean, ''), p.descricao)) AS produtos_12m
FROM months m JOIN purchases p ON p.mercado IS NOT DISTINCT FROM m.mercado
  AND p.mes_compra BETWEEN m.mes_compra - INTERVAL 11 MONTH AND m.mes_compra
GROUP BY ALL
"""
