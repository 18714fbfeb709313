"""Prices over time: what a product cost before, and how prices move.

Both jobs read purchase rows (:func:`recibo.operators.reports.purchases`).  A
product is its barcode or, without one, its description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recibo.operators.reports import PURCHASES_SQL, product_key
from recibo.schemas import MONEY

HISTORY_COLUMNS = ("uid", "descricao", "ean", "reference_date", "mercado", "valor_unitario")
INDEX_COLUMNS = ("descricao", "ean", "mes_compra", "valor_unitario")


def compare_with_past_purchases(purchase_rows: DataFrame) -> DataFrame:
    """For every line: was the product bought before, for less, and where?

    Earlier purchases are those of the same product at a strictly earlier
    time, at any store.  A line without a product or a time has none.

    A product on a large share of all lines must not end up in one task, so
    its history is taken in two steps: what the days before came to, from one
    row per product and day, and what came earlier on the same day.
    """
    at = F.unix_micros(F.col("reference_date").cast("timestamp"))
    lines = purchase_rows.withColumns({"produto": product_key(), "day": F.to_date("reference_date"), "at": at})
    latest = F.struct("reference_date", (-F.col("valor_unitario")).alias("minus_price"))
    lowest = F.when(
        F.col("valor_unitario").isNotNull(),
        F.struct("valor_unitario", (-F.col("at")).alias("minus_at"), F.col("mercado").isNull().alias("unnamed"), "mercado", "reference_date"),
    )
    known = lines.filter("produto IS NOT NULL AND day IS NOT NULL")
    days = known.groupBy("produto", "day").agg(
        F.count(F.lit(1)).alias("n"), F.max(latest).alias("latest"), F.min(lowest).alias("lowest")
    )
    before = Window.partitionBy("produto").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "produto", "day", F.sum("n").over(before).alias("n_before"),
        F.max("latest").over(before).alias("latest_before"), F.min("lowest").over(before).alias("lowest_before"),
    )
    earlier = Window.partitionBy("produto", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    same_day = known.withColumns(
        {
            "n": F.count(F.lit(1)).over(earlier),
            "latest": F.max(latest).over(earlier),
            "lowest": F.min(lowest).over(earlier),
        }
    ).join(days, ["produto", "day"]).withColumns(
        {
            "n": F.col("n") + F.coalesce("n_before", F.lit(0)),
            "latest": F.coalesce("latest", "latest_before"),
            "lowest": F.least("lowest", "lowest_before"),
        }
    )
    unknown = lines.filter("produto IS NULL OR day IS NULL").withColumn("n", F.lit(0).cast("long"))
    return same_day.unionByName(unknown, allowMissingColumns=True).select(
        "uid", "produto", "reference_date", "mercado", "valor_unitario",
        F.col("n").alias("compras_anteriores"),
        F.col("latest.reference_date").alias("ultima_compra"),
        (-F.col("latest.minus_price")).cast(MONEY).alias("ultimo_preco"),
        F.col("lowest.valor_unitario").alias("menor_preco"),
        F.col("lowest.reference_date").alias("menor_preco_data"),
        F.col("lowest.mercado").alias("menor_preco_mercado"),
        (F.col("lowest.valor_unitario") < F.col("valor_unitario")).alias("estava_mais_barato"),
    )


def price_index_by_month(purchase_rows: DataFrame) -> DataFrame:
    """Monthly index of the prices paid for products that were bought again.

    Each month is compared with the month of purchases before it: the factor
    is the geometric mean of price / earlier price over the products bought
    in both, each counting once.  The index starts at 100.
    """
    rows = purchase_rows.withColumn("produto", product_key()).filter("mes_compra IS NOT NULL")
    prices = rows.groupBy("produto", "mes_compra").agg(F.avg(F.col("valor_unitario").cast("double")).alias("price"))
    # One row per month: small at any size, so it can be ordered as a whole.
    calendar = Window.orderBy("mes_compra")
    months = rows.select("mes_compra").distinct().withColumn("month_before", F.lag("mes_compra").over(calendar))
    per_product = Window.partitionBy("produto").orderBy("mes_compra")
    changes = (
        prices.filter("produto IS NOT NULL")
        .withColumns({"price_before": F.lag("price").over(per_product), "bought_before": F.lag("mes_compra").over(per_product)})
        .filter("price > 0 AND price_before > 0")
        .groupBy("mes_compra", "bought_before")
        .agg(F.count(F.lit(1)).alias("produtos"), F.avg(F.ln(F.col("price") / F.col("price_before"))).alias("log_factor"))
        .withColumnRenamed("bought_before", "month_before")
    )
    return months.join(changes, ["mes_compra", "month_before"], "left").select(
        "mes_compra",
        F.coalesce("produtos", F.lit(0)).alias("produtos"),
        F.exp("log_factor").alias("fator"),
        (100 * F.exp(F.coalesce(F.sum("log_factor").over(calendar), F.lit(0.0)))).alias("indice"),
    )


# The same results in DuckDB's SQL, over tables registered under their names.
COMPARE_WITH_PAST_PURCHASES_SQL = f"""
WITH p AS (SELECT *, coalesce(nullif(ean, ''), descricao) AS produto FROM ({PURCHASES_SQL})),
e AS (
  SELECT l.uid, count(*) AS n, max(o.reference_date) AS last_at, min(o.valor_unitario) AS low
  FROM p l JOIN p o ON o.produto = l.produto AND o.reference_date < l.reference_date GROUP BY l.uid
),
lows AS (
  SELECT e.uid, max(o.reference_date) AS low_at
  FROM e JOIN p l USING (uid) JOIN p o ON o.produto = l.produto AND o.reference_date < l.reference_date AND o.valor_unitario = e.low
  GROUP BY e.uid
)
SELECT l.uid, l.produto, l.reference_date, l.mercado, l.valor_unitario, coalesce(n, 0) AS compras_anteriores,
       last_at AS ultima_compra,
       (SELECT min(valor_unitario) FROM p o WHERE o.produto = l.produto AND o.reference_date = last_at) AS ultimo_preco,
       low AS menor_preco, low_at AS menor_preco_data,
       (SELECT min(mercado) FROM p o WHERE o.produto = l.produto AND o.reference_date = low_at AND o.valor_unitario = low) AS menor_preco_mercado,
       low < l.valor_unitario AS estava_mais_barato
FROM p l LEFT JOIN e USING (uid) LEFT JOIN lows USING (uid)
"""

PRICE_INDEX_BY_MONTH_SQL = f"""
WITH p AS (
  SELECT coalesce(nullif(ean, ''), descricao) AS produto, mes_compra, avg(CAST(valor_unitario AS DOUBLE)) AS price
  FROM ({PURCHASES_SQL}) WHERE mes_compra IS NOT NULL GROUP BY ALL
),
m AS (SELECT mes_compra, lag(mes_compra) OVER (ORDER BY mes_compra) AS earlier FROM (SELECT DISTINCT mes_compra FROM p)),
f AS (
  SELECT m.mes_compra, count(o.price) AS produtos, exp(avg(ln(n.price / o.price))) AS fator
  FROM m LEFT JOIN p n ON n.mes_compra = m.mes_compra AND n.price > 0
  LEFT JOIN p o ON o.mes_compra = m.earlier AND o.produto = n.produto AND o.price > 0 GROUP BY ALL
)
SELECT mes_compra, produtos, fator, 100 * exp(coalesce(sum(ln(fator)) OVER (ORDER BY mes_compra), 0)) AS indice FROM f
"""
