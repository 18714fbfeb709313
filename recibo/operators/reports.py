"""Purchase reports over the serving tables.

``purchases`` is the flat view every report starts from: one row per receipt
line with its product, receipt header and store.  The reports answer the
questions the pipeline exists for -- have I bought this before, was it
cheaper, and where:

* ``price_by_market``: price range of each product at each store name;
* ``cheapest_market_per_product``: which store names had the lowest price;
* ``spend_by_category``, ``recurrence``, ``monthly_spend``: spend rollups;
* ``average_per_purchase``: receipt total divided by its line count;
* ``approx_monthly_receipts``, ``approx_price_quantiles``: sketch-based
  variants for line tables too large for exact distinct counts or sorts.

Plans aggregate before joining wherever a report does not need every line
joined (spend per category, monthly spend), and every dimension is
broadcast only behind a row-count bound.  Money and quantities are fixed-point
decimals, so sums and line totals are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recibo.schemas import MONEY, QUANTITY

SUM_QUANTITY = "decimal(22,3)"
SUM_SPEND = "decimal(35,5)"


LINE_COLUMNS = (
    "uid", "product_uid", "chave_de_acesso", "reference_date", "codigo", "descricao",
    "quantidade", "unidade", "valor_unitario",
)


def distinct_lines(shopping: DataFrame, columns: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """Receipt lines taken once per ``uid``, keeping ``columns``.

    Rows sharing a uid are copies of one line, so ``distinct`` over the
    needed columns (uid among them) keeps exactly one per uid.  Unlike
    ``dropDuplicates`` it plans a hash aggregate with no aggregate buffers,
    partial on the map side, so copies collapse before the shuffle and no
    sort is needed; selecting first keeps column pruning down to the scan.
    """
    return shopping.select(*dict.fromkeys(("uid", *columns))).distinct()


def with_serving_amounts(lines: DataFrame) -> DataFrame:
    """Round quantity to 3 and price to 2 places (half away from zero) as
    decimals, and add the exact line total ``valor_total_item``."""
    return lines.withColumns(
        {
            "quantidade": F.col("quantidade").try_cast(QUANTITY),
            "valor_unitario": F.col("valor_unitario").try_cast(MONEY),
        }
    ).withColumn("valor_total_item", F.col("quantidade") * F.col("valor_unitario"))


def receipt_stores(nfe_information: DataFrame, market: DataFrame) -> DataFrame:
    """One row per receipt key with its store's tax id, name and state.

    Receipt keys and tax ids are the primary keys of their tables (see
    :mod:`recibo.operators.quality`), so neither side needs de-duplicating.
    """
    headers = nfe_information.select("chave_de_acesso", "cnpj")
    stores = market.select("cnpj", F.col("nome").alias("mercado"), "uf")
    # A few chain stores issue a large share of receipts; adaptive execution
    # broadcasts the stores by their real size or splits those keys.
    return headers.join(stores, "cnpj", "left")


def _product_attributes(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("uid").alias("product_uid"), "tipo_produto", "marca", "categoria", "sub_categoria", "ean"
    )


PURCHASE_COLUMNS = (
    "uid", "reference_date", "data_compra", "mes_compra", "chave_de_acesso", "cnpj", "mercado",
    "uf", "codigo", "descricao", "tipo_produto", "marca", "categoria", "sub_categoria",
    "quantidade", "unidade", "valor_unitario", "valor_total_item", "ean",
)


def purchases(
    shopping: DataFrame,
    products: DataFrame,
    nfe_information: DataFrame,
    market: DataFrame,
    columns: tuple[str, ...] = PURCHASE_COLUMNS,
) -> DataFrame:
    """Flat purchase view: each line left-joined to product, header and store.

    Unmatched sides give nulls and the line is kept.  ``data_compra`` is the
    issue day and ``mes_compra`` the first day of its month; both come from a
    zone-less time, so the printed day never shifts.  Reports that need only
    some ``columns`` ask for them, so the line de-duplication (which cannot
    drop columns below it) shuffles only those.
    """
    wanted = set(columns)
    needed = {"product_uid", "chave_de_acesso"} | (wanted & set(LINE_COLUMNS))
    if wanted & {"data_compra", "mes_compra"}:
        needed.add("reference_date")
    if "valor_total_item" in wanted:
        needed |= {"quantidade", "valor_unitario"}
    lines = distinct_lines(shopping, tuple(c for c in LINE_COLUMNS if c in needed))
    amounts = {}
    if "quantidade" in needed:
        amounts["quantidade"] = F.col("quantidade").try_cast(QUANTITY)
    if "valor_unitario" in needed:
        amounts["valor_unitario"] = F.col("valor_unitario").try_cast(MONEY)
    lines = lines.withColumns(amounts)
    derived = {}
    if "valor_total_item" in wanted:
        derived["valor_total_item"] = F.col("quantidade") * F.col("valor_unitario")
    if "data_compra" in wanted:
        derived["data_compra"] = F.to_date("reference_date")
    if "mes_compra" in wanted:
        derived["mes_compra"] = F.trunc(F.to_date("reference_date"), "month")
    lines = lines.withColumns(derived)
    return (
        lines.join(_product_attributes(products), "product_uid", "left")
        .join(receipt_stores(nfe_information, market), "chave_de_acesso", "left")
        .select(*columns)
    )


PRICE_COLUMNS = ("descricao", "ean", "mercado", "valor_unitario", "reference_date")


def _exact_mean_2dp(cents_sum: str, n: str):
    """Mean of prices from their integer cent sum and count, rounded half
    away from zero to 2 places with integer arithmetic (no double rounding)."""
    q = F.expr(f"(2 * abs({cents_sum}) + {n}) div (2 * {n})")
    signed = F.when(F.col(cents_sum) < 0, -q).otherwise(q)
    return F.when(F.col(n) > 0, (signed.cast("decimal(20,0)") / F.lit(100)).cast(MONEY))


def product_key():
    """What the price reports call a product: its barcode, else its description."""
    return F.coalesce(F.nullif(F.col("ean"), F.lit("")), F.col("descricao"))


def price_by_market(purchase_rows: DataFrame) -> DataFrame:
    """Price range of each product (barcode, else description) per store name.

    Two aggregation steps keep the line-level step hash-based: lines are first
    reduced per (product, store, description, barcode) with numeric buffers
    only -- strings are grouping keys there, which a hash aggregate handles --
    and only that much smaller result takes the greatest description and
    barcode, whose string buffers need a sort-based aggregate.
    """
    fine = (
        purchase_rows.withColumn("produto", product_key())
        .withColumn("_cents", (F.col("valor_unitario") * 100).cast("long"))
        .groupBy("produto", "mercado", "descricao", "ean")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min("valor_unitario").alias("_min"),
            F.sum("_cents").alias("_cents"),
            F.count("_cents").alias("_n"),
            F.max("valor_unitario").alias("_max"),
            F.max("reference_date").alias("_last"),
        )
    )
    grouped = fine.groupBy("produto", "mercado").agg(
        F.max("descricao").alias("descricao"),
        F.max("ean").alias("ean"),
        F.sum("_rows").alias("compras"),
        F.min("_min").alias("preco_min"),
        F.sum("_cents").alias("_cents_sum"),
        F.sum("_n").alias("_n"),
        F.max("_max").alias("preco_max"),
        F.max("_last").alias("ultima_compra"),
    )
    return grouped.select(
        "produto", "descricao", "ean", "mercado", "compras", "preco_min",
        _exact_mean_2dp("_cents_sum", "_n").alias("preco_medio"),
        "preco_max", "ultima_compra",
    )


def cheapest_market_per_product(prices: DataFrame) -> DataFrame:
    """Store names where each product's lowest unit price was paid (ties kept).

    ``prices`` is :func:`price_by_market` output; the window is per product,
    whose rows number at most the store count.
    """
    w = Window.partitionBy("produto")
    return (
        prices.filter(F.col("produto").isNotNull())
        .withColumns(
            {"_best": F.min("preco_min").over(w), "n_mercados": F.count(F.lit(1)).over(w)}
        )
        .filter(F.col("preco_min") == F.col("_best"))
        .select("produto", "mercado", "preco_min", "compras", "ultima_compra", "n_mercados")
    )


def approx_price_quantiles(purchase_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile price per product and store name.

    ``percentile_approx`` merges mergeable sketches on the map side, so a hot
    product/store group costs no more than any other; its rank error is at
    most ``n / accuracy`` and every value returned is an actual price.
    """
    return (
        purchase_rows.withColumn("produto", product_key())
        .groupBy("produto", "mercado")
        .agg(
            F.count(F.lit(1)).alias("compras"),
            F.percentile_approx("valor_unitario", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "produto", "mercado", "compras",
            F.col("_q")[0].alias("preco_p50"), F.col("_q")[1].alias("preco_p90"),
        )
    )


def price_trend_by_product(purchase_rows: DataFrame) -> DataFrame:
    """Monthly price range of each product (barcode, else description)
    across all stores: purchases, stores, least, mean and greatest unit
    price, so a shopper can see whether a product is getting dearer.

    ``purchase_rows`` needs ``ean, descricao, mercado, mes_compra,
    valor_unitario``.  The mean is exact and rounded half away from zero.
    """
    rows = (
        purchase_rows.withColumn("produto", product_key())
        .withColumn("_cents", (F.col("valor_unitario") * 100).cast("long"))
    )
    per_store = rows.groupBy("produto", "mes_compra", "mercado").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("valor_unitario").alias("_min"),
        F.max("valor_unitario").alias("_max"),
        F.sum("_cents").alias("_cents"),
        F.count("_cents").alias("_n"),
    )
    monthly = per_store.groupBy("produto", "mes_compra").agg(
        F.sum("_rows").alias("compras"),
        F.count("mercado").alias("mercados"),
        F.min("_min").alias("preco_min"),
        F.sum("_cents").alias("_cents_sum"),
        F.sum("_n").alias("_n"),
        F.max("_max").alias("preco_max"),
    )
    return monthly.select(
        "produto", "mes_compra", "compras", "mercados", "preco_min",
        _exact_mean_2dp("_cents_sum", "_n").alias("preco_medio"), "preco_max",
    )


def spend_by_category(
    shopping: DataFrame, products: DataFrame
) -> DataFrame:
    """Lines, total quantity and exact spend per (categoria, tipo_produto).

    Lines are first summed per product, so the join to products carries one
    row per product instead of one per line; null categories form a group.
    """
    per_product = (
        with_serving_amounts(distinct_lines(shopping, ("product_uid", "quantidade", "valor_unitario")))
        .groupBy("product_uid")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("quantidade").alias("_q"),
            F.sum("valor_total_item").alias("_g"),
        )
    )
    categories = products.select(F.col("uid").alias("product_uid"), "categoria", "tipo_produto")
    return (
        per_product.join(categories, "product_uid", "left")
        .groupBy("categoria", "tipo_produto")
        .agg(
            F.sum("_n").alias("itens"),
            F.sum("_q").cast(SUM_QUANTITY).alias("qtd_total"),
            F.sum("_g").cast(SUM_SPEND).alias("gasto_total"),
        )
    )


def recurrence(shopping: DataFrame) -> DataFrame:
    """Per description as stored: distinct purchase days, first and last
    purchase, total quantity and exact spend.  Needs no join at all."""
    return (
        with_serving_amounts(distinct_lines(shopping, ("descricao", "reference_date", "quantidade", "valor_unitario")))
        .groupBy("descricao")
        .agg(
            F.count_distinct(F.to_date("reference_date")).alias("vezes_comprado"),
            F.min("reference_date").alias("primeira_compra"),
            F.max("reference_date").alias("ultima_compra"),
            F.sum("quantidade").cast(SUM_QUANTITY).alias("qtd_total"),
            F.sum("valor_total_item").cast(SUM_SPEND).alias("gasto_total"),
        )
    )


def _receipt_month_spend(shopping: DataFrame) -> DataFrame:
    lines = distinct_lines(shopping, ("chave_de_acesso", "reference_date", "quantidade", "valor_unitario"))
    return (
        with_serving_amounts(lines)
        .withColumn("mes_compra", F.trunc(F.to_date("reference_date"), "month"))
        .groupBy("chave_de_acesso", "mes_compra")
        .agg(F.sum("valor_total_item").alias("_g"))
    )


def monthly_spend(
    shopping: DataFrame,
    nfe_information: DataFrame,
    market: DataFrame,
) -> DataFrame:
    """Distinct receipts and exact spend per (month, store name).

    Lines are summed per (receipt, month) before the header join, so the join
    and the final group see one row per receipt-month; a receipt key then
    occurs once per group, which makes the distinct count a plain count.
    """
    return (
        _receipt_month_spend(shopping)
        .join(receipt_stores(nfe_information, market), "chave_de_acesso", "left")
        .groupBy("mes_compra", "mercado")
        .agg(
            F.count("chave_de_acesso").alias("notas"),
            F.sum("_g").cast(SUM_SPEND).alias("gasto_total"),
        )
    )


def approx_monthly_receipts(
    shopping: DataFrame,
    nfe_information: DataFrame,
    market: DataFrame,
    rsd: float = 0.01,
) -> DataFrame:
    """Monthly spend with a HyperLogLog++ estimate of distinct receipts.

    Same plan as :func:`monthly_spend` up to the last aggregate, which keeps
    a mergeable sketch of receipt keys per (month, store) instead of an exact
    count; the spend stays an exact decimal sum.
    """
    return (
        _receipt_month_spend(shopping)
        .join(receipt_stores(nfe_information, market), "chave_de_acesso", "left")
        .groupBy("mes_compra", "mercado")
        .agg(
            F.approx_count_distinct("chave_de_acesso", rsd).cast("long").alias("notas_aprox"),
            F.sum("_g").cast(SUM_SPEND).alias("gasto_total"),
        )
    )


def average_per_purchase(shopping: DataFrame, nfe_information: DataFrame) -> DataFrame:
    """Receipt total divided by its number of lines, ordered by issue time.

    Lines are counted per (issue time, receipt) before the header join.  A
    group without a header keeps null total and average.
    """
    counts = (
        distinct_lines(shopping, ("reference_date", "chave_de_acesso"))
        .groupBy("reference_date", "chave_de_acesso")
        .agg(F.count(F.lit(1)).alias("qtd_produtos"))
    )
    totals = nfe_information.select(
        "chave_de_acesso", F.col("valor_total").try_cast(MONEY).alias("valor_total_do_servico")
    )
    return (
        counts.join(totals, "chave_de_acesso", "left")
        .select(
            "reference_date",
            "qtd_produtos",
            "valor_total_do_servico",
            (F.col("valor_total_do_servico").cast("double") / F.col("qtd_produtos")).alias("media_valor"),
        )
        .orderBy("reference_date")
    )


# Reference SQL (DuckDB dialect) for each report, over tables registered as
# views under their own names.  Tests compare the DataFrame plans with these.
_LINES_SQL = """
lines AS (
  SELECT * EXCLUDE (quantidade, valor_unitario),
         CAST(CAST(quantidade AS VARCHAR) AS DECIMAL(12,3)) AS quantidade,
         CAST(CAST(valor_unitario AS VARCHAR) AS DECIMAL(12,2)) AS valor_unitario
  FROM shopping QUALIFY row_number() OVER (PARTITION BY uid) = 1
),
prods AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY uid) = 1),
heads AS (SELECT * FROM nfe_information QUALIFY row_number() OVER (PARTITION BY chave_de_acesso) = 1),
stores AS (SELECT * FROM market QUALIFY row_number() OVER (PARTITION BY cnpj) = 1)
"""

PURCHASES_SQL = f"""
WITH {_LINES_SQL}
SELECT l.uid, l.reference_date, CAST(l.reference_date AS DATE) AS data_compra,
       CAST(date_trunc('month', l.reference_date) AS DATE) AS mes_compra,
       l.chave_de_acesso, h.cnpj, m.nome AS mercado, m.uf, l.codigo, l.descricao,
       p.tipo_produto, p.marca, p.categoria, p.sub_categoria,
       l.quantidade, l.unidade, l.valor_unitario,
       CAST(l.quantidade * l.valor_unitario AS DECIMAL(25,5)) AS valor_total_item, p.ean
FROM lines l
LEFT JOIN prods p ON l.product_uid = p.uid
LEFT JOIN heads h ON l.chave_de_acesso = h.chave_de_acesso
LEFT JOIN stores m ON h.cnpj = m.cnpj
"""

PRICE_BY_MARKET_SQL = f"""
WITH p AS ({PURCHASES_SQL}),
g AS (
  SELECT coalesce(nullif(ean, ''), descricao) AS produto, mercado,
         max(descricao) AS descricao, max(ean) AS ean, count(*) AS compras,
         min(valor_unitario) AS preco_min, max(valor_unitario) AS preco_max,
         CAST(sum(CAST(valor_unitario * 100 AS BIGINT)) AS BIGINT) AS cents,
         count(valor_unitario) AS n, max(reference_date) AS ultima_compra
  FROM p GROUP BY ALL
)
SELECT produto, descricao, ean, mercado, compras, preco_min,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(20,0)) / 100 AS DECIMAL(12,2)) AS preco_medio,
       preco_max, ultima_compra
FROM g
"""

SPEND_BY_CATEGORY_SQL = f"""
WITH p AS ({PURCHASES_SQL})
SELECT categoria, tipo_produto, count(*) AS itens,
       CAST(sum(quantidade) AS DECIMAL(22,3)) AS qtd_total,
       CAST(sum(valor_total_item) AS DECIMAL(35,5)) AS gasto_total
FROM p GROUP BY categoria, tipo_produto
"""

RECURRENCE_SQL = f"""
WITH p AS ({PURCHASES_SQL})
SELECT descricao, count(DISTINCT data_compra) AS vezes_comprado,
       min(reference_date) AS primeira_compra, max(reference_date) AS ultima_compra,
       CAST(sum(quantidade) AS DECIMAL(22,3)) AS qtd_total,
       CAST(sum(valor_total_item) AS DECIMAL(35,5)) AS gasto_total
FROM p GROUP BY descricao
"""

MONTHLY_SPEND_SQL = f"""
WITH p AS ({PURCHASES_SQL})
SELECT mes_compra, mercado, count(DISTINCT chave_de_acesso) AS notas,
       CAST(sum(valor_total_item) AS DECIMAL(35,5)) AS gasto_total
FROM p GROUP BY mes_compra, mercado
"""

AVERAGE_PER_PURCHASE_SQL = f"""
WITH {_LINES_SQL},
c AS (SELECT reference_date, chave_de_acesso, count(*) AS qtd_produtos FROM lines GROUP BY ALL)
SELECT c.reference_date, c.qtd_produtos,
       CAST(CAST(h.valor_total AS VARCHAR) AS DECIMAL(12,2)) AS valor_total_do_servico,
       CAST(CAST(CAST(h.valor_total AS VARCHAR) AS DECIMAL(12,2)) AS DOUBLE) / c.qtd_produtos AS media_valor
FROM c LEFT JOIN heads h ON c.chave_de_acesso = h.chave_de_acesso
ORDER BY c.reference_date
"""

PRICE_TREND_BY_PRODUCT_SQL = f"""
WITH p AS ({PURCHASES_SQL}),
g AS (
  SELECT coalesce(nullif(ean, ''), descricao) AS produto, mes_compra,
         count(*) AS compras, count(DISTINCT mercado) AS mercados,
         min(valor_unitario) AS preco_min, max(valor_unitario) AS preco_max,
         CAST(sum(CAST(valor_unitario * 100 AS BIGINT)) AS BIGINT) AS cents,
         count(valor_unitario) AS n
  FROM p GROUP BY ALL
)
SELECT produto, mes_compra, compras, mercados, preco_min,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(20,0)) / 100 AS DECIMAL(12,2)) AS preco_medio,
       preco_max
FROM g
"""

CHEAPEST_MARKET_PER_PRODUCT_SQL = f"""
WITH pb AS ({PRICE_BY_MARKET_SQL}),
w AS (
  SELECT *, min(preco_min) OVER (PARTITION BY produto) AS best,
         count(*) OVER (PARTITION BY produto) AS n_mercados
  FROM pb WHERE produto IS NOT NULL
)
SELECT produto, mercado, preco_min, compras, ultima_compra, n_mercados
FROM w WHERE preco_min = best
"""


def savings_per_receipt(
    shopping: DataFrame, products: DataFrame, nfe_information: DataFrame, market: DataFrame
) -> DataFrame:
    """What each receipt cost against the same products at today's best prices.

    A store's latest price of a product is the one of its last purchase there
    (the lowest if several tie).  ``menor_custo`` takes each product at the
    lowest of these over all stores; ``economia`` is what that would save.
    Prices come down to one row per product before they meet the receipts.
    """
    lines = purchases(
        shopping, products, nfe_information, market,
        ("chave_de_acesso", "descricao", "ean", "mercado", "reference_date", "quantidade", "valor_unitario", "valor_total_item"),
    ).withColumn("produto", product_key())
    latest = lines.groupBy("produto", "mercado").agg(
        F.max(F.struct("reference_date", (-F.col("valor_unitario")).alias("minus_price"))).alias("last")
    )
    best = latest.groupBy("produto").agg((-F.max("last.minus_price")).cast(MONEY).alias("best_price"))
    bought = lines.groupBy("chave_de_acesso", "produto").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantidade").alias("amount"), F.sum("valor_total_item").alias("paid")
    )
    cost = F.sum(F.col("amount").cast(SUM_QUANTITY) * F.col("best_price")).cast(SUM_SPEND)
    return (
        bought.join(best, "produto", "left")
        .groupBy("chave_de_acesso")
        .agg(F.sum("n").alias("itens"), F.sum("paid").cast(SUM_SPEND).alias("valor_pago"), cost.alias("menor_custo"))
        .withColumn("economia", (F.col("valor_pago") - F.col("menor_custo")).cast(SUM_SPEND))
    )
