"""Which store is cheaper overall, whatever was bought there.

The logarithm of a price is modelled as a level of the product plus a level of
the store, fitted by least squares.  The equations of the stores are solved by
conjugate gradients: each step is one pass over the mean prices, and only sums
over all stores reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recibo.operators.components import connected_components
from recibo.operators.joins import bounded_broadcast
from recibo.operators.reports import product_key

PRICE_LEVEL_COLUMNS = ("descricao", "ean", "mercado", "valor_unitario")


def _apart_from_others(prices: DataFrame, value: str) -> DataFrame:
    """``store, apart``: how far a store's values are from the means of its products, summed."""
    product = Window.partitionBy("produto")  # a row per store at most
    apart = F.col(value) - F.avg(value).over(product)
    return prices.select("store", apart.alias("apart")).groupBy("store").agg(F.sum("apart").alias("apart"))


def _fit_levels(prices: DataFrame, precision: float) -> DataFrame:
    """``store, mercado, produtos, level``: the store levels that leave the least squares.

    ``rest`` is what the equations of a store still miss and ``toward`` the
    direction of the next step.  In exact arithmetic there are no more steps
    than stores; rounding may add some.
    """
    stores = prices.groupBy("store").agg(F.first("mercado").alias("mercado"), F.count(F.lit(1)).alias("produtos"))
    stores = stores.join(_apart_from_others(prices, "price").withColumnRenamed("apart", "rest"), "store")
    stores = stores.withColumns({"level": F.lit(0.0), "toward": F.col("rest") / F.col("produtos")}).checkpoint()
    missed = F.sum(F.col("rest") * F.col("rest") / F.col("produtos"))
    n, weight, left = stores.agg(F.count(F.lit(1)), F.sum("produtos"), missed).first()
    for _ in range(2 * n):
        if left <= weight * precision**2:
            break
        directed = prices.join(bounded_broadcast(stores.select("store", "toward")), "store")
        stores = stores.join(_apart_from_others(directed, "toward"), "store").checkpoint()
        step = left / stores.agg(F.sum(F.col("toward") * F.col("apart"))).first()[0]
        stores = stores.withColumns(
            {"level": F.col("level") + step * F.col("toward"), "rest": F.col("rest") - step * F.col("apart")}
        ).drop("apart")
        before, left = left, stores.agg(missed).first()[0]
        stores = stores.withColumn("toward", F.col("rest") / F.col("produtos") + left / before * F.col("toward"))
    return stores.select("store", "mercado", "produtos", "level")


def store_price_level(purchase_rows: DataFrame, precision: float = 1e-13) -> DataFrame:
    """``mercado, grupo, produtos, nivel``: each store's price level; 100 is the mean of its group, lower is cheaper.

    A product's price at a store is the geometric mean of what was paid there,
    and counts once however often it was bought.  Stores can be compared when
    products bought at both link them, directly or through other stores; those
    form a group, named after its first store.  A store linked to none has 100.

    A null store name is one more store.  Lines without a product or with a
    price that is null, zero or negative take no part; no lines give no rows.
    ``precision`` is how far, in logarithms of prices, the fit may be from exact.
    """
    rows = purchase_rows.withColumn("produto", product_key()).filter("produto IS NOT NULL AND valor_unitario > 0")
    prices = rows.groupBy("produto", "mercado").agg(F.avg(F.ln(F.col("valor_unitario").cast("double"))).alias("price"))
    # A key that is never null, so that the store without a name can be joined.
    prices = prices.withColumn("store", F.coalesce(F.concat(F.lit("="), "mercado"), F.lit(""))).checkpoint()
    links = prices.select("store", F.min("store").over(Window.partitionBy("produto")).alias("first")).distinct()
    groups = connected_components(links, "store", "first").withColumnRenamed("node", "store")
    levels = _fit_levels(prices, precision).join(groups, "store")
    means = levels.groupBy("component").agg(F.min("mercado").alias("grupo"), F.avg("level").alias("mean"))
    return levels.join(means, "component").select(
        "mercado", "grupo", "produtos", (100 * F.exp(F.col("level") - F.col("mean"))).alias("nivel")
    )
