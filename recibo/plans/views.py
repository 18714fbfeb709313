"""Register the model tables and the reports as SQL views.

Users who prefer SQL (or a BI tool over a Spark SQL endpoint) query the
same plans the report functions build: each view is the DataFrame of the
function of the same name, so ``SELECT * FROM price_by_market`` and
``reports.price_by_market(...)`` are one plan for Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recibo.operators import reports

MODEL_TABLES = ("shopping", "products", "nfe_information", "market")


def register_report_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register the four model tables and every report as temporary views;
    returns the view names."""
    shopping, products, headers, market = (tables[n] for n in MODEL_TABLES)
    flat = reports.purchases(shopping, products, headers, market)
    prices = reports.price_by_market(flat)
    views = {
        **tables,
        "purchases": flat,
        "price_by_market": prices,
        "cheapest_market_per_product": reports.cheapest_market_per_product(prices),
        "price_trend_by_product": reports.price_trend_by_product(flat),
        "spend_by_category": reports.spend_by_category(shopping, products),
        "recurrence": reports.recurrence(shopping),
        "monthly_spend": reports.monthly_spend(shopping, headers, market),
        "average_per_purchase": reports.average_per_purchase(shopping, headers),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
