"""Stored summaries that follow their source tables: store histories and monthly parts of reports.

Each refresh reads what is new since its mark, works out which stores or months
that touches, computes those again from the source and replaces only them.
Run again after a stop, it gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, DecimalType, StringType, StructField, StructType, TimestampNTZType

from recibo.operators import reports, spend, stores
from recibo.plans.incremental import MarkStore
from recibo.sources.tables import replace_table, scan_table

STORE_HISTORY = StructType(
    [
        StructField("cnpj", StringType()), StructField("valido_de", TimestampNTZType()), StructField("valido_ate", TimestampNTZType()),
        *[StructField(c, StringType()) for c in stores.DETAILS],
    ]
)
MONTHLY_PARTS = StructType(
    [
        StructField("mes_compra", DateType()), StructField("mercado", StringType()), StructField("gasto", DecimalType(35, 5)),
        StructField("notas", BinaryType()), StructField("produtos", BinaryType()),
    ]
)


def refresh_store_history(spark: SparkSession, headers: DataFrame, path: str, marks: MarkStore) -> None:
    """Bring the history table up to date with new cleaned headers; without any it stays as it is."""
    with marks.new_rows(headers, "created_at", "store_history") as fresh:
        touched = fresh.select("cnpj").distinct().checkpoint()
        if touched.isEmpty():
            return
        # Late headers can change any period of their store, so its headers are read again.
        history = stores.store_history(headers.join(touched, "cnpj", "left_semi"))
        others = scan_table(spark, path, STORE_HISTORY).join(touched, "cnpj", "left_anti")
        replace_table(others.unionByName(history), path)


def refresh_monthly_parts(
    spark: SparkSession, shopping: DataFrame, products: DataFrame, receipts: DataFrame, market: DataFrame, path: str, marks: MarkStore
) -> None:
    """Bring the monthly parts up to date with new lines, in the months of the new lines only."""
    month = F.trunc(F.to_date("reference_date"), "month")
    with marks.new_rows(shopping, "created_at", "monthly_parts") as fresh:
        months = fresh.select(month.alias("month")).distinct().checkpoint()
        if months.isEmpty():
            return
        lines = shopping.withColumn("month", month).join(F.broadcast(months), "month", "left_semi")  # a row per calendar month
        parts = spend.monthly_parts(reports.purchases(lines, products, receipts, market, columns=spend.PART_COLUMNS))
        replace_table(parts, path, partition_by="mes_compra")
