"""Trusted-layer refresh jobs: cleaned tables to the four trusted tables.

Each job reads the cleaned rows created after its consumer's mark, builds
trusted rows (:mod:`recibo.operators.model`), merges them on the table key
(matched rows replaced whole) and then advances the mark.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from recibo import schemas
from recibo.operators import model
from recibo.plans.incremental import MarkStore, incremental_merge, key_month_partition, merge_into_table, month_partition
from recibo.sources.tables import replace_table, scan_table


def line_partitions():
    """Receipt-line tables are stored partitioned by the month of the issue time."""
    return month_partition("reference_date")


@dataclass(frozen=True)
class TrustedPaths:
    """Where the trusted tables, the barcode map and the marks live."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/trusted/{name}"

    @property
    def barcodes(self) -> str:
        return f"{self.root}/enrich/barcodes"

    @property
    def marks(self) -> str:
        return f"{self.root}/marks"


def refresh_market(spark: SparkSession, cleaned_headers: DataFrame, target: str, marks: MarkStore,
                   batch_time: datetime, consumer: str = "trusted_market"):
    """Stores: one per tax id from its latest header, merged on ``cnpj``."""
    return incremental_merge(
        spark, cleaned_headers, "created_at", marks, consumer,
        lambda df: model.trusted_market_rows(df, batch_time), target, ["cnpj"], schemas.MARKET,
    )


def refresh_headers(spark: SparkSession, cleaned_headers: DataFrame, target: str, marks: MarkStore,
                    batch_time: datetime, consumer: str = "trusted_nfe_information"):
    """Receipt headers: one per key, merged on ``chave_de_acesso`` in the months of the batch only."""
    return incremental_merge(
        spark, cleaned_headers, "created_at", marks, consumer,
        lambda df: model.trusted_header_rows(df, batch_time), target, ["chave_de_acesso"],
        schemas.NFE_INFORMATION, partitions=key_month_partition("chave_de_acesso"),
    )


def refresh_products(spark: SparkSession, cleaned_items: DataFrame, lookup: DataFrame,
                     barcodes: DataFrame | None, target: str, marks: MarkStore, batch_time: datetime,
                     consumer: str = "trusted_products"):
    """Products of new lines with categories and barcodes, merged on ``uid``."""
    return incremental_merge(
        spark, cleaned_items, "created_at", marks, consumer,
        lambda df: model.trusted_product_rows(df, lookup, barcodes, batch_time), target, ["uid"],
        schemas.PRODUCTS,
    )


def refresh_items(spark: SparkSession, cleaned_items: DataFrame, target: str, marks: MarkStore,
                  batch_time: datetime, consumer: str = "trusted_shopping"):
    """Receipt lines with hash ids, de-duplicated and merged on ``uid``.

    The table is partitioned by issue month; the line id hashes the issue
    time, so a line never changes month and a merge rewrites only the months
    its batch holds.
    """
    return incremental_merge(
        spark, cleaned_items, "created_at", marks, consumer,
        lambda df: model.trusted_item_rows(df, batch_time), target, ["uid"], schemas.SHOPPING,
        partitions=line_partitions(),
    )


def enrich_barcodes(spark: SparkSession, documents: DataFrame, barcodes_path: str, batch_time: datetime,
                    serving_products: str | None = None) -> DataFrame | None:
    """Build the code-to-barcode map from invoice XML, merge it on ``codigo``
    and backfill serving products whose barcode is null or different.

    Returns the map of this run, or None when the documents gave none (then
    nothing is written).
    """
    mapped = model.barcode_map(documents, batch_time).checkpoint(eager=True)
    if not merge_into_table(spark, mapped, barcodes_path, ["codigo"], schemas.BARCODES):
        return None
    if serving_products is not None:
        current = scan_table(spark, serving_products, schemas.SERVING_PRODUCTS)
        updated = model.backfill_barcodes(current, mapped, batch_time)
        if not updated.filter("changed").isEmpty():
            replace_table(updated.drop("changed"), serving_products)
    return mapped
