"""The whole refresh: pages, invoice XML and workbook to the serving tables.

Order matters and is fixed here: land pages, clean lines and headers,
merge barcodes (before products, which read them), refresh the four trusted
tables, then load serving tables parents first.  Every step reads only what is
new -- pages by fetch time, invoices by modification time -- so running the
refresh again with no new input parses nothing and changes no table.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recibo import schemas
from recibo.plans import jobs, layers, load
from recibo.plans.incremental import MarkStore
from recibo.plans.layers import TrustedPaths
from recibo.plans.load import ServingPaths
from recibo.sources.tables import scan_table


def refresh(
    spark: SparkSession,
    pages: DataFrame,
    invoice_xml: DataFrame,
    lookup: DataFrame,
    root: str,
    batch_time: datetime,
) -> DataFrame:
    """Run every layer under ``root``; returns ``(table, n_rows)`` of each
    table afterwards."""
    trusted = TrustedPaths(root)
    serving = ServingPaths(root)
    marks = MarkStore(spark, trusted.marks)
    raw_path, items_path, headers_path = f"{root}/raw", f"{root}/cleaned/items", f"{root}/cleaned/headers"

    with marks.new_rows(pages, "fetched_at", "pages") as fresh:
        jobs.land_raw_receipts(spark, fresh, raw_path, f"{root}/rejects/pages", batch_time)
    raw = scan_table(spark, raw_path, schemas.RAW_RECEIPT_ROWS)
    jobs.clean_new_items(spark, raw, items_path, f"{root}/rejects/item_files", batch_time)
    jobs.clean_new_headers(spark, raw, headers_path, f"{root}/rejects/header_files", batch_time)

    with marks.new_rows(invoice_xml, "modified_at", "invoices") as fresh:
        layers.enrich_barcodes(spark, fresh, trusted.barcodes, batch_time, serving_products=serving.table("products"))
    barcodes = scan_table(spark, trusted.barcodes, schemas.BARCODES)

    items = scan_table(spark, items_path, schemas.CLEANED_ITEMS)
    headers = scan_table(spark, headers_path, schemas.CLEANED_HEADERS)
    layers.refresh_market(spark, headers, trusted.table("market"), marks, batch_time)
    layers.refresh_headers(spark, headers, trusted.table("nfe_information"), marks, batch_time)
    layers.refresh_products(spark, items, lookup, barcodes, trusted.table("products"), marks, batch_time)
    layers.refresh_items(spark, items, trusted.table("shopping"), marks, batch_time)

    trusted_tables = {
        spec.name: scan_table(spark, trusted.table(spec.name), spec.trusted_schema) for spec in load.LOAD_ORDER
    }
    load.load_all(spark, trusted_tables, serving)

    written = [
        ("raw_receipt_rows", raw_path, schemas.RAW_RECEIPT_ROWS),
        ("cleaned_items", items_path, schemas.CLEANED_ITEMS),
        ("cleaned_headers", headers_path, schemas.CLEANED_HEADERS),
        ("barcodes", trusted.barcodes, schemas.BARCODES),
    ]
    for spec in load.LOAD_ORDER:
        written.append((f"trusted.{spec.name}", trusted.table(spec.name), spec.trusted_schema))
        written.append((f"serving.{spec.name}", serving.table(spec.name), spec.serving_schema))
    counts = [
        scan_table(spark, path, schema).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows"
        )
        for name, path, schema in written
    ]
    return reduce(DataFrame.unionByName, counts)
