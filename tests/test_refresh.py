"""The whole refresh, run twice over the same input."""

from datetime import datetime

from recibo import schemas, session
from recibo.plans import refresh as full_refresh
from recibo.plans.layers import TrustedPaths
from recibo.plans.load import LOAD_ORDER, ServingPaths
from recibo.sources.tables import read_dataset_table, scan_table


def _snapshot(spark, root):
    trusted, serving = TrustedPaths(root), ServingPaths(root)
    tables = {
        "raw": (f"{root}/raw", schemas.RAW_RECEIPT_ROWS),
        "items": (f"{root}/cleaned/items", schemas.CLEANED_ITEMS),
        "headers": (f"{root}/cleaned/headers", schemas.CLEANED_HEADERS),
    }
    for spec in LOAD_ORDER:
        tables[f"trusted.{spec.name}"] = (trusted.table(spec.name), spec.trusted_schema)
        tables[f"serving.{spec.name}"] = (serving.table(spec.name), spec.serving_schema)
    return {
        name: sorted((tuple(r) for r in scan_table(spark, path, schema).collect()), key=str)
        for name, (path, schema) in tables.items()
    }


def test_refresh_twice_changes_nothing(spark, small):
    root = session.work_dir(spark, "refresh")
    args = dict(
        pages=read_dataset_table(spark, small, "receipt_pages"),
        invoice_xml=read_dataset_table(spark, small, "invoice_xml"),
        lookup=read_dataset_table(spark, small, "category_lookup"),
        root=root,
    )
    counts = {r["table"]: r["n_rows"] for r in full_refresh.refresh(spark, batch_time=datetime(2026, 1, 1), **args).collect()}
    assert counts["serving.shopping"] > 0 and counts["serving.market"] > 0
    first = _snapshot(spark, root)
    full_refresh.refresh(spark, batch_time=datetime(2026, 1, 2), **args).collect()
    assert _snapshot(spark, root) == first
