"""Queries whose result SQL can state, compared with DuckDB."""

import os

import duckdb
import pytest

from recibo import catalog
from recibo.operators import cells, cleaning, model, quality

ORACLES = {
    "check_primary_keys": quality.CHECK_PRIMARY_KEYS_SQL,
    "check_lengths": quality.CHECK_LENGTHS_SQL,
    "check_foreign_keys": quality.CHECK_FOREIGN_KEYS_SQL,
    "product_uid": cells.PRODUCT_UID_SQL,
    "item_uid": cells.ITEM_UID_SQL,
    "row_hash": cells.ROW_HASH_SQL,
    "dedup_by_key": model.LATEST_HEADER_PER_STORE_SQL,
    "distinct_products": model.DISTINCT_PRODUCTS_SQL,
    "count_duplicate_keys": model.COUNT_DUPLICATE_KEYS_SQL,
    "new_files_only": cleaning.NEW_FILES_ONLY_SQL,
    "digits_only": cells.DIGITS_ONLY_SQL,
    "parse_quantity": cells.PARSE_QUANTITY_SQL,
    "parse_item_price": cells.PARSE_ITEM_PRICE_SQL,
    "parse_currency": cells.PARSE_CURRENCY_SQL,
    "parse_unit": cells.PARSE_UNIT_SQL,
    "lookup_label": cleaning.LOOKUP_LABEL_SQL,
}


def _norm(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, data_dir, dataset, name):
    folder = os.path.join(data_dir, dataset)
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    expected = con.execute(ORACLES[name])
    got = getattr(catalog, name)(spark, folder)
    assert got.columns == [d[0] for d in expected.description]
    assert _norm(got.collect()) == _norm(expected.fetchall())
