"""Price levels of stores against a dense least-squares solution."""

import math
from collections import defaultdict

import numpy as np
import pytest

from recibo import catalog
from recibo.operators import reports
from recibo.operators.price_level import PRICE_LEVEL_COLUMNS, store_price_level
from recibo.sources.tables import read_dataset_table

SCHEMA = "descricao string, ean string, mercado string, valor_unitario decimal(15,2)"


def expected_levels(rows):
    """``{mercado: (grupo, produtos, nivel)}`` by union-find and numpy."""
    paid = defaultdict(list)
    for name, barcode, store, price in rows:
        if price is not None and price > 0 and (barcode or name) is not None:
            paid[barcode or name, store].append(math.log(price))
    products, stores = ({k: i for i, k in enumerate(dict.fromkeys(p[side] for p in paid))} for side in (0, 1))
    matrix = np.zeros((len(paid), len(products) + len(stores)))
    group = {s: {s} for s in stores}
    sold_at = defaultdict(list)
    for row, (product, store) in enumerate(paid):
        matrix[row, products[product]] = matrix[row, len(products) + stores[store]] = 1
        sold_at[product].append(store)
    for together in sold_at.values():
        whole = set().union(*(group[s] for s in together))
        group.update(dict.fromkeys(whole, whole))
    fitted = np.linalg.lstsq(matrix, np.array([np.mean(p) for p in paid.values()]), rcond=None)[0][len(products) :]
    return {
        s: (
            min((m for m in group[s] if m is not None), default=None),
            sum(store == s for _, store in paid),
            100 * math.exp(fitted[stores[s]] - np.mean([fitted[stores[m]] for m in group[s]])),
        )
        for s in stores
    }


def check(found, rows):
    expected = expected_levels(rows)
    got = {r["mercado"]: r for r in found.collect()}
    assert got.keys() == expected.keys()
    for store, (group, products, level) in expected.items():
        assert (got[store]["grupo"], got[store]["produtos"]) == (group, products)
        assert got[store]["nivel"] == pytest.approx(level, rel=1e-9)


def test_levels_allow_for_what_was_bought(spark):
    rows = [
        ("RICE", None, "A", 10.0), ("RICE", "", "B", 20.0), ("MILK", "789", "B", 4.0), ("MILK 1L", "789", "C", 2.0),
        ("MILK", "789", "C", 8.0), ("SALT", None, "A", 1.0), ("SALT", None, "C", 3.0), ("SALT", None, "C", 3.0),
        ("SOAP", None, None, 5.0), ("SOAP", None, "D", 5.5), ("COAL", None, "E", 9.0),
        ("RICE", None, "F", 0.0), ("RICE", None, "E", None), (None, None, "A", 7.0),
    ]
    found = store_price_level(spark.createDataFrame(rows, "descricao string, ean string, mercado string, valor_unitario double"))
    check(found, rows)
    levels = {r["mercado"]: r["nivel"] for r in found.collect()}
    assert levels["E"] == 100 and levels["A"] < levels["B"]


def test_chain_of_stores(spark):
    """Each store shares one product with the next, which takes the most steps."""
    rows = [(f"P{i}", None, f"S{i + side:02}", 1.0 + (i * 7 + side * 3) % 11) for i in range(12) for side in (0, 1)]
    check(store_price_level(spark.createDataFrame(rows, "descricao string, ean string, mercado string, valor_unitario double")), rows)


def test_no_lines(spark):
    assert store_price_level(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_given_purchases(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    tables = [read_dataset_table(spark, folder, t) for t in ("shopping", "products", "nfe_information", "market")]
    rows = reports.purchases(*tables, columns=PRICE_LEVEL_COLUMNS).collect()
    check(catalog.store_price_level(spark, folder), [tuple(r) for r in rows])
