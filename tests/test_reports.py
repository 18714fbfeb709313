"""Reports: equal to their reference SQL, and the three-receipt scenario."""

import decimal
import os
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from recibo import catalog
from recibo.operators import pack_sizes, price_history, receipt_checks, reports

D = decimal.Decimal
REPORT_SQL = {
    "purchases": reports.PURCHASES_SQL,
    "price_by_market": reports.PRICE_BY_MARKET_SQL,
    "cheapest_market_per_product": reports.CHEAPEST_MARKET_PER_PRODUCT_SQL,
    "price_trend_by_product": reports.PRICE_TREND_BY_PRODUCT_SQL,
    "price_per_measure": pack_sizes.PRICE_PER_MEASURE_SQL,
    "spend_by_category": reports.SPEND_BY_CATEGORY_SQL,
    "recurrence": reports.RECURRENCE_SQL,
    "monthly_spend": reports.MONTHLY_SPEND_SQL,
    "average_per_purchase": reports.AVERAGE_PER_PURCHASE_SQL,
    "compare_with_past_purchases": price_history.COMPARE_WITH_PAST_PURCHASES_SQL,
    "price_index_by_month": price_history.PRICE_INDEX_BY_MONTH_SQL,
    "reconcile_receipts": receipt_checks.RECONCILE_RECEIPTS_SQL,
    "correct_misread_quantities": receipt_checks.CORRECT_MISREAD_QUANTITIES_SQL,
}


def _norm(rows):
    out = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def _duck(folder):
    con = duckdb.connect()
    for t in ("shopping", "products", "nfe_information", "market"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, data_dir, dataset, name):
    folder = os.path.join(data_dir, dataset)
    df = getattr(catalog, name)(spark, folder)
    con = _duck(folder)
    expected = con.execute(REPORT_SQL[name])
    assert df.columns == [d[0] for d in expected.description]
    assert _norm(df.collect()) == _norm(expected.fetchall())


def test_average_per_purchase_is_sorted(spark, small):
    times = [r[0] for r in catalog.average_per_purchase(spark, small).collect()]
    assert times == sorted(times)


def test_spend_laws(spark, odd):
    total_items = sum(r["valor_total_item"] or 0 for r in catalog.purchases(spark, odd).collect())
    by_cat = sum(r["gasto_total"] or 0 for r in catalog.spend_by_category(spark, odd).collect())
    by_month = sum(r["gasto_total"] or 0 for r in catalog.monthly_spend(spark, odd).collect())
    assert total_items == by_cat == by_month


def test_approximate_reports_within_bounds(spark, small):
    exact = {(r["mes_compra"], r["mercado"]): r for r in catalog.monthly_spend(spark, small).collect()}
    approx = {(r["mes_compra"], r["mercado"]): r for r in catalog.approx_monthly_receipts(spark, small).collect()}
    assert exact.keys() == approx.keys()
    for k, r in approx.items():
        assert abs(r["notas_aprox"] - exact[k]["notas"]) <= 0.05 * exact[k]["notas"] + 1
        assert r["gasto_total"] == exact[k]["gasto_total"]


def test_approx_quantiles_are_group_prices(spark, small):
    from pyspark.sql import functions as F

    p = catalog.purchases(spark, small).withColumn(
        "produto", F.coalesce(F.nullif(F.col("ean"), F.lit("")), F.col("descricao"))
    )
    prices = {}
    for r in p.select("produto", "mercado", "valor_unitario").collect():
        prices.setdefault((r[0], r[1]), []).append(r[2])
    for r in catalog.approx_price_quantiles(spark, small).collect():
        group = sorted(v for v in prices[(r["produto"], r["mercado"])] if v is not None)
        n = len(group)
        assert r["compras"] == len(prices[(r["produto"], r["mercado"])])
        for q, value in ((0.5, r["preco_p50"]), (0.9, r["preco_p90"])):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(group) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


# --- a three-receipt scenario (values made up for the test) ---

K1, K2, K3 = ("0" * 43 + str(i) for i in (1, 2, 3))


@pytest.fixture(scope="module")
def scenario(spark):
    ts = datetime
    shopping = spark.createDataFrame(
        [
            ("a1", 0, "p101", "CAFÉ 500G", "101", 2.0, "UN", 10.00, ts(2024, 3, 5, 10), K1),
            ("a2", 1, "p202", "BANANA PRATA", "202", 0.755, "KG", 5.99, ts(2024, 3, 5, 10), K1),
            ("b1", 0, "p101", "CAFÉ 500G", "101", 1.0, "UN", 10.01, ts(2024, 3, 5, 18, 30), K2),
            ("b1", 0, "p101", "CAFÉ 500G", "101", 1.0, "UN", 10.01, ts(2024, 3, 5, 18, 30), K2),
            ("c1", 0, "p101", "CAFÉ 500G", "101", 1.0, "UN", 9.50, ts(2024, 4, 1, 9, 15), K3),
            ("c2", 1, "p303", "SACOLA", "303", 3.0, "UN", 0.10, ts(2024, 4, 1, 9, 15), K3),
        ],
        "uid string, item_index long, product_uid string, descricao string, codigo string, quantidade double, "
        "unidade string, valor_unitario double, reference_date timestamp_ntz, chave_de_acesso string",
    )
    products = spark.createDataFrame(
        [
            ("p101", "101", "CAFÉ 500G", "SERRA", "MERCEARIA", "MATINAIS", "CAFE", "0789000000011"),
            ("p202", "202", "BANANA PRATA", None, "HORTIFRUTI", "FRUTAS", "FRUTA", None),
            ("p303", "303", "SACOLA", None, None, None, None, None),
        ],
        "uid string, codigo string, descricao string, marca string, categoria string, sub_categoria string, "
        "tipo_produto string, ean string",
    )
    headers = spark.createDataFrame(
        [("00000000000001", K1, 24.52), ("00000000000001", K2, 10.01), ("00000000000002", K3, 9.80)],
        "cnpj string, chave_de_acesso string, valor_total double",
    )
    market = spark.createDataFrame(
        [("MERCADO SAO JOAO", "00000000000001", "MG"), ("EMPORIO ACAI", "00000000000002", "MG")],
        "nome string, cnpj string, uf string",
    )
    return shopping, products, headers, market


def test_scenario_price_by_market(scenario):
    shopping, products, headers, market = scenario
    rows = reports.price_by_market(reports.purchases(shopping, products, headers, market)).collect()
    got = {(r["produto"], r["mercado"]): (r["compras"], r["preco_min"], r["preco_medio"], r["preco_max"]) for r in rows}
    assert got == {
        ("0789000000011", "MERCADO SAO JOAO"): (2, D("10.00"), D("10.01"), D("10.01")),
        ("0789000000011", "EMPORIO ACAI"): (1, D("9.50"), D("9.50"), D("9.50")),
        ("BANANA PRATA", "MERCADO SAO JOAO"): (1, D("5.99"), D("5.99"), D("5.99")),
        ("SACOLA", "EMPORIO ACAI"): (1, D("0.10"), D("0.10"), D("0.10")),
    }


def test_scenario_rollups(scenario):
    shopping, products, headers, market = scenario
    cats = {(r[0], r[1]): tuple(r[2:]) for r in reports.spend_by_category(shopping, products).collect()}
    assert cats == {
        ("MERCEARIA", "CAFE"): (3, D("4.000"), D("39.51000")),
        ("HORTIFRUTI", "FRUTA"): (1, D("0.755"), D("4.52245")),
        (None, None): (1, D("3.000"), D("0.30000")),
    }
    rec = {r["descricao"]: r["vezes_comprado"] for r in reports.recurrence(shopping).collect()}
    assert rec == {"CAFÉ 500G": 2, "BANANA PRATA": 1, "SACOLA": 1}
    monthly = {(r[0], r[1]): (r[2], r[3]) for r in reports.monthly_spend(shopping, headers, market).collect()}
    assert monthly == {
        (date(2024, 3, 1), "MERCADO SAO JOAO"): (2, D("34.53245")),
        (date(2024, 4, 1), "EMPORIO ACAI"): (1, D("9.80000")),
    }
    avg = [tuple(r) for r in reports.average_per_purchase(shopping, headers).collect()]
    assert avg == [
        (datetime(2024, 3, 5, 10), 2, D("24.52"), 12.26),
        (datetime(2024, 3, 5, 18, 30), 1, D("10.01"), 10.01),
        (datetime(2024, 4, 1, 9, 15), 2, D("9.80"), 4.9),
    ]
    cheapest = {(r["produto"], r["mercado"]) for r in reports.cheapest_market_per_product(
        reports.price_by_market(reports.purchases(shopping, products, headers, market))).collect()}
    assert ("0789000000011", "EMPORIO ACAI") in cheapest
    assert ("0789000000011", "MERCADO SAO JOAO") not in cheapest


def test_savings_per_receipt(spark):
    # Made-up receipts: bread got cheaper at the other store, milk dearer everywhere.
    day = lambda d: datetime(2024, 1, d)
    lines = [
        ("l1", "p1", "BREAD", 2.0, 3.0, day(1), "r1"), ("l2", "p2", "MILK", 1.0, 4.0, day(1), "r1"),
        ("l3", "p1", "BREAD", 1.0, 2.5, day(2), "r2"), ("l3", "p1", "BREAD", 1.0, 2.5, day(2), "r2"),
        ("l4", "p2", "MILK", 1.0, 5.0, day(3), "r3"),
    ]
    shopping = spark.createDataFrame(lines, "uid string, product_uid string, descricao string, quantidade double, valor_unitario double, reference_date timestamp_ntz, chave_de_acesso string").withColumns({"codigo": F.lit("1"), "unidade": F.lit("UN")})
    products = spark.createDataFrame([("p1", "789"), ("p2", "")], "uid string, ean string").withColumns({c: F.lit(None).cast("string") for c in ("tipo_produto", "marca", "categoria", "sub_categoria")})
    headers = spark.createDataFrame([("r1", "a"), ("r2", "b"), ("r3", "a")], "chave_de_acesso string, cnpj string")
    market = spark.createDataFrame([("a", "A", "SP"), ("b", "B", "SP")], "cnpj string, nome string, uf string")
    got = {r[0]: tuple(map(float, r[1:])) for r in reports.savings_per_receipt(shopping, products, headers, market).collect()}
    assert got == {"r1": (2, 10.0, 10.0, 0.0), "r2": (1, 2.5, 2.5, 0.0), "r3": (1, 5.0, 5.0, 0.0)}


def test_measure_ranks_leave_out_products_without_type_or_price(spark):
    day = datetime(2024, 1, 1)
    lines = [("ARROZ", 3.0), ("ARROZ", 5.0), ("ARROZ", 5.0), ("ARROZ", 7.0), ("ARROZ", None), (None, 1.0), (None, None)]
    rows = spark.createDataFrame(
        [(day, "LOJA", f"{name} 1KG", kind, "UN", price) for name, (kind, price) in zip("ABCDEFG", lines)],
        "reference_date timestamp_ntz, mercado string, descricao string, tipo_produto string, unidade string, valor_unitario double",
    ).withColumn("valor_unitario", F.col("valor_unitario").cast("decimal(10,2)"))
    got = {r["descricao"][0]: r["posicao"] for r in pack_sizes.price_per_measure(rows).collect()}
    # A product without a price stands before those with one.
    assert got == {"A": 2, "B": 3, "C": 3, "D": 5, "E": None, "F": None, "G": None}
