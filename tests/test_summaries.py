"""Store histories, forecasts and spend summaries against SQL and plain Python."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from recibo import catalog
from recibo.operators import spend, stores
from recibo.plans import summaries
from recibo.plans.incremental import MarkStore
from recibo.sources.tables import read_dataset_table, scan_table

MODEL = ("shopping", "products", "nfe_information", "market")


def _sql(folder, query):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(query)


def _norm(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=str)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name, query",
    [("spend_drilldown", spend.SPEND_DRILLDOWN_SQL), ("store_history", stores.STORE_HISTORY_SQL), ("store_at_purchase", stores.STORE_AT_PURCHASE_SQL)],
)
def test_equals_sql(spark, data_dir, dataset, name, query):
    folder = f"{data_dir}/{dataset}"
    expected, got = _sql(folder, query), getattr(catalog, name)(spark, folder)
    assert got.columns == [d[0] for d in expected.description]
    assert _norm(got.collect()) == _norm(expected.fetchall())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rolling_year_is_near_the_exact_counts(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    exact = {(r[0], r[1]): r[2:] for r in _sql(folder, spend.ROLLING_YEAR_SQL).fetchall()}
    got = catalog.rolling_year_report(spark, folder).collect()
    assert {(r[0], r[1]) for r in got} == exact.keys() and len(got) == len(exact)
    for month, store, amount, receipts, products in got:
        want = exact[month, store]
        assert amount == want[0]
        assert abs(receipts - want[1]) <= 0.05 * want[1] + 1 and abs(products - want[2]) <= 0.05 * want[2] + 1


def test_new_lines_replace_only_their_own_months(spark, small, scratch):
    shopping, *others = (read_dataset_table(spark, small, n) for n in MODEL)
    path, marks = f"{scratch}/parts", MarkStore(spark, f"{scratch}/marks")

    def parts():
        rows = scan_table(spark, path, summaries.MONTHLY_PARTS).select("*", "_metadata.file_path").collect()
        return {(r.mes_compra, r.mercado): (r.gasto, r.file_path) for r in rows}

    # Everything but the last lines to arrive, which belong to a few months.
    last = shopping.agg(F.max("created_at")).first()[0]
    cut = F.lit(last).cast("timestamp_ntz")
    summaries.refresh_monthly_parts(spark, shopping.filter(F.col("created_at") < cut), *others, path, marks)
    first = parts()
    summaries.refresh_monthly_parts(spark, shopping, *others, path, marks)
    second = parts()
    new = {r[0] for r in shopping.filter(F.col("created_at") == cut).select(F.trunc("reference_date", "month").cast("date")).distinct().collect()}
    assert {k: v for k, v in first.items() if k[0] not in new} == {k: v for k, v in second.items() if k[0] not in new}
    whole = catalog.rolling_year_report(spark, small)
    got = spend.rolling_year_report(scan_table(spark, path, summaries.MONTHLY_PARTS))
    assert _norm(got.select("mes_compra", "mercado", "gasto_12m").collect()) == _norm(whole.select("mes_compra", "mercado", "gasto_12m").collect())
    summaries.refresh_monthly_parts(spark, shopping, *others, path, marks)
    assert parts() == second


def test_history_is_the_same_in_any_batches(spark, small, scratch):
    headers = read_dataset_table(spark, small, "cleaned_headers")
    marks, middle = MarkStore(spark, f"{scratch}/marks"), F.lit(datetime(2024, 7, 1)).cast("timestamp_ntz")
    for batch in (headers.filter(F.col("created_at") < middle), headers, headers):
        summaries.refresh_store_history(spark, batch, f"{scratch}/history", marks)
    got = scan_table(spark, f"{scratch}/history", summaries.STORE_HISTORY)
    assert _norm(got.collect()) == _norm(stores.store_history(headers).collect())


def test_a_renamed_store_keeps_its_old_name_on_old_receipts(spark):
    def at(day):
        return datetime(2024, 1, day)

    # Made-up headers of a store that is renamed and named back.
    told = [("1", at(2), at(2), "Loja Ávila"), ("1", at(4), at(4), "loja avila"), ("1", at(6), at(6), "Nova"), ("1", at(8), at(9), "LOJA AVILA")]
    headers = spark.createDataFrame([(*r, "ie", "sp") for r in told], "cnpj string, data_emissao timestamp_ntz, created_at timestamp_ntz, nome string, inscricao_estadual string, uf string")
    history = stores.store_history(headers)
    assert sorted(map(tuple, history.select("valido_de", "valido_ate", "nome").collect())) == [
        (at(2), at(6), "LOJA AVILA"), (at(6), at(8), "NOVA"), (at(8), None, "LOJA AVILA")
    ]
    rows = [("a", "1", at(1)), ("b", "1", at(5)), ("c", "1", at(6)), ("d", "1", at(20)), ("e", "2", at(1)), ("f", "3", at(1))]
    receipts = spark.createDataFrame(rows + rows[:1], "chave_de_acesso string, cnpj string, data_emissao timestamp_ntz")
    market = spark.createDataFrame([("2", "Outra", "RJ"), ("1", "?", "?")], "cnpj string, nome string, uf string")
    got = {r.chave_de_acesso: (r.mercado, r.mercado_atual, r.mudou_de_nome) for r in stores.store_at_purchase(receipts, history, market).collect()}
    same = ("LOJA AVILA", "LOJA AVILA", False)
    assert got == {"a": same, "b": same, "c": ("NOVA", "LOJA AVILA", True), "d": same, "e": ("Outra", "Outra", False), "f": (None, None, False)}


def plain_forecast(lines):
    days = defaultdict(lambda: defaultdict(Decimal))
    for name, when, quantity in lines:
        days[name][when.date()] += Decimal(repr(quantity)).quantize(Decimal("0.001"), ROUND_HALF_UP)
    out = {}
    for name, by_day in days.items():
        dates = sorted(by_day)
        if len(dates) < 2:
            continue
        gaps = [(b - a).days for a, b in zip(dates, dates[1:])]
        level, misses, mean_misses = float(gaps[0]), [], []
        for i, gap in enumerate(gaps[1:], 1):
            misses.append(abs(gap - level))
            mean_misses.append(abs(gap - sum(gaps[:i]) / i))
            level += (gap - level) / 10
        amounts = [float(by_day[d]) for d in dates]
        amount = amounts[0]
        for a in amounts[1:]:
            amount += (a - amount) / 10
        errors = [sum(m) / len(m) if m else None for m in (misses, mean_misses)]
        out[name] = (len(dates), dates[-1], level, amount, dates[-1] + timedelta(days=level), *errors)
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_forecast_equals_smoothing_by_hand(spark, data_dir, dataset):
    lines = read_dataset_table(spark, f"{data_dir}/{dataset}", "shopping").select("uid", "descricao", "reference_date", "quantidade").distinct().collect()
    expected = plain_forecast([r[1:] for r in lines])
    got = {r[0]: r[1:] for r in catalog.forecast_next_purchase(spark, f"{data_dir}/{dataset}").collect()}
    assert got.keys() == expected.keys() and got
    for name, want in expected.items():
        have = got[name]
        assert have[:2] == want[:2]
        assert have[2:4] == pytest.approx(want[2:4])
        assert abs((have[4] - want[4]) / timedelta(days=1)) <= 1 and isinstance(have[4], date)
        for a, b in zip(have[5:], want[5:]):
            assert (a is None) == (b is None) and (b is None or a == pytest.approx(b, abs=1e-5))
