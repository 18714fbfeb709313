"""Cleaning landed raw files, checked against plain-Python statements of the rules."""

import itertools
from datetime import datetime

import pytest
from pyspark.sql import functions as F

import plain_rules as ref
from recibo import catalog, schemas
from recibo.operators import cleaning
from recibo.sources.tables import read_dataset_table

B = datetime(2026, 2, 1)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, read_dataset_table(spark, folder, "raw_receipt_rows")


def test_clean_items_matches_rules(raw):
    folder, df = raw
    items, _ = cleaning.clean_items(df, B)
    got = items.select("item_index", "chave_de_acesso", "descricao", "codigo", "quantidade", "unidade",
                       "valor_unitario", "reference_date", "source_file").collect()
    assert _sorted(tuple(r) for r in got) == _sorted(ref.clean_items([r.asDict() for r in df.collect()]))
    assert items.filter((F.col("created_at") != B) | (F.col("updated_at") != B)).isEmpty()


# Headers as landed, made up for the test, with the row that each must give.
HEADER_PAIRS = [
    ("Nome / Razão Social", " Mercado São João "), ("CNPJ", "12.345.678/0001-90"), ("Inscrição Estadual", "123"),
    ("UF", "sp"), ("Destino da Operação", "1 - Interna"), ("Consumidor Final", "1 - Sim"),
    ("Presença do Comprador", "1 - Presencial"), ("Modelo", "65"), ("Série", "1"), ("Número", "77"),
    ("Data Emissão", "5/3/2024 09:08:07"), ("Valor Total do Serviço", "R$ 1.234,50"),
    ("Base de Cálculo ICMS", "-10,00"), ("Valor ICMS", "0,00"), ("Protocolo", "135"), ("Chave de Acesso", "3524 " * 11),
]


def test_clean_headers_of_written_files(spark):
    changes = {
        "ok-shopping.csv": {}, "plain-shopping.csv": {"Série": None}, "bad-date-shopping.csv": {"Data Emissão": "31/02/2024 10:00:00"},
        "word-shopping.csv": {"Valor ICMS": "isento"}, "other.csv": {},
    }
    rows = [
        (name, i, label, change.get(label, value), None, None, None, None, B)
        for name, change in changes.items() for i, (label, value) in enumerate(HEADER_PAIRS)
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_RECEIPT_ROWS)
    got = [r.asDict() for r in cleaning.clean_headers(raw, B)[0].collect()]
    assert [r["source_file"] for r in got] == ["ok-shopping.csv"]
    want = {
        "cnpj": "12345678000190", "numero": 77, "data_emissao": datetime(2024, 3, 5, 9, 8, 7), "valor_total": 1234.5,
        "base_de_calculo_icms": -10.0, "valor_icms": 0.0, "chave_de_acesso": "3524" * 11, "uf": "sp", "created_at": B,
    }
    assert {k: got[0][k] for k in want} == want


def test_file_reasons_match_rules(raw):
    folder, df = raw
    got = {r["source_file"]: r["reason"] for r in cleaning.filter_valid_files(df).collect()}
    files = ref.latest_files([r.asDict() for r in df.collect()])
    assert got == {name: ref.file_reason(rows) for name, rows in files.items()}


def test_accepted_and_rejected_cover_candidates(spark, raw):
    folder, df = raw
    items, rejects = cleaning.clean_items(df, B)
    accepted = {r[0] for r in items.select("source_file").distinct().collect()}
    rejected = {r[0] for r in rejects.collect()}
    candidates = {r[0] for r in cleaning.receipt_files(df).select("source_file").distinct().collect()}
    assert accepted | rejected == candidates
    assert not accepted & rejected


def test_header_law(spark, raw):
    folder, df = raw
    headers, _ = cleaning.clean_headers(df, B)
    accepted = {r[0] for r in catalog.filter_valid_headers(spark, folder).filter("accepted").collect()}
    cleaned = {r[0] for r in headers.select("source_file").collect()}
    assert cleaned == {f for f in accepted if f.endswith(cleaning.LANDING_SUFFIX)}


def test_lookup_label_first_match(raw):
    folder, df = raw
    got = {(r[0], r[1]): r[2] for r in cleaning.lookup_label(df).collect()}
    files = ref.latest_files([r.asDict() for r in df.collect()], only_receipts=False)
    want = {}
    for name, rows in files.items():
        for term in ("Data Emissão", "Chave de Acesso"):
            want[(name, term)] = ref.first_value(rows, term)[1]
    assert got == want


def test_index_skips_invalid_lines(spark):
    rows = spark.createDataFrame(
        [
            ("f-shopping.csv", 0, "Data Emissão", "05/03/2024 10:00:00", "A (Código: 1)", "Qtde: 1", "UN: un", "R$ 1,00"),
            ("f-shopping.csv", 1, "Chave de Acesso", "1" * 44, "B (Código: 2)", "Qtde:", "UN: un", "R$ 1,00"),
            ("f-shopping.csv", 2, None, None, "C (Código: 3)", "Qtde: 2", "UN: kg", "R$ 2,00"),
        ],
        "source_file string, row_pos long, titulo string, valor string, cell_0 string, cell_1 string, "
        "cell_2 string, cell_3 string",
    ).withColumn("landed_at", F.lit(B).cast("timestamp_ntz"))
    got = {r["row_pos"]: r["item_index"] for r in cleaning.index_items(rows).collect()}
    assert got == {0: 0, 2: 1}


def test_relanded_file_uses_latest_rows(spark):
    # Two landings of one name; only the later one counts.
    base = ("f-shopping.csv", 0, "Data Emissão", "05/03/2024 10:00:00", "A (Código: 1)", "Qtde: 1", "UN: un")
    rows = spark.createDataFrame(
        [(*base, "R$ 1,00", datetime(2024, 1, 1)), (*base, "R$ 9,00", datetime(2024, 2, 1)),
         ("f-shopping.csv", 1, "Chave de Acesso", "1" * 44, None, None, None, None, datetime(2024, 2, 1))],
        "source_file string, row_pos long, titulo string, valor string, cell_0 string, cell_1 string, "
        "cell_2 string, cell_3 string, landed_at timestamp_ntz",
    )
    items, _ = cleaning.clean_items(rows, B)
    assert [r["valor_unitario"] for r in items.collect()] == [9.0]


def test_rerun_skips_done_files(spark, raw):
    folder, df = raw
    items, _ = cleaning.clean_items(df, B)
    again, rejects = cleaning.clean_items(df, B, done_files=items.select("source_file"))
    assert again.isEmpty()
    assert rejects.count() == cleaning.clean_items(df, B)[1].count()


def test_union_batches_widens(spark):
    a = spark.createDataFrame([(1, 2.5)], "i long, v double")
    b = spark.createDataFrame([(3, 1.5, "x")], "i int, v float, extra string")
    out = cleaning.union_batches([a, b])
    assert out.dtypes == [("i", "bigint"), ("v", "double"), ("extra", "string")]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2.5, None), (3, 1.5, "x")]


def test_a_line_is_kept_exactly_when_all_its_fields_parse(spark):
    # Cells made up for the test.
    cells = [
        [None, "", "ARROZ", "ARROZ (Código: 1)", '"ARROZ" ("Código: 1)', "(Código:", "ARROZ (codigo: 1)"],
        [None, "", "Qtde: 1.5", "Qtde.: 2", "1.2.3", "Qtde: ."],
        [None, "", "UN: un", "un"],
        [None, "", "R$ 1,50", "1,5,0", "R$ ,", "9" * 400],
    ]
    rows = [("f", i, *c) for i, c in enumerate(itertools.product(*cells))]
    df = spark.createDataFrame(rows, "source_file string, row_pos long, cell_0 string, cell_1 string, cell_2 string, cell_3 string")
    parsed = cleaning.parsed_items(df).collect()
    want = sorted(map(str, (r for r in parsed if None not in tuple(r))))
    assert sorted(map(str, cleaning.valid_items(df).collect())) == want
    assert 0 < len(want) < len(rows)


def test_lines_and_rejects_do_not_seek_the_latest_landing_again(raw):
    for df in cleaning.clean_items(raw[1], B):
        assert "max(landed_at" not in df._jdf.queryExecution().optimizedPlan().toString()
