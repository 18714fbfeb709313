"""Three made-up receipts from rendered pages to every report."""

from datetime import date, datetime
from decimal import Decimal as D

from recibo import schemas, session
from recibo.operators import reports
from recibo.plans import refresh as full_refresh
from recibo.plans.load import LOAD_BY_NAME, ServingPaths
from recibo.sources.tables import scan_table

LABELS = ["Nome / Razão Social", "CNPJ", "Inscrição Estadual", "UF", "Destino da operação", "Consumidor final",
          "Presença do Comprador", "Modelo", "Série", "Número", "Data Emissão", "Valor total do serviço",
          "Base de Cálculo ICMS", "Valor ICMS", "Protocolo"]


def page(store, tax_id, number, issued, total, key, lines):
    values = [store, tax_id, "0010000001", "MG", "1 - Operação interna", "1 - Sim", "1 - Operação presencial",
              "65", "001", number, issued, f"R$ {total}", "R$ 20,00", "R$ 3,60", "000000000000001"]
    items = "".join(
        f'<tr><td><span>{d}</span><span>\n\t(Código: {c})</span></td><td>Qtde: {q}</td><td>UN: {u}</td>'
        f"<td>R$ {p}</td></tr>"
        for d, c, q, u, p in lines
    )
    header = "".join(
        f"<table><tr>{''.join(f'<th>{x}</th>' for x in LABELS[i:i + 4])}</tr>"
        f"<tr>{''.join(f'<td>{x}</td>' for x in values[i:i + 4])}</tr></table>"
        for i in range(0, len(LABELS), 4)
    )
    return (f'<html><body><table class="table table-striped">{items}</table>'
            f'<div id="collapseTwo"><table><tr><td>{key}</td></tr></table></div>'
            f'<div id="collapse4">{header}</div></body></html>')


K = ["0" * 43 + str(i) for i in (1, 2, 3)]
PAGES = [
    (1, page("Mercado São João", "00.000.000/0000-01", "1001", "05/03/2024 10:00:00", "24,52", K[0],
             [("Café 500g", "101", "2.0000", "un", "10,00"), ("Banana prata", "202", "0.7550", "kg", "5,99")])),
    (2, page("Mercado São João", "00.000.000/0000-01", "1002", "05/03/2024 18:30:00", "10,01", K[1],
             [("Café 500g", "101", "1.0000", "un", "10,01")])),
    (3, page("Empório Açaí", "00.000.000/0000-02", "1003", "01/04/2024 09:15:00", "9,80", K[2],
             [("Café 500g", "101", "1.0000", "un", "9,50"), ("Sacola", "303", "3.0000", "un", "0,10")])),
]
NS = 'xmlns="http://www.portalfiscal.inf.br/nfe"'
XML = (f"<nfeProc {NS}><det><prod><cProd>101</cProd><cEAN>0789000000011</cEAN></prod></det>"
       f"<det><prod><cProd>202</cProd><cEAN>SEM GTIN</cEAN><cEANTrib>0789000000028</cEANTrib></prod></det></nfeProc>")


def test_pages_to_reports(spark):
    root = session.work_dir(spark, "golden")
    pages = spark.createDataFrame([(i, "u", h, datetime(2024, 4, 2)) for i, h in PAGES], schemas.RECEIPT_PAGES)
    xml = spark.createDataFrame([("xml/a.xml", XML.encode(), datetime(2024, 4, 2))], schemas.INVOICE_XML)
    lookup = spark.createDataFrame(
        [("CAFÉ 500G", "CAFE", "SERRA", "MERCEARIA", "MATINAIS"), ("BANANA PRATA", "FRUTA", None, "HORTIFRUTI", "FRUTAS")],
        schemas.CATEGORY_LOOKUP,
    )
    counts = {r[0]: r[1] for r in full_refresh.refresh(spark, pages, xml, lookup, root, datetime(2026, 1, 1)).collect()}
    assert counts["serving.market"] == 2 and counts["serving.nfe_information"] == 3
    assert counts["serving.products"] == 3 and counts["serving.shopping"] == 5

    serving = ServingPaths(root)
    t = {n: scan_table(spark, serving.table(n), LOAD_BY_NAME[n].serving_schema) for n in LOAD_BY_NAME}
    flat = reports.purchases(t["shopping"], t["products"], t["nfe_information"], t["market"])
    assert flat.count() == 5
    prices = {(r[0], r[3]): tuple(r[1:3]) + tuple(r[4:]) for r in reports.price_by_market(flat).collect()}
    assert prices == {
        ("0789000000011", "MERCADO SAO JOAO"): ("CAFÉ 500G", "0789000000011", 2, D("10.00"), D("10.01"), D("10.01"),
                                                datetime(2024, 3, 5, 18, 30)),
        ("0789000000011", "EMPORIO ACAI"): ("CAFÉ 500G", "0789000000011", 1, D("9.50"), D("9.50"), D("9.50"),
                                            datetime(2024, 4, 1, 9, 15)),
        ("BANANA PRATA", "MERCADO SAO JOAO"): ("BANANA PRATA", None, 1, D("5.99"), D("5.99"), D("5.99"),
                                               datetime(2024, 3, 5, 10)),
        ("SACOLA", "EMPORIO ACAI"): ("SACOLA", None, 1, D("0.10"), D("0.10"), D("0.10"), datetime(2024, 4, 1, 9, 15)),
    }
    cats = {(r[0], r[1]): tuple(r[2:]) for r in reports.spend_by_category(t["shopping"], t["products"]).collect()}
    assert cats == {
        ("MERCEARIA", "CAFE"): (3, D("4.000"), D("39.51000")),
        ("HORTIFRUTI", "FRUTA"): (1, D("0.755"), D("4.52245")),
        (None, None): (1, D("3.000"), D("0.30000")),
    }
    rec = {r[0]: tuple(r[1:]) for r in reports.recurrence(t["shopping"]).collect()}
    assert rec["CAFÉ 500G"] == (2, datetime(2024, 3, 5, 10), datetime(2024, 4, 1, 9, 15), D("4.000"), D("39.51000"))
    monthly = {(r[0], r[1]): (r[2], r[3]) for r in reports.monthly_spend(t["shopping"], t["nfe_information"], t["market"]).collect()}
    assert monthly == {(date(2024, 3, 1), "MERCADO SAO JOAO"): (2, D("34.53245")),
                       (date(2024, 4, 1), "EMPORIO ACAI"): (1, D("9.80000"))}
    avg = [tuple(r) for r in reports.average_per_purchase(t["shopping"], t["nfe_information"]).collect()]
    assert avg == [(datetime(2024, 3, 5, 10), 2, D("24.52"), 12.26), (datetime(2024, 3, 5, 18, 30), 1, D("10.01"), 10.01),
                   (datetime(2024, 4, 1, 9, 15), 2, D("9.80"), 4.9)]
    first_line = t["shopping"].filter("item_index = 0 AND reference_date = '2024-03-05 10:00:00'").first()
    assert first_line["product_uid"] == "9456ba91f101d09a2bf0d3c818c4dcf0ac4215cbb95574c15f94ba0aca529bff"
    assert first_line["uid"] == "c1b51767b8be6bfa27cc018f27c2086c0651887c8676f741a8ff58def682f6fd"
