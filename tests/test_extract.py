"""Page and invoice parsing on small documents made up for the test."""

from datetime import datetime
from recibo.operators import model
from recibo.sources import documents

# A made-up receipt page: two items, a header split over two tables (the
# second with three labels but two values), entities and a <br> in a cell.
PAGE = """<html><body>
<table class="table table-striped">
<tr><td><span>Caf&eacute; 500g</span><span>
\t(Código: 101)</span></td><td>Qtde: 2.0000</td><td>UN: un</td><td>R$ 10,00</td></tr>
<tr><td>“Suco”, uva (Código: 7)<br></td><td> Qtde: 1 </td><td>UN: un</td><td>R$ 4,50</td></tr>
</table>
<div id="collapseTwo"><table><tr><td> 3124 1000 0003 <br> 8600 </td></tr></table></div>
<div id="collapse4">
<table><tr><th>Nome / Razão Social</th><th>CNPJ</th></tr><tr><td>Mercado  S&atilde;o João</td><td> 00.000.000/0000-01 </td></tr></table>
<table><tr><th>Data Emissão</th><th>UF</th><th>Modelo</th></tr><tr><td>05/03/2024 10:00:00</td><td>MG</td></tr></table>
<table><tr><th>UF</th></tr><tr><td>SP</td></tr></table>
</div></body></html>"""


def test_parse_receipt_page():
    parts = documents.parse_receipt_page(PAGE)
    assert parts["items"] == [
        ["Café 500g(Código: 101)", "Qtde: 2.0000", "UN: un", "R$ 10,00"],
        ["“Suco”, uva (Código: 7)", "Qtde: 1", "UN: un", "R$ 4,50"],
    ]
    assert parts["pairs"] == [
        {"label": "Nome / Razão Social", "value": "Mercado  São João"},
        {"label": "CNPJ", "value": "00.000.000/0000-01"},
        {"label": "Data Emissão", "value": "05/03/2024 10:00:00"},
        {"label": "UF", "value": "SP"},
    ]
    assert parts["page_key"] == "3124 1000 00038600"


def test_missing_parts():
    parts = documents.parse_receipt_page("<html><body><p>Erro<p>unclosed</body></html>")
    assert parts == {"items": None, "pairs": None, "page_key": None}
    parts = documents.parse_receipt_page('<div id="collapseTwo"><table></table></div>')
    assert parts["page_key"] is None


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, fetched_at timestamp_ntz")


# Made-up invoice documents: fallback to cEANTrib, SEM GTIN, spaces, a
# truncated file and a file without the namespace.
NS = 'xmlns="http://www.portalfiscal.inf.br/nfe"'
XML_A = f"""<nfeProc {NS}><NFe><det><prod><cProd>101</cProd><cEAN>0789000000011</cEAN></prod></det>
<det><prod><cProd> 202 </cProd><cEAN></cEAN><cEANTrib> 0789000000028 </cEANTrib></prod></det>
<det><prod><cProd>303</cProd><cEAN>SEM GTIN</cEAN><cEANTrib>0789000000035</cEANTrib></prod></det></NFe></nfeProc>"""
XML_B = f"<nfeProc {NS}><det><prod><cProd>101</cProd><cEAN>0789000000099</cEAN></prod></det></nfeProc>"
XML_BAD = f"<nfeProc {NS}><det><prod><cProd>404</cProd><cEAN>1</cEAN>"
XML_PLAIN = "<nfeProc><det><prod><cProd>505</cProd><cEAN>1</cEAN></prod></det></nfeProc>"


def test_barcode_map(spark):
    docs = spark.createDataFrame(
        [("xml/a.xml", XML_A.encode()), ("xml/b.xml", XML_B.encode()), ("xml/c.xml", XML_BAD.encode()),
         ("xml/d.xml", XML_PLAIN.encode())],
        "path string, content binary",
    )
    products = documents.extract_xml_products(docs).collect()
    assert {r["path"] for r in products} == {"xml/a.xml", "xml/b.xml"}
    assert [(r["pos"], r["cprod"], r["cean"]) for r in products if r["path"] == "xml/a.xml"] == [
        (0, "101", "0789000000011"), (1, " 202 ", ""), (2, "303", "SEM GTIN")]
    mapped = {r["codigo"]: r["ean"] for r in model.barcode_map(docs, datetime(2026, 1, 1)).collect()}
    assert mapped == {"101": "0789000000099", "202": "0789000000028"}
