"""Explicit schemas of every table the pipeline reads or writes.

Column names keep the Portuguese data contract of the receipts.  Trusted
tables use ``long``/``double``; serving tables narrow integers to ``int`` and
money and quantities to fixed-point decimals.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, D, I = StringType(), LongType(), DoubleType(), IntegerType()
TS = TimestampNTZType()
MONEY = DecimalType(12, 2)
QUANTITY = DecimalType(12, 3)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


AUDIT = (("created_at", TS), ("updated_at", TS))

ACCESS_REQUESTS = _schema(("request_id", L), ("value", S), ("submitted_at", TS))
RECEIPT_PAGES = _schema(("page_id", L), ("url", S), ("html", S), ("fetched_at", TS))
RAW_ROW_FIELDS = (
    ("source_file", S), ("row_pos", L), ("titulo", S), ("valor", S),
    ("cell_0", S), ("cell_1", S), ("cell_2", S), ("cell_3", S),
)
RAW_ROWS = _schema(*RAW_ROW_FIELDS)
RAW_RECEIPT_ROWS = _schema(*RAW_ROW_FIELDS, ("landed_at", TS))
INVOICE_XML = _schema(("path", S), ("content", BinaryType()), ("modified_at", TS))
CATEGORY_LOOKUP = _schema(
    ("descricao", S), ("tipo_produto", S), ("marca", S), ("categoria", S), ("sub_categoria", S)
)

CLEANED_ITEMS = _schema(
    ("item_index", L), ("chave_de_acesso", S), ("descricao", S), ("codigo", S),
    ("quantidade", D), ("unidade", S), ("valor_unitario", D), ("reference_date", TS),
    *AUDIT, ("source_file", S),
)

# The 16 header fields of a receipt, in order, with the text type they land in.
HEADER_TEXT_COLUMNS = (
    "nome", "cnpj", "inscricao_estadual", "uf", "destino_da_operacao", "consumidor_final",
    "presenca_do_comprador", "modelo", "serie", "numero", "data_emissao", "valor_total",
    "base_de_calculo_icms", "valor_icms", "protocolo", "chave_de_acesso",
)
HEADER_TYPES = {
    "numero": L, "data_emissao": TS, "valor_total": D, "base_de_calculo_icms": D, "valor_icms": D,
}
CLEANED_HEADERS = _schema(
    *((c, HEADER_TYPES.get(c, S)) for c in HEADER_TEXT_COLUMNS), *AUDIT, ("source_file", S)
)

MARKET = _schema(("nome", S), ("cnpj", S), ("inscricao_estadual", S), ("uf", S), *AUDIT)
NFE_INFORMATION = _schema(
    ("cnpj", S), ("destino_da_operacao", S), ("consumidor_final", S),
    ("presenca_do_comprador", S), ("modelo", S), ("serie", S), ("numero", L),
    ("data_emissao", TS), ("valor_total", D), ("base_de_calculo_icms", D), ("valor_icms", D),
    ("protocolo", S), ("chave_de_acesso", S), *AUDIT,
)
PRODUCTS = _schema(
    ("uid", S), ("codigo", S), ("descricao", S), ("descricao_completa", S), ("marca", S),
    ("categoria", S), ("sub_categoria", S), ("tipo_produto", S), ("ean", S), *AUDIT,
)
SHOPPING = _schema(
    ("uid", S), ("item_index", L), ("product_uid", S), ("descricao", S), ("codigo", S),
    ("quantidade", D), ("unidade", S), ("valor_unitario", D), ("reference_date", TS),
    ("chave_de_acesso", S), *AUDIT,
)
BARCODES = _schema(("codigo", S), ("ean", S), ("updated_at", TS))

# Serving forms: integers narrowed, money and quantities fixed-point.
SERVING_MARKET = MARKET
SERVING_NFE_INFORMATION = _schema(
    *((f.name, {"numero": I, "valor_total": MONEY, "base_de_calculo_icms": MONEY,
                "valor_icms": MONEY}.get(f.name, f.dataType)) for f in NFE_INFORMATION.fields)
)
SERVING_PRODUCTS = PRODUCTS
SERVING_SHOPPING = _schema(
    *((f.name, {"item_index": I, "quantidade": QUANTITY,
                "valor_unitario": MONEY}.get(f.name, f.dataType)) for f in SHOPPING.fields)
)

ITEM_CELLS = ArrayType(StringType())

TABLES = {
    "access_requests": ACCESS_REQUESTS,
    "receipt_pages": RECEIPT_PAGES,
    "raw_receipt_rows": RAW_RECEIPT_ROWS,
    "invoice_xml": INVOICE_XML,
    "category_lookup": CATEGORY_LOOKUP,
    "cleaned_items": CLEANED_ITEMS,
    "cleaned_headers": CLEANED_HEADERS,
    "market": MARKET,
    "nfe_information": NFE_INFORMATION,
    "products": PRODUCTS,
    "shopping": SHOPPING,
}
