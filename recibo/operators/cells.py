"""Row-level views of landed raw receipt rows and cleaned tables.

Each function applies one parser or helper from :mod:`recibo.functions` to a
whole table, keeping the columns that identify the row.  They are narrow
projections: no shuffle, all inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recibo.functions import hashing, keys, parsing, text

ROW_ID = ("source_file", "row_pos", "landed_at")

# Header labels whose values are money amounts, exactly as printed.
AMOUNT_LABELS = ("Valor total do serviço", "Base de Cálculo ICMS", "Valor ICMS")
# Header labels whose values are tax ids or receipt keys.
DIGIT_LABELS = ("CNPJ", "Chave de Acesso")
# Header label of the issue time, exactly as printed.
ISSUE_TIME_LABEL = "Data Emissão"


def split_description_code(raw: DataFrame, trim_code: bool = True) -> DataFrame:
    return raw.select(
        *ROW_ID, "cell_0",
        parsing.split_description(F.col("cell_0")).alias("descricao"),
        parsing.split_code(F.col("cell_0"), trim=trim_code).alias("codigo"),
    )


def parse_quantity(raw: DataFrame) -> DataFrame:
    return raw.select(*ROW_ID, "cell_1", parsing.parse_quantity(F.col("cell_1")).alias("quantidade"))


def parse_unit(raw: DataFrame) -> DataFrame:
    return raw.select(*ROW_ID, "cell_2", parsing.parse_unit(F.col("cell_2")).alias("unidade"))


def parse_item_price(raw: DataFrame) -> DataFrame:
    return raw.select(*ROW_ID, "cell_3", parsing.parse_item_price(F.col("cell_3")).alias("valor_unitario"))


def parse_currency(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("titulo").isin(*AMOUNT_LABELS)).select(
        *ROW_ID, "titulo", "valor", parsing.parse_currency(F.col("valor")).alias("valor_num")
    )


def digits_only(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("titulo").isin(*DIGIT_LABELS)).select(
        *ROW_ID, "titulo", text.digits_only(F.col("valor")).alias("digits")
    )


def normalize_labels(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("titulo").isNotNull()).select(
        *ROW_ID, "titulo", text.normalize_label(F.col("titulo")).alias("label")
    )


def parse_timestamps(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("titulo") == ISSUE_TIME_LABEL).select(
        *ROW_ID, "valor", parsing.parse_issue_time(F.col("valor")).alias("data_emissao")
    )


def raw_file_name(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("titulo") == ISSUE_TIME_LABEL).select(
        *ROW_ID, "valor",
        parsing.raw_file_name(parsing.parse_issue_time(F.col("valor"))).alias("file_name"),
    )


def ascii_upper_names(headers: DataFrame) -> DataFrame:
    return headers.select(
        "source_file", "chave_de_acesso", "nome", text.ascii_upper(F.col("nome")).alias("nome_ascii")
    )


def product_uids(items: DataFrame) -> DataFrame:
    """One row per distinct (codigo, descricao) with its product id."""
    return (
        items.select("codigo", "descricao").distinct()
        .withColumn("product_uid", hashing.product_uid())
    )


def item_uids(items: DataFrame) -> DataFrame:
    return items.select("source_file", "item_index", hashing.item_uid().alias("uid"))


def store_row_hash(market: DataFrame) -> DataFrame:
    return market.select("cnpj", hashing.row_hash("nome", "uf", "inscricao_estadual").alias("uid"))


def fetch_requests(
    requests: DataFrame,
    portal_url: str = keys.DEFAULT_PORTAL_URL,
    signature: str = keys.DEFAULT_SIGNATURE,
) -> DataFrame:
    """Validate each pasted key or URL; invalid requests stay, flagged."""
    key = keys.access_key(F.col("value"))
    return requests.select(
        "request_id",
        key.alias("chave_de_acesso"),
        key.isNotNull().alias("valid"),
        keys.lookup_url(F.col("value"), portal_url, signature).alias("url"),
    )


def resolve_access_keys(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        keys.access_key(F.col("value")).alias("chave_de_acesso"),
        keys.access_key_error(F.col("value")).alias("error"),
    )


def build_lookup_urls(
    requests: DataFrame,
    portal_url: str = keys.DEFAULT_PORTAL_URL,
    signature: str = keys.DEFAULT_SIGNATURE,
) -> DataFrame:
    return requests.select(
        "request_id", keys.lookup_url(F.col("value"), portal_url, signature).alias("url")
    ).filter(F.col("url").isNotNull())


# Reference SQL (DuckDB dialect) for the hash ids, over the tables registered
# as views under their own names.
PRODUCT_UID_SQL = """
SELECT codigo, descricao, sha256(codigo || '_' || descricao) AS product_uid
FROM (SELECT DISTINCT codigo, descricao FROM cleaned_items)
"""

ITEM_UID_SQL = """
SELECT source_file, item_index,
       sha256(CAST(item_index AS VARCHAR) || '_' || codigo || '_' || descricao || '_'
              || strftime(reference_date, '%Y-%m-%d %H:%M:%S.%f') || '_' || chave_de_acesso) AS uid
FROM cleaned_items
"""

ROW_HASH_SQL = """
SELECT cnpj, sha256(coalesce(nome, 'None') || '_' || coalesce(uf, 'None') || '_'
                    || coalesce(inscricao_estadual, 'None')) AS uid
FROM market
"""

# Reference SQL (DuckDB dialect) for the cell parsers over landed raw rows.
_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

DIGITS_ONLY_SQL = """
SELECT source_file, row_pos, landed_at, titulo, regexp_replace(valor, '[^0-9]', '', 'g') AS digits
FROM raw_receipt_rows WHERE titulo IN ('CNPJ', 'Chave de Acesso')
"""

PARSE_QUANTITY_SQL = f"""
SELECT source_file, row_pos, landed_at, cell_1,
       CASE WHEN regexp_full_match(regexp_replace(cell_1, '[^0-9.]', '', 'g'), '{_NUMBER}')
            THEN CAST(regexp_replace(cell_1, '[^0-9.]', '', 'g') AS DOUBLE) END AS quantidade
FROM raw_receipt_rows
"""

PARSE_ITEM_PRICE_SQL = f"""
SELECT source_file, row_pos, landed_at, cell_3,
       CASE WHEN regexp_full_match(replace(regexp_replace(cell_3, '[^0-9,]', '', 'g'), ',', '.'), '{_NUMBER}')
            THEN CAST(replace(regexp_replace(cell_3, '[^0-9,]', '', 'g'), ',', '.') AS DOUBLE) END AS valor_unitario
FROM raw_receipt_rows
"""

PARSE_CURRENCY_SQL = f"""
WITH t AS (
  SELECT source_file, row_pos, landed_at, titulo, valor,
         trim(replace(replace(replace(valor, 'R$', ''), '.', ''), ',', '.')) AS v
  FROM raw_receipt_rows
  WHERE titulo IN ('Valor total do serviço', 'Base de Cálculo ICMS', 'Valor ICMS')
)
SELECT source_file, row_pos, landed_at, titulo, valor,
       CASE WHEN regexp_full_match(v, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN CAST(v AS DOUBLE) END AS valor_num
FROM t
"""

PARSE_UNIT_SQL = """
SELECT source_file, row_pos, landed_at, cell_2,
       upper(regexp_replace(regexp_replace(cell_2, '(?s)^.*:', ''), '^\\s+|\\s+$', '', 'g')) AS unidade
FROM raw_receipt_rows
"""
