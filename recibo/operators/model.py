"""Building the trusted model: stores, receipt headers, products and lines.

The transforms here are pure: batch DataFrames in, trusted rows out, with
the batch time passed in.  :mod:`recibo.plans.layers` wraps them with the
incremental read, the merge and the progress mark.

De-duplication keeps one whole row per key with ``max(struct(order...,
row))``: a partial aggregate, so a key that holds a large share of the rows
(a chain store's tax id) is reduced on the map side instead of landing in
one task, as a window would.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recibo import schemas
from recibo.functions import hashing, text
from recibo.operators.cleaning import stamp_audit
from recibo.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from recibo.sources.documents import extract_xml_products

CATEGORY_COLUMNS = ("tipo_produto", "marca", "categoria", "sub_categoria")


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One whole row per key: the row with the greatest ``order`` values.

    ``order`` is compared left to right with nulls lowest; remaining ties are
    broken by the row's own values, so the pick is deterministic.
    """
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    best = F.max(
        F.struct(
            *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
            F.struct(*payload).alias("_row"),
        )
    ).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload]).select(
        *df.columns
    )


def latest_header_per_store(headers: DataFrame) -> DataFrame:
    """Cleaned headers reduced to one row per ``cnpj``: latest issue time,
    then latest ``created_at``, then greatest ``source_file``."""
    return dedup_by_key(headers, ["cnpj"], ["data_emissao", "created_at", "source_file"])


def category_lookup_dedup(lookup: DataFrame) -> DataFrame:
    """The category workbook as five text columns, one row per description.

    The four category fields come together from one of the description's
    rows; literal ``nan`` stays text.
    """
    typed = lookup.select(*[F.col(c).cast("string").alias(c) for c in ("descricao", *CATEGORY_COLUMNS)])
    return dedup_by_key(typed, ["descricao"], [])


def distinct_products(items: DataFrame) -> DataFrame:
    """Distinct (descricao, codigo) pairs, compared exactly."""
    return items.select("descricao", "codigo").distinct()


def count_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """One row: rows, distinct key values (null counts as a value) and
    surplus rows, as reported before an upsert."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_keys"))


def select_barcodes(xml_products: DataFrame) -> DataFrame:
    """Valid (code, barcode) pairs of extracted XML products.

    The barcode is ``cean`` unless it is null or empty, then ``ceantrib``
    (so ``SEM GTIN`` blocks the fallback).  A pair is kept when the code is
    non-empty and the trimmed barcode is all ASCII digits.
    """
    barcode = F.when(F.coalesce(F.col("cean"), F.lit("")) == "", F.col("ceantrib")).otherwise(F.col("cean"))
    ean = text.utrim(barcode)
    return xml_products.filter(
        F.col("cprod").isNotNull() & (F.col("cprod") != "") & ean.rlike(r"^[0-9]+$")
    ).select("path", "pos", text.utrim(F.col("cprod")).alias("codigo"), ean.alias("ean"))


def latest_barcode(barcodes: DataFrame) -> DataFrame:
    """Per code, the barcode of its last element by path, then position."""
    return barcodes.groupBy("codigo").agg(
        F.max(F.struct("path", "pos", "ean")).getField("ean").alias("ean")
    )


def barcode_map(documents: DataFrame, batch_time: datetime) -> DataFrame:
    """The product-code to barcode map of a set of invoice XML documents."""
    mapped = latest_barcode(select_barcodes(extract_xml_products(documents)))
    return mapped.withColumn("updated_at", F.lit(batch_time).cast("timestamp_ntz"))


def join_categories(
    products: DataFrame, lookup: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Products with workbook categories by exact description; ``matched``
    tells whether the workbook had the description."""
    cats = category_lookup_dedup(lookup).withColumn("_matched", F.lit(True))
    return (
        products.select("uid", "codigo", "descricao")
        .join(bounded_broadcast(cats, broadcast_rows), "descricao", "left")
        .select(
            "uid", "codigo", "descricao", *CATEGORY_COLUMNS,
            F.coalesce(F.col("_matched"), F.lit(False)).alias("matched"),
        )
    )


def join_barcodes(products: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Products with the barcode mapped to their exact code, else null.

    The join is planned at run time from the map's real size, so a map that
    comes straight from invoice documents is computed once.
    """
    return products.select("uid", "codigo").join(barcodes.select("codigo", "ean"), "codigo", "left").select(
        "uid", "codigo", "ean"
    )


def backfill_barcodes(products: DataFrame, barcodes: DataFrame, batch_time: datetime) -> DataFrame:
    """Products with the map's barcode set where theirs is null or differs.

    Matched rows get the new ``ean`` and ``updated_at`` = batch time; others
    are unchanged; nothing is inserted or dropped.  ``changed`` flags the
    rows that were set.
    """
    m = barcodes.select("codigo", F.col("ean").alias("_new"))
    joined = products.join(m, "codigo", "left")
    changed = F.col("_new").isNotNull() & ~F.col("ean").eqNullSafe(F.col("_new"))
    return joined.select(
        *[
            F.when(changed, F.col("_new")).otherwise(F.col("ean")).alias(c) if c == "ean"
            else F.when(changed, F.lit(batch_time).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c)
            if c == "updated_at" else F.col(c)
            for c in products.columns
        ],
        changed.alias("changed"),
    )


# --- trusted transforms --------------------------------------------------------

def trusted_market_rows(headers: DataFrame, batch_time: datetime) -> DataFrame:
    """One store per tax id from its latest header; name and state folded
    to upper-case ASCII."""
    latest = dedup_by_key(
        headers.select("nome", "cnpj", "inscricao_estadual", "uf", "data_emissao", "created_at", "source_file"),
        ["cnpj"],
        ["data_emissao", "created_at", "source_file"],
    )
    stores = latest.select(
        text.ascii_upper(F.col("nome")).alias("nome"), "cnpj", "inscricao_estadual",
        text.ascii_upper(F.col("uf")).alias("uf"),
    )
    return stamp_audit(stores, batch_time)


TRUSTED_HEADER_FOLDED = ("destino_da_operacao", "consumidor_final", "presenca_do_comprador")


def trusted_header_rows(headers: DataFrame, batch_time: datetime) -> DataFrame:
    """One header per receipt key from its latest cleaned row, three coded
    fields folded to upper-case ASCII."""
    fields = [f.name for f in schemas.NFE_INFORMATION.fields if f.name not in ("created_at", "updated_at")]
    latest = dedup_by_key(
        headers.select(*fields, "created_at", "source_file"), ["chave_de_acesso"], ["created_at", "source_file"]
    )
    out = latest.select(
        *[text.ascii_upper(F.col(c)).alias(c) if c in TRUSTED_HEADER_FOLDED else F.col(c) for c in fields]
    )
    return stamp_audit(out, batch_time)


def trusted_product_rows(
    items: DataFrame,
    lookup: DataFrame,
    barcodes: DataFrame | None,
    batch_time: datetime,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Distinct products of a batch of lines with hash id, workbook
    categories and XML barcode (null when unmapped or no map)."""
    products = distinct_products(items).withColumn("uid", hashing.product_uid())
    cats = category_lookup_dedup(lookup)
    products = products.join(bounded_broadcast(cats, broadcast_rows), "descricao", "left")
    if barcodes is not None:
        products = products.join(barcodes.select("codigo", "ean"), "codigo", "left")
    else:
        products = products.withColumn("ean", F.lit(None).cast("string"))
    products = products.withColumn("descricao_completa", F.lit(None).cast("string"))
    return stamp_audit(products, batch_time).select(*[f.name for f in schemas.PRODUCTS.fields])


def trusted_item_rows(items: DataFrame, batch_time: datetime) -> DataFrame:
    """Lines with line and product hash ids, one per line id (the latest
    cleaned copy wins), without the source file."""
    keyed = items.withColumns({"uid": hashing.item_uid(), "product_uid": hashing.product_uid()})
    fields = [f.name for f in schemas.SHOPPING.fields if f.name not in ("created_at", "updated_at")]
    latest = dedup_by_key(
        keyed.select(*fields, "created_at", "source_file"), ["uid"], ["created_at", "source_file"]
    )
    return stamp_audit(latest.select(*fields), batch_time)


# Reference SQL (DuckDB dialect), over the tables registered as views under
# their own names.
LATEST_HEADER_PER_STORE_SQL = """
SELECT cnpj, nome, uf, data_emissao, source_file FROM cleaned_headers
QUALIFY row_number() OVER (
  PARTITION BY cnpj
  ORDER BY data_emissao DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST,
           nome DESC NULLS LAST, uf DESC NULLS LAST) = 1
"""

DISTINCT_PRODUCTS_SQL = "SELECT DISTINCT descricao, codigo FROM cleaned_items"

COUNT_DUPLICATE_KEYS_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT uid) + max(CASE WHEN uid IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       count(*) - count(DISTINCT uid) - max(CASE WHEN uid IS NULL THEN 1 ELSE 0 END) AS duplicate_rows
FROM shopping
"""
