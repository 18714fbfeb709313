"""Deterministic hash ids for products, receipt lines and arbitrary rows.

All ids are lower-case hex SHA-256 of UTF-8 text, computed by Spark's native
``sha2`` so they equal what ``hashlib`` gives for the same text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recibo.functions.parsing import timestamp_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_uid(codigo: Column | str = "codigo", descricao: Column | str = "descricao") -> Column:
    """SHA-256 of ``codigo || '_' || descricao`` exactly as stored."""
    return F.sha2(F.concat(_col(codigo), F.lit("_"), _col(descricao)), 256)


def item_uid(
    item_index: Column | str = "item_index",
    codigo: Column | str = "codigo",
    descricao: Column | str = "descricao",
    reference_date: Column | str = "reference_date",
    chave_de_acesso: Column | str = "chave_de_acesso",
) -> Column:
    """SHA-256 of index, code, description, issue time and key joined by ``_``.

    The issue time is printed with six fraction digits, so the same line in
    two files gets the same id.
    """
    return F.sha2(
        F.concat(
            _col(item_index).cast("string"), F.lit("_"),
            _col(codigo), F.lit("_"),
            _col(descricao), F.lit("_"),
            timestamp_text(_col(reference_date)), F.lit("_"),
            _col(chave_de_acesso),
        ),
        256,
    )


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 of the columns' text joined by ``_``; a null counts as ``None``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("None")) for c in columns]
    return F.sha2(F.concat_ws("_", *parts), 256)
