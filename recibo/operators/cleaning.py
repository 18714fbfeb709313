"""Cleaning landed raw receipt files into typed item lines and headers.

A landed raw file holds a receipt as rows: label/value pairs (``titulo``,
``valor``) beside the item cells (``cell_0`` .. ``cell_3``), the two lists
unrelated and padded with nulls.  A file name may be landed more than once;
the latest landing replaces the earlier ones.

Everything here is per-file logic expressed as grouped aggregates and
joins on ``source_file``: aggregates are partial on the map side, so a file
landed many times costs no more than any other, and there is no driver loop
over files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from recibo import schemas
from recibo.functions import parsing, text
from recibo.operators.numbering import number_within

LANDING_SUFFIX = "-shopping.csv"
# Labels looked up by literal substring in raw files (case and accents matter).
DATE_TERM = "Data Emissão"
KEY_TERM = "Chave de Acesso"

# Normalised header label -> cleaned header column, in output order.
HEADER_LABELS = {
    "nome / razao social": "nome",
    "cnpj": "cnpj",
    "inscricao estadual": "inscricao_estadual",
    "uf": "uf",
    "destino da operacao": "destino_da_operacao",
    "consumidor final": "consumidor_final",
    "presenca do comprador": "presenca_do_comprador",
    "modelo": "modelo",
    "serie": "serie",
    "numero": "numero",
    "data emissao": "data_emissao",
    "valor total do servico": "valor_total",
    "base de calculo icms": "base_de_calculo_icms",
    "valor icms": "valor_icms",
    "protocolo": "protocolo",
    "chave de acesso": "chave_de_acesso",
}
HEADER_COLUMNS = tuple(HEADER_LABELS.values())
AMOUNT_COLUMNS = ("valor_total", "base_de_calculo_icms", "valor_icms")
ITEM_CELLS = ("cell_0", "cell_1", "cell_2", "cell_3")


def receipt_files(raw: DataFrame) -> DataFrame:
    """Rows of files whose name ends in the receipt suffix (case-sensitive)."""
    return raw.filter(F.col("source_file").endswith(LANDING_SUFFIX))


def latest_landing(raw: DataFrame) -> DataFrame:
    """Rows of each file at its latest ``landed_at`` (a re-landing replaces).

    The latest time per file is a partial aggregate, and the semi join on
    (file, time) lets adaptive execution split a file landed many times.
    """
    latest = raw.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    return raw.join(latest, ["source_file", "landed_at"], "left_semi")


def _first_containing(term: str):
    """Aggregate: (row_pos, valor) of the lowest row whose label contains ``term``."""
    return F.min(F.when(F.col("titulo").contains(term), F.struct("row_pos", "valor")))


def lookup_label(raw: DataFrame, terms: Sequence[str] = (DATE_TERM, KEY_TERM)) -> DataFrame:
    """Per file (latest landing) and term, the value of the first label that
    contains the term; null when none does."""
    per_file = latest_landing(raw).groupBy("source_file").agg(
        *[_first_containing(t).alias(f"_t{i}") for i, t in enumerate(terms)]
    )
    pairs = F.array(
        *[F.struct(F.lit(t).alias("term"), F.col(f"_t{i}.valor").alias("value")) for i, t in enumerate(terms)]
    )
    return per_file.select("source_file", F.inline(pairs))


def parsed_items(rows: DataFrame, trim_code: bool = True) -> DataFrame:
    """Item fields of every raw row, parsed; a failed parse is null."""
    return rows.select(
        "source_file",
        "row_pos",
        parsing.split_description(F.col("cell_0")).alias("descricao"),
        parsing.split_code(F.col("cell_0"), trim=trim_code).alias("codigo"),
        parsing.parse_quantity(F.col("cell_1")).alias("quantidade"),
        parsing.parse_unit(F.col("cell_2")).alias("unidade"),
        parsing.parse_item_price(F.col("cell_3")).alias("valor_unitario"),
    )


def _item_is_valid() -> Column:
    """Whether a raw row's five parsed item fields are all present.

    The texts are present when their cells are, and the code when its marker is,
    so nothing but the two numbers is parsed to tell.
    """
    return (
        F.col("cell_2").isNotNull()
        & F.coalesce(parsing.has_code(F.col("cell_0")), F.lit(False))
        & parsing.parse_quantity(F.col("cell_1")).isNotNull()
        & parsing.parse_item_price(F.col("cell_3")).isNotNull()
    )


def valid_items(rows: DataFrame, trim_code: bool = True) -> DataFrame:
    """Lines whose five parsed fields are all present (empty strings pass)."""
    return parsed_items(rows.filter(_item_is_valid()), trim_code)


def filter_valid_items(raw: DataFrame) -> DataFrame:
    """Valid item lines of every file at its latest landing."""
    return valid_items(latest_landing(raw))


def number_items(items: DataFrame) -> DataFrame:
    """Zero-based ``item_index`` of the kept lines of each file, by row.

    Numbered in chunks of positions (:mod:`recibo.operators.numbering`), so
    even a landed file holding a large share of all rows is spread over many
    tasks.
    """
    return number_within(items, "source_file", "row_pos", "item_index")


def index_items(raw: DataFrame) -> DataFrame:
    """Per valid item row, how many valid rows of its file stand before it."""
    return number_within(filter_valid_items(raw), "source_file", "row_pos", "item_index", ties=True).select(
        "source_file", "row_pos", "item_index"
    )


def stamp_audit(df: DataFrame, batch_time: datetime, source_file: str | None = None) -> DataFrame:
    """Add equal ``created_at``/``updated_at`` from a caller-supplied batch
    time (never the clock, so reruns give the same rows) and, when given, the
    source file name."""
    stamp = F.lit(batch_time).cast("timestamp_ntz")
    cols = {"created_at": stamp, "updated_at": stamp}
    if source_file is not None:
        cols["source_file"] = F.lit(source_file)
    return df.withColumns(cols)


def file_facts(rows: DataFrame) -> DataFrame:
    """Per file: item presence, first issue-date and key values, and why the
    file cannot give item lines (``reason`` null when it can)."""
    has_cell = F.col("cell_0").isNotNull()
    for c in ITEM_CELLS[1:]:
        has_cell = has_cell | F.col(c).isNotNull()
    parsed = rows.select(
        "source_file", "row_pos", "titulo", "valor", has_cell.alias("_cell"),
        _item_is_valid().alias("_valid"),
    )
    facts = parsed.groupBy("source_file").agg(
        F.bool_or("_cell").alias("has_items"),
        F.bool_or("_valid").alias("has_valid_item"),
        _first_containing(DATE_TERM).alias("_date"),
        _first_containing(KEY_TERM).alias("_key"),
    )
    issue_time = parsing.parse_issue_time(F.col("_date.valor"))
    reason = (
        F.when(~F.col("has_items"), F.lit("no_items"))
        .when(F.col("_date").isNull(), F.lit("no_date"))
        .when(F.col("_key").isNull(), F.lit("no_key"))
        .when(issue_time.isNull(), F.lit("bad_date"))
    )
    return facts.select(
        "source_file",
        "has_items",
        "has_valid_item",
        F.col("_date.valor").alias("date_text"),
        issue_time.alias("reference_date"),
        F.col("_key.valor").alias("key_text"),
        text.digits_only(F.col("_key.valor")).alias("chave_de_acesso"),
        reason.alias("reason"),
    )


def filter_valid_files(raw: DataFrame) -> DataFrame:
    """Candidate receipt files at their latest landing: accepted, or the
    first failing reason."""
    facts = file_facts(latest_landing(receipt_files(raw)))
    return facts.select("source_file", F.col("reason").isNull().alias("accepted"), "reason")


def new_files_only(raw: DataFrame, target: DataFrame) -> DataFrame:
    """Landed receipt file names absent from the target's ``source_file``."""
    candidates = receipt_files(raw).select("source_file").distinct()
    done = target.select("source_file").distinct()
    return candidates.join(done, "source_file", "left_anti")


def candidate_rows(raw: DataFrame, done_files: DataFrame | None = None) -> DataFrame:
    """Rows of landed receipt files at their latest landing, without the
    files listed in ``done_files`` (a ``source_file`` column)."""
    rows = receipt_files(raw)
    if done_files is not None:
        # Before the latest landing is sought, so old landings are not shuffled for it.
        rows = rows.join(done_files.select("source_file").distinct(), "source_file", "left_anti")
    return latest_landing(rows)


def file_verdicts(rows: DataFrame) -> DataFrame:
    """Per candidate file: its key, issue time and rejection ``reason`` (null
    when its lines are cleaned).  One row per file, so callers may
    materialise it cheaply and reuse it."""
    facts = file_facts(rows)
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("key_text").isNull(), F.lit("no_key"))
        .when(~F.col("has_valid_item"), F.lit("no_valid_items"))
    )
    return facts.withColumn("reason", reason)


def items_of(
    rows: DataFrame, batch_time: datetime, trim_code: bool = True, verdicts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Typed, numbered lines and rejected files of candidate rows (each file
    at a single landing).  Returns ``(items, rejects)``; ``verdicts`` may be
    given when the caller has already computed :func:`file_verdicts`."""
    facts = verdicts if verdicts is not None else file_verdicts(rows)
    accepted = facts.filter(F.col("reason").isNull()).select(
        "source_file", "chave_de_acesso", "reference_date"
    )
    items = number_items(valid_items(rows, trim_code).join(accepted, "source_file"))
    items = stamp_audit(items, batch_time).select(*[f.name for f in schemas.CLEANED_ITEMS.fields])
    rejects = facts.filter(F.col("reason").isNotNull()).select("source_file", "reason")
    return items, rejects


def clean_items(
    raw: DataFrame,
    batch_time: datetime,
    done_files: DataFrame | None = None,
    trim_code: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Typed, numbered receipt lines of new landed files, and the rejects.

    Returns ``(items, rejects)``.  ``done_files`` (a ``source_file`` column)
    lists files already cleaned, which are skipped; rejected files are not
    recorded there, so they are retried on the next run.
    """
    # Materialised once: the lines, their numbers and the rejects all read them.
    rows = candidate_rows(raw, done_files).checkpoint(eager=True)
    return items_of(rows, batch_time, trim_code, file_verdicts(rows).checkpoint(eager=True))


def pivot_header(rows: DataFrame) -> DataFrame:
    """One row per file with its 16 header values as raw text.

    Labels are normalised; for each known label the value of its highest row
    wins; pairs with a null label or value are ignored; unknown labels drop.
    """
    labelled = rows.select(
        "source_file", "row_pos", "valor",
        F.when(F.col("valor").isNotNull(), text.normalize_label(F.col("titulo"))).alias("_label"),
    )
    aggs = [
        F.max(F.when(F.col("_label") == label, F.struct("row_pos", "valor"))).alias(column)
        for label, column in HEADER_LABELS.items()
    ]
    pivoted = labelled.groupBy("source_file").agg(*aggs)
    return pivoted.select("source_file", *[F.col(f"{c}.valor").alias(c) for c in HEADER_COLUMNS])


def type_header(pivoted: DataFrame) -> DataFrame:
    """Cast pivoted header text to the cleaned types; failures become null."""
    casts = {c: F.col(c) for c in HEADER_COLUMNS}
    numero = text.utrim(F.col("numero"))
    casts["numero"] = F.when(numero.rlike(r"^[+-]?[0-9]+$"), numero.try_cast("long"))
    casts["data_emissao"] = parsing.parse_issue_time(F.col("data_emissao"))
    for c in AMOUNT_COLUMNS:
        casts[c] = parsing.parse_currency(F.col(c))
    casts["cnpj"] = text.digits_only(F.col("cnpj"))
    casts["chave_de_acesso"] = text.digits_only(F.col("chave_de_acesso"))
    return pivoted.select("source_file", *[casts[c].alias(c) for c in HEADER_COLUMNS])


def header_missing(typed: DataFrame) -> DataFrame:
    """Adds ``missing``: sorted names of header fields that are null."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in HEADER_COLUMNS])
    return typed.withColumn("missing", F.array_sort(F.array_compact(names)))


def filter_valid_headers(raw: DataFrame) -> DataFrame:
    """Pivoted headers (every file, latest landing) split into accepted and
    rejected, with the fields that are missing or failed to cast."""
    checked = header_missing(type_header(pivot_header(latest_landing(raw))))
    return checked.select("source_file", (F.size("missing") == 0).alias("accepted"), "missing")


def headers_of(rows: DataFrame, batch_time: datetime) -> tuple[DataFrame, DataFrame]:
    """One typed header per candidate file, and the rejects with the fields
    that were absent or failed to cast (``missing:<fields>``)."""
    checked = header_missing(type_header(pivot_header(rows)))
    headers = stamp_audit(checked.filter(F.size("missing") == 0), batch_time).select(
        *[f.name for f in schemas.CLEANED_HEADERS.fields]
    )
    rejects = checked.filter(F.size("missing") > 0).select(
        "source_file", F.concat(F.lit("missing:"), F.array_join("missing", ",")).alias("reason")
    )
    return headers, rejects


def clean_headers(
    raw: DataFrame, batch_time: datetime, done_files: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """One typed header per new landed receipt file, and the rejects."""
    return headers_of(candidate_rows(raw, done_files), batch_time)


_NUMERIC_RANK = ["tinyint", "smallint", "int", "bigint", "float", "double"]


def _wider(a: DataType, b: DataType) -> DataType:
    if a == b:
        return a
    if isinstance(a, NumericType) and isinstance(b, NumericType):
        ra, rb = a.simpleString(), b.simpleString()
        if ra in _NUMERIC_RANK and rb in _NUMERIC_RANK:
            return a if _NUMERIC_RANK.index(ra) >= _NUMERIC_RANK.index(rb) else b
    raise TypeError(f"cannot widen {a.simpleString()} and {b.simpleString()}")


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames by column name, keeping duplicates.

    Numeric columns widen to the wider type (int to bigint, float to double);
    a column missing from a frame is null there.
    """
    types: dict[str, DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            types[f.name] = _wider(types[f.name], f.dataType) if f.name in types else f.dataType
    out = None
    for df in frames:
        present = set(df.columns)
        cast = df.select(
            *[
                (F.col(n) if n in present else F.lit(None)).cast(t).alias(n)
                for n, t in types.items()
            ]
        )
        out = cast if out is None else out.unionByName(cast)
    return out


# Reference SQL (DuckDB dialect) for the landed-file list, over the tables
# registered as views under their own names.
NEW_FILES_ONLY_SQL = """
SELECT DISTINCT source_file FROM raw_receipt_rows
WHERE source_file LIKE '%-shopping.csv'
  AND source_file NOT IN (SELECT source_file FROM cleaned_items WHERE source_file IS NOT NULL)
"""

LOOKUP_LABEL_SQL = """
WITH latest AS (
  SELECT * FROM raw_receipt_rows
  QUALIFY landed_at = max(landed_at) OVER (PARTITION BY source_file)
),
firsts AS (
  SELECT source_file,
         (list(valor ORDER BY row_pos) FILTER (WHERE contains(titulo, 'Data Emissão')))[1] AS date_value,
         (list(valor ORDER BY row_pos) FILTER (WHERE contains(titulo, 'Chave de Acesso')))[1] AS key_value
  FROM latest GROUP BY source_file
)
SELECT source_file, 'Data Emissão' AS term, date_value AS value FROM firsts
UNION ALL
SELECT source_file, 'Chave de Acesso', key_value FROM firsts
"""
