"""Stores as they were: periods of unchanged details, and each receipt's store on its day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recibo.functions import text

DETAILS = ("nome", "inscricao_estadual", "uf")


def _where_changed(moments: DataFrame, *within: Column | str) -> DataFrame:
    """Moments whose details differ from the moment before (the first always)."""
    before = F.lag("details").over(Window.partitionBy("cnpj", *within).orderBy("data_emissao"))
    return moments.withColumn("before", before).filter(F.col("before").isNull() | (F.col("before") != F.col("details"))).drop("before")


def store_history(headers: DataFrame) -> DataFrame:
    """``cnpj, valido_de, valido_ate, nome, inscricao_estadual, uf``: periods in which a store's details stayed the same.

    Details come from the receipt headers of cleaned files, name and state in
    upper-case ASCII.  Where headers share store and issue time, the latest
    appended counts.  A period ends where the store's next one begins and the last
    is open; a store that returns to an old name starts a new period.  Late
    headers correct past periods.
    """
    told = headers.select(
        "cnpj", "data_emissao", "created_at", text.ascii_upper(F.col("nome")).alias("nome"), "inscricao_estadual",
        text.ascii_upper(F.col("uf")).alias("uf"),
    )
    latest = told.groupBy("cnpj", "data_emissao").agg(F.max(F.struct("created_at", *DETAILS)).alias("latest"))
    moments = latest.select("cnpj", "data_emissao", F.struct(*[F.col(f"latest.{c}").alias(c) for c in DETAILS]).alias("details"))
    # Month by month first: a chain's many receipts shrink to its changes before one task orders them.
    changes = _where_changed(_where_changed(moments, F.trunc("data_emissao", "month")))
    until = F.lead("data_emissao").over(Window.partitionBy("cnpj").orderBy("data_emissao"))
    return changes.select("cnpj", F.col("data_emissao").alias("valido_de"), until.alias("valido_ate"), "details.*")


def store_at_purchase(receipts: DataFrame, history: DataFrame, market: DataFrame) -> DataFrame:
    """Each receipt with its store's name and state on the issue day, and the store's latest name.

    Before a store's first period its first details count.  A store without
    periods takes all from its ``market`` row, and without that row they are null.
    """
    first = F.row_number().over(Window.partitionBy("cnpj").orderBy("valido_de")) == 1
    periods = history.withColumn("starts", F.when(first, F.lit("0001-01-01").cast("timestamp_ntz")).otherwise(F.col("valido_de")))
    periods = periods.select("cnpj", "starts", "valido_ate", F.col("nome").alias("then"), F.col("uf").alias("uf_then"))
    now = history.filter("valido_ate IS NULL").select("cnpj", F.col("nome").alias("now"), F.lit(True).alias("known"))
    stored = market.groupBy("cnpj").agg(F.max(F.struct("nome", "uf")).alias("stored"))

    # One row per receipt key; a store has few periods, so few meet a receipt.
    rows = receipts.select("chave_de_acesso", "cnpj", "data_emissao").distinct().alias("r")
    holds = (F.col("r.data_emissao") >= F.col("p.starts")) & (F.col("p.valido_ate").isNull() | (F.col("r.data_emissao") < F.col("p.valido_ate")))
    rows = rows.join(periods.alias("p"), (F.col("r.cnpj") == F.col("p.cnpj")) & holds, "left").select("r.*", "then", "uf_then")
    rows = rows.join(now, "cnpj", "left").join(stored, "cnpj", "left")

    def told(period: str, market_column: str) -> Column:
        return F.when(F.col("known"), F.col(period)).otherwise(F.col(f"stored.{market_column}"))

    rows = rows.select(
        "chave_de_acesso", "cnpj", "data_emissao", told("then", "nome").alias("mercado"), told("uf_then", "uf").alias("uf"),
        told("now", "nome").alias("mercado_atual"),
    )
    return rows.withColumn("mudou_de_nome", ~F.col("mercado").eqNullSafe(F.col("mercado_atual")))


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their own names.  Names in the tables carry no accents beyond those replaced.
STORE_HISTORY_SQL = """
WITH told AS (
  SELECT cnpj, data_emissao, created_at, upper(strip_accents(nome)) AS nome, inscricao_estadual, upper(strip_accents(uf)) AS uf
  FROM cleaned_headers
),
moments AS (
  SELECT * FROM told QUALIFY row_number() OVER (
    PARTITION BY cnpj, data_emissao ORDER BY created_at DESC, nome DESC, inscricao_estadual DESC, uf DESC) = 1
),
changes AS (
  SELECT *, lag({'n': nome, 'i': inscricao_estadual, 'u': uf}) OVER (PARTITION BY cnpj ORDER BY data_emissao) AS before
  FROM moments
)
SELECT cnpj, data_emissao AS valido_de, lead(data_emissao) OVER (PARTITION BY cnpj ORDER BY data_emissao) AS valido_ate,
       nome, inscricao_estadual, uf
FROM changes WHERE before IS NULL OR before != {'n': nome, 'i': inscricao_estadual, 'u': uf}
"""

STORE_AT_PURCHASE_SQL = f"""
WITH history AS ({STORE_HISTORY_SQL}),
receipts AS (SELECT DISTINCT chave_de_acesso, cnpj, data_emissao FROM nfe_information),
stores AS (SELECT DISTINCT cnpj, nome, uf FROM market),
known AS (
  SELECT r.*,
    (SELECT count(*) FROM history h WHERE h.cnpj = r.cnpj) AS periods,
    (SELECT arg_max({{'n': nome, 'u': uf}}, valido_de) FROM history h WHERE h.cnpj = r.cnpj AND h.valido_de <= r.data_emissao) AS that_day,
    (SELECT arg_min({{'n': nome, 'u': uf}}, valido_de) FROM history h WHERE h.cnpj = r.cnpj) AS earliest,
    (SELECT arg_max(nome, valido_de) FROM history h WHERE h.cnpj = r.cnpj) AS latest
  FROM receipts r
),
named AS (
  SELECT k.chave_de_acesso, k.cnpj, k.data_emissao,
    CASE WHEN periods > 0 THEN coalesce(that_day, earliest).n ELSE s.nome END AS mercado,
    CASE WHEN periods > 0 THEN coalesce(that_day, earliest).u ELSE s.uf END AS uf,
    CASE WHEN periods > 0 THEN latest ELSE s.nome END AS mercado_atual
  FROM known k LEFT JOIN stores s USING (cnpj)
)
SELECT *, mercado IS DISTINCT FROM mercado_atual AS mudou_de_nome FROM named
"""
