"""Receipt lines held against the total printed on their receipt.

``reconcile_receipts`` finds receipts that were loaded incompletely or
wrongly; ``correct_misread_quantities`` repairs quantities whose decimal comma
was lost, so that they do not distort the spend reports.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recibo.operators.reports import SUM_SPEND, distinct_lines, with_serving_amounts
from recibo.schemas import MONEY, QUANTITY

CENT = Decimal("0.01")


def _valued_lines(shopping: DataFrame) -> DataFrame:
    return with_serving_amounts(distinct_lines(shopping, ("chave_de_acesso", "quantidade", "valor_unitario")))


def _printed_totals(nfe_information: DataFrame) -> DataFrame:
    return nfe_information.select("chave_de_acesso", F.col("valor_total").try_cast(MONEY).alias("valor_total"))


def reconcile_receipts(shopping: DataFrame, nfe_information: DataFrame) -> DataFrame:
    """Per receipt: lines, their sum, the printed total and whether they agree.

    Each line may have lost up to a cent in rounding, so a receipt matches
    when the difference is at most one cent per line.  Lines and headers are
    stacked and grouped once, which needs no join and sums lines map-side.
    """
    lines = _valued_lines(shopping).select(
        "chave_de_acesso", F.lit(1).alias("line"), "valor_total_item", F.lit(None).cast(MONEY).alias("valor_total")
    )
    headers = _printed_totals(nfe_information).select(
        "chave_de_acesso", F.lit(0).alias("line"), F.lit(None).cast("decimal(25,5)").alias("valor_total_item"), "valor_total"
    )
    receipts = lines.unionByName(headers).groupBy("chave_de_acesso").agg(
        F.sum("line").alias("itens"),
        F.sum("valor_total_item").cast(SUM_SPEND).alias("soma_itens"),
        F.max("valor_total").alias("valor_total"),
        (F.min("line") == 0).alias("has_header"),
    )
    difference = (F.col("soma_itens") - F.col("valor_total")).cast(SUM_SPEND)
    return receipts.withColumn("diferenca", difference).select(
        "chave_de_acesso", "itens", "soma_itens", "valor_total", "diferenca",
        F.when(~F.col("has_header"), "no_header")
        .when(F.col("itens") == 0, "no_lines")
        .when(F.abs("diferenca") <= F.col("itens") * F.lit(CENT), "match")
        .otherwise("mismatch").alias("status"),
    )


def correct_misread_quantities(shopping: DataFrame, nfe_information: DataFrame) -> DataFrame:
    """Every line with its quantity, repaired where ``1,250`` was read as 1250.

    A whole quantity is suspect when its line alone costs more than the
    printed total.  The suspect quantities of a receipt are divided by 1, 10,
    100 or 1000, whichever brings the sum of its lines closest to that total.
    Only receipts with a suspect line take part in the second join.
    """
    lines = _valued_lines(shopping).join(_printed_totals(nfe_information), "chave_de_acesso", "left")
    suspect = (
        (F.col("valor_total") > 0)
        & (F.col("quantidade") == F.floor("quantidade"))
        & (F.col("valor_total_item") > F.col("valor_total") + F.lit(CENT))
    )
    lines = lines.withColumn("suspect", F.coalesce(suspect, F.lit(False)))
    sums = lines.groupBy("chave_de_acesso").agg(
        F.max("valor_total").alias("total"),
        F.coalesce(F.sum(F.when(~F.col("suspect"), F.col("valor_total_item"))), F.lit(0)).cast("decimal(32,5)").alias("sound"),
        # Whole quantities times cents: two places hold the sum exactly.
        F.sum(F.when(F.col("suspect"), F.col("valor_total_item"))).cast("decimal(27,2)").alias("misread"),
    )
    choices = [
        F.struct(
            F.abs(F.col("sound") + F.col("misread") * F.lit(share) - F.col("total")).alias("off"),
            F.lit(order).alias("order"),
            F.lit(share).alias("share"),
        )
        for order, share in enumerate(Decimal(s) for s in ("1.000", "0.100", "0.010", "0.001"))
    ]
    repairs = sums.filter("misread IS NOT NULL").select("chave_de_acesso", F.array_min(F.array(*choices))["share"].alias("share"))
    share = F.when(F.col("suspect"), F.col("share")).otherwise(F.lit(Decimal("1.000")))
    return (
        lines.join(repairs, "chave_de_acesso", "left")
        .withColumn("quantidade_corrigida", (F.col("quantidade") * share).cast(QUANTITY))
        .select(
            "uid", "chave_de_acesso", "quantidade", "quantidade_corrigida",
            (F.col("quantidade_corrigida") * F.col("valor_unitario")).alias("valor_corrigido"),
            (F.col("suspect") & (F.col("share") < 1)).alias("corrigida"),
        )
    )


# The same results in DuckDB's SQL, over tables registered under their names.
_VALUED_SQL = """
lines AS (
  SELECT uid, chave_de_acesso, CAST(CAST(quantidade AS VARCHAR) AS DECIMAL(12,3)) AS q,
         CAST(CAST(valor_unitario AS VARCHAR) AS DECIMAL(12,2)) AS v, CAST(q * v AS DECIMAL(25,5)) AS item
  FROM shopping QUALIFY row_number() OVER (PARTITION BY uid) = 1
),
heads AS (
  SELECT chave_de_acesso, CAST(CAST(valor_total AS VARCHAR) AS DECIMAL(12,2)) AS total
  FROM nfe_information QUALIFY row_number() OVER (PARTITION BY chave_de_acesso) = 1
)
"""

RECONCILE_RECEIPTS_SQL = f"""
WITH {_VALUED_SQL},
s AS (SELECT chave_de_acesso AS k, count(*) AS n, CAST(sum(item) AS DECIMAL(35,5)) AS soma FROM lines GROUP BY 1)
SELECT coalesce(k, h.chave_de_acesso) AS chave_de_acesso, coalesce(n, 0) AS itens, soma AS soma_itens,
       total AS valor_total, CAST(soma - total AS DECIMAL(35,5)) AS diferenca,
       CASE WHEN h.chave_de_acesso IS NULL THEN 'no_header' WHEN n IS NULL THEN 'no_lines'
            WHEN abs(soma - total) <= 0.01 * n THEN 'match' ELSE 'mismatch' END AS status
FROM s FULL JOIN heads h ON k = h.chave_de_acesso
"""

CORRECT_MISREAD_QUANTITIES_SQL = f"""
WITH {_VALUED_SQL},
l AS (
  SELECT lines.*, total, coalesce(total > 0 AND q = floor(q) AND item > total + 0.01, false) AS suspect
  FROM lines LEFT JOIN heads USING (chave_de_acesso)
),
tried AS (
  SELECT chave_de_acesso, d, abs(sum(CASE WHEN suspect THEN CAST(item / d AS DECIMAL(25,5)) ELSE item END) - any_value(total)) AS off
  FROM l, (VALUES (1), (10), (100), (1000)) AS t(d) GROUP BY ALL HAVING bool_or(suspect)
),
best AS (SELECT chave_de_acesso, d FROM tried QUALIFY row_number() OVER (PARTITION BY chave_de_acesso ORDER BY off, d) = 1),
fixed AS (
  SELECT l.*, CAST(CASE WHEN suspect THEN q / d ELSE q END AS DECIMAL(12,3)) AS c
  FROM l LEFT JOIN best USING (chave_de_acesso)
)
SELECT uid, chave_de_acesso, q AS quantidade, c AS quantidade_corrigida,
       CAST(c * v AS DECIMAL(25,5)) AS valor_corrigido, coalesce(c <> q, false) AS corrigida
FROM fixed
"""
