"""Data-quality checks of the model, returned as the violating values.

The checks mirror the constraints of the serving tables (primary keys,
fixed-length identifiers, foreign keys) but report instead of failing, so a
run can set violators aside and carry on.  Each check aggregates the child
values first (a partial aggregate) and only then joins, so a hot value costs
one row in the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recibo.operators.joins import bounded_broadcast

# Primary key of each trusted table.
PRIMARY_KEYS = {"market": "cnpj", "nfe_information": "chave_de_acesso", "products": "uid", "shopping": "uid"}
# (table, column, required length in characters); nulls pass.
LENGTH_RULES = (
    ("market", "cnpj", 14),
    ("market", "uf", 2),
    ("nfe_information", "chave_de_acesso", 44),
    ("shopping", "chave_de_acesso", 44),
)
# (rule, child table, child column, parent table, parent column); nulls pass.
FOREIGN_KEYS = (
    ("header_store", "nfe_information", "cnpj", "market", "cnpj"),
    ("line_header", "shopping", "chave_de_acesso", "nfe_information", "chave_de_acesso"),
    ("line_product", "shopping", "product_uid", "products", "uid"),
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_primary_keys(tables: dict[str, DataFrame], keys: dict[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Keys that are null or repeated: ``table_name, key_value, n_rows``."""
    found = []
    for name, key in keys.items():
        counts = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
        found.append(
            counts.filter(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
                F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "n_rows"
            )
        )
    return _union(found)


def check_lengths(tables: dict[str, DataFrame], rules=LENGTH_RULES) -> DataFrame:
    """Non-null values of the wrong length: ``table_name, column_name, value, n_rows``."""
    found = []
    for name, column, length in rules:
        c = F.col(column)
        found.append(
            tables[name].filter(c.isNotNull() & (F.length(c) != length))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).alias("value"), "n_rows",
            )
        )
    return _union(found)


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-null child values with no parent, and their row counts."""
    values = child.filter(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("n_rows"))
    parents = bounded_broadcast(parent.select(F.col(parent_col).alias(child_col)))
    return values.join(parents, child_col, "left_anti")


def flag_orphans(rows: DataFrame, column: str, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Adds ``flag``: whether ``column`` has a value that ``parent`` lacks.

    Only the distinct values meet the parents; the missing ones, few as a
    rule, are then sent to the rows, which stay where they are.
    """
    missing = orphans(rows, column, parent, key).select(column, F.lit(True).alias(flag)).checkpoint(eager=True)
    return rows.join(bounded_broadcast(missing), column, "left").withColumn(flag, F.col(flag).isNotNull())


def check_foreign_keys(tables: dict[str, DataFrame], rules=FOREIGN_KEYS) -> DataFrame:
    """Child values without a parent: ``rule, value, n_rows``."""
    found = [
        orphans(tables[child], ccol, tables[parent], pcol).select(
            F.lit(rule).alias("rule"), F.col(ccol).alias("value"), "n_rows"
        )
        for rule, child, ccol, parent, pcol in rules
    ]
    return _union(found)


def flag_violations(rows: DataFrame, name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Adds ``tamanho_invalido`` and ``sem_referencia`` to rows of table ``name``.

    They tell whether a row has a value of the wrong length, and one without a
    parent in ``tables``: the values that :func:`check_lengths` and
    :func:`check_foreign_keys` list.
    """
    wrong = [F.col(c).isNotNull() & (F.length(c) != length) for table, c, length in LENGTH_RULES if table == name]
    missing = []
    for rule, child, column, parent, key in FOREIGN_KEYS:
        if child == name:
            rows = flag_orphans(rows, column, tables[parent], key, f"_{rule}")
            missing.append(f"_{rule}")
    orphaned = reduce(or_, [F.col(m) for m in missing], F.lit(False))
    return rows.withColumns({"tamanho_invalido": reduce(or_, wrong, F.lit(False)), "sem_referencia": orphaned}).drop(*missing)


# Reference SQL (DuckDB dialect) for the checks, over the tables registered
# as views under their own names.
CHECK_PRIMARY_KEYS_SQL = """
SELECT 'market' AS table_name, CAST(cnpj AS VARCHAR) AS key_value, count(*) AS n_rows FROM market
GROUP BY cnpj HAVING cnpj IS NULL OR count(*) > 1
UNION ALL
SELECT 'nfe_information', CAST(chave_de_acesso AS VARCHAR), count(*) FROM nfe_information
GROUP BY chave_de_acesso HAVING chave_de_acesso IS NULL OR count(*) > 1
UNION ALL
SELECT 'products', CAST(uid AS VARCHAR), count(*) FROM products
GROUP BY uid HAVING uid IS NULL OR count(*) > 1
UNION ALL
SELECT 'shopping', CAST(uid AS VARCHAR), count(*) FROM shopping
GROUP BY uid HAVING uid IS NULL OR count(*) > 1
"""

CHECK_LENGTHS_SQL = """
SELECT 'market' AS table_name, 'cnpj' AS column_name, cnpj AS value, count(*) AS n_rows FROM market
WHERE cnpj IS NOT NULL AND length(cnpj) <> 14 GROUP BY cnpj
UNION ALL
SELECT 'market', 'uf', uf, count(*) FROM market WHERE uf IS NOT NULL AND length(uf) <> 2 GROUP BY uf
UNION ALL
SELECT 'nfe_information', 'chave_de_acesso', chave_de_acesso, count(*) FROM nfe_information
WHERE chave_de_acesso IS NOT NULL AND length(chave_de_acesso) <> 44 GROUP BY chave_de_acesso
UNION ALL
SELECT 'shopping', 'chave_de_acesso', chave_de_acesso, count(*) FROM shopping
WHERE chave_de_acesso IS NOT NULL AND length(chave_de_acesso) <> 44 GROUP BY chave_de_acesso
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'header_store' AS rule, cnpj AS value, count(*) AS n_rows FROM nfe_information
WHERE cnpj IS NOT NULL AND cnpj NOT IN (SELECT cnpj FROM market WHERE cnpj IS NOT NULL) GROUP BY cnpj
UNION ALL
SELECT 'line_header', chave_de_acesso, count(*) FROM shopping
WHERE chave_de_acesso IS NOT NULL
  AND chave_de_acesso NOT IN (SELECT chave_de_acesso FROM nfe_information WHERE chave_de_acesso IS NOT NULL)
GROUP BY chave_de_acesso
UNION ALL
SELECT 'line_product', product_uid, count(*) FROM shopping
WHERE product_uid IS NOT NULL AND product_uid NOT IN (SELECT uid FROM products WHERE uid IS NOT NULL)
GROUP BY product_uid
"""
