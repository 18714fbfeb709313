"""Relational database sinks: plain append and transactional upsert.

Rows travel through Spark's JDBC writer, in parallel from the executors.
The upsert stages the batch in its own table, then applies it to the target
with one ``MERGE`` statement inside one transaction on the driver, so either
the whole batch is applied or none of it, and the staging table is dropped
afterwards.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table (created when absent)."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def _execute(spark: SparkSession, url: str, statements: Sequence[str], properties: dict[str, str]) -> None:
    """Run statements in one transaction through the JVM's JDBC driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def _quote(name: str) -> str:
    # Spark's JDBC writer creates columns as quoted identifiers, case kept.
    return '"' + name.replace('"', '""') + '"'


def merge_statement(
    target: str,
    staging: str,
    columns: Sequence[str],
    keys: Sequence[str],
    update_columns: Sequence[str],
    key_type: str | None = None,
) -> str:
    """Standard SQL ``MERGE`` applying the serving conflict rule: insert new
    keys, on a match set only ``update_columns``.  ``key_type`` casts staged
    keys, for databases that stage text as large objects that cannot be
    compared."""

    def staged(c: str) -> str:
        return f"CAST(s.{_quote(c)} AS {key_type})" if key_type and c in keys else f"s.{_quote(c)}"

    on = " AND ".join(f"t.{_quote(k)} = {staged(k)}" for k in keys)
    sets = ", ".join(f"{_quote(c)} = s.{_quote(c)}" for c in update_columns)
    cols = ", ".join(_quote(c) for c in columns)
    vals = ", ".join(staged(c) for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def jdbc_upsert(
    spark: SparkSession,
    batch: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    update_columns: Sequence[str],
    properties: dict[str, str] | None = None,
    key_type: str | None = None,
) -> bool:
    """Upsert ``batch`` into ``table`` in one transaction; an empty batch does
    nothing.  Returns whether anything was applied."""
    if batch.isEmpty():
        return False
    properties = properties or {}
    staging = f"STAGE_{uuid.uuid4().hex[:16].upper()}"
    # One row per key: a MERGE may not match a target row twice.
    batch.dropDuplicates(list(keys)).write.jdbc(url, staging, mode="overwrite", properties=properties)
    try:
        _execute(spark, url, [merge_statement(table, staging, batch.columns, keys, update_columns, key_type)], properties)
    finally:
        _execute(spark, url, [f"DROP TABLE {staging}"], properties)
    return True

