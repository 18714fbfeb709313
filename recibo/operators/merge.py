"""Merge rules between a batch and a keyed table, and serving-type conformance.

Two rules exist, and they differ on purpose:

* :func:`merge_upsert` (trusted tables): a matched row is replaced whole;
* :func:`upsert_columns` (serving tables): a matched row takes only the
  listed columns from the batch, so serving keeps, for example, the first
  name a store was loaded with and a barcode set by enrichment.

Both are joins computed by Spark; null keys never match.  Writing the result
in place of the target is :func:`recibo.sources.tables.replace_table`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StructType

from recibo.operators.joins import bounded_broadcast


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    Repeated keys within the batch are all inserted (callers de-duplicate
    first).  A null key never matches, so such rows are kept on both sides.
    """
    kept = target.join(bounded_broadcast(batch.select(*keys)), list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert_columns(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], update_columns: Sequence[str]
) -> DataFrame:
    """Insert new keys; on a match overwrite only ``update_columns``.

    Matched rows take the listed columns from the batch even when the batch
    value is null, and every other column from the target.
    """
    keys = list(keys)
    others = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in others], F.lit(True).alias("_in_t"))
    s = batch.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in others], F.lit(True).alias("_in_s"))
    joined = t.join(s, keys, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))

    def pick(c: str):
        if c in update_columns:
            return F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
        return F.when(in_t, F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}")).alias(c)

    return joined.select(*[F.col(c) if c in keys else pick(c) for c in target.columns])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to a serving schema and flag rows that do not fit.

    Integers narrow to ``int`` and doubles round half away from zero to the
    decimal scale; a value out of range becomes null and ``fits`` is false,
    never a wrapped or truncated number.
    """
    casts, checks = [], []
    for f in schema.fields:
        if f.name not in df.columns:
            continue
        src = F.col(f.name)
        if isinstance(f.dataType, (IntegerType, DecimalType)) and df.schema[f.name].dataType != f.dataType:
            converted = src.try_cast(f.dataType)
            checks.append(src.isNull() | converted.isNotNull())
        else:
            converted = src.cast(f.dataType) if df.schema[f.name].dataType != f.dataType else src
        casts.append(converted.alias(f.name))
    fits = F.lit(True)
    for c in checks:
        fits = fits & c
    return df.select(*casts, fits.alias("fits"))
