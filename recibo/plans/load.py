"""Serving loads: trusted tables to the serving tables reports read.

A load reads the trusted rows updated after its mark, conforms them to the
serving types, checks their parents, upserts them with the serving conflict
rule (only the listed columns change on a match) and then advances the mark.
Rows whose parent is not yet served are set aside in a pending table and
retried by the next load, since the mark moves past them; rows that do not
fit the serving types are written to a violations table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from recibo import schemas
from recibo.operators import quality
from recibo.operators.merge import conform, upsert_columns
from recibo.operators.model import dedup_by_key
from recibo.plans.incremental import MarkStore, key_month_partition, month_partition, read_incremental, touched_partitions
from recibo.sources.tables import append_new, replace_table, scan_table


@dataclass(frozen=True)
class ServingTable:
    """A serving table: its trusted and serving schemas, key and the
    columns a repeated load may overwrite."""

    name: str
    trusted_schema: StructType
    serving_schema: StructType
    key: str
    update_columns: tuple[str, ...]
    parents: tuple[tuple[str, str, str], ...] = field(default=())  # (column, parent table, parent key)
    partitions: Callable[[], dict[str, Column]] | None = None  # gives one name -> expression over a row
    bucket_by: str | None = None  # tables bucketed alike join on this column without a shuffle


MARKET = ServingTable("market", schemas.MARKET, schemas.SERVING_MARKET, "cnpj", ("updated_at",))
NFE_INFORMATION = ServingTable(
    "nfe_information", schemas.NFE_INFORMATION, schemas.SERVING_NFE_INFORMATION, "chave_de_acesso",
    ("updated_at",), parents=(("cnpj", "market", "cnpj"),), partitions=lambda: key_month_partition("chave_de_acesso"),
    bucket_by="chave_de_acesso",
)
PRODUCTS = ServingTable(
    "products", schemas.PRODUCTS, schemas.SERVING_PRODUCTS, "uid",
    ("descricao", "descricao_completa", "marca", "categoria", "sub_categoria", "tipo_produto", "updated_at"),
)
SHOPPING = ServingTable(
    "shopping", schemas.SHOPPING, schemas.SERVING_SHOPPING, "uid",
    ("product_uid", "descricao", "reference_date", "quantidade", "unidade", "valor_unitario", "updated_at"),
    parents=(("chave_de_acesso", "nfe_information", "chave_de_acesso"), ("product_uid", "products", "uid")),
    partitions=lambda: month_partition("reference_date"), bucket_by="chave_de_acesso",
)
# Parents first, so children always find them.
LOAD_ORDER = (MARKET, NFE_INFORMATION, PRODUCTS, SHOPPING)


@dataclass(frozen=True)
class ServingPaths:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/serving/{name}"

    def pending(self, name: str) -> str:
        return f"{self.root}/serving_pending/{name}"

    def violations(self, name: str) -> str:
        return f"{self.root}/serving_violations/{name}"

    @property
    def marks(self) -> str:
        return f"{self.root}/serving_marks"


def _with_parent_flags(rows: DataFrame, spark: SparkSession, spec: ServingTable, paths: ServingPaths) -> DataFrame:
    """Adds ``_orphan``: a non-null parent column without a served parent."""
    columns, orphan = rows.columns, F.lit(False)
    for i, (column, parent, key) in enumerate(spec.parents):
        served = scan_table(spark, paths.table(parent), LOAD_BY_NAME[parent].serving_schema, [key])
        rows = quality.flag_orphans(rows, column, served, key, f"_p{i}")
        orphan = orphan | F.col(f"_p{i}")
    return rows.select(*columns, orphan.alias("_orphan"))


def _upsert_serving(spark: SparkSession, rows: DataFrame, spec: ServingTable, path: str) -> None:
    """Apply the serving conflict rule to the stored table.

    A month-partitioned table reads and rewrites only the months the rows
    fall in; both keys hold the issue time, so no row ever changes month.
    """
    if spec.partitions is None:
        target = scan_table(spark, path, spec.serving_schema)
        replace_table(upsert_columns(target, rows, [spec.key], spec.update_columns), path)
        return
    parts = spec.partitions()
    (part,) = parts
    stored = StructType([*spec.serving_schema.fields, StructField(part, DateType())])
    rows = rows.withColumns(parts)
    target = touched_partitions(spark, scan_table(spark, path, stored), rows, [part])
    replace_table(upsert_columns(target, rows, [spec.key], spec.update_columns), path, partition_by=part, bucket_by=spec.bucket_by)


AUDIT_COUNTS = ("linhas_lidas", "chaves_repetidas", "tamanho_invalido", "sem_referencia")


def _count_read(rows: DataFrame, name: str, references: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, int]]:
    """The rows, written once, with what was counted while they were written."""
    seen, flags = Observation(), ("tamanho_invalido", "sem_referencia")
    counts = [F.count(F.lit(1)).alias("linhas_lidas"), *[F.count_if(F.col(c)).alias(c) for c in flags]]
    rows = quality.flag_violations(rows, name, references).observe(seen, *counts).drop(*flags).checkpoint(eager=True)
    return rows, seen.get


class OrphanRowsError(RuntimeError):
    """Raised by a strict load when rows reference parents not yet served."""


def load_table(
    spark: SparkSession,
    trusted: DataFrame,
    spec: ServingTable,
    paths: ServingPaths,
    marks: MarkStore,
    strict: bool = False,
    references: dict[str, DataFrame] | None = None,
) -> dict:
    """Load one trusted table into its serving table; returns row counts.

    With ``references`` (the trusted tables) they include :data:`AUDIT_COUNTS`
    for the rows read: how many there are, repeat a key, have a value of the
    wrong length or one without a parent.  They are counted while the load writes.

    With ``strict`` a load whose rows reference missing parents fails before
    writing anything, instead of setting those rows aside.
    """
    consumer = f"load_{spec.name}"
    mark = marks.get(consumer)
    new_rows = read_incremental(trusted.select(*spec.trusted_schema.fieldNames()), "updated_at", mark)
    upto = new_rows.agg(F.max("updated_at").alias("m")).first()["m"]
    pending_path = paths.pending(spec.name)
    pending = scan_table(spark, pending_path, spec.trusted_schema) if spec.parents else None
    if upto is not None:
        new_rows = new_rows.filter(F.col("updated_at") <= F.lit(upto).cast("timestamp_ntz"))
    counts, own, read = dict.fromkeys(AUDIT_COUNTS, 0) if references else {}, Observation(), []
    if references and upto is not None:
        new_rows, counts = _count_read(new_rows, spec.name, references)
        read = [StructField("_read", BooleanType())]
        new_rows = new_rows.withColumn("_read", F.lit(True))
        pending = None if pending is None else pending.withColumn("_read", F.lit(False))
    batch = new_rows if pending is None else new_rows.unionByName(pending)
    if batch.isEmpty():
        return {"loaded": 0, **counts}
    # One row per key: copies collapse, and a newer trusted row wins over an
    # older one still pending from an earlier load.
    batch = dedup_by_key(_with_parent_flags(batch, spark, spec, paths), [spec.key], ["updated_at"])
    # Pending rows are kept in trusted form so the next load conforms them again.
    batch = batch.withColumn("_pending", F.when(F.col("_orphan"), F.struct(*spec.trusted_schema.fieldNames())))
    checked = conform(batch, StructType([*spec.serving_schema.fields, *read, batch.schema["_orphan"], batch.schema["_pending"]]))
    if read:
        checked = checked.observe(own, F.count_if(F.col("_read") & F.col(spec.key).isNotNull()).alias("keys")).drop("_read")
    # Materialised once: it feeds the upsert, the pending set and the violations.
    checked = checked.checkpoint(eager=True)
    if read:
        counts["chaves_repetidas"] = counts["linhas_lidas"] - own.get["keys"]
    if strict and not checked.filter(F.col("_orphan")).isEmpty():
        raise OrphanRowsError(f"{spec.name}: rows reference parents that are not served yet")

    loadable = checked.filter(F.col("fits") & ~F.col("_orphan")).select(*spec.serving_schema.fieldNames())
    _upsert_serving(spark, loadable, spec, paths.table(spec.name))

    if spec.parents:
        set_aside = checked.filter(F.col("fits") & F.col("_orphan") & F.col(spec.key).isNotNull())
        replace_table(set_aside.select("_pending.*"), pending_path)
    # A load that stopped before its mark moved on is run again over the same rows.
    append_new(checked.filter(~F.col("fits")).drop("_orphan", "_pending"), paths.violations(spec.name), [spec.key, "updated_at"])
    if upto is not None:
        marks.set(consumer, upto)
    return {"loaded": loadable.count(), **counts}


LOAD_BY_NAME = {t.name: t for t in LOAD_ORDER}


def load_all(
    spark: SparkSession, trusted: dict[str, DataFrame], paths: ServingPaths, names: Sequence[str] | None = None,
    audit: bool = False,
) -> dict[str, dict]:
    """Load the given trusted tables in parent-first order; with ``audit`` also count rule breaks."""
    marks = MarkStore(spark, paths.marks)
    wanted = set(names or trusted)
    return {
        spec.name: load_table(spark, trusted[spec.name], spec, paths, marks, references=trusted if audit else None)
        for spec in LOAD_ORDER
        if spec.name in wanted
    }
