"""Reading and writing tables by path.

Tables are directories of a Spark file format (Parquet by default).  A
dataset folder holds one ``<name>.parquet`` table per name, as exported by
the pipeline; :func:`read_dataset_table` reads one with its declared schema.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from recibo import schemas

# Folder value of rows whose partition column is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def dataset_path(root: str, name: str) -> str:
    """Path of table ``name`` inside a dataset folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_dataset_table(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` of a dataset folder, optionally pruned to ``columns``.

    Known tables are read with their declared schema so a file-level type
    drift fails loudly instead of changing results.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(dataset_path(root, name))
    return df.select(*columns) if columns else df


def _is_missing_path(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def _load(spark: SparkSession, path: str, schema: StructType, fmt: str, **options: str) -> DataFrame | None:
    """The files at ``path``, or None when there are none."""
    try:
        return spark.read.format(fmt).options(**options).schema(schema).load(path)
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
        return None


def table_name(path: str) -> str:
    """Name in the catalog of a table that :func:`replace_table` keeps under ``path``."""
    path = path.rstrip("/")
    folder = re.sub(r"\W+", "_", path.rsplit("/", 1)[-1]).lower()
    return f"{folder}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def scan_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a table with an optional column list.

    A path where no table exists reads as an empty table of the declared
    schema rather than an error, so a first run needs no special case.  A
    table written by :func:`replace_table` is read through the catalog.
    """
    if spark.catalog.tableExists(table_name(path)):
        df = spark.table(table_name(path))
    elif _load(spark, f"{path}.versions", schema, fmt, recursiveFileLookup="true") is not None:
        raise RuntimeError(f"{path} was written by a session whose catalog is gone; use a catalog that outlives sessions")
    else:
        df = _load(spark, path, schema, fmt)
    if df is None:
        df = spark.createDataFrame([], schema).limit(0)  # known to be empty, so joins with it cost nothing
    df = df.select(*[F.col(f.name) for f in schema.fields])
    return df.select(*columns) if columns else df


def append_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> bool:
    """Append a batch, creating the table when absent.

    An empty batch writes nothing (not even an empty file), so readers see no
    change.  Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return True


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> bool:
    """Append the rows whose ``keys`` (nulls included) the table at ``path`` does not hold yet.

    A job that runs again over the same rows so lists nothing twice.
    """
    known = scan_table(df.sparkSession, path, StructType([df.schema[k] for k in keys])).alias("known")
    same = reduce(and_, [F.col(f"new.{k}").eqNullSafe(F.col(f"known.{k}")) for k in keys])
    return append_table(df.alias("new").join(known, same, "left_anti"), path)


def _sql_text(value: str | None) -> str:
    return "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None, bucket_by: str | None = None, buckets: int = 8
) -> None:
    """Make ``df`` the content of the table at ``path``, for :func:`scan_table`.

    The rows are written to a folder of their own under ``<path>.versions``; then
    an external catalog table (:func:`table_name`) is pointed to it.  A write that
    fails half-way leaves the old table current, and ``df`` may read the table
    itself.  With ``partition_by`` (a date column) only the partitions present in
    ``df`` are switched, one after the other.  Tables with the same number of
    ``buckets`` by a column join on it without a shuffle.  Folders no longer in use
    stay until someone deletes them.
    """
    spark, name, target = df.sparkSession, table_name(path), f"{path}.versions/{uuid.uuid4().hex}"
    if bucket_by:
        # A file per bucket in each partition, written by as many tasks as there are such files.
        bucket = F.pmod(F.hash(bucket_by), F.lit(buckets))
        df = df.repartition(*[partition_by] if partition_by else [], bucket)
    elif partition_by:
        df = df.hint("rebalance", partition_by)  # few files per partition; adaptive execution splits a large one
    writer = df.write.format(fmt)
    writer = writer.partitionBy(partition_by) if partition_by else writer
    if bucket_by:
        # Spark writes buckets only to tables; dropping an external one leaves its files.
        written = f"{name}_{uuid.uuid4().hex}"
        writer.bucketBy(buckets, bucket_by).sortBy(bucket_by).option("path", target).saveAsTable(written)
        spark.sql(f"DROP TABLE {written}")
    else:
        writer.save(target)
    if not spark.catalog.tableExists(name):
        columns = StructType([StructField(f.name, f.dataType) for f in df.schema.fields]).toDDL()
        parts = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        parts += f" CLUSTERED BY ({bucket_by}) SORTED BY ({bucket_by}) INTO {buckets} BUCKETS" if bucket_by else ""
        spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} {parts} LOCATION {_sql_text(target)}")
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {name}")
    elif partition_by:
        # Read back from the folder names, without the rows.
        folders = spark.read.format(fmt).schema(StructType([StructField(partition_by, StringType())])).load(target)
        known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        for (value,) in folders.distinct().collect():
            folder = f"{partition_by}={_NULL_PARTITION if value is None else value}"
            spec, place = f"PARTITION ({partition_by} = {_sql_text(value)})", _sql_text(f"{target}/{folder}")
            spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION {place}" if folder in known else f"ALTER TABLE {name} ADD {spec} LOCATION {place}")
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_text(target)}")
