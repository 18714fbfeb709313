"""Incremental refresh: progress marks, new-row reads and merge-then-mark.

A consumer (a trusted table, a serving load) remembers the greatest stamp it
has taken.  The next run reads only rows stamped strictly later, transforms
and merges them, and only then records the new mark, so a run that fails
between merge and mark simply replays the same batch -- the merge on keys
makes the replay harmless.

Marks are rows in a small table (``consumer, mark, seq``), one appended per
advance.  Only the one mark value ever reaches the driver, to become a
literal filter that Spark pushes down to the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from recibo.operators.joins import bounded_broadcast
from recibo.operators.merge import merge_upsert
from recibo.sources.tables import append_table, replace_table, scan_table

# A mark before every stamp: reading after it reads the whole table.
EARLIEST = datetime(1, 1, 1)

MARKS_SCHEMA = StructType(
    [
        StructField("consumer", StringType()),
        StructField("mark", TimestampNTZType()),
        StructField("seq", LongType()),
    ]
)


class MarkStore:
    """Per-consumer progress marks kept in a table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _rows(self) -> DataFrame:
        return scan_table(self.spark, self.path, MARKS_SCHEMA)

    def get(self, consumer: str) -> datetime | None:
        """The consumer's latest mark, or None when it has never advanced."""
        row = (
            self._rows().filter(F.col("consumer") == consumer)
            .agg(F.max_by("mark", "seq").alias("mark")).first()
        )
        return row["mark"] if row else None

    @contextmanager
    def new_rows(self, source: DataFrame, stamp: str, consumer: str) -> Iterator[DataFrame]:
        """Rows stamped after the consumer's mark; the mark moves on once the
        caller's block has ended without an error.  Rows without a stamp are
        part of the first read only."""
        mark = self.get(consumer)
        rows = read_incremental(source, stamp, mark)
        upto = next_mark(rows, stamp, mark)
        if upto is not None:
            rows = rows.filter(F.col(stamp).isNull() | (F.col(stamp) <= F.lit(upto).cast("timestamp_ntz")))
        yield rows
        if upto != mark:
            self.set(consumer, upto)

    def reset(self, consumer: str) -> None:
        """Make the consumer read everything again on its next run (a full
        refresh), by recording the earliest possible mark."""
        self.set(consumer, EARLIEST)

    def set(self, consumer: str, mark: datetime) -> None:
        """Record a new mark for the consumer."""
        last = self._rows().agg(F.max("seq").alias("seq")).first()["seq"]
        seq = 0 if last is None else last + 1
        row = self.spark.createDataFrame([(consumer, mark, seq)], MARKS_SCHEMA)
        append_table(row.coalesce(1), self.path)


def read_incremental(df: DataFrame, stamp: str, mark: datetime | None) -> DataFrame:
    """Rows stamped strictly later than ``mark`` (all rows without a mark)."""
    if mark is None:
        return df
    return df.filter(F.col(stamp) > F.lit(mark).cast("timestamp_ntz"))


def next_mark(rows: DataFrame, stamp: str, mark: datetime | None) -> datetime | None:
    """Greatest stamp among ``rows``; the old mark when there are none."""
    found = rows.agg(F.max(stamp).alias("m")).first()["m"]
    return mark if found is None else found


def month_partition(column: str) -> dict[str, Column]:
    """Partition spec: first day of the month of a zone-less timestamp."""
    return {f"{column}_month": F.trunc(F.to_date(column), "month")}


def key_month_partition(column: str) -> dict[str, Column]:
    """Partition spec: issue month inside a receipt key (its digits 3 to 6, ``yyMM``)."""
    return {"issue_month": F.try_to_date(F.substring(column, 3, 4), "yyMM")}


def touched_partitions(
    spark: SparkSession, target: DataFrame, batch: DataFrame, partitions: Sequence[str]
) -> DataFrame:
    """Target rows in the partitions the batch writes to.

    The partition values of a batch are few (months), so they are broadcast
    behind a bound and the semi join lets Spark prune the target's scan to
    those partitions.
    """
    values = bounded_broadcast(batch.select(*partitions).distinct())
    touched = target.join(values, list(partitions), "left_semi")
    # An equality never matches the partition of null values.
    unset = reduce(or_, [F.col(p).isNull() for p in partitions])
    nulls = values.filter(unset).withColumnsRenamed({p: f"_{p}" for p in partitions})
    same = reduce(and_, [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in partitions])
    return touched.unionByName(target.filter(unset).join(nulls, same, "left_semi"))


def merge_into_table(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    schema: StructType,
    fmt: str = "parquet",
    partitions: dict[str, Column] | None = None,
) -> bool:
    """Upsert ``batch`` into the table at ``path`` (matched rows replaced
    whole), creating it when missing.  An empty batch writes nothing.

    With ``partitions`` (one name -> expression over a row) the table is stored
    partitioned and a merge reads and rewrites only the partitions the batch
    touches.  The partition value must be a function of the key, so a key
    never moves between partitions.
    """
    rows = batch.select(*schema.fieldNames())
    stored = schema
    if partitions:
        stored = StructType(schema.fields + [StructField(n, DateType()) for n in partitions])
        rows = rows.withColumns(partitions)
    # Computed once: the emptiness check, the partition list and the merge
    # all read the materialised batch.
    rows = rows.checkpoint(eager=True)
    if rows.isEmpty():
        return False
    parts = list(partitions or ())
    target = scan_table(spark, path, stored, fmt=fmt)
    if parts:
        target = touched_partitions(spark, target, rows, parts)
    replace_table(merge_upsert(target, rows, keys), path, fmt=fmt, partition_by=parts[0] if parts else None)
    return True


def merge_new_rows(
    spark: SparkSession,
    source: DataFrame,
    stamp: str,
    marks: MarkStore,
    consumer: str,
    transform: Callable[[DataFrame], DataFrame],
    target: str,
    keys: Sequence[str],
    schema: StructType,
    partitions: dict[str, Column] | None = None,
) -> datetime | None:
    """Read rows after the consumer's mark, transform and merge them.

    Returns the mark to record next (None when there was nothing new).  The
    mark is *not* written here; see :func:`incremental_merge`.
    """
    mark = marks.get(consumer)
    new_rows = read_incremental(source, stamp, mark)
    upto = new_rows.agg(F.max(stamp).alias("m")).first()["m"]
    if upto is None:
        return None
    batch = new_rows.filter(F.col(stamp) <= F.lit(upto).cast("timestamp_ntz"))
    merge_into_table(spark, transform(batch), target, keys, schema, partitions=partitions)
    return upto


def incremental_merge(
    spark: SparkSession,
    source: DataFrame,
    stamp: str,
    marks: MarkStore,
    consumer: str,
    transform: Callable[[DataFrame], DataFrame],
    target: str,
    keys: Sequence[str],
    schema: StructType,
    partitions: dict[str, Column] | None = None,
) -> datetime | None:
    """Merge the new rows, then advance the mark (merge first, mark second)."""
    upto = merge_new_rows(spark, source, stamp, marks, consumer, transform, target, keys, schema, partitions)
    if upto is not None:
        marks.set(consumer, upto)
    return upto
