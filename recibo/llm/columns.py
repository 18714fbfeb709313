"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recibo import session


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column that a lambda function mentions may be computed again for every
    element; bound to a lambda variable it is not.
    """
    return F.transform(F.array(value), body)[0]


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a compressed table in the shared work folder.

    Cuts the lineage like a checkpoint, takes less room for many columns, and
    frees the shuffle files that led to it as soon as it is written.
    """
    spark = df.sparkSession
    path, before = session.work_dir(spark, name), spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def row_flags(flags: DataFrame, keys: list[str], position: str) -> DataFrame:
    """``keys, bits``: the flagged positions of each key as a dense bit array.

    Testing a position in it (:func:`is_flagged`) takes the same time however
    many positions are flagged.
    """
    block = F.floor(F.col(position) / 64).cast("int")
    words = flags.groupBy(*keys, block.alias("block")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col(position) % 64)).alias("word")
    )
    found = words.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("block", "word"))).alias("words"))
    dense = let(
        F.col("words"),
        lambda w: F.transform(
            F.sequence(F.lit(0), F.array_max(F.map_keys(w))), lambda b: F.coalesce(F.element_at(w, b), F.lit(0).cast("long"))
        ),
    )
    return found.select(*keys, dense.alias("bits"))


def is_flagged(bits: Column, position: Column) -> Column:
    """Whether a position is set in ``bits`` from :func:`row_flags` (false beyond its end)."""
    word = F.get(bits, F.floor(position / 64).cast("int"))
    return F.coalesce(F.getbit(word, position % 64) == 1, F.lit(False))
