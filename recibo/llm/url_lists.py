"""Filtering captured URLs by block lists as they stood at fetch time.

A list is a history of dated entries.  Each entry holds until the next one for
the same pattern, so entries become validity intervals, and an as-of join finds
for every capture the intervals of its host, parent domains and paths that were
open when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recibo.llm.columns import written

# What an entry can say, from weakest to strongest on the same day.
ACTIONS = ("lift", "allow", "block")

# Host and path of an absolute URL.
_PLACE = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?([^?#]*)"


def url_patterns(url: Column) -> Column:
    """Patterns that cover a URL: its host, every parent domain, and the host with each leading path.

    ``a.example.org/x/y`` is covered by ``org``, ``example.org``,
    ``a.example.org``, ``a.example.org/x`` and ``a.example.org/x/y``.  Scheme,
    user, port, query and fragment do not matter.  Null if there is no host.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, _PLACE, 1)), F.lit("."))
    path = F.filter(F.split(F.regexp_extract(url, _PLACE, 2), "/"), lambda part: part != "")
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    paths = F.when(
        F.size(path) > 0,
        F.transform(
            F.sequence(F.lit(1), F.size(path)), lambda i: F.concat_ws("/", host, F.array_join(F.slice(path, F.lit(1), i), "/"))
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.concat(domains, paths))


def validity(entries: DataFrame) -> DataFrame:
    """``pattern, action, valid_from, valid_to`` of the ``allow`` and ``block`` entries.

    ``entries`` has ``pattern, action, listed_on`` (a date).  Of entries for one
    pattern and day the strongest action holds.  ``valid_to`` is the day of the
    pattern's next entry, null while there is none.  Entries with a null field
    or an unknown action are ignored.
    """
    strength = F.array_position(F.array(*[F.lit(a) for a in ACTIONS]), F.lower("action"))
    days = (
        entries.select(F.trim(F.lower("pattern")).alias("pattern"), "listed_on", strength.alias("strength"))
        .filter("pattern IS NOT NULL AND listed_on IS NOT NULL AND strength > 0")
        .groupBy("pattern", "listed_on")
        .agg(F.max("strength").alias("strength"))
    )
    # One row per pattern and day, so a pattern's history is bounded by the calendar.
    history = Window.partitionBy("pattern").orderBy("listed_on")
    named = F.element_at(F.array(*[F.lit(a) for a in ACTIONS]), F.col("strength").cast("int"))
    return (
        days.withColumn("valid_to", F.lead("listed_on").over(history))
        .filter("strength > 1")
        .select("pattern", named.alias("action"), F.col("listed_on").alias("valid_from"), "valid_to")
    )


def judge_captures(
    captures: DataFrame, entries: DataFrame, id: str = "page_id", url: str = "url", fetched_at: str = "fetched_at"
) -> DataFrame:
    """``id, url, fetched_at, captures, verdict, pattern, valid_from`` for every distinct capture.

    The longest pattern in force on the day of the fetch decides: ``verdict`` is
    its action, or ``unlisted`` if none is in force, also when the URL has no
    host or the fetch time is null.  ``captures`` counts equal rows.
    """
    rows = captures.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(fetched_at).alias("fetched_at"))
    distinct = rows.groupBy("id", "url", "fetched_at").agg(F.count(F.lit(1)).alias("captures"))
    keyed = distinct.withColumn("covering", F.explode(url_patterns(F.col("url"))))
    # A table of its own, so that the join has its own shuffle and a domain with many pages can be split.
    periods = written(validity(entries), "periods")
    day = F.to_date("fetched_at")
    in_force = (
        (F.col("covering") == F.col("pattern"))
        & (day >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    )
    found = F.struct(F.length("pattern").alias("size"), "pattern", "action", "valid_from")
    # Patterns not in force fall out here; every capture comes back with the union.
    met = keyed.join(periods, in_force).select("id", "url", "fetched_at", F.lit(0).cast("long").alias("captures"), found.alias("found"))
    return (
        distinct.withColumn("found", F.lit(None).cast(met.schema["found"].dataType))
        .unionByName(met)
        .groupBy("id", "url", "fetched_at")
        .agg(F.max("captures").alias("captures"), F.max("found").alias("found"))
        .select(
            F.col("id").alias(id),
            F.col("url").alias(url),
            F.col("fetched_at").alias(fetched_at),
            "captures",
            F.coalesce("found.action", F.lit("unlisted")).alias("verdict"),
            "found.pattern",
            "found.valid_from",
        )
    )
