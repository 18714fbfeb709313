"""Cell parsers on generated text, against plain-Python statements of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recibo.functions import parsing

UNSIGNED = re.compile(r"^(\d+\.?\d*|\.\d+)$", re.ASCII)
SIGNED = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)$", re.ASCII)
CELL = st.text(alphabet=list("0123456789.,-+ R$Qtde:UNkgá\t"), max_size=14)


def quantity(s):
    kept = re.sub(r"[^0-9.]", "", s)
    return float(kept) if UNSIGNED.match(kept) else None


def price(s):
    kept = re.sub(r"[^0-9,]", "", s).replace(",", ".")
    return float(kept) if UNSIGNED.match(kept) else None


def currency(s):
    kept = s.replace("R$", "").replace(".", "").replace(",", ".").strip()
    return float(kept) if SIGNED.match(kept) else None


def unit(s):
    return re.sub(r"^.*:", "", s, flags=re.S).strip().upper()


@settings(max_examples=5, deadline=None)
@given(st.lists(CELL, min_size=1, max_size=200))
def test_parsers_match_rules(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    rows = df.select(
        "c",
        parsing.parse_quantity(F.col("c")).alias("q"),
        parsing.parse_item_price(F.col("c")).alias("p"),
        parsing.parse_currency(F.col("c")).alias("m"),
        parsing.parse_unit(F.col("c")).alias("u"),
    ).collect()
    for r in rows:
        assert (r["q"], r["p"], r["m"], r["u"]) == (quantity(r["c"]), price(r["c"]), currency(r["c"]), unit(r["c"]))
