"""Unusual input that parsers and numbering must take."""

from datetime import datetime

from pyspark.sql import functions as F

from recibo import schemas
from recibo.functions import parsing, text
from recibo.operators import cleaning
from recibo.plans import incremental
from recibo.sources import documents


def value(spark, column):
    return spark.range(1).select(column.alias("v")).first()["v"]


def test_composed_and_decomposed_letters_fold_alike(spark):
    assert value(spark, text.ascii_upper(F.lit("ẽ"))) == value(spark, text.ascii_upper(F.lit("ẽ"))) == "E"
    assert value(spark, text.ascii_upper(F.lit("אָ"))) == "אָ"


def test_trailing_newline_is_no_time_or_number(spark):
    assert value(spark, parsing.parse_issue_time(F.lit("05/03/2024 10:00:00\n"))) is None


def test_bare_less_than_stays_in_its_text():
    page = '<div id="collapse4"><table><tr><th>Obs</th><td>Peso < 5 kg <br> net</td></tr></table></div>'
    assert documents.parse_receipt_page(page)["pairs"] == [{"label": "Obs", "value": "Peso < 5 kgnet"}]


def test_unknown_encodings_are_rejected_not_raised():
    for name in ("no-such-encoding", "utf-7", "shift_jis"):
        assert documents.parse_invoice_xml(f'<?xml version="1.0" encoding="{name}"?><a/>'.encode()) in (None, [])


def test_rows_at_one_position_share_a_number(spark):
    cells = ("A (Código: 1)", "Qtde: 1", "UN: un", "R$ 1,00")
    rows = [("f-shopping.csv", at, None, None, *cells, datetime(2024, 1, 1)) for at in (0, 1, 1, 2)]
    found = cleaning.index_items(spark.createDataFrame(rows, schemas.RAW_RECEIPT_ROWS)).collect()
    assert sorted((r["row_pos"], r["item_index"]) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 3)]


def test_null_partition_is_touched(spark):
    target = spark.createDataFrame([(1, None), (2, "a"), (3, "b")], "k int, part string")
    for parts, want in (([None], {1}), ([None, "a"], {1, 2}), (["b"], {3})):
        batch = spark.createDataFrame([(p,) for p in parts], "part string")
        assert {r["k"] for r in incremental.touched_partitions(spark, target, batch, ["part"]).collect()} == want
