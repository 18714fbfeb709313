"""Parsers for the text cells printed on a receipt.

Receipt pages print numbers in two conventions (quantities with a decimal
dot, prices and amounts in Brazilian format with a decimal comma) and issue
times day-first.  Each parser is a native ``Column`` expression that returns
null instead of failing, so one bad cell never fails a job in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recibo.functions.text import utrim

# Marker that separates an item description from the store's product code.
CODE_MARKER = "(Código:"
# Double quotes deleted from descriptions: straight, left and right curly.
DESCRIPTION_QUOTES = '"“”'

# An unsigned decimal number with at most one decimal point.
_UNSIGNED_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# The same with an optional sign.
_SIGNED_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Day-first issue time, d/M/yyyy H:m:s, each part padded or not.
_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def _number_or_null(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("double"))


def split_description(cell: Column) -> Column:
    """Description part of an item's first cell.

    Quotes are deleted, the text before the first code marker is kept, commas
    become spaces, Unicode whitespace is trimmed and letters upper-cased
    (accents kept).
    """
    text = F.translate(cell, DESCRIPTION_QUOTES, "")
    at = F.instr(text, CODE_MARKER)
    head = F.when(at > 0, F.substring(text, F.lit(1), at - 1)).otherwise(text)
    return F.upper(utrim(F.translate(head, ",", " ")))


def has_code(cell: Column) -> Column:
    """Whether an item's first cell has the code marker, so that :func:`split_code` gives a code."""
    return F.instr(F.translate(cell, DESCRIPTION_QUOTES, ""), CODE_MARKER) > 0


def split_code(cell: Column, trim: bool = True) -> Column:
    """Store product code of an item's first cell; null without the marker.

    The text after the first marker loses ``)`` at both ends and, unless
    ``trim`` is false, surrounding Unicode whitespace.
    """
    text = F.translate(cell, DESCRIPTION_QUOTES, "")
    at = F.instr(text, CODE_MARKER)
    rest = F.substring(text, at + F.lit(len(CODE_MARKER)), F.lit(1 << 30))
    code = F.regexp_replace(rest, r"^\)+|\)+$", "")
    if trim:
        code = utrim(code)
    return F.when(at > 0, code)


def parse_quantity(cell: Column) -> Column:
    """Quantity cell: ASCII digits and dots kept, dot as decimal point.

    Signs and commas are lost, so ``Qtde: 1,5`` reads as 15 and ``Qtde.: 2``
    as 0.2 (the dot after the caption counts).
    """
    return _number_or_null(F.regexp_replace(cell, r"[^0-9.]", ""), _UNSIGNED_NUMBER)


def parse_unit(cell: Column) -> Column:
    """Unit cell: text after the last colon, trimmed and upper-cased."""
    return F.upper(utrim(F.regexp_replace(cell, r"(?s)^.*:", "")))


def parse_item_price(cell: Column) -> Column:
    """Item price cell: ASCII digits and commas kept, comma as decimal point."""
    kept = F.translate(F.regexp_replace(cell, r"[^0-9,]", ""), ",", ".")
    return _number_or_null(kept, _UNSIGNED_NUMBER)


def parse_currency(value: Column) -> Column:
    """Header amount: ``R$`` and dots removed, comma as decimal point, sign kept."""
    text = F.replace(value, F.lit("R$"), F.lit(""))
    text = utrim(F.translate(F.translate(text, ".", ""), ",", "."))
    return _number_or_null(text, _SIGNED_NUMBER)


def parse_issue_time(value: Column) -> Column:
    """Day-first ``d/M/yyyy H:m:s`` text to a zone-less timestamp, else null.

    The whole text must match; impossible dates, extra text and offsets give
    null.  Built from the parts with ``try_make_timestamp_ntz`` so no session
    time zone is involved.
    """
    parts = [F.regexp_extract(value, _DAY_FIRST, i).try_cast("int") for i in range(1, 7)]
    day, month, year, hour, minute, second = parts
    made = F.call_function(
        "try_make_timestamp_ntz", year, month, day, hour, minute, second
    )
    return F.when(value.rlike(_DAY_FIRST) & (second < 60), made)


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` text of a zone-less timestamp.

    Derived from the string cast rather than ``date_format`` so that the
    session time zone can never shift the printed wall-clock time.
    """
    s = ts.cast("string")
    return F.concat(
        F.substring(s, 1, 19), F.lit("."), F.rpad(F.substring(s, 21, 6), 6, "0")
    )


def raw_file_name(issue_time: Column) -> Column:
    """Raw receipt file name by issue second, ``None-shopping.csv`` without one."""
    second = F.translate(F.substring(issue_time.cast("string"), 1, 19), " :", "--")
    return F.coalesce(F.concat(second, F.lit("-shopping.csv")), F.lit("None-shopping.csv"))
