"""Plain-Python statements of the cleaning rules, used as test oracles.

They process collected rows one file at a time, the way a reader of the
rules would, and share no code with the Spark jobs.
"""

import re
import unicodedata
from datetime import datetime

SUFFIX = "-shopping.csv"
MARKER = "(Código:"
DATE_RE = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$", re.ASCII)
UNSIGNED = re.compile(r"^(\d+\.?\d*|\.\d+)$", re.ASCII)
SIGNED = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)$", re.ASCII)
EXTRA = {"ß": "ss", "Æ": "AE", "æ": "ae", "Ø": "O", "ø": "o", "Œ": "OE", "œ": "oe", "Ð": "D", "ð": "d",
         "Þ": "Th", "þ": "th", "Đ": "D", "đ": "d", "Ł": "L", "ł": "l", "ı": "i"}


def fold(s):
    s = "".join(EXTRA.get(ch, ch) for ch in s)
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))


def parse_time(v):
    m = DATE_RE.match(v) if v is not None else None
    if not m:
        return None
    d, mo, y, h, mi, s = map(int, m.groups())
    try:
        return datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def number(text, pattern):
    return float(text) if text is not None and pattern.match(text) else None


def item_fields(r):
    c0 = r["cell_0"]
    desc = code = None
    if c0 is not None:
        t = c0.replace('"', "").replace("“", "").replace("”", "")
        head, sep, rest = t.partition(MARKER)
        desc = head.replace(",", " ").strip().upper()
        code = rest.strip(")").strip() if sep else None
    q = number(re.sub(r"[^0-9.]", "", r["cell_1"]), UNSIGNED) if r["cell_1"] is not None else None
    u = re.sub(r"^.*:", "", r["cell_2"], flags=re.S).strip().upper() if r["cell_2"] is not None else None
    p = number(re.sub(r"[^0-9,]", "", r["cell_3"]).replace(",", "."), UNSIGNED) if r["cell_3"] is not None else None
    return desc, code, q, u, p


def latest_files(rows, only_receipts=True):
    by_file = {}
    for r in rows:
        if only_receipts and not r["source_file"].endswith(SUFFIX):
            continue
        by_file.setdefault(r["source_file"], []).append(r)
    out = {}
    for name, rs in by_file.items():
        last = max(r["landed_at"] for r in rs)
        out[name] = sorted((r for r in rs if r["landed_at"] == last), key=lambda r: r["row_pos"])
    return out


def first_value(rows, term):
    for r in rows:
        if r["titulo"] is not None and term in r["titulo"]:
            return True, r["valor"]
    return False, None


def file_reason(rows):
    if not any(r[c] is not None for r in rows for c in ("cell_0", "cell_1", "cell_2", "cell_3")):
        return "no_items"
    has_date, date = first_value(rows, "Data Emissão")
    if not has_date:
        return "no_date"
    if not first_value(rows, "Chave de Acesso")[0]:
        return "no_key"
    if parse_time(date) is None:
        return "bad_date"
    return None


def clean_items(rows):
    out = []
    for name, rs in latest_files(rows).items():
        if file_reason(rs) is not None:
            continue
        key = first_value(rs, "Chave de Acesso")[1]
        if key is None:
            continue
        when = parse_time(first_value(rs, "Data Emissão")[1])
        idx = 0
        for r in rs:
            f = item_fields(r)
            if any(v is None for v in f):
                continue
            out.append((idx, re.sub(r"[^0-9]", "", key), *f, when, name))
            idx += 1
    return out
