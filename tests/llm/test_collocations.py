import gc
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recibo.llm.collocations import _blocks, association, find_phrases


def plain_phrases(docs, top=2000, least=10):
    """Every phrase counted, scored and compared with every longer one."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in f.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        dropped = {part for p, a in phrases.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * count[part]}
        rows = []
        for p, a in phrases.items():
            cuts = [(10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in dropped:
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


# Made-up texts with frequent phrases, ties and separators of every kind.
TEXTS = [
    ("en", "New York City is big. new york city, New York! a\tb a b a b"), ("en", "the the the the"), (None, "x y x y; x y\nx y:x y"),
    ("en", None), ("en", ""), ("en", " .,; "), ("de", "über ÜBER über Maß"), ("", "kein Name"), ("en", "a b c d a b c d, b c"),
]


@pytest.mark.parametrize("top, first_wave", [(1, 1), (3, 2), (2000, 1), (2000, 10_000)])
def test_equals_counting_everything(spark, top, first_wave):
    rows = [r for r in TEXTS for _ in range(5)]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "'clash' AS phrase", "'clash' AS n", "1 AS rank")
    assert _rows(find_phrases(docs, top=top, least=5, first_wave=first_wave)) == plain_phrases(rows, top, 5)


def test_equals_counting_everything_over_all_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    plain = plain_phrases([(r.lang, r.text) for r in docs.collect()], 50)
    assert len(plain) > 100
    assert _rows(find_phrases(docs, top=50, first_wave=20)) == plain


def test_no_documents(spark):
    assert find_phrases(spark.createDataFrame(TEXTS[:0], "lang string, text string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 10**12 + 7, 3 * 10**12 + 1, 10**12 + 9
    row = spark.range(1).select(association(F.lit(a), F.lit(l), F.lit(r))).first()
    assert row[0] == 10**6 * a * a // (l * r)


def test_counted_words_are_freed_without_the_garbage_collector():
    texts = pa.record_batch([pa.array(["en"] * 4), pa.array([b"a b " * 150_000] * 4)], ["lang", "text"])
    gc.collect()
    gc.disable()
    try:
        assert sum(len(block["en"]) for _, block in _blocks(iter([texts]))) == 4 * 300_001
        gc.set_debug(gc.DEBUG_SAVEALL)
        gc.collect()
        assert not [x for x in gc.garbage if isinstance(x, defaultdict)]
    finally:
        gc.set_debug(0)
        gc.garbage.clear()
        gc.enable()
