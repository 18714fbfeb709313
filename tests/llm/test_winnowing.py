import random

import pytest
import xxhash
from pyspark.sql import functions as F

from recibo.llm.winnowing import as_text, fingerprint, likeness


def _hash(words):
    """Low 47 bits of XXH64 over the words, each seeded with the hash before."""
    seed = 42
    for word in words:
        seed = xxhash.xxh64_intdigest(word.encode(), seed)
    return seed & ((1 << 47) - 1)


def _signed(value):
    """Hashes are compared as signed numbers."""
    return value - (1 << 47) if value >> 46 else value


def plain_fingerprint(text, gram, window):
    words = (text or "").split()
    hashes = [_hash(words[i : i + gram]) for i in range(max(1, len(words) - gram + 1))] if words else []
    kept = []
    for start in range(max(1, len(hashes) - window + 1) if hashes else 0):
        part = hashes[start : start + window]
        least = min(part, key=_signed)
        at = start + max(i for i, h in enumerate(part) if h == least)
        if not kept or kept[-1] != (at, hashes[at]):
            kept.append((at, hashes[at]))
    return kept


def _texts():
    rng = random.Random(3)
    long = " ".join(rng.choices("abcdé", k=150_000))
    short = [None, "", " \n", "a", "  é ", "a " * 100, "ab ba " * 40, "four words in it", "five words\nare in it", "x" * 10_000]
    return [*short, long, long[:140_000], " ".join(rng.choices("ab", k=500))]


@pytest.mark.parametrize("gram, window", [(4, 4), (5, 7), (1, 1)])
def test_equals_the_least_hash_of_each_window(spark, gram, window):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(_texts())], "i int, text string")
    found = {r.i: [tuple(x) for x in r.f] for r in df.select("i", fingerprint(F.col("text"), gram, window).alias("f")).collect()}
    assert found == {i: plain_fingerprint(t, gram, window) for i, t in enumerate(_texts())}


def test_every_long_enough_match_is_found(spark):
    rng = random.Random(5)

    def words(letters, most):
        return rng.choices(letters, k=rng.randrange(most))

    shared = rng.choices("abcdefgh", k=7)
    rows = [(" ".join(words("ijkl", 99) + shared + words("mnop", 99)), " ".join(words("qr", 9) + shared + words("st", 9))) for _ in range(50)]
    df = spark.createDataFrame(rows, "a string, b string")
    assert df.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("x")).filter("x = 0").count() == 0


def test_likeness(spark):
    rows = [(None, "", 1.0), ("a", "", 0.0), ("the same text twice or so", "the same text twice or so", 1.0), ("x x x x", "y y y y", 0.0)]
    df = spark.createDataFrame(rows, "a string, b string, expected double")
    assert df.filter(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))) != F.col("expected")).count() == 0


def test_as_text(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "text string")
    found = [r[0] for r in df.select(as_text(fingerprint(F.col("text")))).collect()]
    assert found == [f"{_hash(['a']):X}", "", ""]
