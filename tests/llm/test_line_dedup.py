import random

from recibo.llm import line_dedup


def one_word_apart(a, b):
    spans = range(min(len(a), len(b)) + 1)
    before = max(k for k in spans if a[:k] == b[:k])
    after = max(k for k in spans if a[len(a) - k :] == b[len(b) - k :])
    return abs(len(a) - len(b)) <= 1 and before + after >= max(len(a), len(b)) - 1


def plain_dedup(rows):
    seen, out = [], {}
    for i, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            words = line.lower().strip(" ").split(" ")
            if line.strip():
                near = [w for w in seen if min(len(w), len(words)) >= 5 and min(len(" ".join(w)), len(" ".join(words))) >= 20]
                known = words in seen or any(one_word_apart(w, words) for w in near)
                seen.append(words)
                if known:
                    continue
            kept.append(line)
        out[i] = None if text is None else "\n".join(kept)
    return out


def test_equals_brute_force(docs):
    rng = random.Random(3)
    words = "alpha bravo charlie delta echo foxtrot golf".split()
    base = [[rng.choice(words) for _ in range(rng.randint(3, 9))] for _ in range(25)]

    def line():
        own = list(rng.choice(base))
        at, change = rng.randrange(len(own)), rng.random()
        if change < 0.3:
            own[at] = rng.choice(words)
        elif change < 0.5:
            del own[at]
        elif change < 0.7:
            own.insert(at, rng.choice(words))
        return " ".join(own).upper() if change > 0.9 else " ".join(own)

    rows = [(i, "\n".join(line() for _ in range(rng.randint(0, 6)))) for i in range(60)] + [(99, None), (100, "")]
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs(rows)).collect()}
    assert got == plain_dedup(rows)


def test_repeated_rows_and_long_lines(docs):
    long = " ".join(f"w{i}" for i in range(5000))
    rows = [(1, long), (1, long), (2, long.replace("w77 ", "other ")), (None, "the line that comes before all others"), (3, "the line that comes before all others\nshort")]
    got = sorted((r["doc_id"] or 0, len(r["text"])) for r in line_dedup.remove_repeated_lines(docs(rows)).collect())
    assert got == [(0, 37), (1, len(long)), (1, len(long)), (2, 0), (3, 5)]


def test_short_lines_are_matched_exactly(docs):
    rows = [(1, "Share\n\nI am at a b c"), (2, " share\n\t\n\nnews"), (3, "\t\nSHARE\nShares\nI am at a b d")]
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs(rows)).collect()}
    assert got == {1: rows[0][1], 2: "\t\n\nnews", 3: "\t\nShares\nI am at a b d"}


def test_odd_rows_and_empty_table(docs, odd_docs):
    shorter = line_dedup.remove_repeated_lines(odd_docs)
    assert shorter.columns == odd_docs.columns and shorter.count() == odd_docs.count()
    assert line_dedup.remove_repeated_lines(docs([])).isEmpty()
