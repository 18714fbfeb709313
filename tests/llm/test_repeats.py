import heapq
import random
from collections import Counter

import pytest
from recibo.llm import repeats


def plain_removal(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k : k + length] for _, b in texts for k in range(len(b) - length + 1))
    out = []
    for i, data in texts:
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if seen[data[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_equals_brute_force(docs, crowd):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6))) for _ in range(n))
    pool = [prose(rng.randint(5, 60)) for _ in range(12)]
    rows = []
    for i in range(80):
        text = " ".join(rng.choice(pool) if rng.random() < 0.5 else prose(rng.randint(1, 25)) for _ in range(rng.randint(0, 5)))
        at = rng.randrange(len(text) + 1)
        rows.append((i, text[:at] + "X" + text[at + 1 :] if rng.random() < 0.3 else text))
    rows += [(200, None), (201, ""), (202, "ab" * 150), (203, pool[0] * 3), (204, rows[3][1]), (205, rows[3][1]), (205, rows[3][1])]
    got = sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in repeats.remove_repeats(docs(rows), 40, 10, crowd).collect())
    assert got == plain_removal(rows, 40)


def test_blocks_give_the_anchors_of_the_whole(monkeypatch):
    rng, rule = random.Random(1), repeats.Rule(40, 10)
    text = bytes(rng.choice(b"abc") for _ in range(5000))
    gather = lambda: [tuple(int(x) for x in row) for part in repeats.anchors(text, rule) for row in zip(part[0], part[1], part[2])]
    whole = gather()
    monkeypatch.setattr(repeats, "_BLOCK", 700)
    assert gather() == whole


def test_merge_equals_a_sort():
    rng = random.Random(9)
    for count in (1, 2, 5, 8):
        runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(0, 30))) for _ in range(count)]
        merged = list(repeats.merge_runs([list(repeats.encode_run(r)) for r in runs]))
        assert [m[3] for m in merged] == list(heapq.merge(*runs))
        assert all(runs[m[0]][m[1]] == m[3] for m in merged)
        for a, b in zip(merged, merged[1:]):
            assert b[2] == len(a[3]) - len(a[3][repeats._shared(a[3], b[3], 0) :])


def test_shared_prefixes_tell_how_far_repeats_reach():
    rng = random.Random(4)
    for _ in range(300):
        text = lambda n: bytes(rng.choice(b"ab") for _ in range(n))
        rows = sorted((b"anchor" + text(6), text(rng.randint(0, 5))) for _ in range(rng.randint(2, 9)))
        common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        shared = [0, *(common(a[0], b[0]) for a, b in zip(rows, rows[1:]))]
        met = [
            [(common(a[1][::-1], b[1][::-1]), common(a[0], b[0])) for j, b in enumerate(rows) if i != j] for i, a in enumerate(rows)
        ]
        long = [[p for p in pairs if sum(p) >= 11] or [(0, 0)] for pairs in met]
        expected = [max(p[0] for p in pairs) for pairs in long], [max(p[1] for p in pairs) for pairs in long]
        assert repeats.reach(shared, [r[1] for r in rows], 11) == expected


def test_odd_rows_and_empty_table(docs, odd_docs):
    assert repeats.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeats.remove_repeats(docs([])).isEmpty()
