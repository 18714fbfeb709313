import random

import xxhash
from recibo.llm import simhash


def plain_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius=3):
    groups = []
    for i, p in sorted(prints.items()):
        near = [g for g in groups if any((p ^ q).bit_count() <= radius for _, q in g)]
        groups = [g for g in groups if g not in near] + [sum(near, []) + [(i, p)]]
    return {i: min(j for j, _ in g) for g in groups for i, _ in g}


def test_fingerprints_and_groups_equal_brute_force(docs):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abÄdE") for _ in range(4))
    base = [[word() for _ in range(60)] for _ in range(8)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "One"), (5, "one two"), (6, "one two three")]
    for i in range(10, 60):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(60)] = word()
        rows.append((i, " ".join(words)))
    got = {r["doc_id"]: r for r in simhash.group_near_copies(docs(rows)).collect()}
    prints = {i: plain_print(t) for i, t in rows}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == components(prints)


def test_crowded_shards_are_dealt_again(spark):
    rng = random.Random(6)
    prints = {i: 0x0F0F_1234_5678_9ABC ^ sum(1 << b for b in rng.sample(range(64), 2)) for i in range(80)}
    prints = {i: p for p, i in {p: i for i, p in prints.items()}.items()}
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in prints.items()]
    frame = spark.createDataFrame(signed, "fingerprint long, first_id long")
    links = simhash.near_links(frame, 3, shard_rows=5)
    from recibo.operators.components import connected_components

    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = components(prints)
    assert {i: got.get(i, i) for i in prints} == want


def test_tree_finds_all_within_radius():
    rng = random.Random(8)
    values = [rng.getrandbits(10) for _ in range(200)]
    tree = simhash.BKTree()
    for i, v in enumerate(values):
        tree.add(v, i)
    assert sorted(tree.within(77, 2)) == [i for i, v in enumerate(values) if (v ^ 77).bit_count() <= 2]


def test_one_of_each_stays(docs, odd_docs):
    text = " ".join(f"word{i}" for i in range(50))
    kept = simhash.keep_one_of_each(docs([(4, text), (2, text), (2, text), (9, "another text"), (None, text), (7, None)]))
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 7, 9]
    repeated = simhash.keep_one_of_each(docs([(1, "b text"), (1, "a text"), (1, "c text")]))
    assert [r["text"] for r in repeated.collect()] == ["a text"]
    assert simhash.keep_one_of_each(docs([])).isEmpty()
    assert simhash.keep_one_of_each(odd_docs).columns == odd_docs.columns
