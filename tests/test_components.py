from hypothesis import given, settings
from hypothesis import strategies as st

from recibo.operators import components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def settle(spark, edges):
    rows = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len({r["node"] for r in rows}) == len(rows)
    return {r["node"]: r["component"] for r in rows}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=30))
def test_components_equal_union_find(spark, edges):
    assert settle(spark, edges) == union_find(edges)


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    rounds = []
    plain = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda e: rounds.append(1) or plain(e))
    chain = [(i * 7919 % 500, (i + 1) * 7919 % 500) for i in range(499)]
    assert set(settle(spark, chain).values()) == {0}
    assert len(rounds) <= 12


def test_nulls_are_ignored(spark):
    assert settle(spark, [(None, 3), (4, None), (5, 5), (2, 1)]) == {5: 5, 1: 1, 2: 1}
