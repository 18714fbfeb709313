"""Product groups against union-find, and category suggestions on held-out products."""

import hashlib

import pytest
from pyspark.sql import functions as F

from recibo.operators import categorize, identity
from recibo.operators.model import category_lookup_dedup
from recibo.sources.tables import read_dataset_table


def union_find_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for uid, _, _ in rows:
        parent.setdefault(uid, uid)
    first_by_key = {}
    for uid, ean, desc in rows:
        for key in ([f"e:{ean}"] if ean else []) + ([f"d:{desc}"] if desc is not None else []):
            if key in first_by_key:
                a, b = find(uid), find(first_by_key[key])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_by_key[key] = uid
    members = {}
    for uid in parent:
        members.setdefault(find(uid), []).append(uid)
    return {u: (min(m), len(m)) for m in members.values() for u in m}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_groups_match_union_find(spark, data_dir, dataset):
    products = read_dataset_table(spark, f"{data_dir}/{dataset}", "products").dropDuplicates(["uid"])
    got = {r["uid"]: (r["group_id"], r["group_size"]) for r in identity.product_identity_groups(products).collect()}
    want = union_find_groups([(r["uid"], r["ean"], r["descricao"]) for r in products.collect()])
    assert got == want


def test_chain_needs_several_rounds(spark):
    # A chain linked alternately by barcode and description (made-up rows).
    rows = [("u5", "E1", "A"), ("u4", "E1", "B"), ("u3", "E2", "B"), ("u2", "E2", "C"), ("u1", "", "D"), ("u0", None, "C")]
    df = spark.createDataFrame(rows, "uid string, ean string, descricao string")
    got = {r["uid"]: (r["group_id"], r["group_size"]) for r in identity.product_identity_groups(df).collect()}
    assert got == union_find_groups(rows)
    assert got["u5"] == ("u0", 5) and got["u1"] == ("u1", 1)


def test_category_suggestions_beat_majority_on_held_out(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    products = read_dataset_table(spark, folder, "products").select("uid", "codigo", "descricao")
    cats = category_lookup_dedup(read_dataset_table(spark, folder, "category_lookup")).select("descricao", "categoria")
    labelled = (
        products.join(cats, "descricao").filter(F.col("categoria").isNotNull())
        .select("uid", "codigo", "descricao", "categoria").collect()
    )
    assert len(labelled) >= 10
    # Deterministic split of covered products by a hash of their id.
    def held_out(uid):
        return int(hashlib.sha256(uid.encode()).hexdigest(), 16) % 4 == 0

    train_rows = [r for r in labelled if not held_out(r["uid"])]
    test_rows = [r for r in labelled if held_out(r["uid"])]
    schema = "uid string, codigo string, descricao string, categoria string"
    train_df = spark.createDataFrame([tuple(r) for r in train_rows], schema)
    test_df = spark.createDataFrame([tuple(r) for r in test_rows], schema)
    word_counts, stats, _ = categorize.train(train_df)
    predicted = {r["uid"]: r["categoria_sugerida"] for r in categorize.predict(test_df, word_counts, stats).collect()}
    truth = {r["uid"]: r["categoria"] for r in test_rows}
    accuracy = sum(predicted[u] == c for u, c in truth.items()) / len(truth)
    counts = {}
    for r in train_rows:
        counts[r["categoria"]] = counts.get(r["categoria"], 0) + 1
    majority = max(counts, key=counts.get)
    baseline = sum(c == majority for c in truth.values()) / len(truth)
    assert accuracy > baseline


def test_suggestions_cover_every_unmatched_product(spark, small):
    products = read_dataset_table(spark, small, "products")
    lookup = read_dataset_table(spark, small, "category_lookup")
    out = categorize.predict_product_category(products, lookup)
    # A workbook row without a category does not cover its product either.
    cats = category_lookup_dedup(lookup).filter(F.col("categoria").isNotNull()).select("descricao")
    missing = products.join(cats, "descricao", "left_anti").select("uid").distinct().count()
    assert out.count() == missing
    assert out.filter(F.col("categoria_sugerida").isNull()).isEmpty()
