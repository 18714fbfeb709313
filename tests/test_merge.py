"""Merge rules, incremental marks, trusted refreshes and serving loads."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recibo import catalog, schemas
from recibo.operators import merge, quality, reports
from recibo.plans import incremental, layers, load
from recibo.plans.incremental import MarkStore
from recibo.sources.tables import read_dataset_table, replace_table, scan_table, table_name

T = "k string, a string, b string"


def test_merge_upsert_null_keys_and_repeats(spark):
    target = spark.createDataFrame([("1", "t1", "x"), ("2", "t2", "x"), (None, "tn", "x")], T)
    batch = spark.createDataFrame([("2", "s2", "y"), ("3", "s3", "y"), ("3", "s3b", "y"), (None, "sn", "y")], T)
    got = sorted((tuple(r) for r in merge.merge_upsert(target, batch, ["k"]).collect()), key=str)
    assert got == sorted([("1", "t1", "x"), (None, "tn", "x"), ("2", "s2", "y"), ("3", "s3", "y"),
                          ("3", "s3b", "y"), (None, "sn", "y")], key=str)


def test_merge_into_a_missing_table_needs_no_join(spark, scratch):
    target = scan_table(spark, f"{scratch}/missing", StructType().add("k", "string"))
    merged = merge.merge_upsert(target, spark.range(9).select(F.col("id").cast("string").alias("k")), ["k"])
    assert "Join" not in merged._jdf.queryExecution().executedPlan().toString()
    assert merged.count() == 9


def test_merge_sends_only_a_bounded_number_of_keys_to_every_executor(spark):
    target = spark.range(10).select(F.col("id").cast("string").alias("k"))
    for rows, join in ((1_000, "BroadcastHashJoin"), (250_000, "SortMergeJoin")):
        merged = merge.merge_upsert(target, spark.range(5, rows).select(F.col("id").cast("string").alias("k")), ["k"])
        assert join in merged._jdf.queryExecution().executedPlan().toString()
        assert merged.count() == rows


def test_upsert_columns_overwrites_only_listed(spark):
    target = spark.createDataFrame([("1", "t1", "x"), ("2", "t2", "x")], T)
    batch = spark.createDataFrame([("2", "s2", None), ("3", "s3", "y")], T)
    got = sorted(tuple(r) for r in merge.upsert_columns(target, batch, ["k"], ["b"]).collect())
    assert got == [("1", "t1", "x"), ("2", "t2", None), ("3", "s3", "y")]


def test_conform_flags_overflow(spark):
    df = spark.createDataFrame([(1, 1.0005, 2.345), (2**40, 1e12, 1.0)], "item_index long, quantidade double, valor_unitario double")
    rows = merge.conform(df, schemas.SERVING_SHOPPING).collect()
    assert rows[0]["item_index"] == 1 and str(rows[0]["quantidade"]) == "1.001" and str(rows[0]["valor_unitario"]) == "2.35"
    assert rows[0]["fits"] and not rows[1]["fits"] and rows[1]["item_index"] is None


def test_marks_and_strictly_later_reads(spark, scratch):
    marks = MarkStore(spark, f"{scratch}/marks")
    assert marks.get("a") is None
    marks.set("a", datetime(2024, 1, 1))
    marks.set("b", datetime(2025, 1, 1))
    marks.set("a", datetime(2024, 6, 1))
    assert marks.get("a") == datetime(2024, 6, 1) and marks.get("b") == datetime(2025, 1, 1)
    df = spark.createDataFrame([(datetime(2024, 6, 1),), (datetime(2024, 6, 2),)], "created_at timestamp_ntz")
    assert incremental.read_incremental(df, "created_at", marks.get("a")).count() == 1


def test_trusted_refresh_rerun_and_retry(spark, small, scratch):
    items = read_dataset_table(spark, small, "cleaned_items")
    marks, target = MarkStore(spark, f"{scratch}/marks"), f"{scratch}/shopping"
    layers.refresh_items(spark, items, target, marks, datetime(2026, 1, 1))
    first = sorted(tuple(r) for r in scan_table(spark, target, schemas.SHOPPING).collect())
    uids = [r[0] for r in first]
    assert uids
    assert len(uids) == len(set(uids))
    # A rerun with nothing new changes nothing.
    assert layers.refresh_items(spark, items, target, marks, datetime(2026, 2, 1)) is None
    assert sorted(tuple(r) for r in scan_table(spark, target, schemas.SHOPPING).collect()) == first


def test_incremental_merge_query_equals_full_run(spark, small):
    from two_run_refresh import trusted_items_at

    full = {r["uid"]: r for r in catalog.trusted_items(spark, small).collect()}
    assert set(full) == set(trusted_items_at(spark, small))


def test_load_keeps_first_name_and_reruns_idempotent(spark, scratch):
    paths = load.ServingPaths(scratch)
    marks = MarkStore(spark, paths.marks)
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    first = spark.createDataFrame([("LOJA A", "1" * 14, "IE", "MG", t1, t1)], schemas.MARKET)
    load.load_table(spark, first, load.MARKET, paths, marks)
    renamed = spark.createDataFrame([("LOJA B", "1" * 14, "IE", "SP", t1, t2)], schemas.MARKET)
    both = first.unionByName(renamed)
    load.load_table(spark, both, load.MARKET, paths, marks)
    rows = scan_table(spark, paths.table("market"), schemas.MARKET).collect()
    assert [(r["nome"], r["uf"], r["updated_at"]) for r in rows] == [("LOJA A", "MG", t2)]
    assert load.load_table(spark, both, load.MARKET, paths, marks) == {"loaded": 0}


def test_orphan_lines_wait_for_their_header(spark, small, scratch):
    paths = load.ServingPaths(scratch)
    marks = MarkStore(spark, paths.marks)
    tables = {n: read_dataset_table(spark, small, n) for n in ("market", "nfe_information", "products", "shopping")}
    load.load_table(spark, tables["products"], load.PRODUCTS, paths, marks)
    load.load_table(spark, tables["shopping"], load.SHOPPING, paths, marks)
    pending = scan_table(spark, paths.pending("shopping"), schemas.SHOPPING).count()
    assert pending > 0  # no header is served yet
    load.load_table(spark, tables["market"], load.MARKET, paths, marks)
    load.load_table(spark, tables["nfe_information"], load.NFE_INFORMATION, paths, marks)
    load.load_table(spark, tables["shopping"], load.SHOPPING, paths, marks)
    served = scan_table(spark, paths.table("shopping"), schemas.SERVING_SHOPPING).count()
    still = scan_table(spark, paths.pending("shopping"), schemas.SHOPPING).count()
    distinct = tables["shopping"].select("uid").distinct().count()
    assert served + still == distinct and still < pending


@pytest.fixture
def nothing_looks_small(spark):
    """Spark broadcasts only what it is told to, as with tables of any size."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rule_breaks_are_flagged_without_moving_the_lines(spark, small, nothing_looks_small):
    tables = {n: read_dataset_table(spark, small, n) for n in ("market", "nfe_information", "products", "shopping")}
    flagged = quality.flag_violations(tables["shopping"], "shopping", tables)
    assert "Exchange hashpartitioning" not in flagged._jdf.queryExecution().executedPlan().toString()
    listed = quality.check_foreign_keys(tables).filter("rule != 'header_store'").agg(F.max("n_rows"), F.sum("n_rows")).first()
    assert listed[0] <= flagged.filter("sem_referencia").count() <= listed[1]


def test_load_looks_up_parents_without_moving_the_lines(spark, small, scratch, nothing_looks_small):
    paths = load.ServingPaths(scratch)
    tables = {n: read_dataset_table(spark, small, n) for n in ("market", "nfe_information", "products", "shopping")}
    load.load_all(spark, tables, paths, ["market", "nfe_information", "products"])
    flagged = load._with_parent_flags(tables["shopping"], spark, load.SHOPPING, paths)
    assert "Exchange hashpartitioning" not in flagged._jdf.queryExecution().executedPlan().toString()
    assert flagged.columns == [*tables["shopping"].columns, "_orphan"]


def test_strict_load_refuses_orphans(spark, small, scratch):
    import pytest

    paths = load.ServingPaths(scratch)
    marks = MarkStore(spark, paths.marks)
    headers = read_dataset_table(spark, small, "nfe_information")
    with pytest.raises(load.OrphanRowsError):
        load.load_table(spark, headers, load.NFE_INFORMATION, paths, marks, strict=True)
    assert scan_table(spark, paths.table("nfe_information"), load.NFE_INFORMATION.serving_schema).count() == 0
    assert marks.get("load_nfe_information") is None


def test_reset_mark_rebuilds_the_table(spark, small, scratch):
    items = read_dataset_table(spark, small, "cleaned_items")
    marks, target = MarkStore(spark, f"{scratch}/marks"), f"{scratch}/shopping"
    layers.refresh_items(spark, items, target, marks, datetime(2026, 1, 1))
    before = scan_table(spark, target, schemas.SHOPPING).count()
    marks.reset("trusted_shopping")
    layers.refresh_items(spark, items, target, marks, datetime(2026, 2, 1))
    rebuilt = scan_table(spark, target, schemas.SHOPPING)
    assert rebuilt.count() == before
    assert {r[0] for r in rebuilt.select("created_at").distinct().collect()} == {datetime(2026, 2, 1)}


def test_a_failed_replacement_leaves_the_table_as_it_was(spark, scratch):
    path, schema = f"{scratch}/t", StructType.fromDDL("k long, month string, v string")
    old = [(1, "a", "x"), (2, None, "y"), (3, "b", "z")]
    replace_table(spark.createDataFrame(old, schema), path, partition_by="month")
    broken = scan_table(spark, path, schema).withColumn("v", F.when(F.col("k") < 3, "new").otherwise(F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception, match="stop"):
        replace_table(broken, path, partition_by="month")
    assert sorted(map(tuple, scan_table(spark, path, schema).collect())) == old
    # Only the partitions of the new rows are replaced, the one without a value included.
    replace_table(spark.createDataFrame([(4, None, "new")], schema), path, partition_by="month")
    assert sorted(map(tuple, scan_table(spark, path, schema).collect())) == [old[0], old[2], (4, None, "new")]


def test_the_catalog_holds_the_current_version(spark, scratch):
    path, schema = f"{scratch}/stores", StructType.fromDDL("k long")
    for k in (1, 2):
        replace_table(spark.range(k, k + 1).withColumnRenamed("id", "k"), path)
        assert spark.table(table_name(path)).first()["k"] == scan_table(spark, path, schema).first()["k"] == k
    # A session with another catalog must not take the table for empty.
    spark.sql(f"DROP TABLE {table_name(path)}")
    with pytest.raises(RuntimeError, match="catalog"):
        scan_table(spark, path, schema)


def test_serving_lines_meet_their_receipts_without_a_shuffle(spark, small, scratch):
    paths = load.ServingPaths(scratch)
    load.load_all(spark, {t.name: read_dataset_table(spark, small, t.name) for t in load.LOAD_ORDER}, paths)
    served = {t.name: scan_table(spark, paths.table(t.name), t.serving_schema) for t in load.LOAD_ORDER}
    report = reports.purchases(*(served[n] for n in ("shopping", "products", "nfe_information", "market")))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [chave_de_acesso" in plan
    assert "hashpartitioning" not in plan
    assert report.count() == served["shopping"].count() > 0
