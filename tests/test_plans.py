"""Plan shape: where Python runs, what reaches the scan, and SQL views."""

from datetime import datetime

from recibo import catalog
from recibo.plans import incremental, views
from recibo.sources.tables import read_dataset_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_and_cleaning_run_without_python(spark, small):
    for name in ("purchases", "price_by_market", "spend_by_category", "recurrence", "monthly_spend",
                 "average_per_purchase", "filter_valid_files", "index_items", "check_foreign_keys"):
        text = plan_text(getattr(catalog, name)(spark, small))
        assert not any(node in text for node in PYTHON_NODES), name


def test_page_parsing_is_the_python_step(spark, small):
    assert "MapInArrow" in plan_text(catalog.extract_item_rows(spark, small))


def test_incremental_filter_reaches_the_scan(spark, small):
    items = read_dataset_table(spark, small, "cleaned_items")
    rows = incremental.read_incremental(items, "created_at", datetime(2024, 6, 30, 23, 59, 59))
    text = plan_text(rows)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in text


def test_reports_read_only_needed_columns(spark, small):
    text = plan_text(catalog.recurrence(spark, small))
    assert "ReadSchema: struct<uid:string,descricao:string,quantidade:double,valor_unitario:double,reference_date" in text
    assert "product_uid" not in text


def test_prices_per_measure_and_their_ranks_share_the_grouped_lines(spark, small):
    plan = catalog.price_per_measure(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    # A filter that only the ranks need would keep Spark from reusing what it grouped.
    assert not [line for line in plan.splitlines() if "Filter" in line and ("tipo_produto" in line or "preco_medida" in line)]


def test_prices_of_products_without_a_type_do_not_meet_in_one_window(spark, small):
    plan = catalog.price_per_measure(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    keys = plan.split("windowspecdefinition(")[1].split(" ASC")[0].split(", ")
    assert len(keys) == 4  # type, measure, the price where there is no type; then the order


def test_windows_are_partitioned(spark, small):
    for name in ("cheapest_market_per_product", "index_items", "clean_items"):
        text = plan_text(getattr(catalog, name)(spark, small))
        assert "SinglePartition" not in text, name


def test_sql_views_equal_functions(spark, small):
    tables = {n: read_dataset_table(spark, small, n) for n in views.MODEL_TABLES}
    names = views.register_report_views(spark, tables)
    assert "price_by_market" in names
    by_sql = spark.sql("SELECT * FROM price_by_market").collect()
    by_function = catalog.price_by_market(spark, small).collect()
    assert sorted(map(tuple, by_sql), key=str) == sorted(map(tuple, by_function), key=str)
    total = spark.sql("SELECT sum(gasto_total) AS g FROM spend_by_category").first()["g"]
    assert total == spark.sql("SELECT sum(valor_total_item) AS g FROM purchases").first()["g"]
