"""Job properties: batch splits, partition counts and sink round trips."""

from datetime import datetime

from recibo import catalog

B = datetime(2026, 1, 1)


def test_results_do_not_depend_on_partition_count(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, catalog.price_by_market(spark, small).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, catalog.price_by_market(spark, small).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
