"""Trusted lines built in two incremental runs, for comparison with one run."""

from datetime import datetime

from pyspark.sql import functions as F

from recibo import schemas, session
from recibo.operators import model
from recibo.plans import incremental
from recibo.plans.incremental import MarkStore
from recibo.sources.tables import read_dataset_table, scan_table


def trusted_items_at(spark, folder):
    items = read_dataset_table(spark, folder, "cleaned_items")
    work = session.work_dir(spark, "two-runs")
    marks = MarkStore(spark, f"{work}/marks")
    first = items.filter(F.col("created_at") < F.lit(datetime(2024, 7, 1)).cast("timestamp_ntz"))
    for source, when, write_mark in ((first, datetime(2024, 7, 1), True), (items, datetime(2026, 3, 1), False),
                                     (items, datetime(2026, 3, 1), True)):
        args = (spark, source, "created_at", marks, "t", lambda df, w=when: model.trusted_item_rows(df, w),
                f"{work}/shopping", ["uid"], schemas.SHOPPING)
        (incremental.incremental_merge if write_mark else incremental.merge_new_rows)(*args)
    return {r["uid"]: r for r in scan_table(spark, f"{work}/shopping", schemas.SHOPPING).collect()}
