"""One report of everything set aside between fetched pages and serving."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recibo import schemas
from recibo.operators import cleaning, extract, merge, quality
from recibo.sources.documents import page_parts

REPORT_COLUMNS = ("stage", "item", "reason", "n_rows")


def reject_report(pages: DataFrame, raw: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``stage, item, reason, n_rows`` for rejected pages, raw files whose
    lines or header cannot be cleaned, and model rows whose parent is
    missing (lines without header or product, headers without store) or whose
    values do not fit the serving types."""
    _, page_rejects = extract.raw_receipts(page_parts(pages))
    pages_out = page_rejects.select(
        F.lit("page").alias("stage"), F.col("page_id").cast("string").alias("item"), "reason",
        F.lit(1).cast("long").alias("n_rows"),
    )
    files = cleaning.file_verdicts(cleaning.candidate_rows(raw)).filter(F.col("reason").isNotNull()).select(
        F.lit("items_file").alias("stage"), F.col("source_file").alias("item"), "reason",
        F.lit(1).cast("long").alias("n_rows"),
    )
    headers = (
        cleaning.filter_valid_headers(cleaning.receipt_files(raw)).filter(~F.col("accepted"))
        .select(
            F.lit("header_file").alias("stage"), F.col("source_file").alias("item"),
            F.concat(F.lit("missing:"), F.array_join("missing", ",")).alias("reason"),
            F.lit(1).cast("long").alias("n_rows"),
        )
    )
    orphans = quality.check_foreign_keys(tables).select(
        F.lit("model").alias("stage"), F.col("value").alias("item"), F.col("rule").alias("reason"), "n_rows"
    )
    unfit = merge.conform(tables["shopping"], schemas.SERVING_SHOPPING).filter(~F.col("fits")).select(
        F.lit("serving").alias("stage"), F.col("uid").alias("item"), F.lit("does_not_fit").alias("reason"),
        F.lit(1).cast("long").alias("n_rows"),
    )
    return reduce(DataFrame.unionByName, [pages_out, files, headers, orphans, unfit])
