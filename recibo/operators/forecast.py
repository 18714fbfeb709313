"""When a product will be bought again, and how much of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recibo.operators.reports import distinct_lines
from recibo.schemas import QUANTITY


def _smoothed(values: Column, step: float) -> Column:
    """Follows ``values`` from the first on, moving ``step`` of the way towards each later one.

    Gives ``level`` and how far it and the plain mean of earlier values (``missed``,
    ``mean_missed``, sums) were from each next value.
    """
    start = F.struct(*[F.lit(0.0).alias(c) for c in ("level", "total", "missed", "mean_missed")], F.lit(0).alias("n"))

    def follow(so_far: Column, value: Column) -> Column:
        first = so_far["n"] == 0
        mean = so_far["total"] / F.greatest(so_far["n"], F.lit(1))
        return F.struct(
            F.when(first, value).otherwise(so_far["level"] + step * (value - so_far["level"])).alias("level"),
            (so_far["total"] + value).alias("total"),
            (so_far["missed"] + F.when(first, 0.0).otherwise(F.abs(value - so_far["level"]))).alias("missed"),
            (so_far["mean_missed"] + F.when(first, 0.0).otherwise(F.abs(value - mean))).alias("mean_missed"),
            (so_far["n"] + 1).alias("n"),
        )

    return F.aggregate(values, start, follow)


def forecast_next_purchase(shopping: DataFrame, step: float = 0.1) -> DataFrame:
    """Per product bought on two days or more: the next purchase day and quantity, and the forecast's past error.

    Household purchases are rare events, so intervals and quantities are smoothed
    separately.  ``erro_previsao`` is the mean miss in days of the interval as it was
    forecast before each purchase, ``erro_media`` that of the mean of all earlier
    intervals; both are null with a single interval.
    """
    lines = distinct_lines(shopping, ("descricao", "reference_date", "quantidade"))
    days = lines.groupBy("descricao", F.to_date("reference_date").alias("day")).agg(
        F.sum(F.col("quantidade").try_cast(QUANTITY)).cast("double").alias("quantity")
    )
    # At most one entry per calendar day, so the lists stay short.
    bought = days.groupBy("descricao").agg(F.array_sort(F.collect_list(F.struct("day", "quantity"))).alias("days")).filter("size(days) > 1")
    gaps = F.transform(F.slice("days", 2, F.size("days")), lambda x, i: F.datediff(x["day"], F.get("days", i)["day"]).cast("double"))
    rows = bought.select(
        "descricao", F.size("days").cast("long").alias("dias_compra"), F.element_at("days", -1)["day"].alias("ultima_compra"),
        _smoothed(gaps, step).alias("gap"), _smoothed(F.transform("days", lambda x: x["quantity"]), step).alias("amount"),
    )

    def mean_miss(total: str) -> Column:
        error = F.col(total) / (F.col("gap.n") - 1)
        return F.when(F.col("gap.n") > 1, F.when(error < 1e-6, 0.0).otherwise(error))

    return rows.select(
        "descricao", "dias_compra", "ultima_compra", F.col("gap.level").alias("intervalo_previsto"),
        F.col("amount.level").alias("quantidade_prevista"),
        F.date_add("ultima_compra", F.round("gap.level").cast("int")).alias("proxima_compra"),
        F.when(F.col("gap.n") > 1, mean_miss("gap.missed")).alias("erro_previsao"),
        F.when(F.col("gap.n") > 1, mean_miss("gap.mean_missed")).alias("erro_media"),
    )
