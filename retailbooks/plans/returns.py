"""Returns by the month in which the returned items were sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import money
from ..sources.tables import Tables

ITEM = ["order_id", "order_item_id"]


def _months_from(first, last) -> F.Column:
    return (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)


def return_cohorts(tables: Tables) -> DataFrame:
    """Per month of first sale and age in months: what was sold, what came back at that age, and the share back so far.

    Ages run without gaps to the table's latest month. Returns whose sale isn't in the table stand in one
    row without a month.
    """
    sd = tables["sales_detail"]
    sale, back = F.col("net_units") > 0, F.col("net_units") < 0
    monthly = sd.where(sale | back).groupBy(*ITEM, F.trunc("trans_date", "month").alias("month")).agg(
        F.max(sale).alias("sale"), F.sum(F.when(sale, F.col("net_sales"))).alias("sold"),
        F.sum(F.when(back, -F.col("net_sales"))).alias("returned"))
    # At most one row for each item and month meets here, however often its rows are repeated.
    first = F.min(F.when(F.col("sale"), F.col("month"))).over(Window.partitionBy(*ITEM))
    rows = monthly.select(first.alias("sale_month"), "month", "sold", "returned")
    age = F.greatest(_months_from("sale_month", "month"), F.when(F.col("sale_month").isNotNull(), 0))
    cohorts = rows.groupBy("sale_month", age.alias("age_back")).agg(F.sum("sold").alias("sold"), F.sum("returned").alias("returned"))
    oldest = _months_from("sale_month", sd.agg(F.max("trans_date")).scalar())
    # A few rows for each month: every one is put beside all ages of its cohort.
    grid = cohorts.select("*", F.explode_outer(F.sequence(F.lit(0), oldest)).alias("age"))
    so_far = F.coalesce(F.sum(F.when(F.col("age_back") <= F.col("age"), F.col("returned"))), F.lit(0))
    sold = F.coalesce(F.sum("sold"), F.lit(0))
    return grid.groupBy("sale_month", "age").agg(
        money(sold).alias("sold"),
        money(F.coalesce(F.sum(F.when(F.col("age_back").eqNullSafe(F.col("age")), F.col("returned"))), F.lit(0))).alias("returned"),
        F.when(sold != 0, so_far.cast("double") / sold.cast("double")).alias("returned_share"))
