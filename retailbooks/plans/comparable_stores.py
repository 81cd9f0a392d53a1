"""Sales growth of stores that traded all year, beside the growth of all stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.numeric import money
from ..sources.tables import Tables

COUNTS = ["stores", "comparable_stores"]
SUMS = ["net_sales", "prior_net_sales", "comparable_net_sales", "comparable_prior_net_sales"]


def _growth(now: str, prior: str) -> Column:
    change = (F.col(now) - F.col(prior)).cast("double")
    return F.when(F.col(prior) != 0, change / F.col(prior).cast("double"))


def comparable_store_sales(tables: Tables) -> DataFrame:
    """Per month: sales of all stores and of comparable ones, each against the same month a year earlier.

    A store is comparable in a month if it sold in that month and in each of the twelve before it, so openings and
    closures don't count as growth. Months run without gaps from the thirteenth of the data on. The item rows are
    summed to a row for each store and month in one pass; everything after works on those.
    """
    sd = tables["sales_detail"]
    monthly = sd.where(rules.report_sales_filter(sd)).groupBy("store_id", F.trunc("trans_date", "month").alias("month")).agg(
        F.coalesce(F.sum("net_sales"), F.lit(0)).alias("sold"))
    by_month = Window.partitionBy("store_id").orderBy(F.year("month") * 12 + F.month("month"))
    comparable = F.count("*").over(by_month.rangeBetween(-12, -1)) == 12
    stores = monthly.select("month", "sold", comparable.alias("comparable"), F.sum("sold").over(by_month.rangeBetween(-12, -12)).alias("year_ago"))

    # A store's month counts for itself, and as the earlier one a year later, also where the store is closed by then.
    later = F.explode(F.array(F.lit(0), F.lit(12))).alias("later")
    rows = stores.select("*", later).withColumn("report_month", F.add_months("month", F.col("later")))
    own, kept = F.col("later") == 0, (F.col("later") == 0) & F.col("comparable")
    total = lambda condition, value: F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0))
    months = rows.groupBy("report_month").agg(
        F.count_if(own).alias("stores"), F.count_if(kept).alias("comparable_stores"), total(own, "sold").alias("net_sales"), total(~own, "sold").alias("prior_net_sales"),
        total(kept, "sold").alias("comparable_net_sales"), total(kept, "year_ago").alias("comparable_prior_net_sales"))

    # One row for each month of the data at most is gathered here, to fill the gaps between them.
    sold_in = F.when(F.col("stores") > 0, F.col("report_month"))
    known = F.map_from_entries(F.collect_list(F.struct("report_month", F.struct(*COUNTS, *SUMS))))
    span = months.agg(F.add_months(F.min(sold_in), 12).alias("first"), F.max(sold_in).alias("last"), known.alias("known"))
    grid = span.where("first <= last").select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"), "known")
    found = grid.select("month", F.try_element_at("known", F.col("month")).alias("found"))
    filled = found.select("month", *[F.coalesce(F.col(f"found.{c}"), F.lit(0)).alias(c) for c in COUNTS], *[money(F.coalesce(F.col(f"found.{c}"), F.lit(0))).alias(c) for c in SUMS])
    return filled.select(
        "month", *COUNTS, "net_sales", "prior_net_sales", _growth("net_sales", "prior_net_sales").alias("growth"), "comparable_net_sales",
        "comparable_prior_net_sales", _growth("comparable_net_sales", "comparable_prior_net_sales").alias("comparable_growth"))
