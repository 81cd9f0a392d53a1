"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..sources.tables import Tables

#: Products of one order that are paired in one place; larger orders are dealt out in shares of about this size.
SHARE_ROWS = 256


def baskets(tables: Tables) -> DataFrame:
    """Each order with each product bought in it, once: delivered store merchandise, returns left out."""
    sd = tables["sales_detail"]
    bought = sd.where(rules.report_sales_filter(sd) & (F.col("net_units") > 0))
    return bought.select("order_id", "product_id").distinct()


def order_pairs(rows: DataFrame, share_rows: int = SHARE_ROWS) -> DataFrame:
    """Pairs of products (product_a < product_b) with the number of orders that hold both.

    An order of n products meets itself in n / ``share_rows`` shares, each a task's worth of its own: a
    share holds one part of the order's products on one side and all of them on the other.
    """
    large = rows.groupBy("order_id").agg(F.count("*").alias("n")).where(F.col("n") > share_rows).select(
        "order_id", F.ceil(F.col("n") / share_rows).alias("shares"))
    dealt = rows.join(large, "order_id", "left").select("order_id", "product_id", F.coalesce("shares", F.lit(1)).alias("shares"))
    a = dealt.select("order_id", F.pmod(F.xxhash64("product_id"), "shares").alias("share"), F.col("product_id").alias("product_a"))
    b = dealt.select("order_id", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("product_id").alias("product_b"))
    both = a.join(b, ["order_id", "share"]).where(F.col("product_a") < F.col("product_b"))
    return both.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))


def products_bought_together(tables: Tables, min_orders: int = 1) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders, and how much more often than by chance."""
    if min_orders < 1:
        raise ValueError("min_orders must be at least 1")
    rows = baskets(tables)
    pairs = order_pairs(rows).where(F.col("orders_both") >= min_orders)
    counts = rows.groupBy("product_id").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        own = counts.select(F.col("product_id").alias("product_" + side), F.col("orders").alias("orders_" + side))
        pairs = pairs.join(own, "product_" + side)
    orders = rows.agg(F.count_distinct("order_id")).scalar().cast("double")
    lift = F.col("orders_both") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
