"""Gross margin by the way orders were paid for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import money
from ..operators.joins import lookup
from ..sources.tables import Tables
from .plan_sales import completed_invoices


def order_plans(tables: Tables) -> DataFrame:
    """One row per order with a completed invoice: the plan id of its latest one.

    Invoices of the same day and load time give the smallest id, and null only if none has an id. One aggregation
    by order id finds it, so tables in buckets by order id need no shuffle.
    """
    latest_first = F.struct(
        (-F.unix_date("invoice_date")).alias("day"), (-F.unix_micros("loaded_at")).alias("load"),
        F.col("finance_payment_type_id").isNull().alias("without"), F.col("finance_payment_type_id").alias("plan"))
    return completed_invoices(tables).groupBy(F.col("order_id").alias("o_order_id")).agg(F.min(latest_first).getField("plan").alias("order_plan"))


def plan_margins(tables: Tables, items: DataFrame) -> DataFrame:
    """Item margins summed per month and plan group: 'Cash' without a known plan, null without a completed invoice.

    ``items``: rows of the item margins. Each counts once, whatever the number of its order's invoices or of the
    groups that its plan is listed under. The margin rate leaves out items whose costs are unknown.
    """
    plans, groups = tables["finance_plans"].select("plan_id", "group_id"), tables["plan_groups"].select("group_id", "group_name")
    names = plans.join(lookup(groups, tables, "plan_groups"), "group_id").groupBy("plan_id").agg(F.min("group_name").alias("name"))
    rows = items.join(order_plans(tables), F.col("order_id") == F.col("o_order_id"), "left")
    rows = rows.join(lookup(names, tables, "finance_plans"), F.col("order_plan") == F.col("plan_id"), "left")
    group = F.when(F.col("o_order_id").isNotNull(), F.coalesce("name", F.lit("Cash")))
    costed = F.sum(F.when(F.col("gross_margin").isNotNull(), F.col("net_sales")))
    sums = rows.groupBy("month_end", group.alias("group_name")).agg(
        F.count("*").alias("items"), money(F.sum("net_sales")).alias("net_sales"), F.sum("gross_margin").alias("gross_margin"),
        money(costed).alias("costed_net_sales"))
    rate = F.when(F.col("costed_net_sales") != 0, F.col("gross_margin") / F.col("costed_net_sales").cast("double"))
    return sums.withColumn("margin_rate", rate)
