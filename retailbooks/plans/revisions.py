"""How published sales figures move after their month has ended.

Completed invoices arrive late and are restated. `sales_revisions` shows each month's total as it was
known at every later month end. Each invoice version becomes a change in the month that brought it, and
the changes are summed forward, so the table is never copied for every month end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.numeric import money
from ..sources.tables import Tables

INVOICE = ["order_id", "source_id", "invoice_date"]


def _loaded_month(col) -> F.Column:
    """The last day of the month, in UTC, of a load time."""
    return F.last_day(F.to_date(F.to_utc_timestamp(col, F.current_timezone())))


def invoice_changes(invoices: DataFrame) -> DataFrame:
    """What each month of loads changed in each month's completed invoices: month_end, known_at, late, restated, invoices.

    Of the versions that a month brings for an invoice the newest counts (then the greatest amount, then the
    least transaction code). Loads before the invoice's own month ends count as known at that end.
    """
    month = F.last_day("invoice_date")
    version = F.struct((-F.unix_micros("loaded_at")).alias("age"), (-F.col("tot_invc_amt")).alias("less"), "trans_code_id")
    newest = invoices.groupBy(*INVOICE, F.greatest(month, _loaded_month("loaded_at")).alias("known_at")).agg(
        F.min(version).alias("v"))
    done = F.coalesce(F.col("v.trans_code_id") == rules.COMPLETED_TRANS_CODE, F.lit(False))
    rows = newest.select(*INVOICE, "known_at", F.when(done, -F.col("v.less")).otherwise(0).alias("amount"),
                         done.cast("int").alias("completed"))
    # One row for each invoice and month of loads: a handful, whatever the number of repeated rows.
    before = Window.partitionBy(*INVOICE).orderBy("known_at")
    earlier, counted = F.lag("amount").over(before), F.lag("completed").over(before)
    steps = rows.select(
        month.alias("month_end"), "known_at",
        F.when(earlier.isNull(), F.col("amount")).otherwise(0).alias("late"),
        F.when(earlier.isNotNull(), F.col("amount") - earlier).otherwise(0).alias("restated"),
        (F.col("completed") - F.coalesce(counted, F.lit(0))).alias("invoices"))
    return steps.groupBy("month_end", "known_at").agg(
        F.sum("late").alias("late"), F.sum("restated").alias("restated"), F.sum("invoices").alias("invoices"))


def sales_revisions(tables: Tables) -> DataFrame:
    """Each month's completed invoices as known at every month end from its own to that of the newest load."""
    invoices = tables["invoice_headers"]
    newest = _loaded_month(invoices.agg(F.max("loaded_at")).scalar())
    changes = invoice_changes(invoices).where(F.col("month_end") <= newest)
    later = F.sequence(F.trunc("month_end", "month"), F.trunc(newest, "month"), F.expr("interval 1 month"))
    # A few rows for each pair of months: every change is put into all month ends that know it.
    spread = changes.withColumnRenamed("known_at", "since").select("*", F.explode(later).alias("m")).withColumn(
        "known_at", F.last_day("m"))
    known, now = F.col("since") <= F.col("known_at"), F.col("since") == F.col("known_at")

    def total(when, value):
        return F.sum(F.when(when, value).otherwise(0))

    return spread.groupBy("month_end", "known_at").agg(
        money(total(known, F.col("late") + F.col("restated"))).alias("amount"),
        total(known, F.col("invoices")).cast("bigint").alias("invoices"),
        money(total(now, F.col("late"))).alias("late"),
        money(total(now, F.col("restated"))).alias("restated"))
