"""Completed sales per invoice day, plan and plan group, kept current as invoices arrive.

Distinct order counts cannot be summed across batches, so each micro-batch
is reduced to (day, plan, group, order) partials that are stored per invoice
month and batch id.  The day table of every month the batch touched is then
recomputed from the partials and swapped in by dynamic partition overwrite.
Nothing is dropped for lateness: a row loaded months late rewrites its own
month.  Replaying a batch rewrites the same partials, so a restart neither
loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import MONEY_SUM
from ..plans.plan_sales import attach_plans
from ..sources.schemas import SCHEMAS
from ..sources.tables import Tables
from ..functions import rules
from .batches import write_batch


def _merge(spark: SparkSession, tables: Tables, partial_path: str, daily_path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        done = batch.where(F.col("trans_code_id") == rules.COMPLETED_TRANS_CODE).select(
            "order_id", "invoice_date", "tot_invc_amt", "finance_payment_type_id")
        j = attach_plans(done, tables)
        part = j.groupBy(
            "invoice_date",
            F.coalesce("finance_payment_type_id", F.lit("Cash")).alias("plan_id"),
            F.coalesce("group_name", F.lit("Cash")).alias("group_name"),
            "order_id").agg(F.sum("tot_invc_amt").alias("amount"), F.count("*").alias("rows"))
        part = part.withColumn("month_end", F.last_day("invoice_date")).withColumn("batch_id", F.lit(batch_id))
        months = write_batch(part, partial_path, batch_id)
        if not months:
            return
        p = spark.read.parquet(partial_path).where(F.col("month_end").isin(*months))
        daily = p.groupBy("month_end", "invoice_date", "plan_id", "group_name").agg(
            F.sum("amount").cast(MONEY_SUM).alias("amount"),
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            F.sum("rows").cast("bigint").alias("rows"))
        (daily.hint("rebalance", "month_end").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month_end").parquet(daily_path))
    return merge


def run_completed_sales_daily_stream(spark: SparkSession, tables: Tables, source_dir: str, out_dir: str,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["invoice_headers"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    partial_path, daily_path = f"{out_dir}/partials", f"{out_dir}/daily"
    q = (reader.parquet(source_dir).writeStream.foreachBatch(_merge(spark, tables, partial_path, daily_path))
         .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(daily_path).select("invoice_date", "plan_id", "group_name", "amount", "orders", "rows")
