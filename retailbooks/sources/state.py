"""Current-state tables kept by merging loads, rerun-safe.

Both tables are partitioned by the business month of their rows.  A merge
reads the stored rows of the months the new load touches, combines them with
the load, cuts the lineage with `DataFrame.checkpoint` (in the shared
checkpoint folder) and overwrites exactly those months.  Merging the same
load twice leaves the table unchanged.

* Invoice versions: every distinct invoice row ever loaded.  The current
  state picks per invoice key the newest load (`plans.sales.invoice_current_state`).
* Item sales loads: per distinct sales record and load time, the number of
  copies delivered in that load.  Merging takes the larger count for a
  (record, load time) already stored, so a replayed load adds nothing and a
  newer load of a record adds its copies.  The current state is the newest
  load time and the total copies per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import dealt_by_order
from ..storage import stored_table
from .schemas import SCHEMAS

INVOICE_COLS = [f.name for f in SCHEMAS["invoice_headers"].fields]
SALES_COLS = [f.name for f in SCHEMAS["sales_detail"].fields]
SALES_RECORD = [c for c in SALES_COLS if c != "loaded_at"]


def _overwrite_months(df: DataFrame, path: str) -> None:
    # Rows are gathered by month first, else every task writes a file for every month; large months stay split.
    (df.hint("rebalance", "month_end").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month_end").parquet(path))


def _touched_months(rows: DataFrame, date: str):
    # The calendar months a load touches: a short list, one value per month, from one column of the raw rows.
    return [r[0] for r in rows.select(F.last_day(date)).distinct().collect()]


def merge_invoice_versions(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    new = dealt_by_order(rows.select(*INVOICE_COLS)).distinct().withColumn(
        "month_end", F.last_day("invoice_date"))
    months = _touched_months(rows, "invoice_date")
    if months:
        old = stored_table(spark, path)
        if old is None:
            _overwrite_months(new, path)
        else:
            merged = new.unionByName(old.where(F.col("month_end").isin(*months)).select(*INVOICE_COLS, "month_end")).distinct()
            # The stored months are read and rewritten: materialise first.
            _overwrite_months(merged.checkpoint(), path)
    return spark.read.parquet(path).select(*INVOICE_COLS)


def merge_sales_loads(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    new = dealt_by_order(rows).groupBy(*SALES_COLS).agg(F.count("*").alias("n")).withColumn(
        "month_end", F.last_day("trans_date"))
    months = _touched_months(rows, "trans_date")
    if months:
        old = stored_table(spark, path)
        if old is None:
            _overwrite_months(new, path)
        else:
            both = new.unionByName(old.where(F.col("month_end").isin(*months)).select(*SALES_COLS, "n", "month_end"))
            merged = both.groupBy(*SALES_COLS, "month_end").agg(F.max("n").alias("n"))
            # The stored months are read and rewritten: materialise first.
            _overwrite_months(merged.checkpoint(), path)
    return spark.read.parquet(path)


def sales_current_state(loads: DataFrame) -> DataFrame:
    """One row per sales record: newest load time and total copies over all loads."""
    return dealt_by_order(loads).groupBy(*SALES_RECORD).agg(
        F.max("loaded_at").alias("loaded_at"), F.sum("n").cast("bigint").alias("copies")
    ).select(*SALES_COLS, "copies")
