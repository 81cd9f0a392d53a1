"""Invoice headers merged continuously into a current-state table.

The stream reads invoice files as they land.  Each micro-batch is written,
deduplicated, to a version store partitioned by invoice month and batch id
(rewriting a batch id replaces it, so a replayed batch after a failure is
harmless), and the current state of the months the batch touched is rebuilt
from the version store and swapped in by dynamic partition overwrite.  The
newest load wins per invoice key whatever the arrival order, and batch
boundaries do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.sales import invoice_current_state
from ..sources.schemas import SCHEMAS
from .batches import write_batch

STATE_COLS = [f.name for f in SCHEMAS["invoice_headers"].fields]


def _merge_batch(spark: SparkSession, versions_path: str, current_path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*STATE_COLS).distinct().withColumn("month_end", F.last_day("invoice_date")) \
            .withColumn("batch_id", F.lit(batch_id))
        months = write_batch(rows, versions_path, batch_id)
        if not months:
            return
        versions = spark.read.parquet(versions_path).where(F.col("month_end").isin(*months))
        current = invoice_current_state(versions.select(*STATE_COLS)).withColumn(
            "month_end", F.last_day("invoice_date"))
        (current.hint("rebalance", "month_end").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month_end").parquet(current_path))
    return merge


def run_invoice_state_stream(spark: SparkSession, source_dir: str, out_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every invoice file available under ``source_dir`` and return the current-state table."""
    reader = spark.readStream.schema(SCHEMAS["invoice_headers"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    versions_path, current_path = f"{out_dir}/versions", f"{out_dir}/current"
    q = (stream.writeStream.foreachBatch(_merge_batch(spark, versions_path, current_path))
         .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return read_current(spark, current_path)


def read_current(spark: SparkSession, current_path: str) -> DataFrame:
    df = spark.read.parquet(current_path)
    return df.select(*STATE_COLS, F.col("versions").cast("bigint"))
