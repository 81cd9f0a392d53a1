"""Report-filtered item sales per family and month, kept current as sales rows arrive.

A native Structured Streaming aggregation: the sales stream is filtered
with the report's rules, joined to the static category list and summed per
(month, family) in the state store.  The aggregate is tiny (months x
families), so each trigger writes the complete result, replacing the
table.  No watermark is set on purpose: a row loaded months late must still
update its month, and the state never grows past one row per month and
family.  The checkpoint holds source offsets and state, so a restart
neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.numeric import MONEY_SUM
from ..operators.joins import lookup
from ..sources.schemas import SCHEMAS
from ..sources.tables import Tables


def family_month_sales(sales: DataFrame, tables: Tables) -> DataFrame:
    """The aggregation itself; works on a batch or a streaming DataFrame."""
    sd = sales.where(rules.report_sales_filter(sales)).select(
        "trans_date", "category_id", "net_sales", "net_cost", "net_units")
    cat = tables["categories"].select(F.col("category_id").alias("c_category_id"), "family")
    j = sd.join(lookup(cat, tables, "categories"), sd["category_id"] == cat["c_category_id"], "left")
    return j.groupBy(F.last_day("trans_date").alias("month_end"), "family").agg(
        F.sum("net_sales").cast(MONEY_SUM).alias("net_sales"),
        F.sum("net_cost").cast(MONEY_SUM).alias("net_cost"),
        F.sum("net_units").cast(MONEY_SUM).alias("net_units"),
        F.count("*").cast("bigint").alias("rows"))


def run_family_month_sales_stream(spark: SparkSession, tables: Tables, source_dir: str, out_dir: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["sales_detail"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    agg = family_month_sales(reader.parquet(source_dir), tables)
    table_path = f"{out_dir}/table"

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    q = (agg.writeStream.outputMode("complete").foreachBatch(replace)
         .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(table_path)
