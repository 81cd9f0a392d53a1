"""Loading delivered files into month-partitioned tables.

Each load checks the files' stored schema against the declared one and
fails on any difference in column names or types, then writes every row as
delivered (no trimming or correction) with a ``month_end`` partition column.
Dynamic partition overwrite makes a rerun replace exactly the months it
loads, so loading the same files twice gives the same table, not a doubled
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SCHEMAS
from .tables import check_file_schema, read_table

BUSINESS_DATE = {"sales_detail": "trans_date", "invoice_headers": "invoice_date"}


def partitioned_schema(name: str) -> T.StructType:
    return T.StructType(SCHEMAS[name].fields + [T.StructField("month_end", T.DateType(), True)])


def ingest(spark: SparkSession, name: str, source_path: str, table_path: str) -> DataFrame:
    """Load one table's files into ``table_path`` partitioned by month; returns the table."""
    check_file_schema(spark, source_path, name)
    df = read_table(spark, source_path, name).withColumn("month_end", F.last_day(BUSINESS_DATE[name]))
    # Rows are gathered by month first, else every task writes a file for every month; large months stay split.
    (df.hint("rebalance", "month_end").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month_end").parquet(table_path))
    return read_partitioned(spark, name, table_path)


def read_partitioned(spark: SparkSession, name: str, table_path: str) -> DataFrame:
    return spark.read.schema(partitioned_schema(name)).parquet(table_path)
