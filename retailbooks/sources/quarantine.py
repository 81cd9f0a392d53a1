"""Item-level sales split into a clean table and a quarantine table before reports are built.

One pass over the rows finds their faults and writes both tables, side by side in one folder: they are
the two partitions of a single write, so they always hold exactly the input together, and a rerun
replaces both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import lookup, rows_within
from .schemas import SCHEMAS
from .tables import Tables

SALES = SCHEMAS["sales_detail"]
CLEAN, QUARANTINE = "clean", "quarantine"


def _unequal(a: Column, b: Column) -> Column:
    """Whether two values differ or one of them is missing."""
    return ~F.coalesce(a == b, F.lit(False))


def with_faults(tables: Tables) -> DataFrame:
    """Every item sales row, as often as it occurs, with the names of its faults joined by commas, or null.

    amounts, profit: the row's amounts contradict each other; category, product, invoice: what it refers to
    isn't there.
    """
    sd = tables["sales_detail"]
    c = F.col
    categories = tables["categories"].select(c("category_id").alias("known_category")).distinct()
    rows = sd.join(lookup(categories, tables, "categories"), c("category_id") == c("known_category"), "left")
    # Each product is looked up once; the sales rows then meet only the few that are unknown, never the hot one.
    unknown = sd.select("product_id").distinct().join(tables["products"].select("product_id"), "product_id", "left_anti")
    unknown = unknown.select(c("product_id").alias("unknown_product"))
    # They are counted first: Spark would shuffle the sales rows for this join before it knows how few they are.
    if rows_within({"products": unknown})["products"]:
        unknown = F.broadcast(unknown)
    rows = rows.join(unknown, c("product_id") == c("unknown_product"), "left")
    invoices = tables["invoice_headers"].select(c("order_id").alias("known_order"), c("source_id").alias("known_source")).distinct()
    rows = rows.join(invoices, (c("order_id") == c("known_order")) & (c("source_id") == c("known_source")), "left")
    faults = {
        "amounts": _unequal(c("net_sales"), c("sls_price") - c("rtn_price") - c("net_discnt")),
        "profit": _unequal(c("gross_profit"), c("net_sales") - c("net_cost")),
        "category": c("known_category").isNull(),
        "product": c("product_id").isNull() | c("unknown_product").isNotNull(),
        "invoice": c("known_order").isNull(),
    }
    named = F.concat_ws(",", *[F.when(wrong, name) for name, wrong in faults.items()])
    return rows.select(*[c(f.name) for f in SALES], F.nullif(named, F.lit("")).alias("faults"))


def split_sales(tables: Tables, path: str) -> None:
    """Write the clean rows and those with faults into ``path``, in place of what an earlier run left there."""
    part = F.when(F.col("faults").isNull(), CLEAN).otherwise(QUARANTINE)
    (with_faults(tables).withColumn("part", part).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("part").parquet(path))


def _part(spark: SparkSession, path: str, part: str) -> DataFrame:
    schema = T.StructType([*SALES.fields, T.StructField("faults", T.StringType()), T.StructField("part", T.StringType())])
    return spark.read.schema(schema).parquet(path).where(F.col("part") == part).drop("part")


def quarantined_sales(spark: SparkSession, path: str) -> DataFrame:
    """The rows that `split_sales` set aside, with their faults."""
    return _part(spark, path, QUARANTINE)


def clean_sales(spark: SparkSession, path: str) -> DataFrame:
    """The rows that `split_sales` found no fault in, as they were read."""
    return _part(spark, path, CLEAN).drop("faults")
