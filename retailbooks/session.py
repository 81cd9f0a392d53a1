"""Session settings the jobs are tuned for.

* Adaptive execution re-plans at run time: it coalesces small shuffle
  partitions, turns joins whose measured side is small into broadcasts, and
  splits skewed partitions (one product holds about a tenth of item sales).
* ``requireAllClusterKeysForCoPartition = false`` lets joins keyed on
  (order_id, x) reuse a partitioning by order_id alone.  The margin pipeline
  partitions item sales, invoices, item costs and product info by order id
  once, and every later join and the item-grain aggregation run without
  another shuffle.  Results are the same either way; only shuffle volume
  changes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    return builder
