"""Micro-batches kept as tables, so that a replayed batch replaces itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, path: str, batch_id: int) -> list[dt.date]:
    """Write the rows of a batch by month_end and batch_id, gathered by month; returns the months they belong to.

    The months are noted while the rows are written, so the batch is computed once.
    """
    months = Observation()
    seen = rows.observe(months, F.collect_set("month_end").alias("found")).hint("rebalance", "month_end")
    (seen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month_end", "batch_id").parquet(path))
    return sorted(months.get["found"])
