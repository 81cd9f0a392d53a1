"""Join helpers.

Lookup tables of the reports (plans, plan groups, categories, chart of
accounts, finance dimensions and the like) are hand-kept code lists of a few
hundred rows at most, whatever the fact volume.  `lookup` broadcasts such a
table after checking its size: it counts at most ``limit + 1`` rows (a tiny
job that stops early) and only marks the table for broadcast when it is
within the limit.  A larger table is joined without a hint, so Spark picks
the strategy from measured sizes (broadcast under
``spark.sql.autoBroadcastJoinThreshold``, re-checked by AQE at run time,
otherwise a shuffle join).  Broadcasting the code lists also keeps null fact
keys (a quarter of invoices carry no plan) from piling into one shuffle
partition.  Anything derived from fact data is joined without a hint.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup may have and still be broadcast to every executor.
LOOKUP_ROW_LIMIT = 200_000
# Rows that one task groups by whole records, which take about a kilobyte each there.
RECORD_ROWS = 100_000


def rows_within(frames: dict[str, DataFrame], limit: int = LOOKUP_ROW_LIMIT) -> dict[str, bool]:
    """For each named frame, whether it has at most ``limit`` rows.

    One job for all frames; each contributes at most ``limit + 1`` rows.
    """
    parts = [df.limit(limit + 1).groupBy().count().select(F.lit(name).alias("name"), "count")
             for name, df in frames.items()]
    if not parts:
        return {}
    counts = functools.reduce(DataFrame.unionByName, parts).collect()
    return {r["name"]: r["count"] <= limit for r in counts}


def lookup(df: DataFrame, tables, name: str) -> DataFrame:
    """Mark ``df`` for broadcast when the code list ``name`` it is drawn from is checked small.

    ``df`` is the list itself or a projection, filter or aggregate of it, so
    it has no more rows than the list; the check runs once per table.
    """
    return F.broadcast(df) if tables.is_small(name) else df


def dealt_by_order(df: DataFrame) -> DataFrame:
    """Rows partitioned by order id into as many parts as their number calls for.

    Grouping whole records keeps nearly every row in memory, so a fixed number of parts would need
    more memory per task with every row that a table gains.
    """
    return df.repartition(-(-df.count() // RECORD_ROWS) or 1, "order_id")


def key_multiplicity(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Rows per key of a lookup: joining it and multiplying replays a fan-out join without its rows."""
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(alias)).agg(
        F.count("*").alias(alias + "_n"))
