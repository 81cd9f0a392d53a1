"""Invoices and item costs stored in buckets by order id.

A monthly margin job needs the invoices and costs of one month's orders, but nothing in those tables says
which month an order was sold in, so from plain files their whole history is shuffled each time. Stored once
in buckets by order id, they are joined where they lie: a job only shuffles its own month of sales.

The tables live in a database of the session's catalog, in the shared warehouse folder.
"""

from __future__ import annotations

from .tables import Tables

BUCKETED = ("invoice_headers", "invoice_item_costs")


def store_by_order(tables: Tables, database: str, buckets: int | None = None) -> None:
    """Write the tables into ``database``, in place of an earlier copy there.

    ``buckets`` should equal the jobs' spark.sql.shuffle.partitions, and does by default: with another number
    the month's sales are shuffled once more.
    """
    spark = tables.spark
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in BUCKETED:
        # Rows are gathered by bucket first, so that each bucket is one file.
        (tables[name].repartition(n, "order_id").write.mode("overwrite").bucketBy(n, "order_id").sortBy("order_id")
         .saveAsTable(f"`{database}`.{name}"))


def from_buckets(tables: Tables, database: str) -> Tables:
    """The same tables, with invoices and item costs read from the buckets in ``database``."""
    return tables.with_frames(**{name: tables.spark.table(f"`{database}`.{name}") for name in BUCKETED})
