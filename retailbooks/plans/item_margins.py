"""Gross margin of single items, and what moved it between two periods.

The margin report shares a month's ledger freight, discounts and burden out to product families.
`item_margins` carries the same shares down to every sold item, so that margin can be summed by any
dimension: each month's shares add up to the ledger again. `margin_bridge` splits the change of a
family's gross profit into volume, price, cost, new and dropped products.
"""

from __future__ import annotations

import datetime as dt
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import money
from ..functions.periods import Periods, gm_periods
from ..sinks import write_months
from ..sources.tables import Tables
from ..storage import staged
from .ledger import FREIGHT_PARTS
from .margin import month_ledger, sales_item_rollup

ITEM_COLS = ["month_end", "order_id", "order_item_id", "product_id", "category_id", "family", "repossession",
             "net_units", "net_sales", "factory_cost"]
MARGINS = ("month_end date, order_id bigint, order_item_id int, product_id bigint, category_id string, family string, "
           "repossession int, net_units decimal(38,2), net_sales decimal(38,2), factory_cost decimal(38,2), "
           "discounts double, freight double, burden double, gross_margin double")
#: Ledger amounts of a month, and the item values that they are shared out by.
SHARED_BY = {**{p: p for p in FREIGHT_PARTS}, "other_freight": "volume", "burden": "volume", "discounts": "net_sales"}


def _number(col: str) -> Column:
    return F.coalesce(F.col(col).cast("double"), F.lit(0.0))


def ledger_rates(items: DataFrame, month_gl: DataFrame) -> DataFrame:
    """One row per month: each ledger amount for one unit of what it is shared out by.

    A total of 0, or without any value, counts as 1; an amount that the ledger lacks counts as 0.
    """
    totals = items.groupBy("month_end").agg(*[F.sum(c).alias("total_" + c) for c in sorted(set(SHARED_BY.values()))])
    rows = totals.join(month_gl, "month_end", "left")

    def rate(amount: str, by: str) -> Column:
        total = F.col("total_" + by)
        return _number(amount) / F.when(total != 0, total.cast("double")).otherwise(1.0)

    return rows.select("month_end", *[rate(a, by).alias("rate_" + a) for a, by in SHARED_BY.items()])


def with_shares(items: DataFrame, month_gl: DataFrame) -> DataFrame:
    """Item rollup rows with their shares of the month's discounts, freight and burden, and their gross margin.

    The month totals come from one aggregation that combines map-side, and reach the items as one row for
    each month asked for; no month is gathered in one place.
    """
    rows = items.join(F.broadcast(ledger_rates(items, month_gl)), "month_end")

    def share(amount: str) -> Column:
        return F.col("rate_" + amount) * _number(SHARED_BY[amount])

    freight = reduce(operator.add, [share(a) for a in [*FREIGHT_PARTS, "other_freight"]])
    out = rows.select(*ITEM_COLS, share("discounts").alias("discounts"), (-freight).alias("freight"),
                      (-share("burden")).alias("burden"))
    known = F.col("net_sales").cast("double") - F.col("factory_cost").cast("double")
    return out.withColumn("gross_margin", known - F.col("discounts") - F.col("freight") - F.col("burden"))


def write_item_margins(tables: Tables, ends: list[dt.date], path: str) -> None:
    """Write the item margins of each month into ``path``, in place of those that it held for these months."""
    periods = Periods.months(ends)
    # The items are read twice, for the totals and for the shares, so their joins run once and are stored.
    with staged(sales_item_rollup(tables, periods)) as items:
        rows = with_shares(items, month_ledger(tables, periods))
        write_months(rows.hint("rebalance", "month_end"), path, "month_end", ends)


def read_item_margins(spark: SparkSession, path: str, ends: list[dt.date]) -> DataFrame:
    """The months ``ends`` of the table at ``path``, columns in the order of the rows written."""
    table = spark.read.schema(MARGINS).parquet(path)
    return table.where(F.col("month_end").isin(*[F.lit(e) for e in ends])).select(*T.StructType.fromDDL(MARGINS).names)


def margin_bridge(tables: Tables, as_of, prior_offset_months: int = 13) -> DataFrame:
    """Gross profit per family in both periods of the margin report, and the five effects between them.

    Products sold in both periods change profit by volume (at the earlier margin a unit), price and cost;
    all others are new or dropped. Both periods come from one pass over the items.
    """
    p = gm_periods(as_of, prior_offset_months)
    items = sales_item_rollup(tables, Periods([p.current, p.prior]))
    sums = []
    for i, end in enumerate([p.prior.end, p.current.end]):
        for name, col in (("u", "net_units"), ("s", "net_sales"), ("c", "net_cost")):
            own = F.sum(F.when(F.col("month_end") == F.lit(end), F.col(col)))
            sums.append(money(F.coalesce(own, F.lit(0))).alias(f"{name}{i}"))
    products = items.groupBy("family", "product_id").agg(*sums)
    u0, s0, c0, u1, s1, c1 = (F.col(c) for c in ("u0", "s0", "c0", "u1", "s1", "c1"))
    kept = (u0 > 0) & (u1 > 0)
    units0, units1 = u0.cast("double"), u1.cast("double")
    scale = units1 / F.when(kept, units0)
    effects = {
        "volume_effect": (scale - 1) * (s0 - c0).cast("double"),
        "price_effect": s1.cast("double") - scale * s0.cast("double"),
        "cost_effect": scale * c0.cast("double") - c1.cast("double"),
    }
    return products.groupBy("family").agg(
        money(F.sum(s0 - c0)).alias("py_profit"),
        *[F.coalesce(F.sum(F.when(kept, e)), F.lit(0.0)).alias(name) for name, e in effects.items()],
        money(F.coalesce(F.sum(F.when(~kept, s1 - c1)), F.lit(0))).alias("new_effect"),
        money(F.coalesce(F.sum(F.when(~kept, c0 - s0)), F.lit(0))).alias("dropped_effect"),
        money(F.sum(s1 - c1)).alias("cy_profit"))
