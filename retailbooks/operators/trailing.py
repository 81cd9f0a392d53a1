"""Monthly values on a gap-free month grid, and trailing sums over it.

A series has one row per month, so it stays short whatever the volume of the
facts behind it.  Each series is gathered into one row, filled up to the same
span of months, and summed by a window over its own months.  The facts are read
and summed to months once; the span comes from the same shuffled sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def on_month_grid(monthly: DataFrame, keys, month_col: str, values, month_end: bool) -> DataFrame:
    """Every key with every month from the first to the last of ``monthly``, and its values or nulls.

    ``monthly`` has at most one row per (keys, month).  Rows without a month give
    their key a series and nothing else; a null key is a series of its own.
    """
    month = F.trunc(month_col, "month")
    entry = F.when(month.isNotNull(), F.struct(month, F.struct(*values)))
    # The values are counted only so that this reads the same columns as the series, whose shuffle Spark then reuses.
    span = F.struct(F.min(month).alias("first"), F.max(month).alias("last"), *(F.count(v) for v in values)).alias("span")
    held = F.map_from_entries(F.collect_list(entry)).alias("held")
    if keys:
        series = monthly.groupBy(*keys).agg(held).select(*keys, "held", monthly.agg(span).scalar().alias("span"))
    else:
        series = monthly.agg(held, span)
    months = F.sequence("span.first", "span.last", F.expr("interval 1 month"))
    grid = series.select(*keys, "held", F.explode(months).alias("at"))
    shown = F.last_day("at") if month_end else F.col("at")
    found = grid.select(*keys, shown.alias(month_col), F.try_element_at("held", F.col("at")).alias("found"))
    return found.select(*keys, month_col, *(F.col("found")[v].alias(v) for v in values))


def trailing_sum_on_grid(monthly: DataFrame, keys, month_col: str, value: str, months: int = 12,
                         month_end: bool = True) -> DataFrame:
    """Monthly values on a gap-free grid with their trailing ``months``-month sums.

    ``monthly`` has one row per (keys, month).  Output columns: keys, month,
    ``value`` (0 where the grid month has no row), ``t12m`` and
    ``months_in_window`` (grid months inside the window, fewer at the start).
    """
    grid = on_month_grid(monthly, keys, month_col, [value], month_end)
    grid = grid.withColumn(value, F.coalesce(value, F.lit(0)))
    window = Window.partitionBy(*keys).orderBy(month_col).rowsBetween(1 - months, Window.currentRow)
    return grid.select("*", F.sum(value).over(window).alias("t12m"), F.count("*").over(window).alias("months_in_window"))
