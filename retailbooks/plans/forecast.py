"""Expected net sales per product family.

A family's forecast is its yearly level times the season of the month. The level is fitted on the
family's own last two years, the earlier one moved to today's size by the growth of all sales. The season,
each calendar month's share of a year, is fitted on all families together: single ones sell too little in
a month to tell their season from chance. Held-back months show smaller errors than repeating the month
of a year before, at every size of data tried.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import month_end, month_start
from ..sources.tables import Tables
from .sales import with_family

YEAR = 12


def family_sales_forecast(tables: Tables, first_month: dt.date, last_month: dt.date, horizon: int = 3) -> DataFrame:
    """Expected net sales of each family sold in the year up to ``last_month``, for the ``horizon`` months after it.

    ``first_month`` is the earliest month of the data. With less than two years of data the last year alone
    counts, and with less than one the average month. Later rows are never read. Amounts are summed exactly
    before anything is divided, so the order of the rows makes no difference.
    """
    if not 1 <= horizon <= YEAR:
        raise ValueError("horizon must be 1 to 12 months")
    seen = (last_month.year - first_month.year) * 12 + last_month.month - first_month.month + 1
    years = 2 if seen >= 2 * YEAR else 1
    start, recent = month_start(last_month, 1 - years * YEAR), F.col("month") >= F.lit(month_start(last_month, 1 - YEAR))
    rows = tables["sales_detail"].where(F.col("trans_date").between(F.lit(start), F.lit(month_end(last_month))))
    monthly = with_family(rows.select("trans_date", "category_id", "net_sales"), tables).groupBy(
        "family", F.trunc("trans_date", "month").alias("month")).agg(F.coalesce(F.sum("net_sales"), F.lit(0)).alias("net_sales"))
    year_sums = [F.sum(F.when(recent, F.col("net_sales"))).alias("last"), F.coalesce(F.sum(F.when(~recent, F.col("net_sales"))), F.lit(0)).alias("before")]

    # Twelve rows: what a calendar month sold in all years looked at, beside the totals of each year.
    seasons = monthly.groupBy(F.month("month").alias("calendar_month")).agg(F.sum("net_sales").alias("sold"), *year_sums)
    year = Window.partitionBy(F.lit(0))
    total, last, before = (F.sum(c).over(year).cast("double") for c in ("sold", "last", "before"))
    seasons = seasons.select(
        "calendar_month",
        F.when(total > 0, F.col("sold").cast("double") / total).otherwise(1 / YEAR).alias("season"),
        F.when((last > 0) & (before > 0), last / before).otherwise(1.0).alias("growth"))

    families = monthly.groupBy("family").agg(*year_sums).where(F.col("last").isNotNull())
    months = F.array(*[F.lit(month_start(last_month, 1 + h)) for h in range(horizon)])
    grid = families.select("*", F.explode(months).alias("month"))
    both = grid.join(F.broadcast(seasons), F.month("month") == F.col("calendar_month"), "left")
    level = F.col("last").cast("double")
    if years == 2:
        level = (level + F.col("growth") * F.col("before").cast("double")) / 2
    forecast = level / seen if seen < YEAR else level * F.coalesce("season", F.lit(1 / YEAR))
    return both.select("family", "month", forecast.alias("forecast"))
