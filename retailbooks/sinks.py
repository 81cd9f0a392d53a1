"""Writing reports as month-partitioned tables.

* `write_months` overwrites exactly the months it is told (dynamic partition
  overwrite), so rerunning a month replaces only it; a month that the report
  now has no rows for becomes an empty partition.
* `write_history` builds a multi-month report in chunks of consecutive
  months, each chunk one pass over the facts and one atomic job commit. With
  ``resume`` it skips months already written: a run stopped part-way resumes
  at the first missing month.  Months whose report is empty write nothing and are simply
  recomputed on the next run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .functions.periods import month_ends_between
from .storage import stored_table


def write_months(df: DataFrame, path: str, month_col: str, months: list[dt.date]) -> None:
    found = Observation()
    rows = [F.count(F.when(F.col(month_col) == F.lit(m), 1)).alias(str(m)) for m in months]
    (df.observe(found, *rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(month_col).parquet(path))
    for m in months:
        if not found.get.get(str(m)):
            df.drop(month_col).limit(0).write.mode("overwrite").parquet(f"{path}/{month_col}={m}")


def written_months(spark: SparkSession, path: str, month_col: str) -> set[dt.date]:
    """Months already present in a month-partitioned table (one value per month)."""
    table = stored_table(spark, path)
    return {r[0] for r in table.select(month_col).distinct().collect()} if table else set()


def write_history(spark: SparkSession, build: Callable[[dt.date, dt.date], DataFrame], path: str,
                  month_col: str, first, last, chunk_months: int = 12, resume: bool = True) -> list[dt.date]:
    """Write ``build(first_end, last_end)`` for every month, or with ``resume`` every missing one; returns those."""
    done = written_months(spark, path, month_col) if resume else set()
    todo = [m for m in month_ends_between(first, last) if m not in done]
    computed = []
    while todo:
        # A chunk is a run of consecutive missing months, at most chunk_months long.
        run = [todo[0]]
        for m in todo[1:]:
            if len(run) == chunk_months or m != _next_month_end(run[-1]):
                break
            run.append(m)
        write_months(build(run[0], run[-1]).where(F.col(month_col).isin(*[F.lit(m) for m in run])),
                     path, month_col, run)
        computed.extend(run)
        todo = todo[len(run):]
    return computed


def _next_month_end(m: dt.date) -> dt.date:
    from .functions.periods import month_end
    return month_end(m, 1)
