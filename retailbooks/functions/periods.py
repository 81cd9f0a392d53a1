"""Report windows.

Both reports work on calendar windows computed from one run date:

* completed sales by plan: the current window runs from the first day of the
  month of ``end`` to ``end`` itself (``end`` may be mid-month); the prior
  window is the whole calendar month twelve months earlier.
* gross margin by family: the current period is the last closed month before
  ``as_of``; the prior period is the month ``prior_offset_months`` (13 by
  default, as the published report does) before that.

Windows are plain Python dates, so Spark folds them into literal filters that
reach the parquet scan.

`Periods` describes one or more non-overlapping windows and tags each row
with the end date of the window it falls in.  Month-aligned windows are tagged
by ``last_day(date)``; any other windows by a short ``CASE`` chain, bounded by
the number of windows asked for.  Every multi-month job therefore runs as one
pass over the facts instead of one job per month.
"""

from __future__ import annotations

import calendar
import datetime as dt
import operator
from functools import reduce
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_end(d: dt.date, months: int = 0) -> dt.date:
    """Last day of the month ``months`` after the month of ``d`` (negative goes back)."""
    index = d.year * 12 + (d.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    return dt.date(year, month, calendar.monthrange(year, month)[1])


def month_start(d: dt.date, months: int = 0) -> dt.date:
    """First day of the month ``months`` after the month of ``d``."""
    return month_end(d, months).replace(day=1)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Window:
    start: dt.date
    end: dt.date

    def contains(self, col: Column) -> Column:
        return col.between(F.lit(self.start), F.lit(self.end))

    @property
    def whole_month(self) -> bool:
        return self.start.day == 1 and self.end == month_end(self.start)


@dataclass(frozen=True)
class PlanWindows:
    current: Window
    prior: Window

    @property
    def span(self) -> Window:
        return Window(self.prior.start, self.current.end)


def plan_windows(end) -> PlanWindows:
    """Current and prior windows of the completed-sales report for run date ``end``."""
    end = as_date(end)
    current = Window(month_start(end), end)
    prior = Window(month_start(end, -12), month_end(end, -12))
    return PlanWindows(current, prior)


@dataclass(frozen=True)
class MarginPeriods:
    current: Window
    prior: Window


def gm_periods(as_of, prior_offset_months: int = 13) -> MarginPeriods:
    """CY and PY months of the gross-margin report for run date ``as_of``.

    CY is the last closed month (the month before ``as_of``'s month); PY is
    the month ``prior_offset_months`` before CY.
    """
    as_of = as_date(as_of)
    cy_end = month_end(as_of, -1)
    py_end = month_end(cy_end, -prior_offset_months)
    return MarginPeriods(Window(month_start(cy_end), cy_end), Window(month_start(py_end), py_end))


def month_ends_between(first, last) -> list[dt.date]:
    """Every calendar month end e with first <= e <= last."""
    first, last = as_date(first), as_date(last)
    out, e = [], month_end(first)
    while e <= last:
        if e >= first:
            out.append(e)
        e = month_end(e, 1)
    return out


class Periods:
    """A set of non-overlapping date windows; rows are tagged with their window's end."""

    def __init__(self, windows):
        ws = sorted({Window(as_date(w.start), as_date(w.end)) for w in windows}, key=lambda w: w.start)
        if not ws:
            raise ValueError("at least one window is needed")
        for a, b in zip(ws, ws[1:]):
            if b.start <= a.end:
                raise ValueError(f"windows overlap: {a} and {b}")
        self.windows = ws

    @classmethod
    def single(cls, from_date, to_date) -> "Periods":
        return cls([Window(as_date(from_date), as_date(to_date))])

    @classmethod
    def months(cls, ends) -> "Periods":
        return cls([Window(month_start(e), month_end(e)) for e in ends])

    @property
    def ends(self) -> list[dt.date]:
        return [w.end for w in self.windows]

    @property
    def first(self) -> dt.date:
        return self.windows[0].start

    @property
    def last(self) -> dt.date:
        return self.windows[-1].end

    def runs(self) -> list[Window]:
        """The windows, with those that follow each other without a gap joined."""
        out = [self.windows[0]]
        for w in self.windows[1:]:
            if w.start == out[-1].end + dt.timedelta(days=1):
                out[-1] = Window(out[-1].start, w.end)
            else:
                out.append(w)
        return out

    def restrict(self, df, date_col: str, tag: str = "month_end"):
        """Keep rows of ``df`` inside a window and add the window end as column ``tag``.

        Each run of adjacent windows is a literal ``BETWEEN``, so that the scan reads
        the dates of no other months.
        """
        d = F.col(date_col)
        inside = [d.between(F.lit(w.start), F.lit(w.end)) for w in self.runs()]
        df = df.where(reduce(operator.or_, inside))
        return df.withColumn(tag, self.tag(d)).where(F.col(tag).isNotNull())

    def tag(self, d: Column) -> Column:
        if len(self.windows) == 1:
            w = self.windows[0]
            return F.when(w.contains(d), F.lit(w.end))
        if all(w.whole_month for w in self.windows):
            ends = [F.lit(e) for e in self.ends]
            return F.when(F.last_day(d).isin(*ends), F.last_day(d))
        expr = None
        for w in self.windows:
            expr = F.when(w.contains(d), F.lit(w.end)) if expr is None else expr.when(w.contains(d), F.lit(w.end))
        return expr
