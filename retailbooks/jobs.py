"""Runnable jobs: one function per report or view, taking (spark, tables_dir, ...).

``tables_dir`` is a folder holding one ``<table>.parquet`` per source table.
Run-date parameters default to the latest month present in the data:

* ``end`` (plan report): the last day of the latest invoice month;
* ``as_of`` (margin report): the first day after the latest sales month, so
  CY is that month and PY thirteen months earlier;
* ``from_date``/``to_date``: the latest sales month;
* history ranges: every month of the data.

Each function returns a lazy DataFrame; the ``write_*`` functions and ``main``
entry point write results.  Jobs that own state (ingest, streams) write
under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from . import sinks
from .functions.periods import Periods, as_date, gm_periods, month_end, month_ends_between, month_start
from .plans import baskets, comparable_stores, forecast, ledger, margin, plan_sales, returns, revisions, sales
from .plans import item_margins as items
from .plans import plan_margins as by_plan
from .sources import by_order as by_order_id
from .sources import ingest, quarantine, state
from .sources.tables import Tables
from .session import configure
from .storage import job_path, source_key
from .streaming import daily_sales, family_sales, invoice_state


def _tables(spark, tables_dir, by_order=None) -> Tables:
    """The tables in a folder; with ``by_order``, invoices and item costs from that database (see `store_by_order`)."""
    t = Tables(spark, tables_dir)
    return by_order_id.from_buckets(t, by_order) if by_order else t


def _latest_month_end(t: Tables, table: str, col: str) -> dt.date:
    # One scalar per run: the newest business month in the data.
    return month_end(t[table].agg(F.max(col)).first()[0])


def _range(t: Tables, table: str, col: str, first, last) -> tuple[dt.date, dt.date]:
    """The bounds given; one that is missing is the first or last month end of the data."""
    if first and last:
        return as_date(first), as_date(last)
    low, high = t[table].agg(F.min(col), F.max(col)).first()
    return as_date(first) if first else month_end(low), as_date(last) if last else month_end(high)


def _end(t, end):
    return as_date(end) if end else _latest_month_end(t, "invoice_headers", "invoice_date")


def _month_ends(t, first, last) -> list[dt.date]:
    ends = month_ends_between(*_month_range(t, first, last))
    if not ends:
        raise ValueError("no month end in range")
    return ends


def _as_of(t, as_of):
    return as_date(as_of) if as_of else _latest_month_end(t, "sales_detail", "trans_date") + dt.timedelta(days=1)


def _window(t, from_date, to_date):
    last = as_date(to_date) if to_date else _latest_month_end(t, "sales_detail", "trans_date")
    return as_date(from_date) if from_date else month_start(last), last


def _month_range(t, first, last):
    return _range(t, "sales_detail", "trans_date", first, last)


def _plan_range(t, first, last):
    return _range(t, "invoice_headers", "invoice_date", first, last)


# ---------------------------------------------------------------- completed sales by plan

def plan_sales_by_plan(spark, tables_dir, end=None):
    t = _tables(spark, tables_dir)
    return plan_sales.plan_sales_by_plan(t, _end(t, end))


def plan_daily_sales(spark, tables_dir, end=None):
    t = _tables(spark, tables_dir)
    return plan_sales.plan_daily_sales(t, _end(t, end))


def plan_dim_chain(spark, tables_dir):
    return plan_sales.plan_dim_chain(_tables(spark, tables_dir))


def plan_rename_rollup(spark, tables_dir, end=None):
    t = _tables(spark, tables_dir)
    return plan_sales.rename_rollup(plan_sales.plan_daily_sales(t, _end(t, end)))


def plan_revolving_bucket(spark, tables_dir, end=None):
    t = _tables(spark, tables_dir)
    return plan_sales.revolving_bucket(plan_sales.plan_daily_sales(t, _end(t, end)))


def plan_eni_rollup(spark, tables_dir, end=None):
    t = _tables(spark, tables_dir)
    return plan_sales.eni_rollup(plan_sales.plan_daily_sales(t, _end(t, end)))


def plan_three_rollups(spark, tables_dir, end=None):
    t = _tables(spark, tables_dir)
    return plan_sales.three_rollups(plan_sales.plan_daily_sales(t, _end(t, end)))


def plan_grand_totals(spark, tables_dir, end=None):
    t = _tables(spark, tables_dir)
    return plan_sales.grand_totals(plan_sales.three_rollups(plan_sales.plan_daily_sales(t, _end(t, end))))


def plan_additive_counts(spark, tables_dir, end=None):
    t = _tables(spark, tables_dir)
    return plan_sales.plan_additive_counts(t, _end(t, end))


def plan_sales_history(spark, tables_dir, first_end=None, last_end=None):
    t = _tables(spark, tables_dir)
    return plan_sales.plan_sales_history(t, *_plan_range(t, first_end, last_end))


def plan_sales_by_plan_collated(spark, tables_dir, end=None):
    t = _tables(spark, tables_dir)
    return plan_sales.plan_sales_by_plan_collated(t, _end(t, end))


def plan_month_order_counts(spark, tables_dir):
    return plan_sales.plan_month_order_counts(_tables(spark, tables_dir))


def plan_month_orders_approx(spark, tables_dir):
    return plan_sales.plan_month_orders_approx(_tables(spark, tables_dir))


def plan_group_month_share(spark, tables_dir):
    return plan_sales.plan_group_month_share(_tables(spark, tables_dir))


def plan_mtd_running(spark, tables_dir):
    return plan_sales.plan_mtd_running(_tables(spark, tables_dir))


def plan_store_month_sales(spark, tables_dir):
    return plan_sales.plan_store_month_sales(_tables(spark, tables_dir))


def plan_unmapped_ids(spark, tables_dir):
    return plan_sales.plan_unmapped_ids(_tables(spark, tables_dir))


def plan_id_collation_gaps(spark, tables_dir):
    return plan_sales.plan_id_collation_gaps(_tables(spark, tables_dir))


def trailing_12m_plan_sales(spark, tables_dir):
    return plan_sales.trailing_12m_plan_sales(_tables(spark, tables_dir))


# ---------------------------------------------------------------- ledger

def _gl_accounts(spark, tables_dir, from_date, to_date):
    t = _tables(spark, tables_dir)
    f, e = _window(t, from_date, to_date)
    return ledger.gl_month_accounts(t, Periods.single(f, e))


def gl_month_accounts(spark, tables_dir, from_date=None, to_date=None):
    return _gl_accounts(spark, tables_dir, from_date, to_date).drop("month_end")


def gl_discounts(spark, tables_dir, from_date=None, to_date=None):
    return ledger.gl_discounts(_gl_accounts(spark, tables_dir, from_date, to_date)).drop("month_end")


def gl_freight_pivot(spark, tables_dir, from_date=None, to_date=None):
    return ledger.gl_freight_pivot(_gl_accounts(spark, tables_dir, from_date, to_date)).drop("month_end")


def gl_offcycle_periods(spark, tables_dir, from_date=None, to_date=None):
    return ledger.gl_offcycle_periods(_gl_accounts(spark, tables_dir, from_date, to_date)).drop("month_end")


def gl_unknown_accounts(spark, tables_dir, from_date=None, to_date=None):
    t = _tables(spark, tables_dir)
    f, e = _window(t, from_date, to_date)
    return ledger.gl_unknown_accounts(t, Periods.single(f, e)).drop("month_end")


def gl_account_type_totals(spark, tables_dir):
    return ledger.gl_account_type_totals(_tables(spark, tables_dir))


# ---------------------------------------------------------------- gross margin

def _periods(spark, tables_dir, from_date, to_date):
    t = _tables(spark, tables_dir)
    return t, Periods.single(*_window(t, from_date, to_date))


def sales_detail_preagg(spark, tables_dir, from_date=None, to_date=None):
    t, p = _periods(spark, tables_dir, from_date, to_date)
    return margin.sales_detail_preagg(t, p).drop("month_end")


def sales_invoice_join(spark, tables_dir, from_date=None, to_date=None):
    t, p = _periods(spark, tables_dir, from_date, to_date)
    return margin.sales_invoice_join(t, p).select(
        "category_id", "order_id", "order_item_id", "source_id", "product_id", "group_id", "net_units",
        "net_sales", "net_cost", "repossession")


def direct_ship_freight(spark, tables_dir, from_date=None, to_date=None):
    t, p = _periods(spark, tables_dir, from_date, to_date)
    return margin.direct_ship_freight(t, p).drop("month_end")


def sales_item_rollup(spark, tables_dir, from_date=None, to_date=None):
    t, p = _periods(spark, tables_dir, from_date, to_date)
    return margin.sales_item_rollup(t, p)


def sales_family_rollup(spark, tables_dir, from_date=None, to_date=None):
    t, p = _periods(spark, tables_dir, from_date, to_date)
    return margin.sales_family_rollup(margin.sales_item_rollup(t, p))


def live_families(spark, tables_dir):
    return margin.live_families(_tables(spark, tables_dir))


def gm_freight_allocation(spark, tables_dir, from_date=None, to_date=None, zero_if_null=True):
    t = _tables(spark, tables_dir)
    return margin.gm_freight_allocation(t, *_window(t, from_date, to_date), zero_if_null)


def gm_family_pnl(spark, tables_dir, from_date=None, to_date=None, zero_if_null=True):
    t = _tables(spark, tables_dir)
    return margin.gm_family_pnl(t, *_window(t, from_date, to_date), zero_if_null)


def gm_by_family(spark, tables_dir, as_of=None, by_order=None):
    t = _tables(spark, tables_dir, by_order)
    return margin.gm_by_family(t, _as_of(t, as_of))


def gm_by_family_history(spark, tables_dir, first_month_end=None, last_month_end=None):
    t = _tables(spark, tables_dir)
    return margin.gm_by_family_history(t, *_month_range(t, first_month_end, last_month_end))


def gm_family_trend(spark, tables_dir, first_month_end=None, last_month_end=None):
    t = _tables(spark, tables_dir)
    return margin.gm_family_trend(t, *_month_range(t, first_month_end, last_month_end))


def gm_py_only_families(spark, tables_dir, as_of=None):
    t = _tables(spark, tables_dir)
    return margin.gm_py_only_families(t, _as_of(t, as_of))


def item_margins(spark, tables_dir, first_month_end=None, last_month_end=None, table_path=None, by_order=None):
    """Write the margin of every sold item into a table by month, and return the months asked for."""
    t = _tables(spark, tables_dir, by_order)
    ends = _month_ends(t, first_month_end, last_month_end)
    path = table_path or job_path(spark, "tables", source_key(tables_dir), "item_margins")
    items.write_item_margins(t, ends, path)
    return items.read_item_margins(spark, path, ends)


def plan_margins(spark, tables_dir, first_month_end=None, last_month_end=None, table_path=None, by_order=None):
    """Write the item margins of the months asked for, and sum them by the plan group that each order was paid with."""
    rows = item_margins(spark, tables_dir, first_month_end, last_month_end, table_path, by_order)
    return by_plan.plan_margins(_tables(spark, tables_dir, by_order), rows)


def margin_bridge(spark, tables_dir, as_of=None):
    t = _tables(spark, tables_dir)
    return items.margin_bridge(t, _as_of(t, as_of))


def family_sales_mix(spark, tables_dir, from_date=None, to_date=None):
    t = _tables(spark, tables_dir)
    return margin.family_sales_mix(t, *_window(t, from_date, to_date))


def gm_month_totals(spark, tables_dir, first_month_end=None, last_month_end=None):
    t = _tables(spark, tables_dir)
    return margin.gm_month_totals(t, *_month_range(t, first_month_end, last_month_end))


def freight_allocation_balance(spark, tables_dir, first_month_end=None, last_month_end=None):
    t = _tables(spark, tables_dir)
    return margin.freight_allocation_balance(t, *_month_range(t, first_month_end, last_month_end))


def freight_reconciliation(spark, tables_dir, first_month_end=None, last_month_end=None):
    t = _tables(spark, tables_dir)
    return margin.freight_reconciliation(t, *_month_range(t, first_month_end, last_month_end))


def gm_cost_gaps(spark, tables_dir, from_date=None, to_date=None):
    t = _tables(spark, tables_dir)
    return margin.gm_cost_gaps(t, *_window(t, from_date, to_date))


def gm_dropped_sales(spark, tables_dir, from_date=None, to_date=None):
    t = _tables(spark, tables_dir)
    return margin.gm_dropped_sales(t, *_window(t, from_date, to_date))


def gm_misc_multiplier(spark, tables_dir, from_date=None, to_date=None):
    t = _tables(spark, tables_dir)
    return margin.gm_misc_multiplier(t, *_window(t, from_date, to_date))


def product_volume_gaps(spark, tables_dir, from_date=None, to_date=None):
    t = _tables(spark, tables_dir)
    return margin.product_volume_gaps(t, *_window(t, from_date, to_date))


# ---------------------------------------------------------------- sales and invoice views

def _view(fn):
    def job(spark, tables_dir):
        return fn(_tables(spark, tables_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


sales_detail_repeats = _view(sales.sales_detail_repeats)
store_month_sales = _view(sales.store_month_sales)
product_month_volume = _view(sales.product_month_volume)
product_month_orders_approx = _view(sales.product_month_orders_approx)
family_month_returns = _view(sales.family_month_returns)
item_signed_costs = _view(sales.item_signed_costs)
unsold_item_costs = _view(sales.unsold_item_costs)
multi_invoice_orders = _view(sales.multi_invoice_orders)
join_key_fanout = _view(sales.join_key_fanout)
sales_invoice_reconciliation = _view(sales.sales_invoice_reconciliation)
monthly_net_sales = _view(sales.monthly_net_sales)
trailing_12m_net_sales = _view(sales.trailing_12m_net_sales)
trailing_12m_family_net_sales = _view(sales.trailing_12m_family_net_sales)
reporting_family_map = _view(sales.reporting_family_map)
comparable_store_sales = _view(comparable_stores.comparable_store_sales)
return_cohorts = _view(returns.return_cohorts)
sales_revisions = _view(revisions.sales_revisions)
load_delay_quantiles = _view(sales.load_delay_quantiles)


def t12m_report_as_published(spark, tables_dir):
    """Dashboard table of trailing twelve-month net sales with year-over-year change."""
    return sales.t12m_dashboard(_tables(spark, tables_dir))


def products_bought_together(spark, tables_dir, min_orders=1):
    return baskets.products_bought_together(_tables(spark, tables_dir), min_orders)


def family_sales_forecast(spark, tables_dir, last_month=None, horizon=3):
    """Expected net sales per family for the months after ``last_month`` (default: the latest of the data)."""
    t = _tables(spark, tables_dir)
    first, last = t["sales_detail"].agg(F.min("trans_date"), F.max("trans_date")).first()
    return forecast.family_sales_forecast(t, month_start(first), month_start(as_date(last_month) if last_month else last), horizon)


def top_products_month(spark, tables_dir, k=10):
    return sales.top_products_month(_tables(spark, tables_dir), k)


def sales_detail_rejects(spark, tables_dir, from_date=None, to_date=None):
    t = _tables(spark, tables_dir)
    return sales.sales_detail_rejects(t, *_window(t, from_date, to_date))


def invoice_current_state(spark, tables_dir, table_path=None):
    """Merge the invoice table into the stored versions and return the current state."""
    t = _tables(spark, tables_dir)
    versions = state.merge_invoice_versions(spark, t["invoice_headers"],
                                            table_path or job_path(spark, "state", source_key(tables_dir), "invoice_versions"))
    return sales.invoice_current_state(versions)


def sales_detail_current_state(spark, tables_dir, table_path=None):
    """Merge the sales table into the stored loads and return one row per sales record."""
    t = _tables(spark, tables_dir)
    loads = state.merge_sales_loads(spark, t["sales_detail"], table_path or job_path(spark, "state", source_key(tables_dir), "sales_loads"))
    return state.sales_current_state(loads)


def stale_report_months(spark, tables_dir, since=None):
    """Months to rebuild after ``since`` (default: the first day of the latest invoice month)."""
    t = _tables(spark, tables_dir)
    if since is None:
        since = dt.datetime.combine(month_start(_latest_month_end(t, "invoice_headers", "invoice_date")),
                                    dt.time())
    return sales.stale_report_months(t, since)


# ---------------------------------------------------------------- loads and streams

def sales_detail_ingest(spark, tables_dir, table_path=None):
    t = _tables(spark, tables_dir)
    return ingest.ingest(spark, "sales_detail", t.path("sales_detail"),
                         table_path or job_path(spark, "tables", source_key(tables_dir), "sales_detail"))


def invoice_headers_ingest(spark, tables_dir, table_path=None):
    t = _tables(spark, tables_dir)
    return ingest.ingest(spark, "invoice_headers", t.path("invoice_headers"),
                         table_path or job_path(spark, "tables", source_key(tables_dir), "invoice_headers"))


def sales_detail_quarantine(spark, tables_dir, table_path=None):
    """Split item sales into a clean and a quarantine table, and return the rows set aside with their faults."""
    path = table_path or job_path(spark, "tables", source_key(tables_dir), "sales_detail_checked")
    quarantine.split_sales(_tables(spark, tables_dir), path)
    return quarantine.quarantined_sales(spark, path)


def _stream_source(t: Tables, name: str) -> str:
    # The file source lists files matching this pattern: the table's file or its part files.
    return t.path(name) + "*"


def invoice_state_stream(spark, tables_dir, out_dir=None):
    t = _tables(spark, tables_dir)
    return invoice_state.run_invoice_state_stream(
        spark, _stream_source(t, "invoice_headers"), out_dir or job_path(spark, "streams", source_key(tables_dir), "invoice_state"))


def completed_sales_daily_stream(spark, tables_dir, out_dir=None):
    t = _tables(spark, tables_dir)
    return daily_sales.run_completed_sales_daily_stream(
        spark, t, _stream_source(t, "invoice_headers"), out_dir or job_path(spark, "streams", source_key(tables_dir), "daily_sales"))


def family_month_sales_stream(spark, tables_dir, out_dir=None):
    t = _tables(spark, tables_dir)
    return family_sales.run_family_month_sales_stream(
        spark, t, _stream_source(t, "sales_detail"), out_dir or job_path(spark, "streams", source_key(tables_dir), "family_sales"))


# ---------------------------------------------------------------- writing reports

def write_plan_report(spark, tables_dir, out, end=None):
    """Write the plan report for one run date into ``out``, partitioned by report_end."""
    t = _tables(spark, tables_dir)
    e = _end(t, end)
    sinks.write_months(plan_sales.plan_sales_by_plan(t, e).withColumn("report_end", F.lit(e)), out, "report_end", [e])


def write_gm_report(spark, tables_dir, out, as_of=None, by_order=None):
    """Write the margin report for one run date into ``out``, partitioned by mtd (its CY month)."""
    day = _as_of(_tables(spark, tables_dir), as_of)
    sinks.write_months(gm_by_family(spark, tables_dir, day, by_order), out, "mtd", [gm_periods(day).current.end])


def write_plan_history(spark, tables_dir, out, first_end=None, last_end=None, chunk_months=12, resume=False):
    """Write the plan report of every month; months written before are replaced unless ``resume`` is set."""
    t = _tables(spark, tables_dir)
    first, last = _plan_range(t, first_end, last_end)
    return sinks.write_history(spark, lambda a, b: plan_sales.plan_sales_history(t, a, b), out, "report_end",
                               first, last, chunk_months, resume)


def write_gm_history(spark, tables_dir, out, first_month_end=None, last_month_end=None, chunk_months=12, resume=True):
    """Write the margin report of every month that ``out`` lacks, or without ``resume`` of every month, in place of what it held."""
    t = _tables(spark, tables_dir)
    first, last = _month_range(t, first_month_end, last_month_end)
    return sinks.write_history(spark, lambda a, b: margin.gm_by_family_history(t, a, b), out, "mtd",
                               first, last, chunk_months, resume)


def store_by_order(spark, tables_dir, out, buckets=0):
    """Store invoices and item costs in buckets by order id in the database ``out``, for jobs run with ``by_order``."""
    by_order_id.store_by_order(_tables(spark, tables_dir), out, buckets or None)


WRITERS = {
    "store_by_order": store_by_order,
    "plan_sales_by_plan": write_plan_report,
    "gm_by_family": write_gm_report,
    "plan_sales_history": write_plan_history,
    "gm_by_family_history": write_gm_history,
}


def typed(job, params: dict[str, str]) -> dict:
    """Command-line texts as the types of the job's defaults; dates are read from text by the jobs themselves."""
    defaults = {p.name: p.default for p in inspect.signature(job).parameters.values()}
    return {name: _value(text, defaults.get(name)) for name, text in params.items()}


def _value(text: str, default):
    if isinstance(default, bool):
        if text.lower() not in ("true", "false"):
            raise ValueError(f"expected true or false, found {text!r}")
        return text.lower() == "true"
    return int(text) if isinstance(default, int) else text


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description="Run a retail report job and write its result.")
    p.add_argument("job", help="job name, e.g. plan_sales_by_plan or gm_by_family")
    p.add_argument("tables_dir")
    p.add_argument("out")
    p.add_argument("--param", action="append", default=[], help="name=value, e.g. end=2025-06-30")
    a = p.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"retailbooks {a.job}")).getOrCreate()
    params = dict(kv.split("=", 1) for kv in a.param)
    job = WRITERS.get(a.job) or globals()[a.job]
    params = typed(job, params)
    if a.job in WRITERS:
        job(spark, a.tables_dir, a.out, **params)
    else:
        job(spark, a.tables_dir, **params).write.mode("overwrite").parquet(a.out)


if __name__ == "__main__":
    main()
