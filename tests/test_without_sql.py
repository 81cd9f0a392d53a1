"""Queries without a SQL statement, checked against brute-force versions, bounds or round trips."""

import datetime as dt
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from retailbooks import jobs
from retailbooks.functions.periods import Periods, gm_periods
from retailbooks.plans import ledger, margin, plan_sales, sales
from retailbooks.sources import ingest
from retailbooks.sources.tables import Tables

from .compare import assert_same, rows_of

MONTHS = [dt.date(2025, 4, 30), dt.date(2025, 5, 31)]


def _single(m):
    return m.replace(day=1), m


def test_gm_month_totals_equal_single_month_sums(spark, sf_dir):
    t = Tables(spark, sf_dir)
    got = margin.gm_month_totals(t, MONTHS[0], MONTHS[-1]).toPandas()
    rows = []
    for m in MONTHS:
        items = margin.sales_item_rollup(t, Periods.single(*_single(m))).toPandas()
        r = {"month_end": m, "items": len(items)}
        for c in ["net_sales", "net_units", "volume", "intl_freight", "intl_duty", "domestic_freight",
                  "direct_ship_freight", "factory_cost"]:
            vals = items[c].dropna()
            r[c] = sum(vals) if len(vals) else None
        rows.append(r)
    assert_same(got, pd.DataFrame(rows)[list(got.columns)], "month totals")


def test_freight_balance_and_reconciliation_equal_single_months(spark, sf_dir):
    t = Tables(spark, sf_dir)
    bal = margin.freight_allocation_balance(t, MONTHS[0], MONTHS[-1]).toPandas()
    rec = margin.freight_reconciliation(t, MONTHS[0], MONTHS[-1]).toPandas()
    for m in MONTHS:
        alloc = margin.gm_freight_allocation(t, *_single(m), True).toPandas()
        piv = ledger.gl_freight_pivot(ledger.gl_month_accounts(t, Periods.single(*_single(m)))).toPandas()
        piv = piv[piv["period_ending_date"] == m]
        parts = ["intl_freight", "intl_duty", "domestic_freight", "direct_ship_freight"]
        ledger_freight = 0 if piv.empty else -sum(0 if pd.isna(piv.iloc[0][c]) else piv.iloc[0][c]
                                                  for c in parts + ["other_freight"])
        row = bal[bal["month_end"] == m].iloc[0]
        assert row["families"] == len(alloc)
        assert float(row["allocated"]) == float(alloc["freight"].sum())
        assert float(row["ledger_freight"]) == float(ledger_freight)
        totals = margin.gm_month_totals(t, m, m).toPandas().iloc[0]
        for p in parts:
            r = rec[(rec["month_end"] == m) & (rec["part"] == p)].iloc[0]
            want_ledger = None if piv.empty or pd.isna(piv.iloc[0][p]) else float(piv.iloc[0][p])
            assert (None if pd.isna(r["ledger"]) else float(r["ledger"])) == want_ledger
            assert (None if pd.isna(r["items"]) else float(r["items"])) == (
                None if pd.isna(totals[p]) else float(totals[p]))


def test_py_only_families(spark, sf_dir):
    t = Tables(spark, sf_dir)
    for as_of in (dt.date(2025, 7, 15), dt.date(2024, 3, 1)):
        p = gm_periods(as_of)
        got = margin.gm_py_only_families(t, as_of).toPandas()
        cy = set(margin.gm_family_pnl(t, p.current.start, p.current.end, True).toPandas()["family"])
        py = margin.gm_family_pnl(t, p.prior.start, p.prior.end, False).toPandas()
        want = py[~py["family"].isin(cy)]
        assert sorted(got["py_family"]) == sorted(want["family"])


def _within(est, exact):
    close = (abs(est - exact) <= 0.05 * exact).mean()
    assert close >= 0.95
    assert (est <= 1.1 * exact).all() and (est >= 1).all()


def test_approximate_distinct_counts_are_within_bounds(spark, sf_dir):
    t = Tables(spark, sf_dir)
    approx = sales.product_month_orders_approx(t).toPandas()
    exact = t["sales_detail"].groupBy(F.last_day("trans_date").alias("month_end"), "product_id").agg(
        F.count_distinct("order_id").alias("exact")).toPandas()
    j = approx.merge(exact, on=["month_end", "product_id"])
    assert len(j) == len(approx) == len(exact)
    _within(j["orders_approx"], j["exact"])
    assert (j["orders_approx"] >= 0.9 * j["exact"]).all()
    pa = plan_sales.plan_month_orders_approx(t).toPandas()
    pe = plan_sales.plan_month_order_counts(t).toPandas()
    j = pa.merge(pe, on=["month_end", "group_name"])
    assert len(j) == len(pa) == len(pe)
    _within(j["orders_approx"], j["month_orders"])
    assert (j["amount_x"] == j["amount_y"]).all()


def test_load_delay_quantiles_within_rank_error(spark, sf_dir):
    t = Tables(spark, sf_dir)
    got = sales.load_delay_quantiles(t).toPandas()
    inv = t["invoice_headers"].select(F.lit("invoice_headers").alias("s"), F.col("invoice_date").alias("d"),
                                      "loaded_at")
    sd = t["sales_detail"].select(F.lit("sales_detail").alias("s"), F.col("trans_date").alias("d"), "loaded_at")
    raw = inv.unionByName(sd).select("s", F.last_day("d").alias("m"),
                                     F.date_diff(F.to_date("loaded_at"), F.col("d")).alias("delay")).toPandas()
    for _, r in got.iterrows():
        delays = raw[(raw["s"] == r["source_table"]) & (raw["m"] == r["month_end"])]["delay"]
        assert len(delays) == r["rows"] and delays.max() == r["max_delay"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert (delays < v).mean() <= q + 0.01
            assert (delays <= v).mean() >= q - 0.01


def test_t12m_dashboard_agrees_with_trailing_sums(spark, sf_dir):
    t = Tables(spark, sf_dir)
    dash = sales.t12m_dashboard(t).toPandas().set_index("month")
    trail = sales.trailing_12m_net_sales(t).toPandas().set_index("month")
    monthly = sales.monthly_net_sales(t).toPandas().set_index("month")
    assert list(dash.index) == list(trail.index) == list(monthly.index)
    assert (dash["t12m_net_sales"] == trail["t12m_net_sales"]).all()
    assert (dash["net_sales"] == monthly["net_sales"]).all()
    full = dash[dash["full_window"]]
    assert (trail.loc[full.index, "months_in_window"] == 12).all()
    # The trailing sum of the last month is the sum of the last twelve monthly values.
    assert float(dash["t12m_net_sales"].iloc[-1]) == float(monthly["net_sales"].iloc[-12:].sum())


def test_invoice_ingest_round_trip(spark, sf_dir):
    t = Tables(spark, sf_dir)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/inv"
    table = ingest.ingest(spark, "invoice_headers", t.path("invoice_headers"), out)
    got = table.drop("month_end").toPandas()
    want = t["invoice_headers"].toPandas()
    assert rows_of(got) == rows_of(want)
    again = jobs.invoice_headers_ingest(spark, sf_dir, table_path=out)
    assert again.count() == len(want)


def test_freight_balance_law_holds_where_inputs_are_complete(spark):
    """Made-up complete inputs: allocated freight adds up to the ledger within 0.5 per family."""
    from decimal import Decimal as D

    from retailbooks.sources.tables import from_rows
    day = dt.date(2024, 6, 12)
    stamp = dt.datetime(2024, 6, 13, 1, 0)
    sales_rows, costs, ipi, cats, prods = [], [], [], [], []
    for k in range(30):
        order, fam = 100 + k, ["ALPHA", "BETA", "GAMMA", "DELTA"][k % 4]
        cats.append((f"C{k}", fam, "x"))
        prods.append((k, D(f"{1 + k % 7}.25"), D("1.00"), "p", D("1.00")))
        sales_rows.append((order, 1, 1, f"C{k}", k, "DRCT-01" if k % 5 == 0 else "STD", D(f"{100 + k}.00"), D("0"),
                           D("0"), D("0"), D(f"{(k * 37) % 900 + 13}.17"), D(f"{(k * 11) % 500 + 7}.03"), D("0"),
                           day, "0", "C", "5", "1", stamp))
        costs.append((order, 1, D(f"{k % 9 + 1}.11"), D(f"{k % 4 + 1}.07"), D(f"{k % 6 + 2}.35")))
        ipi.append((order, 1, D(f"{k % 3 + 1}.50"), day))
    inv = [(100 + k, 1, day, D("1.00"), "0", None, 0, "5", stamp) for k in range(30)]
    gl = [(1, "405100", D("-123.45"), dt.date(2024, 6, 30), "1"), (2, "405300", D("-67.89"), dt.date(2024, 6, 30), "1"),
          (3, "405000", D("-210.10"), dt.date(2024, 6, 30), "1"), (4, "405400", D("-55.55"), dt.date(2024, 6, 30), "1"),
          (5, "405600", D("-33.33"), dt.date(2024, 6, 30), "1"), (6, "406200", D("-11.11"), dt.date(2024, 6, 30), "1"),
          (7, "405200", D("-99.99"), dt.date(2024, 6, 30), "1"), (8, "310000", D("-77.77"), dt.date(2024, 6, 30), "1")]
    t = Tables(spark, frames={
        "sales_detail": from_rows(spark, "sales_detail", sales_rows),
        "invoice_headers": from_rows(spark, "invoice_headers", inv),
        "invoice_item_costs": from_rows(spark, "invoice_item_costs", costs),
        "item_product_info": from_rows(spark, "item_product_info", ipi),
        "categories": from_rows(spark, "categories", cats),
        "products": from_rows(spark, "products", prods),
        "dim_products": from_rows(spark, "dim_products", [(k, "ALPHA", 0, "1") for k in range(3)]),
        "gl_totals": from_rows(spark, "gl_totals", gl),
        "chart_accounts": from_rows(spark, "chart_accounts", []),
        "finance_dims": from_rows(spark, "finance_dims", []),
    })
    m = dt.date(2024, 6, 30)
    row = margin.freight_allocation_balance(t, m, m).toPandas().iloc[0]
    assert row["families"] == 4
    assert float(row["ledger_freight"]) == -round(123.45 + 67.89 + 210.10 + 55.55 + 33.33 + 11.11, 2)
    assert abs(float(row["difference"])) <= 0.5 * row["families"]
