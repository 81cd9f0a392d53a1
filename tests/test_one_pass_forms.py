"""One-pass multi-period jobs agree with the same report built one period at a time."""

import datetime as dt

import pandas as pd

from retailbooks.functions.periods import gm_periods, month_end
from retailbooks.plans import margin, plan_sales
from retailbooks.sources.tables import Tables

from .compare import assert_same


def test_gm_by_family_equals_two_single_period_pnls(spark, sf_dir):
    t = Tables(spark, sf_dir)
    as_of = dt.date(2025, 7, 15)
    p = gm_periods(as_of)
    got = margin.gm_by_family(t, as_of).toPandas()
    cy = margin.gm_family_pnl(t, p.current.start, p.current.end, True).toPandas()
    py = margin.gm_family_pnl(t, p.prior.start, p.prior.end, False).toPandas()
    cy.columns = ["mtd", "cy_family"] + ["cy_" + c for c in cy.columns[2:]]
    py.columns = ["py_month_end", "py_family"] + ["py_" + c for c in py.columns[2:]]
    want = cy.merge(py, left_on="cy_family", right_on="py_family", how="left").drop(columns="py_month_end")

    def gm(df, p):
        parts = [df[p + c] for c in ("net_sales", "factory_cost", "freight", "burden")]
        out = []
        for ns, fc, fr, bu in zip(*parts):
            out.append(None if any(pd.isna(v) for v in (ns, fc, fr, bu)) else ns - fc - fr - bu)
        return out

    want["cy_gm"] = gm(want, "cy_")
    want["py_gm"] = gm(want, "py_")
    assert_same(got, want[list(got.columns)], "gm_by_family")
    assert list(got["cy_family"]) == sorted(got["cy_family"])


def test_gm_history_equals_monthly_reports(spark, sf_dir):
    t = Tables(spark, sf_dir)
    hist = margin.gm_by_family_history(t, dt.date(2025, 5, 31), dt.date(2025, 6, 30)).toPandas()
    for m in (dt.date(2025, 5, 31), dt.date(2025, 6, 30)):
        one = margin.gm_by_family(t, m + dt.timedelta(days=1)).toPandas()
        part = hist[hist["mtd"] == m].reset_index(drop=True)
        assert_same(part, one, f"history {m}")


def test_plan_history_equals_monthly_reports(spark, sf_dir):
    t = Tables(spark, sf_dir)
    hist = plan_sales.plan_sales_history(t, dt.date(2024, 2, 29), dt.date(2024, 3, 31)).toPandas()
    for m in (dt.date(2024, 2, 29), dt.date(2024, 3, 31)):
        one = plan_sales.plan_sales_by_plan(t, m).toPandas()
        part = hist[hist["report_end"] == m].drop(columns="report_end").reset_index(drop=True)
        assert_same(part, one, f"plan history {m}")


def test_three_rollups_equal_union_of_rollups(spark, sf_dir):
    t = Tables(spark, sf_dir)
    daily = plan_sales.plan_daily_sales(t, dt.date(2025, 3, 15))
    one_pass = plan_sales.three_rollups(daily).drop("sort_order").toPandas()
    union = (plan_sales.rename_rollup(daily).unionByName(plan_sales.revolving_bucket(daily))
             .unionByName(plan_sales.eni_rollup(daily))).toPandas()
    assert_same(one_pass, union, "three rollups")


def test_cash_table_adds_up_to_daily_totals(spark, sf_dir):
    t = Tables(spark, sf_dir)
    daily = plan_sales.plan_daily_sales(t, dt.date(2025, 3, 15)).toPandas()
    totals = plan_sales.grand_totals(plan_sales.three_rollups(plan_sales.plan_daily_sales(
        t, dt.date(2025, 3, 15)))).toPandas()
    assert float(totals["tot_current_amt"][0]) == float(daily["current_amt"].dropna().sum())
    assert float(totals["prior_tot_amt"][0]) == float(daily["prior_amt"].dropna().sum())


def test_period_windows():
    from retailbooks.functions.periods import plan_windows
    w = plan_windows(dt.date(2024, 2, 29))
    assert (w.current.start, w.current.end) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert (w.prior.start, w.prior.end) == (dt.date(2023, 2, 1), dt.date(2023, 2, 28))
    w = plan_windows(dt.date(2025, 2, 28))
    assert (w.prior.start, w.prior.end) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    w = plan_windows(dt.date(2024, 6, 15))
    assert (w.current.start, w.current.end) == (dt.date(2024, 6, 1), dt.date(2024, 6, 15))
    assert w.prior.end == dt.date(2023, 6, 30)
    p = gm_periods(dt.date(2026, 12, 4))
    assert (p.current.start, p.current.end) == (dt.date(2026, 11, 1), dt.date(2026, 11, 30))
    assert (p.prior.start, p.prior.end) == (dt.date(2025, 10, 1), dt.date(2025, 10, 31))
    assert month_end(dt.date(2024, 1, 31), 1) == dt.date(2024, 2, 29)


def test_family_trend_month_equals_single_month_pnl(spark, sf_dir):
    t = Tables(spark, sf_dir)
    trend = margin.gm_family_trend(t, dt.date(2024, 10, 31), dt.date(2024, 11, 30)).toPandas()
    for m in (dt.date(2024, 10, 31), dt.date(2024, 11, 30)):
        one = margin.gm_family_pnl(t, m.replace(day=1), m, True).toPandas()
        part = trend[trend["month_end"] == m].drop(columns="gm").reset_index(drop=True)
        assert_same(part, one, f"trend {m}")
