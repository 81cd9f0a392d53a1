"""Hand-built tables with the awkward rows the reports must handle.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from retailbooks.plans import ledger, margin, plan_sales
from retailbooks.functions.periods import Periods
from retailbooks.sources.tables import Tables, from_rows

d = dt.date


def ts(day):
    return dt.datetime(day.year, day.month, day.day, 3, 0, 0)


@pytest.fixture()
def plan_tables(spark):
    groups = [(1, "Third Party"), (2, "ON-Account"), (3, "Same As Cash"), (4, "EPNI"), (5, "Lease")]
    plans = [("TP01", 1, "a"), ("REVC1", 2, "b"), ("BK001", 2, "c"), ("BK00", 2, "d"), ("XHPPY", 2, "e"),
             ("SAC90", 3, "f"), ("ENI06", 4, "g"), ("ENI36", None, "h"), ("DUP", 5, "i"), ("DUP", 5, "j"),
             ("NOGRP", 99, "k")]
    end = d(2024, 6, 15)
    inv = [
        # order 1 invoiced on two days of the current window under one plan
        (1, 1, d(2024, 6, 2), D("100.00"), "0", "REVC1", 0, "1", ts(d(2024, 6, 2))),
        (1, 1, d(2024, 6, 9), D("50.00"), "0", "REVC1", 0, "1", ts(d(2024, 6, 9))),
        (2, 1, d(2024, 6, 3), D("10.00"), "0", "BK001", 0, "1", ts(d(2024, 6, 3))),
        (3, 1, d(2024, 6, 3), D("20.00"), "0", "BK00", 0, "1", ts(d(2024, 6, 3))),
        (4, 1, d(2024, 6, 3), D("30.00"), "0", "XHPPY", 0, "1", ts(d(2024, 6, 3))),
        (5, 1, d(2024, 6, 4), D("40.00"), "0", "SAC90", 0, "1", ts(d(2024, 6, 4))),
        (6, 1, d(2024, 6, 4), D("60.00"), "0", "ENI06", 0, "1", ts(d(2024, 6, 4))),
        (7, 1, d(2024, 6, 5), D("70.00"), "0", None, 0, "1", ts(d(2024, 6, 5))),
        (8, 1, d(2024, 6, 5), D("80.00"), "0", "TP01", 0, "1", ts(d(2024, 6, 5))),
        (9, 1, d(2024, 6, 5), D("5.00"), "0", "DUP", 0, "1", ts(d(2024, 6, 5))),
        (10, 1, d(2024, 6, 6), D("7.00"), "0", "ENI36", 0, "1", ts(d(2024, 6, 6))),
        (11, 1, d(2024, 6, 6), D("9.00"), "0", "eni12", 0, "1", ts(d(2024, 6, 6))),
        # after end (mid-month run): outside the current window
        (12, 1, d(2024, 6, 20), D("999.00"), "0", "REVC1", 0, "1", ts(d(2024, 6, 20))),
        # not completed
        (13, 1, d(2024, 6, 5), D("999.00"), "1", "REVC1", 0, "1", ts(d(2024, 6, 5))),
        # prior window: June 2023, whole month
        (14, 1, d(2023, 6, 30), D("11.00"), "0", "REVC1", 0, "1", ts(d(2023, 6, 30))),
        # quiet plan: only in a middle month of the span
        (15, 1, d(2023, 12, 1), D("13.00"), "0", "LONELY", 0, "1", ts(d(2023, 12, 1))),
    ]
    t = Tables(spark, frames={
        "plan_groups": from_rows(spark, "plan_groups", groups),
        "finance_plans": from_rows(spark, "finance_plans", plans),
        "invoice_headers": from_rows(spark, "invoice_headers", inv),
    })
    return t, end


def _by_key(df):
    return {(r["type"], r["rollup_key"]): r for r in df.collect()}


def test_plan_report_edge_rows(plan_tables):
    t, end = plan_tables
    rows = _by_key(plan_sales.plan_sales_by_plan(t, end))
    # Same As Cash and EPNI stay two rows, both shown as EPNI.
    assert rows[("CashTable", "Same As Cash")]["group_name"] == "EPNI"
    assert rows[("CashTable", "EPNI")]["group_name"] == "EPNI"
    assert rows[("CashTable", "Same As Cash")]["current_amt"] == D("40.00")
    # Order invoiced on two days counts twice in the additive count.
    rev = rows[("CashTable", "Revolving")]
    assert rev["current_orders"] == 5 and rev["current_amt"] == D("210.00")
    assert rev["prior_amt"] == D("11.00") and rev["prior_orders"] == 1
    # Substring folding: BK001 -> Other1, BK00 -> Other, XHPPY -> XOtherY, REVC1 -> Other.
    assert rows[("RevolvingTable", "Other1")]["current_amt"] == D("10.00")
    assert rows[("RevolvingTable", "Other")]["current_amt"] == D("170.00")
    assert rows[("RevolvingTable", "XOtherY")]["current_amt"] == D("30.00")
    # Duplicated plan id doubles the amount; unknown and groupless plans fall into Cash.
    assert rows[("CashTable", "Lease")]["current_amt"] == D("10.00")
    cash = rows[("CashTable", "Cash")]
    assert cash["current_amt"] == D("150.00") + D("7.00") + D("9.00")
    assert cash["sort_order"] == 1 and rows[("CashTable", "Same As Cash")]["sort_order"] == 3
    # ENI by prefix, any group; lower case does not qualify.
    assert ("ENI", "ENI36") in rows and ("ENI", "eni12") not in rows
    # A plan active only in a middle month still shows, with zeros.
    lonely = rows[("CashTable", "Cash")]
    assert lonely is not None
    daily = plan_sales.plan_daily_sales(t, end).where("plan_id = 'LONELY'").collect()
    assert len(daily) == 1 and daily[0]["current_amt"] is None and daily[0]["total_amt"] == D("13.00")
    # Totals equal on every row; EPNI total counts both EPNI rows.
    any_row = next(iter(rows.values()))
    assert any_row["tot_epni_amt"] == D("100.00")
    assert all(r["tot_current_amt"] == any_row["tot_current_amt"] for r in rows.values())


def test_plan_totals_null_over_no_rows(spark):
    t = Tables(spark, frames={
        "plan_groups": from_rows(spark, "plan_groups", [(1, "Lease")]),
        "finance_plans": from_rows(spark, "finance_plans", [("L1", 1, "x")]),
        "invoice_headers": from_rows(spark, "invoice_headers", [
            (1, 1, d(2024, 6, 2), D("5.00"), "0", "L1", 0, "1", ts(d(2024, 6, 2)))]),
    })
    r = plan_sales.plan_sales_by_plan(t, d(2024, 6, 30)).collect()
    assert len(r) == 1 and r[0]["tot_revolving_amt"] is None and r[0]["tot_epni_amt"] is None


def test_ledger_edge_rows(spark):
    gl = [
        (1, "299999", D("1.00"), d(2024, 6, 30), "1"),
        (2, "300000", D("2.00"), d(2024, 6, 30), "1"),
        (3, "310152", D("-3.00"), d(2024, 6, 30), "1"),
        (4, "310153", D("-4.00"), d(2024, 6, 30), "1"),
        (5, "9", D("5.00"), d(2024, 6, 30), "1"),
        (6, "900000", D("6.00"), d(2024, 6, 30), "1"),
        (7, "9000001", D("7.00"), d(2024, 6, 30), "1"),
        (8, "405100", D("5.00"), d(2024, 6, 30), "1"),
        (9, "405100", D("-5.00"), d(2024, 6, 30), "1"),
        (10, "405000", D("8.00"), d(2024, 6, 15), None),
        (11, "31001", D("-1.00"), d(2024, 6, 30), "DUPDIM"),
    ]
    t = Tables(spark, frames={
        "gl_totals": from_rows(spark, "gl_totals", gl),
        "chart_accounts": from_rows(spark, "chart_accounts", [("300000", "a", "REVENUE")]),
        "finance_dims": from_rows(spark, "finance_dims", [("1", "x"), ("DUPDIM", "y"), ("DUPDIM", "z")]),
    })
    acc = ledger.gl_month_accounts(t, Periods.single(d(2024, 6, 1), d(2024, 6, 30)))
    got = {(r["period_ending_date"], r["account"]): r["trans_amt"] for r in acc.collect()}
    assert set(a for _, a in got) == {"300000", "310152", "310153", "9", "900000", "405000", "31001"}
    assert got[(d(2024, 6, 30), "31001")] == D("-2.00")  # finance dimension listed twice
    disc = {r["period_ending_date"]: r["discounts"] for r in ledger.gl_discounts(acc).collect()}
    assert disc == {d(2024, 6, 30): D("-5.00")}  # 310152 and 31001 inside, 310153 outside
    piv = {r["period_ending_date"]: r for r in ledger.gl_freight_pivot(acc).collect()}
    assert piv[d(2024, 6, 30)]["intl_freight"] is None  # zero total dropped
    assert piv[d(2024, 6, 15)]["domestic_freight"] == D("-8.00")
    # The mid-month date is in the window but never matches the month end.
    ml = margin.month_ledger(t, Periods.single(d(2024, 6, 1), d(2024, 6, 30))).collect()
    assert len(ml) == 1 and ml[0]["domestic_freight"] is None


def _margin_tables(spark, with_discounts=True):
    cy = d(2024, 6, 10)
    sales = [
        # order 1: item 1 sale and return in window; item 2 free; item 3 warehouse; item 4 kit member
        (1, 1, 1, "C1", 100, "STD", D("200.00"), D("0"), D("0"), D("0"), D("1000.00"), D("600.00"), D("400.00"),
         cy, "0", "C", "5", "1", ts(cy)),
        (1, 1, 1, "C1", 100, "STD", D("-100.00"), D("0"), D("500.00"), D("0"), D("-500.00"), D("-300.00"),
         D("-200.00"), cy, "0", "C", "5", "1", ts(cy)),
        (1, 2, 1, "C2", 200, "DRCT-01", D("100.00"), D("0"), D("0"), D("0"), D("0.00"), D("0.00"), D("0"),
         cy, "0", "K", "5", "1", ts(cy)),
        (1, 3, 1, "C1", 100, "STD", D("100.00"), D("0"), D("0"), D("0"), D("50.00"), D("5.00"), D("0"),
         cy, "0", "C", "9093", "1", ts(cy)),
        (1, 4, 1, "C1", 100, "STD", D("100.00"), D("0"), D("0"), D("0"), D("50.00"), D("5.00"), D("0"),
         cy, "0", "M", "5", "1", ts(cy)),
        # order 2: a return-only item (negative sales) with costs; unknown category
        (2, 1, 1, "C9", 300, "STD", D("-100.00"), D("0"), D("0"), D("0"), D("-300.00"), D("-200.00"), D("0"),
         cy, "0", "C", "5", "1", ts(cy)),
        # order 3: invoice repossessed -> dropped
        (3, 1, 1, "C1", 100, "STD", D("100.00"), D("0"), D("0"), D("0"), D("70.00"), D("7.00"), D("0"),
         cy, "0", "C", "5", "1", ts(cy)),
    ]
    inv = [(1, 1, cy, D("1.00"), "0", None, 0, "5", ts(cy)),
           (2, 1, cy, D("1.00"), "0", None, 0, "5", ts(cy)),
           (3, 1, cy, D("1.00"), "0", None, 1, "5", ts(cy)),
           (3, 1, cy, D("1.00"), "0", None, None, "5", ts(cy))]
    costs = [(1, 1, D("10.00"), D("1.00"), D("5.00")), (2, 1, D("4.00"), D("2.00"), D("1.00")),
             (1, 2, D("1.00"), None, D("1.00"))]
    ipi = [(1, 2, D("3.00"), d(2024, 6, 1)), (1, 2, D("3.00"), d(2024, 4, 1))]
    cats = [("C1", "ACCENTS", "x"), ("C2", "PROMO", "y")]
    prods = [(100, D("2.00"), D("1.00"), "p", D("1.00")), (200, D("0.00"), D("1.00"), "q", D("1.00"))]
    dims = [(100, "ACCENTS", 0, "1"), (200, "PROMO", 0, "1"), (300, "GHOST", 0, "1")]
    gl = [(1, "405100", D("-20.00"), d(2024, 6, 30), "1"), (2, "405000", D("-10.00"), d(2024, 6, 30), "1"),
          (3, "405200", D("-50.00"), d(2024, 6, 30), "1"), (4, "405600", D("-4.00"), d(2024, 6, 30), "1")]
    if with_discounts:
        gl.append((5, "310000", D("-100.00"), d(2024, 6, 30), "1"))
    return Tables(spark, frames={
        "sales_detail": from_rows(spark, "sales_detail", sales),
        "invoice_headers": from_rows(spark, "invoice_headers", inv),
        "invoice_item_costs": from_rows(spark, "invoice_item_costs", costs),
        "item_product_info": from_rows(spark, "item_product_info", ipi),
        "categories": from_rows(spark, "categories", cats),
        "products": from_rows(spark, "products", prods),
        "dim_products": from_rows(spark, "dim_products", dims),
        "gl_totals": from_rows(spark, "gl_totals", gl),
        "chart_accounts": from_rows(spark, "chart_accounts", []),
        "finance_dims": from_rows(spark, "finance_dims", []),
    })


def test_item_rollup_edge_rows(spark):
    t = _margin_tables(spark)
    items = {(r["order_id"], r["order_item_id"]): r
             for r in margin.sales_item_rollup(t, Periods.single(d(2024, 6, 1), d(2024, 6, 30))).collect()}
    assert set(items) == {(1, 1), (1, 2), (2, 1)}  # warehouse, kit member and repossessed dropped
    a = items[(1, 1)]
    assert a["net_sales"] == D("500.00") and a["net_units"] == D("100.00")
    assert a["volume"] == D("200.0000") and a["intl_freight"] == D("10.00")
    assert a["factory_cost"] == D("300.00") - D("16.00")
    b = items[(1, 2)]  # free direct-ship item: volume 0, duty missing -> factory cost unknown
    assert b["volume"] == 0 and b["intl_duty"] is None and b["factory_cost"] is None
    assert b["direct_ship_freight"] == D("3.00")  # only the product-info row created in the window
    c = items[(2, 1)]  # return: costs reversed, unknown category
    assert c["family"] is None and c["intl_freight"] == D("-4.00")


def test_family_pnl_and_empty_report_without_discounts(spark):
    t = _margin_tables(spark)
    pnl = {r["family"]: r for r in margin.gm_family_pnl(t, d(2024, 6, 1), d(2024, 6, 30), True).collect()}
    assert set(pnl) == {"ACCENTS", "MISC"}  # PROMO shown as MISC; GHOST has no sales
    assert pnl["ACCENTS"]["sales_mix"] == "250.00%"
    empty = _margin_tables(spark, with_discounts=False)
    assert margin.gm_family_pnl(empty, d(2024, 6, 1), d(2024, 6, 30), True).count() == 0


def test_collated_plan_report(plan_tables):
    t, end = plan_tables
    extra = t["invoice_headers"].sparkSession.createDataFrame(
        [(20, 1, d(2024, 6, 7), D("3.00"), "0 ", "revc1 ", 0, "1", ts(d(2024, 6, 7)))],
        t["invoice_headers"].schema)
    t = t.with_frames(invoice_headers=t["invoice_headers"].unionByName(extra))
    exact = _by_key(plan_sales.plan_sales_by_plan(t, end))
    loose = _by_key(plan_sales.plan_sales_by_plan_collated(t, end))
    # 'eni12' joins ENI plans only when case is ignored.
    assert ("ENI", "eni12") not in exact and ("ENI", "eni12") in loose
    # 'revc1 ' with code '0 ' counts as a revolving plan folded to Other.
    assert loose[("RevolvingTable", "Other")]["current_amt"] == exact[("RevolvingTable", "Other")]["current_amt"] + D("3.00")
    again = _by_key(plan_sales.plan_sales_by_plan_collated(t, end))
    assert again == loose


def test_missing_freight_account_zero_for_cy_null_for_py(spark):
    # The made-up ledger has no direct-ship freight account (405400).
    t = _margin_tables(spark)
    cy = {r["family"]: r["freight"] for r in margin.gm_family_pnl(t, d(2024, 6, 1), d(2024, 6, 30), True).collect()}
    py = {r["family"]: r["freight"] for r in margin.gm_family_pnl(t, d(2024, 6, 1), d(2024, 6, 30), False).collect()}
    assert set(cy) == set(py) == {"ACCENTS", "MISC"}
    assert all(v == 0 for v in cy.values()) and all(v is None for v in py.values())


def test_prior_year_only_family_is_left_out_of_the_report(spark):
    t = _margin_tables(spark)
    py_day = d(2023, 5, 10)
    extra_sales = from_rows(spark, "sales_detail", [
        (9, 1, 1, "C2", 200, "STD", D("100.00"), D("0"), D("0"), D("0"), D("400.00"), D("100.00"), D("0"),
         py_day, "0", "C", "5", "1", ts(py_day)),
        (9, 2, 1, "C1", 100, "STD", D("100.00"), D("0"), D("0"), D("0"), D("600.00"), D("100.00"), D("0"),
         py_day, "0", "C", "5", "1", ts(py_day))])
    extra_inv = from_rows(spark, "invoice_headers", [(9, 1, py_day, D("1.00"), "0", None, 0, "5", ts(py_day))])
    extra_gl = from_rows(spark, "gl_totals", [(20, "310000", D("-10.00"), d(2023, 5, 31), "1")])
    t = t.with_frames(sales_detail=t["sales_detail"].unionByName(extra_sales),
                      invoice_headers=t["invoice_headers"].unionByName(extra_inv),
                      gl_totals=t["gl_totals"].unionByName(extra_gl))
    # Only PROMO (shown as MISC) and ACCENTS sell in PY; make CY lose MISC by dropping its item.
    t = t.with_frames(sales_detail=t["sales_detail"].where(~((F.col("order_id") == 1) & (F.col("order_item_id") == 2))))
    report = {r["cy_family"]: r for r in margin.gm_by_family(t, d(2024, 7, 15)).collect()}
    assert set(report) == {"ACCENTS"}
    assert report["ACCENTS"]["py_family"] == "ACCENTS" and report["ACCENTS"]["py_sales_mix"] == "60.00%"
    only = margin.gm_py_only_families(t, d(2024, 7, 15)).collect()
    assert [(r["py_family"], r["py_month_end"]) for r in only] == [("MISC", d(2023, 5, 31))]
