"""Laws and odd rows of item margins, revisions, the quarantine, baskets, cohorts and forecasts.

All rows built here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from retailbooks import jobs
from retailbooks.functions.periods import Periods
from retailbooks.plans import baskets, comparable_stores, forecast, margin, plan_margins, returns, revisions
from retailbooks.plans import item_margins as items
from retailbooks.sources import quarantine
from retailbooks.sources.tables import Tables, from_rows

d = dt.date


def at(year, month, day, hour=3):
    return dt.datetime(year, month, day, hour)


def sale(order, product, units=1, day=d(2025, 1, 10), item=1, sales="10.00", store="1"):
    sign = D(sales) * (1 if units >= 0 else -1)
    return (order, item, 1, "c1", product, "STD", D(units), max(sign, D(0)), max(-sign, D(0)), D(0), sign, D(4), sign - D(4), day,
            "0", "C", store, "1", at(2025, 6, 1))


def sales_table(spark, rows):
    return Tables(spark, frames={"sales_detail": from_rows(spark, "sales_detail", rows)})


def test_item_margins_add_up_to_the_ledger_and_a_rerun_replaces_one_month(spark, sf_dir, tmp_path):
    t, path = Tables(spark, sf_dir), str(tmp_path / "margins")
    march, april = d(2025, 3, 31), d(2025, 4, 30)
    jobs.item_margins(spark, sf_dir, march, april, path)
    sums = {r["month_end"]: r for r in items.read_item_margins(spark, path, [march, april]).groupBy("month_end").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in ("discounts", "freight", "burden")]).collect()}
    ledger = {r["month_end"]: r for r in margin.month_ledger(t, Periods.months([march, april])).collect()}
    for m in (march, april):
        assert sums[m]["n"] == margin.sales_item_rollup(t, Periods.months([m])).count()
        freight = -sum(ledger[m][p] or 0 for p in [*margin.PARTS, "other_freight"])
        assert sums[m]["discounts"] == pytest.approx(float(ledger[m]["discounts"] or 0))
        assert sums[m]["freight"] == pytest.approx(float(freight))
        assert sums[m]["burden"] == pytest.approx(-float(ledger[m]["burden"] or 0))
    # March loses its sales; April stays as it was written.
    less = t.with_frames(sales_detail=t["sales_detail"].where(F.col("trans_date") > march))
    items.write_item_margins(less, [march], path)
    left = items.read_item_margins(spark, path, [march, april]).groupBy("month_end").count().collect()
    assert [tuple(r) for r in left] == [(april, sums[april]["n"])]


def test_item_margins_leave_no_stored_steps_behind(spark, sf_dir, tmp_path):
    from retailbooks.storage import job_path, stored_table
    jobs.item_margins(spark, sf_dir, d(2025, 3, 31), d(2025, 3, 31), str(tmp_path / "m"))
    folder = spark._jvm.org.apache.hadoop.fs.Path(job_path(spark, "staged"))
    assert not list(folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder))
    assert stored_table(spark, str(tmp_path / "m")) is not None


def test_margin_bridge_effects_lead_from_one_profit_to_the_other(spark, sf_dir):
    for as_of in (d(2025, 7, 1), d(2024, 1, 15), d(2023, 2, 1)):
        rows = items.margin_bridge(Tables(spark, sf_dir), as_of).collect()
        assert rows
        for r in rows:
            effects = r["volume_effect"] + r["price_effect"] + r["cost_effect"] + float(r["new_effect"] + r["dropped_effect"])
            assert float(r["py_profit"]) + effects == pytest.approx(float(r["cy_profit"]), abs=1e-6)


def test_revisions_of_single_invoices(spark):
    day = d(2025, 1, 20)
    rows = [
        (1, 1, day, D("100.00"), "0", "P", 0, "1", at(2025, 1, 21)),
        (1, 1, day, D("100.00"), "0", "P", 0, "1", at(2025, 1, 21)),   # a repeated row
        (1, 1, day, D("80.00"), "0", "P", 0, "1", at(2025, 3, 2)),     # restated
        (1, 1, day, D("70.00"), "0", "P", 0, "1", at(2025, 3, 1)),     # an older version, loaded in the same month
        (2, 1, day, D("5.00"), "0", "P", 0, "1", at(2025, 2, 28, 23)),  # late
        (2, 1, day, D("5.00"), "1", "P", 0, "1", at(2025, 4, 1)),      # no longer completed
        (3, 1, d(2025, 3, 31), D("9.00"), "0", "P", 0, "1", at(2025, 1, 1)),  # loaded before its month
    ]
    got = revisions.sales_revisions(Tables(spark, frames={"invoice_headers": from_rows(spark, "invoice_headers", rows)})).collect()
    jan, feb, mar, apr = d(2025, 1, 31), d(2025, 2, 28), d(2025, 3, 31), d(2025, 4, 30)
    assert {(r[0], r[1]): tuple(map(float, r[2:])) for r in got} == {
        (jan, jan): (100, 1, 100, 0), (jan, feb): (105, 2, 5, 0), (jan, mar): (85, 2, 0, -20), (jan, apr): (80, 1, 0, -5),
        (mar, mar): (9, 1, 9, 0), (mar, apr): (9, 1, 0, 0)}


def test_clean_and_quarantined_rows_are_the_input_also_after_a_rerun(spark, data_root, tmp_path):
    t, path = Tables(spark, f"{data_root}/odd"), str(tmp_path / "split")
    for _ in range(2):
        quarantine.split_sales(t, path)
        bad, good = quarantine.quarantined_sales(spark, path), quarantine.clean_sales(spark, path)
        assert good.schema == t["sales_detail"].schema and bad.count() and good.count()
        both = good.unionByName(bad.drop("faults"))
        assert both.count() == t["sales_detail"].count()
        assert both.exceptAll(t["sales_detail"]).isEmpty()


def test_large_orders_are_dealt_out_without_losing_a_pair(spark):
    orders = {1: range(40), 2: [3, 5], 3: [7], 4: [5, 3, 39]}
    rows = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "order_id long, product_id long")
    want = {}
    for ps in orders.values():
        for a in ps:
            for b in ps:
                if a < b:
                    want[a, b] = want.get((a, b), 0) + 1
    for share_rows in (6, 256):
        assert {(r[0], r[1]): r[2] for r in baskets.order_pairs(rows, share_rows).collect()} == want


def test_baskets_count_repeated_rows_once_and_leave_out_returns(spark):
    rows = [sale(1, 10), sale(1, 10), sale(1, 11, item=2), sale(1, 12, units=-1, item=3), sale(2, 10), sale(2, 11, store="9093")]
    got = baskets.products_bought_together(sales_table(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(10, 11, 1, 2, 1, 1.0)]
    with pytest.raises(ValueError):
        baskets.products_bought_together(sales_table(spark, rows), 0)


def test_cohorts_of_returns_before_in_and_long_after_the_sale_month(spark):
    jan, feb, jun = d(2025, 1, 10), d(2025, 2, 10), d(2025, 6, 10)
    rows = [sale(1, 10, day=feb, sales="100.00"), sale(1, 10, units=-1, day=jan, sales="5.00"), sale(1, 10, units=-1, day=jun, sales="20.00"),
            sale(2, 10, units=-1, day=feb, sales="7.00"), sale(3, 10, units=0, day=d(2025, 7, 1))]
    got = {(r[0], r[1]): tuple(r[2:]) for r in returns.return_cohorts(sales_table(spark, rows)).collect()}
    month = d(2025, 2, 1)
    back = [5, 0, 0, 0, 20, 0]
    want = {(month, age): (100, b, pytest.approx(sum(back[: age + 1]) / 100)) for age, b in enumerate(back)}
    assert got == {**want, (None, None): (0, 7, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_err_less_than_repeating_last_year(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    known = {(r["family"], r["month"]): float(r["net_sales"]) for r in jobs.trailing_12m_family_net_sales(spark, f"{data_root}/{folder}").collect()}
    first = min(m for _, m in known)
    for last in (d(2024, 12, 1), d(2025, 4, 1), d(2025, 9, 1)):
        got = forecast.family_sales_forecast(t, first, last, 3).collect()
        assert got and len({(r["family"], r["month"]) for r in got}) == len(got)
        off = sum(abs(r["forecast"] - known[r["family"], r["month"]]) for r in got)
        repeated = sum(abs(known[r["family"], r["month"].replace(year=r["month"].year - 1)] - known[r["family"], r["month"]]) for r in got)
        assert off < 0.95 * repeated


def test_forecasts_ignore_the_order_of_rows_and_later_ones(spark, sf_dir):
    t, first, last = Tables(spark, sf_dir), d(2023, 1, 1), d(2025, 6, 1)
    want = sorted(map(tuple, forecast.family_sales_forecast(t, first, last).collect()), key=str)
    mixed = t["sales_detail"].where("trans_date < '2025-07-01'").orderBy(F.xxhash64("order_id", "order_item_id")).repartition(7)
    got = forecast.family_sales_forecast(t.with_frames(sales_detail=mixed), first, last).collect()
    assert sorted(map(tuple, got), key=str) == want
    for short in (d(2023, 4, 1), d(2024, 3, 1)):
        assert all(r["forecast"] is not None for r in forecast.family_sales_forecast(t, first, short, 12).collect())


def test_each_item_counts_once_under_its_orders_latest_plan(spark):
    day, load = d(2025, 1, 20), at(2025, 1, 21)
    invoice = lambda order, plan, day=day, load=load, code="0": (order, 1, day, D(1), code, plan, 0, "1", load)
    invoices = [invoice(1, "old", d(2025, 1, 1)), invoice(1, "two"), invoice(1, "zzz"), invoice(1, None), invoice(1, "late", d(2025, 2, 1), code="1"),
                invoice(2, "no such plan"), invoice(3, None), invoice(4, "two", code="1")]
    tables = Tables(spark, frames={
        "invoice_headers": from_rows(spark, "invoice_headers", invoices),
        "finance_plans": spark.createDataFrame([("two", 2, ""), ("two", 1, ""), ("old", 1, ""), ("zzz", 2, "")], "plan_id string, group_id int, plan_name string"),
        "plan_groups": spark.createDataFrame([(1, "Lease"), (2, "EPNI")], "group_id int, group_name string")})
    jan = d(2025, 1, 31)
    rows = [(jan, 1, D(10), 4.0), (jan, 1, D(30), None), (jan, 2, D(5), 1.0), (jan, 3, None, None), (jan, 4, D(0), 2.0)]
    got = plan_margins.plan_margins(tables, spark.createDataFrame(rows, "month_end date, order_id long, net_sales decimal(38,2), gross_margin double")).collect()
    assert {tuple(r[1:]) for r in got} == {("EPNI", 2, D(40), 4.0, D(10), 0.4), ("Cash", 2, D(5), 1.0, D(5), 0.2), (None, 1, D(0), 2.0, D(0), None)}


def test_plan_margins_add_up_to_the_item_margins(spark, sf_dir, tmp_path):
    path, months = str(tmp_path / "margins"), [d(2025, 3, 31), d(2025, 4, 30)]
    groups = jobs.plan_margins(spark, sf_dir, *months, path).groupBy("month_end").agg(F.sum("items"), F.sum("net_sales"), F.sum("gross_margin"))
    whole = items.read_item_margins(spark, path, months).groupBy("month_end").agg(F.count("*"), F.sum("net_sales"), F.sum("gross_margin"))
    want = {r[0]: (r[1], r[2], pytest.approx(r[3])) for r in whole.collect()}
    assert len(want) == 2 and {r[0]: tuple(r[1:]) for r in groups.collect()} == want


def test_stores_that_opened_or_closed_are_not_comparable(spark):
    first = [d(2024 + m // 12, m % 12 + 1, 5) for m in range(14)]
    rows = [sale(1, 1, day=x, sales="10.00" if x < d(2025, 1, 1) else "11.00") for x in first]
    rows += [sale(2, 1, day=first[0], store="closed", sales="40.00"), sale(3, 1, day=first[12], store="new", sales="50.00")]
    rows += [sale(4, 1, day=d(2025, 4, 1), store="new")]
    got = [tuple(r) for r in comparable_stores.comparable_store_sales(sales_table(spark, rows)).orderBy("month").collect()]
    assert got == [
        (d(2025, 1, 1), 2, 1, D(61), D(50), pytest.approx(0.22), D(11), D(10), pytest.approx(0.1)),
        (d(2025, 2, 1), 1, 1, D(11), D(10), pytest.approx(0.1), D(11), D(10), pytest.approx(0.1)),
        (d(2025, 3, 1), 0, 0, D(0), D(10), -1.0, D(0), D(0), None),
        (d(2025, 4, 1), 1, 0, D(10), D(10), 0.0, D(0), D(0), None)]
    for short in (rows[:3], []):
        assert not comparable_stores.comparable_store_sales(sales_table(spark, short)).collect()
