"""Tables stay right when a month is written again, arguments count one by one, and drifting files are refused."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailbooks import jobs, sinks
from retailbooks.functions.periods import Periods
from retailbooks.plans import margin, sales
from retailbooks.sources.tables import SchemaMismatch, Tables, check_file_schema
from retailbooks.storage import stored_table

JUNE, JULY = dt.date(2025, 6, 30), dt.date(2025, 7, 31)


def test_an_empty_report_clears_its_month(spark, tmp_path):
    out = str(tmp_path / "report")
    rows = spark.createDataFrame([(JUNE, "a", 1), (JULY, "b", 2)], "mtd date, family string, n int")
    sinks.write_months(rows, out, "mtd", [JUNE, JULY])
    sinks.write_months(rows.where("n > 5"), out, "mtd", [JUNE])
    sinks.write_months(spark.createDataFrame([], rows.schema), out, "mtd", [JUNE])
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("b", 2, JULY)]


def test_a_history_is_replaced_unless_it_resumes(spark, tmp_path):
    out = str(tmp_path / "history")
    for value, resume in ((1, False), (2, True), (3, False)):
        build = lambda a, b, value=value: spark.createDataFrame([(JUNE, value), (JULY, value)], "m date, n int")
        sinks.write_history(spark, build, out, "m", JUNE, JULY, resume=resume)
        assert {r.n for r in spark.read.parquet(out).collect()} == {1 if resume else value}


def test_one_bound_alone_is_honoured(spark, sf_dir):
    t = Tables(spark, sf_dir)
    low, high = jobs._plan_range(t, None, None)
    assert jobs._plan_range(t, "2025-01-31", None) == (dt.date(2025, 1, 31), high)
    assert jobs._plan_range(t, None, "2025-01-31") == (low, dt.date(2025, 1, 31))
    assert jobs._window(t, None, "2025-02-10") == (dt.date(2025, 2, 1), dt.date(2025, 2, 10))


def test_command_line_values_take_the_types_of_their_defaults():
    assert jobs.typed(jobs.top_products_month, {"k": "5"}) == {"k": 5}
    assert jobs.typed(jobs.gm_freight_allocation, {"zero_if_null": "false", "to_date": "2025-01-31"}) == {
        "zero_if_null": False, "to_date": "2025-01-31"}
    with pytest.raises(ValueError):
        jobs.typed(jobs.gm_freight_allocation, {"zero_if_null": "no"})


@pytest.mark.parametrize("bad", ["a", "b"])
def test_one_drifting_file_of_a_folder_is_refused(spark, sf_dir, tmp_path, bad):
    fine = spark.read.parquet(f"{sf_dir}/invoice_headers.parquet").limit(5)
    for name in "ab":
        (fine.drop("tot_invc_amt") if name == bad else fine).coalesce(1).write.parquet(f"{tmp_path}/in/part={name}")
    # The two files side by side in one folder, as a delivery has them.
    both = tmp_path / "delivery"
    both.mkdir()
    for file in (tmp_path / "in").rglob("*.parquet"):
        file.rename(both / f"{file.parent.name[-1]}.parquet")
    with pytest.raises(SchemaMismatch):
        check_file_schema(spark, str(both), "invoice_headers")


def test_only_a_missing_path_counts_as_an_empty_store(spark, tmp_path):
    assert stored_table(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "x.parquet").write_text("made up for this test: not a table")
    with pytest.raises(Exception):
        stored_table(spark, str(tmp_path / "broken"))


def test_growth_needs_a_full_window_a_year_earlier(spark, sf_dir):
    rows = sales.t12m_dashboard(Tables(spark, sf_dir)).orderBy("month").collect()
    for i, r in enumerate(rows):
        if i < 23:
            assert r.t12m_change is None and r.t12m_growth is None
        else:
            before = rows[i - 12].t12m_net_sales
            assert r.t12m_change == r.t12m_net_sales - before
            assert r.t12m_growth == pytest.approx(float(r.t12m_net_sales / before) - 1)


def test_freight_is_exact_for_very_large_months(spark):
    money = "decimal(38,2)"
    parts = ", ".join(f"{p} {money}" for p in margin.PARTS)
    # 100,000 families share a total of 10^13; the ledger has 10^7 more, so each gets 100 of the first part.
    big, zero = Decimal("100000000.00"), Decimal(0)
    families = spark.range(100_000).select(
        F.lit(JUNE).alias("month_end"), F.col("id").cast("string").alias("family"), F.lit(1).cast(money).alias("net_sales"),
        F.lit(1).cast("decimal(38,4)").alias("volume"), *(F.lit(big if i == 0 else zero).cast(money).alias(p) for i, p in enumerate(margin.PARTS)))
    ledger = spark.createDataFrame(
        [(JUNE, Decimal(10**7), zero, zero, zero, Decimal(300_000), Decimal(1), Decimal(1))],
        f"month_end date, {parts}, other_freight {money}, burden {money}, discounts {money}")
    found = margin.freight_allocation(families, ledger).groupBy("freight_raw").count().collect()
    assert [(r.freight_raw, r["count"]) for r in found] == [(Decimal(-103), 100_000)]


def test_the_scan_reads_only_the_months_asked_for(spark, sf_dir):
    months = Periods.months([dt.date(2024, 5, 31), dt.date(2025, 5, 31), dt.date(2025, 6, 30)])
    assert [(r.start, r.end) for r in months.runs()] == [
        (dt.date(2024, 5, 1), dt.date(2024, 5, 31)), (dt.date(2025, 5, 1), dt.date(2025, 6, 30))]
    rows = months.restrict(Tables(spark, sf_dir)["sales_detail"], "trans_date")
    assert "Or(And(" in rows._jdf.queryExecution().executedPlan().toString()


def test_net_sales_of_the_margin_reports_are_whole_numbers(spark, sf_dir):
    for job in (jobs.gm_by_family, jobs.gm_by_family_history, jobs.gm_family_pnl, jobs.gm_py_only_families):
        kinds = {n: k for n, k in job(spark, sf_dir).dtypes if n.endswith("net_sales")}
        assert kinds and set(kinds.values()) == {"decimal(18,0)"}, (job.__name__, kinds)
