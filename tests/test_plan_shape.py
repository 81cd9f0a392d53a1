"""Physical-plan properties the jobs rely on at scale.

Plans are inspected with broadcasts of measured-small tables disabled and
adaptive execution off, so the plan is the one a large cluster would start
from: every fact table is scanned once, filters and column pruning reach
the parquet scan, and the item pipeline shuffles item rows by order id once.
"""

import datetime as dt
import re
from contextlib import contextmanager

from retailbooks.operators import joins
from retailbooks.plans import margin, plan_sales, sales
from retailbooks.sources import quarantine
from retailbooks.sources.tables import Tables


@contextmanager
def large_cluster_plan(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
            "spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.maxMetadataStringLength": "2000"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan, table):
    return len(re.findall(r"FileScan parquet [^\n]*" + table + r"\.parquet", plan))


def test_plan_report_scan_is_pruned_and_filtered(spark, sf_dir):
    t = Tables(spark, sf_dir)
    with large_cluster_plan(spark):
        plan = _plan(plan_sales.plan_sales_by_plan(t, dt.date(2025, 6, 30)))
    scan = [line for line in plan.splitlines() if "invoice_headers.parquet" in line][0]
    assert "GreaterThanOrEqual(invoice_date,2024-06-01)" in scan and "LessThanOrEqual(invoice_date,2025-06-30)" in scan
    assert "EqualTo(trans_code_id,0)" in scan
    assert "loaded_at" not in scan and "store_id" not in scan
    assert _scans(plan, "invoice_headers") == 1


def test_margin_report_scans_each_fact_once_for_both_years(spark, sf_dir):
    t = Tables(spark, sf_dir)
    with large_cluster_plan(spark):
        plan = _plan(margin.gm_by_family(t, dt.date(2025, 7, 15)))
    for table in ("sales_detail", "invoice_headers", "invoice_item_costs", "item_product_info", "gl_totals"):
        assert _scans(plan, table) == 1, table
    scan = [line for line in plan.splitlines() if "sales_detail.parquet" in line][0]
    assert "GreaterThanOrEqual(trans_date,2024-05-01)" in scan and "LessThanOrEqual(trans_date,2025-06-30)" in scan
    assert "loaded_at" not in scan


def test_histories_scan_facts_once(spark, sf_dir):
    t = Tables(spark, sf_dir)
    with large_cluster_plan(spark):
        gm = _plan(margin.gm_by_family_history(t, dt.date(2024, 1, 31), dt.date(2025, 12, 31)))
        ps = _plan(plan_sales.plan_sales_history(t, dt.date(2024, 1, 31), dt.date(2025, 12, 31)))
    assert _scans(gm, "sales_detail") == 1
    assert _scans(ps, "invoice_headers") == 1


def test_trailing_views_read_their_fact_once(spark, sf_dir):
    from retailbooks.plans import sales
    t = Tables(spark, sf_dir)
    views = {sales.monthly_net_sales: "sales_detail", sales.trailing_12m_net_sales: "sales_detail",
             sales.t12m_dashboard: "sales_detail", sales.trailing_12m_family_net_sales: "sales_detail",
             sales.sales_invoice_reconciliation: "sales_detail", plan_sales.trailing_12m_plan_sales: "invoice_headers"}
    for view, fact in views.items():
        with large_cluster_plan(spark):
            assert _scans(_plan(view(t)), fact) == 1, view.__name__


def test_item_pipeline_shuffles_item_rows_by_order_id_once(spark, sf_dir):
    from retailbooks.functions.periods import Periods
    t = Tables(spark, sf_dir)
    with large_cluster_plan(spark):
        plan = _plan(margin.sales_item_rollup(t, Periods.single(dt.date(2025, 6, 1), dt.date(2025, 6, 30))))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    keys = [e.split(",")[0].split("#")[0] for e in exchanges]
    # sales, invoices, item costs and product info by order id; items and products by product id.
    assert len(exchanges) == 6, exchanges
    assert sorted(keys) == sorted(["order_id", "order_id", "c_order_id", "order_id", "product_id", "p_product_id"])


def test_bucketed_invoices_and_costs_are_not_shuffled(spark, sf_dir):
    """A monthly job moves only its own month: no exchange lies above the scan of an order history."""
    from retailbooks.functions.periods import Periods
    from retailbooks.sources.by_order import from_buckets, store_by_order
    t, month = Tables(spark, sf_dir), Periods.single(dt.date(2025, 6, 1), dt.date(2025, 6, 30))
    store_by_order(t, "orders_for_plan_test")
    bucketed = from_buckets(t, "orders_for_plan_test")
    with large_cluster_plan(spark):
        plan = _plan(margin.sales_item_rollup(bucketed, month))
    keys = sorted(e.split("#")[0] for e in re.findall(r"Exchange hashpartitioning\(([^,]*)", plan))
    # One month of sales and of product info by order id; items and products by product id.
    assert keys == ["order_id", "order_id", "p_product_id", "product_id"]
    assert plan.count("Bucketed: true") == 2
    want = margin.gm_by_family(t, dt.date(2025, 7, 1)).collect()
    assert want and margin.gm_by_family(bucketed, dt.date(2025, 7, 1)).collect() == want


@contextmanager
def _conf(spark, conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_product_join_is_split_by_adaptive_execution(spark, data_root):
    import os
    import tempfile

    from retailbooks.functions.periods import Periods
    sf = os.path.join(data_root, "sf0.1")
    t = Tables(spark, sf)
    # Several files, so the shuffle has several map outputs to split the hot partition by.
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sales"
    t["sales_detail"].repartition(8).write.parquet(out)
    t = t.with_frames(sales_detail=spark.read.schema(t["sales_detail"].schema).parquet(out))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true", "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB", "spark.sql.shuffle.partitions": "32"}
    with _conf(spark, conf):
        df = margin.sales_item_rollup(t, Periods.months([dt.date(2025, m, 28) for m in range(1, 13)]))
        df.collect()
        plan = _plan(df)
    assert re.search(r"SortMergeJoin\(skew=true\) \[product_id", plan), plan


def test_no_pair_producing_joins(spark, sf_dir):
    """Report grids, totals and the MISC multiplier use equi-joins, windows and scalar
    subqueries; no job plans a cartesian product or a nested-loop join."""
    from retailbooks import jobs
    names = ["plan_sales_by_plan", "plan_grand_totals", "plan_sales_history", "plan_group_month_share",
             "trailing_12m_plan_sales", "gm_by_family", "gm_by_family_history", "gm_family_trend",
             "gm_month_totals", "freight_allocation_balance", "freight_reconciliation",
             "gm_misc_multiplier", "family_sales_mix", "t12m_report_as_published", "top_products_month"]
    for name in names:
        plan = _plan(getattr(jobs, name)(spark, sf_dir))
        assert "CartesianProduct" not in plan, name
        assert "NestedLoopJoin" not in plan, name


def test_whole_records_are_grouped_in_more_parts_when_there_are_more_rows(spark, sf_dir, monkeypatch):
    sd = Tables(spark, sf_dir)["sales_detail"]
    monkeypatch.setattr(joins, "RECORD_ROWS", 500, raising=False)
    parts = sales.sales_detail_repeats(Tables(spark, frames={"sales_detail": sd})).rdd.getNumPartitions()
    assert parts >= sd.count() / 500


def test_the_check_of_sales_rows_shuffles_them_by_order_only(spark, sf_dir):
    with large_cluster_plan(spark):
        plan = _plan(quarantine.with_faults(Tables(spark, sf_dir)))
    assert re.search(r"BroadcastHashJoin \[product_id#\d+L?\], \[unknown_product#", plan)
    assert len(re.findall(r"SortMergeJoin \[order_id#", plan)) == 1
