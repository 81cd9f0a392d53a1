"""Streams give the batch result whatever the batch boundaries; loads are rerun-safe."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retailbooks.plans.sales import invoice_current_state
from retailbooks.sources import ingest
from retailbooks.sources.tables import SchemaMismatch, Tables
from retailbooks.streaming.daily_sales import run_completed_sales_daily_stream
from retailbooks.streaming.family_sales import family_month_sales, run_family_month_sales_stream
from retailbooks.streaming.invoice_state import run_invoice_state_stream

from .compare import assert_same


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _split_by_load_time(spark, df, parts):
    """Write ``df`` as ``parts`` files in load-time order, oldest first, into a new folder."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bounds = df.approxQuantile("loaded_at_s", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("loaded_at_s") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("loaded_at_s") <= edges[i + 1])
        df.where(cond).drop("loaded_at_s").coalesce(1).write.parquet(f"{out}/part{i}")
    return out + "/part*/*.parquet"


def _with_seconds(df):
    return df.withColumn("loaded_at_s", F.col("loaded_at").cast("long"))


def test_invoice_state_stream_matches_batch(spark, small_dir):
    t = Tables(spark, small_dir)
    src = _split_by_load_time(spark, _with_seconds(t["invoice_headers"]), 3)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = run_invoice_state_stream(spark, src, out, max_files_per_trigger=1).toPandas()
    want = invoice_current_state(t["invoice_headers"]).toPandas()
    assert_same(got, want, "invoice state")
    again = run_invoice_state_stream(spark, src, out, max_files_per_trigger=1).toPandas()
    assert_same(again, want, "invoice state after restart")


def test_daily_sales_stream_matches_batch(spark, small_dir):
    from retailbooks.plans.plan_sales import completed_with_groups
    t = Tables(spark, small_dir)
    src = _split_by_load_time(spark, _with_seconds(t["invoice_headers"]), 3)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = run_completed_sales_daily_stream(spark, t, src, out, max_files_per_trigger=1).toPandas()
    base = completed_with_groups(t)
    want = base.groupBy("invoice_date", "plan_id", "group_name").agg(
        F.sum("tot_invc_amt").cast("decimal(38,2)").alias("amount"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count("*").cast("bigint").alias("rows")).toPandas()
    assert_same(got, want, "daily stream")
    again = run_completed_sales_daily_stream(spark, t, src, out, max_files_per_trigger=1).toPandas()
    assert_same(again, want, "daily stream after restart")


def test_family_sales_stream_matches_batch(spark, small_dir):
    t = Tables(spark, small_dir)
    src = _split_by_load_time(spark, _with_seconds(t["sales_detail"]), 3)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = run_family_month_sales_stream(spark, t, src, out, max_files_per_trigger=1).toPandas()
    want = family_month_sales(t["sales_detail"], t).toPandas()
    assert_same(got, want, "family stream")


def test_ingest_is_rerun_safe_and_checks_schema(spark, small_dir):
    t = Tables(spark, small_dir)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sales"
    first = ingest.ingest(spark, "sales_detail", t.path("sales_detail"), out).count()
    second = ingest.ingest(spark, "sales_detail", t.path("sales_detail"), out)
    assert first == second.count() == t["sales_detail"].count()
    assert second.where(F.col("month_end") != F.last_day("trans_date")).count() == 0
    with pytest.raises(SchemaMismatch):
        ingest.ingest(spark, "invoice_headers", t.path("sales_detail"), out + "_bad")


def test_current_state_merges_are_rerun_safe(spark, small_dir):
    from retailbooks.plans.sales import sales_detail_current_state
    from retailbooks.sources import state
    t = Tables(spark, small_dir)
    inv_path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/versions"
    rows = t["invoice_headers"]
    older = rows.where(F.col("loaded_at") < F.lit("2025-01-01").cast("timestamp"))
    state.merge_invoice_versions(spark, older, inv_path)
    state.merge_invoice_versions(spark, rows, inv_path)
    again = invoice_current_state(state.merge_invoice_versions(spark, rows, inv_path)).toPandas()
    assert_same(again, invoice_current_state(rows).toPandas(), "invoice merge")

    sd_path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/loads"
    sd = t["sales_detail"]
    early = sd.where(F.col("loaded_at") < F.lit("2025-01-01").cast("timestamp"))
    state.merge_sales_loads(spark, early, sd_path)
    state.merge_sales_loads(spark, sd, sd_path)
    got = state.sales_current_state(state.merge_sales_loads(spark, sd, sd_path)).toPandas()
    assert_same(got, sales_detail_current_state(t).toPandas(), "sales merge")
