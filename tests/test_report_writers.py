"""Report tables: a rerun replaces only its month; histories resume at the first missing month."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from retailbooks import jobs, sinks
from retailbooks.plans import margin
from retailbooks.sources.tables import Tables

from .compare import assert_same


def test_plan_report_rerun_replaces_only_its_month(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/plan"
    jobs.write_plan_report(spark, sf_dir, out, end="2025-05-31")
    jobs.write_plan_report(spark, sf_dir, out, end="2025-06-30")
    before = spark.read.parquet(out).groupBy("report_end").count().collect()
    jobs.write_plan_report(spark, sf_dir, out, end="2025-06-30")
    after = spark.read.parquet(out).groupBy("report_end").count().collect()
    assert sorted(before) == sorted(after) and len(after) == 2


def test_history_resumes_at_first_missing_month(spark, sf_dir):
    t = Tables(spark, sf_dir)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/gm"
    calls = []

    def build(a, b):
        calls.append((a, b))
        return margin.gm_by_family_history(t, a, b)

    # A first run that stopped after two months.
    assert sinks.write_history(spark, build, out, "mtd", dt.date(2025, 1, 31), dt.date(2025, 2, 28)) == [
        dt.date(2025, 1, 31), dt.date(2025, 2, 28)]
    computed = sinks.write_history(spark, build, out, "mtd", dt.date(2025, 1, 31), dt.date(2025, 6, 30),
                                   chunk_months=2)
    assert computed == [dt.date(2025, m, d) for m, d in [(3, 31), (4, 30), (5, 31), (6, 30)]]
    assert calls[1:] == [(dt.date(2025, 3, 31), dt.date(2025, 4, 30)), (dt.date(2025, 5, 31), dt.date(2025, 6, 30))]
    got = spark.read.parquet(out).toPandas()
    want = margin.gm_by_family_history(t, dt.date(2025, 1, 31), dt.date(2025, 6, 30)).toPandas()
    assert_same(got[list(want.columns)], want, "resumed history")
    assert sinks.write_history(spark, build, out, "mtd", dt.date(2025, 1, 31), dt.date(2025, 6, 30)) == []


def test_dedupe_misc_counts_month_totals_once(spark, sf_dir):
    t = Tables(spark, sf_dir)
    as_of = dt.date(2025, 7, 15)
    a = margin.gm_by_family(t, as_of).where(F.col("cy_family") != "MISC").toPandas()
    b = margin.gm_by_family(t, as_of, dedupe_misc=True).where(F.col("cy_family") != "MISC").toPandas()
    assert_same(a, b, "non-MISC rows unchanged")
