"""Completed sales by finance plan.

The report compares completed invoice amounts and order counts of the
current month to date with the same calendar month a year earlier.  Invoices
are attached to their finance plan and plan group, summed per invoice day,
then rolled up three ways and stacked:

* CashTable: every plan group, renamed for display (Third Party -> Cash,
  ON-Account -> Revolving, Same As Cash -> EPNI);
* RevolvingTable: plans of the ON-Account group, minor plans folded to Other;
* ENI: every plan whose id starts with ENI.

Eight grand totals are then appended to every row.

Plan scale: one scan of ``invoice_headers`` with the span filter pushed to
parquet; the plan lookups are hand-kept code lists and are broadcast; one
shuffle for the day-level distinct count; all later steps work on the tiny
day-level result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.numeric import MONEY_SUM, money
from ..functions.periods import month_ends_between, plan_windows
from ..operators.joins import lookup
from ..sources.tables import Tables

MEASURES = ["current_amt", "prior_amt", "current_orders", "prior_orders"]

TOTALS = ["tot_current_amt", "tot_current_orders", "prior_tot_amt", "prior_tot_orders",
          "tot_revolving_amt", "tot_prior_revolving_amt", "tot_epni_amt", "tot_prior_epni_amt"]


def completed_invoices(tables: Tables) -> DataFrame:
    inv = tables["invoice_headers"]
    return inv.where(F.col("trans_code_id") == rules.COMPLETED_TRANS_CODE)


def attach_plans(invoices: DataFrame, tables: Tables) -> DataFrame:
    """Left-join plans on the exact payment type id, then plan groups.

    A payment type matching k plan rows yields k rows (fan-out is part of the
    report's arithmetic); unmatched rows keep null plan columns.
    """
    plans = tables["finance_plans"].select("plan_id", "group_id")
    groups = tables["plan_groups"].select(F.col("group_id").alias("pg_group_id"), "group_name")
    out = invoices.join(lookup(plans, tables, "finance_plans"), invoices["finance_payment_type_id"] == plans["plan_id"], "left")
    return out.join(lookup(groups, tables, "plan_groups"), out["group_id"] == groups["pg_group_id"], "left").drop("pg_group_id")


def plan_dim_chain(tables: Tables) -> DataFrame:
    """Every completed invoice row with its plan and plan group attached."""
    inv = completed_invoices(tables).select(
        "order_id", "source_id", "invoice_date", "tot_invc_amt", "finance_payment_type_id", "loaded_at")
    return attach_plans(inv, tables).select(
        "order_id", "source_id", "invoice_date", "tot_invc_amt", "finance_payment_type_id",
        "loaded_at", "plan_id", "group_id", "group_name")


def _report_keys(df: DataFrame) -> DataFrame:
    """Plan id and plan group as the report shows them: 'Cash' when missing."""
    return df.select(
        "*",
        F.coalesce(F.col("finance_payment_type_id"), F.lit("Cash")).alias("r_plan_id"),
        F.coalesce(F.col("group_name"), F.lit("Cash")).alias("r_group_name"),
    )


def completed_with_groups(tables: Tables, cols=("order_id", "invoice_date", "tot_invc_amt")) -> DataFrame:
    """Completed invoice rows with report plan id and group name (fan-out kept)."""
    inv = completed_invoices(tables).select(*cols, "finance_payment_type_id")
    out = _report_keys(attach_plans(inv, tables))
    return out.select(*cols, F.col("r_plan_id").alias("plan_id"), F.col("r_group_name").alias("group_name"))


def plan_daily_sales(tables: Tables, end) -> DataFrame:
    """Completed invoice amount and distinct orders per (day, plan id, group) over the span.

    Every invoice day of the thirteen-month span gets its row, including days
    in neither window (their window columns are null): the roll-ups show such
    plans with zero sums.
    """
    w = plan_windows(end)
    inv = completed_invoices(tables).where(w.span.contains(F.col("invoice_date")))
    inv = inv.select("order_id", "invoice_date", "tot_invc_amt", "finance_payment_type_id")
    joined = _report_keys(attach_plans(inv, tables))
    daily = joined.groupBy(
        F.col("invoice_date"), F.col("r_plan_id").alias("plan_id"), F.col("r_group_name").alias("group_name")
    ).agg(
        F.sum("tot_invc_amt").alias("amt"),
        F.count_distinct("order_id").alias("orders"),
    )
    in_cur = w.current.contains(F.col("invoice_date"))
    in_prior = w.prior.contains(F.col("invoice_date"))
    return daily.select(
        "invoice_date",
        F.last_day("invoice_date").alias("month_end"),
        "plan_id",
        "group_name",
        money(F.when(in_cur, F.col("amt"))).alias("current_amt"),
        money(F.when(in_prior, F.col("amt"))).alias("prior_amt"),
        F.when(in_cur, F.col("orders")).cast("bigint").alias("current_orders"),
        F.when(in_prior, F.col("orders")).cast("bigint").alias("prior_orders"),
        money(F.col("amt")).alias("total_amt"),
    )


def _sum_measures():
    return [
        F.sum(F.coalesce("current_amt", F.lit(0))).cast(MONEY_SUM).alias("current_amt"),
        F.sum(F.coalesce("prior_amt", F.lit(0))).cast(MONEY_SUM).alias("prior_amt"),
        F.sum(F.coalesce("current_orders", F.lit(0))).cast("bigint").alias("current_orders"),
        F.sum(F.coalesce("prior_orders", F.lit(0))).cast("bigint").alias("prior_orders"),
    ]


ROLLUP_COLS = ["type", "rollup_key", "group_name", *MEASURES]


def rename_rollup(daily: DataFrame) -> DataFrame:
    """CashTable roll-up: sums by renamed group; the display name renames once more."""
    out = daily.groupBy(rules.plan_group_key(F.col("group_name")).alias("rollup_key")).agg(*_sum_measures())
    return out.select(F.lit("CashTable").alias("type"), "rollup_key",
                      rules.plan_group_display(F.col("rollup_key")).alias("group_name"), *MEASURES)


def revolving_bucket(daily: DataFrame) -> DataFrame:
    """RevolvingTable roll-up: ON-Account plans by plan id, minor plans folded to Other."""
    src = daily.where(F.col("group_name") == rules.REVOLVING_GROUP)
    out = src.groupBy(rules.revolving_bucket(F.col("plan_id")).alias("rollup_key")).agg(*_sum_measures())
    return out.select(F.lit("RevolvingTable").alias("type"), "rollup_key",
                      F.col("rollup_key").alias("group_name"), *MEASURES)


def eni_rollup(daily: DataFrame) -> DataFrame:
    """ENI roll-up: one row per plan id starting with ENI, whatever its group."""
    src = daily.where(F.col("plan_id").startswith(rules.ENI_PREFIX))
    out = src.groupBy(F.col("plan_id").alias("rollup_key")).agg(*_sum_measures())
    return out.select(F.lit("ENI").alias("type"), "rollup_key", F.col("rollup_key").alias("group_name"), *MEASURES)


def three_rollups(daily: DataFrame, keys=(), norm=rules.exact) -> DataFrame:
    """The three roll-ups stacked with a sort rank, in one pass over the day rows.

    Each day row is tagged with every roll-up it belongs to (one to three
    tags), exploded and grouped once; the result equals the union of
    `rename_rollup`, `revolving_bucket` and `eni_rollup`.  ``keys`` are extra
    grouping columns (the report month when several reports are built at
    once).  ``norm`` is the text comparison: `rules.exact` by default,
    `rules.loose` for the case- and trailing-blank-insensitive variant, where
    roll-up keys equal under it are grouped and shown by their smallest
    spelling.
    """
    ci = norm is not rules.exact
    g, p = F.col("group_name"), F.col("plan_id")
    eni = norm(p).startswith(norm(F.lit(rules.ENI_PREFIX))) if ci else p.startswith(rules.ENI_PREFIX)
    tags = F.array(
        F.struct(F.lit("CashTable").alias("type"), rules.plan_group_key(g, ci).alias("rollup_key")),
        F.when(norm(g) == norm(F.lit(rules.REVOLVING_GROUP)),
               F.struct(F.lit("RevolvingTable").alias("type"), rules.revolving_bucket(p, ci).alias("rollup_key"))),
        F.when(eni, F.struct(F.lit("ENI").alias("type"), p.alias("rollup_key"))),
    )
    exploded = daily.select(*keys, F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("t"), *MEASURES)
    exploded = exploded.select(*keys, "t.type", "t.rollup_key", *MEASURES)
    if ci:
        out = exploded.groupBy(*keys, "type", norm(F.col("rollup_key")).alias("_k")).agg(
            F.min("rollup_key").alias("rollup_key"), *_sum_measures()).drop("_k")
    else:
        out = exploded.groupBy(*keys, "type", "rollup_key").agg(*_sum_measures())
    display = F.when(F.col("type") == "CashTable", rules.plan_group_display(F.col("rollup_key"), ci)).otherwise(
        F.col("rollup_key"))
    return out.select(*keys, "type", "rollup_key", display.alias("group_name"), *MEASURES,
                      rules.sort_order(display, norm).alias("sort_order"))


def _total_columns(w=None, norm=rules.exact):
    cash = F.col("type") == "CashTable"
    rev = norm(F.col("group_name")) == norm(F.lit("Revolving"))
    epni = norm(F.col("group_name")) == norm(F.lit("EPNI"))

    def s(cond, c, t):
        total = F.sum(F.when(cond, F.col(c)))
        return (total.over(w) if w is not None else total).cast(t)

    return [
        s(cash, "current_amt", MONEY_SUM).alias("tot_current_amt"),
        s(cash, "current_orders", "bigint").alias("tot_current_orders"),
        s(cash, "prior_amt", MONEY_SUM).alias("prior_tot_amt"),
        s(cash, "prior_orders", "bigint").alias("prior_tot_orders"),
        s(rev, "current_amt", MONEY_SUM).alias("tot_revolving_amt"),
        s(rev, "prior_amt", MONEY_SUM).alias("tot_prior_revolving_amt"),
        s(epni, "current_amt", MONEY_SUM).alias("tot_epni_amt"),
        s(epni, "prior_amt", MONEY_SUM).alias("tot_prior_epni_amt"),
    ]


def grand_totals(rollups: DataFrame) -> DataFrame:
    """The eight report totals as one row; a total over no rows is null."""
    return rollups.agg(*_total_columns())


def with_grand_totals(rollups: DataFrame, keys=(), norm=rules.exact) -> DataFrame:
    """Append the eight totals to every roll-up row.

    The totals are window sums over the roll-up rows of the same report
    (``keys``).  The roll-up holds a few dozen rows per report, so the window
    is cheap, and unlike a join to a separately aggregated total it does not
    make Spark compute the invoice pipeline a second time.
    """
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return rollups.select("*", *_total_columns(w, norm))


def plan_sales_by_plan(tables: Tables, end) -> DataFrame:
    """The completed-sales-by-plan report for run date ``end``."""
    rollups = three_rollups(plan_daily_sales(tables, end))
    return with_grand_totals(rollups).select(*ROLLUP_COLS, "sort_order", *TOTALS)


def plan_sales_history(tables: Tables, first_end, last_end) -> DataFrame:
    """The report for every month end in [first_end, last_end], keyed by ``report_end``.

    One pass: each completed invoice row is tagged with the (at most two)
    report months whose windows hold it - its own month as current window and
    the month twelve later as prior window - then the day-level aggregation,
    roll-ups and totals run once, grouped by report month.  Day rows inside
    the thirteen-month span of a report but in neither window still give that
    report its (zero) rows, as the single-month report does.
    """
    ends = month_ends_between(first_end, last_end)
    if not ends:
        raise ValueError("no month end in range")
    spine = F.array(*[F.lit(e) for e in ends])
    inv = completed_invoices(tables).where(
        F.col("invoice_date").between(F.lit(plan_windows(ends[0]).span.start), F.lit(ends[-1])))
    inv = inv.select("order_id", "invoice_date", "tot_invc_amt", "finance_payment_type_id")
    joined = _report_keys(attach_plans(inv, tables))
    daily = joined.groupBy(
        "invoice_date", F.col("r_plan_id").alias("plan_id"), F.col("r_group_name").alias("group_name")
    ).agg(F.sum("tot_invc_amt").alias("amt"), F.count_distinct("order_id").alias("orders"))
    # A day belongs to the reports of its month and the 12 months after it.
    m = F.last_day("invoice_date")
    reports = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(12)), lambda k: F.last_day(F.add_months(m, k))),
        lambda e: F.array_contains(spine, e))
    tagged = daily.select("*", F.explode(reports).alias("report_end"))
    rep = F.col("report_end")
    in_cur = F.last_day("invoice_date") == rep
    in_prior = F.last_day("invoice_date") == F.last_day(F.add_months(rep, -12))
    tagged = tagged.select(
        "report_end", "plan_id", "group_name",
        F.when(in_cur, F.col("amt")).alias("current_amt"),
        F.when(in_prior, F.col("amt")).alias("prior_amt"),
        F.when(in_cur, F.col("orders")).alias("current_orders"),
        F.when(in_prior, F.col("orders")).alias("prior_orders"),
    )
    rollups = three_rollups(tagged, keys=["report_end"])
    out = with_grand_totals(rollups, keys=["report_end"])
    return out.select("report_end", *ROLLUP_COLS, "sort_order", *TOTALS)


def plan_additive_counts(tables: Tables, end) -> DataFrame:
    """Per window and group: the report's additive order count beside the true distinct count."""
    w = plan_windows(end)
    daily = plan_daily_sales(tables, end)
    additive = daily.groupBy("group_name").agg(
        F.sum("current_orders").alias("current"), F.sum("prior_orders").alias("prior"))
    base = completed_with_groups(tables).where(
        w.current.contains(F.col("invoice_date")) | w.prior.contains(F.col("invoice_date")))
    period = F.when(w.current.contains(F.col("invoice_date")), F.lit("current")).otherwise(F.lit("prior"))
    distinct = base.groupBy(period.alias("period"), "group_name").agg(
        F.count_distinct("order_id").cast("bigint").alias("distinct_orders"),
        F.sum("tot_invc_amt").cast(MONEY_SUM).alias("amount"))
    add_long = additive.select("group_name", F.stack(F.lit(2), F.lit("current"), "current", F.lit("prior"), "prior")
                               .alias("period", "additive_orders"))
    out = distinct.join(add_long, ["period", "group_name"], "left")
    return out.select("period", "group_name", F.col("additive_orders").cast("bigint").alias("additive_orders"),
                      "distinct_orders", "amount")


def plan_month_order_counts(tables: Tables) -> DataFrame:
    """Per month and group: distinct orders against the sum of (day, plan) distinct counts."""
    base = completed_with_groups(tables)
    day = base.groupBy("invoice_date", "plan_id", "group_name").agg(
        F.count_distinct("order_id").alias("day_orders"), F.sum("tot_invc_amt").alias("amt"))
    by_day = day.groupBy(F.last_day("invoice_date").alias("month_end"), "group_name").agg(
        F.sum("day_orders").cast("bigint").alias("day_order_sum"), F.sum("amt").cast(MONEY_SUM).alias("amount"))
    month = base.groupBy(F.last_day("invoice_date").alias("month_end"), "group_name").agg(
        F.count_distinct("order_id").cast("bigint").alias("month_orders"))
    out = month.join(by_day, ["month_end", "group_name"])
    return out.select("month_end", "group_name", "month_orders", "day_order_sum",
                      (F.col("day_order_sum") - F.col("month_orders")).alias("excess"), "amount")


def plan_month_orders_approx(tables: Tables, lg_k: int = 12) -> DataFrame:
    """Approximate distinct completed orders per month and group, from mergeable sketches."""
    from .sales import approx_distinct
    base = completed_with_groups(tables)
    return base.groupBy(F.last_day("invoice_date").alias("month_end"), "group_name").agg(
        approx_distinct("order_id", lg_k).alias("orders_approx"),
        F.sum("tot_invc_amt").cast(MONEY_SUM).alias("amount"))


def plan_group_month_share(tables: Tables) -> DataFrame:
    """Each plan group's share of its month's completed invoice amount."""
    base = completed_with_groups(tables)
    g = base.groupBy(F.last_day("invoice_date").alias("month_end"), "group_name").agg(
        F.sum("tot_invc_amt").cast(MONEY_SUM).alias("amount"))
    # Window over the small month x group result, partitioned by month.
    month_amount = F.sum("amount").over(Window.partitionBy("month_end")).cast(MONEY_SUM)
    g = g.select("*", month_amount.alias("month_amount"))
    share = F.when(F.col("month_amount") == 0, F.lit(None)).otherwise(
        F.col("amount").cast("double") / F.col("month_amount").cast("double"))
    return g.select("month_end", "group_name", "amount", "month_amount", share.alias("share"))


def plan_mtd_running(tables: Tables) -> DataFrame:
    """Month-to-date amount and distinct orders per group for every invoice day.

    Distinct month-to-date orders are counted from each order's first
    invoice day in the month, so the running count is a running sum and no
    set of order ids is ever collected per group.
    """
    base = completed_with_groups(tables).select(
        "group_name", "invoice_date", "order_id", "tot_invc_amt", F.last_day("invoice_date").alias("m"))
    day = base.groupBy("group_name", "m", "invoice_date").agg(
        F.sum("tot_invc_amt").alias("day_amt"), F.count_distinct("order_id").alias("day_orders"))
    first_day = base.groupBy("group_name", "m", "order_id").agg(F.min("invoice_date").alias("invoice_date"))
    new_orders = first_day.groupBy("group_name", "m", "invoice_date").agg(F.count("*").alias("new_orders"))
    out = day.join(new_orders, ["group_name", "m", "invoice_date"], "left")
    run = Window.partitionBy("group_name", "m").orderBy("invoice_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return out.select(
        "group_name", "invoice_date",
        F.col("day_amt").cast(MONEY_SUM).alias("day_amt"),
        F.col("day_orders").cast("bigint").alias("day_orders"),
        F.sum("day_amt").over(run).cast(MONEY_SUM).alias("mtd_amt"),
        F.sum(F.coalesce("new_orders", F.lit(0))).over(run).cast("bigint").alias("mtd_orders"),
    )


def plan_store_month_sales(tables: Tables) -> DataFrame:
    """Completed invoice amount and distinct orders per store, month and plan group."""
    base = completed_with_groups(tables, cols=("order_id", "invoice_date", "tot_invc_amt", "store_id"))
    return base.groupBy("store_id", F.last_day("invoice_date").alias("month_end"), "group_name").agg(
        F.sum("tot_invc_amt").cast(MONEY_SUM).alias("amount"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count("*").cast("bigint").alias("rows"))


def plan_unmapped_ids(tables: Tables) -> DataFrame:
    """Completed payment plan ids that reach no plan group, with their volume."""
    inv = completed_invoices(tables).where(F.col("finance_payment_type_id").isNotNull())
    plans = tables["finance_plans"].select("plan_id", "group_id")
    groups = tables["plan_groups"].select(F.col("group_id").alias("g"), F.lit(True).alias("known"))
    plan_status = plans.join(lookup(groups, tables, "plan_groups"), plans["group_id"] == groups["g"], "left").groupBy("plan_id").agg(
        F.max(F.coalesce("known", F.lit(False))).alias("has_group"))
    per_id = inv.groupBy("finance_payment_type_id").agg(
        F.count("*").alias("rows"), F.count_distinct("order_id").alias("orders"),
        F.sum("tot_invc_amt").cast(MONEY_SUM).alias("amount"),
        F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"))
    j = per_id.join(lookup(plan_status, tables, "finance_plans"), per_id["finance_payment_type_id"] == plan_status["plan_id"], "left")
    reason = F.when(F.col("plan_id").isNull(), F.lit("no_plan")).when(~F.col("has_group"), F.lit("no_group"))
    return j.select("finance_payment_type_id", reason.alias("reason"), F.col("rows").cast("bigint").alias("rows"),
                    F.col("orders").cast("bigint").alias("orders"), "amount", "first_date", "last_date"
                    ).where(F.col("reason").isNotNull())


def plan_id_collation_gaps(tables: Tables) -> DataFrame:
    """Payment ids that match a plan only when case and surrounding blanks are ignored."""
    inv = tables["invoice_headers"].where(F.col("finance_payment_type_id").isNotNull())
    plans = tables["finance_plans"].select("plan_id").distinct()
    per_id = inv.groupBy("finance_payment_type_id").agg(
        F.count("*").cast("bigint").alias("rows"), F.sum("tot_invc_amt").cast(MONEY_SUM).alias("amount"))
    exact = per_id.join(lookup(plans, tables, "finance_plans"), per_id["finance_payment_type_id"] == plans["plan_id"], "left_anti")
    norm = plans.select(F.upper(F.trim(F.col("plan_id"), F.lit(" "))).alias("norm"), "plan_id").groupBy(
        "norm").agg(F.min("plan_id").alias("matched_plan"))
    j = exact.join(lookup(norm, tables, "finance_plans"), F.upper(F.trim(exact["finance_payment_type_id"], F.lit(" "))) == norm["norm"])
    return j.select("finance_payment_type_id", "matched_plan", "rows", "amount")


def plan_sales_by_plan_collated(tables: Tables, end) -> DataFrame:
    """The plan report with text compared case-insensitively and blind to trailing blanks.

    This is how the database the report was written for compares text by
    default.  Plan ids join plans on their normal form (upper case, trailing
    blanks removed), the completed-code test ignores trailing blanks, group
    renames and plan folding replace substrings case-insensitively, and
    roll-up keys equal under the normal form are one row, shown by their
    smallest spelling, so the result does not depend on row order.
    """
    norm = rules.loose
    w = plan_windows(end)
    inv = tables["invoice_headers"].where(norm(F.col("trans_code_id")) == norm(F.lit(rules.COMPLETED_TRANS_CODE)))
    inv = inv.where(w.span.contains(F.col("invoice_date"))).select(
        "order_id", "invoice_date", "tot_invc_amt", "finance_payment_type_id")
    plans = tables["finance_plans"].select(norm(F.col("plan_id")).alias("plan_norm"), "group_id")
    groups = tables["plan_groups"].select(F.col("group_id").alias("pg_group_id"), "group_name")
    j = inv.join(lookup(plans, tables, "finance_plans"), norm(inv["finance_payment_type_id"]) == plans["plan_norm"], "left")
    j = j.join(lookup(groups, tables, "plan_groups"), j["group_id"] == groups["pg_group_id"], "left")
    j = _report_keys(j)
    daily = j.groupBy("invoice_date", norm(F.col("r_plan_id")).alias("pn"), norm(F.col("r_group_name")).alias("gn")
                      ).agg(F.min("r_plan_id").alias("plan_id"), F.min("r_group_name").alias("group_name"),
                            F.sum("tot_invc_amt").alias("amt"), F.count_distinct("order_id").alias("orders"))
    in_cur = w.current.contains(F.col("invoice_date"))
    in_prior = w.prior.contains(F.col("invoice_date"))
    daily = daily.select(
        "plan_id", "group_name",
        F.when(in_cur, F.col("amt")).alias("current_amt"), F.when(in_prior, F.col("amt")).alias("prior_amt"),
        F.when(in_cur, F.col("orders")).alias("current_orders"),
        F.when(in_prior, F.col("orders")).alias("prior_orders"))
    rollups = three_rollups(daily, norm=norm)
    return with_grand_totals(rollups, norm=norm).select(*ROLLUP_COLS, "sort_order", *TOTALS)


def trailing_12m_plan_sales(tables: Tables) -> DataFrame:
    """Trailing twelve-month completed amount per plan group on a gap-free month grid."""
    from ..operators.trailing import trailing_sum_on_grid
    base = completed_with_groups(tables)
    monthly = base.groupBy("group_name", F.last_day("invoice_date").alias("month_end")).agg(
        F.sum("tot_invc_amt").alias("amount"))
    out = trailing_sum_on_grid(monthly, keys=["group_name"], month_col="month_end", value="amount",
                               months=12, month_end=True)
    return out.select("group_name", "month_end", F.col("amount").cast(MONEY_SUM).alias("amount"),
                      F.col("t12m").cast(MONEY_SUM).alias("t12m_amount"),
                      F.col("months_in_window").cast("int").alias("months_in_window"))
