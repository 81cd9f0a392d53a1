"""Gross margin by product family.

For a period (normally one closed month) item-level sales are filtered to
delivered store merchandise, pre-aggregated per order item, matched to
non-repossessed invoices, costed with landed-cost parts (sign-reversed for
returns) and direct-ship freight, and rolled up to product family.  Ledger
freight of the month is allocated to families by their share of each
item-level freight part and of shipping volume; ledger discounts and burden
by sales and volume share.  The family P&L is shown in thousands with minor
families folded into MISC, and the report sets the last closed month (CY)
beside the month thirteen months earlier (PY).

Every function here takes a `Periods`: the windows to compute at once.  Rows
carry the end date of their window in ``month_end``, so CY and PY - or every
month of a history - come out of one scan of each fact table and one shuffle
per join, instead of one pipeline per month.

Scale notes: the item-grain joins are all keyed on order id; lookups
(categories) are broadcast; products and the fact-derived tables are joined
without hints so Spark broadcasts them only when measured small, and AQE
splits the hot product's partitions if products must be shuffled.
Everything after the family roll-up is a few rows per month; totals there are
window sums partitioned by month.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.numeric import MONEY_SUM, VOLUME_SUM, part_of, percent_text, ratio, whole, zero_if_one
from ..functions.periods import Periods, gm_periods, month_end, month_ends_between
from ..operators.joins import lookup
from ..sources.tables import Tables
from . import ledger

PARTS = ledger.FREIGHT_PARTS
ROLLUP_SUMS = ["net_sales", "net_units", "volume", *PARTS, "factory_cost"]


# --------------------------------------------------------------------------- sales side

def report_sales(tables: Tables, periods: Periods) -> DataFrame:
    """Item sales rows of the window(s) that pass the report filters, tagged with month_end."""
    sd = tables["sales_detail"].select(
        "category_id", "order_id", "order_item_id", "source_id", "product_id", "group_id",
        "net_units", "net_sales", "net_cost", "trans_date", "written_flag", "kit_status", "store_id",
        "product_type_id")
    return periods.restrict(sd, "trans_date").where(rules.report_sales_filter(sd))


PREAGG_KEYS = ["month_end", "category_id", "order_id", "order_item_id", "source_id", "product_id", "group_id"]


def _preagg(rows: DataFrame, extra_keys=()) -> DataFrame:
    """Sum report sales per order item and keys, after partitioning by order id.

    Every later join and aggregation of the item pipeline is keyed on order
    id, so with co-partitioning on key subsets allowed (see
    `retailbooks.session`) this is the only shuffle of item sales by order.
    """
    return rows.repartition("order_id").groupBy(*PREAGG_KEYS, *extra_keys).agg(
        F.sum("net_units").cast(MONEY_SUM).alias("net_units"),
        F.sum("net_sales").cast(MONEY_SUM).alias("net_sales"),
        F.sum("net_cost").cast(MONEY_SUM).alias("net_cost"))


def sales_detail_preagg(tables: Tables, periods: Periods) -> DataFrame:
    """Report-filtered item sales of the window(s), summed per order item and keys."""
    return _preagg(report_sales(tables, periods))


def usable_invoices(tables: Tables) -> DataFrame:
    """Invoice keys with their repossession code, repossessions and null codes removed."""
    inv = tables["invoice_headers"].select("order_id", "source_id", "repossession")
    return inv.where(rules.usable_invoice(F.col("repossession")))


def sales_invoice_join(tables: Tables, periods: Periods) -> DataFrame:
    """Pre-aggregated items joined to every usable invoice row of their order and source."""
    return sales_detail_preagg(tables, periods).join(usable_invoices(tables), ["order_id", "source_id"])


def direct_ship_freight(tables: Tables, periods: Periods) -> DataFrame:
    """Direct-ship freight per order item from product-info rows created inside the window."""
    ipi = tables["item_product_info"].select("order_id", "item_id", "addon3_cost", "date_created")
    ipi = periods.restrict(ipi, "date_created").repartition("order_id")
    return ipi.groupBy("month_end", "order_id", "item_id").agg(
        F.sum("addon3_cost").cast(MONEY_SUM).alias("direct_ship_freight"))


def sales_item_rollup(tables: Tables, periods: Periods) -> DataFrame:
    """Item sales with family, volume, returns-signed landed costs and factory cost.

    Products are joined to the filtered sales rows before the order-level
    pre-aggregation.  Product id is part of that aggregation's key, so the
    sums are the same as joining afterwards, but the product join is then
    followed by the order-id repartition: when products are too large to
    broadcast, adaptive execution can split the hot product's partition
    without forcing another shuffle, and every later step is keyed on order id.
    """
    prod = tables["products"].select(F.col("product_id").alias("p_product_id"), "cubic_feet", "piece_conv_factor")
    rows = report_sales(tables, periods)
    rows = rows.join(prod, rows["product_id"] == prod["p_product_id"], "left").drop("p_product_id")
    s = _preagg(rows, ["cubic_feet", "piece_conv_factor"]).join(usable_invoices(tables), ["order_id", "source_id"])
    cat = tables["categories"].select(F.col("category_id").alias("c_category_id"), "family")
    costs = tables["invoice_item_costs"].select(
        F.col("order_id").alias("c_order_id"), F.col("item_id").alias("c_item_id"),
        "addon1_cost", "addon2_cost", "landed_freight")
    dsf = direct_ship_freight(tables, periods).select(
        F.col("month_end").alias("d_month_end"), F.col("order_id").alias("d_order_id"),
        F.col("item_id").alias("d_item_id"), F.col("direct_ship_freight").alias("dsf"))
    j = (s.join(costs, (s["order_id"] == costs["c_order_id"]) & (s["order_item_id"] == costs["c_item_id"]), "left")
         .join(dsf, (s["order_id"] == dsf["d_order_id"]) & (s["order_item_id"] == dsf["d_item_id"])
               & (s["month_end"] == dsf["d_month_end"]), "left")
         .join(lookup(cat, tables, "categories"), s["category_id"] == cat["c_category_id"], "left"))
    sign = rules.return_sign(F.col("net_sales"))
    keys = ["month_end", "repossession", "order_id", "order_item_id", "product_id", "category_id",
            "cubic_feet", "piece_conv_factor", "family"]
    g = j.groupBy(*keys).agg(
        F.sum("net_sales").cast(MONEY_SUM).alias("net_sales"),
        F.sum("net_cost").cast(MONEY_SUM).alias("net_cost"),
        F.sum("net_units").cast(MONEY_SUM).alias("net_units"),
        F.sum(rules.shipping_volume(F.col("cubic_feet"), F.col("group_id"), F.col("net_units")))
        .cast(VOLUME_SUM).alias("volume"),
        F.sum(sign * F.col("addon1_cost")).cast(MONEY_SUM).alias("intl_freight"),
        F.sum(sign * F.col("addon2_cost")).cast(MONEY_SUM).alias("intl_duty"),
        F.sum(sign * F.col("landed_freight")).cast(MONEY_SUM).alias("domestic_freight"),
        F.coalesce(F.sum(sign * F.col("dsf")), F.lit(0)).cast(MONEY_SUM).alias("direct_ship_freight"),
    )
    landed = F.col("intl_freight") + F.col("intl_duty") + F.col("domestic_freight") + F.col("direct_ship_freight")
    return g.select(*keys, "net_sales", "net_cost", "net_units", "volume", *PARTS,
                    (F.col("net_cost") - landed).cast(MONEY_SUM).alias("factory_cost"))


def sales_family_rollup(items: DataFrame) -> DataFrame:
    """Item rollup summed per (month_end, family); null family is a family of its own."""
    return items.groupBy("month_end", "family").agg(
        F.sum("net_sales").cast(MONEY_SUM).alias("net_sales"),
        F.sum("net_units").cast(MONEY_SUM).alias("net_units"),
        F.sum("volume").cast(VOLUME_SUM).alias("volume"),
        *[F.sum(p).cast(MONEY_SUM).alias(p) for p in PARTS],
        F.sum("factory_cost").cast(MONEY_SUM).alias("factory_cost"))


def live_families(tables: Tables) -> DataFrame:
    """Families of current, non-obsolete merchandise products: the report's row set."""
    dp = tables["dim_products"].where(
        (F.col("obsolete") == 0) & (F.col("product_type_id") == rules.MERCH_PRODUCT_TYPE))
    return dp.groupBy("family_id").agg(F.count_distinct("product_key").cast("bigint").alias("products"))


# --------------------------------------------------------------------------- allocation and P&L

def month_ledger(tables: Tables, periods: Periods) -> DataFrame:
    """Per window end: the six freight columns and discounts of ledger rows dated exactly at the end.

    One conditional aggregation over the account totals gives both the
    freight pivot and the discount sum (each null when the month has no such
    account), instead of two aggregations joined back together.
    """
    accts = ledger.gl_month_accounts(tables, periods).where(F.col("period_ending_date") == F.col("month_end"))
    acct = F.col("account")
    aggs = [(-F.sum(F.when(acct.isin(*a), F.col("trans_amt")))).cast(MONEY_SUM).alias(name)
            for name, a in ledger.FREIGHT_ACCOUNTS.items()]
    disc = F.sum(F.when(ledger.in_text_range(acct, ledger.DISCOUNT_RANGE), F.col("trans_amt"))).cast(MONEY_SUM)
    return accts.groupBy("month_end").agg(*aggs, disc.alias("discounts"))


def with_month_totals(families: DataFrame) -> DataFrame:
    """Add each month's totals over all families (null family included)."""
    w = Window.partitionBy("month_end")
    cols = [F.sum(c).over(w).alias("tot_" + c) for c in ["net_sales", "volume", *PARTS]]
    return families.select("*", *cols)


def freight_allocation(families: DataFrame, month_gl: DataFrame) -> DataFrame:
    """Allocate the month's ledger freight to families (see module doc).

    freight = sum_k x_k - sum_k (x_k / T_k) * (T_k + G_k) - other * (volume / V).
    Since x_k is part of both sums, this is -sum_k (G_k * x_k / T_k) - other * volume / V,
    rounded half away from zero; null when any operand is null.  Both the
    raw value and the zero-for-null value are returned; the current-year
    report uses the latter, the prior-year report the former.
    """
    f = with_month_totals(families).join(
        month_gl.select("month_end", *[F.col(p).alias("gl_" + p) for p in PARTS], "other_freight", "burden",
                        "discounts"), "month_end", "left")
    parts = [part_of(F.col("gl_" + p), F.col(p), zero_if_one(F.col("tot_" + p))) for p in PARTS]
    parts.append(part_of(F.col("other_freight"), F.col("volume"), zero_if_one(F.col("tot_volume"))))
    raw = whole(-reduce(operator.add, parts))
    return f.select("*", raw.alias("freight_raw"), F.coalesce(raw, F.lit(0)).cast("decimal(18,0)").alias(
        "freight_zero"))


def family_pnl(tables: Tables, periods: Periods, dedupe_misc: bool = False) -> DataFrame:
    """Family P&L per window in thousands, with both freight variants.

    Columns: month_end, family, net_units, net_sales, sales_mix,
    factory_cost, freight_zero, freight_raw, burden.

    As published, the month's discounts and burden are summed once per
    member family into MISC (so MISC carries them several times);
    ``dedupe_misc`` counts them once per reported family instead.
    """
    items = sales_item_rollup(tables, periods)
    alloc = freight_allocation(sales_family_rollup(items), month_ledger(tables, periods))
    live = live_families(tables).select(F.col("family_id").alias("family"))
    # Both sides are a few rows per family here; Spark broadcasts by measured size.
    rows = alloc.join(live, "family")
    g = rows.groupBy("month_end", rules.report_family(F.col("family")).alias("family")).agg(
        F.sum("net_sales").alias("ns"), F.sum("net_units").alias("u"), F.sum("factory_cost").alias("fc"),
        F.sum("freight_zero").alias("frz"), F.sum("freight_raw").alias("frr"), F.sum("volume").alias("vol"),
        (F.max("discounts") if dedupe_misc else F.sum("discounts")).alias("ds"),
        (F.max("burden") if dedupe_misc else F.sum("burden")).alias("bu"),
        F.max("tot_net_sales").alias("tns"), F.max("tot_volume").alias("tv"))
    k = F.lit(1000)
    share = ratio(F.col("ns"), F.col("tns"))
    net_sales = whole(whole(F.col("ns") / k) - whole(part_of(F.col("ds"), F.col("ns"), F.col("tns")) / k))
    out = g.select(
        "month_end", "family",
        whole(F.col("u") / k).alias("net_units"),
        net_sales.alias("net_sales"),
        percent_text(share).alias("sales_mix"),
        whole(F.col("fc") / k).alias("factory_cost"),
        whole(F.col("frz") / k).alias("freight_zero"),
        whole(F.col("frr") / k).alias("freight_raw"),
        (-whole(part_of(F.col("bu"), F.col("vol"), F.col("tv")) / k)).alias("burden"),
    )
    return out.where(F.col("net_sales").isNotNull())


PNL_COLS = ["net_units", "net_sales", "sales_mix", "factory_cost", "freight", "burden"]

REPORT_COLS = ["mtd", "cy_family", "cy_net_units", "cy_net_sales", "cy_sales_mix", "cy_factory_cost", "cy_freight",
               "cy_burden", "py_family", "py_net_units", "py_net_sales", "py_sales_mix", "py_factory_cost",
               "py_freight", "py_burden", "cy_gm", "py_gm"]


def year_over_year(pnl: DataFrame, report_months, prior_offset_months: int) -> DataFrame:
    """Set each report month's family rows (CY) beside the rows ``prior_offset_months`` earlier (PY).

    Every P&L row is tagged with the reports it feeds - as CY of its own
    month and as PY of the month ``prior_offset_months`` later - and one
    grouping per (report month, family) lays the two side by side.  This is
    the left join of CY to PY on family, done without a self-join, so the
    P&L pipeline runs once however many months are reported.

    Output: mtd, family, has_cy, has_py and cy_*/py_* columns; CY uses the
    zero-for-null freight, PY the raw one.
    """
    months = F.array(*[F.lit(m) for m in report_months])
    roles = F.array(
        F.struct(F.col("month_end").alias("mtd"), F.lit("cy").alias("role")),
        F.struct(F.last_day(F.add_months("month_end", prior_offset_months)).alias("mtd"), F.lit("py").alias("role")))
    tagged = pnl.select("*", F.explode(F.filter(roles, lambda r: F.array_contains(months, r["mtd"]))).alias("r"))
    is_cy, is_py = F.col("r.role") == "cy", F.col("r.role") == "py"

    def pick(cond, col):
        return F.max(F.when(cond, F.col(col)))

    aggs = [F.max(is_cy).alias("has_cy"), F.max(is_py).alias("has_py"),
            F.max(F.when(is_cy, F.col("month_end"))).alias("cy_month_end"),
            F.max(F.when(is_py, F.col("month_end"))).alias("py_month_end")]
    for c in PNL_COLS:
        aggs.append(pick(is_cy, "freight_zero" if c == "freight" else c).alias("cy_" + c))
        aggs.append(pick(is_py, "freight_raw" if c == "freight" else c).alias("py_" + c))
    return tagged.groupBy(F.col("r.mtd").alias("mtd"), "family").agg(*aggs)


def _report(yoy: DataFrame) -> DataFrame:
    def gm(p):
        return (F.col(p + "net_sales") - F.col(p + "factory_cost") - F.col(p + "freight")
                - F.col(p + "burden")).cast("decimal(18,0)")

    out = yoy.where(F.col("has_cy")).select(
        "mtd", F.col("family").alias("cy_family"), *[F.col("cy_" + c) for c in PNL_COLS],
        F.when(F.col("has_py"), F.col("family")).alias("py_family"), *[F.col("py_" + c) for c in PNL_COLS],
        gm("cy_").alias("cy_gm"), gm("py_").alias("py_gm"))
    return out.select(*REPORT_COLS)


def gm_by_family(tables: Tables, as_of, prior_offset_months: int = 13, dedupe_misc: bool = False) -> DataFrame:
    """The gross-margin-by-family report for run date ``as_of``, ordered by CY family.

    ``prior_offset_months`` = 12 compares with the same month a year earlier
    instead of the published thirteen; ``dedupe_misc`` see `family_pnl`.
    """
    p = gm_periods(as_of, prior_offset_months)
    pnl = family_pnl(tables, Periods([p.current, p.prior]), dedupe_misc)
    return _report(year_over_year(pnl, [p.current.end], prior_offset_months)).orderBy("cy_family")


def gm_by_family_history(tables: Tables, first_month_end, last_month_end,
                         prior_offset_months: int = 13) -> DataFrame:
    """The report for every closed month in a range, computed in one pass over all months needed."""
    ends = month_ends_between(first_month_end, last_month_end)
    if not ends:
        raise ValueError("no month end in range")
    needed = sorted(set(ends) | {month_end(e, -prior_offset_months) for e in ends})
    pnl = family_pnl(tables, Periods.months(needed))
    return _report(year_over_year(pnl, ends, prior_offset_months))


def gm_py_only_families(tables: Tables, as_of, prior_offset_months: int = 13) -> DataFrame:
    """Prior-year family rows with no current-year row of the same family."""
    p = gm_periods(as_of, prior_offset_months)
    pnl = family_pnl(tables, Periods([p.current, p.prior]))
    yoy = year_over_year(pnl, [p.current.end], prior_offset_months)
    out = yoy.where(F.col("has_py") & ~F.col("has_cy"))
    return out.select("mtd", "py_month_end", F.col("family").alias("py_family"), "py_net_units", "py_net_sales",
                      "py_factory_cost", "py_freight", "py_burden")


def gm_family_trend(tables: Tables, first_month_end, last_month_end) -> DataFrame:
    """Each family's monthly P&L (as the current-year report shows it) for every month in a range.

    One pass over all months; gross margin is computed as in the report.
    """
    ends = month_ends_between(first_month_end, last_month_end)
    if not ends:
        raise ValueError("no month end in range")
    pnl = family_pnl(tables, Periods.months(ends))
    gm = (F.col("net_sales") - F.col("factory_cost") - F.col("freight_zero") - F.col("burden")).cast("decimal(18,0)")
    return pnl.select("month_end", "family", "net_units", "net_sales", "sales_mix", "factory_cost",
                      F.col("freight_zero").alias("freight"), "burden", gm.alias("gm"))


def gm_family_pnl(tables: Tables, from_date, to_date, zero_if_null: bool) -> DataFrame:
    """One period's family P&L (freight null-as-zero when ``zero_if_null``)."""
    pnl = family_pnl(tables, Periods.single(from_date, to_date))
    return pnl.select("month_end", "family", "net_units", "net_sales", "sales_mix", "factory_cost",
                      F.col("freight_zero" if zero_if_null else "freight_raw").alias("freight"), "burden")


def gm_freight_allocation(tables: Tables, from_date, to_date, zero_if_null: bool) -> DataFrame:
    periods = Periods.single(from_date, to_date)
    items = sales_item_rollup(tables, periods)
    alloc = freight_allocation(sales_family_rollup(items), month_ledger(tables, periods))
    return alloc.select("month_end", "family",
                        F.col("freight_zero" if zero_if_null else "freight_raw").alias("freight"),
                        "burden", "discounts")


# --------------------------------------------------------------------------- diagnostics

def family_sales_mix(tables: Tables, from_date, to_date) -> DataFrame:
    """Unrounded share of each family in the period's net sales and shipping volume."""
    fam = with_month_totals(sales_family_rollup(sales_item_rollup(tables, Periods.single(from_date, to_date))))

    def share(n, t):
        return F.when(F.col(t) == 0, F.lit(None)).otherwise(F.col(n).cast("double") / F.col(t).cast("double"))

    return fam.select("family", "net_sales", "volume", share("net_sales", "tot_net_sales").alias("sales_share"),
                      share("volume", "tot_volume").alias("volume_share"))


def gm_month_totals(tables: Tables, first_month_end, last_month_end) -> DataFrame:
    """Company-wide item-rollup totals per closed month: the report's denominators."""
    ends = month_ends_between(first_month_end, last_month_end)
    items = sales_item_rollup(tables, Periods.months(ends))
    agg = items.groupBy("month_end").agg(
        F.count("*").alias("items"),
        *[F.sum(c).cast(VOLUME_SUM if c == "volume" else MONEY_SUM).alias(c)
          for c in ["net_sales", "net_units", "volume", *PARTS, "factory_cost"]])
    spine = _month_spine(tables.spark, ends)
    out = spine.join(agg, "month_end", "left")
    return out.select("month_end", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                      "net_sales", "net_units", "volume", *PARTS, "factory_cost")


def _month_spine(spark, ends) -> DataFrame:
    """The requested month ends as a small DataFrame (one row per month asked for)."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(e) for e in ends])).alias("month_end"))


def freight_allocation_balance(tables: Tables, first_month_end, last_month_end) -> DataFrame:
    """Allocated family freight against ledger freight, per closed month."""
    ends = month_ends_between(first_month_end, last_month_end)
    periods = Periods.months(ends)
    items = sales_item_rollup(tables, periods)
    mgl = month_ledger(tables, periods)
    alloc = freight_allocation(sales_family_rollup(items), mgl).groupBy("month_end").agg(
        F.count("*").alias("families"), F.sum("freight_zero").alias("allocated"))
    led = mgl.select("month_end", (-sum(F.coalesce(F.col(c), F.lit(0)) for c in [*PARTS, "other_freight"]))
                     .alias("ledger_freight"))
    out = _month_spine(tables.spark, ends).join(alloc, "month_end", "left").join(led, "month_end", "left")
    allocated = F.coalesce("allocated", F.lit(0)).cast("decimal(38,0)")
    ledger_freight = F.coalesce("ledger_freight", F.lit(0)).cast(MONEY_SUM)
    return out.select("month_end", F.coalesce("families", F.lit(0)).cast("bigint").alias("families"),
                      allocated.alias("allocated"), ledger_freight.alias("ledger_freight"),
                      (allocated - ledger_freight).cast(MONEY_SUM).alias("difference"))


def freight_reconciliation(tables: Tables, first_month_end, last_month_end) -> DataFrame:
    """Ledger freight by part against item-level freight by part, per closed month."""
    ends = month_ends_between(first_month_end, last_month_end)
    periods = Periods.months(ends)
    totals = gm_month_totals(tables, first_month_end, last_month_end)
    mgl = month_ledger(tables, periods)
    parts = F.array(*[F.lit(p) for p in PARTS])
    led = mgl.select("month_end", F.map_from_arrays(parts, F.array(*[F.col(p) for p in PARTS])).alias("gl"))
    itm = totals.select("month_end", F.map_from_arrays(parts, F.array(*[F.col(p) for p in PARTS])).alias("it"))
    out = _month_spine(tables.spark, ends).join(led, "month_end", "left").join(itm, "month_end", "left")
    out = out.select("month_end", F.explode(parts).alias("part"), "gl", "it")
    ledger_v = F.col("gl")[F.col("part")].cast(MONEY_SUM)
    items_v = F.col("it")[F.col("part")].cast(MONEY_SUM)
    return out.select("month_end", "part", ledger_v.alias("ledger"), items_v.alias("items"),
                      (ledger_v - items_v).cast(MONEY_SUM).alias("difference"))


def gm_cost_gaps(tables: Tables, from_date, to_date) -> DataFrame:
    """Per family, items whose factory cost is unknown and the net cost left out."""
    items = sales_item_rollup(tables, Periods.single(from_date, to_date)).where(F.col("factory_cost").isNull())
    none = F.col("intl_freight").isNull() & F.col("intl_duty").isNull() & F.col("domestic_freight").isNull()
    return items.groupBy("family").agg(
        F.count("*").cast("bigint").alias("items"),
        F.sum(F.when(none, 1).otherwise(0)).cast("bigint").alias("no_cost_row"),
        F.sum("net_cost").cast(MONEY_SUM).alias("lost_net_cost"),
        F.sum("net_sales").cast(MONEY_SUM).alias("net_sales"))


def gm_dropped_sales(tables: Tables, from_date, to_date) -> DataFrame:
    """Sales the report cannot carry: no usable invoice, or a family that is not live."""
    periods = Periods.single(from_date, to_date)
    pre = sales_detail_preagg(tables, periods)
    inv_keys = usable_invoices(tables).select("order_id", "source_id").distinct()
    no_inv = pre.join(inv_keys, ["order_id", "source_id"], "left_anti")
    cat = tables["categories"].select(F.col("category_id").alias("c_category_id"), "family")
    no_inv = no_inv.join(lookup(cat, tables, "categories"), no_inv["category_id"] == cat["c_category_id"], "left").select(
        F.lit("no_invoice").alias("reason"), "family", "net_sales")
    fam = sales_family_rollup(sales_item_rollup(tables, periods))
    live = live_families(tables).select(F.col("family_id").alias("family"))
    not_live = fam.join(live, "family", "left_anti").select(
        F.lit("family_not_live").alias("reason"), "family", "net_sales")
    return no_inv.unionByName(not_live).groupBy("reason", "family").agg(
        F.count("*").cast("bigint").alias("items"), F.sum("net_sales").cast(MONEY_SUM).alias("net_sales"))


def gm_misc_multiplier(tables: Tables, from_date, to_date) -> DataFrame:
    """How many MISC member families have sales, and thus how often discounts and burden count."""
    periods = Periods.single(from_date, to_date)
    fam = sales_family_rollup(sales_item_rollup(tables, periods))
    live = live_families(tables).select(F.col("family_id").alias("family"))
    members = fam.join(live, "family").where(F.col("family").isin(*rules.MISC_FAMILIES)).agg(
        F.count_distinct("family")).scalar()
    mgl = month_ledger(tables, periods).select("burden", "discounts")
    # One output row built from scalar subqueries, each computed once.
    out = tables.spark.range(1).select(
        F.lit(periods.last).alias("month_end"), members.alias("members"),
        mgl.agg(F.max("discounts")).scalar().alias("discounts"),
        mgl.agg(F.max("burden")).scalar().alias("burden"))
    m = F.col("members").cast("bigint")
    return out.select("month_end", m.alias("members"), F.col("discounts").cast(MONEY_SUM).alias("discounts"),
                      F.col("burden").cast(MONEY_SUM).alias("burden"),
                      (F.col("discounts") * m).cast(MONEY_SUM).alias("misc_discounts"),
                      (F.col("burden") * m).cast(MONEY_SUM).alias("misc_burden"))


def product_volume_gaps(tables: Tables, from_date, to_date) -> DataFrame:
    """Sold products whose shipping volume cannot be computed (unknown, null or zero cubic feet).

    Items are summed per product before the product lookup, so a hot
    product collapses map-side instead of landing whole in one join task.
    """
    pre = sales_detail_preagg(tables, Periods.single(from_date, to_date))
    per_product = pre.groupBy("product_id").agg(
        F.count("*").alias("items"), F.sum("net_units").alias("net_units"), F.sum("net_sales").alias("net_sales"))
    prod = tables["products"].groupBy(F.col("product_id").alias("p_id")).agg(
        F.count("cubic_feet").alias("known"),
        F.max(F.when(F.col("cubic_feet") > 0, 1).otherwise(0)).alias("positive"),
        F.max(F.when(F.col("cubic_feet") == 0, 1).otherwise(0)).alias("zero"))
    j = per_product.join(prod, per_product["product_id"] == prod["p_id"], "left")
    reason = (F.when(F.col("p_id").isNull(), F.lit("no_product"))
              .when(F.col("known") == 0, F.lit("null_cubic_feet"))
              .when((F.col("zero") == 1) & (F.col("positive") == 0), F.lit("zero_cubic_feet")))
    return j.select("product_id", reason.alias("reason"), F.col("items").cast("bigint").alias("items"),
                    F.col("net_units").cast(MONEY_SUM).alias("net_units"),
                    F.col("net_sales").cast(MONEY_SUM).alias("net_sales")).where(F.col("reason").isNotNull())
