"""Item-level sales and invoice history views and data-quality checks.

These jobs read whole tables; each is a single declarative aggregation or
join that Spark partitions by its grouping keys.  Wide distinct counts and
quantiles use Spark's sketch aggregates where the view allows an estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.numeric import MONEY_SUM, VOLUME_SUM
from ..functions.periods import Periods
from ..operators.joins import dealt_by_order, lookup
from ..operators.trailing import on_month_grid, trailing_sum_on_grid
from ..sources.schemas import SCHEMAS
from ..sources.tables import Tables

SALES_COLS = [f.name for f in SCHEMAS["sales_detail"].fields]
SALES_RECORD = [c for c in SALES_COLS if c != "loaded_at"]
INVOICE_COLS = [f.name for f in SCHEMAS["invoice_headers"].fields]


def with_family(sd: DataFrame, tables: Tables) -> DataFrame:
    """Attach category family; k matching categories give k rows, none gives null."""
    cat = tables["categories"].select(F.col("category_id").alias("c_category_id"), "family")
    return sd.join(lookup(cat, tables, "categories"), sd["category_id"] == cat["c_category_id"], "left").drop("c_category_id")


def sales_detail_rejects(tables: Tables, from_date, to_date) -> DataFrame:
    """Rows of the window counted by the first report filter they fail ('kept' if none)."""
    sd = Periods.single(from_date, to_date).restrict(
        tables["sales_detail"].select("trans_date", "written_flag", "kit_status", "store_id", "product_type_id",
                                      "net_sales"), "trans_date")
    c = F.col
    reason = (F.when(c("written_flag").isNull() | (c("written_flag") != rules.DELIVERED_FLAG), "written")
              .when(c("kit_status") == rules.KIT_MEMBER, "kit_member")
              .when(c("kit_status").isNull(), "no_kit_status")
              .when(c("store_id") == rules.WAREHOUSE_STORE, "warehouse")
              .when(c("store_id").isNull(), "no_store")
              .when(c("product_type_id").isNull() | (c("product_type_id") != rules.MERCH_PRODUCT_TYPE),
                    "product_type")
              .otherwise("kept"))
    return sd.groupBy(reason.alias("reason")).agg(
        F.count("*").cast("bigint").alias("rows"), F.sum("net_sales").cast(MONEY_SUM).alias("net_sales"))


def sales_detail_repeats(tables: Tables) -> DataFrame:
    """Groups of two or more rows equal in every column but the load time."""
    # Grouping by every business column compares nulls as equal.  Records are
    # almost all distinct, so rows are partitioned by order id once and grouped
    # within partitions, with no second shuffle.
    sd = dealt_by_order(tables["sales_detail"])
    g = sd.groupBy(*SALES_RECORD).agg(F.count("*").alias("copies"),
                                      F.count_distinct("loaded_at").alias("load_times"))
    g = g.where(F.col("copies") > 1)
    return g.select("order_id", "order_item_id", "source_id", "trans_date", "net_units", "net_sales",
                    F.col("copies").cast("bigint").alias("copies"),
                    F.col("load_times").cast("bigint").alias("load_times"),
                    (F.col("net_sales") * (F.col("copies") - 1)).cast(MONEY_SUM).alias("extra_net_sales"))


def sales_detail_current_state(tables: Tables) -> DataFrame:
    """One row per distinct sales record at its latest load time, with its copy count."""
    return dealt_by_order(tables["sales_detail"]).groupBy(*SALES_RECORD).agg(
        F.max("loaded_at").alias("loaded_at"), F.count("*").cast("bigint").alias("copies")
    ).select(*SALES_COLS, "copies")


def invoice_current_state(invoices: DataFrame) -> DataFrame:
    """Latest loaded version per invoice key (order, source, invoice date), with version count.

    Ties on load time go to the greatest amount; equal rows collapse.  The
    pick is a max over a struct ordered (loaded_at, tot_invc_amt, rest), a
    plain aggregate that combines map-side, so even a key with very many
    versions never gathers its rows in one place.
    """
    key = ["order_id", "source_id", "invoice_date"]
    rest = [c for c in INVOICE_COLS if c not in key and c not in ("loaded_at", "tot_invc_amt")]
    # Partitioned by order id once: de-duplication and the per-key pick both
    # run within partitions.
    versions = dealt_by_order(invoices).select(
        *key, F.struct(*[c for c in INVOICE_COLS if c not in key]).alias("v")).distinct()
    g = versions.groupBy(*key).agg(
        F.max(F.struct(F.col("v.loaded_at"), F.col("v.tot_invc_amt"), *[F.col("v." + c) for c in rest])).alias("w"),
        F.count("*").cast("bigint").alias("versions"))
    return g.select(*key, *[F.col("w." + c).alias(c) for c in INVOICE_COLS if c not in key], "versions")


def store_month_sales(tables: Tables) -> DataFrame:
    sd = tables["sales_detail"]
    return sd.groupBy("store_id", F.last_day("trans_date").alias("month_end")).agg(
        F.sum("net_sales").cast(MONEY_SUM).alias("net_sales"),
        F.sum("net_cost").cast(MONEY_SUM).alias("net_cost"),
        F.sum("gross_profit").cast(MONEY_SUM).alias("gross_profit"),
        F.count("*").cast("bigint").alias("rows"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(F.when(F.col("net_units") < 0, 1)).cast("bigint").alias("return_rows"))


def top_products_month(tables: Tables, k: int = 10) -> DataFrame:
    """The k products with the highest net sales per month (ties by product id)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    sd = tables["sales_detail"]
    g = sd.groupBy(F.last_day("trans_date").alias("month_end"), "product_id").agg(
        F.sum("net_sales").alias("net_sales"), F.count("*").cast("bigint").alias("rows")).where(
        F.col("net_sales").isNotNull())
    # Ranking runs per month over the (month, product) aggregate; Spark keeps
    # only the top k per partition before the final sort (WindowGroupLimit).
    w = Window.partitionBy("month_end").orderBy(F.desc("net_sales"), F.asc("product_id"))
    r = g.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    return r.select("month_end", F.col("rank").cast("int").alias("rank"), "product_id",
                    F.col("net_sales").cast(MONEY_SUM).alias("net_sales"), "rows")


def product_month_volume(tables: Tables) -> DataFrame:
    """Volume and units per product and month under the report's volume rule.

    Rows are first summed per (month, product, direct-ship flag) - the volume
    rule is constant within such a group once the product's cubic feet are
    known - so the hot product collapses map-side before the product lookup.
    """
    sd = tables["sales_detail"].select("trans_date", "product_id", "group_id", "net_units")
    drct = F.coalesce(F.col("group_id").startswith(rules.DIRECT_SHIP_PREFIX), F.lit(False))
    part = sd.groupBy(F.last_day("trans_date").alias("month_end"), "product_id", drct.alias("drct")).agg(
        F.count("*").alias("rows"), F.sum("net_units").alias("units"))
    prod = tables["products"].select(F.col("product_id").alias("p_id"), "cubic_feet")
    j = part.join(prod, part["product_id"] == prod["p_id"], "left")
    vol = (F.when(F.col("cubic_feet") == 0, F.lit(0)).when(F.col("drct"), F.lit(0))
           .otherwise(F.col("cubic_feet") * F.col("units")))
    return j.groupBy("month_end", "product_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("units").cast(MONEY_SUM).alias("net_units"),
        F.sum(vol).cast(VOLUME_SUM).alias("volume"),
        F.max(F.col("p_id").isNotNull()).alias("known_product"))


def approx_distinct(col: str, lg_k: int = 12):
    """Distinct-count estimate from a DataSketches HLL sketch (about 1.6% relative error).

    Small groups stay exact: the sketch keeps a list of hashed values until
    it fills, and switches to 2^lg_k registers only for large groups.
    Sketches merge map-side, so no group's values are ever gathered in one
    place.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))
    return F.greatest(F.round(est), F.lit(1)).cast("bigint")


def product_month_orders_approx(tables: Tables, lg_k: int = 12) -> DataFrame:
    """Approximate distinct orders per product and month, hot product included."""
    sd = tables["sales_detail"]
    return sd.groupBy(F.last_day("trans_date").alias("month_end"), "product_id").agg(
        F.count("*").cast("bigint").alias("rows"), approx_distinct("order_id", lg_k).alias("orders_approx"))


def family_month_returns(tables: Tables) -> DataFrame:
    sd = with_family(tables["sales_detail"].select("trans_date", "category_id", "net_units", "net_sales"), tables)
    ret = F.col("net_units") < 0
    g = sd.groupBy(F.last_day("trans_date").alias("month_end"), "family").agg(
        F.count(F.when(ret, 1)).cast("bigint").alias("return_rows"),
        F.coalesce(F.sum(F.when(ret, F.col("net_sales"))), F.lit(0)).cast(MONEY_SUM).alias("returned"),
        F.coalesce(F.sum(F.when(F.col("net_units") > 0, F.col("net_sales"))), F.lit(0)).cast(MONEY_SUM)
        .alias("sold"))
    share = F.when(F.col("sold") == 0, F.lit(None)).otherwise(
        -F.col("returned").cast("double") / F.col("sold").cast("double"))
    return g.select("month_end", "family", "return_rows", "returned", "sold", share.alias("return_share"))


def item_signed_costs(tables: Tables) -> DataFrame:
    """Landed-cost parts per sold item, sign reversed for return rows."""
    sd = tables["sales_detail"].select("order_id", "order_item_id", "net_sales")
    costs = tables["invoice_item_costs"].select(
        F.col("order_id").alias("c_order_id"), F.col("item_id").alias("c_item_id"),
        "addon1_cost", "addon2_cost", "landed_freight")
    j = sd.join(costs, (sd["order_id"] == costs["c_order_id"]) & (sd["order_item_id"] == costs["c_item_id"]),
                "left")
    sign = rules.return_sign(F.col("net_sales"))
    return j.groupBy("order_id", "order_item_id").agg(
        F.sum("net_sales").cast(MONEY_SUM).alias("net_sales"),
        F.sum(sign * F.col("addon1_cost")).cast(MONEY_SUM).alias("intl_freight"),
        F.sum(sign * F.col("addon2_cost")).cast(MONEY_SUM).alias("intl_duty"),
        F.sum(sign * F.col("landed_freight")).cast(MONEY_SUM).alias("domestic_freight"),
        F.count("c_order_id").cast("bigint").alias("cost_rows"))


def unsold_item_costs(tables: Tables) -> DataFrame:
    costs = tables["invoice_item_costs"]
    sold = tables["sales_detail"].select(F.col("order_id"), F.col("order_item_id").alias("item_id"))
    orphan = costs.join(sold, ["order_id", "item_id"], "left_anti")
    return orphan.groupBy("order_id", "item_id").agg(
        F.count("*").cast("bigint").alias("rows"),
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ["addon1_cost", "addon2_cost", "landed_freight"]])


def multi_invoice_orders(tables: Tables) -> DataFrame:
    inv = tables["invoice_headers"].where(F.col("trans_code_id") == rules.COMPLETED_TRANS_CODE)
    g = inv.groupBy("order_id").agg(
        F.count_distinct("invoice_date").cast("bigint").alias("days"),
        F.count_distinct("source_id").cast("bigint").alias("sources"),
        F.count("*").cast("bigint").alias("rows"),
        F.sum("tot_invc_amt").cast(MONEY_SUM).alias("amount"),
        F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"))
    return g.where((F.col("days") > 1) | (F.col("sources") > 1))


def join_key_fanout(tables: Tables) -> DataFrame:
    """Join keys of the reports that match more than one row of their table."""
    specs = [
        ("finance_plans", ["plan_id"]),
        ("categories", ["category_id"]),
        ("finance_dims", ["finance_dimension3"]),
        ("chart_accounts", ["account"]),
        ("dim_products", ["product_key"]),
        ("invoice_headers", ["order_id", "source_id"]),
        ("invoice_item_costs", ["order_id", "item_id"]),
    ]
    parts = []
    for name, key in specs:
        df = tables[name]
        # Keys come first, so that whole rows are only compared where a key repeats.
        keyed = df.dropna(subset=key)
        repeated = keyed.groupBy(*key).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
        rows = keyed.select(*key, F.struct(*df.columns).alias("whole")).join(repeated, key)
        g = rows.groupBy(*key, "rows").agg(F.count_distinct("whole").alias("variants"))
        parts.append(g.select(F.lit(name).alias("table_name"),
                              F.concat_ws("|", *[F.col(c).cast("string") for c in key]).alias("key_text"),
                              F.col("rows").cast("bigint").alias("rows"),
                              F.col("variants").cast("bigint").alias("variants")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_invoice_reconciliation(tables: Tables) -> DataFrame:
    inv = tables["invoice_headers"]
    sd = tables["sales_detail"]
    a = inv.groupBy(F.last_day("invoice_date").alias("month_end")).agg(
        F.sum(F.when(F.col("trans_code_id") == rules.COMPLETED_TRANS_CODE, F.col("tot_invc_amt"))).alias("invoiced"),
        F.count(F.when(F.col("trans_code_id") == rules.COMPLETED_TRANS_CODE, 1)).alias("invoices"))
    b = sd.groupBy(F.last_day("trans_date").alias("month_end")).agg(
        F.sum("net_sales").alias("item_net_sales"), F.count("*").alias("item_rows"))
    measures = ["invoiced", "invoices", "item_net_sales", "item_rows"]
    both = a.unionByName(b, allowMissingColumns=True).groupBy("month_end").agg(*(F.max(c).alias(c) for c in measures))
    out = on_month_grid(both, [], "month_end", measures, True)
    invoiced = F.coalesce("invoiced", F.lit(0)).cast(MONEY_SUM)
    item = F.coalesce("item_net_sales", F.lit(0)).cast(MONEY_SUM)
    return out.select("month_end", invoiced.alias("invoiced"), item.alias("item_net_sales"),
                      (invoiced - item).cast(MONEY_SUM).alias("difference"),
                      F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
                      F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"))


def monthly_net_sales(tables: Tables) -> DataFrame:
    """Net sales per calendar month (first day), gap months filled with zero."""
    sd = tables["sales_detail"]
    m = sd.groupBy(F.trunc("trans_date", "month").alias("month")).agg(
        F.sum("net_sales").alias("net_sales"), F.count("*").alias("rows"))
    out = on_month_grid(m, [], "month", ["net_sales", "rows"], False)
    return out.select("month", F.coalesce("net_sales", F.lit(0)).cast(MONEY_SUM).alias("net_sales"),
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def _trailing_with_prior(tables: Tables) -> DataFrame:
    """Month net sales and trailing sums beside those of a year earlier, each with the months that its window holds."""
    t = trailing_sum_on_grid(monthly_net_sales(tables), [], "month", "net_sales", 12, month_end=False)
    in_window = F.col("months_in_window").cast("int")
    a_year_ago = lambda c: F.lag(c, 12).over(Window.orderBy("month"))
    return t.select("month", "net_sales", F.col("t12m").cast(MONEY_SUM).alias("t12m_net_sales"),
                    in_window.alias("months_in_window"),
                    a_year_ago("t12m").cast(MONEY_SUM).alias("prior_t12m_net_sales"),
                    a_year_ago(in_window).alias("months_in_prior_window"))


def trailing_12m_net_sales(tables: Tables) -> DataFrame:
    """Trailing twelve-month net sales per month, with the same sum a year earlier."""
    return _trailing_with_prior(tables).drop("net_sales", "months_in_prior_window")


def t12m_dashboard(tables: Tables) -> DataFrame:
    """Trailing twelve-month net sales per month as a dashboard shows it.

    Month net sales, the trailing sum, the same sum a year earlier, the
    change between them and its ratio (both null unless the prior window holds
    twelve months; the ratio also where that sum is zero), and whether the window is complete.
    """
    t = _trailing_with_prior(tables)
    prior = F.when(F.col("months_in_prior_window") == 12, F.col("prior_t12m_net_sales"))
    change = (F.col("t12m_net_sales") - prior).cast(MONEY_SUM)
    full = F.col("months_in_window") == 12
    return t.select(
        "month", "net_sales", "t12m_net_sales", "prior_t12m_net_sales", change.alias("t12m_change"),
        F.when(prior != 0, F.col("t12m_net_sales").cast("double") / prior.cast("double") - 1).alias("t12m_growth"),
        full.alias("full_window"))


def trailing_12m_family_net_sales(tables: Tables) -> DataFrame:
    """Trailing twelve-month net sales per family on a gap-free month grid."""
    sd = with_family(tables["sales_detail"].select("trans_date", "category_id", "net_sales"), tables)
    monthly = sd.groupBy("family", F.trunc("trans_date", "month").alias("month")).agg(
        F.sum("net_sales").alias("net_sales"))
    t = trailing_sum_on_grid(monthly, ["family"], "month", "net_sales", 12, month_end=False)
    return t.select("family", "month", F.col("net_sales").cast(MONEY_SUM).alias("net_sales"),
                    F.col("t12m").cast(MONEY_SUM).alias("t12m_net_sales"))


def reporting_family_map(tables: Tables) -> DataFrame:
    cat = tables["categories"]
    g = cat.groupBy("family").agg(F.count_distinct("category_id").cast("bigint").alias("categories"))
    return g.select("family", rules.report_family(F.col("family")).alias("report_family"), "categories")


def load_delay_quantiles(tables: Tables, accuracy: int = 10000) -> DataFrame:
    """Load delay in days per source table and business month: exact count and max, approximate p50/p90."""
    inv = tables["invoice_headers"].select(
        F.lit("invoice_headers").alias("source_table"), F.col("invoice_date").alias("d"), "loaded_at")
    sd = tables["sales_detail"].select(
        F.lit("sales_detail").alias("source_table"), F.col("trans_date").alias("d"), "loaded_at")
    rows = inv.unionByName(sd).select(
        "source_table", F.last_day("d").alias("month_end"),
        F.date_diff(F.to_date(F.to_utc_timestamp("loaded_at", F.current_timezone())), F.col("d")).alias("delay"))
    g = rows.groupBy("source_table", "month_end").agg(
        F.count("*").cast("bigint").alias("rows"), F.max("delay").cast("int").alias("max_delay"),
        F.percentile_approx("delay", [0.5, 0.9], accuracy).alias("q"))
    return g.select("source_table", "month_end", "rows", "max_delay",
                    F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def stale_report_months(tables: Tables, since) -> DataFrame:
    """Report months whose inputs were loaded after ``since`` and must be rebuilt."""
    ts = F.lit(since).cast("timestamp")
    inv = tables["invoice_headers"].where(F.col("loaded_at") > ts).select(
        F.lit("plan_sales").alias("report"), F.last_day("invoice_date").alias("m"), F.array(F.lit(0), F.lit(12))
        .alias("ks"))
    sd = tables["sales_detail"].where(F.col("loaded_at") > ts).select(
        F.lit("gm_by_family").alias("report"), F.last_day("trans_date").alias("m"), F.array(F.lit(0), F.lit(13))
        .alias("ks"))
    rows = inv.unionByName(sd).select("report", F.explode("ks").alias("k"), "m")
    return rows.groupBy("report", F.last_day(F.add_months("m", F.col("k"))).alias("month_end")).agg(
        F.count("*").cast("bigint").alias("rows"))
