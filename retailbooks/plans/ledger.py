"""General-ledger side of the gross-margin report.

Ledger month totals are filtered to the report window and to the
income-statement account range (text range '300000'..'900000', compared
byte-wise), summed per period-ending date and account, and zero totals are
dropped.  The report then pivots freight accounts into six sign-reversed
columns and sums the discount accounts.

The chart of accounts and finance-dimension joins of the report read no
column, but a duplicated code multiplies ledger rows.  That fan-out is kept,
expressed as a multiplication by each code's row count in its lookup, which
gives the same sums without producing the extra rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import MONEY_SUM
from ..functions.periods import Periods
from ..operators.joins import key_multiplicity, lookup
from ..sources.tables import Tables

INCOME_RANGE = ("300000", "900000")
DISCOUNT_RANGE = ("310000", "310152")

# Freight and burden accounts of the margin report: output column -> accounts.
FREIGHT_ACCOUNTS = {
    "intl_freight": ["405100"],
    "intl_duty": ["405300"],
    "domestic_freight": ["405000"],
    "direct_ship_freight": ["405400"],
    "other_freight": ["405600", "406200"],
    "burden": ["405200", "406500"],
}
FREIGHT_PARTS = ["intl_freight", "intl_duty", "domestic_freight", "direct_ship_freight"]
ALL_FREIGHT_ACCOUNTS = sorted(a for accts in FREIGHT_ACCOUNTS.values() for a in accts)


def in_text_range(col, bounds) -> F.Column:
    lo, hi = bounds
    return col.between(F.lit(lo), F.lit(hi))


def gl_month_accounts(tables: Tables, periods: Periods) -> DataFrame:
    """Ledger totals per (window, period-ending date, account), zero totals dropped.

    Columns: month_end (end of the window holding the row), period_ending_date,
    account, trans_amt.
    """
    gl = tables["gl_totals"].select("account", "net_functional_amount", "period_ending_date", "finance_dimension3")
    gl = periods.restrict(gl, "period_ending_date")
    gl = gl.where(in_text_range(F.col("account"), INCOME_RANGE))
    accts = key_multiplicity(tables["chart_accounts"], "account", "ca")
    dims = key_multiplicity(tables["finance_dims"], "finance_dimension3", "fd")
    j = gl.join(lookup(accts, tables, "chart_accounts"), gl["account"] == accts["ca"], "left").join(
        lookup(dims, tables, "finance_dims"), gl["finance_dimension3"] == dims["fd"], "left")
    weight = F.coalesce("ca_n", F.lit(1)) * F.coalesce("fd_n", F.lit(1))
    out = j.groupBy("month_end", "period_ending_date", "account").agg(
        F.sum(F.col("net_functional_amount") * weight).cast(MONEY_SUM).alias("trans_amt"))
    return out.where(F.col("trans_amt") != 0)


def gl_discounts(month_accounts: DataFrame) -> DataFrame:
    """Discounts per (window, period-ending date): sum over discount accounts, as signed."""
    d = month_accounts.where(in_text_range(F.col("account"), DISCOUNT_RANGE))
    return d.groupBy("month_end", "period_ending_date").agg(
        F.sum("trans_amt").cast(MONEY_SUM).alias("discounts"))


def gl_freight_pivot(month_accounts: DataFrame) -> DataFrame:
    """Six sign-reversed freight/burden columns per (window, period-ending date); null when absent."""
    aggs = [(-F.sum(F.when(F.col("account").isin(*accts), F.col("trans_amt")))).cast(MONEY_SUM).alias(name)
            for name, accts in FREIGHT_ACCOUNTS.items()]
    return month_accounts.groupBy("month_end", "period_ending_date").agg(*aggs)


def gl_offcycle_periods(month_accounts: DataFrame) -> DataFrame:
    """Ledger dates of a window other than its end date, which the report cannot match."""
    off = month_accounts.where(F.col("period_ending_date") != F.col("month_end"))
    return off.groupBy("month_end", "period_ending_date").agg(
        F.count_distinct("account").cast("bigint").alias("accounts"),
        F.sum("trans_amt").cast(MONEY_SUM).alias("trans_amt"),
        F.sum(F.when(F.col("account").isin(*ALL_FREIGHT_ACCOUNTS), F.col("trans_amt"))).cast(MONEY_SUM)
        .alias("freight_amt"),
        F.sum(F.when(in_text_range(F.col("account"), DISCOUNT_RANGE), F.col("trans_amt"))).cast(MONEY_SUM)
        .alias("discount_amt"),
    )


def gl_unknown_accounts(tables: Tables, periods: Periods) -> DataFrame:
    """Accounts and finance dimensions of the window missing from their lookups."""
    gl = periods.restrict(tables["gl_totals"], "period_ending_date")
    accts = tables["chart_accounts"].select(F.col("account").alias("code")).distinct()
    dims = tables["finance_dims"].select(F.col("finance_dimension3").alias("code")).distinct()
    a = gl.select(F.lit("account").alias("kind"), F.col("account").alias("code"), "net_functional_amount")
    a = a.join(lookup(accts, tables, "chart_accounts"), "code", "left_anti")
    d = gl.where(F.col("finance_dimension3").isNotNull()).select(
        F.lit("dimension").alias("kind"), F.col("finance_dimension3").alias("code"), "net_functional_amount")
    d = d.join(lookup(dims, tables, "finance_dims"), "code", "left_anti")
    out = a.unionByName(d).groupBy("kind", "code").agg(
        F.count("*").cast("bigint").alias("rows"), F.sum("net_functional_amount").cast(MONEY_SUM).alias("amount"))
    in_range = (F.col("kind") == "account") & in_text_range(F.col("code"), INCOME_RANGE)
    return out.select("kind", "code", "rows", "amount", F.coalesce(in_range, F.lit(False)).alias("in_report_range"))


def gl_account_type_totals(tables: Tables) -> DataFrame:
    """Ledger amounts per calendar month and account type (null type for unknown accounts)."""
    gl = tables["gl_totals"].select("account", "net_functional_amount", "period_ending_date")
    ca = tables["chart_accounts"].select(F.col("account").alias("ca_account"), "account_type")
    j = gl.join(lookup(ca, tables, "chart_accounts"), gl["account"] == ca["ca_account"], "left")
    return j.groupBy(F.last_day("period_ending_date").alias("month_end"), "account_type").agg(
        F.sum("net_functional_amount").cast(MONEY_SUM).alias("amount"),
        F.count("*").cast("bigint").alias("rows"),
        F.count_distinct("account").cast("bigint").alias("accounts"))
