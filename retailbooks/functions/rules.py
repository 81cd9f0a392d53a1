"""Business rules of the two monthly reports, as column expressions.

All text comparisons are exact (byte-wise, case-sensitive), as the reports
are defined; `collation` switches them to a case- and trailing-blank-blind
comparison where a user wants the source database's looser behaviour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plan-group renaming of the CashTable roll-up, applied in this order.  The
# first two renames define the grouping key; the third only changes the
# displayed name, so 'Same As Cash' and 'EPNI' stay two rows both shown as EPNI.
GROUP_KEY_RENAMES = [("Third Party", "Cash"), ("ON-Account", "Revolving")]
GROUP_DISPLAY_RENAMES = [("Same As Cash", "EPNI")]

# Revolving plan ids folded into 'Other' by substring replacement, in order.
REVOLVING_MINOR_PLANS = ["REVC1", "RC1AL", "CRPEM", "BK00", "RC1FL", "HPP"]

# Plan group whose plans form the RevolvingTable roll-up, and the plan-id
# prefix of the equal-pay-no-interest (ENI) roll-up.
REVOLVING_GROUP = "ON-Account"
ENI_PREFIX = "ENI"

# Display rank of the plan report rows.
SORT_RANK = [("Cash", 1), ("Revolving", 2), ("EPNI", 3)]
OTHER_RANK = 99

# Product families shown together as 'MISC' in the gross-margin report.
MISC_FAMILIES = ["<Unknown>", "BULKITEMS", "FLOORING", "HOMEOFFICE", "OUTDR FURN",
                 "SPECLORDER", "PROMO", "HISTORY"]
MISC = "MISC"

# Merch-group prefix of direct-ship items, which carry no shipping volume.
DIRECT_SHIP_PREFIX = "DRCT"

# Invoice repossession codes excluded from the margin report (null is excluded too).
REPOSSESSION_CODES = [1, -1]

# Sales-detail filters of the margin report.
DELIVERED_FLAG = "0"
KIT_MEMBER = "M"
WAREHOUSE_STORE = "9093"
MERCH_PRODUCT_TYPE = "1"

COMPLETED_TRANS_CODE = "0"


def exact(col: Column) -> Column:
    """Text as compared by default: byte-wise."""
    return col


def loose(col: Column) -> Column:
    """Normal form for a case-insensitive comparison blind to trailing blanks."""
    return F.upper(F.rtrim(col))


def replace_all(col: Column, pairs, ignore_case: bool = False) -> Column:
    for old, new in pairs:
        if ignore_case:
            # (?i) with \Q...\E: the old text as a literal, matched in any case.
            col = F.regexp_replace(col, "(?i)\\Q" + old + "\\E", new)
        else:
            col = F.replace(col, F.lit(old), F.lit(new))
    return col


def plan_group_key(group_name: Column, ignore_case: bool = False) -> Column:
    return replace_all(group_name, GROUP_KEY_RENAMES, ignore_case)


def plan_group_display(group_key: Column, ignore_case: bool = False) -> Column:
    return replace_all(group_key, GROUP_DISPLAY_RENAMES, ignore_case)


def revolving_bucket(plan_id: Column, ignore_case: bool = False) -> Column:
    return replace_all(plan_id, [(p, "Other") for p in REVOLVING_MINOR_PLANS], ignore_case)


def sort_order(group_name: Column, norm=exact) -> Column:
    expr = None
    for name, rank in SORT_RANK:
        cond = norm(group_name) == norm(F.lit(name))
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(OTHER_RANK)).cast("int")


def report_family(family: Column) -> Column:
    """Family name shown in the margin report: minor families become MISC; null stays null."""
    return F.when(family.isin(*MISC_FAMILIES), F.lit(MISC)).otherwise(family)


def shipping_volume(cubic_feet: Column, group_id: Column, net_units: Column) -> Column:
    """0 for zero-volume products and direct-ship items, else cubic feet times units."""
    return (F.when(cubic_feet == 0, F.lit(0))
            .when(group_id.startswith(DIRECT_SHIP_PREFIX), F.lit(0))
            .otherwise(cubic_feet * net_units))


def return_sign(net_sales: Column) -> Column:
    """-1 for a return (negative net sales), else +1 (null or zero sales count as +1)."""
    return F.when(net_sales < 0, F.lit(-1)).otherwise(F.lit(1))


def report_sales_filter(sd) -> Column:
    """Delivered, non-kit-member, store sales of merchandise type; nulls fail every test."""
    return ((F.col("written_flag") == DELIVERED_FLAG)
            & (F.col("kit_status") != KIT_MEMBER)
            & (F.col("store_id") != WAREHOUSE_STORE)
            & (F.col("product_type_id") == MERCH_PRODUCT_TYPE))


def usable_invoice(repossession: Column) -> Column:
    """Invoice not repossessed; NOT IN drops null codes as well."""
    return ~repossession.isin(*REPOSSESSION_CODES)
