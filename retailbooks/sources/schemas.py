"""Declared schemas of every table the reports read.

Tables are always read with these schemas, never inferred. Loads compare every
delivered file with them first, so one whose columns or types drift is refused.
Money is decimal(18,2) on input; aggregates widen it explicitly.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    "plan_groups": _schema(("group_id", T.IntegerType()), ("group_name", T.StringType())),
    "finance_plans": _schema(
        ("plan_id", T.StringType()), ("group_id", T.IntegerType()), ("plan_name", T.StringType())
    ),
    "categories": _schema(
        ("category_id", T.StringType()), ("family", T.StringType()), ("category_name", T.StringType())
    ),
    "chart_accounts": _schema(
        ("account", T.StringType()), ("account_name", T.StringType()), ("account_type", T.StringType())
    ),
    "finance_dims": _schema(
        ("finance_dimension3", T.StringType()), ("dimension_name", T.StringType())
    ),
    "products": _schema(
        ("product_id", T.LongType()),
        ("cubic_feet", MONEY),
        ("piece_conv_factor", MONEY),
        ("description", T.StringType()),
        ("list_price", MONEY),
    ),
    "dim_products": _schema(
        ("product_key", T.LongType()),
        ("family_id", T.StringType()),
        ("obsolete", T.IntegerType()),
        ("product_type_id", T.StringType()),
    ),
    "invoice_headers": _schema(
        ("order_id", T.LongType()),
        ("source_id", T.IntegerType()),
        ("invoice_date", T.DateType()),
        ("tot_invc_amt", MONEY),
        ("trans_code_id", T.StringType()),
        ("finance_payment_type_id", T.StringType()),
        ("repossession", T.IntegerType()),
        ("store_id", T.StringType()),
        ("loaded_at", T.TimestampType()),
    ),
    "sales_detail": _schema(
        ("order_id", T.LongType()),
        ("order_item_id", T.IntegerType()),
        ("source_id", T.IntegerType()),
        ("category_id", T.StringType()),
        ("product_id", T.LongType()),
        ("group_id", T.StringType()),
        ("net_units", MONEY),
        ("sls_price", MONEY),
        ("rtn_price", MONEY),
        ("net_discnt", MONEY),
        ("net_sales", MONEY),
        ("net_cost", MONEY),
        ("gross_profit", MONEY),
        ("trans_date", T.DateType()),
        ("written_flag", T.StringType()),
        ("kit_status", T.StringType()),
        ("store_id", T.StringType()),
        ("product_type_id", T.StringType()),
        ("loaded_at", T.TimestampType()),
    ),
    "invoice_item_costs": _schema(
        ("order_id", T.LongType()),
        ("item_id", T.IntegerType()),
        ("addon1_cost", MONEY),
        ("addon2_cost", MONEY),
        ("landed_freight", MONEY),
    ),
    "item_product_info": _schema(
        ("order_id", T.LongType()),
        ("item_id", T.IntegerType()),
        ("addon3_cost", MONEY),
        ("date_created", T.DateType()),
    ),
    "gl_totals": _schema(
        ("rec_id", T.LongType()),
        ("account", T.StringType()),
        ("net_functional_amount", MONEY),
        ("period_ending_date", T.DateType()),
        ("finance_dimension3", T.StringType()),
    ),
}

# Tables that stay small whatever the data volume: code lists maintained by
# hand.  Only these are broadcast without a size check.
LOOKUPS = ("plan_groups", "finance_plans", "categories", "chart_accounts", "finance_dims")
