"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring it) keeps every job
independent of how a file happens to be written and fails fast when a
column changes type.  Timestamps are naive (``timestamp_ntz``) so that
calendar dates never depend on the session time zone; money is
``decimal(18,2)``.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

DELIVERY_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("creation_time", T.TimestampNTZType(), True),
        T.StructField("product_ids", T.ArrayType(T.LongType(), True), True),
    ]
)

USER_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("order_id", T.LongType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("time", T.TimestampNTZType(), True),
    ]
)

COURIER_ACTIONS = T.StructType(
    [
        T.StructField("courier_id", T.LongType(), True),
        T.StructField("order_id", T.LongType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("time", T.TimestampNTZType(), True),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("price", MONEY, True),
    ]
)

VAT_REDUCED = T.StructType([T.StructField("name", T.StringType(), True)])

COST_RATES = T.StructType(
    [
        T.StructField("valid_from", T.DateType(), True),
        T.StructField("fixed_cost", MONEY, True),
        T.StructField("assembly_cost", MONEY, True),
        T.StructField("delivery_cost", MONEY, True),
        T.StructField("bonus_cost", MONEY, True),
    ]
)

CAMPAIGN_USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("ads_campaign", T.StringType(), True),
    ]
)

CAMPAIGN_BUDGETS = T.StructType(
    [
        T.StructField("ads_campaign", T.StringType(), True),
        T.StructField("budget", MONEY, True),
    ]
)

ORDER_DETAILS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("platform", T.StringType(), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("card_id", T.LongType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("zone", T.StringType(), True),
    ]
)

SCHEMAS = {
    "delivery_orders": DELIVERY_ORDERS,
    "user_actions": USER_ACTIONS,
    "courier_actions": COURIER_ACTIONS,
    "products": PRODUCTS,
    "vat_reduced": VAT_REDUCED,
    "cost_rates": COST_RATES,
    "campaign_users": CAMPAIGN_USERS,
    "campaign_budgets": CAMPAIGN_BUDGETS,
    "order_details": ORDER_DETAILS,
}

# Event names in the two logs.
CREATE_ORDER = "create_order"
CANCEL_ORDER = "cancel_order"
ACCEPT_ORDER = "accept_order"
DELIVER_ORDER = "deliver_order"
