"""Declared schemas of the twelve raw tables, as company uploads deliver them.

Ids are ``long``, counts and 0/1 flags ``int``, money ``double`` (not yet
decimal) and dates text.  Readers bind columns by name to these types, so a
file with reordered or extra columns still loads the same table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

L, I, D, S = LongType(), IntegerType(), DoubleType(), StringType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", L), ("company_id", L), ("full_name", S), ("email", S), ("phone", S),
        ("segment", S), ("city", S), ("country", S), ("created_at", S),
    ),
    "products": _schema(
        ("product_id", L), ("company_id", L), ("product_name", S), ("category", S),
        ("price", D), ("cost", D), ("active_flag", I),
    ),
    "services": _schema(
        ("service_id", L), ("company_id", L), ("service_name", S), ("category", S),
        ("duration_minutes", I), ("price", D), ("recurring_flag", I), ("active_flag", I),
        ("description", S),
    ),
    "campaigns": _schema(
        ("campaign_id", L), ("company_id", L), ("campaign_name", S), ("platform", S),
        ("start_date", S), ("end_date", S), ("budget", D),
    ),
    "shop_orders": _schema(
        ("order_id", L), ("company_id", L), ("customer_id", L), ("order_date", S),
        ("total_amount", D), ("discount_amount", D), ("channel", S), ("status", S),
    ),
    "order_items": _schema(
        ("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", I),
        ("unit_price", D), ("cost_price", D), ("line_total", D),
    ),
    "service_bookings": _schema(
        ("booking_id", L), ("service_id", L), ("company_id", L), ("customer_id", L),
        ("booking_date", S), ("sessions", I), ("unit_price", D), ("line_total", D),
        ("gross_profit", D), ("channel", S), ("status", S),
    ),
    "marketing_performance": _schema(
        ("record_id", L), ("campaign_id", L), ("date", S), ("impressions", I), ("clicks", I),
        ("leads", I), ("conversions", I), ("spend", D), ("revenue_attributed", D),
    ),
    "cash_transactions": _schema(
        ("transaction_id", L), ("company_id", L), ("date", S), ("type", S), ("category", S),
        ("amount", D), ("payment_method", S), ("source_id", L), ("description", S),
    ),
    "expenses": _schema(
        ("expense_id", L), ("company_id", L), ("date", S), ("expense_category", S),
        ("vendor_name", S), ("amount", D), ("recurring_flag", I),
    ),
    "cash_balances": _schema(
        ("balance_id", L), ("company_id", L), ("date", S), ("opening_balance", D),
        ("closing_balance", D),
    ),
    "customer_metrics": _schema(
        ("metric_id", L), ("customer_id", L), ("total_orders", I), ("total_revenue", D),
        ("last_order_date", S), ("avg_order_value", D), ("repeat_flag", I),
        ("churn_risk_score", D),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Tables that carry company_id themselves; the others reach their tenant
# through a parent: order line -> order, marketing row -> campaign,
# customer metric -> customer.
TENANT_TABLES: tuple[str, ...] = (
    "customers", "products", "services", "campaigns", "shop_orders",
    "service_bookings", "cash_transactions", "expenses", "cash_balances",
)

# Tables of the application itself: tenants, users and what they asked.
COMPANIES_SCHEMA = _schema(
    ("company_id", L), ("company_name", S), ("industry", S), ("country", S),
    ("currency", S), ("created_at", S),
)
USERS_SCHEMA = _schema(
    ("user_id", L), ("company_id", L), ("full_name", S), ("email", S), ("role", S),
    ("created_at", S),
)

QUESTIONS_SCHEMA = _schema(("question_id", L), ("company_id", L), ("user_id", L), ("asked_at", S), ("text", S))

# Chat turns of the question assistant: one row per turn of a conversation.
CONVERSATIONS_SCHEMA = _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S))
