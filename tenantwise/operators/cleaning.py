"""Cleaning: one projection per raw table.

No cleaner drops or adds a row, so every cleaned table keeps its raw row
count, exact repeats included.  Each is a narrow projection of built-in
expressions: it fuses into the scan's whole-stage code and never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwise.functions.dates import date_id, parse_date, parse_timestamp, year_month
from tenantwise.functions.money import abs_money, money, pct, ratio, to_money
from tenantwise.functions.text import title_case

ORDER_STATUSES = ("completed", "pending", "cancelled", "returned")
USER_ROLES = ("Admin", "Manager", "Analyst")
# Cash types whose amount counts as money coming in; every other type is out.
POSITIVE_CASH_TYPES = ("income",)


def clean_companies(companies: DataFrame) -> DataFrame:
    """Parse the creation time; default industry and country to 'Unknown', currency to 'CAD'."""
    return companies.select(
        "company_id",
        "company_name",
        F.coalesce(F.col("industry"), F.lit("Unknown")).alias("industry"),
        F.coalesce(F.col("country"), F.lit("Unknown")).alias("country"),
        F.coalesce(F.col("currency"), F.lit("CAD")).alias("currency"),
        parse_timestamp("created_at").alias("created_at"),
    )


def clean_users(users: DataFrame) -> DataFrame:
    """Parse the creation time; any role but Admin, Manager or Analyst becomes Analyst."""
    role = F.when(F.col("role").isin(*USER_ROLES), F.col("role")).otherwise(F.lit("Analyst"))
    return users.select(
        "user_id", "company_id", "full_name", "email", role.alias("role"),
        parse_timestamp("created_at").alias("created_at"),
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Parse created_at and title-case the segment ('SME' -> 'Sme'), without trimming."""
    return customers.select(
        "customer_id", "company_id", "full_name", "email", "phone",
        title_case("segment").alias("segment"),
        "city", "country",
        parse_timestamp("created_at").alias("created_at"),
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Non-negative price and cost in cents; margin as a fraction; active by default."""
    price, cost = abs_money("price"), abs_money("cost")
    return products.select(
        "product_id", "company_id", "product_name", "category",
        price.alias("price"), cost.alias("cost"),
        F.coalesce(F.col("active_flag"), F.lit(1)).alias("active_flag"),
        ratio(price - cost, price).alias("profit_margin"),
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse order_date, zero missing amounts, add net_amount, unknown status -> pending."""
    total = F.coalesce(to_money("total_amount"), F.lit(0).cast("decimal(18,2)"))
    discount = F.coalesce(to_money("discount_amount"), F.lit(0).cast("decimal(18,2)"))
    status = F.when(F.col("status").isin(*ORDER_STATUSES), F.col("status")).otherwise(F.lit("pending"))
    return orders.select(
        "order_id", "company_id", "customer_id",
        parse_timestamp("order_date").alias("order_date"),
        total.alias("total_amount"),
        discount.alias("discount_amount"),
        money(total - discount).alias("net_amount"),
        "channel",
        status.alias("status"),
    )


def clean_order_items(items: DataFrame) -> DataFrame:
    """Absolute quantity and prices; recompute line_total; flag totals that disagreed."""
    qty = F.abs(F.col("quantity"))
    unit = abs_money("unit_price")
    new_total = money(qty * unit)
    supplied = to_money("line_total")
    mismatch = F.coalesce(F.abs(supplied - new_total) > F.lit(0.01), F.lit(False))
    return items.select(
        "order_item_id", "order_id", "product_id",
        qty.alias("quantity"),
        unit.alias("unit_price"),
        abs_money("cost_price").alias("cost_price"),
        new_total.alias("line_total"),
        mismatch.alias("line_total_mismatch"),
    )


def clean_transactions(transactions: DataFrame,
                       positive_types: Sequence[str] = POSITIVE_CASH_TYPES) -> DataFrame:
    """Parse the time, absolute amount, and sign it: only the positive types count as inflow."""
    amount = abs_money("amount")
    signed = F.when(F.col("type").isin(*positive_types), amount).otherwise(-amount)
    return transactions.select(
        "transaction_id", "company_id",
        parse_timestamp("date").alias("date"),
        "type", "category",
        amount.alias("amount"),
        money(signed).alias("signed_amount"),
        "payment_method", "source_id", "description",
    )


def clean_expenses(expenses: DataFrame) -> DataFrame:
    """Parse the date, absolute amount, recurring flag 0 by default, add date keys."""
    d = parse_date("date")
    return expenses.select(
        "expense_id", "company_id", d.alias("date"),
        "expense_category", "vendor_name",
        abs_money("amount").alias("amount"),
        F.coalesce(F.col("recurring_flag"), F.lit(0)).alias("recurring_flag"),
    ).withColumns({"date_id": date_id("date"), "month": year_month("date")})


def clean_cash_balances(balances: DataFrame) -> DataFrame:
    """Parse the date; a missing balance is 0.  Two snapshots of a day both stay."""
    zero = F.lit(0).cast("decimal(18,2)")
    return balances.select(
        "balance_id", "company_id",
        parse_date("date").alias("date"),
        F.coalesce(to_money("opening_balance"), zero).alias("opening_balance"),
        F.coalesce(to_money("closing_balance"), zero).alias("closing_balance"),
    )


def clean_campaigns(campaigns: DataFrame) -> DataFrame:
    """Parse start and end dates (an end before the start stays); absolute budget."""
    return campaigns.select(
        "campaign_id", "company_id", "campaign_name", "platform",
        parse_date("start_date").alias("start_date"),
        parse_date("end_date").alias("end_date"),
        abs_money("budget").alias("budget"),
    )


def clean_marketing_performance(marketing: DataFrame) -> DataFrame:
    """Parse the date, zero missing metrics, add CTR, conversion rate and ROI (%)."""
    zero_money = F.lit(0).cast("decimal(18,2)")
    counts = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("impressions", "clicks", "leads", "conversions")}
    spend = F.coalesce(to_money("spend"), zero_money)
    revenue = F.coalesce(to_money("revenue_attributed"), zero_money)
    return marketing.select(
        "record_id", "campaign_id",
        parse_date("date").alias("date"),
        *[v.alias(k) for k, v in counts.items()],
        spend.alias("spend"),
        revenue.alias("revenue_attributed"),
        pct(counts["clicks"], counts["impressions"]).alias("click_through_rate"),
        pct(counts["conversions"], counts["clicks"]).alias("conversion_rate"),
        pct(revenue - spend, spend).alias("roi"),
    )


def clip_score(c) -> F.Column:
    """Clip a score into [0, 1]; NULL stays NULL (a plain greatest() would turn it into 0)."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s < 0, F.lit(0.0)).when(s > 1, F.lit(1.0)).otherwise(s)


def clean_customer_metrics(metrics: DataFrame) -> DataFrame:
    """Parse last_order_date, clip churn_risk_score into [0, 1], revenue as money."""
    return metrics.select(
        "metric_id", "customer_id", "total_orders",
        to_money("total_revenue").alias("total_revenue"),
        parse_date("last_order_date").alias("last_order_date"),
        "avg_order_value", "repeat_flag",
        clip_score("churn_risk_score").alias("churn_risk_score"),
    )


def clean_services(services: DataFrame) -> DataFrame:
    """Absolute price; defaults for duration (0), flags (0 and 1) and description ('')."""
    return services.select(
        "service_id", "company_id", "service_name", "category",
        F.coalesce(F.col("duration_minutes"), F.lit(0)).alias("duration_minutes"),
        abs_money("price").alias("price"),
        F.coalesce(F.col("recurring_flag"), F.lit(0)).alias("recurring_flag"),
        F.coalesce(F.col("active_flag"), F.lit(1)).alias("active_flag"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
    )


def clean_service_bookings(bookings: DataFrame) -> DataFrame:
    """Parse the date, repair sessions (NULL -> 1, absolute) and price; recompute line_total."""
    sessions = F.abs(F.coalesce(F.col("sessions"), F.lit(1)))
    unit = abs_money("unit_price")
    return bookings.select(
        "booking_id", "service_id", "company_id", "customer_id",
        parse_date("booking_date").alias("booking_date"),
        sessions.alias("sessions"),
        unit.alias("unit_price"),
        money(sessions * unit).alias("line_total"),
        to_money("gross_profit").alias("gross_profit"),
        "channel", "status",
    )


def anonymise_customers(customers: DataFrame) -> DataFrame:
    """Pseudonymise contact data: hash the email's local part, mask the phone.

    email -> first 12 hex digits of SHA-256 of the text before the first '@'
    (all of it if there is none) + '@anon.local'; NULL -> 'unknown@anon.local'.
    phone -> '+D-DDD-****' from its first four ASCII digits when it has ten or
    more, else '***-***-****'.  The hash is unsalted, so this is
    pseudonymisation, not anonymisation; names stay in clear.
    """
    cols = set(customers.columns)
    out = customers
    if "email" in cols:
        local = F.substring_index(F.col("email"), "@", 1)
        out = out.withColumn(
            "email",
            F.when(F.col("email").isNull(), F.lit("unknown@anon.local"))
            .otherwise(F.concat(F.substring(F.sha2(local, 256), 1, 12), F.lit("@anon.local"))),
        )
    if "phone" in cols:
        digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
        out = out.withColumn(
            "phone",
            F.when(F.length(digits) >= 10,
                   F.concat(F.lit("+"), F.substring(digits, 1, 1), F.lit("-"),
                            F.substring(digits, 2, 3), F.lit("-****")))
            .otherwise(F.lit("***-***-****")),
        )
    return out


CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "services": clean_services,
    "campaigns": clean_campaigns,
    "shop_orders": clean_orders,
    "order_items": clean_order_items,
    "service_bookings": clean_service_bookings,
    "marketing_performance": clean_marketing_performance,
    "cash_transactions": clean_transactions,
    "expenses": clean_expenses,
    "cash_balances": clean_cash_balances,
    "customer_metrics": clean_customer_metrics,
    "companies": clean_companies,
    "users": clean_users,
}


def clean_all(tables: dict[str, DataFrame], only: Sequence[str] | None = None,
              mask_customers: bool = True) -> dict[str, DataFrame]:
    """Apply each table's cleaner (all by default, or those in ``only``).

    Tables without a cleaner pass through; customers are masked last.
    """
    out = {}
    for name, df in tables.items():
        cleaner = CLEANERS.get(name)
        out[name] = cleaner(df) if cleaner and (only is None or name in only) else df
    if mask_customers and "customers" in out:
        out["customers"] = anonymise_customers(out["customers"])
    return out
