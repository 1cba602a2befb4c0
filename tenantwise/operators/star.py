"""Star schema: dimensions, facts and the revenue ledger.

Facts without a tenant column get it from their parent (order line ->
order, marketing record -> campaign).  Those joins use the bare id, which is
unique across tenants.  Dimension joins elsewhere use ``(company_id, id)``.

Joins are left to the planner: with adaptive execution a side that turns out
small at run time is broadcast, and a skewed partition of a sort-merge join
is split, so no side is broadcast on a guess about its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwise.functions.dates import date_id
from tenantwise.functions.money import money, pct, ratio

SEGMENT_TIERS = (  # upper edge (inclusive) -> tier, by customer revenue
    (500, "Bronze"),
    (1000, "Silver"),
    (2000, "Gold"),
)

FACT_SALES_COLUMNS = (
    "order_item_id", "order_id", "product_id", "quantity", "unit_price", "cost_price",
    "line_total", "line_total_mismatch", "company_id", "customer_id", "order_date",
    "discount_amount", "channel", "status", "date_id", "gross_profit", "profit_margin",
)

LEDGER_COLUMNS = ("company_id", "source", "txn_date", "customer_id", "channel", "line_total", "gross_profit")


def line_profit() -> F.Column:
    """Gross profit of a cleaned order line."""
    return money(F.col("line_total") - F.col("quantity") * F.col("cost_price"))


def fact_sales(items: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Cleaned order lines joined to their cleaned orders; gross profit and margin per line."""
    order_cols = orders.select("order_id", "company_id", "customer_id", "order_date",
                               "discount_amount", "channel", "status")
    joined = items.join(order_cols, "order_id", how)
    gross = line_profit()
    return joined.select(
        *[c for c in FACT_SALES_COLUMNS[:14]],
        date_id("order_date").alias("date_id"),
        gross.alias("gross_profit"),
        pct(gross, F.col("line_total")).alias("profit_margin"),
    )


def revenue_ledger(sales: DataFrame, bookings: DataFrame) -> DataFrame:
    """Completed sales lines and completed bookings in one table; repeats kept."""
    sales_part = sales.filter(F.col("status") == "completed").select(
        "company_id", F.lit("sales").alias("source"), F.col("order_date").alias("txn_date"),
        "customer_id", "channel", "line_total", "gross_profit",
    )
    service_part = bookings.filter(F.col("status") == "completed").select(
        "company_id", F.lit("services").alias("source"),
        F.col("booking_date").cast("timestamp_ntz").alias("txn_date"),
        "customer_id", "channel", "line_total", "gross_profit",
    )
    return sales_part.unionByName(service_part)


def fact_marketing(marketing: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Cleaned campaign-day records with their tenant and cost per click, lead and conversion."""
    tenant = campaigns.select("campaign_id", "company_id")
    joined = marketing.join(tenant, "campaign_id", "inner")
    return joined.select(
        "record_id", "campaign_id", "company_id", "date",
        date_id("date").alias("date_id"),
        "impressions", "clicks", "leads", "conversions", "spend", "revenue_attributed",
        "click_through_rate", "conversion_rate", "roi",
        ratio("spend", "clicks").alias("cpc"),
        ratio("spend", "leads").alias("cpl"),
        ratio("spend", "conversions").alias("cpa"),
        ratio("revenue_attributed", "spend").alias("roas"),
    )


def dim_campaigns(campaigns: DataFrame) -> DataFrame:
    """Cleaned campaigns plus their planned length in days (negative if the end precedes the start)."""
    return campaigns.withColumn("campaign_days", F.datediff("end_date", "start_date"))


def segment_tier(revenue) -> F.Column:
    r = F.col(revenue) if isinstance(revenue, str) else revenue
    expr = F.when(r.isNull() | (r <= 0), F.lit(None).cast("string"))
    for upper, tier in SEGMENT_TIERS:
        expr = expr.when(r <= upper, F.lit(tier))
    return expr.otherwise(F.lit("Platinum"))


def dim_customers(masked_customers: DataFrame, metrics: DataFrame) -> DataFrame:
    """Cleaned, masked customers left-joined to their source metrics, with a revenue tier."""
    m = metrics.select("customer_id", "total_orders", "total_revenue", "avg_order_value",
                       "repeat_flag", "churn_risk_score")
    joined = masked_customers.join(m, "customer_id", "left")
    return joined.select(
        "customer_id", "company_id", "full_name", "email", "phone", "segment", "city",
        "country", "created_at", "total_orders", "total_revenue", "avg_order_value",
        "repeat_flag", "churn_risk_score",
        segment_tier("total_revenue").alias("segment_tier"),
    )


def dim_date(*date_columns: DataFrame) -> DataFrame:
    """Calendar from the earliest to the latest day found in the given one-column frames.

    The frames are reduced to one min/max row first; the calendar is then
    generated from that row, so its size depends on the date span only.
    """
    days = None
    for frame in date_columns:
        d = frame.select(F.to_date(F.col(frame.columns[0])).alias("d"))
        days = d if days is None else days.unionByName(d)
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(F.col("lo").isNotNull())
    cal = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return cal.select(
        date_id("date").alias("date_id"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.weekofyear("date").alias("week"),
        F.dayofmonth("date").alias("day_of_month"),
        F.weekday("date").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.when(F.weekday("date") >= 5, 1).otherwise(0).alias("is_weekend"),
    )


def fact_cash_flow_daily(transactions: DataFrame) -> DataFrame:
    """Cleaned cash movements summed per tenant, day and type (NULL date or type left out)."""
    daily = (
        transactions.filter(F.col("date").isNotNull() & F.col("type").isNotNull())
        .groupBy("company_id", F.to_date("date").alias("date"), "type")
        .agg(F.sum("amount").alias("amount"), F.sum("signed_amount").alias("signed_amount"))
    )
    zero = F.lit(0).cast("decimal(18,2)")
    return daily.select(
        "company_id", date_id("date").alias("date_id"), "date", "type",
        F.coalesce(money("amount"), zero).alias("amount"),
        F.coalesce(money("signed_amount"), zero).alias("signed_amount"),
    )
