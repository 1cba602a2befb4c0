"""Semantic KPIs: the named business measures that questions are routed to.

All-time figures per tenant.  "Sales" means completed product lines only;
the "ledger" adds completed service bookings.  Scalar KPIs return one row
for every tenant found in any table, with the KPI's stated default when the
tenant has nothing to add up.  Grouped KPIs aggregate to their grain before
joining a dimension, then rank with ``top_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwise.functions.money import money, ratio, round_half_up
from tenantwise.functions.ranking import top_k
from tenantwise.operators.dashboards import churn_candidates, monthly_burn
from tenantwise.plans.warehouse import Warehouse

# Registry metadata: name -> (description, category, aggregation, unit).
KPI_REGISTRY = {
    "revenue": ("Completed product sales plus completed service bookings", "finance", "sum", "currency"),
    "gross_profit": ("Revenue less cost of goods, services as supplied", "finance", "sum", "currency"),
    "net_profit": ("Revenue less cost of goods less all expenses", "finance", "sum", "currency"),
    "cash_runway": ("Months the latest cash movement covers at the recent burn", "finance", "ratio", "months"),
    "top_products": ("Best products by completed sales revenue", "sales", "ranking", "currency"),
    "marketing_roi": ("Return on spend per campaign, best first", "marketing", "ratio", "percent"),
    "avg_order_value": ("Mean ledger line value", "sales", "average", "currency"),
    "revenue_by_segment": ("Completed sales per customer segment", "sales", "sum", "currency"),
    "revenue_by_channel": ("Completed sales per channel", "sales", "sum", "currency"),
    "revenue_by_city": ("Completed sales per customer city", "sales", "sum", "currency"),
    "expense_breakdown": ("Expenses per category", "finance", "sum", "currency"),
    "top_customers": ("Best customers by completed sales revenue", "customers", "ranking", "currency"),
    "orders_by_city": ("Distinct completed orders per customer city", "sales", "count", "orders"),
    "worst_campaign": ("Campaigns with spend, worst return first", "marketing", "ratio", "percent"),
    "customer_retention_rate": ("Share of buyers with more than one completed line", "customers", "ratio", "percent"),
    "churn_risk": ("Customers with a churn score above 0.7", "customers", "ranking", "score"),
    "service_revenue": ("Completed service booking revenue", "services", "sum", "currency"),
    "top_services": ("Best services by completed booking revenue", "services", "ranking", "currency"),
    "service_booking_count": ("Completed service bookings", "services", "count", "bookings"),
    "service_revenue_by_category": ("Completed booking revenue per service category", "services", "sum", "currency"),
}


def _completed_sales(wh: Warehouse) -> DataFrame:
    return wh.completed_sales


def _completed_bookings(wh: Warehouse) -> DataFrame:
    return wh.bookings.filter(F.col("status") == "completed")


def _scalar(wh: Warehouse, per_tenant: DataFrame, col: str, default) -> DataFrame:
    return wh.with_tenants(per_tenant, {col: default} if default is not None else {}).select("company_id", col)


def kpi_revenue(wh: Warehouse) -> DataFrame:
    agg = wh.ledger.groupBy("company_id").agg(money(F.sum("line_total")).alias("revenue"))
    return _scalar(wh, agg, "revenue", 0)


def kpi_gross_profit(wh: Warehouse) -> DataFrame:
    agg = wh.ledger.groupBy("company_id").agg(money(F.sum("gross_profit")).alias("gross_profit"))
    return _scalar(wh, agg, "gross_profit", 0)


def kpi_net_profit(wh: Warehouse) -> DataFrame:
    """Ledger revenue - cost of completed product lines - all expenses (service costs not deducted)."""
    rev = wh.ledger.groupBy("company_id").agg(F.sum("line_total").alias("rev"))
    cogs = _completed_sales(wh).groupBy("company_id").agg(
        F.sum(F.col("quantity") * F.col("cost_price")).alias("cogs"))
    exp = wh.expenses.groupBy("company_id").agg(F.sum("amount").alias("exp"))
    j = wh.tenants.join(rev, "company_id", "left").join(cogs, "company_id", "left").join(exp, "company_id", "left")
    z = F.lit(0)
    net = F.coalesce(F.col("rev"), z) - F.coalesce(F.col("cogs"), z) - F.coalesce(F.col("exp"), z)
    return j.select("company_id", money(net).alias("net_profit"))


def kpi_cash_runway(wh: Warehouse) -> DataFrame:
    """Latest single cash movement / average monthly burn (the movement, not a balance)."""
    latest = (wh.transactions.filter(F.col("date").isNotNull()).groupBy("company_id")
              .agg(F.max_by("signed_amount", F.struct("date", "transaction_id")).alias("last_amount")))
    j = latest.join(monthly_burn(wh), "company_id", "left")
    runway = round_half_up(ratio(F.col("last_amount"), F.col("monthly_burn")), 1)
    return j.select("company_id", runway.alias("cash_runway_months"))


def kpi_top_products(wh: Warehouse, k: int = 10) -> DataFrame:
    per_id = _completed_sales(wh).groupBy("company_id", "product_id").agg(
        money(F.sum("line_total")).alias("revenue"), F.sum("quantity").cast("long").alias("units_sold"))
    j = per_id.join(wh.products.select("company_id", "product_id", "product_name", "category"),
                    ["company_id", "product_id"], "inner")
    ranked = top_k(j, ["company_id"], [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], k)
    return ranked.select("company_id", "rank", "product_id", "product_name", "category", "revenue", "units_sold")


def campaign_roi_table(wh: Warehouse) -> DataFrame:
    """Campaigns with spend: totals per campaign id and ROI in percent."""
    per_id = wh.fact_marketing.groupBy("company_id", "campaign_id").agg(
        money(F.sum("spend")).alias("total_spend"), money(F.sum("revenue_attributed")).alias("attributed_revenue"))
    j = per_id.filter(F.col("total_spend") > 0).join(
        wh.campaigns.select("company_id", "campaign_id", "campaign_name", "platform"),
        ["company_id", "campaign_id"], "inner")
    roi = ratio(F.col("attributed_revenue") - F.col("total_spend"), F.col("total_spend")) * F.lit(100.0)
    return j.withColumn("roi_percentage", roi)


_ROI_COLUMNS = ("company_id", "rank", "campaign_id", "campaign_name", "platform", "total_spend",
                "attributed_revenue", "roi_percentage")


def kpi_marketing_roi(wh: Warehouse) -> DataFrame:
    ranked = top_k(campaign_roi_table(wh), ["company_id"],
                   [F.col("roi_percentage").desc_nulls_last(), F.col("campaign_id").asc()], None)
    return ranked.select(*_ROI_COLUMNS)


def kpi_worst_campaign(wh: Warehouse) -> DataFrame:
    ranked = top_k(campaign_roi_table(wh), ["company_id"],
                   [F.col("roi_percentage").asc_nulls_last(), F.col("campaign_id").asc()], None)
    return ranked.select(*_ROI_COLUMNS)


def kpi_avg_order_value(wh: Warehouse) -> DataFrame:
    """Mean ledger line value per tenant; NULL when the tenant has no ledger rows."""
    agg = wh.ledger.groupBy("company_id").agg(F.avg(F.col("line_total").cast("double")).alias("avg_order_value"))
    return _scalar(wh, agg, "avg_order_value", None)


def _sales_by_customer(wh: Warehouse) -> DataFrame:
    """Completed sales per known customer and order, joined to the customer (aggregated first)."""
    per = _completed_sales(wh).filter(F.col("customer_id").isNotNull()).groupBy(
        "company_id", "customer_id", "order_id").agg(
        F.sum("line_total").alias("rev"), F.count("line_total").alias("n_vals"))
    return per.join(wh.customers.select("company_id", "customer_id", "full_name", "segment", "city"),
                    ["company_id", "customer_id"], "inner")


def kpi_revenue_by_segment(wh: Warehouse) -> DataFrame:
    agg = _sales_by_customer(wh).groupBy("company_id", "segment").agg(
        F.sum("rev").alias("rev"), F.sum("n_vals").alias("n_vals"),
        F.countDistinct("customer_id").alias("customers"))
    return agg.select("company_id", "segment", money("rev").alias("total_revenue"), "customers",
                      round_half_up(ratio(F.col("rev"), F.col("n_vals")), 2).alias("avg_order_value"))


def kpi_revenue_by_channel(wh: Warehouse) -> DataFrame:
    return _completed_sales(wh).groupBy("company_id", "channel").agg(
        money(F.sum("line_total")).alias("total_revenue"), F.countDistinct("order_id").alias("total_orders"))


def _city_totals(wh: Warehouse) -> DataFrame:
    # one row per order after the pre-aggregation, so counting rows counts distinct orders
    return _sales_by_customer(wh).groupBy("company_id", "city").agg(
        money(F.sum("rev")).alias("total_revenue"), F.count(F.lit(1)).alias("orders"))


def kpi_revenue_by_city(wh: Warehouse) -> DataFrame:
    return _city_totals(wh).select("company_id", "city", "total_revenue", F.col("orders").alias("total_orders"))


def kpi_orders_by_city(wh: Warehouse) -> DataFrame:
    t = _city_totals(wh).withColumnRenamed("orders", "num_orders")
    ranked = top_k(t, ["company_id"], [F.col("num_orders").desc(), F.col("total_revenue").desc_nulls_last(),
                                       F.col("city").asc_nulls_last()], None)
    return ranked.select("company_id", "city", "num_orders", "total_revenue", "rank")


def kpi_expense_breakdown(wh: Warehouse) -> DataFrame:
    return wh.expenses.groupBy("company_id", "expense_category").agg(
        money(F.sum("amount")).alias("total_amount"), F.count(F.lit(1)).alias("num_entries"))


def kpi_top_customers(wh: Warehouse, k: int = 10) -> DataFrame:
    agg = _sales_by_customer(wh).groupBy("company_id", "customer_id", "full_name", "segment", "city").agg(
        money(F.sum("rev")).alias("total_revenue"), F.count(F.lit(1)).alias("total_orders"))
    ranked = top_k(agg, ["company_id"], [F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc()], k)
    return ranked.select("company_id", "rank", "customer_id", "full_name", "segment", "city",
                         "total_revenue", "total_orders")


def kpi_customer_retention_rate(wh: Warehouse) -> DataFrame:
    per = _completed_sales(wh).filter(F.col("customer_id").isNotNull()).groupBy("company_id", "customer_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    agg = per.groupBy("company_id").agg(
        round_half_up(ratio(F.count_if(F.col("n") > 1) * 100, F.count(F.lit(1))), 1).alias("customer_retention_rate"))
    return _scalar(wh, agg, "customer_retention_rate", None)


def kpi_churn_risk(wh: Warehouse, as_of=None, k: int = 10) -> DataFrame:
    ranked = top_k(churn_candidates(wh, as_of), ["company_id"],
                   [F.col("churn_risk_score").desc(), F.col("customer_id").asc()], k)
    return ranked.select("company_id", "rank", "customer_id", "full_name", "segment",
                         F.round("churn_risk_score", 3).alias("churn_risk_score"), "last_order_days_ago")


def kpi_service_revenue(wh: Warehouse) -> DataFrame:
    agg = _completed_bookings(wh).groupBy("company_id").agg(money(F.sum("line_total")).alias("service_revenue"))
    return _scalar(wh, agg, "service_revenue", 0)


def kpi_top_services(wh: Warehouse, k: int = 10) -> DataFrame:
    per_id = _completed_bookings(wh).groupBy("company_id", "service_id").agg(
        F.sum("sessions").cast("long").alias("total_sessions"), money(F.sum("line_total")).alias("revenue"))
    j = per_id.join(wh.services.select("company_id", "service_id", "service_name", "category"),
                    ["company_id", "service_id"], "inner")
    ranked = top_k(j, ["company_id"], [F.col("revenue").desc_nulls_last(), F.col("service_id").asc()], k)
    return ranked.select("company_id", "rank", "service_id", "service_name", "category", "total_sessions", "revenue")


def kpi_service_booking_count(wh: Warehouse) -> DataFrame:
    agg = _completed_bookings(wh).groupBy("company_id").agg(F.count(F.lit(1)).alias("total_bookings"))
    return _scalar(wh, agg, "total_bookings", 0)


def kpi_service_revenue_by_category(wh: Warehouse) -> DataFrame:
    per_id = _completed_bookings(wh).groupBy("company_id", "service_id").agg(
        F.sum("line_total").alias("rev"), F.count(F.lit(1)).alias("n"))
    j = per_id.join(wh.services.select("company_id", "service_id", "category"), ["company_id", "service_id"], "inner")
    return j.groupBy("company_id", "category").agg(
        money(F.sum("rev")).alias("revenue"), F.sum("n").cast("long").alias("bookings"))

