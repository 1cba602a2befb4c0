"""Order-level reports over the cleaned tables.

These read order headers and source customer metrics rather than the
ledger, so their numbers differ from their namesakes among the KPIs and
dashboards on purpose (header totals versus line totals, for instance).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwise.functions.dates import as_of_lit, year_month
from tenantwise.functions.money import money, ratio, round_half_up, zero_money
from tenantwise.functions.ranking import top_k
from tenantwise.operators.cleaning import clean_orders
from tenantwise.operators.dashboards import monthly_burn
from tenantwise.plans.warehouse import Warehouse


def _completed_orders(wh: Warehouse) -> DataFrame:
    # raw 'completed' is exactly cleaned 'completed'; filtering raw rows lets the scan skip the rest
    return clean_orders(wh.raw("shop_orders").filter(F.col("status") == "completed"))


def order_revenue(wh: Warehouse) -> DataFrame:
    done = F.col("status") == "completed"
    agg = wh.orders.groupBy("company_id").agg(
        F.sum(F.when(done, F.col("total_amount"))).alias("t"),
        F.sum(F.when(done, F.col("net_amount"))).alias("n"),
        F.avg(F.when(done, F.col("net_amount").cast("double"))).alias("avg_order_value"))
    return agg.select("company_id", F.coalesce(money("t"), zero_money()).alias("total_revenue"),
                      F.coalesce(money("n"), zero_money()).alias("revenue"), "avg_order_value")


def order_profit(wh: Warehouse) -> DataFrame:
    tenants = wh.orders.select("company_id").distinct()
    net = _completed_orders(wh).groupBy("company_id").agg(F.sum("net_amount").alias("net"))
    lines = wh.completed_sales.groupBy("company_id").agg(
        F.sum("gross_profit").alias("gp"), F.sum(F.col("quantity") * F.col("cost_price")).alias("cogs"))
    exp = wh.expenses.groupBy("company_id").agg(F.sum("amount").alias("exp"))
    j = tenants.join(net, "company_id", "left").join(lines, "company_id", "left").join(exp, "company_id", "left")
    z = F.lit(0)
    return j.select(
        "company_id",
        F.coalesce(money("gp"), zero_money()).alias("gross_profit"),
        money(F.coalesce(F.col("net"), z) - F.coalesce(F.col("cogs"), z) - F.coalesce(F.col("exp"), z)).alias("net_profit"),
    )


def snapshot_runway(wh: Warehouse) -> DataFrame:
    latest = (wh.balances.filter(F.col("date").isNotNull()).groupBy("company_id")
              .agg(F.max_by("closing_balance", F.struct("date", "balance_id")).alias("cash_balance")))
    j = latest.join(monthly_burn(wh).withColumnRenamed("monthly_burn", "avg_monthly_burn"), "company_id", "left")
    runway = F.when(F.col("avg_monthly_burn") > 0, ratio("cash_balance", "avg_monthly_burn")).otherwise(F.lit(999.0))
    return j.select("company_id", "cash_balance", "avg_monthly_burn", runway.alias("cash_runway_months"))


def daily_order_trend(wh: Warehouse, days: int = 10) -> DataFrame:
    daily = (_completed_orders(wh).filter(F.col("order_date").isNotNull())
             .groupBy("company_id", F.to_date("order_date").alias("date"))
             .agg(F.count(F.lit(1)).alias("order_count"), money(F.sum("total_amount")).alias("revenue")))
    latest = top_k(daily, ["company_id"], [F.col("date").desc()], days, rank_col="_r")
    return latest.select("company_id", "date", "order_count", "revenue")


def monthly_order_revenue(wh: Warehouse) -> DataFrame:
    return _completed_orders(wh).groupBy("company_id", year_month("order_date").alias("month")).agg(
        money(F.round(F.sum("total_amount"), 2)).alias("revenue"))


def monthly_cash_expenses(wh: Warehouse) -> DataFrame:
    return (wh.transactions.filter(F.col("type") == "expense")
            .groupBy("company_id", year_month("date").alias("month"))
            .agg(money(F.round(F.sum("amount"), 2)).alias("expenses")))


def _metrics_with_tenant(wh: Warehouse) -> DataFrame:
    return wh.metrics.join(wh.customers.select("customer_id", "company_id", "full_name"), "customer_id", "inner")


def top_customers_by_metrics(wh: Warehouse, k: int = 5) -> DataFrame:
    m = _metrics_with_tenant(wh).withColumn("total_revenue", money(F.round("total_revenue", 2)))
    ranked = top_k(m, ["company_id"], [F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc(),
                                       F.col("metric_id").asc()], k)
    return ranked.select("company_id", "rank", "customer_id", "full_name", "total_revenue", "total_orders")


def best_selling_products(wh: Warehouse, form: str = "by_name", k: int = 5) -> DataFrame:
    """Products by units and sales value: by name over completed orders, or by id over all with a top k."""
    lines = wh.fact_sales if form == "by_id" else wh.completed_sales
    per_id = lines.groupBy("company_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("value"))
    j = per_id.join(wh.products.select("company_id", "product_id", "product_name"),
                    ["company_id", "product_id"], "inner")
    if form == "by_id":
        agg = j.select("company_id", "product_id", "product_name",
                       F.col("units").cast("long").alias("units_sold"), F.col("value").alias("sales_value"))
        limit = k
    else:
        agg = j.groupBy("company_id", "product_name").agg(
            F.sum("units").cast("long").alias("units_sold"), F.sum("value").alias("sales_value")
        ).withColumn("product_id", F.lit(None).cast("long"))
        limit = None
    agg = agg.withColumn("sales_value", money(F.round("sales_value", 2)))
    ranked = top_k(agg, ["company_id"], [F.col("sales_value").desc_nulls_last(), F.col("product_name").asc_nulls_last(),
                                         F.col("product_id").asc_nulls_last()], limit)
    return ranked.select("company_id", "rank", "product_id", "product_name", "units_sold", "sales_value")


def campaign_roi(wh: Warehouse) -> DataFrame:
    per_id = wh.fact_marketing.groupBy("company_id", "campaign_id").agg(
        F.sum("spend").alias("s"), F.sum("revenue_attributed").alias("r"))
    named = per_id.join(wh.campaigns.select("company_id", "campaign_id", "campaign_name"),
                        ["company_id", "campaign_id"], "inner")
    agg = named.groupBy("company_id", "campaign_name").agg(F.sum("s").alias("s"), F.sum("r").alias("r"))
    scored = agg.select("company_id", "campaign_name",
                        money(F.round("s", 2)).alias("spend"), money(F.round("r", 2)).alias("revenue"),
                        round_half_up(ratio(F.col("r") - F.col("s"), F.col("s")), 2).alias("roi"))
    ranked = top_k(scored, ["company_id"], [F.col("roi").desc_nulls_last(), F.col("campaign_name").asc_nulls_last()], None)
    return ranked.select("company_id", "campaign_name", "spend", "revenue", "roi", "rank")


def repeat_flag_retention(wh: Warehouse) -> DataFrame:
    m = _metrics_with_tenant(wh)
    agg = m.groupBy("company_id").agg(
        F.countDistinct(F.when(F.col("repeat_flag") == 1, F.col("customer_id"))).alias("rep"),
        F.countDistinct("customer_id").alias("all"))
    return agg.select("company_id", ratio(F.col("rep") * 100, F.col("all")).alias("retention_rate_percentage"))


def at_risk_customers(wh: Warehouse) -> DataFrame:
    m = _metrics_with_tenant(wh).filter(F.col("churn_risk_score") > 0.7)
    return m.select("company_id", "customer_id", "full_name", "churn_risk_score", "last_order_date")


def avg_order_age(wh: Warehouse, as_of=None) -> DataFrame:
    o = _completed_orders(wh).filter(F.col("order_date").isNotNull())
    age = F.timestamp_diff("SECOND", F.col("order_date"), as_of_lit(as_of)).cast("double") / F.lit(86400.0)
    return o.groupBy("company_id").agg(F.avg(age).alias("avg_fulfillment_days"))
