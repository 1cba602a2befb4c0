"""Business views over the warehouse.

No view filters on status: returned and cancelled lines count here.  The
daily, product, funnel, cash and channel views (the notebook family) sum an
all-NULL group to 0 and drop NULL group keys; the SQL-view family keeps SQL
semantics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantwise.functions.money import money, pct, ratio, sum_money, zero_money
from tenantwise.functions.ranking import exact_percentiles
from tenantwise.operators.star import line_profit
from tenantwise.plans.warehouse import Warehouse

CLV_TIERS = ("Low", "Medium", "High", "VIP")


def orders_by_day(wh: Warehouse, **sums: Column) -> DataFrame:
    """(order_id, company_id, date, first) and ``sums`` over the order's lines, for every order that has lines.

    Lines are summed by order before they meet their order, so that a task of
    the join holds one narrow row for each.  ``first`` is true in one of the
    rows that repeat an order within a tenant's day: counting it counts
    distinct orders, without a table of all of them in memory.
    """
    totals = wh.order_items.groupBy("order_id").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    repeats = Window.partitionBy("order_id", "company_id", "date").orderBy("date")
    orders = (wh.orders.filter(F.col("order_id").isNotNull())
              .select("order_id", "company_id", F.to_date("order_date").alias("date")).repartition("order_id")
              .withColumn("first", F.row_number().over(repeats) == 1))
    return totals.join(orders, "order_id")


def v_daily_revenue(wh: Warehouse) -> DataFrame:
    daily = (orders_by_day(wh, revenue=F.col("line_total"), gross_profit=line_profit())
             .filter(F.col("date").isNotNull()).groupBy("company_id", "date")
             .agg(sum_money("revenue").alias("revenue"), sum_money("gross_profit").alias("gross_profit"),
                  F.count_if("first").alias("order_count")))
    return daily.select("company_id", "date", "revenue", "gross_profit", "order_count",
                        ratio("revenue", "order_count").alias("avg_order_value"),
                        pct("gross_profit", "revenue").alias("profit_margin"))


def v_product_performance(wh: Warehouse) -> DataFrame:
    per = (wh.fact_sales.filter(F.col("product_id").isNotNull())
           .groupBy("company_id", "product_id")
           .agg(sum_money("line_total").alias("total_revenue"), sum_money("gross_profit").alias("total_profit"),
                F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units_sold")))
    j = per.join(wh.products.select("company_id", "product_id", "product_name", "category", "price", "cost"),
                 ["company_id", "product_id"], "left")
    return j.select("company_id", "product_id", "product_name", "category", "price", "cost",
                    "total_revenue", "total_profit", "units_sold",
                    pct("total_profit", "total_revenue").alias("profit_margin"))


def clv_tier(value, q25, q50, q75) -> F.Column:
    """Low up to q25, Medium up to q50, High up to q75, else VIP; lowest tier wins on equal edges."""
    return (F.when(value <= q25, F.lit("Low")).when(value <= q50, F.lit("Medium"))
            .when(value <= q75, F.lit("High")).otherwise(F.lit("VIP")))


def v_customer_lifetime_value(wh: Warehouse) -> DataFrame:
    """Customer metrics with a value tier from the tenant's exact revenue quartiles.

    Quartiles interpolate linearly between order statistics (position
    p x (n - 1)); NULL revenue counts as 0.  The order statistics come from
    range-partitioned ranks, so no task holds a whole tenant;
    ``approx_clv_tiers`` is the cheaper sketch-based form.
    """
    dc = wh.dim_customers
    value = F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0))
    edges = exact_percentiles(dc.withColumn("_value", value), "company_id", "_value", (0.25, 0.5, 0.75))
    j = dc.join(edges, "company_id", "left")
    return j.select("company_id", "customer_id", "segment", "total_orders", "total_revenue", "avg_order_value",
                    "repeat_flag", "churn_risk_score",
                    clv_tier(value, F.col("q")[0], F.col("q")[1], F.col("q")[2]).alias("clv_tier"))


def v_campaign_funnel(wh: Warehouse) -> DataFrame:
    per = wh.fact_marketing.groupBy("company_id", "campaign_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("impressions", "clicks", "leads", "conversions")],
        sum_money("spend").alias("spend"), sum_money("revenue_attributed").alias("revenue_attributed"))
    j = per.join(wh.campaigns.select("company_id", "campaign_id", "campaign_name", "platform", "budget"),
                 ["company_id", "campaign_id"], "left")
    return j.select("company_id", "campaign_id", "campaign_name", "platform", "budget",
                    "impressions", "clicks", "leads", "conversions", "spend", "revenue_attributed",
                    pct(F.col("revenue_attributed") - F.col("spend"), F.col("spend")).alias("roi"),
                    ratio("revenue_attributed", "spend").alias("roas"),
                    pct("clicks", "impressions").alias("ctr"),
                    pct("conversions", "clicks").alias("conversion_rate"))


def v_cash_flow_summary(wh: Warehouse) -> DataFrame:
    """Daily income, expense, net flow and running balance from zero.

    The running sum is a window over the tenant's days, which is bounded by
    the calendar, not by the number of movements.
    """
    daily = wh.cash_flow_daily.groupBy("company_id", "date").agg(
        F.sum(F.when(F.col("type") == "income", F.col("amount"))).alias("income"),
        F.sum(F.when(F.col("type") == "expense", F.col("amount"))).alias("expense"))
    income = F.coalesce(money("income"), zero_money())
    expense = F.coalesce(money("expense"), zero_money())
    flows = daily.select("company_id", "date", income.alias("income"), expense.alias("expense"),
                         money(income - expense).alias("net_cash_flow"))
    w = Window.partitionBy("company_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return flows.withColumn("running_balance", money(F.sum("net_cash_flow").over(w)))


def v_monthly_finance(wh: Warehouse) -> DataFrame:
    cal = wh.dim_date.select("date", "year", "month", "month_name")
    j = wh.cash_flow_daily.join(cal, "date", "left")
    return j.groupBy("company_id", "year", "month", "month_name", "type").agg(sum_money("amount").alias("amount"))


def v_daily_kpis(wh: Warehouse) -> DataFrame:
    rev = (wh.fact_sales.filter(F.col("order_date").isNotNull())
           .groupBy("company_id", F.to_date("order_date").alias("date")).agg(sum_money("line_total").alias("revenue")))
    exp = (wh.expenses.filter(F.col("date").isNotNull())
           .groupBy("company_id", "date").agg(sum_money("amount").alias("expenses")))
    j = rev.join(exp, ["company_id", "date"], "full")
    revenue = F.coalesce(F.col("revenue"), zero_money())
    expenses = F.coalesce(F.col("expenses"), zero_money())
    profit = money(revenue - expenses)
    margin = F.when((revenue == 0) & (expenses == 0), F.lit(0.0)).otherwise(pct(profit, revenue))
    return j.select("company_id", "date", revenue.alias("revenue"), expenses.alias("expenses"),
                    profit.alias("profit"), margin.alias("profit_margin"))


def v_channel_performance(wh: Warehouse) -> DataFrame:
    agg = (wh.fact_sales.filter(F.col("channel").isNotNull()).groupBy("company_id", "channel")
           .agg(sum_money("line_total").alias("total_revenue"), F.countDistinct("order_id").alias("order_count"),
                sum_money("gross_profit").alias("total_profit")))
    return agg.select("company_id", "channel", "total_revenue", "order_count", "total_profit",
                      ratio("total_revenue", "order_count").alias("avg_order_value"))


def v_daily_sales(wh: Warehouse) -> DataFrame:
    orders = orders_by_day(wh, revenue=F.col("line_total"), cogs=F.col("quantity") * F.col("cost_price"))
    agg = orders.groupBy("company_id", "date").agg(
        F.count_if("first").alias("order_count"), money(F.sum("revenue")).alias("total_revenue"),
        money(F.sum("cogs")).alias("total_cogs"))
    return agg.withColumn("gross_profit", money(F.col("total_revenue") - F.col("total_cogs")))


def v_customer_metrics(wh: Warehouse) -> DataFrame:
    per = wh.orders.filter(F.col("customer_id").isNotNull()).groupBy("company_id", "customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"), money(F.sum("total_amount")).alias("total_spent"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"))
    j = wh.customers.select("company_id", "customer_id", "full_name", "segment").join(
        per, ["company_id", "customer_id"], "left")
    return j.select("company_id", "customer_id", "full_name", "segment",
                    F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
                    "total_spent", "avg_order_value", "last_order_date")


def v_customer_profile(wh: Warehouse) -> DataFrame:
    return wh.dim_customers.select("company_id", "customer_id", "full_name", "segment", "total_orders",
                                   "total_revenue", "avg_order_value", "churn_risk_score")


def v_marketing_roi(wh: Warehouse) -> DataFrame:
    per = wh.fact_marketing.groupBy("company_id", "campaign_id").agg(
        money(F.sum("spend")).alias("total_spend"), money(F.sum("revenue_attributed")).alias("attributed_revenue"))
    j = per.join(wh.campaigns.select("company_id", "campaign_id", "campaign_name", "platform"),
                 ["company_id", "campaign_id"], "left")
    spent = F.col("total_spend") > 0
    return j.select("company_id", "campaign_id", "campaign_name", "platform", "total_spend", "attributed_revenue",
                    F.when(spent, pct(F.col("attributed_revenue") - F.col("total_spend"), F.col("total_spend")))
                    .otherwise(F.lit(0.0)).alias("roi_percentage"),
                    F.when(spent, ratio("attributed_revenue", "total_spend")).otherwise(F.lit(0.0)).alias("roas"))
