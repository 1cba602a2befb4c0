"""Dashboard metrics for every tenant at once.

Each function takes a ``Warehouse`` and, where the dashboard has one, a
``period`` and a fixed ``as_of`` (see ``functions.dates``), and returns one
DataFrame keyed by ``company_id``.  Plans follow three rules that keep them
sound when one tenant, product or customer holds a third of all rows:

* aggregate facts to the grain of the result (tenant, day, product,
  customer) before any window, so no window sees raw fact rows;
* aggregate before joining a dimension, so a hot product or customer meets
  the join as one pre-summed row;
* rank with ``top_k``, whose partial group limit runs before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantwise.functions.dates import (
    as_of_lit,
    in_period_date,
    in_period_ts,
    month_label,
    month_start,
    ntz_lit,
    to_as_of,
)
from tenantwise.functions.money import money, ratio, round_half_up, sum_money, zero_money
from tenantwise.functions.ranking import top_k
from tenantwise.plans.warehouse import Warehouse



def _sum0(c) -> F.Column:
    """Money sum that is 0 when nothing is summed."""
    return sum_money(c)


def _plain_sum(c) -> F.Column:
    """Money sum with SQL semantics: NULL when every term is NULL."""
    return money(F.sum(c))


def _rate(num, den, digits: int, scale: float = 1.0) -> F.Column:
    """Rounded num / den x scale; 0 when the divisor is 0 or missing."""
    return F.coalesce(round_half_up(ratio(num, den) * F.lit(scale), digits), F.lit(0.0))


# ----------------------------------------------------------------- periods
def filter_period(ledger: DataFrame, period: str | None = None, as_of=None,
                  date_col: str = "txn_date") -> DataFrame:
    """Rows whose calendar day is on or after as_of minus the period (future rows kept).

    ``period=None`` keeps every row, NULL dates included.
    """
    if period is None:
        return ledger
    return ledger.filter(in_period_ts(date_col, period, as_of))


def _in_period(df: DataFrame, col: str, period, as_of, is_date: bool) -> DataFrame:
    if period is None:
        return df
    return df.filter(in_period_date(col, period, as_of) if is_date else in_period_ts(col, period, as_of))


# ------------------------------------------------------------ availability
def data_availability(wh: Warehouse) -> DataFrame:
    """Which dashboards have data, per tenant (any status, any date)."""
    def ids(df: DataFrame, label: str) -> DataFrame:
        return df.select("company_id").filter(F.col("company_id").isNotNull()).distinct() \
            .withColumn("src", F.lit(label))

    present = (ids(wh.fact_sales, "sales")
               .unionByName(ids(wh.raw("service_bookings"), "bookings"))
               .unionByName(ids(wh.raw("expenses"), "expenses"))
               .unionByName(ids(wh.fact_marketing, "marketing"))
               .unionByName(ids(wh.raw("customers"), "customers")))
    flags = present.groupBy("company_id").agg(
        F.max(F.col("src").isin("sales", "bookings")).alias("has_sales"),
        F.max(F.col("src").isin("sales", "bookings", "expenses")).alias("has_finance"),
        F.max(F.col("src") == "marketing").alias("has_marketing"),
        F.max(F.col("src") == "customers").alias("has_customers"),
        F.max(F.col("src") == "bookings").alias("has_services"),
    )
    return wh.with_tenants(flags, {c: False for c in flags.columns if c != "company_id"})


def _tenants_with(wh: Warehouse, flag: str) -> DataFrame:
    return data_availability(wh).filter(F.col(flag)).select("company_id")


# ------------------------------------------------------------------ finance
def cash_in_bank(wh: Warehouse) -> DataFrame:
    """Latest bank closing balance; if absent or exactly 0, the sum of signed movements."""
    latest = (wh.balances.filter(F.col("date").isNotNull())
              .groupBy("company_id")
              .agg(F.max_by("closing_balance", F.struct("date", "balance_id")).alias("closing")))
    moves = wh.transactions.groupBy("company_id").agg(F.sum("signed_amount").alias("moved"))
    out = (wh.tenants.join(latest, "company_id", "left").join(moves, "company_id", "left")
           .select("company_id",
                   money(F.when(F.col("closing").isNull() | (F.col("closing") == 0),
                                F.coalesce(F.col("moved"), zero_money()))
                         .otherwise(F.col("closing"))).alias("cash_in_bank")))
    return out


def monthly_burn(wh: Warehouse, months: int = 3) -> DataFrame:
    """Mean monthly expense total over each tenant's latest three months that have rows."""
    monthly = (wh.expenses.filter(F.col("date").isNotNull())
               .groupBy("company_id", month_start("date").alias("month_start"))
               .agg(F.sum("amount").alias("total")))
    latest = top_k(monthly, ["company_id"], [F.col("month_start").desc()], months)
    return latest.groupBy("company_id").agg(F.avg(F.col("total").cast("double")).alias("monthly_burn"))


def finance_kpis(wh: Warehouse, period: str | None = "last_3_months", as_of=None) -> DataFrame:
    """Finance headline: period revenue, expenses, profits and margin; cash, burn, runway."""
    ledger = filter_period(wh.during(period, as_of).ledger, period, as_of)
    rev = ledger.groupBy("company_id").agg(
        F.sum("line_total").alias("total_revenue"), F.sum("gross_profit").alias("gross_profit"))
    exp = (_in_period(wh.during(period, as_of).expenses, "date", period, as_of, is_date=True)
           .groupBy("company_id").agg(F.sum("amount").alias("total_expenses")))
    cash = cash_in_bank(wh)
    burn = monthly_burn(wh)
    base = _tenants_with(wh, "has_finance")
    j = (base.join(rev, "company_id", "left").join(exp, "company_id", "left")
         .join(cash, "company_id", "left").join(burn, "company_id", "left"))
    revenue = F.coalesce(money("total_revenue"), zero_money())
    expenses = F.coalesce(money("total_expenses"), zero_money())
    net = money(revenue - expenses)
    burn_v = F.coalesce(F.col("monthly_burn"), F.lit(0.0))
    return j.select(
        "company_id",
        revenue.alias("total_revenue"),
        expenses.alias("total_expenses"),
        F.coalesce(money("gross_profit"), zero_money()).alias("gross_profit"),
        net.alias("net_profit"),
        _rate(net, revenue, 1, 100.0).alias("profit_margin"),
        F.coalesce(F.col("cash_in_bank"), zero_money()).alias("cash_in_bank"),
        burn_v.alias("monthly_burn"),
        _rate(F.col("cash_in_bank"), burn_v, 1).alias("cash_runway_months"),
    )


def monthly_profit_trend(wh: Warehouse, period: str | None = "last_3_months", as_of=None) -> DataFrame:
    """Revenue, expenses and profit per month that has revenue (expense-only months vanish)."""
    rev = (filter_period(wh.during(period, as_of).ledger, period, as_of).filter(F.col("txn_date").isNotNull())
           .groupBy("company_id", month_start("txn_date").alias("month_start"))
           .agg(F.sum("line_total").alias("revenue")))
    exp = (_in_period(wh.during(period, as_of).expenses, "date", period, as_of, is_date=True).filter(F.col("date").isNotNull())
           .groupBy("company_id", month_start("date").alias("month_start"))
           .agg(F.sum("amount").alias("expenses")))
    j = rev.join(exp, ["company_id", "month_start"], "left")
    revenue = F.coalesce(F.col("revenue"), zero_money())
    expenses = F.coalesce(F.col("expenses"), zero_money())
    return j.select(
        "company_id", "month_start", month_label("month_start").alias("month"),
        round_half_up(revenue, 2).alias("revenue"),
        round_half_up(expenses, 2).alias("expenses"),
        round_half_up(revenue - expenses, 2).alias("profit"),
    )


def expense_breakdown(wh: Warehouse, period: str | None = "last_3_months", as_of=None) -> DataFrame:
    """Expenses per category within the period, largest first."""
    agg = (_in_period(wh.during(period, as_of).expenses, "date", period, as_of, is_date=True)
           .groupBy("company_id", F.col("expense_category").alias("category"))
           .agg(_plain_sum("amount").alias("amount")))
    ranked = top_k(agg, ["company_id"], [F.col("amount").desc_nulls_last(), F.col("category").asc_nulls_last()], None)
    return ranked.select("company_id", "category", "amount", "rank")


def cash_trend(wh: Warehouse, period: str | None = "last_3_months", as_of=None, k: int = 12) -> DataFrame:
    """The first k movements of the period with a running balance from zero.

    Movements sharing a timestamp share one balance.  Only the first k rows
    per tenant are ranked (partial limit before the shuffle); the balance is
    then summed over just the timestamps those rows reach, which are the only
    ones at or before the k-th movement.
    """
    moves = _in_period(wh.during(period, as_of).transactions, "date", period, as_of, is_date=False) \
        .filter(F.col("date").isNotNull()) \
        .select("company_id", "transaction_id", "date", "signed_amount")
    first = top_k(moves, ["company_id"], [F.col("date").asc(), F.col("transaction_id").asc()], k)
    stamps = first.select("company_id", "date").distinct()
    per_stamp = (moves.join(stamps, ["company_id", "date"], "left_semi")
                 .groupBy("company_id", "date").agg(F.sum("signed_amount").alias("s")))
    w = Window.partitionBy("company_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = per_stamp.withColumn("closing_balance", money(F.sum("s").over(w)))
    out = first.join(running.select("company_id", "date", "closing_balance"), ["company_id", "date"], "left")
    return out.select("company_id", "rank", "transaction_id", F.to_date("date").alias("date"), "closing_balance")


# -------------------------------------------------------------------- sales
def top_channel(wh: Warehouse) -> DataFrame:
    """Channel with the most all-time ledger revenue; 'N/A' for tenants without ledger rows."""
    agg = wh.ledger.groupBy("company_id", "channel").agg(F.sum("line_total").alias("revenue"))
    best = top_k(agg, ["company_id"], [F.col("revenue").desc_nulls_last(), F.col("channel").asc_nulls_last()], 1)
    j = wh.tenants.join(best.select("company_id", "channel", F.lit(True).alias("has")), "company_id", "left")
    return j.select("company_id", F.when(F.col("has"), F.col("channel")).otherwise(F.lit("N/A")).alias("top_channel"))


def revenue_trend(wh: Warehouse, as_of=None) -> DataFrame:
    """Ledger revenue of the previous and the current calendar month (no upper bound)."""
    t = to_as_of(as_of)
    cur = t.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    prev = (cur.replace(year=cur.year - 1, month=12) if cur.month == 1 else cur.replace(month=cur.month - 1))
    ts = F.col("txn_date")
    agg = wh.ledger.filter(ts >= ntz_lit(prev)).groupBy("company_id").agg(
        F.sum(F.when(ts < ntz_lit(cur), F.col("line_total"))).alias("previous_month"),
        F.sum(F.when(ts >= ntz_lit(cur), F.col("line_total"))).alias("current_month"),
    )
    j = wh.tenants.join(agg, "company_id", "left")
    p = F.coalesce(money("previous_month"), zero_money())
    c = F.coalesce(money("current_month"), zero_money())
    return j.select("company_id", p.alias("previous_month"), c.alias("current_month"),
                    F.when(c >= p, F.lit("up")).otherwise(F.lit("down")).alias("trend"))


def customer_activity(wh: Warehouse, period: str | None = "last_3_months", as_of=None) -> DataFrame:
    """Distinct buying customers and those with more than one ledger row."""
    rows = filter_period(wh.during(period, as_of).ledger, period, as_of).filter(F.col("customer_id").isNotNull())
    per_customer = rows.groupBy("company_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_customer.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("n") > 1).alias("repeat_customers"),
    )
    j = wh.with_tenants(agg, {"active_customers": 0, "repeat_customers": 0})
    return j.select("company_id", "active_customers", "repeat_customers",
                    _rate(F.col("repeat_customers"), F.col("active_customers"), 1, 100.0).alias("repeat_rate"))


def sales_kpis(wh: Warehouse, period: str | None = "last_3_months", as_of=None) -> DataFrame:
    """Sales headline: completed lines and bookings, returns, revenue split, value, return rate."""
    s = filter_period(wh.during(period, as_of).fact_sales, period, as_of, date_col="order_date")
    sales = s.groupBy("company_id").agg(
        F.count_if(F.col("status") == "completed").alias("product_lines"),
        F.count_if(F.col("status") == "returned").alias("returned_orders"),
        F.sum(F.when(F.col("status") == "completed", F.col("line_total"))).alias("product_revenue"),
    )
    b = _in_period(wh.during(period, as_of).bookings.filter(F.col("status") == "completed"), "booking_date", period, as_of, True)
    book = b.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("line_total").alias("service_revenue"))
    j = (_tenants_with(wh, "has_sales").join(sales, "company_id", "left").join(book, "company_id", "left"))
    lines = F.coalesce(F.col("product_lines"), F.lit(0))
    booked = F.coalesce(F.col("bookings"), F.lit(0))
    returned = F.coalesce(F.col("returned_orders"), F.lit(0))
    prod_rev = F.coalesce(money("product_revenue"), zero_money())
    serv_rev = F.coalesce(money("service_revenue"), zero_money())
    total_orders = lines + booked
    total_rev = money(prod_rev + serv_rev)
    return j.select(
        "company_id",
        total_orders.cast("long").alias("total_orders"),
        returned.cast("long").alias("returned_orders"),
        total_rev.alias("total_revenue"),
        prod_rev.alias("product_revenue"),
        serv_rev.alias("service_revenue"),
        _rate(total_rev, total_orders, 2).alias("avg_order_value"),
        F.when(lines == 0, F.lit(0.0))
        .otherwise(_rate(returned, lines + returned, 1, 100.0)).alias("return_rate"),
    )


def channel_revenue(wh: Warehouse, period: str | None = "last_3_months", as_of=None) -> DataFrame:
    """Ledger revenue and row count per channel within the period, sales and bookings together."""
    return (filter_period(wh.during(period, as_of).ledger, period, as_of)
            .groupBy("company_id", "channel")
            .agg(_plain_sum("line_total").alias("revenue"), F.count(F.lit(1)).alias("orders")))


def top_products(wh: Warehouse, period: str | None = "last_3_months", as_of=None, k: int = 5) -> DataFrame:
    """Top product names by completed sales revenue within the period."""
    s = filter_period(wh.during(period, as_of).completed_sales, period, as_of, "order_date")
    per_id = s.groupBy("company_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("rev"))
    named = per_id.join(wh.products.select("company_id", "product_id", "product_name"),
                        ["company_id", "product_id"], "inner")
    agg = named.groupBy("company_id", "product_name").agg(
        F.sum("units").cast("long").alias("units_sold"), _plain_sum("rev").alias("revenue"))
    ranked = top_k(agg, ["company_id"], [F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last()], k)
    return ranked.select("company_id", "rank", "product_name", "units_sold", "revenue")


def top_services(wh: Warehouse, period: str | None = "last_3_months", as_of=None,
                 with_category: bool = False, k: int = 5) -> DataFrame:
    """Top service names (optionally split by category) by completed booking revenue."""
    b = _in_period(wh.during(period, as_of).bookings.filter(F.col("status") == "completed"), "booking_date", period, as_of, True)
    per_id = b.groupBy("company_id", "service_id").agg(
        F.sum("sessions").alias("sess"), F.sum("line_total").alias("rev"))
    named = per_id.join(wh.services.select("company_id", "service_id", "service_name", "category"),
                        ["company_id", "service_id"], "inner")
    category = F.col("category") if with_category else F.lit(None).cast("string")
    agg = named.groupBy("company_id", "service_name", category.alias("category")).agg(
        F.sum("sess").cast("long").alias("total_sessions"), _plain_sum("rev").alias("revenue"))
    ranked = top_k(agg, ["company_id"], [F.col("revenue").desc_nulls_last(), F.col("service_name").asc_nulls_last(),
                                         F.col("category").asc_nulls_last()], k)
    return ranked.select("company_id", "rank", "service_name", "category", "total_sessions", "revenue")


def monthly_revenue(wh: Warehouse, period: str | None = "last_3_months", as_of=None, source: str = "all") -> DataFrame:
    """Ledger revenue per calendar month within the period; source 'services' for bookings only."""
    rows = filter_period(wh.during(period, as_of).ledger, period, as_of).filter(F.col("txn_date").isNotNull())
    if source == "services":
        rows = rows.filter(F.col("source") == "services")
    agg = rows.groupBy("company_id", month_start("txn_date").alias("month_start")).agg(
        _plain_sum("line_total").alias("revenue"))
    return agg.select("company_id", "month_start", month_label("month_start").alias("month"), "revenue")


# ---------------------------------------------------------------- marketing
def _campaign_totals(wh: Warehouse) -> DataFrame:
    """fact_marketing summed per campaign id, then given the campaign's name and platform."""
    per_id = wh.fact_marketing.groupBy("company_id", "campaign_id").agg(
        F.sum("spend").alias("spend"), F.sum("revenue_attributed").alias("revenue"),
        F.sum("conversions").alias("conversions"), F.count(F.lit(1)).alias("rows"))
    names = wh.campaigns.select("company_id", "campaign_id", "campaign_name", "platform")
    return per_id.join(names, ["company_id", "campaign_id"], "inner")


def best_campaign(wh: Warehouse) -> DataFrame:
    """Campaign name with the highest all-time ROI; 'N/A' for tenants without marketing rows."""
    by_name = _campaign_totals(wh).groupBy("company_id", "campaign_name").agg(
        F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue"))
    scored = by_name.withColumn("roi", ratio(F.col("revenue") - F.col("spend"), F.col("spend")))
    best = top_k(scored, ["company_id"], [F.col("roi").desc_nulls_last(), F.col("campaign_name").asc_nulls_last()], 1)
    j = wh.tenants.join(best.select("company_id", "campaign_name", F.lit(True).alias("has")), "company_id", "left")
    return j.select("company_id",
                    F.when(F.col("has"), F.col("campaign_name")).otherwise(F.lit("N/A")).alias("best_campaign"))


def campaign_performance(wh: Warehouse) -> DataFrame:
    """All-time spend, revenue, ROI ratio and conversions per campaign name (period ignored)."""
    by_name = _campaign_totals(wh).groupBy("company_id", "campaign_name").agg(
        _plain_sum("spend").alias("spend"), _plain_sum("revenue").alias("revenue"),
        F.sum("conversions").cast("long").alias("conversions"))
    roi = F.when(F.col("spend") > 0, ratio(F.col("revenue") - F.col("spend"), F.col("spend"))).otherwise(F.lit(0.0))
    return by_name.select("company_id", "campaign_name", "spend", "revenue", roi.alias("roi"), "conversions")


def spend_trend(wh: Warehouse, period: str | None = "last_3_months", as_of=None) -> DataFrame:
    """Monthly marketing spend and attributed revenue within the period."""
    rows = _in_period(wh.during(period, as_of).fact_marketing, "date", period, as_of, True).filter(F.col("date").isNotNull())
    agg = rows.groupBy("company_id", month_start("date").alias("month_start")).agg(
        _plain_sum("spend").alias("spend"), _plain_sum("revenue_attributed").alias("revenue"))
    return agg.select("company_id", "month_start", month_label("month_start").alias("month"), "spend", "revenue")


def marketing_kpis(wh: Warehouse, period: str | None = "last_3_months", as_of=None) -> DataFrame:
    """Marketing headline for the period, for every tenant with marketing rows of any date."""
    fm = wh.fact_marketing
    inside = F.lit(True) if period is None else in_period_date("date", period, as_of)

    def s(c):
        return F.sum(F.when(inside, F.col(c)))

    agg = fm.groupBy("company_id").agg(
        s("spend").alias("sp"), s("revenue_attributed").alias("ra"), s("impressions").alias("im"),
        s("clicks").alias("cl"), s("leads").alias("le"), s("conversions").alias("co"))
    spend = F.coalesce(money("sp"), zero_money())
    attributed = F.coalesce(money("ra"), zero_money())
    counts = {n: F.coalesce(F.col(c), F.lit(0)).cast("long") for n, c in
              (("total_impressions", "im"), ("total_clicks", "cl"), ("total_leads", "le"), ("total_conversions", "co"))}
    return agg.select(
        "company_id", spend.alias("total_spend"), attributed.alias("total_attributed"),
        *[v.alias(k) for k, v in counts.items()],
        _rate(attributed - spend, spend, 2).alias("overall_roi"),
        _rate(counts["total_clicks"], counts["total_impressions"], 2, 100.0).alias("ctr"),
        _rate(spend, counts["total_conversions"], 2).alias("cpa"),
    )


# ---------------------------------------------------------------- customers
def segment_counts(wh: Warehouse) -> DataFrame:
    """Customers per cleaned segment."""
    return wh.customers.groupBy("company_id", "segment").agg(F.count(F.lit(1)).alias("cnt"))


def _ledger_per_customer(wh: Warehouse) -> DataFrame:
    """All-time ledger revenue and rows per known customer (aggregated before the join)."""
    per = wh.ledger.filter(F.col("customer_id").isNotNull()).groupBy("company_id", "customer_id").agg(
        F.sum("line_total").alias("revenue"), F.count(F.lit(1)).alias("rows"))
    return per.join(wh.customers.select("company_id", "customer_id", "full_name", "segment"),
                    ["company_id", "customer_id"], "inner")


def segment_revenue(wh: Warehouse) -> DataFrame:
    """All-time ledger revenue and distinct buyers per cleaned segment."""
    return _ledger_per_customer(wh).groupBy("company_id", "segment").agg(
        _plain_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("customers"))


def top_customers(wh: Warehouse, k: int = 5) -> DataFrame:
    """Top customers by all-time ledger revenue, products and services together."""
    per = _ledger_per_customer(wh).select(
        "company_id", "customer_id", "full_name", "segment",
        money("revenue").alias("total_revenue"), F.col("rows").alias("total_orders"))
    ranked = top_k(per, ["company_id"], [F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc()], k)
    return ranked.select("company_id", "rank", "customer_id", "full_name", "segment", "total_revenue", "total_orders")


def churn_candidates(wh: Warehouse, as_of=None) -> DataFrame:
    """Customers with a sales line of any status and a clipped score above 0.7.

    One row per customer and score, with whole days from the latest order to
    as_of (truncated toward zero; negative for future orders).
    """
    last = (wh.fact_sales.filter(F.col("customer_id").isNotNull())
            .groupBy("company_id", "customer_id").agg(F.max("order_date").alias("last_order")))
    cust = wh.customers.select("company_id", "customer_id", "full_name", "segment")
    scores = wh.metrics.filter(F.col("churn_risk_score") > 0.7).select("customer_id", "churn_risk_score")
    j = cust.join(last, ["company_id", "customer_id"], "inner").join(scores, "customer_id", "inner")
    days = F.timestamp_diff("DAY", F.col("last_order"), as_of_lit(as_of)).cast("int")
    return j.select("company_id", "customer_id", "full_name", "segment", "churn_risk_score",
                    days.alias("last_order_days_ago")).distinct()


def churn_risk_list(wh: Warehouse, as_of=None, k: int = 5) -> DataFrame:
    """Highest-risk customers for the customer dashboard."""
    ranked = top_k(churn_candidates(wh, as_of), ["company_id"],
                   [F.col("churn_risk_score").desc(), F.col("customer_id").asc()], k)
    return ranked.select("company_id", "rank", "customer_id", "full_name", "churn_risk_score", "last_order_days_ago")


def customer_growth(wh: Warehouse, months: int = 6) -> DataFrame:
    """New customers per creation month for each tenant's earliest months."""
    agg = (wh.customers.filter(F.col("created_at").isNotNull())
           .groupBy("company_id", month_start("created_at").alias("month_start"))
           .agg(F.count(F.lit(1)).alias("new_customers")))
    first = top_k(agg, ["company_id"], [F.col("month_start").asc()], months)
    return first.select("company_id", "month_start", month_label("month_start").alias("month"),
                        "new_customers", F.lit(0).cast("long").alias("churned"))


def customer_kpis(wh: Warehouse, period: str | None = "last_3_months", as_of=None) -> DataFrame:
    """Customer headline: customers, active and repeat buyers, lifetime value, churn, new ones."""
    new_flag = F.lit(True) if period is None else in_period_ts("created_at", period, as_of)
    cust = wh.customers.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.coalesce(new_flag, F.lit(False))).alias("new_this_period"))
    tenant_of = wh.customers.select("customer_id", "company_id")
    m = wh.metrics.join(tenant_of, "customer_id", "inner").groupBy("company_id").agg(
        F.avg(F.col("total_revenue").cast("double")).alias("clv"),
        F.avg("churn_risk_score").alias("churn"))
    act = customer_activity(wh, period, as_of)
    j = cust.join(act, "company_id", "left").join(m, "company_id", "left")
    return j.select(
        "company_id", "total_customers",
        F.coalesce(F.col("active_customers"), F.lit(0)).cast("long").alias("active_customers"),
        F.coalesce(F.col("repeat_rate"), F.lit(0.0)).alias("repeat_rate"),
        F.coalesce(round_half_up("clv", 2), F.lit(0.0)).alias("avg_clv"),
        F.coalesce(round_half_up(F.col("churn") * 100.0, 1), F.lit(0.0)).alias("churn_rate"),
        "new_this_period",
    )


# ----------------------------------------------------------------- services
def service_kpis(wh: Warehouse, period: str | None = "last_3_months", as_of=None) -> DataFrame:
    """Services headline: completed bookings, revenue, average value, cancellation rate."""
    inside = F.lit(True) if period is None else F.coalesce(in_period_date("booking_date", period, as_of), F.lit(False))
    done = inside & (F.col("status") == "completed")
    agg = wh.bookings.groupBy("company_id").agg(
        F.count_if(done).alias("completed"),
        F.count_if(inside & (F.col("status") == "cancelled")).alias("cancelled"),
        F.sum(F.when(done, F.col("line_total"))).alias("rev"),
        F.avg(F.when(done, F.col("line_total").cast("double"))).alias("avg_value"),
    )
    c = F.col("completed")
    return agg.select(
        "company_id", c.alias("total_bookings"),
        F.coalesce(money("rev"), zero_money()).alias("total_revenue"),
        F.coalesce(round_half_up("avg_value", 2), F.lit(0.0)).alias("avg_booking_value"),
        F.when(c == 0, F.lit(0.0)).otherwise(_rate(F.col("cancelled"), c + F.col("cancelled"), 1, 100.0))
        .alias("cancellation_rate"),
    )


def service_channel_revenue(wh: Warehouse, period: str | None = "last_3_months", as_of=None) -> DataFrame:
    """Completed booking revenue and count per channel within the period."""
    b = _in_period(wh.during(period, as_of).bookings.filter(F.col("status") == "completed"), "booking_date", period, as_of, True)
    return b.groupBy("company_id", "channel").agg(
        _plain_sum("line_total").alias("revenue"), F.count(F.lit(1)).alias("bookings"))


def service_category_revenue(wh: Warehouse, period: str | None = "last_3_months", as_of=None) -> DataFrame:
    """Completed booking revenue and count per service category within the period."""
    b = _in_period(wh.during(period, as_of).bookings.filter(F.col("status") == "completed"), "booking_date", period, as_of, True)
    per_id = b.groupBy("company_id", "service_id").agg(
        F.sum("line_total").alias("rev"), F.count(F.lit(1)).alias("n"))
    j = per_id.join(wh.services.select("company_id", "service_id", "category"), ["company_id", "service_id"], "inner")
    return j.groupBy("company_id", "category").agg(
        _plain_sum("rev").alias("revenue"), F.sum("n").cast("long").alias("bookings"))


# ------------------------------------------------------------------- global
def global_revenue(wh: Warehouse) -> DataFrame:
    """Completed product sales revenue of all tenants together (one row)."""
    return wh.completed_sales.agg(_sum0("line_total").alias("revenue"))


def global_top_products(wh: Warehouse, k: int = 5) -> DataFrame:
    """Product names with the most completed sales revenue across all tenants."""
    per_id = wh.completed_sales.groupBy("company_id", "product_id") \
        .agg(F.sum("line_total").alias("rev"))
    named = per_id.join(wh.products.select("company_id", "product_id", "product_name"),
                        ["company_id", "product_id"], "inner")
    agg = named.groupBy("product_name").agg(_plain_sum("rev").alias("revenue"))
    ranked = top_k(agg, [], [F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last()], k)
    return ranked.select("rank", "product_name", "revenue")


# ----------------------------------------------------------------- overview
def _sales_side(wh: Warehouse, period, as_of) -> DataFrame:
    """One pass over all sales lines and bookings: every figure of the overview that rests on them.

    A tenant with a line or booking of any status has a row.  Facts are first
    summed to customer and channel; each such cell then counts once for its
    channel and once for its customer, so both views share the pass.
    """
    inside = F.lit(True) if period is None else F.coalesce(in_period_ts("txn_date", period, as_of), F.lit(False))
    this_month = to_as_of(as_of).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    last_month = (this_month - dt.timedelta(days=1)).replace(day=1)
    columns = ["company_id", "customer_id", "channel", "status", "line_total", "gross_profit"]
    rows = (wh.fact_sales.select(*columns, F.col("order_date").alias("txn_date"))
            .unionByName(wh.bookings.select(*columns, F.col("booking_date").cast("timestamp_ntz").alias("txn_date"))))
    done, ts = F.coalesce(F.col("status") == "completed", F.lit(False)), F.col("txn_date")
    sums = {
        "revenue": F.when(done & inside, F.col("line_total")), "profit": F.when(done & inside, F.col("gross_profit")),
        "before": F.when(done & (ts >= ntz_lit(last_month)) & (ts < ntz_lit(this_month)), F.col("line_total")),
        "since": F.when(done & (ts >= ntz_lit(this_month)), F.col("line_total")),
    }
    cells = rows.groupBy("company_id", "channel", "customer_id").agg(
        F.count_if(done & inside).alias("n"), *[F.sum(c).alias(name) for name, c in sums.items()])
    view = F.explode(F.array(
        F.struct(F.lit("channel").alias("of"), F.col("channel").alias("channel"), F.lit(None).cast("long").alias("customer_id")),
        F.struct(F.lit("customer").alias("of"), F.lit(None).cast("string").alias("channel"), F.col("customer_id").alias("customer_id"))))
    views = (cells.select("company_id", view.alias("v"), "n", *sums).groupBy("company_id", "v")
             .agg(F.sum("n").alias("n"), *[F.sum(name).alias(name) for name in sums]))
    channel = F.col("v.of") == "channel"
    buyer = (F.col("v.of") == "customer") & F.col("v.customer_id").isNotNull()
    # lowest first: most revenue, then name, missing ones last
    place = F.struct(F.col("revenue").isNull(), -F.col("revenue"), F.col("v.channel").isNull(), F.col("v.channel"))
    return views.groupBy("company_id").agg(
        F.sum(F.when(channel, F.col("n"))).alias("total_orders"),
        *[F.sum(F.when(channel, F.col(name))).alias(name) for name in sums],
        F.min_by("v.channel", F.when(channel & (F.col("n") > 0), place)).alias("best_channel"),
        F.count_if(buyer & (F.col("n") > 0)).alias("active_customers"),
        F.count_if(buyer & (F.col("n") > 1)).alias("repeat_customers"))


def _expense_side(wh: Warehouse, period, as_of, months: int = 3) -> DataFrame:
    """One pass over all expenses: the period's total, and the mean of the latest months that have rows."""
    inside = F.lit(True) if period is None else in_period_date("date", period, as_of)
    monthly = wh.expenses.groupBy("company_id", month_start("date").alias("month")).agg(
        F.sum("amount").alias("total"), F.sum(F.when(inside, F.col("amount"))).alias("expenses"))
    dated = F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", F.col("total").cast("double").alias("total"))))
    each = monthly.groupBy("company_id").agg(F.sum("expenses").alias("expenses"), dated.alias("months"))
    return each.select("company_id", "expenses", mean_of_latest("months", months).alias("monthly_burn"))


def mean_of_latest(totals: str, n: int) -> F.Column:
    """Mean of the latest n of (month, total) pairs; months without a single amount don't count, as in an average."""
    known = F.filter(F.slice(F.sort_array(totals, asc=False), 1, n), lambda m: m["total"].isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, m: a + m["total"]) / F.size(known))


def _marketing_side(wh: Warehouse, period, as_of) -> DataFrame:
    """One pass over all marketing records: the period's totals, and the campaign name with the best all-time return."""
    inside = F.lit(True) if period is None else in_period_date("date", period, as_of)
    per_id = wh.fact_marketing.groupBy("company_id", "campaign_id").agg(
        F.sum("spend").alias("spend"), F.sum("revenue_attributed").alias("revenue"),
        F.sum(F.when(inside, F.col("spend"))).alias("spent"), F.sum(F.when(inside, F.col("revenue_attributed"))).alias("attributed"))
    by_name = (per_id.join(wh.campaigns.select("company_id", "campaign_id", "campaign_name"), ["company_id", "campaign_id"])
               .groupBy("company_id", "campaign_name").agg(*[F.sum(c).alias(c) for c in ("spend", "revenue", "spent", "attributed")]))
    roi = ratio(F.col("revenue") - F.col("spend"), F.col("spend"))
    place = F.struct(roi.isNull(), -roi, F.col("campaign_name").isNull(), F.col("campaign_name"))
    return by_name.groupBy("company_id").agg(
        F.sum("spent").alias("spent"), F.sum("attributed").alias("attributed"),
        F.min_by("campaign_name", place).alias("campaign"), F.lit(True).alias("has_marketing"))


def overview(wh: Warehouse, period: str | None = None, as_of=None) -> DataFrame:
    """Overview dashboard in one row per tenant that has sales lines, bookings or expenses of any date.

    The period bounds revenue, profits, expenses, orders, channel, marketing
    totals and buyers; cash, burn, best campaign, churn risk, segments and the
    trend of calendar months don't depend on it.  Each fact table is read once.
    """
    closing = (wh.balances.filter(F.col("date").isNotNull()).groupBy("company_id")
               .agg(F.max_by("closing_balance", F.struct("date", "balance_id")).alias("closing")))
    moved = wh.transactions.groupBy("company_id").agg(F.sum("signed_amount").alias("moved"))
    tenant_of = wh.customers.select("customer_id", "company_id")
    churn = (wh.metrics.filter(F.col("churn_risk_score") > 0.7).join(tenant_of, "customer_id", "inner")
             .groupBy("company_id").agg(F.count(F.lit(1)).alias("churn_risk_high")))
    seg = (segment_counts(wh).filter(F.col("segment").isNotNull()).groupBy("company_id")
           .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("segment", "cnt")))).alias("segments")))
    j = _sales_side(wh, period, as_of).join(_expense_side(wh, period, as_of), "company_id", "full")
    for part in (closing, moved, _marketing_side(wh, period, as_of), churn, seg):
        j = j.join(part, "company_id", "left")

    def total(name):
        return F.coalesce(money(name), zero_money())

    def count(name):
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    revenue, expenses, spend, attributed = total("revenue"), total("expenses"), total("spent"), total("attributed")
    net = money(revenue - expenses)
    cash = money(F.when(F.col("closing").isNull() | (F.col("closing") == 0), total("moved")).otherwise(F.col("closing")))
    burn = F.coalesce(F.col("monthly_burn"), F.lit(0.0))
    orders = count("total_orders")
    return j.select(
        "company_id", revenue.alias("total_revenue"), expenses.alias("total_expenses"), total("profit").alias("gross_profit"),
        net.alias("net_profit"), _rate(net, revenue, 1, 100.0).alias("profit_margin"),
        cash.alias("cash_in_bank"), burn.alias("monthly_burn"), _rate(cash, burn, 1).alias("cash_runway_months"),
        orders.alias("total_orders"), _rate(revenue, orders, 2).alias("avg_order_value"),
        F.when(orders > 0, F.col("best_channel")).otherwise(F.lit("N/A")).alias("top_channel"),
        F.when(total("since") >= total("before"), F.lit("up")).otherwise(F.lit("down")).alias("revenue_trend"),
        spend.alias("total_spend"), attributed.alias("total_attributed"),
        _rate(attributed - spend, spend, 2).alias("overall_roi"),
        F.when(F.col("has_marketing"), F.col("campaign")).otherwise(F.lit("N/A")).alias("best_campaign"),
        count("active_customers").alias("active_customers"),
        _rate(count("repeat_customers"), count("active_customers"), 1, 100.0).alias("repeat_rate"),
        count("churn_risk_high").alias("churn_risk_high"),
        F.coalesce(F.col("segments"), F.create_map().cast("map<string,bigint>")).alias("segments"),
    )
