"""All dashboards of all tenants for all periods, from the written warehouse.

The periods lie within each other: what happened in the last seven days also
happened in the last thirty.  So every row is given the shortest period that
holds it, each fact is summed once by tenant and that period, and the small
sums are added up from the shortest period to the longest.  Buyers are counted
the same way: a customer is active from the shortest period with a purchase on,
and a repeat buyer from the one that holds the second.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantwise.functions.dates import in_period_ts, month_start
from tenantwise.functions.money import money, ratio, round_half_up, zero_money
from tenantwise.operators.dashboards import mean_of_latest
from tenantwise.session import stored_once

#: From the shortest to the longest.
NESTED_PERIODS = ("last_7_days", "last_30_days", "last_3_months", "last_6_months", "all_time")


def shortest_period(date: str, as_of=None) -> Column:
    """The place in NESTED_PERIODS of the shortest period that holds a day; NULL where none does."""
    found = F.lit(None).cast("int")
    for place, period in reversed(list(enumerate(NESTED_PERIODS))):
        found = F.when(in_period_ts(F.col(date).cast("timestamp_ntz"), period, as_of), F.lit(place)).otherwise(found)
    return found


def added_up(cells: DataFrame, measures: Sequence[str]) -> DataFrame:
    """(company_id, period, measures): sums by shortest period become sums by period, for all five and every tenant in ``cells``."""
    each = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(NESTED_PERIODS) - 1))).alias("period"))
    return each.groupBy("company_id", "period").agg(*[F.sum(F.when(F.col("shortest") <= F.col("period"), F.col(m))).alias(m) for m in measures])


def buyers(purchases: DataFrame) -> DataFrame:
    """(company_id, shortest, active, repeat): customers by the period of their first purchase, counted back in time, and of their second."""
    each = F.array_sort(F.collect_list(F.struct("shortest", "n")))  # at most one for each period
    customers = purchases.groupBy("company_id", "customer_id").agg(each.alias("seen"))
    first = F.col("seen")[0]
    second = F.when(first["n"] > 1, first["shortest"]).otherwise(F.get("seen", F.lit(1))["shortest"])
    marks = F.inline(F.array(F.struct(first["shortest"].alias("shortest"), F.lit(1).alias("active"), F.lit(0).alias("repeat")),
                             F.struct(second.alias("shortest"), F.lit(0).alias("active"), F.lit(1).alias("repeat"))))
    return customers.select("company_id", marks).where("shortest is not null").groupBy("company_id", "shortest").agg(F.sum("active").alias("active"), F.sum("repeat").alias("repeat"))


def _count(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


def _total(name: str) -> Column:
    return F.coalesce(money(name), zero_money())


def _rate(num: Column, den: Column, digits: int, scale: float = 1.0) -> Column:
    return F.coalesce(round_half_up(ratio(num, den) * F.lit(scale), digits), F.lit(0.0))


def long_rows(wide: DataFrame, dashboard: str, metrics: Mapping[str, Column]) -> DataFrame:
    """One row for each metric of a table by tenant and period."""
    period = F.array(*map(F.lit, NESTED_PERIODS))[F.col("period")]
    values = F.array(*[F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value")) for name, value in metrics.items()])
    return wide.select("company_id", period.alias("period"), F.lit(dashboard).alias("dashboard"), F.inline(values))


def all_dashboards(tables: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    """(company_id, period, dashboard, metric, value) out of warehouse tables, each of which is read once.

    A tenant is on the finance dashboard if it has a sales line, booking or
    expense of any date, on the sales one if it has a line or booking, and on
    the others if it has marketing records, customers and bookings.  It then
    has all periods and metrics.  Rows without a date count in no period.
    """
    columns = ["company_id", "customer_id", "status", "line_total", "gross_profit"]
    done, is_line = F.col("status") == "completed", F.col("source") == "sales"
    rows = (tables["fact_sales"].select(*columns, F.col("order_date").alias("date"), F.lit("sales").alias("source"))
            .unionByName(tables["fact_service_bookings"].select(*columns, F.col("booking_date").cast("timestamp_ntz").alias("date"), F.lit("services").alias("source"))))
    measures = {
        "lines": F.count_if(done & is_line), "returned": F.count_if((F.col("status") == "returned") & is_line), "bookings": F.count_if(done & ~is_line),
        "cancelled": F.count_if((F.col("status") == "cancelled") & ~is_line), "priced": F.count_if(done & ~is_line & F.col("line_total").isNotNull()),
        "product_revenue": F.sum(F.when(done & is_line, F.col("line_total"))), "service_revenue": F.sum(F.when(done & ~is_line, F.col("line_total"))),
        "profit": F.sum(F.when(done, F.col("gross_profit"))), "any_booking": F.count_if(~is_line),
    }
    cells = stored_once(rows.where("company_id is not null").groupBy("company_id", "customer_id", shortest_period("date", as_of).alias("shortest"))
                        .agg(*[m.alias(name) for name, m in measures.items()]), "customer-periods")
    with_bookings = cells.groupBy("company_id").agg((F.sum("any_booking") > 0).alias("has_services"))
    sums = cells.groupBy("company_id", "shortest").agg(*[F.sum(m).alias(m) for m in measures])
    sales = stored_once(added_up(sums, list(measures)).join(with_bookings, "company_id"), "sales-periods")
    purchases = cells.select("company_id", "customer_id", "shortest", (F.col("lines") + F.col("bookings")).alias("n"))
    activity = added_up(buyers(purchases.where("n > 0 and customer_id is not null and shortest is not null")), ["active", "repeat"])

    monthly = stored_once(tables["fact_expenses"].where("company_id is not null").groupBy("company_id", month_start("date").alias("month"), shortest_period("date", as_of).alias("shortest"))
                          .agg(F.sum("amount").alias("expenses")), "expense-months")
    months = monthly.where("month is not null").groupBy("company_id", "month").agg(F.sum("expenses").cast("double").alias("total"))
    burn = months.groupBy("company_id").agg(F.collect_list(F.struct("month", "total")).alias("months")).select("company_id", mean_of_latest("months", 3).alias("monthly_burn"))
    closing = tables["fact_cash_balances"].where("date is not null").groupBy("company_id").agg(F.max_by("closing_balance", F.struct("date", "balance_id")).alias("closing"))
    moved = tables["fact_cash_flow"].groupBy("company_id").agg(F.sum("signed_amount").alias("moved"))
    finance = sales.join(added_up(monthly, ["expenses"]), ["company_id", "period"], "full")
    for part in (burn, closing, moved):
        finance = finance.join(part, "company_id", "left")

    revenue, expenses = money(_total("product_revenue") + _total("service_revenue")), _total("expenses")
    cash = money(F.when(F.coalesce(F.col("closing"), F.lit(0)) == 0, _total("moved")).otherwise(F.col("closing")))
    burned = F.coalesce(F.col("monthly_burn"), F.lit(0.0))
    orders = _count("lines") + _count("bookings")
    out = [
        long_rows(finance, "finance", {
            "total_revenue": revenue, "total_expenses": expenses, "gross_profit": _total("profit"), "net_profit": revenue - expenses,
            "profit_margin": _rate(money(revenue - expenses), revenue, 1, 100.0), "cash_in_bank": cash, "monthly_burn": burned, "cash_runway_months": _rate(cash, burned, 1)}),
        long_rows(sales, "sales", {
            "total_orders": orders, "returned_orders": _count("returned"), "total_revenue": revenue, "product_revenue": _total("product_revenue"), "service_revenue": _total("service_revenue"),
            "avg_order_value": _rate(revenue, orders, 2),
            "return_rate": F.when(_count("lines") == 0, F.lit(0.0)).otherwise(_rate(_count("returned"), _count("lines") + _count("returned"), 1, 100.0))}),
        long_rows(sales.where("has_services"), "services", {
            "total_bookings": _count("bookings"), "total_revenue": _total("service_revenue"), "avg_booking_value": _rate(_total("service_revenue"), _count("priced"), 2),
            "cancellation_rate": F.when(_count("bookings") == 0, F.lit(0.0)).otherwise(_rate(_count("cancelled"), _count("bookings") + _count("cancelled"), 1, 100.0))}),
    ]

    funnel = ["spend", "revenue_attributed", "impressions", "clicks", "leads", "conversions"]
    campaigns = tables["fact_marketing"].where("company_id is not null").groupBy("company_id", shortest_period("date", as_of).alias("shortest")).agg(*[F.sum(m).alias(m) for m in funnel])
    spend, attributed = _total("spend"), _total("revenue_attributed")
    out.append(long_rows(added_up(campaigns, funnel), "marketing", {
        "total_spend": spend, "total_attributed": attributed, **{f"total_{m}": _count(m) for m in funnel[2:]}, "overall_roi": _rate(attributed - spend, spend, 2),
        "ctr": _rate(_count("clicks"), _count("impressions"), 2, 100.0), "cpa": _rate(spend, _count("conversions"), 2)}))

    # a customer has a row for each of its metrics; they count for the means, and it counts once
    customers = tables["dim_customers"].where("company_id is not null").groupBy("company_id", "customer_id").agg(
        F.first("created_at").alias("created_at"), F.sum(F.col("total_revenue").cast("double")).alias("value"), F.count("total_revenue").alias("values"),
        F.sum("churn_risk_score").alias("risk"), F.count("churn_risk_score").alias("risks"))
    known = stored_once(customers.groupBy("company_id", shortest_period("created_at", as_of).alias("shortest")).agg(
        F.count("*").alias("new"), *[F.sum(c).alias(c) for c in ("value", "values", "risk", "risks")]), "customer-counts")
    means = known.groupBy("company_id").agg(F.sum("new").alias("customers"), (F.sum("value") / F.nullif(F.sum("values"), F.lit(0))).alias("clv"),
                                            (F.sum("risk") / F.nullif(F.sum("risks"), F.lit(0))).alias("churn"))
    people = added_up(known, ["new"]).join(means, "company_id").join(activity, ["company_id", "period"], "left")
    out.append(long_rows(people, "customers", {
        "total_customers": F.col("customers"), "active_customers": _count("active"), "repeat_rate": _rate(_count("repeat"), _count("active"), 1, 100.0),
        "avg_clv": F.coalesce(round_half_up("clv", 2), F.lit(0.0)), "churn_rate": F.coalesce(round_half_up(F.col("churn") * 100.0, 1), F.lit(0.0)), "new_this_period": _count("new")}))

    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def refresh_dashboards(tables: Mapping[str, DataFrame], target: str, as_of=None) -> DataFrame:
    """Write all_dashboards() as the warehouse's dashboard table, in place of the last one, and read it back."""
    rows = all_dashboards(tables, as_of)
    path = os.path.join(target, "dashboards")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("period").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
