"""Product revenue for every combination of month, channel, segment and city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantwise.functions.dates import month_start
from tenantwise.functions.money import money
from tenantwise.plans.warehouse import Warehouse

DIMENSIONS = ("month", "channel", "segment", "city")


def placed_customers(customers: DataFrame) -> DataFrame:
    """(company_id, customer_id, places): a customer's groups for each subset of segment and city, and how many rows each has."""
    each = customers.select("company_id", "customer_id", F.inline(_places(F.col("segment"), F.col("city"))))
    groups = each.groupBy("company_id", "customer_id", "no_segment", "no_city", "segment", "city").agg(F.count("*").alias("copies"))
    return groups.groupBy("company_id", "customer_id").agg(F.collect_list(F.struct("no_segment", "no_city", "segment", "city", "copies")).alias("places"))


def _places(segment: Column, city: Column, **more: Column) -> Column:
    none = F.lit(None).cast("string")
    return F.array(*[
        F.struct(F.lit(a).alias("no_segment"), F.lit(b).alias("no_city"), (none if a else segment).alias("segment"), (none if b else city).alias("city"), *[c.alias(n) for n, c in more.items()])
        for a in (0, 1) for b in (0, 1)])


def revenue_cube(wh: Warehouse) -> DataFrame:
    """One row per tenant, subset of the dimensions and group of completed sales lines.

    ``dimensions`` names the subset, 'all' the empty one; columns outside it are
    NULL, and within it NULL is a group of its own.  An order has one month,
    channel and customer, so lines are first summed by order, then by customer
    for the four subsets of month and channel.  Each of these sums counts its
    customer once, and goes to the customer's groups of segment and city.
    """
    orders = wh.completed_sales.groupBy("company_id", "order_id", "customer_id", "order_date", "channel").agg(
        F.sum("line_total").alias("revenue"), F.count("*").alias("lines")).withColumn("month", month_start("order_date"))
    who = [F.col("company_id"), F.col("customer_id")]
    sums = orders.groupingSets([who, [*who, F.col("month")], [*who, F.col("channel")], [*who, F.col("month"), F.col("channel")]], *who, "month", "channel").agg(
        F.grouping("month").alias("no_month"), F.grouping("channel").alias("no_channel"), F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"), F.count("*").alias("orders"))
    none = F.lit(None).cast("string")
    placed = sums.join(placed_customers(wh.customers), ["company_id", "customer_id"], "left").select(
        *sums.columns, F.inline(F.coalesce("places", _places(none, none, copies=F.lit(1).cast("long")))))
    copies = F.col("copies")
    totals = placed.groupBy("company_id", *DIMENSIONS, *[f"no_{d}" for d in DIMENSIONS]).agg(
        F.sum(F.col("revenue") * copies.cast("int")).alias("total_revenue"), F.sum(F.col("lines") * copies).alias("lines"), F.sum(F.col("orders") * copies).alias("total_orders"),
        F.count("customer_id").alias("customers"))
    named = F.concat_ws(",", *[F.when(F.col(f"no_{d}") == 0, F.lit(d)) for d in DIMENSIONS])
    return totals.select("company_id", F.when(named == "", F.lit("all")).otherwise(named).alias("dimensions"), *DIMENSIONS, money("total_revenue").alias("total_revenue"), "lines", "total_orders", "customers")
