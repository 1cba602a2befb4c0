"""Bank snapshots against recorded cash movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantwise.functions.dates import month_start
from tenantwise.functions.money import money
from tenantwise.plans.warehouse import Warehouse


def reconcile_cash(wh: Warehouse) -> DataFrame:
    """One row per tenant and month with a snapshot: what the bank gained since the last such month, and what the records explain.

    Movements are summed by day first, and a running sum over the days gives
    the change between any two of them; windows see one row for each day.
    opening_breaks counts snapshots that don't open where the day before closed.
    """
    snapshots = wh.balances.where("date is not null and closing_balance <> 0").groupBy("company_id", "date").agg(
        F.max_by(F.struct("opening_balance", "closing_balance"), "balance_id").alias("s"))
    days = Window.partitionBy("company_id").orderBy("date")
    follows = F.lag("date").over(days) == F.date_sub("date", 1)
    gap = F.abs(F.col("s.opening_balance") - F.lag("s.closing_balance").over(days)) > 0.01
    months = snapshots.withColumn("gap", follows & gap).groupBy("company_id", month_start("date").alias("month")).agg(
        F.max("date").alias("date"), F.max_by("s.closing_balance", "date").alias("closing_balance"), F.count_if("gap").alias("opening_breaks"))

    moved = wh.transactions.where("date is not null").groupBy("company_id", F.to_date("date").alias("date")).agg(F.sum("signed_amount").alias("moved"))
    both = months.withColumn("moved", F.lit(None).cast("decimal(28,2)")).unionByName(moved, allowMissingColumns=True)
    until = F.coalesce(F.sum("moved").over(days.rangeBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    closings = both.withColumn("recorded", until).where("month is not null")
    bank = money(F.col("closing_balance") - F.lag("closing_balance").over(days))
    recorded = money(F.col("recorded") - F.lag("recorded").over(days))
    return closings.select("company_id", "month", F.col("date").alias("closing_date"), money("closing_balance").alias("closing_balance"), bank.alias("bank_change"),
                           recorded.alias("recorded_change"), money(bank - recorded).alias("unexplained"), "opening_breaks")
