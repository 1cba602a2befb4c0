"""Bounded-memory forms of distinct counts and quartiles for very large tenants.

Exact distinct counts and exact quartiles need every value of a group in
one place; these use mergeable sketches instead (HyperLogLog++ and the
Greenwald-Khanna quantile summary), whose size does not grow with the group,
so a tenant holding a third of all rows costs no more memory than a small one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwise.functions.dates import month_start
from tenantwise.operators.views import clv_tier
from tenantwise.plans.warehouse import Warehouse

DISTINCT_RSD = 0.01          # relative standard deviation of the distinct-count sketch
QUANTILE_ACCURACY = 10000    # rank error of at most 1 / accuracy of the group size


def approx_active_customers(wh: Warehouse, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per tenant and month, with the exact row count.

    A sketch grows with its group up to a fixed size, so the many small groups
    of many small tenants take little memory.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))  # log2 of the sketch's registers
    rows = wh.ledger.filter(F.col("txn_date").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy("company_id", month_start("txn_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(size))).cast("double").alias("active_customers_estimate"))


def approx_clv_tiers(wh: Warehouse, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Customer value tiers from approximate per-tenant revenue quartiles (edges reported per row)."""
    dc = wh.dim_customers
    value = F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0))
    edges = dc.groupBy("company_id").agg(F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("q"))
    j = dc.join(edges, "company_id", "left").select(
        "company_id", "customer_id", "total_revenue",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    return j.withColumn("clv_tier", clv_tier(F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0)),
                                             F.col("q25"), F.col("q50"), F.col("q75")))
