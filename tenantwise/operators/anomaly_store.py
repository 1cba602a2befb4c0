"""Revenue and cash-flow anomalies that follow new rows without the whole history.

A load leaves its sums per tenant, series and time in a folder of its own.  Sums
of several loads add up, so late rows correct an old day, and a load that is
repeated replaces what it left before.  Only these sums are read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwise.functions.money import round_half_up
from tenantwise.operators.anomalies import zscore_scan
from tenantwise.plans.warehouse import Warehouse
from tenantwise.session import stored_once

KEYS = ["company_id", "series", "ts"]
POINTS = "company_id long, series string, ts timestamp_ntz, y decimal(28,2), load string"


def load_sums(wh: Warehouse) -> DataFrame:
    """What a load adds to every series: ledger revenue by day, and net cash by time."""
    revenue = wh.ledger.select("company_id", F.lit("revenue").alias("series"), F.to_date("txn_date").cast("timestamp_ntz").alias("ts"), F.col("line_total").alias("amount"))
    cash = wh.transactions.select("company_id", F.lit("cashflow").alias("series"), F.col("date").alias("ts"), F.col("signed_amount").alias("amount"))
    return revenue.unionByName(cash).where("ts is not null").groupBy(*KEYS).agg(F.sum("amount").cast("decimal(28,2)").alias("y"))


def outliers(points: DataFrame) -> DataFrame:
    """(company_id, series, ts, severity) of sums far from their series' mean."""
    return zscore_scan(points, ["company_id", "series"], "y", F.col("series")).select(*KEYS, "severity")


def apply_load(spark: SparkSession, store: str, load: str, rows: Warehouse) -> DataFrame:
    """Take a load's rows into the store and return every finding without and with it.

    One row per tenant, series and time found either way: value is the sum that
    stands there now, severity_before and severity_after are NULL where it isn't
    found.  The findings now in force are written to ``<store>/findings``.
    """
    path = os.path.join(store, "sums")
    (load_sums(rows).withColumn("load", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(path))
    sums = spark.read.schema(POINTS).parquet(path)
    total = stored_once(sums.groupBy(*KEYS).agg(F.sum("y").alias("y"), F.sum(F.when(F.col("load") != load, F.col("y"))).alias("earlier")), "series-sums")
    before = outliers(total.select(*KEYS, F.col("earlier").alias("y"))).withColumnRenamed("severity", "severity_before")
    after = outliers(total.select(*KEYS, "y")).withColumnRenamed("severity", "severity_after")
    found = stored_once(before.join(after, KEYS, "full").join(total, KEYS).select(*KEYS, round_half_up("y", 2).alias("value"), "severity_before", "severity_after"), "changed-findings")
    found.where("severity_after is not null").drop("severity_before").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(os.path.join(store, "findings"))
    return found
