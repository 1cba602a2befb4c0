"""Daily completed sales revenue maintained from a stream of order lines.

Order lines arrive as files; orders are a fixed table.  The stream is
joined to the completed, dated orders and aggregated per tenant and day in
update mode, so a late line re-emits its day with the new total.  Each
micro-batch merges those updated days into the output table: the previous
version minus the updated keys, plus the updated rows, written as a new
``version=<batch id>`` partition.  Rewriting the same version on a replay
makes the merge idempotent, and the aggregation state lives in the
checkpoint, so a restart neither loses nor double-counts lines.  The state
holds one row per tenant and day, which the calendar bounds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenantwise.functions.money import abs_money, money
from tenantwise.operators.cleaning import clean_orders
from tenantwise.sources.schemas import RAW_SCHEMAS

KEYS = ["company_id", "day"]


class DailyRevenueStream:
    def __init__(self, spark: SparkSession, lines_source: str, orders: DataFrame, state_dir: str,
                 files_per_batch: int | None = None):
        self.spark = spark
        self.lines_source = lines_source
        self.orders = orders
        self.files_per_batch = files_per_batch
        self.out_path = os.path.join(state_dir, "daily_revenue")
        self.checkpoint = os.path.join(state_dir, "checkpoint")

    def _completed_orders(self) -> DataFrame:
        o = clean_orders(self.orders)
        return o.filter((F.col("status") == "completed") & F.col("order_date").isNotNull()).select(
            "order_id", "company_id", F.to_date("order_date").alias("day"))

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.out_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def merge_batch(self, updated: DataFrame, batch_id: int) -> None:
        versions = self._versions()
        fresh = updated.select(*KEYS, "revenue", "lines")
        if versions is not None:
            earlier = versions.filter(F.col("version") < batch_id)
            last = earlier.agg(F.max("version")).first()[0]
            if last is not None:
                prev = earlier.filter(F.col("version") == last).select(*KEYS, "revenue", "lines")
                fresh = prev.join(fresh.select(*KEYS), KEYS, "left_anti").unionByName(fresh)
        (fresh.withColumn("version", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(self.out_path))

    def start(self, available_now: bool = True) -> StreamingQuery:
        reader = self.spark.readStream.schema(RAW_SCHEMAS["order_items"])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        lines = reader.parquet(self.lines_source)
        joined = lines.join(self._completed_orders(), "order_id", "inner")
        value = F.abs(F.col("quantity")) * abs_money("unit_price")
        daily = joined.groupBy(*KEYS).agg(
            money(F.coalesce(F.sum(value), F.lit(0))).alias("revenue"), F.count(F.lit(1)).alias("lines"))
        writer = (daily.writeStream.outputMode("update").foreachBatch(self.merge_batch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def result(self) -> DataFrame:
        versions = self._versions()
        if versions is None:
            return self.spark.createDataFrame([], "company_id bigint, day date, revenue decimal(18,2), lines bigint")
        last = versions.agg(F.max("version")).first()[0]
        return versions.filter(F.col("version") == last).select(*KEYS, "revenue", "lines")


def run_daily_revenue(spark: SparkSession, lines_source: str, orders: DataFrame, state_dir: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Process every order-line file available under ``lines_source`` and return the daily table."""
    job = DailyRevenueStream(spark, lines_source, orders, state_dir, files_per_batch)
    job.start(available_now=True).awaitTermination()
    return job.result()
