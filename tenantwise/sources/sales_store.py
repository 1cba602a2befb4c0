"""The sales fact as a stored table that takes in changed orders and new order lines.

Orders, lines and the fact that joins them are stored in buckets of the order
id.  A load is compared with what is stored, and only buckets with a difference
are joined and written again, so a load that brings nothing new writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwise.functions.money import sum_money
from tenantwise.operators import cleaning, star
from tenantwise.session import stored_once
from tenantwise.sources.schemas import RAW_SCHEMAS

#: A bucket is what a change costs at least, and one task's work: choose so many that each holds about 128 MB.
BUCKETS = 64
KEYS = {"orders": "order_id", "lines": "order_item_id"}


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int").alias("bucket")


def _read(like: DataFrame, store: str, table: str) -> DataFrame:
    """A stored table, or no rows where none was written yet."""
    spark = like.sparkSession
    try:
        return spark.read.schema(like.schema).parquet(f"{store}/{table}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], like.schema)


def changed_rows(load: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of a load whose key isn't stored with exactly the same rows, copies counted."""
    columns = [c for c in load.columns if c != key]

    def versions(df: DataFrame) -> DataFrame:
        rows = df.groupBy(*load.columns).agg(F.count("*").alias("copies"))
        return rows.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*columns, "copies"))).alias("rows"))

    old = versions(stored.join(load.select(key).distinct(), key, "left_semi"))
    # rows with one key are brought together once, for both groupings and the join
    new = versions(load.repartition(key)).join(old.withColumnRenamed("rows", "old"), key, "left").where(~F.col("rows").eqNullSafe(F.col("old")))
    each = new.select(key, F.explode("rows").alias("r"))
    return each.select(key, *[F.col(f"r.{c}").alias(c) for c in columns], F.explode(F.sequence(F.lit(1), F.col("r.copies").cast("int"))).alias("_copy")).select(load.columns)


def merged(stored: DataFrame, changed: DataFrame, key: str, touched: Sequence[int]) -> DataFrame:
    """The touched buckets after the change: all stored rows of a changed key make way for the new ones."""
    return stored.where(F.col("bucket").isin(*touched)).join(changed.select(key).distinct(), key, "left_anti").unionByName(changed)


def _write(df: DataFrame, store: str, table: str, buckets: int) -> None:
    """Put these buckets in place of the stored ones; other buckets' files stay."""
    (df.repartition(buckets, "bucket").sortWithinPartitions("bucket", "order_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy("bucket").parquet(f"{store}/{table}"))


def apply_load(store: str, orders: DataFrame, items: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Take raw orders and order lines into the store; (company_id, lines_added, lines_updated) of the change.

    An order or line replaces the stored one with its id.  Lines wait in the
    store until their order comes, and join the fact then.  An order line keeps
    its order; lines without an order id are left out.  lines_added counts
    lines that the fact didn't have, lines_updated those whose status differs.
    The fact is written first: a load that was cut off can be repeated whole.
    """
    new = {"orders": cleaning.clean_orders(orders), "lines": cleaning.clean_order_items(items)}
    new = {name: df.where("order_id is not null").select("*", _bucket(buckets)) for name, df in new.items()}
    stored = {name: _read(df, store, name) for name, df in new.items()}
    filled = {name: bool(df.take(1)) for name, df in stored.items()}
    changed = {name: stored_once(changed_rows(df, stored[name], KEYS[name]) if filled[name] else df, f"changed-{name}") for name, df in new.items()}
    touched = sorted(r[0] for r in changed["orders"].select("bucket").union(changed["lines"].select("bucket")).distinct().collect())
    # both are complete before anything replaces what they were read from
    after = {name: stored_once(merged(stored[name], changed[name], KEYS[name], touched), f"staged-{name}") if filled[name] else changed[name] for name in new}
    fact = star.fact_sales(after["lines"], after["orders"]).select("*", _bucket(buckets))
    before = _read(fact, store, "fact_sales").where(F.col("bucket").isin(*touched)).groupBy("order_item_id").agg(F.first("status").alias("before"), F.lit(True).alias("known"))
    lines = fact.select("order_item_id", "company_id", "status").join(before, "order_item_id", "left")
    changes = stored_once(lines.groupBy("company_id").agg(
        F.count_if(F.col("known").isNull()).alias("lines_added"), F.count_if(F.col("known") & ~F.col("before").eqNullSafe(F.col("status"))).alias("lines_updated")), "sales-changes")
    if touched:
        _write(fact, store, "fact_sales", buckets)
        for name in ("lines", "orders"):
            _write(after[name], store, name, buckets)
    return changes


def stored_sales(spark: SparkSession, store: str) -> DataFrame:
    """The stored fact, with the columns of fact_sales."""
    empty = star.fact_sales(cleaning.clean_order_items(spark.createDataFrame([], RAW_SCHEMAS["order_items"])), cleaning.clean_orders(spark.createDataFrame([], RAW_SCHEMAS["shop_orders"])))
    return _read(empty.select("*", _bucket(1)), store, "fact_sales").drop("bucket")


def change_report(spark: SparkSession, store: str, changes: DataFrame) -> DataFrame:
    """Every tenant's stored lines, completed ones and their revenue, beside what a load changed."""
    done = F.col("status") == "completed"
    totals = stored_sales(spark, store).groupBy("company_id").agg(
        F.count("*").alias("lines"), F.count_if(done).alias("completed_lines"), sum_money(F.when(done, F.col("line_total"))).alias("revenue"))
    return totals.join(changes, "company_id", "left").select(*totals.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines_added", "lines_updated")])
