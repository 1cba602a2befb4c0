"""Batch load and upload ingestion as Spark jobs that write warehouse tables.

``run_etl`` reads the twelve raw tables with their declared schemas, cleans
and masks them, builds the star schema and writes each table, replacing
earlier output.  Fact tables are laid out by tenant and date: rows are
range-partitioned on (company_id, date) and sorted, so a large tenant spreads
over many files, many small ones share a file, and Parquet's statistics let a
reader skip other tenants and days.  The number of files so follows the data,
not the number of tenants.  Readers then register views over the written
tables and the row counts are verified from them.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwise.operators import quality
from tenantwise.plans.warehouse import Warehouse
from tenantwise.session import scratch_dir
from tenantwise.sources import tenant_store

# warehouse table -> (company column present, date column for layout)
WAREHOUSE_LAYOUT = {
    "dim_customers": ("company_id", None),
    "dim_products": ("company_id", None),
    "dim_services": ("company_id", None),
    "dim_campaigns": ("company_id", None),
    "dim_date": (None, "date"),
    "fact_sales": ("company_id", "order_date"),
    "fact_service_bookings": ("company_id", "booking_date"),
    "fact_marketing": ("company_id", "date"),
    "fact_cash_flow": ("company_id", "date"),
    "fact_cash_flow_daily": ("company_id", "date"),
    "fact_expenses": ("company_id", "date"),
    "fact_cash_balances": ("company_id", "date"),
    "customer_metrics": (None, "last_order_date"),
}
TABLES_AT_ONCE = 4


def star_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """Every warehouse table as a lazy DataFrame; customers are masked before they leave."""
    return {
        "dim_customers": wh.dim_customers,
        "dim_products": wh.products,
        "dim_services": wh.services,
        "dim_campaigns": wh.dim_campaigns,
        "dim_date": wh.dim_date,
        "fact_sales": wh.fact_sales,
        "fact_service_bookings": wh.bookings,
        "fact_marketing": wh.fact_marketing,
        "fact_cash_flow": wh.transactions,
        "fact_cash_flow_daily": wh.cash_flow_daily,
        "fact_expenses": wh.expenses,
        "fact_cash_balances": wh.balances,
        "customer_metrics": wh.metrics,
    }


def write_table(df: DataFrame, path: str, tenant_col: str | None, date_col: str | None,
                partitions: int | None = None) -> None:
    """Write one warehouse table, laid out by tenant and date, replacing all earlier output.

    The overwrite is static whatever the session says: a tenant that has left
    the input must leave the output too.
    """
    keys = [c for c in (tenant_col, date_col) if c]
    out = df
    if keys:
        # without a number, adaptive execution puts small ranges together
        ranges = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
        out = ranges.sortWithinPartitions(*keys)
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def write_tables(tables: Mapping[str, DataFrame], target: str) -> None:
    """Write warehouse tables to their folders, several at once.

    One table's last tasks leave most cores idle; the next tables' tasks use
    them meanwhile.
    """
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        writes = [pool.submit(inheritable_thread_target(df.sparkSession)(partial(write_table, df, os.path.join(target, name), *WAREHOUSE_LAYOUT[name])))
                  for name, df in tables.items()]
    for write in writes:
        write.result()


def read_warehouse(spark: SparkSession, target: str, names=None) -> dict[str, DataFrame]:
    """The written tables with their own types, also where a folder holds no row."""
    schemas = {n: df.schema for n, df in star_tables(Warehouse(spark)).items()}
    return {n: spark.read.schema(schemas[n]).parquet(os.path.join(target, n)) for n in (names or WAREHOUSE_LAYOUT)}


def register_views(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_etl(spark: SparkSession, source: str, target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Load the warehouse from raw tables and return ``table, row_count`` read back from it."""
    target = target or scratch_dir(spark, "warehouse")
    wh = Warehouse.load(spark, source, fmt)
    write_tables(star_tables(wh), target)
    written = read_warehouse(spark, target)
    register_views(written)
    return quality.verify_load(written)


# ------------------------------------------------------------------ tenants
TENANT_VIEWS = ("fact_sales", "fact_service_bookings", "fact_expenses", "fact_cash_flow", "dim_customers",
                "dim_products", "dim_services", "fact_marketing", "revenue_ledger")


def tenant_views(wh: Warehouse, tenant: int) -> dict[str, DataFrame]:
    """Warehouse tables restricted to one tenant (a convenience, not a security boundary)."""
    tables = {
        "fact_sales": wh.fact_sales, "fact_service_bookings": wh.bookings, "fact_expenses": wh.expenses,
        "fact_cash_flow": wh.transactions, "dim_customers": wh.dim_customers, "dim_products": wh.products,
        "dim_services": wh.services, "fact_marketing": wh.fact_marketing, "revenue_ledger": wh.ledger,
    }
    return {name: df.filter(F.col("company_id") == tenant) for name, df in tables.items()}


def tenant_sql(wh: Warehouse, sql: str, tenant: int, params: Mapping[str, object] | None = None) -> DataFrame:
    """Run a parameterised statement over one tenant's views; values bind as parameters."""
    spark = wh.spark
    for name, df in tenant_views(wh, tenant).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(params or {}))


# ------------------------------------------------------------------- uploads
def ingest_uploads(rows: DataFrame, domain: str = "finance") -> DataFrame:
    """Per-tenant upload outcome for a batch of rows of one domain (no writes)."""
    required = quality.required_columns(domain)
    missing = [c for c in required if c not in rows.columns]
    if missing:
        raise ValueError(f"upload lacks required columns {missing} for domain {domain}")
    return quality.ingest_summary(quality.upload_counts(rows, required))


def ingest_and_store(rows: DataFrame, table_path: str, audit_path: str, domain: str = "finance") -> DataFrame:
    """Validate uploads, replace each tenant's rows of the target table and log one job per tenant.

    Headers are checked before anything is written; accepted rows (distinct,
    required columns present) are stamped with their tenant and staged, then
    each tenant's partition of the target is replaced.  Returns the jobs.
    """
    summary = ingest_uploads(rows, domain).persist()
    required = quality.required_columns(domain)
    dtypes = dict(rows.dtypes)
    ok = F.lit(True)
    for c in required:
        ok = ok & (F.col(c).isNotNull() & ((F.col(c) != "") if dtypes[c] == "string" else F.lit(True)))
    accepted = rows.dropDuplicates().filter(ok)
    spark = rows.sparkSession
    staged_path = scratch_dir(spark, "staging")  # one for each upload, so that uploads don't meet
    accepted.write.parquet(staged_path)
    staged = spark.read.schema(accepted.schema).parquet(staged_path)
    for tenant in summary.filter(F.col("records_accepted") == 0).select("company_id").toLocalIterator():
        tenant_store.write_tenant_partition(accepted.limit(0), table_path, tenant["company_id"])
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("company_id").parquet(table_path))
    jobs = tenant_store.upload_jobs(summary, f"{domain}.csv", domain)
    jobs.write.mode("append").parquet(audit_path)
    summary.unpersist()
    return jobs
