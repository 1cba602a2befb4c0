"""The warehouse: cleaned tables, star schema and ledger as lazy DataFrames.

A ``Warehouse`` wraps the raw tables (read from a folder, or given as
DataFrames) and builds each cleaned or modelled table on first use.  Nothing
is computed or cached here: every attribute is a logical plan, and queries
combine them so that Catalyst prunes columns and pushes filters down to the
raw scans.  One query that needs a table twice reuses the same plan, which
lets Spark reuse the exchange instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwise.functions.dates import first_included_day, parse_date
from tenantwise.operators import cleaning, star
from tenantwise.session import stored_once
from tenantwise.sources.readers import read_table
from tenantwise.sources.schemas import RAW_SCHEMAS, TENANT_TABLES

# raw tables of dated facts, and the column that dates their rows
DATED_TABLES = {"shop_orders": "order_date", "service_bookings": "booking_date", "marketing_performance": "date",
                "cash_transactions": "date", "expenses": "date"}


class Warehouse:
    def __init__(self, spark: SparkSession, path: str | None = None,
                 tables: Mapping[str, DataFrame] | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self._raw: dict[str, DataFrame] = dict(tables or {})
        self._since: dict[str, Warehouse] = {}

    @classmethod
    def load(cls, spark: SparkSession, path: str, fmt: str = "parquet") -> Warehouse:
        return cls(spark, path=path, fmt=fmt)

    # ----------------------------------------------------------- raw tables
    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.path is None:
                self._raw[name] = self.spark.createDataFrame([], RAW_SCHEMAS[name])
            else:
                self._raw[name] = read_table(self.spark, self.path, name, self.fmt)
        return self._raw[name]

    def during(self, period: str | None, as_of=None) -> Warehouse:
        """The same warehouse without raw rows dated before a dashboard period.

        Uploaded dates are text that sorts like time, so the raw column itself
        is compared and the scan skips older row groups.  Text that sorts
        before all digits stays; the exact filter on the parsed date follows.
        """
        if period is None:
            return self
        day = first_included_day(period, as_of).isoformat()
        if day not in self._since:
            tables = {name: self.raw(name) for name in RAW_SCHEMAS}
            for name, col in DATED_TABLES.items():
                tables[name] = tables[name].filter((F.col(col) >= day) | (F.col(col) < "0"))
            self._since[day] = Warehouse(self.spark, tables=tables)
        return self._since[day]

    def with_stored_facts(self) -> Warehouse:
        """The same warehouse for many queries at once: sales lines are joined, and tenants listed, one time.

        Both are written to a folder of their own.  Periods then filter the
        stored lines, whose dates have their own type.
        """
        other = Warehouse(self.spark, tables={name: self.raw(name) for name in RAW_SCHEMAS})
        other.fact_sales = stored_once(self.fact_sales, "sales-lines")
        other.completed_sales = other.fact_sales.filter(F.col("status") == "completed")
        other.tenants = stored_once(self.tenants, "tenants")
        other.during = lambda period, as_of=None: other
        return other

    # ------------------------------------------------------- cleaned tables
    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw("customers"))

    @cached_property
    def masked_customers(self) -> DataFrame:
        return cleaning.anonymise_customers(self.customers)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("products"))

    @cached_property
    def services(self) -> DataFrame:
        return cleaning.clean_services(self.raw("services"))

    @cached_property
    def campaigns(self) -> DataFrame:
        return cleaning.clean_campaigns(self.raw("campaigns"))

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("shop_orders"))

    @cached_property
    def order_items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw("order_items"))

    @cached_property
    def bookings(self) -> DataFrame:
        return cleaning.clean_service_bookings(self.raw("service_bookings"))

    @cached_property
    def marketing(self) -> DataFrame:
        return cleaning.clean_marketing_performance(self.raw("marketing_performance"))

    @cached_property
    def transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw("cash_transactions"))

    @cached_property
    def expenses(self) -> DataFrame:
        return cleaning.clean_expenses(self.raw("expenses"))

    @cached_property
    def balances(self) -> DataFrame:
        return cleaning.clean_cash_balances(self.raw("cash_balances"))

    @cached_property
    def metrics(self) -> DataFrame:
        return cleaning.clean_customer_metrics(self.raw("customer_metrics"))

    # ------------------------------------------------------------------ star
    @cached_property
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self.order_items, self.orders)

    @cached_property
    def completed_sales(self) -> DataFrame:
        """Sales lines of completed orders.

        A cleaned status is 'completed' exactly when the raw one is, so the
        filter is applied to the raw orders, where it reaches the scan.
        """
        raw_done = self.raw("shop_orders").filter(F.col("status") == "completed")
        return star.fact_sales(self.order_items, cleaning.clean_orders(raw_done))

    @cached_property
    def ledger(self) -> DataFrame:
        return star.revenue_ledger(self.completed_sales, self.bookings)

    @cached_property
    def fact_marketing(self) -> DataFrame:
        return star.fact_marketing(self.marketing, self.raw("campaigns"))

    @cached_property
    def dim_campaigns(self) -> DataFrame:
        return star.dim_campaigns(self.campaigns)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.masked_customers, self.metrics)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(
            self.raw("shop_orders").select(parse_date("order_date").alias("d")),
            self.raw("cash_transactions").select(parse_date("date").alias("d")),
            self.raw("marketing_performance").select(parse_date("date").alias("d")),
        )

    @cached_property
    def cash_flow_daily(self) -> DataFrame:
        return star.fact_cash_flow_daily(self.transactions)

    # --------------------------------------------------------------- tenants
    @cached_property
    def tenants(self) -> DataFrame:
        """Every company_id found in any table that carries one.

        Each table contributes its distinct ids (aggregated map-side), so the
        result is the size of the tenant list, not of the data.
        """
        ids = None
        for name in TENANT_TABLES:
            part = self.raw(name).select("company_id").filter(F.col("company_id").isNotNull()).distinct()
            ids = part if ids is None else ids.unionByName(part)
        return ids.distinct()

    def with_tenants(self, per_tenant: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
        """Left-join a per-tenant result onto the tenant list and fill its defaults."""
        out = self.tenants.join(per_tenant, "company_id", "left")
        for col, value in defaults.items():
            dtype = dict(per_tenant.dtypes)[col]
            out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(dtype)))
        return out
