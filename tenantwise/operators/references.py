"""Foreign keys between the raw tables: which rows point to a parent that isn't there."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (child table, column, parent table); the parent's key is its first column
PARENTS = (
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("shop_orders", "customer_id", "customers"),
    ("service_bookings", "customer_id", "customers"),
    ("customer_metrics", "customer_id", "customers"),
    ("service_bookings", "service_id", "services"),
    ("marketing_performance", "campaign_id", "campaigns"),
)


def foreign_keys(tables: Mapping[str, DataFrame]) -> Iterator[tuple[str, str, str]]:
    """All keys between the given tables; ``company_id`` points to the tenant table wherever it occurs."""
    yield from PARENTS
    for name, df in tables.items():
        if name != "companies" and "company_id" in df.columns:
            yield name, "company_id", "companies"


def _parent_keys(tables: Mapping[str, DataFrame], parent: str) -> DataFrame:
    df = tables[parent]
    owner = F.col("company_id") if "company_id" in df.columns else F.lit(None).cast("long")
    return df.select(F.col(df.columns[0]).alias("key"), owner.alias("owner"), F.lit(True).alias("found"))


def check_reference(tables: Mapping[str, DataFrame], child: str, column: str, parent: str) -> DataFrame:
    """One row of counts for one foreign key.

    Child rows are counted by key (and tenant) before they meet the parent, so
    that a key with many rows is one row of the join.
    """
    rows = tables[child]
    owned = all("company_id" in tables[t].columns for t in (child, parent))
    tenant = F.col("company_id") if owned else F.lit(None).cast("long")
    keys = rows.groupBy(F.col(column).alias("key"), tenant.alias("tenant")).agg(F.count(F.lit(1)).alias("n"))
    j = keys.join(_parent_keys(tables, parent), "key", "left")
    orphan = F.col("key").isNotNull() & F.col("found").isNull()

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    per_key = j.groupBy("key").agg(
        F.sum("n").alias("n"), rows_where(orphan).alias("orphans"),
        rows_where(F.col("found") & ~F.col("owner").eqNullSafe(F.col("tenant"))).alias("foreign"))
    foreign = F.coalesce(F.sum("foreign"), F.lit(0)) if owned else F.lit(None)
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), rows_where(F.col("key").isNull()).alias("null_rows"),
        F.coalesce(F.sum("orphans"), F.lit(0)).alias("orphan_rows"), F.count_if(F.col("orphans") > 0).alias("orphan_keys"),
        foreign.cast("long").alias("other_tenant_rows"),
    ).select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"), "*")


def check_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Counts for every foreign key: all rows, those without a key, those without a parent, and those of another tenant's parent."""
    out = None
    for key in foreign_keys(tables):
        one = check_reference(tables, *key)
        out = one if out is None else out.unionByName(one)
    return out


def orphans(tables: Mapping[str, DataFrame], child: str, column: str, parent: str) -> DataFrame:
    """The child's rows whose key is set but has no parent, with the key that they break."""
    keys = _parent_keys(tables, parent).select(F.col("key").alias(column))
    return (tables[child].filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
            .select(*tables[child].columns, F.lit(column).alias("broken_key")))


def write_orphans(tables: Mapping[str, DataFrame], target: str) -> None:
    """Write orphaned rows to ``target/<child>.<column>``, replacing earlier ones."""
    for child, column, parent in foreign_keys(tables):
        orphans(tables, child, column, parent).write.mode("overwrite").parquet(f"{target.rstrip('/')}/{child}.{column}")
