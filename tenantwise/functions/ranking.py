"""Per-tenant ranking.

``top_k`` ranks with ``row_number`` over a window partitioned by the tenant.
When a limit is given, Spark plans a partial ``WindowGroupLimit`` before the
shuffle, so each map task forwards at most k rows per tenant and a tenant
that holds a third of the data never lands whole in one task.  Callers rank
aggregated rows (products, customers, days), not raw facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantwise.session import scratch_dir


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based ``rank`` within each partition; keep rank <= k if k is set.

    ``order_by`` must end in keys that make the order total, so ties resolve
    the same way on every run.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= k)
    return ranked


def sequence_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    col: str = "seq",
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact 1-based position of every row in a total order, restarting per key.

    Unlike a window over the key, no task ever holds a whole key's rows: the
    rows are range-partitioned on (key, order), each range is numbered
    locally, and each range adds the row count of the earlier ranges of its
    key.  Only those counts (ranges x keys) are combined in one place.

    Range boundaries are sampled anew by every run of the shuffle, so the
    rows are written once with their range, and both counts and positions
    come from what was written.  Rows that are equal in the order are told
    apart by a number, which also spreads them over several ranges.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(k) for k in partition_by]
    path = scratch_dir(spark, "ranges")
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(n, *keys, *order_by, "_tie")
              .withColumn("_range", F.spark_partition_id()))
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    counts = ranged.groupBy("_range", *partition_by).agg(F.count(F.lit(1)).alias("_count"))
    before = Window.partitionBy(*partition_by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1) \
        if partition_by else Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_count").over(before), F.lit(0))).drop("_count")
    local = Window.partitionBy("_range", *partition_by).orderBy(*order_by, "_tie")
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    out = numbered.join(offsets, ["_range", *partition_by], "inner")
    return out.withColumn(col, (F.col("_offset") + F.col("_local")).cast("long")).drop("_range", "_local", "_offset", "_tie")


def exact_percentiles(df: DataFrame, key: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Exact per-key percentiles with linear interpolation (position p x (n - 1)).

    Values are ranked with ``sequence_numbers`` (range-partitioned, so a key
    holding a third of the rows is spread over many tasks); only the two
    order statistics around each wanted position are then fetched.  Returns
    ``key, q`` where ``q`` is an array aligned with ``probs``.
    """
    vals = df.select(key, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ranked = sequence_numbers(vals, [F.col("_v").asc()], [key], col="_seq")
    sizes = vals.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    wanted = sizes.select(key, "_n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "_p"))
    wanted = wanted.withColumn("_pos", F.col("_p") * (F.col("_n") - 1)).withColumns({
        "_lo": F.floor("_pos").cast("long") + 1, "_hi": F.ceil("_pos").cast("long") + 1,
        "_frac": F.col("_pos") - F.floor("_pos")})
    needed = wanted.select(key, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_seq"))
    picked = ranked.join(needed.distinct(), [key, "_seq"], "left_semi").select(key, "_seq", "_v")
    lo = picked.withColumnsRenamed({"_seq": "_lo", "_v": "_vlo"})
    hi = picked.withColumnsRenamed({"_seq": "_hi", "_v": "_vhi"})
    q = (wanted.join(lo, [key, "_lo"]).join(hi, [key, "_hi"])
         .withColumn("_q", F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))))
    return q.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_i", "_q"))).alias("_qs")) \
        .select(key, F.transform("_qs", lambda s: s["_q"]).alias("q"))
