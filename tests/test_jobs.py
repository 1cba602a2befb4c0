import os
import tempfile
import threading
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pandas as pd
from conftest import raw, warehouse
from pyspark.sql import functions as F

from tenantwise.operators import forest
from tenantwise.plans import etl, jobs
from tenantwise.streaming.daily_revenue import run_daily_revenue
from tenantwise.streaming.upload_ingest import run_upload_ingest


def _exp(i, tenant, date, cat, amount, flag=0):
    return (i, tenant, date, cat, None, amount, flag)


def test_upload_counts_example(spark):
    # 5 rows: 2 identical, 1 missing a required value, 1 negative, 1 plain
    rows = raw(spark, "expenses", [_exp(1, 1, "2025-01-01", "Rent", 5.0), _exp(1, 1, "2025-01-01", "Rent", 5.0),
                                   _exp(2, 1, "", "Rent", 5.0), _exp(3, 1, "2025-01-02", "Rent", -5.0),
                                   _exp(4, 1, "bad-date", "Rent", 7.0)])
    r = etl.ingest_uploads(rows).collect()[0]
    assert (r.records_received, r.records_accepted, r.records_rejected, r.duplicates_found, r.anomalies_found,
            r.status, r.acceptance_rate) == (5, 3, 2, 1, 1, "partial", 60.0)


def test_replace_and_purge_leave_other_tenants(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    before = jobs.replace_tenant_rows(spark, path, tenant=1)
    raw_exp = spark.read.parquet(f"{path}/expenses.parquet")
    others = raw_exp.filter("company_id <> 1")
    assert before.filter("company_id <> 1").exceptAll(others).count() == 0
    assert others.exceptAll(before.filter("company_id <> 1")).count() == 0
    report = {r.table: r for r in jobs.purge_tenant(spark, path, tenant=1).collect()}
    assert all(r.rows_before == r.rows_removed + r.rows_after for r in report.values())
    assert report["customers"].rows_removed == raw_exp.sparkSession.read.parquet(
        f"{path}/customers.parquet").filter("company_id = 1").count()


def test_upload_stream_survives_restart(spark, data_dir):
    src_rows = spark.read.parquet(f"{data_dir}/sf0.001/expenses.parquet")
    base = tempfile.mkdtemp(prefix="run-")
    land, state = os.path.join(base, "landing"), os.path.join(base, "state")
    parts = src_rows.randomSplit([0.4, 0.3, 0.3], seed=3)
    parts[0].write.parquet(os.path.join(land, "f0"))
    run_upload_ingest(spark, os.path.join(land, "*"), state, files_per_batch=1)
    # the same rows arrive again, plus the rest, after a restart from the checkpoint
    parts[0].unionByName(parts[1]).write.parquet(os.path.join(land, "f1"))
    parts[2].write.parquet(os.path.join(land, "f2"))
    got = run_upload_ingest(spark, os.path.join(land, "*"), state, files_per_batch=1)
    all_rows = parts[0].unionByName(parts[0]).unionByName(parts[1]).unionByName(parts[2])
    want = etl.ingest_uploads(all_rows).drop("status", "acceptance_rate")
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_daily_revenue_stream_matches_batch(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{path}/order_items.parquet")
    orders = spark.read.parquet(f"{path}/shop_orders.parquet")
    base = tempfile.mkdtemp(prefix="run-")
    land, state = os.path.join(base, "landing"), os.path.join(base, "state")
    a, b = lines.randomSplit([0.5, 0.5], seed=5)
    a.write.parquet(os.path.join(land, "a"))
    run_daily_revenue(spark, os.path.join(land, "*"), orders, state)
    b.write.parquet(os.path.join(land, "b"))
    got = run_daily_revenue(spark, os.path.join(land, "*"), orders, state)
    from tenantwise.plans.warehouse import Warehouse
    fs = Warehouse.load(spark, path).fact_sales.filter((F.col("status") == "completed") & F.col("order_date").isNotNull())
    want = fs.groupBy("company_id", F.to_date("order_date").alias("day")).agg(
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(18,2)").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_forest_flags_planted_outliers_and_attributions_add_up():
    rng = np.random.default_rng(0)
    x = rng.normal(100, 5, size=(400, 3))
    x[:4] = [[400, 100, 100], [100, 400, 100], [100, 100, 400], [400, 400, 400]]
    sample = pd.DataFrame({"company_id": 1, "record_id": np.arange(400), "spend": x[:, 0], "conversions": x[:, 1],
                           "revenue_attributed": x[:, 2]})
    model = pd.concat([forest.fit_tree(sample.sample(256, random_state=t).assign(tree=t)) for t in range(forest.N_TREES)])
    h = forest.path_lengths(model, x)
    assert set(np.argsort(h)[:4]) == {0, 1, 2, 3}
    values = forest.coalition_values(model, x[:8])
    phi = forest.shapley_values(values, 3)
    full, empty = values[frozenset({0, 1, 2})], values[frozenset()]
    assert np.allclose(phi.sum(axis=1), full - empty)
    assert np.allclose(full, h[:8])
    assert phi[0].argmin() == 0 and phi[1].argmin() == 1


def test_forest_on_tables_flags_about_five_percent(spark, data_dir):
    wh_rows = jobs.isolation_forest_anomalies(spark, f"{data_dir}/sf0.001")
    from tenantwise.plans.warehouse import Warehouse
    rows = forest.complete_rows(Warehouse.load(spark, f"{data_dir}/sf0.001"))
    share = wh_rows.count() / rows.count()
    assert 0.02 < share < 0.09
    assert wh_rows.filter("if_score >= 0").count() == 0


def test_money_formatting(spark):
    from tenantwise.operators.questions import format_money
    amounts = spark.createDataFrame([(1, Decimal("1234.5")), (2, Decimal("-3")), (3, Decimal("7"))],
                                    "company_id long, amount decimal(18,2)")
    cur = spark.createDataFrame([(1, "usd"), (2, "XYZ")], "company_id long, currency string")
    got = {r.company_id: r.display for r in format_money(amounts, "amount", cur).collect()}
    assert got == {1: "$1,234.50", 2: "-XYZ 3.00", 3: "CA$7.00"}


def test_etl_writes_and_counts(spark, data_dir):
    target = tempfile.mkdtemp(prefix="run-")
    counts = {r.table: r.row_count for r in etl.run_etl(spark, f"{data_dir}/sf0.001", target).collect()}
    raw_n = spark.read.parquet(f"{data_dir}/sf0.001/expenses.parquet").count()
    assert counts["fact_expenses"] == raw_n
    assert counts["fact_sales"] == jobs.fact_sales(spark, f"{data_dir}/sf0.001").count()
    again = {r.table: r.row_count for r in etl.run_etl(spark, f"{data_dir}/sf0.001", target).collect()}
    assert again == counts
    assert warehouse(spark).raw("expenses").count() == 0


def test_repeated_records_do_not_multiply_in_the_forest(spark):
    from tenantwise.operators import forest

    # made-up campaign days: one unusual record comes three times
    rows = [(i, 1, "2026-01-01", 100, 10, 5, 2, 50.0 + i % 7, 100.0 + i % 5) for i in range(200)]
    rows += [(999, 1, "2026-01-02", 100, 10, 5, 900, 90000.0, 5.0)] * 3
    wh = warehouse(spark, campaigns=[(1, 1, "c", "email", None, None, 1.0)], marketing_performance=rows)
    found = [r for r in forest.isolation_forest_anomalies(wh).collect() if r.record_id == 999]
    assert 1 <= len(found) <= 3
    drawn = forest.training_rows(forest.complete_rows(wh)).groupBy("tree").count().collect()
    assert len(drawn) == forest.N_TREES and max(r["count"] for r in drawn) <= forest.MAX_SAMPLES


def test_a_tenant_that_leaves_the_input_leaves_the_table(spark, tmp_path):
    from tenantwise.plans.etl import write_table

    both = spark.createDataFrame([(1, "2026-01-01"), (2, "2026-01-01")], "company_id long, date string")
    write_table(both, f"{tmp_path}/t", "company_id", "date")
    write_table(both.filter("company_id = 1"), f"{tmp_path}/t", "company_id", "date")
    assert [r.company_id for r in spark.read.parquet(f"{tmp_path}/t").collect()] == [1]


def test_files_follow_the_data_and_not_the_number_of_tenants(spark, tmp_path):
    from tenantwise.plans.etl import write_table

    rows = spark.range(3000).selectExpr("id % 300 as company_id", "date_add(date'2026-01-01', cast(id % 7 as int)) as date")
    write_table(rows, f"{tmp_path}/t", "company_id", "date")
    assert 1 <= len(list(tmp_path.rglob("part-*"))) <= 8
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/t").collect())) == sorted(map(tuple, rows.collect()))


def test_warehouse_tables_are_written_side_by_side(spark, data_dir, tmp_path, monkeypatch):
    both, write = threading.Barrier(2, timeout=60), etl.write_table

    def write_together(df, path, *layout):
        if path.endswith(("dim_customers", "dim_products")):
            both.wait()  # fails unless the other table's write has begun
        write(df, path, *layout)

    monkeypatch.setattr(etl, "write_table", write_together)
    counts = {r.table: r.row_count for r in etl.run_etl(spark, f"{data_dir}/sf0.001", str(tmp_path)).collect()}
    assert counts.keys() == etl.WAREHOUSE_LAYOUT.keys()
    assert counts["dim_products"] == spark.read.parquet(f"{data_dir}/sf0.001/products.parquet").count()


def test_writing_jobs_change_their_tables(spark, data_dir, tmp_path):
    path = f"{data_dir}/sf0.001"
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    counts = {r.company_id: r.records_accepted for r in jobs.ingest_upload(spark, path, f"{tmp_path}/a").collect()}
    stored = {r.company_id: r["count"] for r in read("a/fact_expenses").groupBy("company_id").count().collect()}
    assert stored == {k: n for k, n in counts.items() if n} and read("a/upload_jobs").count() == len(counts)
    old = spark.read.parquet(f"{path}/expenses.parquet")
    new = jobs.replace_tenant_rows(spark, path, 1, f"{tmp_path}/b")
    assert new.filter("company_id <> 1").exceptAll(old.filter("company_id <> 1")).isEmpty()
    assert new.filter("company_id <> 1").count() == old.filter("company_id <> 1").count()
    report = {r.table: r.rows_after for r in jobs.purge_tenant(spark, path, 1, f"{tmp_path}/c").collect()}
    assert all(read(f"c/{name}").count() == n for name, n in report.items())
    added = jobs.append_with_keys(spark, path, f"{tmp_path}/d")
    assert read("d/cash_transactions").count() == spark.read.parquet(f"{path}/cash_transactions.parquet").count() + added.count()


def test_an_upload_without_a_good_row_empties_its_tenant(spark, tmp_path):
    rows = [(1, 1, "2026-01-01", "Rent", None, 5.0, 0), (2, 2, "2026-01-01", "Rent", None, 5.0, 0)]
    etl.ingest_and_store(raw(spark, "expenses", rows), f"{tmp_path}/t", f"{tmp_path}/j")
    etl.ingest_and_store(raw(spark, "expenses", [(3, 2, None, "Rent", None, 5.0, 0)]), f"{tmp_path}/t", f"{tmp_path}/j")
    assert [r.company_id for r in spark.read.parquet(f"{tmp_path}/t").collect()] == [1]
    assert spark.read.parquet(f"{tmp_path}/j").count() == 3


def test_trees_of_a_tenant_grow_together_as_they_do_alone():
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"company_id": 1, "record_id": np.arange(300), "spend": rng.normal(size=300), "conversions": rng.integers(0, 4, 300), "revenue_attributed": 1.0})
    samples = pd.concat([rows.sample(n, random_state=t).assign(tree=t) for t, n in enumerate([256, 40, 1, 2])])
    model = forest.fit_forest(samples.sample(frac=1.0, random_state=0))
    alone = pd.concat([forest.fit_tree(sample) for _, sample in samples.groupby("tree")])
    assert model.reset_index(drop=True).equals(alone.reset_index(drop=True))
    x = rows[list(forest.FEATURES)].to_numpy(dtype=float)
    trees = [forest.path_lengths(tree, x) for _, tree in model.groupby("tree")]
    assert np.allclose(forest.path_lengths(model, x), np.mean(trees, axis=0))


def test_customer_sketches_of_small_groups_are_small(spark):
    from pyspark.sql import functions as F

    from tenantwise.operators.approx import approx_active_customers

    ledger = spark.range(60000).select(F.when(F.col("id") < 50000, 0).otherwise(F.col("id") % 1000).alias("company_id"), F.lit("2026-01-05").cast("timestamp_ntz").alias("txn_date"),
                                       (F.col("id") % 20000).alias("customer_id"))
    found = {r.company_id: r for r in approx_active_customers(SimpleNamespace(ledger=ledger)).collect()}
    assert abs(found[0].active_customers_estimate - 20000) < 1000 and found[0].exact_rows == 50000 + 10
    assert all(found[t].active_customers_estimate == 10 for t in range(1, 1000))
    plan = approx_active_customers(SimpleNamespace(ledger=ledger))._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan  # one sketch is held at a time once groups are many
