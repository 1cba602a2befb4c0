"""Plan checks: filters reach the scan, only used columns are read, Python runs only in the forest."""

import pytest

from tenantwise.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas")


def _plan(capsys, df):
    df.explain("formatted")
    return capsys.readouterr().out


def test_flagship_pushes_and_prunes(spark, data_dir, capsys):
    plan = _plan(capsys, jobs.channel_revenue(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(status,completed)" in plan
    assert "ReadSchema: struct<order_id:bigint,quantity:int,unit_price:double>" in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["overview", "sales_kpis", "all_anomalies", "forecast_summary", "kpi_top_products",
                                  "v_customer_lifetime_value", "cash_trend"])
def test_no_python_outside_the_forest(spark, data_dir, capsys, name):
    plan = _plan(capsys, getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_forest_runs_python_in_grouped_batches(spark, data_dir, capsys):
    plan = _plan(capsys, jobs.isolation_forest_anomalies(spark, f"{data_dir}/sf0.001"))
    assert "FlatMapCoGroupsInPandas" in plan and "FlatMapGroupsInPandas" in plan


def test_top_k_limits_before_the_shuffle(spark, data_dir, capsys):
    plan = _plan(capsys, jobs.kpi_top_products(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_overview_reads_each_fact_table_once(spark, data_dir, capsys):
    plan = _plan(capsys, jobs.overview_by_period(spark, f"{data_dir}/sf0.001", None))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    for column in ("order_item_id", "quantity", "booking_date", "recurring_flag", "closing_balance", "revenue_attributed"):
        assert sum(f"{column}:" in s for s in scans) <= 1, column
    assert sum("quantity:" in s for s in scans) == 1


def test_revenue_cube_counts_customers_without_a_row_for_each_subset(spark, data_dir, capsys):
    from tenantwise.operators import revenue_cube
    from tenantwise.plans.warehouse import Warehouse

    plan = _plan(capsys, revenue_cube.revenue_cube(Warehouse.load(spark, f"{data_dir}/sf0.001")))
    assert "Expand" in plan and "distinct" not in plan
