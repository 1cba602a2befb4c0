"""All dashboards from the written warehouse, against the single dashboard queries over the raw tables."""

from collections import defaultdict

import pytest
from conftest import warehouse

from tenantwise.operators import dashboards
from tenantwise.plans import etl, refresh
from tenantwise.plans.warehouse import Warehouse

SINGLE = {"finance": dashboards.finance_kpis, "sales": dashboards.sales_kpis, "marketing": dashboards.marketing_kpis,
          "customers": dashboards.customer_kpis, "services": dashboards.service_kpis}


def written(spark, wh, folder, as_of=None):
    for name, df in etl.star_tables(wh).items():
        etl.write_table(df, f"{folder}/{name}", *etl.WAREHOUSE_LAYOUT[name], partitions=2)
    return refresh.refresh_dashboards(etl.read_warehouse(spark, folder), folder, as_of)


def nested(rows):
    out = defaultdict(dict)
    for r in rows:
        assert r.metric not in out[r.company_id, r.period, r.dashboard]
        out[r.company_id, r.period, r.dashboard][r.metric] = r.value
    return out


def single(wh, as_of=None):
    return {(r["company_id"], period, name): {k: None if v is None else pytest.approx(float(v), abs=1e-6) for k, v in r.asDict().items() if k != "company_id"}
            for name, query in SINGLE.items() for period in refresh.NESTED_PERIODS for r in query(wh, period, as_of).collect()}


def test_equals_single_dashboards(spark, data_dir, tmp_path):
    wh = Warehouse.load(spark, f"{data_dir}/sf0.001")
    assert nested(written(spark, wh, str(tmp_path)).collect()) == single(wh)


@pytest.fixture
def small(spark):
    """Days on both sides of every period's edge, missing dates and amounts, and tenants with one kind of row."""
    days = ["2026-06-30", "2026-06-24 00:00:00", "2026-06-23", "2026-06-01", "2026-05-31", "2026-04-01", "2026-03-31", "2026-01-01", "2025-12-31", "N/A", None, "2026-09-09"]
    orders = [(i, 1 + i % 2, [7, 8, None, 7][i % 4], d, 10.0, 0.0, "email", ["completed", "returned", "completed"][i % 3]) for i, d in enumerate(days)]
    lines = [(i, i % 12, 5, 1, 10.0 + i, 4.0, 10.0 + i) for i in range(24)]
    bookings = [(i, 3, 3 if i % 2 else 1, 7, d, 1, 5.0 + i, 5.0 + i, 1.0, "email", ["completed", "cancelled"][i % 3 == 1]) for i, d in enumerate(days)]
    expenses = [(i, 4, d, "Rent", "v", None if d and d.startswith("2026-06") else 100.0, 0) for i, d in enumerate(days)]
    customers = [(7, 1, "A", "a@b", "1", "sme", "X", "Y", "2026-06-29"), (8, 1, "B", None, None, None, None, None, None), (9, 5, "C", None, None, None, None, None, "2020-01-01")]
    metrics = [(1, 7, 1, 50.0, None, 1.0, 0, 0.5), (2, 7, 1, 70.0, None, 1.0, 0, 0.9), (3, 8, 1, None, None, 1.0, 0, None)]
    return warehouse(spark, shop_orders=orders, order_items=lines, service_bookings=bookings, expenses=expenses, customers=customers, customer_metrics=metrics,
                     cash_balances=[(1, 1, "2026-01-01", 1.0, 0.0)], cash_transactions=[(1, 1, "2026-01-01", "income", "x", 30.0, "card", 1, "d")],
                     campaigns=[(1, 6, "c", "email", None, None, 5.0)], marketing_performance=[(1, 1, None, 10, 5, 2, 1, 3.0, 9.0)])


def test_edges_of_periods_and_a_second_run(spark, small, tmp_path):
    noon = "2026-07-01 12:00:00"
    first = written(spark, small, str(tmp_path), noon).collect()
    found = nested(first)
    assert found == single(small, noon)
    assert found[4, "all_time", "finance"]["monthly_burn"] == 100  # months without an amount don't lower the mean
    assert found[6, "last_7_days", "marketing"]["total_spend"] == 0
    again = refresh.refresh_dashboards(etl.read_warehouse(spark, str(tmp_path)), str(tmp_path), noon)
    assert sorted(again.collect()) == sorted(first)


def test_overview_leaves_out_months_without_amounts(spark, small):
    burn = {r.company_id: r.monthly_burn for r in dashboards.overview(small).collect()}
    assert burn[4] == {r.company_id: r.monthly_burn for r in dashboards.finance_kpis(small).collect()}[4] == 100
