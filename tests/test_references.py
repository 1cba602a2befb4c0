import os
import tempfile

import pytest
from conftest import warehouse

from tenantwise.operators import dashboards, questions, references
from tenantwise.sources import readers
from tenantwise.sources.schemas import RAW_SCHEMAS


def _order(i, tenant, customer, date="2026-06-01", status="completed", channel="website"):
    return (i, tenant, customer, date, 0.0, 0.0, channel, status)


def test_broken_keys_are_counted_and_set_aside(spark):
    wh = warehouse(spark, customers=[(7, 1, None, None, None, None, None, None, None), (8, 2, None, None, None, None, None, None, None)],
                   shop_orders=[_order(1, 1, 7), _order(2, 1, 8), _order(3, 1, 99), _order(4, 9, 99), _order(5, 1, None)],
                   order_items=[(1, 1, None, 1, 1.0, 1.0, 1.0), (2, 70, None, 1, 1.0, 1.0, 1.0), (2, 70, None, 1, 1.0, 1.0, 1.0)])
    tables = {n: wh.raw(n) for n in RAW_SCHEMAS}
    tables["companies"] = spark.createDataFrame([(1,), (2,)], "company_id long")
    got = {(r.child_table, r.child_column): tuple(r)[3:] for r in references.check_references(tables).collect()}
    assert got["shop_orders", "customer_id"] == (5, 1, 2, 1, 1)
    assert got["order_items", "order_id"] == (3, 0, 2, 1, None)
    assert got["shop_orders", "company_id"] == (5, 0, 1, 1, 0)
    assert got["expenses", "company_id"] == (0, 0, 0, 0, 0)
    target = tempfile.mkdtemp(prefix="run-")
    references.write_orphans(tables, target)
    aside = spark.read.parquet(os.path.join(target, "shop_orders.customer_id")).collect()
    assert {(r.order_id, r.broken_key) for r in aside} == {(3, "customer_id"), (4, "customer_id")}


def _overview_case(spark):
    orders = [_order(1, 1, 7), _order(2, 1, 7, "2025-01-01", channel="email"), _order(3, 1, 8, status="returned"), _order(4, 2, 9, None, "pending")]
    lines = [(i, o, 1, 1, price, 1.0, price) for i, o, price in [(1, 1, 10.0), (2, 1, 20.0), (3, 2, 500.0), (4, 3, 7.0), (5, 4, 9.0)]]
    return warehouse(spark, shop_orders=orders, order_items=lines,
                     expenses=[(1, 1, "2026-06-02", "Rent", None, 5.0, 0), (2, 3, "2025-02-02", "Rent", None, 6.0, 0)])


@pytest.mark.parametrize(("period", "revenue", "orders", "channel"), [(None, 530, 3, "email"), ("last_3_months", 30, 2, "website")])
def test_overview_counts_the_period(spark, period, revenue, orders, channel):
    got = {r.company_id: r for r in dashboards.overview(_overview_case(spark), period, "2026-07-01 00:00:00").collect()}
    assert set(got) == {1, 2, 3}
    one = got[1]
    assert (one.total_revenue, one.total_orders, one.top_channel, one.active_customers, one.repeat_rate) == (revenue, orders, channel, 1, 100.0)
    assert (got[2].total_orders, got[2].top_channel, got[2].best_campaign, got[2].segments) == (0, "N/A", "N/A", {})
    assert got[3].monthly_burn == 6.0 and got[3].total_expenses == (6 if period is None else 0)


def test_csv_columns_are_bound_by_header(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "expenses.csv"), "w", encoding="utf-8") as file:  # made up: columns in another order, one missing, junk
        file.write(' Amount ,expense_id,company_id,DATE,expense_category\n"12.5",3.0,1,2026-01-01,"Rent, office"\nmuch,x,1,,\n')
    assert [h.strip().lower() for h in readers.file_header(spark, folder, "expenses", "csv")][:2] == ["amount", "expense_id"]
    rows = readers.read_table(spark, folder, "expenses", "csv").collect()
    assert [tuple(r) for r in rows] == [(3, 1, "2026-01-01", "Rent, office", None, 12.5, None), (None, 1, None, None, None, None, None)]


def test_currency_codes_are_read_as_typed(spark):
    amounts = spark.createDataFrame([(1, -1234.5), (2, 1.0), (3, 2.0), (4, 3.0)], "company_id long, amount double")
    codes = spark.createDataFrame([(1, " eur "), (2, ""), (3, "XYZ")], "company_id long, currency string")
    got = {r.company_id: r.display for r in questions.format_money(amounts, "amount", codes).collect()}
    assert got == {1: "-€1,234.50", 2: "CA$1.00", 3: "XYZ 2.00", 4: "CA$3.00"}
