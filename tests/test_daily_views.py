"""Daily sales views: orders are counted once a day, and lines are summed before they meet their orders."""

import datetime
from decimal import Decimal

from conftest import warehouse

from tenantwise.operators import views

DAY = datetime.date(2024, 3, 1)


def _made_up(spark):
    order = lambda i, tenant, date: (i, tenant, 7, date, 10.0, 0.0, "web", "completed")
    orders = [order(1, 1, "2024-03-01 10:00:00"), order(1, 1, "2024-03-01 18:00:00"), order(1, 2, "2024-03-01 10:00:00"), order(2, 1, "2024-03-01 09:00:00"),
              order(3, 1, None), order(4, 1, "2024-03-01 09:00:00"), order(None, 1, "2024-03-01 09:00:00")]
    line = lambda i, order_id, price: (i, order_id, 5, 2, price, 1.0, None if price is None else 2 * price)
    lines = [line(1, 1, 5.0), line(2, 1, 3.0), line(3, 2, 4.0), line(4, 3, 6.0), line(5, None, 9.0), line(6, 8, 9.0)]
    return warehouse(spark, shop_orders=orders, order_items=lines)


def test_repeated_orders_count_once_and_sum_each_time(spark):
    wh = _made_up(spark)
    sales = {(r.company_id, r.date): tuple(r)[2:] for r in views.v_daily_sales(wh).collect()}
    assert sales == {(1, DAY): (2, Decimal(40), Decimal(10), Decimal(30)), (2, DAY): (1, Decimal(16), Decimal(4), Decimal(12)), (1, None): (1, Decimal(12), Decimal(2), Decimal(10))}
    revenue = {(r.company_id, r.date): tuple(r)[2:] for r in views.v_daily_revenue(wh).collect()}
    assert revenue == {(1, DAY): (Decimal(40), Decimal(30), 2, 20.0, 75.0), (2, DAY): (Decimal(16), Decimal(12), 1, 16.0, 75.0)}


def test_no_task_holds_a_table_of_distinct_orders(spark, capsys):
    for view in (views.v_daily_sales, views.v_daily_revenue):
        view(_made_up(spark)).explain("formatted")
        assert "distinct" not in capsys.readouterr().out
