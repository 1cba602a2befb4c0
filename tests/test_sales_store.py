"""The stored sales fact after loads of orders and lines."""

import os
from collections import Counter

from conftest import raw

from tenantwise.operators import cleaning, star
from tenantwise.sources import sales_store


def order(i, status="completed", company=1):
    return (i, company, 7, "2026-01-01", 10.0, 0.0, "email", status)


def line(i, order_id, total=10.0):
    return (i, order_id, 5, 1, total, 4.0, total)


def files(store):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(store) for f in names if f.endswith(".parquet")}


def load(spark, store, orders, lines):
    changes = sales_store.apply_load(str(store), raw(spark, "shop_orders", orders), raw(spark, "order_items", lines), buckets=8)
    return {r.company_id: (r.lines_added, r.lines_updated) for r in changes.collect() if r.lines_added or r.lines_updated}


def rows(df):
    return Counter(map(tuple, df.select(*star.FACT_SALES_COLUMNS).collect()))


def test_loads_add_up_to_the_fact_and_leave_other_buckets_alone(spark, tmp_path):
    first = [order(i, "pending", 1 + i % 2) for i in range(12)]
    lines = [line(i, i % 14) for i in range(20)] + [line(3, 3), line(50, None)]
    assert load(spark, tmp_path, first, lines) == {1: (9, 0), 2: (10, 0)}
    before = files(tmp_path)
    second, more = [order(3, "completed", 2), order(12), order(4, "pending")], [line(60, 3), line(61, 3), line(2, 2)]
    # order 12 brings the line that waited for it; order 4 and line 2 are as stored
    assert load(spark, tmp_path, second, more) == {1: (1, 0), 2: (2, 3)}
    stored = sales_store.stored_sales(spark, str(tmp_path))
    everything = raw(spark, "order_items", lines + more[:2]), raw(spark, "shop_orders", [o for o in first if o[0] not in (3, 4)] + second)
    assert rows(stored) == rows(star.fact_sales(cleaning.clean_order_items(everything[0]), cleaning.clean_orders(everything[1])))

    after = files(tmp_path)
    kept = {f for f in before if after.get(f) == before[f]}
    assert kept and {f.split("bucket=")[1].split("/")[0] for f in set(before) - kept} == {f.split("bucket=")[1].split("/")[0] for f in set(after) - kept}
    assert load(spark, tmp_path, second, more) == {} and files(tmp_path) == after


def test_report_has_tenants_without_changes(spark, tmp_path):
    load(spark, tmp_path, [order(1), order(2, "returned", 2)], [line(1, 1, 5.0), line(2, 2)])
    changes = sales_store.apply_load(str(tmp_path), raw(spark, "shop_orders", []), raw(spark, "order_items", []), buckets=8)
    report = {r.company_id: tuple(r)[1:] for r in sales_store.change_report(spark, str(tmp_path), changes).collect()}
    assert {k: (v[0], v[1], float(v[2]), *v[3:]) for k, v in report.items()} == {1: (1, 1, 5.0, 0, 0), 2: (1, 0, 0.0, 0, 0)}


def test_rows_of_a_load_are_brought_together_once(spark, capsys):
    orders = raw(spark, "shop_orders", [order(1), order(2)])
    sales_store.changed_rows(orders, orders.where("order_id = 1"), "order_id").explain()
    by_all_columns = [x for x in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in x and "order_date" in x.split("hashpartitioning(")[1].split("]")[0]]
    assert len(by_all_columns) <= 1  # that of the stored rows
