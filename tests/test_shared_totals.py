"""Totals that several questions share, against plain sums and the single KPIs."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest

from tenantwise.operators import kpis, questions, revenue_cube
from tenantwise.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse.load(spark, f"{data_dir}/sf0.001")


def test_cube_equals_plain_sums(wh):
    customers = {(r.company_id, r.customer_id): r for r in wh.customers.collect()}
    plain = defaultdict(lambda: [None, 0, set(), set()])
    for r in wh.completed_sales.collect():
        who = customers.get((r.company_id, r.customer_id))
        at = {"month": r.order_date and dt.date(r.order_date.year, r.order_date.month, 1), "channel": r.channel, "segment": who and who.segment, "city": who and who.city}
        for n in range(5):
            for names in combinations(revenue_cube.DIMENSIONS, n):
                cell = plain[r.company_id, ",".join(names) or "all", *[at[d] if d in names else None for d in revenue_cube.DIMENSIONS]]
                if r.line_total is not None:
                    cell[0] = (cell[0] or 0) + r.line_total
                cell[1] += 1
                cell[2].add(r.order_id)
                cell[3] |= {r.customer_id} - {None}
    found = {tuple(r)[:6]: tuple(r)[6:] for r in revenue_cube.revenue_cube(wh).collect()}
    assert found == {k: (v[0], v[1], len(v[2]), len(v[3])) for k, v in plain.items()}


def test_answers_equal_single_kpis(wh):
    single = {"revenue_by_channel": (kpis.kpi_revenue_by_channel, "channels by revenue", "total_revenue", "channel", None),
              "top_customers": (kpis.kpi_top_customers, "customers", "total_revenue", "full_name", "rank"), "net_profit": (kpis.kpi_net_profit, "net profit", "net_profit", None, None)}
    expected = {(r.company_id, name): r.answer for name, (query, *rest) in single.items() for r in questions.summarise_results(wh, query(wh), *rest).collect()}
    assert {(r.company_id, r.intent): r.answer for r in questions.kpi_answers(wh, list(single)).collect()} == expected
