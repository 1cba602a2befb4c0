"""Cash reconciliation against a plain walk through each tenant's days."""

import random
from decimal import Decimal

from conftest import warehouse

from tenantwise.operators.reconcile import reconcile_cash


def test_equals_plain_walk(spark):
    rng = random.Random(6)
    days = [f"2025-{m:02d}-{d:02d}" for m in (1, 2, 4, 5) for d in range(1, 29)]
    balances = [(i, rng.choice([1, 1, 2]), rng.choice([*days, None]), float(rng.randint(0, 3)), float(rng.randint(0, 3))) for i in range(150)]
    moves = [(i, rng.choice([1, 2, 3]), rng.choice([*days, "2025-03-09 10:00:00", "N/A"]), rng.choice(["income", "expense"]), None, float(rng.randint(1, 9)), None, None, None) for i in range(200)]
    expected = set()
    for tenant in (1, 2):
        daily = {}
        for _, t, day, opening, closing in balances:  # in the order of their ids
            if t == tenant and day and closing:
                daily[day] = (opening, closing)
        last = None
        for month in sorted({d[:7] for d in daily}):
            own = [d for d in sorted(daily) if d[:7] == month]
            breaks = sum(abs(daily[d][0] - daily[before][1]) > 0.01 for d in own if (before := f"{d[:8]}{int(d[8:]) - 1:02d}") in daily)
            close = own[-1]
            row = (None, None, None)
            if last:
                recorded = sum(a if kind == "income" else -a for _, t, d, kind, _, a, *_ in moves if t == tenant and d != "N/A" and last < d[:10] <= close)
                change = daily[close][1] - daily[last][1]
                row = tuple(Decimal(x).quantize(Decimal("0.01")) for x in (change, recorded, change - recorded))
            expected.add((tenant, f"{month}-01", close, Decimal(daily[close][1]), *row, breaks))
            last = close
    found = reconcile_cash(warehouse(spark, cash_balances=balances, cash_transactions=moves)).collect()
    assert {(r[0], str(r[1]), str(r[2]), *r[3:]) for r in found} == expected and len(found) == len(expected) == 8
