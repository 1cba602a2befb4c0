"""The anomaly report and the backtest of forecasts, on small series that the tests build."""

import datetime as dt
import random

import pytest
from conftest import warehouse
from pyspark.sql import functions as F

from tenantwise.operators import anomalies, anomaly_report, forecast


@pytest.fixture(scope="module")
def shop(spark):
    """Tenant 1 has a marketing day far above all others, stored twice; tenant 2 has too few records."""
    rng = random.Random(4)
    day = dt.date(2026, 1, 1)
    records = [(i, 1, str(day + dt.timedelta(i)), 1000, 100, 10, rng.randint(3, 9), rng.uniform(20, 60), rng.uniform(50, 200)) for i in range(60)]
    records += [(99, 1, "2026-03-09", 1000, 500, 10, 90, 5000.0, 90000.0)] * 2 + [(200 + i, 2, str(day), 10, 5, 1, i, 5.0 * i, 9.0) for i in range(19)]
    expenses = [(i, 1, str(day + dt.timedelta(i)), "Marketing", "v", 900.0 if i == 20 else 10.0 + i % 3, 0) for i in range(30)]
    return warehouse(spark, campaigns=[(1, 1, "a", "email", None, None, 1.0), (2, 2, "b", "email", None, None, 1.0)], marketing_performance=records, expenses=expenses)


def test_report_names_the_drivers(shop):
    rows = anomaly_report.anomaly_report(shop).collect()
    plain = anomalies.all_anomalies(shop).collect()
    other = [r for r in rows if r.detector != "forest"]
    assert sorted((r.company_id, r.detector, r.record_id, r.type, r.value) for r in other) == sorted((r.company_id, r.detector, r.record_id, r.type, r.value) for r in plain)
    assert all(r.drivers is None for r in other) and other[0].rules == ["expense_spike", "marketing_anomaly"]

    forest = {r.record_id: r for r in rows if r.detector == "forest"}
    assert 99 in forest and len(forest) == sum(r.detector == "forest" for r in rows) <= 0.05 * 62 + 1
    top = forest[99]
    assert (top.company_id, top.value, top.clause_kind, top.rules) == (1, 5000.0, "marketing", ["marketing_anomaly"])
    assert {d.feature: (d.value, d.direction) for d in top.drivers} == {"spend": (5000.0, "high"), "conversions": (90.0, "high"), "revenue_attributed": (90000.0, "high")}
    assert all(d.feature.replace("_", " ") in top.explanation for d in top.drivers) and top.drivers[0].feature.replace("_", " ") in top.recommendation


def test_report_of_nothing(spark):
    assert anomaly_report.anomaly_report(warehouse(spark)).collect() == []


def test_backtest_equals_forecasts_made_at_each_origin(spark):
    rng, start = random.Random(8), dt.date(2025, 9, 1)
    rows = []
    for tenant in range(1, 5):
        for i in range(300):
            if rng.random() < (0.9 if tenant < 3 else 0.08):  # two tenants have gaps, and sometimes too few days
                y = {1: 500.0 + 3 * i + rng.uniform(-90, 90), 2: -40.0, 3: rng.uniform(-5, 5), 4: 0.0 if i % 3 else 100.0}[tenant]
                rows += [(tenant, s, start + dt.timedelta(i), round(y, 2)) for s in ("revenue", "cashflow")]
    points = spark.createDataFrame(rows, "company_id long, series string, date date, y double").cache()
    origins = [dt.date(2025, 9, 10), dt.date(2026, 1, 1), dt.date(2026, 3, 15), dt.date(2026, 9, 1)]
    actual = {(t, s, d): y for t, s, d, y in rows}
    expected = {}
    for origin in origins:
        made, _, _ = forecast.forecast_points(points.where(F.col("date") < origin), 30)
        for r in made.where("kind = 'forecast'").collect():
            y = actual.get((r.company_id, r.series, r.date))
            if y is not None:
                expected.setdefault((r.company_id, r.series, origin), []).append((r.value - y, y, r.lower <= y <= r.upper))
    found = {(r.company_id, r.series, r.origin): r for r in forecast.backtest(points, origins, 30).collect()}
    assert found.keys() == expected.keys() and len(found) > 5
    for key, days in expected.items():
        r, n = found[key], len(days)
        shares = [abs(e / y) for e, y, _ in days if abs(y) > 1e-6]
        assert (r.days, r.within_band) == (n, pytest.approx(sum(i for *_, i in days) / n))
        assert r.mae == pytest.approx(sum(abs(e) for e, *_ in days) / n, abs=1e-3) and r.rmse == pytest.approx((sum(e * e for e, *_ in days) / n) ** 0.5, abs=1e-3)
        assert r.mape == (pytest.approx(100 * sum(shares) / len(shares), abs=1e-2) if shares else None)
