"""Stored anomalies after several loads."""

from conftest import warehouse

from tenantwise.operators import anomaly_store


def cash(start, days, amount=10.0):
    return [(start + i, 1, f"2026-01-{d:02d}", "income", None, amount + d % 2, None, None, None) for i, d in enumerate(days)]


def test_late_rows_change_old_days_and_a_repeated_load_counts_once(spark, tmp_path):
    def load(name, rows):
        found = anomaly_store.apply_load(spark, str(tmp_path), name, warehouse(spark, cash_transactions=rows))
        return {(str(r.ts)[:10], r.value, r.severity_before, r.severity_after) for r in found.collect()}

    assert load("first", cash(1, range(1, 21))) == set()
    assert load("second", cash(100, [5], 500.0)) == {("2026-01-05", 512.0, None, "high")}  # 11 and 501 on the same day
    assert load("second", cash(100, [5], 500.0)) == {("2026-01-05", 512.0, None, "high")}
    assert load("third", cash(200, range(21, 27), 501.0)) == {("2026-01-05", 512.0, "high", None)}  # six more such days: no longer unusual
    stored = spark.read.parquet(str(tmp_path / "findings"))
    assert stored.columns == ["company_id", "series", "ts", "value", "severity_after"]


def test_nothing_loaded(spark, tmp_path):
    assert anomaly_store.apply_load(spark, str(tmp_path), "empty", warehouse(spark)).collect() == []
