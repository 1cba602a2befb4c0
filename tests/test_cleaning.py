import datetime as dt
from decimal import Decimal

from conftest import raw, warehouse
from pyspark.sql import functions as F

from tenantwise.functions.dates import first_included_day, parse_date, parse_timestamp
from tenantwise.functions.text import title_case
from tenantwise.operators import cleaning


def test_dates_parse_strictly(spark):
    texts = ["2025-01-05", "2025-01-05 13:04:05", "2026-02-30", "2025-13-45", "00/00/0000", "", " 2025-01-05",
             "N/A", "unknown", None, "2025-01-05 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(parse_timestamp("s").alias("ts"), parse_date("s").alias("d")).collect()
    assert got[0].ts == dt.datetime(2025, 1, 5) and got[0].d == dt.date(2025, 1, 5)
    assert got[1].ts == dt.datetime(2025, 1, 5, 13, 4, 5) and got[1].d == dt.date(2025, 1, 5)
    assert all(r.ts is None and r.d is None for r in got[2:])


def test_years_out_of_range_are_null_and_end_no_job(spark):
    texts = ["+99999999999-01-01", "+300000-01-01 00:00:00", "+12026-01-05", "-0044-03-15", "2026-01-05 10:20:3Z", "2026-01-05\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, s string")
    got = df.orderBy("i").select(parse_timestamp("s").cast("string").alias("ts"), parse_date("s").cast("string").alias("d")).collect()
    assert [r.ts for r in got] == [None, None, "+12026-01-05 00:00:00", "-0044-03-15 00:00:00", None, None]
    assert [r.d for r in got] == [None, None, "+12026-01-05", "-0044-03-15", None, None]


def test_period_boundary_day():
    # as_of 2024-01-10 12:00 minus 7 days is 2024-01-03 12:00: the 3rd is out, the 4th in
    assert first_included_day("last_7_days", "2024-01-10 12:00:00") == dt.date(2024, 1, 4)
    assert first_included_day("last_7_days", "2024-01-10 00:00:00") == dt.date(2024, 1, 3)
    assert first_included_day("no_such_period", "2026-07-01") == dt.date(2026, 4, 1)
    assert first_included_day("last_3_months", "2026-05-31") == dt.date(2026, 2, 28)


def test_title_case(spark):
    cases = {"SME": "Sme", "sme": "Sme", " SME": " Sme", "CORPORATE": "Corporate", "sme-ab_cd 1st": "Sme-Ab_Cd 1St",
             "ünki élan": "Ünki Élan"}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.t for r in df.select("s", title_case("s").alias("t")).collect()}
    assert got[None] is None
    assert all(got[k] == v for k, v in cases.items())


def test_order_items_flags_and_recomputes(spark):
    items = raw(spark, "order_items", [(1, 10, 5, -2, 5.0, 3.0, 9.0), (2, 10, 5, 1, None, 3.0, 4.0),
                                       (3, 10, 5, 3, 2.0, 1.0, 6.0)])
    rows = {r.order_item_id: r for r in cleaning.clean_order_items(items).collect()}
    assert rows[1].quantity == 2 and rows[1].line_total == Decimal("10.00") and rows[1].line_total_mismatch
    assert rows[2].line_total is None and rows[2].line_total_mismatch is False
    assert rows[3].line_total_mismatch is False


def test_transactions_sign_only_income_positive(spark):
    tx = raw(spark, "cash_transactions", [
        (1, 1, "2025-01-01", "income", None, -5.0, None, None, None),
        (2, 1, "2025-01-01", "expense", None, 5.0, None, None, None),
        (3, 1, "2025-01-01", "inflow", None, 5.0, None, None, None),
        (4, 1, "bad", None, None, 5.0, None, None, None)])
    got = [r.signed_amount for r in cleaning.clean_transactions(tx).orderBy("transaction_id").collect()]
    assert got == [Decimal("5.00"), Decimal("-5.00"), Decimal("-5.00"), Decimal("-5.00")]


def test_orders_status_and_amounts(spark):
    orders = raw(spark, "shop_orders", [(1, 1, 1, "2025-02-01", 10.0, None, "web", "completed"),
                                        (2, 1, 1, "junk", None, 2.0, "web", "Completed"),
                                        (3, 1, 1, None, 5.0, 1.0, "web", None)])
    got = {r.order_id: r for r in cleaning.clean_orders(orders).collect()}
    assert got[1].status == "completed" and got[1].net_amount == Decimal("10.00")
    assert got[2].status == "pending" and got[2].order_date is None and got[2].net_amount == Decimal("-2.00")
    assert got[3].status == "pending"


def test_anonymise_customers(spark):
    # contact details below are made up for the test
    cust = raw(spark, "customers", [
        (1, 1, "A", "mara.quill@example.test", "+1-604-555-0199", "SME", "X", "Y", "2025-01-01"),
        (2, 1, "B", None, "604-555-0199", None, "X", "Y", None),
        (3, 1, "C", "no-at-sign", "555-0100", None, "X", "Y", None),
        (4, 1, "D", "customer1@example.com", None, None, "X", "Y", None)])
    got = {r.customer_id: r for r in cleaning.anonymise_customers(cust).collect()}
    assert got[1].email == "50f752e92c86@anon.local" and got[1].phone == "+1-604-****"
    assert got[2].email == "unknown@anon.local" and got[2].phone == "+6-045-****"
    assert got[3].email.endswith("@anon.local") and got[3].phone == "***-***-****"
    assert got[4].email == "dea26157fa35@anon.local" and got[4].phone == "***-***-****"


def test_metrics_clip_keeps_null(spark):
    m = raw(spark, "customer_metrics", [(1, 1, 1, 1.0, "x", 1.0, 1, -0.3), (2, 2, 1, 1.0, None, 1.0, 1, 1.4),
                                        (3, 3, 1, 1.0, None, 1.0, 1, None)])
    got = [r.churn_risk_score for r in cleaning.clean_customer_metrics(m).orderBy("metric_id").collect()]
    assert got == [0.0, 1.0, None]


def test_cleaning_keeps_every_row(spark, data_dir):
    wh_odd = warehouse(spark)
    assert wh_odd.orders.count() == 0
    from tenantwise.plans.warehouse import Warehouse
    wh = Warehouse.load(spark, f"{data_dir}/sf0.001")
    for name, cleaned in [("order_items", wh.order_items), ("expenses", wh.expenses), ("customers", wh.customers),
                          ("service_bookings", wh.bookings), ("cash_transactions", wh.transactions)]:
        assert cleaned.count() == wh.raw(name).count()
    assert wh.expenses.filter(F.col("amount") < 0).count() == 0
