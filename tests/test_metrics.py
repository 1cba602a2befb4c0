import datetime as dt
import random
from decimal import Decimal

import pytest
from conftest import raw, warehouse
from pyspark.sql import Window
from pyspark.sql import functions as F

from tenantwise.functions.ranking import sequence_numbers
from tenantwise.operators import anomalies, dashboards, forecast, kpis, questions, star, views


def _tx(i, tenant, date, typ, amount):
    return (i, tenant, date, typ, None, amount, None, None, None)


def test_cash_in_bank_falls_back_on_zero_balance(spark):
    wh = warehouse(spark,
                   cash_balances=[(1, 1, "2025-01-01", 5.0, 50.0), (2, 1, "2025-02-01", 50.0, 0.0),
                                  (3, 2, "2025-02-01", 1.0, 80.0), (4, 2, None, 1.0, 99.0)],
                   cash_transactions=[_tx(1, 1, "2025-01-01", "income", 100.0), _tx(2, 1, "2025-01-02", "expense", 30.0),
                                      _tx(3, 3, "2025-01-02", "expense", 30.0)])
    got = {r.company_id: r.cash_in_bank for r in dashboards.cash_in_bank(wh).collect()}
    assert got == {1: Decimal("70.00"), 2: Decimal("80.00"), 3: Decimal("-30.00")}


def test_monthly_burn_uses_latest_three_months_with_rows(spark):
    exp = [(1, 1, "2025-01-10", "Rent", None, 100.0, 0), (2, 1, "2025-02-10", "Rent", None, 200.0, 0),
           (3, 1, "2025-04-10", "Rent", None, 300.0, 0), (4, 1, "2025-07-10", "Rent", None, 400.0, 0),
           (5, 1, "junk", "Rent", None, 9999.0, 0)]
    wh = warehouse(spark, expenses=exp)
    assert dashboards.monthly_burn(wh).collect()[0].monthly_burn == pytest.approx(300.0)


def test_cash_trend_shares_balance_at_equal_timestamps(spark):
    wh = warehouse(spark, cash_transactions=[
        _tx(1, 1, "2026-06-01 10:00:00", "income", 10.0), _tx(2, 1, "2026-06-01 10:00:00", "expense", 3.0),
        _tx(3, 1, "2026-06-02", "income", 5.0), _tx(4, 1, None, "income", 7.0)])
    got = [r.closing_balance for r in dashboards.cash_trend(wh).orderBy("rank").collect()]
    assert got == [Decimal("7.00"), Decimal("7.00"), Decimal("12.00")]


def test_cash_trend_ties_beyond_the_limit_count(spark):
    # the 2nd kept movement shares its timestamp with a 3rd that falls outside k=2
    wh = warehouse(spark, cash_transactions=[
        _tx(1, 1, "2026-06-01", "income", 1.0), _tx(2, 1, "2026-06-02", "income", 10.0),
        _tx(3, 1, "2026-06-02", "income", 100.0)])
    got = [r.closing_balance for r in dashboards.cash_trend(wh, k=2).orderBy("rank").collect()]
    assert got == [Decimal("1.00"), Decimal("111.00")]


def _sales(spark, lines, orders):
    return dict(order_items=lines, shop_orders=orders)


def test_net_profit_and_retention(spark):
    orders = [(1, 1, 7, "2026-06-01", 0.0, 0.0, "web", "completed"), (2, 2, 8, "2026-06-01", 0.0, 0.0, "web", "returned")]
    lines = [(1, 1, 1, 2, 50.0, 20.0, 100.0), (2, 1, 1, 1, 0.0, 0.0, 0.0), (3, 2, 1, 1, 10.0, 1.0, 10.0)]
    wh = warehouse(spark, expenses=[(1, 1, "2026-01-01", "Rent", None, -10.0, None)], **_sales(spark, lines, orders))
    net = {r.company_id: r.net_profit for r in kpis.kpi_net_profit(wh).collect()}
    assert net[1] == Decimal("50.00") and net[2] == Decimal("0.00")
    rate = {r.company_id: r.customer_retention_rate for r in kpis.kpi_customer_retention_rate(wh).collect()}
    assert rate == {1: 100.0, 2: None}
    sk = {r.company_id: r for r in dashboards.sales_kpis(wh, "all_time").collect()}
    assert sk[2].return_rate == 0.0 and sk[2].returned_orders == 1


def test_revenue_laws_hold_on_sample(spark, data_dir):
    from tenantwise.plans.warehouse import Warehouse
    wh = Warehouse.load(spark, f"{data_dir}/sf0.001")
    rev = {r.company_id: r.revenue for r in kpis.kpi_revenue(wh).collect()}
    by_ch = kpis.kpi_revenue_by_channel(wh).groupBy("company_id").agg(F.sum("total_revenue").alias("s"))
    serv = {r.company_id: r.service_revenue for r in kpis.kpi_service_revenue(wh).collect()}
    for r in by_ch.collect():
        assert rev[r.company_id] == r.s + serv[r.company_id]
    ch = dashboards.channel_revenue(wh, "last_6_months").groupBy("company_id").agg(F.sum("revenue").alias("s"))
    tot = {r.company_id: r.total_revenue for r in dashboards.sales_kpis(wh, "last_6_months").collect()}
    for r in ch.collect():
        assert tot[r.company_id] == r.s


def test_segment_tiers(spark):
    df = spark.createDataFrame([(0.0,), (500.0,), (500.01,), (2000.0,), (2001.0,), (None,)], "r double")
    got = [r.t for r in df.select(star.segment_tier("r").alias("t")).collect()]
    assert got == [None, "Bronze", "Silver", "Gold", "Platinum", None]


def test_clv_quartile_tiers(spark):
    customers = [(i, 1, f"c{i}", None, None, "Retail", None, None, None) for i in range(1, 7)]
    metrics = [(i, i, 1, float(v), None, 1.0, 1, 0.1) for i, v in zip(range(1, 7), [1, 2, 4, 8, 16, 32])]
    wh = warehouse(spark, customers=customers, customer_metrics=metrics)
    got = [r.clv_tier for r in views.v_customer_lifetime_value(wh).orderBy("customer_id").collect()]
    assert got == ["Low", "Low", "Medium", "High", "VIP", "VIP"]


def test_dim_date_calendar(spark):
    wh = warehouse(spark, shop_orders=[(1, 1, 1, "2020-12-30 10:00:00", 1.0, 0.0, "w", "completed")],
                   cash_transactions=[_tx(1, 1, "2021-01-02", "income", 1.0)],
                   marketing_performance=[(1, 1, "junk", 1, 1, 1, 1, 1.0, 1.0)])
    rows = {r.date: r for r in wh.dim_date.collect()}
    assert len(rows) == 4
    d = rows[dt.date(2021, 1, 1)]
    assert (d.week, d.day_of_week, d.is_weekend, d.month_name, d.day_name, d.date_id) == \
        (53, 4, 0, "January", "Friday", 20210101)


def _zscore(spark, values):
    pts = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(values)], "company_id long, i long, y double")
    return anomalies.zscore_scan(pts, ["company_id"], "y", "daily_revenue").collect()


def test_zscore_examples(spark):
    got = _zscore(spark, [10] * 6 + [80])
    assert len(got) == 1 and got[0].severity == "medium" and got[0].type == "daily_revenue_spike"
    assert (got[0].expected, got[0].z_score, got[0].deviation_pct) == (20.0, 2.45, 300.0)
    got = _zscore(spark, [10] * 16 + [180])
    assert len(got) == 1 and got[0].severity == "high" and (got[0].z_score, got[0].deviation_pct) == (4.0, 800.0)
    assert _zscore(spark, [10] * 5 + [80]) == []
    assert _zscore(spark, [10] * 9) == []


def test_recommendations_fire_several_rules(spark):
    a = spark.createDataFrame([(1, 1, "marketing_expense_drop", None)],
                              "company_id long, rank int, type string, record_id long")
    got = [(r.rule, r.confidence) for r in anomalies.recommendations(a).orderBy("rank").collect()]
    assert got == [("expense_spike", 0.79), ("marketing_anomaly", 0.75)]


def test_linear_forecast_example(spark):
    pts = spark.createDataFrame([(1, "expenses", dt.date(2025, m, 1), v) for m, v in [(1, 100.0), (2, 200.0), (3, 600.0)]],
                                "company_id long, series string, date date, y double")
    rows, fit, _ = forecast.forecast_points(pts, months_ahead=3)
    f = fit.collect()[0]
    assert (round(f.slope, 6), round(f.intercept, 6), round(f.r2_raw, 3), round(f.rmse_raw, 2), round(f.mae_raw, 2),
            round(f.mape_raw, 2)) == (250.0, 50.0, 0.893, 70.71, 66.67, 36.11)
    fut = rows.filter("kind = 'forecast'").orderBy("date").collect()
    assert [r.value for r in fut] == [800.0, 1050.0, 1300.0]
    assert [r.date for r in fut] == [dt.date(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 6, 1)]
    assert all(round(r.upper - r.value, 2) == 138.59 for r in fut)


def test_forecast_floors_value_and_lower_only(spark):
    pts = spark.createDataFrame([(1, "expenses", dt.date(2025, m, 1), v) for m, v in [(1, 300.0), (2, 200.0), (3, 100.0)]],
                                "company_id long, series string, date date, y double")
    rows, _, _ = forecast.forecast_points(pts, months_ahead=2)
    fut = rows.filter("kind = 'forecast'").orderBy("date").collect()
    assert [(r.value, r.lower, r.upper) for r in fut] == [(0.0, 0.0, 0.0), (0.0, 0.0, -100.0)]


def test_forecast_summary_marks_short_series(spark):
    wh = warehouse(spark, expenses=[(1, 1, "2025-01-10", "Rent", None, 100.0, 0)])
    rows = {r.series: r for r in forecast.forecast_summary(wh).collect()}
    assert set(rows) == {"revenue", "cashflow", "expenses"}
    assert rows["expenses"].error and rows["expenses"].slope is None


def test_question_routing(spark):
    texts = ["What is my net profit?", "Which products sell best?", "Which campaigns are wasting money?",
             "When do we run out of cash?", "Who are my best customers?",
             "Which channel drives the most revenue?", "risk assessment", "orders by city",
             "top products by revenue", "hello", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.i for r in df.select(questions.classify(F.col("t")).alias("i")).collect()]
    assert got == ["net_profit", "top_products", "worst_campaign", "cash_runway", "top_customers",
                   "revenue_by_channel", None, "orders_by_city", "top_products", None, None]


def test_questions_as_users_type_them(spark):
    # made up for the test, in the manner of typed questions
    asked = {
        "DO CORPORATE CLIENTS SPEND MORE THAN RETAIL ONES?": "revenue_by_segment", "Should we stop Keyword Core?": "worst_campaign",
        "Which campaign brought the most leads?": "marketing_roi", "Where does our money go?": "expense_breakdown",
        "Why were costs so high?": "expense_breakdown", "Why did revenue fall?": "revenue_insight", "Anything unusual?": "anomalies",
        "What is our runway if rent goes up?": "cash_runway", "Which customers might leave us?": "churn_risk",
        "How much came from services?": "service_revenue", "Most popular service?": "top_services",
        "How large is the average order value?": "avg_order_value", "gross profit please": "gross_profit",
        "Quel est notre bénéfice ?": "net_profit", "Wie hoch ist der Umsatz?": "revenue", "今月の売上は？": "revenue",
        "show revenue_by_city": "revenue_by_city", "Is there capacity left?": None, "Can you change my password?": None, "": None,
    }
    df = spark.createDataFrame([(t,) for t in asked], "t string")
    got = {r.t: r.i for r in df.select("t", questions.classify(F.col("t")).alias("i")).collect()}
    assert got == asked


def test_sequence_numbers_match_a_window(spark):
    rnd = random.Random(7)
    # one key holds most rows, and values repeat, to exercise ranges that split a key
    rows = [(0 if rnd.random() < 0.6 else rnd.randint(1, 5), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long, id long")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = sequence_numbers(df, order, ["k"], num_partitions=7).select("id", "seq")
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy(*order))).select("id", "seq")
    assert sorted(got.collect()) == sorted(want.collect())
    whole = sequence_numbers(df, [F.col("id").asc()], (), num_partitions=5).select("id", "seq").collect()
    assert all(r.seq == r.id + 1 for r in whole)


def test_adding_a_tenant_changes_no_other_tenant(spark):
    orders = [(1, 1, 1, "2026-06-01", 1.0, 0.0, "web", "completed")]
    lines = [(1, 1, 1, 2, 5.0, 1.0, 10.0)]
    base = warehouse(spark, order_items=lines, shop_orders=orders)
    more = warehouse(spark, order_items=lines + [(2, 2, 1, 3, 5.0, 1.0, 15.0)],
                     shop_orders=orders + [(2, 2, 2, "2026-06-01", 1.0, 0.0, "web", "completed")])
    a = dashboards.channel_revenue(base, "all_time").collect()
    b = dashboards.channel_revenue(more, "all_time").filter("company_id = 1").collect()
    assert a == b


def test_raw_helper_keeps_schema(spark):
    assert raw(spark, "expenses", []).columns[0] == "expense_id"


def test_exact_percentiles_match_spark_percentile(spark):
    from tenantwise.functions.ranking import exact_percentiles
    rnd = random.Random(11)
    rows = [(0 if rnd.random() < 0.5 else rnd.randint(1, 4), float(rnd.randint(0, 40))) for _ in range(2000)]
    rows += [(9, 5.0)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: [round(x, 9) for x in r.q] for r in exact_percentiles(df, "k", "v", (0.25, 0.5, 0.75)).collect()}
    want = {r.k: [round(x, 9) for x in r.q] for r in
            df.groupBy("k").agg(F.percentile("v", [0.25, 0.5, 0.75]).alias("q")).collect()}
    assert got == want


def test_sequence_numbers_hold_without_shuffle_reuse(spark):
    """Extra columns and disabled reuse make Spark run the shuffle more than once."""
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(1_000_000).select((F.col("id") % 3).alias("k"), F.xxhash64("id").alias("v"), F.hash("id").alias("extra"))
        got = sequence_numbers(df, [F.col("v").asc()], ["k"], num_partitions=16).groupBy("k").agg(
            F.count("*").alias("n"), F.count_distinct("seq").alias("distinct"), F.min("seq").alias("low"), F.max("seq").alias("high")).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert len(got) == 3 and all(r.low == 1 and r.n == r.distinct == r.high for r in got)


def test_constant_series_fit_exactly(spark):
    pts = spark.createDataFrame([(1, "revenue", dt.date(2026, 1, 1) + dt.timedelta(days=i), 0.3) for i in range(20)],
                                "company_id long, series string, date date, y double")
    row = forecast.fit_lines(forecast.kept_points(pts)[0]).first()
    assert (row.slope, row.intercept, row.r2_raw, row.resid_sd) == (0.0, 0.3, 1.0, 0.0)


def test_period_reaches_the_scans(spark, data_dir):
    from tenantwise.plans.warehouse import Warehouse

    wh = Warehouse.load(spark, f"{data_dir}/sf0.001")
    for df, column in ((dashboards.channel_revenue(wh, "last_30_days"), "order_date"), (dashboards.channel_revenue(wh, "last_30_days"), "booking_date"),
                       (dashboards.expense_breakdown(wh, "last_30_days"), "date"), (dashboards.cash_trend(wh, "last_30_days"), "date")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert f"GreaterThanOrEqual({column}," in plan
