"""Runnable jobs: one function per query, each taking ``(spark, path)``.

``path`` is the folder holding the raw tables (``<name>.parquet``).  Each job
builds a fresh ``Warehouse`` over it and returns the lazy result DataFrame
with the query's default parameters; callers write or collect it.  Jobs with
parameters accept them as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwise.operators import (
    anomalies,
    anomaly_report,
    approx,
    cleaning,
    dashboards,
    forecast,
    forest,
    kpis,
    quality,
    questions,
    reconcile,
    references,
    reports,
    revenue_cube,
    views,
)
from tenantwise.plans import etl, refresh
from tenantwise.plans.warehouse import Warehouse
from tenantwise.session import scratch_dir
from tenantwise.sources import tenant_store
from tenantwise.streaming import daily_revenue, upload_ingest
from tenantwise.sources.readers import file_header, read_table
from tenantwise.sources.schemas import COMPANIES_SCHEMA, CONVERSATIONS_SCHEMA, QUESTIONS_SCHEMA, RAW_TABLES, USERS_SCHEMA


def _wh(spark: SparkSession, path: str) -> Warehouse:
    return Warehouse.load(spark, path)


def _stored(df: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write a result table, replacing an earlier one, and return what was written."""
    path = target or scratch_dir(df.sparkSession, name)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------------ cleaning
def clean_companies(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.clean_companies(read_table(spark, path, "companies", schema=COMPANIES_SCHEMA))


def clean_users(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.clean_users(read_table(spark, path, "users", schema=USERS_SCHEMA))


def clean_customers(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).customers


def clean_products(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).products


def clean_orders(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).orders


def clean_order_items(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).order_items


def clean_transactions(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).transactions


def clean_expenses(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).expenses


def clean_cash_balances(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).balances


def clean_campaigns(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).campaigns


def clean_marketing_performance(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).marketing


def clean_customer_metrics(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).metrics


def clean_services(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).services


def clean_service_bookings(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).bookings


def anonymise_customers(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.anonymise_customers(_wh(spark, path).raw("customers"))


# ---------------------------------------------------------------------- star
def dim_date(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).dim_date


def dim_customers(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).dim_customers


def dim_campaigns(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).dim_campaigns


def fact_sales(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).fact_sales


def fact_marketing(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).fact_marketing


def revenue_ledger(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).ledger


def fact_cash_flow_daily(spark: SparkSession, path: str) -> DataFrame:
    return _wh(spark, path).cash_flow_daily


def filter_period(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.filter_period(_wh(spark, path).ledger, period, as_of)


# --------------------------------------------------------------------- views
def v_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    return views.v_daily_revenue(_wh(spark, path))


def v_product_performance(spark: SparkSession, path: str) -> DataFrame:
    return views.v_product_performance(_wh(spark, path))


def v_customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    return views.v_customer_lifetime_value(_wh(spark, path))


def v_campaign_funnel(spark: SparkSession, path: str) -> DataFrame:
    return views.v_campaign_funnel(_wh(spark, path))


def v_cash_flow_summary(spark: SparkSession, path: str) -> DataFrame:
    return views.v_cash_flow_summary(_wh(spark, path))


def v_monthly_finance(spark: SparkSession, path: str) -> DataFrame:
    return views.v_monthly_finance(_wh(spark, path))


def v_daily_kpis(spark: SparkSession, path: str) -> DataFrame:
    return views.v_daily_kpis(_wh(spark, path))


def v_channel_performance(spark: SparkSession, path: str) -> DataFrame:
    return views.v_channel_performance(_wh(spark, path))


def v_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    return views.v_daily_sales(_wh(spark, path))


def v_customer_metrics(spark: SparkSession, path: str) -> DataFrame:
    return views.v_customer_metrics(_wh(spark, path))


def v_customer_profile(spark: SparkSession, path: str) -> DataFrame:
    return views.v_customer_profile(_wh(spark, path))


def v_marketing_roi(spark: SparkSession, path: str) -> DataFrame:
    return views.v_marketing_roi(_wh(spark, path))


# ---------------------------------------------------------------------- KPIs
def kpi_revenue(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_revenue(_wh(spark, path))


def kpi_gross_profit(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_gross_profit(_wh(spark, path))


def kpi_net_profit(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_net_profit(_wh(spark, path))


def kpi_cash_runway(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_cash_runway(_wh(spark, path))


def kpi_top_products(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_top_products(_wh(spark, path))


def kpi_marketing_roi(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_marketing_roi(_wh(spark, path))


def kpi_avg_order_value(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_avg_order_value(_wh(spark, path))


def kpi_revenue_by_segment(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_revenue_by_segment(_wh(spark, path))


def kpi_revenue_by_channel(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_revenue_by_channel(_wh(spark, path))


def kpi_revenue_by_city(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_revenue_by_city(_wh(spark, path))


def kpi_expense_breakdown(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_expense_breakdown(_wh(spark, path))


def kpi_top_customers(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_top_customers(_wh(spark, path))


def kpi_orders_by_city(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_orders_by_city(_wh(spark, path))


def kpi_worst_campaign(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_worst_campaign(_wh(spark, path))


def kpi_customer_retention_rate(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_customer_retention_rate(_wh(spark, path))


def kpi_churn_risk(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    return kpis.kpi_churn_risk(_wh(spark, path), as_of)


def kpi_service_revenue(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_service_revenue(_wh(spark, path))


def kpi_top_services(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_top_services(_wh(spark, path))


def kpi_service_booking_count(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_service_booking_count(_wh(spark, path))


def kpi_service_revenue_by_category(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_service_revenue_by_category(_wh(spark, path))


# ---------------------------------------------------------------- dashboards
def data_availability(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.data_availability(_wh(spark, path))


def cash_in_bank(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.cash_in_bank(_wh(spark, path))


def monthly_burn(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.monthly_burn(_wh(spark, path))


def finance_kpis(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.finance_kpis(_wh(spark, path), period, as_of)


def top_channel(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.top_channel(_wh(spark, path))


def revenue_trend(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    return dashboards.revenue_trend(_wh(spark, path), as_of)


def best_campaign(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.best_campaign(_wh(spark, path))


def segment_counts(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.segment_counts(_wh(spark, path))


def customer_activity(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.customer_activity(_wh(spark, path), period, as_of)


def overview(spark: SparkSession, path: str, as_of=None, target: str | None = None) -> DataFrame:
    """The overview of every tenant, written as a dashboard table."""
    return _stored(dashboards.overview(_wh(spark, path), None, as_of), "overview", target)


def overview_by_period(spark: SparkSession, path: str, period: str | None = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.overview(_wh(spark, path), period, as_of)


def monthly_profit_trend(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.monthly_profit_trend(_wh(spark, path), period, as_of)


def expense_breakdown(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.expense_breakdown(_wh(spark, path), period, as_of)


def cash_trend(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.cash_trend(_wh(spark, path), period, as_of)


def sales_kpis(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.sales_kpis(_wh(spark, path), period, as_of)


def channel_revenue(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.channel_revenue(_wh(spark, path), period, as_of)


def top_products(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.top_products(_wh(spark, path), period, as_of)


def top_services(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None,
                 with_category: bool = False) -> DataFrame:
    return dashboards.top_services(_wh(spark, path), period, as_of, with_category)


def monthly_revenue(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None,
                    source: str = "all") -> DataFrame:
    return dashboards.monthly_revenue(_wh(spark, path), period, as_of, source)


def campaign_performance(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.campaign_performance(_wh(spark, path))


def spend_trend(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.spend_trend(_wh(spark, path), period, as_of)


def marketing_kpis(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.marketing_kpis(_wh(spark, path), period, as_of)


def customer_kpis(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.customer_kpis(_wh(spark, path), period, as_of)


def segment_revenue(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.segment_revenue(_wh(spark, path))


def top_customers(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.top_customers(_wh(spark, path))


def churn_risk_list(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    return dashboards.churn_risk_list(_wh(spark, path), as_of)


def customer_growth(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.customer_growth(_wh(spark, path))


def service_kpis(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.service_kpis(_wh(spark, path), period, as_of)


def service_channel_revenue(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.service_channel_revenue(_wh(spark, path), period, as_of)


def service_category_revenue(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return dashboards.service_category_revenue(_wh(spark, path), period, as_of)


def global_revenue(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.global_revenue(_wh(spark, path))


def global_top_products(spark: SparkSession, path: str) -> DataFrame:
    return dashboards.global_top_products(_wh(spark, path))


# ------------------------------------------------------------------- reports
def order_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.order_revenue(_wh(spark, path))


def order_profit(spark: SparkSession, path: str) -> DataFrame:
    return reports.order_profit(_wh(spark, path))


def snapshot_runway(spark: SparkSession, path: str) -> DataFrame:
    return reports.snapshot_runway(_wh(spark, path))


def daily_order_trend(spark: SparkSession, path: str) -> DataFrame:
    return reports.daily_order_trend(_wh(spark, path))


def monthly_order_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_order_revenue(_wh(spark, path))


def monthly_cash_expenses(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_cash_expenses(_wh(spark, path))


def top_customers_by_metrics(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_customers_by_metrics(_wh(spark, path))


def best_selling_products(spark: SparkSession, path: str, form: str = "by_name") -> DataFrame:
    return reports.best_selling_products(_wh(spark, path), form)


def campaign_roi(spark: SparkSession, path: str) -> DataFrame:
    return reports.campaign_roi(_wh(spark, path))


def repeat_flag_retention(spark: SparkSession, path: str) -> DataFrame:
    return reports.repeat_flag_retention(_wh(spark, path))


def at_risk_customers(spark: SparkSession, path: str) -> DataFrame:
    return reports.at_risk_customers(_wh(spark, path))


def avg_order_age(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    return reports.avg_order_age(_wh(spark, path), as_of)



# ----------------------------------------------------------------- anomalies
def revenue_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return anomalies.revenue_anomalies(_wh(spark, path))


def expense_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return anomalies.expense_anomalies(_wh(spark, path))


def cashflow_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return anomalies.cashflow_anomalies(_wh(spark, path))


def marketing_quality_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return anomalies.marketing_quality_anomalies(_wh(spark, path))


def all_anomalies(spark: SparkSession, path: str, detectors=anomalies.DEFAULT_DETECTORS,
                  target: str | None = None) -> DataFrame:
    """Every tenant's ranked anomalies, written as one table."""
    wh = _wh(spark, path)
    found = forest.isolation_forest_anomalies(wh) if "forest" in detectors else None
    if found is not None:
        found = found.select("company_id", "record_id", "domain", "type", "severity", "date", "value",
                             "method", F.lit(None).cast("string").alias("unit"), "message")
    return _stored(anomalies.all_anomalies(wh, detectors, found), "anomalies", target)


def anomaly_summary(spark: SparkSession, path: str) -> DataFrame:
    wh = _wh(spark, path)
    return anomalies.anomaly_summary(wh, anomalies.found_anomalies(wh))


def report_anomalies(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Every tenant's anomalies with their drivers, explained and with advice, written as one table."""
    return _stored(anomaly_report.anomaly_report(_wh(spark, path)), "anomaly-report", target)


def anomaly_quick_action(spark: SparkSession, path: str) -> DataFrame:
    return anomalies.anomaly_quick_action(anomalies.all_anomalies(_wh(spark, path)))


def recommendations(spark: SparkSession, path: str) -> DataFrame:
    return anomalies.recommendations(anomalies.all_anomalies(_wh(spark, path)))


def explain_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return anomalies.explain_anomalies(anomalies.all_anomalies(_wh(spark, path)))


def revenue_insight(spark: SparkSession, path: str) -> DataFrame:
    wh = _wh(spark, path)
    return anomalies.revenue_insight(wh, anomalies.found_anomalies(wh))


# ----------------------------------------------------------------- forecasts
def forecast_revenue(spark: SparkSession, path: str, days_ahead: int = 30) -> DataFrame:
    return forecast.forecast_revenue(_wh(spark, path), days_ahead)


def forecast_cashflow(spark: SparkSession, path: str, days_ahead: int = 30) -> DataFrame:
    return forecast.forecast_cashflow(_wh(spark, path), days_ahead)


def forecast_expenses(spark: SparkSession, path: str, months_ahead: int = 3) -> DataFrame:
    return forecast.forecast_expenses(_wh(spark, path), months_ahead)


def forecast_summary(spark: SparkSession, path: str, days_ahead: int = 30) -> DataFrame:
    return forecast.forecast_summary(_wh(spark, path), days_ahead)


FIRST_OF_MONTHS = tuple(dt.date(2026, month, 1) for month in range(1, 7))


def forecast_backtest(spark: SparkSession, path: str, origins=FIRST_OF_MONTHS, days_ahead: int = 30) -> DataFrame:
    """How far revenue and cash-flow forecasts made at past dates were off."""
    return forecast.forecast_backtest(_wh(spark, path), origins, days_ahead)


def forecast_timeline(spark: SparkSession, path: str, days_ahead: int = 30) -> DataFrame:
    return forecast.forecast_timeline(_wh(spark, path), days_ahead)


def linear_fit(spark: SparkSession, path: str) -> DataFrame:
    return forecast.linear_fit(forecast.all_series(_wh(spark, path)))


# ---------------------------------------------------------- loading, uploads
def _raw_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.raw(name) for name in RAW_TABLES}


def profile_tables(spark: SparkSession, path: str) -> DataFrame:
    return quality.profile_tables(_raw_tables(_wh(spark, path)))


def route_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Each stored table stands for one uploaded file, routed by the header that it really has."""
    return quality.route_uploads(spark, {f"{name}.csv": file_header(spark, path, name) for name in RAW_TABLES})


def check_references(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Count broken foreign keys, and write the orphaned rows of each key to a folder of their own."""
    tables = {**_raw_tables(_wh(spark, path)), "companies": read_table(spark, path, "companies", schema=COMPANIES_SCHEMA),
              "users": read_table(spark, path, "users", schema=USERS_SCHEMA)}
    references.write_orphans(tables, target or scratch_dir(spark, "orphans"))
    return references.check_references(tables)


# The jobs below change stored tables.  They work on a copy of the raw ones in a
# job folder, ``target``, so that the folder they read stays as it is.
def ingest_upload(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Take each tenant's expense rows as one finance upload: replace its stored rows, log a job, return the counts."""
    rows = _wh(spark, path).raw("expenses")
    target = target or scratch_dir(spark, "upload")
    etl.ingest_and_store(rows, f"{target}/fact_expenses", f"{target}/upload_jobs")
    return etl.ingest_uploads(rows, "finance")


def upload_history(spark: SparkSession, path: str, limit: int = 20) -> DataFrame:
    """The latest upload jobs of every tenant, newest first."""
    return tenant_store.latest_uploads(spark.read.parquet(f"{path}/upload_jobs.parquet"), limit)


def replace_tenant_rows(spark: SparkSession, path: str, tenant: int = 1, target: str | None = None) -> DataFrame:
    """Replace a tenant's partition of the stored expenses by a batch made of its cash movements."""
    wh = _wh(spark, path)
    expenses = wh.raw("expenses")
    table = f"{target or scratch_dir(spark, 'replace')}/expenses"
    expenses.write.partitionBy("company_id").parquet(table)
    tenant_store.write_tenant_partition(tenant_store.expense_batch_from_cash(wh.raw("cash_transactions"), tenant), table, tenant)
    return spark.read.schema(expenses.schema).parquet(table).select(*expenses.columns)


def purge_tenant(spark: SparkSession, path: str, tenant: int = 1, target: str | None = None) -> DataFrame:
    """Write all tables without a tenant's rows, and report the counts."""
    tables = _raw_tables(_wh(spark, path))
    tenant_store.purge_tenant_tables(tables, tenant, target or scratch_dir(spark, "purge"))
    return tenant_store.purge_report(tables, tenant)


def append_with_keys(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Append the expenses to the stored cash movements, and return the new rows."""
    wh = _wh(spark, path)
    cash = wh.raw("cash_transactions")
    target = target or scratch_dir(spark, "append")
    cash.write.parquet(f"{target}/cash_transactions")
    new = _stored(tenant_store.expenses_as_cash(wh.raw("expenses"), cash), "new-cash", f"{target}/new")
    tenant_store.append_rows(new, f"{target}/cash_transactions")
    return new


TENANT_SQL_EXAMPLE = ("SELECT channel, SUM(line_total) AS revenue, COUNT(*) AS lines "
                      "FROM fact_sales WHERE status = :status GROUP BY channel")


def tenant_sql(spark: SparkSession, path: str, sql: str = TENANT_SQL_EXAMPLE, tenant: int = 1,
               params=None) -> DataFrame:
    return etl.tenant_sql(_wh(spark, path), sql, tenant, params if params is not None else {"status": "completed"})


def run_etl(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    return etl.run_etl(spark, path, target)


def refresh_dashboards(spark: SparkSession, path: str, target: str | None = None, as_of=None) -> DataFrame:
    """Load the warehouse into ``target`` and build every dashboard for every period from it."""
    target = target or scratch_dir(spark, "warehouse")
    etl.run_etl(spark, path, target)
    return refresh.refresh_dashboards(etl.read_warehouse(spark, target), target, as_of)


def reconcile_cash(spark: SparkSession, path: str) -> DataFrame:
    return reconcile.reconcile_cash(_wh(spark, path))


def store_revenue_cube(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Product revenue by every combination of month, channel, segment and city, written as one table."""
    return _stored(revenue_cube.revenue_cube(_wh(spark, path)), "revenue-cube", target)


# ------------------------------------------------------ questions and alerts
def classify_questions(spark: SparkSession, path: str) -> DataFrame:
    return questions.classify_questions(read_table(spark, path, "conversations", schema=CONVERSATIONS_SCHEMA))


def suggest_actions(spark: SparkSession, path: str) -> DataFrame:
    return questions.suggest_actions(read_table(spark, path, "conversations", schema=CONVERSATIONS_SCHEMA))


def answer_questions(spark: SparkSession, path: str) -> DataFrame:
    return questions.answer_questions(_wh(spark, path), read_table(spark, path, "questions", schema=QUESTIONS_SCHEMA))


def format_money(spark: SparkSession, path: str) -> DataFrame:
    """Each tenant's revenue as text in its currency."""
    companies = read_table(spark, path, "companies", schema=COMPANIES_SCHEMA)
    return questions.format_money(kpis.kpi_revenue(_wh(spark, path)), "revenue", companies)


def summarise_results(spark: SparkSession, path: str) -> DataFrame:
    """Each tenant's top products by revenue, summarised as one short text."""
    wh = _wh(spark, path)
    return questions.summarise_results(wh, kpis.kpi_top_products(wh), "products", "revenue", "product_name", "rank")


def kpi_alerts(spark: SparkSession, path: str, period: str = "last_3_months", as_of=None) -> DataFrame:
    return questions.kpi_alerts(_wh(spark, path), period, as_of)


# ----------------------------------------------------------- large tenants
def approx_active_customers(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_active_customers(_wh(spark, path))


def approx_clv_tiers(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_clv_tiers(_wh(spark, path))


# ----------------------------------------------------------------- streaming
def _arriving(path: str, name: str) -> str:
    """Stream source for a table's file: a pattern, since streams read folders or patterns."""
    return f"{path.rstrip('/')}/{name}.parque[t]"


def stream_upload_ingest(spark: SparkSession, path: str, state_dir: str | None = None) -> DataFrame:
    return upload_ingest.run_upload_ingest(spark, _arriving(path, "expenses"),
                                           state_dir or scratch_dir(spark, "upload-ingest"))


def stream_daily_revenue(spark: SparkSession, path: str, state_dir: str | None = None) -> DataFrame:
    orders = read_table(spark, path, "shop_orders")
    return daily_revenue.run_daily_revenue(spark, _arriving(path, "order_items"), orders,
                                           state_dir or scratch_dir(spark, "daily-revenue"))


# -------------------------------------------------------------------- forest
def isolation_forest_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return forest.isolation_forest_anomalies(_wh(spark, path))


def anomaly_attribution(spark: SparkSession, path: str) -> DataFrame:
    return forest.anomaly_attribution(_wh(spark, path))
