"""tenantwise: multi-tenant business analytics as Spark DataFrame jobs.

Raw uploads of many small companies (sales, service bookings, marketing,
cash and expenses) are validated, cleaned, pseudonymised and modelled as a
star schema; KPIs, dashboards, reports, anomalies, forecasts, alerts and
answers to routed questions are then computed for every tenant in one job,
with ``company_id`` as a grouping, join and window key.
"""

__version__ = "0.1.0"
