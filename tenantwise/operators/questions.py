"""Question routing, answers, narratives, alerts and money formatting.

A table of questions is routed to KPI intents by the wordings that it holds,
in a fixed order (a JVM expression, no shuffle).  Each KPI is then computed
once for every tenant, summarised into one text per tenant, and joined to
the questions on ``(company_id, intent)``, however many questions ask.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantwise.functions.ranking import top_k
from tenantwise.functions.text import contains_any, first_match
from tenantwise.operators import anomalies, dashboards, kpis
from tenantwise.plans.warehouse import Warehouse

# Routes in the order in which they are tried.  A question takes the first one of
# which it holds a wording from every group; wordings are lower-case parts of text,
# and a space in front asks for the start of a word.  They follow how users ask,
# in the languages that they write, and what each KPI tells them.
ROUTES = (
    ("anomalies", ("anomal", "unusual")),
    ("revenue_insight", ("revenue", " sales"), (" why", "explain")),
    ("cash_runway", ("runway", "cash last", "out of cash")),
    ("worst_campaign", ("campaign", " ads "), ("worst", "wast", " stop", " losing")),
    ("worst_campaign", ("should we stop", "losing money")),
    ("marketing_roi", ("campaign", " roi ", " roi?", "marketing")),
    ("expense_breakdown", ("expense", " costs", "money go")),
    ("churn_risk", ("churn", "leave us")),
    ("customer_retention_rate", ("retention",)),
    ("revenue_by_segment", ("segment", "corporate", " retail")),
    ("revenue_by_channel", ("channel",)),
    ("avg_order_value", ("average order", "order value")),
    ("top_services", (" service",), ("popular", " best", " top ")),
    ("service_revenue", (" service",)),
    ("top_products", ("product",)),
    ("top_customers", ("customer", "client"), (" best", " top ", "biggest")),
    ("orders_by_city", (" orders",), (" city", " cities")),
    ("revenue_by_city", (" city", " cities")),
    ("gross_profit", ("gross",)),
    ("net_profit", ("profit", "bénéfice", "gewinn")),
    ("revenue", ("revenue", " sales", "we earn", "umsatz", "売上")),
)

# Advice topics for suggested actions, first group with a match wins.
ACTION_TOPICS = (
    ("marketing", ("campaign", "roi", "marketing", "wasting")),
    ("churn", ("churn", "at risk", "losing customer")),
    ("revenue", ("revenue", "profit", "drop", "decline")),
    ("expense", ("expense", "cost", "spend", "burn")),
    ("cash", ("cash", "runway")),
    ("customer", ("customer", "best", "top", "segment")),
    ("product", ("product", "sell")),
)
ACTION_TEXT = {
    "marketing": "Move budget toward the campaigns with the best return and review targeting on the rest.",
    "churn": "Contact the highest-risk customers with a retention offer this week.",
    "revenue": "Compare this period with the last by channel and product to find what changed.",
    "expense": "Review the largest expense categories and renegotiate recurring costs.",
    "cash": "Plan cash for the next three months and delay non-essential spending if runway is short.",
    "customer": "Reward the top customers and look for similar prospects in the same segment.",
    "product": "Keep the best sellers in stock and promote them alongside slower products.",
    "generic": "Review the dashboard for this area and set a target to track next month.",
}
PAUSE_TEXT = "Consider pausing the campaign with the worst return and reallocating its budget."

CONFIDENCE_KPI = 0.85
CONFIDENCE_ANOMALIES = 0.95
CONFIDENCE_FAILED = 0.0

# Alert rules: thresholds on the dashboard figures.
RUNWAY_CRITICAL_MONTHS = 3.0
MARGIN_LOW_PCT = 15.0
REPEAT_RATE_LOW_PCT = 30.0
CHURN_HIGH = 0.7
CHURN_CRITICAL = 0.9
CAMPAIGN_ROI_MIN = 0.0

# Currency symbols as the Unicode Common Locale Data Repository gives them for
# English; every other code prints as the code and a space.
CURRENCY_SYMBOLS = {
    "AUD": "A$", "BRL": "R$", "CAD": "CA$", "CNY": "CN¥", "EUR": "€", "GBP": "£", "HKD": "HK$", "ILS": "₪", "INR": "₹",
    "JPY": "¥", "KRW": "₩", "MXN": "MX$", "NZD": "NZ$", "PHP": "₱", "TWD": "NT$", "USD": "$", "VND": "₫",
}
DEFAULT_CURRENCY = "CAD"


# ------------------------------------------------------------------ routing
def classify(text: Column) -> Column:
    """Intent of a question: the first route that it fits, or whose own name it holds, else NULL."""
    asked = F.concat(F.lit(" "), F.lower(text))
    intent = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, *groups in ROUTES:
        fits = reduce(Column.__and__, [contains_any(asked, wordings) for wordings in groups])
        intent = intent.when(fits | asked.contains(name), F.lit(name))
    return intent


def user_turns(conversations: DataFrame) -> DataFrame:
    return conversations.filter(F.col("role") == "user")


def classify_questions(conversations: DataFrame) -> DataFrame:
    """Route every user turn to an intent (NULL when nothing matches)."""
    return user_turns(conversations).select("conv_id", "turn", "text", classify(F.col("text")).alias("intent"))


def suggest_actions(conversations: DataFrame) -> DataFrame:
    """Advice topic and action per user turn; only the worst-campaign intent advises pausing."""
    turns = user_turns(conversations)
    topic = F.coalesce(first_match(F.lower(F.col("text")), ACTION_TOPICS), F.lit("generic"))
    intent = classify(F.col("text"))
    action = F.lit(ACTION_TEXT["generic"])
    for key, text in ACTION_TEXT.items():
        action = F.when(topic == key, F.lit(text)).otherwise(action)
    action = F.when((topic == "marketing") & (F.coalesce(intent, F.lit("")) == "worst_campaign"),
                    F.lit(PAUSE_TEXT)).otherwise(action)
    return turns.select("conv_id", "turn", topic.alias("topic"), action.alias("action"))


# -------------------------------------------------------------- summarising
def _fmt(c: Column) -> Column:
    """Number as text with two decimals and thousands separators (rounded half up first)."""
    return F.format_number(F.round(c.cast("double"), 2), 2)


def summarise_results(wh: Warehouse, result: DataFrame, label: str, value_col: str,
                      key_col: str | None = None, rank_col: str | None = "rank", bullets: int = 5) -> DataFrame:
    """One text per tenant summarising a KPI result.

    No rows: a no-data sentence.  A single value without a key: label and
    value.  Otherwise a lead naming the top row's key and value, then up to
    ``bullets`` ranked lines.
    """
    order = [F.col(rank_col).asc()] if rank_col else [F.col(value_col).desc_nulls_last()]
    if key_col:
        order.append(F.col(key_col).asc_nulls_last())
    ranked = top_k(result, ["company_id"], order, bullets, rank_col="_pos")
    key = F.coalesce(F.col(key_col).cast("string"), F.lit("(none)")) if key_col else F.lit(label)
    line = F.concat(F.lit("• "), key, F.lit(": "), F.coalesce(_fmt(F.col(value_col)), F.lit("n/a")))
    lines = ranked.groupBy("company_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_pos"), line.alias("line"), key.alias("key"),
                                             F.col(value_col).cast("double").alias("v")))).alias("rows"))
    counts = result.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
    j = wh.tenants.join(lines, "company_id", "left").join(counts, "company_id", "left")
    top = F.col("rows")[0]
    single = (F.col("n") == 1) & F.lit(key_col is None)
    lead = F.concat(F.lit(f"Top {label}: "), top["key"], F.lit(" with "),
                    F.coalesce(F.format_number(F.round(top["v"], 2), 2), F.lit("n/a")), F.lit("."))
    body = F.array_join(F.transform("rows", lambda r: r["line"]), "\n")
    text = (F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit(f"No data is available yet for {label}."))
            .when(single, F.concat(F.lit(f"{label}: "), F.coalesce(F.format_number(F.round(top["v"], 2), 2), F.lit("n/a"))))
            .otherwise(F.concat(lead, F.lit("\n"), body)))
    return j.select("company_id", text.alias("answer"))


# intent -> (builder, label, value column, key column, rank column, source table)
def _answer_specs() -> dict[str, tuple[Callable[[Warehouse], DataFrame], str, str, str | None, str | None, str]]:
    return {
        "revenue": (kpis.kpi_revenue, "revenue", "revenue", None, None, "sales"),
        "gross_profit": (kpis.kpi_gross_profit, "gross profit", "gross_profit", None, None, "sales"),
        "net_profit": (kpis.kpi_net_profit, "net profit", "net_profit", None, None, "sales"),
        "cash_runway": (kpis.kpi_cash_runway, "cash runway (months)", "cash_runway_months", None, None, "cash flow"),
        "top_products": (kpis.kpi_top_products, "products", "revenue", "product_name", "rank", "sales"),
        "marketing_roi": (kpis.kpi_marketing_roi, "campaigns by ROI %", "roi_percentage", "campaign_name", "rank",
                          "marketing"),
        "avg_order_value": (kpis.kpi_avg_order_value, "average order value", "avg_order_value", None, None, "sales"),
        "revenue_by_segment": (kpis.kpi_revenue_by_segment, "segments by revenue", "total_revenue", "segment", None,
                               "sales"),
        "revenue_by_channel": (kpis.kpi_revenue_by_channel, "channels by revenue", "total_revenue", "channel", None,
                               "sales"),
        "revenue_by_city": (kpis.kpi_revenue_by_city, "cities by revenue", "total_revenue", "city", None, "sales"),
        "expense_breakdown": (kpis.kpi_expense_breakdown, "expense categories", "total_amount", "expense_category",
                              None, "expenses"),
        "top_customers": (kpis.kpi_top_customers, "customers", "total_revenue", "full_name", "rank", "sales"),
        "orders_by_city": (kpis.kpi_orders_by_city, "cities by orders", "num_orders", "city", "rank", "sales"),
        "worst_campaign": (kpis.kpi_worst_campaign, "campaigns, worst ROI % first", "roi_percentage", "campaign_name",
                           "rank", "marketing"),
        "customer_retention_rate": (kpis.kpi_customer_retention_rate, "customer retention rate (%)",
                                    "customer_retention_rate", None, None, "sales"),
        "churn_risk": (kpis.kpi_churn_risk, "customers at churn risk", "churn_risk_score", "full_name", "rank",
                       "customers"),
        "service_revenue": (kpis.kpi_service_revenue, "service revenue", "service_revenue", None, None, "sales"),
        "top_services": (kpis.kpi_top_services, "services", "revenue", "service_name", "rank", "sales"),
    }


def kpi_answers(wh: Warehouse, intents: list[str] | None = None) -> DataFrame:
    """Every routed intent's answer for every tenant: company_id, intent, answer, source, confidence.

    All of them share one stored table of sales lines.
    """
    specs, wh = _answer_specs(), wh.with_stored_facts()
    parts = []
    for intent, (builder, label, value, key, rank, source) in specs.items():
        if intents is not None and intent not in intents:
            continue
        s = summarise_results(wh, builder(wh), label, value, key, rank)
        parts.append(s.select("company_id", F.lit(intent).alias("intent"), "answer", F.lit(source).alias("source"),
                              F.lit(CONFIDENCE_KPI).alias("confidence")))
    found = anomalies.all_anomalies(wh) if intents is None or {"anomalies", "revenue_insight"} & set(intents) else None
    if intents is None or "anomalies" in intents:
        parts.append(summarise_results(wh, found, "anomalies", "value", "type", "rank").select(
            "company_id", F.lit("anomalies").alias("intent"), "answer", F.lit("sales").alias("source"),
            F.lit(CONFIDENCE_ANOMALIES).alias("confidence")))
    if intents is None or "revenue_insight" in intents:
        parts.append(anomalies.revenue_insight(wh, found).select(
            "company_id", F.lit("revenue_insight").alias("intent"), F.col("message").alias("answer"),
            F.lit("sales").alias("source"), F.lit(CONFIDENCE_KPI).alias("confidence")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def answer_questions(wh: Warehouse, questions: DataFrame) -> DataFrame:
    """Answer ``(question_id, company_id, text)`` rows with their tenant's KPI summary and an action."""
    routed = questions.withColumn("intent", classify(F.col("text")))
    answers = kpi_answers(wh)
    j = routed.join(answers, ["company_id", "intent"], "left")
    topic = F.coalesce(first_match(F.lower(F.col("text")), ACTION_TOPICS), F.lit("generic"))
    action = F.lit(ACTION_TEXT["generic"])
    for key, text in ACTION_TEXT.items():
        action = F.when(topic == key, F.lit(text)).otherwise(action)
    action = F.when((topic == "marketing") & (F.coalesce(F.col("intent"), F.lit("")) == "worst_campaign"),
                    F.lit(PAUSE_TEXT)).otherwise(action)
    return j.select("question_id", "company_id", "intent", "answer",
                    F.when(F.col("intent").isNotNull(), action).alias("action"), "source",
                    F.coalesce(F.col("confidence"), F.lit(CONFIDENCE_FAILED)).alias("confidence"))


# ------------------------------------------------------------------- alerts
def kpi_alerts(wh: Warehouse, period: str | None = "last_3_months", as_of=None) -> DataFrame:
    """Threshold alerts per tenant on runway, margin, repeat rate, churn risk and campaign ROI."""
    wh = wh.with_stored_facts()
    fin = dashboards.finance_kpis(wh, period, as_of)
    cust = dashboards.customer_kpis(wh, period, as_of)

    def tenant_rule(df, rule, col, threshold, level):
        return df.filter(F.col(col) < threshold).select(
            "company_id", F.lit(rule).alias("rule"), F.lit("tenant").alias("subject"),
            F.col(col).cast("double").alias("value"), F.lit(float(threshold)).alias("threshold"),
            F.lit(level).alias("level"))

    churn = dashboards.churn_risk_list(wh, as_of).select(
        "company_id", F.lit("churn_risk").alias("rule"), F.col("customer_id").cast("string").alias("subject"),
        F.col("churn_risk_score").alias("value"), F.lit(CHURN_HIGH).alias("threshold"),
        F.when(F.col("churn_risk_score") >= CHURN_CRITICAL, F.lit("critical")).otherwise(F.lit("warning"))
        .alias("level"))
    roi = kpis.kpi_marketing_roi(wh).filter(F.col("roi_percentage") < CAMPAIGN_ROI_MIN).select(
        "company_id", F.lit("campaign_roi").alias("rule"), F.col("campaign_id").cast("string").alias("subject"),
        F.col("roi_percentage").alias("value"), F.lit(CAMPAIGN_ROI_MIN).alias("threshold"),
        F.lit("warning").alias("level"))
    return (tenant_rule(fin, "cash_runway", "cash_runway_months", RUNWAY_CRITICAL_MONTHS, "critical")
            .unionByName(tenant_rule(fin, "profit_margin", "profit_margin", MARGIN_LOW_PCT, "warning"))
            .unionByName(tenant_rule(cust, "repeat_rate", "repeat_rate", REPEAT_RATE_LOW_PCT, "warning"))
            .unionByName(churn).unionByName(roi))


# ------------------------------------------------------------------- money
def _currency_code(code: Column) -> Column:
    """A code as typed, in capitals without outer spaces; the default where there is none."""
    typed = F.upper(F.trim(code))
    return F.when(typed != "", typed).otherwise(F.lit(DEFAULT_CURRENCY))


def currency_symbol(code: Column) -> Column:
    """Display prefix of a currency code; unknown codes print as the code and a space."""
    c = _currency_code(code)
    expr = F.concat(c, F.lit(" "))
    for k, sym in CURRENCY_SYMBOLS.items():
        expr = F.when(c == k, F.lit(sym)).otherwise(expr)
    return expr


def format_money(amounts: DataFrame, amount_col: str, currencies: DataFrame | None = None) -> DataFrame:
    """Add ``display`` text: the tenant's currency prefix and the amount with two decimals.

    ``currencies`` holds ``company_id, currency`` (one row per tenant, a
    dimension); tenants without one use CAD.  No conversion is made.
    """
    df = amounts
    if currencies is not None:
        df = df.join(currencies.select("company_id", "currency"), "company_id", "left")
    else:
        df = df.withColumn("currency", F.lit(None).cast("string"))
    amount = F.col(amount_col).cast("double")
    text = F.concat(F.when(amount < 0, F.lit("-")).otherwise(F.lit("")), currency_symbol(F.col("currency")),
                    F.format_number(F.abs(F.round(amount, 2)), 2))
    return df.withColumn("currency", _currency_code(F.col("currency"))) \
        .withColumn("display", text)
