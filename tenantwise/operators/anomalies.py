"""Z-score anomaly detectors and what is built on their findings.

Every detector scans all tenants' series in one job.  ``zscore_scan`` needs
only per-series count, mean and deviations, which Spark aggregates partially
on each map task; the statistics (one row per series) are then joined back
to the points.  No series is ever gathered into one task, so a tenant that
holds a third of all rows costs no more than its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantwise.functions.money import round_half_up
from tenantwise.functions.ranking import sequence_numbers, top_k
from tenantwise.functions.text import first_match
from tenantwise.plans.warehouse import Warehouse

MIN_POINTS = 7          # shorter series are skipped
MIN_SAMPLE_STD = 1e-6   # flat series are skipped
Z_FLAG = 2.0            # flagged from here
Z_HIGH = 3.0            # 'high' from here, else 'medium'

DEFAULT_DETECTORS = ("revenue", "expense", "quality", "cashflow")
DETECTOR_ORDER = ("revenue", "expense", "quality", "forest", "cashflow")
SEVERITY_ORDER = ("high", "medium", "low")

# Quick-action topics, first match in the anomaly type wins.
ACTION_TOPICS = (("revenue", ("revenue",)), ("expense", ("expense",)),
                 ("marketing", ("marketing",)), ("cash", ("cash",)))
QUICK_ACTIONS = {
    "revenue": "Review sales channels and recent orders for the day flagged.",
    "expense": "Check the flagged expense entry against its invoice and budget.",
    "marketing": "Review campaign spend and targeting for the flagged period.",
    "cash": "Reconcile cash movements and confirm upcoming obligations.",
    "general": "Investigate the flagged record and confirm the data is correct.",
}

# Recommendation rules: (rule, confidence, substrings of the type that fire it).
RECOMMENDATION_RULES = (
    ("data_quality", 0.95, ("data_quality",)),
    ("revenue_drop", 0.88, ("revenue_drop",)),
    ("cashflow", 0.82, ("cash",)),
    ("expense_spike", 0.79, ("expense",)),
    ("marketing_anomaly", 0.75, ("pattern_anomaly", "marketing")),
)
RECOMMENDATION_TEXT = {
    "data_quality": "Fix the source records flagged as inconsistent before relying on marketing metrics.",
    "revenue_drop": "Revenue fell well below its usual level; check channel performance and stock.",
    "cashflow": "Cash movements deviate from the usual pattern; review timing of payments and receipts.",
    "expense_spike": "Some expenses are far from their category's norm; verify them and renegotiate where possible.",
    "marketing_anomaly": "Marketing results look unusual; rebalance budget toward campaigns that convert.",
}

ANOMALY_COLUMNS = ("company_id", "rank", "detector", "record_id", "domain", "type", "severity", "date", "ts",
                   "value", "expected", "deviation_pct", "z_score", "method", "unit", "action_topic",
                   "message", "recommendation")


def zscore_scan(points: DataFrame, keys: Sequence[str], value: str, metric: Column | str,
                min_points: int = MIN_POINTS) -> DataFrame:
    """Flag points whose value is at least two population deviations from their series mean.

    A series (rows equal in ``keys``) is skipped when it has fewer than
    ``min_points`` values or a sample deviation below 1e-6.  Adds type,
    severity, value, expected, deviation_pct and z_score (rounded half up).
    """
    pts = points.filter(F.col(value).isNotNull()).withColumn("_x", F.col(value).cast("double"))
    stats = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_x").alias("_mean"),
        F.stddev_pop("_x").alias("_sd"), F.stddev_samp("_x").alias("_sds"))
    stats = stats.filter((F.col("_n") >= min_points) & (F.col("_sds") >= MIN_SAMPLE_STD))
    j = pts.join(stats, list(keys), "inner").withColumn("_z", F.abs(F.col("_x") - F.col("_mean")) / F.col("_sd"))
    flagged = j.filter(F.col("_z") >= Z_FLAG)
    metric_col = F.lit(metric) if isinstance(metric, str) else metric
    direction = F.when(F.col("_x") > F.col("_mean"), F.lit("spike")).otherwise(F.lit("drop"))
    deviation = F.when(F.col("_mean") == 0, F.lit(0.0)).otherwise(
        (F.col("_x") - F.col("_mean")) / F.col("_mean") * 100.0)
    return flagged.select(
        "*",
        F.concat(metric_col, F.lit("_"), direction).alias("type"),
        F.when(F.col("_z") >= Z_HIGH, F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
        round_half_up("_x", 2).alias("value_r"),
        round_half_up("_mean", 2).alias("expected"),
        round_half_up(deviation, 1).alias("deviation_pct"),
        round_half_up("_z", 2).alias("z_score"),
        direction.alias("_direction"),
        metric_col.alias("_metric"),
    )


def _message(when_col: Column) -> Column:
    """'daily_revenue spike: 1,234.50 $ vs usual 400.00 $ on 2026-03-01 (z 3.10)'."""
    return F.concat_ws(
        "", F.col("_metric"), F.lit(" "), F.col("_direction"), F.lit(": "),
        F.format_number(F.col("value_r"), 2), F.lit(" "), F.col("unit"), F.lit(" vs usual "),
        F.format_number(F.col("expected"), 2), F.lit(" "), F.col("unit"),
        F.coalesce(F.concat(F.lit(" on "), when_col.cast("string")), F.lit("")),
        F.lit(" (z "), F.format_number(F.col("z_score"), 2), F.lit(")"))


def _finish(df: DataFrame, domain: str, unit: str, when_col: Column) -> DataFrame:
    return df.withColumns({"domain": F.lit(domain), "method": F.lit("zscore"), "unit": F.lit(unit)}) \
        .withColumn("message", _message(when_col)).withColumnRenamed("value_r", "value")


def revenue_anomalies(wh: Warehouse) -> DataFrame:
    """Days whose total ledger revenue is a z-score outlier within the tenant's history."""
    daily = (wh.ledger.filter(F.col("txn_date").isNotNull())
             .groupBy("company_id", F.to_date("txn_date").alias("date"))
             .agg(F.sum("line_total").alias("y")))
    out = _finish(zscore_scan(daily, ["company_id"], "y", "daily_revenue"), "sales", "$", F.col("date"))
    return out.select("company_id", "domain", "type", "severity", "date", "value", "expected", "deviation_pct",
                      "z_score", "method", "unit", "message")


def expense_anomalies(wh: Warehouse) -> DataFrame:
    """Individual expense entries that are z-score outliers within their tenant and category."""
    rows = wh.expenses.filter(F.col("expense_category").isNotNull()).select(
        "company_id", "expense_id", "expense_category", "date", "amount")
    metric = F.concat(F.lower(F.col("expense_category")), F.lit("_expense"))
    out = _finish(zscore_scan(rows, ["company_id", "expense_category"], "amount", metric),
                  "finance", "$", F.col("date"))
    return out.select("company_id", "expense_id", "domain", "type", "severity", "date", "value", "expected",
                      "deviation_pct", "z_score", "method", "unit", "message")


def cashflow_anomalies(wh: Warehouse) -> DataFrame:
    """Cash timestamps whose net signed amount is a z-score outlier for the tenant."""
    per_ts = (wh.transactions.filter(F.col("date").isNotNull())
              .groupBy("company_id", F.col("date").alias("ts"))
              .agg(F.sum("signed_amount").alias("y")))
    out = _finish(zscore_scan(per_ts, ["company_id"], "y", "cashflow_change"), "finance", "$", F.col("ts"))
    return out.select("company_id", "ts", "domain", "type", "severity", "value", "expected", "deviation_pct",
                      "z_score", "method", "unit", "message")


def marketing_quality_anomalies(wh: Warehouse) -> DataFrame:
    """One data-quality finding per tenant whose marketing rows claim more conversions than clicks."""
    bad = wh.fact_marketing.groupBy("company_id").agg(
        F.count_if(F.col("conversions") > F.col("clicks")).alias("bad_rows")).filter(F.col("bad_rows") > 0)
    return bad.select(
        "company_id", "bad_rows", F.lit("marketing").alias("domain"), F.lit("data_quality_issue").alias("type"),
        F.lit("medium").alias("severity"), F.lit("zscore").alias("method"), F.lit(None).cast("date").alias("date"),
        F.concat(F.col("bad_rows").cast("string"),
                 F.lit(" marketing records report more conversions than clicks")).alias("message"))


def _order_index(c: Column, values: Sequence[str]) -> Column:
    expr = None
    for i, v in enumerate(values):
        expr = F.when(c == v, F.lit(i)) if expr is None else expr.when(c == v, F.lit(i))
    return expr.otherwise(F.lit(len(values)))


def action_topic(type_col: Column) -> Column:
    return first_match(type_col, ACTION_TOPICS, "general")


def found_anomalies(wh: Warehouse, detectors: Sequence[str] = DEFAULT_DETECTORS,
                    forest: DataFrame | None = None) -> DataFrame:
    """Every detector's findings in one table, not ranked.

    ``forest`` may supply isolation-forest findings when 'forest' is among the
    detectors.  A detector with too little data contributes no rows; the
    others are unaffected.
    """
    parts = []
    if "revenue" in detectors:
        parts.append(revenue_anomalies(wh).withColumns({
            "detector": F.lit("revenue"), "record_id": F.lit(None).cast("long"), "ts": F.lit(None).cast("timestamp_ntz")}))
    if "expense" in detectors:
        parts.append(expense_anomalies(wh).withColumnRenamed("expense_id", "record_id").withColumns({
            "detector": F.lit("expense"), "ts": F.lit(None).cast("timestamp_ntz")}))
    if "quality" in detectors:
        parts.append(marketing_quality_anomalies(wh).drop("bad_rows").withColumns({
            "detector": F.lit("quality"), "record_id": F.lit(None).cast("long"),
            "ts": F.lit(None).cast("timestamp_ntz"), "unit": F.lit(None).cast("string")}))
    if "forest" in detectors and forest is not None:
        parts.append(forest.withColumns({"detector": F.lit("forest"), "ts": F.lit(None).cast("timestamp_ntz")}))
    if "cashflow" in detectors:
        parts.append(cashflow_anomalies(wh).withColumns({
            "detector": F.lit("cashflow"), "record_id": F.lit(None).cast("long"), "date": F.to_date("ts")}))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    return union


def all_anomalies(wh: Warehouse, detectors: Sequence[str] = DEFAULT_DETECTORS,
                  forest: DataFrame | None = None) -> DataFrame:
    """The findings of found_anomalies() with their rank per tenant and a quick action."""
    union = found_anomalies(wh, detectors, forest).withColumns({
        "action_topic": action_topic(F.col("type")),
        "_sev": _order_index(F.col("severity"), SEVERITY_ORDER),
        "_det": _order_index(F.col("detector"), DETECTOR_ORDER),
    })
    union = union.withColumn("recommendation", quick_action(F.col("action_topic")))
    ranked = sequence_numbers(
        union,
        [F.col("_sev").asc(), F.col("_det").asc(), F.col("type").asc_nulls_last(), F.col("date").asc_nulls_last(),
         F.col("ts").asc_nulls_last(), F.col("record_id").asc_nulls_last()],
        ["company_id"], col="rank")
    cols = [F.col(c).cast("int").alias("rank") if c == "rank" else F.col(c) for c in ANOMALY_COLUMNS]
    for c in ("value", "expected", "deviation_pct", "z_score"):
        if c not in union.columns:
            ranked = ranked.withColumn(c, F.lit(None).cast("double"))
    return ranked.select(*cols)


def quick_action(topic: Column) -> Column:
    expr = F.lit(QUICK_ACTIONS["general"])
    for key, text in QUICK_ACTIONS.items():
        if key != "general":
            expr = F.when(topic == key, F.lit(text)).otherwise(expr)
    return expr


def anomaly_quick_action(anomalies: DataFrame) -> DataFrame:
    """A one-line quick action per anomaly, chosen by the first topic word in its type."""
    topic = action_topic(F.col("type"))
    return anomalies.select("company_id", "rank", "type", topic.alias("topic"), quick_action(topic).alias("action"))


def anomaly_summary(wh: Warehouse, anomalies: DataFrame) -> DataFrame:
    """Anomalies per tenant by severity; tenants without findings get zeros."""
    agg = anomalies.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("severity") == "high").alias("high"),
        F.count_if(F.col("severity") == "medium").alias("medium"),
        F.count_if(F.col("severity") == "low").alias("low"))
    return wh.with_tenants(agg, {"total": 0, "high": 0, "medium": 0, "low": 0})


def recommendations(anomalies: DataFrame, attributions: DataFrame | None = None) -> DataFrame:
    """At most one recommendation per tenant and rule that any anomaly fires, highest confidence first.

    The first firing anomaly by rank supplies the details.
    """
    base = anomalies
    if attributions is not None:
        base = base.join(attributions.select("company_id", "record_id", "top_feature"),
                         ["company_id", "record_id"], "left")
    else:
        base = base.withColumn("top_feature", F.lit(None).cast("string"))
    hits = base.select("company_id", "rank", "top_feature", F.explode(fired_rules(F.col("type"))).alias("rule"))
    first = hits.groupBy("company_id", "rule").agg(F.min_by("top_feature", "rank").alias("top_feature"))
    conf = F.lit(None).cast("double")
    text = F.lit(None).cast("string")
    for rule, c, _ in RECOMMENDATION_RULES:
        conf = F.when(F.col("rule") == rule, F.lit(c)).otherwise(conf)
        body = F.lit(RECOMMENDATION_TEXT[rule])
        if rule == "marketing_anomaly":
            body = F.concat(body, F.coalesce(F.concat(F.lit(" Start with "), F.col("top_feature"), F.lit(".")), F.lit("")))
        text = F.when(F.col("rule") == rule, body).otherwise(text)
    scored = first.select("company_id", "rule", conf.alias("confidence"), text.alias("recommendation"))
    ranked = top_k(scored, ["company_id"], [F.col("confidence").desc(), F.col("rule").asc()], None)
    return ranked.select("company_id", "rule", "confidence", "rank", "recommendation")


def fired_rules(type_col: Column) -> Column:
    """Names of the rules that an anomaly's type fires, ascending."""
    rules = F.array(*[F.when(_any_contains(type_col, subs), F.lit(rule)) for rule, _, subs in RECOMMENDATION_RULES])
    return F.array_sort(F.filter(rules, lambda x: x.isNotNull()))


def _any_contains(text: Column, subs: Sequence[str]) -> Column:
    cond = F.lit(False)
    for s in subs:
        cond = cond | text.contains(s)
    return cond


def clause_kind(t: Column) -> Column:
    return (F.when(t.contains("revenue"), F.lit("revenue")).when(t.contains("expense"), F.lit("expense"))
            .when(t.contains("marketing") | t.contains("pattern"), F.lit("marketing"))
            .when(t.contains("cash"), F.lit("cash")).otherwise(F.lit("other")))


def named_drivers(drivers: str) -> Column:
    """' Spend is high (900.00 against 40.00), conversions is low (...).', or nothing without drivers."""
    each = F.transform(drivers, lambda d: F.concat(
        F.replace(d["feature"], F.lit("_"), F.lit(" ")), F.lit(" is "), d["direction"], F.lit(" ("), F.format_number(d["value"], 2), F.lit(" against "),
        F.format_number(d["mean"], 2), F.lit(")")))
    return F.when(F.size(drivers) > 0, F.concat(F.lit(" Drivers: "), F.array_join(each, ", "), F.lit("."))).otherwise(F.lit(""))


def explanation() -> Column:
    """The date, a clause for the type, the value against the expected one, and how urgent it is."""
    kind = clause_kind(F.col("type"))
    clause = (F.when(kind == "revenue", F.lit("sales revenue moved sharply away from its usual level"))
              .when(kind == "expense", F.lit("an expense differs strongly from others in its category"))
              .when(kind == "marketing", F.lit("marketing results do not follow the usual pattern"))
              .when(kind == "cash", F.lit("net cash movement broke from its usual range"))
              .otherwise(F.lit("a figure looks unusual")))
    urgency = (F.when(F.col("severity") == "high", F.lit("Act on this now."))
               .when(F.col("severity") == "medium", F.lit("Review this soon."))
               .otherwise(F.lit("Keep an eye on this.")))
    when = F.coalesce(F.concat(F.lit("On "), F.col("date").cast("string"), F.lit(", ")), F.lit(""))
    values = F.when(F.col("value").isNotNull(), F.concat(
        F.lit(" Actual "), F.format_number(F.col("value"), 2), F.lit(" against usual "),
        F.coalesce(F.format_number(F.col("expected"), 2), F.lit("n/a")), F.lit("."))).otherwise(F.lit(""))
    return F.concat(when, clause, F.lit("."), values, F.lit(" "), urgency)


def explain_anomalies(anomalies: DataFrame) -> DataFrame:
    """A plain-language explanation per anomaly; a ``drivers`` column, where there is one, adds each top feature as high or low."""
    text = F.concat(explanation(), named_drivers("drivers")) if "drivers" in anomalies.columns else explanation()
    return anomalies.select("company_id", "rank", "type", "severity", clause_kind(F.col("type")).alias("clause_kind"), text.alias("explanation"))


def revenue_insight(wh: Warehouse, anomalies: DataFrame) -> DataFrame:
    """Revenue headline with the number of revenue-related anomalies."""
    from tenantwise.operators.kpis import kpi_revenue
    counts = anomalies.groupBy("company_id").agg(F.count_if(F.col("type").contains("revenue")).alias("anomaly_count"))
    j = kpi_revenue(wh).join(counts, "company_id", "left").withColumn(
        "anomaly_count", F.coalesce(F.col("anomaly_count"), F.lit(0)).cast("long"))
    msg = F.concat(F.lit("Revenue to date is "), F.format_number(F.col("revenue").cast("double"), 2),
                   F.lit(" with "), F.col("anomaly_count").cast("string"), F.lit(" revenue anomalies flagged."))
    return j.select("company_id", "revenue", "anomaly_count", msg.alias("message"))
