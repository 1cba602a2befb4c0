"""Every tenant's anomalies in one report: found, put down to their drivers, explained and answered.

The isolation forests are fitted and stored once; scores, drivers and wording
all come from the stored trees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwise.functions.ranking import exact_percentiles
from tenantwise.operators import anomalies, forest
from tenantwise.plans.warehouse import Warehouse
from tenantwise.session import stored_once

DRIVERS = "array<struct<feature: string, value: double, mean: double, direction: string>>"


def forest_findings(wh: Warehouse) -> DataFrame:
    """Each unusual marketing record once, with its drivers, the most influential first.

    A record is unusual when its score is above the exact 95th percentile of
    its tenant's records.  Tenants with fewer than forest.MIN_ROWS rows have none.
    """
    rows = stored_once(forest.complete_rows(wh), "marketing-features")
    model = stored_once(forest.fit_forests(rows), "forests")
    scored = stored_once(forest.score_rows(rows.dropDuplicates(["company_id", "record_id"]), model), "forest-scores")
    cut = exact_percentiles(scored, "company_id", "score", [1.0 - forest.CONTAMINATION]).select("company_id", F.col("q")[0].alias("cut"))
    flagged = stored_once(scored.join(cut, "company_id").where("score > cut").drop("score", "cut"), "unusual-records")
    means = rows.groupBy("company_id").agg(*[F.avg(c).alias(f"mean_{c}") for c in forest.FEATURES])
    both = forest.ranked_features(flagged, model).join(flagged, ["company_id", "record_id"]).join(means, "company_id")

    def driver(feature):
        value, mean = F.col(forest.FEATURES[0]), F.col(f"mean_{forest.FEATURES[0]}")
        for c in forest.FEATURES[1:]:
            value, mean = F.when(feature == c, F.col(c)).otherwise(value), F.when(feature == c, F.col(f"mean_{c}")).otherwise(mean)
        return F.struct(feature.alias("feature"), F.round(value, 2).alias("value"), F.round(mean, 2).alias("mean"),
                        F.when(value > mean, F.lit("high")).otherwise(F.lit("low")).alias("direction"))

    return both.select(
        "company_id", "record_id", F.lit("marketing").alias("domain"), F.lit("pattern_anomaly").alias("type"), F.lit("medium").alias("severity"),
        F.lit("isolation_forest").alias("method"), "date", F.round("spend", 2).alias("value"),
        F.transform("features", lambda f: driver(f["feature"])).cast(DRIVERS).alias("drivers"))


def anomaly_report(wh: Warehouse) -> DataFrame:
    """One row per anomaly of every detector, with the rules it fires, an explanation and a recommendation.

    Findings of the forest name their drivers in both texts.
    """
    found = anomalies.found_anomalies(wh, (*anomalies.DEFAULT_DETECTORS, "forest"), forest_findings(wh))
    kind, first = F.col("type"), F.col("drivers")[0]
    lead = F.when(first.isNotNull(), F.concat(F.lit(" Start with "), F.replace(first["feature"], F.lit("_"), F.lit(" ")), F.lit(", which is "), first["direction"], F.lit(".")))
    return found.select(
        "company_id", "detector", "record_id", "type", "severity", "date", "value", "expected", anomalies.clause_kind(kind).alias("clause_kind"),
        anomalies.fired_rules(kind).alias("rules"), "drivers", F.concat(anomalies.explanation(), anomalies.named_drivers("drivers")).alias("explanation"),
        F.concat(anomalies.quick_action(anomalies.action_topic(kind)), F.coalesce(lead, F.lit(""))).alias("recommendation"))
