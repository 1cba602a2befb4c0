"""Linear forecasts for every tenant and series in one job.

A series is ``(company_id, series, date, y)`` rows.  The least-squares line
on x = 0..n-1 (row position, so gaps collapse) needs only five sums per
series, which Spark aggregates partially; residual metrics come from one
more pass joined to the per-series fit.  Positions are numbered by a window
over one series' points, which the daily rule bounds to 91 days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantwise.functions.dates import month_start
from tenantwise.functions.money import round_half_up
from tenantwise.plans.warehouse import Warehouse
from tenantwise.session import stored_once

Z95 = 1.96
DAILY_MIN_POINTS = 14
DAILY_WINDOW_DAYS = 90
MONTHLY_MIN_POINTS = 3
MODEL = "linear_regression"
SERIES_RULES = {  # series -> (step, minimum points, days kept, floored at 0)
    "revenue": ("day", DAILY_MIN_POINTS, DAILY_WINDOW_DAYS, True),
    "cashflow": ("day", DAILY_MIN_POINTS, DAILY_WINDOW_DAYS, False),
    "expenses": ("month", MONTHLY_MIN_POINTS, None, True),
}
KEYS = ["company_id", "series"]


def check_horizon(days_ahead: int) -> int:
    if not 7 <= int(days_ahead) <= 90:
        raise ValueError(f"days_ahead must be between 7 and 90, got {days_ahead}")
    return int(days_ahead)


def revenue_series(wh: Warehouse) -> DataFrame:
    return (wh.ledger.filter(F.col("txn_date").isNotNull())
            .groupBy("company_id", F.to_date("txn_date").alias("date")).agg(F.sum("line_total").alias("y"))
            .select("company_id", F.lit("revenue").alias("series"), "date", F.col("y").cast("double").alias("y")))


def cashflow_series(wh: Warehouse) -> DataFrame:
    return (wh.transactions.filter(F.col("date").isNotNull())
            .groupBy("company_id", F.to_date("date").alias("date")).agg(F.sum("signed_amount").alias("y"))
            .select("company_id", F.lit("cashflow").alias("series"), "date", F.col("y").cast("double").alias("y")))


def expense_series(wh: Warehouse) -> DataFrame:
    return (wh.expenses.filter(F.col("date").isNotNull())
            .groupBy("company_id", month_start("date").alias("date")).agg(F.sum("amount").alias("y"))
            .select("company_id", F.lit("expenses").alias("series"), "date", F.col("y").cast("double").alias("y")))


def _rule(name: str, idx: int) -> Column:
    expr = None
    for series, rule in SERIES_RULES.items():
        v = F.lit(rule[idx])
        expr = F.when(F.col("series") == series, v) if expr is None else expr.when(F.col("series") == series, v)
    return expr


def kept_points(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(points kept for fitting with x, per-series availability).

    Availability has every series' point count before the window cut, its
    last date and whether it meets its minimum.
    """
    pts = points.filter(F.col("y").isNotNull())
    avail = pts.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("available"), F.max("date").alias("last_date"))
    avail = avail.withColumn("enough", F.col("available") >= _rule("series", 1))
    j = pts.join(avail.filter("enough"), KEYS, "inner")
    window_days = _rule("series", 2)
    j = j.filter(window_days.isNull() | (F.col("date") >= F.date_sub(F.col("last_date"), window_days)))
    w = Window.partitionBy(*KEYS).orderBy("date")
    return j.withColumn("x", (F.row_number().over(w) - 1).cast("double")), avail


def fit_lines(kept: DataFrame) -> DataFrame:
    """Slope, intercept and in-sample metrics per series."""
    sums = kept.groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.min("y").alias("y_min"), (F.min("y") == F.max("y")).alias("constant"),
        F.max("date").alias("last_date"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((denom == 0) | F.col("constant"), F.lit(0.0)).otherwise(
        (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
    line = sums.withColumn("slope", slope).withColumn(
        "intercept", F.when(F.col("constant"), F.col("y_min"))  # sums of equal values round
        .otherwise((F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")))
    res = kept.join(line.select(*KEYS, "slope", "intercept", (F.col("sy") / F.col("n")).alias("ybar")), KEYS)
    res = res.withColumn("r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")))
    metrics = res.groupBy(*KEYS).agg(
        F.sum(F.col("r") * F.col("r")).alias("ss_res"),
        F.sum((F.col("y") - F.col("ybar")) * (F.col("y") - F.col("ybar"))).alias("ss_tot"),
        F.avg(F.abs("r")).alias("mae"),
        F.avg(F.when(F.abs("y") > 1e-6, F.abs(F.col("r") / F.col("y")))).alias("mape"),
        F.stddev_pop("r").alias("resid_sd"))
    fit = line.join(metrics, KEYS)
    r2 = (F.when(F.col("n") < 2, F.lit(None).cast("double"))
          .when(F.col("constant"), F.lit(1.0))
          .when(F.col("ss_tot") == 0, F.when(F.col("ss_res") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("ss_res") / F.col("ss_tot")))
    return fit.select(*KEYS, "n", "slope", "intercept", "last_date", "resid_sd",
                      r2.alias("r2_raw"),
                      F.sqrt(F.col("ss_res") / F.col("n")).alias("rmse_raw"),
                      F.col("mae").alias("mae_raw"), (F.col("mape") * 100.0).alias("mape_raw"))


def _future_dates(fit: DataFrame, horizons: Column) -> DataFrame:
    """One row per forecast step k = 1..h, with its date after the last point."""
    stepped = fit.withColumn("k", F.explode(F.sequence(F.lit(1), horizons)))
    date = F.when(_rule("series", 0) == "day", F.date_add(F.col("last_date"), F.col("k"))) \
        .otherwise(F.add_months(F.col("last_date"), F.col("k")))
    return stepped.withColumn("date", date)


def forecast_points(points: DataFrame, days_ahead: int = 30, months_ahead: int = 3) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(history and forecast rows, fits, availability) for every series in ``points``."""
    kept, avail = kept_points(points)
    fit = fit_lines(kept)
    horizon = F.when(_rule("series", 0) == "day", F.lit(int(days_ahead))).otherwise(F.lit(int(months_ahead)))
    fut = _future_dates(fit.withColumn("horizon", horizon), F.col("horizon"))
    yhat = F.col("intercept") + F.col("slope") * (F.col("n") - 1 + F.col("k"))
    band = F.lit(Z95) * F.col("resid_sd")
    floor = _rule("series", 3)
    value = F.when(floor, F.greatest(yhat, F.lit(0.0))).otherwise(yhat)
    lower = F.when(floor, F.greatest(yhat - band, F.lit(0.0))).otherwise(yhat - band)
    future = fut.select(*KEYS, F.lit("forecast").alias("kind"), "date",
                        round_half_up(value, 2).alias("value"), round_half_up(lower, 2).alias("lower"),
                        round_half_up(yhat + band, 2).alias("upper"))
    history = kept.select(*KEYS, F.lit("historical").alias("kind"), "date", round_half_up("y", 2).alias("value"),
                          F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
    return history.unionByName(future), fit, avail


def forecast_one(wh: Warehouse, series: str, horizon: int) -> DataFrame:
    builders = {"revenue": revenue_series, "cashflow": cashflow_series, "expenses": expense_series}
    pts = builders[series](wh)
    rows, _, _ = forecast_points(pts, days_ahead=horizon, months_ahead=horizon)
    return rows.select("company_id", "series", "kind", "date", "value", "lower", "upper")


def forecast_revenue(wh: Warehouse, days_ahead: int = 30) -> DataFrame:
    return forecast_one(wh, "revenue", check_horizon(days_ahead))


def forecast_cashflow(wh: Warehouse, days_ahead: int = 30) -> DataFrame:
    return forecast_one(wh, "cashflow", check_horizon(days_ahead))


def forecast_expenses(wh: Warehouse, months_ahead: int = 3) -> DataFrame:
    return forecast_one(wh, "expenses", int(months_ahead))


def all_series(wh: Warehouse) -> DataFrame:
    return revenue_series(wh).unionByName(cashflow_series(wh)).unionByName(expense_series(wh))


def forecast_summary(wh: Warehouse, days_ahead: int = 30, months_ahead: int = 3) -> DataFrame:
    """One fit summary per tenant and series; a short series gets an error, not a failure."""
    days_ahead = check_horizon(days_ahead)
    _, fit, avail = forecast_points(all_series(wh), days_ahead, months_ahead)
    grid = wh.tenants.withColumn("series", F.explode(F.array(*[F.lit(s) for s in SERIES_RULES])))
    j = grid.join(avail, KEYS, "left").join(fit, KEYS, "left")
    h = F.when(F.col("series") == "expenses", F.lit(int(months_ahead))).otherwise(F.lit(days_ahead))
    last = F.col("intercept") + F.col("slope") * (F.col("n") - 1)
    end = F.col("intercept") + F.col("slope") * (F.col("n") - 1 + h)
    trend_pct = F.when(F.abs(last) <= 1, F.lit(0.0)).otherwise(round_half_up((end - last) / F.abs(last) * 100.0, 1))
    ok = F.col("n").isNotNull()
    minimum = _rule("series", 1)
    unit = F.when(F.col("series") == "expenses", F.lit("months")).otherwise(F.lit("days"))
    error = F.when(~ok, F.concat(F.lit("not enough history: "), F.coalesce(F.col("available"), F.lit(0)).cast("string"),
                                 F.lit(" points, need "), minimum.cast("string")))
    trend = F.when(trend_pct > 0, F.lit("up")).otherwise(F.lit("down"))
    summary = F.when(ok, F.concat_ws(
        "", F.initcap(F.col("series")), F.lit(" is forecast to go "), trend, F.lit(" by "),
        F.format_number(F.abs(trend_pct), 1), F.lit("% over the next "), h.cast("string"), F.lit(" "), unit,
        F.lit(" (R² "), F.coalesce(F.format_number(round_half_up("r2_raw", 3), 3), F.lit("n/a")),
        F.lit(", RMSE "), F.format_number(round_half_up("rmse_raw", 2), 2), F.lit(")")))
    return j.select(
        "company_id", "series",
        F.when(ok, F.col("n")).otherwise(F.coalesce(F.col("available"), F.lit(0))).cast("int").alias("n"),
        "slope", "intercept",
        round_half_up("r2_raw", 3).alias("r2"), round_half_up("rmse_raw", 2).alias("rmse"),
        round_half_up("mae_raw", 2).alias("mae"), round_half_up("mape_raw", 2).alias("mape"),
        F.when(ok, trend_pct).alias("trend_pct"), F.when(ok, trend).alias("trend"),
        F.lit(MODEL).alias("model"), h.cast("int").alias("horizon"), error.alias("error"), summary.alias("summary"))


def forecast_timeline(wh: Warehouse, days_ahead: int = 30, months_ahead: int = 3) -> DataFrame:
    """History and forecast of every series in one date-ordered table, for charting."""
    rows, _, _ = forecast_points(all_series(wh), check_horizon(days_ahead), months_ahead)
    hist = F.col("kind") == "historical"
    return rows.select("company_id", "series", "date",
                       F.when(hist, F.col("value")).alias("historical"),
                       F.when(~hist, F.col("value")).alias("forecast"),
                       F.when(~hist, F.col("lower")).alias("lower"),
                       F.when(~hist, F.col("upper")).alias("upper"))


def linear_fit(points: DataFrame) -> DataFrame:
    """Fit a line to every ``(company_id, series, date, y)`` series at once.

    Returns n, slope, intercept and the unrounded in-sample metrics; x is the
    row position within the series.
    """
    kept = points.filter(F.col("y").isNotNull())
    w = Window.partitionBy(*KEYS).orderBy("date")
    return fit_lines(kept.withColumn("x", (F.row_number().over(w) - 1).cast("double")))


def lines_by_day(points: DataFrame) -> DataFrame:
    """The line that each day of a daily series would give if it were the last one known, from running sums.

    Sums over the days that a forecast looks back are taken along with every
    day, exactly, since money is decimal.  ``place`` counts the series' days,
    ``slope``, ``mean_x`` and ``mean_y`` state the line on it, ``resid_sd`` is
    the deviation from it, and ``next_date`` the series' next day.
    """
    series = Window.partitionBy(*KEYS).orderBy(F.unix_date("date"))
    recent = series.rangeBetween(-DAILY_WINDOW_DAYS, 0)
    numbered = points.filter(F.col("y").isNotNull()).select(*KEYS, "date", F.col("y").cast("decimal(18,2)").alias("y"), F.row_number().over(series).alias("place"))
    terms = {"n": F.count("*"), "sx": F.sum("place"), "sxx": F.sum(F.col("place") * F.col("place")), "sy": F.sum("y"), "sxy": F.sum(F.col("place") * F.col("y")), "syy": F.sum(F.col("y") * F.col("y"))}
    summed = numbered.select("*", F.lead("date").over(series).alias("next_date"), *[t.over(recent).alias(name) for name, t in terms.items()])
    spread = lambda ab, a, b: (F.col("n") * F.col(ab) - F.col(a) * F.col(b)).cast("double")
    xx, xy, yy = spread("sxx", "sx", "sx"), spread("sxy", "sx", "sy"), spread("syy", "sy", "sy")
    slope = F.when(xx > 0, xy / xx).otherwise(F.lit(0.0))
    return summed.select(*KEYS, "date", "next_date", "place", slope.alias("slope"), (F.col("sx") / F.col("n")).alias("mean_x"), (F.col("sy").cast("double") / F.col("n")).alias("mean_y"),
                         (F.sqrt(F.greatest(yy - slope * xy, F.lit(0.0))) / F.col("n")).alias("resid_sd"))


def backtest(points: DataFrame, origins: Sequence[dt.date], days_ahead: int = 30) -> DataFrame:
    """How daily forecasts made at past dates compare with what followed, per tenant, series and origin.

    A forecast at an origin knows only earlier days.  Days without an actual
    value are skipped; mape leaves out days whose value is practically 0.
    """
    known = F.explode(F.array(*[F.lit(o) for o in origins])).alias("origin")
    fits = lines_by_day(points).filter(F.col("place") >= DAILY_MIN_POINTS).select("*", known).filter(
        (F.col("date") < F.col("origin")) & (F.col("next_date").isNull() | (F.col("next_date") >= F.col("origin"))))
    ahead = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(check_horizon(days_ahead)))).alias("k"))
    line = F.col("mean_y") + F.col("slope") * (F.col("place") + F.col("k") - F.col("mean_x"))
    band = F.lit(Z95) * F.col("resid_sd")
    shown = lambda v: round_half_up(F.when(_rule("series", 3), F.greatest(v, F.lit(0.0))).otherwise(v), 2)
    future = ahead.select(*KEYS, "origin", F.date_add("date", F.col("k")).alias("date"), shown(line).alias("value"), shown(line - band).alias("lower"), round_half_up(line + band, 2).alias("upper"))
    both = future.join(points.filter(F.col("y").isNotNull()), [*KEYS, "date"])
    error = F.col("value") - F.col("y")
    return both.groupBy(*KEYS, "origin").agg(
        F.count("*").alias("days"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        (F.avg(F.when(F.abs("y") > 1e-6, F.abs(error / F.col("y")))) * 100.0).alias("mape"), F.avg(F.col("y").between(F.col("lower"), F.col("upper")).cast("double")).alias("within_band"))


def forecast_backtest(wh: Warehouse, origins: Sequence[dt.date], days_ahead: int = 30) -> DataFrame:
    """backtest() of revenue and cash flow.  The daily sums are stored first, so facts are read once."""
    return backtest(stored_once(revenue_series(wh).unionByName(cashflow_series(wh)), "daily-series"), origins, days_ahead)
