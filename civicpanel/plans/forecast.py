"""Short-term forecast of each county's new cases.

Model: a log-linear trend fitted by least squares to the last ``window``
days of the 7-day mean of new cases, i.e. log(1 + mean) = a + b * t, which
captures exponential growth or decay. A trend rarely lasts, so each day ahead
follows it by ``damping`` times as much as the day before. The fit uses Spark's ``regr_slope``
and ``regr_intercept`` aggregates, so each county is one grouped
aggregation (partial sums combine map-side) and no per-county data leaves
the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_COLUMNS = ["state", "fips", "county", "as_of", "horizon", "date", "forecast_new_cases",
                    "trend_per_day", "fit_days"]


def new_cases_forecast(cases: DataFrame, horizon: int = 14, window: int = 28, min_days: int = 7,
                       damping: float = 0.8) -> DataFrame:
    """Forecast new cases for days 1..horizon after each county's latest date."""
    latest = cases.groupBy("state").agg(F.max("date").alias("as_of"))
    hist = (cases.join(latest, "state")
            .where((F.datediff("as_of", "date") < window) & F.col("new_cases_avg").isNotNull())
            .select("state", "fips", "county", "as_of",
                    F.datediff("date", "as_of").cast("double").alias("t"),
                    F.log1p(F.greatest(F.col("new_cases_avg"), F.lit(0.0))).alias("y")))
    fit = hist.groupBy("state", "fips", "county", "as_of").agg(
        F.regr_slope("y", "t").alias("b"), F.regr_intercept("y", "t").alias("a"),
        F.count(F.lit(1)).alias("fit_days"))
    fit = fit.where(F.col("fit_days") >= min_days)
    h = fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    steps = damping * (1 - F.pow(F.lit(damping), F.col("horizon"))) / (1 - damping)
    pred = F.greatest(F.expm1(F.col("a") + F.col("b") * steps), F.lit(0.0))
    return h.select("state", "fips", "county", "as_of", F.col("horizon").cast("int"),
                    F.date_add("as_of", F.col("horizon")).alias("date"),
                    pred.alias("forecast_new_cases"), F.col("b").alias("trend_per_day"),
                    F.col("fit_days").cast("bigint"))


def forecast_backtest(cases: DataFrame, days: int = 14) -> DataFrame:
    """The forecast and a flat baseline against the last ``days`` known days.

    Only rows up to the cut, ``days`` before the state's latest date, reach
    the forecast. The baseline is the 7-day mean on the cut; it also stands in
    where a county has too few days for a forecast.
    """
    latest = cases.groupBy("state").agg(F.max("date").alias("last"))
    aged = cases.join(latest, "state").withColumn("age", F.datediff("last", "date"))
    known = aged.where(F.col("age") >= days)
    cut = known.where((F.col("age") == days) & F.col("new_cases_avg").isNotNull()) \
        .select("state", "fips", F.col("new_cases_avg").alias("baseline"))
    forecast = new_cases_forecast(known.drop("last", "age"), days).select("state", "fips", "date", "forecast_new_cases")
    return aged.where(F.col("age") < days).join(cut, ["state", "fips"]).join(forecast, ["state", "fips", "date"], "left").select(
        "state", "fips", "date", F.col("new_cases").alias("actual"), "baseline",
        F.coalesce("forecast_new_cases", "baseline").alias("forecast"))
