"""Whether recent county cases say something or only fluctuate: a trend test and hotspot clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.functions.numbers import per_capita
from civicpanel.plans.overlap import zip_labels
from civicpanel.session import materialize

SIGNIFICANT = 1.96


def _median(values: Column) -> Column:
    """Median of a sorted array; the mean of the middle two if their number is even."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def case_trend_test(cases: DataFrame, days: int = 28, least: int = 10) -> DataFrame:
    """Each county's trend of new cases over the last ``days`` days, by ranks.

    The slope is the median slope between any two days (Theil and Sen), and
    the test counts rising against falling pairs (Mann and Kendall, corrected
    for ties), so a single odd day changes neither. A county's days stand in
    one short array.
    """
    latest = cases.groupBy("state").agg(F.max("date").alias("last"))
    day = F.datediff("date", "last")
    series = cases.join(latest, "state").where(day > -days).groupBy("state", "fips").agg(
        F.any_value("county").alias("county"), F.any_value("population").alias("population"), F.max(day).alias("newest"),
        F.array_sort(F.collect_list(F.when(F.col("new_cases").isNotNull(), F.struct(day.alias("day"), "new_cases")))).alias("values"))
    pairs = F.flatten(F.transform("values", lambda a: F.transform(
        F.filter("values", lambda b: b["day"] > a["day"]),
        lambda b: (b["new_cases"] - a["new_cases"]) / (b["day"] - a["day"]))))
    add_up = lambda numbers: F.aggregate(numbers, F.lit(0).cast("bigint"), lambda total, x: total + x)
    alike = lambda a: F.size(F.filter("values", lambda b: b["new_cases"] == a["new_cases"])).cast("bigint")
    n = F.size("values").cast("bigint")
    ties = add_up(F.transform("values", lambda a: (alike(a) - 1) * (2 * alike(a) + 5)))
    tested = series.where("newest = 0").withColumn("slopes", F.array_sort(pairs)).select(
        "state", "fips", "county", "population", F.size("values").alias("n"), _median(F.col("slopes")).alias("slope"),
        add_up(F.transform("slopes", lambda x: F.signum(x).cast("bigint"))).alias("rises"),
        ((n * (n - 1) * (2 * n + 5) - ties) / 18).alias("variance"))
    z = F.when(F.col("rises") == 0, F.lit(0.0)).otherwise((F.col("rises") - F.signum("rises")) / F.sqrt("variance"))
    enough = lambda c: F.when(F.col("n") >= least, c)
    tested = tested.withColumn("z", enough(z))
    trend = F.when(F.col("z") >= SIGNIFICANT, "rising").when(F.col("z") <= -SIGNIFICANT, "falling").when(F.col("z").isNotNull(), "steady")
    return tested.select("state", "fips", "county", "n", enough(per_capita("slope", "population")).alias("slope_100k"), "z",
                         trend.alias("trend"))


def county_hotspot_clusters(cases: DataFrame, overlap: DataFrame, days: int = 14) -> DataFrame:
    """Counties whose recent rate is high together with their neighbours' (Getis and Ord's local statistic).

    Counties are neighbours if a ZIP reaches into both. The rate is new cases
    per 100,000 over the last ``days`` days that all states cover. Hot
    neighbours form clusters, named by their lowest code.
    """
    states = cases.select("state").distinct().count()
    covered = cases.groupBy("date").agg(F.count_distinct("state").alias("states")).where(F.col("states") == states)
    last = covered.agg(F.max("date")).first()[0]
    recent = cases.where(F.datediff(F.lit(last).cast("date"), "date").between(0, days - 1))
    rates = materialize(recent.groupBy("state", "fips", "population").agg(F.sum("new_cases").alias("new_cases")).select(
        "state", "fips", per_capita("new_cases", "population").alias("rate")).where(F.col("rate").isNotNull()), "county-rates")
    n, mean, spread = rates.agg(F.count(F.lit(1)), F.avg("rate"), F.stddev_pop("rate")).first()
    shared = overlap.select("zip", F.col("county_fips").alias("fips")).join(rates.select("fips"), "fips", "left_semi").distinct()
    # A ZIP reaches into a handful of counties at most.
    pairs = shared.join(shared.withColumnRenamed("fips", "other"), "zip").where(F.col("fips") != F.col("other")).select("fips", "other").distinct()
    around = pairs.join(rates.select(F.col("fips").alias("other"), "rate"), "other").groupBy("fips").agg(
        F.count(F.lit(1)).alias("neighbours"), F.sum("rate").alias("around"))
    k = F.col("neighbours") + 1
    z = F.try_divide(F.col("rate") + F.coalesce("around", F.lit(0.0)) - k * F.lit(mean),
                     F.lit(spread) * F.sqrt(F.try_divide(k * (n - k), F.lit(n - 1).cast("double"))))
    judged = materialize(rates.join(around, "fips", "left").withColumn("neighbours", F.coalesce("neighbours", F.lit(0))).select(
        "state", "fips", F.lit(last).cast("date").alias("date"), "rate", F.col("neighbours").cast("bigint").alias("neighbours"),
        z.alias("z")).withColumn("hot", F.col("z") >= SIGNIFICANT), "county-scores")
    hot = judged.where("hot").select("fips").distinct()
    clusters = zip_labels(shared.join(hot, "fips", "left_semi").select(F.col("fips").alias("zip"), F.col("zip").alias("county_fips")))
    return judged.join(clusters.select(F.col("zip").alias("fips"), "label"), "fips", "left") \
        .select("state", "fips", "date", "rate", "neighbours", "z", "hot", F.when(F.col("hot"), F.coalesce("label", "fips")).alias("cluster"))
