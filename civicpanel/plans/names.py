"""Counties meant by misspelt names in the testing feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.functions.text import slugify
from civicpanel.plans.county import coded_counties, feed


def plain_name(name: str) -> Column:
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def county_name_matches(unmatched: DataFrame, features: DataFrame, codes: DataFrame, most: int = 2) -> DataFrame:
    """For each unmatched name, the one unused county of its state within ``most`` edits, if nothing else is as near.

    Names are compared within a state only, with the counties that no name of
    the feed matched, so the comparisons are at most the state's counties
    times its odd names.
    """
    used = feed(features, "county_tests").select("state", slugify(F.try_element_at("attrs", F.lit("County"))).alias("county")).distinct()
    free = coded_counties(codes).where(F.col("display_name").isNotNull()).join(used, ["state", "county"], "left_anti") \
        .select("state", "fips", "display_name")
    pairs = unmatched.where(F.col("raw_name").isNotNull()).select("state", "raw_name").join(free, "state") \
        .withColumn("distance", F.levenshtein(plain_name("raw_name"), plain_name("display_name")))
    of_name, of_county = Window.partitionBy("state", "raw_name"), Window.partitionBy("state", "fips", "display_name")
    pairs = pairs.withColumns({"nearest": F.min("distance").over(of_name), "best": F.min("distance").over(of_county)}) \
        .withColumn("rivals", F.count_if(F.col("distance") == F.col("best")).over(of_county))
    sure = (F.col("distance") == F.col("best")) & (F.col("rivals") == 1)
    found = pairs.where(F.col("distance") == F.col("nearest")).groupBy("state", "raw_name").agg(
        F.min("distance").alias("distance"), ((F.count(F.lit(1)) == 1) & F.bool_and(sure)).alias("sure"),
        F.min(F.struct("fips", "display_name")).alias("county"))
    status = F.when(F.col("distance").isNull() | (F.col("distance") > most), "none").when(F.col("sure"), "match").otherwise("ambiguous")
    named = lambda c: F.when(F.col("status") == "match", F.col("county")[c]).alias(c)
    return unmatched.select("state", "raw_name").join(found, ["state", "raw_name"], "left").withColumn("status", status) \
        .select("state", "raw_name", "status", "distance", named("fips"), named("display_name"))
