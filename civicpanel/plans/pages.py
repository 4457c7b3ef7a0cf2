"""The dashboard's county pages, prepared for all counties at once.

A page holds the county panel rows and the ZIP panel rows of one county. Both
tables are stored with one folder per page, so a page is read without
searching other counties' rows. Pages are told apart by state and county slug;
display names repeat between states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE = ["page_state", "page_county"]


def on_pages(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows of a panel with the page that they belong to; rows without a coded county are on none."""
    pages = codes.where(F.col("fips").isNotNull()).select(
        "state", "fips", F.col("state").alias("page_state"), F.col("county").alias("page_county"))
    return rows.join(pages, ["state", "fips"]).select(*rows.columns, *PAGE)


def page(rows: DataFrame, state: str, county: str) -> DataFrame:
    """One page's rows of a stored table; only its own folder is read."""
    return rows.where((F.col("page_state") == state) & (F.col("page_county") == county)).drop(*PAGE)


def page_index(codes: DataFrame, panel: DataFrame, zips: DataFrame) -> DataFrame:
    """What each page holds, also for counties without data."""
    days = panel.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("panel_rows"), F.max("date").alias("last_date"))
    areas = zips.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("zip_rows"), F.count_distinct("zip").alias("zips"))
    counties = codes.where(F.col("fips").isNotNull()).select(
        F.col("state").alias("page_state"), F.col("county").alias("page_county"), "fips", F.col("display_name").alias("name"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return counties.join(days, PAGE, "left").join(areas, PAGE, "left").select(
        F.col("page_state").alias("state"), F.col("page_county").alias("county"), "fips", "name",
        number("panel_rows"), number("zip_rows"), number("zips"), "last_date")
