"""The county panel as it stood on past days.

A page counts from the day it landed, a fetch once it was complete, and a
hospital report from its release until that of its next revision. These
intervals are turned into the few asked days on which something counts, so no
row is compared with another row's times. A state as of a day is then treated
as a state of its own, and the panel's usual builders make all days at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.plans import county, hospital
from civicpanel.session import materialize
from civicpanel.sources.feeds import fetch_features, latest_fetch, page_rows, page_status_from_rows


def state_on(day: Column, state: Column) -> Column:
    """Name of a state as of a day; ``split_state`` takes it apart."""
    return F.concat(day.cast("string"), state)


def split_state(named: Column) -> tuple[Column, Column]:
    return F.substring(named, 1, 10).cast("date"), F.substring(named, 11, 1 << 20)


def days_known(days: Sequence[dt.date], since: Column, until: Column | None = None) -> Column:
    """The days whose first moment (UTC) comes after ``since`` and not after ``until`` (null: open)."""
    def known(day: Column) -> Column:
        start = day.cast("timestamp")
        return (since < start) if until is None else (since < start) & F.coalesce(until >= start, F.lit(True))
    return F.filter(F.array(*[F.lit(d) for d in days]), known)


def features_as_known(pages: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Features of the latest fetches known on each day, with the states named for it."""
    rows = page_rows(pages, "landed_at").withColumn("day", F.explode(days_known(days, F.col("landed_at")))).drop("landed_at")
    status = materialize(page_status_from_rows(rows, per=["day"]), "page-status-by-day")
    chosen = materialize(latest_fetch(status, per=["day"]).select("day", "fetch_id", "n_features"), "fetches-by-day")
    wanted = status.join(chosen, ["day", "fetch_id"], "left_semi").select("fetch_id", "page_no", "ordinal_offset").distinct()
    known = fetch_features(pages, wanted).join(chosen, "fetch_id").where(F.col("ordinal") < F.col("n_features"))
    return known.withColumn("state", state_on(F.col("day"), F.col("state"))).drop("day", "n_features")


def county_panel_as_known(pages: DataFrame, facilities: DataFrame, codes: DataFrame, population: DataFrame,
                          days: Sequence[dt.date]) -> DataFrame:
    """The county panel's rows for each day in ``days``, in the column as_of."""
    features = materialize(features_as_known(pages, days), "features-by-day")
    codes = codes.withColumn("state", F.explode(F.transform(F.array(*[F.lit(d) for d in days]), lambda d: state_on(d, F.col("state")))))
    weekly = hospital.hospital_weekly_as_known(facilities, codes, lambda since, until: days_known(days, since, until), state_on)
    panel = county.county_panel(
        county.county_cases(features, codes, population), county.county_deaths(features, codes), county.county_tests(features, codes),
        county.county_positivity(features, codes), hospital.hospital_daily(weekly))
    day, state = split_state(F.col("state"))
    return panel.select(day.alias("as_of"), state.alias("state"), *[c for c in panel.columns if c != "state"])
