"""Facility-by-week hospital reports: cleaning, de-duplication and roll-ups.

The facility file is the largest input and grows with the number of
facilities. De-duplication is one aggregation by (hospital_pk, week),
roll-ups aggregate before any join, and the
county-by-week grid is built from small distinct sets (counties of a state,
weeks seen in that state) before the measures are joined to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.functions.dates import parse_week
from civicpanel.functions.numbers import SUPPRESSED, per_capita, safe_ratio, sentinel_to_null
from civicpanel.operators.aggregate import filter_latest
from civicpanel.operators.clean import paired_present
from civicpanel.operators.rank import top_n_per_group
from civicpanel.operators.reshape import upsample_weekly

MEASURES = [
    "total_beds_avg", "adult_inpatient_beds_avg", "adult_inpatient_occupied_avg",
    "adult_icu_beds_avg", "adult_icu_occupied_avg", "covid_inpatients_avg",
    "adult_covid_admissions_sum", "inpatient_beds_avg", "inpatient_beds_used_avg", "icu_beds_avg",
    "icu_beds_used_avg", "adult_covid_hospitalized_avg", "adult_covid_icu_avg",
    "pediatric_covid_hospitalized_avg", "pediatric_covid_admissions_sum",
]
FACILITY_COLUMNS = [
    "hospital_pk", "collection_week", "state", "hospital_name", "address", "city", "zip",
    "hospital_subtype", "fips_code", "is_metro_micro", "total_beds_avg", "adult_inpatient_beds_avg",
    "adult_inpatient_occupied_avg", "adult_icu_beds_avg", "adult_icu_occupied_avg",
    "covid_inpatients_avg", "adult_covid_admissions_sum", "updated_at", "inpatient_beds_avg",
    "inpatient_beds_used_avg", "icu_beds_avg", "icu_beds_used_avg", "adult_covid_hospitalized_avg",
    "adult_covid_icu_avg", "pediatric_covid_hospitalized_avg", "pediatric_covid_admissions_sum",
]
# Measures carry at most a few decimals; summing them as decimals is exact, so
# totals do not depend on how rows are split into partitions.
EXACT = "decimal(28,6)"
INPATIENT = ("adult_inpatient_beds_avg", "adult_inpatient_occupied_avg")
ICU = ("adult_icu_beds_avg", "adult_icu_occupied_avg")
CAPACITY = [*INPATIENT, *ICU]
WEEKLY_COLUMNS = ["county", "fips", "collection_week", "inpatient_beds", "inpatient_beds_occupied",
                  "inpatient_percent_occupied", "icu_beds", "icu_beds_occupied", "icu_percent_occupied"]


def exact_sum(c) -> F.Column:
    """Sum of a double measure computed exactly, returned as a double (NULL if none)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(EXACT)).cast("double")


def with_week(facilities: DataFrame) -> DataFrame:
    """Parse collection_week to a date and drop rows whose week is unreadable."""
    return facilities.withColumn("collection_week", parse_week("collection_week")) \
        .where(F.col("collection_week").isNotNull())


def facility_dedup(facilities: DataFrame, columns: Sequence[str] = FACILITY_COLUMNS) -> DataFrame:
    """One current report per (hospital_pk, week): the row with the greatest updated_at.

    Rows equal in hospital_pk, week and updated_at are copies, so the latest
    row of a group is unique up to repeats. ``max_by`` picks it in an
    aggregation that sorts, because it carries whole rows. Few reports are
    replaced, so rows are brought together first and sorted only there; only
    ``columns`` are carried.
    """
    rows = with_week(facilities).repartition("hospital_pk", "collection_week")
    others = [c for c in columns if c not in ("hospital_pk", "collection_week")]
    best = F.max_by(F.struct(*others), F.col("updated_at"))
    return (rows.groupBy("hospital_pk", "collection_week").agg(best.alias("r"))
            .select("hospital_pk", "collection_week", *[F.col("r")[c].alias(c) for c in others])
            .select(*columns))


def facilities_of_state(facilities: DataFrame, state: str) -> DataFrame:
    """All rows of the facilities that report in ``state`` (any state's rows).

    De-duplication is by facility and week across states, so a facility's
    rows elsewhere may supersede its rows here; keeping every row of the
    state's facilities gives the same result as de-duplicating the whole file.
    """
    pks = facilities.where(F.col("state") == F.lit(state)).select("hospital_pk").distinct()
    return facilities.join(pks, "hospital_pk", "left_semi")


def clean_capacity(dedup: DataFrame) -> DataFrame:
    """Read sentinels as missing and drop rows with a half-missing capacity pair."""
    df = dedup.withColumns({c: sentinel_to_null(c) for c in CAPACITY})
    return df.where(paired_present(*INPATIENT) & paired_present(*ICU))


def _weekly_measures(groups: DataFrame) -> DataFrame:
    return groups.select(
        *[c for c in groups.columns if c not in CAPACITY],
        F.col("adult_inpatient_beds_avg").alias("inpatient_beds"),
        F.col("adult_inpatient_occupied_avg").alias("inpatient_beds_occupied"),
        safe_ratio("adult_inpatient_occupied_avg", "adult_inpatient_beds_avg").alias("inpatient_percent_occupied"),
        F.col("adult_icu_beds_avg").alias("icu_beds"),
        F.col("adult_icu_occupied_avg").alias("icu_beds_occupied"),
        safe_ratio("adult_icu_occupied_avg", "adult_icu_beds_avg").alias("icu_percent_occupied"),
    )


def county_weeks(groups: DataFrame, codes: DataFrame) -> DataFrame:
    """The rows of ``groups`` (state, fips, collection_week, ...) on the full grid of counties and weeks.

    Every coded county of a state gets a row for every week seen in that
    state's groups, with NULL measures where it had no group.
    """
    weeks = groups.select("state", "collection_week").distinct()
    counties = codes.where(F.col("fips").isNotNull()).select("state", "county", "fips")
    return counties.join(weeks, "state", "inner").join(groups, ["state", "fips", "collection_week"], "left")


def hospital_weekly_all_states(dedup: DataFrame, codes: DataFrame) -> DataFrame:
    """County-by-week capacity and occupancy for every state.

    Per (state, week, fips_code) the four measures are summed over present
    values (0 when none is present).
    """
    groups = clean_capacity(dedup).groupBy("state", "collection_week", F.col("fips_code").alias("fips")).agg(
        *[F.coalesce(exact_sum(c), F.lit(0.0)).alias(c) for c in CAPACITY])
    return county_weeks(_weekly_measures(groups), codes).select("state", *WEEKLY_COLUMNS)


def hospital_weekly_as_known(facilities: DataFrame, codes: DataFrame, known_on: Callable[[Column, Column], Column],
                             label: Callable[[Column, Column], Column]) -> DataFrame:
    """The weekly roll-up as it stood on several days.

    A report holds from its release until that of the facility's next report
    on the same week. ``known_on`` turns these two times into the array of
    days on which it counts, and ``label`` names a state as of such a day, as
    ``codes`` does. Reports that count on the same days are summed up first,
    so only sums are repeated per day.
    """
    report = ["hospital_pk", "collection_week"]
    rows = with_week(facilities.select(*report, "state", "fips_code", "updated_at", *CAPACITY)).repartition(*report) \
        .dropDuplicates([*report, "updated_at"])
    following = F.lead("updated_at").over(Window.partitionBy(*report).orderBy("updated_at"))
    rows = clean_capacity(rows.withColumn("days", known_on(F.col("updated_at"), following))).where(F.size("days") > 0)
    sums = rows.groupBy("state", "collection_week", "fips_code", "days").agg(*[F.sum(F.col(c).cast(EXACT)).alias(c) for c in CAPACITY])
    groups = sums.withColumn("day", F.explode("days")).groupBy(
        label(F.col("day"), F.col("state")).alias("state"), "collection_week", F.col("fips_code").alias("fips")).agg(
        *[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c) for c in CAPACITY])
    return county_weeks(_weekly_measures(groups), codes).select("state", *WEEKLY_COLUMNS)


def hospital_weekly_bounds(dedup: DataFrame, codes: DataFrame, highest: float = 4.0) -> DataFrame:
    """Lowest and highest county-by-week capacity and occupancy, where suppressed values may be 0 to ``highest``.

    Only truly missing values make a pair half missing. The lowest share
    divides the lowest occupied number by the highest capacity, and vice versa.
    """
    hidden = lambda c: F.coalesce(F.col(c) == SUPPRESSED, F.lit(False))
    ends = {"low": 0.0, "high": highest}
    sums = [F.coalesce(exact_sum(F.when(hidden(c), F.lit(value)).otherwise(F.col(c))), F.lit(0.0)).alias(f"{c}_{end}")
            for c in CAPACITY for end, value in ends.items()]
    groups = dedup.where(paired_present(*INPATIENT) & paired_present(*ICU)) \
        .groupBy("state", "collection_week", F.col("fips_code").alias("fips")) \
        .agg(F.sum(sum(hidden(c).cast("bigint") for c in CAPACITY)).alias("suppressed"), *sums)

    def measures(pair: tuple[str, str], name: str) -> list[Column]:
        beds, occupied = pair
        return [*[F.col(f"{beds}_{e}").alias(f"{name}_beds_{e}") for e in ends],
                *[F.col(f"{occupied}_{e}").alias(f"{name}_beds_occupied_{e}") for e in ends],
                safe_ratio(f"{occupied}_low", f"{beds}_high").alias(f"{name}_percent_occupied_low"),
                safe_ratio(f"{occupied}_high", f"{beds}_low").alias(f"{name}_percent_occupied_high")]

    return county_weeks(groups, codes).select("state", "county", "fips", "collection_week", "suppressed",
                                              *measures(INPATIENT, "inpatient"), *measures(ICU, "icu"))


def hospital_weekly(dedup_of_state: DataFrame, codes: DataFrame, state: str) -> DataFrame:
    """County-by-week occupancy of one state (``dedup_of_state`` may hold other states)."""
    rows = dedup_of_state.where(F.col("state") == F.lit(state))
    out = hospital_weekly_all_states(rows, codes.where(F.col("state") == F.lit(state)))
    return out.select(*WEEKLY_COLUMNS)


def hospital_latest(weekly: DataFrame) -> DataFrame:
    """Rows at the greatest collection_week of the whole weekly table."""
    return filter_latest(weekly, "collection_week")


def hospital_daily(weekly: DataFrame) -> DataFrame:
    """Each county-week's two shares copied onto the seven days of its week."""
    keys = [c for c in ("state",) if c in weekly.columns]
    df = upsample_weekly(weekly, "collection_week", "date")
    return df.select(*keys, "county", "fips", "date", "inpatient_percent_occupied", "icu_percent_occupied")


def facility_latest(facilities: DataFrame, state: str) -> DataFrame:
    """The state's raw rows of its latest readable week, repeats and revisions included."""
    rows = facilities.where(F.col("state") == F.lit(state)).withColumn("week", parse_week("collection_week"))
    rows = rows.where(F.col("week").isNotNull())
    latest = rows.agg(F.max("week").alias("week"))
    df = rows.join(F.broadcast(latest), "week", "left_semi")
    return df.select("hospital_pk", "week", "fips_code", "updated_at", *CAPACITY)


CHECKS = ["bad_week", "no_fips", "sentinel", "half_missing_inpatient", "half_missing_icu",
          "repeated", "superseded"]


def facility_flags(facilities: DataFrame) -> DataFrame:
    """Raw rows with one boolean per row-level check."""
    def missing(c):
        return F.col(c).isNull() | (F.col(c) == F.lit(float(SUPPRESSED)))

    sentinel = F.lit(False)
    for c in MEASURES:
        sentinel = sentinel | F.coalesce(F.col(c) == F.lit(float(SUPPRESSED)), F.lit(False))
    return facilities.withColumns({
        "week": parse_week("collection_week"),
        "bad_week": parse_week("collection_week").isNull(),
        "no_fips": F.col("fips_code").isNull(),
        "sentinel": sentinel,
        "half_missing_inpatient": missing(INPATIENT[0]) != missing(INPATIENT[1]),
        "half_missing_icu": missing(ICU[0]) != missing(ICU[1]),
    })


def facility_check(facilities: DataFrame) -> DataFrame:
    """Per state, the number of raw rows failing each of the seven checks.

    The file is read once: copies of a report are counted together, and the
    narrow counts that result are compared with the facility's latest release.
    """
    flags = facility_flags(facilities)
    # Rows equal in (collection_week, hospital_pk, updated_at) are copies.
    reports = flags.groupBy("state", "hospital_pk", "collection_week", "week", "updated_at").agg(
        F.count(F.lit(1)).alias("copies"), *[F.count_if(c).alias(c) for c in CHECKS[:5]])
    latest = F.max("updated_at").over(Window.partitionBy("hospital_pk", "week"))
    old = F.col("week").isNotNull() & (F.col("updated_at") < latest)
    reports = reports.withColumns({"repeated": F.col("copies") - 1, "superseded": F.when(old, F.col("copies"))})
    counts = reports.groupBy("state").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in CHECKS])
    return counts.select("state", F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("rows")) for c in CHECKS])).alias("c")) \
        .select("state", "c.check", "c.rows")


def facility_quarantine(facilities: DataFrame) -> DataFrame:
    """Raw rows the roll-up cannot use, with the list of checks they fail."""
    flags = facility_flags(facilities)
    failed = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in
                                       ("bad_week", "no_fips", "half_missing_inpatient", "half_missing_icu")]))
    return (flags.withColumn("failed_checks", failed)
            .where(F.size("failed_checks") > 0)
            .select(*FACILITY_COLUMNS, "failed_checks"))


def facility_reporting_completeness(facilities: DataFrame) -> DataFrame:
    """Share of the state's facilities known so far that reported each week."""
    seen = with_week(facilities).select("state", "collection_week", "hospital_pk").distinct()
    reporting = seen.groupBy("state", "collection_week").agg(F.count(F.lit(1)).alias("reporting"))
    firsts = (seen.groupBy("state", "hospital_pk").agg(F.min("collection_week").alias("collection_week"))
              .groupBy("state", "collection_week").agg(F.count(F.lit(1)).alias("new_known")))
    df = reporting.join(firsts, ["state", "collection_week"], "left")
    w = Window.partitionBy("state").orderBy("collection_week").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("known", F.sum(F.coalesce("new_known", F.lit(0))).over(w))
    return df.select("state", "collection_week", F.col("reporting").cast("bigint"),
                     F.col("known").cast("bigint"),
                     (F.col("reporting") / F.col("known")).alias("share"))


def reporting_gap_runs(facilities: DataFrame) -> DataFrame:
    """Runs of consecutive unreported weeks between a facility's first and last report."""
    weeks = with_week(facilities).select("hospital_pk", "collection_week").distinct()
    w = Window.partitionBy("hospital_pk").orderBy("collection_week")
    df = weeks.withColumn("next_week", F.lead("collection_week").over(w))
    gap = F.floor(F.datediff("next_week", "collection_week") / 7) - 1
    df = df.withColumn("weeks", gap.cast("int")).where(F.col("weeks") > 0)
    return df.select("hospital_pk", F.date_add("collection_week", 7).alias("gap_start"),
                     F.date_add("collection_week", F.col("weeks") * 7).alias("gap_end"), "weeks")


def county_occupancy_rank(weekly_all: DataFrame, n: int = 3) -> DataFrame:
    """Counties with the fullest ICUs per state and week; ties share a rank."""
    df = weekly_all.where(F.col("icu_percent_occupied").isNotNull())
    df = top_n_per_group(df, ["state", "collection_week"], [F.desc("icu_percent_occupied")], n, ties=True)
    return df.select("state", "collection_week", "fips", "county", F.col("rank").cast("int"),
                     "icu_percent_occupied")


def state_weekly_occupancy(weekly_all: DataFrame) -> DataFrame:
    """State-by-week occupancy as the ratio of summed county beds."""
    df = weekly_all.groupBy("state", "collection_week").agg(
        exact_sum("inpatient_beds").alias("inpatient_beds"),
        exact_sum("inpatient_beds_occupied").alias("inpatient_beds_occupied"),
        exact_sum("icu_beds").alias("icu_beds"),
        exact_sum("icu_beds_occupied").alias("icu_beds_occupied"),
        F.count("inpatient_beds").alias("counties_reporting"))
    return df.select("state", "collection_week", "inpatient_beds", "inpatient_beds_occupied",
                     safe_ratio("inpatient_beds_occupied", "inpatient_beds").alias("inpatient_percent_occupied"),
                     "icu_beds", "icu_beds_occupied",
                     safe_ratio("icu_beds_occupied", "icu_beds").alias("icu_percent_occupied"),
                     F.col("counties_reporting").cast("bigint"))


def hospital_covid_weekly(dedup: DataFrame, population: DataFrame) -> DataFrame:
    """County-by-week COVID inpatients and adult admissions, also per 100k residents."""
    df = dedup.select("state", F.col("fips_code").alias("fips"), "collection_week",
                      sentinel_to_null("covid_inpatients_avg").alias("covid"),
                      sentinel_to_null("adult_covid_admissions_sum").alias("adm"))
    pop = population.select("fips", "population")
    g = df.join(pop.select("fips"), "fips", "left_semi").groupBy("state", "fips", "collection_week").agg(
        F.count(F.lit(1)).alias("facilities"), exact_sum("covid").alias("covid_patients"),
        exact_sum("adm").alias("admissions"))
    g = g.join(pop, "fips", "inner")
    return g.select("state", "fips", "collection_week", F.col("facilities").cast("bigint"),
                    "covid_patients", "admissions",
                    per_capita("covid_patients", "population").alias("covid_patients_100k"),
                    per_capita("admissions", "population").alias("admissions_100k"))


def facility_week_changes(dedup: DataFrame) -> DataFrame:
    """Week-over-week change of each facility's occupied inpatient and ICU beds."""
    df = dedup.select("hospital_pk", "collection_week", "state",
                      sentinel_to_null(INPATIENT[1]).alias("inp"), sentinel_to_null(ICU[1]).alias("icu"))
    w = Window.partitionBy("hospital_pk").orderBy("collection_week")
    return df.select("hospital_pk", "collection_week", "state",
                     F.lag("collection_week").over(w).alias("prev_week"),
                     (F.col("inp") - F.lag("inp").over(w)).alias("inpatient_change"),
                     (F.col("icu") - F.lag("icu").over(w)).alias("icu_change"))


def occupancy_quantiles_approx(dedup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of inpatient occupancy per state-week.

    ``percentile_approx`` keeps a mergeable summary per group, so a large state
    is combined from partial summaries instead of being sorted in one task;
    its rank error is at most n / accuracy.
    """
    beds, occ = (F.col(c) for c in INPATIENT)
    ok = (beds.isNotNull() & occ.isNotNull() & (beds != F.lit(float(SUPPRESSED)))
          & (occ != F.lit(float(SUPPRESSED))) & (beds > 0))
    df = dedup.where(ok).select("state", "collection_week", (occ / beds).alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    g = df.groupBy("state", "collection_week").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("state", "collection_week", F.col("n").cast("bigint"),
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def facility_count_approx(facilities: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct facilities per state-week from a mergeable HLL sketch.

    Sketches combine map-side and across partitions; small groups stay in the
    sketch's exact list/set modes.
    """
    rows = with_week(facilities).select("state", "collection_week", "hospital_pk")
    g = rows.groupBy("state", "collection_week").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("hospital_pk", lg_config_k)).alias("facilities"))
    return g.select("state", "collection_week", F.col("facilities").cast("bigint"))


def revision_sample(facilities: DataFrame, fraction: float = 0.01, seed: int = 20201231) -> DataFrame:
    """Reproducible Bernoulli sample of distinct rows for manual audit.

    Each row's keep decision is a hash of its content and the seed, so it does
    not depend on partitioning or task order and copies of a row agree; the
    sample is taken before the distinct, which then shuffles only kept rows.
    Rows equal in (collection_week, hospital_pk, updated_at) are copies, so
    those columns identify a distinct row.
    """
    cols = ["hospital_pk", "collection_week", "state", "updated_at"]
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), "hospital_pk", "collection_week", "updated_at"), F.lit(buckets))
    keep = h < F.lit(int(fraction * buckets))
    return facilities.select(*cols).where(keep).distinct()


def county_weekly_alignment(weekly_all: DataFrame, cases: DataFrame) -> DataFrame:
    """Each county-week's occupancy next to the new cases of its seven days."""
    weeks = weekly_all.select("state", "fips", "collection_week", "inpatient_percent_occupied",
                              "icu_percent_occupied")
    days = upsample_weekly(weeks.select("state", "fips", "collection_week"), "collection_week", "date")
    c = cases.select("state", "fips", "date", "new_cases")
    sums = (days.join(c, ["state", "fips", "date"], "inner")
            .groupBy("state", "fips", "collection_week")
            .agg(F.sum("new_cases").alias("new_cases_week"), F.count(F.lit(1)).alias("days")))
    df = weeks.join(sums, ["state", "fips", "collection_week"], "left")
    return df.select("state", "fips", "collection_week", "inpatient_percent_occupied",
                     "icu_percent_occupied", F.col("new_cases_week").cast("bigint"),
                     F.coalesce(F.col("days"), F.lit(0)).cast("int").alias("days"))


def case_admission_lag(admissions: DataFrame, cases: DataFrame, most_weeks: int = 4, least_pairs: int = 8) -> DataFrame:
    """How well each state's new cases foretell its hospital admissions 0 to ``most_weeks`` weeks later.

    ``admissions`` is hospital_covid_weekly, ``cases`` county_cases. A week's
    admissions are paired with the cases of the seven days that start the
    given number of weeks earlier; both must be known.
    """
    weekly = admissions.groupBy("state", "collection_week").agg(F.sum("admissions").alias("admissions"))
    daily = cases.groupBy("state", "date").agg(F.sum("new_cases").alias("cases"))
    ahead = Window.partitionBy("state").orderBy(F.unix_date("date")).rangeBetween(0, 6)
    sums = daily.select("state", F.col("date").alias("start"), F.count(F.lit(1)).over(ahead).alias("days"),
                        F.sum("cases").over(ahead).alias("cases")).where("days = 7")
    states = weekly.select("state").distinct().join(daily.select("state").distinct(), "state")
    lags = F.explode(F.sequence(F.lit(0), F.lit(most_weeks)))
    pairs = weekly.withColumn("lag_weeks", lags).withColumn("start", F.date_sub("collection_week", 7 * F.col("lag_weeks"))) \
        .join(sums, ["state", "start"]).where("admissions IS NOT NULL AND cases IS NOT NULL")
    varied = lambda c: F.min(c) != F.max(c)
    correlation = F.try_divide(F.covar_pop("admissions", "cases"), F.stddev_pop("admissions") * F.stddev_pop("cases"))
    found = pairs.groupBy("state", "lag_weeks").agg(F.count(F.lit(1)).alias("weeks"), F.when(
        (F.count(F.lit(1)) >= least_pairs) & varied("admissions") & varied("cases"), correlation).alias("correlation"))
    rows = states.withColumn("lag_weeks", lags).join(found, ["state", "lag_weeks"], "left")
    rank = F.row_number().over(Window.partitionBy("state").orderBy(F.desc_nulls_last("correlation"), "lag_weeks"))
    return rows.select("state", "lag_weeks", F.coalesce("weeks", F.lit(0)).cast("bigint").alias("weeks"), "correlation",
                       ((rank == 1) & F.col("correlation").isNotNull()).alias("best"))
