"""Reference SQL (DuckDB dialect) of the jobs that estimate, audit and share out figures.

As in ``reference_sql``, each statement is written independently of its Spark plan.
"""

from __future__ import annotations

from civicpanel.plans.reference_sql import (
    AGE_DAILY_CTE, COUNTY_CASES_CTE, COUNTY_PANEL_SQL, DEDUP_CTE, PAGES_CTE, ZIP_CROSSWALK_ALL_CTE, ZIP_PANEL_CTE,
    ZIP_PANEL_SQL, _long, _with,
)

COUNTY_PAGE_EXPORT_SQL = f"""
SELECT k.state, k.county, k.fips, k.display_name AS name, coalesce(p.n, 0) AS panel_rows, coalesce(z.n, 0) AS zip_rows,
       coalesce(z.zips, 0) AS zips, p.last_date
FROM county_codes k
LEFT JOIN (SELECT state, fips, count(*) AS n, max(date) AS last_date FROM ({COUNTY_PANEL_SQL}) GROUP BY ALL) p
       ON p.state = k.state AND p.fips = k.fips
LEFT JOIN (SELECT state, fips, count(*) AS n, count(DISTINCT zip) AS zips FROM ({ZIP_PANEL_SQL}) GROUP BY ALL) z
       ON z.state = k.state AND z.fips = k.fips
WHERE k.fips IS NOT NULL
"""

# The panel over what had landed and been released before each day.
COUNTY_PANEL_AS_KNOWN_SQL = "\nUNION ALL\n".join(f"""
SELECT DATE '{day}' AS as_of, * FROM (
    WITH feed_pages AS (SELECT * FROM memory.main.feed_pages WHERE landed_at < TIMESTAMP '{day}'),
         facility_weeks AS (SELECT * FROM memory.main.facility_weeks WHERE updated_at < TIMESTAMP '{day}')
    SELECT * FROM ({COUNTY_PANEL_SQL}))""" for day in (
        "2020-08-01", "2020-09-01", "2020-10-01", "2020-11-01", "2020-12-01", "2021-01-01", "2021-02-01"))

CASE_NOWCAST_SQL = _with(PAGES_CTE, f"""
case_pages AS (
    SELECT p.fetch_id, p.state, p.body, p.n_features, f.n_features AS days, l.fetch_id IS NOT NULL AS latest,
           coalesce(sum(p.n_features) OVER (PARTITION BY p.fetch_id ORDER BY p.page_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM page_info p JOIN fetch_info f ON f.fetch_id = p.fetch_id AND f.complete AND f.feed = 'county_cases'
    LEFT JOIN latest l ON l.fetch_id = p.fetch_id),
case_days AS (
    SELECT fetch_id, state, latest, CAST(off + pos AS INTEGER) AS day, CAST(days - 1 - off - pos AS INTEGER) AS age,
           json_extract(feat, '$.attributes') AS attrs
    FROM (SELECT *, unnest(json_extract(body, '$.features[*]')) AS feat,
                 unnest(generate_series(0, CAST(n_features AS BIGINT) - 1)) AS pos FROM case_pages WHERE n_features > 0)),
said AS (
    SELECT d.fetch_id, d.state, k.fips, d.latest, d.day, d.age, {_long("(e.value ->> '$')")} AS cases
    FROM case_days d, json_each(d.attrs) AS e
    JOIN county_codes k ON k.state = d.state AND lower(k.county) = lower(e.key) AND k.fips IS NOT NULL),
changes AS (
    SELECT a.*, greatest(a.cases - b.cases, 0 * (a.cases - b.cases)) AS new
    FROM said a LEFT JOIN said b ON b.fetch_id = a.fetch_id AND b.fips = a.fips AND b.day = a.day - 1),
factors AS (
    SELECT o.state, o.age, sum(l.new) AS settled, sum(o.new) AS early
    FROM changes o JOIN changes l ON l.latest AND NOT o.latest AND l.state = o.state AND l.fips = o.fips AND l.day = o.day AND l.age >= 14
    WHERE o.new IS NOT NULL AND l.new IS NOT NULL GROUP BY o.state, o.age)""") + """
SELECT c.state, c.fips, CAST(DATE '2020-03-15' + c.day AS DATE) AS date, c.age, c.new AS reported,
       CASE WHEN f.settled > 0 AND f.early > 0 THEN CAST(f.settled AS DOUBLE) / CAST(f.early AS DOUBLE) ELSE 1.0 END AS factor,
       c.new * CASE WHEN f.settled > 0 AND f.early > 0 THEN CAST(f.settled AS DOUBLE) / CAST(f.early AS DOUBLE) ELSE 1.0 END AS estimate
FROM changes c LEFT JOIN factors f ON f.state = c.state AND f.age = c.age
WHERE c.latest AND c.age < 14
"""


def _bound(column: str, value: int) -> str:
    return (f"coalesce(CAST(sum(CAST(CASE WHEN {column} = -999999 THEN {value} ELSE {column} END AS DECIMAL(28,6))) AS DOUBLE), 0)")


HOSPITAL_WEEKLY_BOUNDS_SQL = _with(DEDUP_CTE, f"""
usable AS (
    SELECT state, collection_week, fips_code AS fips, adult_inpatient_beds_avg AS ib, adult_inpatient_occupied_avg AS io,
           adult_icu_beds_avg AS cb, adult_icu_occupied_avg AS co
    FROM dedup WHERE (ib IS NULL) = (io IS NULL) AND (cb IS NULL) = (co IS NULL)),
totals AS (
    SELECT state, collection_week, fips,
           CAST(sum(coalesce(CAST(ib = -999999 AS INTEGER), 0) + coalesce(CAST(io = -999999 AS INTEGER), 0)
                    + coalesce(CAST(cb = -999999 AS INTEGER), 0) + coalesce(CAST(co = -999999 AS INTEGER), 0)) AS BIGINT) AS suppressed,
           {_bound('ib', 0)} AS ib0, {_bound('ib', 4)} AS ib4, {_bound('io', 0)} AS io0, {_bound('io', 4)} AS io4,
           {_bound('cb', 0)} AS cb0, {_bound('cb', 4)} AS cb4, {_bound('co', 0)} AS co0, {_bound('co', 4)} AS co4
    FROM usable GROUP BY ALL)""") + """
SELECT k.state, k.county, k.fips, w.collection_week, t.suppressed,
       ib0 AS inpatient_beds_low, ib4 AS inpatient_beds_high, io0 AS inpatient_beds_occupied_low, io4 AS inpatient_beds_occupied_high,
       io0 / nullif(ib4, 0) AS inpatient_percent_occupied_low, io4 / nullif(ib0, 0) AS inpatient_percent_occupied_high,
       cb0 AS icu_beds_low, cb4 AS icu_beds_high, co0 AS icu_beds_occupied_low, co4 AS icu_beds_occupied_high,
       co0 / nullif(cb4, 0) AS icu_percent_occupied_low, co4 / nullif(cb0, 0) AS icu_percent_occupied_high
FROM county_codes k JOIN (SELECT DISTINCT state, collection_week FROM usable) w ON w.state = k.state
LEFT JOIN totals t ON t.state = k.state AND t.fips = k.fips AND t.collection_week = w.collection_week
WHERE k.fips IS NOT NULL
"""

ZIP_CASES_SHARED_SQL = _with(PAGES_CTE, ZIP_CROSSWALK_ALL_CTE, ZIP_PANEL_CTE, """
weights AS (
    SELECT state, zip, fips, county, CAST(round(greatest(coalesce(ratio, 0), 0) * 1000000000) AS HUGEINT) AS w FROM zx_rows),
dealt AS (
    SELECT state, zip, fips, county,
           CASE WHEN sum(w) OVER z > 0 THEN w WHEN fips = min(fips) OVER z THEN 1 ELSE 0 END AS w
    FROM weights WINDOW z AS (PARTITION BY state, zip)),
quotas AS (
    SELECT p.state, p.date, p.zip, d.fips, d.county, p.cases AS all_cases, p.cases * d.w AS top,
           sum(d.w) OVER (PARTITION BY p.state, p.zip, p.date) AS bottom
    FROM zip_panel_out p LEFT JOIN dealt d ON d.state = p.state AND d.zip = p.zip),
parts AS (
    SELECT *, top // CAST(bottom AS HUGEINT) AS whole, row_number() OVER (
        PARTITION BY state, zip, date ORDER BY top % CAST(bottom AS HUGEINT) DESC, fips) AS place
    FROM quotas)""") + """
SELECT state, date, zip, fips, county, CASE WHEN fips IS NULL THEN all_cases ELSE CAST(
    whole + CAST(place <= all_cases - sum(whole) OVER (PARTITION BY state, zip, date) AS INTEGER) AS BIGINT) END AS cases
FROM parts
"""

COUNTY_HOTSPOT_CLUSTERS_SQL = _with(PAGES_CTE, COUNTY_CASES_CTE, """
last AS (SELECT max(date) AS d FROM (SELECT date FROM county_cases_out GROUP BY date
         HAVING count(DISTINCT state) = (SELECT count(DISTINCT state) FROM county_cases_out))),
rates AS (
    SELECT * FROM (SELECT state, fips, sum(new_cases) / nullif(any_value(population), 0) * 100000.0 AS rate
                   FROM county_cases_out, last WHERE date BETWEEN d - 13 AND d GROUP BY state, fips) WHERE rate IS NOT NULL),
pairs AS (
    SELECT DISTINCT a.county_fips AS fips, b.county_fips AS other FROM zip_overlap a JOIN zip_overlap b ON a.zip = b.zip
    WHERE a.county_fips <> b.county_fips AND a.county_fips IN (SELECT fips FROM rates) AND b.county_fips IN (SELECT fips FROM rates)),
whole AS (SELECT count(*) AS n, avg(rate) AS m, stddev_pop(rate) AS s FROM rates),
sums AS (
    SELECT r.state, r.fips, r.rate, count(o.fips) AS neighbours, count(o.fips) + 1 AS k, r.rate + coalesce(sum(o.rate), 0) AS t
    FROM rates r LEFT JOIN pairs p ON p.fips = r.fips LEFT JOIN rates o ON o.fips = p.other
    GROUP BY r.state, r.fips, r.rate),
scores AS (
    SELECT state, fips, rate, neighbours,
           CASE WHEN n > 1 THEN (t - k * m) / nullif(s * sqrt(CAST(k * (n - k) AS DOUBLE) / (n - 1)), 0) END AS z
    FROM sums, whole)""").replace("WITH ", "WITH RECURSIVE ", 1) + """,
reached AS (
    SELECT fips, fips AS other FROM scores WHERE z >= 1.96
    UNION
    SELECT r.fips, p.other FROM reached r JOIN pairs p ON p.fips = r.other JOIN scores s ON s.fips = p.other AND s.z >= 1.96)
SELECT state, fips, d AS date, rate, neighbours, z, z >= 1.96 AS hot,
       (SELECT min(other) FROM reached r WHERE r.fips = s.fips) AS cluster
FROM scores s, last
"""

CASE_TREND_TEST_SQL = _with(PAGES_CTE, COUNTY_CASES_CTE, """
ends AS (SELECT state, max(date) AS d FROM county_cases_out GROUP BY state),
present AS (SELECT c.state, c.fips, c.county, c.population FROM county_cases_out c JOIN ends e ON e.state = c.state AND e.d = c.date),
points AS (
    SELECT c.state, c.fips, c.date, c.new_cases AS v FROM county_cases_out c JOIN ends e ON e.state = c.state
    WHERE c.date > e.d - 28 AND c.new_cases IS NOT NULL),
sizes AS (SELECT state, fips, count(*) AS n FROM points GROUP BY ALL),
pairs AS (
    SELECT a.state, a.fips, median((b.v - a.v) / (b.date - a.date)) AS slope, sum(sign(b.v - a.v)) AS s
    FROM points a JOIN points b ON a.state = b.state AND a.fips = b.fips AND a.date < b.date GROUP BY ALL),
ties AS (SELECT state, fips, sum(t * (t - 1) * (2 * t + 5)) AS t
         FROM (SELECT state, fips, v, count(*) AS t FROM points GROUP BY ALL) GROUP BY ALL),
tested AS (
    SELECT c.state, c.fips, c.county, CAST(coalesce(z.n, 0) AS INTEGER) AS n, c.population, p.slope,
           CASE WHEN p.s = 0 THEN 0.0 ELSE (p.s - sign(p.s)) / sqrt((z.n * (z.n - 1) * (2 * z.n + 5) - t.t) / 18.0) END AS z
    FROM present c LEFT JOIN sizes z USING (state, fips) LEFT JOIN pairs p USING (state, fips) LEFT JOIN ties t USING (state, fips))""") + """
SELECT state, fips, county, n, CASE WHEN n >= 10 THEN slope / nullif(population, 0) * 100000 END AS slope_100k,
       CASE WHEN n >= 10 THEN z END AS z,
       CASE WHEN n < 10 THEN NULL WHEN z >= 1.96 THEN 'rising' WHEN z <= -1.96 THEN 'falling' ELSE 'steady' END AS trend
FROM tested
"""

COUNTY_NAME_MATCHES_SQL = _with(PAGES_CTE, """
said AS (
    SELECT DISTINCT state, attrs ->> 'County' AS raw_name,
           replace(replace(replace(lower(attrs ->> 'County'), '.', ''), '''', ''), ' ', '_') AS slug
    FROM features WHERE feed = 'county_tests'),
odd_names AS (
    SELECT state, raw_name FROM said s WHERE NOT EXISTS (
        SELECT 1 FROM county_codes k WHERE k.state = s.state AND k.county = s.slug AND k.fips IS NOT NULL)),
unused AS (
    SELECT state, fips, display_name FROM county_codes k WHERE fips IS NOT NULL AND display_name IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM said s WHERE s.state = k.state AND s.slug = k.county)),
far AS (
    SELECT o.state, o.raw_name, u.fips, u.display_name, levenshtein(
        regexp_replace(trim(lower(o.raw_name)), ' +', ' ', 'g'), regexp_replace(trim(lower(u.display_name)), ' +', ' ', 'g')) AS d
    FROM odd_names o JOIN unused u ON u.state = o.state WHERE o.raw_name IS NOT NULL),
near AS (SELECT state, raw_name, min(d) AS d FROM far GROUP BY ALL),
sure AS (
    SELECT f.* FROM far f JOIN near n ON n.state = f.state AND n.raw_name = f.raw_name AND n.d = f.d
    WHERE f.d <= 2
      AND (SELECT count(*) FROM far g WHERE g.state = f.state AND g.raw_name = f.raw_name AND g.d = f.d) = 1
      AND NOT EXISTS (SELECT 1 FROM far g WHERE g.state = f.state AND g.fips = f.fips AND g.raw_name <> f.raw_name AND g.d <= f.d))""") + """
SELECT o.state, o.raw_name, CASE WHEN n.d IS NULL OR n.d > 2 THEN 'none' WHEN s.fips IS NULL THEN 'ambiguous' ELSE 'match' END AS status,
       CAST(n.d AS INTEGER) AS distance, s.fips, s.display_name
FROM odd_names o LEFT JOIN near n ON n.state = o.state AND n.raw_name = o.raw_name
LEFT JOIN sure s ON s.state = o.state AND s.raw_name = o.raw_name
"""

STATE_AGE_ADJUSTED_SQL = _with(PAGES_CTE, AGE_DAILY_CTE, """
people AS (SELECT * FROM group_population WHERE dimension = 'age'),
bands AS (SELECT grp, sum(population) / (SELECT sum(population) FROM people) AS weight FROM people GROUP BY grp),
last AS (SELECT max(date) AS d FROM (SELECT date FROM age_daily_out GROUP BY date
         HAVING count(DISTINCT state) = (SELECT count(DISTINCT state) FROM age_daily_out))),
grid AS (
    SELECT s.state, b.weight, a.cases / nullif(p.population, 0) AS cases, a.deaths / nullif(p.population, 0) AS deaths
    FROM (SELECT DISTINCT state FROM age_daily_out) s CROSS JOIN bands b CROSS JOIN last
    LEFT JOIN age_daily_out a ON a.state = s.state AND a.band = b.grp AND a.date = d
    LEFT JOIN people p ON p.state = s.state AND p.grp = b.grp)""") + """
SELECT state, d AS date, CASE WHEN count(cases) = count(*) THEN sum(weight * cases) * 100000 END AS cases_100k,
       CASE WHEN count(deaths) = count(*) THEN sum(weight * deaths) * 100000 END AS deaths_100k
FROM grid, last WHERE d IS NOT NULL GROUP BY state, d
"""

ANALYSIS_SQL = {
    "county_page_export": COUNTY_PAGE_EXPORT_SQL,
    "county_panel_as_known": COUNTY_PANEL_AS_KNOWN_SQL,
    "case_nowcast": CASE_NOWCAST_SQL,
    "hospital_weekly_bounds": HOSPITAL_WEEKLY_BOUNDS_SQL,
    "zip_cases_shared": ZIP_CASES_SHARED_SQL,
    "county_hotspot_clusters": COUNTY_HOTSPOT_CLUSTERS_SQL,
    "case_trend_test": CASE_TREND_TEST_SQL,
    "county_name_matches": COUNTY_NAME_MATCHES_SQL,
    "state_age_adjusted": STATE_AGE_ADJUSTED_SQL,
}
