"""Reference SQL (DuckDB dialect) stating what many jobs return.

Each constant reads the input tables as views under their own names and is
written independently of the Spark plans (JSON is read with DuckDB's own
functions), so tests that compare a job with its SQL check the job's meaning
rather than re-running its code. ``REFERENCE_SQL`` maps job names to SQL.
"""

from __future__ import annotations

# Decimal text read as a number, and the two count readings used by the feeds.
NUM_RE = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"


def _long(v: str) -> str:
    return (f"(CASE WHEN regexp_matches({v}, '^\\s*[+-]?\\d+\\s*$') THEN TRY_CAST(trim({v}) AS BIGINT) "
            f"WHEN regexp_matches({v}, {NUM_RE}) THEN TRY_CAST(trunc(TRY_CAST(trim({v}) AS DOUBLE)) AS BIGINT) END)")


def _double(v: str) -> str:
    return f"(CASE WHEN regexp_matches({v}, {NUM_RE}) THEN TRY_CAST(trim({v}) AS DOUBLE) END)"


def _long0(v: str) -> str:
    return f"coalesce({_long(v)}, 0)"


def _week(v: str) -> str:
    return (f"(CASE WHEN regexp_matches({v}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_matches({v}, '^\\d{{4}}/\\d{{2}}/\\d{{2}}$') THEN TRY_CAST(try_strptime({v}, '%Y/%m/%d') AS DATE) END)")


# ------------------------------------------------------------------ feed pages
PAGES_CTE = """
page_rows AS (
    SELECT fetch_id, page_no, any_value(state) AS state, any_value(feed) AS feed,
           any_value(fetched_at) AS fetched_at, any_value(http_status) AS http_status,
           any_value(body) AS body, count(*) AS copies
    FROM feed_pages GROUP BY fetch_id, page_no),
page_stat AS (
    SELECT *, CASE WHEN http_status <> 200 THEN 'http_error'
                   WHEN NOT json_valid(body) THEN 'bad_json'
                   WHEN coalesce(json_type(body, '$.features'), '') <> 'ARRAY' THEN 'bad_json'
                   ELSE 'ok' END AS status
    FROM page_rows),
page_info AS (
    SELECT *,
        CAST(CASE WHEN status = 'ok' THEN json_array_length(body, '$.features') END AS INTEGER) AS n_features,
        CASE WHEN status = 'ok' THEN NOT coalesce(
            CASE WHEN json_type(body, '$.exceededTransferLimit') = 'BOOLEAN'
                 THEN CAST(json_extract(body, '$.exceededTransferLimit') AS BOOLEAN) END, false) END AS is_last
    FROM page_stat),
fetch_info AS (
    SELECT fetch_id, any_value(state) AS state, any_value(feed) AS feed, max(fetched_at) AS fetched_at,
           CAST(count(*) AS INTEGER) AS n_pages, CAST(sum(n_features) AS BIGINT) AS n_features,
           (min(page_no) = 0 AND max(page_no) = count(*) - 1 AND bool_and(status = 'ok')
            AND count(*) FILTER (WHERE is_last AND page_no <> mp) = 0
            AND count(*) FILTER (WHERE is_last AND page_no = mp) = 1) AS complete
    FROM (SELECT *, max(page_no) OVER (PARTITION BY fetch_id) AS mp FROM page_info)
    GROUP BY fetch_id),
latest AS (
    SELECT state, feed, fetch_id, fetched_at, n_pages, n_features FROM fetch_info WHERE complete
    QUALIFY row_number() OVER (PARTITION BY state, feed ORDER BY fetched_at DESC, fetch_id DESC) = 1),
chosen AS (
    SELECT p.fetch_id, p.page_no, p.state, p.feed, p.body, p.n_features,
           coalesce(sum(p.n_features) OVER (PARTITION BY p.fetch_id ORDER BY p.page_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM page_info p JOIN latest l ON p.fetch_id = l.fetch_id),
features AS (
    SELECT state, feed, fetch_id, CAST(off + pos AS BIGINT) AS ordinal, json_extract(feat, '$.attributes') AS attrs
    FROM (SELECT state, feed, fetch_id, off, unnest(json_extract(body, '$.features[*]')) AS feat,
                 unnest(generate_series(0, CAST(n_features AS BIGINT) - 1)) AS pos
          FROM chosen WHERE n_features > 0)),
cells AS (
    SELECT state, feed, fetch_id, ordinal, e.key AS key,
           CASE WHEN e.type = 'NULL' THEN NULL WHEN e.type = 'VARCHAR' THEN e.value ->> '$'
                ELSE CAST(e.value AS VARCHAR) END AS value,
           CAST(row_number() OVER (PARTITION BY fetch_id, ordinal ORDER BY e.id) - 1 AS INTEGER) AS attr_pos
    FROM features, json_each(features.attrs) AS e
    WHERE e.key <> 'OBJECTID')"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


FEED_PAGE_CHECK_SQL = _with(PAGES_CTE) + """
SELECT p.fetch_id, p.page_no, p.state, p.feed, p.copies, p.status, p.n_features, p.is_last,
       f.complete AS fetch_complete
FROM page_info p JOIN fetch_info f ON p.fetch_id = f.fetch_id
"""

FEED_LATEST_FETCH_SQL = _with(PAGES_CTE) + """
SELECT l.state, l.feed, l.fetch_id, l.fetched_at, l.n_pages, l.n_features,
       c.complete_fetches, c.incomplete_fetches
FROM latest l JOIN (
    SELECT state, feed, CAST(count(*) FILTER (WHERE complete) AS BIGINT) AS complete_fetches,
           CAST(count(*) FILTER (WHERE NOT complete) AS BIGINT) AS incomplete_fetches
    FROM fetch_info GROUP BY state, feed) c ON l.state = c.state AND l.feed = c.feed
"""

FEED_FEATURES_SQL = _with(PAGES_CTE) + """
SELECT state, feed, fetch_id, ordinal, attr_pos,
       lower(regexp_replace(key, '([a-z])([A-Z])', '\\1_\\2', 'g')) AS name, value
FROM cells
"""

# ------------------------------------------------------------------ county feeds
COUNTY_CASES_CTE = f"""
cc_values AS (
    SELECT c.state, CAST(DATE '2020-03-15' + CAST(c.ordinal AS INTEGER) AS DATE) AS date,
           k.county, k.fips, p.population, {_long0('c.value')} AS cases
    FROM cells c
    JOIN county_codes k ON k.state = c.state AND lower(k.county) = lower(c.key) AND k.fips IS NOT NULL
    JOIN county_population p ON p.fips = k.fips
    WHERE c.feed = 'county_cases' AND c.key NOT IN ('DATE', 'ReportDate')),
cc_diff AS (
    SELECT *, cases - lag(cases) OVER w AS d FROM cc_values
    WINDOW w AS (PARTITION BY state, fips ORDER BY date)),
cc_new AS (
    SELECT state, date, county, fips, population, cases,
           CASE WHEN d < 0 THEN 0 ELSE d END AS new_cases,
           CAST(CASE WHEN d < 0 THEN 0 ELSE d END AS DOUBLE) / NULLIF(population, 0) * 100000.0 AS new_cases_100k
    FROM cc_diff),
county_cases_out AS (
    SELECT state, date, county, fips, population, cases, new_cases,
           CASE WHEN count(new_cases) OVER f = 7 THEN avg(new_cases) OVER f END AS new_cases_avg,
           new_cases_100k,
           CASE WHEN count(new_cases_100k) OVER f = 7 THEN avg(new_cases_100k) OVER f END AS new_cases_100k_avg
    FROM cc_new
    WINDOW f AS (PARTITION BY state, fips ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))"""

COUNTY_CASES_SQL = _with(PAGES_CTE, COUNTY_CASES_CTE) + "SELECT * FROM county_cases_out\n"

COUNTY_DEATHS_CTE = f"""
cd_conf AS (
    SELECT c.state, CAST(DATE '2020-04-03' + CAST(c.ordinal AS INTEGER) AS DATE) AS date, k.county, k.fips,
           {_long0('c.value')} AS confirmed
    FROM cells c JOIN county_codes k ON k.state = c.state AND lower(k.county) = lower(c.key)
    WHERE c.feed = 'county_confirmed_deaths' AND c.key NOT IN ('DATE', 'ReportDate')),
cd_prob AS (
    SELECT c.state, CAST(DATE '2020-04-13' + CAST(c.ordinal AS INTEGER) AS DATE) AS date, k.county,
           {_long0('c.value')} AS probable
    FROM cells c JOIN county_codes k ON k.state = c.state AND lower(k.county) = lower(c.key)
    WHERE c.feed = 'county_probable_deaths' AND c.key NOT IN ('DATE', 'ReportDate')),
cd_sum AS (
    SELECT a.state, a.date, a.county, a.fips, a.confirmed + b.probable AS deaths
    FROM cd_conf a JOIN cd_prob b ON a.state = b.state AND a.county = b.county AND a.date = b.date),
cd_diff AS (
    SELECT *, deaths - lag(deaths) OVER (PARTITION BY state, county ORDER BY date) AS d FROM cd_sum),
cd_new AS (SELECT state, date, county, fips, deaths, CASE WHEN d < 0 THEN 0 ELSE d END AS new_deaths FROM cd_diff),
county_deaths_out AS (
SELECT state, date, county, fips, deaths, new_deaths,
       CASE WHEN count(new_deaths) OVER f = 7 THEN avg(new_deaths) OVER f END AS new_deaths_avg
FROM cd_new
WINDOW f AS (PARTITION BY state, county ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))"""

COUNTY_DEATHS_SQL = _with(PAGES_CTE, COUNTY_DEATHS_CTE) + "SELECT * FROM county_deaths_out\n"


_HEADER_RE = r"'^(d_)?(\d{1,2})_(\d{1,2})_(\d{4}|\d{2})$'"
_HEADER_DATE = (
    "(CASE WHEN regexp_matches(c.key, " + _HEADER_RE + ") THEN TRY_CAST(make_date("
    "CAST(CASE WHEN length(regexp_extract(c.key, " + _HEADER_RE + ", 4)) = 2 "
    "THEN 2000 + CAST(regexp_extract(c.key, " + _HEADER_RE + ", 4) AS INTEGER) "
    "ELSE CAST(regexp_extract(c.key, " + _HEADER_RE + ", 4) AS INTEGER) END AS BIGINT), "
    "CAST(regexp_extract(c.key, " + _HEADER_RE + ", 2) AS BIGINT), "
    "CAST(regexp_extract(c.key, " + _HEADER_RE + ", 3) AS BIGINT)) AS DATE) END)")

COUNTY_TESTS_CTE = f"""
ct_cells AS (
    SELECT c.*, k.attr_pos AS key_pos, k.value AS raw_name
    FROM cells c JOIN cells k ON k.fetch_id = c.fetch_id AND k.ordinal = c.ordinal AND k.key = 'County'
    WHERE c.feed = 'county_tests' AND c.attr_pos > k.attr_pos),
ct_rows AS (
    SELECT c.state, c.fetch_id, c.ordinal, c.attr_pos,
           replace(replace(replace(lower(c.raw_name), '.', ''), '''', ''), ' ', '_') AS county,
           {_HEADER_DATE} AS date, {_long0('c.value')} AS new_tests
    FROM ct_cells c),
ct_avg AS (
    SELECT *, CASE WHEN count(new_tests) OVER f = 7 THEN avg(new_tests) OVER f END AS new_tests_avg
    FROM ct_rows
    WINDOW f AS (PARTITION BY state, fetch_id, ordinal ORDER BY attr_pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
county_tests_out AS (
SELECT a.state, a.date, a.county, k.fips, a.new_tests, a.new_tests_avg
FROM ct_avg a JOIN county_codes k ON k.state = a.state AND k.county = a.county AND k.fips IS NOT NULL)"""

COUNTY_TESTS_SQL = _with(PAGES_CTE, COUNTY_TESTS_CTE) + "SELECT * FROM county_tests_out\n"


COUNTY_POSITIVITY_CTE = f"""
cp_cells AS (
    SELECT c.state, c.ordinal, regexp_extract(lower(c.key), '^(.*)_([^_]+)_([^_]+)$', 1) AS county,
           regexp_extract(lower(c.key), '^(.*)_([^_]+)_([^_]+)$', 2) || '_' ||
           regexp_extract(lower(c.key), '^(.*)_([^_]+)_([^_]+)$', 3) AS metric,
           {_double('c.value')} / 100.0 AS v
    FROM cells c
    WHERE c.feed = 'county_positivity' AND c.key NOT IN ('DATE', 'ReportDate')
      AND regexp_matches(lower(c.key), '^(.*)_([^_]+)_([^_]+)$')),
cp_wide AS (
    SELECT state, ordinal, county,
           max(v) FILTER (WHERE metric = 'percent_positive') AS pos,
           max(v) FILTER (WHERE metric = 'rolling_avg') AS pos_avg
    FROM cp_cells WHERE metric IN ('percent_positive', 'rolling_avg')
    GROUP BY state, ordinal, county),
county_positivity_out AS (
SELECT w.state, CAST(DATE '2020-03-30' + CAST(w.ordinal AS INTEGER) AS DATE) AS date, w.county, k.fips, w.pos, w.pos_avg
FROM cp_wide w JOIN county_codes k ON k.state = w.state AND k.county = w.county AND k.fips IS NOT NULL)"""

COUNTY_POSITIVITY_SQL = _with(PAGES_CTE, COUNTY_POSITIVITY_CTE) + "SELECT * FROM county_positivity_out\n"


# ------------------------------------------------------------------ state feeds
STATE_CASES_CTE = f"""
sc_rows AS (
    SELECT f.state, CAST(DATE '2020-03-04' + CAST(f.ordinal AS INTEGER) AS DATE) AS date,
           {_long("(f.attrs ->> 'Count')")} AS cases
    FROM features f WHERE f.feed = 'state_cases'),
state_cases_out AS (
    SELECT state, date, cases, new_cases,
           CASE WHEN count(new_cases) OVER f = 7 THEN avg(new_cases) OVER f END AS avg_new_cases
    FROM (SELECT *, cases - lag(cases) OVER (PARTITION BY state ORDER BY date) AS new_cases FROM sc_rows)
    WINDOW f AS (PARTITION BY state ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))"""

STATE_CASES_SQL = _with(PAGES_CTE, STATE_CASES_CTE) + "SELECT * FROM state_cases_out\n"

STATE_DEATHS_CTE = f"""
sd_conf AS (
    SELECT state, CAST(DATE '2020-03-18' + CAST(ordinal AS INTEGER) AS DATE) AS date,
           {_long("(attrs ->> 'Count')")} AS confirmed
    FROM features WHERE feed = 'state_confirmed_deaths'),
sd_prob AS (
    SELECT state, CAST(DATE '2020-03-29' + CAST(ordinal AS INTEGER) AS DATE) AS date,
           {_long("(attrs ->> 'Count')")} AS probable
    FROM features WHERE feed = 'state_probable_deaths'),
sd_sum AS (
    SELECT a.state, a.date, a.confirmed + coalesce(b.probable, 0) AS deaths
    FROM sd_conf a LEFT JOIN sd_prob b ON a.state = b.state AND a.date = b.date),
state_deaths_out AS (
SELECT state, date, deaths, new_deaths,
       CASE WHEN count(new_deaths) OVER f = 7 THEN avg(new_deaths) OVER f END AS avg_new_deaths
FROM (SELECT *, deaths - lag(deaths) OVER (PARTITION BY state ORDER BY date) AS new_deaths FROM sd_sum)
WINDOW f AS (PARTITION BY state ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))"""

STATE_DEATHS_SQL = _with(PAGES_CTE, STATE_DEATHS_CTE) + "SELECT * FROM state_deaths_out\n"


STATE_TESTING_CTE = f"""
st_rows AS (
    SELECT state, CAST(DATE '2020-03-24' + CAST(ordinal AS INTEGER) AS DATE) AS date,
           {_long("(attrs ->> 'number_of_tests')")} AS new_tests,
           {_long("(attrs ->> 'number_of_positives')")} AS positives,
           {_double("(attrs ->> 'percent_positive')")} / 100.0 AS pos,
           {_double("(attrs ->> 'rolling_avg')")} / 100.0 AS pos_avg
    FROM features WHERE feed = 'state_testing'),
state_testing_out AS (
SELECT state, date, new_tests,
       CASE WHEN count(new_tests) OVER f = 7 THEN avg(new_tests) OVER f END AS new_tests_avg,
       CASE WHEN count(new_tests) OVER u = count(*) OVER u THEN CAST(sum(new_tests) OVER u AS BIGINT) END AS total_tests,
       positives, pos, pos_avg
FROM st_rows
WINDOW f AS (PARTITION BY state ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       u AS (PARTITION BY state ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

STATE_TESTING_SQL = _with(PAGES_CTE, STATE_TESTING_CTE) + "SELECT * FROM state_testing_out\n"


STATE_HOSPITAL_CTE = f"""
sh_pos AS (
    SELECT state, ordinal,
           max(value) FILTER (WHERE attr_pos = 1) AS a, max(value) FILTER (WHERE attr_pos = 2) AS i,
           max(value) FILTER (WHERE attr_pos = 3) AS t
    FROM cells WHERE feed = 'state_hospitalized' GROUP BY state, ordinal),
sh_rows AS (
    SELECT state, CAST(DATE '2020-03-26' + CAST(ordinal AS INTEGER) AS DATE) AS date,
           {_long('a')} AS acute, {_long('i')} AS icu, {_long('t')} AS total_hospit
    FROM sh_pos),
state_hospital_out AS (
SELECT state, date, acute, icu, total_hospit,
       CASE WHEN count(total_hospit) OVER f = 7 THEN avg(total_hospit) OVER f END AS total_hospit_avg
FROM sh_rows WHERE acute IS NOT NULL
WINDOW f AS (PARTITION BY state ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))"""

STATE_HOSPITAL_SQL = _with(PAGES_CTE, STATE_HOSPITAL_CTE) + "SELECT * FROM state_hospital_out\n"


AGE_DAILY_CTE = f"""
ag AS (
    SELECT state, feed, CAST(CASE feed WHEN 'age_cases' THEN DATE '2020-03-29'
                                     WHEN 'age_confirmed_deaths' THEN DATE '2020-04-08'
                                     ELSE DATE '2020-04-13' END + CAST(ordinal AS INTEGER) AS DATE) AS date,
           lower(key) AS band, {_long0('value')} AS v
    FROM cells WHERE feed IN ('age_cases', 'age_confirmed_deaths', 'age_probable_deaths')
      AND key NOT IN ('DATE', 'ReportDate')),
age_daily_out AS (
    SELECT a.state, a.date, a.band, a.v AS cases, b.v AS confirmed_deaths, c.v AS probable_deaths,
           b.v + c.v AS deaths
    FROM ag a
    JOIN ag b ON b.feed = 'age_confirmed_deaths' AND a.state = b.state AND a.date = b.date AND a.band = b.band
    JOIN ag c ON c.feed = 'age_probable_deaths' AND a.state = c.state AND a.date = c.date AND a.band = c.band
    WHERE a.feed = 'age_cases')"""

AGE_DAILY_SQL = _with(PAGES_CTE, AGE_DAILY_CTE) + "SELECT * FROM age_daily_out\n"

# ------------------------------------------------------------------ ZIPs
ZIP_CROSSWALK_ALL_CTE = f"""
zx_rows AS (
    SELECT k.state, o.zip, k.fips, k.county, {_double('o.tot_ratio')} AS ratio
    FROM zip_overlap o JOIN county_codes k ON k.fips = o.county_fips AND k.fips IS NOT NULL),
zx_best AS (
    SELECT state, zip, fips, county FROM zx_rows
    QUALIFY row_number() OVER (PARTITION BY state, zip
                               ORDER BY ratio IS NULL, ratio DESC, fips) = 1)"""

ZIP_CROSSWALK_ALL_STATES_SQL = _with(ZIP_CROSSWALK_ALL_CTE) + "SELECT state, zip, fips, county FROM zx_best\n"
ZIP_CROSSWALK_SQL = _with(ZIP_CROSSWALK_ALL_CTE) + "SELECT zip, fips, county FROM zx_best WHERE state = 'QN'\n"

ZIP_PANEL_CTE = f"""
zc_sig AS (
    SELECT fetch_id, ordinal,
           string_agg(key || '=' || coalesce('"' || value || '"', 'null'), ',' ORDER BY attr_pos) AS sig
    FROM cells WHERE feed = 'zip_cases' GROUP BY fetch_id, ordinal),
zc_keep AS (SELECT fetch_id, min(ordinal) AS ordinal FROM zc_sig GROUP BY fetch_id, sig),
zc_cells AS (
    SELECT c.state, c.fetch_id, c.ordinal, k.value AS zip, c.attr_pos - k.attr_pos - 1 AS day_pos,
           {_long0('c.value')} AS cases
    FROM cells c JOIN cells k ON k.fetch_id = c.fetch_id AND k.ordinal = c.ordinal AND k.key = 'ZIP_CODE'
    WHERE c.feed = 'zip_cases' AND c.attr_pos > k.attr_pos
      AND (c.fetch_id, c.ordinal) IN (SELECT (fetch_id, ordinal) FROM zc_keep)),
zc_days AS (SELECT state, zip, day_pos, CAST(sum(cases) AS BIGINT) AS cases FROM zc_cells GROUP BY ALL),
zc_rows AS (
    SELECT state, zip, CAST(DATE '2020-04-11' + CAST(day_pos AS INTEGER) AS DATE) AS date, cases,
           CASE WHEN d < 0 THEN 0 ELSE d END AS new_cases
    FROM (SELECT *, cases - lag(cases) OVER (PARTITION BY state, zip ORDER BY day_pos) AS d FROM zc_days)),
zip_panel_out AS (
    SELECT r.state, r.date, r.zip, r.cases, r.new_cases, p.population,
           CAST(r.cases AS DOUBLE) / NULLIF(p.population, 0) * 100000.0 AS cases_per_100k, x.fips, x.county
    FROM zc_rows r JOIN zip_population p ON p.zip = r.zip
    LEFT JOIN zx_best x ON x.state = r.state AND x.zip = r.zip)"""

ZIP_PANEL_SQL = _with(PAGES_CTE, ZIP_CROSSWALK_ALL_CTE, ZIP_PANEL_CTE) + "SELECT * FROM zip_panel_out\n"

COUNTY_NAMES_SQL = """
SELECT display_name, county, fips, state FROM county_codes WHERE fips IS NOT NULL
"""

FETCH_LATENCY_SQL = """
WITH p AS (
    SELECT feed, epoch_us(any_value(landed_at)) - epoch_us(any_value(fetched_at)) AS delay
    FROM feed_pages GROUP BY fetch_id, page_no, feed)
SELECT feed, count(*) AS pages, count(*) FILTER (WHERE delay > 3600000000) AS late_pages, max(delay) // 1000000 AS max_delay,
       count(*) FILTER (WHERE delay > 3600000000) / count(*) AS late_share
FROM p GROUP BY feed
"""

# ------------------------------------------------------------------ facilities
_FACILITY_COLS = ("hospital_pk, collection_week, state, hospital_name, address, city, zip, hospital_subtype, "
                  "fips_code, is_metro_micro, total_beds_avg, adult_inpatient_beds_avg, "
                  "adult_inpatient_occupied_avg, adult_icu_beds_avg, adult_icu_occupied_avg, "
                  "covid_inpatients_avg, adult_covid_admissions_sum, updated_at, inpatient_beds_avg, "
                  "inpatient_beds_used_avg, icu_beds_avg, icu_beds_used_avg, adult_covid_hospitalized_avg, "
                  "adult_covid_icu_avg, pediatric_covid_hospitalized_avg, pediatric_covid_admissions_sum")

DEDUP_CTE = f"""
fw AS (SELECT * REPLACE ({_week('collection_week')} AS collection_week) FROM facility_weeks),
dedup AS (
    SELECT DISTINCT {_FACILITY_COLS} FROM fw WHERE collection_week IS NOT NULL
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY hospital_pk, collection_week))"""

FACILITY_DEDUP_SQL = _with(DEDUP_CTE) + "SELECT * FROM dedup\n"

FACILITY_LATEST_SQL = _with(f"""
r AS (SELECT *, {_week('collection_week')} AS week FROM facility_weeks WHERE state = 'QN')""") + """
SELECT hospital_pk, week, fips_code, updated_at, adult_inpatient_beds_avg, adult_inpatient_occupied_avg,
       adult_icu_beds_avg, adult_icu_occupied_avg
FROM r WHERE week = (SELECT max(week) FROM r)
"""

WEEKLY_ALL_CTE = """
cleaned AS (
    SELECT state, collection_week, fips_code,
           nullif(adult_inpatient_beds_avg, -999999) AS ib, nullif(adult_inpatient_occupied_avg, -999999) AS io,
           nullif(adult_icu_beds_avg, -999999) AS cb, nullif(adult_icu_occupied_avg, -999999) AS co
    FROM dedup),
kept AS (SELECT * FROM cleaned WHERE (ib IS NULL) = (io IS NULL) AND (cb IS NULL) = (co IS NULL)),
grp AS (
    SELECT state, collection_week, fips_code AS fips,
           coalesce(CAST(sum(CAST(ib AS DECIMAL(28,6))) AS DOUBLE), 0) AS ib,
           coalesce(CAST(sum(CAST(io AS DECIMAL(28,6))) AS DOUBLE), 0) AS io,
           coalesce(CAST(sum(CAST(cb AS DECIMAL(28,6))) AS DOUBLE), 0) AS cb,
           coalesce(CAST(sum(CAST(co AS DECIMAL(28,6))) AS DOUBLE), 0) AS co
    FROM kept GROUP BY state, collection_week, fips_code),
weeks AS (SELECT DISTINCT state, collection_week FROM kept),
weekly_all AS (
    SELECT k.state, k.county, k.fips, w.collection_week,
           g.ib AS inpatient_beds, g.io AS inpatient_beds_occupied, g.io / NULLIF(g.ib, 0) AS inpatient_percent_occupied,
           g.cb AS icu_beds, g.co AS icu_beds_occupied, g.co / NULLIF(g.cb, 0) AS icu_percent_occupied
    FROM county_codes k JOIN weeks w ON w.state = k.state
    LEFT JOIN grp g ON g.state = k.state AND g.fips = k.fips AND g.collection_week = w.collection_week
    WHERE k.fips IS NOT NULL)"""

HOSPITAL_WEEKLY_ALL_STATES_SQL = _with(DEDUP_CTE, WEEKLY_ALL_CTE) + "SELECT * FROM weekly_all\n"

_WEEKLY_COLS = ("county, fips, collection_week, inpatient_beds, inpatient_beds_occupied, "
                "inpatient_percent_occupied, icu_beds, icu_beds_occupied, icu_percent_occupied")

HOSPITAL_WEEKLY_SQL = _with(DEDUP_CTE, WEEKLY_ALL_CTE) + f"SELECT {_WEEKLY_COLS} FROM weekly_all WHERE state = 'QN'\n"

HOSPITAL_LATEST_SQL = _with(DEDUP_CTE, WEEKLY_ALL_CTE, "q AS (SELECT * FROM weekly_all WHERE state = 'QN')") + \
    f"SELECT {_WEEKLY_COLS} FROM q WHERE collection_week = (SELECT max(collection_week) FROM q)\n"

HOSPITAL_DAILY_SQL = _with(DEDUP_CTE, WEEKLY_ALL_CTE) + """
SELECT county, fips, CAST(collection_week + CAST(d AS INTEGER) AS DATE) AS date,
       inpatient_percent_occupied, icu_percent_occupied
FROM weekly_all, range(7) t(d) WHERE state = 'QN'
"""

STATE_WEEKLY_OCCUPANCY_SQL = _with(DEDUP_CTE, WEEKLY_ALL_CTE) + """
SELECT state, collection_week, ib AS inpatient_beds, io AS inpatient_beds_occupied,
       io / NULLIF(ib, 0) AS inpatient_percent_occupied, cb AS icu_beds, co AS icu_beds_occupied,
       co / NULLIF(cb, 0) AS icu_percent_occupied, counties_reporting
FROM (SELECT state, collection_week,
       CAST(sum(CAST(inpatient_beds AS DECIMAL(28,6))) AS DOUBLE) AS ib,
       CAST(sum(CAST(inpatient_beds_occupied AS DECIMAL(28,6))) AS DOUBLE) AS io,
       CAST(sum(CAST(icu_beds AS DECIMAL(28,6))) AS DOUBLE) AS cb,
       CAST(sum(CAST(icu_beds_occupied AS DECIMAL(28,6))) AS DOUBLE) AS co,
       CAST(count(inpatient_beds) AS BIGINT) AS counties_reporting
FROM weekly_all GROUP BY state, collection_week)
"""

COUNTY_OCCUPANCY_RANK_SQL = _with(DEDUP_CTE, WEEKLY_ALL_CTE) + """
SELECT state, collection_week, fips, county, CAST(rnk AS INTEGER) AS rank, icu_percent_occupied
FROM (SELECT *, rank() OVER (PARTITION BY state, collection_week ORDER BY icu_percent_occupied DESC) AS rnk
      FROM weekly_all WHERE icu_percent_occupied IS NOT NULL)
WHERE rnk <= 3
"""

HOSPITAL_COVID_WEEKLY_SQL = _with(DEDUP_CTE) + """
SELECT d.state, d.fips_code AS fips, d.collection_week, CAST(count(*) AS BIGINT) AS facilities,
       CAST(sum(CAST(nullif(d.covid_inpatients_avg, -999999) AS DECIMAL(28,6))) AS DOUBLE) AS covid_patients,
       CAST(sum(CAST(nullif(d.adult_covid_admissions_sum, -999999) AS DECIMAL(28,6))) AS DOUBLE) AS admissions,
       CAST(sum(CAST(nullif(d.covid_inpatients_avg, -999999) AS DECIMAL(28,6))) AS DOUBLE) / any_value(p.population) * 100000.0 AS covid_patients_100k,
       CAST(sum(CAST(nullif(d.adult_covid_admissions_sum, -999999) AS DECIMAL(28,6))) AS DOUBLE) / any_value(p.population) * 100000.0 AS admissions_100k
FROM dedup d JOIN county_population p ON p.fips = d.fips_code
GROUP BY d.state, d.fips_code, d.collection_week
"""

FACILITY_WEEK_CHANGES_SQL = _with(DEDUP_CTE) + """
SELECT hospital_pk, collection_week, state, lag(collection_week) OVER w AS prev_week,
       nullif(adult_inpatient_occupied_avg, -999999) - lag(nullif(adult_inpatient_occupied_avg, -999999)) OVER w AS inpatient_change,
       nullif(adult_icu_occupied_avg, -999999) - lag(nullif(adult_icu_occupied_avg, -999999)) OVER w AS icu_change
FROM dedup WINDOW w AS (PARTITION BY hospital_pk ORDER BY collection_week)
"""

FACILITY_REPORTING_COMPLETENESS_SQL = _with(f"""
seen AS (SELECT DISTINCT state, {_week('collection_week')} AS collection_week, hospital_pk
         FROM facility_weeks WHERE {_week('collection_week')} IS NOT NULL),
sw AS (SELECT state, collection_week, count(*) AS reporting FROM seen GROUP BY state, collection_week)""") + """
SELECT sw.state, sw.collection_week, CAST(sw.reporting AS BIGINT) AS reporting,
       CAST((SELECT count(DISTINCT s.hospital_pk) FROM seen s
             WHERE s.state = sw.state AND s.collection_week <= sw.collection_week) AS BIGINT) AS known,
       sw.reporting / (SELECT count(DISTINCT s.hospital_pk) FROM seen s
                       WHERE s.state = sw.state AND s.collection_week <= sw.collection_week) AS share
FROM sw
"""

REPORTING_GAP_RUNS_SQL = _with(f"""
w AS (SELECT DISTINCT hospital_pk, {_week('collection_week')} AS wk FROM facility_weeks
      WHERE {_week('collection_week')} IS NOT NULL),
span AS (SELECT hospital_pk, min(wk) AS lo, max(wk) AS hi FROM w GROUP BY hospital_pk),
cal AS (SELECT s.hospital_pk, CAST(s.lo + CAST(7 * i AS INTEGER) AS DATE) AS wk
        FROM span s, range(0, CAST(date_diff('day', s.lo, s.hi) / 7 AS BIGINT) + 1) t(i)),
missing AS (SELECT c.hospital_pk, c.wk FROM cal c LEFT JOIN w ON w.hospital_pk = c.hospital_pk AND w.wk = c.wk
            WHERE w.wk IS NULL),
runs AS (SELECT hospital_pk, wk,
                date_diff('day', DATE '2000-01-07', wk) / 7 - row_number() OVER (PARTITION BY hospital_pk ORDER BY wk) AS g
         FROM missing)""") + """
SELECT hospital_pk, min(wk) AS gap_start, max(wk) AS gap_end, CAST(count(*) AS INTEGER) AS weeks
FROM runs GROUP BY hospital_pk, g
"""

FACILITY_CHECK_SQL = _with(f"""
f AS (SELECT *, {_week('collection_week')} AS wk FROM facility_weeks),
states AS (SELECT DISTINCT state FROM f),
checks AS (SELECT * FROM (VALUES ('bad_week'), ('no_fips'), ('sentinel'), ('half_missing_inpatient'),
                                 ('half_missing_icu'), ('repeated'), ('superseded')) v(check_name)),
row_checks AS (
    SELECT state, 'bad_week' AS check_name, count(*) FILTER (WHERE wk IS NULL) AS n FROM f GROUP BY state
    UNION ALL SELECT state, 'no_fips', count(*) FILTER (WHERE fips_code IS NULL) FROM f GROUP BY state
    UNION ALL SELECT state, 'sentinel', count(*) FILTER (WHERE -999999 IN (
        total_beds_avg, adult_inpatient_beds_avg, adult_inpatient_occupied_avg, adult_icu_beds_avg,
        adult_icu_occupied_avg, covid_inpatients_avg, adult_covid_admissions_sum, inpatient_beds_avg,
        inpatient_beds_used_avg, icu_beds_avg, icu_beds_used_avg, adult_covid_hospitalized_avg,
        adult_covid_icu_avg, pediatric_covid_hospitalized_avg, pediatric_covid_admissions_sum)) FROM f GROUP BY state
    UNION ALL SELECT state, 'half_missing_inpatient', count(*) FILTER (WHERE
        (nullif(adult_inpatient_beds_avg, -999999) IS NULL) <> (nullif(adult_inpatient_occupied_avg, -999999) IS NULL))
        FROM f GROUP BY state
    UNION ALL SELECT state, 'half_missing_icu', count(*) FILTER (WHERE
        (nullif(adult_icu_beds_avg, -999999) IS NULL) <> (nullif(adult_icu_occupied_avg, -999999) IS NULL))
        FROM f GROUP BY state
    UNION ALL SELECT state, 'repeated', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM facility_weeks x
                                                    WHERE x.state = f.state)) FROM f GROUP BY state
    UNION ALL SELECT state, 'superseded', count(*) FILTER (WHERE wk IS NOT NULL AND updated_at <
        (SELECT max(g.updated_at) FROM f g WHERE g.hospital_pk = f.hospital_pk AND g.wk = f.wk)) FROM f GROUP BY state)""") + """
SELECT s.state, c.check_name AS "check", CAST(coalesce(r.n, 0) AS BIGINT) AS rows
FROM states s CROSS JOIN checks c LEFT JOIN row_checks r ON r.state = s.state AND r.check_name = c.check_name
"""


# ------------------------------------------------------------------ derived views
LATEST_CASES_CTE = """
cc_latest AS (SELECT state, max(date) AS d FROM county_cases_out GROUP BY state)"""

TOP_COUNTIES_PER_CAPITA_SQL = _with(PAGES_CTE, COUNTY_CASES_CTE, LATEST_CASES_CTE) + """
SELECT state, CAST(rnk AS INTEGER) AS rank, date, fips, county, new_cases_100k_avg
FROM (SELECT c.*, row_number() OVER (PARTITION BY c.state ORDER BY c.new_cases_100k_avg DESC, c.fips) AS rnk
      FROM county_cases_out c JOIN cc_latest l ON c.state = l.state AND c.date = l.d
      WHERE c.new_cases_100k_avg IS NOT NULL)
WHERE rnk <= 5
"""

RECENT_CHANGE_COUNTY_SQL = _with(PAGES_CTE, COUNTY_CASES_CTE, LATEST_CASES_CTE) + """
SELECT o.state, o.fips, o.county,
       CAST(sum(h.new_cases) FILTER (WHERE h.date BETWEEN l.d - 13 AND l.d) AS BIGINT) AS last14,
       CAST(sum(h.new_cases) FILTER (WHERE h.date BETWEEN l.d - 27 AND l.d - 14) AS BIGINT) AS prev14,
       CAST(sum(h.new_cases) FILTER (WHERE h.date BETWEEN l.d - 13 AND l.d)
            - sum(h.new_cases) FILTER (WHERE h.date BETWEEN l.d - 27 AND l.d - 14) AS BIGINT) AS change
FROM county_cases_out o JOIN cc_latest l ON o.state = l.state AND o.date = l.d
JOIN county_cases_out h ON h.state = o.state AND h.fips = o.fips
GROUP BY o.state, o.fips, o.county
"""

LEVEL_TREND_SQL = _with(PAGES_CTE, COUNTY_CASES_CTE, LATEST_CASES_CTE) + """
SELECT o.state, o.fips, o.county, o.new_cases_100k_avg AS now, b.new_cases_100k_avg AS before,
       CASE WHEN o.new_cases_100k_avg >= 10 THEN 'high' WHEN o.new_cases_100k_avg < 10 THEN 'low' END AS level,
       CASE WHEN o.new_cases_100k_avg IS NULL OR b.new_cases_100k_avg IS NULL THEN NULL
            WHEN o.new_cases_100k_avg > b.new_cases_100k_avg * (1 + 0.1) THEN 'increasing'
            WHEN o.new_cases_100k_avg < b.new_cases_100k_avg * (1 - 0.1) THEN 'decreasing'
            ELSE 'steady' END AS trend
FROM county_cases_out o JOIN cc_latest l ON o.state = l.state AND o.date = l.d
LEFT JOIN county_cases_out b ON b.state = o.state AND b.fips = o.fips AND b.date = o.date - 7
"""

STATE_COUNTY_RECONCILE_SQL = _with(PAGES_CTE, COUNTY_CASES_CTE, STATE_CASES_CTE) + """
SELECT s.state, s.date, s.cases AS state_cases, c.county_total, s.cases - c.county_total AS diff
FROM state_cases_out s
JOIN (SELECT state, date, CAST(sum(cases) AS BIGINT) AS county_total FROM county_cases_out GROUP BY state, date) c
  ON c.state = s.state AND c.date = s.date
"""

ZIP_POPULATION_GAPS_SQL = _with(PAGES_CTE) + """
SELECT DISTINCT z.state, z.zip, CASE WHEN p.zip IS NULL THEN 'missing' ELSE 'zero' END AS reason
FROM (SELECT state, attrs ->> 'ZIP_CODE' AS zip FROM features WHERE feed = 'zip_cases') z
LEFT JOIN zip_population p ON p.zip = z.zip
WHERE p.zip IS NULL OR p.population = 0
"""

COUNTY_TESTS_UNMATCHED_SQL = _with(PAGES_CTE) + """
SELECT f.state, f.raw_name, f.slug, CAST(count(*) AS BIGINT) AS features
FROM (SELECT state, attrs ->> 'County' AS raw_name,
             replace(replace(replace(lower(attrs ->> 'County'), '.', ''), chr(39), ''), ' ', '_') AS slug
      FROM features WHERE feed = 'county_tests') f
WHERE NOT EXISTS (SELECT 1 FROM county_codes k WHERE k.state = f.state AND k.county = f.slug AND k.fips IS NOT NULL)
GROUP BY f.state, f.raw_name, f.slug
"""

ZIP_SMOOTHED_SQL = _with(PAGES_CTE, ZIP_CROSSWALK_ALL_CTE, ZIP_PANEL_CTE) + """
SELECT state, date, zip, cases, new_cases, population, cases_per_100k, fips, county,
       CASE WHEN count(new_cases) OVER f = 7 THEN avg(new_cases) OVER f END AS new_cases_avg,
       new_cases_100k,
       CASE WHEN count(new_cases_100k) OVER f = 7 THEN avg(new_cases_100k) OVER f END AS new_cases_100k_avg
FROM (SELECT *, CAST(new_cases AS DOUBLE) / NULLIF(population, 0) * 100000.0 AS new_cases_100k FROM zip_panel_out)
WINDOW f AS (PARTITION BY state, zip ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

RECENT_ZIP_CTE = """
recent_zip AS (
    SELECT state, zip, any_value(fips) AS fips, any_value(county) AS county,
           CAST(sum(new_cases) FILTER (WHERE d - date < 14) AS BIGINT) AS last14,
           CAST(sum(new_cases) FILTER (WHERE d - date BETWEEN 14 AND 27) AS BIGINT) AS prev14
    FROM (SELECT *, max(date) OVER (PARTITION BY state) AS d FROM zip_panel_out)
    GROUP BY state, zip HAVING max(date) = max(d))"""

RECENT_CHANGE_ZIP_SQL = _with(PAGES_CTE, ZIP_CROSSWALK_ALL_CTE, ZIP_PANEL_CTE, RECENT_ZIP_CTE) + """
SELECT state, zip, fips, county, last14, prev14, last14 - prev14 AS change FROM recent_zip
"""

ZIP_HOTSPOTS_SQL = _with(PAGES_CTE, ZIP_CROSSWALK_ALL_CTE, ZIP_PANEL_CTE, RECENT_ZIP_CTE) + """
SELECT state, fips, CAST(rnk AS INTEGER) AS rank, zip, last14, rate
FROM (SELECT r.state, r.fips, r.zip, r.last14, CAST(r.last14 AS DOUBLE) / p.population * 100000.0 AS rate,
             row_number() OVER (PARTITION BY r.state, r.fips
                                ORDER BY CAST(r.last14 AS DOUBLE) / p.population * 100000.0 DESC, r.zip) AS rnk
      FROM recent_zip r JOIN zip_population p ON p.zip = r.zip
      WHERE r.fips IS NOT NULL AND r.last14 IS NOT NULL AND p.population <> 0)
WHERE rnk <= 3
"""

ZIP_COUNTY_RECONCILE_SQL = _with(PAGES_CTE, ZIP_CROSSWALK_ALL_CTE, ZIP_PANEL_CTE, COUNTY_CASES_CTE) + """
SELECT z.state, z.fips, z.date, z.zips, z.zip_total, c.cases AS county_cases, c.cases - z.zip_total AS diff
FROM (SELECT state, fips, date, CAST(count(*) AS BIGINT) AS zips, CAST(sum(cases) AS BIGINT) AS zip_total
      FROM zip_panel_out WHERE fips IS NOT NULL GROUP BY state, fips, date) z
JOIN county_cases_out c ON c.state = z.state AND c.fips = z.fips AND c.date = z.date
"""

COUNTY_WEEKLY_ALIGNMENT_SQL = _with(PAGES_CTE, COUNTY_CASES_CTE, DEDUP_CTE, WEEKLY_ALL_CTE) + """
SELECT w.state, w.fips, w.collection_week, w.inpatient_percent_occupied, w.icu_percent_occupied,
       CAST(sum(c.new_cases) AS BIGINT) AS new_cases_week, CAST(count(c.date) AS INTEGER) AS days
FROM weekly_all w
LEFT JOIN county_cases_out c ON c.state = w.state AND c.fips = w.fips
     AND c.date BETWEEN w.collection_week AND w.collection_week + 6
GROUP BY w.state, w.fips, w.collection_week, w.inpatient_percent_occupied, w.icu_percent_occupied
"""

AGE_SUMMARY_CTE = """
age_latest AS (
    SELECT a.* FROM age_daily_out a
    JOIN (SELECT state, max(date) AS d FROM age_daily_out GROUP BY state) l ON l.state = a.state AND l.d = a.date
    WHERE a.band NOT LIKE '%unknown%')"""

AGE_SUMMARY_SQL = _with(PAGES_CTE, AGE_DAILY_CTE, AGE_SUMMARY_CTE) + """
SELECT state, replace(replace(substr(band, 5), '_to_', '-'), 'plus', '+') AS age,
       cases AS "Confirmed cases", deaths AS "Deaths"
FROM age_latest
"""

AGE_RATES_SQL = _with(PAGES_CTE, AGE_DAILY_CTE, AGE_SUMMARY_CTE) + """
SELECT a.state, replace(replace(substr(a.band, 5), '_to_', '-'), 'plus', '+') AS age, g.population,
       CAST(a.cases AS DOUBLE) / NULLIF(g.population, 0) * 100000.0 AS cases_100k,
       CAST(a.deaths AS DOUBLE) / NULLIF(g.population, 0) * 100000.0 AS deaths_100k
FROM age_latest a JOIN group_population g ON g.state = a.state AND g.dimension = 'age' AND g.grp = a.band
"""


CONGREGATE_FACILITY_TABLE_SQL = _with(PAGES_CTE, f"""
cf_sig AS (
    SELECT fetch_id, ordinal,
           string_agg(key || '=' || coalesce('"' || value || '"', 'null'), ',' ORDER BY attr_pos) AS sig
    FROM cells WHERE feed = 'congregate_facilities' GROUP BY fetch_id, ordinal),
cf_keep AS (SELECT fetch_id, min(ordinal) AS ordinal FROM cf_sig GROUP BY fetch_id, sig),
cf AS (
    SELECT f.state, f.attrs ->> 'County' AS county_name, f.attrs ->> 'Facility_Name' AS facility_name,
           f.attrs ->> 'Facility_Type' AS facility_type,
           {_long("(f.attrs ->> 'Staff_Cases')")} + {_long("(f.attrs ->> 'Resident_Cases')")} AS cases,
           {_long("(f.attrs ->> 'Staff_Deaths')")} + {_long("(f.attrs ->> 'Resident_Deaths')")} AS deaths
    FROM features f JOIN cf_keep k ON k.fetch_id = f.fetch_id AND k.ordinal = f.ordinal
    WHERE f.feed = 'congregate_facilities'),
names AS (SELECT state, display_name, min(fips) AS fips FROM county_codes
          WHERE fips IS NOT NULL GROUP BY state, display_name)""") + """
SELECT cf.state, n.fips, cf.county_name, cf.facility_name, cf.facility_type, cf.cases, cf.deaths
FROM cf LEFT JOIN names n ON n.state = cf.state AND n.display_name = cf.county_name
"""

FEED_COVERAGE_SQL = _with(PAGES_CTE, """
day0 AS (SELECT * FROM (VALUES
    ('county_cases', DATE '2020-03-15'), ('county_confirmed_deaths', DATE '2020-04-03'),
    ('county_probable_deaths', DATE '2020-04-13'), ('county_tests', DATE '2020-06-15'),
    ('county_positivity', DATE '2020-03-30'), ('zip_cases', DATE '2020-04-11'),
    ('age_cases', DATE '2020-03-29'), ('age_confirmed_deaths', DATE '2020-04-08'),
    ('age_probable_deaths', DATE '2020-04-13'), ('race_cases', DATE '2020-04-06'),
    ('race_confirmed_deaths', DATE '2020-04-06'), ('race_probable_deaths', DATE '2020-04-13'),
    ('state_hospitalized', DATE '2020-03-26'), ('state_testing', DATE '2020-03-24'),
    ('state_cases', DATE '2020-03-04'), ('state_confirmed_deaths', DATE '2020-03-18'),
    ('state_probable_deaths', DATE '2020-03-29')) v(feed, first_date)),
entity_days AS (
    SELECT c.fetch_id, count(*) FILTER (WHERE c.attr_pos > k.attr_pos) AS n
    FROM cells c JOIN cells k ON k.fetch_id = c.fetch_id AND k.ordinal = c.ordinal
         AND k.key = CASE c.feed WHEN 'county_tests' THEN 'County' ELSE 'ZIP_CODE' END
    WHERE c.ordinal = 0 AND c.feed IN ('county_tests', 'zip_cases')
    GROUP BY c.fetch_id),
cov AS (
    SELECT l.state, l.feed, d.first_date, l.fetched_at,
           CAST(CASE WHEN l.feed IN ('county_tests', 'zip_cases') THEN coalesce(e.n, 0) ELSE l.n_features END AS INTEGER) AS days
    FROM latest l JOIN day0 d ON d.feed = l.feed LEFT JOIN entity_days e ON e.fetch_id = l.fetch_id)""") + """
SELECT state, feed, first_date, CAST(first_date + (days - 1) AS DATE) AS last_date, days,
       CAST(date_diff('day', CAST(first_date + (days - 1) AS DATE), CAST(fetched_at AS DATE)) AS INTEGER) AS lag_days
FROM cov
"""


STATE_PANEL_CTE = """
state_keys AS (
    SELECT state, date FROM state_hospital_out UNION SELECT state, date FROM state_testing_out
    UNION SELECT state, date FROM state_cases_out UNION SELECT state, date FROM state_deaths_out),
state_panel_out AS (
    SELECT k.state, k.date, h.acute, h.icu, h.total_hospit, h.total_hospit_avg,
           t.new_tests, t.new_tests_avg, t.total_tests, t.positives, t.pos, t.pos_avg,
           c.cases, c.new_cases, c.avg_new_cases, d.deaths, d.new_deaths, d.avg_new_deaths
    FROM state_keys k
    LEFT JOIN state_hospital_out h ON h.state = k.state AND h.date = k.date
    LEFT JOIN state_testing_out t ON t.state = k.state AND t.date = k.date
    LEFT JOIN state_cases_out c ON c.state = k.state AND c.date = k.date
    LEFT JOIN state_deaths_out d ON d.state = k.state AND d.date = k.date)"""

_STATE_ALL = (PAGES_CTE, STATE_HOSPITAL_CTE, STATE_TESTING_CTE, STATE_CASES_CTE, STATE_DEATHS_CTE, STATE_PANEL_CTE)

STATE_PANEL_SQL = _with(*_STATE_ALL) + "SELECT * FROM state_panel_out\n"

DAILY_HEADLINE_SQL = _with(*_STATE_ALL) + """
SELECT p.state, p.date, p.new_cases, p.new_deaths, p.total_hospit - y.total_hospit AS hospital_change
FROM state_panel_out p
JOIN (SELECT state, max(date) AS d FROM state_panel_out WHERE new_cases IS NOT NULL GROUP BY state) l
  ON l.state = p.state AND l.d = p.date
LEFT JOIN state_panel_out y ON y.state = p.state AND y.date = p.date - 1
"""

STATE_POSITIVITY_CHECK_SQL = _with(PAGES_CTE, STATE_TESTING_CTE) + """
SELECT state, date, pos, recomputed,
       CASE WHEN pos IS NULL OR recomputed IS NULL THEN NULL ELSE abs(pos - recomputed) > 0.0001 END AS mismatch
FROM (SELECT state, date, pos, CAST(positives AS DOUBLE) / NULLIF(new_tests, 0) AS recomputed FROM state_testing_out)
"""


COUNTY_PANEL_SQL = _with(PAGES_CTE, COUNTY_CASES_CTE, COUNTY_DEATHS_CTE, COUNTY_TESTS_CTE, COUNTY_POSITIVITY_CTE,
                         DEDUP_CTE, WEEKLY_ALL_CTE) + """
SELECT c.state, c.date, c.county, c.fips, c.population, c.cases, c.new_cases, c.new_cases_avg, c.new_cases_100k,
       c.new_cases_100k_avg, d.deaths, d.new_deaths, d.new_deaths_avg, t.new_tests, t.new_tests_avg, p.pos, p.pos_avg,
       h.inpatient_percent_occupied, h.icu_percent_occupied
FROM county_cases_out c
LEFT JOIN county_deaths_out d ON d.state = c.state AND d.county = c.county AND d.date = c.date
LEFT JOIN county_tests_out t ON t.state = c.state AND t.county = c.county AND t.date = c.date
LEFT JOIN county_positivity_out p ON p.state = c.state AND p.county = c.county AND p.date = c.date
LEFT JOIN (SELECT state, fips, CAST(collection_week + CAST(k AS INTEGER) AS DATE) AS date,
                  inpatient_percent_occupied, icu_percent_occupied
           FROM weekly_all, range(7) r(k)) h ON h.state = c.state AND h.fips = c.fips AND h.date = c.date
"""


CUMULATIVE_SNAPSHOT_SQL = _with(PAGES_CTE, COUNTY_CASES_CTE, COUNTY_DEATHS_CTE, COUNTY_TESTS_CTE,
                                LATEST_CASES_CTE) + """
SELECT c.state, c.fips, c.county, c.date, c.cases, d.deaths,
       (SELECT CAST(sum(t.new_tests) AS BIGINT) FROM county_tests_out t
        WHERE t.state = c.state AND t.county = c.county AND t.date IS NOT NULL AND t.date <= c.date) AS total_tests
FROM county_cases_out c JOIN cc_latest l ON l.state = c.state AND l.d = c.date
LEFT JOIN county_deaths_out d ON d.state = c.state AND d.county = c.county AND d.date = c.date
"""

STATE_RANK_PER_CAPITA_SQL = _with(PAGES_CTE, STATE_CASES_CTE, """
n_states AS (SELECT count(DISTINCT state) AS n FROM state_cases_out),
common AS (SELECT max(date) AS d FROM (SELECT date FROM state_cases_out GROUP BY date
                                       HAVING count(DISTINCT state) = (SELECT n FROM n_states))),
pop AS (SELECT k.state, CAST(sum(p.population) AS BIGINT) AS population
        FROM county_codes k JOIN county_population p ON p.fips = k.fips
        WHERE k.fips IS NOT NULL GROUP BY k.state),
rated AS (SELECT s.state, s.date, pop.population, s.avg_new_cases / pop.population * 100000.0 AS rate
          FROM state_cases_out s JOIN common ON s.date = common.d LEFT JOIN pop ON pop.state = s.state
          WHERE s.avg_new_cases IS NOT NULL)""") + """
SELECT state, date, population, rate, CAST(rank() OVER (ORDER BY rate DESC NULLS LAST) AS INTEGER) AS rank
FROM rated
"""

REFERENCE_SQL = {
    "feed_page_check": FEED_PAGE_CHECK_SQL,
    "feed_latest_fetch": FEED_LATEST_FETCH_SQL,
    "feed_features": FEED_FEATURES_SQL,
    "county_cases": COUNTY_CASES_SQL,
    "county_deaths": COUNTY_DEATHS_SQL,
    "county_tests": COUNTY_TESTS_SQL,
    "county_positivity": COUNTY_POSITIVITY_SQL,
    "state_cases": STATE_CASES_SQL,
    "state_deaths": STATE_DEATHS_SQL,
    "state_testing": STATE_TESTING_SQL,
    "state_hospital": STATE_HOSPITAL_SQL,
    "age_daily": AGE_DAILY_SQL,
    "zip_crosswalk": ZIP_CROSSWALK_SQL,
    "zip_crosswalk_all_states": ZIP_CROSSWALK_ALL_STATES_SQL,
    "zip_panel": ZIP_PANEL_SQL,
    "county_names": COUNTY_NAMES_SQL,
    "fetch_latency": FETCH_LATENCY_SQL,
    "facility_dedup": FACILITY_DEDUP_SQL,
    "facility_latest": FACILITY_LATEST_SQL,
    "facility_check": FACILITY_CHECK_SQL,
    "hospital_weekly": HOSPITAL_WEEKLY_SQL,
    "hospital_weekly_all_states": HOSPITAL_WEEKLY_ALL_STATES_SQL,
    "hospital_latest": HOSPITAL_LATEST_SQL,
    "hospital_daily": HOSPITAL_DAILY_SQL,
    "state_weekly_occupancy": STATE_WEEKLY_OCCUPANCY_SQL,
    "county_occupancy_rank": COUNTY_OCCUPANCY_RANK_SQL,
    "hospital_covid_weekly": HOSPITAL_COVID_WEEKLY_SQL,
    "facility_week_changes": FACILITY_WEEK_CHANGES_SQL,
    "facility_reporting_completeness": FACILITY_REPORTING_COMPLETENESS_SQL,
    "reporting_gap_runs": REPORTING_GAP_RUNS_SQL,
    "top_counties_per_capita": TOP_COUNTIES_PER_CAPITA_SQL,
    "recent_change_county": RECENT_CHANGE_COUNTY_SQL,
    "level_trend": LEVEL_TREND_SQL,
    "state_county_reconcile": STATE_COUNTY_RECONCILE_SQL,
    "zip_population_gaps": ZIP_POPULATION_GAPS_SQL,
    "county_tests_unmatched": COUNTY_TESTS_UNMATCHED_SQL,
    "zip_smoothed": ZIP_SMOOTHED_SQL,
    "recent_change_zip": RECENT_CHANGE_ZIP_SQL,
    "zip_hotspots": ZIP_HOTSPOTS_SQL,
    "zip_county_reconcile": ZIP_COUNTY_RECONCILE_SQL,
    "county_weekly_alignment": COUNTY_WEEKLY_ALIGNMENT_SQL,
    "age_summary": AGE_SUMMARY_SQL,
    "age_rates": AGE_RATES_SQL,
    "congregate_facility_table": CONGREGATE_FACILITY_TABLE_SQL,
    "feed_coverage": FEED_COVERAGE_SQL,
    "state_panel": STATE_PANEL_SQL,
    "daily_headline": DAILY_HEADLINE_SQL,
    "state_positivity_check": STATE_POSITIVITY_CHECK_SQL,
    "county_panel": COUNTY_PANEL_SQL,
    "cumulative_snapshot": CUMULATIVE_SNAPSHOT_SQL,
    "state_rank_per_capita": STATE_RANK_PER_CAPITA_SQL,
}
