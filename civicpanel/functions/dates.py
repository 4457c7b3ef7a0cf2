"""Date parsing and day arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header of an entity-row feed's day column: optional 'd_', then month_day_year
# with a 2-digit (20yy) or 4-digit year, e.g. 'd_6_15_2020' or 'd_11_1_20'.
HEADER_DATE_PATTERN = r"^(?:d_)?(\d{1,2})_(\d{1,2})_(\d{4}|\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_days(day0, n) -> Column:
    """day0 + n days, where n may be a bigint column."""
    base = F.lit(dt.date.fromisoformat(day0)) if isinstance(day0, str) else _col(day0)
    return F.date_add(base, _col(n).cast("int"))


def date_from_header(name) -> Column:
    """Read month, day and year from a column header; NULL when it does not parse."""
    c = _col(name)
    month = F.regexp_extract(c, HEADER_DATE_PATTERN, 1)
    day = F.regexp_extract(c, HEADER_DATE_PATTERN, 2)
    year = F.regexp_extract(c, HEADER_DATE_PATTERN, 3)
    year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(c.rlike(HEADER_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_week(c) -> Column:
    """Week text 'YYYY-MM-DD' or 'YYYY/MM/DD' to a date; anything else is NULL."""
    c = _col(c)
    iso = c.rlike(r"^\d{4}-\d{2}-\d{2}$")
    slashed = c.rlike(r"^\d{4}/\d{2}/\d{2}$")
    return (F.when(iso, F.try_to_date(c, "yyyy-MM-dd"))
            .when(slashed, F.try_to_date(c, "yyyy/MM/dd")))
