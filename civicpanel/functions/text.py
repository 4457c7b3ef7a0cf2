"""Text functions over names, slugs and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slugify(name) -> Column:
    """Display name to slug: lower-case, drop '.' and apostrophes, spaces to '_'."""
    return F.translate(F.lower(_col(name)), " .'", "_")


def clean_name(key) -> Column:
    """Feed attribute key to a snake_case name: 'ReportDate' -> 'report_date'."""
    return F.lower(F.regexp_replace(_col(key), r"([a-z])([A-Z])", "$1_$2"))


def split_metric_name(name) -> tuple[Column, Column]:
    """'anne_arundel_percent_positive' -> ('anne_arundel', 'percent_positive').

    The last two underscore-separated tokens form the metric, the rest is the
    entity.
    """
    pattern = r"^(.*)_([^_]+)_([^_]+)$"
    c = _col(name)
    entity = F.regexp_extract(c, pattern, 1)
    metric = F.concat_ws("_", F.regexp_extract(c, pattern, 2), F.regexp_extract(c, pattern, 3))
    matched = c.rlike(pattern)
    return F.when(matched, entity), F.when(matched, metric)


def age_label(name) -> Column:
    """'age_0_to_9' -> '0-9', 'age_80plus' -> '80+'."""
    c = F.substring(_col(name), 5, 1 << 20)
    return F.replace(F.replace(c, F.lit("_to_"), F.lit("-")), F.lit("plus"), F.lit("+"))


def recode(c, mapping: dict[str, str]) -> Column:
    """Relabel values found in ``mapping``; other values pass through."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    c = _col(c)
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def format_count(c) -> Column:
    """Round half away from zero and add thousands separators: 12344.5 -> '12,345'."""
    return F.format_number(F.round(_col(c), 0), 0)
