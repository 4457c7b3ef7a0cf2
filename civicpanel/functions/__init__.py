"""Column-level functions: numbers, text, dates and labels (all JVM-side)."""

from civicpanel.functions.numbers import (
    numeric_text, per_capita, safe_ratio,
    sentinel_to_null, to_double, to_long, to_long_or_zero,
)
from civicpanel.functions.text import (
    age_label, clean_name, format_count, recode, slugify, split_metric_name,
)
from civicpanel.functions.dates import add_days, date_from_header, parse_week
