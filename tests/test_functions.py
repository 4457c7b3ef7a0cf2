"""Scalar column functions on hand-made values, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from civicpanel.functions import (
    age_label, clean_name, date_from_header, format_count, parse_week, recode, slugify,
    split_metric_name, to_double, to_long, to_long_or_zero,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_slugify(spark):
    assert one_col(spark, ["St. Mary's", "Harlow County", "Queen Maren's", None], slugify) == \
        ["st_marys", "harlow_county", "queen_marens", None]


def test_clean_name(spark):
    assert one_col(spark, ["ReportDate", "ZIP_CODE", "Age_80plus", "F4_10_2020", "OBJECTID"], clean_name) == \
        ["report_date", "zip_code", "age_80plus", "f4_10_2020", "objectid"]


def test_split_metric_name(spark):
    df = spark.createDataFrame([("anne_arundel_percent_positive",), ("kent_rolling_avg",), ("bad",)], "v string")
    entity, metric = split_metric_name("v")
    assert [tuple(r) for r in df.select(entity, metric).collect()] == \
        [("anne_arundel", "percent_positive"), ("kent", "rolling_avg"), (None, None)]


def test_age_label(spark):
    assert one_col(spark, ["age_0_to_9", "age_80plus", "age_10_to_19"], age_label) == ["0-9", "80+", "10-19"]


def test_recode_passes_unknown_values(spark):
    mapping = {"african_american": "Black", "white": "White"}
    assert one_col(spark, ["african_american", "white", "martian", None], lambda c: recode(c, mapping)) == \
        ["Black", "White", "martian", None]


def test_date_from_header(spark):
    got = one_col(spark, ["d_06_15_2020", "d_6_16_2020", "d_01_05_2021", "d_11_1_20", "x6_16_20", "junk",
                          "d_2_30_2020", None], date_from_header)
    assert got == [dt.date(2020, 6, 15), dt.date(2020, 6, 16), dt.date(2021, 1, 5), dt.date(2020, 11, 1),
                   None, None, None, None]


def test_parse_week(spark):
    got = one_col(spark, ["2020-07-31", "2020/08/07", "2020-13-01", "07/31/2020", "", None], parse_week)
    assert got == [dt.date(2020, 7, 31), dt.date(2020, 8, 7), None, None, None, None]


def test_numeric_readings(spark):
    values = ["12", "12.0", "9.5E-3", " 7 ", "N/A", "NaN", "Infinity", "1.5d", "", None, "-3"]
    assert one_col(spark, values, to_long) == [12, 12, 0, 7, None, None, None, None, None, None, -3]
    assert one_col(spark, values, to_long_or_zero) == [12, 12, 0, 7, 0, 0, 0, 0, 0, 0, -3]
    assert one_col(spark, values, to_double) == [12.0, 12.0, 0.0095, 7.0, None, None, None, None, None, None, -3.0]


def test_format_count_rounds_half_away_from_zero(spark):
    assert one_col(spark, [12344.5, 0.5, 1234567.49, None], format_count, "double") == \
        ["12,345", "1", "1,234,567", None]


def brute_one_in_n(r):
    x = r
    a = int(x // 1)
    h, k, h1, k1 = a, 1, 1, 0
    while x - a > 0.01 * k * k:
        x = 1 / (x - a)
        a = int(x // 1)
        h, k, h1, k1 = a * h + h1, a * k + k1, h, k
    return f"{h} in {k} residents"
