"""Window operators: differences, clamping, guarded rolling means and running totals."""

from pyspark.sql import functions as F

from civicpanel.operators.timeseries import (
    difference, difference_clamped, rolling_mean, running_total, series_window,
)


def series(spark, values, key="a"):
    return spark.createDataFrame([(key, i, v) for i, v in enumerate(values)], "k string, t int, v bigint")


def w():
    return series_window(["k"], "t")


def run(df, expr):
    return [r[0] for r in df.select(expr, "t").orderBy("t").collect()]


CUMULATIVE = [10, 12, 15, 14, 20, 20, 27, 31, 40]


def test_difference_keeps_negatives(spark):
    assert run(series(spark, CUMULATIVE), difference("v", w())) == [None, 2, 3, -1, 6, 0, 7, 4, 9]


def test_clamp_keeps_first_row_missing(spark):
    assert run(series(spark, CUMULATIVE), difference_clamped("v", w())) == [None, 2, 3, 0, 6, 0, 7, 4, 9]


def test_rolling_mean_needs_seven_present_values(spark):
    df = series(spark, CUMULATIVE).withColumn("d", difference_clamped("v", w()))
    got = run(df, rolling_mean("d", w()))
    assert got[:7] == [None] * 7
    assert abs(got[7] - 22 / 7) < 1e-12 and abs(got[8] - 29 / 7) < 1e-12


def test_rolling_mean_with_gap_in_values(spark):
    values = [1, 1, 1, None, 1, 1, 1, 1, 1, 1, 1]
    got = run(series(spark, values), rolling_mean("v", w()))
    assert got == [None] * 10 + [1.0]


def test_running_total_stops_at_first_missing(spark):
    assert run(series(spark, [5, None, 7]), running_total("v", w())) == [5, None, None]


def test_zero_fill_then_clamp(spark):
    df = series(spark, [100, None, 110]).fillna(0, ["v"])
    assert run(df, difference_clamped("v", w())) == [None, 0, 110]


def test_series_are_independent_and_partitioning_does_not_matter(spark):
    a = series(spark, CUMULATIVE, "a")
    b = series(spark, list(reversed(CUMULATIVE)), "b")
    df = a.unionByName(b)
    base = sorted(map(tuple, df.select("k", "t", difference("v", w()).alias("d")).collect()))
    shuffled = df.repartition(5, F.rand(7))
    again = sorted(map(tuple, shuffled.select("k", "t", difference("v", w()).alias("d")).collect()))
    assert base == again
    assert [r for r in base if r[0] == "b"][1][2] == 31 - 40
