import datetime as dt

import pytest
from pyspark.sql import functions as F

from retail_refinery.functions import (
    elapsed_days_floor,
    exact_sum,
    is_missing,
    month_text,
    normalise_status,
    nullify_missing,
    parse_amount,
    parse_timestamp,
)
from retail_refinery.functions.time import hour_start


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2020-06-01 12:00:00", dt.datetime(2020, 6, 1, 12)),
        ("2020-06-01T12:00:00", dt.datetime(2020, 6, 1, 12)),
        ("2020-06-01", dt.datetime(2020, 6, 1)),
        ("2020-06-01 12:00:00.5", dt.datetime(2020, 6, 1, 12, 0, 0, 500000)),
        ("2022-02-30 10:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("31/12/2022 10:00", None),
        ("pending", None),
        (" 2020-06-01 12:00:00", None),
        ("2020-06-01 24:00:00", None),
        ("NA", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    assert one(spark, parse_timestamp("v"), text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12.90", 12.9),
        ("12", 12.0),
        ("-3", -3.0),
        ("+4.5", 4.5),
        ("1.5e2", 150.0),
        (".5", 0.5),
        ("5.", 5.0),
        ("12,90", None),
        ("1d", None),
        ("2f", None),
        ("12cm", None),
        ("abc", None),
        ("NaN", None),
        ("Infinity", None),
        (" 12", None),
        (None, None),
    ],
)
def test_parse_amount(spark, text, expected):
    assert one(spark, parse_amount("v"), text) == expected


def test_missing_tokens_are_exact(spark):
    rows = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#N/A N/A", "#NA",
            "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", "", None, " NA", "na", "Null", "x"]
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    got = df.select(is_missing("v").alias("m"), nullify_missing("v").alias("n")).collect()
    assert [g["m"] for g in got] == [True] * 20 + [False] * 4
    assert [g["n"] for g in got][-4:] == [" NA", "na", "Null", "x"]


def test_status_normalisation(spark):
    assert one(spark, normalise_status("v"), " Delivered ") == "delivered"
    assert one(spark, normalise_status("v"), "NaN") is None


@pytest.mark.parametrize("tz", ["UTC", "America/Sao_Paulo", "Asia/Kolkata"])
def test_elapsed_days_floor_is_zone_free(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame(
            [
                (dt.datetime(2020, 6, 9, 23), dt.datetime(2020, 6, 10)),  # an hour early
                (dt.datetime(2019, 1, 21, 1), dt.datetime(2019, 1, 20, 23)),  # two hours late over midnight
                (dt.datetime(2018, 11, 4, 0, 30), dt.datetime(2018, 11, 3)),  # across a DST gap in Sao Paulo
                (None, dt.datetime(2020, 1, 1)),
            ],
            "d timestamp_ntz, e timestamp_ntz",
        )
        got = [r[0] for r in df.select(elapsed_days_floor("e", "d")).collect()]
        assert got == [-1, 0, 1, None]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_hour_start_keeps_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # half an hour off full hours
    try:
        df = spark.createDataFrame([(dt.datetime(2022, 3, 1, 10, 15, 30, 123456),), (dt.datetime(1969, 3, 1, 23, 59, 59),), (None,)], "t timestamp_ntz")
        got = [r["h"] for r in df.select(hour_start("t").alias("h")).collect()]
        assert got == [dt.datetime(2022, 3, 1, 10), dt.datetime(1969, 3, 1, 23), None]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_month_text(spark):
    assert one(spark, month_text("v"), dt.datetime(2021, 3, 1), "v timestamp_ntz") == "2021-03"
    assert one(spark, month_text("v"), None, "v timestamp_ntz") is None


def test_exact_sum_ignores_partitioning(spark):
    values = [(0.1,), (0.2,), (0.3,), (1e6 + 0.01,), (None,)] * 50
    df = spark.createDataFrame(values, "v double")
    a = df.repartition(1).agg(exact_sum("v")).first()[0]
    b = df.repartition(7).agg(exact_sum("v")).first()[0]
    assert a == b == pytest.approx(50 * (0.6 + 1e6 + 0.01))
    assert spark.createDataFrame([(None,)], "v double").agg(exact_sum("v")).first()[0] == 0.0
