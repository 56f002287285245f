"""Free-text grammars: money, dates, durations, ids and strict conversions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from filmfold.functions import parsing as P

NBSP = " "

MONEY = [
    ("$21.4 million", 21_400_000.0, 21_400_000.0),
    ("$1.2 billion", 1.2e9, 1.2e9),
    ("$1.234 billion", 1.234e9, 1.234e9),
    ("$ 3 millon", 3e6, 3e6),
    ("$2.5 Million", 2.5e6, 2.5e6),
    ("US$4 million", 4e6, 4e6),
    (f"$7{NBSP}million", 7e6, 7e6),
    ("$1,234,567", 1_234_567.0, 1_234_567.0),
    ("$10–12 million", 12e6, 12e6),
    ("$10-$12 million", 12e6, 12e6),
    ("$5 million (re-release)", 5e6, 5e6),
    ("$5 million (1998–99)", None, None),
    ("$6 million [1]", 6e6, 6e6),
    ("$6[1] million", None, 6e6),
    ("$1.234", 1.234, 1.234),
    ("$1.234.567", None, None),
    ("$1,234 million", None, None),
    ("$1,234,567 million", 1234.0, 1234.0),
    ("$500", None, None),
    ("£3 million", None, None),
    ("", None, None),
    (None, None, None),
]


def test_money(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in MONEY], "t string")
    got = df.select(F.expr(P.parse_money("t")).alias("box"),
                    F.expr(P.parse_money("t", strip_citation_marks=True)).alias("budget")).collect()
    for (text, box, budget), row in zip(MONEY, got):
        assert row["box"] == pytest.approx(box) if box is not None else row["box"] is None, text
        assert row["budget"] == pytest.approx(budget) if budget is not None else row["budget"] is None, text


DATES = [
    ("July 11, 1990", dt.date(1990, 7, 11)),
    (f"July{NBSP}11,{NBSP}1990", dt.date(1990, 7, 11)),
    ("1990-07-11", dt.date(1990, 7, 11)),
    ("1990/07/11", dt.date(1990, 7, 11)),
    ("11 July 1990", dt.date(1990, 7, 1)),
    ("1990", dt.date(1990, 1, 1)),
    ("July 4, 1990", dt.date(1990, 1, 1)),
    ("1990-07-04", dt.date(1990, 1, 1)),
    ("July 4, 1990 ( 1990-07-04 )", dt.date(1990, 1, 1)),
    ("july 11, 1990", dt.date(1990, 1, 1)),
    ("February 31, 1990", None),
    ("released 1990\n1991", dt.date(1990, 1, 1)),
    ("TBA", None),
    (None, None),
]


def test_release_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r[0] for r in df.select(F.expr(P.parse_release_date("t"))).collect()]
    assert got == [d for _, d in DATES]


DURATIONS = [
    ("102 minutes", 102.0), ("1 hour 45 minutes", 105.0), ("1h 30m", 90.0), ("2 hours", 120.0),
    ("1 hr, 30 min", 60.0), ("1.5 hours", 300.0), ("90–95 minutes", 95.0),
    ("120 minutes 135 minutes", 120.0), ("102 Minutes", 0.0), ("unknown", 0.0),
    (f"1{NBSP}hour{NBSP}5", 65.0), ("", 0.0), (None, None),
]


def test_running_times(spark):
    df = spark.createDataFrame([(t,) for t, _ in DURATIONS], "t string")
    got = [r[0] for r in df.select(F.expr(P.parse_running_time("t"))).collect()]
    assert got == [m for _, m in DURATIONS]


def test_imdb_id(spark):
    links = ["https://x/title/tt0001034/", "/tt12345678/", "no id", "TT1234567", "tt123456", None]
    df = spark.createDataFrame([(v,) for v in links], "v string")
    got = [r[0] for r in df.select(F.expr(P.imdb_id("v"))).collect()]
    assert got == ["tt0001034", "tt1234567", None, None, None, None]


def test_strict_conversions(spark):
    rows = [("12",), ("-7",), ("1.5",), ("12\n",), (" 3",), ("",), ("1e3",), ("10.0",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(F.expr(P.integer_or_null("t")).alias("i"), F.expr(P.decimal_or_null("t")).alias("d"),
                    F.expr(P.whole_number_or_null("t")).alias("w")).collect()
    assert [r["i"] for r in got] == [12, -7, None, None, None, None, None, None, None]
    assert [r["d"] for r in got] == [12.0, -7.0, 1.5, None, None, None, None, 10.0, None]
    assert [r["w"] for r in got] == [12, -7, None, None, None, None, None, 10, None]


def test_iso_dates_and_flags(spark):
    rows = [("2001-02-28", "True"), ("2001-02-29", "False"), ("2001-2-28", "true"), (None, None)]
    df = spark.createDataFrame(rows, "d string, f string")
    got = df.select(F.expr(P.iso_date_or_null("d")).alias("d"), F.expr(P.exact_flag("f")).alias("f")).collect()
    assert [r["d"] for r in got] == [dt.date(2001, 2, 28), None, None, None]
    assert [r["f"] for r in got] == [True, False, False, False]


def test_epoch_seconds_are_utc_wall_clock(spark):
    df = spark.createDataFrame([(0,), (86401,), (None,)], "s bigint")
    got = [r[0] for r in df.select(F.expr(P.epoch_seconds_to_ntz("s"))).collect()]
    assert got == [dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 2, 0, 0, 1), None]


def test_epoch_seconds_to_utc_date(spark):
    df = spark.createDataFrame([(0,), (86399,), (86400,), (-1,), (None,)], "s bigint")
    got = [r[0] for r in df.select(F.expr(P.epoch_seconds_to_utc_date("s"))).collect()]
    assert got == [dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1969, 12, 31), None]
