"""Random free text built from grammar fragments: Spark parsers vs the Python model."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filmfold.functions import parsing as P
from tests import brute_force as B

NBSP = " "
MONEY_PARTS = ["$", "US$", "1", "12", "3.5", ",", ".", "234", "567", " ", NBSP, "million", "Million",
               "millon", "billion", "BILLION", "-", "–", "—", "[1]", "[23] ", "(", ")", "est.", "re-release",
               "£", "to", "\n"]
DATE_PARTS = ["July", "January", "july", " ", NBSP, "11", "4", "30", "31", ",", "1990", "2001", "-", "/",
              "07", "12", "02", ".", "(", ")", "\n", "TBA", "x"]
DURATION_PARTS = ["1", "90", "102", " ", NBSP, "h", "hour", "hours", "hr", "m", "min", "minutes", ",", ".",
                  "–", "-", "Minutes", "\n"]


def texts(parts):
    return st.lists(st.sampled_from(parts), min_size=0, max_size=12).map("".join)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


@settings(max_examples=25, deadline=None)
@given(st.lists(texts(MONEY_PARTS), min_size=20, max_size=20))
def test_money_matches_model(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = df.select(F.expr(P.parse_money("t")).alias("box"),
                    F.expr(P.parse_money("t", strip_citation_marks=True)).alias("budget")).collect()
    for text, row in zip(batch, got):
        assert _same(row.box, B.money(text)), text
        assert _same(row.budget, B.money(text, budget=True)), text


@settings(max_examples=25, deadline=None)
@given(st.lists(texts(DATE_PARTS), min_size=20, max_size=20))
def test_dates_match_model(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(F.expr(P.parse_release_date("t"))).collect()]
    for text, value in zip(batch, got):
        assert value == B.release_date(text), text


@settings(max_examples=25, deadline=None)
@given(st.lists(texts(DURATION_PARTS), min_size=20, max_size=20))
def test_durations_match_model(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(F.expr(P.parse_running_time("t"))).collect()]
    for text, value in zip(batch, got):
        assert _same(value, B.running_time(text)), text
