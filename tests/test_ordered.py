"""Positions and neighbours in groups, a large one among them, equal those of a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from filmfold.operators.ordered import with_positions, with_previous

# Group 0 holds half of all rows and spans several tasks.
ROWS = [(0 if i % 2 else i % 7, (i * 37) % 401) for i in range(400)]


def _groups():
    groups: dict[int, list[int]] = {}
    for g, v in ROWS:
        groups.setdefault(g, []).append(v)
    return groups


def test_positions_count_from_one_in_each_group(spark):
    df = spark.createDataFrame(ROWS, "g bigint, v bigint")
    got = sorted(tuple(r) for r in with_positions(df, ["g"], [F.col("v").desc()]).select("g", "v", "position").collect())
    want = sorted((g, v, i) for g, vs in _groups().items() for i, v in enumerate(sorted(vs, reverse=True), 1))
    assert got == want


def test_previous_row_is_found_across_tasks(spark):
    df = spark.createDataFrame(ROWS, "g bigint, v bigint")
    got = {(r.g, r.v): r.previous for r in with_previous(df, ["g"], "v").collect()}
    want = {(g, v): p for g, vs in _groups().items() for p, v in zip([None, *sorted(vs)], sorted(vs))}
    assert got == want


def test_no_rows(spark):
    df = spark.createDataFrame([], "g bigint, v bigint")
    assert with_positions(df, ["g"], [F.col("v")]).collect() == []
    assert with_previous(df, ["g"], "v").collect() == []
