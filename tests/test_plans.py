"""Physical plans: no Python in the tasks, pruned scans, partial aggregation."""

from __future__ import annotations

import pytest

from filmfold.plans import movie_jobs as J
from filmfold.plans import rating_jobs as RJ
from filmfold.plans import wiki_jobs as WJ

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [J.build_movies, J.movies_with_ratings, WJ.clean_wiki_movies,
                                 WJ.wiki_money_amounts, RJ.rating_counts, J.source_agreement,
                                 WJ.synonym_merge, J.movie_rating_summary])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_rating_pivot_reads_two_columns_and_aggregates_partially(spark, sf0001):
    df = RJ.rating_counts(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<movieId:bigint,rating:double>" in df._jdf.queryExecution().toString() or \
        "movieId:bigint,rating:double" in plan
    assert "Expand" not in plan
    assert "partial_count" in plan or "partial_" in plan


def test_first_record_per_film_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(WJ.clean_wiki_movies(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


def test_movies_with_ratings_aggregates_before_joining(spark, sf0001):
    df = J.movies_with_ratings(spark, sf0001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join LeftOuter")
    assert join_at >= 0
    assert "Aggregate [movieId" in text[join_at:]
