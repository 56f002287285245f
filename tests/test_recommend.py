"""Suggestions equal a full ranking of all unseen movies, and predictions find tastes that exist."""

from __future__ import annotations

import duckdb
import pytest

from filmfold.operators.recommend import learn_tastes, predict, suggest
from filmfold.plans import taste_jobs as T


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")


@pytest.fixture(scope="module")
def two_tastes(spark):
    """Made-up users of two kinds, who like opposite halves of the movies."""
    return _ratings(spark, [(u, m, (4.5 if u % 2 == m % 2 else 2.0) + u % 3 * 0.25, (m * 7 + u * 3) % 40)
                            for u in range(200) for m in range(40) if (u * 31 + m * 17) % 5 < 3])


def test_suggestions_are_the_best_unseen_movies(spark, two_tastes):
    model = learn_tastes(two_tastes)
    candidates = spark.range(30).selectExpr("id AS movieId").union(spark.range(3))  # repeated ids count once
    # User 0 has seen all but three candidates, and user 1 all of them.
    extra = spark.createDataFrame([(0, m) for m in range(27)] + [(1, m) for m in range(30)], "userId bigint, movieId bigint")
    seen = two_tastes.select("userId", "movieId").union(extra)
    got: dict[int, list] = {}
    for r in suggest(model, candidates, seen).orderBy("userId", "rank").collect():
        got.setdefault(r.userId, []).append((r.rank, r.movieId, r.predicted))
    known = {tuple(r) for r in seen.collect()}
    pairs = spark.createDataFrame([(u, m) for u in range(200) for m in range(30) if (u, m) not in known],
                                  "userId bigint, movieId bigint")
    want: dict[int, list] = {}
    for r in predict(model, pairs).collect():
        want.setdefault(r.userId, []).append((-r.predicted, r.movieId))
    assert set(got) == set(want) and 1 not in got
    for user, rows in got.items():
        best = sorted(want[user])[:10]
        assert [r[0] for r in rows] == list(range(1, len(best) + 1))
        assert [r[2] for r in rows] == pytest.approx([-p for p, _ in best], abs=1e-5)
        assert len({r[1] for r in rows}) == len(rows)
        assert not {(user, r[1]) for r in rows} & known


def test_prediction_beats_movie_means_where_tastes_differ(spark, two_tastes, scratch_dir):
    two_tastes.write.parquet(f"{scratch_dir}/ratings.parquet")
    result = T.rating_prediction_test(spark, scratch_dir).first()
    assert result.test_rows == 200
    assert result.model_error < 0.7 * result.mean_error


def test_prediction_never_falls_far_behind_movie_means(spark, sf001):
    result = T.rating_prediction_test(spark, sf001).first()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM read_parquet('{sf001}/ratings.parquet')")
    rows, error = con.execute(T.MOVIE_MEAN_ERROR_SQL).fetchone()
    assert result.test_rows == rows and result.mean_error == pytest.approx(error)
    assert result.model_error <= 1.02 * result.mean_error


@pytest.mark.parametrize("rows", [[], [(1, 1, None, 5)], [(1, 1, 3.0, None)]])
def test_too_few_ratings_to_test(spark, scratch_dir, rows):
    _ratings(spark, rows).write.parquet(f"{scratch_dir}/ratings.parquet")
    assert tuple(T.rating_prediction_test(spark, scratch_dir).first()) == (0, None, None)


def test_single_user_trains_without_test_rows(spark, scratch_dir):
    _ratings(spark, [(1, 1, 3.0, 5)]).write.parquet(f"{scratch_dir}/ratings.parquet")
    assert tuple(T.rating_prediction_test(spark, scratch_dir).first()) == (0, None, None)


def test_learning_reads_the_ratings_once(spark, two_tastes):
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    learn_tastes(two_tastes.mapInArrow(count, two_tastes.schema))
    assert reads.value == two_tastes.count()
