"""Reconciliation and rating jobs against DuckDB over the cleaned inputs.

The cleaned wiki films (checked against the Python model elsewhere) and
the cleaned metadata (from its reference SQL) are handed to DuckDB, which
computes the joins, fallbacks and counts independently.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from filmfold.plans import metadata_jobs as MJ
from filmfold.plans import movie_jobs as J
from filmfold.plans import wiki_jobs as W

MOVIES_SQL = """
SELECT w.imdb_id, m.id AS kaggle_id, m.title, m.original_title, m.tagline, m.belongs_to_collection,
       w.url AS wikipedia_url, w.imdb_link,
       CASE WHEN m.runtime = 0 THEN w.running_time ELSE m.runtime END AS runtime,
       CASE WHEN m.budget = 0 THEN w.budget ELSE CAST(m.budget AS DOUBLE) END AS budget,
       CASE WHEN m.revenue = 0 THEN w.box_office ELSE m.revenue END AS revenue,
       m.release_date, m.popularity, m.vote_average, m.vote_count, m.genres, m.original_language,
       m.overview, m.spoken_languages, w.country, m.production_companies, m.production_countries,
       w.distributor, w.producers, w.director, w.starring, w.cinematography, w.editors, w.writers,
       w.composers, w.based_on
FROM w JOIN m ON w.imdb_id = m.imdb_id
WHERE NOT coalesce(w.release_date > DATE '1996-01-01' AND m.release_date < DATE '1965-01-01', false)
"""


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: [(x is None, str(x)) for x in r])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="module")
def con(spark, folder):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in ("wiki_movies", "movies_metadata", "ratings"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    w = W.clean_wiki_movies(spark, folder).toPandas()
    c.register("w_df", w)
    c.execute("CREATE TABLE w AS SELECT * FROM w_df")
    c.execute(f"CREATE TABLE m AS {MJ.CLEAN_MOVIE_METADATA_SQL}")
    c.execute(f"CREATE TABLE movies AS {MOVIES_SQL}")
    return c


def _duck(con, sql):
    return con.execute(sql).fetchall()


def test_build_movies(spark, folder, con):
    got = J.build_movies(spark, folder)
    assert tuple(got.columns) == tuple(c for c in con.execute("SELECT * FROM movies LIMIT 0").description and
                                       [d[0] for d in con.execute("SELECT * FROM movies LIMIT 0").description])
    assert _bag(got.collect()) == _bag(_duck(con, "SELECT * FROM movies"))


def test_movies_with_ratings_keeps_every_movie(spark, folder, con):
    got = J.movies_with_ratings(spark, folder)
    names = [f"c{i}" for i in range(10)]
    levels = ", ".join(
        f"count(*) FILTER (WHERE rating = {lv}) AS {n}"
        for lv, n in zip((0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), names))
    filled = ", ".join(f"coalesce(c.{n}, 0)" for n in names)
    want = _duck(con, f"""
        WITH c AS (SELECT movieId, {levels} FROM ratings GROUP BY movieId)
        SELECT mv.imdb_id, mv.kaggle_id, {filled}
        FROM movies mv LEFT JOIN c ON c.movieId = mv.kaggle_id""")
    rows = got.select("imdb_id", "kaggle_id", *[c for c in got.columns if c.startswith("rating_")]).collect()
    assert got.count() == _duck(con, "SELECT count(*) FROM movies")[0][0]
    assert _bag(rows) == _bag(want)


def test_orphans_unrated_and_summary(spark, folder, con):
    assert _bag(J.orphan_ratings(spark, folder).collect()) == _bag(_duck(con, """
        SELECT movieId, count(*) FROM ratings
        WHERE movieId NOT IN (SELECT kaggle_id FROM movies WHERE kaggle_id IS NOT NULL)
        GROUP BY movieId"""))
    assert _bag(J.unrated_movies(spark, folder).collect()) == _bag(_duck(con, """
        SELECT imdb_id, kaggle_id, title FROM movies
        WHERE kaggle_id NOT IN (SELECT movieId FROM ratings WHERE rating IS NOT NULL)"""))
    assert _bag(J.movie_rating_summary(spark, folder).collect()) == _bag(_duck(con, """
        SELECT k.kaggle_id, count(r.rating), count(DISTINCT r.userId) FILTER (WHERE r.rating IS NOT NULL),
               avg(r.rating)
        FROM (SELECT DISTINCT kaggle_id FROM movies) k
        LEFT JOIN ratings r ON r.movieId = k.kaggle_id AND r.rating IS NOT NULL
        GROUP BY k.kaggle_id"""))


def test_movie_profiles(spark, folder, con):
    assert _bag(J.movies_per_release_year(spark, folder).collect()) == _bag(_duck(con, """
        SELECT CAST(year(release_date) AS INTEGER), count(*) FROM movies GROUP BY 1"""))
    assert _bag(J.original_language_counts(spark, folder).collect()) == _bag(_duck(con, """
        SELECT original_language, count(*) FROM movies GROUP BY 1"""))
    cols = [d[0] for d in con.execute("SELECT * FROM movies LIMIT 0").description]
    want = _duck(con, " UNION ALL ".join(
        f"SELECT '{c}', count(*) FILTER (WHERE \"{c}\" IS NULL) FROM movies" for c in cols))
    assert _bag(J.movies_null_profile(spark, folder).collect()) == _bag(want)


def test_low_cardinality_columns(spark, folder, con):
    cols = [d[0] for d in con.execute("SELECT * FROM movies LIMIT 0").description]
    want = []
    for c in cols:
        n = _duck(con, f'SELECT count(DISTINCT "{c}") + max(CASE WHEN "{c}" IS NULL THEN 1 ELSE 0 END) FROM movies')[0][0]
        if n is not None and 1 <= n <= 2:
            want.append((c, n))
    assert _bag(J.low_cardinality_movie_columns(spark, folder).collect()) == _bag(want)


def test_pair_reports(spark, folder, con):
    pairs = "FROM w JOIN m ON w.imdb_id = m.imdb_id"
    assert _bag(J.title_mismatches(spark, folder).collect()) == _bag(_duck(con, f"""
        SELECT w.imdb_id, w.title, m.title {pairs} WHERE w.title IS DISTINCT FROM m.title
           OR w.title IS NULL OR m.title IS NULL"""))
    assert _bag(J.implausible_matches(spark, folder).collect()) == _bag(_duck(con, f"""
        SELECT w.imdb_id, m.id, w.title, m.title, w.release_date, m.release_date {pairs}
        WHERE w.release_date > DATE '1996-01-01' AND m.release_date < DATE '1965-01-01'"""))
    assert _bag(J.box_office_revenue_pairs(spark, folder).collect()) == _bag(_duck(con, f"""
        SELECT w.imdb_id, w.box_office, coalesce(m.revenue, 0) {pairs}
        WHERE w.box_office IS NOT NULL AND w.box_office < 1e9"""))


def test_source_agreement(spark, folder, con):
    def expected(name, k, wv, zero):
        miss = (lambda c: f"({c} IS NULL OR {c} = 0)") if zero else (lambda c: f"({c} IS NULL)")
        both = f"({k} IS NOT NULL AND {wv} IS NOT NULL)"
        return f"""SELECT '{name}', count(*), count(*) FILTER (WHERE {miss(k)}), count(*) FILTER (WHERE {miss(wv)}),
            count(*) FILTER (WHERE {both} AND {k} = {wv}),
            CASE WHEN count(*) FILTER (WHERE {both}) >= 2 THEN max(abs({k} - {wv})) FILTER (WHERE {both}) END,
            CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_samp({k}) FILTER (WHERE {both}) > 0
                  AND var_samp({wv}) FILTER (WHERE {both}) > 0
                 THEN corr({k}, {wv}) FILTER (WHERE {both}) END
            FROM w JOIN m ON w.imdb_id = m.imdb_id"""
    sql = " UNION ALL ".join([
        expected("runtime", "m.runtime", "w.running_time", True),
        expected("budget", "CAST(m.budget AS DOUBLE)", "w.budget", True),
        expected("revenue", "m.revenue", "w.box_office", True),
        expected("release_date", "CAST(m.release_date - DATE '1970-01-01' AS DOUBLE)",
                 "CAST(w.release_date - DATE '1970-01-01' AS DOUBLE)", False),
    ])
    assert _bag(J.source_agreement(spark, folder).collect()) == _bag(_duck(con, sql))


def test_stage_counts(spark, folder, con):
    got = {r.stage: r.rows for r in J.wiki_stage_counts(spark, folder).collect()}
    assert got == {
        "raw": _duck(con, "SELECT count(*) FROM wiki_movies")[0][0],
        "film_records": _duck(con, f"SELECT count(*) FROM ({W.FILM_RECORD_FILTER_SQL})")[0][0],
        "distinct_films": _duck(con, "SELECT count(*) FROM w")[0][0],
        "matched": _duck(con, "SELECT count(*) FROM w JOIN m ON w.imdb_id = m.imdb_id")[0][0],
        "movies": _duck(con, "SELECT count(*) FROM movies")[0][0],
    }
