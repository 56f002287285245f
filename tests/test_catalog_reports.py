"""Genre comparisons, re-scrapes, title matching, assumption checks, current ratings and database loads."""

from __future__ import annotations

import json
import re
from statistics import median

import duckdb
import pytest

from filmfold.plans import catalog as C
from filmfold.plans import genre_jobs as G
from filmfold.plans import movie_jobs as M
from filmfold.plans import wiki_jobs as W
from filmfold.plans.rating_jobs import CURRENT_RATINGS_SQL
from filmfold.sources.readers import METADATA_SCHEMA, RECORD_SCHEMA


def _bag(rows):
    return sorted((tuple(r) for r in rows), key=str)


@pytest.fixture(scope="module")
def movies(spark, sf001):
    return C.build_catalog(spark, sf001).movies.collect()


def _genres(row):
    return set(re.findall(r"'name': '([^']+)'", row.genres or ""))


def test_genre_performance(spark, sf001, movies):
    want = {}
    for row in {str(r): r for r in movies}.values():
        money = (row.budget or 0) > 0 and (row.revenue or 0) > 0
        for genre in _genres(row) or {None}:
            want.setdefault(genre, []).append(row.revenue / row.budget if money else None)
    got = {r.genre: r for r in G.genre_performance(spark, sf001).collect()}
    assert set(got) == set(want)
    for genre, returns in want.items():
        known = [x for x in returns if x is not None]
        assert got[genre][1:4] == (len(returns), len(known), sum(x > 1 for x in known))
        assert got[genre].median_return == (pytest.approx(median(known)) if known else None)


def test_top_movies_by_genre(spark, sf001, movies):
    current = C.current_ratings(C.ratings_rows(spark, sf001)).collect()
    mean = sum(r.rating for r in current) / len(current)
    ratings, genres = {}, {}
    for r in current:
        ratings.setdefault(r.movieId, []).append(r.rating)
    for row in movies:
        genres.setdefault(row.kaggle_id, set()).update(_genres(row))
    want = {}
    for movie, names in genres.items():
        if movie in ratings:
            n, total = len(ratings[movie]), sum(ratings[movie])
            for genre in names:
                want.setdefault(genre, []).append((-(total + 100 * mean) / (n + 100), movie, n))
    got = {(r.genre, r.rank): (r.kaggle_id, r.ratings) for r in G.top_movies_by_genre(spark, sf001).collect()}
    assert got == {(g, i): (m, n) for g, rows in want.items() for i, (_, m, n) in enumerate(sorted(rows)[:10], 1)}


@pytest.fixture
def pages(spark, scratch_dir):
    """Write film pages, given as fields; each is a film with a link unless it says otherwise."""
    def write(*records):
        rows = [(i, json.dumps({"Director": "D", "imdb_link": "/tt0000001/", **r})) for i, r in enumerate(records)]
        spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{scratch_dir}/wiki_movies.parquet")
        return scratch_dir
    return write


def test_rescrapes_list_each_difference(spark, pages):
    folder = pages(
        {"title": "A", "year": 1999, "Budget": "$1", "Language": ["x", "y"], "Country": None, "n": {"a": 1, "b": ["c.0"]}},
        {"imdb_link": "/tt0000002/", "title": "other film"},
        {"title": "a", "year": 1999.0, "Language": ["y", "x"], "Country": "US", "n": {"b": ["c.0"], "a": 1.0}},
        {"title": ["a"], "year": "1999", "Language": ["y", "x"], "Country": "US", "Directed by": "E", "n": {"b": ["c"], "a": 1}},
        {"imdb_link": "no id", "title": "left out"})
    got = {(r.rec_ord, r.field): (r.previous_rec_ord, r.change) for r in W.rescrape_changes(spark, folder).collect()}
    assert got == {(2, "title"): (0, "changed"), (2, "Budget"): (0, "removed"), (2, "Language"): (0, "changed"),
                   (2, "Country"): (0, "added"), (3, "title"): (2, "changed"), (3, "year"): (2, "changed"),
                   (3, "Director"): (2, "changed"), (3, "n"): (2, "changed")}


def _metadata(spark, folder, *rows):
    full = [tuple({"adult": "False", **r}.get(c) for c in METADATA_SCHEMA.names) for r in rows]
    spark.createDataFrame(full, METADATA_SCHEMA).write.parquet(f"{folder}/movies_metadata.parquet")


def test_pages_without_id_match_by_title_and_year(spark, pages):
    def page(title, year=1997):
        return {"imdb_link": "none", "title": title, "year": year}
    folder = pages(page(" The  Sea (1997 film) "), page("Twins"), page("The Sea", 1998), page("(film)"),
                   page(None), page("The Sea", "1997"), page(["The Sea"]), page("Séa"), {"title": "The Sea", "year": 1997})
    _metadata(spark, folder, {"id": "1", "title": "the\tsea", "release_date": "1997-05-01"},
              {"id": "1", "title": "The Sea", "release_date": "1997-05-01"},
              {"id": "2", "title": "Twins", "release_date": "1997-01-01"}, {"id": "3", "title": "twins (Film)", "release_date": "1997-12-31"},
              {"id": "4", "title": "", "release_date": "1997-01-01"}, {"id": "5", "title": "Sea", "release_date": "1997-01-01"},
              {"id": "x", "title": "Séa", "release_date": "1997-01-01"})
    got = {r.rec_ord: (r.candidates, r.kaggle_id) for r in M.match_pages_without_id(spark, folder).collect()}
    assert got == {0: (1, 1), 1: (2, None), **{i: (0, None) for i in range(2, 8)}}


def test_assumption_checks(spark, pages):
    folder = pages({"title": "A", "year": 1999, "Budget": "$1 million", "Box office": "unknown", "odd key": 1})
    _metadata(spark, folder, {"imdb_id": "tt1", "video": "True"}, {"imdb_id": "tt1", "video": "True"}, {"imdb_id": "tt2"},
              {"adult": "True", "video": "True"})
    got = {r.assumption: tuple(r)[1:] for r in M.source_assumption_checks(spark, folder).collect()}
    # Of the needed fields the page has its link, title, money fields and director; it lacks the other 14.
    assert got == {"dollar_amounts": (2, 1, False), "needed_fields": (19, 14, False), "known_fields": (8, 1, False),
                   "unique_ids": (2, 1, False), "video_flag": (3, 2, False)}


def test_assumption_checks_of_empty_sources(spark, pages):
    folder = pages()
    _metadata(spark, folder)
    got = {r.assumption: tuple(r)[1:3] for r in M.source_assumption_checks(spark, folder).collect()}
    assert got == {"dollar_amounts": (0, 0), "needed_fields": (19, 19), "known_fields": (0, 0), "unique_ids": (0, 0), "video_flag": (0, 0)}


def test_current_ratings_match_reference_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM read_parquet('{sf001}/ratings.parquet')")
    assert _bag(C.current_ratings(C.ratings_rows(spark, sf001)).collect()) == _bag(con.execute(CURRENT_RATINGS_SQL).fetchall())
