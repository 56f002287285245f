"""Jobs over the reconciled movies table and its match with the ratings.

Each public function takes ``(spark, data_dir)`` and reads the raw inputs
from that folder; the movies table is rebuilt in the same plan, so Catalyst
prunes whatever a report does not need.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.functions.sql import key, raw
from filmfold.functions.values import string_value, value_kind
from filmfold.operators.profile import low_cardinality_columns, null_profile, stage_counts, value_counts
from filmfold.operators.profile import source_agreement as measure_agreement
from filmfold.operators.tables import differs, drop_implausible
from filmfold.plans import catalog as C
from filmfold.session import shared_dir


def _catalog(spark: SparkSession, data_dir: str) -> C.Catalog:
    return C.build_catalog(spark, data_dir)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return C.matched_pairs(cat.wiki.films, cat.metadata)


def build_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31-column movies table: metadata wins, wiki fills zeros."""
    return _catalog(spark, data_dir).movies


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie with its count of ratings at each of the ten levels, 0 when none."""
    return C.movies_with_ratings(build_movies(spark, data_dir), C.ratings_rows(spark, data_dir))


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched films whose wiki and metadata titles differ (NULL counts as different)."""
    pairs = _pairs(spark, data_dir)
    return (pairs.filter(differs(F.col("title_wiki"), F.col("title_kaggle")))
            .select("imdb_id", "title_wiki", "title_kaggle"))


def implausible_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched films whose dates show that the two sources describe different films."""
    pairs = _pairs(spark, data_dir)
    return (pairs.filter(F.coalesce(C.implausible(), F.lit(False)))
            .select("imdb_id", F.col("id").alias("kaggle_id"), "title_wiki", "title_kaggle",
                    "release_date_wiki", "release_date_kaggle"))


def box_office_revenue_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wiki box office beside metadata revenue for matched films under one billion."""
    pairs = _pairs(spark, data_dir)
    return (pairs.filter(F.col("box_office").isNotNull() & (F.col("box_office") < 1e9))
            .select("imdb_id", "box_office", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")))


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far wiki and metadata agree on runtime, budget, revenue and release date."""
    pairs = _pairs(spark, data_dir)
    return measure_agreement(pairs, [
        ("runtime", F.col("runtime"), F.col("running_time"), True),
        ("budget", F.col("budget_kaggle"), F.col("budget_wiki"), True),
        ("revenue", F.col("revenue"), F.col("box_office"), True),
        ("release_date", F.unix_date(F.col("release_date_kaggle")), F.unix_date(F.col("release_date_wiki")), False),
    ])


def wiki_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after each stage of the film cleaning and reconciliation.

    Film pages are parsed once and checkpointed with the few columns that
    later stages decide by.
    """
    shared_dir(spark)
    records = C.wiki_records(spark, data_dir)
    pages = (C.typed_film_columns(C.film_fields(C.with_imdb_id(C.film_records(records))))
             .select("imdb_id", "rec_ord", "release_date").checkpoint())
    films = C.first_per_film(pages)
    metadata = C.clean_metadata(C.metadata_rows(spark, data_dir)).select("imdb_id", "release_date")
    matched = C.matched_pairs(films, metadata)
    return stage_counts([
        ("raw", records),
        ("film_records", pages),
        ("distinct_films", films),
        ("matched", matched),
        ("movies", drop_implausible(matched, C.implausible())),
    ])


def movies_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of each column of the movies table."""
    return null_profile(build_movies(spark, data_dir))


def low_cardinality_movie_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies columns holding only one or two distinct values.

    The check makes two passes, so the movies table is checkpointed to the
    shared folder first instead of being rebuilt from the sources twice.
    """
    shared_dir(spark)
    movies = build_movies(spark, data_dir).checkpoint(eager=True)
    return low_cardinality_columns(spark, movies, max_distinct=2)


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films present only in the wiki, only in the metadata, or in both.

    A full outer join of the two distinct-id sets, counted in one pass.
    """
    cat = _catalog(spark, data_dir)
    a = cat.wiki.films.select(F.col("imdb_id").alias("a")).filter(F.col("a").isNotNull()).distinct()
    b = cat.metadata.select(F.col("imdb_id").alias("b")).filter(F.col("b").isNotNull()).distinct()
    both = a.join(b, F.col("a") == F.col("b"), "full_outer")
    return both.agg(F.count_if(F.col("b").isNull()).alias("wiki_only"),
                    F.count_if(F.col("a").isNull()).alias("metadata_only"),
                    F.count_if(F.col("a").isNotNull() & F.col("b").isNotNull()).alias("both"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids with no movies row; the flagship join drops their ratings.

    Ratings are counted per film first (partial aggregation), then an anti
    join against the distinct movie ids removes the known films.
    """
    ids = build_movies(spark, data_dir).select(F.col("kaggle_id").alias("movieId")).distinct()
    per_film = C.ratings_rows(spark, data_dir).groupBy("movieId").agg(F.count(F.lit(1)).alias("rows"))
    return per_film.join(ids, "movieId", "left_anti")


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies without any non-NULL rating."""
    movies = build_movies(spark, data_dir)
    rated = (C.ratings_rows(spark, data_dir).filter(F.col("rating").isNotNull())
             .select(F.col("movieId").alias("kaggle_id")).distinct())
    return movies.join(rated, "kaggle_id", "left_anti").select("imdb_id", "kaggle_id", "title")


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: number of ratings, distinct raters and mean rating.

    Distinct raters are counted exactly with a two-level aggregation
    (first per film and user, then per film), which spreads a heavily rated
    film over many tasks instead of one.
    """
    ids = build_movies(spark, data_dir).select("kaggle_id").distinct()
    ratings = C.ratings_rows(spark, data_dir).filter(F.col("rating").isNotNull())
    per_user = ratings.groupBy("movieId", "userId").agg(F.count(F.lit(1)).alias("n"),
                                                        F.sum("rating").alias("s"))
    per_film = per_user.groupBy("movieId").agg(F.sum("n").alias("ratings"),
                                               F.count(F.lit(1)).alias("raters"),
                                               (F.sum("s") / F.sum("n")).alias("mean_rating"))
    joined = ids.join(per_film, ids["kaggle_id"] == per_film["movieId"], "left")
    return joined.select("kaggle_id",
                         F.coalesce(F.col("ratings"), F.lit(0)).cast("bigint").alias("ratings"),
                         F.coalesce(F.col("raters"), F.lit(0)).cast("bigint").alias("raters"),
                         "mean_rating")


def movies_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per release year, with one row for unknown dates."""
    movies = build_movies(spark, data_dir)
    return (movies.groupBy(F.year("release_date").alias("release_year"))
            .agg(F.count(F.lit(1)).alias("movies")))


def original_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per original language, NULL included."""
    return value_counts(build_movies(spark, data_dir), "original_language", dropna=False)


def _comparable_title(title: str) -> str:
    """SQL: a title in lower case, with single spaces and without a final ``(... film)``."""
    spaced = f"trim(regexp_replace(lower({title}), {raw(r'(?U)\s+')}, ' '))"
    return f"nullif(regexp_replace({spaced}, {raw(r' ?[(][^()]*film[)]$')}, ''), '')"


def match_pages_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata film of each film page without an IMDb id, by title and year.

    ``candidates`` counts the films that fit; only a single one is taken.
    Metadata is reduced to one row per title and year before the join, so
    a title that many films share costs one row.
    """
    films = C.with_imdb_id(C.film_records(C.wiki_records(spark, data_dir))).filter(F.col("imdb_id").isNull())
    year = key("rec", "year")
    pages = (films.selectExpr("rec_ord", f"{string_value(key('rec', 'title'))} AS title",
                              f"CASE WHEN {value_kind(year)} = 'number' THEN try_cast({year} AS DOUBLE) END AS year")
             .selectExpr("rec_ord", "title", f"{_comparable_title('title')} AS name", "year"))
    metadata = C.clean_metadata(C.metadata_rows(spark, data_dir)).filter(F.col("id").isNotNull())
    known = (metadata.selectExpr(f"{_comparable_title('title')} AS name", "CAST(year(release_date) AS DOUBLE) AS year", "id")
             .distinct().groupBy("name", "year").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id")))
    return (pages.join(known, ["name", "year"], "left")
            .select("rec_ord", "title", F.coalesce("n", F.lit(0)).cast("bigint").alias("candidates"),
                    F.when(F.col("n") == 1, F.col("id")).cast("bigint").alias("kaggle_id")))


#: Fields that later steps read, beside those that synonyms are merged into.
NEEDED_FIELDS = ("url", "imdb_link", "title", "Box office", "Budget", "Based on", "Starring", "Cinematography",
                 "Language", *C.SYNONYMS)
#: Further fields that film pages are known to have.
KNOWN_FIELDS = (*NEEDED_FIELDS, "year", "imdb_id", C.ALT_TITLES)


def source_assumption_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a delivery still fits what the cleaning assumes, one row per assumption.

    Most money texts give an amount, the fields that later steps read are well
    filled, no unknown field is, metadata ids are unique, and at most one
    row is flagged as a video.
    """
    catalog = _catalog(spark, data_dir)
    metadata = C.kept_metadata_rows(C.metadata_rows(spark, data_dir))

    def check(rows: DataFrame, assumption: str, checked: Column, failing: Column, holds: str = "failing = 0") -> DataFrame:
        counts = rows.agg(F.coalesce(checked, F.lit(0)).cast("bigint").alias("checked"),
                          F.coalesce(failing, F.lit(0)).cast("bigint").alias("failing"))
        return counts.selectExpr(f"'{assumption}' AS assumption", "checked", "failing", f"{holds} AS holds")

    kept, needed = F.col("kept"), F.col("field").isin(*NEEDED_FIELDS)
    per_id = catalog.metadata.filter(F.col("imdb_id").isNotNull()).groupBy("imdb_id").agg(F.count(F.lit(1)).alias("rows"))
    money = C.wiki_text_failures(catalog.wiki).filter(F.col("column_name").isin("box_office", "budget"))
    checks = [
        check(money, "dollar_amounts", F.sum("non_null"), F.sum("failures"), "checked - failing > checked / 2"),
        check(catalog.wiki.sparse_fields, "needed_fields", F.lit(len(NEEDED_FIELDS)), len(NEEDED_FIELDS) - F.count_if(kept & needed)),
        check(catalog.wiki.sparse_fields, "known_fields", F.count_if(kept), F.count_if(kept & ~F.col("field").isin(*KNOWN_FIELDS))),
        check(per_id, "unique_ids", F.count(F.lit(1)), F.count_if(F.col("rows") > 1)),
        check(metadata, "video_flag", F.count(F.lit(1)), F.count_if(F.col("video") == "True"), "failing <= 1"),
    ]
    return reduce(DataFrame.unionByName, checks)


# --- reference SQL (DuckDB, tables registered as views under their names) ----------

def _source_overlap_sql() -> str:
    from filmfold.plans.wiki_jobs import WIKI_IMDB_IDS_SQL, FILM_RECORD_FILTER_SQL
    return f"""
WITH ids AS ({WIKI_IMDB_IDS_SQL}),
films AS ({FILM_RECORD_FILTER_SQL}),
a AS (SELECT DISTINCT imdb_id FROM ids JOIN films USING (rec_ord) WHERE imdb_id IS NOT NULL),
b AS (SELECT DISTINCT imdb_id FROM movies_metadata WHERE adult = 'False' AND imdb_id IS NOT NULL)
SELECT (SELECT count(*) FROM (SELECT imdb_id FROM a EXCEPT SELECT imdb_id FROM b)) AS wiki_only,
       (SELECT count(*) FROM (SELECT imdb_id FROM b EXCEPT SELECT imdb_id FROM a)) AS metadata_only,
       (SELECT count(*) FROM (SELECT imdb_id FROM a INTERSECT SELECT imdb_id FROM b)) AS both
"""


SOURCE_OVERLAP_SQL = _source_overlap_sql()


def _title_mismatches_sql() -> str:
    from filmfold.plans.metadata_jobs import CLEAN_MOVIE_METADATA_SQL
    from filmfold.plans.wiki_jobs import FIRST_FILM_PAGES_SQL
    return f"""
WITH w AS ({FIRST_FILM_PAGES_SQL}), m AS ({CLEAN_MOVIE_METADATA_SQL})
SELECT w.imdb_id,
       CASE WHEN json_type(w.payload, '$.title') = 'VARCHAR' THEN json_extract_string(w.payload, '$.title') END
         AS title_wiki,
       m.title AS title_kaggle
FROM w JOIN m ON w.imdb_id = m.imdb_id
WHERE coalesce(title_wiki <> m.title, true)
"""


TITLE_MISMATCHES_SQL = _title_mismatches_sql()


def _pairs_cte() -> str:
    """DuckDB CTEs: cleaned film pages (w), cleaned metadata (m), matched pairs, movies.

    Only the columns that do not depend on the money grammar are carried, so
    the row set of the movies table and its metadata columns can be stated.
    """
    from filmfold.plans.metadata_jobs import CLEAN_MOVIE_METADATA_SQL
    from filmfold.plans.wiki_jobs import FIRST_FILM_PAGES_SQL, WIKI_RELEASE_DATES_SQL
    return f"""
wd AS ({WIKI_RELEASE_DATES_SQL}),
w AS (SELECT f.imdb_id, f.rec_ord, wd.release_date,
             CASE WHEN json_type(f.payload, '$.title') = 'VARCHAR' THEN json_extract_string(f.payload, '$.title') END
               AS title
      FROM ({FIRST_FILM_PAGES_SQL}) f JOIN wd USING (rec_ord)),
m AS ({CLEAN_MOVIE_METADATA_SQL}),
pairs AS (SELECT w.imdb_id, m.id AS kaggle_id, w.title AS title_wiki, m.title AS title_kaggle,
                 w.release_date AS release_date_wiki, m.release_date AS release_date_kaggle,
                 m.original_language
          FROM w JOIN m ON w.imdb_id = m.imdb_id),
movies AS (SELECT * FROM pairs
           WHERE NOT coalesce(release_date_wiki > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01',
                              false))"""


def _film_filter_sql() -> str:
    from filmfold.plans.wiki_jobs import FILM_RECORD_FILTER_SQL
    return FILM_RECORD_FILTER_SQL


IMPLAUSIBLE_MATCHES_SQL = f"""
WITH {_pairs_cte()}
SELECT imdb_id, kaggle_id, title_wiki, title_kaggle, release_date_wiki, release_date_kaggle FROM pairs
WHERE release_date_wiki > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01'
"""

ORPHAN_RATINGS_SQL = f"""
WITH {_pairs_cte()}
SELECT movieId, count(*) AS rows FROM ratings
WHERE movieId NOT IN (SELECT kaggle_id FROM movies WHERE kaggle_id IS NOT NULL)
GROUP BY movieId
"""

UNRATED_MOVIES_SQL = f"""
WITH {_pairs_cte()}
SELECT imdb_id, kaggle_id, title_kaggle AS title FROM movies
WHERE kaggle_id IS NULL OR kaggle_id NOT IN (SELECT movieId FROM ratings WHERE rating IS NOT NULL)
"""

MOVIE_RATING_SUMMARY_SQL = f"""
WITH {_pairs_cte()}
SELECT k.kaggle_id, count(r.rating) AS ratings, count(DISTINCT r.userId) AS raters, avg(r.rating) AS mean_rating
FROM (SELECT DISTINCT kaggle_id FROM movies) k
LEFT JOIN ratings r ON r.movieId = k.kaggle_id AND r.rating IS NOT NULL
GROUP BY k.kaggle_id
"""

MOVIES_PER_RELEASE_YEAR_SQL = f"""
WITH {_pairs_cte()}
SELECT CAST(year(release_date_kaggle) AS INTEGER) AS release_year, count(*) AS movies FROM movies GROUP BY 1
"""

ORIGINAL_LANGUAGE_COUNTS_SQL = f"""
WITH {_pairs_cte()}
SELECT original_language, count(*) AS rows FROM movies GROUP BY original_language
"""

WIKI_STAGE_COUNTS_SQL = f"""
WITH {_pairs_cte()}
SELECT 'raw' AS stage, (SELECT count(*) FROM wiki_movies) AS rows
UNION ALL SELECT 'film_records', (SELECT count(*) FROM ({_film_filter_sql()}))
UNION ALL SELECT 'distinct_films', (SELECT count(*) FROM w)
UNION ALL SELECT 'matched', (SELECT count(*) FROM pairs)
UNION ALL SELECT 'movies', (SELECT count(*) FROM movies)
"""
