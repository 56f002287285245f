"""Jobs over the ratings log: the level pivot, summaries and estimates.

Each public function takes ``(spark, data_dir)`` and reads ``ratings`` from
that folder with its declared schema. Every aggregation here is partial:
each task reduces its rows before the shuffle, so the film that holds a
large share of all ratings sends one row per task, not its whole share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmfold.functions.parsing import epoch_seconds_to_ntz, epoch_seconds_to_utc_date
from filmfold.functions.sql import col, name
from filmfold.operators.aggregate import group_count
from filmfold.operators.profile import describe_numeric, histogram, schema_profile
from filmfold.plans import catalog as C

# Relative standard deviation of the all-users distinct-count sketch: 0.5%
# keeps the single estimate within 2% with a wide margin.
USERS_RSD = 0.005
# Rank accuracy of the quantile sketches (relative rank error 1/accuracy).
MEDIAN_ACCURACY = 1000
QUARTILE_ACCURACY = 10000


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.ratings_rows(spark, data_dir)


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rated film with a count per rating level (NULL when none)."""
    return C.rating_level_counts(_ratings(spark, data_dir), empty_as_null=True)


def typed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings log with Unix seconds as zone-less UTC date-times."""
    return C.typed_ratings(_ratings(spark, data_dir))


def rating_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per film and level in long form."""
    ratings = _ratings(spark, data_dir).filter(F.col("rating").isNotNull())
    return ratings.groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("count"))


def rating_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max of ratings."""
    return describe_numeric(spark, _ratings(spark, data_dir), ["rating"]).drop("column")


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of rating values over their observed range."""
    return histogram(spark, _ratings(spark, data_dir), "rating", bins)


def ratings_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-NULL count of each ratings column."""
    return schema_profile(_ratings(spark, data_dir))


def duplicate_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once (NULL equal to NULL), with their number of copies."""
    ratings = _ratings(spark, data_dir)
    return (ratings.groupBy("userId", "movieId", "rating", "timestamp")
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def ratings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and their mean per UTC calendar year of rating time."""
    ratings = _ratings(spark, data_dir).filter(F.col("timestamp").isNotNull())
    year = F.year(col(epoch_seconds_to_utc_date(name("timestamp")))).alias("year")
    return ratings.groupBy(year).agg(F.count(F.lit(1)).alias("ratings"),
                                     F.avg("rating").alias("mean_rating"))


def most_rated_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` films by number of non-NULL ratings, ties to the smaller id.

    Counting is a partial aggregation; ranking then works on one row per
    film and keeps only the top ``n`` in each task before the final merge.
    """
    counts = (_ratings(spark, data_dir).filter(F.col("rating").isNotNull())
              .groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings")))
    top = counts.orderBy(F.col("ratings").desc(), F.col("movieId").asc()).limit(n)
    w = Window.orderBy(F.col("ratings").desc(), F.col("movieId").asc())
    return top.select(F.row_number().over(w).alias("rank"), "movieId", "ratings")


def user_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: number of ratings, first and last rating time, mean rating."""
    ratings = _ratings(spark, data_dir)
    return ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("ratings"),
        col(epoch_seconds_to_ntz("min(`timestamp`)")).alias("first_rated"),
        col(epoch_seconds_to_ntz("max(`timestamp`)")).alias("last_rated"),
        F.avg("rating").alias("mean_rating"))


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct users per film.

    A sketch of 2^14 registers per film has a standard error below 1%. Tasks
    merge their sketches, so a film with a large share of all ratings costs
    one sketch per task.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("userId", F.lit(14)))
    return _ratings(spark, data_dir).groupBy("movieId").agg(sketch.cast("double").alias("raters"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct users who rated anything."""
    return _ratings(spark, data_dir).agg(
        F.approx_count_distinct("userId", USERS_RSD).cast("double").alias("users"))


def approx_rating_median_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median rating per film (a quantile sketch per film).

    The sketch keeps a bounded summary per film whatever the number of
    ratings or distinct values, and merges partial summaries across tasks,
    so a film holding a large share of the log is never gathered in one
    task. Its rank error is at most 1/MEDIAN_ACCURACY of the film's count.
    """
    ratings = _ratings(spark, data_dir).filter(F.col("rating").isNotNull())
    return ratings.groupBy("movieId").agg(
        F.percentile_approx("rating", 0.5, MEDIAN_ACCURACY).alias("median_rating"))


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles of all rating values."""
    ratings = _ratings(spark, data_dir).filter(F.col("rating").isNotNull())
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    return ratings.agg(q.alias("q")).select(F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                                            F.col("q")[2].alias("q75"))


# --- reference SQL (DuckDB, tables registered as views under their names) ----------

_LEVEL_COUNTS = ",\n  ".join(
    f"NULLIF(count(*) FILTER (WHERE rating = {lv}), 0) AS rating_{str(lv).replace('.', '_')}"
    for lv in (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))

RATING_COUNTS_SQL = f"""
SELECT movieId,
  {_LEVEL_COUNTS}
FROM ratings WHERE rating IS NOT NULL GROUP BY movieId
"""

TYPED_RATINGS_SQL = """
SELECT userId, movieId, rating, make_timestamp("timestamp" * 1000000) AS "timestamp" FROM ratings
"""

RAW_RATINGS_SQL = """
SELECT userId, movieId, rating, "timestamp" FROM ratings
"""

RATING_GROUP_COUNTS_SQL = """
SELECT movieId, rating, count(*) AS count FROM ratings WHERE rating IS NOT NULL GROUP BY movieId, rating
"""

CURRENT_RATINGS_SQL = """
SELECT userId, movieId, rating, "timestamp" FROM ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC NULLS LAST, rating DESC) = 1
"""

DUPLICATE_RATING_ROWS_SQL = """
SELECT userId, movieId, rating, "timestamp", count(*) AS copies
FROM ratings GROUP BY userId, movieId, rating, "timestamp" HAVING count(*) >= 2
"""

RATINGS_PER_YEAR_SQL = """
SELECT CAST(year(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS year,
       count(*) AS ratings, avg(rating) AS mean_rating
FROM ratings WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

MOST_RATED_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ratings DESC, movieId) AS INTEGER) AS rank, movieId, ratings
FROM (SELECT movieId, count(*) AS ratings FROM ratings WHERE rating IS NOT NULL GROUP BY movieId)
ORDER BY ratings DESC, movieId LIMIT 10
"""

USER_RATING_ACTIVITY_SQL = """
SELECT userId, count(*) AS ratings,
       make_timestamp(min("timestamp") * 1000000) AS first_rated,
       make_timestamp(max("timestamp") * 1000000) AS last_rated,
       avg(rating) AS mean_rating
FROM ratings GROUP BY userId
"""

RATING_DESCRIBE_SQL = """
SELECT count(rating) AS count, avg(rating) AS mean, stddev_samp(rating) AS std, min(rating) AS min,
       quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS q50,
       quantile_cont(rating, 0.75) AS q75, max(rating) AS max
FROM ratings WHERE rating IS NOT NULL
"""

RATING_HISTOGRAM_SQL = """
WITH v AS (SELECT rating FROM ratings WHERE rating IS NOT NULL),
s AS (SELECT min(rating) AS lo, max(rating) AS hi, (max(rating) - min(rating)) / 10 AS w FROM v),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT b.bin,
       s.lo + (b.bin - 1) * s.w AS lower,
       CASE WHEN b.bin = 10 THEN s.hi ELSE s.lo + b.bin * s.w END AS upper,
       (SELECT count(*) FROM v
         WHERE v.rating >= s.lo + (b.bin - 1) * s.w
           AND (v.rating < s.lo + b.bin * s.w OR (b.bin = 10 AND v.rating <= s.hi))) AS rows
FROM b, s
"""

RATINGS_SCHEMA_PROFILE_SQL = """
SELECT 'userId' AS column_name, 'bigint' AS data_type, count(userId) AS non_null FROM ratings
UNION ALL SELECT 'movieId', 'bigint', count(movieId) FROM ratings
UNION ALL SELECT 'rating', 'double', count(rating) FROM ratings
UNION ALL SELECT 'timestamp', 'bigint', count("timestamp") FROM ratings
"""
