"""Jobs that learn tastes from the ratings log, suggest movies and measure the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.operators.recommend import learn_tastes, predict, suggest
from filmfold.plans import catalog as C
from filmfold.plans.rating_jobs import CURRENT_RATINGS_SQL
from filmfold.session import fresh_dir


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies for every user who rated anything: the highest predictions among movies new to them.

    Suggestions come from the movies table. A movie that the user has in the log
    without a value counts as seen.
    """
    ratings = C.ratings_rows(spark, data_dir)
    model = learn_tastes(C.current_ratings(ratings))
    if model is None:
        return spark.createDataFrame([], "userId bigint, rank int, movieId bigint, predicted double")
    movies = C.build_catalog(spark, data_dir).movies.select(F.col("kaggle_id").alias("movieId"))
    return suggest(model, movies, ratings.select("userId", "movieId"))


def rating_prediction_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error on each user's latest rating, beside that of the movie's mean rating.

    The model learns from all other ratings. Users with one rating only train.
    """
    path = f"{fresh_dir(spark, 'prediction-test')}/ratings"
    current = C.current_ratings(C.ratings_rows(spark, data_dir)).filter(F.col("timestamp").isNotNull())
    users = current.groupBy("userId").agg(F.max(F.struct("timestamp", "movieId"))["movieId"].alias("latest"),
                                          F.count(F.lit(1)).alias("n"))
    is_test = (F.col("n") > 1) & (F.col("movieId") == F.col("latest"))
    current.join(users, "userId").select("userId", "movieId", "rating", is_test.alias("is_test")).write.parquet(path)
    split = spark.read.parquet(path)
    train, test = split.filter(~F.col("is_test")), split.filter("is_test")

    model = learn_tastes(train)
    if model is None:
        return spark.createDataFrame([(0, None, None)], "test_rows bigint, mean_error double, model_error double")
    means = train.groupBy("movieId").agg(F.avg("rating").alias("mean_rating"))
    judged = predict(model, test).join(means, "movieId", "left").withColumn("mean_rating", F.coalesce("mean_rating", F.lit(model.mean)))
    return judged.agg(F.count(F.lit(1)).alias("test_rows"),
                      *[F.sqrt(F.avg(F.pow(F.col("rating") - F.col(by), 2))).alias(error)
                        for by, error in (("mean_rating", "mean_error"), ("predicted", "model_error"))])


# --- reference SQL (DuckDB, tables registered as views under their names) ----------

MOVIE_MEAN_ERROR_SQL = f"""
WITH current AS ({CURRENT_RATINGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY "timestamp" DESC, movieId DESC) = 1
                AND count(*) OVER (PARTITION BY userId) > 1 AS is_test
      FROM current WHERE "timestamp" IS NOT NULL),
m AS (SELECT movieId, avg(rating) AS mean FROM r WHERE NOT is_test GROUP BY movieId)
SELECT count(*) AS test_rows,
       sqrt(avg((rating - coalesce(mean, (SELECT avg(rating) FROM r WHERE NOT is_test))) ** 2)) AS mean_error
FROM r LEFT JOIN m USING (movieId) WHERE is_test
"""
