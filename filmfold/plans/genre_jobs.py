"""Jobs that compare genres and chart their best-rated movies.

Each public function takes ``(spark, data_dir)`` and reads the raw inputs from that folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmfold.operators.ordered import with_positions
from filmfold.plans import catalog as C

#: Ratings at the overall mean that every movie's score starts with.
SCORE_WEIGHT = 100


def genre_names() -> Column:
    """The distinct genre names in the metadata's ``genres`` text; empty when it has none."""
    names = F.regexp_extract_all("genres", F.lit("'name': '([^']+)'"), F.lit(1))
    return F.coalesce(F.array_distinct(names), F.array().cast("array<string>"))


def genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: movies, how many earn more than they cost, and the median return on budget.

    Repeated rows count once, and a movie counts in each of its genres. Movies
    without a genre make up the row whose genre is NULL.
    """
    no_genre = F.lit("")  # never a name, and unlike NULL usable as a key
    money = (F.col("budget") > 0) & (F.col("revenue") > 0)
    names = F.when(F.size(genre_names()) > 0, genre_names()).otherwise(F.array(no_genre))
    rows = C.build_catalog(spark, data_dir).movies.distinct().select(
        F.explode(names).alias("genre"), F.when(money, F.col("revenue") / F.col("budget")).alias("return"),
        (money & (F.col("revenue") > F.col("budget"))).alias("profitable")).checkpoint()
    counts = rows.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"), F.count("return").alias("with_money"),
                                       F.count_if("profitable").alias("profitable"))
    ranked = with_positions(rows.filter(F.col("return").isNotNull()).select("genre", "return"), ["genre"], [F.col("return").asc()])
    middle = F.col("position").isin(F.floor((F.col("with_money") + 1) / 2), F.floor(F.col("with_money") / 2) + 1)
    medians = (ranked.join(counts.select("genre", "with_money"), "genre").filter(middle)
               .groupBy("genre").agg(F.avg("return").alias("median_return")))
    return counts.join(medians, "genre", "left").select(
        F.nullif("genre", no_genre).alias("genre"), "movies", "with_money", "profitable", "median_return")


def top_movies_by_genre(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-rated movies of each genre by a score that few ratings cannot carry far.

    A movie's score is its mean rating after adding SCORE_WEIGHT ratings at the
    overall mean. Each user counts once per movie, with the current rating.
    """
    per_movie = (C.current_ratings(C.ratings_rows(spark, data_dir)).groupBy("movieId")
                 .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("total")).checkpoint())
    mean = per_movie.agg(F.try_divide(F.sum("total"), F.sum("ratings"))).first()[0]
    score = (F.col("total") + SCORE_WEIGHT * F.lit(mean).cast("double")) / (F.col("ratings") + SCORE_WEIGHT)
    # A movie can have several rows; its genres are those of all of them.
    movies = (C.build_catalog(spark, data_dir).movies.select("kaggle_id", "title", F.explode(genre_names()).alias("genre"))
              .groupBy("kaggle_id").agg(F.min("title").alias("title"), F.collect_set("genre").alias("genres")))
    scored = (movies.join(per_movie, F.col("kaggle_id") == F.col("movieId"))
              .select(F.explode("genres").alias("genre"), "kaggle_id", "title", "ratings", score.alias("score")))
    best = Window.partitionBy("genre").orderBy(F.col("score").desc(), F.col("kaggle_id").asc())
    return (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
            .select("genre", "rank", "kaggle_id", "title", "ratings", "score"))
