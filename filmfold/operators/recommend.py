"""Predicted ratings and suggestions from groups of users with similar taste.

A rating is explained by four parts: the mean of all ratings, the movie's
appeal, the user's leniency, and how much users of the same taste like the movie
beyond that. Tastes are clusters of users whose ratings deviate alike. Each part is
a mean pulled towards zero, so few ratings move it little. Leniency and liking count
as far as they explain a fifth of the ratings that they were not learned from: where
users differ by chance alone, they fade out.

As all users of one taste share one ranking of movies, suggestions come from
walking down that ranking past what the user has seen. The work grows with the
ratings, never with users times movies.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.operators.ordered import with_positions
from filmfold.session import fresh_dir

#: Number of tastes, and of random directions that a user's deviations are projected on.
TASTES, DIRECTIONS = 8, 16
#: Ratings that weigh as much as the assumption of no deviation.
APPEAL_WEIGHT, LENIENCY_WEIGHT, LIKING_WEIGHT = 5, 25, 25


class Tastes(NamedTuple):
    """The parts of a learned model."""

    mean: float
    movies: DataFrame  #: movieId, appeal
    users: DataFrame  #: userId, leniency, taste
    likings: DataFrame  #: taste, movieId, liking


def _pulled(deviation: Column, weight: int) -> Column:
    """Mean of the non-NULL deviations, pulled towards zero."""
    return F.coalesce(F.sum(deviation), F.lit(0.0)) / (F.count(deviation) + weight)


def _explained(part: str) -> Column:
    """How much of a part the ratings confirm, from 0 to 1."""
    slope = F.try_divide(F.sum(F.col("rest") * F.col(part)), F.sum(F.col(part) * F.col(part)))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(slope, F.lit(0.0))))


def learn_tastes(ratings: DataFrame) -> Tastes | None:
    """Learn from one row per user and movie; without ratings there is no model."""
    spark = ratings.sparkSession
    work = fresh_dir(spark, "tastes")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    ratings = stored(ratings.select("userId", "movieId", "rating"), "ratings")  # every step reads them
    mean = ratings.agg(F.avg("rating")).first()[0]
    if mean is None:
        return None
    movies = stored(ratings.groupBy("movieId").agg(_pulled(F.col("rating") - mean, APPEAL_WEIGHT).alias("appeal")), "movies")
    held_out = F.pmod(F.xxhash64("userId", "movieId"), F.lit(5)) == 0
    # Stored with each user's rows together: sums by user, far wider than a rating, then shrink before they are shuffled.
    rest = stored(ratings.join(movies, "movieId").select(
        "userId", "movieId", (F.col("rating") - mean - F.col("appeal")).alias("rest"), held_out.alias("held_out"))
        .repartition("userId"), "rest")

    bits, learned = F.xxhash64("movieId"), F.when(~F.col("held_out"), F.col("rest"))
    signs = [F.when(F.col("held_out"), 0).when(bits.bitwiseAND(1 << i) == 0, 1).otherwise(-1) for i in range(DIRECTIONS)]
    usual = F.coalesce(F.avg(learned), F.lit(0.0))
    profile = F.array(*[F.sum(F.col("rest") * s) - usual * F.sum(s) for s in signs])
    profiles = stored(rest.groupBy("userId").agg(_pulled(learned, LENIENCY_WEIGHT).alias("leniency"),
                                                 array_to_vector(profile).alias("profile")), "profiles")
    directions = Normalizer(inputCol="profile", outputCol="features").transform(profiles)
    # The row solver also takes fewer different users than tastes.
    clusters = KMeans(k=TASTES, seed=1, maxIter=10, solver="row", predictionCol="taste").fit(directions)
    users = stored(clusters.transform(directions).select("userId", "leniency", "taste"), "users")

    of_users = rest.join(users, "userId")
    likings = stored(of_users.filter("NOT held_out").groupBy("taste", "movieId").agg(
        _pulled(F.col("rest") - F.col("leniency"), LIKING_WEIGHT).alias("liking")), "likings")
    leniency, liking = (of_users.filter("held_out").join(likings, ["taste", "movieId"], "left")
                        .agg(_explained("leniency"), _explained("liking")).first())
    return Tastes(mean, movies, users.withColumn("leniency", F.col("leniency") * leniency),
                  likings.withColumn("liking", F.col("liking") * liking))


def predict(model: Tastes, pairs: DataFrame) -> DataFrame:
    """Add ``predicted`` to rows with ``userId`` and ``movieId``; what is unknown deviates by nothing."""
    known = (pairs.join(model.movies, "movieId", "left").join(model.users, "userId", "left")
             .join(model.likings, ["taste", "movieId"], "left"))
    parts = [F.coalesce(F.col(c), F.lit(0.0)) for c in ("appeal", "leniency", "liking")]
    return known.select(*pairs.columns, (F.lit(model.mean) + parts[0] + parts[1] + parts[2]).alias("predicted"))


def suggest(model: Tastes, candidates: DataFrame, seen: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` candidates with the highest prediction that each user has not seen.

    ``candidates`` holds ``movieId``, ``seen`` holds ``userId`` and ``movieId``.
    Returns ``userId``, ``rank``, ``movieId``, ``predicted``; equal predictions
    rank by smaller ``movieId``.
    """
    movies = model.movies.join(candidates.distinct(), "movieId", "left_semi")
    scores = (movies.withColumn("taste", F.explode(F.sequence(F.lit(0), F.lit(TASTES - 1))))
              .join(model.likings, ["taste", "movieId"], "left")
              # Rounded, so that adding a user's leniency cannot merge or swap scores.
              .select("taste", "movieId", F.round(F.col("appeal") + F.coalesce("liking", F.lit(0.0)), 6).alias("score")))
    ranking = with_positions(scores, ["taste"], [F.col("score").desc(), F.col("movieId").asc()]).checkpoint()

    # A user's seen movies cut the ranking into gaps. The gap after the i-th seen movie, at position p,
    # starts with the unseen movie number p + 1 - i.
    start = model.users.select("userId", "taste", F.lit(0).cast("bigint").alias("position"))
    stops = start.unionByName(seen.distinct().join(model.users, "userId").join(ranking, ["taste", "movieId"])
                              .select("userId", "taste", "position"))
    order = Window.partitionBy("userId").orderBy("position")
    gaps = stops.select("userId", "taste", "position", (F.row_number().over(order) - 1).alias("i"),
                        F.lead("position", 1).over(order).alias("next"))
    first, last = F.col("position") + 1, F.least(F.col("next") - 1, F.col("i") + n)
    free = (gaps.filter(first <= last).select("userId", "taste", "i", F.explode(F.sequence(first, last)).alias("position")))
    return (free.join(ranking, ["taste", "position"]).join(model.users.select("userId", "leniency"), "userId")
            .select("userId", (F.col("position") - F.col("i")).cast("int").alias("rank"), "movieId",
                    (F.lit(model.mean) + F.col("leniency") + F.col("score")).alias("predicted")))
