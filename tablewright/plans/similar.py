"""Movies liked by the same users, the recommendations that follow from them, and how well recommenders do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import join_dimension
from tablewright.operators.pairs import common_groups
from tablewright.operators.ranking import top_k_per_group
from tablewright.plans import movies
from tablewright.plans.recommend import recommend_by_genre
from tablewright.session import materialize, work_dir
from tablewright.sinks.files import write_parquet

#: Rating from which on a user likes a movie.
LIKED = 4


def likes_of(latest: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The current ratings of catalogued movies that say that the user likes the movie."""
    return join_dimension(latest.where(F.col("rating") >= LIKED), catalogue.select("movie_id").distinct(), "movie_id")


def similar_by_likes(likes: DataFrame, k: int = 10, least_common: int = 2) -> DataFrame:
    """For each movie, the ``k`` others with the largest share of users in common, among those that like either.

    The tables joined here have one row per movie or per pair of movies with ``least_common`` users.
    """
    likers = materialize(likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("likers")))
    common = materialize(common_groups(likes, "user_id", "movie_id").where(F.col("common") >= least_common))
    both = common.select(F.col("a").alias("movie_id"), F.col("b").alias("similar_id"), "common").unionByName(
        common.select(F.col("b").alias("movie_id"), F.col("a").alias("similar_id"), "common"))
    counted = join_dimension(join_dimension(both, likers, "movie_id"),
                             likers.select(F.col("movie_id").alias("similar_id"), F.col("likers").alias("others")), "similar_id")
    scored = counted.withColumn("similarity", F.col("common") / (F.col("likers") + F.col("others") - F.col("common")))
    top = top_k_per_group(scored, ["movie_id"], [F.col("similarity").desc(), F.col("common").desc(), F.col("similar_id")], k)
    return top.select(F.col("movie_id").cast("int").alias("movie_id"), "position", F.col("similar_id").cast("int").alias("similar_id"), "common", "similarity")


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies most often liked by the same users, for each movie."""
    return similar_by_likes(likes_of(movies.latest_ratings(spark, data_dir), movies.clean_movies(spark, data_dir)))


def recommend_similar(latest: DataFrame, likes: DataFrame, similar: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` movies per user, similar to the one that the user liked last.

    Movies in ``latest``, the user's current ratings, are left out, and a like without any other similar movie gives
    way to the one before it. ``similar`` holds a few rows per movie.
    """
    near = similar.select("movie_id", "similar_id", F.col("position").alias("_place"))
    candidates = join_dimension(likes, near, "movie_id").select(
        "user_id", F.col("movie_id").alias("because_of"), "rating", "timestamp", F.col("similar_id").alias("movie_id"), "_place")
    unseen = candidates.join(latest.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    # In this order the first rows of a user are those of the like that counts, and then of others.
    order = [F.col("timestamp").desc(), F.col("rating").desc(), F.col("because_of"), F.col("_place")]
    first = top_k_per_group(unseen, ["user_id"], order, k)
    seed = first.where("position = 1").select("user_id", "because_of")
    return first.join(seed, ["user_id", "because_of"]).select("user_id", "position", "movie_id", "because_of")


def recommend_popular(ratings: DataFrame, catalogue: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` catalogued movies with the most ratings among those that a user has not rated, for each user with a rating.

    A user's answer lies within the first ``k + r`` movies, r being those that the user has rated.
    """
    pairs = materialize(ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("_n")))
    known = join_dimension(pairs.groupBy("movie_id").agg(F.sum("_n").alias("_n")), catalogue.select("movie_id").distinct(), "movie_id")
    places = materialize(top_k_per_group(known.withColumn("_all", F.lit(1)), ["_all"], [F.col("_n").desc(), F.col("movie_id")], 2**31 - 1, position="place")
                         .select("movie_id", "place"))  # one row per catalogued movie
    rated = join_dimension(pairs, places, "movie_id", "left").groupBy("user_id").agg(F.collect_list("place").alias("_rated"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("_rated") + k), "_rated"), 1, k)
    offered = rated.select("user_id", F.explode(free).alias("place"))
    return join_dimension(offered, places, "place").select("user_id", "movie_id")


def backtest(ratings: DataFrame, catalogue: DataFrame, cutoff: int) -> DataFrame:
    """How many recommendations, made from the ratings before ``cutoff`` alone, the users rated from then on.

    Only users with ratings on both sides are judged. The recommenders get the earlier ratings and nothing else.
    """
    ratings = materialize(ratings)
    known, hidden = ratings.where(F.col("timestamp") < cutoff), ratings.where(F.col("timestamp") >= cutoff)
    titles = materialize(catalogue)
    latest = materialize(movies.latest_of(known))
    likes = materialize(likes_of(latest, titles))
    given = {"genre": recommend_by_genre(known, titles), "similar": recommend_similar(latest, likes, similar_by_likes(likes)), "popular": recommend_popular(known, titles)}
    rows = None
    for name, movies_given in given.items():
        named = movies_given.select(F.lit(name).alias("recommender"), "user_id", "movie_id")
        rows = named if rows is None else rows.unionByName(named)
    later = hidden.select("user_id", "movie_id").distinct()
    judged = materialize(known.select("user_id").distinct().join(later.select("user_id").distinct(), "user_id"))
    found = (rows.join(judged, "user_id", "left_semi").join(later.withColumn("hit", F.lit(1)), ["user_id", "movie_id"], "left")
             .groupBy("recommender").agg(F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits"), F.count_distinct(F.when(F.col("hit") == 1, F.col("user_id"))).alias("users_hit")))
    names = ratings.sparkSession.createDataFrame([(name,) for name in given], "recommender string")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    return (names.join(found, "recommender", "left").crossJoin(judged.agg(F.count(F.lit(1)).alias("users")))  # one row
            .select("recommender", "users", zero("recommended"), zero("hits"), zero("users_hit"), F.try_divide("hits", "recommended").alias("hit_rate")))


def recommendation_backtest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: int = 1704067200) -> DataFrame:
    """Compare three recommenders on the ratings from ``cutoff`` on and store the comparison, replacing an earlier one."""
    out = out_dir or work_dir(spark, "recommendation_backtest")
    write_parquet(backtest(movies.clean_ratings(spark, data_dir), movies.catalogue(spark, data_dir), cutoff), out)
    return spark.read.parquet(out)
