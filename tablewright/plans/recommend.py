"""Recommendations and rating prediction.

Two recommenders run as ordinary joins and aggregations:

* by genre: each user's favourite genre, its shortlist of best-rated movies, and the first
  ``k`` the user has not rated;
* learned: a baseline model ``rating = mu + b_user + b_movie`` with damped (regularised)
  biases, fitted with two grouped aggregations. It predicts held-out ratings and ranks
  unrated movies for every user.

Neither forms user-movie pairs beyond what the answer needs: a user's candidates are the
shortlist positions up to ``k`` plus the number of shortlisted movies the user has already
rated, which is exact and linear in the number of ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import bounded_broadcast, join_dimension
from tablewright.operators.ranking import top_k_per_group
from tablewright.plans import movies
from tablewright.session import materialize


def recommend_by_genre(ratings: DataFrame, catalogue: DataFrame, k: int = 5, shortlist: int = 100) -> DataFrame:
    """Up to ``k`` unrated movies per user from the shortlist of the user's favourite genre.

    The ratings are read once; all that follows uses their number and sum per user and movie.
    """
    pairs = materialize(ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")))
    rated = join_dimension(pairs, movies.movie_genres(catalogue), "movie_id")
    totals = [F.sum("_n").alias("ratings"), (F.sum("_sum") / F.sum("_n")).alias("mean_rating")]
    favourite = movies.top_genre_per_user(rated.groupBy("user_id", "genre").agg(*totals))
    order = [F.col("mean_rating").desc(), F.col("ratings").desc(), F.col("movie_id").asc()]
    per_movie = rated.groupBy("genre", "movie_id").agg(*totals)
    # At most ``shortlist`` rows per genre: a bound that does not grow with the ratings.
    shortlists = materialize(top_k_per_group(per_movie, ["genre"], order, shortlist, position="slot").select("genre", "movie_id", "slot"))
    candidates = favourite.select("user_id", "genre").join(bounded_broadcast(shortlists), "genre")
    unseen = candidates.join(pairs.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    return top_k_per_group(unseen, ["user_id"], [F.col("slot")], k, position="rank").select("user_id", "genre", "rank", "movie_id")


def genre_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unrated movies per user from the genre that the user rates highest."""
    return recommend_by_genre(movies.clean_ratings(spark, data_dir), movies.catalogue(spark, data_dir))


# --------------------------------------------------------------------------------------
# Baseline (bias) model
# --------------------------------------------------------------------------------------

def fit_bias_model(train: DataFrame, user_damping: float = 10.0, movie_damping: float = 10.0):
    """Fit ``mu``, ``b_movie`` and ``b_user``; returns ``(mu, movie_bias, user_bias)``.

    Biases are damped means of residuals: a movie with few ratings stays close to the mean.
    """
    mu = train.agg(F.avg("rating")).first()[0]
    movie_bias = train.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(movie_damping))).alias("b_movie"))
    with_movie = join_dimension(train, movie_bias, "movie_id", "left")
    user_bias = with_movie.groupBy("user_id").agg(
        (F.sum(F.col("rating") - F.lit(mu) - F.coalesce(F.col("b_movie"), F.lit(0.0)))
         / (F.count(F.lit(1)) + F.lit(user_damping))).alias("b_user"))
    return mu, movie_bias, user_bias


def predict(pairs: DataFrame, mu: float, movie_bias: DataFrame, user_bias: DataFrame,
            low: float = 0.5, high: float = 5.0) -> DataFrame:
    scored = (pairs.join(movie_bias, "movie_id", "left").join(user_bias, "user_id", "left")
              .withColumn("prediction", F.lit(mu) + F.coalesce(F.col("b_user"), F.lit(0.0))
                          + F.coalesce(F.col("b_movie"), F.lit(0.0))))
    clamped = F.least(F.greatest(F.col("prediction"), F.lit(low)), F.lit(high))
    return scored.withColumn("prediction", clamped).drop("b_user", "b_movie")


def grid_gains(early: DataFrame, recent: DataFrame, dampings: tuple) -> dict:
    """For every damping, the mean gain in squared error over predicting the mean on the
    validation rows, with the standard error of that gain: ``{damping: (gain, se)}``; empty
    when either side has no rows.

    Biases for all dampings share the same per-movie and per-user sums and counts, so the
    whole grid is fitted and scored with one pass of each aggregation.
    """
    mu = early.agg(F.avg("rating")).first()[0]
    if mu is None:
        return {}
    movie = early.groupBy("movie_id").agg(F.sum(F.col("rating") - F.lit(mu)).alias("_ms"),
                                          F.count(F.lit(1)).alias("_mn"))

    def b_movie(i):
        return F.coalesce(F.col("_ms") / (F.col("_mn") + F.lit(dampings[i])), F.lit(0.0))

    user = (early.join(movie, "movie_id", "left").groupBy("user_id")
            .agg(*[F.sum(F.col("rating") - F.lit(mu) - b_movie(i)).alias(f"_us{i}") for i in range(len(dampings))],
                 F.count(F.lit(1)).alias("_un")))
    scored = recent.join(movie, "movie_id", "left").join(user, "user_id", "left")
    base = (F.lit(mu) - F.col("rating")) ** 2
    stats = []
    for i, d in enumerate(dampings):
        b_user = F.coalesce(F.col(f"_us{i}") / (F.col("_un") + F.lit(d)), F.lit(0.0))
        pred = F.least(F.greatest(F.lit(mu) + b_user + b_movie(i), F.lit(0.5)), F.lit(5.0))
        gain = base - (pred - F.col("rating")) ** 2
        stats += [F.avg(gain).alias(f"g{i}"), (F.stddev_samp(gain) / F.sqrt(F.count(F.lit(1)))).alias(f"s{i}")]
    row = scored.agg(*stats).first()
    return {d: (row[f"g{i}"], row[f"s{i}"]) for i, d in enumerate(dampings) if row[f"g{i}"] is not None}


def fit_validated_model(train: DataFrame, dampings: tuple = (5.0, 25.0, 100.0), holdout: float = 0.1):
    """Fit the bias model only where it beats the training mean on held-out recent ratings.

    ``train`` has a ``timestamp``; its latest ``holdout`` share validates every damping. By the
    one-standard-error rule the simplest model, the mean, is kept unless the best damping
    lowers the squared error by more than the standard error of that gain; the winner is then
    refitted on all of ``train``. Ratings without user or movie signal keep the mean.
    """
    cut, mu = train.agg(F.percentile_approx("timestamp", 1.0 - holdout), F.avg("rating")).first()
    gains = {}
    if cut is not None:
        gains = grid_gains(train.where(F.col("timestamp") < cut), train.where(F.col("timestamp") >= cut), dampings)
    if gains:
        damping, (gain, se) = max(gains.items(), key=lambda kv: kv[1][0])
        if gain > (se or 0.0):
            return fit_bias_model(train, damping, damping)
    spark = train.sparkSession
    return (mu, spark.createDataFrame([], "movie_id int, b_movie double"),
            spark.createDataFrame([], "user_id int, b_user double"))


def rating_predictions(spark: SparkSession, data_dir: str, train_n: int = 10000, test_n: int = 100) -> DataFrame:
    """Fit the validated bias model on the training split and predict every test rating."""
    train = materialize(movies.earliest(movies.clean_ratings(spark, data_dir), train_n))
    mu, movie_bias, user_bias = fit_validated_model(train)
    test = movies.test_split(spark, data_dir, test_n)
    return predict(test, mu, movie_bias, user_bias).select("user_id", "movie_id", "rating", "prediction")


def user_movie_recommendations_learned(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` unrated catalogued movies per user under the bias model fitted on all ratings.

    The score of movie ``m`` for user ``u`` is ``mu + b_user(u) + b_movie(m)``, so every user
    ranks movies by ``b_movie``. Movies get one global ``slot`` in that order (a window over
    the catalogue, a dimension bounded by the number of movies). A user's answer lies within
    the first ``k + r`` slots, ``r`` being the user's rated catalogued movies, so exactly those
    slots are generated per user and joined to the broadcast slot table on equality.
    """
    ratings = materialize(movies.clean_ratings(spark, data_dir))
    mu, movie_bias, user_bias = fit_bias_model(ratings)
    catalogue = movies.catalogue(spark, data_dir).select("movie_id")
    slots = (catalogue.join(movie_bias, "movie_id", "left")
             .withColumn("b_movie", F.coalesce(F.col("b_movie"), F.lit(0.0)))
             .withColumn("slot", F.row_number().over(Window.orderBy(F.col("b_movie").desc(), F.col("movie_id").asc()))))
    seen = ratings.select("user_id", "movie_id").distinct()
    seen_in_catalogue = join_dimension(seen, catalogue, "movie_id")
    rated = seen_in_catalogue.groupBy("user_id").agg(F.count(F.lit(1)).alias("_r"))
    per_user = user_bias.join(rated, "user_id", "left").na.fill(0, ["_r"])
    wanted = per_user.select("user_id", "b_user",
                             F.explode(F.sequence(F.lit(1), F.col("_r").cast("int") + F.lit(k))).alias("slot"))
    candidates = wanted.join(bounded_broadcast(slots), "slot")
    unseen = candidates.join(seen, ["user_id", "movie_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("slot")
    score = F.least(F.greatest(F.lit(mu) + F.col("b_user") + F.col("b_movie"), F.lit(0.5)), F.lit(5.0))
    return (unseen.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", "rank", "movie_id", score.alias("score")))
