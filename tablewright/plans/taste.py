"""A stored rating model that learns each user's own taste, and the best unrated movies for every user.

Ratings are explained by latent factors of users and movies (alternating least squares), on top of the mean. The model is
a folder of three tables, so recommendations need no further training. For these, the movies are a block of numbers of
bounded size that every task holds, in order of their factors' length. A user's scores are worked out from the longest
down and end where no further movie can be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from tablewright.session import checkpoint_root, materialize
from tablewright.sinks.files import write_parquet

#: Movies whose scores are worked out together.
BLOCK = 4096


def train_taste_model(ratings: DataFrame, model_dir: str, factors: int = 8, penalty: float = 0.02, passes: int = 12, held_back: float = 0.1) -> DataFrame:
    """Fit ``ratings`` ``(user_id, movie_id, rating)`` and store the model in ``model_dir``, replacing an earlier one.

    Returns the stored ``report``: the mean rating and, for the ratings held back from a first training, their number, the root
    mean squared error, and that of always predicting the mean. The stored model is then trained on all ratings.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)  # where training cuts its lineage
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    centred = materialize(ratings.select("user_id", "movie_id", (F.col("rating") - mean).alias("rating")))
    als = ALS(userCol="user_id", itemCol="movie_id", ratingCol="rating", rank=factors, regParam=penalty, maxIter=passes, seed=11, coldStartStrategy="drop")
    aside = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(1000)) < held_back * 1000
    known, hidden = centred.where(~aside), centred.where(aside)
    error = lambda name: F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias(name)
    tested = hidden.withColumn("prediction", F.lit(0.0)) if known.isEmpty() else als.fit(known).transform(hidden)
    report = tested.agg(F.lit(mean).alias("mean"), F.count(F.lit(1)).alias("held_back"), error("rmse"), F.sqrt(F.avg(F.pow("rating", F.lit(2)))).alias("rmse_of_mean"))
    write_parquet(report, f"{model_dir}/report")
    if centred.isEmpty():
        tables = [spark.createDataFrame([], "id int, features array<float>")] * 2
    else:
        model = als.fit(centred)
        tables = [model.userFactors, model.itemFactors]
    for name, table in zip(("users", "movies"), tables):
        write_parquet(table, f"{model_dir}/{name}")
    return spark.read.parquet(f"{model_dir}/report")


def best_unrated(user: np.ndarray, movies: np.ndarray, lengths: np.ndarray, seen: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` movies that a user's factors score highest, without those ``seen``; ties to the smaller place
    are left to the caller, who gets all movies that tie with the last.

    ``movies`` are in order of falling ``lengths``, which bounds what the rest can score.
    """
    places, scores, size = np.zeros(0, np.int64), np.zeros(0), float(np.linalg.norm(user))
    for at in range(0, len(movies), BLOCK):
        if len(scores) >= k and size * lengths[at] < np.partition(scores, -k)[-k]:
            break
        new = movies[at:at + BLOCK] @ user
        new[seen[(seen >= at) & (seen < at + BLOCK)] - at] = -np.inf
        places, scores = np.concatenate([places, np.arange(at, at + len(new))]), np.concatenate([scores, new])
        kept = scores > -np.inf
        if kept.sum() > k:
            kept &= scores >= np.partition(scores, -k)[-k]
        places, scores = places[kept], scores[kept]
    return places, scores


def recommend_by_taste(spark: SparkSession, model_dir: str, ratings: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, position, movie_id, prediction)``: the ``k`` movies that the stored model predicts each user to rate highest,
    without those in ``ratings``. Ties go to the smaller movie id."""
    mean = spark.read.parquet(f"{model_dir}/report").first()["mean"]
    rows = spark.read.parquet(f"{model_dir}/movies")
    if rows.count() > DEFAULT_MAX_BROADCAST_ROWS:
        raise ValueError("the catalogue is too large for one task")
    rows = rows.toPandas().sort_values("id")
    ids = rows["id"].to_numpy(np.int64)
    factors = np.array(rows["features"].tolist(), np.float64).reshape(len(ids), -1 if len(ids) else 0)
    order = np.argsort(-np.linalg.norm(factors, axis=1), kind="stable")
    factors, lengths, names = factors[order], np.linalg.norm(factors, axis=1)[order], ids[order]
    place = np.argsort(order)

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], []]
            for user, features, rated in zip(*(c.to_pylist() for c in batch.columns)):
                rated = np.array(rated or [], np.int64)
                at = np.minimum(np.searchsorted(ids, rated), max(len(ids) - 1, 0))
                seen = place[at[ids[at] == rated]] if len(ids) else at
                best, scores = best_unrated(np.array(features), factors, lengths, seen, k)
                first = np.lexsort([names[best], -scores])[:k]
                for column, values in zip(out, ([user] * len(first), range(1, len(first) + 1), names[best[first]].tolist(), (scores[first] + mean).tolist())):
                    column.extend(values)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out, (pa.int32(), pa.int32(), pa.int32(), pa.float64()))], names=["user_id", "position", "movie_id", "prediction"])

    rated = ratings.groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))  # a user's movies, bounded by the catalogue
    users = spark.read.parquet(f"{model_dir}/users").select(F.col("id").alias("user_id"), "features")
    return users.join(rated, "user_id", "left").mapInArrow(recommend, "user_id int, position int, movie_id int, prediction double")


def personal_recommendations(ratings: DataFrame, model_dir: str, k: int = 10) -> DataFrame:
    """Train and store a model, and recommend from what was stored."""
    ratings = materialize(ratings)
    train_taste_model(ratings, model_dir)
    return recommend_by_taste(ratings.sparkSession, model_dir, ratings, k)
