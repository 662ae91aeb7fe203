"""Recommendations by similar movies, kept current while ratings stream in.

Every batch stores its ratings and renews the recommendations of the users in it. Which movies are similar depends on all
users, so that is worked out anew every so many batches, and then everybody's recommendations with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.plans import movies, similar
from tablewright.session import materialize, work_dir
from tablewright.sinks import versions
from tablewright.sinks.keyed import latest_per_key
from tablewright.streaming import runner

SIMILAR_SCHEMA = "movie_id int, position int, similar_id int, common bigint, similarity double"
RECOMMENDED_SCHEMA = "user_id int, position int, movie_id int, because_of int"
RECOMMENDED = ["user_id", "position", "movie_id", "because_of"]


def stored_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The current rating of every user and movie that has streamed in."""
    stored = spark.read.schema(movies.RATINGS_SCHEMA).parquet(f"{table}/ratings")
    return latest_per_key(stored, ["user_id", "movie_id"], ["timestamp", "rating"], ["rating", "timestamp"])


def refresh(spark: SparkSession, table: str, catalogue: DataFrame, epoch: int | None = None) -> None:
    """Work out similar movies and all recommendations from the ratings stored so far, by default up to the last batch.

    Both are published as versions numbered by that batch; where it has them already, nothing is done.
    """
    if epoch is None:
        epoch = spark.read.schema(f"{runner.EPOCH_COL} long").parquet(f"{table}/ratings").agg(F.max(runner.EPOCH_COL)).first()[0]
    if epoch is None or epoch in versions.versions(spark, f"{table}/recommended"):
        return
    latest = materialize(stored_ratings(spark, table))
    likes = materialize(similar.likes_of(latest, catalogue))
    near = materialize(similar.similar_by_likes(likes))
    versions.publish(near, f"{table}/similar", epoch)
    versions.publish(similar.recommend_similar(latest, likes, near), f"{table}/recommended", epoch)


def start_live_recommendations(spark: SparkSession, source, table: str, checkpoint: str, catalogue: DataFrame, refresh_every: int = 100,
                               available_now: bool = True, max_files_per_trigger: int | None = None):
    """Store arriving ratings and renew recommendations with each batch, those of all users every ``refresh_every`` batches.

    A batch that runs again after a stop replaces what it stored before.
    """
    store, renew = runner.epoch_upserts(f"{table}/ratings"), runner.epoch_upserts(f"{table}/renewed")

    def update(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        store(movies.latest_of(batch), epoch)
        if epoch % refresh_every == 0:
            refresh(session, table, catalogue, epoch)
            return
        users = materialize(batch.select("user_id").distinct())
        latest = materialize(stored_ratings(session, table).join(users, "user_id", "left_semi"))
        near = versions.read_version(session, f"{table}/similar", SIMILAR_SCHEMA)
        rows = similar.recommend_similar(latest, similar.likes_of(latest, catalogue), near)
        renew(users.join(rows, "user_id", "left").select(*RECOMMENDED), epoch)  # an empty row for users without any

    ratings = movies.parse_ratings(runner.read_stream(spark, source, "line string", max_files_per_trigger))
    return runner.start(ratings.writeStream.foreachBatch(update), checkpoint, available_now)


def read_recommendations(spark: SparkSession, table: str) -> DataFrame:
    """Everybody's current recommendations: those of the last refresh, or of a later batch with ratings of the user."""
    last = max(versions.versions(spark, f"{table}/recommended"))
    rows = versions.read_version(spark, f"{table}/recommended", RECOMMENDED_SCHEMA, last).withColumn(runner.EPOCH_COL, F.lit(last))
    if any(epoch > last for epoch in runner.epochs(spark, f"{table}/renewed")):
        renewed = spark.read.schema(f"{RECOMMENDED_SCHEMA}, {runner.EPOCH_COL} long").parquet(f"{table}/renewed")
        rows = rows.unionByName(renewed.where(F.col(runner.EPOCH_COL) > last))
    newest = F.max(runner.EPOCH_COL).over(Window.partitionBy("user_id"))  # a few rows per user and batch
    return rows.withColumn("_newest", newest).where((F.col(runner.EPOCH_COL) == F.col("_newest")) & F.col("position").isNotNull()).select(*RECOMMENDED)


def live_movie_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recommendations after all rating lines have streamed in."""
    table = out_dir or work_dir(spark, "live_recommendations")
    catalogue = materialize(movies.clean_movies(spark, data_dir).select("movie_id").distinct())
    runner.run_to_end(start_live_recommendations(spark, runner.table_files(data_dir, "rating_lines"), table, f"{table}/checkpoint", catalogue))
    refresh(spark, table, catalogue)
    return read_recommendations(spark, table)
