"""Movie exports: cleaning the four line tables and the rating reports built on them.

The catalogue (movies, links) is a dimension that grows only with the number of movies;
ratings and tags grow with activity. Joins of ratings against the catalogue run after the
ratings are aggregated where the result allows it, and the catalogue side is broadcast only
behind a size check (:func:`tablewright.operators.joins.join_dimension`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.delimited import as_decimal, as_integer, csv_fields, unquote
from tablewright.operators.joins import join_dimension
from tablewright.operators.ranking import among_first, first_rows, top_k_per_group
from tablewright.operators.running import known_before
from tablewright.session import materialize, work_dir
from tablewright.sinks.files import write_parquet
from tablewright.sinks import keyed
from tablewright.sinks.keyed import latest_per_key
from tablewright.functions import with_fields_once
from tablewright.sources.tables import read_table, spread

# The genres value of a movie without genres.
NO_GENRES = "(no genres listed)"


# --------------------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------------------

def checked(typed: DataFrame, right_count: Column, columns: Sequence[str], open_end: Column | None = None) -> DataFrame:
    """Typed fields with ``reason``, the first fault of the line, null for a clean one: ``trailing_comma`` where ``open_end``
    holds, ``field_count`` or ``bad_value``."""
    missing = F.lit(False)
    for column in columns:
        missing = missing | F.col(column).isNull()
    fault = F.when(~right_count, "field_count").when(missing, "bad_value")
    return typed.withColumn("reason", fault if open_end is None else F.when(open_end, "trailing_comma").otherwise(fault)).drop("_n")


def clean_only(fields: DataFrame, columns: Sequence[str]) -> DataFrame:
    return fields.where(F.col("reason").isNull()).select(*columns)


LINK_COLUMNS = ("movie_id", "imdb_id", "tmdb_id")
MOVIE_COLUMNS = ("movie_id", "title", "genres")
RATING_COLUMNS = ("user_id", "movie_id", "rating", "timestamp")
TAG_COLUMNS = ("user_id", "movie_id", "tag", "timestamp")


def link_fields(lines: DataFrame) -> DataFrame:
    """``movieId,imdbId,tmdbId`` lines as three bigints; a line that ends in a comma lacks the last."""
    f = F.split(F.col("line"), ",", -1)
    typed = with_fields_once(lines, {"_n": F.size(f), **{c: as_integer(F.get(f, i)) for i, c in enumerate(LINK_COLUMNS)}})
    return checked(typed, F.col("_n") == 3, LINK_COLUMNS, F.col("line").endswith(","))


def parse_links(lines: DataFrame) -> DataFrame:
    return clean_only(link_fields(lines), LINK_COLUMNS)


def movie_fields(lines: DataFrame) -> DataFrame:
    """``movieId,title,genres`` lines with quoted titles, as ``(movie_id int, title, genres)``."""
    split = with_fields_once(lines, {"_f": csv_fields(F.col("line"))})
    f = F.col("_f")
    typed = with_fields_once(split, {"_n": F.size(f), "movie_id": as_integer(F.get(f, 0), "int"), "title": unquote(F.get(f, 1)), "genres": unquote(F.get(f, 2))})
    return checked(typed.drop("_f"), F.col("_n") >= 3, ["movie_id"])


def parse_movies(lines: DataFrame) -> DataFrame:
    return clean_only(movie_fields(lines), MOVIE_COLUMNS)


def rating_fields(lines: DataFrame) -> DataFrame:
    """``userId,movieId,rating,timestamp`` lines with exactly four fields, typed."""
    split = with_fields_once(lines, {"_f": F.split(F.col("line"), ",", -1)})
    f = F.col("_f")
    typed = with_fields_once(split, {
        "_n": F.size(f), "user_id": as_integer(F.get(f, 0), "int"), "movie_id": as_integer(F.get(f, 1), "int"),
        "rating": as_decimal(F.get(f, 2)), "timestamp": as_integer(F.get(f, 3))}).drop("_f")
    return checked(typed, F.col("_n") == 4, RATING_COLUMNS)


def parse_ratings(lines: DataFrame) -> DataFrame:
    return clean_only(rating_fields(lines), RATING_COLUMNS)


def tag_fields(lines: DataFrame) -> DataFrame:
    """``userId,movieId,tag,timestamp`` lines; the tag is every field between the second and
    the last joined with nothing, double quotes deleted, trimmed."""
    f = F.split(F.col("line"), ",", -1)
    n = F.size(f)
    middle = F.slice(f, F.lit(3), F.greatest(n - 3, F.lit(0)))
    typed = with_fields_once(lines, {
        "_n": n, "user_id": as_integer(F.get(f, 0), "int"), "movie_id": as_integer(F.get(f, 1), "int"),
        "tag": F.trim(F.replace(F.array_join(middle, ""), F.lit('"'), F.lit(""))), "timestamp": as_integer(F.get(f, n - 1))})
    return checked(typed, F.col("_n") >= 4, ["user_id", "movie_id", "timestamp"], F.col("line").endswith(","))


def parse_tags(lines: DataFrame) -> DataFrame:
    return clean_only(tag_fields(lines), TAG_COLUMNS)


def clean_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_links(read_table(spark, data_dir, "link_lines"))


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_movies(read_table(spark, data_dir, "movie_lines"))


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rating lines, dealt anew only where the session asks for it."""
    return spread(read_table(spark, data_dir, "rating_lines"))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ratings(read_rating_lines(spark, data_dir))


def clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_tags(read_table(spark, data_dir, "tag_lines"))


def movie_etl_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the four exports, write each as a Parquet table (replacing earlier output), and
    report lines read and rows written per table."""
    out = out_dir or work_dir(spark, "movie_etl")
    jobs = [("links", "link_lines", parse_links), ("movies", "movie_lines", parse_movies),
            ("ratings", "rating_lines", parse_ratings), ("tags", "tag_lines", parse_tags)]
    tagged = None
    for name, source, parse in jobs:
        lines = read_table(spark, data_dir, source)
        write_parquet(parse(lines), f"{out}/{name}")
        # One row per input line and per written row, tagged with the table and its side;
        # a single aggregation then reports both counts for every table.
        read = lines.select(F.lit(name).alias("table_name"), F.lit(1).alias("_read"), F.lit(0).alias("_written"))
        written = spark.read.parquet(f"{out}/{name}").select(
            F.lit(name).alias("table_name"), F.lit(0).alias("_read"), F.lit(1).alias("_written"))
        both = read.unionByName(written)
        tagged = both if tagged is None else tagged.unionByName(both)
    counts = tagged.groupBy("table_name").agg(F.sum("_read").alias("lines_read"), F.sum("_written").alias("rows_written"))
    tables = spark.createDataFrame([(name,) for name, _, _ in jobs], "table_name string")
    return tables.join(counts, "table_name", "left").na.fill(0)


# --------------------------------------------------------------------------------------
# Catalogue views
# --------------------------------------------------------------------------------------

def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie id: the title and genres of its row with the smallest title."""
    return (clean_movies(spark, data_dir).groupBy("movie_id")
            .agg(F.min(F.struct("title", "genres")).alias("_m"))
            .select("movie_id", F.col("_m.title").alias("title"), F.col("_m.genres").alias("genres")))


def movie_genres(movies: DataFrame) -> DataFrame:
    """``(movie_id, genre)`` for each listed genre of each movie."""
    return (movies.select("movie_id", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre"))
            .where(F.col("genre") != NO_GENRES))


def rated_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean rating once per genre of its catalogued movie."""
    genres = movie_genres(catalogue(spark, data_dir))
    return join_dimension(clean_ratings(spark, data_dir), genres, "movie_id")


# --------------------------------------------------------------------------------------
# Rating reports
# --------------------------------------------------------------------------------------

def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return (clean_ratings(spark, data_dir).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("ratings"), F.countDistinct("user_id").alias("raters"),
                 F.avg("rating").alias("mean_rating"), F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating")))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return (rated_genres(spark, data_dir).groupBy("genre")
            .agg(F.count(F.lit(1)).alias("ratings"), F.countDistinct("user_id").alias("raters"),
                 F.countDistinct("movie_id").alias("movies"), F.avg("rating").alias("mean_rating")))


def user_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return (rated_genres(spark, data_dir).groupBy("user_id", "genre")
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")))


def top_genre_per_user(stats: DataFrame) -> DataFrame:
    """Each user's genre with the highest mean (ties: more ratings, then the genre name)."""
    order = F.struct((-F.col("mean_rating")).alias("m"), (-F.col("ratings")).alias("r"), F.col("genre").alias("g"))
    return (stats.groupBy("user_id").agg(F.min_by(F.struct("genre", "ratings", "mean_rating"), order).alias("_b"))
            .select("user_id", "_b.genre", "_b.ratings", "_b.mean_rating"))


def user_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_genre_per_user(user_genre_stats(spark, data_dir))


def latest_of(ratings: DataFrame) -> DataFrame:
    """One rating per user and movie: the latest, and the larger on equal timestamps."""
    return latest_per_key(ratings, ["user_id", "movie_id"], ["timestamp", "rating"], ["rating", "timestamp"])


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rating of every user and movie."""
    return latest_of(clean_ratings(spark, data_dir))


def user_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return (clean_ratings(spark, data_dir).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("ratings"), F.countDistinct("movie_id").alias("movies"),
                 F.avg("rating").alias("mean_rating"), F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts")))


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogued movie with its link ids and rating count and mean."""
    links = (clean_links(spark, data_dir).groupBy("movie_id")
             .agg(F.min(F.struct("imdb_id", "tmdb_id")).alias("_l"))
             .select(F.col("movie_id").try_cast("int").alias("movie_id"), "_l.imdb_id", "_l.tmdb_id"))
    stats = movie_rating_stats(spark, data_dir).select("movie_id", "ratings", "mean_rating")
    return (catalogue(spark, data_dir).join(links, "movie_id", "left").join(stats, "movie_id", "left")
            .select("movie_id", "title", "genres", "imdb_id", "tmdb_id",
                    F.coalesce(F.col("ratings"), F.lit(0).cast("long")).alias("ratings"), "mean_rating"))


def movies_without_links(spark: SparkSession, data_dir: str) -> DataFrame:
    linked = clean_links(spark, data_dir).select(F.col("movie_id").try_cast("int").alias("movie_id")).distinct()
    return (clean_movies(spark, data_dir).join(linked, "movie_id", "left_anti")
            .groupBy("movie_id").agg(F.min("title").alias("title")))


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings joined with catalogue titles; ratings of unknown movies drop out."""
    titles = clean_movies(spark, data_dir).select("movie_id", "title").distinct()
    return join_dimension(clean_ratings(spark, data_dir), titles, "movie_id")


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per catalogued ``(movie_id, title)``; counted before the join, so the join
    sees one row per movie instead of one per rating."""
    counts = clean_ratings(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    titles = clean_movies(spark, data_dir).select("movie_id", "title").distinct()
    return counts.join(titles, "movie_id")


def popular_movies(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` movies with the most ratings (ties: smaller id), numbered from 1."""
    top = movie_rating_counts(spark, data_dir).orderBy(
        F.col("rating_count").desc(), F.col("movie_id").asc(), F.col("title").asc()).limit(n)
    w = Window.orderBy(F.col("rating_count").desc(), F.col("movie_id").asc(), F.col("title").asc())
    return top.select(F.row_number().over(w).alias("position"), "movie_id", "title", "rating_count")


def popular_movies_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 5) -> DataFrame:
    """Write the ``n`` most-rated movies as a Parquet table (replacing earlier output)."""
    out = out_dir or work_dir(spark, "popular_movies")
    write_parquet(popular_movies(spark, data_dir, n), out)
    return spark.read.parquet(out)


# --------------------------------------------------------------------------------------
# Time splits
# --------------------------------------------------------------------------------------

SPLIT_ORDER = ("timestamp", "user_id", "movie_id", "rating")


def earliest(ratings: DataFrame, n: int) -> DataFrame:
    """The first ``n`` ratings in time order."""
    return first_rows(ratings, SPLIT_ORDER, n)


def latest(ratings: DataFrame, n: int) -> DataFrame:
    """The last ``n`` ratings in time order."""
    return first_rows(ratings, SPLIT_ORDER, n, descending=True)


def train_split(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    return earliest(clean_ratings(spark, data_dir), n).select("user_id", "movie_id", "rating")


def test_split(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return latest(clean_ratings(spark, data_dir), n).select("user_id", "movie_id", "rating")


def rating_split_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, train_n: int = 10000,
                     test_n: int = 100) -> DataFrame:
    """Write the earliest ``train_n`` and the latest ``test_n`` ratings as two Parquet tables.

    The two limits are independent, so small rating sets give overlapping splits. The ratings are read twice: to count
    them by time, and to fetch the few rows at either end.
    """
    out = out_dir or work_dir(spark, "rating_split")
    ratings = clean_ratings(spark, data_dir)
    counts = materialize(ratings.groupBy(SPLIT_ORDER[0]).count())
    ends = materialize(ratings.where(among_first(ratings, SPLIT_ORDER, train_n, counts=counts) | among_first(ratings, SPLIT_ORDER, test_n, True, counts)))
    columns = ["user_id", "movie_id", "rating"]
    write_parquet(earliest(ends, train_n).select(*columns), f"{out}/train")
    write_parquet(latest(ends, test_n).select(*columns), f"{out}/test")
    schema = "user_id int, movie_id int, rating double"
    train = spark.read.schema(schema).parquet(f"{out}/train").select(F.lit("train").alias("split"), "*")
    test = spark.read.schema(schema).parquet(f"{out}/test").select(F.lit("test").alias("split"), "*")
    return train.unionByName(test)


def model_input(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """Typed training rows ``(user_id int, movie_id int, rating double)`` of the training split."""
    return train_split(spark, data_dir, n).select(
        F.col("user_id").cast("int"), F.col("movie_id").cast("int"), F.col("rating").cast("double"))


def rating_time_cutoff_split(spark: SparkSession, data_dir: str, cutoff: int = 1704067200) -> DataFrame:
    """Every rating labelled ``train`` before ``cutoff`` (epoch seconds) and ``test`` after: a
    narrow projection with no shuffle, so it scales with the rating set."""
    ratings = clean_ratings(spark, data_dir)
    split = F.when(F.col("timestamp") < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))
    return ratings.select(split.alias("split"), "user_id", "movie_id", "rating", "timestamp")


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct rating with the number and mean of the ratings that its movie and its user had before that second."""
    ratings = features = materialize(clean_ratings(spark, data_dir).distinct())
    for name in ("movie", "user"):
        # From the ratings alone: with the columns joined so far, their join would run again for every use.
        history = known_before(ratings, f"{name}_id", "timestamp", "rating")
        features = features.join(history.withColumnsRenamed({"known": f"{name}_ratings", "mean": f"{name}_mean"}), [f"{name}_id", "timestamp"])
    return features.select(*RATING_COLUMNS, "movie_ratings", "movie_mean", "user_ratings", "user_mean")


# --------------------------------------------------------------------------------------
# Tags and data quality
# --------------------------------------------------------------------------------------

def normal_tag(tag):
    """Case-folded, trimmed, inner white-space runs made one space.

    Letters that only upper case brings together, such as the long s and s, are folded by going there and
    back. That would also take the dotless i for an i, so tags are upper-cased around it.
    """
    upper = F.array_join(F.transform(F.split(tag, "ı", -1), lambda part: F.upper(part)), "ı")
    folded = F.replace(F.translate(F.lower(upper), "ς", "σ"), F.lit("ß"), F.lit("ss"))  # a capital sharp s stays one
    return F.trim(F.regexp_replace(folded, r"\s+", " "))


def normalised_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return (clean_tags(spark, data_dir).withColumn("tag", normal_tag(F.col("tag")))
            .where(F.col("tag") != ""))


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return (normalised_tags(spark, data_dir).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("uses"), F.countDistinct("user_id").alias("users"),
                 F.countDistinct("movie_id").alias("movies")))


def movie_top_tags(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    uses = normalised_tags(spark, data_dir).groupBy("movie_id", "tag").agg(F.count(F.lit(1)).alias("uses"))
    top = top_k_per_group(uses, ["movie_id"], [F.col("uses").desc(), F.col("tag").asc()], k)
    return top.select("movie_id", "position", "tag", "uses")


def tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag of every month (UTC) by uses, with the change against the month directly before.

    Times outside the years 1 to 9999 belong to no month. The windows run over counted tags: one
    row per month for each tag, and one row per distinct tag for each month.
    """
    first_second, last_second = -62135596800, 253402300799
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    uses = (normalised_tags(spark, data_dir).where(F.col("timestamp").between(first_second, last_second))
            .groupBy(F.trunc(day, "month").alias("_month"), "tag")
            .agg(F.count(F.lit(1)).alias("uses"), F.countDistinct("user_id").alias("users")))
    before = Window.partitionBy("tag").orderBy("_month")
    last = F.when(F.lag("_month").over(before) == F.add_months("_month", -1), F.lag("uses").over(before))
    place = Window.partitionBy("_month").orderBy(F.col("uses").desc(), "tag")
    return (uses.withColumn("change", F.col("uses") - F.coalesce(last, F.lit(0)))
            .select(F.substring(F.col("_month").cast("string"), 1, 7).alias("month"), F.row_number().over(place).alias("position"),
                    "tag", "uses", "users", "change"))


# The rating scale: 0.5 to 5.0 in steps of 0.5.
VALID_RATINGS = [x / 2 for x in range(1, 11)]


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines per data problem; a line can count under several checks.

    Each check is one aggregation over the parsed lines (or their per-line or per-pair
    counts); the five one-row results are stacked with ``unionByName``.
    """
    fields = rating_fields(read_rating_lines(spark, data_dir))
    ratings = fields.where(F.col("reason").isNull())
    movie_ids = clean_movies(spark, data_dir).select("movie_id").distinct()

    def check(name: str, df: DataFrame, expr) -> DataFrame:
        return df.agg(F.coalesce(expr, F.lit(0)).cast("long").alias("rows")).select(
            F.lit(name).alias("check_name"), "rows")

    line_counts = fields.groupBy("line").agg(F.count(F.lit(1)).alias("c"))
    pair_counts = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("c"))
    parts = [
        check("unparsable", fields, F.count("reason")),
        check("out_of_range", ratings, F.count(F.when(~F.col("rating").isin(VALID_RATINGS), 1))),
        check("unknown_movie", ratings.join(movie_ids, "movie_id", "left_anti"), F.count(F.lit(1))),
        check("repeated_line", line_counts, F.sum(F.col("c") - 1)),
        check("rerated", pair_counts, F.sum(F.col("c") - 1)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------------------
# Keyed ratings table
# --------------------------------------------------------------------------------------

RATINGS_SCHEMA = "user_id int, movie_id int, rating double, timestamp bigint"


def merge_rating_batch(lines: DataFrame, batch_id: str, table_path: str) -> None:
    """Merge one batch of rating lines into the keyed ratings table.

    The batch is cleaned, reduced to its latest rating per ``(user_id, movie_id)`` and stored
    as the batch's own partition; applying the same batch again overwrites that partition, so
    it leaves the table unchanged. The table's rows per key are resolved when read
    (:func:`read_ratings_table`), with an order-independent "latest wins" choice, so batches
    may arrive in any order.
    """
    batch = F.lit(batch_id).alias(keyed.BATCH_COL)
    merge_rating_batches(lines.select("*", batch), table_path, lines.sparkSession.range(1).select(batch))


def merge_rating_batches(lines: DataFrame, table_path: str, batches: DataFrame | None = None) -> None:
    """Merge several batches at once; ``lines`` carries the batch id in column ``batch``, and
    ``batches`` names them where some may have no lines."""
    reduced = latest_per_key(parse_ratings_keeping(lines, keyed.BATCH_COL), [keyed.BATCH_COL, "user_id", "movie_id"],
                             ["timestamp", "rating"], ["rating", "timestamp"])
    keyed.merge_batches(reduced, table_path, lines if batches is None else batches)


def parse_ratings_keeping(lines: DataFrame, extra: str) -> DataFrame:
    """Clean ratings that keep the input column ``extra`` (such as the batch id)."""
    return rating_fields(lines).where(F.col("reason").isNull()).select(extra, "user_id", "movie_id", "rating", "timestamp")


def read_ratings_table(spark: SparkSession, table_path: str) -> DataFrame:
    return keyed.read_latest(spark, table_path, RATINGS_SCHEMA, ["user_id", "movie_id"], ["timestamp", "rating"],
                             ["rating", "timestamp"])


def rating_upsert_merge(spark: SparkSession, data_dir: str, table_path: str | None = None,
                        batches: int = 4) -> DataFrame:
    """Merge the rating lines, cut into ``batches`` batches by a hash of the line, into a keyed
    ratings table and return the table."""
    path = table_path or work_dir(spark, "ratings_table")
    lines = read_rating_lines(spark, data_dir)
    batch = F.pmod(F.xxhash64("line"), F.lit(batches)).cast("string")
    merge_rating_batches(lines.withColumn(keyed.BATCH_COL, batch), path)
    return read_ratings_table(spark, path)


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's ratings and mean score per calendar year (UTC), with the change of the mean
    against the movie's previous rated year. The window runs over one row per movie and year."""
    year = F.year(F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).try_cast("int")))
    yearly = (clean_ratings(spark, data_dir).groupBy("movie_id", year.alias("year"))
              .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")))
    w = Window.partitionBy("movie_id").orderBy("year")
    return yearly.withColumn("change", F.col("mean_rating") - F.lag("mean_rating").over(w))
