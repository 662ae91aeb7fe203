"""Visitor sessions of a log that arrives file by file, closed as soon as no line can join them.

Log files arrive in the order of the day in their name. A line is late if it is more than a day older than the newest line of
any earlier file day; it goes to a table of its own. So a session that ended before the oldest time still in order is closed.
What is open is kept per address, second and course. A batch forms sessions only from rows older than that time, as nothing newer
can have ended, and passes newer rows on as they are. Of a session that goes on, older rows are put together into one for each
course, so a visitor who never pauses doesn't leave more behind with every day. Each batch reads what the one before left open, so
a batch that runs again after a stop finds what it needs and writes the same once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.sessions import assign_sessions
from tablewright.plans import weblog
from tablewright.session import materialize
from tablewright.streaming import runner
from tablewright.streaming.weblog_stream import LOG_SCHEMA

OPEN_SCHEMA = "ip string, epoch bigint, course_type string, course_id bigint, requests bigint, traffic bigint, started bigint"
DAYS_SCHEMA = "file_day string, newest bigint"
SESSION_SCHEMA = "ip string, session_start bigint, session_end bigint, requests bigint, total_traffic bigint, courses bigint"
LATE_SCHEMA = f"{weblog.CLEAN_SCHEMA}, source_file string"
#: Stands for the day of files without one, which arrive last.
NO_DAY = "~"
#: ``started`` is set where older rows of a session were put together at its latest second so far: the session's start.
OPEN = ["ip", "epoch", "course_type", "course_id", "requests", "traffic", "started"]


def _kept(spark: SparkSession, table: str, schema: str, epoch: int) -> DataFrame:
    """What batch ``epoch`` left behind, nothing before the first."""
    if epoch < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, {runner.EPOCH_COL} long").parquet(table).where(F.col(runner.EPOCH_COL) == epoch).drop(runner.EPOCH_COL)


def _per_second(rows: DataFrame) -> DataFrame:
    """One row for each address, second and course."""
    return rows.groupBy("ip", "epoch", "course_type", "course_id").agg(
        F.sum("requests").alias("requests"), F.sum("traffic").alias("traffic"), F.min("started").alias("started"))


def _sessions(rows: DataFrame, gap: int) -> tuple[DataFrame, DataFrame]:
    """One row for each session and course, and one for each session (see ``SESSION_SCHEMA``); ``run`` links the two."""
    rows = materialize(_per_second(rows))
    # Rows put together earlier can be as many as there are courses, all at one second. One mark stands for them in the windows.
    together = F.col("started").isNotNull()
    marks = rows.where(together).select("ip", "epoch").distinct().withColumn("mark", F.lit(True))
    timed = rows.where(~together).withColumn("mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    timed = assign_sessions(timed, "ip", "epoch", gap).withColumnRenamed("session_start", "run")
    earlier = rows.where(together).join(timed.where("mark").select("ip", "epoch", "run"), ["ip", "epoch"])
    courses = materialize(timed.where("not mark").drop("mark").unionByName(earlier).groupBy("ip", "run", "course_type", "course_id").agg(
        F.min(F.coalesce("started", "epoch")).alias("first"), F.max("epoch").alias("last"), F.sum("requests").alias("requests"), F.sum("traffic").alias("traffic")))
    return courses, courses.groupBy("ip", "run").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("requests").alias("requests"), F.sum("traffic").alias("total_traffic"),
        F.count(F.lit(1)).alias("courses"))


def start_live_sessions(spark: SparkSession, source, table: str, checkpoint: str, gap_minutes: int = 30, late_hours: int = 24,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Close sessions into ``<table>/sessions`` and set late lines aside in ``<table>/late``."""
    write = {name: runner.epoch_upserts(f"{table}/{name}") for name in ("sessions", "late", "open", "days")}
    gap = gap_minutes * 60

    def update(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        lines = materialize(weblog.parse_access_log(batch).where("reason is null").withColumn("file_day", F.coalesce(weblog.file_day_of(F.col("source_file")), F.lit(NO_DAY))).drop("line", "reason"))
        days = (_kept(session, f"{table}/days", DAYS_SCHEMA, epoch - 1).unionByName(lines.select("file_day", F.col("epoch").alias("newest")))
                .groupBy("file_day").agg(F.max("newest").alias("newest")))
        # One row for each file day, so one task can put them in order.
        before = F.max("newest").over(Window.orderBy("file_day").rowsBetween(Window.unboundedPreceding, -1)) - late_hours * 3600
        days = materialize(days.withColumn("oldest", before))
        dated = lines.join(F.broadcast(days.select("file_day", "oldest")), "file_day").withColumn("late", F.coalesce(F.col("epoch") < F.col("oldest"), F.lit(False)))
        write["late"](dated.where("late").select(*weblog.CLEAN_COLUMNS, "source_file"), epoch)

        new = dated.where("not late").select("ip", "epoch", "course_type", "course_id", F.lit(1).cast("long").alias("requests"), "traffic", F.lit(None).cast("long").alias("started"))
        # Lines to come belong to the latest file day or a later one.
        oldest = F.lit(days.agg(F.max_by("oldest", "file_day")).first()[0]).cast("long")
        is_old = F.coalesce(F.col("epoch") < oldest, F.lit(False))
        left = _kept(session, f"{table}/open", OPEN_SCHEMA, epoch - 1)
        courses, sessions = _sessions(left.unionByName(new).where(is_old), gap)
        sessions = materialize(sessions.withColumn("ended", F.col("session_end") + gap < oldest))
        write["sessions"](sessions.where("ended").drop("run", "ended"), epoch)
        going_on = sessions.where("not ended").select("ip", "run", F.col("session_end").alias("epoch"), F.col("session_start").alias("started"))
        write["open"](left.where(~is_old).unionByName(_per_second(new.where(~is_old))).unionByName(courses.join(going_on, ["ip", "run"]).select(*OPEN)), epoch)
        write["days"](days.select("file_day", "newest"), epoch)

    lines = runner.read_stream(spark, source, LOG_SCHEMA, max_files_per_trigger)
    return runner.start(lines.writeStream.foreachBatch(update), checkpoint, available_now)


def read_sessions(spark: SparkSession, table: str, ended: bool = False, gap_minutes: int = 30) -> DataFrame:
    """The closed sessions, and with ``ended``, when no more lines will come, those still open."""
    sessions = spark.read.schema(SESSION_SCHEMA).parquet(f"{table}/sessions").drop(runner.EPOCH_COL)
    if ended:
        last = max(runner.epochs(spark, f"{table}/days"))
        sessions = sessions.unionByName(_sessions(_kept(spark, f"{table}/open", OPEN_SCHEMA, last), gap_minutes * 60)[1].select(*sessions.columns))
    return sessions.select("ip", weblog.render_local(F.col("session_start")).alias("start"), weblog.render_local(F.col("session_end")).alias("end"), "requests", "total_traffic", "courses")


def read_late_lines(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(LATE_SCHEMA).parquet(f"{table}/late").drop(runner.EPOCH_COL)
