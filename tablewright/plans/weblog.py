"""Access-log jobs: format, clean, reject, and the course aggregates and rankings built on
the clean rows.

The parse is a single narrow projection (:func:`parse_access_log`) that labels each line with
the first check it fails, so the clean rows and the rejected lines are two complementary
filters of one plan and always add up to the input. Every aggregate below groups on its keys
with Spark's partial (map-side) aggregation, so a course that holds a large share of the log
is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import timefmt, weblog, with_fields_once
from tablewright.operators.ranking import top_k_per_group
from tablewright.operators.sessions import assign_sessions
from tablewright.session import materialize, work_dir
from tablewright.sinks.files import write_text_lines
from tablewright.sources.tables import read_table, spread

CLEAN_COLUMNS = ("url", "course_type", "course_id", "traffic", "ip", "city", "time", "day")
CLEAN_SCHEMA = ("url string, course_type string, course_id bigint, traffic bigint, ip string, "
                "city string, time string, day string")
LOCAL_OFFSET = "+08:00"


def parse_access_log(lines: DataFrame, offset: str = LOCAL_OFFSET, city: str = weblog.DEFAULT_CITY,
                     line_col: str = "line", time_format: str = weblog.TIME_PATTERN, strict: bool = False) -> DataFrame:
    """Parse raw lines into the clean columns plus ``reason``, null for a clean line.

    Other input columns (such as ``source_file``) pass through. ``reason`` names the first
    failed check: ``short_line`` (fewer than 11 tokens), ``bad_time`` (tokens 3-4 are not a
    real ``dd/MM/yyyy:HH:mm:ss`` instant with a numeric offset), ``bad_bytes`` (token 9 is not
    digits only) or ``bad_url`` (the referrer lacks a type and an all-digit id).

    ``time_format`` is the datetime pattern of tokens 3-4, with an offset: ``dd/MMM/yyyy:HH:mm:ss Z`` for logs that
    name the month. With ``strict`` the job fails at the first line that is not clean, and names line and reason.
    """
    offset_secs = timefmt.parse_offset(offset)
    passthrough = [c for c in lines.columns if c != line_col]
    base = lines.select(F.col(line_col).alias("line"), *passthrough)
    toks = with_fields_once(base, {"_t": weblog.tokens(F.col("line"))})
    t = F.col("_t")
    url = weblog.referrer_url(t)
    parts = weblog.url_parts(url)
    fields = with_fields_once(toks, {
        "_n": F.size(t),
        "ip": F.get(t, 0),
        "_epoch": weblog.event_epoch(weblog.raw_time(t), time_format),
        "traffic": weblog.digits_to_long(F.get(t, 9)),
        "url": url,
        "course_type": F.get(parts, 2),
        "course_id": weblog.digits_to_long(F.get(parts, 3)),
    })
    local = timefmt.local_seconds(F.col("_epoch"), offset_secs)
    reason = (F.when(F.col("_n") < weblog.MIN_TOKENS, F.lit("short_line"))
              .when(F.col("_epoch").isNull(), F.lit("bad_time"))
              .when(F.col("traffic").isNull(), F.lit("bad_bytes"))
              .when(F.col("course_type").isNull() | F.col("course_id").isNull(), F.lit("bad_url")))
    if strict:
        reason = F.when(reason.isNotNull(), F.raise_error(F.concat(reason, F.lit(": "), F.coalesce("line", F.lit("null")))).cast("string"))
    return fields.select(
        "line", *passthrough,
        "url", "course_type", "course_id", "traffic", "ip",
        F.lit(city).alias("city"),
        timefmt.time_string(local).alias("time"),
        timefmt.day_string(local).alias("day"),
        F.col("_epoch").alias("epoch"),
        reason.alias("reason"),
    )


def clean_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def reject_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line", "source_file", "reason")


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log lines, dealt anew only where the session asks for it."""
    return spread(read_table(spark, data_dir, "access_log"))


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of the whole access log, as a lazy plan (no table written)."""
    return clean_rows(parse_access_log(read_access_log(spark, data_dir)))


def clean_log_with_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows plus ``epoch``, the instant of the line in epoch seconds."""
    parsed = parse_access_log(read_access_log(spark, data_dir))
    return parsed.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS, "epoch")


def clean_log_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_access_log(read_access_log(spark, data_dir))
    return parsed.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS, "source_file")


# --------------------------------------------------------------------------------------
# Formatting and cleaning jobs with their outputs
# --------------------------------------------------------------------------------------

def timed_lines(lines: DataFrame) -> DataFrame:
    """``(epoch, url, traffic, ip)`` of lines with enough tokens and a real time, ``epoch`` in seconds."""
    toks = with_fields_once(lines.select("line"), {"_t": weblog.tokens(F.col("line"))})
    t = F.col("_t")
    staged = with_fields_once(toks, {
        "_n": F.size(t), "epoch": weblog.event_epoch(weblog.raw_time(t)), "url": weblog.referrer_url(t),
        "traffic": F.get(t, 9), "ip": F.get(t, 0)})
    return staged.where((F.col("_n") >= weblog.MIN_TOKENS) & F.col("epoch").isNotNull()).select("epoch", "url", "traffic", "ip")


def format_lines(lines: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Formatted rows ``(datetime, url, traffic, ip)`` of lines with enough tokens and a real time."""
    return timed_lines(lines).select(render_local(F.col("epoch"), offset).alias("datetime"), "url", "traffic", "ip")


def log_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted rows of the whole log, as a lazy plan (no text written)."""
    return format_lines(read_access_log(spark, data_dir))


def log_format_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the formatted log as text lines and return the formatted rows."""
    out = out_dir or work_dir(spark, "log_format")
    formatted = format_lines(read_access_log(spark, data_dir))
    write_text_lines(formatted, out, ["datetime", "url", "traffic", "ip"])
    return formatted


def write_clean_and_rejects(parsed: DataFrame, out_dir: str) -> None:
    """Write clean rows partitioned by day and rejected lines in one pass over the input.

    One write partitioned by ``(outcome, day)`` produces both tables, so the raw log is read
    and parsed once: ``<out>/outcome=clean`` is the day-partitioned clean table and
    ``<out>/outcome=rejects`` the rejects table. Rows are rebalanced by outcome and day first:
    a small day becomes one file and a large one several, however many tasks read the log.
    The whole output is replaced. Read it with :func:`read_cleaned` and :func:`read_rejected`.
    """
    is_clean = F.col("reason").isNull()
    staged = parsed.select(
        *[F.when(is_clean, F.col(c)).alias(c) for c in CLEAN_COLUMNS if c != "day"],
        F.when(~is_clean, F.col("line")).alias("line"),
        "source_file", "reason",
        F.when(is_clean, F.lit("clean")).otherwise(F.lit("rejects")).alias("outcome"),
        F.when(is_clean, F.col("day")).alias("day"),
    )
    (staged.hint("rebalance", "outcome", "day").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("outcome", "day").parquet(out_dir))


def read_cleaned(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean rows that :func:`write_clean_and_rejects` wrote, and those recovered from its rejects
    since; none where no line was clean."""
    stored = spark.read.schema(f"{CLEAN_SCHEMA}, outcome string").parquet(out_dir)
    return stored.where(F.col("outcome").isin("clean", "recovered")).select(*CLEAN_COLUMNS)


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines that :func:`write_clean_and_rejects` wrote."""
    stored = spark.read.schema("line string, source_file string, reason string, outcome string").parquet(out_dir)
    return stored.where((F.col("outcome") == "rejects") & F.col("reason").isNotNull()).select("line", "source_file", "reason")


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a day-partitioned clean table; the explicit schema keeps ``day`` a string and
    lets a filter on ``day`` prune whole directories."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def read_rejects_table(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema("line string, source_file string, reason string").parquet(path)
            .select("line", "source_file", "reason"))


def log_clean_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the access log into a day-partitioned table and a rejects table; return the
    clean table as written."""
    out = out_dir or work_dir(spark, "log_clean")
    write_clean_and_rejects(parse_access_log(read_access_log(spark, data_dir)), out)
    return read_cleaned(spark, out)


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line the cleaner cannot use, with the first failed check."""
    return reject_rows(parse_access_log(read_access_log(spark, data_dir)))


def log_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per file and reason, with their share of the file's lines."""
    parsed = parse_access_log(read_access_log(spark, data_dir))
    per_file = parsed.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n"))
    file_lines = F.sum("n").over(Window.partitionBy("source_file"))
    return (per_file.withColumn("file_lines", file_lines).where(F.col("reason").isNotNull())
            .select("source_file", "reason", F.col("n").alias("rejected"),
                    (F.col("n") / F.col("file_lines")).alias("share")))


def duplicate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines delivered more than once, with copies and distinct files.

    Only a small share of lines repeat, so the lines themselves are not shuffled to find them:
    a first aggregation counts 64-bit hashes of the lines, and only lines whose hash occurs
    more than once (a left-semi join, which Spark can also apply to the scan as a runtime
    Bloom filter) are grouped by their exact text. A hash collision only adds a candidate,
    never a wrong result.
    """
    hashed = read_table(spark, data_dir, "access_log").select("line", "source_file",
                                                               F.xxhash64("line").alias("_h"))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= 2).select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi")
    return (candidates.groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("source_file").alias("files"))
            .where(F.col("copies") >= 2))


def file_day_of(source_file: Column) -> Column:
    """``yyyy-MM-dd`` from the eight digits before ``.log`` in a file name, else null."""
    digits = F.regexp_extract(source_file, r"([0-9]{8})\.log$", 1)
    return F.when(digits != "", F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2),
                                            F.substring(digits, 7, 2)))


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines that sit in a file for another day than their own event day."""
    day_text = file_day_of(F.col("source_file"))
    return (clean_log_with_source(spark, data_dir)
            .select("source_file", day_text.alias("file_day"), "day")
            .where(~F.col("day").eqNullSafe(F.col("file_day")))
            .groupBy("source_file", "file_day", "day").agg(F.count(F.lit(1)).alias("lines")))


# --------------------------------------------------------------------------------------
# Course aggregates and rankings
# --------------------------------------------------------------------------------------

def course_totals(clean: DataFrame) -> DataFrame:
    """Visits and bytes per ``(day, course_type, course_id)``."""
    return clean.groupBy("day", "course_type", "course_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("traffic").alias("total_traffic"))


def course_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_totals(clean_log(spark, data_dir))


def day_type_filter(clean: DataFrame, day: str, course_type: str) -> DataFrame:
    """Rows of one day and one course type, compared exactly."""
    return clean.where((F.col("day") == F.lit(day)) & (F.col("course_type") == F.lit(course_type)))


def rank_courses(clean: DataFrame, day: str, course_type: str, measure: str = "traffic",
                 ascending: bool = False, n: int | None = None) -> DataFrame:
    """Courses of one type on one day ranked by bytes (``traffic``) or visits (``visits``).

    The ranking runs on the per-course aggregate, whose size is bounded by the number of
    courses, never by the number of log lines. Ties go to the smaller course id.
    """
    rows = day_type_filter(clean, day, course_type)
    if measure == "traffic":
        agg, name = F.sum("traffic"), "total_traffic"
    else:
        agg, name = F.count(F.lit(1)), "times"
    per_course = rows.groupBy("course_id").agg(agg.alias(name))
    order = [F.col(name).asc() if ascending else F.col(name).desc(), F.col("course_id").asc()]
    ranked = per_course.select(F.lit(day).alias("day"), "course_id", name,
                               F.row_number().over(Window.orderBy(*order)).alias("position"))
    if n is not None:
        ranked = ranked.where(F.col("position") <= n)
    return ranked


RANKING_DAY = "2024-03-11"


def log_filter(spark: SparkSession, data_dir: str, day: str = RANKING_DAY, course_type: str = "article") -> DataFrame:
    """Clean rows of one day and one course type, compared exactly."""
    return day_type_filter(clean_log(spark, data_dir), day, course_type)


def bottom_courses_by_traffic(spark: SparkSession, data_dir: str, day: str = RANKING_DAY,
                              course_type: str = "video") -> DataFrame:
    return rank_courses(clean_log(spark, data_dir), day, course_type, "traffic", ascending=True)


def bottom_courses_by_visits(spark: SparkSession, data_dir: str, day: str = RANKING_DAY,
                             course_type: str = "video") -> DataFrame:
    return rank_courses(clean_log(spark, data_dir), day, course_type, "visits", ascending=True)


def top_courses_by_traffic(spark: SparkSession, data_dir: str, day: str = RANKING_DAY,
                           course_type: str = "article", n: int | None = None) -> DataFrame:
    """Courses by bytes served, most first, from the clean log as a lazy plan."""
    return rank_courses(clean_log(spark, data_dir), day, course_type, "traffic", n=n)


def top_courses_by_visits(spark: SparkSession, data_dir: str, day: str = RANKING_DAY,
                          course_type: str = "article", n: int | None = None) -> DataFrame:
    return rank_courses(clean_log(spark, data_dir), day, course_type, "visits", n=n)


def top_courses_per_type_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most visited courses of each type on each day.

    ``row_number`` with a ``position <= k`` filter plans as a ``WindowGroupLimit``, which keeps
    only the top ``k`` of each group inside every task before the shuffle.
    """
    per_course = (clean_log(spark, data_dir).groupBy("day", "course_type", "course_id")
                  .agg(F.count(F.lit(1)).alias("visits")))
    top = top_k_per_group(per_course, ["day", "course_type"], [F.col("visits").desc(), F.col("course_id").asc()], k)
    return top.select("day", "course_type", "position", "course_id", "visits")


def course_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct client addresses per course and day.

    Spark plans a distinct count as two aggregations, the first keyed by (course, ip), so a
    hot course's addresses are spread over all tasks before the final count.
    """
    return (clean_log(spark, data_dir).groupBy("day", "course_type", "course_id")
            .agg(F.countDistinct("ip").alias("visitors")))


def course_unique_visitors_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct addresses per course and day with HyperLogLog sketches.

    Each group keeps one sketch of at most ``2**lg_config_k`` registers (relative error about
    ``1.04 / sqrt(2**lg_config_k)``, 1.6% at the default); small groups stay in the sketch's
    compact list form, so memory follows the data, and partial sketches merge across tasks.
    """
    sketch = F.hll_sketch_agg("ip", lg_config_k)
    return (clean_log(spark, data_dir).groupBy("day", "course_type", "course_id")
            .agg(F.hll_sketch_estimate(sketch).alias("visitors_estimate")))


def traffic_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of bytes per request for each course type.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its rank error is at
    most ``n / accuracy``.
    """
    pct = F.percentile_approx("traffic", [0.5, 0.9, 0.99], accuracy)
    return (clean_log(spark, data_dir).groupBy("course_type")
            .agg(F.count(F.lit(1)).alias("requests"), pct.alias("_p"))
            .select("course_type", "requests", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                    F.col("_p")[2].alias("p99")))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, bytes and distinct addresses per local day and hour."""
    return (clean_log(spark, data_dir).withColumn("hour", F.substring("time", 1, 2))
            .groupBy("day", "hour")
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("traffic").alias("total_traffic"),
                 F.countDistinct("ip").alias("visitors")))


def top_courses_overall(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most visited ``(course_type, course_id)`` over all days.

    The per-course counts are a partial-then-final aggregation whose state is one counter per
    course per task, spilled to disk if it outgrows memory; the top ``k`` is taken with
    ``TakeOrderedAndProject``, which keeps ``k`` rows per task. Counts are exact.
    """
    counts = clean.groupBy("course_type", "course_id").agg(F.count(F.lit(1)).alias("visits_estimate"))
    top = counts.orderBy(F.col("visits_estimate").desc(), F.col("course_type").asc(), F.col("course_id").asc()).limit(k)
    w = Window.orderBy(F.col("visits_estimate").desc(), F.col("course_type").asc(), F.col("course_id").asc())
    return top.select(F.row_number().over(w).alias("position"), "course_type", "course_id", "visits_estimate")


def top_courses_overall_approx(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return top_courses_overall(clean_log(spark, data_dir), k)


def render_local(epoch: Column, offset: str = LOCAL_OFFSET) -> Column:
    return timefmt.datetime_string(timefmt.local_seconds(epoch, timefmt.parse_offset(offset)))


def session_rows(spark: SparkSession, data_dir: str, gap_minutes: int, bucket_seconds: int) -> DataFrame:
    """Distinct ``(ip, epoch, course_type, course_id)`` of the clean log with their requests, bytes
    and the ``session_start`` of the session that they belong to."""
    per_second = (clean_log_with_epoch(spark, data_dir)
                  .groupBy("ip", "epoch", "course_type", "course_id")
                  .agg(F.count(F.lit(1)).alias("_requests"), F.sum("traffic").alias("_traffic")))
    return assign_sessions(materialize(per_second), "ip", "epoch", gap_minutes * 60, bucket_seconds)


def session_epochs(spark: SparkSession, data_dir: str, gap_minutes: int = 30,
                   bucket_seconds: int = 86400) -> DataFrame:
    """Sessions of each client address: runs of requests with no silence over ``gap_minutes``,
    with ``session_start`` and ``session_end`` in epoch seconds.

    Requests are first reduced to distinct ``(ip, second, course)`` rows with their counts and
    bytes, which bounds every window partition by the clock rather than by the traffic of a
    busy address; sessions are then assigned with bucketed windows (see
    :mod:`tablewright.operators.sessions`) and summed per session.
    """
    return (session_rows(spark, data_dir, gap_minutes, bucket_seconds).groupBy("ip", "session_start")
            .agg(F.max("epoch").alias("session_end"), F.sum("_requests").alias("requests"),
                 F.sum("_traffic").alias("total_traffic"),
                 F.count_distinct("course_type", "course_id").alias("courses")))


def visitor_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30,
                     bucket_seconds: int = 86400) -> DataFrame:
    """Sessions of each client address with local start and end times (see
    :func:`session_epochs`)."""
    return (session_epochs(spark, data_dir, gap_minutes, bucket_seconds)
            .select("ip", render_local(F.col("session_start")).alias("start"),
                    render_local(F.col("session_end")).alias("end"), "requests", "total_traffic", "courses"))


def daily_visitor_sketches(clean: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """One HyperLogLog sketch of client addresses per ``(day, course_type, course_id)``.

    Sketches are small binary values that merge without loss, so they can be stored once per
    day and combined into any longer period without reading the log again.
    """
    return clean.groupBy("day", "course_type", "course_id").agg(F.hll_sketch_agg("ip", lg_config_k).alias("sketch"))


def merge_sketches_by_month(sketches: DataFrame) -> DataFrame:
    """Distinct-address estimates per month and course, merged from daily sketches."""
    return (sketches.withColumn("month", F.substring("day", 1, 7))
            .groupBy("month", "course_type", "course_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors_estimate")))


def course_monthly_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct addresses per course and month, from stored daily sketches."""
    return merge_sketches_by_month(materialize(daily_visitor_sketches(clean_log(spark, data_dir))))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor sessions by length band: sessions, requests and bytes per band.

    Bands are the session's span from first to last request: ``0s`` (one instant), ``<1m``,
    ``<5m``, ``<30m``, ``<1h``, ``<4h`` and ``4h+``.
    """
    sessions = session_epochs(spark, data_dir)
    span = F.col("session_end") - F.col("session_start")
    band = (F.when(span == 0, "0s").when(span < 60, "<1m").when(span < 300, "<5m").when(span < 1800, "<30m")
            .when(span < 3600, "<1h").when(span < 14400, "<4h").otherwise("4h+"))
    return (sessions.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("requests").alias("requests"),
                 F.sum("total_traffic").alias("total_traffic")))


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course: distinct client addresses, those seen on more than one day, and their share.

    Rows are first made distinct per ``(course, ip, day)``, then counted per ``(course, ip)``
    and finally per course, so a popular course's addresses are spread over all tasks.
    """
    days = clean_log(spark, data_dir).select("course_type", "course_id", "ip", "day").distinct()
    per_address = days.groupBy("course_type", "course_id", "ip").agg(F.count(F.lit(1)).alias("_days"))
    return (per_address.groupBy("course_type", "course_id")
            .agg(F.count(F.lit(1)).alias("visitors"), F.count(F.when(F.col("_days") >= 2, 1)).alias("returning"))
            .withColumn("returning_share", F.col("returning") / F.col("visitors")))


def course_type_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course type's visits and bytes on each day, with its share of the day's totals.

    The shares divide by day totals from a window over the per-type aggregate, a few rows
    per day.
    """
    per_type = (clean_log(spark, data_dir).groupBy("day", "course_type")
                .agg(F.count(F.lit(1)).alias("visits"), F.sum("traffic").alias("total_traffic")))
    day = Window.partitionBy("day")
    return (per_type.withColumn("visit_share", F.col("visits") / F.sum("visits").over(day))
            .withColumn("traffic_share", F.try_divide(F.col("total_traffic"), F.sum("total_traffic").over(day))))


def visitor_course_paths(spark: SparkSession, data_dir: str, gap_minutes: int = 30, bucket_seconds: int = 86400) -> DataFrame:
    """The courses that visitors open next after each course within a session, most common first.

    Neighbours are found within one hour of a session at a time; the step from the last request of
    an hour to the first of the session's next hour is added from one row per hour. A session that
    never ends is thus not gathered in one task.
    """
    here = F.struct("epoch", "course_type", "course_id")
    rows = session_rows(spark, data_dir, gap_minutes, bucket_seconds).select(
        "ip", "session_start", F.floor(F.col("epoch") / 3600).alias("hour"), here.alias("here"))
    hour = ["ip", "session_start", "hour"]
    within = rows.select(F.lag("here").over(Window.partitionBy(*hour).orderBy("here")).alias("from"), F.col("here").alias("to"))
    edges = rows.groupBy(*hour).agg(F.min("here").alias("to"), F.max("here").alias("last"))
    between = edges.select(F.lag("last").over(Window.partitionBy("ip", "session_start").orderBy("hour")).alias("from"), "to")
    moved = (F.col("from.course_type") != F.col("to.course_type")) | (F.col("from.course_id") != F.col("to.course_id"))
    moves = within.unionByName(between).where(moved).groupBy(
        F.col("from.course_type").alias("course_type"), F.col("from.course_id").alias("course_id"),
        F.col("to.course_type").alias("next_type"), F.col("to.course_id").alias("next_id")).agg(F.count(F.lit(1)).alias("moves"))
    course = Window.partitionBy("course_type", "course_id")
    return moves.select("course_type", "course_id",
                        F.row_number().over(course.orderBy(F.col("moves").desc(), "next_type", "next_id")).alias("position"),
                        "next_type", "next_id", "moves", (F.col("moves") / F.sum("moves").over(course)).alias("share"))
