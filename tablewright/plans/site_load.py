"""How the site copes with its traffic: failing endpoints and sessions open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import timefmt, weblog as fields, with_fields_once
from tablewright.plans import weblog


def endpoint_error_rates(spark: SparkSession, data_dir: str, offset: str = weblog.LOCAL_OFFSET) -> DataFrame:
    """Requests, client errors and server errors per day and requested path, query strings left out.

    Every line with a real time and a three-digit status counts, also without a course page.
    """
    lines = with_fields_once(weblog.read_access_log(spark, data_dir).select("line"), {"_t": fields.tokens(F.col("line"))})
    t = F.col("_t")
    requests = with_fields_once(lines.where(F.size(t) >= fields.MIN_TOKENS), {
        "_epoch": fields.event_epoch(fields.raw_time(t)), "path": F.substring_index(F.get(t, 6), "?", 1), "_status": F.get(t, 8)})
    local = timefmt.local_seconds(F.col("_epoch"), timefmt.parse_offset(offset))
    counted = (requests.where(F.col("_epoch").isNotNull() & F.col("_status").rlike(r"\A[0-9]{3}\z"))
               .groupBy(timefmt.day_string(local).alias("day"), "path")
               .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("_status").startswith("4")).alias("client_errors"),
                    F.count_if(F.col("_status").startswith("5")).alias("server_errors")))
    return counted.withColumn("error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30, offset: str = weblog.LOCAL_OFFSET) -> DataFrame:
    """The most visitor sessions open in one second of each local day, and the first such second.

    Sessions are cut at midnight and reduced to the change in open sessions per second. The running
    total of a day thus goes over 86,400 rows at most, however many sessions there are.
    """
    day_length = timefmt.SECONDS_PER_DAY
    shift = timefmt.parse_offset(offset)
    sessions = weblog.session_rows(spark, data_dir, gap_minutes, day_length).groupBy("ip", "session_start").agg(
        F.max("epoch").alias("session_end"))
    start, end = F.col("session_start") + shift, F.col("session_end") + shift
    days = sessions.select(start.alias("start"), end.alias("end"),
                           F.explode(F.sequence(F.floor(start / day_length), F.floor(end / day_length))).alias("day_no"))
    midnight = F.col("day_no") * day_length
    opened = F.struct(F.greatest(F.col("start") - midnight, F.lit(0)).alias("second"), F.lit(1).alias("change"))
    closed = F.struct((F.col("end") - midnight + 1).alias("second"), F.lit(-1).alias("change"))
    changes = (days.select("day_no", F.inline(F.array(opened, closed))).where(F.col("second") < day_length)
               .groupBy("day_no", "second").agg(F.sum("change").alias("change")))
    running = changes.select("day_no", "second", F.sum("change").over(Window.partitionBy("day_no").orderBy("second")).alias("sessions"))
    peaks = running.groupBy("day_no").agg(F.max(F.struct("sessions", (-F.col("second")).alias("before"))).alias("peak"))
    moment = F.col("day_no") * day_length - F.col("peak.before")
    return peaks.select(timefmt.day_string(moment).alias("day"), F.col("peak.sessions").alias("peak_sessions"),
                        timefmt.time_string(moment).alias("peak_time"))


def client_request_bursts(spark: SparkSession, data_dir: str, seconds: int = 60, bucket_seconds: int = 3600) -> DataFrame:
    """Requests of every client address, the most of them within ``seconds``, and when the first such stretch begins.

    Requests are counted per second first. The windows hold one address for ``bucket_seconds`` and the seconds right after, which
    are copied from the next bucket, so a busy address is spread over many tasks.
    """
    per_second = weblog.timed_lines(weblog.read_access_log(spark, data_dir)).groupBy("ip", "epoch").agg(F.count(F.lit(1)).alias("n"))
    bucket = F.floor(F.col("epoch") / bucket_seconds)
    copied = F.pmod("epoch", F.lit(bucket_seconds)) < seconds - 1
    placed = per_second.select("*", F.explode(F.when(copied, F.array(bucket, bucket - 1)).otherwise(F.array(bucket))).alias("bucket"))
    within = Window.partitionBy("ip", "bucket").orderBy("epoch").rangeBetween(0, seconds - 1)
    bursts = placed.withColumn("burst", F.sum("n").over(within)).where(F.col("bucket") == bucket)
    busiest = F.max(F.struct("burst", (-F.col("epoch")).alias("before")))
    found = bursts.groupBy("ip").agg(F.sum("n").alias("requests"), busiest.alias("peak"))
    return found.select("ip", "requests", F.col("peak.burst").alias("peak_requests"), weblog.render_local(-F.col("peak.before")).alias("peak_start"))
