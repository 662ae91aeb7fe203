"""Sessions that are closed while the log arrives. All log lines here are made up for the tests."""
from support import assert_same_rows, rows_of_spark
from tablewright.streaming import runner, session_stream


def line(time, ip="192.0.2.1", course="video/7"):
    return f'{ip} - - [{time} +0800] "GET /x HTTP/1.1" 200 10 "http://site.example/{course}" "agent"'


FILES = [("web1/access-20240305.log", [line("05/03/2024:10:00:00"), line("05/03/2024:10:30:00"), line("05/03/2024:23:50:00", "192.0.2.2"), "junk"]),
         ("web1/access-20240306.log", [line("06/03/2024:00:10:00", "192.0.2.2", "code/1"), line("05/03/2024:11:00:00"), line("06/03/2024:12:00:00")]),
         ("web1/access-20240307.log", [line("05/03/2024:11:59:59"), line("05/03/2024:12:00:00"), line("07/03/2024:12:00:00"), line("07/03/2024:12:00:00")]),
         ("web1/other.log", [line("06/03/2024:11:59:59"), line("07/03/2024:12:10:00")])]
SESSIONS = [("192.0.2.1", "2024-03-05 10:00:00", "2024-03-05 11:00:00", 3, 30, 1), ("192.0.2.2", "2024-03-05 23:50:00", "2024-03-06 00:10:00", 2, 20, 2),
            ("192.0.2.1", "2024-03-05 12:00:00", "2024-03-05 12:00:00", 1, 10, 1), ("192.0.2.1", "2024-03-06 12:00:00", "2024-03-06 12:00:00", 1, 10, 1),
            ("192.0.2.1", "2024-03-07 12:00:00", "2024-03-07 12:10:00", 3, 30, 1)]


def test_sessions_close_and_late_lines_are_kept(spark, tmp_path):
    """Lines of exactly a day before the newest are in time; one file day can come in several batches, with restarts between them."""
    landing, table = f"{tmp_path}/landing", f"{tmp_path}/table"
    closed = []
    for name, lines in FILES:
        for part in (lines[:1], lines[1:]):
            spark.createDataFrame([(text, name) for text in part], "line string, source_file string").coalesce(1).write.mode("append").parquet(landing)
            runner.run_to_end(session_stream.start_live_sessions(spark, landing, table, f"{tmp_path}/c"))
        closed.append(session_stream.read_sessions(spark, table).count())
        days = max(runner.epochs(spark, f"{table}/days"))
        left = spark.read.parquet(f"{table}/open").where(f"epoch_id = {days}").count()
    assert closed == [0, 0, 1, 3] and left == 3  # the rows of two open sessions, one of them with two requests in a second
    assert_same_rows(rows_of_spark(session_stream.read_sessions(spark, table, ended=True)), SESSIONS, "sessions")
    late = session_stream.read_late_lines(spark, table).collect()
    assert sorted((r.day, r.time, r.source_file) for r in late) == [("2024-03-05", "11:59:59", "web1/access-20240307.log"), ("2024-03-06", "11:59:59", "web1/other.log")]


def test_a_visitor_who_never_pauses_leaves_little_behind(spark, tmp_path, monkeypatch):
    """Requests every half hour over four file days, at two courses in turn, are one session; one line comes in two batches."""
    landing, table = f"{tmp_path}/landing", f"{tmp_path}/table"
    kept, at_once = [], []

    def assign(rows, *args, real=session_stream.assign_sessions):
        at_once.append(max((r["count"] for r in rows.groupBy("ip", "epoch").count().collect()), default=0))
        return real(rows, *args)

    monkeypatch.setattr(session_stream, "assign_sessions", assign)
    for day in range(5, 9):
        lines = [line(f"{day:02}/03/2024:{n // 2:02}:{n % 2 * 30:02}:00", course=f"video/{n % 2}") for n in range(48)]
        for part in (lines, lines[-1:]):
            rows = [(text, f"web1/access-202403{day:02}.log") for text in part]
            spark.createDataFrame(rows, "line string, source_file string").coalesce(1).write.mode("append").parquet(landing)
            runner.run_to_end(session_stream.start_live_sessions(spark, landing, table, f"{tmp_path}/c"))
        last = max(runner.epochs(spark, f"{table}/days"))
        kept.append(spark.read.parquet(f"{table}/open").where(f"epoch_id = {last}").selectExpr("count(distinct epoch)").first()[0])
    assert kept == [48, 96, 98, 98]  # the seconds of the last two days, and one for all before
    assert session_stream.read_sessions(spark, table).count() == 0
    session = ("192.0.2.1", "2024-03-05 00:00:00", "2024-03-08 23:30:00", 4 * 49, 4 * 490, 2)
    assert_same_rows(rows_of_spark(session_stream.read_sessions(spark, table, ended=True)), [session], "sessions")
    assert max(at_once) == 1  # no row for each course where windows sort the seconds
