"""Property tests: generated inputs (made up by the tests) checked against brute force."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators.intervals import disjoint_segments
from tablewright.operators.running import running
from tablewright.operators.sessions import assign_sessions
from tablewright.plans import weblog

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

TIMES = ["19/07/2024:14:25:36 +0800", "29/02/2024:23:59:59 +0000", "30/02/2024:10:00:00 +0800",
         "19/Jul/2024:14:25:36 +0800", "9/07/2024:14:25:36 +0800"]
URLS = ["http://h/code/15", "http://h//video/7/x", "-", "http://h/", "http://h/article/9?x=1", "h/video/3"]
BYTES = ["40960", "-", "0", "12a"]


@st.composite
def log_lines(draw):
    n = draw(st.integers(0, 12))
    lines = []
    for _ in range(n):
        t, u, b = draw(st.sampled_from(TIMES)), draw(st.sampled_from(URLS)), draw(st.sampled_from(BYTES))
        line = f'10.0.0.{draw(st.integers(0, 3))} - - [{t}] "GET / HTTP/1.1" 200 {b} "{u}" "agent x" e'
        cut = draw(st.one_of(st.none(), st.integers(0, len(line))))
        lines.append(line if cut is None else line[:cut])
    return lines


@SETTINGS
@given(lines=log_lines())
def test_clean_and_rejected_partition_the_input(spark, lines):
    df = spark.createDataFrame([(x, "f/access-20240311.log") for x in lines], "line string, source_file string")
    parsed = weblog.parse_access_log(df)
    clean = parsed.where(F.col("reason").isNull()).count()
    rejected = parsed.where(F.col("reason").isNotNull()).count()
    assert clean + rejected == len(lines) == parsed.count()


@st.composite
def ranges(draw):
    n = draw(st.integers(1, 8))
    out = []
    for row_no in range(1, n + 1):
        a, b = sorted(draw(st.integers(0, 63)) for _ in range(2))
        out.append((row_no, a, b))
    return out


def painted(rows):
    """Brute force: every covered address gets its widest range (ties: larger row number)."""
    owner = {}
    for row_no, a, b in rows:
        for x in range(a, b + 1):
            best = owner.get(x)
            if best is None or (b - a, row_no) > best[0]:
                owner[x] = ((b - a, row_no), row_no)
    segments = []
    for x in sorted(owner):
        rid = owner[x][1]
        if segments and segments[-1][2] == rid and segments[-1][1] == x - 1:
            segments[-1][1] = x
        else:
            segments.append([x, x, rid])
    return [tuple(s) for s in segments]


@SETTINGS
@given(rows=ranges())
def test_segments_equal_painting(spark, rows):
    df = spark.createDataFrame(rows, "row_no long, start_num long, end_num long").withColumn(
        "width", F.col("end_num") - F.col("start_num"))
    got = sorted(tuple(r) for r in disjoint_segments(df, "start_num", "end_num", "row_no", ("width", "row_no"),
                                                     block_bits=4).collect())
    assert got == painted(rows)


@SETTINGS
@given(events=st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 20000)), max_size=25))
def test_sessions_equal_a_sequential_scan(spark, events):
    df = spark.createDataFrame(events, "ip string, t long")
    got = sorted((r.ip, r.t, r.session_start) for r in assign_sessions(df, "ip", "t", 600, 3600).collect())
    want = []
    by_ip = defaultdict(list)
    for ip, t in events:
        by_ip[ip].append(t)
    for ip, ts in by_ip.items():
        start = prev = None
        for t in sorted(ts):
            if prev is None or t - prev > 600:
                start = t
            want.append((ip, t, start))
            prev = t
    assert got == sorted(want)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.sampled_from(["2024-01", "2024-02", "2024-03"]),
                               st.integers(0, 50)), min_size=1, max_size=20))
def test_last_running_total_is_the_group_sum(spark, rows):
    df = spark.createDataFrame(rows, "user_id string, month string, visits long")
    monthly = df.groupBy("user_id", "month").agg(F.sum("visits").alias("visits"))
    out = running(monthly, "user_id", "month", "visits", {"total": "sum"})
    last = {r.user_id: r.total for r in out.orderBy("month").collect()}
    sums = defaultdict(int)
    for u, _, v in rows:
        sums[u] += v
    assert last == dict(sums)


@SETTINGS
@given(parts=st.integers(1, 7))
def test_totals_do_not_depend_on_partitioning(spark, parts):
    from support import data_root

    lines = weblog.read_access_log(spark, f"{data_root()}/sf0.001")
    one = weblog.course_totals(weblog.clean_rows(weblog.parse_access_log(lines.repartition(1))))
    many = weblog.course_totals(weblog.clean_rows(weblog.parse_access_log(lines.repartition(parts))))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


TEXT = st.text(alphabet=list("ab ,\"'|é中x-"), max_size=12)


@SETTINGS
@given(titles=st.lists(TEXT, min_size=1, max_size=10))
def test_movie_titles_round_trip_through_csv(spark, titles):
    import csv
    import io

    from tablewright.plans import movies

    lines = []
    for i, title in enumerate(titles):
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow([i, title, "Drama|War"])
        lines.append((buf.getvalue(),))
    got = {r.movie_id: (r.title, r.genres) for r in movies.parse_movies(spark.createDataFrame(lines, "line string")).collect()}
    assert got == {i: (t.strip(" "), "Drama|War") for i, t in enumerate(titles)}


@SETTINGS
@given(tags=st.lists(TEXT, min_size=1, max_size=10))
def test_tags_lose_commas_and_quotes(spark, tags):
    import csv
    import io

    from tablewright.plans import movies

    lines = []
    for i, tag in enumerate(tags):
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow([7, i, tag, 1000 + i])
        lines.append((buf.getvalue(),))
    got = {r.movie_id: r.tag for r in movies.parse_tags(spark.createDataFrame(lines, "line string")).collect()}
    assert got == {i: t.replace('"', "").replace(",", "").strip(" ") for i, t in enumerate(tags)}
