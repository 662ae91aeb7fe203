"""Small hand-built inputs with odd rows, checking the rules one at a time.

Every input in this module (log lines, movie, tag and rating lines, addresses, region names)
is made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tablewright.operators.ranking import rank_variants, top_k_with_gap
from tablewright.operators.running import known_before
from tablewright.operators.runs import day_runs_summary, label_day_runs
from tablewright.operators.sessions import assign_sessions
from tablewright.plans import movies, scores, weblog

# A made-up access-log line for these tests; the fields are filled in per case.
LINE = ('192.0.2.7 - - [{t}] "POST /api/ping HTTP/1.1" 200 {b} "{u}" "Mozilla/5.0 (X11; Linux)" uid=1')


def parse(spark, rows):
    df = spark.createDataFrame([(line, "edge01/access-20240311.log") for line in rows], "line string, source_file string")
    return {r["line"]: r for r in weblog.parse_access_log(df).collect()}


def test_log_line_rules(spark):
    ok = LINE.format(t="19/07/2024:14:25:36 +0800", b=40960, u="http://www.coursehub.example/article/7734")
    utc = LINE.format(t="03/02/2020:00:05:00 +0000", b=1, u="http://www.coursehub.example/video/9/notes")
    rows = {
        "ok": ok, "utc": utc,
        "short": "192.0.2.7 - - [19/07/2024:14:25:36",
        "empty": "",
        "month_name": LINE.format(t="05/Mar/2024:17:30:51 +0800", b=1, u="http://a/code/1"),
        "day32": LINE.format(t="32/03/2024:17:30:51 +0800", b=1, u="http://a/code/1"),
        "feb30": LINE.format(t="30/02/2024:17:30:51 +0800", b=1, u="http://a/code/1"),
        "unpadded": LINE.format(t="5/03/2024:17:30:51 +0800", b=1, u="http://a/code/1"),
        "dash_bytes": LINE.format(t="19/07/2024:14:25:36 +0800", b="-", u="http://a/code/1"),
        "dash_url": LINE.format(t="19/07/2024:14:25:36 +0800", b=5, u="-"),
        "query": LINE.format(t="19/07/2024:14:25:36 +0800", b=5, u="http://a/video/9?x=1"),
        "bare_host": LINE.format(t="19/07/2024:14:25:36 +0800", b=5, u="http://a/"),
        "double_slash": LINE.format(t="19/07/2024:14:25:36 +0800", b=5, u="http://a//Video/77"),
    }
    parsed = parse(spark, list(rows.values()))
    r = parsed[rows["ok"]]
    assert (r.reason, r.course_type, r.course_id, r.traffic, r.city, r.time, r.day) == (
        None, "article", 7734, 40960, "北京", "14:25:36", "2024-07-19")
    r = parsed[rows["utc"]]
    assert (r.reason, r.course_type, r.course_id, r.day, r.time) == (None, "video", 9, "2020-02-03", "08:05:00")
    expect = {"short": "short_line", "empty": "short_line", "month_name": "bad_time", "day32": "bad_time",
              "feb30": "bad_time", "unpadded": "bad_time", "dash_bytes": "bad_bytes", "dash_url": "bad_url",
              "query": "bad_url", "bare_host": "bad_url"}
    for name, reason in expect.items():
        assert parsed[rows[name]].reason == reason, name
    r = parsed[rows["double_slash"]]
    assert (r.reason, r.course_type, r.course_id) == (None, "Video", 77)


def test_other_offset_renders_at_chosen_zone(spark):
    df = spark.createDataFrame([(LINE.format(t="03/02/2020:00:05:00 +0800", b=1, u="http://a/code/1"), "f")],
                               "line string, source_file string")
    r = weblog.parse_access_log(df, offset="+00:00").first()
    assert (r.day, r.time) == ("2020-02-02", "16:05:00")


def test_log_that_names_the_month(spark):
    df = spark.createDataFrame([(LINE.format(t=t, b=1, u="http://a/code/1"),) for t in ("05/Mar/2024:17:30:51 +0800", "05/03/2024:17:30:51 +0800")], "line string")
    rows = weblog.parse_access_log(df, time_format="dd/MMM/yyyy:HH:mm:ss Z").collect()
    assert [(r.day, r.time, r.reason) for r in rows] == [("2024-03-05", "17:30:51", None), (None, None, "bad_time")]


def test_strict_parse_fails_at_a_bad_line(spark):
    good, bad = (LINE.format(t="19/07/2024:14:25:36 +0800", b=b, u="http://a/code/1") for b in (7, "x"))
    parse_strictly = lambda *lines: weblog.clean_rows(weblog.parse_access_log(spark.createDataFrame([(x,) for x in lines], "line string"), strict=True))
    assert [r.traffic for r in parse_strictly(good).collect()] == [7]
    with pytest.raises(Exception, match="bad_bytes: 192.0.2.7"):
        parse_strictly(good, bad).collect()


def test_cohorts_by_different_scores(spark, tmp_path):
    rows = [("a", "0", 81, 10), ("b", "0", 80, 99), ("c", "1", 10, 71), ("d", "1", 99, 70), ("c", "1", 10, 71)]
    spark.createDataFrame(rows, "student_id string, sex string, chinese_score int, math_score int").write.parquet(f"{tmp_path}/exam_scores.parquet")
    pick = lambda **options: sorted(r.student_id for r in scores.cohort_union(spark, str(tmp_path), **options).collect())
    assert pick() == ["a", "d"] and pick(score_b="math_score") == ["a", "c"]


def test_movie_lines(spark):
    links = spark.createDataFrame([("1,0012345,77",), ("2,0054321,",), ("movieId,imdbId,tmdbId",), ("3,1,2,4",)], "line string")
    assert [tuple(r) for r in movies.parse_links(links).collect()] == [(1, 12345, 77)]
    lines = spark.createDataFrame([('5,"Long Road, The (1999)",Drama',), (' 7 , "He said ""hi""" , Comedy|War ',),
                                   ("movieId,title,genres",), ("",), ("8,Solo",), ('9,"Unclosed, title,Drama',),
                                   ('10, "A ""B"", C" ,Drama|War',)], "line string")
    got = sorted(tuple(r) for r in movies.parse_movies(lines).collect())
    assert got == [(5, "Long Road, The (1999)", "Drama"), (7, 'He said "hi"', "Comedy|War"),
                   (10, 'A "B", C', "Drama|War")]
    tags = spark.createDataFrame([('3,9,"slow, dark",100',), ("3,9,,100",), ("3,9,x,",), ("userId,movieId,tag,timestamp",)],
                                 "line string")
    assert sorted(tuple(r) for r in movies.parse_tags(tags).collect()) == [(3, 9, "", 100), (3, 9, "slow dark", 100)]
    ratings = spark.createDataFrame([("1,2,4.5,100",), ("1,2,NA,100",), ("1,2,,100",), ("1,2,6.0,100",), ("1,2,-1,5",),
                                     ("1,2,3",), (" 1 , 2 , 0 , 7 ",), ("1,2,NaN,1",)], "line string")
    assert sorted(tuple(r) for r in movies.parse_ratings(ratings).collect()) == [
        (1, 2, -1.0, 5), (1, 2, 0.0, 7), (1, 2, 4.5, 100), (1, 2, 6.0, 100)]


def n(a):
    p = [int(x) for x in a.split(".")]
    return (p[0] << 24) + (p[1] << 16) + (p[2] << 8) + p[3]


def days(spark, rows):
    return spark.createDataFrame([(u, dt.date.fromisoformat(d)) for u, d in rows], "user_id long, day date")


def test_streaks_dedupe_and_boundaries(spark):
    seven = [(1, f"2024-03-{d:02d}") for d in range(1, 8)]
    dup = [(2, "2024-03-01"), (2, "2024-03-02"), (2, "2024-03-02"), (2, "2024-03-03")]
    runs = day_runs_summary(label_day_runs(days(spark, seven + dup), "user_id", "day"), "user_id", "day")
    got = {r.user_id: r.days for r in runs.collect()}
    assert got == {1: 7, 2: 3}
    assert runs.where(F.col("days") >= 8).count() == 0


def test_top_k_ties_and_ranks(spark):
    df = spark.createDataFrame([("c", "a", 90), ("c", "b", 80), ("c", "d", 70), ("c", "e", 70)],
                               "class_id string, student_id string, score long")
    top = top_k_with_gap(df, "class_id", "score", "student_id", 3).orderBy("row_no").collect()
    assert [(r.student_id, r.row_no, r.score_rank, r.gap) for r in top] == [("a", 1, 1, 90), ("b", 2, 2, -10),
                                                                             ("d", 3, 3, -10)]
    tied = lambda k, ties: [(r.student_id, r.row_no, r.score_rank) for r in top_k_with_gap(df, "class_id", "score", "student_id", k, ties).orderBy("row_no").collect()]
    assert tied(3, "rank") == tied(3, "dense_rank") == [("a", 1, 1), ("b", 2, 2), ("d", 3, 3), ("e", 4, 3)]
    assert tied(2, "rank") == [("a", 1, 1), ("b", 2, 2)]
    ranks = rank_variants(df, "class_id", "score", "student_id").orderBy("row_no").collect()
    assert [(r.row_no, r.score_rank, r.dense_rank) for r in ranks] == [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 3, 3)]


def test_sessions_cross_buckets_and_gap_edges(spark):
    # times in seconds; a 30-minute gap continues, 30 minutes and a second splits
    rows = [("a", 0), ("a", 1800), ("a", 3600), ("a", 5401), ("a", 5401), ("b", 100), ("b", 86399), ("b", 86400 + 1000)]
    df = spark.createDataFrame(rows, "ip string, t long")
    for bucket in (1800, 3600, 86400):
        got = sorted((r.ip, r.t, r.session_start) for r in assign_sessions(df, "ip", "t", 1800, bucket).collect())
        assert got == [("a", 0, 0), ("a", 1800, 0), ("a", 3600, 0), ("a", 5401, 5401), ("a", 5401, 5401),
                       ("b", 100, 100), ("b", 86399, 86399), ("b", 87400, 86399)], bucket


def test_mixed_encoding_folder(spark, tmp_path):
    from tablewright.sources.encoding import scan_mixed_encoding

    # made-up lines for the test, the same text in four encodings
    text = "第一行 hello\r\nsecond, line\n最后\n"
    (tmp_path / "a.txt").write_bytes(b"\xef\xbb\xbf" + text.encode("utf-8"))
    (tmp_path / "b.txt").write_bytes(b"\xff\xfe" + text.encode("utf-16-le"))
    (tmp_path / "c.txt").write_bytes(b"\xfe\xff" + text.encode("utf-16-be"))
    (tmp_path / "d.txt").write_bytes(text.encode("gbk"))
    rows = scan_mixed_encoding(spark, str(tmp_path)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.path.rsplit("/", 1)[-1], []).append((r.line_no, r.value))
    expected = [(1, "第一行 hello"), (2, "second, line"), (3, "最后")]
    assert {k: sorted(v) for k, v in by_file.items()} == {k: expected for k in ("a.txt", "b.txt", "c.txt", "d.txt")}


def test_tag_normal_form(spark):
    df = spark.createDataFrame([("  Dark   ROAD ",), ("STRASSE",), ("Straße",), ("ΣΟΦΟΣ",), ("σοφος",)], "tag string")
    got = [r[0] for r in df.select(movies.normal_tag(F.col("tag"))).collect()]
    assert got == ["dark road", "strasse", "strasse", "σοφοσ", "σοφοσ"]


def test_delimited_scan_drops_every_header_copy(spark, tmp_path):
    from tablewright.sources.text import scan_delimited

    # made-up rows for the test: a space-separated header above tab-separated rows, and the
    # header repeated in the middle of the file
    text = "viewer station length\n71\t8\t300\n72\t9\t45\nviewer station length\n75\t8\t\n"
    (tmp_path / "views.txt").write_text(text, encoding="utf-8")
    rows = scan_delimited(spark, str(tmp_path), "user_id long, channel long, minutes long", sep="\t").collect()
    assert sorted(tuple(r) for r in rows) == [(71, 8, 300), (72, 9, 45), (75, 8, None)]


def test_long_quoted_title_and_large_link_id(spark, tmp_path):
    title = "x" * 100_000
    write = lambda name, lines: spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(f"{tmp_path}/{name}.parquet")
    write("movie_lines", [f'1,"{title}, a ""b""",Drama'])
    write("link_lines", ["99999999999,0000001,5"])
    assert [r.title for r in movies.clean_movies(spark, str(tmp_path)).collect()] == [f'{title}, a "b"']
    assert movies.movies_without_links(spark, str(tmp_path)).count() == 1


def test_day_without_traffic_has_no_traffic_share(spark, tmp_path):
    line = LINE.format(t="19/07/2024:14:25:36 +0800", b=0, u="http://www.coursehub.example/article/7734")
    spark.createDataFrame([(line, "f")], "line string, source_file string").write.parquet(f"{tmp_path}/access_log.parquet")
    assert [(r.visit_share, r.traffic_share) for r in weblog.course_type_daily_share(spark, str(tmp_path)).collect()] == [(1.0, None)]


def test_known_before_with_missing_keys_times_and_values(spark):
    """A missing time counts as before all others and gives no row; a missing value counts but is not in the sum."""
    day = 86400
    rows = [("a", 10, 1.0), ("a", 10, 1.0), ("a", 20, None), ("a", day, 4.0), ("a", 3 * day + 5, 2.0), ("b", None, 3.0), ("b", 7, 5.0), (None, 7, 9.0), ("c", 1, None), ("c", 2, 1.0)]
    found = known_before(spark.createDataFrame(rows, "k string, t long, v double"), "k", "t", "v").collect()
    assert sorted(map(tuple, found)) == [("a", 10, 0, None), ("a", 20, 2, 1.0), ("a", day, 3, 2 / 3), ("a", 3 * day + 5, 4, 1.5), ("b", 7, 1, 3.0), ("c", 1, 0, None), ("c", 2, 1, 0.0)]
