"""Jobs on the stored access log. All log lines here are made up for the tests."""

import shutil

import pytest
from pyspark.sql import functions as F

from tablewright.plans import stored_log, weblog
from tablewright.sources.text import scan_named_lines


def line(time, course="video/7", ip="192.0.2.1", sent="120"):
    return f'{ip} - - [{time} +0800] "GET /x HTTP/1.1" 200 {sent} "http://site.example/{course}" "agent"'


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "stored")


def store(spark, lines, out):
    rows = spark.createDataFrame([(text, "web1/a.log") for text in lines], "line string, source_file string")
    weblog.write_clean_and_rejects(weblog.parse_access_log(rows), out)


def test_recovered_lines_move_once(spark, out):
    store(spark, [line("05/03/2024:10:00:00"), line("05/Mar/2024:11:00:00"), line("05/mAR/2024:11:00:00"), line("32/Mar/2024:11:00:00"),
                  line("5/Mar/2024:11:00:00"), line("06/Mai/2024:11:00:00"), line("06/Mar/2024:11:00:00", sent="-"), ""], out)
    for _ in range(2):
        assert [r.time for r in stored_log.recover_named_months(spark, out).collect()] == ["11:00:00"] * 2
        assert sorted(r.time for r in weblog.read_cleaned(spark, out).collect()) == ["10:00:00", "11:00:00", "11:00:00"]
        left = weblog.read_rejected(spark, out).collect()
        assert sorted(r.reason for r in left) == ["bad_time"] * 4 + ["short_line"]
        assert {r.source_file for r in left} == {"web1/a.log"} and line("32/Mar/2024:11:00:00") in {r.line for r in left}


def lines_kept(spark, out):
    """Clean rows and rejected lines together."""
    return weblog.read_cleaned(spark, out).count() + weblog.read_rejected(spark, out).count()


def test_a_failed_write_loses_no_line(spark, out, monkeypatch):
    store(spark, [line("05/Mar/2024:11:00:00"), line("32/Mar/2024:11:00:00"), line("06/03/2024:10:00:00")], out)
    fails = F.udf(lambda x: 1 // 0, "string")
    with monkeypatch.context() as patch:  # the write begins and then fails in a task
        patch.setattr(stored_log, "materialize", lambda df, real=stored_log.materialize: real(df) if "old_line" in df.columns else df.withColumn("url", fails("url")))
        with pytest.raises(Exception):
            stored_log.recover_named_months(spark, out)
    assert lines_kept(spark, out) == 3 and weblog.read_rejected(spark, out).count() == 2
    assert stored_log.recover_named_months(spark, out).count() == 1 and lines_kept(spark, out) == 3


def test_recovery_repeats_after_a_stop_between_its_partitions(spark, tmp_path, out):
    named = line("05/Mar/2024:11:00:00")
    store(spark, [named, named], out)
    old = tmp_path / "old"
    shutil.copytree(f"{out}/outcome=rejects", old)
    stored_log.recover_named_months(spark, out)
    # The state that a run leaves behind when it stops before the rejects are exchanged.
    for path in (tmp_path / "stored" / "outcome=rejects").rglob("*.parquet"):
        path.write_bytes(b"")
        path.rename(path.with_name("_gone"))
    shutil.copytree(old, f"{out}/outcome=rejects", dirs_exist_ok=True)
    stored_log.recover_named_months(spark, out)
    assert weblog.read_cleaned(spark, out).count() == 2 and weblog.read_rejected(spark, out).count() == 0


def test_later_rejects_of_a_recovered_day_are_added(spark, out):
    store(spark, [line("05/Mar/2024:11:00:00", "video/1"), line("06/Mar/2024:11:00:00", "video/2")], out)
    stored_log.recover_named_months(spark, out)
    (spark.createDataFrame([(line("05/Mar/2024:12:00:00", "video/3"), "web1/b.log", "bad_time", None)], "line string, source_file string, reason string, day string")
     .write.mode("append").partitionBy("day").parquet(f"{out}/outcome=rejects"))
    for _ in range(2):
        assert sorted(r.course_id for r in stored_log.recover_named_months(spark, out).collect()) == [1, 2, 3]
        assert lines_kept(spark, out) == 3 and weblog.read_rejected(spark, out).count() == 0


def test_nothing_to_recover(spark, out):
    store(spark, [line("05/03/2024:10:00:00")], out)
    assert stored_log.recover_named_months(spark, out).count() == 0
    assert weblog.read_cleaned(spark, out).count() == 1


def test_files_are_read_by_line_and_named_by_path(spark, tmp_path, out):
    for name, text in {"web1/a.log": line("05/03/2024:10:00:00") + "\r\n\r\nx\r" + line("06/03/2024:10:00:00") + "\n", "web 2/b+c%20.log": "\n"}.items():
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(text.encode())
    counts = stored_log.load_log_files(spark, str(tmp_path / "logs"), out).collect()
    assert sorted(map(tuple, counts)) == [("web 2/b+c%20.log", 1, 0, 1), ("web1/a.log", 4, 2, 2)]
    assert weblog.read_cleaned(spark, out).count() == 2


def test_growth_replaces_only_its_week(spark, tmp_path, out):
    store(spark, [line("04/03/2024:10:00:00", "video/1"), line("11/03/2024:10:00:00", "video/2"), line("17/03/2024:23:59:59", "video/2"),
                  line("18/03/2024:00:00:00", "video/1")], out)
    clean, table = weblog.read_cleaned(spark, out), str(tmp_path / "growth")
    for week in ("2024-03-11", "2024-03-18", "2024-03-11"):
        stored = stored_log.store_course_growth(spark, clean, week, table)
    assert sorted(map(tuple, stored.collect())) == [(1, "video", 2, 2, 0, 2), (2, "video", 1, 0, 1, -1)]
    assert {str(r.week) for r in spark.read.parquet(table).select("week").distinct().collect()} == {"2024-03-11", "2024-03-18"}
    plan = stored_log.course_growth(clean, "2024-03-11")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "day#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_lines_are_named_after_their_file(spark, tmp_path):
    names = {"web1/a.log": "web1/a.log", "web 2/50%+b.log": "web 2/50%+b.log", "deep/down/web3/c.log/part-0.txt": "web3/c.log", "w.log/part-1.log": "logs/w.log",
             "web4/d.txt": None, "web5/e.log/other": None}
    for path in names:
        (tmp_path / "logs" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "logs" / path).write_text(f"{path}\n\n")
    lines = scan_named_lines(spark, f"{tmp_path}/logs")
    assert {r.line: r.source_file for r in lines.where("line != ''").collect()} == {k: v or f"file:{tmp_path}/logs/{k}" for k, v in names.items()}
    assert lines.count() == 2 * len(names)
    far = scan_named_lines(spark, f"{tmp_path}/logs", r"(deep/.*)/part-").where("line like 'deep%'")
    assert far.first().source_file == "deep/down/web3/c.log"


def test_a_path_is_searched_once_for_a_line(spark, tmp_path):
    (tmp_path / "a.log").write_text("x\n")
    plan = weblog.parse_access_log(scan_named_lines(spark, str(tmp_path)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract(") == plan.count("UrlCodec.decode(") == 1
