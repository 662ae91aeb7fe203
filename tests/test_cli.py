"""The command-line runner stores a job's result as Parquet."""

import tempfile

from support import data_root
from tablewright.__main__ import main, resolve
from tablewright.plans import logins


def test_runner_writes_the_job_result(spark):
    data_dir = f"{data_root()}/sf0.001"
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/streaks"
    main(["plans.logins.login_streaks", data_dir, out, "--local", "2"])
    written = spark.read.parquet(out)
    expected = logins.login_streaks(spark, data_dir)
    assert written.columns == expected.columns
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
    assert resolve("plans.weblog.course_daily_totals").__name__ == "course_daily_totals"
