"""Published versions stay whole and readable whatever happens to later ones."""
import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_root, rows_of_spark
from tablewright.plans import log_versions, weblog
from tablewright.sinks import versions


def numbers(spark, table, version=None):
    return sorted(r.n for r in versions.read_version(spark, table, "n int", version).collect())


def test_versions_appear_whole_and_once(spark, tmp_path):
    table, rows = f"{tmp_path}/table", lambda *n: spark.createDataFrame([(x,) for x in n], "n int")
    assert versions.versions(spark, table) == []
    assert versions.publish(rows(1, 2), table, 1)
    fails = F.udf(lambda n: 1 // (n - 4), "int")
    with pytest.raises(Exception):  # stops while its rows are written
        versions.publish(rows(3, 4).select(fails("n").alias("n")), table, 2, adds_to=1)
    assert versions.versions(spark, table) == [1] and numbers(spark, table) == [1, 2]
    assert versions.publish(rows(3), table, 2, adds_to=1) and not versions.publish(rows(3), table, 2, adds_to=1)
    assert versions.publish(rows(9), table, 10)
    assert [numbers(spark, table, v) for v in (1, 2, 10)] == [[1, 2], [1, 2, 3], [9]] and numbers(spark, table) == [9]


def test_log_is_published_once_and_compacted(spark, tmp_path):
    table, data = f"{tmp_path}/log", f"{data_root()}/odd"
    first = rows_of_spark(log_versions.log_version_publish_job(spark, data, table))
    assert_same_rows(rows_of_spark(log_versions.log_version_publish_job(spark, data, table)), first, "a rerun")
    assert log_versions.compact(spark, table) == 6 and len(versions.folders_of(spark, table, 5)) == 5 and len(versions.folders_of(spark, table, 6)) == 1
    for version in (5, 6):
        assert_same_rows(rows_of_spark(versions.read_version(spark, table, weblog.CLEAN_SCHEMA, version).select(*weblog.CLEAN_COLUMNS)), rows_of_spark(weblog.clean_log(spark, data)), "whole log")
