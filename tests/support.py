"""Reading test data and comparing rows, for tests of every folder."""
import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb

TABLES = ["access_log", "ip_ranges", "regions", "movie_lines", "link_lines", "rating_lines", "tag_lines",
          "login_attempts", "order_steps", "user_visits", "exam_scores", "channel_views"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return int(r) if r.is_integer() else r
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    if isinstance(v, datetime):
        return v.date().isoformat() if v.time() == datetime.min.time() else v.isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    if v is getattr(__import__("pandas"), "NA", object()) or v is getattr(__import__("pandas"), "NaT", object()):
        return None
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, label=""):
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{label}: {len(spark_rows)} vs {len(duck_rows)} rows; "
                             f"only in Spark {only_a}; only in SQL {only_b}")
