"""Similar movies, the recommendations from them and their backtest. Ratings in the small cases are made up for the tests."""
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from tablewright.operators import pairs
from tablewright.plans import movies, similar, similar_sql
from tablewright.streaming import recommendation_stream, runner

RATINGS = "user_id int, movie_id int, rating double, timestamp long"


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query, sql", [(similar.similar_movies, similar_sql.SIMILAR_MOVIES_SQL), (similar.recommendation_backtest_job, similar_sql.RECOMMENDATION_BACKTEST_SQL),
                                        (recommendation_stream.live_movie_recommendations, similar_sql.SIMILAR_RECOMMENDATIONS_SQL)])
def test_matches_reference_sql(spark, query, sql, folder):
    data = f"{data_root()}/{folder}"
    assert_same_rows(rows_of_spark(query(spark, data)), rows_of_duck(duck(data), sql), query.__name__)


def test_common_groups_in_small_blocks(monkeypatch):
    """One group has every item; blocks and steps are small enough to be cut everywhere."""
    monkeypatch.setattr(pairs, "MEETINGS", 7)
    r = random.Random(1)
    groups = [set(range(0, 90, 3))] + [set(r.sample(range(0, 90, 3), r.randrange(6))) for _ in range(60)]
    entries = [(g, i) for g, items in enumerate(groups) for i in items]
    r.shuffle(entries)
    want = Counter((a, b) for items in groups for a in items for b in items if a < b)
    got = [x for block in pairs.count_pairs(*np.array(entries).T, block=8) for x in zip(*map(np.ndarray.tolist, block))]
    assert len(got) == len(want) and {(a, b): n for a, b, n in got} == want


def test_counting_takes_steps_and_room_by_meetings():
    """Many items that seldom meet take few steps, and a full piece of entries little memory."""
    item = np.random.default_rng(3).permutation(200_000)
    steps = list(pairs.count_pairs(np.arange(200_000) // 2, item))
    assert len(steps) < 10 and sum(len(a) for a, *_ in steps) == 100_000
    group, item = np.divmod(np.arange(1_000_000), 25)
    tracemalloc.start()
    met = sum(int(common.sum()) for *_, common in pairs.count_pairs(group, item * 160 + group % 160))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert met == 40_000 * 300 and peak < 160 << 20


def test_pieces_of_a_task_end_between_groups(spark, monkeypatch):
    monkeypatch.setattr(pairs, "ENTRIES", 5)
    monkeypatch.setattr(pairs, "BLOCK", 4)
    rows = [(g, i) for g in range(30) for i in range(g % 7)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    got = {(r.a, r.b): r.common for r in pairs.common_groups(spark.createDataFrame(rows, "g int, i int"), "g", "i").collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == Counter((a, b) for g in range(30) for b in range(g % 7) for a in range(b))


def test_hidden_ratings_change_no_recommendation(spark):
    """Other hidden ratings of the same users change hits only."""
    r = random.Random(4)
    titles = spark.createDataFrame([(m, f"T{m}", "Drama|War" if m % 2 else "Comedy") for m in range(30)], "movie_id int, title string, genres string")
    known = [(u, r.randrange(30), r.choice([3.0, 4.0, 5.0]), t) for u in range(40) for t in range(12)]
    given = []
    for hidden in ([(u, 1, 5.0, 100) for u in range(40)], [(u, u % 30, 0.5, 100 + u) for u in range(40) for _ in range(3)]):
        rows = similar.backtest(spark.createDataFrame(known + hidden, RATINGS), titles, 100).collect()
        given.append({x.recommender: (x.users, x.recommended) for x in rows})
        assert len(rows) == 3 and all(x.hits <= x.recommended for x in rows)
    assert given[0] == given[1] and given[0]["popular"] == (40, 200)
    nothing = similar.backtest(spark.createDataFrame([], RATINGS), titles, 100).collect()
    assert [(x.users, x.recommended, x.hit_rate) for x in nothing] == [(0, 0, None)] * 3


def test_live_recommendations_from_a_table_of_several_files(spark, tmp_path):
    """A table can be one file or a folder of files."""
    for name in ("rating_lines", "movie_lines"):
        spark.read.parquet(f"{data_root()}/odd/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(rows_of_spark(recommendation_stream.live_movie_recommendations(spark, str(tmp_path))),
                     rows_of_duck(duck(f"{data_root()}/odd"), similar_sql.SIMILAR_RECOMMENDATIONS_SQL), "several files")


def test_live_recommendations_in_any_order_and_after_restarts(spark, tmp_path):
    data, landing, table = f"{data_root()}/odd", runner.TextFiles(f"{tmp_path}/landing"), f"{tmp_path}/table"
    lines = spark.read.parquet(f"{data}/rating_lines.parquet").select("line", F.pmod(F.xxhash64("line"), F.lit(3)).alias("part"))
    catalogue = movies.clean_movies(spark, data).select("movie_id").distinct()
    start = lambda: runner.run_to_end(recommendation_stream.start_live_recommendations(spark, landing, table, f"{tmp_path}/c", catalogue))
    for part in (2, 0, 1):
        lines.where(F.col("part") == part).select("line").write.text(f"{landing.folder}/{part}")
        start()
        rows = recommendation_stream.read_recommendations(spark, table)
        seen = recommendation_stream.stored_ratings(spark, table)
        assert rows.count() > 0 and rows.join(seen, ["user_id", "movie_id"]).count() == 0  # current after each batch
    for _ in range(2):
        recommendation_stream.refresh(spark, table, catalogue)
    assert_same_rows(rows_of_spark(recommendation_stream.read_recommendations(spark, table)), rows_of_duck(duck(data), similar_sql.SIMILAR_RECOMMENDATIONS_SQL), "live")
