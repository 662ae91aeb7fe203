"""The taste model on made-up ratings with two kinds of users and movies."""
import random

import numpy as np

from tablewright.plans import taste


def test_users_get_movies_of_their_own_taste(spark, tmp_path):
    r = random.Random(2)
    pairs = {(u, r.randrange(80)) for u in range(300) for _ in range(r.choice([2, 10, 25]))}
    # Which user likes what follows from a shuffled list, not from the ids.
    kind = [i % 2 for i in range(300)]
    r.shuffle(kind)
    ratings = spark.createDataFrame([(u, m, 4.5 if kind[u] == kind[m] else 1.5) for u, m in pairs], "user_id int, movie_id int, rating double")
    got = taste.personal_recommendations(ratings, f"{tmp_path}/model").collect()
    assert not {(x.user_id, x.movie_id) for x in got} & pairs and len({(x.user_id, x.movie_id) for x in got}) == len(got) == 10 * len({u for u, _ in pairs})
    assert np.mean([kind[x.user_id] == kind[x.movie_id] for x in got]) > 0.97
    report = spark.read.parquet(f"{tmp_path}/model/report").first()
    assert report.held_back > 100 and report.rmse < 0.5 * report.rmse_of_mean
    again = taste.recommend_by_taste(spark, f"{tmp_path}/model", ratings, 3).collect()
    assert {(x.user_id, x.position, x.movie_id) for x in again} == {(x.user_id, x.position, x.movie_id) for x in got if x.position <= 3}


def test_best_movies_equal_a_full_ranking(monkeypatch):
    monkeypatch.setattr(taste, "BLOCK", 8)
    r = np.random.default_rng(1)
    movies = r.normal(size=(100, 4)) * r.exponential(size=(100, 1))
    movies = movies[np.argsort(-np.linalg.norm(movies, axis=1))]
    for _ in range(100):
        user, seen = r.normal(size=4), r.choice(100, r.integers(0, 99), replace=False)
        left = np.setdiff1d(np.arange(100), seen)
        best, scores = taste.best_unrated(user, movies, np.linalg.norm(movies, axis=1), seen, 5)
        assert sorted(best) == sorted(left[np.argsort(-(movies[left] @ user))[:5]]) and np.allclose(movies[best] @ user, scores)


def test_no_ratings(spark, tmp_path):
    assert taste.personal_recommendations(spark.createDataFrame([], "user_id int, movie_id int, rating double"), f"{tmp_path}/model").count() == 0
