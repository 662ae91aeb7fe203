"""Reference SQL of the similar movies and what is recommended by them."""

from tablewright.plans.movies_sql import CLEAN_MOVIES_SQL, CLEAN_RATINGS_SQL, GENRE_RECOMMENDATIONS_SQL, LATEST_RATINGS_SQL

SIMILAR_MOVIES_SQL = f"""
WITH latest AS ({LATEST_RATINGS_SQL}), liked AS (
  SELECT user_id, movie_id FROM latest WHERE rating >= 4 AND movie_id IN (SELECT movie_id FROM ({CLEAN_MOVIES_SQL}))
), likers AS (SELECT movie_id, count(*) AS n FROM liked GROUP BY movie_id), pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common
  FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2 HAVING count(*) >= 2
), scored AS (
  SELECT p.*, common / (x.n + y.n - common) AS similarity
  FROM pairs p JOIN likers x ON x.movie_id = p.movie_id JOIN likers y ON y.movie_id = p.similar_id
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, common DESC, similar_id) AS position FROM scored
)
SELECT movie_id, position, similar_id, common, similarity FROM placed WHERE position <= 10
"""

SIMILAR_RECOMMENDATIONS_SQL = f"""
WITH latest AS ({LATEST_RATINGS_SQL}), near AS ({SIMILAR_MOVIES_SQL}), candidates AS (
  SELECT l.user_id, l.timestamp, l.rating, l.movie_id AS because_of, n.similar_id, n.position
  FROM latest l JOIN near n ON n.movie_id = l.movie_id
  WHERE l.rating >= 4 AND NOT EXISTS (SELECT 1 FROM latest s WHERE s.user_id = l.user_id AND s.movie_id = n.similar_id)
), seeds AS (
  SELECT user_id, because_of FROM candidates
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, rating DESC, because_of) = 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY position) AS position, similar_id AS movie_id, because_of
FROM candidates JOIN seeds USING (user_id, because_of)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY position) <= 5
"""

# The recommenders see the known rating lines only, under the name of the whole table.
_KNOWN = "known_lines AS (SELECT line FROM rating_lines WHERE TRY_CAST(trim(split_part(line, ',', 4)) AS BIGINT) < 1704067200)"
_before = lambda sql: sql.replace("rating_lines", "known_lines")

RECOMMENDATION_BACKTEST_SQL = f"""
WITH {_KNOWN}, known AS ({_before(CLEAN_RATINGS_SQL)}), hidden AS (SELECT * FROM ({CLEAN_RATINGS_SQL}) WHERE timestamp >= 1704067200),
judged AS (SELECT user_id FROM known INTERSECT SELECT user_id FROM hidden),
ranked AS (SELECT movie_id, count(*) AS n FROM known WHERE movie_id IN (SELECT movie_id FROM ({CLEAN_MOVIES_SQL})) GROUP BY movie_id),
popular AS (
  SELECT user_id, movie_id FROM judged CROSS JOIN ranked r
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.user_id = judged.user_id AND k.movie_id = r.movie_id)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) <= 5
), given AS (
  SELECT 'genre' AS recommender, user_id, movie_id FROM ({_before(GENRE_RECOMMENDATIONS_SQL)})
  UNION ALL SELECT 'similar', user_id, movie_id FROM ({_before(SIMILAR_RECOMMENDATIONS_SQL)})
  UNION ALL SELECT 'popular', user_id, movie_id FROM popular
), found AS (
  SELECT g.*, EXISTS (SELECT 1 FROM hidden h WHERE h.user_id = g.user_id AND h.movie_id = g.movie_id) AS hit FROM given g WHERE user_id IN (SELECT user_id FROM judged)
)
SELECT r.recommender, (SELECT count(*) FROM judged) AS users, count(f.user_id) AS recommended, count(*) FILTER (WHERE hit) AS hits,
       count(DISTINCT f.user_id) FILTER (WHERE hit) AS users_hit, count(*) FILTER (WHERE hit) / nullif(count(f.user_id), 0) AS hit_rate
FROM (VALUES ('genre'), ('similar'), ('popular')) r(recommender) LEFT JOIN found f ON f.recommender = r.recommender GROUP BY r.recommender
"""
