"""Reference SQL (DuckDB dialect) for the movie jobs, restating the line-cleaning rules."""

INT_RE = "'[+-]?[0-9]+'"
DEC_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _int(expr: str, kind: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), {INT_RE}) THEN TRY_CAST(trim({expr}) AS {kind}) END"


def _dec(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), {DEC_RE}) THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def _unquote(expr: str) -> str:
    t = f"trim({expr})"
    return (f"trim(CASE WHEN starts_with({t}, '\"') AND ends_with({t}, '\"') AND length({t}) >= 2 "
            f"THEN replace(substr({t}, 2, length({t}) - 2), '\"\"', '\"') "
            f"WHEN starts_with({t}, '\"') THEN replace(substr({t}, 2), '\"\"', '\"') ELSE {t} END)")


CSV_FIELD = r"""'(?:^|,)(\s*"(?:[^"]|"")*(?:"\s*|$)|[^,]*)'"""

CLEAN_CTE = f"""
link_f AS (SELECT string_split(line, ',') AS f FROM link_lines WHERE NOT ends_with(line, ',')),
links AS (
  SELECT movie_id, imdb_id, tmdb_id FROM (
    SELECT len(f) AS n, {_int('f[1]')} AS movie_id, {_int('f[2]')} AS imdb_id, {_int('f[3]')} AS tmdb_id FROM link_f)
  WHERE n = 3 AND movie_id IS NOT NULL AND imdb_id IS NOT NULL AND tmdb_id IS NOT NULL
),
movie_f AS (SELECT regexp_extract_all(line, {CSV_FIELD}, 1) AS f FROM movie_lines),
movies AS (
  SELECT movie_id, title, genres FROM (
    SELECT len(f) AS n, {_int('f[1]', 'INTEGER')} AS movie_id, {_unquote('f[2]')} AS title, {_unquote('f[3]')} AS genres
    FROM movie_f) WHERE n >= 3 AND movie_id IS NOT NULL
),
rating_f AS (SELECT string_split(line, ',') AS f FROM rating_lines),
ratings AS (
  SELECT user_id, movie_id, rating, timestamp FROM (
    SELECT len(f) AS n, {_int('f[1]', 'INTEGER')} AS user_id, {_int('f[2]', 'INTEGER')} AS movie_id,
           {_dec('f[3]')} AS rating, {_int('f[4]')} AS timestamp FROM rating_f)
  WHERE n = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
),
tag_f AS (SELECT string_split(line, ',') AS f FROM tag_lines WHERE NOT ends_with(line, ',')),
tags AS (
  SELECT user_id, movie_id, tag, timestamp FROM (
    SELECT len(f) AS n, {_int('f[1]', 'INTEGER')} AS user_id, {_int('f[2]', 'INTEGER')} AS movie_id,
           trim(replace(array_to_string(f[3:len(f) - 1], ''), '"', '')) AS tag, {_int('f[len(f)]')} AS timestamp
    FROM tag_f)
  WHERE n >= 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND timestamp IS NOT NULL
),
catalogue AS (
  SELECT movie_id, min(title) AS title, arg_min(genres, (title, genres)) AS genres FROM movies GROUP BY movie_id
),
genres AS (
  SELECT movie_id, g AS genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM catalogue)
  WHERE g <> '(no genres listed)'
),
rated AS (SELECT r.*, g.genre FROM ratings r JOIN genres g USING (movie_id)),
norm_tags AS (
  SELECT user_id, movie_id, timestamp,
         trim(regexp_replace(replace(translate(lower(tag), 'ς', 'σ'), 'ß', 'ss'), '\\s+', ' ', 'g')) AS tag FROM tags
)
"""

CLEAN_LINKS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM links"
CLEAN_MOVIES_SQL = f"WITH {CLEAN_CTE} SELECT * FROM movies"
CLEAN_RATINGS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM ratings"
CLEAN_TAGS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM tags"

MOVIE_ETL_JOB_SQL = f"""WITH {CLEAN_CTE}
SELECT 'links' AS table_name, (SELECT count(*) FROM link_lines) AS lines_read, (SELECT count(*) FROM links) AS rows_written
UNION ALL SELECT 'movies', (SELECT count(*) FROM movie_lines), (SELECT count(*) FROM movies)
UNION ALL SELECT 'ratings', (SELECT count(*) FROM rating_lines), (SELECT count(*) FROM ratings)
UNION ALL SELECT 'tags', (SELECT count(*) FROM tag_lines), (SELECT count(*) FROM tags)
"""

POPULAR_MOVIES_SQL = f"""WITH {CLEAN_CTE}, counted AS (
  SELECT m.movie_id, m.title, count(*) AS rating_count
  FROM ratings r JOIN (SELECT DISTINCT movie_id, title FROM movies) m USING (movie_id) GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id, title) AS INTEGER) AS position,
       movie_id, title, rating_count
FROM counted ORDER BY rating_count DESC, movie_id, title LIMIT 5
"""

RATING_SPLIT_SQL = f"""WITH {CLEAN_CTE}
(SELECT 'train' AS split, user_id, movie_id, rating FROM ratings
 ORDER BY timestamp, user_id, movie_id, rating LIMIT 10000)
UNION ALL
(SELECT 'test' AS split, user_id, movie_id, rating FROM ratings
 ORDER BY timestamp DESC, user_id DESC, movie_id DESC, rating DESC LIMIT 100)
"""

MODEL_INPUT_SQL = f"""WITH {CLEAN_CTE}
SELECT user_id, movie_id, rating FROM ratings ORDER BY timestamp, user_id, movie_id, rating LIMIT 10000
"""

RATING_TIME_CUTOFF_SPLIT_SQL = f"""WITH {CLEAN_CTE}
SELECT CASE WHEN timestamp < 1704067200 THEN 'train' ELSE 'test' END AS split, user_id, movie_id, rating, timestamp
FROM ratings
"""

MOVIE_RATING_STATS_SQL = f"""WITH {CLEAN_CTE}
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating FROM ratings GROUP BY movie_id
"""

GENRE_RATING_STATS_SQL = f"""WITH {CLEAN_CTE}
SELECT genre, count(*) AS ratings, count(DISTINCT user_id) AS raters, count(DISTINCT movie_id) AS movies,
       avg(rating) AS mean_rating FROM rated GROUP BY genre
"""

USER_TOP_GENRE_SQL = f"""WITH {CLEAN_CTE}, ug AS (
  SELECT user_id, genre, count(*) AS ratings, avg(rating) AS mean_rating FROM rated GROUP BY ALL
)
SELECT user_id, genre, ratings, mean_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mean_rating DESC, ratings DESC, genre) AS rn FROM ug)
WHERE rn = 1
"""

LATEST_RATINGS_SQL = f"""WITH {CLEAN_CTE}
SELECT user_id, movie_id, arg_max(rating, (timestamp, rating)) AS rating, max(timestamp) AS timestamp
FROM ratings GROUP BY user_id, movie_id
"""

USER_RATING_ACTIVITY_SQL = f"""WITH {CLEAN_CTE}
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts FROM ratings GROUP BY user_id
"""

MOVIE_CATALOG_SQL = f"""WITH {CLEAN_CTE}, l AS (
  SELECT movie_id, min(imdb_id) AS imdb_id, arg_min(tmdb_id, (imdb_id, tmdb_id)) AS tmdb_id FROM links GROUP BY movie_id
), s AS (SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id)
SELECT c.movie_id, c.title, c.genres, l.imdb_id, l.tmdb_id, coalesce(s.ratings, 0) AS ratings, s.mean_rating
FROM catalogue c LEFT JOIN l ON l.movie_id = c.movie_id LEFT JOIN s ON s.movie_id = c.movie_id
"""

MOVIES_WITHOUT_LINKS_SQL = f"""WITH {CLEAN_CTE}
SELECT movie_id, min(title) AS title FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM links) GROUP BY movie_id
"""

TAG_POPULARITY_SQL = f"""WITH {CLEAN_CTE}
SELECT tag, count(*) AS uses, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM norm_tags WHERE tag <> '' GROUP BY tag
"""

MOVIE_TOP_TAGS_SQL = f"""WITH {CLEAN_CTE}, u AS (
  SELECT movie_id, tag, count(*) AS uses FROM norm_tags WHERE tag <> '' GROUP BY ALL
)
SELECT movie_id, position, tag, uses FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY uses DESC, tag) AS INTEGER) AS position FROM u)
WHERE position <= 3
"""

RATING_QUALITY_REPORT_SQL = f"""WITH {CLEAN_CTE}
SELECT 'unparsable' AS check_name, (SELECT count(*) FROM rating_lines) - (SELECT count(*) FROM ratings) AS rows
UNION ALL SELECT 'out_of_range', count(*) FROM ratings
  WHERE rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
UNION ALL SELECT 'unknown_movie', count(*) FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL SELECT 'repeated_line', coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM rating_lines GROUP BY line)
UNION ALL SELECT 'rerated', coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM ratings GROUP BY user_id, movie_id)
"""

GENRE_RECOMMENDATIONS_SQL = f"""WITH {CLEAN_CTE}, ug AS (
  SELECT user_id, genre, count(*) AS ratings, avg(rating) AS mean_rating FROM rated GROUP BY ALL
), fav AS (
  SELECT user_id, genre FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mean_rating DESC, ratings DESC, genre) AS rn FROM ug)
  WHERE rn = 1
), gm AS (
  SELECT genre, movie_id, avg(rating) AS m, count(*) AS n FROM rated GROUP BY ALL
), shortlist AS (
  SELECT genre, movie_id, slot FROM (
    SELECT *, row_number() OVER (PARTITION BY genre ORDER BY m DESC, n DESC, movie_id) AS slot FROM gm)
  WHERE slot <= 100
), cand AS (
  SELECT f.user_id, f.genre, s.movie_id, s.slot FROM fav f JOIN shortlist s USING (genre)
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = f.user_id AND r.movie_id = s.movie_id)
)
SELECT user_id, genre, rank, movie_id FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY slot) AS INTEGER) AS rank FROM cand)
WHERE rank <= 5
"""

RATINGS_WITH_TITLES_SQL = f"""WITH {CLEAN_CTE}
SELECT r.movie_id, r.user_id, r.rating, r.timestamp, m.title
FROM ratings r JOIN (SELECT DISTINCT movie_id, title FROM movies) m USING (movie_id)
"""

MOVIE_RATING_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT movie_id, count(*) AS rating_count, any_value(m.title) AS title FROM ratings
JOIN (SELECT DISTINCT movie_id, title FROM movies) m USING (movie_id) GROUP BY movie_id, m.title
"""

TRAIN_SPLIT_SQL = MODEL_INPUT_SQL

TEST_SPLIT_SQL = f"""WITH {CLEAN_CTE}
SELECT user_id, movie_id, rating FROM ratings
ORDER BY timestamp DESC, user_id DESC, movie_id DESC, rating DESC LIMIT 100
"""

RATING_DRIFT_SQL = f"""WITH {CLEAN_CTE}, yearly AS (
  SELECT movie_id, CAST(year(make_timestamp(timestamp * 1000000)) AS INTEGER) AS year,
         count(*) AS ratings, avg(rating) AS mean_rating
  FROM ratings GROUP BY ALL
)
SELECT movie_id, year, ratings, mean_rating,
       mean_rating - lag(mean_rating) OVER (PARTITION BY movie_id ORDER BY year) AS change
FROM yearly
"""

TAG_TRENDS_SQL = f"""WITH {CLEAN_CTE}, months AS (
  SELECT date_trunc('month', make_timestamp(timestamp * 1000000)) AS m, tag, count(*) AS uses, count(DISTINCT user_id) AS users
  FROM norm_tags WHERE tag <> '' AND timestamp BETWEEN -62135596800 AND 253402300799 GROUP BY ALL
)
SELECT strftime(a.m, '%Y-%m') AS month, CAST(row_number() OVER (PARTITION BY a.m ORDER BY a.uses DESC, a.tag) AS INTEGER) AS position,
       a.tag, a.uses, a.users, a.uses - coalesce(b.uses, 0) AS change
FROM months a LEFT JOIN months b ON a.tag = b.tag AND b.m = a.m - INTERVAL 1 MONTH
"""

RATING_HISTORY_FEATURES_SQL = f"""WITH {CLEAN_CTE}, once AS (SELECT DISTINCT * FROM ratings)
SELECT user_id, movie_id, rating, timestamp, count(*) OVER m AS movie_ratings, avg(rating) OVER m AS movie_mean,
       count(*) OVER u AS user_ratings, avg(rating) OVER u AS user_mean
FROM once WINDOW m AS (PARTITION BY movie_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                 u AS (PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

# Lines by export and first fault: how many fields a line has, and whether those that count convert.
MOVIE_LOAD_SQL = f"""
WITH checked AS (
  SELECT 'links' AS export, ends_with(line, ',') AS open_end, len(f) = 3 AS right_count,
         {_int('f[1]')} IS NOT NULL AND {_int('f[2]')} IS NOT NULL AND {_int('f[3]')} IS NOT NULL AS converts
  FROM (SELECT line, string_split(line, ',') AS f FROM link_lines)
  UNION ALL SELECT 'movies', false, len(f) >= 3, {_int('f[1]', 'INTEGER')} IS NOT NULL
  FROM (SELECT regexp_extract_all(line, {CSV_FIELD}, 1) AS f FROM movie_lines)
  UNION ALL SELECT 'ratings', false, len(f) = 4,
         {_int('f[1]', 'INTEGER')} IS NOT NULL AND {_int('f[2]', 'INTEGER')} IS NOT NULL AND {_dec('f[3]')} IS NOT NULL AND {_int('f[4]')} IS NOT NULL
  FROM (SELECT string_split(line, ',') AS f FROM rating_lines)
  UNION ALL SELECT 'tags', ends_with(line, ','), len(f) >= 4,
         {_int('f[1]', 'INTEGER')} IS NOT NULL AND {_int('f[2]', 'INTEGER')} IS NOT NULL AND {_int('f[len(f)]')} IS NOT NULL
  FROM (SELECT line, string_split(line, ',') AS f FROM tag_lines)
)
SELECT export, CASE WHEN open_end THEN 'trailing_comma' WHEN NOT right_count THEN 'field_count' WHEN NOT converts THEN 'bad_value' ELSE 'clean' END AS outcome,
       count(*) AS lines
FROM checked GROUP BY ALL
"""
