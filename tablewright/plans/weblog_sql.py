"""Reference SQL (DuckDB dialect) stating what the access-log jobs return.

Tests run these over the same Parquet tables, registered as views under their table names,
and compare the results with the Spark jobs. The statements restate the cleaning rules in
plain SQL and share the ``CLEAN_LOG_CTE`` prefix.
"""

from tablewright.plans.movies_sql import CLEAN_CTE

# Parse every access_log line; ``reason`` is null for a clean line.
PARSED_LOG_CTE = r"""
WITH tok AS (
  SELECT line, source_file, string_split(line, ' ') AS t FROM access_log
), stage AS (
  SELECT line, source_file, len(t) AS n, t[1] AS ip,
         replace(replace(concat_ws(' ', t[4], t[5]), '[', ''), ']', '') AS tt,
         t[10] AS bytes_text,
         replace(t[11], '"', '') AS url
  FROM tok
), stage2 AS (
  SELECT *,
    CASE WHEN regexp_full_match(tt, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
         THEN CAST(epoch(try_strptime(tt, '%d/%m/%Y:%H:%M:%S %z')) AS BIGINT) END AS ep,
    CASE WHEN regexp_full_match(bytes_text, '[0-9]+') THEN TRY_CAST(bytes_text AS BIGINT) END AS traffic,
    string_split(replace(url, '//', '/'), '/') AS parts
  FROM stage
), parsed AS (
  SELECT line, source_file, url, parts[3] AS course_type,
    CASE WHEN regexp_full_match(parts[4], '[0-9]+') THEN TRY_CAST(parts[4] AS BIGINT) END AS course_id,
    traffic, ip, '北京' AS city,
    strftime(make_timestamp((ep + 28800) * 1000000), '%H:%M:%S') AS time,
    strftime(make_timestamp((ep + 28800) * 1000000), '%Y-%m-%d') AS day,
    ep AS epoch,
    CASE WHEN n < 11 THEN 'short_line'
         WHEN ep IS NULL THEN 'bad_time'
         WHEN traffic IS NULL THEN 'bad_bytes'
         WHEN parts[3] IS NULL OR NOT coalesce(regexp_full_match(parts[4], '[0-9]+'), false)
              OR TRY_CAST(parts[4] AS BIGINT) IS NULL THEN 'bad_url' END AS reason
  FROM stage2
), clean AS (
  SELECT url, course_type, course_id, traffic, ip, city, time, day, source_file, epoch
  FROM parsed WHERE reason IS NULL
)
"""

LOG_CLEAN_SQL = PARSED_LOG_CTE + "SELECT url, course_type, course_id, traffic, ip, city, time, day FROM clean"

LOG_REJECTS_SQL = PARSED_LOG_CTE + "SELECT line, source_file, reason FROM parsed WHERE reason IS NOT NULL"

COURSE_DAILY_TOTALS_SQL = PARSED_LOG_CTE + """
SELECT day, course_type, course_id, count(*) AS visits, sum(traffic) AS total_traffic
FROM clean GROUP BY ALL
"""

# Formatted lines: enough tokens and a real time; traffic as written.
LOG_FORMAT_SQL = PARSED_LOG_CTE + """
SELECT strftime(make_timestamp((ep + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS datetime,
       url, bytes_text AS traffic, ip
FROM stage2 WHERE n >= 11 AND ep IS NOT NULL
"""

LOG_REJECT_SUMMARY_SQL = PARSED_LOG_CTE + """
SELECT source_file, reason, count(*) AS rejected,
       count(*) / (SELECT count(*) FROM access_log a WHERE a.source_file = p.source_file) AS share
FROM parsed p WHERE reason IS NOT NULL GROUP BY source_file, reason
"""

DUPLICATE_LOG_LINES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT source_file) AS files
FROM access_log GROUP BY line HAVING count(*) >= 2
"""

LATE_LOG_LINES_SQL = PARSED_LOG_CTE + """
SELECT source_file, file_day, day, count(*) AS lines FROM (
  SELECT source_file, day,
    CASE WHEN regexp_extract(source_file, '([0-9]{8})\\.log$', 1) <> '' THEN
      substr(regexp_extract(source_file, '([0-9]{8})\\.log$', 1), 1, 4) || '-' ||
      substr(regexp_extract(source_file, '([0-9]{8})\\.log$', 1), 5, 2) || '-' ||
      substr(regexp_extract(source_file, '([0-9]{8})\\.log$', 1), 7, 2) END AS file_day
  FROM clean)
WHERE day IS DISTINCT FROM file_day GROUP BY ALL
"""


def course_ranking_sql(day: str, course_type: str, measure: str, ascending: bool) -> str:
    """Per-course totals of one day and type with their 1-based position."""
    agg, name = ("sum(traffic)", "total_traffic") if measure == "traffic" else ("count(*)", "times")
    direction = "ASC" if ascending else "DESC"
    return PARSED_LOG_CTE + f"""
SELECT day, course_id, {name},
       CAST(row_number() OVER (ORDER BY {name} {direction}, course_id ASC) AS INTEGER) AS position
FROM (SELECT '{day}' AS day, course_id, {agg} AS {name} FROM clean
      WHERE day = '{day}' AND course_type = '{course_type}' GROUP BY course_id)
"""


COURSE_TRAFFIC_RANKING_SQL = course_ranking_sql("2024-03-11", "article", "traffic", False)
COURSE_VISITS_RANKING_SQL = course_ranking_sql("2024-03-11", "article", "visits", False)
BOTTOM_COURSES_BY_TRAFFIC_SQL = course_ranking_sql("2024-03-11", "video", "traffic", True)
BOTTOM_COURSES_BY_VISITS_SQL = course_ranking_sql("2024-03-11", "video", "visits", True)

TOP_COURSES_PER_TYPE_DAILY_SQL = PARSED_LOG_CTE + """
SELECT day, course_type, position, course_id, visits FROM (
  SELECT day, course_type, course_id, visits,
         CAST(row_number() OVER (PARTITION BY day, course_type ORDER BY visits DESC, course_id) AS INTEGER) AS position
  FROM (SELECT day, course_type, course_id, count(*) AS visits FROM clean GROUP BY ALL))
WHERE position <= 10
"""

COURSE_UNIQUE_VISITORS_SQL = PARSED_LOG_CTE + """
SELECT day, course_type, course_id, count(DISTINCT ip) AS visitors FROM clean GROUP BY ALL
"""

HOURLY_TRAFFIC_SQL = PARSED_LOG_CTE + """
SELECT day, substr(time, 1, 2) AS hour, count(*) AS visits, sum(traffic) AS total_traffic,
       count(DISTINCT ip) AS visitors
FROM clean GROUP BY ALL
"""

TOP_COURSES_OVERALL_SQL = PARSED_LOG_CTE + """
SELECT CAST(row_number() OVER (ORDER BY visits_estimate DESC, course_type, course_id) AS INTEGER) AS position,
       course_type, course_id, visits_estimate
FROM (SELECT course_type, course_id, count(*) AS visits_estimate FROM clean GROUP BY ALL)
ORDER BY visits_estimate DESC, course_type, course_id LIMIT 20
"""

# Sessions by a plain window over each address's rows.
VISITOR_SESSIONS_SQL = PARSED_LOG_CTE + """
, gaps AS (
  SELECT ip, epoch, traffic, course_type, course_id,
         epoch - lag(epoch) OVER (PARTITION BY ip ORDER BY epoch) AS gap FROM clean
), numbered AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
            OVER (PARTITION BY ip ORDER BY epoch ROWS UNBOUNDED PRECEDING) AS sid FROM gaps
)
SELECT ip,
       strftime(make_timestamp((min(epoch) + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS start,
       strftime(make_timestamp((max(epoch) + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS "end",
       count(*) AS requests, sum(traffic) AS total_traffic,
       count(DISTINCT (course_type, course_id)) AS courses
FROM numbered GROUP BY ip, sid
"""

LOG_DAILY_INCREMENTAL_LOAD_SQL = PARSED_LOG_CTE + """
SELECT url, course_type, course_id, traffic, ip, city, time, day FROM clean
WHERE source_file LIKE '%access-20240311.log'
"""

SQL_OVER_VIEWS_SQL = f"{PARSED_LOG_CTE}, {CLEAN_CTE}" + """
SELECT 'course' AS kind, course_id AS item_id, count(*) AS uses FROM clean
WHERE day = '2024-03-11' AND course_type = 'article' GROUP BY course_id
UNION ALL SELECT 'movie', movie_id, count(*) FROM ratings WHERE rating >= 4 GROUP BY movie_id
"""

# Visits per local hour window and course.
LIVE_HOURLY_COURSE_VISITS_SQL = PARSED_LOG_CTE + """
SELECT strftime(make_timestamp(((epoch + 28800) // 3600 * 3600) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       course_type, course_id, count(*) AS visits FROM clean GROUP BY ALL
"""

LOG_FILTER_SQL = PARSED_LOG_CTE + """
SELECT url, course_type, course_id, traffic, ip, city, time, day FROM clean
WHERE day = '2024-03-11' AND course_type = 'article'
"""

SCAN_PARTITIONED_SQL = PARSED_LOG_CTE + """
SELECT url, course_type, course_id, traffic, ip, city, time, day FROM clean WHERE day = '2024-03-11'
"""

SESSION_LENGTH_DISTRIBUTION_SQL = f"""
WITH sess AS ({VISITOR_SESSIONS_SQL})
SELECT CASE WHEN span = 0 THEN '0s' WHEN span < 60 THEN '<1m' WHEN span < 300 THEN '<5m' WHEN span < 1800 THEN '<30m'
            WHEN span < 3600 THEN '<1h' WHEN span < 14400 THEN '<4h' ELSE '4h+' END AS band,
       count(*) AS sessions, sum(requests) AS requests, sum(total_traffic) AS total_traffic
FROM (SELECT *, epoch(strptime("end", '%Y-%m-%d %H:%M:%S')) - epoch(strptime(start, '%Y-%m-%d %H:%M:%S')) AS span FROM sess)
GROUP BY 1
"""

RETURNING_VISITORS_SQL = PARSED_LOG_CTE + """
SELECT course_type, course_id, count(*) AS visitors, count(*) FILTER (WHERE d >= 2) AS returning,
       count(*) FILTER (WHERE d >= 2) / count(*) AS returning_share
FROM (SELECT course_type, course_id, ip, count(DISTINCT day) AS d FROM clean GROUP BY ALL)
GROUP BY course_type, course_id
"""

COURSE_TYPE_DAILY_SHARE_SQL = PARSED_LOG_CTE + """
SELECT day, course_type, visits, total_traffic,
       visits / sum(visits) OVER (PARTITION BY day) AS visit_share,
       total_traffic / sum(total_traffic) OVER (PARTITION BY day) AS traffic_share
FROM (SELECT day, course_type, count(*) AS visits, sum(traffic) AS total_traffic FROM clean GROUP BY ALL)
"""

# Moves between courses within a session, a session ending after 30 minutes of silence.
VISITOR_COURSE_PATHS_SQL = PARSED_LOG_CTE + """
, opened AS (SELECT DISTINCT ip, epoch, course_type, course_id FROM clean)
, steps AS (
  SELECT epoch - lag(epoch) OVER w AS gap, lag(course_type) OVER w AS course_type, lag(course_id) OVER w AS course_id,
         course_type AS next_type, course_id AS next_id
  FROM opened WINDOW w AS (PARTITION BY ip ORDER BY epoch, course_type, course_id)
), moves AS (
  SELECT course_type, course_id, next_type, next_id, count(*) AS moves FROM steps
  WHERE gap <= 1800 AND (course_type <> next_type OR course_id <> next_id) GROUP BY ALL
)
SELECT course_type, course_id, CAST(row_number() OVER (PARTITION BY course_type, course_id
                                    ORDER BY moves DESC, next_type, next_id) AS INTEGER) AS position,
       next_type, next_id, moves, moves / sum(moves) OVER (PARTITION BY course_type, course_id) AS share
FROM moves
"""

ENDPOINT_ERROR_RATES_SQL = PARSED_LOG_CTE + r"""
, requests AS (
  SELECT strftime(make_timestamp((p.ep + 28800) * 1000000), '%Y-%m-%d') AS day,
         string_split(string_split(line, ' ')[7], '?')[1] AS path, string_split(line, ' ')[9] AS status
  FROM stage2 p WHERE n >= 11 AND ep IS NOT NULL
)
SELECT day, path, count(*) AS requests, count(*) FILTER (WHERE status[1] = '4') AS client_errors,
       count(*) FILTER (WHERE status[1] = '5') AS server_errors,
       count(*) FILTER (WHERE status[1] IN ('4', '5')) / count(*) AS error_rate
FROM requests WHERE regexp_full_match(status, '[0-9]{3}') GROUP BY day, path
"""

# For every second in which a session starts or a day begins: the sessions that are open then.
PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH sess AS (
  SELECT CAST(start AS TIMESTAMP) AS s, CAST("end" AS TIMESTAMP) AS e FROM ({VISITOR_SESSIONS_SQL})
), moments AS (
  SELECT DISTINCT s AS moment FROM sess
  UNION SELECT unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e, INTERVAL 1 DAY)) FROM sess
), opened AS (SELECT moment, count(*) AS n FROM moments JOIN sess ON s <= moment AND moment <= e GROUP BY moment)
SELECT strftime(moment, '%Y-%m-%d') AS day, max(n) AS peak_sessions, strftime(arg_min(moment, (-n, moment)), '%H:%M:%S') AS peak_time
FROM opened GROUP BY 1
"""

COURSE_GROWTH_SQL = PARSED_LOG_CTE + """
, weeks AS (
  SELECT course_type, course_id, count(*) FILTER (WHERE day >= '2024-03-11') AS visits,
         count(*) FILTER (WHERE day < '2024-03-11') AS prev_visits
  FROM clean WHERE day BETWEEN '2024-03-04' AND '2024-03-17' GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY visits - prev_visits DESC, course_type, course_id) AS INTEGER) AS position,
       course_type, course_id, visits, prev_visits, visits - prev_visits AS change FROM weeks
"""

# Each version holds the loads up to its last file day; the last one holds everything.
LOG_VERSIONS_SQL = PARSED_LOG_CTE + r"""
, loads AS (
  SELECT *, regexp_extract(source_file, '([0-9]{8})\.log$', 1) AS file_day FROM clean
), limits AS (
  SELECT * FROM (VALUES (1, '20240307'), (2, '20240314'), (3, '20240321'), (4, '20240328'), (5, NULL)) v(version, last)
)
SELECT version, day, count(*) AS visits, sum(traffic) AS total_traffic
FROM loads JOIN limits ON last IS NULL OR (file_day <> '' AND file_day <= last) GROUP BY version, day
"""

CLIENT_REQUEST_BURSTS_SQL = PARSED_LOG_CTE + """
, requests AS (SELECT ip, ep FROM stage2 WHERE n >= 11 AND ep IS NOT NULL), bursts AS (
  SELECT ip, ep, count(*) OVER (PARTITION BY ip ORDER BY ep RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS burst,
         count(*) OVER (PARTITION BY ip) AS requests FROM requests
)
SELECT ip, requests, burst AS peak_requests, strftime(make_timestamp((ep + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS peak_start
FROM bursts QUALIFY row_number() OVER (PARTITION BY ip ORDER BY burst DESC, ep) = 1
"""

# Lines without a file day come last. Late ones are left out, and the others cut into sessions.
LIVE_VISITOR_SESSIONS_SQL = VISITOR_SESSIONS_SQL.replace("FROM clean", "FROM in_time").replace(PARSED_LOG_CTE, PARSED_LOG_CTE + r"""
, dated AS (
  SELECT *, coalesce(nullif(regexp_extract(source_file, '([0-9]{8})\.log$', 1), ''), '~') AS file_day FROM clean
), file_days AS (
  SELECT file_day, max(max(epoch)) OVER (ORDER BY file_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 86400 AS oldest FROM dated GROUP BY file_day
), in_time AS (SELECT dated.* FROM dated JOIN file_days USING (file_day) WHERE oldest IS NULL OR epoch >= oldest)
""")
