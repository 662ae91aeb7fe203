"""Reference SQL (DuckDB dialect) for the login, monthly-visit, order, channel and exam-score
reports, written as plain windows over whole partitions."""

SUCCESS_DAYS_CTE = r"""
attempts AS (
  SELECT user_id,
         CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dt AS DATE) END AS day,
         coalesce(TRY_CAST(regexp_replace(login_status, '\s', '', 'g') AS INTEGER) = 1, false) AS ok
  FROM login_attempts
), days AS (
  SELECT DISTINCT user_id, day FROM attempts WHERE ok AND day IS NOT NULL
), numbered AS (
  SELECT user_id, day, CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS day_no FROM days
), labelled AS (
  SELECT user_id, day, day_no, CAST(day - day_no * INTERVAL 1 DAY AS DATE) AS anchor FROM numbered
), runs AS (
  SELECT user_id, anchor, min(day) AS start_day, max(day) AS end_day, count(*) AS days
  FROM labelled GROUP BY user_id, anchor
)
"""

DAY_RUNS_SQL = f"WITH {SUCCESS_DAYS_CTE} SELECT user_id, day, day_no, anchor FROM labelled"
LOGIN_STREAKS_SQL = f"WITH {SUCCESS_DAYS_CTE} SELECT * FROM runs WHERE days >= 8"
STREAK_USER_COUNT_SQL = f"WITH {SUCCESS_DAYS_CTE} SELECT count(DISTINCT user_id) AS users FROM runs WHERE days >= 7"
LONGEST_STREAK_SQL = f"WITH {SUCCESS_DAYS_CTE} SELECT user_id, max(days) AS longest_days FROM runs GROUP BY user_id"
STREAK_LENGTH_DISTRIBUTION_SQL = (f"WITH {SUCCESS_DAYS_CTE} SELECT days, count(*) AS runs, "
                                  "count(DISTINCT user_id) AS users FROM runs GROUP BY days")
DAILY_LOGIN_ACTIVITY_SQL = f"""WITH {SUCCESS_DAYS_CTE}
SELECT day, count(*) AS attempts, count(*) FILTER (WHERE ok) AS successes, count(*) FILTER (WHERE NOT ok) AS failures,
       count(DISTINCT user_id) FILTER (WHERE ok) AS active_users
FROM attempts WHERE day IS NOT NULL GROUP BY day
"""
LOGIN_FAILURE_RATE_SQL = f"""WITH {SUCCESS_DAYS_CTE}
SELECT user_id, count(*) AS attempts, count(*) FILTER (WHERE NOT ok) AS failures,
       count(*) FILTER (WHERE NOT ok) / count(*) AS failure_rate
FROM attempts GROUP BY user_id
"""

MONTHLY_CTE = """
monthly AS (SELECT user_id, month, sum(visits) AS visits FROM user_visits WHERE visits IS NOT NULL GROUP BY ALL)
"""
RUNNING_VISITS_SQL = f"""WITH {MONTHLY_CTE}
SELECT user_id, month, visits,
       max(visits) OVER (PARTITION BY user_id ORDER BY month ASC NULLS LAST ROWS UNBOUNDED PRECEDING) AS max_visits,
       sum(visits) OVER (PARTITION BY user_id ORDER BY month ASC NULLS LAST ROWS UNBOUNDED PRECEDING) AS total_visits
FROM monthly
"""
RUNNING_MONTHLY_TOTAL_SQL = f"""WITH {MONTHLY_CTE}
SELECT user_id, month, visits AS amount,
       sum(visits) OVER (PARTITION BY user_id ORDER BY month ASC NULLS LAST ROWS UNBOUNDED PRECEDING) AS running_total
FROM monthly
"""
VISITS_MONTH_OVER_MONTH_SQL = f"""WITH {MONTHLY_CTE}
SELECT user_id, month, visits, lag(month) OVER w AS prev_month, visits - lag(visits) OVER w AS change
FROM monthly WINDOW w AS (PARTITION BY user_id ORDER BY month ASC NULLS LAST)
"""

TRANSITIONS_CTE = """
steps AS (
  SELECT order_id, order_type, order_time,
         lag(order_type) OVER w AS prev_type, lag(order_time) OVER w AS prev_time,
         row_number() OVER w AS rn
  FROM order_steps WHERE order_time IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY order_time, order_type ASC NULLS FIRST)
), transitions AS (
  SELECT order_id, prev_type AS from_type, order_type AS to_type, prev_time AS from_time, order_time AS to_time
  FROM steps WHERE rn > 1 AND prev_type IS NOT NULL
)
"""
STATE_TRANSITIONS_SQL = f"WITH {TRANSITIONS_CTE} SELECT * FROM transitions"
ORDER_TRANSITION_COUNTS_SQL = (f"WITH {TRANSITIONS_CTE} SELECT from_type, to_type, count(*) AS transitions, "
                               "count(DISTINCT order_id) AS orders FROM transitions GROUP BY ALL")
ORDER_STEP_DURATIONS_SQL = f"""WITH {TRANSITIONS_CTE}, timed AS (
  SELECT from_type, to_type,
    epoch(try_strptime(to_time, '%Y-%m-%d %H:%M:%S')) - epoch(try_strptime(from_time, '%Y-%m-%d %H:%M:%S')) AS seconds
  FROM transitions
  WHERE to_type IS NOT NULL
    AND regexp_full_match(to_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND regexp_full_match(from_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
)
SELECT from_type, to_type, count(*) AS transitions, avg(seconds) AS avg_seconds, CAST(max(seconds) AS BIGINT) AS max_seconds
FROM timed WHERE seconds IS NOT NULL GROUP BY ALL
"""
ORDER_FINAL_STATE_SQL = """
SELECT order_id, arg_max(order_type, (order_time, order_type)) AS final_type, max(order_time) AS final_time,
       count(*) AS steps
FROM order_steps WHERE order_type IS NOT NULL AND order_time IS NOT NULL GROUP BY order_id
"""

CHANNEL_TOTALS_SQL = ("SELECT channel, count(*) AS views, sum(minutes) AS total_minutes "
                      "FROM channel_views GROUP BY channel")
CHANNEL_UNIQUE_VIEWERS_SQL = """
SELECT channel, count(DISTINCT user_id) AS viewers,
       coalesce(sum(minutes) FILTER (WHERE minutes >= 0), 0) / count(DISTINCT user_id) AS minutes_per_viewer
FROM channel_views GROUP BY channel
"""

SCORES_CTE = "scores AS (SELECT DISTINCT * FROM exam_scores)"
BEST_PER_GROUP_SQL = f"""WITH {SCORES_CTE}
SELECT student_id, sex, chinese_score FROM (
  SELECT *, row_number() OVER (PARTITION BY sex ORDER BY chinese_score DESC, student_id) AS rn
  FROM scores WHERE chinese_score IS NOT NULL) WHERE rn = 1
"""
COHORT_UNION_SQL = """
SELECT student_id, sex, chinese_score FROM exam_scores WHERE sex = '0' AND chinese_score > 80
UNION
SELECT student_id, sex, chinese_score FROM exam_scores WHERE sex = '1' AND chinese_score > 70
"""
TOP_K_WITH_GAP_SQL = f"""WITH {SCORES_CTE}, ranked AS (
  SELECT class_id, student_id, math_score,
         CAST(row_number() OVER (PARTITION BY class_id ORDER BY math_score DESC, student_id) AS INTEGER) AS row_no,
         CAST(rank() OVER (PARTITION BY class_id ORDER BY math_score DESC) AS INTEGER) AS score_rank
  FROM scores WHERE math_score IS NOT NULL
)
SELECT class_id, row_no, student_id, math_score, score_rank,
       math_score - coalesce(lag(math_score) OVER (PARTITION BY class_id ORDER BY row_no), 0) AS gap
FROM ranked WHERE row_no <= 3
"""
RANK_VARIANTS_SQL = f"""WITH {SCORES_CTE}
SELECT class_id, student_id, math_score,
       CAST(row_number() OVER (PARTITION BY class_id ORDER BY math_score DESC, student_id) AS INTEGER) AS row_no,
       CAST(rank() OVER (PARTITION BY class_id ORDER BY math_score DESC) AS INTEGER) AS score_rank,
       CAST(dense_rank() OVER (PARTITION BY class_id ORDER BY math_score DESC) AS INTEGER) AS dense_rank
FROM scores WHERE math_score IS NOT NULL
"""
CLASS_SCORE_STATS_SQL = f"""WITH {SCORES_CTE}
SELECT class_id, count(DISTINCT student_id) AS students, avg(chinese_score) AS mean_chinese,
       avg(math_score) AS mean_math, max(math_score) AS max_math, min(math_score) AS min_math
FROM scores GROUP BY class_id
"""

SUCCESSFUL_LOGINS_SQL = f"WITH {SUCCESS_DAYS_CTE} SELECT user_id, day FROM attempts WHERE ok AND day IS NOT NULL"

PERIOD_TOTALS_SQL = f"WITH {MONTHLY_CTE} SELECT user_id, month, visits FROM monthly"

ORDER_FUNNEL_SQL = """
WITH reached AS (
  SELECT DISTINCT order_id, lower(trim(order_type)) AS state FROM order_steps
  WHERE lower(trim(order_type)) IN ('created', 'paid', 'shipped', 'delivered', 'cancelled', 'refunded', 'returned')
), counts AS (SELECT state, count(*) AS orders FROM reached GROUP BY state)
SELECT state, orders, orders / (SELECT orders FROM counts WHERE state = 'created') AS share_of_created FROM counts
"""

LOGIN_RETENTION_SQL = f"""WITH {SUCCESS_DAYS_CTE}
, firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id)
, sizes AS (SELECT first_day, count(*) AS new_users FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, new_users, count(*) AS active_users, count(*) / new_users AS retention
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY first_day, day, new_users
"""

ORDER_FULFILMENT_TIMES_SQL = r"""
WITH steps AS (
  SELECT order_id, order_time AS time, lower(trim(order_type, ' ')) AS state, epoch(TRY_CAST(order_time AS TIMESTAMP)) AS s FROM order_steps
  WHERE regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(order_time AS TIMESTAMP) IS NOT NULL
), created AS (SELECT order_id, min(time) AS created_time FROM steps WHERE state = 'created' GROUP BY order_id
), paid AS (
  SELECT p.order_id, min(p.time) AS paid_time FROM steps p JOIN steps c ON c.order_id = p.order_id AND c.state = 'created' AND p.s - c.s BETWEEN 0 AND 86400
  WHERE p.state = 'paid' GROUP BY p.order_id
), shipped AS (
  SELECT order_id, min(time) AS shipped_time FROM steps JOIN paid USING (order_id) WHERE state = 'shipped' AND time >= paid_time GROUP BY order_id
), delivered AS (
  SELECT order_id, min(time) AS delivered_time FROM steps JOIN shipped USING (order_id) WHERE state = 'delivered' AND time >= shipped_time GROUP BY order_id
)
SELECT order_id, created_time, paid_time, shipped_time, delivered_time
FROM created LEFT JOIN paid USING (order_id) LEFT JOIN shipped USING (order_id) LEFT JOIN delivered USING (order_id)
"""
