"""Reference SQL (DuckDB dialect) for the geolocation jobs. Segments are computed by brute
force: elementary intervals between all range boundaries, each won by its widest covering
range, then merged where neighbours share a winner."""

from tablewright.plans.weblog_sql import PARSED_LOG_CTE


def _ipnum(col: str) -> str:
    pat = r"'([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})'"
    o = [f"TRY_CAST(regexp_extract({col}, {pat}, {i}) AS BIGINT)" for i in range(1, 5)]
    ok = " AND ".join(f"{x} <= 255" for x in o)
    return (f"CASE WHEN regexp_full_match({col}, {pat}) AND {ok} "
            f"THEN {o[0]} * 16777216 + {o[1]} * 65536 + {o[2]} * 256 + {o[3]} END")


RANGES_CTE = f"""
ranges AS (
  SELECT row_no, start_num, end_num, ip_code FROM (
    SELECT row_no, {_ipnum('ip_start')} AS start_num, {_ipnum('ip_end')} AS end_num, ip_code FROM ip_ranges)
  WHERE start_num IS NOT NULL AND end_num IS NOT NULL AND start_num <= end_num
), dict AS (
  SELECT TRY_CAST(trunc(ip_code) AS INTEGER) AS ip_code, arg_max(province, row_no) AS province
  FROM regions WHERE ip_code IS NOT NULL AND TRY_CAST(trunc(ip_code) AS INTEGER) IS NOT NULL GROUP BY 1
), pts AS (
  SELECT DISTINCT p FROM (SELECT start_num AS p FROM ranges UNION ALL SELECT end_num + 1 FROM ranges)
), elem AS (
  SELECT p AS lo, lead(p) OVER (ORDER BY p) - 1 AS hi FROM pts
), won AS (
  SELECT e.lo, e.hi, arg_max(r.row_no, (r.end_num - r.start_num, r.row_no)) AS row_no
  FROM elem e JOIN ranges r ON r.start_num <= e.lo AND e.lo <= r.end_num WHERE e.hi IS NOT NULL GROUP BY e.lo, e.hi
), marked AS (
  SELECT *, CASE WHEN lag(row_no) OVER (ORDER BY lo) = row_no AND lag(hi) OVER (ORDER BY lo) = lo - 1
                 THEN 0 ELSE 1 END AS fresh FROM won
), chained AS (
  SELECT *, sum(fresh) OVER (ORDER BY lo ROWS UNBOUNDED PRECEDING) AS chain FROM marked
), segments AS (
  SELECT min(c.lo) AS seg_start, max(c.hi) AS seg_end, any_value(c.row_no) AS row_no
  FROM chained c GROUP BY chain
), named_segments AS (
  SELECT s.seg_start, s.seg_end, s.row_no, r.ip_code,
         CASE WHEN trim(d.province) <> '' THEN d.province END AS province
  FROM segments s JOIN ranges r USING (row_no) LEFT JOIN dict d ON d.ip_code = r.ip_code
)
"""

IP_RANGES_LOAD_SQL = f"WITH {RANGES_CTE} SELECT * FROM ranges"

REGION_DICTIONARY_SQL = f"WITH {RANGES_CTE} SELECT * FROM dict"

IP_RANGES_WITH_REGION_SQL = f"""WITH {RANGES_CTE}
SELECT r.row_no, r.start_num, r.end_num, r.ip_code, d.province FROM ranges r LEFT JOIN dict d USING (ip_code)
"""

IP_REGION_SEGMENTS_SQL = f"WITH {RANGES_CTE} SELECT * FROM named_segments"

LOG_CLEAN_GEOLOCATED_SQL = PARSED_LOG_CTE + f""", {RANGES_CTE}, located AS (
  SELECT c.url, c.course_type, c.course_id, c.traffic, c.ip, coalesce(s.province, '未知') AS city, c.time, c.day
  FROM clean c LEFT JOIN named_segments s ON {_ipnum('c.ip')} BETWEEN s.seg_start AND s.seg_end
)
SELECT * FROM located
"""

PROVINCE_TRAFFIC_DAILY_SQL = LOG_CLEAN_GEOLOCATED_SQL.replace("SELECT * FROM located", """
SELECT day, city, count(*) AS visits, sum(traffic) AS total_traffic, count(DISTINCT ip) AS visitors
FROM located GROUP BY ALL""")

PROVINCE_TOP_COURSES_SQL = LOG_CLEAN_GEOLOCATED_SQL.replace("SELECT * FROM located", """
SELECT day, city, position, course_type, course_id, visits FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, city ORDER BY visits DESC, course_type, course_id) AS INTEGER)
         AS position
  FROM (SELECT day, city, course_type, course_id, count(*) AS visits FROM located GROUP BY ALL))
WHERE position <= 10""")

PROVINCE_COURSE_MIX_SQL = LOG_CLEAN_GEOLOCATED_SQL.replace("SELECT * FROM located", """
SELECT day, city, course_type, visits, visits / sum(visits) OVER (PARTITION BY day, city) AS share
FROM (SELECT day, city, course_type, count(*) AS visits FROM located GROUP BY ALL)""")
