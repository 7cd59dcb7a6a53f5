"""Independent SQL statements of the data checks, for DuckDB over the raw tables."""

from .activity_sql import _NORM, HOURLY_PROJECT_ACTIVITY_SQL

CHECK_HOURLY_GRAIN_SQL = f"""
SELECT editor_user_id, project_name, activity_time, count(*) AS rows
FROM ({HOURLY_PROJECT_ACTIVITY_SQL}) GROUP BY ALL HAVING count(*) > 1
"""

SERIES_ANOMALIES_SQL = _NORM + """
WITH r AS (
  SELECT program_name,
         CAST(timezone('America/New_York', activity_hour) AS DATE) AS activity_date,
         norm_email(user_email) AS person, raw_hours_logged
  FROM logged_time WHERE raw_hours_logged > 0
), d AS (
  SELECT program_name, activity_date, count(DISTINCT person) AS users, CAST(sum(raw_hours_logged) AS DOUBLE) AS hours
  FROM r GROUP BY ALL
), p AS (
  SELECT *, lag(users) OVER (PARTITION BY program_name ORDER BY activity_date) AS prev FROM d
)
SELECT program_name, activity_date, 'jump' AS flag, CAST(users AS BIGINT) AS users, hours FROM p
WHERE prev > 0 AND (users / prev > 5 OR prev / users > 5)
UNION ALL
SELECT program_name, activity_date, 'hours_per_user', CAST(users AS BIGINT), hours FROM p
WHERE hours / users < 0.1 OR hours / users > 10
"""

SOURCE_FRESHNESS_SQL = """
WITH l AS (
  SELECT 'heartbeats' AS source, (SELECT max(created_at) FROM heartbeats) AS latest_at, 2 AS lag_h, 6 AS stale_h
  UNION ALL SELECT 'logged_time', (SELECT max(updated_at) FROM logged_time), 6, 24
  UNION ALL SELECT 'bank_transactions', (SELECT max(created_at) FROM bank_transactions), 6, 24
  UNION ALL SELECT 'disbursements', (SELECT max(created_at) FROM disbursements), 6, 24
  UNION ALL SELECT 'pending_charges', (SELECT max(created_at) FROM pending_charges), 6, 24
  UNION ALL SELECT 'base_records', (SELECT max(synced_at) FROM base_records), 6, 24
  UNION ALL SELECT 'shop_orders', (SELECT max(updated_at) FROM shop_orders), 6, 24
), a AS (
  SELECT *, (epoch_us(TIMESTAMPTZ '2026-09-01 00:00:00+00') - epoch_us(latest_at)) / 3.6e9 AS age_hours FROM l)
SELECT source, latest_at, age_hours,
       CASE WHEN latest_at IS NULL THEN 'unknown' WHEN age_hours > stale_h THEN 'stale'
            WHEN age_hours > lag_h THEN 'lagging' ELSE 'fresh' END AS status
FROM a
"""

SERIES_GAPS_SQL = """
WITH days AS (SELECT DISTINCT program_name, CAST(activity_hour AT TIME ZONE 'UTC' AS DATE) AS d FROM logged_time),
live AS (
  SELECT program_name, CAST(start_at AT TIME ZONE 'UTC' AS DATE) AS first_day,
         least(coalesce(CAST(end_at_exclusive AT TIME ZONE 'UTC' AS DATE), DATE '2026-09-01'), DATE '2026-09-01')
           - INTERVAL 1 DAY AS last_day
  FROM programs WHERE status = 'live'),
expected AS (
  SELECT program_name, CAST(unnest(generate_series(first_day, CAST(last_day AS DATE), INTERVAL 1 DAY)) AS DATE) AS d
  FROM live WHERE first_day <= CAST(last_day AS DATE))
SELECT e.program_name, e.d AS activity_date, 'missing_day' AS kind
FROM expected e LEFT JOIN days x ON x.program_name = e.program_name AND x.d = e.d WHERE x.d IS NULL
UNION ALL
SELECT x.program_name, x.d, 'after_end' FROM days x JOIN programs p ON p.program_name = x.program_name
WHERE p.status = 'ended' AND x.d >= CAST(p.end_at_exclusive AT TIME ZONE 'UTC' AS DATE)
"""
