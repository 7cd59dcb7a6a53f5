"""Independent SQL statements of the activity jobs, for DuckDB over the raw tables.

Each constant states, in plain SQL over views named like the raw tables, what
the Spark job of the same name returns. Tests run both and compare.
"""

# Valid coding beats, one per id, with epoch seconds, instant and capped gap.
_BEATS = """
WITH b AS (
  SELECT DISTINCT id, user_id, time, category, project, language, editor, entity FROM heartbeats
), s AS (
  SELECT *, CASE WHEN time > 32503680000000 THEN time / 1000000.0
                 WHEN time > 32503680000 THEN time / 1000.0 ELSE time END AS seconds,
         CASE WHEN time > 32503680000000 THEN time
              WHEN time > 32503680000 THEN time * 1000.0 ELSE time * 1000000.0 END AS micros
  FROM b WHERE category = 'coding'
), v AS (
  SELECT *, make_timestamp(CAST(floor(micros) AS BIGINT)) AS ts
  FROM s WHERE seconds >= 0 AND seconds <= 253402300799
), g AS (
  SELECT *, CASE WHEN lag(seconds) OVER w IS NULL THEN 0.0
                 ELSE least(greatest(seconds - lag(seconds) OVER w, 0), 120) END AS gap_seconds
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY seconds, id)
), fe AS (
  SELECT user_id, lower(arg_min(email, id)) AS first_email FROM email_addresses GROUP BY user_id
)
"""

HEARTBEAT_GAPS_SQL = _BEATS + """
SELECT id, user_id, ts, project, CAST(gap_seconds AS DOUBLE) AS gap_seconds FROM g
"""

# New York offsets are whole hours across the data's years, so the local hour
# starts at the UTC hour.
HOURLY_PROJECT_ACTIVITY_SQL = _BEATS + """
SELECT g.user_id AS editor_user_id, fe.first_email, project AS project_name,
       date_trunc('hour', ts) AS activity_time,
       CAST(round(least(sum(CAST(gap_seconds AS DECIMAL(20,6))) / 3600, 1), 2) AS DECIMAL(18,2)) AS coding_hours,
       string_agg(DISTINCT language, ', ' ORDER BY language) AS languages_used,
       string_agg(DISTINCT string_split(entity, '/')[-1], ', ' ORDER BY string_split(entity, '/')[-1]) AS files_edited,
       string_agg(DISTINCT editor, ', ' ORDER BY editor) AS editors_used
FROM g LEFT JOIN fe USING (user_id)
GROUP BY g.user_id, fe.first_email, project, date_trunc('hour', ts)
HAVING sum(gap_seconds) > 0
"""

DAILY_CODING_ACTIVITY_SQL = _BEATS + """
SELECT g.user_id AS editor_user_id,
       CAST(timezone('America/New_York', CAST(ts AS TIMESTAMP) AT TIME ZONE 'UTC') AS DATE) AS activity_date,
       CAST(round(sum(CAST(gap_seconds AS DECIMAL(20,6))) / 3600, 2) AS DECIMAL(18,2)) AS coding_hours,
       coalesce(string_agg(DISTINCT language, ', ' ORDER BY language), '') AS languages_used,
       fe.first_email
FROM g LEFT JOIN fe USING (user_id)
GROUP BY ALL
"""

NORMALIZE_HEARTBEAT_EPOCHS_SQL = """
WITH b AS (SELECT DISTINCT id, time FROM heartbeats),
s AS (
  SELECT id, time,
         CASE WHEN time > 32503680000000 THEN time / 1000000.0
              WHEN time > 32503680000 THEN time / 1000.0 ELSE time END AS seconds,
         CASE WHEN time > 32503680000000 THEN time
              WHEN time > 32503680000 THEN time * 1000.0 ELSE time * 1000000.0 END AS micros
  FROM b)
SELECT id, time AS time_raw,
       CASE WHEN time IS NULL THEN NULL WHEN time > 32503680000000 THEN 'us'
            WHEN time > 32503680000 THEN 'ms' ELSE 's' END AS unit,
       CASE WHEN seconds >= 0 AND seconds <= 253402300799
            THEN make_timestamp(CAST(floor(micros) AS BIGINT)) END AS ts
FROM s
"""

APPROX_DAILY_ACTIVE_USERS_SQL = _BEATS + """
SELECT CAST(timezone('America/New_York', CAST(ts AS TIMESTAMP) AT TIME ZONE 'UTC') AS DATE) AS activity_date,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS active_users_estimate
FROM g GROUP BY 1
"""

FIRST_EMAIL_PER_USER_SQL = """
SELECT user_id, lower(arg_min(email, id)) AS first_email, count(*) AS email_count
FROM email_addresses GROUP BY user_id
"""

# Person key: trim spaces, lower-case, drop '+tag' from the local part.
_NORM = """
CREATE OR REPLACE MACRO norm_email(e) AS CASE
  WHEN e IS NULL THEN NULL
  WHEN strpos(lower(trim(e, ' ')), '@') > 0 THEN
    split_part(split_part(lower(trim(e, ' ')), '@', 1), '+', 1) || '@' || split_part(lower(trim(e, ' ')), '@', 2)
  ELSE split_part(lower(trim(e, ' ')), '+', 1) END;
"""

NORMALIZE_EMAILS_SQL = _NORM + """
SELECT id, user_id, email, norm_email(email) AS email_normalized FROM email_addresses
"""

CONSOLIDATE_CLAIMS_SQL = _NORM + """
WITH c AS (
  SELECT program_name, norm_email(user_email) AS user_email, lower(trim(editor_alias, ' ')) AS editor_alias,
         project_name, code_url, claim_start_ts,
         length(trim(code_url)) > 0 AS has_url
  FROM program_claims)
SELECT program_name, user_email, editor_alias,
       coalesce(min(project_name) FILTER (WHERE has_url), min(project_name)) AS project_name,
       min(code_url) FILTER (WHERE has_url) AS code_url,
       min(claim_start_ts) AS claim_start_ts
FROM c
WHERE editor_alias IS NOT NULL
  AND editor_alias NOT IN ('', 'other', '<<last_project>>', 'projects', '.wakatime', '.vscode')
GROUP BY program_name, user_email, editor_alias
"""

CAP_LOGGED_HOURS_SQL = _NORM + """
WITH r AS (
  SELECT entry_id, program_name, norm_email(user_email) AS user_email, activity_hour,
         least(raw_hours_logged, 24) AS capped,
         CAST(activity_hour AT TIME ZONE 'UTC' AS DATE) AS d
  FROM logged_time
  WHERE logging_method = 'hourly_log' AND raw_hours_logged > 0 AND norm_email(user_email) IS NOT NULL),
t AS (SELECT *, sum(capped) OVER (PARTITION BY program_name, user_email, d) AS total FROM r)
SELECT entry_id, program_name, user_email, activity_hour,
       CAST(round(CASE WHEN total > 24 THEN capped * 24 / total ELSE capped END + 1e-9, 4) AS DECIMAL(18,4)) AS credited_hours
FROM t
"""

SPREAD_DAILY_TOTALS_SQL = _NORM + """
SELECT entry_id,
       (CAST(CAST(activity_hour AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + h * INTERVAL 1 HOUR) AS activity_hour,
       program_name, norm_email(user_email) AS user_email,
       CAST(round(raw_hours_logged / 24 + 1e-10, 6) AS DECIMAL(18,6)) AS hours
FROM logged_time, range(24) AS t(h)
WHERE logging_method = 'daily_total' AND raw_hours_logged > 0
"""

FRACTIONAL_HEADCOUNT_SQL = _NORM + """
WITH r AS (
  SELECT entry_id, program_name, norm_email(user_email) AS p,
         CAST(timezone('America/New_York', activity_hour) AS DATE) AS activity_date,
         CAST(raw_hours_logged AS DOUBLE) AS h
  FROM logged_time WHERE raw_hours_logged IS NOT NULL AND raw_hours_logged >= 0),
w AS (
  SELECT *, sum(h) OVER (PARTITION BY p, activity_date, program_name) AS hh,
         count(*) OVER (PARTITION BY p, activity_date, program_name) AS n,
         sum(h) OVER (PARTITION BY p, activity_date) AS u
  FROM r),
pc AS (SELECT p, activity_date, count(DISTINCT program_name) AS np FROM r GROUP BY ALL)
SELECT entry_id, program_name, w.p AS user_email, w.activity_date,
       CASE WHEN w.p IS NULL THEN NULL WHEN hh > 0 THEN h / hh ELSE 1.0 / n END AS dau,
       CASE WHEN w.p IS NULL THEN NULL WHEN u > 0 THEN h / u ELSE (1.0 / np) / n END AS dau_deduped
FROM w LEFT JOIN pc ON w.p = pc.p AND w.activity_date = pc.activity_date
"""

DAILY_ACTIVE_USERS_SQL = _NORM + """
WITH r AS (
  SELECT CAST(timezone('America/New_York', activity_hour) AS DATE) AS activity_date, program_name,
         norm_email(user_email) AS p
  FROM logged_time WHERE raw_hours_logged > 0 AND norm_email(user_email) IS NOT NULL)
SELECT activity_date, program_name, count(DISTINCT p) AS active_users FROM r GROUP BY ALL
UNION ALL
SELECT activity_date, NULL, count(DISTINCT p) FROM r GROUP BY activity_date
"""

SPLIT_LOGGED_CREDIT_SQL = _NORM + """
WITH r AS (
  SELECT entry_id, program_name, raw_hours_logged, norm_email(user_email) AS p,
         CASE WHEN code_url IS NULL OR length(trim(code_url)) = 0 THEN NULL
              ELSE lower(regexp_replace(regexp_replace(code_url, '\\.git$', ''), '/+$', '')) END AS k,
         CAST(activity_hour AT TIME ZONE 'UTC' AS DATE) AS d
  FROM logged_time WHERE raw_hours_logged > 0 AND user_email IS NOT NULL),
g AS (SELECT p, k, d, list_sort(list(DISTINCT program_name)) AS programs FROM r WHERE k IS NOT NULL GROUP BY ALL)
SELECT entry_id, program_name,
       CAST(CASE WHEN r.k IS NULL THEN 1 ELSE len(g.programs) END AS INTEGER) AS factor,
       CASE WHEN r.k IS NULL THEN [program_name] ELSE g.programs END AS programs,
       CAST(round(raw_hours_logged / CASE WHEN r.k IS NULL THEN 1 ELSE len(g.programs) END + 1e-9, 4) AS DECIMAL(18,4)) AS credited_hours
FROM r LEFT JOIN g ON r.p IS NOT DISTINCT FROM g.p AND r.k = g.k AND r.d = g.d
"""

PROGRAM_HOUR_SHARES_SQL = """
WITH p AS (
  SELECT CAST(activity_hour AT TIME ZONE 'UTC' AS DATE) AS activity_date, program_name,
         CAST(sum(raw_hours_logged) AS DECIMAL(18,6)) AS hours
  FROM logged_time WHERE raw_hours_logged > 0 GROUP BY ALL)
SELECT *, CASE WHEN sum(hours) OVER (PARTITION BY activity_date) = 0 THEN NULL
               ELSE CAST(hours AS DOUBLE) / CAST(sum(hours) OVER (PARTITION BY activity_date) AS DOUBLE) END AS share
FROM p
"""

REPO_KEYS_SQL = """
WITH u AS (SELECT DISTINCT code_url FROM program_claims WHERE code_url IS NOT NULL),
p AS (
  SELECT code_url, lower(trim(code_url)) AS c,
         regexp_extract(lower(trim(code_url)), '^(?:https?://)?(?:www\\.)?github\\.example\\.com/([^?#]*)', 1) AS path,
         regexp_matches(lower(trim(code_url)), '^(?:https?://)?(?:www\\.)?github\\.example\\.com(?:/|$)') AS on_host
  FROM u),
s AS (SELECT *, list_filter(string_split(path, '/'), lambda x: x <> '') AS segs FROM p)
SELECT code_url,
       lower(regexp_replace(regexp_replace(code_url, '\\.git$', ''), '/+$', '')) AS overlap_key,
       CASE WHEN on_host AND len(segs) >= 2 THEN segs[1] || '/' || regexp_replace(segs[2], '\\.git$', '') END AS repo_key,
       coalesce(regexp_matches(c, '^(?:https?://)?(?:www\\.)?github\\.example\\.com/[^/?#]+/[^/?#]+/?$'), false) AS is_repo_root
FROM s
"""
