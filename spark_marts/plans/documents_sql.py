"""Independent SQL statements of the document-store jobs, for DuckDB over the raw tables."""

_CASES = """
CREATE OR REPLACE MACRO jt(doc, name) AS CASE WHEN json_valid(doc) THEN json_type(doc, '$."' || name || '"') END;
CREATE OR REPLACE MACRO jv(doc, name) AS CASE WHEN json_valid(doc) THEN json_extract(doc, '$."' || name || '"') END;
CREATE OR REPLACE MACRO js(doc, name) AS CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$."' || name || '"') END;
WITH latest AS (
  SELECT * FROM base_records WHERE table_id = 'tblC4sEyLu2NoVd6Fh'
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY synced_at DESC, fields DESC) = 1
), cases AS (
  SELECT record_id,
         CASE WHEN jt(fields, 'Case Number') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(jv(fields, 'Case Number') AS BIGINT) END AS case_number,
         CASE WHEN jt(fields, 'Status') = 'VARCHAR' THEN js(fields, 'Status') END AS status,
         CASE WHEN jt(fields, 'Waiting Since') = 'VARCHAR' THEN TRY_CAST(js(fields, 'Waiting Since') AS TIMESTAMPTZ) END AS waiting_since,
         CASE WHEN jt(fields, 'Forwarded') = 'BOOLEAN' THEN CAST(jv(fields, 'Forwarded') AS BOOLEAN) END AS forwarded,
         CASE WHEN jt(fields, 'Reporter') = 'VARCHAR' THEN js(fields, 'Reporter') END AS reporter,
         CASE WHEN jt(fields, 'Summary') = 'VARCHAR' THEN js(fields, 'Summary') END AS summary,
         fields
  FROM latest)
"""

MODERATION_CASES_SQL = _CASES + """
SELECT record_id, case_number, status, waiting_since, forwarded, reporter, summary FROM cases
"""

CASE_AGE_BUCKETS_SQL = _CASES + """
, h AS (
  SELECT *, (epoch_us(TIMESTAMPTZ '2026-09-01 00:00:00+00') - epoch_us(waiting_since)) / 3.6e9 AS hours,
         coalesce(status = 'Open', false) AS is_open, coalesce(forwarded, false) AS is_forwarded,
         coalesce(length(trim(summary, E' \\r\\n')) > 0, false) AS has_summary
  FROM cases)
SELECT record_id,
       CASE WHEN hours IS NULL THEN '7_ancient' WHEN hours < 4 THEN '1_fresh' WHEN hours < 24 THEN '2_active'
            WHEN hours < 72 THEN '3_warm' WHEN hours < 168 THEN '4_aging' WHEN hours < 720 THEN '5_old'
            WHEN hours < 2160 THEN '6_stale' ELSE '7_ancient' END AS age_bucket,
       is_open, is_forwarded, has_summary, is_open AND is_forwarded AND has_summary AS is_genuinely_open
FROM h
"""

CASE_TAGS_SQL = _CASES + """
, t AS (
  SELECT record_id, jt(fields, 'Tags') AS kind, jv(fields, 'Tags') AS v FROM cases)
SELECT record_id, CAST(i - 1 AS INTEGER) AS position,
       CASE WHEN json_type(v, '$[' || (i - 1) || ']') = 'VARCHAR' THEN json_extract_string(v, '$[' || (i - 1) || ']')
            ELSE json_extract(v, '$[' || (i - 1) || ']')::VARCHAR END AS tag
FROM t, range(1, CAST(json_array_length(v) AS BIGINT) + 1) r(i)
WHERE kind = 'ARRAY' AND json_array_length(v) > 0
UNION ALL
SELECT record_id, 0, json_extract_string(v, '$') FROM t WHERE kind = 'VARCHAR'
UNION ALL
SELECT record_id, NULL, NULL FROM t
WHERE kind IS NULL OR kind NOT IN ('ARRAY', 'VARCHAR') OR (kind = 'ARRAY' AND json_array_length(v) = 0)
"""

REDACT_EMAILS_SQL = """
SELECT record_id, synced_at,
       regexp_replace(fields, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}', '[email hidden]', 'g') AS fields
FROM base_records
"""

SEARCH_ROWS_SQL = """
WITH m AS (
  SELECT * FROM base_records
  WHERE regexp_matches(coalesce(base_id, ''), '(?i)harass') OR regexp_matches(coalesce(table_id, ''), '(?i)harass')
     OR regexp_matches(coalesce(record_id, ''), '(?i)harass') OR regexp_matches(coalesce(fields, ''), '(?i)harass'))
SELECT record_id, synced_at, fields, (SELECT count(*) FROM m) AS total_matches
FROM m ORDER BY synced_at, record_id, fields LIMIT 100
"""

PRIVACY_REQUEST_ENVELOPE_SQL = """
CREATE OR REPLACE MACRO jt(doc, name) AS CASE WHEN json_valid(doc) THEN json_type(doc, '$."' || name || '"') END;
CREATE OR REPLACE MACRO js(doc, name) AS CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$."' || name || '"') END;
SELECT record_id, synced_at,
       CASE WHEN jt(fields, 'Request Type') = 'VARCHAR' THEN js(fields, 'Request Type') END AS request_type,
       CASE WHEN jt(fields, 'Email') = 'VARCHAR' THEN js(fields, 'Email') END AS email,
       CASE WHEN jt(fields, 'Status') = 'VARCHAR' THEN js(fields, 'Status') END AS status,
       CASE WHEN jt(fields, 'Received') = 'VARCHAR' THEN TRY_CAST(js(fields, 'Received') AS TIMESTAMPTZ) END AS received_at,
       fields AS payload
FROM base_records WHERE table_id = 'tblP4rIvAcYrQ7mE2s'
"""

RESOLVE_FIELD_TYPES_SQL = """
WITH e AS (
  SELECT table_id, k AS field_name, json_extract(fields, '$."' || k || '"') AS v
  FROM (SELECT table_id, fields, unnest(json_keys(fields)) AS k FROM base_records WHERE json_valid(fields)
        AND json_type(fields) = 'OBJECT')
), t AS (
  SELECT table_id, field_name, v, json_type(v) AS kind,
         CASE WHEN json_type(v) = 'ARRAY' THEN json_array_length(v) END AS n_items
  FROM e
), u AS (
  SELECT table_id, field_name,
         v IS NOT NULL AND kind <> 'NULL'
           AND NOT (kind = 'OBJECT' AND (json_exists(v, '$.specialValue') OR json_exists(v, '$.error'))) AS use,
         kind = 'ARRAY' AND n_items > 1 AS multi,
         CASE WHEN kind = 'ARRAY' AND n_items = 1 THEN json_type(v, '$[0]') ELSE kind END AS k
  FROM t
)
SELECT table_id, field_name,
       CASE WHEN count(*) FILTER (WHERE use) = 0 THEN 'string'
            WHEN bool_or(multi) FILTER (WHERE use) THEN 'array<string>'
            WHEN count(*) FILTER (WHERE use AND k = 'BOOLEAN') = count(*) FILTER (WHERE use) THEN 'boolean'
            WHEN count(*) FILTER (WHERE use AND k IN ('BIGINT', 'UBIGINT')) = count(*) FILTER (WHERE use) THEN 'bigint'
            WHEN count(*) FILTER (WHERE use AND k IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) = count(*) FILTER (WHERE use)
              THEN 'double'
            ELSE 'string' END AS field_type
FROM u GROUP BY table_id, field_name
"""
