"""Independent SQL statements of the sync jobs that read the raw tables as they are (DuckDB dialect)."""

REPAIR_DUPLICATE_KEYS_SQL = """
SELECT id, any_value(user_id) AS user_id, any_value(time) AS time, any_value(created_at) AS created_at,
       CAST(count(*) - 1 AS BIGINT) AS repeats
FROM heartbeats GROUP BY id
"""
