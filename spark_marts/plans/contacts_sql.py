"""Independent SQL statements of the contact jobs, for DuckDB over the raw tables."""

from .activity_sql import _NORM

ADDRESS_KEYS_SQL = """
WITH t AS (
  SELECT email, address_line1, address_city,
         regexp_replace(coalesce(address_line1, '') || chr(10) || coalesce(address_line2, '') || chr(10)
           || coalesce(address_city, '') || ', ' || coalesce(address_state, '') || ' '
           || coalesce(address_zip, '') || chr(10) || coalesce(address_country, ''),
           '^[\\s\\x0b\\x{85}\\p{Z}]+|[\\s\\x0b\\x{85}\\p{Z}]+$', '', 'g') AS text, address_hash
  FROM audience_export)
SELECT email,
       CASE WHEN email IS NULL OR email = '' OR address_line1 IS NULL OR address_line1 = ''
                 OR address_city IS NULL OR address_city = '' OR text = '' THEN NULL
            ELSE sha256(text) END AS address_key
FROM t
"""

CHANGED_ADDRESSES_SQL = f"""
SELECT email, address_key, address_hash FROM (
  SELECT k.email, k.address_key, a.address_hash
  FROM ({ADDRESS_KEYS_SQL}) k POSITIONAL JOIN audience_export a)
WHERE address_key IS NOT NULL AND (address_hash IS NULL OR lower(address_hash) <> address_key)
"""

FUZZ_LOCATIONS_SQL = """
WITH p AS (
  SELECT email, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon,
         lower(trim(email, ' ')) AS e FROM audience_export
), h AS (
  SELECT *,
    CAST(('0x' || substr(md5('salt-2026:' || e || ':bearing'), 1, 8))::UBIGINT AS DOUBLE) / 4294967295.0 AS u,
    CAST(('0x' || substr(md5('salt-2026:' || e || ':distance'), 1, 8))::UBIGINT AS DOUBLE) / 4294967295.0 AS v
  FROM p
), g AS (
  SELECT *, 2 * pi() * u AS b, sqrt(v) / 3958.7613 AS d, radians(lat) AS p1, radians(lon) AS l1,
         lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AS ok FROM h
), q AS (
  SELECT *, asin(sin(p1) * cos(d) + cos(p1) * sin(d) * cos(b)) AS p2 FROM g
)
SELECT email,
       CASE WHEN ok THEN degrees(p2) END AS fuzzed_latitude,
       CASE WHEN ok THEN fmod(fmod(degrees(l1 + atan2(sin(b) * sin(d) * cos(p1), cos(d) - sin(p1) * sin(p2)))
                                   + 540, 360) + 360, 360) - 180 END AS fuzzed_longitude
FROM q
"""

SCRUB_CONTACT_NOTES_SQL = """
SELECT email,
       trim(regexp_replace(regexp_replace(regexp_replace(notes, '\\p{Cc}', ' ', 'g'), '\\p{Cf}', '', 'g'),
                           '[\\s\\x0b\\x{85}\\p{Z}]+', ' ', 'g'), ' ') AS notes_clean
FROM audience_export
"""

AGE_UPDATES_SQL = """
WITH b AS (
  SELECT email, age AS stored_age,
         CASE WHEN regexp_full_match(substr(birthday, 1, 10), '\\d{4}-\\d{2}-\\d{2}')
              THEN TRY_CAST(substr(birthday, 1, 10) AS DATE) END AS born,
         CASE WHEN regexp_full_match(trim(age), '[+-]?\\d{1,9}') THEN CAST(trim(age) AS INTEGER) END AS stored
  FROM audience_export
), a AS (
  SELECT *, CAST(date_part('year', DATE '2026-09-01') - date_part('year', born)
              - CASE WHEN (9, 1) < (month(born), day(born)) THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM b WHERE born IS NOT NULL
)
SELECT email, stored_age, age FROM a WHERE stored IS NULL OR stored <> age
"""

LIST_MEMBERSHIPS_SQL = _NORM + """
WITH f AS (
  SELECT norm_email(email) AS email, 'newsletter' AS list_id, list_newsletter AS flag FROM audience_export
  UNION ALL SELECT norm_email(email), 'events', list_events FROM audience_export
  UNION ALL SELECT norm_email(email), 'hardware', list_hardware FROM audience_export)
SELECT DISTINCT email, list_id FROM f
WHERE lower(trim(flag)) = 'true' AND email IS NOT NULL AND trim(email) <> ''
"""

SIGNUP_COUNTS_SQL = _NORM + """
WITH k AS (
  SELECT program_id, program_name,
         CASE WHEN length(trim(signup_key_override)) > 0 THEN signup_key_override ELSE
           array_to_string(list_transform(
             list_filter(regexp_split_to_array(program_name, '[^\\p{L}\\p{N}]+'), lambda w: w <> ''),
             lambda w, i: CASE WHEN i = 1 THEN lower(w) ELSE upper(substr(w, 1, 1)) || lower(substr(w, 2)) END), '')
         END AS signup_key
  FROM programs)
SELECT k.program_id, k.program_name, k.signup_key,
       CAST(count(a.source) AS BIGINT) AS contacts,
       CAST(count(DISTINCT norm_email(a.email)) AS BIGINT) AS distinct_emails
FROM k LEFT JOIN audience_export a ON k.signup_key <> '' AND starts_with(a.source, k.signup_key)
GROUP BY ALL
"""

COMPARE_CONTACT_KEYS_SQL = _NORM + """
WITH l AS (SELECT DISTINCT norm_email(email) AS email FROM audience_export
           WHERE norm_email(email) IS NOT NULL AND trim(norm_email(email)) <> ''),
     a AS (SELECT DISTINCT norm_email(email) AS email FROM email_addresses
           WHERE norm_email(email) IS NOT NULL AND trim(norm_email(email)) <> '')
SELECT coalesce(l.email, a.email) AS email,
       CASE WHEN l.email IS NOT NULL AND a.email IS NOT NULL THEN 'both'
            WHEN l.email IS NOT NULL THEN 'list_only' ELSE 'accounts_only' END AS side
FROM l FULL OUTER JOIN a ON l.email = a.email
"""

MIRROR_CONTACTS_SQL = """
SELECT email, first_name, last_name, user_group, subscribed, user_id, created_at, updated_at, signed_up_at,
       list_newsletter, list_events, list_hardware, source
FROM audience_export
"""

_EVENTS = _NORM + """
CREATE OR REPLACE MACRO iso_event(t) AS CASE
  WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(t AS DATE)::TIMESTAMP
  WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?Z')
    THEN TRY_CAST(replace(replace(t, 'T', ' '), 'Z', '') AS TIMESTAMP) END;
"""

CONTACT_EVENTS_SQL = _EVENTS + """
WITH u AS (
  SELECT norm_email(email) AS email, 'signedUp' AS event, 'event' AS event_type, iso_event(signed_up_at) AS event_at
  FROM audience_export
  UNION ALL SELECT norm_email(email), 'summerShipApproved', 'ship', iso_event(summer_ship_approved_at)
  FROM audience_export
  UNION ALL SELECT norm_email(email), 'workshopAttended', 'event', iso_event(workshop_attended_at)
  FROM audience_export
  UNION ALL SELECT norm_email(email), 'hardwareGrantApproved', 'ship', iso_event(hardware_grant_approved_at)
  FROM audience_export
  UNION ALL SELECT norm_email(email), 'lastEmailOpened', 'event', iso_event(last_email_opened_at)
  FROM audience_export)
SELECT DISTINCT email, event, event_type, event_at FROM u
WHERE email IS NOT NULL AND trim(email) <> '' AND event_at IS NOT NULL
"""

IDENTITY_COVERAGE_SQL = _NORM + """
WITH acc AS (SELECT norm_email(email) AS email, user_id FROM email_addresses
             WHERE norm_email(email) IS NOT NULL AND trim(norm_email(email)) <> ''),
known AS (SELECT DISTINCT email FROM acc),
src AS (
  SELECT 'program_claims' AS source, norm_email(user_email) AS email FROM program_claims
  UNION ALL SELECT 'logged_time', norm_email(user_email) FROM logged_time
  UNION ALL SELECT 'audience_export', norm_email(email) FROM audience_export),
people AS (SELECT DISTINCT source, email FROM src WHERE email IS NOT NULL AND trim(email) <> ''),
names AS (SELECT * FROM (VALUES ('program_claims'), ('logged_time'), ('audience_export')) v(source)),
cov AS (
  SELECT n.source, count(p.email) AS people, count(k.email) AS matched
  FROM names n LEFT JOIN people p ON p.source = n.source LEFT JOIN known k ON k.email = p.email
  GROUP BY n.source)
SELECT 'coverage' AS kind, source, CAST(NULL AS VARCHAR) AS email, CAST(people AS BIGINT) AS people,
       CAST(matched AS BIGINT) AS matched,
       CASE WHEN people > 0 THEN matched / people END AS share
FROM cov
UNION ALL
SELECT 'shared_email', NULL, email, CAST(count(DISTINCT user_id) AS BIGINT), NULL, NULL
FROM acc GROUP BY email HAVING count(DISTINCT user_id) >= 2
"""

PROGRAM_NAME_KEYS_SQL = """
WITH w AS (
  SELECT program_id, program_name, signup_key_override, referral_override,
         list_filter(regexp_split_to_array(program_name, '[^\\p{L}\\p{N}]+'), lambda x: x <> '') AS words
  FROM programs)
SELECT program_id,
       CASE WHEN length(trim(signup_key_override)) > 0 THEN signup_key_override ELSE
         array_to_string(list_transform(words, lambda x, i: CASE WHEN i = 1 THEN lower(x)
                                                ELSE upper(substr(x, 1, 1)) || lower(substr(x, 2)) END), '')
       END AS signup_key,
       list_sort(list_distinct(list_filter([
         CASE WHEN length(trim(referral_override)) > 0 THEN lower(referral_override) END,
         lower(regexp_replace(program_name, '[^\\p{L}\\p{N}]', '', 'g')),
         CASE WHEN length(array_to_string(list_transform(words, lambda x: substr(x, 1, 1)), '')) >= 3
              THEN lower(array_to_string(list_transform(words, lambda x: substr(x, 1, 1)), '')) END
       ], lambda k: k IS NOT NULL AND k <> ''))) AS referral_keys
FROM w
"""

UNIFIED_EVENTS_SQL = CONTACT_EVENTS_SQL.replace(
    "SELECT DISTINCT email, event, event_type, event_at FROM u\nWHERE email IS NOT NULL AND trim(email) <> '' AND event_at IS NOT NULL\n",
    """, e AS (
  SELECT email, 'mailing_list' AS source, event, event_at FROM u
  UNION ALL SELECT norm_email(email), 'editor_accounts', 'accountCreated', created_at FROM email_addresses
  UNION ALL SELECT norm_email(user_email), 'claims:' || coalesce(source_system, 'unknown'), 'claimed:' || program_name,
                   claim_start_ts FROM program_claims
), d AS (SELECT DISTINCT email, source, event, event_at FROM e
         WHERE email IS NOT NULL AND trim(email) <> '' AND event_at IS NOT NULL),
s AS (SELECT norm_email(email) AS email, bool_or(coalesce(lower(trim(subscribed)) = 'true', false)) AS subscribed
      FROM audience_export GROUP BY 1)
SELECT d.email, d.event_at, d.event, d.source, s.subscribed FROM d LEFT JOIN s ON s.email = d.email
""")

REFERRAL_MENTIONS_SQL = _NORM + "WITH named AS (" + PROGRAM_NAME_KEYS_SQL + """),
k AS (SELECT program_id, unnest(referral_keys) AS referral_key FROM named)
SELECT k.program_id, k.referral_key, CAST(count(a.source) AS BIGINT) AS contacts,
       CAST(count(DISTINCT norm_email(a.email)) AS BIGINT) AS distinct_emails
FROM k LEFT JOIN audience_export a ON contains(lower(a.source), k.referral_key)
GROUP BY ALL
"""
