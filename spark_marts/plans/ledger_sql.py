"""Independent SQL statements of the ledger tables, used by the tests to check the Spark plans.

Each constant is plain SQL over the raw tables registered as views under their
own names (DuckDB dialect).
"""

TRANSACTION_REFERENCES_SQL = """
SELECT id, txn_code,
       CASE WHEN regexp_full_match(txn_code, 'TXN-[0-9]{3}-[0-9]+') THEN regexp_extract(txn_code, '^TXN-([0-9]{3})-', 1) END AS ref_type,
       CASE WHEN regexp_full_match(txn_code, 'TXN-[0-9]{3}-[0-9]+') THEN TRY_CAST(regexp_extract(txn_code, '-([0-9]+)$', 1) AS BIGINT) END AS ref_id
FROM bank_transactions
"""

INTERNAL_TRANSFER_FLAGS_SQL = """
WITH c AS (SELECT txn_code, count(DISTINCT event_id) AS n FROM bank_transactions WHERE txn_code IS NOT NULL GROUP BY 1)
SELECT t.id, t.txn_code, CAST(coalesce(c.n, 0) AS BIGINT) AS org_count, coalesce(c.n, 0) >= 2 AS is_internal
FROM bank_transactions t LEFT JOIN c ON t.txn_code = c.txn_code
"""

CHECK_LEDGER_COLUMNS_SQL = """
SELECT id, 'event_id_not_null' AS rule FROM bank_transactions WHERE event_id IS NULL
UNION ALL SELECT id, 'txn_code_not_null' FROM bank_transactions WHERE txn_code IS NULL
UNION ALL SELECT id, 'source_type_accepted' FROM bank_transactions
  WHERE source_type IS NULL OR source_type NOT IN ('card_charge', 'ach_transfer', 'check_deposit', 'bank_fee',
                                                   'fiscal_fee', 'wire', 'book_transfer')
"""

MONTHLY_ORG_OUTFLOWS_SQL = """
SELECT event_id, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(coalesce(sum(CASE WHEN amount_cents <= 0 THEN -amount_cents END), 0) AS BIGINT) AS outflow_cents,
       CAST(coalesce(sum(CASE WHEN amount_cents > 0 THEN amount_cents END), 0) AS BIGINT) AS inflow_cents,
       count(*) AS transactions
FROM bank_transactions WHERE event_id IS NOT NULL AND subledger_id IS NULL GROUP BY 1, 2
"""

TRANSFER_ENDPOINT_TOTALS_SQL = """
WITH d AS (SELECT * FROM disbursements WHERE aasm_state = 'deposited'),
s AS (SELECT source_event_id AS org_id, sum(amount) AS c, count(*) AS n FROM d GROUP BY 1),
r AS (SELECT event_id AS org_id, sum(amount) AS c, count(*) AS n FROM d WHERE event_id IS NOT NULL GROUP BY 1)
SELECT o.id AS org_id, CAST(coalesce(s.c, 0) AS BIGINT) AS sent_cents, coalesce(s.n, 0) AS sent_count,
       CAST(coalesce(r.c, 0) AS BIGINT) AS received_cents, coalesce(r.n, 0) AS received_count
FROM orgs o LEFT JOIN s ON s.org_id = o.id LEFT JOIN r ON r.org_id = o.id
WHERE s.org_id IS NOT NULL OR r.org_id IS NOT NULL
"""

NET_FRONTED_SQL = """
WITH p AS (SELECT event_id, txn_code, sum(amount_cents) AS p FROM pending_charges
           WHERE fronted AND amount_cents > 0 AND declined_at IS NULL GROUP BY 1, 2),
s AS (SELECT event_id, txn_code, sum(amount_cents) AS s FROM bank_transactions
      WHERE subledger_id IS NULL GROUP BY 1, 2)
SELECT p.event_id, CAST(sum(greatest(p.p - coalesce(s.s, 0), 0)) AS BIGINT) AS fronted_incoming_cents
FROM p LEFT JOIN s ON p.event_id = s.event_id AND p.txn_code = s.txn_code
GROUP BY p.event_id
"""

_BALANCES = """
WITH st AS (SELECT event_id, sum(amount_cents) AS v FROM bank_transactions WHERE subledger_id IS NULL GROUP BY 1),
pe AS (SELECT event_id, sum(amount_cents) AS v FROM pending_charges
       WHERE amount_cents < 0 AND declined_at IS NULL AND settled_transaction_id IS NULL GROUP BY 1),
fr AS (""" + NET_FRONTED_SQL + """),
b AS (
  SELECT o.id AS org_id, o.slug,
         CAST(coalesce(st.v, 0) AS BIGINT) AS settled_cents,
         CAST(coalesce(pe.v, 0) AS BIGINT) AS pending_out_cents,
         CAST(coalesce(fr.fronted_incoming_cents, 0) AS BIGINT) AS fronted_cents,
         CAST(coalesce(st.v, 0) + coalesce(pe.v, 0)
              + CASE WHEN coalesce(o.can_front_balance, false) THEN coalesce(fr.fronted_incoming_cents, 0) ELSE 0 END
              AS BIGINT) AS balance_cents
  FROM orgs o LEFT JOIN st ON st.event_id = o.id LEFT JOIN pe ON pe.event_id = o.id
       LEFT JOIN fr ON fr.event_id = o.id
  WHERE o.deleted_at IS NULL)
"""

ACCOUNT_BALANCES_SQL = _BALANCES + "SELECT * FROM b"

CHECK_BALANCE_BOUNDS_SQL = _BALANCES + "SELECT org_id, balance_cents FROM b WHERE balance_cents < 0"

CHECK_ACCOUNTED_ONCE_SQL = """
SELECT d.id AS disbursement_id, count(t.id) AS legs
FROM disbursements d LEFT JOIN bank_transactions t ON t.txn_code = 'TXN-500-' || CAST(d.id AS VARCHAR)
WHERE d.aasm_state = 'deposited'
GROUP BY d.id HAVING count(t.id) <> 2
"""

ORG_TREE_ROOTS_SQL = """
WITH RECURSIVE n AS (
  SELECT id, parent_id, category = 'program' AND deleted_at IS NULL AS is_root, deleted_at IS NOT NULL AS gone
  FROM orgs),
walk(root_id, org_id, depth) AS (
  SELECT id, id, 0 FROM n WHERE is_root
  UNION ALL
  SELECT w.root_id, c.id, w.depth + 1
  FROM walk w JOIN n c ON c.parent_id = w.org_id
  WHERE NOT c.is_root AND NOT c.gone AND w.depth < 64)
SELECT root_id, org_id, CAST(depth AS INTEGER) AS depth FROM walk
"""

_SLUG = """
CREATE OR REPLACE MACRO bank_slug(t) AS CASE
  WHEN regexp_extract(t, '^(?:https://)?bank\\.example\\.org/([^/?#]+)', 1) <> ''
    THEN regexp_extract(t, '^(?:https://)?bank\\.example\\.org/([^/?#]+)', 1)
  WHEN strpos(t, '/') = 0 AND regexp_full_match(t, '[a-z0-9-]+') THEN t END;
"""

PROGRAM_ORG_LINKS_SQL = _SLUG + """
WITH live AS (SELECT slug, min(id) AS org_id FROM orgs WHERE deleted_at IS NULL AND slug IS NOT NULL GROUP BY slug),
l AS (SELECT program_name, bank_slug(bank_link) AS slug FROM programs)
SELECT live.org_id, live.slug, list_sort(list_distinct(list(l.program_name))) AS programs,
       CAST(count(DISTINCT l.program_name) AS INTEGER) AS program_count
FROM l JOIN live ON l.slug = live.slug GROUP BY live.org_id, live.slug
"""

BROKEN_PROGRAM_LINKS_SQL = _SLUG + """
WITH s AS (SELECT slug, bool_or(deleted_at IS NULL) AS live FROM orgs WHERE slug IS NOT NULL GROUP BY slug),
p AS (SELECT program_id, program_name, bank_link, bank_slug(bank_link) AS linked_slug FROM programs),
g AS (
  SELECT p.*, CASE WHEN bank_link IS NULL OR length(trim(bank_link)) = 0 THEN 'no_link'
                   WHEN linked_slug IS NULL THEN 'unparsable_link'
                   WHEN s.live IS NULL THEN 'org_not_found'
                   WHEN NOT s.live THEN 'org_deleted' END AS gap_type
  FROM p LEFT JOIN s ON s.slug = p.linked_slug)
SELECT program_id, program_name, bank_link, linked_slug, gap_type FROM g WHERE gap_type IS NOT NULL
"""

ROUND_TRIP_PARTNERS_SQL = """
WITH RECURSIVE n AS (
  SELECT id, parent_id, category = 'program' AND deleted_at IS NULL AS is_root, deleted_at IS NOT NULL AS gone
  FROM orgs),
walk(root_id, org_id, depth) AS (
  SELECT id, id, 0 FROM n WHERE is_root
  UNION ALL
  SELECT w.root_id, c.id, w.depth + 1
  FROM walk w JOIN n c ON c.parent_id = w.org_id
  WHERE NOT c.is_root AND NOT c.gone AND w.depth < 64),
d AS (SELECT source_event_id AS src, event_id AS dst, amount FROM disbursements
      WHERE aasm_state = 'deposited' AND source_event_id <> event_id),
o AS (SELECT w.root_id, d.dst AS partner_id, sum(d.amount) AS out_cents
      FROM d JOIN walk w ON w.org_id = d.src
      WHERE NOT EXISTS (SELECT 1 FROM walk x WHERE x.root_id = w.root_id AND x.org_id = d.dst)
      GROUP BY ALL),
i AS (SELECT w.root_id, d.src AS partner_id, sum(d.amount) AS in_cents
      FROM d JOIN walk w ON w.org_id = d.dst
      WHERE NOT EXISTS (SELECT 1 FROM walk x WHERE x.root_id = w.root_id AND x.org_id = d.src)
      GROUP BY ALL)
SELECT o.root_id, o.partner_id, orgs.slug AS partner_slug, CAST(o.out_cents AS BIGINT) AS out_cents,
       CAST(coalesce(i.in_cents, 0) AS BIGINT) AS in_cents
FROM o LEFT JOIN i USING (root_id, partner_id) JOIN orgs ON orgs.id = o.partner_id
WHERE o.out_cents > 0 AND coalesce(i.in_cents, 0) * 100 >= o.out_cents * 99
"""

WITHHOLD_PRIVATE_ORGS_SQL = """
WITH r AS (
  SELECT t.event_id AS org_id, t.id, t.amount_cents, t.memo, coalesce(o.is_public, false) AS pub
  FROM bank_transactions t JOIN orgs o ON o.id = t.event_id)
SELECT org_id, 'detail' AS kind, id AS transaction_id, amount_cents, memo, CAST(1 AS BIGINT) AS rows FROM r WHERE pub
UNION ALL
SELECT org_id, 'withheld', NULL, CAST(sum(amount_cents) AS BIGINT), NULL, CAST(count(*) AS BIGINT)
FROM r WHERE NOT pub GROUP BY org_id
"""

CLASSIFY_MEMO_VENDORS_SQL = """
WITH t AS (SELECT id, memo, concat_ws(' ', memo, friendly_memo, custom_memo) AS txt FROM bank_transactions)
SELECT id, memo,
  CASE WHEN regexp_matches(txt, '(?i)CLOUDHOST') THEN 'CloudHost'
       WHEN regexp_matches(txt, '(?i)AI-LAB') THEN 'AI-Lab'
       WHEN regexp_matches(txt, '(?i)BOUNTY PAYOUT') THEN 'Bounty payouts'
       WHEN regexp_matches(txt, '(?i)PRINTSHOP') THEN 'PrintShop'
       WHEN regexp_matches(txt, '(?i)POSTAL LABEL') THEN 'Postal service'
       WHEN regexp_matches(txt, '(?i)PIZZA|GROCERY') THEN 'Food vendors'
       WHEN regexp_matches(txt, '(?i)^\\s*FEE\\b') THEN 'Bank' END AS vendor,
  CASE WHEN regexp_matches(txt, '(?i)CLOUDHOST') THEN 'servers'
       WHEN regexp_matches(txt, '(?i)AI-LAB') THEN 'ai'
       WHEN regexp_matches(txt, '(?i)BOUNTY PAYOUT') THEN 'bounties'
       WHEN regexp_matches(txt, '(?i)PRINTSHOP') THEN 'printing'
       WHEN regexp_matches(txt, '(?i)POSTAL LABEL') THEN 'shipping'
       WHEN regexp_matches(txt, '(?i)PIZZA|GROCERY') THEN 'food'
       WHEN regexp_matches(txt, '(?i)^\\s*FEE\\b') THEN 'fees'
       WHEN regexp_matches(txt, '(?i)^\\s*TRANSFER:') THEN 'transfers'
       ELSE 'other' END AS category
FROM t
"""

TRANSACTION_DETAILS_SQL = """
WITH s AS (
  SELECT txn_code, count(*) AS leg_count, count(DISTINCT event_id) AS org_count, sum(amount_cents) AS net_cents,
         sum(CASE WHEN amount_cents < 0 THEN -amount_cents ELSE 0 END) AS outflow_cents, min(date) AS settled_date,
         arg_min(memo, id) AS first_memo, arg_min(source_type, id) AS source_type,
         max(subledger_id) AS card_subledger_id
  FROM bank_transactions WHERE txn_code IS NOT NULL GROUP BY txn_code),
p AS (
  SELECT txn_code, count(*) AS pending_count, count(declined_at) AS declined_count,
         bool_or(coalesce(fronted, false)) AS fronted, min(CAST(created_at AS DATE)) AS spent_date
  FROM pending_charges WHERE txn_code IS NOT NULL GROUP BY txn_code),
j AS (
  SELECT coalesce(s.txn_code, p.txn_code) AS txn_code, s.*, p.pending_count, p.declined_count, p.fronted,
         p.spent_date
  FROM s FULL JOIN p ON s.txn_code = p.txn_code),
r AS (
  SELECT j.*,
         CASE WHEN regexp_full_match(j.txn_code, 'TXN-[0-9]{3}-[0-9]+')
              THEN regexp_extract(j.txn_code, '^TXN-([0-9]{3})-', 1) END AS ref_type,
         CASE WHEN regexp_full_match(j.txn_code, 'TXN-[0-9]{3}-[0-9]+')
              THEN TRY_CAST(regexp_extract(j.txn_code, '-([0-9]+)$', 1) AS BIGINT) END AS ref_id
  FROM j)
SELECT r.txn_code, r.ref_type, r.ref_id, r.source_type,
       CAST(coalesce(r.leg_count, 0) AS BIGINT) AS leg_count, CAST(coalesce(r.org_count, 0) AS BIGINT) AS org_count,
       CAST(r.net_cents AS BIGINT) AS net_cents, CAST(r.outflow_cents AS BIGINT) AS outflow_cents,
       r.settled_date, r.spent_date,
       CAST(CASE WHEN r.settled_date - r.spent_date >= 0 THEN r.settled_date - r.spent_date END AS INTEGER)
         AS settled_after_days,
       CAST(coalesce(r.pending_count, 0) AS BIGINT) AS pending_count,
       CAST(coalesce(r.declined_count, 0) AS BIGINT) AS declined_count,
       coalesce(r.fronted, false) AS fronted,
       CASE WHEN r.ref_type = '100' THEN trim(r.first_memo) END AS merchant,
       CASE WHEN r.ref_type = '100' THEN r.card_subledger_id END AS card_subledger_id,
       d.source_event_id AS sender_org_id, d.event_id AS recipient_org_id, d.name AS transfer_memo,
       d.aasm_state AS transfer_state
FROM r LEFT JOIN disbursements d ON r.ref_type = '500' AND d.id = r.ref_id
"""

UNCLAIMED_NEIGHBOURS_SQL = """
WITH RECURSIVE n AS (
  SELECT id, parent_id, category = 'program' AND deleted_at IS NULL AS is_root, deleted_at IS NOT NULL AS gone
  FROM orgs),
walk(root_id, org_id, depth) AS (
  SELECT id, id, 0 FROM n WHERE is_root
  UNION ALL
  SELECT w.root_id, c.id, w.depth + 1
  FROM walk w JOIN n c ON c.parent_id = w.org_id
  WHERE NOT c.is_root AND NOT c.gone AND w.depth < 64),
u AS (
  SELECT id AS org_id, slug AS org_slug, name AS org_name, parent_id FROM orgs
  WHERE deleted_at IS NULL AND category = 'hq' AND id NOT IN (SELECT org_id FROM walk)),
par AS (
  SELECT o.parent_id AS org_id, 'parent_of_mapped_root' AS reason, list_sort(list_distinct(list(o.id))) AS related_root_ids,
         CAST(0 AS BIGINT) AS from_programs_cents, CAST(0 AS BIGINT) AS to_programs_cents
  FROM orgs o JOIN walk w ON w.root_id = o.id AND w.depth = 0
  WHERE o.parent_id IS NOT NULL GROUP BY o.parent_id),
d AS (SELECT source_event_id AS src, event_id AS dst, amount FROM disbursements
      WHERE aasm_state = 'deposited' AND source_event_id <> event_id),
f AS (
  SELECT d.dst AS org_id, w.root_id, d.amount AS a_from, 0 AS a_to FROM d JOIN walk w ON w.org_id = d.src
  WHERE d.dst NOT IN (SELECT org_id FROM walk)
  UNION ALL
  SELECT d.src, w.root_id, 0, d.amount FROM d JOIN walk w ON w.org_id = d.dst
  WHERE d.src NOT IN (SELECT org_id FROM walk)),
fr AS (
  SELECT org_id, list_sort(list_distinct(list(root_id))) AS related_root_ids,
         CAST(sum(a_from) AS BIGINT) AS from_programs_cents, CAST(sum(a_to) AS BIGINT) AS to_programs_cents
  FROM f GROUP BY org_id),
mr AS (
  SELECT org_id, CASE WHEN from_programs_cents >= to_programs_cents THEN 'funded_by_mapped_program'
                      ELSE 'funds_mapped_program' END AS reason,
         related_root_ids, from_programs_cents, to_programs_cents
  FROM fr WHERE from_programs_cents > 0 OR to_programs_cents > 0),
g AS (
  SELECT event_id AS org_id, CAST(sum(-amount_cents) AS BIGINT) AS gross FROM bank_transactions
  WHERE subledger_id IS NULL AND amount_cents < 0 GROUP BY event_id),
c AS (SELECT * FROM par UNION ALL SELECT * FROM mr)
SELECT c.org_id, u.org_slug, u.org_name, c.reason, c.related_root_ids, u.parent_id,
       coalesce(u.parent_id IN (SELECT org_id FROM walk), false) AS parent_is_mapped,
       c.from_programs_cents, c.to_programs_cents, CAST(coalesce(g.gross, 0) AS BIGINT) AS gross_outflow_cents
FROM c JOIN u ON u.org_id = c.org_id LEFT JOIN g ON g.org_id = c.org_id
"""
