"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the tables ``invoices``, ``payments``,
``notes``, ``rewrite_replies`` and ``review_decisions``; the test suite runs
it with DuckDB on the same Parquet files and compares the rows with the Spark
job's. DuckDB's regular expressions have ASCII-only word boundaries, so the
queries spell a boundary out as "start/end or a character that is not a
letter, digit or underscore".
"""

_NW = r"[^\p{L}\p{Nd}_]"
_WS = r"[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]"


def _invoice_ref(col: str) -> str:
    inv = rf"(?i)(?:^|{_NW})INV-?([0-9]{{8}})(?:$|{_NW})"
    word = rf"(?i)(?:^|{_NW})invoice{_WS}+([0-9]{{8}})(?:$|{_NW})"
    return (
        f"coalesce('INV-' || nullif(regexp_extract({col}, '{inv}', 1), ''), "
        f"'INV-' || nullif(regexp_extract({col}, '{word}', 1), ''))"
    )


def _po_ref(col: str) -> str:
    return f"nullif(regexp_extract({col}, 'PO-[0-9]{{8}}', 0), '')"


def _rule_status(col: str) -> str:
    eur = rf"(?:^|{_NW})EUR(?:$|{_NW})"
    return f"""CASE
      WHEN regexp_matches(coalesce({col}, ''), '(?i)twice|duplicate|same payment|accidentally') THEN 'Suspicious'
      WHEN regexp_matches(coalesce({col}, ''), '(?i)verify|manually review|{eur}|mismatch') THEN 'Needs Review'
      WHEN regexp_matches(coalesce({col}, ''), '(?i)partial|remaining balance|installment') THEN 'Partial Match'
      WHEN regexp_matches(coalesce({col}, ''), '(?i)confirmed|discount|payment applied|invoice.*paid') THEN 'Matched'
      ELSE 'Unmatched' END"""


# Building blocks: distinct rows, extracted references, links and invoice values.
_BASE = f"""
pd AS (SELECT min(seq) AS seq, payment_id, payment_date, payer_name, currency, amount, reference, received_at
       FROM payments GROUP BY ALL),
idd AS (SELECT min(seq) AS seq, invoice_id, vendor, po_number, invoice_date, due_date, currency, amount
        FROM invoices GROUP BY ALL),
inv1 AS (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY seq) = 1),
refs AS (SELECT *, {_invoice_ref('reference')} AS invoice_ref, {_po_ref('reference')} AS po_ref FROM pd),
pow AS (SELECT po_number, arg_max(invoice_id, seq) AS invoice_id FROM idd
        WHERE po_number IS NOT NULL GROUP BY po_number),
links AS (
  SELECT r.*,
         CASE WHEN i.invoice_id IS NOT NULL THEN i.invoice_id ELSE w.invoice_id END AS link_id,
         CASE WHEN i.invoice_id IS NOT NULL THEN 'id' WHEN w.invoice_id IS NOT NULL THEN 'po' END AS link_by
  FROM refs r
  LEFT JOIN (SELECT DISTINCT invoice_id FROM invoices) i ON r.invoice_ref = i.invoice_id
  LEFT JOIN pow w ON r.po_ref = w.po_number),
lp AS (
  SELECT l.seq, l.payment_id, l.payment_date, l.payer_name, l.currency AS paid_currency, l.amount AS paid_amount,
         l.reference, l.link_id AS invoice_id, l.link_by, v.vendor, v.po_number, v.invoice_date, v.due_date,
         v.currency AS invoice_currency, v.amount AS invoice_amount
  FROM links l JOIN inv1 v ON v.invoice_id = l.link_id)
"""

_NOTES = rf"""
rn AS (SELECT seq, source, text, {_invoice_ref("coalesce(text, '')")} AS n_inv, {_po_ref("coalesce(text, '')")} AS n_po
       FROM notes),
rn2 AS (SELECT *, CASE WHEN n_inv IS NOT NULL THEN 'invoice' WHEN n_po IS NOT NULL THEN 'po' ELSE 'vendor' END AS scope,
               coalesce(n_inv, n_po) AS route_key FROM rn),
ni0 AS (SELECT route_key, arg_max({{'t': text, 's': source}}, seq) AS n FROM rn2
        WHERE scope = 'invoice' GROUP BY route_key),
ni AS (SELECT route_key, n.t AS text, n.s AS source FROM ni0),
np0 AS (SELECT route_key, arg_max({{'t': text, 's': source}}, seq) AS n FROM rn2
        WHERE scope = 'po' GROUP BY route_key),
np AS (SELECT route_key, n.t AS text, n.s AS source FROM np0),
tok AS (SELECT invoice_id, po_number,
               nullif(lower(regexp_extract(vendor, '[^\s\x{{0B}}\p{{Z}}\x{{85}}\x{{1C}}-\x{{1F}}]+', 0)), '') AS token
        FROM inv1),
nv0 AS (SELECT t.invoice_id, t.token, arg_min({{'t': n.text, 's': n.source}}, n.seq) AS n, min(n.seq) AS note_seq
        FROM tok t JOIN rn2 n ON n.scope = 'vendor' AND n.text IS NOT NULL AND t.token IS NOT NULL
             AND contains(lower(n.text), t.token)
        GROUP BY t.invoice_id, t.token),
nv AS (SELECT invoice_id, token, n.t AS text, n.s AS source, note_seq FROM nv0),
att AS (SELECT t.invoice_id,
               CASE WHEN ni.route_key IS NOT NULL THEN ni.text WHEN np.route_key IS NOT NULL THEN np.text ELSE nv.text END AS note_text,
               CASE WHEN ni.route_key IS NOT NULL THEN ni.source WHEN np.route_key IS NOT NULL THEN np.source ELSE nv.source END AS note_source,
               CASE WHEN ni.route_key IS NOT NULL THEN 'invoice' WHEN np.route_key IS NOT NULL THEN 'po'
                    WHEN nv.invoice_id IS NOT NULL THEN 'vendor' END AS note_scope
        FROM tok t LEFT JOIN ni ON ni.route_key = t.invoice_id LEFT JOIN np ON np.route_key = t.po_number
        LEFT JOIN nv ON nv.invoice_id = t.invoice_id)
"""

_CASES = f"""
cases AS (
  SELECT l.seq AS payment_seq, v.invoice_id, v.vendor, v.po_number, v.due_date, v.currency AS invoice_currency,
         v.amount AS invoice_amount, l.payment_id, l.payment_date, l.payer_name, l.reference,
         l.currency AS paid_currency, l.amount AS paid_amount, a.note_text, a.note_source
  FROM links l LEFT JOIN inv1 v ON v.invoice_id = l.link_id LEFT JOIN att a ON a.invoice_id = l.link_id
  UNION ALL
  SELECT NULL, v.invoice_id, v.vendor, v.po_number, v.due_date, v.currency, v.amount, NULL, NULL, NULL, NULL,
         NULL, NULL, a.note_text, a.note_source
  FROM inv1 v LEFT JOIN att a ON a.invoice_id = v.invoice_id
  WHERE v.invoice_id NOT IN (SELECT link_id FROM links WHERE link_id IS NOT NULL)),
cases2 AS (SELECT *, coalesce(reference, '') || coalesce(note_text, '') AS evidence,
                  coalesce(payment_date > due_date, false) AS is_late FROM cases),
cls AS (SELECT *, CASE
    WHEN invoice_id IS NULL OR payment_id IS NULL THEN 'Unmatched'
    WHEN ({_rule_status('evidence')}) <> 'Unmatched' THEN ({_rule_status('evidence')})
    WHEN is_late THEN 'Needs Review'
    WHEN NOT coalesce(invoice_currency = paid_currency, false) THEN 'Needs Review'
    WHEN coalesce(payer_name = 'Unknown Vendor', false) THEN 'Needs Review'
    WHEN invoice_amount IS NOT NULL AND paid_amount IS NOT NULL AND paid_amount < invoice_amount THEN 'Partial Match'
    WHEN invoice_amount IS NULL OR paid_amount IS NULL OR paid_amount > invoice_amount THEN 'Needs Review'
    ELSE 'Matched' END AS status FROM cases2),
bal AS (SELECT *, CASE WHEN invoice_id IS NULL OR payment_id IS NULL THEN NULL
                       WHEN status = 'Matched' THEN 0::DECIMAL(18,2)
                       ELSE (invoice_amount - paid_amount)::DECIMAL(18,2) END AS remaining_balance FROM cls),
recs AS (
  SELECT invoice_id, f.s AS status, ids AS matched_payment_ids, f.b AS remaining_balance FROM (
    SELECT invoice_id, arg_min({{'s': status, 'b': remaining_balance}}, coalesce(payment_seq, -1)) AS f,
           coalesce(list(payment_id ORDER BY payment_seq) FILTER (WHERE payment_seq IS NOT NULL), []) AS ids
    FROM bal WHERE invoice_id IS NOT NULL GROUP BY invoice_id)
  UNION ALL
  SELECT NULL, 'Unmatched', [payment_id], NULL FROM bal WHERE invoice_id IS NULL)
"""

_ACTION = """CASE status WHEN 'Matched' THEN 'Auto-match' WHEN 'Partial Match' THEN 'Keep invoice open'
  WHEN 'Needs Review' THEN 'Manual review required' WHEN 'Suspicious' THEN 'Manual review required'
  WHEN 'Unmatched' THEN 'Investigate unmatched payment' END"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(b.strip() for b in blocks) + "\n"


DEDUP_INVOICES_SQL = _with(_BASE) + "SELECT * FROM idd"
DEDUP_PAYMENTS_SQL = _with(_BASE) + "SELECT * FROM pd"

EXTRACT_INVOICE_ID_SQL = f"SELECT seq, payment_id, {_invoice_ref('reference')} AS invoice_ref FROM payments"
EXTRACT_PO_NUMBER_SQL = f"SELECT seq, payment_id, {_po_ref('reference')} AS po_ref FROM payments"
ROUTE_NOTES_SQL = _with(_NOTES) + "SELECT seq, scope, route_key FROM rn2"

MATCH_BY_INVOICE_ID_SQL = _with(_BASE) + "SELECT seq, payment_id, CASE WHEN link_by = 'id' THEN link_id END AS invoice_id FROM links"
MATCH_BY_PO_FALLBACK_SQL = _with(_BASE) + "SELECT seq, payment_id, link_id AS invoice_id, link_by FROM links"
ORPHAN_PAYMENTS_SQL = _with(_BASE) + (
    "SELECT seq, payment_id, payer_name, currency, amount, reference FROM links WHERE link_id IS NULL"
)
UNPAID_INVOICES_SQL = _with(_BASE) + """SELECT invoice_id, vendor, currency, amount, due_date FROM inv1
WHERE invoice_id NOT IN (SELECT link_id FROM links WHERE link_id IS NOT NULL)"""
PAYMENTS_PER_INVOICE_SQL = _with(_BASE) + """SELECT invoice_id, count(*) AS payment_count,
  list(payment_id ORDER BY seq) AS payment_ids FROM lp GROUP BY invoice_id"""
LATE_PAYMENT_SQL = _with(_BASE) + """SELECT seq, payment_id, invoice_id,
  coalesce(payment_date > due_date, false) AS is_late FROM lp"""
RAW_BALANCE_SQL = _with(_BASE) + """SELECT seq, payment_id, invoice_id,
  (invoice_amount - paid_amount)::DECIMAL(18,2) AS balance FROM lp"""
CURRENCY_MISMATCH_LINKS_SQL = _with(_BASE) + """SELECT seq, payment_id, invoice_id, invoice_currency, paid_currency
FROM lp WHERE NOT coalesce(invoice_currency = paid_currency, false)"""
UNKNOWN_PAYER_LINKS_SQL = _with(_BASE) + """SELECT seq, payment_id, invoice_id, link_by, vendor
FROM lp WHERE payer_name = 'Unknown Vendor'"""
LATE_RATE_BY_VENDOR_SQL = _with(_BASE) + """SELECT vendor, count(*) AS linked_payments,
  count(*) FILTER (WHERE coalesce(payment_date > due_date, false)) AS late_payments,
  count(*) FILTER (WHERE coalesce(payment_date > due_date, false)) / count(*) AS late_share
FROM lp GROUP BY vendor"""
PAID_TO_DATE_SQL = _with(_BASE) + """SELECT v.invoice_id, v.currency, v.amount,
  count(l.seq) AS payment_count,
  coalesce(sum(l.paid_amount) FILTER (WHERE l.paid_currency = v.currency), 0)::DECIMAL(18,2) AS paid_amount,
  count(l.seq) FILTER (WHERE NOT coalesce(l.paid_currency = v.currency, false) OR l.paid_amount IS NULL)
    AS other_currency_count,
  (v.amount - coalesce(sum(l.paid_amount) FILTER (WHERE l.paid_currency = v.currency), 0))::DECIMAL(18,2)
    AS open_amount
FROM inv1 v LEFT JOIN lp l ON l.invoice_id = v.invoice_id GROUP BY v.invoice_id, v.currency, v.amount"""
OVERPAID_INVOICES_SQL = f"""WITH p AS ({PAID_TO_DATE_SQL})
SELECT invoice_id, amount, paid_amount, (paid_amount - amount)::DECIMAL(18,2) AS excess
FROM p WHERE amount IS NOT NULL AND paid_amount > amount"""
DUPLICATE_PAYMENT_CANDIDATES_SQL = _with(_BASE) + """SELECT invoice_id, count(*) AS full_payment_count,
  list(payment_id ORDER BY seq) AS payment_ids FROM lp
WHERE paid_amount IS NOT NULL AND paid_amount = invoice_amount AND paid_currency = invoice_currency
GROUP BY invoice_id HAVING count(*) >= 2"""
VENDOR_PAYMENT_SUMMARY_SQL = _with(_BASE) + """, per AS (SELECT invoice_id, count(*) AS n, sum(paid_amount) AS paid
  FROM lp GROUP BY invoice_id)
SELECT v.vendor, v.currency, count(*) AS invoice_count, coalesce(sum(v.amount), 0)::DECIMAL(18,2) AS invoiced_total,
  count(per.invoice_id) AS paid_invoice_count, coalesce(sum(per.n), 0)::BIGINT AS payment_count,
  coalesce(sum(per.paid), 0)::DECIMAL(18,2) AS paid_total
FROM inv1 v LEFT JOIN per ON per.invoice_id = v.invoice_id GROUP BY v.vendor, v.currency"""
UNKNOWN_INVOICE_REFERENCES_SQL = _with(_BASE) + """SELECT seq, payment_id, invoice_ref, po_ref,
  coalesce(po_ref IN (SELECT po_number FROM invoices WHERE po_number IS NOT NULL), false) AS po_links
FROM refs WHERE invoice_ref IS NOT NULL AND invoice_ref NOT IN (SELECT invoice_id FROM invoices)"""
SHARED_PO_NUMBERS_SQL = _with(_BASE) + """SELECT po_number, count(DISTINCT invoice_id) AS invoice_count,
  arg_max(invoice_id, seq) AS winning_invoice_id FROM idd WHERE po_number IS NOT NULL
GROUP BY po_number HAVING count(DISTINCT invoice_id) >= 2"""
CONFLICTING_INVOICE_ROWS_SQL = _with(_BASE) + """SELECT invoice_id, count(*) AS variant_count, min(seq) AS kept_seq,
  count(DISTINCT coalesce(amount::VARCHAR, '<null>')) > 1 AS amounts_differ
FROM idd GROUP BY invoice_id HAVING count(*) >= 2"""
MONTHLY_RECEIPTS_SQL = _with(_BASE) + """SELECT date_trunc('month', payment_date)::DATE AS month, currency,
  count(*) AS payment_count, coalesce(sum(amount), 0)::DECIMAL(18,2) AS total_amount
FROM pd WHERE payment_date IS NOT NULL GROUP BY ALL"""
LATE_ARRIVALS_SQL = _with(_BASE) + """SELECT seq, payment_id, payment_date, received_at,
  (received_at::DATE - payment_date)::INTEGER AS days_late
FROM pd WHERE payment_date IS NOT NULL AND received_at >= (payment_date + INTERVAL 8 DAY)"""
TOP_PAYERS_SQL = _with(_BASE) + """, t AS (SELECT currency, payer_name, count(*) AS payment_count,
  sum(amount)::DECIMAL(18,2) AS total_amount FROM pd
  WHERE payer_name IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL GROUP BY currency, payer_name)
SELECT currency, rank::INTEGER AS rank, payer_name, payment_count, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY currency ORDER BY total_amount DESC, payer_name) AS rank
  FROM t) WHERE rank <= 10"""
INVOICE_AGING_SQL = _with(_BASE) + """, u AS (SELECT * FROM inv1
  WHERE invoice_id NOT IN (SELECT link_id FROM links WHERE link_id IS NOT NULL)
    AND due_date IS NOT NULL AND amount IS NOT NULL),
b AS (SELECT *, DATE '2026-01-31' - due_date AS d FROM u)
SELECT currency, CASE WHEN d <= 0 THEN 'not_due' WHEN d <= 30 THEN '1_30' WHEN d <= 60 THEN '31_60'
  WHEN d <= 90 THEN '61_90' ELSE 'over_90' END AS band, count(*) AS invoice_count,
  sum(amount)::DECIMAL(18,2) AS total_amount FROM b GROUP BY ALL"""
_PRIMARY_FORM = rf"(?i)(?:^|{_NW})INV(-?)([0-9]{{8}})(?:$|{_NW})"
REFERENCE_FORMS_SQL = f"""SELECT form, count(*) AS row_count FROM (SELECT CASE
  WHEN reference IS NULL OR reference = '' THEN 'none'
  WHEN regexp_extract(reference, '{_PRIMARY_FORM}', 2) <> '' THEN
    CASE WHEN regexp_extract(reference, '{_PRIMARY_FORM}', 1) = '-' THEN 'dashed' ELSE 'undashed' END
  WHEN {_invoice_ref('reference')} IS NOT NULL THEN 'word'
  WHEN {_po_ref('reference')} IS NOT NULL THEN 'po_only'
  ELSE 'other' END AS form FROM payments) GROUP BY form"""
CLASSIFY_TEXT_SQL = f"""SELECT 'payments' AS source_table, seq, {_rule_status('reference')} AS status FROM payments
UNION ALL SELECT 'notes', seq, {_rule_status('text')} FROM notes"""
SUGGESTED_ACTION_SQL = f"SELECT *, {_ACTION} AS action FROM ({CLASSIFY_TEXT_SQL})"
NOTES_BY_INVOICE_SQL = _with(_BASE, _NOTES) + """SELECT t.invoice_id, ni.text AS note_text, ni.source AS note_source
FROM tok t JOIN ni ON ni.route_key = t.invoice_id"""
NOTES_BY_PO_SQL = _with(_BASE, _NOTES) + """SELECT t.invoice_id, t.po_number, np.text AS note_text, np.source AS note_source
FROM tok t JOIN np ON np.route_key = t.po_number"""
NOTES_BY_VENDOR_SQL = _with(_BASE, _NOTES) + """SELECT invoice_id, token AS vendor_token, text AS note_text,
  source AS note_source FROM nv"""
ATTACH_NOTES_SQL = _with(_BASE, _NOTES) + "SELECT * FROM att WHERE note_scope IS NOT NULL"
DROPPED_NOTES_SQL = _with(_BASE, _NOTES) + """SELECT seq, 'unknown_invoice' AS reason, text FROM rn2
  WHERE scope = 'invoice' AND route_key NOT IN (SELECT invoice_id FROM invoices)
UNION ALL SELECT seq, 'unknown_po', text FROM rn2
  WHERE scope = 'po' AND route_key NOT IN (SELECT po_number FROM invoices WHERE po_number IS NOT NULL)
UNION ALL SELECT seq, 'no_vendor', text FROM rn2
  WHERE scope = 'vendor' AND seq NOT IN (SELECT note_seq FROM nv)"""
EVIDENCE_TEXT_SQL = _with(_BASE, _NOTES) + f"""SELECT p.seq, p.payment_id,
  coalesce(p.reference, '') || coalesce(ni.text, '') AS evidence
FROM payments p LEFT JOIN ni ON ni.route_key = {_invoice_ref('p.reference')}"""

BUILD_CASES_SQL = _with(_BASE, _NOTES, _CASES) + """SELECT payment_seq, invoice_id, vendor, po_number, due_date,
  invoice_currency, invoice_amount, payment_id, payment_date, payer_name, reference, paid_currency, paid_amount,
  note_text, note_source, evidence, is_late FROM cases2"""
CLASSIFY_CASES_SQL = _with(_BASE, _NOTES, _CASES) + "SELECT payment_seq, invoice_id, status FROM cls"
REMAINING_BALANCE_SQL = _with(_BASE, _NOTES, _CASES) + "SELECT payment_seq, invoice_id, remaining_balance FROM bal"
STATUS_COUNTS_SQL = _with(_BASE, _NOTES, _CASES) + f"""SELECT status, {_ACTION} AS suggested_action,
  count(*) AS record_count, sum(len(matched_payment_ids))::BIGINT AS payment_count,
  coalesce(sum(remaining_balance), 0)::DECIMAL(18,2) AS balance_total FROM recs GROUP BY status"""
VENDOR_EXPOSURE_SQL = _with(_BASE, _NOTES, _CASES) + """SELECT v.vendor, v.currency, r.status,
  count(*) AS invoice_count, coalesce(sum(r.remaining_balance), 0)::DECIMAL(18,2) AS open_balance
FROM recs r JOIN inv1 v ON v.invoice_id = r.invoice_id GROUP BY ALL"""
REWRITE_REPLY_CHECK_SQL = """WITH good AS (SELECT batch_id FROM rewrite_replies GROUP BY batch_id
  HAVING bool_and(coalesce(batch_status = 'ok', false) AND key IS NOT NULL AND explanation IS NOT NULL)),
keys AS (SELECT payment_id AS key FROM payments UNION SELECT invoice_id FROM invoices)
SELECT key, arg_max(explanation, (batch_id, item_no)) AS explanation, max(batch_id) AS batch_id
FROM rewrite_replies WHERE batch_id IN (SELECT batch_id FROM good) AND key IN (SELECT key FROM keys)
GROUP BY key"""
REVIEW_AGREEMENT_SQL = _with(_BASE) + """, v AS (SELECT * FROM review_decisions
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY decided_at DESC, decision_id DESC) = 1),
l1 AS (SELECT * FROM links QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY seq) = 1)
SELECT coalesce(l1.link_by, 'none') AS link_by, v.decision, count(*) AS payments,
  count(*) FILTER (WHERE l1.link_id = v.invoice_id OR (l1.link_id IS NULL AND v.invoice_id IS NULL)) AS same_invoice
FROM v LEFT JOIN l1 ON l1.payment_id = v.payment_id GROUP BY ALL"""
VENDOR_STATEMENT_SQL = _with(_BASE) + """, post AS (
  SELECT 'invoice' AS kind, seq, vendor, currency, invoice_date AS posting_date, invoice_id, NULL AS payment_id, amount FROM inv1
  UNION ALL SELECT 'payment', l.seq, v.vendor, l.currency, coalesce(l.payment_date, l.received_at::DATE), v.invoice_id, l.payment_id, -l.amount
  FROM links l JOIN inv1 v ON v.invoice_id = l.link_id)
SELECT *, sum(amount) OVER (PARTITION BY vendor, currency ORDER BY posting_date, kind, seq)::DECIMAL(28,2) AS balance
FROM post WHERE amount IS NOT NULL"""
_PLAIN = "trim(regexp_replace(lower({}), ' +', ' ', 'g'))"
APPLY_ON_ACCOUNT_SQL = f"""WITH p AS (SELECT *, sum(amount) OVER (PARTITION BY payer, currency ORDER BY seq) AS stop FROM (
  SELECT seq, payment_id, currency, amount, nullif({_PLAIN.format("payer_name")}, '') AS payer FROM ({ORPHAN_PAYMENTS_SQL}) WHERE amount > 0)),
i AS (SELECT *, sum(owed) OVER (PARTITION BY payer, currency ORDER BY invoice_date, seq) AS stop FROM (
  SELECT o.invoice_id, o.currency, o.open_amount AS owed, v.invoice_date, v.seq, nullif({_PLAIN.format("v.vendor")}, '') AS payer
  FROM ({PAID_TO_DATE_SQL}) o JOIN (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY seq) = 1) v
    ON v.invoice_id = o.invoice_id WHERE o.open_amount > 0)),
used AS (SELECT p.seq, p.payment_id, i.invoice_id, (least(p.stop, i.stop) - greatest(p.stop - p.amount, i.stop - i.owed))::DECIMAL(18,2) AS applied_amount,
  (i.stop - least(p.stop, i.stop))::DECIMAL(18,2) AS open_after
  FROM p JOIN i ON i.payer = p.payer AND i.currency = p.currency AND p.stop > i.stop - i.owed AND i.stop > p.stop - p.amount)
SELECT * FROM used UNION ALL
SELECT p.seq, p.payment_id, NULL, (p.amount - coalesce(u.used, 0))::DECIMAL(18,2), NULL
FROM p LEFT JOIN (SELECT seq, sum(applied_amount) AS used FROM used GROUP BY seq) u ON u.seq = p.seq WHERE p.amount > coalesce(u.used, 0)"""
RECEIPTS_REPORT_SQL = _with(_BASE) + """, r AS (SELECT l.currency, date_trunc('month', l.payment_date)::DATE AS month, v.vendor, l.amount
  FROM links l LEFT JOIN inv1 v ON v.invoice_id = l.link_id WHERE l.payment_date IS NOT NULL)
SELECT CASE grouping(month, vendor) WHEN 0 THEN 'detail' WHEN 1 THEN 'month' WHEN 2 THEN 'vendor' ELSE 'total' END AS level,
  currency, month, vendor, count(*) AS payment_count, coalesce(sum(amount), 0)::DECIMAL(18,2) AS total_amount
FROM r GROUP BY GROUPING SETS ((currency, month, vendor), (currency, month), (currency, vendor), (currency))"""
REPEAT_PAYMENTS_SQL = _with(_BASE) + f""", p AS (SELECT *, {_PLAIN.format("payer_name")} AS payer FROM links
  WHERE payment_date IS NOT NULL AND currency IS NOT NULL AND amount > 0)
SELECT a.seq AS first_seq, b.seq AS second_seq, a.payment_id AS first_payment_id, b.payment_id AS second_payment_id,
  abs(a.payment_date - b.payment_date)::INTEGER AS days_apart, coalesce(a.link_id = b.link_id, false) AS same_invoice
FROM p a JOIN p b ON a.payer = b.payer AND a.payer <> '' AND a.currency = b.currency AND a.amount = b.amount
WHERE a.seq < b.seq AND a.payment_id <> b.payment_id AND abs(a.payment_date - b.payment_date) <= 7"""
_LETTERS = r"regexp_extract_all(coalesce({}, ''), '\p{{L}}+')"
KEYWORD_CANDIDATES_SQL = _with(_BASE, _NOTES, _CASES) + f""", v AS (SELECT payment_id, decision FROM review_decisions
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY decided_at DESC, decision_id DESC) = 1),
k AS (SELECT (v.decision = 'reject')::INTEGER AS rejected,
  list_distinct(list_transform({_LETTERS.format("reference")} || {_LETTERS.format("note_text")}, lambda w: lower(w))) AS words
  FROM cases2 c JOIN v ON v.payment_id = c.payment_id WHERE c.invoice_id IS NOT NULL AND ({_rule_status('evidence')}) = 'Unmatched')
SELECT word, count(*) AS cases, sum(rejected)::BIGINT AS rejected, sum(rejected) / count(*) / nullif((SELECT avg(rejected) FROM k), 0) AS lift
FROM (SELECT unnest(words) AS word, rejected FROM k) GROUP BY word"""
OVERDUE_ALERTS_SQL = _with(_BASE) + """SELECT invoice_id, vendor, due_date, currency, amount, (due_date + INTERVAL 1 DAY)::TIMESTAMP AS alert_at FROM inv1
WHERE due_date + INTERVAL 1 DAY <= (SELECT max(received_at) FROM payments)
  AND NOT EXISTS (SELECT 1 FROM links WHERE link_id = inv1.invoice_id AND received_at < inv1.due_date + INTERVAL 1 DAY)"""
REVIEW_AUDIT_TRAIL_SQL = _with(_BASE) + """, d AS (SELECT *, CASE decision WHEN 'accept' THEN 'approved' ELSE 'rejected' END AS state,
  CASE WHEN decision = 'accept' AND invoice_id IN (SELECT invoice_id FROM invoices) THEN invoice_id END AS target,
  row_number() OVER w AS step FROM review_decisions WINDOW w AS (PARTITION BY payment_id ORDER BY decided_at, decision_id)),
l1 AS (SELECT * FROM links QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY seq) = 1),
c AS (SELECT d.*, coalesce(b.state, 'open') AS state_before, CASE WHEN d.step = 1 THEN l1.link_id ELSE b.target END AS invoice_before
  FROM d LEFT JOIN d b ON b.payment_id = d.payment_id AND b.step = d.step - 1 LEFT JOIN l1 ON l1.payment_id = d.payment_id)
SELECT decision_id, payment_id, decided_at, reviewer, decision, state_before, state AS state_after, invoice_before, target AS invoice_after,
  invoice_before IS DISTINCT FROM target AS link_changed FROM c"""
_REVIEWED = """
v AS (SELECT *, CASE WHEN decision = 'accept' AND invoice_id IN (SELECT invoice_id FROM invoices) THEN invoice_id END AS target FROM review_decisions
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY decided_at DESC, decision_id DESC) = 1),
links AS (SELECT a.* REPLACE (CASE WHEN v.payment_id IS NULL THEN a.link_id ELSE v.target END AS link_id), v.decision
  FROM automatic a LEFT JOIN v ON v.payment_id = a.payment_id)
"""
#: Everything but the confidence, which needs the similarity of names.
RECONCILE_REVIEWED_SQL = _with(_BASE.partition("lp AS (")[0].replace("links AS (", "automatic AS (").rstrip().rstrip(","), _REVIEWED, _NOTES, _CASES) + f""", states AS (
  SELECT link_id, CASE WHEN link_id IS NULL THEN seq END AS seq, CASE WHEN bool_or(decision IS NULL) THEN 'open'
    WHEN bool_or(decision = 'reject') THEN 'rejected' ELSE 'approved' END AS review_state FROM links GROUP BY ALL),
r AS (SELECT CASE WHEN invoice_id IS NULL THEN payment_seq END AS payment_seq, invoice_id, arg_min({{'s': status, 'b': remaining_balance}}, coalesce(payment_seq, -1)) AS f,
    coalesce(list(payment_id ORDER BY payment_seq) FILTER (WHERE payment_id IS NOT NULL), []) AS matched_payment_ids FROM bal GROUP BY ALL),
rs AS (SELECT *, f.s AS status FROM r)
SELECT payment_seq, invoice_id, matched_payment_ids, status, f.b AS remaining_balance, {_ACTION} AS suggested_action, coalesce(review_state, 'open') AS review_state
FROM rs LEFT JOIN states ON states.link_id IS NOT DISTINCT FROM rs.invoice_id AND states.seq IS NOT DISTINCT FROM rs.payment_seq"""
REFERENCE_PROFILE_SQL = rf"""SELECT seq, reference,
  nullif(regexp_extract(reference, 'INV-[0-9]{{8}}', 0), '') AS dashed_id,
  nullif(regexp_extract(reference, '(?:^|{_NW})([0-9]{{8}})(?:$|{_NW})', 1), '') AS bare_digits,
  nullif(regexp_extract(reference, 'PO-[0-9]{{8}}', 0), '') AS po,
  nullif(regexp_extract(reference, '(?i)(?:^|{_NW})(invoice)(?:$|{_NW})', 1), '') AS invoice_word,
  nullif(regexp_extract(reference, '(?i)(?:^|{_NW})(INV[0-9]{{8}})(?:$|{_NW})', 1), '') AS undashed_id
FROM payments"""
EXTRACT_IDS_LENIENT_SQL = r"""SELECT seq,
  CASE WHEN w AND d THEN 'INV-' || nullif(regexp_extract(reference, '(?:^|[^0-9])([0-9]{8})(?:$|[^0-9])', 1), '')
       ELSE 'INV-' || nullif(regexp_extract(reference, '(?i)(?:^|[^\p{L}\p{Nd}_])INV-?([0-9]{8})(?:$|[^0-9])', 1), '')
  END AS invoice_ref,
  nullif(regexp_extract(reference, 'PO-[0-9]{8}', 0), '') AS po_ref, w AS has_invoice_word, d AS has_isolated_digits
FROM (SELECT *, coalesce(regexp_matches(reference, '(?i)(?:^|[^\p{L}\p{Nd}_])invoice(?:$|[^\p{L}\p{Nd}_])'), false) AS w,
             coalesce(regexp_matches(reference, '(?:^|[^0-9])[0-9]{8}(?:$|[^0-9])'), false) AS d FROM payments)"""
_LENIENT = r"""
lr AS (SELECT *, CASE WHEN coalesce(regexp_matches(reference, '(?i)(?:^|[^\p{L}\p{Nd}_])invoice(?:$|[^\p{L}\p{Nd}_])'), false)
    AND coalesce(regexp_matches(reference, '(?:^|[^0-9])[0-9]{8}(?:$|[^0-9])'), false)
  THEN 'INV-' || nullif(regexp_extract(reference, '(?:^|[^0-9])([0-9]{8})(?:$|[^0-9])', 1), '')
  ELSE 'INV-' || nullif(regexp_extract(reference, '(?i)(?:^|[^\p{L}\p{Nd}_])INV-?([0-9]{8})(?:$|[^0-9])', 1), '') END AS ir,
  nullif(regexp_extract(reference, 'PO-[0-9]{8}', 0), '') AS pr FROM pd),
icm AS (SELECT i.invoice_id, coalesce(a.payment_id, b.payment_id) AS payment_id,
  coalesce(a.payer_name, b.payer_name) AS payer_name, coalesce(a.currency, b.currency) AS paid_currency,
  coalesce(a.amount, b.amount) AS paid_amount, coalesce(a.payment_date, b.payment_date) AS payment_date,
  coalesce(coalesce(a.payment_date, b.payment_date) > i.due_date, false) AS is_late
  FROM idd i LEFT JOIN lr a ON a.ir = i.invoice_id LEFT JOIN lr b ON b.pr = i.po_number)
"""
INVOICE_CENTRIC_MATCH_SQL = _with(_BASE, _LENIENT) + "SELECT * FROM icm"
NOTES_FANOUT_JOIN_SQL = _with(_BASE, _LENIENT, _NOTES) + rf""", wide AS (
  SELECT i.invoice_id, i.vendor, i.po_number, coalesce(a.payment_id, b.payment_id) AS payment_id, coalesce(a.payer_name, b.payer_name) AS payer_name,
    coalesce(a.currency, b.currency) AS paid_currency, coalesce(a.amount, b.amount) AS paid_amount, coalesce(a.reference, b.reference) AS reference
  FROM idd i LEFT JOIN lr a ON a.ir = i.invoice_id LEFT JOIN lr b ON b.pr = i.po_number),
ln AS (SELECT *, 'INV-' || nullif(regexp_extract(text, '(?i)(?:^|{_NW})INV-?([0-9]{{8}})(?:$|[^0-9])', 1), '') AS i, {_po_ref('text')} AS p FROM notes),
fan AS (SELECT w.*, CASE WHEN x.seq IS NOT NULL THEN x.text ELSE y.text END AS note_text, CASE WHEN x.seq IS NOT NULL THEN x.source ELSE y.source END AS note_source,
  nullif(lower(regexp_extract(vendor, '[^\s\x{{0B}}\p{{Z}}\x{{85}}\x{{1C}}-\x{{1F}}]+', 0)), '') AS token
  FROM wide w LEFT JOIN ln x ON x.i = w.invoice_id LEFT JOIN ln y ON y.p = w.po_number),
tn AS (SELECT t.token, arg_min({{'t': n.text, 's': n.source}}, n.seq) AS n FROM (SELECT DISTINCT token FROM fan WHERE token IS NOT NULL) t
  JOIN ln n ON n.i IS NULL AND n.p IS NULL AND contains(lower(n.text), t.token) GROUP BY t.token),
filled AS (SELECT fan.* REPLACE (CASE WHEN note_text IS NULL THEN tn.n.t ELSE note_text END AS note_text,
  CASE WHEN note_text IS NULL THEN tn.n.s ELSE note_source END AS note_source) FROM fan LEFT JOIN tn ON tn.token = fan.token)
SELECT invoice_id, payment_id, payer_name, paid_currency, paid_amount, note_text, note_source, coalesce(reference, '') || coalesce(note_text, '') AS evidence FROM filled"""
APPEND_ORPHANS_SQL = _with(_BASE, _LENIENT) + """SELECT payment_id, payer_name, currency AS paid_currency,
  amount AS paid_amount, reference, 'Unmatched' AS status
FROM pd WHERE payment_id NOT IN (SELECT payment_id FROM icm WHERE payment_id IS NOT NULL)"""
DAILY_RECEIPTS_SQL = _with(_BASE) + """SELECT payment_date AS day, currency, count(*) AS payment_count,
  coalesce(sum(amount), 0)::DECIMAL(18,2) AS total_amount
FROM pd WHERE payment_date IS NOT NULL AND received_at < payment_date + INTERVAL 8 DAY GROUP BY ALL"""
QUARANTINE_INVOICES_SQL = """SELECT seq, invoice_id, CASE
    WHEN invoice_id IS NULL OR NOT regexp_full_match(invoice_id, 'INV-[0-9]{8}') THEN 'bad_id'
    WHEN amount IS NULL THEN 'no_amount'
    WHEN currency IS NULL OR NOT regexp_full_match(currency, '[A-Z]{3}') THEN 'bad_currency'
    WHEN due_date IS NULL OR due_date < invoice_date THEN 'bad_due_date' END AS reason
FROM invoices WHERE reason IS NOT NULL"""
QUARANTINE_PAYMENTS_SQL = """SELECT seq, payment_id, CASE
    WHEN payment_id IS NULL OR NOT regexp_full_match(payment_id, 'PAY-[0-9]{10}') THEN 'bad_id'
    WHEN payment_date IS NULL THEN 'no_date'
    WHEN amount IS NULL THEN 'no_amount'
    WHEN currency IS NULL OR NOT regexp_full_match(currency, '[A-Z]{3}') THEN 'bad_currency' END AS reason
FROM payments WHERE reason IS NOT NULL"""
ORPHAN_RECORDS_SQL = _with(_BASE) + """SELECT seq AS payment_seq, NULL::VARCHAR AS invoice_id, [payment_id] AS matched_payment_ids,
  'Unmatched' AS status, 0.2::DOUBLE AS confidence, NULL::DECIMAL(18,2) AS remaining_balance,
  'Investigate unmatched payment' AS suggested_action,
  CASE WHEN payer_name IS NULL THEN 'No payment could be matched to this invoice.'
       ELSE 'Payment ' || payment_id || ' from ''' || payer_name || ''' (' || coalesce(amount::VARCHAR, '') || ' '
            || coalesce(currency, '') || ') has no matching invoice (ref: ''' || coalesce(reference, '') || ''').' END
    AS explanation
FROM links WHERE link_id IS NULL"""
SCAN_INVOICES_SQL = """SELECT nullif(invoice_id, '') AS invoice_id, nullif(vendor, '') AS vendor,
  nullif(po_number, '') AS po_number, invoice_date, due_date, nullif(currency, '') AS currency, amount FROM invoices"""
SCAN_PAYMENTS_SQL = """SELECT nullif(payment_id, '') AS payment_id, payment_date, nullif(payer_name, '') AS payer_name,
  nullif(currency, '') AS currency, amount, nullif(reference, '') AS reference, received_at FROM payments"""
SCAN_NOTES_SQL = "SELECT source, text FROM notes"
WRITE_RECORDS_SQL = """SELECT invoice_id, []::VARCHAR[] AS matched_payment_ids, 'Unmatched' AS status,
  0.2::DOUBLE AS confidence, NULL::DECIMAL(18,2) AS remaining_balance,
  'Investigate unmatched payment' AS suggested_action, arg_min({'v': vendor}, seq).v AS explanation
FROM invoices GROUP BY invoice_id"""


def _profile(table: str, source: str, columns: list[tuple[str, str]]) -> str:
    counts = ", ".join(f"count({c}) AS c{i}" for i, (c, _) in enumerate(columns))
    rows = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{t}' AS data_type, n AS row_count, c{i} AS non_null_count FROM s_{table}"
        for i, (c, t) in enumerate(columns)
    )
    return f"s_{table} AS (SELECT count(*) AS n, {counts} FROM {source})", rows


_INV_TYPES = [("invoice_id", "string"), ("vendor", "string"), ("po_number", "string"), ("invoice_date", "date"),
              ("due_date", "date"), ("currency", "string"), ("amount", "decimal(18,2)")]
_PAY_TYPES = [("payment_id", "string"), ("payment_date", "date"), ("payer_name", "string"), ("currency", "string"),
              ("amount", "decimal(18,2)"), ("reference", "string"), ("received_at", "timestamp")]
_P = [_profile("invoices", "idd", _INV_TYPES), _profile("payments", "pd", _PAY_TYPES),
      _profile("notes", "notes", [("source", "string"), ("text", "string")])]
COLUMN_PROFILE_SQL = _with(_BASE, *[p[0] for p in _P]) + " UNION ALL ".join(p[1] for p in _P)
