"""Reference SQL (DuckDB dialect) for the table-level reports, used to check them.

Each constant states, over the raw tables registered as views under their
own names, what the report of the same name returns. The cast rules are
spelled out with the same regular expressions the Spark casts use, so both
engines accept exactly the same text.
"""

from __future__ import annotations


def dec(x: str, p: int, s: int) -> str:
    """Amount text to DECIMAL(p,s) by the feed rule."""
    return rf"TRY_CAST(NULLIF(regexp_extract({x}, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DECIMAL({p},{s}))"


def bigint(x: str) -> str:
    """Identifier text to BIGINT by the feed rule."""
    return rf"TRY_CAST(NULLIF(regexp_extract({x}, '^\s*([+-]?\d+)\s*$', 1), '') AS BIGINT)"


def date(x: str) -> str:
    """Date text to DATE by the feed rule (yyyy-M-d with optional time, yyyy-M, yyyy)."""
    return (
        rf"COALESCE(TRY_CAST(NULLIF(regexp_extract({x}, '(?s)^\s*(\d{{4}}-\d{{1,2}}-\d{{1,2}})(?:[ T].*|\s*)$', 1), '') AS DATE), "
        rf"TRY_CAST(NULLIF(regexp_extract({x}, '^\s*(\d{{4}}-\d{{1,2}})\s*$', 1), '') || '-01' AS DATE), "
        rf"TRY_CAST(NULLIF(regexp_extract({x}, '^\s*(\d{{4}})\s*$', 1), '') || '-01-01' AS DATE))"
    )


CHECKS_LANDING = "starts_with(src_file, 'inbound/checks/')"
PAYMENTS_LANDING = "starts_with(src_file, 'inbound/payments/')"
JOURNAL_LANDING = "starts_with(src_file, 'gl/subledger/')"

CHECKS_BY_ACCOUNT_STATUS = f"""
SELECT NULLIF(account_status, '') AS acct_stts, count(*) AS checks,
       CAST(sum({dec('check_amount', 20, 2)}) AS DECIMAL(30,2)) AS total,
       count({date('check_cashed_date')}) AS cashed
FROM check_rows WHERE {CHECKS_LANDING} GROUP BY 1
"""

DAILY_CASHED_CHECKS = f"""
SELECT {date('check_cashed_date')} AS chk_cashed_dt, count(*) AS checks,
       CAST(sum({dec('check_amount', 20, 2)}) AS DECIMAL(30,2)) AS amount_total,
       count(DISTINCT account) AS accounts
FROM check_rows WHERE {CHECKS_LANDING} AND {date('check_cashed_date')} IS NOT NULL GROUP BY 1
"""

ACCOUNT_ACTIVITY_SUMMARY = f"""
SELECT NULLIF(account, '') AS acct, count(*) AS checks,
       CAST(sum({dec('check_amount', 20, 2)}) AS DECIMAL(30,2)) AS total,
       min({date('transaction_date')}) AS first_tran_dt, max({date('transaction_date')}) AS last_tran_dt,
       count({date('check_cashed_date')}) AS cashed,
       CAST(count({date('check_cashed_date')}) AS DOUBLE) / count(*) AS cashed_share
FROM check_rows WHERE {CHECKS_LANDING} GROUP BY 1
"""

TOP_PAYEES_BY_AMOUNT = f"""
WITH p AS (
  SELECT payee, count(*) AS checks, CAST(sum({dec('check_amount', 20, 2)}) AS DECIMAL(30,2)) AS total
  FROM check_rows WHERE {CHECKS_LANDING} AND payee IS NOT NULL AND {dec('check_amount', 20, 2)} IS NOT NULL
  GROUP BY payee)
SELECT CAST(row_number() OVER (ORDER BY total DESC, payee COLLATE "binary" ASC) AS INTEGER) AS rank, payee, checks, total
FROM p ORDER BY total DESC, payee ASC LIMIT 20
"""

CHECK_CONTROL_TOTALS = f"""
SELECT src_file, count(*) AS lines,
       CAST(sum({dec('check_amount', 20, 2)}) AS DECIMAL(38,2)) AS amount_total,
       count(*) FILTER (WHERE check_amount IS NOT NULL AND check_amount <> '' AND {dec('check_amount', 20, 2)} IS NULL) AS bad_amounts,
       count({date('check_cashed_date')}) AS cashed
FROM check_rows GROUP BY src_file
"""

PAYMENT_CONTROL_TOTALS = f"""
SELECT src_file, NULLIF(upper(trim(pymnt_method)), '') AS method, count(*) AS lines,
       CAST(sum({dec('request_amt', 18, 2)}) AS DECIMAL(38,2)) AS amount_total,
       count({date('cancel_date')}) AS cancelled, count({date('check_cashed_date')}) AS cashed
FROM payment_rows GROUP BY 1, 2
"""

PAYMENTS_BY_UNIT_AND_CYCLE = f"""
SELECT operating_unit AS wrktg_oprtg_unit_id, {date('cycle_date')} AS cycle_dt, count(*) AS requests,
       CAST(sum({dec('request_amt', 18, 2)}) AS DECIMAL(28,2)) AS amount_total,
       count(DISTINCT name1) AS payees
FROM payment_rows WHERE {PAYMENTS_LANDING} GROUP BY 1, 2
"""

STALE_UNCASHED_PAYMENTS = f"""
SELECT src_file, pymnt_id_ref, holder_id, {date('check_date')} AS chk_dt,
       {dec('request_amt', 18, 2)} AS req_amt,
       CAST(DATE '2026-06-30' - {date('check_date')} AS INTEGER) AS age_days,
       (unclaimed_property_type_code IS NOT NULL AND unclaimed_property_type_code <> '') AS reported
FROM payment_rows
WHERE {PAYMENTS_LANDING} AND upper(trim(pymnt_method)) = 'CHK'
  AND {date('check_date')} IS NOT NULL AND {date('check_date')} <= DATE '2026-06-30' - INTERVAL 180 DAY
  AND {date('check_cashed_date')} IS NULL AND {date('cancel_date')} IS NULL
"""

CHECK_PAYMENT_RECONCILIATION = f"""
WITH pay AS (
  SELECT trim(pymnt_id_ref) AS number, count(*) AS payment_lines, max({dec('request_amt', 18, 2)}) AS requested
  FROM payment_rows WHERE {PAYMENTS_LANDING} AND upper(trim(pymnt_method)) = 'CHK'
    AND pymnt_id_ref IS NOT NULL AND trim(pymnt_id_ref) <> '' GROUP BY 1),
chk AS (
  SELECT trim(check_number) AS number, count(*) AS check_lines, max({dec('check_amount', 20, 2)}) AS cashed_amount
  FROM check_rows WHERE {CHECKS_LANDING} AND check_number IS NOT NULL AND trim(check_number) <> '' GROUP BY 1)
SELECT coalesce(pay.number, chk.number) AS number,
       CAST(coalesce(payment_lines, 0) AS BIGINT) AS payment_lines, CAST(coalesce(check_lines, 0) AS BIGINT) AS check_lines,
       requested, cashed_amount,
       CASE WHEN coalesce(check_lines, 0) = 0 THEN 'payment_only'
            WHEN coalesce(payment_lines, 0) = 0 THEN 'check_only'
            WHEN requested = cashed_amount THEN 'matched'
            ELSE 'amount_mismatch' END AS status
FROM pay FULL OUTER JOIN chk ON pay.number = chk.number
"""

_JOURNAL_SUMS = f"""count(*) AS lines,
       CAST(coalesce(sum({dec('debitamount', 20, 6)}), 0) AS DECIMAL(30,6)) AS debit_total,
       CAST(coalesce(sum({dec('creditamount', 20, 6)}), 0) AS DECIMAL(30,6)) AS credit_total"""

JOURNAL_BALANCE_CHECK = f"""
WITH t AS (
  SELECT {bigint('journalkey')} AS jrnl_key, {_JOURNAL_SUMS}
  FROM journal_rows WHERE {JOURNAL_LANDING} AND {bigint('journalkey')} IS NOT NULL GROUP BY 1)
SELECT jrnl_key, lines, debit_total, credit_total,
       CAST(debit_total - credit_total AS DECIMAL(31,6)) AS difference, (debit_total - credit_total) = 0 AS balanced
FROM t
"""

TRIAL_BALANCE_BY_ACCOUNT_MONTH = f"""
WITH t AS (
  SELECT NULLIF(ledgeraccountreferenceid, '') AS lgr_acct_refid, date_trunc('month', {date('accountingdate')})::DATE AS acctg_month, {_JOURNAL_SUMS}
  FROM journal_rows WHERE {JOURNAL_LANDING} GROUP BY 1, 2)
SELECT *, CAST(debit_total - credit_total AS DECIMAL(31,6)) AS net FROM t
"""

PENDING_REVERSALS = f"""
SELECT {bigint('journalkey')} AS jrnl_key, min({date('reversaldate')}) AS rvsl_dt, {_JOURNAL_SUMS}
FROM journal_rows WHERE {JOURNAL_LANDING} AND createreversal = '1' AND {bigint('journalkey')} IS NOT NULL GROUP BY 1
"""

JOURNAL_CONTROL_TOTALS = f"""
SELECT src_file, count(*) AS lines, count(DISTINCT {bigint('journalkey')}) AS journals,
       CAST(sum({dec('debitamount', 20, 6)}) AS DECIMAL(38,6)) AS debit_total,
       CAST(sum({dec('creditamount', 20, 6)}) AS DECIMAL(38,6)) AS credit_total,
       count(*) FILTER (WHERE createreversal = '1') AS reversals
FROM journal_rows GROUP BY src_file
"""

BACKDATED_JOURNAL_LINES = f"""
WITH l AS (
  SELECT date_trunc('month', {date('j.accountingdate')})::DATE AS acctg_month,
         date_trunc('month', (o.last_modified AT TIME ZONE 'UTC'))::DATE AS arrival_month,
         {dec('j.debitamount', 20, 6)} AS dr, {dec('j.creditamount', 20, 6)} AS cr
  FROM journal_rows j JOIN landing_objects o ON j.src_file = o.object_key
  WHERE starts_with(j.src_file, 'gl/subledger/'))
SELECT arrival_month, acctg_month, count(*) AS lines,
       CAST(coalesce(sum(dr), 0) AS DECIMAL(30,6)) AS debit_total, CAST(coalesce(sum(cr), 0) AS DECIMAL(30,6)) AS credit_total
FROM l WHERE acctg_month < arrival_month - INTERVAL 1 MONTH GROUP BY 1, 2
"""

CAST_DECIMAL_VALUES = f"""
SELECT check_amount AS raw, {dec('check_amount', 20, 2)} AS value FROM check_rows
UNION ALL
SELECT request_amt AS raw, CAST({dec('request_amt', 18, 2)} AS DECIMAL(20,2)) AS value FROM payment_rows
"""

CAST_DATE_VALUES = f"SELECT transaction_date AS raw, {date('transaction_date')} AS value FROM check_rows"

CAST_BIGINT_VALUES = f"""
SELECT journalkey AS raw_key, {bigint('journalkey')} AS key,
       journallineexternalreferenceid AS raw_ref, {bigint('journallineexternalreferenceid')} AS ref
FROM journal_rows
"""

CAST_IDENTITY_VALUES = "SELECT account AS acct, check_number AS chk_num, payee FROM check_rows"

SELECT_FIELDS = "SELECT ssn, name1, request_amt FROM payment_rows"

FILTER_ROWS = "SELECT * FROM check_rows WHERE account = '0004471230' AND check_cashed_date IS NOT NULL"

FILTER_SOURCE_FILE = """
SELECT * FROM check_rows WHERE src_file IN (
  SELECT object_key FROM landing_objects
  WHERE starts_with(object_key, 'inbound/checks/') AND ends_with(regexp_extract(object_key, '[^/]*$'), '1.csv'))
"""

APPLY_MAPPING_CHECKS = f"""
SELECT account AS acct, {dec('check_amount', 20, 2)} AS chk_amt, account_status AS acct_stts,
       {date('transaction_date')} AS tran_dt, check_number AS chk_num, payee, {date('check_cashed_date')} AS chk_cashed_dt
FROM check_rows
"""

MATCH_CATALOG = f"""
SELECT src_file, account AS acct, {dec('check_amount', 20, 2)} AS chk_amt, account_status AS acct_stts,
       {date('transaction_date')} AS tran_dt, check_number AS chk_num, payee, {date('check_cashed_date')} AS chk_cashed_dt
FROM check_rows
"""

_LANDING_FEED = """CASE WHEN starts_with(object_key, 'inbound/checks/') THEN 'checks'
            WHEN starts_with(object_key, 'inbound/payments/') THEN 'payments'
            WHEN starts_with(object_key, 'gl/subledger/') THEN 'subledger' END"""

PATH_BASENAME = "SELECT object_key, regexp_extract(object_key, '[^/]*$') AS base_name FROM landing_objects"

FILE_MANIFEST = f"""
SELECT feed, object_key,
       substr(object_key, length(CASE feed WHEN 'checks' THEN 'inbound/checks/' WHEN 'payments' THEN 'inbound/payments/' ELSE 'gl/subledger/' END) + 1) AS relative_path,
       size_bytes, last_modified
FROM (SELECT *, {_LANDING_FEED} AS feed FROM landing_objects) WHERE feed IS NOT NULL
"""

ARCHIVE_PATH = f"""
SELECT object_key, feed,
       'inbound/processed/' || feed || '/' || substr(object_key, length(CASE feed WHEN 'checks' THEN 'inbound/checks/' ELSE 'inbound/payments/' END) + 1) AS archive_key
FROM (SELECT *, {_LANDING_FEED} AS feed FROM landing_objects) WHERE feed IN ('checks', 'payments')
"""

MATCH_LOADED_FILES = f"""
WITH m AS (SELECT object_key, {_LANDING_FEED} AS feed FROM landing_objects WHERE first_line IS NOT NULL),
c AS (SELECT 'checks' AS feed, src_file, count(*) AS lines FROM check_rows GROUP BY src_file
      UNION ALL SELECT 'payments', src_file, count(*) FROM payment_rows GROUP BY src_file
      UNION ALL SELECT 'subledger', src_file, count(*) FROM journal_rows GROUP BY src_file)
SELECT m.feed, m.object_key, c.lines FROM m JOIN c ON m.object_key = c.src_file AND m.feed = c.feed
"""

SKIP_LOADED_FILES = f"""
WITH m AS (SELECT object_key, size_bytes, last_modified, {_LANDING_FEED} AS feed FROM landing_objects),
h AS (SELECT DISTINCT feed, object_key, size_bytes, last_modified FROM load_history)
SELECT m.feed, m.object_key,
       CASE WHEN EXISTS (SELECT 1 FROM h WHERE h.feed = m.feed AND h.object_key = m.object_key AND h.size_bytes = m.size_bytes AND h.last_modified = m.last_modified) THEN 'recorded'
            WHEN EXISTS (SELECT 1 FROM h WHERE h.feed = m.feed AND h.object_key = m.object_key) THEN 'replaced'
            ELSE 'new' END AS status
FROM m WHERE m.feed IS NOT NULL
"""

RESENT_FILES = """
WITH o AS (SELECT object_key, etag, size_bytes, last_modified FROM landing_objects WHERE first_line IS NOT NULL),
r AS (SELECT *, first_value(object_key) OVER w AS original_key, first_value(last_modified) OVER w AS orig_time, count(*) OVER (PARTITION BY etag, size_bytes) AS n
      FROM o WINDOW w AS (PARTITION BY etag, size_bytes ORDER BY last_modified, object_key))
SELECT object_key, original_key, etag, CAST(floor((epoch_us(last_modified) - epoch_us(orig_time)) / 3600000000) AS BIGINT) AS delay_hours
FROM r WHERE n >= 2 AND object_key <> original_key
"""

DUPLICATE_CHECK_LINES = f"""
SELECT account, check_amount, account_status, transaction_date, check_number, payee, check_cashed_date,
       count(*) AS copies, list_sort(list_distinct(list(src_file))) AS files
FROM check_rows WHERE {CHECKS_LANDING}
GROUP BY ALL HAVING count(*) >= 2
"""

ARCHIVE_COLLISION_CHECK = """
WITH o AS (
  SELECT object_key, etag, regexp_extract(object_key, '[^/]*$') AS base_name,
         starts_with(object_key, 'inbound/checks/') OR starts_with(object_key, 'inbound/payments/') AS is_landing,
         starts_with(object_key, 'inbound/processed/') AS is_archived
  FROM landing_objects
  WHERE starts_with(object_key, 'inbound/checks/') OR starts_with(object_key, 'inbound/payments/')
     OR starts_with(object_key, 'inbound/processed/'))
SELECT base_name, list_sort(list(object_key)) AS keys, bool_or(is_archived) AS archived, count(DISTINCT etag) = 1 AS same_content
FROM o GROUP BY base_name HAVING bool_or(is_landing) AND count(*) >= 2
"""

FILE_ARRIVAL_LAG = f"""
WITH d AS (
  SELECT 'checks' AS feed, src_file, {date('transaction_date')} AS d FROM check_rows
  UNION ALL SELECT 'payments', src_file, {date('cycle_date')} FROM payment_rows
  UNION ALL SELECT 'subledger', src_file, {date('accountingdate')} FROM journal_rows),
f AS (SELECT feed, src_file, max(d) AS newest_date, min(d) AS oldest_date FROM d WHERE d IS NOT NULL GROUP BY 1, 2),
m AS (SELECT object_key, last_modified, {_LANDING_FEED} AS feed FROM landing_objects)
SELECT m.feed, m.object_key, f.newest_date, f.oldest_date, m.last_modified AS arrived,
       CAST(CAST(m.last_modified AT TIME ZONE 'UTC' AS DATE) - f.newest_date AS INTEGER) AS lag_days,
       CAST(f.newest_date - f.oldest_date AS INTEGER) AS span_days
FROM m JOIN f ON m.object_key = f.src_file AND m.feed = f.feed
"""

LEDGER_LANDING_RECONCILIATION = """
WITH ids AS (
  SELECT feed, object_key, size_bytes, last_modified, count(*) AS entries, max(rows_loaded) AS rows_loaded
  FROM load_history GROUP BY 1, 2, 3, 4)
SELECT i.feed, i.object_key, i.size_bytes, i.last_modified, i.entries, i.rows_loaded,
  CASE WHEN EXISTS (SELECT 1 FROM landing_objects o WHERE o.object_key = i.object_key
                      AND o.size_bytes = i.size_bytes AND o.last_modified = i.last_modified) THEN 'pending_cleanup'
       WHEN EXISTS (SELECT 1 FROM landing_objects o WHERE o.object_key = 'inbound/processed/' || regexp_extract(i.object_key, '[^/]*$')
                      AND o.size_bytes = i.size_bytes) THEN 'archived'
       WHEN EXISTS (SELECT 1 FROM landing_objects o WHERE o.object_key = i.object_key) THEN 'replaced'
       ELSE 'gone' END AS state
FROM ids i
"""

_LINES_PER_FILE = """
  SELECT 'checks' AS feed, src_file, count(*) AS lines FROM check_rows GROUP BY src_file
  UNION ALL SELECT 'payments', src_file, count(*) FROM payment_rows GROUP BY src_file
  UNION ALL SELECT 'subledger', src_file, count(*) FROM journal_rows GROUP BY src_file"""

HEADER_LAYOUT_REPORT = f"""
WITH spec AS (
  SELECT feed, list(source_field ORDER BY position) AS spec
  FROM (SELECT DISTINCT feed, position, source_field FROM feed_fields WHERE source_field IS NOT NULL) GROUP BY feed),
h AS (
  SELECT object_key, feed, first_line IS NULL AS empty_file, coalesce(starts_with(first_line, chr(65279)), false) AS has_bom,
         CASE WHEN first_line IS NULL THEN []::VARCHAR[]
              ELSE string_split(CASE WHEN starts_with(first_line, chr(65279)) THEN substr(first_line, 2) ELSE first_line END, ',') END AS header
  FROM (SELECT object_key, first_line, {_LANDING_FEED} AS feed FROM landing_objects) WHERE feed IS NOT NULL),
j AS (SELECT h.*, coalesce(spec.spec, []::VARCHAR[]) AS spec FROM h LEFT JOIN spec USING (feed)),
c AS ({_LINES_PER_FILE})
SELECT j.object_key, j.feed,
  CASE WHEN empty_file THEN []::VARCHAR[] ELSE list_sort(list_distinct(list_filter(spec, lambda x: NOT list_contains(header, x)))) END AS missing,
  CASE WHEN empty_file THEN []::VARCHAR[] ELSE list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains(spec, x)))) END AS extra,
  CASE WHEN empty_file THEN false
       ELSE list_filter(header, lambda x: list_contains(spec, x)) <> list_filter(spec, lambda x: list_contains(header, x)) END AS reordered,
  has_bom, empty_file, coalesce(c.lines, 0) AS data_lines
FROM j LEFT JOIN c ON j.object_key = c.src_file AND j.feed = c.feed
"""

_TYPED_LANDING_CHECKS = f"""
  SELECT c.src_file AS load_file, c.account AS acct, {dec('c.check_amount', 20, 2)} AS chk_amt, c.account_status AS acct_stts,
         {date('c.transaction_date')} AS tran_dt, c.check_number AS chk_num, c.payee, {date('c.check_cashed_date')} AS chk_cashed_dt,
         o.last_modified
  FROM check_rows c LEFT JOIN landing_objects o ON c.src_file = o.object_key
  WHERE starts_with(c.src_file, 'inbound/checks/')"""

DEDUPE_LOADED_CHECKS = f"""
WITH t AS ({_TYPED_LANDING_CHECKS}),
r AS (SELECT *, row_number() OVER (PARTITION BY acct, chk_amt, acct_stts, tran_dt, chk_num, payee, chk_cashed_dt
                                   ORDER BY last_modified, load_file) AS rn FROM t)
SELECT load_file, acct, chk_amt, acct_stts, tran_dt, chk_num, payee, chk_cashed_dt FROM r WHERE rn = 1
"""

_RAW_VALUES = """
  SELECT 'checks' AS feed, src_file, field, txt FROM (UNPIVOT check_rows ON COLUMNS(* EXCLUDE (src_file)) INTO NAME field VALUE txt)
  UNION ALL SELECT 'payments', src_file, field, txt FROM (UNPIVOT payment_rows ON COLUMNS(* EXCLUDE (src_file)) INTO NAME field VALUE txt)
  UNION ALL SELECT 'subledger', src_file, field, txt FROM (UNPIVOT journal_rows ON COLUMNS(* EXCLUDE (src_file)) INTO NAME field VALUE txt)"""

CAST_FAILURE_REPORT = f"""
WITH spec AS (
  SELECT DISTINCT feed, source_field, target_column, lower(target_type) AS target_type
  FROM feed_fields WHERE source_field IS NOT NULL AND lower(target_type) <> 'string'),
v AS ({_RAW_VALUES}),
f AS (
  SELECT s.feed, v.src_file, s.target_column, v.txt FROM v JOIN spec s ON v.feed = s.feed AND v.field = s.source_field
  WHERE v.txt <> '' AND CASE s.target_type
      WHEN 'date' THEN {date('v.txt')} IS NULL
      WHEN 'bigint' THEN {bigint('v.txt')} IS NULL
      WHEN 'decimal(20,2)' THEN {dec('v.txt', 20, 2)} IS NULL
      WHEN 'decimal(18,2)' THEN {dec('v.txt', 18, 2)} IS NULL
      WHEN 'decimal(20,6)' THEN {dec('v.txt', 20, 6)} IS NULL END)
SELECT feed, src_file, target_column, count(*) AS failures, min(txt) AS sample FROM f GROUP BY 1, 2, 3
"""

_DATE_VALUES = f"""
  SELECT src_file, 'transaction_date' AS field, transaction_date AS v FROM check_rows WHERE {CHECKS_LANDING}
  UNION ALL SELECT src_file, 'check_cashed_date', check_cashed_date FROM check_rows WHERE {CHECKS_LANDING}
  UNION ALL SELECT src_file, 'cycle_date', cycle_date FROM payment_rows WHERE {PAYMENTS_LANDING}
  UNION ALL SELECT src_file, 'check_cashed_date', check_cashed_date FROM payment_rows WHERE {PAYMENTS_LANDING}
  UNION ALL SELECT src_file, 'cancel_date', cancel_date FROM payment_rows WHERE {PAYMENTS_LANDING}
  UNION ALL SELECT src_file, 'check_date', check_date FROM payment_rows WHERE {PAYMENTS_LANDING}"""

DETECT_DATE_FORMATS = rf"""
WITH k AS (
  SELECT src_file, field,
         CASE WHEN v IS NULL OR trim(v) = '' THEN 'empty'
              WHEN regexp_full_match(trim(v), '\d{{4}}-\d{{1,2}}-\d{{1,2}}') THEN 'iso'
              WHEN regexp_full_match(trim(v), '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN 'us'
              ELSE 'other' END AS kind
  FROM ({_DATE_VALUES}))
SELECT src_file, field, count(*) FILTER (WHERE kind = 'iso') AS iso, count(*) FILTER (WHERE kind = 'us') AS us,
       count(*) FILTER (WHERE kind = 'other') AS other, count(*) FILTER (WHERE kind = 'empty') AS empty
FROM k GROUP BY 1, 2
"""

SCHEMA_PROFILE = f"""
WITH t AS ({APPLY_MAPPING_CHECKS}),
c AS (SELECT count(*) AS n, count(acct) AS c1, count(chk_amt) AS c2, count(acct_stts) AS c3, count(tran_dt) AS c4,
             count(chk_num) AS c5, count(payee) AS c6, count(chk_cashed_dt) AS c7 FROM t)
SELECT 1 AS position, 'acct' AS column_name, 'string' AS data_type, c1 AS non_null, n - c1 AS nulls FROM c
UNION ALL SELECT 2, 'chk_amt', 'decimal(20,2)', c2, n - c2 FROM c
UNION ALL SELECT 3, 'acct_stts', 'string', c3, n - c3 FROM c
UNION ALL SELECT 4, 'tran_dt', 'date', c4, n - c4 FROM c
UNION ALL SELECT 5, 'chk_num', 'string', c5, n - c5 FROM c
UNION ALL SELECT 6, 'payee', 'string', c6, n - c6 FROM c
UNION ALL SELECT 7, 'chk_cashed_dt', 'date', c7, n - c7 FROM c
"""

QUARANTINE_INVALID_CHECKS = f"""
SELECT * FROM (
  SELECT src_file, account, check_amount, account_status, transaction_date, check_number, payee, check_cashed_date,
         CASE WHEN check_number IS NULL OR trim(check_number) = '' THEN 'no_check_number'
              WHEN {dec('check_amount', 20, 2)} IS NULL THEN 'bad_amount'
              WHEN {date('transaction_date')} IS NULL THEN 'bad_tran_dt'
              WHEN coalesce(check_cashed_date, '') <> '' AND {date('check_cashed_date')} IS NULL THEN 'bad_cashed_dt' END AS reason
  FROM check_rows WHERE {CHECKS_LANDING})
WHERE reason IS NOT NULL
"""

QUARANTINE_INVALID_JOURNAL_LINES = f"""
SELECT * FROM (
  SELECT src_file, journalkey, journallineexternalreferenceid,
         CASE WHEN {bigint('journalkey')} IS NULL THEN 'bad_journal_key'
              WHEN {date('accountingdate')} IS NULL THEN 'bad_accounting_date'
              WHEN (coalesce(debitamount, '') <> '' AND {dec('debitamount', 20, 6)} IS NULL)
                OR (coalesce(creditamount, '') <> '' AND {dec('creditamount', 20, 6)} IS NULL) THEN 'bad_amount'
              WHEN coalesce(debitamount, '') <> '' AND coalesce(creditamount, '') <> '' THEN 'both_amounts'
              WHEN coalesce(debitamount, '') = '' AND coalesce(creditamount, '') = '' THEN 'no_amount'
              WHEN ledgeraccountreferenceid IS NULL OR trim(ledgeraccountreferenceid) = '' THEN 'no_account' END AS reason
  FROM journal_rows WHERE {JOURNAL_LANDING})
WHERE reason IS NOT NULL
"""

COUNT_READ = f"""
WITH m AS (SELECT object_key, {_LANDING_FEED} AS feed FROM landing_objects WHERE first_line IS NOT NULL),
c AS ({_LINES_PER_FILE})
SELECT m.feed, m.object_key, coalesce(c.lines, 0) AS rows_read
FROM m LEFT JOIN c ON m.object_key = c.src_file AND m.feed = c.feed WHERE m.feed IS NOT NULL
"""


# CSV fields of the checks and payments feeds, in the order a scan returns them.
CHECK_TEXT_FIELDS = ["account", "check_amount", "account_status", "transaction_date", "check_number", "payee", "check_cashed_date"]
PAYMENT_TEXT_FIELDS = [
    "trans_cd", "src_system", "payee_bnk_acct", "account_id", "pymnt_method", "operating_unit", "pymnt_id_ref",
    "request_amt", "invoice_id", "payee_aba", "cycle_date", "ssn", "src_company", "src_trans_type", "reason_type",
    "name1", "name2", "address1", "address2", "address3", "address4", "city", "country", "state", "postal",
    "erisa_indicator", "account", "dept_id", "product", "user_id", "speed_chart_code", "gl_business_unit",
    "eds_business_unit", "holder_id", "unclaimed_property_type_code", "request_type_code", "check_cashed_date",
    "workday_id", "message_1", "message_2", "cancel_date", "check_date",
]


def _landing_text(table: str, fields: list[str], folder: str, file_column: str) -> str:
    """Data lines of the listed files (with a header) under ``folder``, as a CSV scan returns them: empty text is NULL."""
    cols = ", ".join(f"NULLIF({f}, '') AS {f}" for f in fields)
    return f"""
SELECT src_file AS {file_column}, {cols} FROM {table}
WHERE starts_with(src_file, '{folder}')
  AND src_file IN (SELECT object_key FROM landing_objects WHERE first_line IS NOT NULL)
"""


CSV_SCAN = _landing_text("payment_rows", PAYMENT_TEXT_FIELDS, "inbound/payments/", "src_file")
LINEAGE_FILE = _landing_text("check_rows", CHECK_TEXT_FIELDS, "inbound/checks/", "load_file")
CATALOG_SCAN = _landing_text("check_rows", CHECK_TEXT_FIELDS, "inbound/checks/", "load_file")

PAYMENT_CHECK_AMOUNT_DRIFT = f"""
WITH pay AS (
  SELECT trim(pymnt_id_ref) AS number, date_trunc('month', {date('check_date')})::DATE AS month,
         operating_unit AS wrktg_oprtg_unit_id, {dec('request_amt', 18, 2)} AS requested
  FROM payment_rows
  WHERE {PAYMENTS_LANDING} AND upper(trim(pymnt_method)) = 'CHK' AND pymnt_id_ref IS NOT NULL AND trim(pymnt_id_ref) <> ''
    AND {date('check_date')} IS NOT NULL),
cashed AS (
  SELECT trim(check_number) AS number, max({dec('check_amount', 20, 2)}) AS cashed_amount
  FROM check_rows
  WHERE {CHECKS_LANDING} AND {date('check_cashed_date')} IS NOT NULL AND check_number IS NOT NULL AND trim(check_number) <> ''
  GROUP BY 1),
j AS (SELECT p.*, c.cashed_amount, (c.cashed_amount IS NOT NULL AND p.requested IS NOT NULL AND c.cashed_amount <> p.requested) AS drift
      FROM pay p LEFT JOIN cashed c ON p.number = c.number)
SELECT month, wrktg_oprtg_unit_id, count(*) AS payments, count(cashed_amount) AS cashed, count(*) FILTER (WHERE drift) AS drifted,
       CAST(sum(requested) FILTER (WHERE drift) AS DECIMAL(38,2)) AS requested_total,
       CAST(sum(cashed_amount) FILTER (WHERE drift) AS DECIMAL(38,2)) AS cashed_total,
       CAST(sum(cashed_amount - requested) FILTER (WHERE drift) AS DECIMAL(38,2)) AS drift_total
FROM j GROUP BY 1, 2
"""

LATE_CASHED_CHECKS = f"""
WITH l AS (
  SELECT NULLIF(account, '') AS acct, {dec('check_amount', 20, 2)} AS amt,
         {date('check_cashed_date')} - {date('transaction_date')} AS days
  FROM check_rows WHERE {CHECKS_LANDING}),
a AS (
  SELECT acct, count(*) AS cashed, count(*) FILTER (WHERE days > 180) AS stale_cashed,
         CAST(sum(amt) FILTER (WHERE days > 180) AS DECIMAL(30,2)) AS stale_amount,
         count(*) FILTER (WHERE days < 0) AS cashed_before_issue, CAST(max(days) AS INTEGER) AS max_days
  FROM l WHERE days IS NOT NULL GROUP BY acct)
SELECT * FROM a WHERE stale_cashed > 0 OR cashed_before_issue > 0
"""

OUTSTANDING_CHECKS_AT_MONTH_END = f"""
WITH c AS (
  SELECT trim(account, ' ') AS acct, trim(check_number, ' ') AS num, min({date('transaction_date')}) AS issued,
         min({date('check_cashed_date')}) AS cashed, max({dec('check_amount', 20, 2)}) AS amount
  FROM check_rows WHERE {CHECKS_LANDING} AND trim(account, ' ') <> '' AND regexp_full_match(trim(check_number, ' '), '[0-9]+') GROUP BY 1, 2
), m AS (SELECT last_day(CAST(d AS DATE)) AS month_end FROM generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) t(d))
SELECT acct, month_end, count(*) AS checks, CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,2)) AS amount_total, min(issued) AS oldest_dt
FROM c JOIN m ON issued <= month_end AND (cashed IS NULL OR cashed > month_end) GROUP BY 1, 2
"""

LOAD_HISTORY_GAPS = """
WITH h AS (
  SELECT feed, object_key, size_bytes, last_modified, max(rows_loaded) AS rows_loaded FROM load_history GROUP BY ALL
), w AS (
  SELECT h.*, COALESCE((SELECT sum(rows_written) FROM load_writes x WHERE x.feed = h.feed AND x.object_key = h.object_key
                        AND x.size_bytes = h.size_bytes AND x.last_modified = h.last_modified), 0) AS rows_written,
         CASE WHEN EXISTS (SELECT 1 FROM landing_objects o WHERE o.object_key = h.object_key AND o.size_bytes = h.size_bytes AND o.last_modified = h.last_modified)
              THEN object_key
              WHEN feed <> 'subledger' AND EXISTS (SELECT 1 FROM landing_objects o WHERE o.size_bytes = h.size_bytes
                   AND o.object_key = 'inbound/processed/' || regexp_extract(h.object_key, '[^/]*$'))
              THEN 'inbound/processed/' || regexp_extract(h.object_key, '[^/]*$') END AS place
  FROM h
), n AS (
  SELECT 'checks' AS feed, src_file, count(*) AS n FROM check_rows GROUP BY ALL
  UNION ALL SELECT 'payments', src_file, count(*) FROM payment_rows GROUP BY ALL
  UNION ALL SELECT 'subledger', src_file, count(*) FROM journal_rows GROUP BY ALL
)
SELECT w.feed, object_key, size_bytes, last_modified, rows_loaded, CAST(rows_written AS BIGINT) AS rows_written, COALESCE(n, 0) AS lines,
       CASE WHEN rows_written = 0 THEN 'missing' WHEN rows_written < COALESCE(n, 0) THEN 'partial' ELSE 'doubled' END AS state
FROM w LEFT JOIN n ON n.feed = w.feed AND n.src_file = w.place WHERE place IS NOT NULL AND rows_written <> COALESCE(n, 0)
"""

REPEATED_PAYMENT_REQUESTS = f"""
WITH l AS (SELECT DISTINCT * EXCLUDE (src_file) FROM payment_rows WHERE {PAYMENTS_LANDING}
), p AS (
  SELECT lower(trim(regexp_replace(name1, ' +', ' ', 'g'), ' ')) AS who, name1, pymnt_id_ref, {date('cycle_date')} AS dt, {dec('request_amt', 18, 2)} AS amt
  FROM l WHERE {date('cancel_date')} IS NULL
), s AS (
  SELECT *, CASE WHEN dt - lag(dt) OVER (PARTITION BY who, amt ORDER BY dt) <= 14 THEN 0 ELSE 1 END AS starts
  FROM p WHERE who <> '' AND dt IS NOT NULL AND amt > 0
), g AS (SELECT *, sum(starts) OVER (PARTITION BY who, amt ORDER BY dt) AS series FROM s)
SELECT min(name1) AS payee, amt AS req_amt, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS requests,
       COALESCE(list_sort(list(DISTINCT pymnt_id_ref) FILTER (WHERE pymnt_id_ref IS NOT NULL)), []) AS payment_refs
FROM g GROUP BY who, amt, series HAVING count(*) > 1
"""


def _net(plus: str, minus: str) -> str:
    return f"CAST(COALESCE({dec(plus, 20, 6)}, 0) - COALESCE({dec(minus, 20, 6)}, 0) AS DECIMAL(21,6))"


JOURNAL_REVERSAL_PAIRS = f"""
WITH l AS (SELECT DISTINCT * EXCLUDE (src_file) FROM journal_rows WHERE {JOURNAL_LANDING}
), n AS (
  SELECT {bigint('journalkey')} AS jrnl_key, COALESCE(createreversal = '1', false) AS asks, {date('reversaldate')} AS dt,
         COALESCE(trim(ledgeraccountreferenceid, ' '), '') AS acct, {_net('debitamount', 'creditamount')} AS net FROM l
), j AS (
  SELECT jrnl_key, min(dt) AS dt, list_sort(list(acct || ' ' || net) FILTER (WHERE net <> 0)) AS bag
  FROM n WHERE jrnl_key IS NOT NULL GROUP BY 1 HAVING bool_or(asks) AND count(*) FILTER (WHERE net <> 0) > 0
), q AS (
  SELECT posting_id, {date('posted_date')} AS dt, COALESCE(trim(ledger_account, ' '), '') AS acct, {_net('credit_amount', 'debit_amount')} AS net FROM ledger_postings
), p AS (SELECT posting_id, dt, list_sort(list(acct || ' ' || net) FILTER (WHERE net <> 0)) AS bag FROM q GROUP BY 1, 2
), r AS (SELECT dt, bag, list_sort(list(posting_id)) AS ids FROM p GROUP BY 1, 2
), c AS (SELECT dt, bag, count(*) AS n FROM j GROUP BY 1, 2)
SELECT jrnl_key, j.dt AS rvsl_dt, len(j.bag) AS lines, COALESCE(ids, []) AS reversals,
       CASE WHEN COALESCE(len(ids), 0) < COALESCE(n, 1) THEN 'missing' WHEN len(ids) = n THEN 'once' ELSE 'repeated' END AS state
FROM j LEFT JOIN r ON r.dt = j.dt AND r.bag = j.bag LEFT JOIN c ON c.dt = j.dt AND c.bag = j.bag
"""

# Report name -> reference SQL, for the reports the SQL above states.
REFERENCE_SQL = {
    "checks_by_account_status": CHECKS_BY_ACCOUNT_STATUS,
    "daily_cashed_checks": DAILY_CASHED_CHECKS,
    "account_activity_summary": ACCOUNT_ACTIVITY_SUMMARY,
    "top_payees_by_amount": TOP_PAYEES_BY_AMOUNT,
    "check_control_totals": CHECK_CONTROL_TOTALS,
    "payment_control_totals": PAYMENT_CONTROL_TOTALS,
    "payments_by_unit_and_cycle": PAYMENTS_BY_UNIT_AND_CYCLE,
    "stale_uncashed_payments": STALE_UNCASHED_PAYMENTS,
    "check_payment_reconciliation": CHECK_PAYMENT_RECONCILIATION,
    "journal_balance_check": JOURNAL_BALANCE_CHECK,
    "trial_balance_by_account_month": TRIAL_BALANCE_BY_ACCOUNT_MONTH,
    "pending_reversals": PENDING_REVERSALS,
    "journal_control_totals": JOURNAL_CONTROL_TOTALS,
    "backdated_journal_lines": BACKDATED_JOURNAL_LINES,
    "cast_decimal": CAST_DECIMAL_VALUES,
    "cast_date": CAST_DATE_VALUES,
    "cast_bigint": CAST_BIGINT_VALUES,
    "cast_identity": CAST_IDENTITY_VALUES,
    "select_fields": SELECT_FIELDS,
    "filter_rows": FILTER_ROWS,
    "filter_source_file": FILTER_SOURCE_FILE,
    "apply_mapping_checks": APPLY_MAPPING_CHECKS,
    "match_catalog": MATCH_CATALOG,
    "path_basename": PATH_BASENAME,
    "file_manifest": FILE_MANIFEST,
    "archive_path": ARCHIVE_PATH,
    "match_loaded_files": MATCH_LOADED_FILES,
    "skip_loaded_files": SKIP_LOADED_FILES,
    "resent_files": RESENT_FILES,
    "duplicate_check_lines": DUPLICATE_CHECK_LINES,
    "archive_collision_check": ARCHIVE_COLLISION_CHECK,
    "file_arrival_lag": FILE_ARRIVAL_LAG,
    "ledger_landing_reconciliation": LEDGER_LANDING_RECONCILIATION,
    "header_layout_report": HEADER_LAYOUT_REPORT,
    "dedupe_loaded_checks": DEDUPE_LOADED_CHECKS,
    "cast_failure_report": CAST_FAILURE_REPORT,
    "detect_date_formats": DETECT_DATE_FORMATS,
    "schema_profile": SCHEMA_PROFILE,
    "quarantine_invalid_checks": QUARANTINE_INVALID_CHECKS,
    "quarantine_invalid_journal_lines": QUARANTINE_INVALID_JOURNAL_LINES,
    "payment_check_amount_drift": PAYMENT_CHECK_AMOUNT_DRIFT,
    "late_cashed_checks": LATE_CASHED_CHECKS,
    "outstanding_checks_at_month_end": OUTSTANDING_CHECKS_AT_MONTH_END,
    "load_history_gaps": LOAD_HISTORY_GAPS,
    "repeated_payment_requests": REPEATED_PAYMENT_REQUESTS,
    "journal_reversal_pairs": JOURNAL_REVERSAL_PAIRS,
}

# Reference SQL for queries that read real landing files: the files are made from
# the line tables, so what a scan or count of them returns is stated over the tables.
LANDING_FILE_SQL = {
    "count_read": COUNT_READ,
    "csv_scan": CSV_SCAN,
    "lineage_file": LINEAGE_FILE,
    "catalog_scan": CATALOG_SCAN,
}
