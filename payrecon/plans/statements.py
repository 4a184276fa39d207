"""The queries restated as DuckDB SQL over the raw tables.

Each constant states what one job returns, written independently of the
Spark code (regex groups instead of positions, SQL joins instead of the
join helper), so the tests can run both over the same tables and compare
the results as multisets.  Views carry the table names:
``staging_booking_tb``, ``staging_financials_tb``, ``staging_jobs_tb``,
``staging_stocktaker_tb`` and ``paysheet_files``.
"""

from __future__ import annotations

# A number: the whole untrimmed text is an optional sign, digits with an
# optional point and fraction or a point and digits, an optional exponent;
# or inf, infinity or nan in any case (RE2 syntax, matched in full).
NUMBER_RE = r"(?i)[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity|nan)"

# Empty or white-space-only text, Unicode spaces included.
BLANK_RE = r"[\s\x{0B}\x{85}\p{Z}]*"

# A 12-hour clock time with groups for hour, minute and AM/PM.
CLOCK_RE = r"(?i)(0?[1-9]|1[0-2]):([0-5][0-9]) ([AP]M)"

# A calendar date written year-month-day with one- or two-digit parts.
DATE_RE = r"\d{4}-\d{1,2}-\d{1,2}"

# One CSV record (up to a line break outside quotes) and one CSV cell.
RECORD_RE = r'((?:"[^"]*"|[^"\r\n])*)(?:\r?\n|$)'
CELL_RE = r'("(?:[^"]|"")*"|[^,]*)(?:,|$)'


def _number(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{NUMBER_RE}') THEN TRY_CAST({x} AS DOUBLE) END)"


def _zero(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR isnan({x}) THEN 0.0 ELSE {x} END)"


def _cents(x: str) -> str:
    """Rounded to cents on the decimal as written, halves away from zero."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DOUBLE)"


def _clock_minute(x: str) -> str:
    hour = f"(TRY_CAST(regexp_extract({x}, '{CLOCK_RE}', 1) AS INTEGER) % 12)"
    minute = f"TRY_CAST(regexp_extract({x}, '{CLOCK_RE}', 2) AS INTEGER)"
    pm = f"(CASE WHEN upper(regexp_extract({x}, '{CLOCK_RE}', 3)) = 'PM' THEN 12 ELSE 0 END)"
    return f"(CASE WHEN regexp_full_match({x}, '{CLOCK_RE}') THEN ({hour} + {pm}) * 60 + {minute} END)"


def _clock_time(minute: str) -> str:
    return f"(TIMESTAMP '1970-01-01 00:00:00' + to_minutes({minute}))"


def _cells(record: str) -> str:
    unquote = (
        "lambda c: CASE WHEN c = '' THEN NULL "
        "WHEN length(c) >= 2 AND starts_with(c, '\"') AND ends_with(c, '\"') "
        "THEN replace(substr(c, 2, length(c) - 2), '\"\"', '\"') ELSE c END"
    )
    return f"list_transform(regexp_extract_all({record}, '{CELL_RE}', 1), {unquote})"


_RATES = "counter_cost_hr, scanner_cost_hr, auditor_controller_cost_hr, assistant_co_ordinator_co_hr, co_ordinator_cost_hr"

# Bookings with parsed clock minutes and numbers, before the hours are settled.
PARSED_BOOKINGS_SQL = f"""
parsed_bookings AS (
  SELECT *,
    {_clock_minute('arrival_time')} AS a_min,
    {_clock_minute('finish_time')} AS f_min,
    {_clock_minute('departure_time')} AS d_min,
    {_number('amount_paid')} AS amount_num,
    {_number('duration')} AS duration_num,
    {_number('hours_worked')} AS worked_num,
    {_number('bonuses')} AS bonuses_num,
    {_number('deductions')} AS deductions_num
  FROM staging_booking_tb
),
clocked_bookings AS (
  SELECT *,
    CASE WHEN f_min < a_min THEN floor((f_min + 1440 - a_min) / 60) ELSE floor((f_min - a_min) / 60) END
      AS clock_hours
  FROM parsed_bookings
)"""

# Bookings with typed columns and settled hours, in staging column order.
CLEAN_BOOKINGS_CTE = f"""{PARSED_BOOKINGS_SQL},
clean_bookings AS (
  SELECT id, student_number, job_number, booked, group_name, rating, job_position, responsible_for_qc,
    {_clock_time('a_min')} AS arrival_time,
    {_clock_time('f_min')} AS finish_time,
    {_clock_time('d_min')} AS departure_time,
    amount_num AS amount_paid,
    coalesce(CASE WHEN isnan(duration_num) THEN worked_num ELSE duration_num END, CAST(clock_hours AS DOUBLE))
      AS duration,
    worked_num AS hours_worked, bonuses_num AS bonuses, deductions_num AS deductions, comments, loaded_at
  FROM clocked_bookings
)"""


def _financial(x: str) -> str:
    return f"(CASE WHEN NOT regexp_full_match({x}, '{BLANK_RE}') THEN {_number(x)} END)"


# Financials with numeric rates and recorded amounts.
CLEAN_FINANCIALS_CTE = f"""
clean_financials AS (
  SELECT job_number, status,
    {_financial('counter_cost_hr')} AS counter_cost_hr,
    {_financial('scanner_cost_hr')} AS scanner_cost_hr,
    {_financial('auditor_controller_cost_hr')} AS auditor_controller_cost_hr,
    {_financial('assistant_co_ordinator_co_hr')} AS assistant_co_ordinator_co_hr,
    {_financial('co_ordinator_cost_hr')} AS co_ordinator_cost_hr,
    {_financial('updates_amount')} AS updates_amount,
    {_financial('paysheet_amount')} AS paysheet_amount,
    invoice_number
  FROM staging_financials_tb
)"""

# Jobs with their date parsed.
CLEAN_JOBS_CTE = f"""
clean_jobs AS (
  SELECT job_number, name,
    CASE WHEN regexp_full_match(date_of_job, '{DATE_RE}') THEN TRY_CAST(date_of_job AS DATE) END AS date_of_job
  FROM staging_jobs_tb
)"""

_RATE_OF_ROLE = """CASE job_position
      WHEN 'COUNTER' THEN counter_cost_hr
      WHEN 'SCANNER' THEN scanner_cost_hr
      WHEN 'AUDITOR' THEN auditor_controller_cost_hr
      WHEN 'CONTROLLER' THEN auditor_controller_cost_hr
      WHEN 'ASS COORD' THEN assistant_co_ordinator_co_hr
      WHEN 'COORD' THEN co_ordinator_cost_hr
      ELSE 0.0 END"""

# Every booking paired with every rate card of its job and priced.
PRICED_CTE = f"""{CLEAN_BOOKINGS_CTE},{CLEAN_FINANCIALS_CTE},
rated AS (
  SELECT b.*, f.status, f.counter_cost_hr, f.scanner_cost_hr, f.auditor_controller_cost_hr,
    f.assistant_co_ordinator_co_hr, f.co_ordinator_cost_hr
  FROM clean_bookings b JOIN clean_financials f ON b.job_number = f.job_number
  WHERE b.job_number <> ''
),
priced AS (
  SELECT * REPLACE (
    {_zero('(' + _RATE_OF_ROLE + ')')} * {_zero('duration')} + {_zero('bonuses')} - {_zero('deductions')}
      AS amount_paid)
  FROM rated
)"""

# Job totals beside recorded amounts, invoice, name and date.
JOB_ROWS_CTE = f"""{PRICED_CTE},{CLEAN_JOBS_CTE},
job_totals AS (SELECT job_number, sum(amount_paid) AS updates_totals FROM priced GROUP BY job_number),
job_rows AS (
  SELECT t.job_number, t.updates_totals, f.updates_amount, f.paysheet_amount, f.invoice_number,
    j.name, j.date_of_job
  FROM job_totals t
  JOIN clean_financials f ON t.job_number = f.job_number
  JOIN clean_jobs j ON t.job_number = j.job_number
)"""

# Paysheet data records with their raw invoice and amount cells.
PAYSHEET_RECORDS_CTE = f"""
sheet_files AS (
  SELECT file_name, list_slice(raw, 1, len(raw) - 1) AS recs
  FROM (SELECT file_name,
          regexp_extract_all(regexp_replace(content, '^\\x{{FEFF}}', ''), '{RECORD_RE}', 1) AS raw
        FROM paysheet_files)
),
sheet_heads AS (
  SELECT file_name, recs, {_cells('recs[4]')} AS head FROM sheet_files
),
sheet_positions AS (
  SELECT file_name, recs,
    coalesce(list_position(head, 'INVOICE NO.'), 0) AS invoice_pos,
    coalesce(list_position(head, 'AMOUNT PAID'), 0) AS amount_pos,
    coalesce(list_position(head, 'STUDENT NO.'), 0) AS worker_pos,
    coalesce(list_position(head, 'HOURS'), 0) AS hours_pos
  FROM sheet_heads
),
sheet_lines AS (
  SELECT file_name, invoice_pos, amount_pos, worker_pos, hours_pos, recs, unnest(range(5, len(recs) + 1)) AS i
  FROM sheet_positions
),
sheet_records AS (
  SELECT file_name, CAST(i - 4 AS INTEGER) AS record, cells[invoice_pos] AS invoice_number,
    cells[amount_pos] AS amount_text, cells[worker_pos] AS student_number, cells[hours_pos] AS hours
  FROM (SELECT *, {_cells('recs[i]')} AS cells FROM sheet_lines)
),
sheet_payments AS (
  SELECT file_name, record, invoice_number, amount_text,
    CASE WHEN regexp_full_match(regexp_replace(amount_text, '[^0-9.\\-]', '', 'g'), '-?(?:\\d+(?:\\.\\d*)?|\\.\\d+)')
      THEN TRY_CAST(regexp_replace(amount_text, '[^0-9.\\-]', '', 'g') AS DOUBLE) END AS amount_paid,
    student_number, hours
  FROM sheet_records
),
file_totals AS (
  SELECT file_name, invoice_number, coalesce(sum(amount_paid), 0.0) AS stocktake_totals
  FROM sheet_payments
  WHERE amount_text IS NOT NULL AND amount_text <> '*' AND invoice_number IS NOT NULL
  GROUP BY file_name, invoice_number
)"""

SEASON_WINDOW = "date_of_job BETWEEN DATE '2025-03-01' AND DATE '2025-10-31'"

_WORKER_JOIN = "JOIN staging_stocktaker_tb w ON p.student_number = w.staff_number"

READ_STAGING_TABLE_SQL = "SELECT * FROM staging_booking_tb"

CLEAN_BOOKINGS_SQL = f"WITH {CLEAN_BOOKINGS_CTE} SELECT * FROM clean_bookings"

CLEAN_FINANCIALS_SQL = f"WITH {CLEAN_FINANCIALS_CTE} SELECT * FROM clean_financials"

CLEAN_JOBS_SQL = f"WITH {CLEAN_JOBS_CTE} SELECT * FROM clean_jobs"

PRICED_BOOKINGS_SQL = f"WITH {PRICED_CTE} SELECT * FROM priced"

JOB_PAY_TOTALS_SQL = f"""WITH {PRICED_CTE}
SELECT job_number, sum(amount_paid) AS updates_totals FROM priced GROUP BY job_number ORDER BY job_number DESC"""

JOB_RECONCILIATION_SQL = f"WITH {JOB_ROWS_CTE} SELECT * FROM job_rows ORDER BY job_number DESC"

WINDOWED_JOBS_SQL = f"""WITH {JOB_ROWS_CTE}
SELECT * FROM job_rows WHERE {SEASON_WINDOW} ORDER BY date_of_job, job_number"""

STOCKTAKE_SUMMARY_SQL = f"""WITH {JOB_ROWS_CTE},{PAYSHEET_RECORDS_CTE}
SELECT r.*, t.stocktake_totals FROM job_rows r JOIN file_totals t ON r.invoice_number = t.invoice_number"""

BOOKING_DETAIL_SQL = f"""WITH {JOB_ROWS_CTE}
SELECT p.*, w.first_name, w.surname, w.id AS id_right,
  r.updates_totals, r.updates_amount, r.paysheet_amount, r.invoice_number, r.name, r.date_of_job
FROM priced p {_WORKER_JOIN}
JOIN (SELECT * FROM job_rows WHERE {SEASON_WINDOW}) r ON p.job_number = r.job_number"""

BOOKINGS_WITH_JOB_SQL = f"""WITH {PRICED_CTE},{CLEAN_JOBS_CTE}
SELECT p.*, w.first_name, w.surname, w.id AS id_right, j.name, j.date_of_job
FROM priced p {_WORKER_JOIN} JOIN clean_jobs j ON p.job_number = j.job_number"""

RECONCILIATION_RUN_SQL = f"""WITH {JOB_ROWS_CTE},{PAYSHEET_RECORDS_CTE}
SELECT 'bookings' AS output, count(*) AS row_count FROM priced
UNION ALL
SELECT 'stocktake_summary', count(*) FROM job_rows r JOIN file_totals t ON r.invoice_number = t.invoice_number
UNION ALL
SELECT 'booking_detail', count(*)
FROM priced p {_WORKER_JOIN} JOIN (SELECT * FROM job_rows WHERE {SEASON_WINDOW}) r ON p.job_number = r.job_number"""

PAYSHEET_PAYMENTS_SQL = f"""WITH {PAYSHEET_RECORDS_CTE}
SELECT file_name, record, invoice_number, amount_text, amount_paid FROM sheet_payments
WHERE amount_text IS NOT NULL AND amount_text <> '*' AND invoice_number IS NOT NULL"""

PAYSHEET_FILE_TOTALS_SQL = f"WITH {PAYSHEET_RECORDS_CTE} SELECT * FROM file_totals"

PAYSHEET_HEADER_CHECK_SQL = f"""WITH {PAYSHEET_RECORDS_CTE}
SELECT file_name, concat_ws(', ',
    CASE WHEN invoice_pos = 0 THEN 'INVOICE NO.' END,
    CASE WHEN amount_pos = 0 THEN 'AMOUNT PAID' END) AS missing
FROM sheet_positions WHERE invoice_pos = 0 OR amount_pos = 0"""

PAYSHEET_QUARANTINE_SQL = f"""WITH {PAYSHEET_RECORDS_CTE}
SELECT file_name, record, invoice_number, amount_text,
  CASE WHEN invoice_number IS NULL THEN 'no invoice'
       WHEN amount_text IS NULL THEN 'no amount'
       WHEN amount_text = '*' THEN 'star'
       ELSE 'unparseable' END AS reason
FROM sheet_payments
WHERE invoice_number IS NULL OR amount_text IS NULL OR amount_text = '*' OR amount_paid IS NULL"""

INVOICE_TOTALS_ALL_FILES_SQL = f"""WITH {PAYSHEET_RECORDS_CTE}
SELECT invoice_number, count(*) AS files, sum(stocktake_totals) AS paid FROM file_totals GROUP BY invoice_number"""

INVOICES_WITHOUT_PAYSHEET_SQL = f"""WITH {JOB_ROWS_CTE},{PAYSHEET_RECORDS_CTE}
SELECT * FROM job_rows r
WHERE r.invoice_number IS NULL
   OR NOT EXISTS (SELECT 1 FROM file_totals t WHERE t.invoice_number = r.invoice_number)"""

PAYSHEET_INVOICES_WITHOUT_JOB_SQL = f"""WITH {JOB_ROWS_CTE},{PAYSHEET_RECORDS_CTE}
SELECT * FROM file_totals t
WHERE NOT EXISTS (SELECT 1 FROM job_rows r WHERE r.invoice_number = t.invoice_number)"""

WORKER_PAY_TOTALS_SQL = f"""WITH {PRICED_CTE}
SELECT student_number, count(*) AS bookings, count(DISTINCT job_number) AS jobs,
  sum({_zero('duration')}) AS hours, sum(amount_paid) AS pay
FROM priced GROUP BY student_number"""

TOP_WORKERS_BY_PAY_SQL = f"""WITH {PRICED_CTE},
totals AS (SELECT student_number, sum(amount_paid) AS pay FROM priced
           WHERE student_number IS NOT NULL GROUP BY student_number)
SELECT CAST(row_number() OVER (ORDER BY isnan(pay) DESC, pay DESC, student_number) AS INTEGER) AS rank,
  student_number, pay
FROM totals ORDER BY rank LIMIT 10"""

WORKER_MONTH_PAY_SQL = f"""WITH {PRICED_CTE},{CLEAN_JOBS_CTE}
SELECT p.student_number, date_trunc('month', j.date_of_job)::DATE AS month, count(*) AS bookings,
  sum(p.amount_paid) AS pay
FROM priced p JOIN clean_jobs j ON p.job_number = j.job_number
GROUP BY 1, 2"""

LATE_BOOKINGS_SQL = f"""WITH {PRICED_CTE},{CLEAN_JOBS_CTE},
paired AS (
  SELECT p.job_number, j.date_of_job, p.amount_paid, CAST(p.loaded_at AS DATE) - j.date_of_job AS delay
  FROM priced p JOIN clean_jobs j ON p.job_number = j.job_number
  WHERE j.date_of_job IS NOT NULL)
SELECT job_number, date_trunc('month', date_of_job)::DATE AS month, count(*) AS bookings,
  count(*) FILTER (WHERE delay > 14) AS late_bookings,
  sum(amount_paid) FILTER (WHERE delay > 14) AS late_pay,
  max(delay) FILTER (WHERE delay > 14) AS max_days_late
FROM paired GROUP BY 1, 2 HAVING count(*) FILTER (WHERE delay > 14) > 0"""

JOB_ROLE_BREAKDOWN_SQL = f"""WITH {PRICED_CTE}
SELECT job_number, job_position, count(*) AS bookings, sum({_zero('duration')}) AS hours,
  sum(amount_paid) AS pay
FROM priced GROUP BY job_number, job_position"""

MONTHLY_JOB_PAY_SQL = f"""WITH {JOB_ROWS_CTE}
SELECT date_trunc('month', date_of_job)::DATE AS month, count(*) AS rows,
  count(DISTINCT job_number) AS jobs, sum(updates_totals) AS updates_totals,
  coalesce(sum(CASE WHEN NOT isnan(updates_amount) THEN updates_amount END), 0.0) AS updates_amount,
  coalesce(sum(CASE WHEN NOT isnan(paysheet_amount) THEN paysheet_amount END), 0.0) AS paysheet_amount
FROM job_rows GROUP BY 1"""

STATUS_PAY_TOTALS_SQL = f"""WITH {PRICED_CTE}
SELECT status, count(*) AS bookings, count(DISTINCT job_number) AS jobs, sum(amount_paid) AS pay
FROM priced GROUP BY status"""

JOB_HEADCOUNT_SQL = f"""WITH {PRICED_CTE}
SELECT job_number, count(*) AS bookings, count(DISTINCT student_number) AS workers
FROM priced GROUP BY job_number"""

UNKNOWN_WORKER_BOOKINGS_SQL = f"""WITH {PRICED_CTE}
SELECT * FROM priced p
WHERE NOT EXISTS (SELECT 1 FROM staging_stocktaker_tb w WHERE w.staff_number = p.student_number)"""

ENUM_DOMAIN_VIOLATIONS_SQL = """
SELECT 'staging_booking_tb' AS table_name, 'booked' AS column_name, booked AS value, count(*) AS rows
FROM staging_booking_tb
WHERE booked NOT IN ('To Be Booked', 'Replaced', 'Booked', 'DP', 'Replacing') GROUP BY booked
UNION ALL
SELECT 'staging_booking_tb', 'job_position', job_position, count(*) FROM staging_booking_tb
WHERE job_position NOT IN ('', 'COUNTER', 'SCANNER', 'AUDITOR', 'CONTROLLER', 'ASS COORD', 'COORD')
GROUP BY job_position
UNION ALL
SELECT 'staging_financials_tb', 'status', status, count(*) FROM staging_financials_tb
WHERE status NOT IN ('Planning', 'Cancelled', 'Payment Received', 'Invoiced') GROUP BY status"""

UNPRICED_BOOKINGS_SQL = """
SELECT b.*, CASE WHEN b.job_number IS NULL OR b.job_number = '' THEN 'no job number'
                 ELSE 'no financials' END AS reason
FROM staging_booking_tb b
WHERE b.job_number IS NULL OR b.job_number = ''
   OR NOT EXISTS (SELECT 1 FROM staging_financials_tb f WHERE f.job_number = b.job_number)"""

REPEATED_FINANCIALS_JOBS_SQL = """
SELECT job_number, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT COLUMNS(*), count(*) AS n FROM staging_financials_tb GROUP BY ALL)
WHERE job_number IS NOT NULL GROUP BY job_number HAVING sum(n) >= 2"""

REPEATED_WORKER_NUMBERS_SQL = """
SELECT staff_number, count(*) AS rows, count(DISTINCT id) AS ids
FROM staging_stocktaker_tb WHERE staff_number IS NOT NULL GROUP BY staff_number HAVING count(*) >= 2"""

SHARED_INVOICE_JOBS_SQL = """
SELECT invoice_number, count(DISTINCT job_number) AS jobs
FROM staging_financials_tb WHERE invoice_number IS NOT NULL
GROUP BY invoice_number HAVING count(DISTINCT job_number) >= 2"""


def _duplicates(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) FILTER (WHERE n > 1) AS repeated,
  CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_copies
FROM (SELECT COLUMNS(*), count(*) AS n FROM {table} GROUP BY ALL)"""


STAGING_DUPLICATES_SQL = "\nUNION ALL\n".join(
    _duplicates(t) for t in ("staging_booking_tb", "staging_financials_tb", "staging_jobs_tb", "staging_stocktaker_tb")
)

DURATION_SOURCES_SQL = f"""WITH {PARSED_BOOKINGS_SQL},
one_per_id AS (SELECT DISTINCT ON (id) * FROM clocked_bookings)
SELECT id,
  coalesce(CASE WHEN isnan(duration_num) THEN worked_num ELSE duration_num END, CAST(clock_hours AS DOUBLE))
    AS duration,
  CASE WHEN duration_num IS NOT NULL AND NOT isnan(duration_num) THEN 'stated'
       WHEN isnan(duration_num) AND worked_num IS NOT NULL THEN 'hours_worked'
       WHEN coalesce(CASE WHEN isnan(duration_num) THEN worked_num ELSE duration_num END, clock_hours) IS NULL
         THEN 'none'
       ELSE 'clock' END AS source
FROM one_per_id"""

SHIFT_CLOCK_HOURS_SQL = f"""WITH {PARSED_BOOKINGS_SQL},
one_per_id AS (SELECT DISTINCT ON (id) * FROM clocked_bookings)
SELECT id, {_clock_time('a_min')} AS arrival_time, {_clock_time('f_min')} AS finish_time,
  CAST(clock_hours AS BIGINT) AS clock_hours, f_min < a_min AS overnight
FROM one_per_id"""


def _failure_rows(table: str, column: str, parsed: str, blank: str, nan: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {column} IS NULL) AS null_rows,
  count(*) FILTER (WHERE {column} IS NOT NULL AND {blank}) AS blank_rows,
  count(*) FILTER (WHERE {column} IS NOT NULL AND NOT {blank} AND {parsed} IS NULL) AS failed_rows,
  count(*) FILTER (WHERE {nan}) AS nan_rows
FROM {table}"""


def _parse_failures() -> str:
    parts = []
    for c in ("arrival_time", "finish_time", "departure_time"):
        parts.append(_failure_rows("staging_booking_tb", c, _clock_minute(c),
                                   f"regexp_full_match({c}, '{BLANK_RE}')", "false"))
    for c in ("amount_paid", "duration", "hours_worked", "bonuses", "deductions"):
        parts.append(_failure_rows("staging_booking_tb", c, _number(c),
                                   f"regexp_full_match({c}, '{BLANK_RE}')", f"coalesce(isnan({_number(c)}), false)"))
    for c in (*_RATES.split(", "), "updates_amount", "paysheet_amount"):
        parts.append(_failure_rows("staging_financials_tb", c, _number(c),
                                   f"regexp_full_match({c}, '{BLANK_RE}')", f"coalesce(isnan({_number(c)}), false)"))
    date = f"(CASE WHEN regexp_full_match(date_of_job, '{DATE_RE}') THEN TRY_CAST(date_of_job AS DATE) END)"
    parts.append(_failure_rows("staging_jobs_tb", "date_of_job", date,
                               f"regexp_full_match(date_of_job, '{BLANK_RE}')", "false"))
    return "\nUNION ALL\n".join(parts)


PARSE_FAILURE_COUNTS_SQL = _parse_failures()

REPEATED_PAYSHEET_FILES_SQL = """
WITH hashed AS (SELECT file_name, received_at, sha256(content) AS h FROM paysheet_files),
groups AS (
  SELECT h, count(*) AS copies, arg_min(file_name, (received_at, file_name)) AS first_copy
  FROM hashed GROUP BY h HAVING count(*) > 1
)
SELECT file_name, received_at, first_copy, copies FROM hashed JOIN groups USING (h)"""

JOB_PAY_DIFFERENCES_SQL = f"""WITH {JOB_ROWS_CTE},{PAYSHEET_RECORDS_CTE},
paid AS (SELECT invoice_number, count(*) AS paid_files, sum(stocktake_totals) AS invoice_paid
         FROM file_totals GROUP BY invoice_number)
SELECT r.*, p.paid_files, p.invoice_paid, r.updates_totals - r.updates_amount AS computed_minus_recorded,
  r.updates_totals - p.invoice_paid AS computed_minus_paid
FROM job_rows r LEFT JOIN paid p ON r.invoice_number = p.invoice_number"""

_WORKER_LINES = """worker_lines AS (
  SELECT file_name, record, student_number, invoice_number, hours, amount_paid FROM sheet_payments
  WHERE amount_text IS NOT NULL AND amount_text <> '*' AND invoice_number IS NOT NULL
)"""

ZERO_RATE_HOURS_SQL = f"""WITH {PRICED_CTE}
SELECT job_number, job_position, count(*) AS bookings, count(DISTINCT student_number) AS workers, sum(duration) AS hours
FROM (SELECT *, CASE WHEN job_position <> '' THEN {_RATE_OF_ROLE} END AS rate FROM priced)
WHERE duration > 0 AND NOT isnan(duration) AND (rate IS NULL OR isnan(rate))
GROUP BY job_number, job_position"""

HOURS_BEYOND_CLOCK_SQL = f"""WITH {PRICED_CTE},
timed AS (
  SELECT id, student_number, job_number, job_position, duration, {_zero('(' + _RATE_OF_ROLE + ')')} AS rate,
    date_diff('minute', arrival_time, finish_time + CASE WHEN finish_time < arrival_time THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END)
      / 60.0 AS clock_time
  FROM priced)
SELECT id, any_value(student_number) AS student_number, any_value(job_number) AS job_number, any_value(job_position) AS job_position,
  any_value(duration) AS duration, any_value(clock_time)::DOUBLE AS clock_time, any_value(duration - clock_time) AS excess,
  max((duration - clock_time) * rate) AS excess_pay
FROM timed WHERE duration > clock_time AND isfinite(duration) GROUP BY id"""

OVERLAPPING_SHIFTS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE},{CLEAN_JOBS_CTE},
shifts AS (
  SELECT DISTINCT b.id, b.student_number, b.job_number,
    j.date_of_job + b.arrival_time::TIME AS starts_at,
    j.date_of_job + b.finish_time::TIME + CASE WHEN b.finish_time < b.arrival_time THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END
      AS ends_at
  FROM clean_bookings b JOIN clean_jobs j ON b.job_number = j.job_number
  WHERE b.student_number <> '' AND j.date_of_job IS NOT NULL AND b.arrival_time <> b.finish_time)
SELECT a.student_number, a.id, a.job_number, b.id AS other_id, b.job_number AS other_job_number,
  greatest(a.starts_at, b.starts_at) AS overlap_from, least(a.ends_at, b.ends_at) AS overlap_to
FROM shifts a JOIN shifts b ON a.student_number = b.student_number AND a.id < b.id AND a.job_number <> b.job_number
  AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at"""


def _alike(x: str) -> str:
    trimmed = f"regexp_replace(regexp_replace({x}, '^{BLANK_RE}', ''), '{BLANK_RE}$', '')"
    return f"translate({trimmed}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _near_miss(link: str, left: str, column: str, right: str, key: str) -> str:
    return f"""
SELECT '{link}' AS link, l.value, r.code AS candidate, l.rows
FROM (SELECT {column} AS value, count(*) AS rows FROM {left} GROUP BY 1) l
JOIN (SELECT DISTINCT {key} AS code FROM {right}) r ON {_alike('l.value')} = {_alike('r.code')}
WHERE {_alike('l.value')} <> '' AND l.value NOT IN (SELECT {key} FROM {right} WHERE {key} IS NOT NULL)"""


NEAR_MISS_KEYS_SQL = f"WITH {PAYSHEET_RECORDS_CTE},{_WORKER_LINES}" + " UNION ALL ".join([
    _near_miss("booking-financials", "staging_booking_tb", "job_number", "staging_financials_tb", "job_number"),
    _near_miss("booking-job", "staging_booking_tb", "job_number", "staging_jobs_tb", "job_number"),
    _near_miss("booking-worker", "staging_booking_tb", "student_number", "staging_stocktaker_tb", "staff_number"),
    _near_miss("paysheet-financials", "worker_lines", "invoice_number", "staging_financials_tb", "invoice_number"),
])

PAYSHEET_WORKER_MISMATCH_SQL = f"""WITH {PRICED_CTE},{PAYSHEET_RECORDS_CTE},{_WORKER_LINES}
SELECT * FROM worker_lines l
WHERE NOT EXISTS (
  SELECT 1 FROM priced p JOIN staging_financials_tb f ON p.job_number = f.job_number
  WHERE p.student_number = l.student_number AND f.invoice_number = l.invoice_number)"""

REPEATED_PAYMENTS_SQL = f"""WITH {PAYSHEET_RECORDS_CTE},{_WORKER_LINES},
first_copies AS (SELECT DISTINCT ON (content) file_name FROM paysheet_files ORDER BY content, received_at, file_name)
SELECT student_number, invoice_number, amount_paid, list_sort(list(DISTINCT file_name)) AS file_names
FROM worker_lines SEMI JOIN first_copies USING (file_name)
WHERE student_number <> '' AND amount_paid IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT file_name) > 1"""

WORKER_INVOICE_RECONCILIATION_SQL = f"""WITH {PRICED_CTE},{PAYSHEET_RECORDS_CTE},{_WORKER_LINES},
booked AS (
  SELECT p.student_number, f.invoice_number, count(*) AS bookings, sum({_zero('duration')}) AS booked_hours, sum(amount_paid) AS computed
  FROM priced p JOIN (SELECT DISTINCT job_number, invoice_number FROM staging_financials_tb WHERE invoice_number IS NOT NULL) f
    ON p.job_number = f.job_number
  GROUP BY ALL),
paid AS (
  SELECT student_number, invoice_number, count(*) AS payments, sum({_zero(_number('hours'))}) AS paid_hours,
    sum(coalesce(amount_paid, 0)) AS paid
  FROM worker_lines GROUP BY ALL)
SELECT coalesce(b.student_number, p.student_number) AS student_number, coalesce(b.invoice_number, p.invoice_number) AS invoice_number,
  coalesce(bookings, 0) AS bookings, coalesce(booked_hours, 0) AS booked_hours, coalesce(computed, 0) AS computed,
  coalesce(payments, 0) AS payments, coalesce(paid_hours, 0) AS paid_hours, coalesce(paid, 0) AS paid
FROM booked b FULL JOIN paid p ON b.invoice_number = p.invoice_number AND b.student_number IS NOT DISTINCT FROM p.student_number"""


# Bookings and payments counted once each, with amounts in cents.
_SETTLEMENT_CTE = f"""{PRICED_CTE},{CLEAN_JOBS_CTE},{PAYSHEET_RECORDS_CTE},{_WORKER_LINES},
first_copies AS (
  SELECT DISTINCT ON (content) file_name, received_at FROM paysheet_files ORDER BY content, received_at, file_name),
job_invoice AS (
  SELECT job_number, min(nullif(invoice_number, '')) AS invoice_number FROM staging_financials_tb WHERE job_number <> '' GROUP BY 1),
earned AS (
  SELECT id, any_value(student_number) AS student_number, any_value(job_number) AS job_number, {_cents('max(amount_paid)')} AS amount
  FROM priced WHERE isfinite(amount_paid) GROUP BY id HAVING {_cents('max(amount_paid)')} <> 0),
paid AS (
  SELECT student_number, invoice_number, {_cents('amount_paid')} AS amount, file_name, record, received_at
  FROM worker_lines JOIN first_copies USING (file_name)
  WHERE isfinite(amount_paid) AND {_cents('amount_paid')} <> 0)"""

PAYMENT_MATCHING_SQL = f"""WITH {_SETTLEMENT_CTE},
b AS (
  SELECT nullif(student_number, '') AS worker, student_number, invoice_number, amount, id,
    row_number() OVER (PARTITION BY student_number, invoice_number, amount ORDER BY id) AS k
  FROM earned LEFT JOIN job_invoice USING (job_number)),
p AS (
  SELECT *, row_number() OVER (PARTITION BY student_number, invoice_number, amount ORDER BY file_name, record) AS k FROM paid)
SELECT coalesce(b.student_number, p.student_number) AS student_number, coalesce(b.invoice_number, p.invoice_number) AS invoice_number,
  coalesce(b.amount, p.amount) AS amount, b.id, p.file_name, p.record
FROM b FULL JOIN p ON b.worker = p.student_number AND b.invoice_number = p.invoice_number AND b.amount = p.amount AND b.k = p.k"""

JOB_SETTLEMENT_SQL = f"""WITH {_SETTLEMENT_CTE},
jobs AS (
  SELECT job_number, invoice_number, coalesce(sum(amount), 0) AS computed
  FROM job_invoice LEFT JOIN earned USING (job_number) GROUP BY ALL),
received AS (SELECT invoice_number, sum(amount) AS received FROM paid GROUP BY 1),
weighed AS (
  SELECT *, greatest(computed, 0) AS weight, sum(greatest(computed, 0)) OVER same AS weights, count(*) OVER same AS sharing
  FROM jobs WINDOW same AS (PARTITION BY invoice_number))
SELECT job_number, w.invoice_number, computed,
  coalesce(received * CASE WHEN weights > 0 THEN weight / weights ELSE 1 / sharing END, 0) AS paid
FROM weighed w LEFT JOIN received r ON w.invoice_number = r.invoice_number
UNION ALL
SELECT NULL, invoice_number, 0, received FROM received WHERE invoice_number NOT IN (
  SELECT invoice_number FROM job_invoice WHERE invoice_number IS NOT NULL)"""

WORKER_STATEMENT_SQL = f"""WITH {_SETTLEMENT_CTE},
entries AS (
  SELECT student_number, (SELECT min(date_of_job) FROM clean_jobs j WHERE j.job_number = e.job_number) AS day, amount AS earned, 0 AS paid
  FROM earned e WHERE student_number <> ''
  UNION ALL
  SELECT student_number, received_at::DATE, 0, amount FROM paid WHERE student_number <> ''),
days AS (SELECT student_number, day, sum(earned) AS earned, sum(paid) AS paid FROM entries GROUP BY ALL)
SELECT student_number, day, round(earned, 2) AS earned, round(paid, 2) AS paid,
  round(sum(earned - paid) OVER (PARTITION BY student_number ORDER BY day NULLS FIRST), 2) AS balance
FROM days"""


# Query name -> SQL stating its rows.  Streams are stated by the batch
# result they must end with.
QUERY_SQL: dict[str, str] = {
    "read_staging_table": READ_STAGING_TABLE_SQL,
    "clean_bookings": CLEAN_BOOKINGS_SQL,
    "clean_financials": CLEAN_FINANCIALS_SQL,
    "clean_jobs": CLEAN_JOBS_SQL,
    "enum_domain_violations": ENUM_DOMAIN_VIOLATIONS_SQL,
    "priced_bookings": PRICED_BOOKINGS_SQL,
    "job_pay_totals": JOB_PAY_TOTALS_SQL,
    "job_reconciliation": JOB_RECONCILIATION_SQL,
    "windowed_jobs": WINDOWED_JOBS_SQL,
    "stocktake_summary": STOCKTAKE_SUMMARY_SQL,
    "booking_detail": BOOKING_DETAIL_SQL,
    "bookings_with_job": BOOKINGS_WITH_JOB_SQL,
    "reconciliation_run": RECONCILIATION_RUN_SQL,
    "paysheet_payments": PAYSHEET_PAYMENTS_SQL,
    "paysheet_file_totals": PAYSHEET_FILE_TOTALS_SQL,
    "paysheet_header_check": PAYSHEET_HEADER_CHECK_SQL,
    "paysheet_quarantine": PAYSHEET_QUARANTINE_SQL,
    "invoice_totals_all_files": INVOICE_TOTALS_ALL_FILES_SQL,
    "invoices_without_paysheet": INVOICES_WITHOUT_PAYSHEET_SQL,
    "paysheet_invoices_without_job": PAYSHEET_INVOICES_WITHOUT_JOB_SQL,
    "worker_pay_totals": WORKER_PAY_TOTALS_SQL,
    "top_workers_by_pay": TOP_WORKERS_BY_PAY_SQL,
    "worker_month_pay": WORKER_MONTH_PAY_SQL,
    "late_bookings": LATE_BOOKINGS_SQL,
    "job_role_breakdown": JOB_ROLE_BREAKDOWN_SQL,
    "monthly_job_pay": MONTHLY_JOB_PAY_SQL,
    "status_pay_totals": STATUS_PAY_TOTALS_SQL,
    "job_headcount": JOB_HEADCOUNT_SQL,
    "unknown_worker_bookings": UNKNOWN_WORKER_BOOKINGS_SQL,
    "unpriced_bookings": UNPRICED_BOOKINGS_SQL,
    "repeated_financials_jobs": REPEATED_FINANCIALS_JOBS_SQL,
    "repeated_worker_numbers": REPEATED_WORKER_NUMBERS_SQL,
    "shared_invoice_jobs": SHARED_INVOICE_JOBS_SQL,
    "staging_duplicates": STAGING_DUPLICATES_SQL,
    "duration_sources": DURATION_SOURCES_SQL,
    "shift_clock_hours": SHIFT_CLOCK_HOURS_SQL,
    "parse_failure_counts": PARSE_FAILURE_COUNTS_SQL,
    "repeated_paysheet_files": REPEATED_PAYSHEET_FILES_SQL,
    "job_pay_differences": JOB_PAY_DIFFERENCES_SQL,
    "zero_rate_hours": ZERO_RATE_HOURS_SQL,
    "hours_beyond_clock": HOURS_BEYOND_CLOCK_SQL,
    "overlapping_shifts": OVERLAPPING_SHIFTS_SQL,
    "near_miss_keys": NEAR_MISS_KEYS_SQL,
    "paysheet_worker_mismatch": PAYSHEET_WORKER_MISMATCH_SQL,
    "repeated_payments": REPEATED_PAYMENTS_SQL,
    "worker_invoice_reconciliation": WORKER_INVOICE_RECONCILIATION_SQL,
    "payment_matching": PAYMENT_MATCHING_SQL,
    "job_settlement": JOB_SETTLEMENT_SQL,
    "worker_statement": WORKER_STATEMENT_SQL,
    "bookings_stream_pricing": PRICED_BOOKINGS_SQL,
    "job_totals_stream": JOB_PAY_TOTALS_SQL,
    "paysheet_stream_totals": PAYSHEET_FILE_TOTALS_SQL,
    "stocktake_summary_stream": STOCKTAKE_SUMMARY_SQL,
}
