"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a full query over the tables ``referral_rows`` and
``saved_filters`` registered as views. The tests run them in DuckDB next
to the Spark jobs and compare the results as bags of rows.
"""

from __future__ import annotations

from referlens.schema import SOURCE_HEADERS

# Stated here on their own, so that an error in the jobs' rules shows.
_TOKENS = """'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null',
  'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""
_P = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(?:Z|[+-]\d{2}:\d{2})?)?$"


def _nt(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '\\s*') OR {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def _date(x: str) -> str:
    t = f"regexp_replace({_nt(x)}, '^\\s+|\\s+$', '', 'g')"

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{_P}', {i})"

    text = (
        f"{g(1)} || '-' || lpad({g(2)}, 2, '0') || '-' || lpad({g(3)}, 2, '0') || ' ' || "
        f"lpad(coalesce(nullif({g(4)}, ''), '0'), 2, '0') || ':' || coalesce(nullif({g(5)}, ''), '00') || ':' || "
        f"coalesce(nullif({g(6)}, ''), '00') || CASE WHEN {g(7)} = '' THEN '' ELSE '.' || {g(7)} END"
    )
    return f"(CASE WHEN regexp_full_match({t}, '{_P}') THEN try_cast({text} AS TIMESTAMP) END)"


def _bad(x: str) -> str:
    return f"({_nt(x)} IS NOT NULL AND {_date(x)} IS NULL)"


_PHONE = (
    "(CASE WHEN phone_referido IS NULL OR isnan(phone_referido) THEN NULL "
    "WHEN phone_referido = floor(phone_referido) THEN CAST(CAST(phone_referido AS HUGEINT) AS VARCHAR) "
    "ELSE CAST(phone_referido AS VARCHAR) END)"
)

LANDED_COLUMNS_SQL = (
    "referral_id, source_file, exported_at, created_at, installed_at, phone, referral_code, "
    "subscription_status, install_valid, site_state, referrer_name, email_referido, ciudad, notas"
)

# Typed rows of every export file plus per-row date flags, then the landed rows.
_LANDING_CTES = f"""
typed AS (
  SELECT referral_id, source_file, exported_at,
    {_date('created_referido')} AS created_at,
    {_date('instalaciones_tiempo_kustomer')} AS installed_at,
    {_PHONE} AS phone,
    {_nt('codigo_referidos')} AS referral_code,
    {_nt('suscripcion_status')} AS subscription_status,
    {_nt('instal_valid_from_suscripciones')} AS install_valid,
    {_nt('state_stepper_from_site')} AS site_state,
    {_nt('nombre_del_cliente_referidor')} AS referrer_name,
    {_nt('email_referido')} AS email_referido,
    {_nt('ciudad')} AS ciudad,
    {_nt('notas')} AS notas,
    created_referido, instalaciones_tiempo_kustomer,
    {_bad('created_referido')} AS bad_created,
    {_bad('instalaciones_tiempo_kustomer')} AS bad_installed
  FROM referral_rows),
bad_files AS (SELECT DISTINCT source_file FROM typed WHERE bad_created OR bad_installed),
landed AS (
  SELECT {LANDED_COLUMNS_SQL} FROM typed
  WHERE source_file NOT IN (SELECT source_file FROM bad_files))"""

_FILTERED_CTE = """
filtered AS (
  SELECT * FROM landed
  WHERE created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
    AND (subscription_status IN ('active', 'past_due') OR subscription_status IS NULL)
    AND install_valid IN ('yes')
    AND site_state IN ('installed', 'installing', 'survey_done'))"""

_COUNTS_CTE = """
counts AS (
  SELECT referrer_name, count(*) AS referral_count FROM filtered
  WHERE referrer_name IS NOT NULL GROUP BY referrer_name)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_BASE = _with(_LANDING_CTES)
_FILT = _with(_LANDING_CTES, _FILTERED_CTE)
_CNT = _with(_LANDING_CTES, _FILTERED_CTE, _COUNTS_CTE)

LANDED_ROWS_SQL = f"{_BASE} SELECT * FROM landed"
PARSED_DATES_SQL = f"{_BASE} SELECT referral_id, source_file, created_at, installed_at FROM landed"
TEXT_IDS_SQL = f"{_BASE} SELECT referral_id, source_file, phone, referral_code FROM landed"
DATE_QUALITY_SQL = f"""{_BASE}
SELECT count(*) AS n_rows, count(created_at) AS n_dated,
  count(*) FILTER (WHERE bad_created) AS n_bad_created,
  count(*) FILTER (WHERE bad_installed) AS n_bad_installed
FROM typed"""
DATE_QUALITY_BY_FILE_SQL = f"""{_BASE}
SELECT source_file, count(*) AS n_rows, count(created_at) AS n_dated,
  count(*) FILTER (WHERE bad_created) AS n_bad_created,
  count(*) FILTER (WHERE bad_installed) AS n_bad_installed,
  (count(*) FILTER (WHERE bad_created OR bad_installed)) > 0 AS rejected
FROM typed GROUP BY source_file"""
QUARANTINED_ROWS_SQL = f"""{_BASE}
SELECT referral_id, source_file, created_referido AS created_text,
  instalaciones_tiempo_kustomer AS installed_text, bad_created, bad_installed
FROM typed WHERE source_file IN (SELECT source_file FROM bad_files)"""
LATEST_ROWS_SQL = f"""{_BASE}
SELECT DISTINCT {LANDED_COLUMNS_SQL} FROM landed
QUALIFY exported_at = max(exported_at) OVER (PARTITION BY referral_id)"""
FACET_VALUES_SQL = f"""{_BASE}
SELECT DISTINCT 'subscription_status' AS facet, subscription_status AS value FROM landed
UNION SELECT DISTINCT 'install_valid', install_valid FROM landed
UNION SELECT DISTINCT 'site_state', site_state FROM landed"""
DATE_BOUNDS_SQL = f"{_BASE} SELECT min(created_at) AS min_date, max(created_at) AS max_date FROM landed"
DEFAULT_WINDOW_SQL = f"""{_BASE}
SELECT CAST(CAST(min(created_at) AS DATE) AS TIMESTAMP) AS window_start,
       CAST(CAST(max(created_at) AS DATE) AS TIMESTAMP) AS window_end FROM landed"""
DEFAULT_WINDOW_ROWS_SQL = f"""{_BASE}
SELECT * FROM landed WHERE created_at BETWEEN
  (SELECT CAST(CAST(min(created_at) AS DATE) AS TIMESTAMP) FROM landed) AND
  (SELECT CAST(CAST(max(created_at) AS DATE) AS TIMESTAMP) FROM landed)"""
DATE_RANGE_ROWS_SQL = f"""{_BASE}
SELECT * FROM landed
WHERE created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'"""
WHOLE_DAY_RANGE_ROWS_SQL = f"""{_BASE}
SELECT * FROM landed
WHERE created_at >= TIMESTAMP '2023-01-01 00:00:00' AND created_at < TIMESTAMP '2024-01-01 00:00:00'"""
STATUS_ROWS_SQL = f"""{_BASE}
SELECT * FROM landed
WHERE subscription_status IN ('active', 'past_due') OR subscription_status IS NULL"""
FILTERED_ROWS_SQL = f"{_FILT} SELECT * FROM filtered"
FACET_VALUE_COUNTS_SQL = f"""{_BASE},
win AS (SELECT * FROM landed
  WHERE created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00')
SELECT 'subscription_status' AS facet, subscription_status AS value, count(*) AS n_rows FROM win GROUP BY 2
UNION ALL SELECT 'install_valid', install_valid, count(*) FROM win GROUP BY 2
UNION ALL SELECT 'site_state', site_state, count(*) FROM win GROUP BY 2"""
DAILY_COUNTS_SQL = f"""{_BASE}
SELECT CAST(created_at AS DATE) AS created_date, count(*) AS n_rows FROM landed
WHERE created_at IS NOT NULL GROUP BY 1"""
REFERRER_KEYS_SQL = f"{_FILT} SELECT referrer_name FROM filtered"
REFERRER_COUNTS_SQL = f"{_CNT} SELECT * FROM counts"
COUNT_FILTERED_SQL = f"{_CNT} SELECT * FROM counts WHERE referral_count IN (2, 3, 5)"
COUNT_VALUES_SQL = f"{_CNT} SELECT DISTINCT referral_count FROM counts"
COUNT_DISTRIBUTION_SQL = f"{_CNT} SELECT referral_count, count(*) AS n_referrers FROM counts GROUP BY 1"
LEADERBOARD_SQL = f"""{_CNT}
SELECT referrer_name, referral_count,
  row_number() OVER (ORDER BY referral_count DESC, referrer_name) AS position FROM counts"""
COUNT_FILTERED_LEADERBOARD_SQL = f"""{_CNT}
SELECT referrer_name, referral_count,
  row_number() OVER (ORDER BY referral_count DESC, referrer_name) AS position
FROM counts WHERE referral_count IN (2, 3, 5)"""
LATEST_STATE_LEADERBOARD_SQL = f"""{_BASE},
cur AS (SELECT DISTINCT {LANDED_COLUMNS_SQL} FROM landed
  QUALIFY exported_at = max(exported_at) OVER (PARTITION BY referral_id)),
f AS (SELECT * FROM cur
  WHERE created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
    AND (subscription_status IN ('active', 'past_due') OR subscription_status IS NULL)
    AND install_valid IN ('yes') AND site_state IN ('installed', 'installing', 'survey_done')),
c AS (SELECT referrer_name, count(*) AS referral_count FROM f
  WHERE referrer_name IS NOT NULL GROUP BY 1)
SELECT referrer_name, referral_count,
  row_number() OVER (ORDER BY referral_count DESC, referrer_name) AS position FROM c"""
MONTHLY_COUNTS_SQL = f"""{_BASE}
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, referrer_name, count(*) AS referral_count
FROM landed WHERE created_at IS NOT NULL AND referrer_name IS NOT NULL GROUP BY 1, 2"""
MONTHLY_TOP_SQL = f"""{_BASE},
m AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, referrer_name, count(*) AS referral_count
  FROM landed WHERE created_at IS NOT NULL AND referrer_name IS NOT NULL GROUP BY 1, 2)
SELECT month, referrer_name, referral_count FROM m
QUALIFY referral_count = max(referral_count) OVER (PARTITION BY month)"""

# -- uploaded workbooks ----------------------------------------------------

_MOMENT = (
    "((CASE WHEN date1904 THEN TIMESTAMP '1904-01-01' ELSE TIMESTAMP '1899-12-30' END) + "
    "to_seconds(CAST(round(CAST(value AS DECIMAL(24,15)) * 86400) AS BIGINT)))"
)
_NUM = "CAST(value AS DOUBLE)"
_DECODED = f"""{_nt(f'''(CASE
    WHEN cell_type = 'e' THEN NULL
    WHEN cell_type = 'b' THEN CASE value WHEN '1' THEN 'TRUE' WHEN '0' THEN 'FALSE' END
    WHEN cell_type IN ('s', 'inlineStr', 'str') THEN value
    WHEN cell_type = 'n' AND date_style THEN
      CASE WHEN strftime({_MOMENT}, '%H:%M:%S') = '00:00:00' THEN strftime({_MOMENT}, '%Y-%m-%d')
           ELSE strftime({_MOMENT}, '%Y-%m-%d %H:%M:%S') END
    WHEN cell_type = 'n' THEN
      CASE WHEN isnan({_NUM}) THEN NULL
           WHEN {_NUM} = floor({_NUM}) THEN CAST(CAST({_NUM} AS HUGEINT) AS VARCHAR)
           ELSE CAST({_NUM} AS VARCHAR) END
    ELSE value END)''')}"""

_REQUIRED_HEADERS = ", ".join(
    f"('{src}', '{canon}')" for canon, src in SOURCE_HEADERS.items()
)

_WORKBOOK_CTES = f"""WITH
first_sheet AS (
  SELECT c.* FROM workbook_cells c
  JOIN (SELECT workbook, min(sheet_index) AS sheet_index FROM workbook_cells GROUP BY 1) f
  USING (workbook, sheet_index)),
decoded AS (SELECT workbook, row_num, col_num, {_DECODED} AS text FROM first_sheet),
positions AS (
  SELECT workbook, CAST(unnest(range(1, max(col_num) + 1)) AS INTEGER) AS col_num
  FROM decoded GROUP BY workbook),
named AS (
  SELECT p.workbook, p.col_num, coalesce(d.text, 'Unnamed: ' || CAST(p.col_num - 1 AS VARCHAR)) AS name
  FROM positions p LEFT JOIN decoded d ON d.workbook = p.workbook AND d.col_num = p.col_num AND d.row_num = 1),
headers AS (
  SELECT workbook, col_num,
    CASE WHEN row_number() OVER (PARTITION BY workbook, name ORDER BY col_num) = 1 THEN name
         ELSE name || '.' || CAST(row_number() OVER (PARTITION BY workbook, name ORDER BY col_num) - 1 AS VARCHAR) END
      AS header
  FROM named),
required(header, canonical) AS (VALUES {_REQUIRED_HEADERS}),
req_cols AS (SELECT h.workbook, h.col_num, r.canonical FROM headers h JOIN required r USING (header)),
missing AS (
  SELECT w.workbook FROM (SELECT DISTINCT workbook FROM decoded) w
  LEFT JOIN (SELECT workbook, count(*) AS n FROM req_cols GROUP BY 1) f USING (workbook)
  WHERE coalesce(f.n, 0) < 8),
bad_dates AS (
  SELECT DISTINCT d.workbook FROM decoded d
  JOIN req_cols r ON r.workbook = d.workbook AND r.col_num = d.col_num
    AND r.canonical IN ('created_at', 'installed_at')
  WHERE d.row_num >= 2 AND {_bad('d.text')}),
rejected AS (
  SELECT workbook, 'missing_header' AS reason FROM missing
  UNION ALL
  SELECT workbook, 'malformed_date' FROM bad_dates WHERE workbook NOT IN (SELECT workbook FROM missing)),
row_counts AS (
  SELECT workbook, CAST(coalesce(max(CASE WHEN row_num >= 2 AND text IS NOT NULL THEN row_num END) - 1, 0) AS BIGINT)
    AS data_rows FROM decoded GROUP BY workbook)"""

DECODED_CELLS_SQL = f"{_WORKBOOK_CTES} SELECT * FROM decoded"
WORKBOOK_HEADERS_SQL = f"{_WORKBOOK_CTES} SELECT * FROM headers"
REJECTED_WORKBOOKS_SQL = f"{_WORKBOOK_CTES} SELECT * FROM rejected"
WORKBOOK_ROW_COUNTS_SQL = f"{_WORKBOOK_CTES} SELECT * FROM row_counts"
WORKBOOK_ROWS_SQL = f"""{_WORKBOOK_CTES},
accepted AS (SELECT * FROM row_counts WHERE workbook NOT IN (SELECT workbook FROM rejected)),
all_rows AS (SELECT workbook, CAST(unnest(range(2, data_rows + 2)) AS INTEGER) AS row_num FROM accepted),
cells AS (
  SELECT d.workbook, d.row_num, r.canonical, d.text FROM decoded d
  JOIN req_cols r ON r.workbook = d.workbook AND r.col_num = d.col_num WHERE d.row_num >= 2),
wide AS (
  SELECT workbook, row_num,
    max(text) FILTER (WHERE canonical = 'created_at') AS created_at,
    max(text) FILTER (WHERE canonical = 'installed_at') AS installed_at,
    max(text) FILTER (WHERE canonical = 'phone') AS phone,
    max(text) FILTER (WHERE canonical = 'referral_code') AS referral_code,
    max(text) FILTER (WHERE canonical = 'subscription_status') AS subscription_status,
    max(text) FILTER (WHERE canonical = 'install_valid') AS install_valid,
    max(text) FILTER (WHERE canonical = 'site_state') AS site_state,
    max(text) FILTER (WHERE canonical = 'referrer_name') AS referrer_name
  FROM cells GROUP BY 1, 2)
SELECT a.workbook AS source_file, a.row_num AS source_row,
  {_date('w.created_at')} AS created_at, {_date('w.installed_at')} AS installed_at,
  w.phone, w.referral_code, w.subscription_status, w.install_valid, w.site_state, w.referrer_name
FROM all_rows a LEFT JOIN wide w USING (workbook, row_num)"""

# -- saved views -----------------------------------------------------------

_VIEW_CTES = f"""{_BASE},
bounds AS (SELECT CAST(CAST(min(created_at) AS DATE) AS TIMESTAMP) AS lo,
                  CAST(CAST(max(created_at) AS DATE) AS TIMESTAMP) AS hi FROM landed),
windows AS (
  SELECT v.*, coalesce(CAST(v.start_date AS TIMESTAMP), b.lo) AS window_start,
              coalesce(CAST(v.end_date AS TIMESTAMP), b.hi) AS window_end
  FROM saved_filters v, bounds b),
matches AS (
  SELECT w.view_id, l.* FROM windows w JOIN landed l
    ON l.created_at BETWEEN w.window_start AND w.window_end
   AND (w.status_in IS NULL OR len(w.status_in) = 0
        OR list_contains(w.status_in, l.subscription_status)
        OR (l.subscription_status IS NULL AND list_position(w.status_in, NULL) IS NOT NULL))
   AND (w.valid_in IS NULL OR len(w.valid_in) = 0
        OR list_contains(w.valid_in, l.install_valid)
        OR (l.install_valid IS NULL AND list_position(w.valid_in, NULL) IS NOT NULL))
   AND (w.site_in IS NULL OR len(w.site_in) = 0
        OR list_contains(w.site_in, l.site_state)
        OR (l.site_state IS NULL AND list_position(w.site_in, NULL) IS NOT NULL))),
vcounts AS (
  SELECT view_id, referrer_name, count(*) AS referral_count FROM matches
  WHERE referrer_name IS NOT NULL GROUP BY 1, 2)"""

VIEW_WINDOWS_SQL = f"{_VIEW_CTES} SELECT view_id, window_start, window_end FROM windows"
VIEW_ROW_COUNTS_SQL = f"""{_VIEW_CTES}
SELECT v.view_id, count(m.view_id) AS n_rows FROM saved_filters v
LEFT JOIN matches m USING (view_id) GROUP BY v.view_id"""
VIEW_DETAIL_ROWS_SQL = f"{_VIEW_CTES} SELECT view_id, referral_id, source_file FROM matches"
VIEW_REFERRER_COUNTS_SQL = f"""{_VIEW_CTES}
SELECT c.view_id, c.referrer_name, c.referral_count FROM vcounts c JOIN saved_filters v USING (view_id)
WHERE v.count_in IS NULL OR len(v.count_in) = 0 OR list_contains(v.count_in, c.referral_count)"""
VIEW_COUNT_VALUES_SQL = f"{_VIEW_CTES} SELECT DISTINCT view_id, referral_count FROM vcounts"
VIEW_EXPORT_COUNTS_SQL = f"""{_VIEW_CTES}
SELECT v.view_id, count(m.view_id) AS exported_rows FROM saved_filters v
LEFT JOIN matches m USING (view_id) GROUP BY v.view_id"""

# Daily counts of landed rows, dropping rows whose day closed before the
# export arrived: the watermark of an export is the latest creation time of
# the exports before it (exported_at order) minus three days.
LATE_FILTERED_DAILY_COUNTS_SQL = f"""{_BASE},
exports AS (SELECT source_file, exported_at, max(created_at) AS file_max FROM landed GROUP BY 1, 2),
marks AS (
  SELECT source_file,
    max(file_max) OVER (ORDER BY exported_at, source_file
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 DAY AS watermark
  FROM exports)
SELECT CAST(created_at AS DATE) AS created_date, count(*) AS n_rows
FROM landed JOIN marks USING (source_file)
WHERE created_at IS NOT NULL
  AND (watermark IS NULL OR CAST(CAST(created_at AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) > watermark)
GROUP BY 1"""

# -- history ---------------------------------------------------------------

REFERRAL_HISTORY_SQL = f"""{_BASE},
shown AS (SELECT DISTINCT referral_id, source_file, exported_at, subscription_status, install_valid, site_state,
    installed_at FROM landed),
steps AS (SELECT *, row(subscription_status, install_valid, site_state, installed_at) AS state,
    lag(row(subscription_status, install_valid, site_state, installed_at)) OVER w AS earlier, row_number() OVER w AS nth
  FROM shown WINDOW w AS (PARTITION BY referral_id ORDER BY exported_at, source_file))
SELECT referral_id, row_number() OVER v AS version, exported_at AS valid_from, lead(exported_at) OVER v AS valid_to,
  subscription_status, install_valid, site_state, installed_at
FROM steps WHERE nth = 1 OR state IS DISTINCT FROM earlier
WINDOW v AS (PARTITION BY referral_id ORDER BY exported_at, source_file)"""
WHO_REFERRED_WHOM_SQL = f"""{_BASE},
claims AS (SELECT phone, referrer_name, count(DISTINCT referral_id) AS n_referrals, min(created_at) AS first_created_at
  FROM landed WHERE phone IS NOT NULL AND referrer_name IS NOT NULL GROUP BY ALL)
SELECT *, coalesce(first_created_at = min(first_created_at) OVER (PARTITION BY phone), false) AS referred_first FROM claims"""
REFERRER_SPELLINGS_SQL = f"""{_BASE},
names AS (SELECT referrer_name, count(*) AS referral_count,
    trim(regexp_replace(lower(nfc_normalize(referrer_name)), '\\s+', ' ', 'g')) AS spelling
  FROM landed WHERE referrer_name IS NOT NULL GROUP BY referrer_name)
SELECT referrer_name,
  first_value(referrer_name) OVER (PARTITION BY spelling ORDER BY referral_count DESC, referrer_name) AS main_name,
  referral_count, CAST(sum(referral_count) OVER (PARTITION BY spelling) AS BIGINT) AS merged_count FROM names"""
RANK_CHANGES_SQL = f"""WITH placed AS (
  SELECT month, referrer_name, row_number() OVER (PARTITION BY month ORDER BY referral_count DESC, referrer_name) AS position
  FROM ({MONTHLY_COUNTS_SQL}))
SELECT p.month, p.referrer_name, p.position, q.position AS previous_position, q.position - p.position AS position_change
FROM placed p LEFT JOIN placed q ON q.referrer_name = p.referrer_name AND q.month = p.month - INTERVAL 1 MONTH"""
VIEW_OVERLAP_SQL = f"""{_VIEW_CTES},
chosen AS (SELECT view_id, [coalesce(list_sort(list_distinct(list_transform(x, lambda e: coalesce('v' || e, 'none')))), [])
    FOR x IN [status_in, valid_in, site_in]] AS choices FROM saved_filters),
picked AS (SELECT DISTINCT view_id, referral_id, source_file FROM matches)
SELECT a.view_id AS view_a, b.view_id AS view_b,
  NOT EXISTS ((SELECT referral_id, source_file FROM picked WHERE view_id = a.view_id
      EXCEPT SELECT referral_id, source_file FROM picked WHERE view_id = b.view_id)
    UNION ALL (SELECT referral_id, source_file FROM picked WHERE view_id = b.view_id
      EXCEPT SELECT referral_id, source_file FROM picked WHERE view_id = a.view_id)) AS same_rows
FROM chosen a JOIN chosen b ON a.choices = b.choices AND a.view_id < b.view_id"""

# -- every column of the uploaded workbooks --------------------------------

CONSOLIDATED_CELLS_SQL = f"""{_WORKBOOK_CTES},
leftmost AS (SELECT workbook, header, min(col_num) AS col_num FROM headers GROUP BY ALL)
SELECT workbook AS source_file, row_num AS source_row, header, text AS value
FROM decoded JOIN leftmost USING (workbook, col_num)
WHERE row_num >= 2 AND text IS NOT NULL AND workbook NOT IN (SELECT workbook FROM rejected)"""
WORKBOOK_RANKINGS_SQL = f"""WITH windows AS (
  SELECT *, date_trunc('day', min(created_at) OVER w) AS first, date_trunc('day', max(created_at) OVER w) AS last
  FROM ({WORKBOOK_ROWS_SQL}) WINDOW w AS (PARTITION BY source_file)),
counts AS (SELECT source_file, referrer_name, count(*) AS referral_count FROM windows
  WHERE created_at BETWEEN first AND last AND referrer_name IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY referral_count DESC, referrer_name) AS position FROM counts"""
