"""Reference SQL (DuckDB dialect) stating what the jobs on people and referrers return."""

from __future__ import annotations

from referlens.plans.reference_sql import _BASE, _VIEW_CTES, LANDED_COLUMNS_SQL, REFERRER_SPELLINGS_SQL

_CONTENT = LANDED_COLUMNS_SQL.replace("source_file, exported_at, ", "")

PEOPLE_SQL = f"""{_BASE.replace("WITH", "WITH RECURSIVE", 1)},
held AS (SELECT DISTINCT referral_id, kind, nullif(lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')), '') AS value
  FROM (SELECT referral_id, unnest(['phone', 'email', 'code']) AS kind,
          unnest([phone, email_referido, referral_code]) AS value FROM landed)),
firsts AS (SELECT referral_id, min(referral_id) OVER (PARTITION BY kind, value) AS other FROM held WHERE value IS NOT NULL),
links AS (SELECT referral_id AS a, other AS b FROM firsts UNION SELECT other, referral_id FROM firsts),
reached AS (SELECT DISTINCT referral_id AS a, referral_id AS b FROM held
  UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
people AS (SELECT a AS referral_id, min(b) AS person_id FROM reached GROUP BY a),
sizes AS (SELECT person_id, count(DISTINCT referral_id) AS n_referrals,
    count(DISTINCT value) FILTER (kind = 'phone') AS n_phones, count(DISTINCT value) FILTER (kind = 'email') AS n_emails,
    count(DISTINCT value) FILTER (kind = 'code') AS n_codes
  FROM held JOIN people USING (referral_id) GROUP BY person_id)
SELECT referral_id, person_id, n_referrals, n_phones, n_emails, n_codes FROM people JOIN sizes USING (person_id)"""

MAIN_NAMES_SQL = f"""SELECT DISTINCT main_name, merged_count,
  trim(regexp_replace(lower(nfc_normalize(main_name)), '\\s+', ' ', 'g')) AS spelling FROM ({REFERRER_SPELLINGS_SQL})"""

FACET_COMBINATIONS_SQL = f"""{_BASE}
SELECT subscription_status, install_valid, site_state, grouping(subscription_status) = 1 AS all_statuses,
  grouping(install_valid) = 1 AS all_valids, grouping(site_state) = 1 AS all_sites, count(*) AS n_rows
FROM landed WHERE created_at BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2023-12-31'
GROUP BY CUBE (subscription_status, install_valid, site_state)"""

_ACTIVE = f"""{_BASE},
active AS (SELECT referrer_name, created_at::DATE AS day, date_trunc('month', created_at)::DATE AS month
  FROM landed WHERE created_at IS NOT NULL AND referrer_name IS NOT NULL)"""

LAST_30_DAYS_SQL = f"""{_ACTIVE},
daily AS (SELECT referrer_name, day AS created_date, count(*) AS n_day FROM active GROUP BY ALL)
SELECT a.referrer_name, a.created_date, a.n_day, sum(b.n_day)::BIGINT AS n_last_30_days
FROM daily a JOIN daily b ON a.referrer_name = b.referrer_name AND b.created_date BETWEEN a.created_date - 29 AND a.created_date
GROUP BY ALL"""

COHORTS_SQL = f"""{_ACTIVE},
cohorts AS (SELECT DISTINCT referrer_name, month, min(month) OVER (PARTITION BY referrer_name) AS cohort_month FROM active)
SELECT cohort_month, month AS active_month, count(*) AS n_referrers FROM cohorts GROUP BY ALL"""

#: Exact; the job's estimates lie within two percent.
MONTH_RANGES_SQL = f"""{_ACTIVE},
months AS (SELECT DISTINCT month FROM active), names AS (SELECT DISTINCT month, referrer_name FROM active)
SELECT a.month AS first_month, b.month AS last_month, count(DISTINCT referrer_name)::DOUBLE AS n_referrers_estimate
FROM months a JOIN months b ON a.month <= b.month JOIN names n ON n.month BETWEEN a.month AND b.month GROUP BY ALL"""

TABLE_CHANGES_SQL = f"""{_BASE},
known AS (SELECT *, exported_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' AS early FROM landed),
old AS (SELECT {_CONTENT}, 1 AS before, 0 AS after FROM known WHERE early
  QUALIFY row(exported_at, source_file) = max(row(exported_at, source_file)) OVER (PARTITION BY referral_id)),
new AS (SELECT {_CONTENT}, 0 AS before, 1 AS after FROM known
  QUALIFY row(exported_at, source_file) = max(row(exported_at, source_file)) OVER (PARTITION BY referral_id))
SELECT {_CONTENT}, sum(before)::BIGINT AS n_before, sum(after)::BIGINT AS n_after
FROM (SELECT * FROM old UNION ALL SELECT * FROM new) GROUP BY ALL HAVING sum(before) != sum(after)"""

_PERIODS = _VIEW_CTES.replace("windows AS (", "given AS (", 1).replace("matches AS (", """windows AS (
  SELECT *, false AS earlier FROM given UNION ALL
  SELECT * REPLACE (window_start - (window_end - window_start + INTERVAL 1 DAY) AS window_start,
    window_end - (window_end - window_start + INTERVAL 1 DAY) AS window_end), true FROM given WHERE window_start <= window_end),
matches AS (""", 1).replace("w.view_id, l.*", "w.view_id, w.earlier, l.*", 1)
VIEW_PERIOD_CHANGES_SQL = f"""{_PERIODS}
SELECT view_id, referrer_name, count(*) FILTER (NOT earlier) AS referral_count, count(*) FILTER (earlier) AS previous_count
FROM matches WHERE referrer_name IS NOT NULL GROUP BY ALL"""

VIEW_ALERTS_SQL = f"""{_VIEW_CTES.replace("b.lo) AS window_start", "TIMESTAMP '0001-01-01') AS window_start").replace(
    "b.hi) AS window_end", "TIMESTAMP '9999-12-31') AS window_end")}
SELECT view_id, referral_id, source_file, exported_at FROM matches
QUALIFY row_number() OVER (PARTITION BY view_id, referral_id ORDER BY exported_at, source_file) = 1"""
