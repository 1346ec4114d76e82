"""Each batch job equals its reference SQL run in DuckDB over the same tables."""

import os

import duckdb
import pytest

from referlens.plans import reference_sql as sql
from referlens.plans import referral_jobs as jobs

from tests.helpers import bag

CASES = {
    "land_referrals": sql.LANDED_ROWS_SQL,
    "parse_dates": sql.PARSED_DATES_SQL,
    "stringify_ids": sql.TEXT_IDS_SQL,
    "check_dates": sql.DATE_QUALITY_SQL,
    "check_dates_by_file": sql.DATE_QUALITY_BY_FILE_SQL,
    "quarantine_referrals": sql.QUARANTINED_ROWS_SQL,
    "upsert_latest_referrals": sql.LATEST_ROWS_SQL,
    "facet_values": sql.FACET_VALUES_SQL,
    "date_bounds": sql.DATE_BOUNDS_SQL,
    "resolve_window": sql.DEFAULT_WINDOW_SQL,
    "referral_detail": sql.DEFAULT_WINDOW_ROWS_SQL,
    "filter_date_range": sql.DATE_RANGE_ROWS_SQL,
    "filter_date_range_whole_day": sql.WHOLE_DAY_RANGE_ROWS_SQL,
    "filter_in": sql.STATUS_ROWS_SQL,
    "filter_referrals": sql.FILTERED_ROWS_SQL,
    "facet_value_counts": sql.FACET_VALUE_COUNTS_SQL,
    "daily_referral_counts": sql.DAILY_COUNTS_SQL,
    "project_referrer": sql.REFERRER_KEYS_SQL,
    "referrer_counts": sql.REFERRER_COUNTS_SQL,
    "filter_by_count": sql.COUNT_FILTERED_SQL,
    "count_values": sql.COUNT_VALUES_SQL,
    "count_distribution": sql.COUNT_DISTRIBUTION_SQL,
    "leaderboard": sql.LEADERBOARD_SQL,
    "referrer_leaderboard": sql.COUNT_FILTERED_LEADERBOARD_SQL,
    "latest_state_leaderboard": sql.LATEST_STATE_LEADERBOARD_SQL,
    "monthly_referrer_counts": sql.MONTHLY_COUNTS_SQL,
    "monthly_top_referrers": sql.MONTHLY_TOP_SQL,
    "decode_cells": sql.DECODED_CELLS_SQL,
    "workbook_headers": sql.WORKBOOK_HEADERS_SQL,
    "reject_workbooks": sql.REJECTED_WORKBOOKS_SQL,
    "workbook_row_counts": sql.WORKBOOK_ROW_COUNTS_SQL,
    "ingest_workbooks": sql.WORKBOOK_ROWS_SQL,
    "view_windows": sql.VIEW_WINDOWS_SQL,
    "view_row_counts": sql.VIEW_ROW_COUNTS_SQL,
    "view_detail_rows": sql.VIEW_DETAIL_ROWS_SQL,
    "view_referrer_counts": sql.VIEW_REFERRER_COUNTS_SQL,
    "view_count_values": sql.VIEW_COUNT_VALUES_SQL,
    "export_referrals": sql.FILTERED_ROWS_SQL,
    "view_exports": sql.VIEW_EXPORT_COUNTS_SQL,
    "referrer_rank_changes": sql.RANK_CHANGES_SQL,
    "referral_history": sql.REFERRAL_HISTORY_SQL,
    "who_referred_whom": sql.WHO_REFERRED_WHOM_SQL,
    "merge_referrer_spellings": sql.REFERRER_SPELLINGS_SQL,
    "view_overlap": sql.VIEW_OVERLAP_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    jobs.land_referrals(spark, path)  # once for all jobs
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("referral_rows", "workbook_cells", "saved_filters"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, folder)
    want = duck.sql(CASES[name])
    assert df.columns == want.columns
    assert bag(df.collect()) == bag(want.fetchall())


def test_leaderboard_rows_come_in_position_order(spark, data_root):
    rows = jobs.leaderboard(spark, os.path.join(data_root, "sf0.01")).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["referral_count"], r["referrer_name"].encode("utf-8")) for r in rows]
    assert keys == sorted(keys)
