"""Window, facet and ranking rules on a small hand-made export."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from referlens.operators import filters, ranking
from referlens.operators.quality import check_dates, check_dates_by_file, quarantine
from referlens.schema import EXPORT_SCHEMA, ReferralFilter
from referlens.sources.exports import land

# Made-up referral rows: two exports, one holding a malformed date.
ROWS = [
    # id, file, created, installed, phone, code, status, valid, site, referrer
    (1, "a.xlsx", "2023-03-01", "2023-03-08", 3000000001.0, "A1", "active", "yes", "done", "Ana"),
    (2, "a.xlsx", "2023-03-01 09:00:00", None, None, "A1", "active", "no", "survey", "Ana"),
    (3, "a.xlsx", "2023-03-05", "2023-03-09", 3000000003.0, "A1", "cancelled", "yes", "done", "Ana"),
    (4, "a.xlsx", "2023-03-05", "", 3000000004.0, "007", None, "yes", "done", "Beto"),
    (5, "a.xlsx", "2023-03-05", "N/A", 3000000004.0, "007", None, "yes", "done", "Beto"),
    (6, "a.xlsx", "2023-03-07", None, 3000000006.0, None, "active", None, None, "ana"),
    (7, "a.xlsx", "2023-03-08", None, 3000000007.0, "C3", "active", "yes", "survey", None),
    (8, "a.xlsx", "nan", None, 3000000008.0, "A1", "paused", "yes", "done", "Ana"),
    (9, "a.xlsx", "2023-03-10", "2023-03-12", 3000000009.0, "D4", "active", "yes", "done", "Ángela"),
    (10, "a.xlsx", "2023-03-10 15:00:00", None, 3000000010.0, "D4", "active", "yes", "done", "Ángela"),
    (11, "b.xlsx", "2023/03/02", None, 1.5, "E5", "active", "yes", "done", "Ana"),
    (12, "b.xlsx", "2023-03-02", "soon", float("nan"), "E5", "active", "yes", "done", "Ana"),
]


@pytest.fixture(scope="module")
def raw(spark):
    exported = dt.datetime(2023, 4, 1, 12, 0)
    data = [(r[0], r[1], exported, *r[2:], None, None, None) for r in ROWS]
    return spark.createDataFrame(data, EXPORT_SCHEMA)


@pytest.fixture(scope="module")
def landed(raw):
    return land(raw).cache()


def ids(df):
    return sorted(r["referral_id"] for r in df.select("referral_id").collect())


def test_rejects_whole_file(landed):
    assert ids(landed) == list(range(1, 11))


def test_phone_and_code_text(landed):
    got = {r["referral_id"]: (r["phone"], r["referral_code"]) for r in landed.collect()}
    assert got[1] == ("3000000001", "A1")
    assert got[2] == (None, "A1")
    assert got[4] == ("3000000004", "007")
    assert got[6] == ("3000000006", None)


@pytest.mark.parametrize("spec,want", [
    (ReferralFilter(), [1, 2, 3, 4, 5, 6, 7, 9]),
    (ReferralFilter(status_in=(), valid_in=(), site_in=()), [1, 2, 3, 4, 5, 6, 7, 9]),
    (ReferralFilter(whole_end_day=True), [1, 2, 3, 4, 5, 6, 7, 9, 10]),
    (ReferralFilter(start=dt.date(2023, 3, 5), end=dt.date(2023, 3, 5)), [3, 4, 5]),
    (ReferralFilter(start=dt.date(2023, 3, 8), end=dt.date(2023, 3, 2)), []),
    (ReferralFilter(status_in=("active",)), [1, 2, 6, 7, 9]),
    (ReferralFilter(status_in=(None,)), [4, 5]),
    (ReferralFilter(status_in=("cancelled", None)), [3, 4, 5]),
    (ReferralFilter(status_in=("paused",)), []),
    (ReferralFilter(status_in=("active",), valid_in=("yes",), site_in=("done",)), [1, 9]),
])
def test_filter_referrals(landed, spec, want):
    assert ids(filters.filter_referrals(landed, spec)) == want


def test_default_window(landed):
    row = filters.resolve_window(landed).first()
    assert (row["window_start"], row["window_end"]) == (dt.datetime(2023, 3, 1), dt.datetime(2023, 3, 10))
    row = filters.resolve_window(landed, end=dt.date(2023, 3, 5)).first()
    assert row["window_end"] == dt.datetime(2023, 3, 5)


def test_facet_values_offer_null(landed):
    got = {(r["facet"], r["value"]) for r in filters.facet_values(landed).collect()}
    assert ("subscription_status", None) in got
    assert ("subscription_status", "paused") in got
    assert ("site_state", None) in got


def test_leaderboard_order_and_count_filter(landed):
    counts = ranking.referrer_counts(filters.filter_referrals(landed, ReferralFilter()))
    board = [(r["referrer_name"], r["referral_count"], r["position"]) for r in ranking.leaderboard(counts).collect()]
    assert board == [("Ana", 3, 1), ("Beto", 2, 2), ("ana", 1, 3), ("Ángela", 1, 4)]
    kept = ranking.filter_by_count(counts, [1, 3])
    assert sorted((r[0], r[1]) for r in kept.collect()) == [("Ana", 3), ("ana", 1), ("Ángela", 1)]
    assert sorted(r[0] for r in ranking.count_values(counts).collect()) == [1, 2, 3]


def test_date_quality(raw):
    row = check_dates(raw).first()
    assert tuple(row) == (12, 10, 1, 1)
    per_file = {r["source_file"]: r for r in check_dates_by_file(raw).collect()}
    assert per_file["a.xlsx"]["rejected"] is False
    assert per_file["b.xlsx"]["rejected"] is True
    q = {r["referral_id"]: (r["bad_created"], r["bad_installed"]) for r in quarantine(raw).collect()}
    assert q == {11: (True, False), 12: (False, True)}


def test_empty_and_undated(spark, raw):
    undated = land(raw.filter("referral_id = 8"))
    assert filters.filter_referrals(undated, ReferralFilter()).count() == 0
    assert tuple(filters.date_bounds(undated).first()) == (None, None)
    assert check_dates(raw.filter("referral_id = 8")).first()["n_dated"] == 0
    empty = land(raw.filter(F.lit(False)))
    assert filters.filter_referrals(empty, ReferralFilter()).count() == 0


def test_parameterised_entry_points(spark, tables):
    from referlens.plans import referral_jobs as jobs

    a = jobs.detail_for(spark, tables, dt.date(2023, 1, 1), dt.date(2023, 12, 31), ["active", "past_due", None],
                        ["yes"], ["installed", "installing", "survey_done"])
    assert a.count() == jobs.filter_referrals(spark, tables).count()
    assert jobs.detail_for(spark, tables, status_in=[]).count() == jobs.referral_detail(spark, tables).count()
    board, offered = jobs.ranking_for(spark, tables, jobs.STANDARD_VIEW)
    assert board.count() == jobs.referrer_leaderboard(spark, tables).count()
    assert sorted(r[0] for r in offered.collect()) == sorted(r[0] for r in jobs.count_values(spark, tables).collect())


def test_dashboard_refresh(spark, raw, out_dir):
    from referlens.plans import dashboard

    summary = {r["output"]: r["n_rows"] for r in dashboard.refresh(spark, raw, out_dir, ReferralFilter()).collect()}
    assert summary["landed"] == 10
    assert summary["rejected_files"] == 1
    assert summary["detail"] == 8
    assert summary["counts"] == 4
    board = spark.read.parquet(f"{out_dir}/leaderboard").orderBy("position").collect()
    assert [(r[0], r[1]) for r in board] == [("Ana", 3), ("Beto", 2), ("ana", 1), ("Ángela", 1)]
    guard = spark.read.parquet(f"{out_dir}/date_quality").first()
    assert guard["dates_valid"] is False  # one export holds malformed dates
    assert os.path.isdir(f"{out_dir}/export")
