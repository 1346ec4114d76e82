"""Saved views against a per-view brute force; latest state; estimates."""

import random

import pytest
from pyspark.sql import functions as F

from referlens.operators import filters, latest, ranking, views
from referlens.plans import referral_jobs as jobs
from referlens.schema import ReferralFilter


@pytest.fixture(scope="module")
def landed(spark, tables):
    return jobs.landed_rows(spark, tables).cache()


@pytest.fixture(scope="module")
def saved(spark, tables):
    return jobs.saved_views(spark, tables).cache()


def test_views_match_one_filter_per_view(landed, saved):
    matches = views.view_matches(saved, landed, ["referral_id", "source_file"])
    got = {r["view_id"]: r["n"] for r in matches.groupBy("view_id").agg(F.count("*").alias("n")).collect()}
    for v in saved.collect():
        spec = ReferralFilter(
            start=v["start_date"], end=v["end_date"],
            status_in=v["status_in"], valid_in=v["valid_in"], site_in=v["site_in"])
        want = filters.filter_referrals(landed, spec).count()
        assert got.get(v["view_id"], 0) == want, v["view_id"]


def test_latest_rows_merge_in_any_order(landed):
    files = [r[0] for r in landed.select("source_file").distinct().collect()]
    random.Random(7).shuffle(files)
    chunks = [files[i::4] for i in range(4)]
    current = landed.filter(F.col("source_file").isin(chunks[0]))
    current = latest.latest_rows(current)
    for chunk in chunks[1:]:
        current = latest.merge_latest(current, landed.filter(F.col("source_file").isin(chunk)))
    want = latest.latest_rows(landed)
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0
    assert want.groupBy("referral_id").count().filter("count > 1").count() == 0


def test_estimates_within_bounds(spark, tables):
    rows = jobs.filtered_rows(spark, tables)
    counts = ranking.referrer_counts(rows).collect()
    exact = len(counts)
    est = jobs.approx_distinct_referrers(spark, tables).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    total = sum(r[1] for r in counts)
    heavy = {r[0]: r[1] for r in jobs.approx_heavy_referrers(spark, tables).collect()}
    for name, n in ((r[0], r[1]) for r in counts):
        if n >= 0.01 * total:
            assert abs(heavy[name] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert name not in heavy
    values = sorted(r[1] for r in counts)
    for r in jobs.approx_count_quantiles(spark, tables).collect():
        lo = sum(1 for v in values if v < r["value"])
        hi = sum(1 for v in values if v <= r["value"])
        target = r["q"] * len(values)
        assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_monthly_top_keeps_ties(spark):
    rows = [("2023-01-05", "A"), ("2023-01-06", "B"), ("2023-02-01", "A"), ("2023-02-02", "A"), ("2023-02-03", "C")]
    df = spark.createDataFrame(rows, "d string, referrer_name string").select(
        F.col("d").cast("timestamp_ntz").alias("created_at"), "referrer_name")
    top = ranking.monthly_top_referrers(ranking.monthly_referrer_counts(df))
    got = sorted((str(r[0]), r[1], r[2]) for r in top.collect())
    assert got == [("2023-01-01", "A", 1), ("2023-01-01", "B", 1), ("2023-02-01", "A", 2)]


def test_count_distribution_law(spark, tables):
    dist = jobs.count_distribution(spark, tables).collect()
    named = jobs.filtered_rows(spark, tables).filter(F.col("referrer_name").isNotNull()).count()
    assert sum(r[0] * r[1] for r in dist) == named


def test_current_table_versions(spark, landed, out_dir):
    files = sorted(r[0] for r in landed.select("source_file").distinct().collect())
    random.Random(3).shuffle(files)
    for chunk in (files[:10], files[10:25], files[25:], files[25:]):
        latest.upsert_into_current(landed.filter(F.col("source_file").isin(chunk)), out_dir)
    current = latest.read_current(spark, out_dir)
    want = latest.latest_rows(landed)
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0


def test_installation_lag_against_brute_force(spark, landed):
    got = {r["month"]: r for r in ranking.installation_lag_by_month(landed).collect()}
    rows = landed.select("created_at", "installed_at").collect()
    by_month = {}
    for c, i in rows:
        if c is None:
            continue
        m = c.date().replace(day=1)
        by_month.setdefault(m, []).append(None if i is None else (i - c).total_seconds() / 86400)
    assert set(got) == set(by_month)
    for m, lags in by_month.items():
        r = got[m]
        assert r["n_referrals"] == len(lags)
        assert r["n_installed"] == sum(x is not None for x in lags)
        ok = sorted(x for x in lags if x is not None and x >= 0)
        if not ok:
            assert r["median_days_to_install"] is None
            continue
        for q, col in ((0.5, "median_days_to_install"), (0.9, "p90_days_to_install")):
            rank_lo = sum(1 for x in ok if x < r[col])
            rank_hi = sum(1 for x in ok if x <= r[col])
            assert rank_lo - 1 <= q * len(ok) <= rank_hi + 1
