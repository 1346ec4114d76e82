"""Jobs on people and referrers equal their reference SQL run in DuckDB over the same tables."""

import os

import duckdb
import pytest

from referlens.plans import referral_jobs, referrer_jobs
from referlens.plans import referrer_sql as sql

from tests.helpers import bag

CASES = {
    "resolve_people": sql.PEOPLE_SQL,
    "facet_combination_counts": sql.FACET_COMBINATIONS_SQL,
    "referrer_last_30_days": sql.LAST_30_DAYS_SQL,
    "referrer_cohorts": sql.COHORTS_SQL,
    "table_changes": sql.TABLE_CHANGES_SQL,
    "view_period_changes": sql.VIEW_PERIOD_CHANGES_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    referral_jobs.land_referrals(spark, path)  # once for all jobs
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("referral_rows", "saved_filters"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, folder, duck, name):
    df = getattr(referrer_jobs, name)(spark, folder)
    want = duck.sql(CASES[name])
    assert df.columns == want.columns
    assert bag(df.collect()) == bag(want.fetchall())


def test_month_ranges_are_within_two_percent(spark, folder, duck):
    exact = {r[:2]: r[2] for r in duck.sql(sql.MONTH_RANGES_SQL).fetchall()}
    got = {(r.first_month, r.last_month): r.n_referrers_estimate for r in referrer_jobs.month_range_referrers(spark, folder).collect()}
    assert got.keys() == exact.keys() and len(got) > 100
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def one_edit(name):
    """All that one typing error can make of a name, with ``?`` for any new character."""
    cuts = [(name[:i], name[i:]) for i in range(len(name) + 1)]
    yield from (a + b[1:] for a, b in cuts if b)
    yield from (a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1)


def test_misspelt_names_equal_brute_force(spark, folder, duck):
    names = duck.sql(sql.MAIN_NAMES_SQL).fetchall()
    by_key = {key: (-count, name) for name, count, key in names}
    shorter = {}
    for key in by_key:
        for i in range(len(key)):
            shorter.setdefault((i, key[:i] + key[i + 1:]), set()).add(key)  # replaced at i
    pairs = {tuple(sorted((k, other))) for k in by_key for other in one_edit(k) if other in by_key and other != k}
    pairs |= {tuple(sorted((a, b))) for group in shorter.values() for a in group for b in group if a != b}
    want = []
    for pair in pairs:
        (n, likely), (m, misspelt) = sorted(by_key[k] for k in pair)
        want.append((misspelt, likely, -m, -n))
    assert want
    assert bag(referrer_jobs.misspelt_referrers(spark, folder).collect()) == bag(want)
