"""Properties of the dashboard operators on generated exports."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from referlens.operators import filters, ranking
from referlens.schema import EXPORT_SCHEMA, ReferralFilter
from referlens.sources.exports import land

# Made-up cell texts, odd ones included: blanks, tokens, case and space variants.
DATES = st.sampled_from(["2023-01-01", "2023-1-2 10:00", " 2023-01-03 ", "2023-01-04T23:59:59Z", "", "N/A", None,
                         "2023-01-05 00:00:00", "2022-12-31 23:00"])
STATUS = st.sampled_from(["active", "Active", "active ", "past_due", None, "", "NULL", "canceled"])
NAMES = st.sampled_from(["Ana", "ana", "Ana ", "Ángela", "Ángela", None, "Beto", "n/a"])
ROW = st.tuples(DATES, STATUS, st.sampled_from(["yes", "no", None]), NAMES)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _landed(spark, rows, parts=1):
    exported = dt.datetime(2023, 2, 1)
    data = [(i, f"f{i % 3}.xlsx", exported, d, None, None, None, s, v, "done", n, None, None, None)
            for i, (d, s, v, n) in enumerate(rows)]
    return land(spark.createDataFrame(data, EXPORT_SCHEMA).repartition(parts))


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=30))
def test_counts_sum_to_named_rows(spark, rows):
    landed = _landed(spark, rows)
    detail = filters.filter_referrals(landed, ReferralFilter(start=dt.date(2023, 1, 1), end=dt.date(2023, 1, 31)))
    total = sum(r[1] for r in ranking.referrer_counts(detail).collect())
    assert total == detail.filter(F.col("referrer_name").isNotNull()).count()


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=30))
def test_every_value_selected_equals_none(spark, rows):
    landed = _landed(spark, rows)
    offered = {}
    for r in filters.facet_values(landed).collect():
        offered.setdefault(r["facet"], []).append(r["value"])
    every = ReferralFilter(
        start=dt.date(2022, 1, 1), end=dt.date(2024, 1, 1),
        status_in=tuple(offered["subscription_status"]), valid_in=tuple(offered["install_valid"]),
        site_in=tuple(offered["site_state"]))
    none = ReferralFilter(start=dt.date(2022, 1, 1), end=dt.date(2024, 1, 1))
    ids = lambda spec: sorted(r[0] for r in filters.filter_referrals(landed, spec).select("referral_id").collect())
    assert ids(every) == ids(none)


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=30), parts=st.integers(1, 5),
       zone=st.sampled_from(["UTC", "Asia/Kolkata", "Pacific/Auckland"]))
def test_partitioning_and_zone_do_not_matter(spark, rows, parts, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        base = ranking.leaderboard(ranking.referrer_counts(_landed(spark, rows, 1))).collect()
        spark.conf.set("spark.sql.session.timeZone", zone)
        other = ranking.leaderboard(ranking.referrer_counts(_landed(spark, rows, parts))).collect()
        assert other == base
        dates = sorted(str(r[0]) for r in _landed(spark, rows, parts).select("created_at").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert dates == sorted(str(r[0]) for r in _landed(spark, rows, 1).select("created_at").collect())
