"""Streaming landing and aggregates on hand-made export files."""

import datetime as dt
import os

import pytest

from referlens.operators import filters, ranking
from referlens.schema import EXPORT_SCHEMA, ReferralFilter
from referlens.sources.exports import land
from referlens.streaming import aggregates, landing, lateness

from tests.helpers import bag

VIEW = ReferralFilter(start=dt.date(2023, 1, 1), end=dt.date(2023, 1, 31), status_in=("active", None))


def _export(i, created, referrer="Ana", status="active"):
    """Made-up rows of export file ``i``: one row per creation text."""
    exported = dt.datetime(2023, 2, 1) + dt.timedelta(days=i)
    return [(i * 100 + j, f"e{i}.xlsx", exported, c, None, 3e9 + j, "R", status, "yes", "done", referrer,
             None, None, None) for j, c in enumerate(created)]


EXPORTS = [
    _export(0, ["2023-01-01 05:00:00", "2023-01-02 05:00:00"]),
    _export(1, ["2023-01-10 05:00:00"], referrer="Beto"),
    _export(2, ["2023-01-06 23:00:00", "2023-01-07 01:00:00", "2023-01-01 01:00:00"]),
    _export(3, ["2023/01/08", "2023-01-08"]),  # rejected: malformed date
    _export(4, ["2023-01-20", None, "n/a"], referrer=None, status="paused"),
    _export(5, ["2023-01-19", "2023-01-19 08:00"], referrer="ana"),
]


def _stage(spark, folder, exports, first):
    os.makedirs(folder, exist_ok=True)
    for k, rows in enumerate(exports, start=first):
        path = f"{folder}/tmp-{k}"
        spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.parquet(path)
        part = [p for p in os.listdir(path) if p.endswith(".parquet")][0]
        target = f"{folder}/export-{k:03d}.parquet"
        os.rename(f"{path}/{part}", target)
        os.utime(target, (1_000_000 + k, 1_000_000 + k))


@pytest.fixture()
def arrivals(spark, out_dir):
    """Runs every stream over two waves of arrivals with a restart between them."""
    incoming = f"{out_dir}/incoming"
    for first, wave in ((0, EXPORTS[:3]), (3, EXPORTS[3:])):
        staged = f"{out_dir}/wave-{first}"
        _stage(spark, staged, wave, first)
        os.makedirs(incoming, exist_ok=True)
        for name in sorted(os.listdir(staged)):
            if name.endswith(".parquet"):
                st = os.stat(f"{staged}/{name}")
                os.rename(f"{staged}/{name}", f"{incoming}/{name}")
                os.utime(f"{incoming}/{name}", (st.st_mtime, st.st_mtime))
        landing.start_export_landing(
            spark, incoming, f"{out_dir}/landed", f"{out_dir}/rejected", f"{out_dir}/ck/land",
            files_per_batch=1, one_file_per_batch=True)
        aggregates.start_referrer_counts(spark, f"{out_dir}/landed", f"{out_dir}/counts", f"{out_dir}/ck/c", VIEW)
        aggregates.start_facet_values(spark, f"{out_dir}/landed", f"{out_dir}/facets", f"{out_dir}/ck/f")
        aggregates.start_date_bounds(spark, f"{out_dir}/landed", f"{out_dir}/bounds", f"{out_dir}/ck/b")
        lateness.start_daily_counts(
            spark, f"{out_dir}/landed", f"{out_dir}/daily", f"{out_dir}/closed", f"{out_dir}/ck/d",
            lateness_days=3, files_per_batch=2)
    return out_dir


def _batch_landed(spark):
    rows = [r for e in EXPORTS for r in e]
    return land(spark.createDataFrame(rows, EXPORT_SCHEMA))


def test_stream_equals_batch(spark, arrivals):
    landed = landing.read_landed(spark, f"{arrivals}/landed")
    want = _batch_landed(spark)
    assert bag(landed.collect()) == bag(want.collect())
    got_counts = aggregates.current_referrer_counts(spark, f"{arrivals}/counts")
    want_counts = ranking.referrer_counts(filters.filter_referrals(want, VIEW))
    assert bag(got_counts.collect()) == bag(want_counts.collect())
    got_facets = aggregates.read_facet_values(spark, f"{arrivals}/facets")
    assert bag(got_facets.collect()) == bag(filters.facet_values(want).collect())
    got_bounds = aggregates.current_date_bounds(spark, f"{arrivals}/bounds")
    assert bag(got_bounds.collect()) == bag(filters.date_bounds(want).collect())
    rejected = spark.read.parquet(f"{arrivals}/rejected").select("source_file").collect()
    assert [r[0] for r in rejected] == ["e3.xlsx"]


def test_late_rows_are_dropped(spark, arrivals):
    got = {r[0]: r[1] for r in lateness.current_daily_counts(spark, f"{arrivals}/daily").collect()}
    # e2 arrives after e1 (latest 01-10 05:00, watermark 01-07 05:00): its rows of
    # 01-06 and 01-01 are late; e5 after e4 (latest 01-20, watermark 01-17).
    assert got == {
        dt.date(2023, 1, 1): 1, dt.date(2023, 1, 2): 1, dt.date(2023, 1, 10): 1,
        dt.date(2023, 1, 7): 1, dt.date(2023, 1, 20): 1, dt.date(2023, 1, 19): 2,
    }
    closed = {r[0] for r in spark.read.parquet(f"{arrivals}/closed").collect()}
    assert closed == {dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2023, 1, 7), dt.date(2023, 1, 10)}
