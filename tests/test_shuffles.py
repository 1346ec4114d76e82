"""Full rows are not shuffled where a short list or one common shuffle will do."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from referlens.operators import latest, periods
from referlens.operators.people import resolve_people
from referlens.plans import referral_jobs as jobs
from referlens.schema import EXPORT_SCHEMA, LANDED_SCHEMA
from referlens.sources import exports, incremental
from referlens.streaming import landing, lateness


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture()
def large_exports(spark, out_dir):
    """Made-up exports that are too large to be broadcast, one of them with a malformed date."""
    given = {"referral_id": F.col("id"), "source_file": F.concat(F.lit("f"), F.col("id") % 5),
             "created_referido": F.when(F.col("id") == 7, "2023/01/01").otherwise("2023-01-01"), "notas": F.sha2(F.col("id").cast("string"), 256)}
    columns = [given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EXPORT_SCHEMA]
    spark.range(20_000).select(*columns).write.parquet(f"{out_dir}/referral_rows.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    yield out_dir
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rejected_files_are_left_out_without_a_shuffle(spark, large_exports, monkeypatch):
    plans = []

    def land(*args):
        plans.append(plan_of(landed := exports.land(*args)))
        return landed

    monkeypatch.setattr(landing, "land", land)
    monkeypatch.setattr(incremental, "land", land)
    source = f"{large_exports}/referral_rows.parquet"
    landing.start_export_landing(spark, source, f"{large_exports}/landed", f"{large_exports}/rejected", f"{large_exports}/checkpoint")
    incremental.land_new_exports(spark, exports.read_exports(spark, source), f"{large_exports}/table")
    rows = jobs.landed_rows(spark, large_exports)
    for plan in (*plans, plan_of(rows)):
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    for landed in (rows, landing.read_landed(spark, f"{large_exports}/landed"), incremental.read_landed_table(spark, f"{large_exports}/table")):
        assert landed.count() == 16_000
    assert len(plans) == 2


def test_rows_find_their_watermark_without_a_shuffle(spark, large_exports, monkeypatch):
    plans = {}

    def write(df, folder, *args, **options):
        plans[folder.rpartition("/")[2]] = plan_of(df)
        landing.write_batch_once(df, folder, *args, **options)

    landing.start_export_landing(
        spark, f"{large_exports}/referral_rows.parquet", f"{large_exports}/landed", f"{large_exports}/rejected", f"{large_exports}/checkpoint")
    monkeypatch.setattr(lateness, "write_batch_once", write)
    lateness.start_daily_counts(spark, f"{large_exports}/landed", f"{large_exports}/daily", f"{large_exports}/closed", f"{large_exports}/daily-checkpoint")
    assert "BroadcastHashJoin" in plans["days"] and "SortMergeJoin" not in plans["days"]
    assert [tuple(r) for r in lateness.current_daily_counts(spark, f"{large_exports}/daily").collect()] == [(dt.date(2023, 1, 1), 16_000)]


def test_latest_rows_shuffle_full_rows_once(spark):
    plan = plan_of(latest.latest_rows(spark.createDataFrame([], LANDED_SCHEMA)))
    assert plan.count("Exchange hashpartitioning") == 3  # two of them for the narrow list of newest exports


def test_day_counts_of_all_levels_share_a_shuffle(spark):
    plan = plan_of(periods.day_block_counts(spark.createDataFrame([], LANDED_SCHEMA)))
    assert "Exchange hashpartitioning(level" not in plan and plan.count("Exchange hashpartitioning") == 2


def test_people_find_their_values_with_one_shuffle_of_texts(spark, monkeypatch):
    schema = "referral_id bigint, phone string, email_referido string, referral_code string"
    # Made-up referrals: 1 and 2 share a phone, 2 and 3 an e-mail but for case and white space.
    rows = spark.createDataFrame([(1, "300", None, "A"), (2, "300", "x@mail.test", None), (3, None, " X@mail.test", "B"), (4, None, None, None)], schema)
    plans = []
    kind = type(rows)
    store = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, *args: plans.append(plan_of(df)) or store(df, *args))
    people = resolve_people(rows)
    plans.append(plan_of(people))
    assert sorted(tuple(r) for r in people.collect()) == [(1, 1, 3, 1, 1, 2), (2, 1, 3, 1, 1, 2), (3, 1, 3, 1, 1, 2), (4, 4, 1, 0, 0, 0)]
    keys = [re.sub(r"#\d+", "", k) for plan in plans for k in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan) if "value" in k]
    assert set(keys) == {"kind, value"}  # equal shuffles, which run once
