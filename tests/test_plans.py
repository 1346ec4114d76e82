"""Physical plans: no Python stage in the relational jobs, pruned and pushed-down scans."""

import contextlib
import io

import pytest

from referlens.plans import referral_jobs as jobs

RELATIONAL = [
    "parse_dates", "stringify_ids", "resolve_window", "project_referrer", "filter_date_range", "filter_in",
    "filter_referrals", "filter_by_count", "facet_values", "date_bounds", "check_dates", "referrer_counts",
    "count_values", "leaderboard", "monthly_top_referrers", "view_row_counts", "decode_cells", "ingest_workbooks",
]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_python_stage(spark, tables, name):
    text = plan_text(getattr(jobs, name)(spark, tables))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text, name


def test_filters_reach_the_scan(spark, tables):
    jobs.land_referrals(spark, tables)
    text = plan_text(jobs.filter_referrals(spark, tables))
    pushed = text[text.index("PushedFilters"):].split("\n", 1)[0]
    for col in ("created_at", "subscription_status", "install_valid", "site_state"):
        assert col in pushed


def test_counts_read_only_needed_columns(spark, tables):
    jobs.land_referrals(spark, tables)
    text = plan_text(jobs.referrer_counts(spark, tables))
    schema = text[text.index("ReadSchema"):].split("\n", 1)[0]
    assert "notas" not in schema and "email_referido" not in schema and "referrer_name" in schema


def test_bounds_read_three_columns_of_exports_not_landed_yet(spark, tables, out_dir):
    spark.read.parquet(f"{tables}/referral_rows.parquet").limit(50).write.parquet(f"{out_dir}/referral_rows.parquet")
    text = plan_text(jobs.date_bounds(spark, out_dir))
    for schema in text.split("ReadSchema: ")[1:]:
        columns = {c.split(":")[0] for c in schema.split("\n", 1)[0].removeprefix("struct<").split(",")}
        assert columns <= {"source_file", "created_referido", "instalaciones_tiempo_kustomer"}
