"""Jobs on people and referrers over time, over a folder of tables.

Like the dashboard's jobs, each takes a Spark session and the folder that holds
``referral_rows`` and ``saved_filters``, and reads the landed table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from referlens.operators import activity, changes, filters, history, people, periods
from referlens.plans.referral_jobs import STANDARD_VIEW, landed_rows, saved_views, table_path
from referlens.session import derived_table, shared_dir, ship_package

#: The moment that the current referral table is compared with.
EARLIER_VERSION = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def resolve_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind every referral, however many phones, e-mails and codes they used."""
    shared_dir(spark)
    return people.resolve_people(landed_rows(spark, tables_dir))


def misspelt_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referrer names that are probably typing errors of another one."""
    ship_package(spark)
    return history.misspelt_referrers(landed_rows(spark, tables_dir))


def facet_combination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that each set of facet choices would keep in the standard date window."""
    rows = landed_rows(spark, tables_dir, prunable=True)
    return filters.facet_combination_counts(filters.filter_date_range(rows, STANDARD_VIEW.start, STANDARD_VIEW.end))


def referrer_last_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each referrer's referrals of the last 30 days, for every day with referrals."""
    return activity.referrals_in_last_days(landed_rows(spark, tables_dir), 30)


def referrer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many referrers who started in a month are active in each later one."""
    return activity.referrer_cohorts(landed_rows(spark, tables_dir))


def month_range_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different referrers in any range of months, from one stored summary per month."""
    shared_dir(spark)
    sketches = derived_table(spark, "month-referrers", table_path(tables_dir, "referral_rows"),
                             lambda: activity.referrer_sketches(landed_rows(spark, tables_dir)))
    return activity.referrers_in_month_ranges(sketches)


def view_period_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved view's referrer counts beside those of the period before, from stored counts."""
    blocks = derived_table(spark, "day-counts", table_path(tables_dir, "referral_rows"),
                           lambda: periods.day_block_counts(landed_rows(spark, tables_dir)), partition_by=["level"])
    return periods.view_period_changes(saved_views(spark, tables_dir), blocks)


def table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the current referral table gained or lost since ``EARLIER_VERSION``."""
    return changes.table_changes(landed_rows(spark, tables_dir), EARLIER_VERSION)
