"""Counting and ranking referrers.

Counts group on the exact name (case, spaces and Unicode form matter) and
drop null names. Every count is a partial (map-side) aggregate followed by a
final one, so a referrer holding a large share of all rows is pre-summed in
each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from referlens.session import shared_dir

REFERRER = "referrer_name"
COUNT = "referral_count"


def project_referrer(df: DataFrame, key: str = REFERRER) -> DataFrame:
    """Only the ranking key, nulls and repeats kept."""
    return df.select(key)


def referrer_counts(df: DataFrame, key: str = REFERRER) -> DataFrame:
    """``(key, referral_count)`` for every non-null key."""
    return (
        df.select(key)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(COUNT))
    )


def filter_by_count(counts: DataFrame, counts_in: Sequence[int] | None) -> DataFrame:
    """Referrers whose count is exactly one of ``counts_in``; empty keeps all."""
    if not counts_in:
        return counts
    return counts.filter(F.col(COUNT).isin(list(dict.fromkeys(int(c) for c in counts_in))))


def count_values(counts: DataFrame) -> DataFrame:
    """Distinct referral counts a user can pick."""
    return counts.select(COUNT).distinct()


def count_distribution(counts: DataFrame) -> DataFrame:
    """Referrers per referral count."""
    return counts.groupBy(COUNT).agg(F.count(F.lit(1)).alias("n_referrers"))


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Globally sorted rows with their 1-based place in ``order``.

    A window without partitions would pull every row into one task, so the
    rows are range-partitioned and sorted once, checkpointed to the shared
    folder (fixing both the partitions and the order inside them), numbered
    inside each partition, and shifted by the row counts of the partitions
    before them. The offset table has one row per partition. The sorted rows
    are persisted while the checkpoint is written so they are computed once.
    """
    shared_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).persist(StorageLevel.MEMORY_AND_DISK)
    ordered = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    part = F.spark_partition_id()
    local = ordered.withColumns({
        "_part": part,
        "_local": F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33),
    })
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .select(*df.columns, name)
    )


def leaderboard(counts: DataFrame, key: str = REFERRER) -> DataFrame:
    """Every referrer by count descending, then name ascending by code point.

    ``position`` runs from 1 without gaps; rows come back in that order.
    """
    return with_positions(counts, [F.col(COUNT).desc(), F.col(key).asc()])


def daily_counts(df: DataFrame, col: str = "created_at") -> DataFrame:
    """Rows per creation day, undated rows left out."""
    return (
        df.select(F.col(col).cast("date").alias("created_date"))
        .filter(F.col("created_date").isNotNull())
        .groupBy("created_date")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def monthly_referrer_counts(df: DataFrame, key: str = REFERRER, col: str = "created_at") -> DataFrame:
    """Counts per calendar month of creation and referrer."""
    return (
        df.select(F.trunc(F.col(col).cast("date"), "month").alias("month"), key)
        .filter(F.col("month").isNotNull() & F.col(key).isNotNull())
        .groupBy("month", key)
        .agg(F.count(F.lit(1)).alias(COUNT))
    )


def monthly_top_referrers(monthly: DataFrame, key: str = REFERRER) -> DataFrame:
    """The referrers holding the highest count of each month, ties kept.

    The monthly maxima are one row per month; joining them back avoids a
    window that would send a whole month to one task.
    """
    best = monthly.groupBy("month").agg(F.max(COUNT).alias("_best"))
    return (
        monthly.join(best, "month")
        .filter(F.col(COUNT) == F.col("_best"))
        .select("month", key, COUNT)
    )


def approx_distinct_referrers(df: DataFrame, key: str = REFERRER, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys (0.5% standard error)."""
    return df.agg(F.approx_count_distinct(key, rsd).cast("double").alias("n_referrers_estimate"))


def heavy_referrers(df: DataFrame, share: float = 0.01, key: str = REFERRER) -> DataFrame:
    """Referrers holding at least ``share`` of the rows with a named referrer.

    Counts are exact partial aggregates, so each estimate carries no error;
    the total enters the filter as a scalar subquery.
    """
    counts = referrer_counts(df, key)
    total = counts.agg(F.sum(COUNT)).scalar()
    return (
        counts.filter(F.col(COUNT) >= total * F.lit(share))
        .select(key, F.col(COUNT).cast("double").alias("referral_count_estimate"))
    )


def count_quantiles(counts: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99),
                    accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of the per-referrer count (rank error 1/accuracy)."""
    est = counts.agg(F.percentile_approx(COUNT, list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return est.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def installation_lag_by_month(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per calendar month of creation: referrals, installed ones, install rate and
    the approximate median and 90th percentile of days from creation to installation.

    Installations logged before their creation (data-entry errors) count as
    installed but stay out of the lag percentiles. One partial/final
    aggregate; the percentiles use a mergeable sketch (rank error 1/accuracy).
    """
    lag = F.timestamp_diff("SECOND", F.col("created_at"), F.col("installed_at")) / F.lit(86_400.0)
    rows = df.select(
        F.trunc(F.col("created_at").cast("date"), "month").alias("month"),
        F.col("installed_at").isNotNull().alias("_installed"),
        F.when(lag >= 0, lag).alias("_lag"),
    ).filter(F.col("month").isNotNull())
    out = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_referrals"),
        F.count_if("_installed").alias("n_installed"),
        F.percentile_approx("_lag", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        "month", "n_referrals", "n_installed",
        (F.col("n_installed") / F.col("n_referrals")).alias("install_rate"),
        F.col("_q")[0].alias("median_days_to_install"),
        F.col("_q")[1].alias("p90_days_to_install"),
    )
