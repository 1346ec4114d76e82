"""How active referrers are over time.

All functions take landed rows and leave out those without a creation time or a
referrer. Rows are first counted per referrer and day or month, so a referrer
with a large share of all rows takes no more room afterwards than the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from referlens.operators.ranking import REFERRER, monthly_referrer_counts


def referrals_in_last_days(landed: DataFrame, days: int = 30) -> DataFrame:
    """Per referrer and day with referrals: those of the day, and of the ``days`` days that end with it."""
    daily = landed.where(F.col(REFERRER).isNotNull() & F.col("created_at").isNotNull()).groupBy(
        REFERRER, F.col("created_at").cast("date").alias("created_date")).agg(F.count("*").alias("n_day"))
    recent = Window.partitionBy(REFERRER).orderBy(F.unix_date("created_date")).rangeBetween(1 - days, 0)
    return daily.withColumn(f"n_last_{days}_days", F.sum("n_day").over(recent))


def referrer_cohorts(landed: DataFrame) -> DataFrame:
    """Of the referrers whose first referral came in ``cohort_month``: how many have one in ``active_month``."""
    active = monthly_referrer_counts(landed).select(F.col("month").alias("active_month"), REFERRER)
    first = active.groupBy(REFERRER).agg(F.min("active_month").alias("cohort_month"))
    return active.join(first, REFERRER).groupBy("cohort_month", "active_month").agg(F.count("*").alias("n_referrers"))


#: Size of a stored summary, as a power of two; its estimates are off by 0.3 % typically.
SKETCH_POWER = 17


def referrer_sketches(landed: DataFrame) -> DataFrame:
    """One mergeable summary of the different referrers per month (``month``, ``sketch``)."""
    return monthly_referrer_counts(landed).groupBy("month").agg(
        F.hll_sketch_agg(REFERRER, F.lit(SKETCH_POWER)).alias("sketch"))


def referrers_in_month_ranges(sketches: DataFrame) -> DataFrame:
    """Estimated number of different referrers from the first day of any month to the end of a later one.

    ``sketches`` holds one summary per month. They are merged into blocks of 1,
    2, 4, ... months from every month on. Any range is covered by two blocks of
    one size, which may overlap, since a referrer counts once however often it
    is merged in.
    """
    number = (12 * F.year("month") + F.month("month")).cast("int")
    months = sketches.select("month", number.alias("start"), "sketch").checkpoint()
    first, last = months.agg(F.min("start"), F.max("start")).first()
    level = months.select("start", "sketch")
    blocks = level.withColumn("size", F.lit(1))
    size = 1
    while first is not None and 2 * size <= last - first + 1:
        level = level.select(F.explode(F.array("start", F.col("start") - size)).alias("start"), "sketch").groupBy(
            "start").agg(F.hll_union_agg("sketch").alias("sketch")).checkpoint()
        size *= 2
        blocks = blocks.union(level.withColumn("size", F.lit(size)))
    known = months.select("month", "start")
    a, b = known.alias("a"), known.alias("b")
    power_of_two = F.expr("shiftleft(1, length(bin(b.start - a.start + 1)) - 1)")
    ranges = a.join(b, F.col("a.start") <= F.col("b.start")).select(
        F.col("a.month").alias("first_month"), F.col("b.month").alias("last_month"), F.col("a.start").alias("from"),
        F.col("b.start").alias("to"), power_of_two.alias("size"))
    parts = ranges.select("first_month", "last_month", "size", F.explode(F.array_distinct(F.array(
        "from", F.col("to") - F.col("size") + 1))).alias("start"))
    merged = parts.join(blocks, ["start", "size"]).groupBy("first_month", "last_month").agg(F.hll_union_agg("sketch").alias("s"))
    return merged.select("first_month", "last_month", F.hll_sketch_estimate("s").cast("double").alias("n_referrers_estimate"))
