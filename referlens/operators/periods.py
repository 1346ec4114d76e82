"""Referral counts for any range of days, from counts that were summed beforehand.

Counts per day are summed up into blocks of 1, 2, 4, ... days, each starting at a
multiple of its size. Every range of days consists of two blocks of each size at
most, so a period of years is answered from a few stored rows per referrer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from referlens.operators.ranking import COUNT, REFERRER
from referlens.operators.views import FACET_LISTS, facet_matches

#: Exponents of the block sizes; larger ranges take several of the largest blocks.
LEVELS = range(11)
#: Stands for the rows created at midnight sharp, which is all that a view counts on its last day.
MIDNIGHT = -1
KEYS = [REFERRER, *FACET_LISTS]


def day_block_counts(landed: DataFrame) -> DataFrame:
    """``(level, block, referrer_name, facets, n_rows)`` of all dated rows; ``block`` counts blocks from 1970."""
    day = F.unix_date(F.col("created_at").cast("date"))
    midnight = F.col("created_at") == F.date_trunc("day", F.col("created_at")).cast("timestamp_ntz")
    daily = landed.where("created_at is not null").groupBy(day.alias("day"), midnight.alias("sharp"), *KEYS).agg(
        F.count("*").alias("n_rows"))
    levels = F.concat(F.array(*map(F.lit, LEVELS)), F.when(F.col("sharp"), F.array(F.lit(MIDNIGHT))).otherwise(F.array()))
    # Dealt by referrer and facets once; the sums of all levels then need no further shuffle.
    return daily.repartition(*KEYS).select("day", F.explode(levels).alias("level"), *KEYS, "n_rows").groupBy(
        "level", F.expr("floor(day / shiftleft(1, greatest(level, 0)))").cast("int").alias("block"), *KEYS).agg(
        F.sum("n_rows").alias("n_rows"))


def day_bounds(blocks: DataFrame) -> tuple[int | None, int | None]:
    """First and last day (from 1970) that the stored counts cover."""
    return tuple(blocks.where("level = 0").agg(F.min("block"), F.max("block")).first())


def blocks_of_range(first: Column, end: Column) -> Column:
    """Blocks that make up the days from ``first`` to before ``end``, as an array of (level, block)."""
    blocks = []
    for level in LEVELS:
        at = F.lit(level)
        low, high = F.ceil(first / (1 << level)).cast("int"), F.floor(end / (1 << level)).cast("int")
        if level == LEVELS[-1]:
            taken = F.when(low < high, F.sequence(low, high - 1))
        else:
            left = F.when((low < high) & (low % 2 != 0), F.array(low)).otherwise(F.array())
            begun = low + F.abs(low % 2)
            right = F.when((begun < high) & (high % 2 != 0), F.array(high - 1)).otherwise(F.array())
            taken = F.concat(left, right)
        taken = F.coalesce(taken, F.array().cast("array<int>"))
        blocks.append(F.arrays_zip(F.transform(taken, lambda _: at).alias("level"), taken.alias("block")))
    return F.concat(*blocks)


def view_period_changes(views: DataFrame, blocks: DataFrame) -> DataFrame:
    """Referrer counts of each view's window, beside those of the equally long period before it.

    ``blocks`` are stored counts (``day_block_counts``). A period's last day
    counts with the rows of midnight only. A view without a date takes the first
    or last day that has counts; one that starts after it ends gives no rows.
    """
    earliest, latest = (F.lit(day).cast("int") for day in day_bounds(blocks))
    start, end = F.coalesce(F.unix_date("start_date"), earliest), F.coalesce(F.unix_date("end_date"), latest)
    dated = views.withColumns({"_start": start, "_end": end}).where("_start <= _end")
    length = F.col("_end") - F.col("_start") + 1
    periods = dated.select(
        "view_id", *FACET_LISTS.values(), F.explode(F.array(*(F.struct(
            F.lit(name).alias("period"), (F.col("_start") - back).alias("first"), (F.col("_end") - back).alias("last"))
            for name, back in ((COUNT, F.lit(0)), ("previous_count", length))))).alias("p"))
    last_day = F.array(F.struct(F.lit(MIDNIGHT).alias("level"), F.col("p.last").alias("block")))
    asked = periods.select(
        F.struct("view_id", "p.period").alias("view_id"), *FACET_LISTS.values(),
        F.inline(F.concat(blocks_of_range(F.col("p.first"), F.col("p.last")), last_day)))
    found = facet_matches(asked, blocks.where(F.col(REFERRER).isNotNull()), ["level", "block"], [REFERRER, "n_rows"])
    total = {name: F.coalesce(F.sum(F.when(F.col("view_id.period") == name, F.col("n_rows"))), F.lit(0)).cast("bigint")
             for name in (COUNT, "previous_count")}
    return found.groupBy("view_id.view_id", REFERRER).agg(*(column.alias(name) for name, column in total.items()))
