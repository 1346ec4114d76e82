"""How referrals and referrers develop over exports and months."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from referlens.operators.names import close_names
from referlens.operators.ranking import COUNT, REFERRER, referrer_counts, with_positions

STATE = ("subscription_status", "install_valid", "site_state", "installed_at")


def referral_history(landed: DataFrame) -> DataFrame:
    """One row per referral and version of its state, with the time it was valid.

    A version starts with the first export that shows another state than the
    export before it. A window holds the exports of one referral only.
    """
    rows = landed.select("referral_id", "source_file", "exported_at", *STATE).distinct()
    exports = Window.partitionBy("referral_id").orderBy("exported_at", "source_file")
    same = F.lit(True)
    for c in STATE:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(exports))
    starts = rows.withColumn("_starts", (F.row_number().over(exports) == 1) | ~same).filter("_starts")
    return starts.select(
        "referral_id", F.row_number().over(exports).cast("bigint").alias("version"),
        F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(exports).alias("valid_to"), *STATE)


def who_referred_whom(landed: DataFrame) -> DataFrame:
    """One row per referred phone and referrer; ``referred_first`` marks the earliest referrers of a phone."""
    known = landed.filter(F.col("phone").isNotNull() & F.col(REFERRER).isNotNull())
    claims = known.groupBy("phone", REFERRER).agg(
        F.count_distinct("referral_id").alias("n_referrals"), F.min("created_at").alias("first_created_at"))
    first = known.groupBy("phone").agg(F.min("created_at").alias("_first"))
    return claims.join(first, "phone").select(
        "phone", REFERRER, "n_referrals", "first_created_at",
        F.coalesce(F.col("first_created_at") == F.col("_first"), F.lit(False)).alias("referred_first"))


def referrer_rank_changes(monthly: DataFrame) -> DataFrame:
    """Each month's leaderboard positions beside those of the month before.

    ``monthly`` has one row per month and referrer. All months are ranked in
    one distributed sort; a month's positions then start at its first row.
    """
    order = [F.col("month"), F.col(COUNT).desc(), F.col(REFERRER)]
    ranked = with_positions(monthly, order, "_place").select("month", REFERRER, "_place").checkpoint()
    begins = ranked.groupBy("month").agg(F.min("_place").alias("_begin"))
    placed = ranked.join(begins, "month").select(
        "month", REFERRER, (F.col("_place") - F.col("_begin") + 1).alias("position"))
    before = placed.select(
        F.add_months("month", 1).alias("month"), REFERRER, F.col("position").alias("previous_position"))
    return placed.join(before, ["month", REFERRER], "left").select(
        "month", REFERRER, "position", "previous_position",
        (F.col("previous_position") - F.col("position")).alias("position_change"))


def _spelling_keys(names: pa.Array) -> pa.Array:
    return pa.array([" ".join(unicodedata.normalize("NFC", n).lower().split()) for n in names.to_pylist()], pa.string())


def _by_spelling_key(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Referral counts per spelling with its key, and main spelling and joint count per key.

    Rows are counted per spelling first, so only distinct names go to Python;
    Spark has no function for the composed form.
    """
    keyed = referrer_counts(landed).withColumn("_key", F.arrow_udf(_spelling_keys, "string")(REFERRER))
    return keyed, keyed.groupBy("_key").agg(
        F.min(F.struct((-F.col(COUNT)).alias("n"), F.col(REFERRER).alias("name"))).alias("_main"),
        F.sum(COUNT).alias("merged_count"))


def merge_referrer_spellings(landed: DataFrame) -> DataFrame:
    """Every spelling of a referrer's name with the referrer's main spelling and joint count.

    Spellings are equal in composed form, lower case and with single spaces.
    """
    keyed, merged = _by_spelling_key(landed)
    return keyed.join(merged, "_key").select(REFERRER, F.col("_main.name").alias("main_name"), COUNT, "merged_count")


def misspelt_referrers(landed: DataFrame) -> DataFrame:
    """Pairs of referrers, spellings merged, whose names are one typing error apart."""
    _, merged = _by_spelling_key(landed)
    return close_names(merged.select(
        F.col("_key").alias("key"), F.col("_main.name").alias("name"), F.col("merged_count").alias("count")))
