"""The referrer ranking on the current state of every referral, kept up to date.

Each batch appends to a log, for every referral in it, the latest export and the
referrer that the referral counts for. The ranking is written anew from the latest
entry of every referral, so a newer export replaces the old count and an older one
that arrives late changes nothing. The log has one narrow row per referral and
batch at most; it is only aggregated, never handled referral by referral.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from referlens.operators import filters, ranking
from referlens.schema import ReferralFilter
from referlens.session import shared_dir
from referlens.streaming.aggregates import COUNTS_SCHEMA, require_bounds
from referlens.streaming.landing import landed_stream, read_batches, read_newest_batch, run_to_end, write_batch_once

RANKING_SCHEMA = T.StructType([*COUNTS_SCHEMA.fields, T.StructField("position", T.LongType())])
STATE_SCHEMA = T.StructType([
    T.StructField("referral_id", T.LongType()), T.StructField("exported_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()), T.StructField("counts_for", T.StringType())])


def _latest_states(states: DataFrame) -> DataFrame:
    """The row of each referral's latest export (``STATE_SCHEMA``)."""
    latest = F.max(F.struct("exported_at", "source_file", "counts_for")).alias("latest")
    return states.groupBy("referral_id").agg(latest).select("referral_id", "latest.*")


def start_live_leaderboard(
    spark: SparkSession, landed_dir: str, states_dir: str, ranking_dir: str, checkpoint_dir: str, view: ReferralFilter,
    available_now: bool = True, wait: bool = True,
) -> StreamingQuery:
    """Ranks referrers by the referrals whose current state passes ``view``, as landed exports arrive.

    Results don't depend on the order of arrival, on batches or on restarts: a
    batch that runs again finds its folders written.
    """
    require_bounds(view)
    shared_dir(spark)
    states = landed_stream(spark, landed_dir).select(
        "referral_id", "exported_at", "source_file",
        F.when(filters.passes(view), F.col(ranking.REFERRER)).alias("counts_for"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(_latest_states(batch), states_dir, batch_id)
        current = _latest_states(read_batches(batch.sparkSession, states_dir, STATE_SCHEMA))
        counts = ranking.referrer_counts(current.withColumnRenamed("counts_for", ranking.REFERRER))
        write_batch_once(ranking.leaderboard(counts), ranking_dir, batch_id)

    writer = states.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return run_to_end(writer.start(), wait and available_now)


def current_leaderboard(spark: SparkSession, ranking_dir: str) -> DataFrame:
    return read_newest_batch(spark, ranking_dir, RANKING_SCHEMA)
