"""Alerts for saved views: each referral is reported once per view, when it first matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from referlens.operators.views import FACET_LISTS, facet_matches
from referlens.streaming.landing import BATCH_COLUMN, landed_stream, read_batches, run_to_end, write_batch_once

ALERT_SCHEMA = T.StructType([
    T.StructField("view_id", T.LongType()), T.StructField("referral_id", T.LongType()),
    T.StructField("source_file", T.StringType()), T.StructField("exported_at", T.TimestampType())])


def first_matches(views: DataFrame, landed: DataFrame) -> DataFrame:
    """Per view and referral, the earliest export in which the referral matches (``ALERT_SCHEMA``).

    A missing date leaves that side of a view's window open.
    """
    watched = F.struct("view_id", F.col("start_date").cast("timestamp_ntz").alias("first"),
                       F.col("end_date").cast("timestamp_ntz").alias("last"))
    asked = views.select(watched.alias("view_id"), *FACET_LISTS.values())
    rows = landed.where("created_at is not null")
    matched = facet_matches(asked, rows, [], ["created_at", "referral_id", "exported_at", "source_file"])
    inside = "(view_id.first is null or created_at >= view_id.first) and (view_id.last is null or created_at <= view_id.last)"
    first = matched.where(inside).groupBy("view_id.view_id", "referral_id").agg(
        F.min(F.struct("exported_at", "source_file")).alias("first"))
    return first.select("view_id", "referral_id", "first.source_file", "first.exported_at")


def start_view_alerts(
    spark: SparkSession, landed_dir: str, views: DataFrame, alerts_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, available_now: bool = True, wait: bool = True,
) -> StreamingQuery:
    """Appends an alert for every referral that newly matches one of ``views``, as landed exports arrive in order.

    The alerts written so far are the memory: a referral that stops matching
    and matches again gives no second one. A batch that runs again after a stop
    finds its alerts written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        known = read_batches(batch.sparkSession, alerts_dir, ALERT_SCHEMA).select("view_id", "referral_id")
        new = first_matches(views, batch.drop(BATCH_COLUMN)).join(known, ["view_id", "referral_id"], "left_anti")
        write_batch_once(new, alerts_dir, batch_id)

    writer = landed_stream(spark, landed_dir, files_per_batch).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return run_to_end(writer.start(), wait and available_now)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    return read_batches(spark, alerts_dir, ALERT_SCHEMA)
