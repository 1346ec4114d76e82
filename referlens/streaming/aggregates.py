"""Running aggregates over the stream of landed referrals.

Each aggregate is a Structured Streaming query over the landed folder with
its own checkpoint, so a restart resumes after the last committed batch.
Results that change over time go to an update log: every micro-batch
appends the rows it changed under ``batch=<id>`` (written once per batch id),
and the current table keeps, per key, the row of the newest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from referlens.operators import filters, ranking
from referlens.schema import ReferralFilter
from referlens.streaming.landing import BATCH_COLUMN, run_to_end, landed_stream, write_batch_once


def _start(frame: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool, wait: bool,
           mode: str = "update") -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out_dir, batch_id)

    writer = frame.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return run_to_end(writer.start(), wait and available_now)


def current_rows(spark: SparkSession, out_dir: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current table of an update log: per key, the row of the newest batch."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    log = spark.read.schema(full).parquet(out_dir)
    values = [c for c in schema.fieldNames() if c not in keys]
    if not keys:
        newest = log.agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
        return newest.select("_v.*")
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return newest.select(*keys, "_v.*")


def require_bounds(view: ReferralFilter) -> None:
    if view.start is None or view.end is None:
        raise ValueError("a streaming view needs both window bounds: the data's bounds keep moving")


def start_referrer_counts(
    spark: SparkSession, landed_dir: str, out_dir: str, checkpoint_dir: str, view: ReferralFilter,
    available_now: bool = True, wait: bool = True,
) -> StreamingQuery:
    """Keeps per-referrer counts of the rows passing ``view`` up to date."""
    require_bounds(view)
    rows = filters.filter_referrals(landed_stream(spark, landed_dir), view)
    return _start(ranking.referrer_counts(rows), out_dir, checkpoint_dir, available_now, wait)


COUNTS_SCHEMA = T.StructType([
    T.StructField("referrer_name", T.StringType()),
    T.StructField("referral_count", T.LongType()),
])


def current_referrer_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_rows(spark, out_dir, COUNTS_SCHEMA, ["referrer_name"])


def start_facet_values(
    spark: SparkSession, landed_dir: str, out_dir: str, checkpoint_dir: str,
    available_now: bool = True, wait: bool = True,
) -> StreamingQuery:
    """Appends each facet value the first time it is seen (exactly-once file sink)."""
    values = filters.unpivot_facets(landed_stream(spark, landed_dir), filters.FACETS).dropDuplicates(["facet", "value"])
    writer = (
        values.writeStream.outputMode("append").format("parquet")
        .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return run_to_end(writer.start(), wait and available_now)


def read_facet_values(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("facet string, value string").parquet(out_dir)


def start_date_bounds(
    spark: SparkSession, landed_dir: str, out_dir: str, checkpoint_dir: str,
    available_now: bool = True, wait: bool = True,
) -> StreamingQuery:
    """Keeps the earliest and latest creation time up to date."""
    bounds = filters.date_bounds(landed_stream(spark, landed_dir))
    return _start(bounds, out_dir, checkpoint_dir, available_now, wait)


BOUNDS_SCHEMA = T.StructType([
    T.StructField("min_date", T.TimestampNTZType()),
    T.StructField("max_date", T.TimestampNTZType()),
])


def current_date_bounds(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_rows(spark, out_dir, BOUNDS_SCHEMA, [])
