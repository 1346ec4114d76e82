"""Daily referral counts over arriving exports, dropping rows that come too late.

Exports arrive in ``exported_at`` order. Before an export is read, the
watermark is the latest creation time among the landed rows of all earlier
exports minus the allowed lateness; a row whose day ended (next midnight) at
or before that watermark is late and dropped. A day is emitted once, when
its end passes the watermark; the current table also holds the days still
open.

Spark's own watermark is advanced between micro-batches, and its late-row
filter uses the previous batch's value, so it would follow this rule only
with one export per batch and one batch of delay. Here the rule is computed
per export inside every micro-batch instead: the exports of a batch are
ordered, each gets the running maximum of the ones before it, and the rows
are filtered against it with a join on the export (one row per export in
the batch). The result is the same for any batching, stop or restart.

State is a per-day table (one row per calendar day), one running maximum and
the watermark of every export, written per batch id next to the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from referlens.session import exists, read_published
from referlens.streaming.landing import BATCH_COLUMN, run_to_end, landed_stream, write_batch_once

DAYS_SCHEMA = T.StructType([
    T.StructField("created_date", T.DateType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("closed", T.BooleanType()),
])
MAX_SCHEMA = T.StructType([T.StructField("max_created", T.TimestampNTZType())])


def _previous(spark: SparkSession, folder: str, schema: T.StructType, batch_id: int) -> DataFrame | None:
    """Rows of the newest committed batch folder before ``batch_id``, if any."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    if not exists(spark, folder):  # no batch written yet
        return None
    log = spark.read.schema(full).parquet(folder)
    last = log.filter(F.col(BATCH_COLUMN) < batch_id).agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return None
    return log.filter(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)


def _next_midnight(ts):
    return F.date_add(ts.cast("date"), 1).cast("timestamp_ntz")


def process_batch(batch: DataFrame, batch_id: int, state_dir: str, closed_dir: str, lateness_days: int) -> None:
    spark = batch.sparkSession
    days_dir, max_dir, marks_dir = f"{state_dir}/days", f"{state_dir}/max", f"{state_dir}/watermarks"
    prev_days = _previous(spark, days_dir, DAYS_SCHEMA, batch_id)
    prev_max_df = _previous(spark, max_dir, MAX_SCHEMA, batch_id)
    prev_max = prev_max_df.first()[0] if prev_max_df is not None else None
    lateness = F.make_dt_interval(F.lit(lateness_days))

    rows = batch.select("source_file", "exported_at", "created_at")
    exports = rows.groupBy("source_file", "exported_at").agg(F.max("created_at").alias("_file_max"))
    before = Window.orderBy("exported_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max("_file_max").over(before)
    if prev_max is not None:
        seen = F.greatest(seen, F.lit(prev_max.isoformat(sep=" ")).cast("timestamp_ntz"))
    # One row per export in this batch, bounded by the files per trigger. Stored first: a stored list has a
    # known size, so the rows need no shuffle to find their export's watermark.
    write_batch_once(exports.select("source_file", (seen - lateness).alias("_watermark")), marks_dir, batch_id)
    marks = read_published(spark, f"{marks_dir}/{BATCH_COLUMN}={batch_id}")
    kept = (
        rows.filter(F.col("created_at").isNotNull())
        .join(marks, "source_file")
        .filter(F.col("_watermark").isNull() | (_next_midnight(F.col("created_at")) > F.col("_watermark")))
    )
    fresh = kept.groupBy(F.col("created_at").cast("date").alias("created_date")).agg(
        F.count(F.lit(1)).alias("n_rows"))

    batch_max = rows.agg(F.max("created_at")).first()[0]
    new_max = max(x for x in (prev_max, batch_max) if x is not None) if (prev_max or batch_max) else None
    days = fresh.withColumn("closed", F.lit(False))
    if prev_days is not None:
        days = (
            prev_days.join(fresh.withColumnRenamed("n_rows", "_new"), "created_date", "full")
            .select("created_date",
                    (F.coalesce("n_rows", F.lit(0)) + F.coalesce("_new", F.lit(0))).alias("n_rows"),
                    F.coalesce("closed", F.lit(False)).alias("closed"))
        )
    if new_max is not None:
        watermark = F.lit(new_max.isoformat(sep=" ")).cast("timestamp_ntz") - lateness
        now_closed = _next_midnight(F.col("created_date")) <= watermark
        days = days.withColumn("_emit", ~F.col("closed") & now_closed).withColumn("closed", F.col("closed") | now_closed)
    else:
        days = days.withColumn("_emit", F.lit(False))
    write_batch_once(days.filter("_emit").select("created_date", "n_rows"), closed_dir, batch_id)
    write_batch_once(days.drop("_emit"), days_dir, batch_id, single_file=True)
    write_batch_once(spark.createDataFrame([(new_max,)], MAX_SCHEMA), max_dir, batch_id)


def start_daily_counts(
    spark: SparkSession, landed_dir: str, state_dir: str, closed_dir: str, checkpoint_dir: str,
    lateness_days: int = 3, files_per_batch: int | None = None, available_now: bool = True, wait: bool = True,
) -> StreamingQuery:
    """Counts landed rows per creation day as exports stream in, dropping late rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, state_dir, closed_dir, lateness_days)

    writer = (
        landed_stream(spark, landed_dir, files_per_batch).writeStream
        .foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return run_to_end(writer.start(), wait and available_now)


def current_daily_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every day with kept rows, closed or still open, after the newest batch."""
    latest = _previous(spark, f"{state_dir}/days", DAYS_SCHEMA, 2**62)
    if latest is None:
        return spark.createDataFrame([], "created_date date, n_rows bigint")
    return latest.filter(F.col("n_rows") > 0).select("created_date", "n_rows")
