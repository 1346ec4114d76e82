"""Streaming landing of export files and uploaded workbooks.

Export files arrive in a folder, one Parquet file per export. A stream reads
them with a declared schema; every micro-batch lands its files with the
batch rules (a file is accepted or rejected on its own content, and always
arrives whole inside one batch) and appends the result under
``batch=<id>``. Spark records the files of each batch in the checkpoint
before running it and reruns an unfinished batch with the same files after a
restart. A batch folder appears in one step once it is complete and is then
kept, so every file lands exactly once.

Downstream streams (counts, facet values, date bounds) read the landed
folder as a file stream of their own, each with its own checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from referlens.operators.quality import check_dates_by_file
from referlens.schema import CELL_SCHEMA, EXPORT_SCHEMA, LANDED_SCHEMA, WORKBOOK_ROW_SCHEMA
from referlens.session import exists, publish, read_published
from referlens.sources import workbook_cells
from referlens.sources.exports import land, with_extra_columns

BATCH_COLUMN = "batch"
DECODED_SCHEMA = "workbook string, row_num int, col_num int, text string"


def write_batch_once(df: DataFrame, folder: str, batch_id: int, single_file: bool = False) -> None:
    """Writes one micro-batch's rows to ``folder/batch=<id>`` unless it is there already.

    A batch folder appears in one step when it is complete, so a stream that
    follows ``folder`` never sees part of a batch. A batch rerun after a restart
    carries the same input files, so an existing folder holds its result.
    """
    target = f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    if exists(df.sparkSession, target):
        return
    publish(df.coalesce(1) if single_file else df, target)


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of every batch folder, without the batch column."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema).where("false")  # known to be empty when a query is planned
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).parquet(folder).drop(BATCH_COLUMN)


def read_newest_batch(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of the latest batch folder, for tables that every batch writes whole."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{BATCH_COLUMN}=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    batches = [int(status.getPath().getName().partition("=")[2]) for status in found]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{BATCH_COLUMN}={max(batches)}")


def export_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Export rows of the Parquet files arriving in ``source_dir``, oldest first.

    Columns beyond the known ones are those of the files present when the
    stream starts; a restart picks up new ones.
    """
    reader = spark.readStream.schema(with_extra_columns(spark, source_dir, EXPORT_SCHEMA))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def landed_stream(spark: SparkSession, landed_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landed rows as a stream of their own, batch folder by batch folder."""
    schema = T.StructType([*LANDED_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landed_dir)


def run_to_end(query: StreamingQuery, wait: bool) -> StreamingQuery:
    """Waits for an available-now query to finish and re-raises its failure."""
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def start_export_landing(
    spark: SparkSession, source_dir: str, landed_dir: str, rejected_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, available_now: bool = True, wait: bool = True,
    one_file_per_batch: bool = False,
) -> StreamingQuery:
    """Lands export files as they arrive; rejected files are listed with bad-cell counts.

    With ``one_file_per_batch`` (which needs ``files_per_batch``, since one
    task writes the file) every landed batch is written as a single
    file, so a downstream stream reading one file per trigger sees the
    exports one at a time, in arrival order.
    """

    if one_file_per_batch and not files_per_batch:
        raise ValueError("one_file_per_batch needs files_per_batch")

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        # Rejected files first: their stored list has a known size, so the rows need no shuffle to leave them out.
        write_batch_once(check_dates_by_file(batch).filter("rejected"), rejected_dir, batch_id)
        rejected = read_published(batch.sparkSession, f"{rejected_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
        write_batch_once(land(batch, rejected), landed_dir, batch_id, single_file=one_file_per_batch)

    writer = (
        export_stream(spark, source_dir, files_per_batch).writeStream
        .foreachBatch(land_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return run_to_end(writer.start(), wait and available_now)


def read_landed(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The landed rows with every column that some export has."""
    if not exists(spark, landed_dir):
        return read_batches(spark, landed_dir, LANDED_SCHEMA)
    return read_batches(spark, landed_dir, with_extra_columns(spark, landed_dir, LANDED_SCHEMA, apart=BATCH_COLUMN))


def start_workbook_landing(
    spark: SparkSession, cells_dir: str, rows_dir: str, rejected_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, available_now: bool = True, wait: bool = True,
    read_cells: Callable[[SparkSession, str, int | None], DataFrame] | None = None,
) -> StreamingQuery:
    """Lands uploaded workbooks as they arrive.

    By default the stream reads stored-cell files (``CELL_SCHEMA``, each file
    holding whole workbooks); ``read_cells`` can supply another cell stream.
    Each workbook is accepted or rejected on its own cells.
    """
    if read_cells is None:
        reader = spark.readStream.schema(CELL_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        cells = reader.parquet(cells_dir)
    else:
        cells = read_cells(spark, cells_dir, files_per_batch)

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        # Stored first: the files are parsed once however often the cells are read.
        cells_dir = f"{rejected_dir.rstrip('/')}-cells"
        write_batch_once(workbook_cells.decode_cells(batch), cells_dir, batch_id)
        decoded = batch.sparkSession.read.schema(DECODED_SCHEMA).parquet(f"{cells_dir}/{BATCH_COLUMN}={batch_id}")
        write_batch_once(workbook_cells.ingest_cells(decoded), rows_dir, batch_id)
        write_batch_once(workbook_cells.reject_workbooks(decoded), rejected_dir, batch_id)

    writer = cells.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return run_to_end(writer.start(), wait and available_now)


def read_workbook_rows(spark: SparkSession, rows_dir: str) -> DataFrame:
    return read_batches(spark, rows_dir, WORKBOOK_ROW_SCHEMA)
