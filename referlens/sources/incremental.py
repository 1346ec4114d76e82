"""Incremental landing of export files, run after run.

Each run lands only the export files not yet recorded as landed. A run
writes its landed rows under ``rows/run=<id>`` and its rejected files under
``rejected/run=<id>``, and only then records every file it handled under
``files/run=<id>``: that last write is the run's commit. Readers take the
rows of committed runs only, so a run stopped midway leaves nothing
visible, and the next run lands the same files again under a new id. An
accepted file therefore contributes its rows exactly once, a rejected file
is listed once, and repeated rows inside a file stay repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from referlens.operators.quality import check_dates_by_file
from referlens.schema import LANDED_SCHEMA
from referlens.sources.exports import land, with_extra_columns

RUN = "run"

FILES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("rejected", T.BooleanType()),
])


def _log(spark: SparkSession, table_dir: str, name: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(RUN, T.StringType())])
    path = f"{table_dir.rstrip('/')}/{name}"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def committed_runs(spark: SparkSession, table_dir: str) -> list[str]:
    """Ids of the runs whose file record was completely written."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/files/{RUN}=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    return sorted(st.getPath().getParent().getName().split("=", 1)[1] for st in found)


def landed_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(source_file, rejected, run)`` of every file handled by a committed run.

    The run ids come from the commit markers (one per run, a short list).
    """
    runs = committed_runs(spark, table_dir)
    return _log(spark, table_dir, "files", FILES_SCHEMA).filter(F.col(RUN).isin(runs))


def stage_new_exports(spark: SparkSession, raw: DataFrame, table_dir: str) -> str:
    """Writes the rows and rejections of files not yet landed; returns the run id.

    Nothing becomes visible before :func:`commit_run`.
    """
    run = uuid.uuid4().hex
    root = table_dir.rstrip("/")
    done = landed_files(spark, table_dir).select("source_file")
    new = raw.join(done, "source_file", "left_anti")
    quality = check_dates_by_file(new)
    # Rejected files first: their stored list has a known size, so the rows need no shuffle to leave them out.
    rejected = quality.filter("rejected")
    rejected.write.parquet(f"{root}/rejected/{RUN}={run}")
    rejected = spark.read.schema(rejected.schema).parquet(f"{root}/rejected/{RUN}={run}")
    land(new, rejected).write.parquet(f"{root}/rows/{RUN}={run}")
    quality.select("source_file", "rejected").write.parquet(f"{root}/pending/{RUN}={run}")
    return run


def commit_run(spark: SparkSession, table_dir: str, run: str) -> None:
    """Records the files of a staged run as landed, making its rows visible."""
    root = table_dir.rstrip("/")
    handled = spark.read.schema(FILES_SCHEMA).parquet(f"{root}/pending/{RUN}={run}")
    handled.write.parquet(f"{root}/files/{RUN}={run}")


def land_new_exports(spark: SparkSession, raw: DataFrame, table_dir: str) -> str:
    """One incremental run: land the files not landed before, then commit."""
    run = stage_new_exports(spark, raw, table_dir)
    commit_run(spark, table_dir, run)
    return run


def read_landed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed rows of committed runs, with every column that some export has."""
    runs = committed_runs(spark, table_dir)
    schema = with_extra_columns(spark, f"{table_dir.rstrip('/')}/rows", LANDED_SCHEMA, apart=RUN) if runs else LANDED_SCHEMA
    rows = _log(spark, table_dir, "rows", schema)
    return rows.filter(F.col(RUN).isin(runs)).drop(RUN)


def read_rejected_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files rejected by committed runs, one row each."""
    return landed_files(spark, table_dir).filter(F.col("rejected")).select("source_file")
