"""Jobs over a folder of uploaded workbooks that keep every column.

Each job takes the folder of ``.xlsx`` files and a new output folder. The
files are parsed once by ``ingest_workbook_folder``, which also lists the
rejected workbooks under ``rejected``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from referlens.operators.filters import day_start
from referlens.operators.ranking import COUNT, REFERRER
from referlens.plans.referral_jobs import ingest_workbook_folder
from referlens.sources import workbook_files


#: Columns that one sheet can have.
SHEET_COLUMN_LIMIT = 16_384


def _accepted(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of the ingested folder, without the rejected workbooks."""
    rejected = spark.read.schema("workbook string, reason string").parquet(f"{out_dir}/rejected")
    return spark.read.parquet(f"{out_dir}/{name}").join(rejected, "workbook", "left_anti")


def _data_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(workbook, source_row, place, text)`` of every filled cell below the headers."""
    return _accepted(spark, out_dir, "cells").filter((F.col("row_num") >= 2) & F.col("text").isNotNull()).select(
        "workbook", F.col("row_num").alias("source_row"), F.col("col_num").alias("place"), "text")


def _sheet_rows(cells: DataFrame) -> DataFrame:
    """One row per sheet row; it has no more cells than a sheet has columns."""
    return cells.groupBy("workbook", "source_row").agg(F.collect_list(F.struct("place", "text")).alias("cells"))


def consolidate_workbooks(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """One table of all accepted workbooks with every column that any of them has.

    Returns its filled cells. The table itself is written as workbooks under
    ``combined``, its columns in the order of their names, those without any
    value included. Where a workbook has a header twice, its leftmost column
    counts.
    """
    ingest_workbook_folder(spark, folder, out_dir)
    headers = _accepted(spark, out_dir, "headers").groupBy("workbook", "header").agg(F.min("col_num").alias("place"))
    names = [r["header"] for r in headers.select("header").distinct().limit(SHEET_COLUMN_LIMIT + 1).collect()]
    if len(names) > SHEET_COLUMN_LIMIT:
        raise ValueError(f"the workbooks have more than {SHEET_COLUMN_LIMIT} different headers, too many for one sheet")
    names.sort()
    cells = _data_cells(spark, out_dir).join(headers, ["workbook", "place"])
    places = spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "header string, place int")
    workbook_files.write_sheet_rows(_sheet_rows(cells.drop("place").join(places, "header")), f"{out_dir}/combined", names)
    return cells.select(F.col("workbook").alias("source_file"), "source_row", "header", F.col("text").alias("value"))


def workbook_dashboards(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The dashboard of every accepted workbook by itself, without choices: its referrer ranking.

    Under ``out_dir`` also stand ``undated`` (accepted workbooks without any
    creation date) and ``detail``, a workbook for each upload with the rows
    inside its own date window and all columns of that upload.
    """
    rows = ingest_workbook_folder(spark, folder, out_dir)
    windows = rows.groupBy("source_file").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    windows.filter("last is null").select("source_file").write.parquet(f"{out_dir}/undated")
    detail = rows.join(windows, "source_file").filter(
        F.col("created_at").between(day_start(F.col("first")), day_start(F.col("last"))))
    headers = _accepted(spark, out_dir, "headers").select(
        "workbook", F.lit(1).alias("source_row"), F.col("col_num").alias("place"), F.col("header").alias("text"))
    kept = detail.select(F.col("source_file").alias("workbook"), "source_row")
    cells = _data_cells(spark, out_dir).join(kept, ["workbook", "source_row"], "left_semi")
    workbook_files.write_sheet_rows(_sheet_rows(headers.union(cells)), f"{out_dir}/detail")
    counts = detail.filter(F.col(REFERRER).isNotNull()).groupBy("source_file", REFERRER).agg(F.count(F.lit(1)).alias(COUNT))
    # A workbook's referrers are no more than the rows that one sheet can hold.
    place = Window.partitionBy("source_file").orderBy(F.col(COUNT).desc(), REFERRER)
    return counts.withColumn("position", F.row_number().over(place).cast("bigint"))
