"""Date quality of exported sheets: the gate that decides what may land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from referlens.functions.cleaning import parse_date_text
from referlens.schema import EXPORT_COLUMNS
from referlens.sources.exports import with_date_flags

_CREATED = EXPORT_COLUMNS["created_at"]
_INSTALLED = EXPORT_COLUMNS["installed_at"]


def _quality_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count(parse_date_text(F.col(_CREATED))).alias("n_dated"),
        F.count_if(F.col("bad_created")).alias("n_bad_created"),
        F.count_if(F.col("bad_installed")).alias("n_bad_installed"),
    ]


def check_dates(raw: DataFrame) -> DataFrame:
    """One row over all raw rows: rows, dated rows and malformed date cells.

    The dashboard reports invalid dates when no row is dated or any cell is
    malformed.
    """
    flagged = with_date_flags(raw.select(_CREATED, _INSTALLED))
    return flagged.agg(*_quality_aggs())


def dates_are_valid(quality: DataFrame) -> DataFrame:
    """Adds ``dates_valid`` to the one-row result of :func:`check_dates`."""
    return quality.withColumn(
        "dates_valid",
        (F.col("n_dated") > 0) & (F.col("n_bad_created") == 0) & (F.col("n_bad_installed") == 0),
    )


def check_dates_by_file(raw: DataFrame) -> DataFrame:
    """The same counts per export file, with ``rejected`` when a cell is malformed."""
    flagged = with_date_flags(raw.select("source_file", _CREATED, _INSTALLED))
    return (
        flagged.groupBy("source_file")
        .agg(*_quality_aggs())
        .withColumn("rejected", (F.col("n_bad_created") > 0) | (F.col("n_bad_installed") > 0))
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Every row of a rejected file, with its raw date texts and which of them is bad.

    The rejected-file list joins back with a left semi join; adaptive
    execution broadcasts it when its measured size allows.
    """
    from referlens.sources.exports import rejected_files

    rows = with_date_flags(raw.select("referral_id", "source_file", _CREATED, _INSTALLED))
    return (
        rows.join(rejected_files(raw), "source_file", "left_semi")
        .select(
            "referral_id", "source_file",
            F.col(_CREATED).alias("created_text"),
            F.col(_INSTALLED).alias("installed_text"),
            "bad_created", "bad_installed",
        )
    )
