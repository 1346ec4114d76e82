"""Full dashboard refresh in one run.

The exports are landed once into a Parquet table (or an already stored
landed table of the same exports is passed in); every other output reads
that table, so the raw sheets are parsed a single time. Outputs, each under
``out_dir``: ``landed`` and ``rejected_files``, the profile (``facet_values``
and ``date_bounds``), the date guard (``date_quality``), the filtered
``detail`` with its ``export`` workbooks, and the ranking (``counts``,
``count_values`` and ``leaderboard`` after the view's count filter). When
the guard fails (no dated row, or malformed dates in the raw sheets) the
detail, export and ranking are still produced from the accepted files; the
guard row tells the dashboard to show its warning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from referlens.operators import filters, quality, ranking
from referlens.schema import CREATED_MONTH, LANDED_COLUMNS, ReferralFilter, export_header
from referlens.sources import exports, workbook_files

EXPORT_HEADERS = {c: export_header(c) for c in LANDED_COLUMNS}


def refresh(spark: SparkSession, raw: DataFrame, out_dir: str, view: ReferralFilter,
            landed: DataFrame | None = None) -> DataFrame:
    """Writes every dashboard output under ``out_dir``; returns ``(output, n_rows, location)``.

    ``landed`` may pass an already stored landed table of the same exports;
    the refresh then uses it instead of landing the raw sheets again, and the
    summary row of ``landed`` has no location of its own.
    """
    root = out_dir.rstrip("/")
    quality.check_dates_by_file(raw).filter("rejected").write.parquet(f"{root}/rejected_files")
    if landed is None:
        exports.land(raw).write.parquet(f"{root}/landed")
        landed = spark.read.parquet(f"{root}/landed")
        landed_location = f"{root}/landed"
    else:
        landed_location = None

    outputs: dict[str, DataFrame] = {
        "facet_values": filters.facet_values(landed.select(*LANDED_COLUMNS)),
        "date_bounds": filters.date_bounds(landed.select(*LANDED_COLUMNS)),
        "date_quality": quality.dates_are_valid(quality.check_dates(raw)),
    }
    for name, df in outputs.items():
        df.write.parquet(f"{root}/{name}")

    detail = filters.filter_referrals(landed, view).drop(CREATED_MONTH)
    detail.write.parquet(f"{root}/detail")
    detail = spark.read.parquet(f"{root}/detail")
    workbook_files.write_workbooks(detail, f"{root}/export", headers=EXPORT_HEADERS)

    counts = ranking.referrer_counts(detail)
    counts.write.parquet(f"{root}/counts")
    counts = spark.read.parquet(f"{root}/counts")
    ranking.count_values(counts).write.parquet(f"{root}/count_values")
    ranking.leaderboard(ranking.filter_by_count(counts, view.counts_in)).write.parquet(f"{root}/leaderboard")

    tables = {name: f"{root}/{name}" for name in
              ["rejected_files", "facet_values", "date_bounds", "date_quality",
               "detail", "counts", "count_values", "leaderboard"]}
    landed_rows = landed.select(*LANDED_COLUMNS)
    summary = landed_rows.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("landed").alias("output"), "n_rows", F.lit(landed_location).cast("string").alias("location"))
    exported = detail.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("export").alias("output"), "n_rows", F.lit(f"{root}/export").alias("location"))
    summary = summary.unionByName(exported)
    for name, location in tables.items():
        part = spark.read.parquet(location).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("output"), "n_rows", F.lit(location).alias("location"))
        summary = summary.unionByName(part)
    return summary
