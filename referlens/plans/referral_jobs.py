"""The referral dashboard's jobs over a folder of tables.

Each job takes a Spark session and the folder holding ``referral_rows``,
``workbook_cells`` and ``saved_filters`` (one Parquet table each) and
returns a lazy DataFrame. The standard view below is the dashboard's stock
selection: referrals created in 2023, live subscriptions (or none
recorded), valid installations on sites that are installed, installing or
surveyed, ranked among referrers with 2, 3 or 5 referrals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from referlens.operators import filters, history, latest, quality, ranking, views
from referlens.schema import CREATED_MONTH, FACETS, LANDED_COLUMNS, LANDED_SCHEMA, ReferralFilter, export_header
from referlens.session import derived_table, run_dir, ship_package, spread_scan
from referlens.sources import exports, workbook_cells, workbook_files

STANDARD_VIEW = ReferralFilter(
    start=dt.date(2023, 1, 1),
    end=dt.date(2023, 12, 31),
    status_in=("active", "past_due", None),
    valid_in=("yes",),
    site_in=("installed", "installing", "survey_done"),
    counts_in=(2, 3, 5),
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.read_exports(spark, table_path(tables_dir, "referral_rows"))


def _rejected_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected export files with their bad-cell counts, stored once."""
    return derived_table(spark, "rejected-exports", table_path(tables_dir, "referral_rows"),
                         lambda: check_dates_by_file(spark, tables_dir).filter("rejected"))


def _landed(spark: SparkSession, tables_dir: str, store: bool) -> DataFrame:
    def build() -> DataFrame:
        # REBALANCE shuffles by month and lets adaptive execution split a
        # large month into advisory-size tasks and merge small ones, so the
        # files per month stay few and bounded without a sampling pass.
        landed = exports.land(raw_exports(spark, tables_dir), _rejected_exports(spark, tables_dir))
        month = F.trunc(F.col("created_at").cast("date"), "month")
        landed = landed.withColumn(CREATED_MONTH, month)
        return landed.hint("rebalance", CREATED_MONTH).sortWithinPartitions(
            CREATED_MONTH, "created_at") if store else landed

    return derived_table(spark, "landed", table_path(tables_dir, "referral_rows"), build,
                         partition_by=[CREATED_MONTH], build_missing=store)


def landed_rows(spark: SparkSession, tables_dir: str, prunable: bool = False) -> DataFrame:
    """Typed rows of every accepted export file, with all columns that the exports have.

    Reads the table that :func:`land_referrals` stored for the present export
    files. Where there is none, the raw sheets are landed within the query,
    which then reads only the columns it needs; the short list of rejected
    files is stored first, so that the rows need no shuffle to leave them out. With ``prunable`` the month
    column of the stored table is kept, so date windows prune folders.
    """
    rows = _landed(spark, tables_dir, store=False)
    return rows if prunable else rows.drop(CREATED_MONTH)


def filtered_rows(spark: SparkSession, tables_dir: str, view: ReferralFilter = STANDARD_VIEW) -> DataFrame:
    rows = filters.filter_referrals(landed_rows(spark, tables_dir, prunable=True), view)
    return rows.drop(CREATED_MONTH)


def standard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.referrer_counts(filtered_rows(spark, tables_dir))


# -- landing ---------------------------------------------------------------

def land_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the export files and returns the landed table.

    The table is written in one folder per creation month, its rows in order
    of creation, and the rejected files are listed beside it with their
    bad-cell counts. Both are kept for later jobs and applications and written
    anew only when the export files have changed.
    """
    return _landed(spark, tables_dir, store=True).drop(CREATED_MONTH)


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_rows(spark, tables_dir).select("referral_id", "source_file", "created_at", "installed_at")


def stringify_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_rows(spark, tables_dir).select("referral_id", "source_file", "phone", "referral_code")


def check_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_dates(raw_exports(spark, tables_dir))


def check_dates_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_dates_by_file(raw_exports(spark, tables_dir))


def quarantine_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the rows of rejected export files to their own table and returns it."""
    folder = run_dir(spark, "quarantine")
    quality.quarantine(raw_exports(spark, tables_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def upsert_latest_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the landed exports into a new current table, written to the shared folder."""
    return latest.upsert_into_current(landed_rows(spark, tables_dir), run_dir(spark, "current-referrals"))


# -- profile and filter ----------------------------------------------------

def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.facet_values(landed_rows(spark, tables_dir))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.date_bounds(landed_rows(spark, tables_dir))


def resolve_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.resolve_window(landed_rows(spark, tables_dir))


def referral_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row inside the default window, no facet test."""
    rows = filters.filter_referrals(landed_rows(spark, tables_dir, prunable=True), ReferralFilter())
    return rows.drop(CREATED_MONTH)


def filter_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = STANDARD_VIEW
    rows = filters.filter_date_range(landed_rows(spark, tables_dir, prunable=True), v.start, v.end)
    return rows.drop(CREATED_MONTH)


def filter_date_range_whole_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = STANDARD_VIEW
    rows = filters.filter_date_range(landed_rows(spark, tables_dir, prunable=True), v.start, v.end, whole_end_day=True)
    return rows.drop(CREATED_MONTH)


def filter_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_in(landed_rows(spark, tables_dir), "subscription_status", STANDARD_VIEW.status_in)


def filter_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filtered_rows(spark, tables_dir)


def facet_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = STANDARD_VIEW
    window = filters.filter_date_range(landed_rows(spark, tables_dir, prunable=True), v.start, v.end)
    return filters.facet_value_counts(window)


def daily_referral_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.daily_counts(landed_rows(spark, tables_dir))


# -- ranking ---------------------------------------------------------------

def project_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.project_referrer(filtered_rows(spark, tables_dir))


def referrer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard_counts(spark, tables_dir)


def filter_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.filter_by_count(standard_counts(spark, tables_dir), STANDARD_VIEW.counts_in)


def count_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.count_values(standard_counts(spark, tables_dir))


def count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.count_distribution(standard_counts(spark, tables_dir))


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.leaderboard(standard_counts(spark, tables_dir))


def referrer_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard view's ranking, after its count filter."""
    kept = ranking.filter_by_count(standard_counts(spark, tables_dir), STANDARD_VIEW.counts_in)
    return ranking.leaderboard(kept)


def latest_state_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    needed = ["referral_id", "source_file", "exported_at", "created_at", "referrer_name", *FACETS]
    current = latest.latest_rows(landed_rows(spark, tables_dir).select(*needed))
    return ranking.leaderboard(ranking.referrer_counts(filters.filter_referrals(current, STANDARD_VIEW)))


def monthly_referrer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.monthly_referrer_counts(landed_rows(spark, tables_dir))


def monthly_top_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.monthly_top_referrers(ranking.monthly_referrer_counts(landed_rows(spark, tables_dir)))


def referrer_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.referrer_rank_changes(ranking.monthly_referrer_counts(landed_rows(spark, tables_dir)))


def referral_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.referral_history(landed_rows(spark, tables_dir))


def who_referred_whom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.who_referred_whom(landed_rows(spark, tables_dir))


def merge_referrer_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return history.merge_referrer_spellings(landed_rows(spark, tables_dir))


def approx_distinct_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.approx_distinct_referrers(filtered_rows(spark, tables_dir))


def approx_heavy_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.heavy_referrers(filtered_rows(spark, tables_dir))


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.count_quantiles(standard_counts(spark, tables_dir))


# -- uploaded workbooks ----------------------------------------------------

def workbook_cell_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_scan(spark.read.parquet(table_path(tables_dir, "workbook_cells")))


def decode_cells(spark: SparkSession, tables_dir: str, reused: bool = False) -> DataFrame:
    """Decoded first-sheet cells.

    With ``reused`` (jobs that read them several times) they are stored once
    per state of the input files as Parquet in the shared folder.
    """
    if not reused:
        return workbook_cells.decode_cells(workbook_cell_table(spark, tables_dir))
    return derived_table(
        spark, "decoded-cells", table_path(tables_dir, "workbook_cells"),
        lambda: workbook_cells.decode_cells(workbook_cell_table(spark, tables_dir)))


def workbook_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbook_cells.workbook_headers(decode_cells(spark, tables_dir))


def reject_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbook_cells.reject_workbooks(decode_cells(spark, tables_dir, reused=True))


def workbook_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbook_cells.workbook_row_counts(decode_cells(spark, tables_dir))


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbook_cells.ingest_cells(decode_cells(spark, tables_dir, reused=True))


def ingest_workbook_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Lands every workbook file under ``folder`` and returns the landed rows.

    Each file is parsed once. Under ``out_dir`` (a new folder) stand the
    decoded ``cells``, their ``headers``, the ``rejected`` workbooks with their
    reasons and the landed ``rows``, each written once and read by the next
    step. Workbooks are named by their path below ``folder``.
    """
    cells = workbook_files.read_workbook_cells(spark, folder)
    decoded = workbook_cells.decode_cells(
        cells.withColumn("workbook", workbook_files.path_below("workbook", folder)))

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    decoded = written(decoded, "cells")
    headers = written(workbook_cells.workbook_headers(decoded), "headers")
    rejected = written(workbook_cells.reject_workbooks(decoded, headers), "rejected")
    return written(workbook_cells.ingest_cells(decoded, headers, rejected), "rows")


# -- saved views -----------------------------------------------------------

def saved_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "saved_filters"))


def view_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.view_windows(saved_views(spark, tables_dir), landed_rows(spark, tables_dir))


def _view_matches(spark: SparkSession, tables_dir: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    saved = saved_views(spark, tables_dir)
    return saved, views.view_matches(saved, landed_rows(spark, tables_dir, prunable=True), columns)


def view_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.view_overlap(saved_views(spark, tables_dir), landed_rows(spark, tables_dir, prunable=True))


def view_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    saved, matches = _view_matches(spark, tables_dir, [])
    return views.view_row_counts(saved, matches)


def view_detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, matches = _view_matches(spark, tables_dir, ["referral_id", "source_file"])
    return matches


def view_referrer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    saved, matches = _view_matches(spark, tables_dir, ["referrer_name"])
    return views.view_referrer_counts(saved, matches)


def view_count_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    saved, matches = _view_matches(spark, tables_dir, ["referrer_name"])
    return views.view_count_values(saved, matches)


# -- workbook exports ------------------------------------------------------

EXPORT_HEADERS = {c: export_header(c) for c in LANDED_COLUMNS}


def read_exported(spark: SparkSession, folder: str, schema: T.StructType = LANDED_SCHEMA) -> DataFrame:
    """Landed rows with the columns of ``schema``, read back from workbooks written by an export job.

    Every action on the result reads the files anew.
    """
    return workbook_files.read_exported_rows(spark, folder, schema, EXPORT_HEADERS).select(*schema.fieldNames())


def export_rows(rows: DataFrame, folder: str) -> None:
    """Writes landed rows as workbooks with the spreadsheet's source headers."""
    workbook_files.write_workbooks(rows, folder, headers=EXPORT_HEADERS)


def export_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the standard view's rows, then returns them as read back from the files."""
    folder = run_dir(spark, "export-referrals")
    rows = filtered_rows(spark, tables_dir)
    export_rows(rows, folder)
    return read_exported(spark, folder, rows.schema)


def export_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the whole landed table, then returns it as read back from the files."""
    folder = run_dir(spark, "export-landed")
    rows = landed_rows(spark, tables_dir)
    export_rows(rows, folder)
    return read_exported(spark, folder, rows.schema)


def view_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports every saved view's rows into its own folder; data rows written per view.

    One marker row per view travels with the data so that a view selecting
    nothing still gets a header-only workbook.
    """
    folder = run_dir(spark, "export-views")
    columns = landed_rows(spark, tables_dir).schema
    saved, matches = _view_matches(spark, tables_dir, columns.names)
    markers = saved.select("view_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in columns.fields])
    rows = (
        matches.withColumn("_marker", F.lit(False))
        .unionByName(markers.withColumn("_marker", F.lit(True)))
        .hint("rebalance", "view_id")  # few files per view; a large view is still split
        .sortWithinPartitions("view_id")
    )
    workbook_files.write_workbooks(
        rows, folder, headers=EXPORT_HEADERS, group_col="view_id", marker_col="_marker")
    found = workbook_files.sheet_row_texts(workbook_files.read_sheet_rows(spark, folder))
    written = workbook_cells.workbook_row_counts(found)
    per_view = written.groupBy(
        F.regexp_extract("workbook", r"/view_id=(\d+)/", 1).cast("bigint").alias("view_id")
    ).agg(F.sum("data_rows").alias("exported_rows"))
    return saved.select("view_id").join(per_view, "view_id", "left").select(
        "view_id", F.coalesce(F.col("exported_rows"), F.lit(0)).cast("bigint").alias("exported_rows"))


def export_round_trip_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the landed table and compares, per workbook, rows written with rows found in the file."""
    base = run_dir(spark, "export-audit")
    workbook_files.write_workbooks(
        landed_rows(spark, tables_dir), f"{base}/workbooks", headers=EXPORT_HEADERS, report=f"{base}/written.json")
    written = spark.read.schema("workbook string, rows_written bigint").json(f"{base}/written.json")
    rows = workbook_files.read_sheet_rows(spark, f"{base}/workbooks")
    found = rows.filter("row_num >= 2 and size(cells) > 0").groupBy("workbook").agg(F.count("*").alias("rows_read"))
    found = found.select(F.substring_index("workbook", "/", -1).alias("workbook"), "rows_read")
    return written.join(found, "workbook", "full").select(
        "workbook", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_written", "rows_read")))


def referral_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshes every dashboard output for the standard view; one summary row per output."""
    from referlens.plans import dashboard

    return dashboard.refresh(spark, raw_exports(spark, tables_dir), run_dir(spark, "dashboard"), STANDARD_VIEW,
                             landed=landed_rows(spark, tables_dir, prunable=True))


def land_referral_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the landed table and the rejected-file list; returns the landed table read back."""
    base = run_dir(spark, "landing")
    return exports.land_exports(
        spark, table_path(tables_dir, "referral_rows"), f"{base}/landed", f"{base}/rejected_files")


# -- parameterised entry points ----------------------------------------------

def detail_for(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None,
    status_in=None, valid_in=None, site_in=None, whole_end_day: bool = False,
) -> DataFrame:
    """The filtered detail for any choice of bounds and value lists (each optional).

    A missing bound is the data's earliest or latest creation day; a null or
    empty list means no test on that column; a ``None`` element selects
    missing values.
    """
    spec = ReferralFilter(
        start=start, end=end, status_in=_tuple(status_in), valid_in=_tuple(valid_in),
        site_in=_tuple(site_in), whole_end_day=whole_end_day)
    return filters.filter_referrals(landed_rows(spark, tables_dir, prunable=True), spec).drop(CREATED_MONTH)


def ranking_for(spark: SparkSession, tables_dir: str, view: ReferralFilter) -> tuple[DataFrame, DataFrame]:
    """``(leaderboard, count_values)`` for a view: the ranking after its count filter,
    and the distinct counts users can pick, taken before that filter."""
    counts = ranking.referrer_counts(filters.filter_referrals(landed_rows(spark, tables_dir, prunable=True), view))
    return ranking.leaderboard(ranking.filter_by_count(counts, view.counts_in)), ranking.count_values(counts)


def _tuple(values):
    return None if values is None else tuple(values)


def installation_lag_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast referred customers get installed, per month of creation."""
    return ranking.installation_lag_by_month(landed_rows(spark, tables_dir))
