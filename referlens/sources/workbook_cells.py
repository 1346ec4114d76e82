"""Landing of uploaded workbooks from their stored cells.

A workbook arrives as one row per stored cell (see ``CELL_SCHEMA``), either
from a cell table or from :mod:`referlens.sources.workbook_files`. Only the
first sheet in workbook order is read; row 1 holds the headers. A workbook
lacking one of the required headers, or holding a malformed date in a data
row, is rejected whole.

Every step is a join or an aggregate keyed by workbook, row and column, so
the work spreads over all cells; a workbook's cells are never gathered into
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from referlens.functions.cells import decoded_cell_text
from referlens.functions.cleaning import date_is_malformed, parse_date_text
from referlens.schema import CANONICAL_COLUMNS, SOURCE_HEADERS, WORKBOOK_ROW_SCHEMA

_DATE_HEADERS = [SOURCE_HEADERS["created_at"], SOURCE_HEADERS["installed_at"]]


def first_sheet_cells(cells: DataFrame) -> DataFrame:
    """Cells of each workbook's first sheet (lowest ``sheet_index``)."""
    first = cells.groupBy("workbook").agg(F.min("sheet_index").alias("sheet_index"))
    return cells.join(first, ["workbook", "sheet_index"], "left_semi")


def decode_cells(cells: DataFrame) -> DataFrame:
    """``(workbook, row_num, col_num, text)`` for every stored cell of the first sheet."""
    text = decoded_cell_text(F.col("cell_type"), F.col("value"), F.col("date_style"), F.col("date1904"))
    return first_sheet_cells(cells).select("workbook", "row_num", "col_num", text.alias("text"))


def workbook_headers(decoded: DataFrame) -> DataFrame:
    """``(workbook, col_num, header)`` for columns 1 to the sheet's widest stored column.

    Blank headers become ``Unnamed: N`` (N = col_num - 1); repeats of one text,
    left to right, get ``.1``, ``.2`` and so on.
    """
    widths = decoded.groupBy("workbook").agg(F.max("col_num").alias("_width"))
    positions = widths.select("workbook", F.explode(F.sequence(F.lit(1), F.col("_width"))).alias("col_num"))
    row1 = decoded.filter(F.col("row_num") == 1).select("workbook", "col_num", "text")
    named = positions.join(row1, ["workbook", "col_num"], "left").withColumn(
        "_name", F.coalesce(F.col("text"), F.concat(F.lit("Unnamed: "), (F.col("col_num") - 1).cast("string")))
    )
    repeat = F.row_number().over(Window.partitionBy("workbook", "_name").orderBy("col_num")) - 1
    return named.select(
        "workbook", F.col("col_num").cast("int"),
        F.when(repeat == 0, F.col("_name")).otherwise(F.concat(F.col("_name"), F.lit("."), repeat.cast("string")))
        .alias("header"),
    )


def _required_columns(headers: DataFrame) -> DataFrame:
    """``(workbook, col_num, canonical)`` for the first column holding each required header."""
    by_header = F.create_map(*[x for canon, src in SOURCE_HEADERS.items() for x in (F.lit(src), F.lit(canon))])
    return (
        headers.withColumn("canonical", by_header[F.col("header")])
        .filter(F.col("canonical").isNotNull())
        .select("workbook", "col_num", "canonical")
    )


def workbook_row_counts(decoded: DataFrame) -> DataFrame:
    """Data rows per workbook: last row below the header holding a value, minus one."""
    last = F.max(F.when((F.col("row_num") >= 2) & F.col("text").isNotNull(), F.col("row_num")))
    return decoded.groupBy("workbook").agg(F.coalesce(last - 1, F.lit(0)).cast("bigint").alias("data_rows"))


def reject_workbooks(decoded: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """``(workbook, reason)`` for every workbook that cannot land.

    ``missing_header`` when a required header is absent (exact spelling),
    else ``malformed_date`` when a data cell under a date header is malformed.
    """
    headers = workbook_headers(decoded) if headers is None else headers
    required = _required_columns(headers)
    n_required = len(SOURCE_HEADERS)
    found = required.groupBy("workbook").agg(F.count(F.lit(1)).alias("_found"))
    missing = (
        decoded.select("workbook").distinct()
        .join(found, "workbook", "left")
        .filter(F.coalesce(F.col("_found"), F.lit(0)) < n_required)
        .select("workbook", F.lit("missing_header").alias("reason"))
    )
    date_cols = required.filter(F.col("canonical").isin("created_at", "installed_at"))
    bad_dates = (
        decoded.filter(F.col("row_num") >= 2)
        .join(date_cols, ["workbook", "col_num"], "left_semi")
        .filter(date_is_malformed(F.col("text"), single_reference=True))
        .select("workbook").distinct()
        .join(missing, "workbook", "left_anti")
        .select("workbook", F.lit("malformed_date").alias("reason"))
    )
    return missing.unionByName(bad_dates)


def ingest_cells(decoded: DataFrame, headers: DataFrame | None = None, rejected: DataFrame | None = None) -> DataFrame:
    """Typed rows of every accepted workbook, one per sheet row from 2 to its last data row.

    The required columns are pivoted with one conditional aggregate per
    column, keyed by (workbook, row); rows without stored cells come out all
    null. ``phone`` and ``referral_code`` keep their decoded text. ``headers``
    and ``rejected`` may pass the results for these cells where they are stored.
    """
    headers = workbook_headers(decoded) if headers is None else headers
    rejected = reject_workbooks(decoded, headers) if rejected is None else rejected
    required = _required_columns(headers)
    accepted = decoded.join(rejected, "workbook", "left_anti")
    cells = accepted.filter(F.col("row_num") >= 2).join(required, ["workbook", "col_num"])
    pivoted = cells.groupBy("workbook", "row_num").agg(
        *[F.max(F.when(F.col("canonical") == c, F.col("text"))).alias(c) for c in CANONICAL_COLUMNS]
    )
    rows = (
        workbook_row_counts(accepted)
        .filter(F.col("data_rows") > 0)
        .select("workbook", F.explode(F.sequence(F.lit(2), F.col("data_rows").cast("int") + 1)).alias("row_num"))
    )
    out = rows.join(pivoted, ["workbook", "row_num"], "left")
    typed = {c: F.col(c) for c in CANONICAL_COLUMNS}
    typed["created_at"] = parse_date_text(F.col("created_at"))
    typed["installed_at"] = parse_date_text(F.col("installed_at"))
    return out.select(
        F.col("workbook").alias("source_file"),
        F.col("row_num").cast("int").alias("source_row"),
        *[typed[c].alias(c) for c in CANONICAL_COLUMNS],
    ).select(*WORKBOOK_ROW_SCHEMA.fieldNames())
