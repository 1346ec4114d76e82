"""Spreadsheet workbook files as a Spark source and sink.

Writing goes through a Python data source (``format("referlens_workbook")``):
every task streams its rows, a block at a time, into workbooks of at most ``max_rows`` data rows
under an attempt-specific staging name, and the job commit publishes the
files of the successful attempts only. A lost executor, a retried or a
speculative task therefore never leaves a partial or duplicate workbook.

Reading lists workbook files with Spark's ``binaryFile`` source and decodes
each archive inside the tasks into stored cells (``CELL_SCHEMA``), which the
cell pipeline then decodes, heads and types like any uploaded workbook.
"""

from __future__ import annotations

import itertools
import json
import math
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from referlens.functions.cells import decoded_cell_text, serial_to_timestamp
from referlens.functions.cleaning import blank_to_null_once, parse_date_text
from referlens.schema import CELL_SCHEMA, SHEET_DATA_ROW_LIMIT
from referlens.session import mounted_path, ship_package
from referlens.sources import xlsx_format as fmt
from referlens.sources.workbook_cells import first_sheet_cells, workbook_headers

FORMAT = "referlens_workbook"
EMPTY_WORKBOOK = "part-empty.xlsx"

_MICROS_PER_DAY = 86_400_000_000
_UNIX_EPOCH_SERIAL = 25_569  # days from 1899-12-30 to 1970-01-01


def _fs(path: str):
    from pyarrow import fs as pafs

    if "://" in path and not path.startswith("file:"):
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), mounted_path(path)


class _Commit(WriterCommitMessage):
    def __init__(self, files: list[tuple[str, str, int]], groups: dict[str, int]):
        self.files = files  # (staged path, final relative path, data rows)
        self.groups = groups  # group folder -> data rows seen by the task


def _serials(micros: pa.Array) -> pa.Array:
    """Date serials of moments as decimal text with 15 fraction digits.

    Computed with integers, so reading the text back as a decimal recovers
    the exact microsecond (a shortest double text can be off by one).
    """
    moments = micros.to_numpy(zero_copy_only=False) if not micros.null_count else micros.fill_null(0).to_numpy()
    days, rest = np.divmod(moments, _MICROS_PER_DAY)
    fraction = (rest * 312_500 + 13) // 27  # rest * 10 ** 15 / _MICROS_PER_DAY, rounded
    digits = pc.utf8_rtrim(pc.utf8_lpad(pa.array(fraction).cast(pa.string()), 15, "0"), "0")
    text = pc.binary_join_element_wise(pa.array(days + _UNIX_EPOCH_SERIAL).cast(pa.string()), digits, ".")
    text = pc.utf8_rtrim(text, ".")
    return pc.if_else(micros.is_valid(), text, None)


# Texts that may need escaping in XML: more than fmt.escape_text changes, never less.
_TO_ESCAPE = r"[\x00-\x08\x0b-\x1f&<>\x{fffe}\x{ffff}]|_x[0-9A-Fa-f]{4}_"


def _escaped(texts: pa.Array) -> pa.Array:
    odd = pc.match_substring_regex(texts, _TO_ESCAPE).fill_null(False)
    if not odd.true_count:
        return texts
    return pc.replace_with_mask(texts, odd, pa.array([fmt.escape_text(t) for t in texts.filter(odd).to_pylist()], texts.type))


# Rows that are encoded at once.
ROWS_PER_BLOCK = 2_000


class _Writer(DataSourceArrowWriter):
    def __init__(self, options: dict, schema: T.StructType):
        self.path = options["path"].rstrip("/")
        self.max_rows = int(options.get("max_rows", SHEET_DATA_ROW_LIMIT))
        self.sheet_name = options.get("sheet_name", "Sheet1")
        self.group_col = options.get("group_col")
        self.marker_col = options.get("marker_col")
        self.report = options.get("report")
        self.as_cells = options.get("as_cells") == "true"
        headers = json.loads(options.get("headers", "{}"))
        skip = {self.group_col, self.marker_col}
        self.fields = [f for f in schema.fields if f.name not in skip]
        self.headers = headers if self.as_cells else [headers.get(f.name, f.name) for f in self.fields]
        self.staging = f"{self.path}/_staging-{uuid.uuid4().hex}"

    # -- executors ---------------------------------------------------------

    def _encoded(self, values: pa.Array, kind: T.DataType) -> tuple[str, pa.Array, str]:
        """What stands before, in and after the value of a column's cells."""
        if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
            return f'" s="{fmt.STYLE_DATETIME}"><v>', _serials(values.cast(pa.int64())), "</v></c>"
        if isinstance(kind, T.DateType):
            days = pc.add(values.cast(pa.int32()), _UNIX_EPOCH_SERIAL)
            return f'" s="{fmt.STYLE_DATE}"><v>', days.cast(pa.string()), "</v></c>"
        if isinstance(kind, T.BooleanType):
            return '" t="b"><v>', pc.if_else(values, "1", "0"), "</v></c>"
        if isinstance(kind, T.IntegralType):
            return '"><v>', values.cast(pa.string()), "</v></c>"
        if isinstance(kind, T.NumericType):
            numbers = [None if v is None or not math.isfinite(v) else repr(float(v)) for v in values.to_pylist()]
            return '"><v>', pa.array(numbers, pa.string()), "</v></c>"
        return ('" t="inlineStr"><is><t xml:space="preserve">', _escaped(values.cast(pa.string())), "</t></is></c>")

    def _rows_xml(self, block: pa.RecordBatch, first_row: int) -> str:
        """The rows of ``block`` as a sheet stores them, numbered from ``first_row``; null is a blank."""
        number = pa.array(np.arange(first_row, first_row + block.num_rows)).cast(pa.string())
        parts = ['<row r="', number, '">']
        for i, f in enumerate(self.fields):
            before, text, after = self._encoded(block.column(f.name), f.dataType)
            cell = pc.binary_join_element_wise(f'<c r="{fmt.column_letters(i + 1)}', number, before, text, after, "")
            parts.append(cell.fill_null(""))
        return "".join(pc.binary_join_element_wise(*parts, "</row>", "").to_pylist())

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Commit:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part, attempt = ctx.partitionId(), ctx.attemptNumber()
        fs, staging = _fs(self.staging)
        files: list[tuple[str, str, int]] = []
        groups: dict[str, int] = {}
        open_group: str | None = None
        writer = stream = None
        seq = 0

        def close():
            nonlocal writer, stream
            if writer is not None:
                writer.close()
                stream.close()
                writer = stream = None

        def start(group: str):
            nonlocal writer, stream, seq, open_group
            close()
            folder = f"{group}/" if group else ""
            name = f"part-{part:05d}-{seq:05d}.xlsx"
            staged = f"{staging}/{folder}{name}.attempt-{attempt}"
            fs.create_dir(f"{staging}/{folder}".rstrip("/"), recursive=True)
            stream = fs.open_output_stream(staged)
            writer = fmt.SheetWriter(stream, self.sheet_name, self.headers)
            files.append((staged, f"{folder}{name}", 0))
            seq += 1
            open_group = group

        def count(n: int):
            staged, final, before = files[-1]
            files[-1] = (staged, final, before + n)
            groups[open_group] += n

        def write_cells(group: str, cells: list[dict], head: bool):
            if head:
                named = {c["place"]: c["text"] for c in cells}
                self.headers = [named.get(place, "") for place in range(1, max(named) + 1)]
                start(group)
                groups[group] += 1  # the group has its workbook, even if no row follows
                return
            if writer is None or group != open_group or writer.rows >= self.max_rows:
                start(group)
            placed = sorted((c["place"], c["text"]) for c in cells)
            writer.write_row([fmt.text_cell(writer.ref(place - 1), text) for place, text in placed])
            count(1)

        def write_block(group: str, rows: pa.RecordBatch):
            at = 0
            while at < rows.num_rows:
                if writer is None or group != open_group or writer.rows >= self.max_rows:
                    start(group)
                block = rows.slice(at, min(ROWS_PER_BLOCK, self.max_rows - writer.rows))
                writer.write_rows(self._rows_xml(block, writer.next_row), block.num_rows)
                count(block.num_rows)
                at += block.num_rows

        for batch in iterator:
            folders = [self._group_folder(v) for v in batch.column(self.group_col).cast(pa.string()).to_pylist()
                       ] if self.group_col else [""] * batch.num_rows
            for folder in dict.fromkeys(folders):
                groups.setdefault(folder, 0)
            marks = batch.column(self.marker_col).fill_null(False).to_pylist() if self.marker_col else [False] * batch.num_rows
            if self.as_cells:
                for row in zip(folders, batch.column(self.fields[0].name).to_pylist(), marks):
                    write_cells(*row)
                continue
            at = 0
            for (folder, marked), alike in itertools.groupby(zip(folders, marks)):
                n = sum(1 for _ in alike)
                if not marked:
                    write_block(folder, batch.slice(at, n))
                at += n
        close()
        return _Commit(files, groups)

    def _group_folder(self, value) -> str:
        return f"{self.group_col}={'__null__' if value is None else value}"

    # -- driver ------------------------------------------------------------

    def commit(self, messages: list[_Commit | None]) -> None:
        fs, root = _fs(self.path)
        _, staging = _fs(self.staging)
        total: dict[str, int] = {}
        for m in messages:
            if m is None:
                continue
            for staged, final, _ in m.files:
                target = f"{root}/{final}"
                fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                fs.move(staged, target)
            for g, n in m.groups.items():
                total[g] = total.get(g, 0) + n
        if not self.group_col and not total.get("", 0):
            total.setdefault("", 0)
        for group, n in total.items():
            if n == 0:
                self._header_only(fs, f"{root}/{group}".rstrip("/"))
        if self.report:
            written = [(final, n) for m in messages if m is not None for _, final, n in m.files]
            written += [(f"{group}/{EMPTY_WORKBOOK}".lstrip("/"), 0) for group, n in total.items() if n == 0]
            report_fs, report = _fs(self.report)
            report_fs.create_dir(report.rsplit("/", 1)[0], recursive=True)
            with report_fs.open_output_stream(report) as out:
                out.write("".join(json.dumps({"workbook": w, "rows_written": n}) + "\n" for w, n in written).encode())
        self._drop_staging(fs, staging)

    def _header_only(self, fs, folder: str) -> None:
        fs.create_dir(folder, recursive=True)
        with fs.open_output_stream(f"{folder}/{EMPTY_WORKBOOK}") as out:
            fmt.SheetWriter(out, self.sheet_name, self.headers).close()

    def abort(self, messages: list[_Commit | None]) -> None:
        fs, staging = _fs(self.staging)
        self._drop_staging(fs, staging)

    @staticmethod
    def _drop_staging(fs, staging: str) -> None:
        # The staging folder was created by this job under a fresh random
        # name; removing it discards the files of failed task attempts.
        from pyarrow import fs as pafs

        if fs.get_file_info(staging).type != pafs.FileType.NotFound:
            fs.delete_dir(staging)


class WorkbookDataSource(DataSource):
    """Writes rows as spreadsheet workbooks: one sheet, a header row, no index.

    Options: ``path`` (output folder), ``max_rows`` (data rows per workbook,
    at most the sheet limit), ``headers`` (JSON map of column to header),
    ``sheet_name``, ``group_col`` (one sub-folder per value) and
    ``marker_col`` (rows flagged there only announce a group, so an empty
    group still gets a header-only workbook). Text is always a text cell,
    timestamps are date-time cells (zoned ones in UTC) and null is a blank.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: T.StructType, overwrite: bool) -> _Writer:
        return _Writer(self.options, schema)


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(WorkbookDataSource)


def write_workbooks(
    df: DataFrame, path: str, headers: dict[str, str] | None = None,
    max_rows: int = SHEET_DATA_ROW_LIMIT, group_col: str | None = None,
    marker_col: str | None = None, sheet_name: str = "Sheet1", order_by: list[str] | None = None, report: str | None = None,
) -> None:
    """Writes ``df`` as workbooks under ``path`` (a new folder).

    ``order_by`` sorts the rows inside each task before writing, so every
    workbook lists its rows in that order without a global sort. ``report``
    names a JSON-lines file to be written with each workbook's path below
    ``path`` and its number of data rows.
    """
    if not 0 < max_rows <= SHEET_DATA_ROW_LIMIT:
        raise ValueError(f"max_rows must lie in 1..{SHEET_DATA_ROW_LIMIT}")
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    register(df.sparkSession)
    writer = (
        df.write.format(FORMAT).mode("append")
        .option("path", path).option("max_rows", str(max_rows))
        .option("headers", json.dumps(headers or {})).option("sheet_name", sheet_name)
    )
    if report:
        writer = writer.option("report", report)
    if group_col:
        writer = writer.option("group_col", group_col)
    if marker_col:
        writer = writer.option("marker_col", marker_col)
    writer.save()


def write_sheet_rows(rows: DataFrame, path: str, headers: list[str] | None = None) -> None:
    """Writes text cells as workbooks whose columns need not be known as columns of ``rows``.

    ``rows`` holds one sheet row each: ``cells``, an array of (``place``,
    ``text``) with places from 1. With ``headers`` all workbooks have these
    columns. Without, ``rows`` also has ``workbook`` and ``source_row``: each
    workbook gets a file of its own, and its row 1 holds its headers.
    """
    register(rows.sparkSession)
    writer = (rows.select("cells") if headers is not None else rows.repartition("workbook").sortWithinPartitions(
        "workbook", "source_row").select("cells", "workbook", (F.col("source_row") == 1).alias("_head")))
    options = {"path": path, "as_cells": "true", "headers": json.dumps(headers or [])}
    if headers is None:
        options |= {"group_col": "workbook", "marker_col": "_head"}
    writer.write.format(FORMAT).mode("append").options(**options).save()


def read_workbook_cells(spark: SparkSession, path: str) -> DataFrame:
    """Stored cells of every ``.xlsx`` file under ``path`` (``CELL_SCHEMA``).

    Each file is decoded inside one task; a workbook cannot be split, so
    parallelism is the number of files. A corrupt archive fails the job with
    the file's path.
    """
    return cells_of_files(_workbook_files(spark, path))


def _workbook_files(spark: SparkSession, path: str) -> DataFrame:
    ship_package(spark)
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
    )


def workbook_cell_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stored cells of ``.xlsx`` files as they arrive under ``path`` (a stream)."""
    ship_package(spark)
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return cells_of_files(reader.load(path))


def path_below(column: str, folder: str) -> Column:
    """A file's path below ``folder``, however the listing spells the folder's scheme."""
    plain = re.sub(r"^[a-z0-9]+:/*", "/", folder).rstrip("/")
    return F.regexp_replace(column, "^.*?" + re.escape(plain) + "/+", "")


def uploaded_cell_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Like :func:`workbook_cell_stream`, each workbook named by its path below ``folder``."""
    cells = workbook_cell_stream(spark, folder, files_per_batch)
    return cells.withColumn("workbook", path_below("workbook", folder))


def cells_of_files(files: DataFrame) -> DataFrame:
    """Decodes ``binaryFile`` rows (``path``, ``content``) into stored cells, one task per file batch."""
    files = files.select("path", "content")
    names = CELL_SCHEMA.fieldNames()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p, data in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    cells = ((p, *cell) for cell in _with_blank_first_sheet(fmt.read_cells(data)))
                    while rows := list(itertools.islice(cells, CELLS_PER_BATCH)):
                        cols = list(zip(*rows))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(cols[i], type=_ARROW_CELL_TYPES[i]) for i in range(len(names))], names=names)
                except (KeyError, ValueError, IndexError, ET.ParseError, zipfile.BadZipFile) as exc:
                    raise ValueError(f"cannot read workbook {p}: {exc}") from exc

    return files.mapInArrow(decode, CELL_SCHEMA)


SHEET_ROW_SCHEMA = T.StructType([
    T.StructField("workbook", T.StringType()), T.StructField("date1904", T.BooleanType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StructType([
        T.StructField("cell_type", T.StringType()), T.StructField("value", T.StringType()),
        T.StructField("date_style", T.BooleanType())])))])


def read_sheet_rows(spark: SparkSession, path: str, headers_only: bool = False) -> DataFrame:
    """Rows of the first sheet of every ``.xlsx`` file under ``path`` (``SHEET_ROW_SCHEMA``).

    ``cells`` holds a row's cells by position, null where they are blank. Rows
    come out whole, so nothing has to be shuffled to put them together. A
    workbook without any row gives one empty row. With ``headers_only`` each
    file is read up to its first row.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p, data in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    rows = fmt.read_rows(data, first_sheet_only=True)
                    block = list(itertools.islice(rows, 1 if headers_only else ROWS_PER_BLOCK)) or [(False, 0, None, 1, [])]
                    while block:
                        yield _sheet_row_batch(p, block)
                        block = [] if headers_only else list(itertools.islice(rows, ROWS_PER_BLOCK))
                except (KeyError, ValueError, IndexError, ET.ParseError, zipfile.BadZipFile, zlib.error) as exc:
                    raise ValueError(f"cannot read workbook {p}: {exc}") from exc

    return _workbook_files(spark, path).select("path", "content").mapInArrow(decode, SHEET_ROW_SCHEMA)


def _sheet_row_batch(workbook: str, rows: list[tuple]) -> pa.RecordBatch:
    placed: list[tuple | None] = []
    ends = [0]
    for *_, cells in rows:
        start = len(placed)
        for cell in cells:
            blank = start + cell[0] - 1 - len(placed)
            if blank:
                placed.extend([None] * blank)
            placed.append(cell)
        ends.append(len(placed))
    parts = [pa.array([c and c[i] for c in placed], kind) for i, kind in ((1, pa.string()), (2, pa.string()), (4, pa.bool_()))]
    cells = pa.StructArray.from_arrays(parts, ["cell_type", "value", "date_style"], mask=parts[0].is_null())
    return pa.RecordBatch.from_arrays([
        pa.repeat(workbook, len(rows)), pa.array([r[0] for r in rows]), pa.array([r[3] for r in rows], pa.int32()),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), cells)], names=SHEET_ROW_SCHEMA.fieldNames())


def sheet_row_texts(rows: DataFrame) -> DataFrame:
    """``(workbook, row_num, text)`` for :func:`read_sheet_rows`: an empty text where a reader sees any in the row, else null."""
    number = F.exists("cells", lambda c: (c.cell_type == "n") & ~c.date_style & c.value.rlike(r"^\d{1,15}$"))  # the usual case, cheap to see
    shown = F.exists("cells", lambda c: decoded_cell_text(c.cell_type, c.value, c.date_style, F.col("date1904")).isNotNull())
    return rows.select("workbook", "row_num", F.when(number | shown, F.lit("")).alias("text"))


def _with_blank_first_sheet(cells: Iterator[tuple]) -> Iterator[tuple]:
    """The cells, after one empty cell if the first sheet has none.

    A blank sheet then still counts as the workbook's first sheet: one without headers.
    """
    first = next(cells, None)
    if first is None or first[1] > 0:
        yield (first[0] if first else False, 0, None, 1, 1, "n", None, None, False)
    if first is not None:
        yield first
        yield from cells


# Parsed cells that a task holds at once.
CELLS_PER_BATCH = 50_000

_ARROW_CELL_TYPES = [
    pa.string(), pa.bool_(), pa.int32(), pa.string(), pa.int32(), pa.int32(),
    pa.string(), pa.string(), pa.string(), pa.bool_(),
]


def read_workbook_rows(cells: DataFrame, schema: T.StructType, headers: dict[str, str] | None = None) -> DataFrame:
    """Rows of workbooks written by :func:`write_workbooks`, typed by ``schema``.

    Columns are found by header (``headers`` maps a column to its header,
    default the column name). Date-styled numbers become timestamps to the
    microsecond; zoned timestamps are read as UTC. One row per sheet row
    holding a value; ``_source_file`` and ``_source_row`` tell where it was.
    """
    headers = headers or {}
    text = decoded_cell_text(F.col("cell_type"), F.col("value"), F.col("date_style"), F.col("date1904"))
    first = first_sheet_cells(cells).select(
        "workbook", "row_num", "col_num", "cell_type", "value", "date_style", "date1904", text.alias("text"))
    head = workbook_headers(first.select("workbook", "row_num", "col_num", "text")).withColumnRenamed(
        "header", "_header")
    body = first.filter(F.col("row_num") >= 2).join(head, ["workbook", "col_num"])
    cell = [F.col(c) for c in ("cell_type", "value", "date_style", "date1904", "text")]
    body = body.withColumns({"_moment": _moment(*cell), "_instant": _instant(*cell)})
    aggs = []
    for f in schema.fields:
        mine = F.col("_header") == F.lit(headers.get(f.name, f.name))
        aggs.append(F.max(F.when(mine, _typed(f.dataType, F.col("text"), F.col("_moment"), F.col("_instant")))).alias(f.name))
    return (
        body.groupBy("workbook", "row_num").agg(*aggs)
        .select(*schema.fieldNames(), F.col("workbook").alias("_source_file"), F.col("row_num").alias("_source_row"))
    )


def _shown(cell: Column) -> Column:
    """Text of one of ``cells``. Other cells than texts are decoded in a lambda, which keeps generated code small."""
    other = F.transform(F.array(cell), lambda c: decoded_cell_text(c.cell_type, c.value, c.date_style, F.col("date1904")))
    return F.when(cell.cell_type.isin("s", "inlineStr", "str"), blank_to_null_once(cell.value)).otherwise(F.get(other, F.lit(0)))


def _moment(cell_type: Column, value: Column, date_style: Column, date1904: Column, text: Column) -> Column:
    return F.when((cell_type == "n") & date_style, serial_to_timestamp(value, date1904)).otherwise(parse_date_text(text))


def _instant(cell_type: Column, value: Column, date_style: Column, date1904: Column, text: Column) -> Column:
    micros = F.round(
        (value.try_cast("decimal(24,15)") - F.lit(_UNIX_EPOCH_SERIAL)) * F.lit(_MICROS_PER_DAY), 0).cast("bigint")
    wall_micros = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), parse_date_text(text))
    return F.timestamp_micros(F.when((cell_type == "n") & date_style, micros).otherwise(wall_micros))


def _typed(t: T.DataType, text: Column, moment: Column, instant: Column) -> Column:
    """A cell's value as type ``t``."""
    if isinstance(t, T.TimestampNTZType):
        return moment
    if isinstance(t, T.TimestampType):
        return instant
    if isinstance(t, T.DateType):
        return moment.cast("date")
    if isinstance(t, T.BooleanType):
        return text == "TRUE"
    return text if isinstance(t, T.StringType) else text.try_cast(t)


def read_exported_rows(spark: SparkSession, path: str, schema: T.StructType, headers: dict[str, str] | None = None) -> DataFrame:
    """Like :func:`read_workbook_rows`, for all workbooks under ``path`` and without a shuffle of their rows.

    The headers are read first; one short row per workbook then tells where
    each column stands.
    """
    headers = headers or {}
    heads = read_sheet_rows(spark, path, headers_only=True).where("row_num = 1").select(
        "workbook", "row_num", "date1904", F.posexplode("cells").alias("_at", "c"))
    text = decoded_cell_text(F.col("c.cell_type"), F.col("c.value"), F.col("c.date_style"), F.col("date1904"))
    found = workbook_headers(heads.select("workbook", "row_num", (F.col("_at") + 1).alias("col_num"), text.alias("text")))
    places = found.groupBy("workbook").agg(*(
        F.max(F.when(F.col("header") == headers.get(f.name, f.name), F.col("col_num") - 1)).alias(f"_at{i}")
        for i, f in enumerate(schema.fields)))
    rows = read_sheet_rows(spark, path).where("row_num >= 2 and size(cells) > 0").join(F.broadcast(places), "workbook")
    values = []
    for i, f in enumerate(schema.fields):
        cell = F.get("cells", F.col(f"_at{i}"))
        text = _shown(cell)
        parts = (cell.cell_type, cell.value, cell.date_style, F.col("date1904"), text)
        values.append(_typed(f.dataType, text, _moment(*parts), _instant(*parts)).alias(f.name))
    return rows.select(*values, F.col("workbook").alias("_source_file"), F.col("row_num").alias("_source_row"))


def read_workbooks(
    spark: SparkSession, path: str, schema: T.StructType | None = None,
    rename: dict[str, str] | None = None, with_source: bool = False,
) -> DataFrame:
    """Every ``.xlsx`` workbook under ``path`` as one table, aligned by header.

    The first sheet of each workbook is read, row 1 holding the headers
    (blank ones named ``Unnamed: N``, repeats ``x.1``, ``x.2``). ``rename``
    maps a header to a column name. Without ``schema`` a first distributed
    pass gathers the distinct headers and every column is text; with one, the
    columns are typed as in :func:`read_workbook_rows`. ``with_source`` keeps
    ``_source_file`` and ``_source_row``.
    """
    rename = rename or {}
    cells = read_workbook_cells(spark, path)
    if schema is None:
        text = decoded_cell_text(F.col("cell_type"), F.col("value"), F.col("date_style"), F.col("date1904"))
        stored = cells.filter(F.col("value").isNotNull())
        decoded = first_sheet_cells(stored).select("workbook", "row_num", "col_num", text.alias("text"))
        found = (
            workbook_headers(decoded).groupBy("header").agg(F.min("col_num").alias("_pos"))
            .orderBy("_pos", "header").collect()
        )
        schema = T.StructType([T.StructField(rename.get(r["header"], r["header"]), T.StringType()) for r in found])
    headers = {rename.get(h, h): h for h in rename} | {f.name: f.name for f in schema.fields if f.name not in
                                                       set(rename.values())}
    out = read_workbook_rows(cells, schema, headers)
    return out if with_source else out.drop("_source_file", "_source_row")
