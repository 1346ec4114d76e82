"""Landing of exported referral sheets.

An export file is one sheet saved by the referral tool; its rows are stored
with the sheet's headers as column names and raw, untyped cells. Landing
gives canonical names, maps missing-value texts to null, parses the two date
columns and turns the phone into text. A file holding any malformed date is
rejected whole, so a half-broken export never mixes into the landed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from referlens.functions.cleaning import blank_to_null, date_is_malformed, number_text, parse_date_text
from referlens.schema import EXPORT_COLUMNS, EXPORT_SCHEMA, LANDED_COLUMNS
from referlens.session import spread_scan

_CREATED = EXPORT_COLUMNS["created_at"]
_INSTALLED = EXPORT_COLUMNS["installed_at"]


def with_extra_columns(spark: SparkSession, path: str, known: T.StructType, apart: str = "") -> T.StructType:
    """``known``, followed by all other columns that the Parquet files under ``path`` hold, but for ``apart``."""
    found = spark.read.option("mergeSchema", "true").parquet(path).schema
    return T.StructType([*known.fields, *(f for f in found.fields if f.name not in (*known.names, apart))])


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Exported sheet rows under ``path`` (Parquet).

    The known columns are read with their declared types; any other column
    that the files hold comes after them.
    """
    return spread_scan(spark.read.schema(with_extra_columns(spark, path, EXPORT_SCHEMA)).parquet(path))


def _canonical_exprs(raw: DataFrame) -> list[Column]:
    by_source = {src: canon for canon, src in EXPORT_COLUMNS.items()}
    types = {f.name: f.dataType for f in raw.schema.fields}
    out = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        canon = by_source.get(name, name)
        if canon in ("created_at", "installed_at"):
            out.append(parse_date_text(c).alias(canon))
        elif canon == "phone" and isinstance(types[name], T.NumericType):
            out.append(number_text(c.cast("double")).alias(canon))
        elif name == "source_file":
            out.append(c)
        elif isinstance(types[name], T.StringType):
            out.append(blank_to_null(c).alias(canon))
        else:
            out.append(c.alias(canon))
    return out


def type_rows(raw: DataFrame) -> DataFrame:
    """Canonical names and types for every row, without rejecting any file.

    The eight required columns come first in landed order; other columns pass
    through behind them with missing-value texts mapped to null.
    """
    typed = raw.select(*_canonical_exprs(raw))
    known = [c for c in LANDED_COLUMNS if c in typed.columns]
    extra = [c for c in typed.columns if c not in known]
    return typed.select(*known, *extra)


def with_date_flags(raw: DataFrame) -> DataFrame:
    """Adds ``bad_created`` and ``bad_installed``: the row's own date cell is malformed."""
    return raw.withColumns({
        "bad_created": date_is_malformed(F.col(_CREATED)),
        "bad_installed": date_is_malformed(F.col(_INSTALLED)),
    })


def rejected_files(raw: DataFrame) -> DataFrame:
    """Distinct export files holding at least one malformed date cell.

    Only the file name and the two date columns are scanned; the distinct is
    aggregated map-side, so a file's rows never travel as a group.
    """
    return (
        with_date_flags(raw.select("source_file", _CREATED, _INSTALLED))
        .filter(F.col("bad_created") | F.col("bad_installed"))
        .select("source_file")
        .distinct()
    )


def land(raw: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Landed rows: typed rows of every export file that holds no malformed date.

    ``rejected`` may pass the stored list of rejected files (``source_file``),
    so that they are not looked for again.

    Repeated rows are kept. The rejected-file list is small next to the rows,
    and the anti join lets adaptive execution broadcast it when its measured
    size allows, else it falls back to a shuffled join on ``source_file``.
    """
    typed = type_rows(raw)
    landed = typed.join(rejected_files(raw) if rejected is None else rejected.select("source_file"), on="source_file", how="left_anti")
    return landed.select(*typed.columns)


def land_exports(
    spark: SparkSession, source_path: str, landed_path: str, rejected_path: str,
) -> DataFrame:
    """Writes the landed table and the list of rejected files with bad-cell counts.

    Returns the landed table as read back from ``landed_path``. Both paths must
    be new: existing folders are never overwritten. The writes go through
    Spark's commit protocol, so a lost executor or a retried task never leaves
    partial files behind.
    """
    from referlens.operators.quality import check_dates_by_file

    raw = read_exports(spark, source_path)
    rejected = check_dates_by_file(raw).filter("rejected")
    rejected.write.parquet(rejected_path)
    landed = land(raw, spark.read.schema(rejected.schema).parquet(rejected_path))
    landed.write.parquet(landed_path)
    return spark.read.schema(landed.schema).parquet(landed_path)
