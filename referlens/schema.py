"""Canonical names, source headers and the filter parameters of a view."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Spreadsheet header of each required column, keyed by its canonical name.
SOURCE_HEADERS = {
    "created_at": "Created_referido",
    "installed_at": "instalaciones_tiempo_kustomer",
    "phone": "phone_referido",
    "referral_code": "codigo_referidos",
    "subscription_status": "suscripcion_status",
    "install_valid": "instal_valid (from suscripciones)",
    "site_state": "state_stepper (from Site)",
    "referrer_name": "nombre_del_cliente_referidor",
}

# Column name of each required column in exported sheet tables, where headers
# are lower-cased and " (from X)" becomes "_from_x".
EXPORT_COLUMNS = {
    "created_at": "created_referido",
    "installed_at": "instalaciones_tiempo_kustomer",
    "phone": "phone_referido",
    "referral_code": "codigo_referidos",
    "subscription_status": "suscripcion_status",
    "install_valid": "instal_valid_from_suscripciones",
    "site_state": "state_stepper_from_site",
    "referrer_name": "nombre_del_cliente_referidor",
}

CANONICAL_COLUMNS = list(SOURCE_HEADERS)

# The three columns users can pick values from.
FACETS = ["subscription_status", "install_valid", "site_state"]

DATE_COLUMNS = ["created_at", "installed_at"]

# Cell texts that spreadsheet readers treat as a missing value.
MISSING_TOKENS = [
    "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "NaN", "-NaN", "nan", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Largest number of data rows one worksheet can hold below its header row.
SHEET_DATA_ROW_LIMIT = 1_048_575

LANDED_SCHEMA = T.StructType([
    T.StructField("referral_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("installed_at", T.TimestampNTZType()),
    T.StructField("phone", T.StringType()),
    T.StructField("referral_code", T.StringType()),
    T.StructField("subscription_status", T.StringType()),
    T.StructField("install_valid", T.StringType()),
    T.StructField("site_state", T.StringType()),
    T.StructField("referrer_name", T.StringType()),
    T.StructField("email_referido", T.StringType()),
    T.StructField("ciudad", T.StringType()),
    T.StructField("notas", T.StringType()),
])
LANDED_COLUMNS = LANDED_SCHEMA.fieldNames()

# Folder column of a stored landed table: first day of the creation month.
# Date predicates on ``created_at`` do not skip Parquet data for zone-less
# timestamps, so stored tables are laid out by month and date filters add the
# implied month predicate when this column is present.
CREATED_MONTH = "created_month"

# Declared schema of an exported referral sheet table, as it is stored.
EXPORT_SCHEMA = T.StructType([
    T.StructField("referral_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("created_referido", T.StringType()),
    T.StructField("instalaciones_tiempo_kustomer", T.StringType()),
    T.StructField("phone_referido", T.DoubleType()),
    T.StructField("codigo_referidos", T.StringType()),
    T.StructField("suscripcion_status", T.StringType()),
    T.StructField("instal_valid_from_suscripciones", T.StringType()),
    T.StructField("state_stepper_from_site", T.StringType()),
    T.StructField("nombre_del_cliente_referidor", T.StringType()),
    T.StructField("email_referido", T.StringType()),
    T.StructField("ciudad", T.StringType()),
    T.StructField("notas", T.StringType()),
])

# Columns of rows landed from uploaded workbooks.
WORKBOOK_ROW_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("installed_at", T.TimestampNTZType()),
    T.StructField("phone", T.StringType()),
    T.StructField("referral_code", T.StringType()),
    T.StructField("subscription_status", T.StringType()),
    T.StructField("install_valid", T.StringType()),
    T.StructField("site_state", T.StringType()),
    T.StructField("referrer_name", T.StringType()),
])

# Stored cells of a workbook, one row per cell, as the workbook reader emits them.
CELL_SCHEMA = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("date1904", T.BooleanType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("col_num", T.IntegerType()),
    T.StructField("cell_type", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("formula", T.StringType()),
    T.StructField("date_style", T.BooleanType()),
])


def export_header(name: str) -> str:
    """Spreadsheet header written for a landed column."""
    return SOURCE_HEADERS.get(name, name)


@dataclass(frozen=True)
class ReferralFilter:
    """The choices of one dashboard view.

    ``start`` and ``end`` are creation days; a missing one defaults to the
    earliest or latest creation day in the data. The end bound is midnight at
    the start of the end day unless ``whole_end_day`` is set. For each facet
    list, ``None`` or an empty list means no test; a ``None`` element selects
    rows whose value is missing.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    status_in: tuple[str | None, ...] | None = None
    valid_in: tuple[str | None, ...] | None = None
    site_in: tuple[str | None, ...] | None = None
    whole_end_day: bool = False
    counts_in: tuple[int, ...] | None = field(default=None)

    def facet_choices(self) -> dict[str, tuple[str | None, ...] | None]:
        return {
            "subscription_status": self.status_in,
            "install_valid": self.valid_in,
            "site_state": self.site_in,
        }
