"""Decoding of stored workbook cells into the text or moment a reader sees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from referlens.functions.cleaning import blank_to_null_once, number_text

# Day zero of the two spreadsheet date systems.
EPOCH_1900 = "1899-12-30 00:00:00"
EPOCH_1904 = "1904-01-01 00:00:00"

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_DAY = 86_400


def _epoch(date1904: Column) -> Column:
    return F.when(date1904, F.lit(EPOCH_1904)).otherwise(F.lit(EPOCH_1900)).cast("timestamp_ntz")


def serial_to_timestamp(value: Column, date1904: Column, unit: str = "MICROSECOND") -> Column:
    """Zone-less moment of a date serial number, rounded to ``unit``.

    The serial text is multiplied exactly (decimal arithmetic), so a moment
    written with microseconds reads back unchanged.
    """
    per_day = _MICROS_PER_DAY if unit == "MICROSECOND" else _SECONDS_PER_DAY
    serial = value.try_cast("decimal(24,15)")
    amount = F.round(serial * F.lit(per_day).cast("decimal(12,0)"), 0).cast("bigint")
    return F.timestamp_add(unit, amount, _epoch(date1904))


def moment_text(ts: Column) -> Column:
    """'YYYY-MM-DD' at midnight, else 'YYYY-MM-DD HH:MM:SS'."""
    return F.when(
        F.date_format(ts, "HH:mm:ss") == "00:00:00", F.date_format(ts, "yyyy-MM-dd")
    ).otherwise(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"))


def decoded_cell_text(
    cell_type: Column, value: Column, date_style: Column, date1904: Column
) -> Column:
    """Text of a stored cell as a spreadsheet reader shows it.

    Errors are null, booleans are TRUE/FALSE, text and formula results are
    kept, date-styled numbers become a date (or date and time, to the second)
    and other numbers become plain decimal text. Blank text and missing-value
    tokens end up null.
    """
    number = value.try_cast("double")
    text = (
        F.when(cell_type == "e", F.lit(None).cast("string"))
        .when(cell_type == "b", F.when(value == "1", "TRUE").when(value == "0", "FALSE"))
        .when(cell_type.isin("s", "inlineStr", "str"), value)
        .when((cell_type == "n") & date_style,
              moment_text(serial_to_timestamp(value, date1904, "SECOND")))
        .when(cell_type == "n", number_text(number))
        .otherwise(value)
    )
    return blank_to_null_once(text)
