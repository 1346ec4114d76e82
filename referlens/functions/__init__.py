"""Column expressions shared by the landing, profiling and workbook jobs."""

from referlens.functions.cleaning import (
    blank_to_null,
    date_is_malformed,
    number_text,
    parse_date_text,
)
from referlens.functions.cells import decoded_cell_text, serial_to_timestamp

__all__ = [
    "blank_to_null",
    "date_is_malformed",
    "decoded_cell_text",
    "number_text",
    "parse_date_text",
    "serial_to_timestamp",
]
