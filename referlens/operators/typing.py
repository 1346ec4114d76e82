"""DataFrame-level typing of date and identifier columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from referlens.functions.cleaning import blank_to_null, date_is_malformed, number_text, parse_date_text


def parse_dates(df: DataFrame, cols: Sequence[str] = ("created_at", "installed_at")) -> DataFrame:
    """Types date-text columns as zone-less timestamps; columns already typed are only cast.

    A malformed date fails the query and names the text. To reject whole
    exports instead, land them with :func:`referlens.sources.exports.land`.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c in cols:
        if isinstance(types[c], T.StringType):
            wrong = F.raise_error(F.concat(F.lit(f"malformed date in {c}: "), F.col(c)))
            out[c] = F.when(date_is_malformed(F.col(c)), wrong).otherwise(parse_date_text(F.col(c)))
        else:
            out[c] = F.col(c).cast("timestamp_ntz")
    return df.withColumns(out)


def stringify_ids(df: DataFrame, cols: Sequence[str] = ("phone", "referral_code")) -> DataFrame:
    """Turns identifier columns into clean text: numbers as plain digits, blanks as null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c in cols:
        if isinstance(types[c], T.NumericType):
            out[c] = number_text(F.col(c).cast("double"))
        else:
            out[c] = blank_to_null(F.col(c).cast("string"))
    return df.withColumns(out)
