"""Profiling and filtering of landed referrals.

Date bounds are zone-less: a creation day becomes midnight of that day, and
the end bound is midnight at the start of the end day unless the whole end
day is asked for. Undated rows never pass a date filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from referlens.schema import CREATED_MONTH, FACETS, ReferralFilter


def midnight(day: dt.date | dt.datetime | str) -> Column:
    """Zone-less timestamp literal at midnight of ``day``."""
    if isinstance(day, dt.datetime):
        day = day.date()
    text = day if isinstance(day, str) else day.isoformat()
    return F.lit(text).cast("date").cast("timestamp_ntz")


def day_start(ts: Column) -> Column:
    """A timestamp cut back to midnight of its day, staying zone-less."""
    return ts.cast("date").cast("timestamp_ntz")


def date_bounds(df: DataFrame, col: str = "created_at") -> DataFrame:
    """One row: earliest and latest non-null value of ``col``."""
    return df.agg(F.min(col).alias("min_date"), F.max(col).alias("max_date"))


def resolve_window(
    df: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
    col: str = "created_at",
) -> DataFrame:
    """One row ``(window_start, window_end)``.

    A given bound is midnight of that day; a missing one is the earliest or
    latest creation day in the data at midnight, or null without dated rows.
    """
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    lo = midnight(start) if start is not None else day_start(F.col("lo"))
    hi = midnight(end) if end is not None else day_start(F.col("hi"))
    return bounds.select(lo.alias("window_start"), hi.alias("window_end"))


def _window_days(df: DataFrame, spec: ReferralFilter, col: str) -> tuple[object, object]:
    """Bounds of the filter as dates, reading the data only for a missing bound.

    The aggregate returns a single row, and turning it into literals keeps
    the date predicate pushed down into the scan.
    """
    start, end = spec.start, spec.end
    if start is None or end is None:
        row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
        if start is None:
            start = row["lo"].date() if row["lo"] is not None else None
        if end is None:
            end = row["hi"].date() if row["hi"] is not None else None
    return start, end


def filter_date_range(
    df: DataFrame, start: dt.date | None, end: dt.date | None,
    whole_end_day: bool = False, col: str = "created_at",
) -> DataFrame:
    """Rows whose ``col`` lies between the bounds, both inclusive.

    With ``whole_end_day`` every time on the end day passes. A null bound (no
    dated rows) or a null value never passes; a start after the end keeps
    nothing. Rows of a stored landed table carrying its month folder column
    also get the implied month range, which prunes whole folders.
    """
    if start is None or end is None:
        return df.filter(F.lit(False))
    c = F.col(col)
    lo = midnight(start)
    last_day = end + dt.timedelta(days=1) if whole_end_day else end
    if whole_end_day:
        cond = (c >= lo) & (c < midnight(last_day))
    else:
        cond = c.between(lo, midnight(end))
    if col == "created_at" and CREATED_MONTH in df.columns:
        first = F.lit(start.replace(day=1).isoformat()).cast("date")
        final = F.lit(last_day.replace(day=1).isoformat()).cast("date")
        cond = cond & F.col(CREATED_MONTH).between(first, final)
    return df.filter(cond)


def in_values(c: Column, values: Sequence[object] | None) -> Column | None:
    """Membership test where a ``None`` element matches missing values.

    Returns ``None`` for a null or empty selection, meaning no test.
    """
    if not values:
        return None
    present = list(dict.fromkeys(v for v in values if v is not None))
    cond = c.isin(present) if present else None
    if any(v is None for v in values):
        cond = c.isNull() if cond is None else (cond | c.isNull())
    return cond


def filter_in(df: DataFrame, col: str, values: Sequence[object] | None) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly; empty keeps all."""
    cond = in_values(F.col(col), values)
    return df if cond is None else df.filter(cond)


def filter_referrals(df: DataFrame, spec: ReferralFilter, col: str = "created_at") -> DataFrame:
    """The detail query: the date window and the three facet tests.

    Catalyst fuses the tests into one filter and pushes the comparable ones
    into the Parquet scan.
    """
    start, end = _window_days(df, spec, col)
    out = filter_date_range(df, start, end, spec.whole_end_day, col)
    for facet, values in spec.facet_choices().items():
        out = filter_in(out, facet, values)
    return out


def passes(spec: ReferralFilter) -> Column:
    """Whether a row is one that :func:`filter_referrals` keeps, for a view with both bounds; never null."""
    end = midnight(spec.end + dt.timedelta(days=1)) - F.expr("interval 1 microsecond") if spec.whole_end_day else midnight(spec.end)
    cond = F.col("created_at").between(midnight(spec.start), end)
    for facet, values in spec.facet_choices().items():
        test = in_values(F.col(facet), values)
        cond = cond if test is None else cond & test
    return F.coalesce(cond, F.lit(False))


def facet_values(df: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Distinct ``(facet, value)`` pairs over ``df``, null included, in one scan."""
    return unpivot_facets(df, facets).distinct()


def facet_value_counts(df: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Rows per ``(facet, value)``, null a value of its own."""
    return unpivot_facets(df, facets).groupBy("facet", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def unpivot_facets(df: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """``(facet, value)`` rows, one per facet of every row, values as text."""
    cols = [F.col(f).cast("string").alias(f) for f in facets]
    return df.select(*cols).unpivot([], list(facets), "facet", "value")


def facet_combination_counts(df: DataFrame) -> DataFrame:
    """Rows for every combination of facet values, each facet held at one value or left open.

    ``all_statuses``, ``all_valids`` and ``all_sites`` mark the facets left open,
    which tells them from missing values: both are null.
    """
    open_facets = dict(zip(("all_statuses", "all_valids", "all_sites"), FACETS, strict=True))
    return df.cube(*FACETS).agg(
        *((F.grouping(facet) == 1).alias(name) for name, facet in open_facets.items()), F.count("*").alias("n_rows"))
