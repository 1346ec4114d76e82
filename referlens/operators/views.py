"""Saved dashboard views evaluated over landed referrals in one pass.

A view holds a creation window and, per facet, a list of chosen values
(null or empty means no test; a null element selects missing values).
Rather than testing every row against every view, each view is expanded
into the exact facet keys it accepts, with a wildcard mask for the facets
it does not test. Every row then probes a hash table of those keys once per
mask in use: an equi-join, so no row is paired with views it cannot match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from referlens.operators.filters import midnight
from referlens.operators.ranking import COUNT, REFERRER
from referlens.schema import CREATED_MONTH

# Facet column of the landed rows and list column of the views, per facet.
FACET_LISTS = {
    "subscription_status": "status_in",
    "install_valid": "valid_in",
    "site_state": "site_in",
}


def _windows(views: DataFrame, landed: DataFrame) -> DataFrame:
    """``views`` with their windows; the data's bounds are read once, if a view needs them."""
    if views.filter("start_date is null or end_date is null").isEmpty():
        lo = hi = None
    else:
        lo, hi = landed.agg(F.min("created_at"), F.max("created_at")).first()
    return views.withColumns({
        "window_start": F.coalesce(F.col("start_date").cast("timestamp_ntz"), _midnight_or_null(lo)),
        "window_end": F.coalesce(F.col("end_date").cast("timestamp_ntz"), _midnight_or_null(hi)),
    })


def _midnight_or_null(moment: dt.datetime | None) -> Column:
    return F.lit(None).cast("timestamp_ntz") if moment is None else midnight(moment)


def view_windows(views: DataFrame, landed: DataFrame) -> DataFrame:
    """``(view_id, window_start, window_end)``: given days at midnight, else data bounds."""
    return _windows(views, landed).select("view_id", "window_start", "window_end")


def _view_keys(views: DataFrame) -> DataFrame:
    """One row per view and accepted facet key: the view's other columns, its wildcard mask and the key."""
    out, mask = views, F.lit(0)
    for bit, (facet, lst) in enumerate(FACET_LISTS.items()):
        wildcard = F.col(lst).isNull() | (F.size(F.col(lst)) == 0)
        mask = mask + F.when(wildcard, F.lit(1 << bit)).otherwise(F.lit(0))
        values = F.when(wildcard, F.array(F.lit(None).cast("string"))).otherwise(F.array_distinct(F.col(lst)))
        out = out.withColumn(f"_k_{facet}", values)
    out = out.withColumn("_mask", mask)
    for facet in FACET_LISTS:
        out = out.withColumn(f"_k_{facet}", F.explode(F.col(f"_k_{facet}")))
    return out.drop(*FACET_LISTS.values())


def _probed(rows: DataFrame, keys: DataFrame, masks: list[int], on: list[str]) -> DataFrame:
    """``rows`` joined with the view ``keys`` whose facets they meet, and which agree in the columns ``on``."""
    probes = rows.withColumn("_mask", F.explode(F.array(*[F.lit(m) for m in sorted(masks)]).cast("array<int>")))
    for bit, facet in enumerate(FACET_LISTS):
        held = F.when((F.col("_mask").bitwiseAND(1 << bit)) != 0, F.lit(None).cast("string")).otherwise(F.col(facet))
        probes = probes.withColumn(f"_p_{facet}", held)
    cond = [probes[c] == keys[c] for c in ("_mask", *on)]
    cond += [probes[f"_p_{f}"].eqNullSafe(keys[f"_k_{f}"]) for f in FACET_LISTS]
    return probes.join(keys, cond).drop(*(keys[c] for c in ("_mask", *on)))


def facet_matches(views: DataFrame, rows: DataFrame, on: list[str], columns: list[str]) -> DataFrame:
    """``view_id`` plus ``columns`` of every row, once per view whose facet lists it meets.

    View and row must also agree in the columns ``on``.
    """
    keys = _view_keys(views.select("view_id", *FACET_LISTS.values(), *on))
    masks = keys.agg(F.collect_set("_mask")).first()[0]
    return _probed(rows.select(*dict.fromkeys([*columns, *on, *FACET_LISTS])), keys, masks, on).select("view_id", *columns)


def view_matches(views: DataFrame, landed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``view_id`` plus ``columns`` of every landed row, once per view it matches.

    A row matches a view when its creation time lies inside the view's
    window (both ends inclusive, null never passing) and each tested facet
    equals one of the chosen values exactly. Whether the keys are broadcast is
    left to the planner, which knows their size.
    """
    columns = [c for c in landed.columns if c != CREATED_MONTH] if columns is None else columns
    keys = _view_keys(_windows(views, landed).select("view_id", "window_start", "window_end", *FACET_LISTS.values()))
    # At most eight wildcard masks exist; only those in use are probed. The
    # span of all windows prunes the month folders of a stored landed table.
    masks, first, last = keys.agg(F.collect_set("_mask"), F.min("window_start"), F.max("window_end")).first()
    if CREATED_MONTH in landed.columns and first is not None and last is not None:
        months = (F.lit(day.date().replace(day=1).isoformat()).cast("date") for day in (first, last))
        landed = landed.filter(F.col(CREATED_MONTH).between(*months))
    needed = list(dict.fromkeys([*columns, "created_at", *FACET_LISTS]))
    return (
        _probed(landed.select(*needed), keys, masks, [])
        .filter(F.col("created_at").between(F.col("window_start"), F.col("window_end")))
        .select("view_id", *columns)
    )


def view_row_counts(views: DataFrame, matches: DataFrame) -> DataFrame:
    """Matching rows per view, views matching nothing included with 0."""
    counts = matches.groupBy("view_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        views.select("view_id").join(counts, "view_id", "left")
        .select("view_id", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
    )


def view_referrer_counts(views: DataFrame, matches: DataFrame, apply_count_filter: bool = True) -> DataFrame:
    """Per view and named referrer, the matching rows; then the view's own count filter."""
    counts = (
        matches.filter(F.col(REFERRER).isNotNull())
        .groupBy("view_id", REFERRER)
        .agg(F.count(F.lit(1)).alias(COUNT))
    )
    if not apply_count_filter:
        return counts
    chosen = views.select("view_id", "count_in")
    keep = (
        F.col("count_in").isNull() | (F.size("count_in") == 0)
        | F.array_contains(F.col("count_in"), F.col(COUNT))
    )
    return counts.join(chosen, "view_id").filter(keep).select("view_id", REFERRER, COUNT)


def view_count_values(views: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct referral counts each view offers before its count filter."""
    return view_referrer_counts(views, matches, apply_count_filter=False).select("view_id", COUNT).distinct()


def view_overlap(views: DataFrame, landed: DataFrame) -> DataFrame:
    """Pairs of views that choose the same facet values, and whether they select the same rows.

    Such views differ in their windows only. They select the same rows exactly
    if each selects as many as a third view over the days that both share.
    """
    chosen = F.to_json(F.array(*(
        F.sort_array(F.array_distinct(F.coalesce(F.col(c), F.array().cast("array<string>")))) for c in FACET_LISTS.values())))
    dated = _windows(views, landed).select(
        "view_id", *FACET_LISTS.values(), F.col("window_start").cast("date").alias("start_date"),
        F.col("window_end").cast("date").alias("end_date"), chosen.alias("_chosen"))
    a, b = dated.alias("a"), dated.alias("b")
    pairs = a.join(b, (F.col("a._chosen") == F.col("b._chosen")) & (F.col("a.view_id") < F.col("b.view_id")))
    both = F.struct(F.col("a.view_id").alias("view_a"), F.col("b.view_id").alias("view_b"))
    long_ago = F.lit("0001-01-01").cast("date")
    variants = F.array(*(F.struct(start.alias("start_date"), end.alias("end_date")) for start, end in (
        (F.col("a.start_date"), F.col("a.end_date")),
        (F.col("b.start_date"), F.col("b.end_date")),
        (F.greatest("a.start_date", "b.start_date"), F.least("a.end_date", "b.end_date")))))
    asked = pairs.select(both.alias("pair"), *(F.col(f"a.{c}") for c in FACET_LISTS.values()),
                         F.posexplode(variants).alias("variant", "days"))
    # Views without any dated row to bound them select nothing, on any day.
    asked = asked.select(
        F.struct("pair", "variant").alias("view_id"), *FACET_LISTS.values(),
        F.coalesce("days.start_date", long_ago).alias("start_date"), F.coalesce("days.end_date", long_ago).alias("end_date"))
    counts = view_row_counts(asked, view_matches(asked, landed, []))
    return counts.groupBy(F.col("view_id.pair").alias("pair")).agg(
        (F.min("n_rows") == F.max("n_rows")).alias("same_rows")).select("pair.view_a", "pair.view_b", "same_rows")
