"""Choosing documents so that sources reach target weights.

Sources form a tree, for example domain, language, source. A token budget is
handed down from the root: children share it by weight, and what a child
cannot use goes to its siblings first; only what all of them cannot use goes
to the parent's siblings. A leaf can supply its documents several times over
(epochs). It gives whole epochs as long as they fit, then the first documents
of one more epoch in seeded random order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from referlens.llm.texts import stored


def count_words(text: str | Column) -> Column:
    """Runs of anything but ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def _path(levels: Sequence[str]) -> Column:
    """A node's place in the tree as one text; null names are names too."""
    return F.to_json(F.array(*(F.col(c).cast("string") for c in levels)))


def _weight(name: str, weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    pairs = [F.lit(x) for name_weight in weights.items() for x in (name_weight[0], float(name_weight[1]))]
    return F.coalesce(F.element_at(F.create_map(*pairs), F.col(name).cast("string")), F.lit(1.0))


def share_budget(leaves: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]],
                 budget: float, max_epochs: int) -> DataFrame:
    """``leaves`` (one row per leaf, with ``tokens``) and the tokens each is to give, ``allotted``.

    The budget goes down level by level. Among siblings in order of capacity per
    weight, the level L that solves sum(min(capacity, L * weight)) = budget is the
    largest of (budget - capacities before) / (weights from here on). A task
    compares one short row per sibling, never the leaves below them.
    """
    leaves = leaves.withColumn("path", _path(levels))
    given = None
    for depth, name in enumerate(levels):
        nodes = (
            leaves.groupBy(_path(levels[:depth]).alias("parent"), _path(levels[:depth + 1]).alias("node"), name)
            .agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
            .withColumn("weight", _weight(name, weights[depth])).where("weight > 0")
        )
        nodes = nodes.withColumn("budget", F.lit(float(budget))) if given is None else nodes.join(given, "parent")
        siblings = Window.partitionBy("parent")
        by_need = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
        before = F.coalesce(F.sum("capacity").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        from_here = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        given = (
            nodes.withColumn("level", (F.col("budget") - before) / from_here)
            .withColumn("level", F.greatest(F.max("level").over(siblings), F.lit(0.0)))
            .select(F.col("node").alias("parent"), F.least("capacity", F.col("level") * F.col("weight")).alias("budget"))
        )
    return leaves.join(given.withColumnRenamed("parent", "path"), "path", "left").select(
        *(c for c in leaves.columns if c != "path"), F.coalesce("budget", F.lit(0.0)).alias("allotted"))


def _order(seed: int, epoch: str, doc_id: str = "doc_id") -> Column:
    """Random place of a document in an epoch; smaller comes first."""
    return F.xxhash64(F.lit(seed), F.col(epoch), F.col(doc_id))


def plan_mix(sizes: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]],
             budget_share: float = 1.0, max_epochs: int = 4, seed: int = 7) -> DataFrame:
    """What each leaf gives: ``path``, ``epochs`` in full, and ``last``, where the next epoch stops.

    ``sizes`` has ``doc_id``, ``n_tokens`` and the columns in ``levels``. The
    budget is ``budget_share`` of all tokens. ``weights`` has one mapping from
    name to weight per level; names it lacks weigh 1. The part of an epoch ends
    with the document that fills the leaf's allotment.
    """
    leaves = stored(sizes.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    given = share_budget(leaves, levels, weights, total * budget_share, max_epochs)
    whole = F.floor(F.col("allotted") / F.col("tokens") + F.lit(1e-9))
    quotas = stored(given.select(_path(levels).alias("path"), whole.cast("int").alias("epochs"),
                                 (F.col("allotted") - whole * F.col("tokens")).alias("rest")), "quotas")

    rows = sizes.withColumn("path", _path(levels)).join(quotas.where("rest >= 1"), "path").select(
        "path", "rest", "n_tokens", _order(seed, "epochs").alias("place"))
    # The end of the prefix is narrowed down twice to one of 1,024 slices of the
    # order, so that no task ever orders a whole leaf.
    for shift in (54, 44):
        rows = rows.withColumn("slice", F.shiftright("place", shift))
        ordered = Window.partitionBy("path").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
        slices = rows.groupBy("path", "slice", "rest").agg(F.sum("n_tokens").alias("tokens")).withColumn(
            "before", F.coalesce(F.sum("tokens").over(ordered), F.lit(0)))
        last = stored(slices.where("before < rest and before + tokens >= rest").select("path", "slice", "before"), "slices")
        rows = rows.join(last, ["path", "slice"]).select(
            "path", (F.col("rest") - F.col("before")).alias("rest"), "n_tokens", "place")
    within = Window.partitionBy("path").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        rows.withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .where("before < rest").groupBy("path").agg(F.max("place").alias("last"))
    )
    return stored(quotas.select("path", "epochs").join(ends, "path", "left"), "mix")


def apply_mix(docs: DataFrame, mix: DataFrame, levels: Sequence[str], seed: int = 7) -> DataFrame:
    """The chosen documents with ``epochs``, how many times each is to be read (1 or more).

    Documents whose leaf has no tokens are not chosen. Rows that repeat an id
    are chosen together. Columns of ``docs`` pass through, whatever their names;
    only one called ``epochs`` is replaced.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "epochs")).alias("row")
    joined = docs.select(row, _path(levels).alias("path")).join(
        mix.select("path", F.col("epochs").alias("whole_epochs"), "last"), "path")
    extra = F.coalesce((_order(seed, "whole_epochs", "row.doc_id") <= F.col("last")).cast("int"), F.lit(0))
    return joined.select("row.*", (F.col("whole_epochs") + extra).alias("epochs")).where("epochs > 0")
