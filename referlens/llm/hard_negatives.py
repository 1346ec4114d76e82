"""Mining hard negatives: rows of another label that score nearly like an anchor's positives.

The score of two vectors is their integer inner product. Every vector's angles
to a few reference directions are stored with it. By the triangle inequality on
the sphere they bound the angle between an anchor and a run of similar rows, and
with both lengths the score. Inner products are computed only where these bounds
overlap a window of scores that is asked for.

Rows and anchors are dealt into blocks of bounded size by a hash of their id, so
that no label, direction or repeated vector fills a block. Both are stored once;
every anchor block meets every row block where the row block is read, without
copies of either, and gives the best of that block only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from referlens.llm.texts import prepare, stored

REFERENCES = 16
ROW_BLOCK = 4096
ANCHOR_BLOCK = 512
#: Rows that share one bound.
RUN = 32
#: More than the rounding errors of two stored angles.
ANGLE_ERROR = 1e-6
#: Scores stay below the square of this length, and so within 64 bits.
MAX_LENGTH = 2**31

PACKED = "block int, ids binary, labels binary, vectors binary, angles binary, windows binary"
FOUND = "array<struct<anchor: bigint, window: bigint, other: bigint, score: bigint>>"


def _numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Scaled vectors as rows of one array, shorter ones filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), int(sizes.max(initial=1))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * out)


def _angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    size = min(vectors.shape[1], references.shape[1])
    lengths = np.outer(np.linalg.norm(vectors, axis=1), np.linalg.norm(references, axis=1))
    products = vectors[:, :size] @ references[:, :size].T
    return np.arccos(np.clip(products / np.maximum(lengths, 1), -1, 1))


def _packed(rows: DataFrame, blocks: int, references: np.ndarray, scale: int) -> DataFrame:
    """``rows`` in blocks by a hash of their id, each as one row of ``PACKED``, ordered by label and direction."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, labels = (table[c].to_numpy() for c in ("id", "label"))
        vectors = _numbers(pa.concat_arrays(table["vector"].chunks), scale)
        fits = np.linalg.norm(vectors, axis=1) < MAX_LENGTH
        order = np.lexsort([*vectors.T[::-1], labels, ids]) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
        order = order[fits[order]]
        order = order[np.diff(ids[order], prepend=ids[order[:1]] - 1) != 0]
        angles = _angles(vectors[order], references)
        nearest = angles.argmin(axis=1) if angles.size else np.zeros(len(order), int)
        near = angles.min(axis=1, initial=np.pi)
        along = np.lexsort([near, nearest, labels[order]])
        order, angles = order[along], angles[along]
        asked = table["windows"].take(pa.array(order)).to_pylist()
        windows = [(i, w["key"], w["low"], w["high"]) for i, own in enumerate(asked) for w in own or ()]
        parts = ids[order], labels[order], vectors[order].astype(np.int32), angles, np.array(windows, np.int64)
        return pa.table({"block": table["block"][:1], **{
            name: pa.array([part.tobytes()], pa.binary())
            for name, part in zip(("ids", "labels", "vectors", "angles", "windows"), parts, strict=True)}})

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    # As many tasks, and so files, as blocks: a reader never holds many blocks at once.
    return rows.withColumn("block", block).repartition(blocks, "block").groupBy("block").applyInArrow(pack, PACKED)


def _score_bounds(angles: np.ndarray, norms: np.ndarray, row_angles: np.ndarray, row_norms: np.ndarray,
                  starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with each run of rows."""
    least, most = np.zeros((len(norms), len(starts))), np.full((len(norms), len(starts)), np.pi)
    for own, others in zip(angles.T, row_angles.T, strict=True):
        low, high = np.minimum.reduceat(others, starts), np.maximum.reduceat(others, starts)
        apart, summed = own[:, None] - high, own[:, None] + low
        np.maximum(least, np.maximum(apart, low - own[:, None]) - ANGLE_ERROR, out=least)
        np.minimum(most, np.minimum(own[:, None] + high, 2 * np.pi - summed) + ANGLE_ERROR, out=most)
    short, long = (norms[:, None] * f.reduceat(row_norms, starts) for f in (np.minimum, np.maximum))
    lowest, highest = np.cos(np.minimum(most, np.pi)), np.cos(np.minimum(least, np.pi))
    slack = 1 + 1e-9 * long
    return np.minimum(lowest * short, lowest * long) - slack, np.maximum(highest * short, highest * long) + slack


def _products(a: np.ndarray, b: np.ndarray, bound: float) -> np.ndarray:
    size = min(a.shape[1], b.shape[1])
    exact = np.float64 if bound < 2**53 else np.int64
    return (a[:, :size].astype(exact) @ b[:, :size].astype(exact).T).astype(np.int64)


def _best_of_blocks(anchors: dict, rows: dict, same_label: bool, count: int) -> np.ndarray:
    """The ``count`` best rows in each window of each anchor: columns anchor, window, other, score."""
    a, r = ({k: np.frombuffer(v, t) for k, v, t in (
        ("ids", side["ids"], np.int64), ("labels", side["labels"], np.int64), ("vectors", side["vectors"], np.int32),
        ("angles", side["angles"], np.float64), ("windows", side["windows"], np.int64))} for side in (anchors, rows))
    windows = a["windows"].reshape(-1, 4)
    if not len(windows) or not len(r["ids"]):
        return np.zeros((0, 4), np.int64)
    for side in (a, r):
        side["vectors"] = side["vectors"].reshape(len(side["ids"]), -1)
        side["angles"] = side["angles"].reshape(len(side["ids"]), -1)
        side["norms"] = np.linalg.norm(side["vectors"].astype(np.float64), axis=1)
    starts = np.arange(0, len(r["ids"]), RUN)
    lowest, highest = _score_bounds(a["angles"], a["norms"], r["angles"], r["norms"], starts)
    first, last = r["labels"][starts], r["labels"][np.append(starts[1:], len(r["ids"])) - 1]
    own = a["labels"][:, None]
    possible = (first <= own) & (own <= last) if same_label else (first != own) | (last != own)

    owner, _, low, high = windows.T
    overlap = possible[owner] & (highest[owner] >= low[:, None]) & (lowest[owner] <= high[:, None])
    wanted = np.zeros_like(possible)
    np.logical_or.at(wanted, owner, overlap)
    scores = np.zeros((len(a["ids"]), len(r["ids"])), np.int64)
    scored = np.zeros(scores.shape, bool)
    bound = a["norms"].max() * r["norms"].max()
    for run, start in enumerate(starts):
        who, part = np.flatnonzero(wanted[:, run]), slice(start, start + RUN)
        scores[who, part] = _products(a["vectors"][who], r["vectors"][part], bound)
        scored[who, part] = True
    scored &= ((r["labels"] == own) == same_label) & (r["ids"] != a["ids"][:, None])

    found = []
    for at in range(0, len(windows), ANCHOR_BLOCK):  # to bound memory
        who, key, low, high = windows[at:at + ANCHOR_BLOCK].T
        inside = scored[who] & (scores[who] >= low[:, None]) & (scores[who] <= high[:, None])
        ranked = np.where(inside, scores[who], np.iinfo(np.int64).min)
        if ranked.shape[1] > count:
            inside &= ranked >= np.partition(ranked, -count, axis=1)[:, [-count]]
        window, row = np.nonzero(inside)
        best = np.lexsort([r["ids"][row], -ranked[window, row], window])
        window, row = window[best], row[best]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        window, row = window[place < count], row[place < count]
        found.append(np.stack([a["ids"][who[window]], key[window], r["ids"][row], ranked[window, row]], axis=1))
    return np.concatenate(found)


def _best_in_windows(anchors: DataFrame, rows: DataFrame, same_label: bool, count: int) -> DataFrame:
    """``(anchor, window, other, score, rank)`` of the best rows in every window, over all blocks."""

    def compare(*columns: pa.Array) -> pa.Array:
        names = ("ids", "labels", "vectors", "angles", "windows")
        parts, ends = [np.zeros((0, 4), np.int64)], [0]
        for cells in zip(*columns, strict=True):
            values = [c.as_py() for c in cells]
            sides = (dict(zip(names, part, strict=True)) for part in (values[:5], values[5:]))
            parts.append(_best_of_blocks(*sides, same_label, count))
            ends.append(ends[-1] + len(parts[-1]))
        columns = [pa.array(c) for c in np.concatenate(parts).T]
        found = pa.StructArray.from_arrays(columns, ["anchor", "window", "other", "score"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)

    def named(side: DataFrame, name: str) -> DataFrame:
        return side.select(*(F.col(c).alias(f"{name}_{c}") for c in side.columns if c != "block"))

    pairs = named(rows, "r").crossJoin(named(anchors, "a"))
    sides = [f"{side}_{c}" for side in "ar" for c in ("ids", "labels", "vectors", "angles", "windows")]
    found = pairs.select(F.explode(F.arrow_udf(compare, FOUND)(*sides)).alias("f")).select("f.*")
    best_first = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5,
                        negatives: int = 10, least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Hard negatives from ``vectors`` (``vec_id``, whole-number ``label``, ``embedding``).

    Components are multiplied by ``scale`` and rounded down. An anchor's
    positives are the ``positives`` other rows of its label that score highest;
    the negatives of each are the ``negatives`` highest rows of other labels
    that reach ``least_percent``, but not more than ``most_percent``, of the
    positive's score. Ties go to the smaller id. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part, nor do those whose scaled length is 2**31 or more.
    Shorter vectors count as filled up with zeros. Of rows that share an id one
    counts: the smallest label, then the smallest vector. Other columns are
    ignored.
    """
    prepare(vectors.sparkSession)
    usable = F.expr("""label is not null and vec_id is not null and embedding is not null and
        forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    rows = vectors.where(usable).select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"), is_anchor.alias("anchor"),
        F.lit(None).cast("array<struct<key: bigint, low: bigint, high: bigint>>").alias("windows"))
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks = -(-n_rows // ROW_BLOCK) or 1, -(-n_anchors // ANCHOR_BLOCK) or 1
    sample = rows.orderBy(F.xxhash64("id"), "vector").limit(REFERENCES).select("vector").toArrow()["vector"]
    references = _numbers(pa.concat_arrays([pa.array([], sample.type), *sample.chunks]), scale)

    packed = stored(_packed(rows.drop("anchor"), blocks[0], references, scale), "vectors")
    anchors = rows.where("anchor").drop("anchor")
    anywhere = F.array(F.struct(F.lit(0).alias("key"), F.lit(-2**62).alias("low"), F.lit(2**62).alias("high")))
    every = stored(_packed(anchors.withColumn("windows", anywhere), blocks[1], references, scale), "anchors")
    best = stored(_best_in_windows(every, packed, True, positives), "positives").select(
        F.col("anchor").alias("anchor_id"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))

    # least * p <= 100 * n <= most * p, for whole n
    low = F.expr(f"-((-{least_percent} * positive_score - pmod(-{least_percent} * positive_score, 100L)) div 100)")
    high = F.expr(f"({most_percent} * positive_score - pmod({most_percent} * positive_score, 100L)) div 100")
    window = F.struct(F.col("positive_id").alias("key"), low.alias("low"), high.alias("high"))
    asked = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    near = stored(_packed(anchors.drop("windows").join(asked, "id"), blocks[1], references, scale), "asked")
    found = _best_in_windows(near, packed, False, negatives)
    return found.join(best, (F.col("anchor") == F.col("anchor_id")) & (F.col("window") == F.col("positive_id"))).select(
        "anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
