"""Near-duplicate groups from SimHash fingerprints.

A fingerprint has 64 bits. Cut into five blocks, two fingerprints that differ
in at most two bits agree on at least three whole blocks, so joining on every
choice of three blocks finds all close pairs; the bit distance is then checked.
Only distinct fingerprints take part, each represented by its smallest
document id, so a large group of exact copies costs one row.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from referlens.operators.components import connected_components
from referlens.llm.texts import stored, text_bytes

HASH_SEED = 42
BLOCKS = 5
#: A block shared by more distinct fingerprints than this is linked through
#: midpoints, whose number grows in proportion to the fingerprints.
CROWDED_BLOCK = 130
_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Majority vote of the shingles' hash bits, as a signed 64-bit number.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text
    of fewer words than a shingle is one shingle; a text without words has
    fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _SHINGLES_AT_ONCE):
        part = words[start:min(n, start + _SHINGLES_AT_ONCE) + shingle_words - 1]
        if len(part) > shingle_words:
            shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)), strict=False))
        else:
            shingles = [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array([simhash(t, shingle_words) for t in text_bytes(texts)], pa.int64())


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column, as a bigint holding the 64 bits."""

    def hashes(texts: pa.Array) -> pa.Array:
        return _simhashes(texts, shingle_words)

    return F.arrow_udf(hashes, "bigint")(text)


def _block_masks(max_distance: int) -> list[int]:
    """Bit masks of every choice of blocks that a close pair must share."""
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has one row ``(fingerprint, node)`` per distinct fingerprint.
    Every link returned joins two fingerprints within the distance. Blocks
    shared by a moderate number of fingerprints give all their close pairs. In
    a crowded block, fingerprints within two bits meet at a midpoint one bit
    from both; each is linked to the smallest node at its midpoints, which
    connects the same groups without forming all pairs.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    masks = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(_block_masks(max_distance))))
    blocks = prints.select("node", "fingerprint", F.explode(masks).alias("block")).select(
        "node", "fingerprint", "block.choice", "block.bits")
    sizes = blocks.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(blocks.join(sizes, ["choice", "bits"]), "shared-blocks")

    moderate = shared.where(F.col("n") <= CROWDED_BLOCK)
    distance = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint")))
    pairs = (
        moderate.alias("x").join(moderate.alias("y"), ["choice", "bits"])
        .where((F.col("x.node") < F.col("y.node")) & (distance <= max_distance))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    crowded = shared.where(F.col("n") > CROWDED_BLOCK).select("node", "fingerprint").distinct()
    if max_distance == 2:
        flips = [0, *(1 << i for i in range(63)), -(1 << 63)]
        midpoint = F.explode(F.array(*(F.col("fingerprint").bitwiseXOR(F.lit(f)) for f in flips)))
        met = crowded.select("node", midpoint.alias("midpoint"))
        hubs = met.groupBy("midpoint").agg(F.min("node").alias("a"))
        through = met.join(hubs, "midpoint").where("a < node").select("a", F.col("node").alias("b"))
    else:
        flips = [1 << i for i in range(63)] + [-(1 << 63)] if max_distance else []
        near = F.explode(F.array(*(F.col("fingerprint").bitwiseXOR(F.lit(f)) for f in flips)).cast("array<bigint>"))
        through = (
            crowded.select(F.col("node").alias("a"), near.alias("fingerprint"))
            .join(crowded.select("fingerprint", F.col("node").alias("b")), "fingerprint")
            .where("a < b").select("a", "b")
        )
    return pairs.union(through).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, fingerprint, component_id)`` per document.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``max_distance`` differing bits, the document itself included. Texts
    without words (null, empty, blank) have fingerprint zero and link like any
    other. Rows with a null id are kept with a null component unless they share
    a group with an identified document; repeated rows appear as often as they
    came. An empty table gives an empty result. Other columns are ignored.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")),
                    "fingerprints")
    prints = marked.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node"))
    prints = stored(prints, "distinct-fingerprints")
    groups = connected_components(close_links(prints, max_distance))
    named = prints.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, columns unchanged.

    Rows with a null id belong to no group and stay. Rows that repeat an id with
    another text are documents of their own: each stays or goes with its own
    group. Rows equal in id and text stay or go together.
    """
    own = F.struct("doc_id", F.xxhash64("text").alias("text"))
    groups = near_duplicate_groups(
        docs.where("doc_id is not null").select(own.alias("doc_id"), "text"), shingle_words, max_distance)
    dropped = groups.where("doc_id <> component_id").select("doc_id.*").distinct()
    same = (docs["doc_id"] == dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text"])
    return docs.join(dropped, same, "left_anti").select(docs.columns)
