"""Finding benchmark passages in documents by greedy string tiling.

Every run of five words of a benchmark text is a seed. Rolling hashes of the
document's words (Karp-Rabin) are looked up among the seeds; neighbouring hits
grow into matches. The longest match that overlaps no earlier one is marked as
a tile, again and again, until no match of seed length is left. The share of
the benchmark text under tiles tells whether it leaked, also when its parts
stand in another order or apart.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from referlens.llm.texts import PLAIN_BYTES, text_bytes
from referlens.llm.token_hashes import text_word_hashes

SEED_WORDS = 5
#: Share of a benchmark text's words that must lie under tiles.
LEAKED_SHARE = 0.6
#: Words of benchmark texts that are looked for at once; larger sets take several passes.
BLOCK_WORDS = 1 << 21
_ROLL = 0x100000001B3


def rolling_hashes(words: np.ndarray, length: int = SEED_WORDS) -> np.ndarray:
    """One hash for every run of ``length`` words."""
    n = len(words) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(_ROLL) + words[i:i + n]
    return total


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers from each ``low`` up to its ``high``, one range after the other."""
    size = high - low
    return np.repeat(high - np.cumsum(size), size) + np.arange(size.sum())


def tile(in_text: np.ndarray, in_item: np.ndarray, length: int = SEED_WORDS) -> tuple[int, int]:
    """(words under tiles, tiles) for seed hits at these places of a text and an item."""
    order = np.lexsort((in_text, in_text - in_item))
    at, item = in_text[order], in_item[order]
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(at - item) != 0)) + 1
    starts, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(at)]])
    matches = [(-int(e - s) - length + 1, int(at[s]), int(item[s])) for s, e in zip(starts, ends, strict=True)]
    heapq.heapify(matches)
    text_marks, item_marks, tiles = set(), set(), 0
    while matches:
        size, t, i = heapq.heappop(matches)
        free = [k for k in range(-size) if t + k not in text_marks and i + k not in item_marks]
        if len(free) == -size:
            text_marks.update(range(t, t - size))
            item_marks.update(range(i, i - size))
            tiles += 1
            continue
        for run in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1) if free else ():
            if len(run) >= length:
                heapq.heappush(matches, (-len(run), t + int(run[0]), i + int(run[0])))
    return len(item_marks), tiles


@dataclass(frozen=True)
class SeedIndex:
    """Seeds of a block of benchmark texts, sorted by hash."""

    ids: list
    sizes: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def build(cls, ids: list, words: list[np.ndarray]) -> SeedIndex:
        hashes = [rolling_hashes(w) for w in words]
        seeds = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(ids)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else np.zeros(0, np.int64)
        order = np.argsort(seeds, kind="stable")
        return cls(ids, np.array([len(w) for w in words], np.int64), seeds[order], item[order], place[order])

    def leaks(self, text: bytes, share: float) -> list[tuple]:
        """(item id, words under tiles, words, share, tiles) for each item that leaked into the text."""
        found = rolling_hashes(text_word_hashes(text.translate(PLAIN_BYTES)))
        if not len(found) or not len(self.seeds):
            return []
        # Each seed of the text counts once here, so this is never larger than the index.
        there = np.unique(found)
        entries = _ranges(np.searchsorted(self.seeds, there), np.searchsorted(self.seeds, there, side="right"))
        items, distinct = np.unique(self.item[entries], return_counts=True)
        # Each seed covers its words, so fewer seeds than this cannot reach the share.
        items = items[SEED_WORDS * distinct >= share * self.sizes[items]]
        if not len(items):
            return []
        order = np.argsort(found, kind="stable")
        ordered = found[order]
        leaked = []
        for k in items:
            own = entries[self.item[entries] == k]
            low, high = np.searchsorted(ordered, self.seeds[own]), np.searchsorted(ordered, self.seeds[own], side="right")
            covered, tiles = tile(order[_ranges(low, high)], np.repeat(self.place[own], high - low))
            if covered >= share * self.sizes[k]:
                leaked.append((self.ids[k], covered, int(self.sizes[k]), covered / int(self.sizes[k]), tiles))
        return leaked


def _blocks(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """Indexes of at most ``BLOCK_WORDS`` words (or one text), fetched one block at a time."""
    ids, words, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        own = text_word_hashes(row.text.encode().translate(PLAIN_BYTES))
        if size and size + len(own) > BLOCK_WORDS:
            yield SeedIndex.build(ids, words)
            ids, words, size = [], [], 0
        ids.append(row.item_id)
        words.append(own)
        size += len(own)
    yield SeedIndex.build(ids, words)


def _leaks(text: Column, index: SeedIndex, id_type: DataType, share: float) -> Column:
    kind = f"array<struct<item_id:{id_type.simpleString()},covered:bigint,item_words:bigint,coverage:double,tiles:bigint>>"

    names = ("item_id", "covered", "item_words", "coverage", "tiles")
    kinds = (to_arrow_type(id_type), pa.int64(), pa.int64(), pa.float64(), pa.int64())

    def look(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(names, leak, strict=True)) for leak in index.leaks(t, share)] for t in text_bytes(texts)]
        return pa.array(rows, pa.list_(pa.struct(list(zip(names, kinds, strict=True)))))

    return F.arrow_udf(look, kind)(text)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, share: float = LEAKED_SHARE) -> DataFrame:
    """One row per document and benchmark text (``item_id``, ``text``) that it contains.

    Words are lower-cased runs of letters and digits. ``coverage`` is the share
    of the benchmark text found. Texts of fewer than five words have no seed
    and are never found; null texts match nothing. Rows repeated on either side
    give repeated results. Other columns are ignored.
    """
    id_type = benchmark.schema["item_id"].dataType
    found = [docs.select("doc_id", F.explode(_leaks(F.col("text"), index, id_type, share)).alias("leak"))
             for index in _blocks(benchmark)]
    return reduce(DataFrame.union, found).select("doc_id", "leak.*")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, share: float = LEAKED_SHARE) -> DataFrame:
    """The documents that contain no benchmark text; columns unchanged, nothing is shuffled."""
    id_type = benchmark.schema["item_id"].dataType
    for index in _blocks(benchmark):
        docs = docs.where(F.size(_leaks(F.col("text"), index, id_type, share)) == 0)
    return docs
