"""An interpolated, modified Kneser-Ney bigram model for scoring texts.

Counting runs in Spark: tasks sum what their texts hold, the sums are dealt out
by hash, and each receiving task writes one sorted array of hashes with its
counts to the cluster's shared folder. Scoring tasks map these arrays into
memory and look their texts' tokens up in sorted order, so the operating system
loads and shares the pages and no task holds the model.

The probability of a token w after h is

    (c(h w) - D(c)) / c(h .) + g(h) * P(w)

where D is one of three discounts estimated from how many bigrams occur once,
twice, three and four times, and g(h) gives back what the discounts took. P(w)
has the same form over the number of different tokens that w follows, mixed
with a uniform share for every known token and one unknown.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from referlens.llm.texts import text_bytes
from referlens.llm.token_hashes import START, gather, spread, token_pairs
from referlens.session import mounted_path, run_dir

#: Text bytes whose bigrams make one array, and entries a task sums before it hands them on.
SHARD_BYTES = 24 << 20
TALLY_ENTRIES = 1 << 22
#: Arrays that a worker keeps mapped at a time; each takes one open file.
OPEN_ARRAYS = 256
_BLOCK = "shard int, keys binary, counts binary"
_SUMMARY = "shard int, entries long, total long, n1 long, n2 long, n3 long, n4 long"
_WORD_STATS = [("follows", "<i8"), ("total", "<i8"), ("once", "<i8"), ("twice", "<i8"), ("more", "<i8")]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[order], starts)


class _Tally:
    """Counts of 64-bit keys, handed on as one block per shard whenever many have gathered."""

    def __init__(self, bits: int, *always: np.uint64):
        """Keys in ``always`` are handed on even if their count is zero."""
        self.bits, self.size = bits, 0
        self.held = [(np.array(always, np.uint64), np.zeros(len(always), np.int64))] if always else []

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        distinct, counts = np.unique(keys, return_counts=True)
        self.held.append((distinct, counts))
        self.size += len(distinct)
        if self.size > TALLY_ENTRIES:
            yield from self.blocks()

    def blocks(self) -> Iterator[pa.RecordBatch]:
        if not self.held:
            return
        keys, counts = _summed(*(np.concatenate(x) for x in zip(*self.held, strict=True)))
        self.held, self.size = [], 0
        edges = _shard_edges(keys, self.bits)
        full = [s for s in range(1 << self.bits) if edges[s] < edges[s + 1]]
        narrow = counts.astype("<u4") if counts.max() < 1 << 32 else counts.astype("<i8")
        yield pa.RecordBatch.from_arrays([
            pa.array(full, pa.int32()),
            pa.array([keys[edges[s]:edges[s + 1]].tobytes() for s in full], pa.binary()),
            pa.array([narrow[edges[s]:edges[s + 1]].tobytes() for s in full], pa.binary()),
        ], ["shard", "keys", "counts"])


def _shard_edges(sorted_keys: np.ndarray, bits: int) -> np.ndarray:
    """Where the keys of each shard begin and end; a shard is a range of keys."""
    bounds = (np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.zeros(0, np.uint64)
    return np.concatenate([[0], np.searchsorted(sorted_keys, bounds), [len(sorted_keys)]])


def _merged(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = [], []
    for k, c in zip(blocks["keys"].to_pylist(), blocks["counts"].to_pylist(), strict=True):
        keys.append(np.frombuffer(k, "<u8"))
        counts.append(np.frombuffer(c, "<u4" if len(c) * 2 == len(k) else "<i8").astype(np.int64))
    return _summed(np.concatenate(keys), np.concatenate(counts))


def _save(folder: str, name: str, shard: int, array: np.ndarray) -> None:
    """Writes under a name of its own first, so that a repeated task leaves one whole file."""
    path = f"{folder}/{name}-{shard:06d}.npy"
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        np.save(out, array)
    os.replace(part, path)


@dataclass
class _Arrays:
    """Sorted key arrays of all shards, mapped into memory when first used."""

    folder: str
    name: str
    bits: int

    def column(self, name: str, shard: int) -> np.ndarray | None:
        opened = self.__dict__.setdefault("opened", {})
        if (name, shard) not in opened:
            if len(opened) >= OPEN_ARRAYS:
                del opened[next(iter(opened))]  # the one opened first; its pages stay in the system's cache
            path = f"{self.folder}/{name}-{shard:06d}.npy"
            opened[name, shard] = np.load(path, mmap_mode="r") if os.path.exists(path) else None
        return opened[name, shard]

    def find(self, keys: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """For sorted ``keys``: (shard, their slice, place in the shard, whether it is there)."""
        edges = _shard_edges(keys, self.bits)
        for shard in np.flatnonzero(np.diff(edges)):
            part = slice(edges[shard], edges[shard + 1])
            there = self.column(self.name, shard)
            if there is None or not len(there):
                yield shard, part, np.zeros(part.stop - part.start, np.int64), np.zeros(part.stop - part.start, bool)
                continue
            place = np.minimum(np.searchsorted(there, keys[part]), len(there) - 1)
            yield shard, part, place, there[place] == keys[part]


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more.

    Tiny corpora may lack some of these counts; one half then stands in.
    """
    n = [n1, n2, n3, n4]
    scale = n1 / (n1 + 2 * n2) if n1 and n2 else 0.0
    taken = [i + 1 - (i + 2) * scale * n[i + 1] / n[i] if scale and n[i] and n[i + 1] else 0.5 for i in range(3)]
    return np.array([0.0, *(min(max(d, 0.05), i + 0.95) for i, d in enumerate(taken))])


@dataclass
class BigramModel:
    """Where the arrays are, and the few numbers that hold for the whole corpus."""

    folder: str
    word_bits: int
    gram_bits: int
    offsets: np.ndarray  # id of the first word in each shard
    tokens: int
    distinct: int
    bigrams: int
    gram_discounts: np.ndarray
    word_discounts: np.ndarray
    word_taken: float  # sum of what word_discounts take

    @cached_property
    def words(self) -> _Arrays:
        return _Arrays(self.folder, "words", self.word_bits)

    @cached_property
    def grams(self) -> _Arrays:
        return _Arrays(self.folder, "grams", self.gram_bits)

    def word_columns(self, hashes: np.ndarray, *names: str) -> tuple[np.ndarray, list[np.ndarray]]:
        """Ids (-1: unknown) and columns of the word arrays, for sorted distinct hashes."""
        ids = np.full(len(hashes), -1, np.int64)
        columns = [np.zeros(len(hashes), np.int64) for _ in names]
        for shard, part, place, known in self.words.find(hashes):
            ids[part] = np.where(known, place + self.offsets[shard], -1)
            for name, column in zip(names, columns, strict=True):
                stored = self.words.column(name, shard)
                if stored is not None:
                    column[part] = np.where(known, stored[place], 0)
        return ids, columns

    def log_probabilities(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 P(token | token before) and the token's training count, for each pair."""
        distinct, at = np.unique(np.concatenate([before, tokens]), return_inverse=True)
        ids, (counts, follows, total, once, twice, more) = self.word_columns(
            distinct, "counts", *(name for name, _ in _WORD_STATS))
        left, right = at[:len(before)], at[len(before):]

        plain = (follows - self.word_discounts[np.minimum(follows, 3)]) / max(self.bigrams, 1)
        spare = self.word_taken / self.bigrams if self.bigrams else 1.0
        plain = plain + spare / (self.distinct + 1)
        taken = once * self.gram_discounts[1] + twice * self.gram_discounts[2] + more * self.gram_discounts[3]
        back = np.where(total > 0, taken / np.maximum(total, 1), 1.0)

        known = (ids[left] >= 0) & (ids[right] >= 0)
        keys = spread(_pair_keys(ids[left][known], ids[right][known]))
        wanted, where = np.unique(keys, return_inverse=True)
        seen = np.zeros(len(wanted), np.int64)
        for shard, part, place, there in self.grams.find(wanted):
            if there.any():
                seen[part] = np.where(there, self.grams.column("gram_counts", shard)[place], 0)
        pair = np.zeros(len(tokens), np.int64)
        pair[known] = seen[where]
        own = (pair - self.gram_discounts[np.minimum(pair, 3)]) / np.maximum(total[left], 1)
        return np.log10(own + back[left] * plain[right]), counts[right]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)


def _batches_of_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[list[bytes]]:
    for batch in batches:
        yield text_bytes(batch.column("text"))


def train(docs: DataFrame, folder: str | None = None) -> BigramModel:
    """Counts the ``text`` column of ``docs`` (null: empty) and writes the model's arrays.

    ``folder`` must be a new folder that all workers reach as a mounted path;
    by default one is made in the cluster's shared folder. The number of arrays
    follows the size of the text, so no task ever receives more than a bounded
    part. Word ids take 32 bits, so more than 2 ** 32 different tokens are
    refused. Without any text every token gets the same probability.
    """
    folder = mounted_path(folder or run_dir(docs.sparkSession, "bigrams"))
    os.makedirs(folder, exist_ok=True)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    gram_bits = max(0, int(np.ceil(np.log2(max(size, 1) / SHARD_BYTES))))
    word_bits = (gram_bits + 3) // 2
    texts = docs.select("text")

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What follows the start of a text needs a place, though the start is no token itself.
        tally = _Tally(word_bits, START)
        for group in _batches_of_texts(batches):
            for _, _, tokens in token_pairs(group):
                yield from tally.add(tokens)
        yield from tally.blocks()

    def write_words(blocks: pa.Table) -> pa.Table:
        shard = blocks["shard"][0].as_py()
        words, counts = _merged(blocks)
        _save(folder, "words", shard, words)
        _save(folder, "counts", shard, counts)
        return _summary(shard, len(words), int(counts.sum()))

    written = texts.mapInArrow(count_words, _BLOCK).groupBy("shard").applyInArrow(write_words, _SUMMARY)
    sizes = {r.shard: (r.entries, r.total) for r in written.collect()}  # one short row per array
    if not sizes:
        one = np.zeros(1 << word_bits, np.int64)
        return BigramModel(folder, word_bits, gram_bits, one, 0, 0, 0, _discounts(0, 0, 0, 0), _discounts(0, 0, 0, 0), 0.0)
    entries = np.array([sizes.get(s, (0, 0))[0] for s in range(1 << word_bits)])
    if entries.sum() >= 1 << 32:
        raise ValueError("more than 2 ** 32 different tokens")
    offsets = np.concatenate([[0], np.cumsum(entries)[:-1]])
    none = np.zeros(4)
    vocabulary = BigramModel(folder, word_bits, gram_bits, offsets, 0, 0, 0, none, none, 0.0)

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally(gram_bits)
        for group in _batches_of_texts(batches):
            for _, before, tokens in token_pairs(group):
                distinct, at = np.unique(np.concatenate([before, tokens]), return_inverse=True)
                ids, _ = vocabulary.word_columns(distinct)
                yield from tally.add(spread(_pair_keys(ids[at[:len(before)]], ids[at[len(before):]])))
        yield from tally.blocks()

    def write_pairs(blocks: pa.Table) -> pa.Table:
        """Writes one array of bigrams; returns what they say about each of their words."""
        shard = blocks["shard"][0].as_py()
        keys, counts = _merged(blocks)
        _save(folder, "grams", shard, keys)
        _save(folder, "gram_counts", shard, counts.astype("<u4") if counts.max() < 1 << 32 else counts)
        pairs = gather(keys)
        left, right = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        words, at = np.unique(np.concatenate([left, right]), return_inverse=True)
        stats = np.zeros((len(_WORD_STATS), len(words)), "<i8")
        stats[0] = np.bincount(at[len(left):], minlength=len(words))
        for row, weights in ((1, counts), (2, counts == 1), (3, counts == 2), (4, counts > 2)):
            stats[row] = np.bincount(at[:len(left)], weights, len(words)).astype(np.int64)
        edges = np.searchsorted(words, [*offsets, offsets[-1] + entries[-1]])
        full = [s for s in range(1 << word_bits) if edges[s] < edges[s + 1]]
        narrow = "<i4" if stats.max() < 1 << 31 else "<i8"
        rest = [(counts == n).sum() for n in (1, 2, 3, 4)]
        return pa.table({
            "shard": pa.array([*full, -1], pa.int32()),
            "keys": pa.array([*((words[edges[s]:edges[s + 1]] - offsets[s]).astype("<i4" if entries[s] < 1 << 31 else "<i8").tobytes()
                                for s in full), b""], pa.binary()),
            "counts": pa.array([*(stats[:, edges[s]:edges[s + 1]].astype(narrow).tobytes() for s in full),
                                np.array(rest, "<i8").tobytes()], pa.binary()),
        })

    def write_word_stats(blocks: pa.Table) -> pa.Table:
        shard = blocks["shard"][0].as_py()
        if shard < 0:
            rest = np.sum([np.frombuffer(c, "<i8") for c in blocks["counts"].to_pylist()], axis=0)
            return _summary(-1, 0, 0, rest)
        stats = np.zeros((len(_WORD_STATS), entries[shard]), "<i8")
        for k, c in zip(blocks["keys"].to_pylist(), blocks["counts"].to_pylist(), strict=True):
            places = np.frombuffer(k, "<i4" if entries[shard] < 1 << 31 else "<i8")
            stats[:, places] += np.frombuffer(c, "<i4" if len(c) == 4 * len(_WORD_STATS) * len(places) else "<i8").reshape(
                len(_WORD_STATS), -1)
        for (name, _), row in zip(_WORD_STATS, stats, strict=True):
            _save(folder, name, shard, row if row.max() >= 1 << 31 else row.astype("<i4"))
        return _summary(shard, int((stats[0] > 2).sum()), int(stats[0].sum()), [(stats[0] == n).sum() for n in (1, 2, 3, 4)])

    pairs = texts.mapInArrow(count_pairs, _BLOCK).groupBy("shard").applyInArrow(write_pairs, _BLOCK)
    stats = pairs.groupBy("shard").applyInArrow(write_word_stats, _SUMMARY).collect()  # one short row per array
    grams = next((_discounts(r.n1, r.n2, r.n3, r.n4) for r in stats if r.shard < 0), none)
    follows = {n: sum(r[n] for r in stats if r.shard >= 0) for n in ("entries", "total", "n1", "n2", "n3", "n4")}
    words = _discounts(*(follows[f"n{i}"] for i in (1, 2, 3, 4)))
    return BigramModel(
        folder, word_bits, gram_bits, offsets, sum(t for _, t in sizes.values()), int(entries.sum()) - 1,
        follows["total"], grams, words, float(words[1:] @ [follows["n1"], follows["n2"], follows["entries"]]))


def _summary(shard: int, entries: int, total: int, rest: Iterable[int] = (0, 0, 0, 0)) -> pa.Table:
    values = [entries, total, *(int(x) for x in rest)]
    return pa.table({"shard": pa.array([shard], pa.int32())} | {
        name: pa.array([v], pa.int64()) for name, v in zip(("entries", "total", "n1", "n2", "n3", "n4"), values, strict=True)})


def score_texts(docs: DataFrame, model: BigramModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with each text's log10 probabilities.

    ``score`` is the model's, ``base_score`` that of single tokens with one
    added to every count. ``n_tokens`` includes the end token; ``n_known``
    counts tokens that training saw. Perplexity is ``10 ** (-score / n_tokens)``.
    A null text counts as empty: one end token. Repeated rows score alike.
    """
    kept = docs.select(*keep, "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    result = "n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            sums = np.zeros((4, len(texts)))
            for owner, before, tokens in token_pairs(texts):
                own, counts = model.log_probabilities(before, tokens)
                base = np.log10((counts + 1) / (model.tokens + model.distinct + 1))
                for row, weights in enumerate((None, counts > 0, base, own)):
                    sums[row] += np.bincount(owner, weights, len(texts))
            columns = [*batch.columns[:-1], *(pa.array(s.astype(np.int64)) for s in sums[:2]),
                       pa.array(np.full(len(texts), model.tokens, np.int64)), *(pa.array(s) for s in sums[2:])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], *(x.split()[0] for x in result.split(", "))])

    return kept.mapInArrow(score, f"{fields}, {result}")
