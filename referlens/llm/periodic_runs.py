"""Finding stretches of a text that repeat themselves, word for word.

A run is a stretch of words with a period: every word equals the one a period
further on, and no neighbouring word continues it. Each run begins a Lyndon word
of its period's length at some place, the longest that starts there, under an
order of the words or under its reverse (Bannai et al., "The runs theorem",
2017). Both arrays of longest Lyndon words come out of the first phase of
Baier's suffix sorter (2016); the words found are extended to both sides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from referlens.llm.texts import text_bytes

RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"


def lyndon_lengths(word_ids: list[int]) -> list[int]:
    """For every place the length of the longest Lyndon word that starts there.

    ``word_ids`` are numbers from 0 without gaps. The text is kept as adjoining
    tiles, grouped by content. From the highest group down, each tile joins the
    one before it, whose group is thereby split: more copies joined rank higher.
    """
    n, kinds = len(word_ids), max(word_ids, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(kinds)]
    for i, kind in enumerate(word_ids):
        members[kind].append(i)
    group, before = list(word_ids), list(range(-1, n - 1))
    width, below, above = [1] * kinds, list(range(-1, kinds - 1)), list(range(1, kinds + 1))
    lengths = [1] * n
    top = kinds - 1
    while top >= 0:
        size, joined = width[top], {}
        for i in members[top]:
            if group[i] != top:
                continue
            lengths[i] = size
            into = before[i]
            if i + size < n:
                before[i + size] = into
            if into >= 0:
                joined[into] = joined.get(into, 0) + 1
        members[top] = []
        split: dict[tuple[int, int], list[int]] = {}
        for i, copies in joined.items():
            split.setdefault((copies, group[i]), []).append(i)
        for copies, old in sorted(split, reverse=True) if len(split) > 1 else split:
            new, upper = len(members), above[old]
            members.append(split[copies, old])
            for i in members[new]:
                group[i] = new
            width.append(width[old] + copies * size)
            below.append(old)
            above.append(upper)
            below[upper] = above[old] = new
        top = below[top]
    return lengths


def _common_prefix(ids: np.ndarray, a: int, b: int) -> int:
    """How far ``ids`` reads the same from ``a`` and from ``b``, where a < b."""
    done, size = 0, 64
    while b + done < len(ids):
        differs = ids[a + done:a + done + size][:len(ids) - b - done] != ids[b + done:b + done + size]
        if differs.any():
            return done + int(differs.argmax())
        done += len(differs)
        size *= 2
    return done


def _repetitive_parts(ids: np.ndarray, least_length: int, least_exponent: int) -> list[tuple[int, int]]:
    """Parts of the text outside which no run can lie.

    Every word of a run recurs within a period, which is a fraction of the
    run's own length. Words that recur too late cut the text; shorter parts
    allow shorter periods only, so they are looked at again.
    """
    order = np.argsort(ids, kind="stable")
    gaps = np.where(np.diff(ids[order]) == 0, np.diff(order), len(ids))
    distance = np.full(len(ids), len(ids))
    distance[order[:-1]] = gaps
    distance[order[1:]] = np.minimum(distance[order[1:]], gaps)
    places = np.flatnonzero(distance <= len(ids) // least_exponent)
    while len(places):
        cuts = np.flatnonzero(np.diff(places) != 1) + 1
        sizes = np.diff(np.concatenate([[0], cuts, [len(places)]]))
        limits = np.repeat(np.where(sizes < least_length, 0, sizes // least_exponent), sizes)
        fits = distance[places] <= limits
        if fits.all():
            starts = places[np.concatenate([[0], cuts])]
            return [(int(a), int(a + m)) for a, m in zip(starts, sizes, strict=True)]
        places = places[fits]
    return []


def runs_of(ids: np.ndarray, least_length: int = 6, least_exponent: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``ids``, by start, then period.

    ``period`` is the smallest; runs have ``least_length`` words and
    ``least_exponent`` (2 or more) periods at least.
    """
    found = set()
    for first, last in _repetitive_parts(ids, least_length, least_exponent) if len(ids) else []:
        kinds = np.unique(ids[first:last], return_inverse=True)[1]
        for ranks in (kinds, kinds.max() - kinds):
            period = np.array(lyndon_lengths(ranks.tolist()))
            # All whole copies within a run, but for the last, begin with a longest Lyndon word of the same length.
            roots = np.flatnonzero(np.arange(len(period)) + (least_exponent - 1) * period <= len(period))
            for copy in range(1, least_exponent - 1):
                roots = roots[period[roots + copy * period[roots]] == period[roots]]
            roots = roots[np.lexsort((roots, period[roots]))]
            sizes, roots = period[roots], roots + first
            possible = ids[roots] == ids[np.minimum(roots + sizes, len(ids) - 1)]
            last_period = end = 0
            for at, p in zip(roots[possible].tolist(), sizes[possible].tolist(), strict=True):
                if p == last_period and at + p <= end:  # within the run just found
                    continue
                start = at - _common_prefix(ids[::-1], len(ids) - at - p, len(ids) - at)
                last_period, end = p, at + p + _common_prefix(ids, at, at + p)
                if end - start >= max(least_length, least_exponent * p):
                    found.add((start, end - start, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(text: str | Column, least_length: int = 6, least_exponent: int = 4) -> Column:
    """Runs of the text's words, and the text without their repeats.

    A struct of ``n_words``, ``runs`` (``start`` as a word number from 0,
    ``length`` and ``period`` in words; by start, then period) and
    ``collapsed``: the words, joined by one space, without those that some run
    holds after its first period. Words are parted by ASCII white space. Null
    and blank texts have no words, no runs and an empty ``collapsed``.
    """

    def measure(texts: pa.Array) -> pa.Array:
        counts, ends, runs, collapsed = [], [0], [], []
        for text in text_bytes(texts):
            words = text.split()
            ids = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
            own = runs_of(ids, least_length, least_exponent)
            if own:
                edges = np.zeros(len(words) + 1, np.int64)
                for start, length, period in own:
                    edges[start + period] += 1
                    edges[start + length] -= 1
                words_left = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            counts.append(len(words))
            runs += own
            ends.append(len(runs))
            collapsed.append(b" ".join(words_left if own else words))
        columns = np.array(runs, np.int64).reshape(-1, 3).T
        spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans),
             pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["n_words", "runs", "collapsed"])

    return F.arrow_udf(measure, f"n_words bigint, runs array<{RUN_TYPE}>, collapsed string")(text)
