"""Texts as arrays of 64-bit token hashes.

A token is a run of anything but ASCII white space, A-Z lower-cased; every
text is closed by one end token. Hashing works on whole arrays of bytes, in
pieces of a few megabytes, so memory does not depend on how long the texts are
(only a single word longer than a piece is held whole).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
PIECE_BYTES = 1 << 20

_BLANKS = b" \t\n\v\f\r"
_IS_BLANK = np.isin(np.arange(256), list(_BLANKS))
_BYTE_CODES = np.random.default_rng(2024).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX, _MIX_AGAIN = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
_UNMIX, _UNMIX_FIRST = pow(_MIX, -1, 1 << 64), pow(_MIX_AGAIN, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def spread(keys: np.ndarray) -> np.ndarray:
    """A reversible mix of 64-bit keys, so that equal ranges of the result hold equal shares."""
    return (keys * np.uint64(_MIX)).byteswap() * np.uint64(_MIX_AGAIN)


def gather(spread_keys: np.ndarray) -> np.ndarray:
    """The keys that ``spread`` was given."""
    return (spread_keys * np.uint64(_UNMIX_FIRST)).byteswap() * np.uint64(_UNMIX)


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. n - 1, modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start byte of every word of ``text``, which is lower-cased already."""
    data = np.frombuffer(text, np.uint8)
    blank = np.ones(len(data) + 2, bool)
    np.take(_IS_BLANK, data, out=blank[1:-1])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_BASE, len(data)), out=sums[1:])
    return spread((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts]), starts


def _pieces(texts: list[bytes]) -> Iterator[tuple[int, list[bytes], bool, bool]]:
    """(index of the first text, texts, opens, closes): many short texts, or a part of a long one."""
    group: list[bytes] = []
    size = first = 0
    for i, text in enumerate(texts):
        if group and size + len(text) > PIECE_BYTES:
            yield first, group, True, True
            group, size = [], 0
        if len(text) <= PIECE_BYTES:
            first = first if group else i
            group.append(text)
            size += len(text) + 1
            continue
        at = 0
        while at < len(text):
            to = min(at + PIECE_BYTES, len(text))
            while to < len(text) and text[to] not in _BLANKS:
                to += 1
            yield i, [text[at:to]], at == 0, to == len(text)
            at = to
    if group:
        yield first, group, True, True


def token_pairs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Arrays (index of the text, token before, token), piece by piece.

    ``START`` stands before the first token of a text.
    """
    carried = START
    for first, group, opens, closes in _pieces(texts):
        tokens, starts = word_hashes(b"\n".join(group).lower())
        owner = np.searchsorted(np.cumsum([len(t) + 1 for t in group]), starts, side="right")
        if closes:
            after = np.cumsum(np.bincount(owner, minlength=len(group)))
            tokens = np.insert(tokens, after, END)
            owner = np.insert(owner, after, np.arange(len(group)))
        if not len(tokens):
            continue
        before = np.empty_like(tokens)
        before[1:] = tokens[:-1]
        before[np.flatnonzero(np.diff(owner, prepend=-1))] = START
        if not opens:
            before[0] = carried
        carried = tokens[-1]
        yield owner + first, before, tokens


def text_word_hashes(text: bytes) -> np.ndarray:
    """Hashes of all words of one text, in order; A-Z must be lower-cased already."""
    return np.concatenate([word_hashes(part)[0] for _, (part,), _, _ in _pieces([text])] or [np.zeros(0, np.uint64)])
