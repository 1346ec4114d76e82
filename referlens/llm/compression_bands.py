"""Quality rules from how well a text compresses.

Ordinary prose compresses to a share of its size that depends on its length.
Text far below that band repeats itself; text above it is noise (encoded
data, random characters). The whole text and each chunk of it, the shorter last
one included, are held against the limits for their length, so junk inside a
long clean text shows too. Word, line and symbol counts are returned beside the verdict.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from referlens.llm.texts import text_bytes

#: (from this many bytes, lowest ratio, highest ratio) of compressed to plain
#: size at zstandard level 3; shorter texts have no limits. The lowest ratios lie
#: just under those of 15,000 texts labelled good (all but one in a thousand of
#: each length; longer ones than 64 KB were not among them and get more room). The
#: highest lie just under what base64 reaches anywhere in the band: prose in other
#: scripts comes closer to it than prose in Latin letters.
RATIO_LIMITS = (
    (128, 0.70, 0.97),
    (160, 0.67, 0.94),
    (192, 0.61, 0.90),
    (256, 0.57, 0.87),
    (384, 0.55, 0.83),
    (512, 0.51, 0.80),
    (768, 0.48, 0.78),
    (1024, 0.465, 0.76),
    (1536, 0.455, 0.76),
    (2048, 0.445, 0.75),
    (3072, 0.435, 0.75),
    (4096, 0.425, 0.745),
    (6144, 0.415, 0.745),
    (8192, 0.405, 0.745),
    (12288, 0.40, 0.745),
    (16384, 0.395, 0.745),
    (24576, 0.39, 0.745),
    (32768, 0.38, 0.745),
    (65536, 0.355, 0.745),
    (131072, 0.30, 0.745),
    (1048576, 0.20, 0.745),
)
CHUNK_BYTES = 2048
#: Largest share of a text's bytes that may lie in chunks outside their limits.
BAD_CHUNK_SHARE = 0.2
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
_BLANKS_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

METRICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "ratio double, bad_chunks double, in_band boolean")


def within_limits(n_bytes: int, ratio: float, limits: Sequence[tuple[int, float, float]] = RATIO_LIMITS) -> bool:
    band = [b for b in limits if b[0] <= n_bytes]
    return not band or band[-1][1] <= ratio <= band[-1][2]


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows that stand twice or more in the text, the first place included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    keys = np.fromiter(map(hash, zip(*(words[i:] for i in range(window)), strict=False)), np.int64, n)
    _, place, times = np.unique(keys, return_inverse=True, return_counts=True)
    if len(times) == n:
        return 0
    repeated = np.flatnonzero(times[place] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[repeated] += 1
    edges[repeated + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_metrics(text: bytes, compressor: zstandard.ZstdCompressor, chunk_bytes: int = CHUNK_BYTES,
                 limits: Sequence[tuple[int, float, float]] = RATIO_LIMITS) -> tuple:
    """The values of ``METRICS`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ratio = len(compressor.compress(text)) / len(text) if text else 0.0
    chunks = [text[i:i + chunk_bytes] for i in range(0, len(text), chunk_bytes)]
    bad = sum(len(c) for c in chunks if not within_limits(len(c), len(compressor.compress(c)) / len(c), limits))
    bad_share = bad / len(text) if text else 0.0
    return (
        len(words),
        len(text.translate(None, _BLANKS_AND_CONTINUATIONS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        ratio,
        bad_share,
        within_limits(len(text), ratio, limits) and bad_share <= BAD_CHUNK_SHARE,
    )


def metrics(text: str | Column, chunk_bytes: int = CHUNK_BYTES,
            limits: Sequence[tuple[int, float, float]] = RATIO_LIMITS) -> Column:
    """A struct of ``METRICS`` for a text column."""
    kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
    fields = [(name, kinds[kind]) for name, kind in (x.split() for x in METRICS.split(", "))]

    def measure(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=3)
        rows = [text_metrics(t, compressor, chunk_bytes, limits) for t in text_bytes(texts)]
        columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields, strict=True)],
                                          names=[name for name, _ in fields])

    return F.arrow_udf(measure, METRICS)(text)


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the metrics, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under ten words or with more than a fifth of
    their words in repeated five-word windows. ``kept`` is true for the others
    whose compression stays in the bands. A null text counts as empty and
    fails. Repeated rows are judged alike; other columns are ignored.
    """
    measured = docs.select(F.col(id_col).alias("id"), metrics(F.col(text_col)).alias("m")).select("id", "m.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"), "ratio", "bad_chunks",
    )
