"""A quality classifier that compares compressed sizes.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts. A text that resembles the good ones becomes smaller with the good
dictionary. As a dictionary helps mainly at the opening of what is compressed,
texts are compressed in blocks, each with the dictionary, and the sizes summed:
the difference then means the same at any length. Normalised by the size, it is
turned into a probability by a logistic curve whose slope may vary with the
blocks' length and compressibility; it is fitted on labelled texts that the
dictionaries have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from referlens.llm.texts import text_bytes

#: Bounds of the labelled sample: texts per label and bytes of each for the
#: dictionaries, and texts for the probability curve.
DICTIONARY_TEXTS = 1000
EXCERPT_BYTES = 20_000
CURVE_TEXTS = 8000
DICTIONARY_BYTES = 32_768
#: Largest block that is compressed in one go; longer texts are cut into equal ones.
BLOCK_BYTES = 4096
_SIZES = "n long, bad long, good long"


def _build_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: the texts themselves serve
        return b"\n".join(samples)[-size:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_dict_id=False)


def _block_count(n: int | np.ndarray) -> int | np.ndarray:
    return -(-n // BLOCK_BYTES)


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    """Sum over the text's blocks."""
    step = -(-len(text) // max(1, _block_count(len(text))))
    return sum(len(compressor.compress(text[i:i + step])) for i in range(0, len(text), max(1, step)))


def _features(n: np.ndarray, bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    length, most = np.maximum(n, 1).astype(float), np.maximum(np.maximum(bad, good), 1).astype(float)
    size, gain, share = np.log(length / np.maximum(_block_count(n), 1)), (bad - good) / most, good / length
    return np.column_stack([np.ones(len(n)), gain, (bad - good) / length, share, size, size * size, size * share, size * gain])


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(slope, x.T @ (p - y) + ridge * w)
    return w


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and curve; a few tens of kilobytes, sent to tasks with the code."""

    bad: bytes
    good: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def sizes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bad, good = _compressor(self.bad), _compressor(self.good)
        return (np.array([len(t) for t in texts], np.int64), np.array([_compressed_size(t, bad) for t in texts], np.int64),
                np.array([_compressed_size(t, good) for t in texts], np.int64))

    def score(self, texts: list[bytes]) -> np.ndarray:
        n, bad, good = self.sizes(texts)
        x = (_features(n, bad, good) - self.centre) / self.scale
        return np.where(n > 0, 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30))), self.prior)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits on a bounded sample of ``labels`` (``doc_id``, ``label`` 0 or 1) and their texts.

    Rows with any other label, or without a text, are left out. The sample is
    the smallest ids by hash, so it is the same on every run, and repeated rows
    change nothing: an id counts once, with its lowest label and first text. Of a
    long text the dictionaries see an excerpt from a random place. If one label is
    missing the score is the share of good labels (one half without labels).
    """
    known = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    half = F.pmod(order, F.lit(2))
    picks = [known.where((half == 0) & (F.col("label") == q)).orderBy(order).limit(DICTIONARY_TEXTS)
             .withColumn("use", F.lit("dictionary")) for q in (0, 1)]
    curve = known.where(half == 1).orderBy(order).limit(CURVE_TEXTS).withColumn("use", F.lit("curve"))
    # At most 2 * DICTIONARY_TEXTS + CURVE_TEXTS short rows, so a broadcast is safe.
    sample = F.broadcast(picks[0].union(picks[1]).union(curve))
    texts = docs.select("doc_id", "text").where("text <> ''").join(sample, "doc_id").groupBy("doc_id", "label", "use").agg(
        F.min("text").alias("text"))

    content, start = F.col("text").cast("binary"), F.pmod(order, F.greatest(F.octet_length("text") - EXCERPT_BYTES, F.lit(0)) + 1)
    excerpts = (
        texts.where("use = 'dictionary'")
        .select("label", F.substring(content, start.cast("int") + 1, F.lit(EXCERPT_BYTES)).alias("excerpt"))
        .orderBy("label", F.xxhash64("excerpt")).collect()
    )
    bad, good = (_build_dictionary([bytes(r.excerpt) for r in excerpts if r.label == q], DICTIONARY_BYTES) for q in (0, 1))
    none = np.zeros(0)
    unfitted = QualityModel(bad, good, none, none, none, 0.5)

    def measure(column: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in unfitted.sizes(text_bytes(column))], ["n", "bad", "good"])

    sizes = texts.where("use = 'curve'").select("label", F.arrow_udf(measure, _SIZES)("text").alias("s"))
    rows = sizes.select("label", "s.*").toPandas().sort_values(["n", "bad", "good", "label"])
    y = rows["label"].to_numpy(float)
    x = _features(rows["n"].to_numpy(), rows["bad"].to_numpy(), rows["good"].to_numpy())
    prior = float(y.mean()) if len(y) else 0.5
    if not 0 < prior < 1 or not bad or not good:
        flat = np.zeros(x.shape[1])
        flat[0] = np.log((prior + 1e-3) / (1 - prior + 1e-3))
        return QualityModel(bad, good, np.zeros(x.shape[1]), np.ones(x.shape[1]), flat, prior)
    centre, scale = x.mean(0), x.std(0) + 1e-9
    centre[0], scale[0] = 0, 1
    return QualityModel(bad, good, centre, scale, _fit_curve((x - centre) / scale, y), prior)


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Probability that a text is good. Null and empty texts get the share of good labels."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_bytes(texts)), pa.float64())

    return F.arrow_udf(score, "double")(text)
