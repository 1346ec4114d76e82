"""Finding secrets in texts, with a random forest that removes false alarms.

Anything that could be a key, token or password is a candidate: long runs of
key characters with digits or only capitals, and values given to names such as
``password``. A forest trained on labelled findings judges each candidate by
its length, how its characters alternate, how much of it is made of ordinary
words, the path it was found under and the words around it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A sign of assignment with the value behind it, which may start another assignment.
ASSIGNED = re.compile(r"[=:]\s*[\"']?(?=([^\s\"']+))")
#: The end of a name that holds a secret; anything may stand before it, as in DB_PASSWORD or clientSecret.
SECRET_NAME = re.compile(r"(?i)(?:password|passwd|pwd|secret|token|api_?key|access_?key)[\"']?\s*$")
LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}+")
#: Names that announce a secret, and names of places that hold examples.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "key", "credential", "auth")
EXAMPLE_NAMES = ("test", "example", "sample", "doc", "fixture", "mock", "template")
CONFIG_NAMES = ("env", "config", "conf", "settings", "deploy", "prod", "credential")
NEIGHBOUR_CHARS = 60
#: Bounds of what training keeps: labelled findings and words of the dictionary.
TRAINING_FINDINGS = 20_000
DICTIONARY_WORDS = 5_000
FEATURES = ("length", "switches", "digits", "capitals", "entropy", "word_share", "config_path", "example_path",
            "secret_before", "example_near", "assigned", "odd_neighbours")


def candidates_in(text: str) -> list[tuple[int, int]]:
    """Start and end (in characters) of everything that may be a secret, in order."""
    spans, covered = [], 0
    for m in ASSIGNED.finditer(text):
        if m.start(1) >= covered and SECRET_NAME.search(text, max(0, m.start() - 24), m.start()):
            spans.append(m.span(1))
            covered = m.end(1)
    given, at = len(spans), 0
    for m in LONG_RUN.finditer(text):
        while at < given and spans[at][1] <= m.start():
            at += 1
        inside = at < given and spans[at][0] <= m.start()
        if not inside and (m[0].isupper() or any(c.isdigit() for c in m[0])):
            spans.append(m.span())
    return sorted(spans)


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def word_share(value: str, dictionary: set[str]) -> float:
    """Share of the characters that dictionary words of three letters or more cover, longest first."""
    value, at, covered = value.lower(), 0, 0
    while at < len(value):
        size = next((n for n in range(min(16, len(value) - at), 2, -1) if value[at:at + n] in dictionary), 0)
        covered += size
        at += size or 1
    return covered / max(1, len(value))


def features(value: str, before: str, after: str, path: str, dictionary: set[str]) -> list[float]:
    """The numbers named in ``FEATURES`` for one candidate."""
    n, kinds = max(1, len(value)), [_kind(c) for c in value]
    shares = [k / n for k in Counter(value).values()]
    near, place = f"{before} {after}".lower(), path.lower()
    last = before.lower()[-24:]
    words = near.split()
    return [
        float(len(value)),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        kinds.count(2) / n,
        kinds.count(1) / n,
        -sum(p * math.log2(p) for p in shares),
        word_share(value, dictionary),
        float(any(x in place for x in CONFIG_NAMES)),
        float(any(x in place for x in EXAMPLE_NAMES)),
        float(any(x in last for x in SECRET_NAMES)),
        float(any(x in near for x in EXAMPLE_NAMES)),
        float(last.rstrip(" \"'").endswith(("=", ":"))),
        sum(w.strip(".,;:!?") not in dictionary for w in words) / max(1, len(words)),
    ]


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate of ``docs`` (``doc_id``, ``path``, ``text``), with the text around it."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for start, end in candidates_in(text or ""):
                    rows.append(i)
                    found.append((start, end, text[start:end], text[max(0, start - NEIGHBOUR_CHARS):start],
                                  text[end:end + NEIGHBOUR_CHARS]))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
            own = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(own), batch.column("path").take(own),
                 *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "path", "start", "end", "value", "before", "after"])

    return docs.select("doc_id", F.col("path").cast("string"), "text").mapInArrow(
        find, f"doc_id {id_type}, path string, start long, end long, value string, before string, after string")


def _feature_vector(dictionary: set[str]) -> Column:
    def measure(value: pa.Array, before: pa.Array, after: pa.Array, path: pa.Array) -> pa.Array:
        columns = (c.to_pylist() for c in (value, before, after, path))
        return pa.array([features(*(x or "" for x in row), dictionary) for row in zip(*columns, strict=True)],
                        pa.list_(pa.float64()))

    return array_to_vector(F.arrow_udf(measure, "array<double>")("value", "before", "after", "path"))


def train_forest(findings: DataFrame, seed: int = 11) -> tuple[RandomForestClassificationModel | None, set[str]]:
    """A forest and its dictionary from ``findings`` (``value``, ``before``, ``after``, ``path``, ``label`` 0 or 1).

    At most ``TRAINING_FINDINGS`` are used, the first by hash. The dictionary
    holds the most frequent words around them. Rows with other labels are left
    out. Unless both labels occur there is nothing to tell apart, and no forest.
    """
    parts = ("value", "before", "after", "path")
    known = findings.where("label in (0, 1)").select(*parts, F.col("label").cast("double").alias("label"))
    known = known.orderBy(F.xxhash64(*parts), "label").limit(TRAINING_FINDINGS).checkpoint()
    if known.select("label").distinct().count() < 2:
        return None, set()
    words = F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^\p{L}]+")).alias("word")
    common = known.select(words).where("length(word) >= 3").groupBy("word").count()
    dictionary = {r.word for r in common.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()}
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed, featuresCol="features", labelCol="label")
    return forest.fit(known.select("label", _feature_vector(dictionary).alias("features"))), dictionary


def find_secrets(docs: DataFrame, findings: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The secrets in ``docs`` (``doc_id``, ``path``, ``text``): place, masked value and the forest's score.

    Candidates that score below ``least_score`` are false alarms and left out.
    ``start`` and ``end`` count characters from 0. Null texts hold nothing; a
    null path counts as empty. Repeated rows give repeated findings. Without
    findings of both labels no candidate can be called a false alarm: all are
    returned, with a null score.
    """
    forest, dictionary = train_forest(findings)
    found, score = find_candidates(docs), F.lit(None).cast("double")
    if forest:
        found = forest.transform(found.withColumn("features", _feature_vector(dictionary)))
        score = vector_to_array("probability")[1]
    masked = F.concat(F.expr("left(value, least(4, length(value) div 3))"), F.lit("..."))
    judged = found.select("doc_id", "start", "end", masked.alias("masked"), score.alias("score"))
    return judged.where(F.col("score") >= least_score) if forest else judged
