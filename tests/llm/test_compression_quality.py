import random

import pytest
from pyspark.sql import functions as F

from referlens.llm import compression_quality
from referlens.llm.compression_quality import fit_quality_model, quality_score


def text(rng, good):
    words = rng.choices("the of and to water river stone house light morning".split(), k=rng.randint(20, 80))
    return " ".join(words if good else (w.upper() + "!!" + rng.choice("$%&") for w in words))


@pytest.fixture(scope="module")
def corpus(documents, spark):
    rng = random.Random(4)
    rows = [(i, text(rng, i % 3 > 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(0, 0), (5000, 1), (1, None)],
                                   "doc_id long, label int")
    return documents(rows), labels


def test_held_out_accuracy(corpus):
    docs, labels = corpus
    model = fit_quality_model(docs, labels)
    scored = docs.where("doc_id >= 400").select("doc_id", quality_score("text", model).alias("score")).collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in scored) >= 0.97 * len(scored)
    assert all(0 <= r.score <= 1 for r in scored)


def test_missing_texts_and_labels(corpus, documents):
    docs, labels = corpus
    odd = documents([None, "", "x", "word " * 200_000])
    for known, expected in ((labels, None), (labels.where("label = 1"), 1.0), (labels.limit(0), 0.5)):
        model = fit_quality_model(docs, known)
        scores = [r[0] for r in odd.select(quality_score(F.col("text"), model)).collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
        assert expected is None or scores == pytest.approx([expected] * 4, abs=0.01)


def test_long_texts_score_like_short_ones(documents, spark):
    """Good and bad texts use different invented words; only long ones are several MB."""
    rng = random.Random(8)
    words = [["".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 9))) for _ in range(1500)] for _ in range(2)]
    rows = [(i, " ".join(rng.choices(words[i % 2], k=rng.randint(20, 1500)))) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, label int")
    model = fit_quality_model(documents(rows), labels)
    long = [" ".join(rng.choices(words[q], k=n)).encode() for n in (150_000, 600_000) for q in (0, 1)]
    assert [s >= 0.7 for s in model.score(long)] == [False, True, False, True]
    _, bad, good = model.sizes([long[1][:4096], long[3]])
    gain = (bad - good) / bad
    assert gain[1] == pytest.approx(gain[0], rel=0.3)


def test_repeated_rows_change_nothing(corpus, documents, monkeypatch):
    monkeypatch.setattr(compression_quality, "DICTIONARY_TEXTS", 60)
    docs, labels = corpus
    models = [fit_quality_model(d, known) for d, known in ((docs, labels), (docs.union(docs), labels.union(labels)))]
    texts = [b"The old stone house", b"RIVER!!$ HOUSE!!%", b"light " * 9000]
    assert models[0].good and list(models[1].score(texts)) == pytest.approx(list(models[0].score(texts)), abs=1e-9)
