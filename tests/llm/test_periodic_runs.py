import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from referlens.llm import corpus_queries, periodic_runs


def longest_lyndon_words(ids):
    """By definition: the longest word from each place that is smaller than all its endings."""
    return [max(j - i for j in range(i + 1, len(ids) + 1) if all(ids[i:j] < ids[k:j] for k in range(i + 1, j)))
            for i in range(len(ids))]


def plain_runs(words, least_length, least_exponent):
    """Every stretch with some period that can't be extended, unless a smaller period fits."""
    found = []
    for p in range(1, len(words) // least_exponent + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i + p < len(words) and words[i] == words[i + p]:
                continue
            part = words[start:i + p]
            smaller = any(part[q:] == part[:-q] for q in range(1, p))
            if len(part) >= max(least_length, least_exponent * p) and not smaller:
                found.append((start, len(part), p))
            start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        words += [rng.randrange(3) for _ in range(rng.randint(1, 5))] * rng.randint(1, 7)
        del words[len(words) - rng.randint(0, 2):]
    return words


def test_lyndon_lengths():
    rng = random.Random(1)
    for _ in range(500):
        ids = np.unique([rng.randrange(4) for _ in range(rng.randint(1, 14))], return_inverse=True)[1].tolist()
        assert periodic_runs.lyndon_lengths(ids) == longest_lyndon_words(ids)


@pytest.mark.parametrize(("least_length", "least_exponent"), [(6, 4), (2, 2), (5, 3)])
def test_runs_equal_brute_force(least_length, least_exponent):
    rng = random.Random(least_exponent)
    for _ in range(1500):
        words = repetitive(rng)
        got = periodic_runs.runs_of(np.array(words, np.int64), least_length, least_exponent)
        assert got == plain_runs(words, least_length, least_exponent), words


def test_very_long_text_of_one_word():
    assert periodic_runs.runs_of(np.zeros(1_000_000, np.int64)) == [(0, 1_000_000, 1)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_of_documents(documents):
    rng = random.Random(9)
    texts = [" ".join(f"w{i}" for i in repetitive(rng)) for _ in range(200)]
    texts += [None, "", " \n\t", "a b " * 5, "a b " * 5, "é é " * 4, "x\n" * 6 + "y z " * 6, "k " * 300_000]
    docs = documents(texts).withColumns({"runs": F.lit("extra"), "found": F.lit(1)})
    rows = {r.doc_id: r for r in corpus_queries.periodic_passages(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = plain_runs(words, 6, 4) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        milli = 1000 * best[1] // best[2] if runs else None
        assert tuple(rows[i])[1:] == (
            len(runs), *best, milli, sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
            sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert corpus_queries.periodic_passages(docs.limit(0)).count() == 0
