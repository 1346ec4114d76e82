import random

import numpy as np
import pytest

from referlens.llm import benchmark_overlap as overlap


def slow_tiling(text, item, length):
    """Greedy string tiling by comparing all places."""
    text_free, item_free, covered = [True] * len(text), [True] * len(item), 0
    while True:
        best = (0, 0, 0)
        for t in range(len(text)):
            for i in range(len(item)):
                n = 0
                while (t + n < len(text) and i + n < len(item) and text[t + n] == item[i + n]
                       and text_free[t + n] and item_free[i + n]):
                    n += 1
                best = max(best, (n, -t, -i))
        n, t, i = best[0], -best[1], -best[2]
        if n < length:
            return covered
        text_free[t:t + n] = item_free[i:i + n] = [False] * n
        covered += n


def test_tiles_match_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        text, item = (np.array([rng.randrange(3) for _ in range(n)], np.uint64) for n in (30, 14))
        hits = [(t, i) for t, a in enumerate(overlap.rolling_hashes(text)) for i, b in enumerate(overlap.rolling_hashes(item)) if a == b]
        if hits:
            assert overlap.tile(*np.array(hits).T)[0] == slow_tiling(text, item, 5)


def test_index_matches_brute_force():
    rng = random.Random(5)
    items = [[rng.randrange(3) for _ in range(n)] for n in (14, 9, 14, 3)]
    index = overlap.SeedIndex.build(list("abcd"), [overlap.text_word_hashes(" ".join(map(str, i)).encode()) for i in items])
    for _ in range(40):
        text = [rng.randrange(3) for _ in range(40)]
        covered = {k: slow_tiling(text, item, 5) for k, item in zip("abcd", items, strict=True)}
        found = {leak[0]: leak[1] for leak in index.leaks(" ".join(map(str, text)).encode(), 0.6)}
        assert found == {k: n for k, n in covered.items() if n >= 0.6 * len(items["abcd".index(k)])}


@pytest.fixture(scope="module")
def benchmark(spark):
    question = " ".join(f"q{i}" for i in range(20))
    other = "What, exactly, is the capital city of that country?"
    return spark.createDataFrame([("a", question), ("b", other), ("c", None), ("d", "too short")], "item_id string, text string")


def test_documents(documents, benchmark, monkeypatch):
    q = [f"q{i}" for i in range(20)]
    rows = ["x " + " ".join(q) + " y", " ".join(q[10:] + ["and"] + q[:10]), " ".join(q[:11]), None, "", "too short",
            "what exactly is THE capital city of that country " * 300, "what is the capital city", " ".join(q[::-1])]
    for block in (overlap.BLOCK_WORDS, 10):
        monkeypatch.setattr(overlap, "BLOCK_WORDS", block)
        found = sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in overlap.benchmark_leaks(documents(rows), benchmark).collect())
        assert found == [(0, "a", 1.0, 1), (1, "a", 1.0, 2), (6, "b", 1.0, 1)]
        assert sorted(r.doc_id for r in overlap.drop_leaked(documents(rows), benchmark).collect()) == [2, 3, 4, 5, 7, 8]
    assert overlap.benchmark_leaks(documents([]), benchmark).count() == 0
    assert overlap.drop_leaked(documents(rows), benchmark.limit(0)).count() == len(rows)
