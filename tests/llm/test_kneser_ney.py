import math
import random
import resource
from collections import Counter

import numpy as np
import pytest

from referlens.llm import kneser_ney, token_hashes


def tokens_of(text):
    return [*(text or "").encode().lower().split(), "end"]


def slow_model(texts):
    """The same probabilities from plain dictionaries."""
    pairs, counts = Counter(), Counter()
    for text in texts:
        before = "start"
        for token in tokens_of(text):
            pairs[before, token] += 1
            counts[token] += 1
            before = token
    follows, total = Counter(w for _, w in pairs), Counter()
    for (h, _), c in pairs.items():
        total[h] += c

    def discounts(values):
        n = Counter(values)
        return kneser_ney._discounts(*(n[i] for i in (1, 2, 3, 4)))

    own, lower = discounts(pairs.values()), discounts(follows.values())

    def plain(w):
        spare = sum(lower[min(c, 3)] for c in follows.values()) / len(pairs)
        return (follows[w] - lower[min(follows[w], 3)]) / len(pairs) + spare / (len(counts) + 1)

    def probability(h, w):
        if not total[h]:
            return plain(w)
        back = sum(own[min(c, 3)] for (a, _), c in pairs.items() if a == h) / total[h]
        return (pairs[h, w] - own[min(pairs[h, w], 3)]) / total[h] + back * plain(w)

    return counts, probability


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["w%d" % int(rng.paretovariate(0.7)) for _ in range(4000)]
    return [" ".join(words[i:i + rng.randint(0, 30)]) for i in range(0, 4000, 25)] + [None, "", "W1 w1\tÄ", "w1 w1\tÄ"]


@pytest.mark.parametrize("shard_bytes", [24 << 20, 600])
def test_scores_equal_a_dictionary_model(documents, texts, shard_bytes, monkeypatch):
    monkeypatch.setattr(kneser_ney, "SHARD_BYTES", shard_bytes)
    model = kneser_ney.train(documents(texts[20:]))
    counts, probability = slow_model(texts[20:])
    n = sum(counts.values())
    for row in kneser_ney.score_texts(documents(texts), model).collect():
        tokens = tokens_of(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + len(counts) + 1)) for t in tokens))
        assert row.score == pytest.approx(sum(math.log10(probability(h, t)) for h, t in zip(["start", *tokens], tokens)))
    for h in ("start", b"w1", b"w2", b"never"):
        assert sum(probability(h, w) for w in [*counts, "unknown"]) == pytest.approx(1)


def test_nothing_to_learn_from(documents):
    model = kneser_ney.train(documents([]))
    assert [r.score for r in kneser_ney.score_texts(documents([None, "a b"]), model).collect()] == [0, 0]
    assert kneser_ney.score_texts(documents([]), model).count() == 0


def test_pieces_do_not_change_tokens(monkeypatch):
    texts = [b"one two  three\n", b"", b"  ", "Grün und blau".encode() * 5, b"x" * 40 + b" y"]

    def pairs():
        token_hashes._powers.clear()
        return [np.concatenate(x).tolist() for x in zip(*token_hashes.token_pairs(texts))]

    whole = pairs()
    monkeypatch.setattr(token_hashes, "PIECE_BYTES", 8)
    assert pairs() == whole
    token_hashes._powers.clear()


def test_spread_can_be_undone():
    keys = np.random.default_rng(1).integers(0, 1 << 64, 1000, np.uint64)
    assert (token_hashes.gather(token_hashes.spread(keys)) == keys).all()


def test_arrays_outnumber_open_files(tmp_path):
    bits = 11
    arrays = kneser_ney._Arrays(str(tmp_path), "words", bits)
    keys = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    for shard, key in enumerate(keys):
        kneser_ney._save(str(tmp_path), "words", shard, np.array([key]))
    usual = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (min(1024, usual[1]), usual[1]))
    try:
        for _ in range(2):
            assert all(there.all() for _, _, _, there in arrays.find(keys))
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, usual)
