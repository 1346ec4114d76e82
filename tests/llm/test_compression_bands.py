import base64
import random
import string

from referlens.llm import compression_bands as bands


def slow_repeats(words, size=5):
    windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(size)}
    return len(inside)


def test_repeated_words_match_brute_force():
    rng = random.Random(2)
    for n in (0, 4, 5, 6, 20, 60):
        words = [rng.choice((b"a", b"b")) for _ in range(n)]
        assert bands.repeated_words(words) == slow_repeats(words)


def prose(n, seed=3):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(3000)]
    return " ".join(rng.choices(vocabulary, k=n))


def test_verdicts(documents):
    noise = " ".join("".join(random.Random(i).choices(string.printable[:94], k=60)) for i in range(100))
    rows = [prose(400), "spam and eggs " * 200, noise, prose(8), None, "", prose(2000), prose(900) + "\n" + "ha " * 9000]
    found = {r.doc_id: r for r in bands.quality_verdicts(documents(rows)).collect()}
    assert [found[i].kept for i in range(8)] == [True, False, False, False, False, False, True, False]
    assert found[2].base_failed is False  # only compression tells that this is noise
    assert (found[4].n_words, found[4].word_chars, found[4].base_failed) == (0, 0, True)


def test_encoded_data_is_rejected(documents):
    """Texts that are partly or wholly base64 of random bytes, made up for this test."""
    rng = random.Random(5)
    clean = prose(6000)
    rows = [clean[:20_000]]
    for size, share in ((20_000, 0.5), (20_000, 0.8), (20_000, 0.9), (4000, 1), (2048, 1), (700, 1)):
        encoded = int(size * share)
        rows.append("a few words of prose stand before the data " + clean[:size - encoded] + " "
                    + base64.b64encode(rng.randbytes(encoded)).decode()[:encoded])
    found = {r.doc_id: r for r in bands.quality_verdicts(documents(rows)).collect()}
    assert [found[i].kept for i in range(len(rows))] == [True] + [False] * 6


def test_noise_in_the_last_part_is_rejected(documents):
    """Clean texts that end in random printable characters, made up for this test."""
    rng = random.Random(6)
    clean = prose(6000)
    rows = [clean[:size - noise] + "".join(rng.choices(string.printable[:94], k=noise))
            for size, noise in ((4000, 0), (4000, 1920), (3000, 900), (2600, 540))]
    found = {r.doc_id: r for r in bands.quality_verdicts(documents(rows)).collect()}
    assert [found[i].kept for i in range(len(rows))] == [True, False, False, False]
    assert found[1].bad_chunks == (4000 - bands.CHUNK_BYTES) / 4000


def test_counts(documents):
    text = "Ä b#\nx y\n\nx y\n \nx y 中$%"
    row = bands.quality_verdicts(documents([text, text])).collect()[1]
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == (9, 12, 3, 1)


def test_empty_table(documents):
    assert bands.quality_verdicts(documents([])).count() == 0
