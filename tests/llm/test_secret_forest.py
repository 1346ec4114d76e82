import random
import re
import time

import pytest
from pyspark.sql import functions as F

from referlens.llm import secret_forest

WORDS = "the river runs past old stone houses into quiet morning light".split()


def finding(rng):
    """An invented secret (label 1) or an invented look-alike (label 0), made up for this test."""
    around = [" ".join(rng.choices(WORDS, k=6)) for _ in range(2)]
    if rng.random() < 0.5:
        return "".join(rng.choices("0123456789abcdef", k=40)), around[0] + " token = ", " " + around[1], "prod/config.env", 1
    return "".join(rng.choices(WORDS, k=5)) + "12", around[0] + " see ", " " + around[1], "docs/example.md", 0


@pytest.fixture(scope="module")
def findings(spark):
    rng = random.Random(12)
    return spark.createDataFrame([finding(rng) for _ in range(400)], "value string, before string, after string, path string, label int")


def test_held_out_findings(documents, findings):
    rng = random.Random(13)
    held_out = [finding(rng) for _ in range(200)]
    docs = documents([b + v + a for v, b, a, _, _ in held_out] + [None, "", "plain words only"])
    docs = docs.withColumn("path", F.when(F.col("text").contains("token"), "prod/config.env").otherwise(F.lit(None)))
    found = secret_forest.find_secrets(docs, findings).collect()
    true = {i for i, f in enumerate(held_out) if f[4]}
    assert len({r.doc_id for r in found} ^ true) <= 4
    for r in found:
        value, before = held_out[r.doc_id][:2]
        assert (r.start, r.end, r.masked) == (len(before), len(before) + len(value), value[:4] + "...")


def test_candidates():
    # Made-up values.
    text = "password: hunter2hunter2 and AAAABBBBCCCCDDDD but notasecretjustaverylongword, ratio=1234 Password='x.y.z.0.1'"
    assert [text[a:b] for a, b in secret_forest.candidates_in(text)] == ["hunter2hunter2", "AAAABBBBCCCCDDDD", "x.y.z.0.1"]


@pytest.mark.parametrize(("text", "value"), [
    # Made-up values.
    ("DB_PASSWORD=hunter2-Horse", "hunter2-Horse"),
    ("OPENAI_API_KEY=abc.def.1234", "abc.def.1234"),
    ('clientSecret: "blue.Horse.42"', "blue.Horse.42"),
    ('{"dbPassword2": 1, "a_very_long_prefix_of_a_token": "x.y.z.0.1"}', "x.y.z.0.1"),
])
def test_names_with_a_prefix(text, value):
    assert [text[a:b] for a, b in secret_forest.candidates_in(text)] == [value]


def plain_candidates(text):
    """Named values, then long runs outside them, found by comparing all with all."""
    named = []
    for m in re.finditer(r"[=:]\s*[\"']?", text):
        value = re.match(r"[^\s\"']+", text[m.end():])
        name = re.search(secret_forest.SECRET_NAME, text[max(0, m.start() - 24):m.start()])
        if value and name and not any(a <= m.end() < b for a, b in named):
            named.append((m.end(), m.end() + value.end()))
    runs = [m.span() for m in re.finditer(r"[A-Za-z0-9+/_-]{16,}", text) if re.search("[0-9]", m[0]) or m[0].isupper()]
    return sorted(named + [r for r in runs if not any(a <= r[0] < b for a, b in named)])


def test_candidates_equal_brute_force():
    # Random text out of parts of assignments, made up for this test.
    parts = ["password", "token", "=", ":", " ", "\"", "'", "a1", "XY", "user", "&", "0123456789abcdef", "\n", "é", "_-/+"]
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert secret_forest.candidates_in(text) == plain_candidates(text), text


def test_long_texts_take_linear_time():
    # Made-up values: 40,000 named ones, each followed by a long run.
    text = "password=hunter2 AAAABBBBCCCCDDDD1 " * 40_000
    began = time.process_time()
    assert len(secret_forest.candidates_in(text)) == 80_000
    assert time.process_time() - began < 5


def test_one_label_alone_rejects_nothing(documents, findings):
    docs = documents(["password=hunter2", None, "password=hunter2"]).withColumn("path", F.lit("x"))  # made up
    for known in (findings.where("label = 1"), findings.where("label = 0"), findings.limit(0)):
        found = secret_forest.find_secrets(docs, known).collect()
        assert sorted((r.doc_id, r.start, r.end, r.score) for r in found) == [(0, 9, 16, None), (2, 9, 16, None)]
    assert secret_forest.find_secrets(docs.limit(0), findings).count() == 0
