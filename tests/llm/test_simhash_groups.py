import random

import xxhash
from pyspark.sql import functions as F

from referlens.llm import simhash_groups as groups
from referlens.operators.components import connected_components


def slow_simhash(text, size):
    words = text.encode().lower().split()  # of bytes: A-Z only
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_shingle_bits(monkeypatch):
    monkeypatch.setattr(groups, "_SHINGLES_AT_ONCE", 4)
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 4, 5, 6, 9, 30):
        text = " ".join(rng.choice(("the", "Sun", "is", "Ärger", "up")) for _ in range(n))
        assert groups.simhash(text.encode(), 3) % 2**64 == slow_simhash(text, 3)
    assert groups.simhash(b"one two", 3) % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)


def slow_groups(prints, distance):
    group = {n: n for n, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    rng = random.Random(5)
    prints = {}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(14):
            prints.setdefault(value, len(prints))
            for _ in range(rng.choice((1, 2, 3))):
                value ^= 1 << rng.randrange(64)
    rows = [(node, value) for value, node in prints.items()]
    signed = [(n, v - 2**64 if v >> 63 else v) for n, v in rows]
    table = spark.createDataFrame(signed, "node long, fingerprint long")
    for crowded in (130, 2):  # the second sends nearly every block through midpoints
        monkeypatch.setattr(groups, "CROWDED_BLOCK", crowded)
        for distance in (0, 1, 2):
            links = groups.close_links(table, distance)
            found = {n: n for n, _ in rows} | {r.node: r.component for r in connected_components(links).collect()}
            assert found == slow_groups(rows, distance)


def test_long_chain_is_one_component(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 0) for i in range(61)}


def test_copies_blank_and_null_texts(spark, documents):
    long = "a b c d e f g h " * 3000
    docs = documents([(5, long), (3, long), (9, "quite another text here"), (7, None), (8, ""), (6, " \n"), (3, long), (None, long)])
    docs = docs.withColumn("fingerprint", F.lit("clash")).withColumn("component_id", F.lit(1))
    found = sorted((r.doc_id or -1, r.component_id) for r in groups.near_duplicate_groups(docs).collect())
    assert found == [(-1, 3), (3, 3), (3, 3), (5, 3), (6, 6), (7, 6), (8, 6), (9, 9)]
    kept = groups.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 3, 3, 6, 9]


def test_empty_table(documents):
    assert groups.near_duplicate_groups(documents([])).count() == 0
    assert groups.keep_one_per_group(documents([])).count() == 0
