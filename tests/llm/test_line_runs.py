import random

from pyspark.sql import functions as F

from referlens.llm import line_runs


def slow_removal(texts, min_words):
    """Marks every repeated run of enough words by comparing all pairs of places."""
    lines = [[x for x in t.split("\n") if x.strip()] for t in texts]
    gone = [set() for _ in texts]
    places = [(d, i) for d, own in enumerate(lines) for i in range(len(own))]
    for d, i in places:
        for e, j in places:
            if (e, j) >= (d, i):
                break
            n = 0
            while i + n < len(lines[d]) and j + n < len(lines[e]) and lines[d][i + n] == lines[e][j + n]:
                n += 1
            if sum(len(x.split()) for x in lines[d][i:i + n]) >= min_words:
                gone[d].update(range(i, i + n))
    return [[x for i, x in enumerate(own) if i not in gone[d]] for d, own in enumerate(lines)]


def test_matches_brute_force(documents):
    rng = random.Random(6)
    for min_words in (1, 5, 9):
        texts = ["\n".join(rng.choice(("a", "b", "c c", "d d d", "e e e e e e", "")) for _ in range(rng.randint(0, 14)))
                 for _ in range(25)]
        done = line_runs.drop_repeated_runs(documents(texts), min_words).orderBy("doc_id").collect()
        assert [[x for x in r.text.split("\n") if x.strip()] for r in done] == slow_removal(texts, min_words)


def test_suffix_array_and_runs_match_brute_force(documents, monkeypatch):
    rng = random.Random(2)
    texts = [[rng.choice("aaabc") for _ in range(rng.randint(1, 12))] for _ in range(30)] + [list("abcabcab" * 3)] * 2
    # Blocks of seven suffixes: most common prefixes reach over several of them.
    monkeypatch.setattr(line_runs, "LEAST_BLOCK", 7)
    docs = documents(["\n".join(t) for t in texts]).withColumn("text_key", F.col("doc_id"))
    suffixes = line_runs.suffix_array(line_runs._text_lines(docs)).orderBy("rank").collect()

    def shared(one, other):
        (d, i), (e, j) = one, other
        n = 0
        while i + n < len(texts[d]) and j + n < len(texts[e]) and texts[d][i + n] == texts[e][j + n]:
            n += 1
        return n

    places = [(d, i) for d, own in enumerate(texts) for i in range(len(own))]
    assert [s["rank"] for s in suffixes] == list(range(len(places)))
    by_at = dict(zip(sorted(s["at"] for s in suffixes), places))
    ranked = [by_at[s["at"]] for s in suffixes]
    assert [s.common for s in suffixes] == [0, *map(shared, ranked, ranked[1:])]

    longest = {p: max((shared(p, q) for q in places[:k]), default=0) for k, p in enumerate(places)}
    maximal = {(d, i, n) for (d, i), n in longest.items() if n and longest.get((d, i - 1)) != n + 1}
    found = line_runs.repeated_runs(docs, 3).collect()
    assert sorted((r.doc_id, r.start, r["size"]) for r in found) == sorted(r for r in maximal if r[2] >= 3)


def test_odd_rows(documents):
    passage = "the first line of a passage\n\nand its second line"
    rows = [(4, passage), (2, "intro\n" + passage + "\nend"), (None, None), (9, ""), (4, passage), (7, "short\nx"), (8, "short\nx"),
            (11, "\n".join(f"line number {i} of many" for i in range(20_000)))]
    docs = documents(rows).withColumn("removed_lines", F.lit("clash")).withColumn("size", F.lit(3)).withColumn("cuts", F.lit(4))
    done = line_runs.drop_repeated_runs(docs)
    assert done.columns == ["doc_id", "text", "size", "cuts", "removed_lines"]
    found = sorted(((r.doc_id or -1), r.text, r.removed_lines) for r in done.where("doc_id is null or doc_id < 11").collect())
    assert found == [(-1, None, 0), (2, "intro\n" + passage + "\nend", 0), (4, "", 2), (4, "", 2), (7, "short\nx", 0),
                     (8, "short\nx", 0), (9, "", 0)]
    assert done.where("doc_id = 11").first().removed_lines == 0
    assert line_runs.drop_repeated_runs(documents([])).count() == 0
