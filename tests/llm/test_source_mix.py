import pytest
from pyspark.sql import functions as F

from referlens.llm import corpus_queries, source_mix


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("web", "en", 1000), ("web", "de", 10), ("books", "en", 300), ("books", None, 500)],
                                   "domain string, lang string, tokens long")
    given = source_mix.share_budget(leaves, ("domain", "lang"), ({"web": 1, "books": 3}, {}), 800, 2)
    found = {(r.domain, r.lang): r.allotted for r in given.collect()}
    # Books get 600, split evenly; web gets 200, of which de can only use 20.
    assert found == pytest.approx({("web", "en"): 180, ("web", "de"): 20, ("books", "en"): 300, ("books", None): 300})
    # With 2,400 to give, books are full at 1,600 and the rest moves up to web.
    given = source_mix.share_budget(leaves, ("domain", "lang"), ({"web": 1, "books": 9}, {}), 2400, 2)
    found = {(r.domain, r.lang): r.allotted for r in given.collect()}
    assert found == pytest.approx({("web", "en"): 780, ("web", "de"): 20, ("books", "en"): 600, ("books", None): 1000})


def test_weight_zero_gets_nothing(spark):
    leaves = spark.createDataFrame([("a", 100), ("b", 100)], "source string, tokens long")
    given = source_mix.share_budget(leaves, ("source",), ({"a": 0},), 150, 1)
    assert {r.source: r.allotted for r in given.collect()} == {"a": 0, "b": 100}


def test_documents(documents):
    docs = documents([(i, "word " * (1 + i % 7)) for i in range(900)] + [(None, "a b"), (5000, None), (5001, ""), (3, "word " * 4)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 10 > 0, F.lit("big")).when(F.col("doc_id").isNotNull(), F.lit("small")))
    clashes = ["path", "last", "whole_epochs", "row"]
    docs = docs.withColumns({c: F.lit("clash") for c in ["epochs", *clashes]})
    sizes = docs.select("doc_id", "source", source_mix.count_words("text").alias("n_tokens"))
    weights = ({"big": 1, "small": 1},)
    mix = source_mix.plan_mix(sizes, ("source",), weights, budget_share=0.5, max_epochs=4)
    chosen = source_mix.apply_mix(docs, mix, ("source",))
    assert chosen.columns == ["doc_id", "text", "source", *clashes, "epochs"]
    total = sizes.agg(F.sum("n_tokens")).first()[0]
    read = {r.source: r.n for r in chosen.groupBy("source").agg(F.sum(F.col("epochs") * source_mix.count_words("text")).alias("n")).collect()}
    assert read[None] == 8  # all that two words can give in four epochs
    for source in ("big", "small"):
        assert 0 <= read[source] - (total * 0.5 - 8) / 2 < 8  # within one document
    again = source_mix.apply_mix(docs, source_mix.plan_mix(sizes.repartition(5), ("source",), weights, 0.5, 4), ("source",))
    assert sorted(map(str, again.collect())) == sorted(map(str, chosen.collect()))


def test_empty_table(documents):
    docs = documents([]).withColumn("source", F.lit("x"))
    mix = source_mix.plan_mix(docs.select("doc_id", "source", F.lit(1).alias("n_tokens")), ("source",), ({},))
    assert source_mix.apply_mix(docs, mix, ("source",)).count() == 0


def test_a_domain_of_their_own_stays(documents):
    docs = documents(["a b c", "d " * 400]).withColumns({"lang": F.lit("en"), "source": F.lit("x"), "domain": F.lit("own")})
    assert {r.domain for r in corpus_queries.mix_documents(docs).collect()} == {"own"}
    assert "domain" in corpus_queries.mix_documents(docs.drop("domain")).columns
