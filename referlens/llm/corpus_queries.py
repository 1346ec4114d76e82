"""The corpus operations applied to a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from referlens.llm import compression_bands as quality_bands
from referlens.llm import compression_quality as quality_classifier
from referlens.llm import (
    benchmark_overlap,
    kneser_ney,
    license_templates,
    line_runs,
    periodic_runs,
    simhash_groups,
    source_mix,
    unigram_counts,
    warc_archives,
)
from referlens.llm.texts import read_table, stored

#: Lowest quality score of documents that are kept.
KEEP_QUALITY = 0.7

#: Levels of the source tree and the weights of their names; others weigh 1.
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = ({"brief": 1, "article": 6, "long_read": 3}, {"en": 5, "de": 2, "fr": 2, "es": 1}, {})


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, two bits apart at most."""
    groups = simhash_groups.near_duplicate_groups(read_table(spark, tables_dir, "documents"), 3, 2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _in_fold(remainder: int, folds: int) -> Column:
    """Whether a document belongs to the held-out fold, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == remainder, F.lit(False))


def compression_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document: repeated words, length, and how well it compresses."""
    return quality_bands.quality_verdicts(read_table(spark, tables_dir, "documents"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_templates.find_licenses(read_table(spark, tables_dir, "documents"))


def compression_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from a classifier that never saw the held-out fold's labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~_in_fold(2, 4))
    model = quality_classifier.fit_quality_model(docs, labels.select("doc_id", F.col("quality").alias("label")))
    score = quality_classifier.quality_score("text", model)
    return docs.select("doc_id", _in_fold(2, 4).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_QUALITY).cast("int"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document under a bigram model of the documents not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", _in_fold(2, 7).alias("held_out"), "text")
    model = kneser_ney.train(docs.where("not held_out"))
    return kneser_ney.score_texts(docs, model, keep=("doc_id", "held_out"))


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without line runs that an earlier document holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_runs.drop_repeated_runs(docs)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark text, with the share of it they hold."""
    return benchmark_overlap.benchmark_leaks(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to the production weights, with ``epochs`` per document.

    The ``domain`` of a text is its length class: brief, article or long read.
    It is returned, unless ``docs`` have a column of this name: that one stays.
    """
    domain, lang, source = MIX_LEVELS
    own = domain in docs.columns
    while domain in docs.columns:
        domain = f"_{domain}"
    size = F.length("text")
    docs = docs.withColumn(domain, F.when(size < 500, "brief").when(size < 10_000, "article").otherwise("long_read"))
    levels = (domain, lang, source)
    sizes = stored(docs.select("doc_id", *levels, source_mix.count_words("text").alias("n_tokens")), "token-counts")
    mixed = source_mix.apply_mix(docs, source_mix.plan_mix(sizes, levels, MIX_WEIGHTS), levels)
    return mixed.drop(domain) if own else mixed


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents chosen so that domains, languages and sources reach their weights."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    return mix_documents(docs).drop("text")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary of the tokenizer folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents")
    return unigram_counts.count_tokens(docs, unigram_counts.Vocabulary.from_file(path))


def _more_periods(a: Column, b: Column) -> Column:
    """Order of two runs: more periods first, then the earlier start, then the smaller period."""
    order = F.struct(b["length"] * a["period"] - a["length"] * b["period"], a["start"] - b["start"], a["period"] - b["period"])
    return F.when(order > F.struct(*[F.lit(0).cast("bigint")] * 3), 1).otherwise(-1)


def periodic_passages(docs: DataFrame) -> DataFrame:
    """What repeats itself within each text of ``docs`` (``doc_id``, ``text``).

    Per document: the number of runs of six words and four periods at least,
    the run with the most periods, and checksums of the list of runs and of the
    text without their repeats.
    """
    found = docs.select("doc_id", periodic_runs.find_runs("text").alias("found")).select("doc_id", "found.*")
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("best", F.try_element_at(F.array_sort("runs", _more_periods), F.lit(1))).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every web page is stored in an archive that keeps the same content once."""
    return warc_archives.archived_pages(spark, read_table(spark, tables_dir, "pages"))
