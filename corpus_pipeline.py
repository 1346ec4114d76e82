"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that the one before it kept and returns a
table with the same columns; the last adds how often each document is read.
``run`` writes every stage's result to the cluster's shared folder and reads it
back, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from referlens.llm import benchmark_overlap, compression_quality, corpus_queries, line_runs, simhash_groups
from referlens.llm.texts import prepare, read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the compression classifier rejects."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = compression_quality.fit_quality_model(docs, labels)
    return docs.where(compression_quality.quality_score("text", model) >= corpus_queries.KEEP_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deletes later copies of repeated line runs, and documents of which nothing is left.

    ``n_chars`` is counted anew for texts that lost lines.
    """
    prepare(spark)
    done = line_runs.drop_repeated_runs(docs).where(r"removed_lines = 0 or text rlike '[^ \\t\\n\\x0B\\f\\r]'")
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        done = done.withColumn("n_chars", F.when(F.col("removed_lines") > 0, size).otherwise(F.col("n_chars")))
    return done.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group whose SimHash fingerprints are two bits apart at most."""
    prepare(spark)
    return simhash_groups.keep_one_per_group(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark text."""
    return benchmark_overlap.drop_leaked(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Chooses documents by the target weights of their domain, language and source."""
    prepare(spark)
    return corpus_queries.mix_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
