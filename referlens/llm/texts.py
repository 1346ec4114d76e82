"""Small helpers that several corpus operations share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from referlens.session import run_dir, ship_package


BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 16 << 20

#: Lower-cases A-Z and blanks every other ASCII character but digits and letters.
PLAIN_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def text_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()).to_pylist()]


def prepare(spark: SparkSession) -> None:
    """Readies the session for Python work on texts.

    Tasks get this package, and texts in batches of at most ``BATCH_BYTES``
    unless the application was started with a limit of its own.
    """
    ship_package(spark)
    if not spark.sparkContext.getConf().contains(BATCH_SETTING):
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, in a session that is ready for Python work on it."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read back.

    Later steps neither repeat the work nor depend on the executors that did
    it, and the planner knows the table's true size.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
