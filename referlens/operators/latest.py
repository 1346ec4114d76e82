"""Current state of each referral across repeated exports.

A referral is exported again and again as its state moves on. The current
row of a referral is its row in the export with the latest ``exported_at``
(ties broken by file name); exact repeats within one export collapse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from referlens.session import publish

KEY = "referral_id"


def _export() -> Column:
    return F.struct("exported_at", "source_file")


def _of_exports(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Different ``rows`` whose ``_key`` and ``source_file`` are ``wanted``.

    Full rows are shuffled once, by these two columns: equal rows then already share a task.
    """
    return rows.join(wanted.select("_key", "_export.source_file"), ["_key", "source_file"], "left_semi").select(
        *rows.columns).distinct().drop("_key")


def latest_rows(landed: DataFrame, key: str = KEY) -> DataFrame:
    """One row per ``key``: the latest exported state.

    The newest export of each referral is found from three narrow columns;
    the full rows are then only filtered, by a join with that list. Repeats
    inside one export are equal in every column and collapse in a hash
    aggregate, so full rows are never sorted by their content.
    """
    keyed = landed.withColumn("_key", F.struct(key))  # equal for null keys, too
    return _of_exports(keyed, keyed.groupBy("_key").agg(F.max(_export()).alias("_export")))


def merge_latest(current: DataFrame, incoming: DataFrame, key: str = KEY) -> DataFrame:
    """Upsert ``incoming`` exports into ``current`` (one row per ``key``); the later export wins.

    Applying exports one by one in any order gives the same table as
    :func:`latest_rows` over all of them. Which referrals change is found from
    narrow columns; where they are few, the current table isn't shuffled.
    """
    current, incoming = (rows.withColumn("_key", F.struct(key)) for rows in (current, incoming))
    held = current.select(F.col("_key").alias("_held_key"), _export().alias("_held"))
    newer = incoming.groupBy("_key").agg(F.max(_export()).alias("_export")).join(
        held, (F.col("_key") == F.col("_held_key")) & (F.col("_held") >= F.col("_export")), "left_anti")
    kept = current.join(newer.select("_key"), "_key", "left_anti").drop("_key")
    return kept.unionByName(_of_exports(incoming, newer))


VERSION = "version"


def _versions(spark, table_dir: str, complete: bool = True) -> list[int]:
    """Numbers of the versions in ``table_dir``, in order; all folders if ``complete`` is false."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{VERSION}=*" + ("/_SUCCESS" if complete else ""))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [st.getPath().getParent() if complete else st.getPath() for st in (fs.globStatus(pattern) or [])]
    return sorted(int(p.getName().split("=", 1)[1]) for p in found)


def read_current(spark, table_dir: str) -> DataFrame | None:
    """The newest completely written version of the current table, if any."""
    versions = _versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{VERSION}={versions[-1]}")


def upsert_into_current(landed: DataFrame, table_dir: str, key: str = KEY) -> DataFrame:
    """Merges newly landed exports into the current table and writes its next version.

    The merge keeps the later export per referral and is idempotent, so a
    run can be repeated after a stop. Each version is a full Parquet table
    under ``version=<n>`` that appears in one step; readers take the newest one.
    Nothing is overwritten: old versions stay until their owner removes them.
    One run may write at a time.
    """
    spark = landed.sparkSession
    current = read_current(spark, table_dir)
    merged = latest_rows(landed, key) if current is None else merge_latest(current, landed.select(*current.columns), key)
    target = f"{table_dir.rstrip('/')}/{VERSION}={max(_versions(spark, table_dir, complete=False), default=-1) + 1}"
    publish(merged, target)
    return spark.read.schema(merged.schema).parquet(target)
