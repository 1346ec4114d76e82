"""Where jobs keep intermediate and output data on the cluster.

Jobs read the shared folder from the session's ``spark.checkpoint.dir``
setting; nothing is ever written to a machine-local temporary folder.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
#: To be raised with every change of what stored tables hold, so that older ones are not read.
STORED_FORMAT = 3


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, also installed as the checkpoint folder.

    Taken from ``spark.checkpoint.dir``; where only ``setCheckpointDir`` was
    called, the folder given there is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None) or current
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder all executors share")
        # In local mode driver and executors are one process on one machine,
        # so a fresh folder of this machine is shared by construction.
        configured = tempfile.mkdtemp(prefix="referlens-")
    if not current:
        sc.setCheckpointDir(configured)
    return configured


def mounted_path(uri: str) -> str:
    """The path under which workers open a folder given as a path or ``file:`` URI."""
    if uri.startswith("file:"):
        return "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        raise RuntimeError(f"{uri} is not mounted as a file system on the workers")
    return uri


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    root = shared_dir(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by the Python workers of ``spark``.

    Jobs that run Python inside tasks (workbook reading and writing) need
    the package on every executor. Where it is not installed there, a zip of
    its modules is written once per application to the shared folder and
    added with ``addPyFile``.
    """
    import importlib.util
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    if spark.conf.get("spark.referlens.installed", "false") == "true":
        _SHIPPED.add(sc.applicationId)
        return
    root = os.path.dirname(os.path.abspath(importlib.util.find_spec("referlens").origin))
    target = run_dir(spark, "package") + ".zip"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    _write_bytes(spark, target, packed.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def spread_scan(df):
    """Deals scanned rows out to ``spark.referlens.scan.tasks`` tasks, where the caller sets that.

    For inputs that Spark cannot split (one Parquet row group, say) and that
    are expensive per row. Unset, the scan's own splits are kept.
    """
    tasks = df.sparkSession.conf.get("spark.referlens.scan.tasks", None)
    return df.repartition(int(tasks)) if tasks else df


def input_signature(spark: SparkSession, path: str) -> str:
    """Identity of the files under ``path``: each one's name, size and time of change. Starts no Spark job."""
    import hashlib
    import re

    jvm = spark.sparkContext._jvm
    folders, found = [path], []
    while folders:
        p = jvm.org.apache.hadoop.fs.Path(folders.pop())
        statuses = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
        # The listing as one text: one call for a whole folder, however many files it holds.
        text = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(statuses).toString()
        entries = re.split(r"(?<=\}), ", re.sub(r"access_time=\d+", "", text).partition("(")[2])
        found += entries
        folders += [m[1] for e in entries if (m := re.search(r"path=(.*?); isDirectory=true", e))]
    return hashlib.sha256("\n".join([path, *sorted(found)]).encode()).hexdigest()[:24]


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


#: Beside a published table's files; Spark's readers overlook names with a leading underscore.
SCHEMA_FILE = "_schema.json"


def _write_bytes(spark: SparkSession, target: str, data: bytes) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(data)
    out.close()


def read_published(spark: SparkSession, path: str):
    """A table written by :func:`publish`, by the schema stored with it: nothing is inferred from its files."""
    from pyspark.sql.types import StructType

    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(f"{path}/{SCHEMA_FILE}")
    stream = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(source)
    text = bytes(stream.readAllBytes()).decode()
    stream.close()
    return spark.read.schema(StructType.fromJson(json.loads(text))).parquet(path)


def publish(df, path: str, partition_by: list[str] | None = None) -> None:
    """Writes ``df`` as Parquet and makes it visible under ``path`` in one step.

    The files are written to a hidden folder beside ``path``, which is renamed
    when the write has succeeded. A stopped write leaves nothing that a reader
    or a file stream would pick up. If ``path`` exists by then, it is kept.
    Packed with zstd, referral rows take half the space of Spark's default.
    """
    spark = df.sparkSession
    parent, _, name = path.rstrip("/").rpartition("/")
    # Spark overlooks names with a leading underscore, unless they hold "=".
    hidden = f"{parent}/_writing-{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*(partition_by or [])).parquet(hidden, compression="zstd")
    jvm = spark.sparkContext._jvm
    _write_bytes(spark, f"{hidden}/{SCHEMA_FILE}", df.schema.json().encode())
    source, target = jvm.org.apache.hadoop.fs.Path(hidden), jvm.org.apache.hadoop.fs.Path(path)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target) and not fs.rename(source, target):
        raise OSError(f"cannot publish {path}")


def derived_path(spark: SparkSession, purpose: str, source_path: str) -> str:
    """Where the table derived from the present files at ``source_path`` belongs."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{STORED_FORMAT}-{input_signature(spark, source_path)}"


def derived_table(spark: SparkSession, purpose: str, source_path: str, build,
                  partition_by: list[str] | None = None, build_missing: bool = True):
    """A table derived from the files at ``source_path``, stored once per state of these files.

    ``build()`` returns the DataFrame to store. It is kept in the shared
    folder, where later applications find it as well; changed input files lead
    to a new table. With ``build_missing`` false nothing is written: without a
    stored table the result is ``build()`` itself. Where the table is stored,
    ``build`` is not called and the source files are not opened.
    """
    path = derived_path(spark, purpose, source_path)
    if not exists(spark, path):
        built = build()
        if not build_missing:
            return built
        publish(built, path, partition_by)
    return read_published(spark, path)
