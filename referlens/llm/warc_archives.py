"""Web archives (WARC files) as a Spark source and sink, and captures put together from their records.

A crawler stores one visit to a page as several records: what it asked for, what
came back, and notes about the visit. They name each other as made at the same
time ("concurrent to") and may lie in different files. ``read_captures`` joins
them into one nested row per visit. A page that came back unchanged is stored as
a "revisit", which points to the record that holds its content.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType, TimestampType

from referlens.llm.texts import prepare, stored
from referlens.session import mounted_path, run_dir

FORMAT = "referlens_warc"
#: The record that stands for a visit, and those that add to it.
MAIN_TYPES = ("response", "revisit", "resource")
SIDE_TYPES = ("request", "metadata")
RECORD = StructType([
    StructField("record_id", StringType()), StructField("type", StringType()), StructField("target_uri", StringType()),
    StructField("date", TimestampType()), StructField("concurrent_to", ArrayType(StringType())),
    StructField("refers_to", StringType()), StructField("payload_digest", StringType()),
    StructField("content_type", StringType()), StructField("http_head", StringType()), StructField("payload", BinaryType())])
FILE_BYTES = 1 << 30
BATCH_BYTES = 8 << 20
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), mounted_path(path)


def _header_value(text: str) -> str:
    """Blanks and control characters would end a header line or its value; they are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def record_bytes(record: dict) -> bytes:
    """One record of a WARC file, from the columns of ``RECORD``."""
    head, payload = record["http_head"], record["payload"] or b""
    block = payload if head is None else head.encode("latin-1", "replace") + b"\r\n\r\n" + payload
    day = record["date"] or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    lines = ["WARC/1.1", f"WARC-Type: {record['type']}", f"WARC-Record-ID: <{record['record_id']}>",
             f"WARC-Date: {day.astimezone(dt.timezone.utc):%Y-%m-%dT%H:%M:%S.%fZ}"]
    if record["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {_header_value(record['target_uri'])}")
    lines += [f"WARC-Concurrent-To: <{other}>" for other in record["concurrent_to"] or ()]
    if record["refers_to"]:
        lines += [f"WARC-Refers-To: <{record['refers_to']}>", f"WARC-Profile: {IDENTICAL_PAYLOAD}"]
    if record["payload_digest"]:
        lines.append(f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(record['payload_digest'])).decode()}")
    if record["content_type"]:
        lines.append(f"Content-Type: {record['content_type']}")
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _hex_digest(text: str | None) -> str | None:
    """A SHA-1 digest, given in base 32 or base 16, as lower-case hex; null for other algorithms."""
    algorithm, _, value = (text or "").partition(":")
    if algorithm.lower().replace("-", "") != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def parse_records(stream: io.BufferedIOBase, types: set[str], without_payload: set[str]) -> Iterator[dict]:
    """The records of one unpacked WARC file, with the columns of ``RECORD``.

    Only the given ``types`` are returned (all, if none is given); the payload
    of ``without_payload`` is left out. Memory holds one record at a time.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers: list[tuple[str, str]] = []
        while (line := stream.readline()).strip():
            text = line.decode("utf-8", "replace").strip()
            if line[:1] in b" \t" and headers:
                headers[-1] = headers[-1][0], f"{headers[-1][1]} {text}"
            else:
                name, _, value = text.partition(":")
                headers.append((name.lower(), value.strip()))
        first = dict(reversed(headers))
        size, kind = int(first["content-length"]), first.get("warc-type", "")
        if types and kind not in types:
            left = size
            while left and (part := stream.read(min(left, BATCH_BYTES))):
                left -= len(part)
            block = b""
        else:
            block = stream.read(size)
            left = size - len(block)
        if left:
            raise ValueError("the last record is cut off")
        if types and kind not in types:
            continue
        head = None
        if first.get("content-type", "").startswith("application/http"):
            start, _, block = block.partition(b"\r\n\r\n")
            head = start.decode("latin-1")
        yield {
            "record_id": first["warc-record-id"].strip("<>"), "type": kind, "target_uri": first.get("warc-target-uri"),
            "date": dt.datetime.fromisoformat(first["warc-date"]) if "warc-date" in first else None,
            "concurrent_to": [value.strip("<>") for name, value in headers if name == "warc-concurrent-to"],
            "refers_to": first["warc-refers-to"].strip("<>") if "warc-refers-to" in first else None,
            "payload_digest": _hex_digest(first.get("warc-payload-digest")), "content_type": first.get("content-type"),
            "http_head": head, "payload": None if kind in without_payload else block}


class _Written(WriterCommitMessage):
    def __init__(self, files: list[str]):
        self.files = files


class _Writer(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")
        self.file_bytes = int(options.get("file_bytes", FILE_BYTES))
        self.staging = f"{self.path}/_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        from pyspark import TaskContext

        task = TaskContext.get()
        files, folder = _file_system(self.staging)
        files.create_dir(folder, recursive=True)
        names, out, size = [], None, 0
        for batch in iterator:
            for record in batch.to_pylist():
                if out is None or size >= self.file_bytes:
                    if out is not None:
                        out.close()
                    names.append(f"part-{task.partitionId():05d}-{len(names):05d}-{task.attemptNumber()}.warc.gz")
                    out, size = files.open_output_stream(f"{folder}/{names[-1]}", compression=None), 0
                packed = gzip.compress(record_bytes(record), 6, mtime=0)
                out.write(packed)
                size += len(packed)
        if out is not None:
            out.close()
        return _Written(names)

    def commit(self, messages: list[_Written | None]) -> None:
        files, folder = _file_system(self.staging)
        for name in (name for m in messages if m for name in m.files):
            files.move(f"{folder}/{name}", f"{folder.rpartition('/')[0]}/{name}")
        self.abort(messages)

    def abort(self, messages: list[_Written | None]) -> None:
        """Drops what is left in the staging folder, which this write made for itself."""
        files, folder = _file_system(self.staging)
        if files.get_file_info(folder).type != pafs.FileType.NotFound:
            files.delete_dir(folder)


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.types, self.without_payload = (
            {x for x in options.get(name, "").split(",") if x} for name in ("types", "without_payload"))

    def partitions(self) -> list[InputPartition]:
        files, path = _file_system(self.path)
        found = files.get_file_info(pafs.FileSelector(path, recursive=True, allow_not_found=True))
        names = sorted(f.path for f in found if f.path.endswith((".warc", ".warc.gz")) and "/_" not in f.path[len(path):])
        return [InputPartition(name) for name in names] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        schema = to_arrow_schema(RECORD)
        files, _ = _file_system(self.path)
        with files.open_input_stream(partition.value, compression=None) as packed:
            stream = io.BufferedReader(gzip.GzipFile(fileobj=packed) if partition.value.endswith(".gz") else packed, 1 << 16)
            rows, size = [], 0
            try:
                for record in parse_records(stream, self.types, self.without_payload):
                    rows.append(record)
                    size += 500 + len(record["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            except (ValueError, KeyError, EOFError, OSError) as problem:
                raise ValueError(f"cannot read {partition.value}: {problem}") from problem
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


class WarcDataSource(DataSource):
    """WARC files, packed record by record, as rows of ``RECORD``.

    Written files appear when the whole job has succeeded; those of failed or
    repeated tasks never do. Each file is read as a stream by one task.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return RECORD

    def reader(self, schema) -> _Reader:
        return _Reader(self.options)

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options)


def _register(spark: SparkSession) -> None:
    prepare(spark)
    spark.dataSource.register(WarcDataSource)


def write_records(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Writes ``records`` (``RECORD``) as ``.warc.gz`` files of some ``file_bytes`` into the folder ``path``."""
    _register(records.sparkSession)
    records.select(*RECORD.names).write.format(FORMAT).mode("append").option("path", path).option("file_bytes", file_bytes).save()


def read_records(spark: SparkSession, path: str, types: Iterable[str] = (), without_payload: Iterable[str] = ()) -> DataFrame:
    """Records (``RECORD``) of all ``.warc`` and ``.warc.gz`` files below ``path``.

    Fewer ``types`` can be asked for, and types ``without_payload``. For HTTP
    records ``http_head`` has the first lines and ``payload`` the body as sent.
    A damaged file fails the job with its name.
    """
    _register(spark)
    return (spark.read.format(FORMAT).option("types", ",".join(types)).option("without_payload", ",".join(without_payload))
            .load(path))


def _record_id(kind: str, *parts: str) -> Column:
    """The same id for the same parts."""
    digest = F.md5(F.concat_ws("/", F.lit(kind), *(F.coalesce(F.col(p).cast("string"), F.lit("-")) for p in parts)))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "urn:uuid:$1-$2-$3-$4-$5")


def page_records(pages: DataFrame, least_revisit_bytes: int = 1000) -> DataFrame:
    """Request, response and metadata records for ``pages`` (``page_id``, ``url``, ``html``).

    Of pages whose content of ``least_revisit_bytes`` or more is the same, that
    with the largest id is stored as response; the others revisit it and store
    no content. Null content is empty; a null url is left out. Repeated rows are
    stored repeatedly. The metadata record holds the page's id.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    sized = pages.select("page_id", "url", payload.alias("body")).select(
        "*", F.octet_length("body").alias("size"), F.sha1("body").alias("digest"))
    repeated = sized.where(F.col("size") >= least_revisit_bytes).groupBy("digest", "size").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1 and original is not null")
    # Once stored, its true size is known: where it is small, no content is shuffled for this join.
    known = sized.join(stored(repeated.drop("copies"), "repeated-pages"), ["digest", "size"], "left").withColumn(
        "revisit", F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original")))
    main, none = _record_id("response", "page_id", "digest"), F.lit(None).cast("string")
    place = F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#\s]*)([^#\s]*)", 2)
    request_head = F.concat(F.lit("GET "), F.when(place == "", "/").otherwise(place), F.lit(" HTTP/1.1"))
    response_head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size")

    def record(kind: Column, own: Column, others: Column, refers: Column, digest: Column, form: str, head: Column,
               content: Column) -> Column:
        values = {"record_id": own, "type": kind, "target_uri": F.col("url"), "date": F.current_timestamp(),
                  "concurrent_to": others.cast("array<string>"), "refers_to": refers, "payload_digest": digest,
                  "content_type": F.lit(form), "http_head": head, "payload": content}
        return F.struct(*(value.alias(name) for name, value in values.items()))

    empty = F.lit("").cast("binary")
    notes = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))
    return known.select(F.inline(F.array(
        record(F.lit("request"), _record_id("request", "page_id", "digest"), F.array(main), none, none,
               "application/http; msgtype=request", request_head, empty),
        record(F.when(F.col("revisit"), "revisit").otherwise("response"), main, F.array(),
               F.when(F.col("revisit"), _record_id("response", "original", "digest")), F.col("digest"),
               "application/http; msgtype=response", response_head, F.when(~F.col("revisit"), F.col("body")).otherwise(empty)),
        record(F.lit("metadata"), _record_id("metadata", "page_id", "digest"), F.array(main), none, none,
               "application/warc-fields", none, notes.cast("binary")))))


def _captures_of(heads: DataFrame) -> DataFrame:
    """``(record_id, capture_id)`` of the records that lead to a main record, over links in either direction.

    One pass suffices where all records name the main one; each further link
    between a record and its main record takes another. Of several main
    records, the nearest counts, then the one with the smallest id.
    """
    named = heads.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b"))
    links = stored(named.union(named.select("b", "a")).distinct(), "record-links")
    mains = heads.where(F.col("type").isin(*MAIN_TYPES)).select("record_id", F.col("record_id").alias("capture_id"))
    reached = newest = mains.distinct()
    while True:
        found = links.join(newest, F.col("a") == F.col("record_id")).groupBy(F.col("b").alias("record_id")).agg(
            F.min("capture_id").alias("capture_id")).join(reached.select("record_id"), "record_id", "left_anti")
        newest = stored(found, "capture-members")
        if newest.isEmpty():
            return reached
        reached = reached.union(newest)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture in the WARC files below ``path``: its main record with what belongs to it.

    The columns of ``RECORD`` describe the response, revisit or resource record;
    ``requests`` and ``metadata`` list the records made at the same time, in any
    of the files, by their id (``record_id``, ``http_head``, ``payload``).
    Requests and metadata that lead to no main record are no capture. A main
    record that is stored repeatedly gives repeated rows.
    """
    heads = stored(read_records(spark, path, without_payload=MAIN_TYPES), "record-heads")
    side = heads.where(F.col("type").isin(*SIDE_TYPES)).select("record_id", "type", "http_head", "payload")
    part = F.struct("record_id", "http_head", "payload")
    sides = side.join(_captures_of(heads), "record_id").groupBy(F.col("capture_id").alias("record_id")).agg(*(
        F.array_sort(F.collect_set(F.when(F.col("type") == kind, part))).alias(name)
        for kind, name in (("request", "requests"), ("metadata", "metadata"))))
    none = F.array().cast(sides.schema["requests"].dataType)
    return read_records(spark, path, types=MAIN_TYPES).join(sides, "record_id", "left").withColumns(
        {name: F.coalesce(name, none) for name in ("requests", "metadata")})


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """How each of ``pages`` is stored in an archive: written as WARC files and read back.

    ``page_id``, size and SHA-1 digest of the full content, whether the page is
    a response or a revisit, and the page that a revisit refers to.
    """
    path = run_dir(spark, "archive")
    write_records(page_records(pages), path)
    page_id = F.regexp_extract(F.col("metadata")[0]["payload"].cast("string"), r"page-id: (-?\d+)", 1)
    revisit = F.col("type") == "revisit"
    size = F.when(revisit, F.regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast("bigint"))
    read = stored(read_captures(spark, path).select(
        "record_id", F.col("refers_to").alias("original"), page_id.try_cast("bigint").alias("page_id"),
        F.coalesce(size, F.octet_length("payload").cast("bigint")).alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("type").alias("record_type")), "captures")
    originals = read.where("record_type = 'response'").groupBy(F.col("record_id").alias("original")).agg(
        F.min("page_id").alias("refers_to"))
    return read.join(originals, "original", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
