import base64
import datetime as dt
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from referlens.llm import warc_archives as warc

DAY = dt.datetime(2024, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc)


def record(name, kind, others=(), **more):
    return {"record_id": f"urn:x:{name}", "type": kind, "target_uri": "http://example.org/", "date": DAY,
            "concurrent_to": [f"urn:x:{o}" for o in others], "refers_to": None, "payload_digest": None,
            "content_type": None, "http_head": None, "payload": b""} | more


def table(spark, records):
    return spark.createDataFrame([tuple(r[c] for c in warc.RECORD.names) for r in records], warc.RECORD)


def captures(spark, path):
    return {r.record_id[6:]: ([x.record_id[6:] for x in r.requests], [bytes(x.payload) for x in r.metadata])
            for r in warc.read_captures(spark, path).collect()}


def test_records_survive_a_round_trip(spark, out_dir):
    http = {"content_type": "application/http; msgtype=response", "http_head": "HTTP/1.1 200 OK\r\nX: \xe9"}
    records = [
        record("a", "response", ["b", "c"], payload=b"\r\n\r\nWARC/1.1\r\n" * 3, payload_digest="ab" * 20, **http),
        record("b", "request", target_uri=None, **(http | {"http_head": ""})),
        record("c", "metadata", payload=os.urandom(3_000_000), content_type="application/warc-fields"),
        record("d", "revisit", refers_to="urn:x:a", target_uri="http://example.org/é")]
    warc.write_records(table(spark, records).repartition(3), out_dir, file_bytes=100)
    assert len([f for f in os.listdir(out_dir) if f.endswith(".warc.gz")]) >= 3
    got = warc.read_records(spark, out_dir)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, table(spark, records).collect()), key=str)
    light = warc.read_records(spark, out_dir, types=["metadata", "revisit"], without_payload=["metadata"])
    assert {(r.type, r.payload) for r in light.collect()} == {("metadata", None), ("revisit", b"")}


def test_links_in_any_direction_and_file(spark, out_dir):
    records = [
        record("r1", "response"), record("q1", "request", ["r1"]), record("m1", "metadata", ["r1"], payload=b"one"),
        record("q2", "request"), record("r2", "response", ["q2"]), record("m2", "metadata", ["q2"], payload=b"two"),
        record("m3", "metadata", ["m2"], payload=b"three"), record("r3", "revisit", refers_to="urn:x:r1"),
        record("q4", "request", ["gone"]), record("m5", "metadata", ["m5"])]
    warc.write_records(table(spark, records).repartition(7), out_dir)
    assert captures(spark, out_dir) == {
        "r1": (["q1"], [b"one"]), "r2": (["q2"], [b"two", b"three"]), "r3": ([], [])}


def test_files_of_other_writers(spark, out_dir):
    digest = base64.b32encode(hashlib.sha1(b"hi").digest()).decode()
    text = (f"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Payload-Digest: SHA1:{digest}\r\n"
            "Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: 21\r\n\r\nHTTP/1.0 200 OK\r\n\r\nhi\r\n\r\n")
    with open(f"{out_dir}/plain.warc", "wb") as out:
        out.write(text.encode())
    row = warc.read_records(spark, out_dir).first()
    assert (row.payload_digest, row.payload, row.http_head) == (hashlib.sha1(b"hi").hexdigest(), b"hi", "HTTP/1.0 200 OK")
    assert row.content_type == "application/http; msgtype=response"


def test_a_cut_off_file_is_named(spark, out_dir):
    with gzip.open(f"{out_dir}/broken.warc.gz", "wb") as out:
        out.write(warc.record_bytes(record("a", "resource", payload=b"x" * 99))[:-40])
    with pytest.raises(Exception, match="broken.warc.gz.*cut off"):
        warc.read_records(spark, out_dir).collect()


def test_pages_with_the_same_content(spark):
    long, most = "é" * 500, "z" * 400_000
    pages = [(1, "http://a.example/x?y#z", long), (2, None, long), (3, "no\r\nurl: x", long[1:]), (4, "u", long[1:]),
             (5, "u", None), (6, "u", ""), (7, "u", most), (7, "u", most), (8, "u", most), (None, "u", most)]
    pages += [(i, "u", "hot " * 300) for i in range(100, 400)]
    docs = spark.createDataFrame([(*p, 0, "x") for p in pages], "page_id long, url string, html string, size int, digest string")
    want = []
    for page_id, _, html in pages:
        body = (html or "").encode()
        top = max(i for i, _, h in pages if i and (h or "") == (html or ""))
        revisit = len(body) >= 1000 and page_id != top
        want.append((page_id, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response",
                     top if revisit else None))
    assert sorted(map(tuple, warc.archived_pages(spark, docs).collect()), key=str) == sorted(want, key=str)
    assert warc.archived_pages(spark, docs.where(F.lit(False))).count() == 0
