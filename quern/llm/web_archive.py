"""Convert legacy ARC web archives to WARC, and read WARC archives.

``read_arc`` reads ARC files of versions 1 and 2, plain or gzipped. The version
block at the head of a file names the fields of its header lines, the last of
which declares the length of the record that follows. ``write_warc`` gives each
record the identifier, time, type and digest that a WARC writer would have
given it. Of records with equal payloads one is a ``response`` and the others
are ``revisit`` records, which name it and leave the payload out.

Records are handled one at a time, so a task needs memory for one archive as
stored and one record. Empty payloads are payloads like any other. An ARC
record cut short by the end of its file is kept with what is there. An empty
table gives an archive without records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.spread import spread_join

ARC_RECORDS = "record_id string, url string, ip string, date string, mime string, http string, payload binary, digest string"
WARC_RECORDS = (
    "record_id string, type string, url string, date string, refers_to string, http string, payload binary, "
    "payload_bytes bigint, digest string"
)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of payloads in one batch of rows.
BATCH_BYTES = 4 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a block, with the blank line after it, and the payload; blocks without one are all payload."""
    if block.startswith(b"HTTP/"):
        head, gap, payload = block.partition(b"\r\n\r\n")
        return head + gap, payload
    return b"", block


def _text(raw: bytes) -> str:
    return raw.decode("utf-8", "replace")


def arc_records(name: str, file: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one ARC file, without its version block."""
    fields: list[str] = []
    number = 0
    while line := file.readline():
        if not line.strip():
            continue
        if line.startswith(b"filedesc://"):
            length = int(line.rsplit(b" ", 1)[1])
            # Its second line names the fields of all header lines.
            fields = file.read(length).split(b"\n")[1].decode().strip().lower().split(" ")
            continue
        # Addresses may hold blanks; the other fields do not.
        record = dict(zip(fields, _text(line.rstrip(b"\r\n")).rsplit(" ", len(fields) - 1), strict=True))
        http, payload = _http(file.read(int(record["archive-length"])))
        h = hashlib.md5(f"{name}#{number}".encode()).hexdigest()
        d = record["archive-date"].ljust(14, "0")
        number += 1
        yield (
            f"urn:uuid:{h[:8]}-{h[8:12]}-3{h[13:16]}-a{h[17:20]}-{h[20:]}",
            record["url"], record["ip-address"], f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
            record["content-type"], _text(http), payload, payload_digest(payload),
        )


def warc_records(_: str, file: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one WARC file; digests are worked out from payloads where those are there."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        head: dict[str, str] = {}
        while (line := file.readline()).strip():
            key, _, value = _text(line).partition(":")
            head[key.lower()] = value.strip()
        http, payload = _http(file.read(int(head["content-length"])))
        revisit = head["warc-type"] == "revisit"
        yield (
            head["warc-record-id"].strip("<>"), head["warc-type"], head.get("warc-target-uri"), head["warc-date"],
            head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None, _text(http), payload,
            int(head["x-payload-length"]) if revisit else len(payload),
            head["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        )


def _read(spark: SparkSession, path: str, parse: Callable[[str, io.BufferedIOBase], Iterator[tuple]], columns: str) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    schema = pa.schema([(n, kinds[c.split()[1]]) for n, c in zip(names, columns.split(", "), strict=True)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(some: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)

        held, size, payload = [], 0, names.index("payload")
        for files in batches:
            for name, content in zip(files["path"], files["content"], strict=True):
                file = io.BytesIO(content.as_buffer())
                packed = file.read(2) == b"\x1f\x8b"
                file.seek(0)
                for record in parse(name.as_py().rsplit("/", 1)[1], io.BufferedReader(gzip.GzipFile(fileobj=file)) if packed else file):
                    held.append(record)
                    size += len(record[payload])
                    if size >= BATCH_BYTES:
                        yield batch(held)
                        held, size = [], 0
        if held:
            yield batch(held)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(rows, columns)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the ARC files under ``path``."""
    return _read(spark, path, arc_records, ARC_RECORDS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``; ``payload_bytes`` and ``digest`` are those of the full payload."""
    return _read(spark, path, warc_records, WARC_RECORDS)


def write_warc(records: DataFrame, path: str, prefer: Column) -> None:
    """Write ARC records as gzipped WARC files; of equal payloads, the record with the largest ``prefer`` is the response."""
    light = records.select("record_id", "digest", prefer.alias("prefer"))
    chosen = F.max_by(F.struct("record_id"), F.struct("prefer", "record_id"))["record_id"]
    repeated = light.groupBy("digest").agg(chosen.alias("original"), F.count(F.lit(1)).alias("c")).where("c > 1").drop("c")
    revisits = spread_join(light, repeated, ["digest"]).where("record_id <> original").select("record_id", "original")

    again = F.col("original").isNotNull()
    block = F.when(again, F.col("http")).otherwise(F.concat("http", F.col("payload").cast("string")))  # the cast keeps all bytes
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <"), "original", F.lit(f">\r\nWARC-Profile: {PROFILE}\r\nX-Payload-Length: "), F.octet_length("payload"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    ]
    written = records.join(revisits, "record_id", "left").withColumn("block", block)
    written.select(F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), "block").alias("value")).write.option(
        "lineSep", "\r\n\r\n"
    ).option("compression", "gzip").text(path)
