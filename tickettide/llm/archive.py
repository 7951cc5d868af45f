"""Web archives in dictionary-compressed WARC files (``.warc.zst``).

A Zstandard dictionary built from sample records leads each file in a skippable frame, and every
record is a frame of its own, so that single records can be read. Pages with equal payloads are
stored once; the others revisit that record.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickettide.llm.tables import stored
from tickettide.session import ship_package

DICTIONARY_BYTES = 110 * 1024
SAMPLE_RECORDS = 1000
#: Longer pages teach a dictionary of this size nothing more.
SAMPLE_PAGE_BYTES = 64 * 1024
#: A payload of fewer bytes is stored again rather than revisited.
REVISIT_BYTES = 1000
FILE_BYTES = 256 << 20
DICTIONARY_FRAME = 0x184D2A5D
ID = "urn:page:"


def record(page_id, url: str | None, kind: str, refers_to, size: int, sha1: str, payload: bytes, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP header, with the full length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="".join(map(chr, range(33, 127))).replace("%", "")))
    if kind == "revisit":
        head += [f"WARC-Refers-To: <{ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def build_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary trained on records of at most ``SAMPLE_RECORDS`` pages, chosen by a hash."""
    usable = pages.where(F.octet_length("html").between(1, SAMPLE_PAGE_BYTES)).select("page_id", "url", "html")
    chosen = usable.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_RECORDS).distinct()
    rows = usable.join(F.broadcast(chosen), "page_id").orderBy("page_id").limit(SAMPLE_RECORDS).collect()
    records = []
    for row in rows:
        payload = row["html"].encode()
        sha1 = hashlib.sha1(payload).hexdigest()
        records.append(record(row["page_id"], row["url"], "response", None, len(payload), sha1, payload, date))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:  # too few records to train on: their own text is the dictionary
        return b"".join(records)[-DICTIONARY_BYTES:] or record(0, "http://", "response", None, 0, "00" * 20, b"", date)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Adds ``size``, ``sha1``, ``kind`` and ``refers_to``.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, that with the largest id is the
    response and the others revisit it. Only payloads that occur twice take part in the join.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", F.octet_length(html).cast("long").alias("size"), F.sha1(html).alias("sha1"))
    repeated = (rows.where(F.col("size") >= REVISIT_BYTES).groupBy("sha1")
                .agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1 and first is not null")
                .select("sha1", "first"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return rows.join(repeated, "sha1", "left").withColumn("refers_to", refers_to).drop("first").withColumn(
        "kind", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``.

    Returns ``path`` and ``records`` of each file. A task writes under a name of its own attempt
    and renames the file when it is whole, so a repeated task replaces its files. A null page
    has an empty payload.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = build_dictionary(pages, date)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        context = TaskContext.get()
        shared = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        lead = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
        rows = (row for batch in batches for at in range(0, batch.num_rows, 500)
                for row in batch.slice(at, 500).to_pylist())
        row, number = next(rows, None), 0
        while row is not None:
            name = f"{root}/pages-{context.partitionId():05d}-{number:03d}.warc.zst"
            part = f"{name}.{context.taskAttemptId()}"
            with system.open_output_stream(part, compression=None) as out:
                out.write(lead)
                written = records = 0
                while row is not None and written < FILE_BYTES:
                    payload = b"" if row["kind"] == "revisit" else (row["html"] or "").encode()
                    written += out.write(compressor.compress(record(
                        row["page_id"], row["url"], row["kind"], row["refers_to"], row["size"], row["sha1"], payload, date)))
                    records, row = records + 1, next(rows, None)
            system.move(part, name)
            yield pa.RecordBatch.from_pydict({"name": [name.rpartition("/")[2]], "records": [records]})
            number += 1

    files = with_revisits(pages).mapInArrow(task, "name string, records bigint")
    return stored(files, "archive-files").select(F.concat(F.lit(folder + "/"), "name").alias("path"), "records")


def read_records(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of each record of one archive."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    shared = zstandard.ZstdCompressionDict(stream.read(size))
    text = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(stream, read_across_frames=True), 1 << 20)
    while text.readline():
        head = _headers(text)
        block = io.BytesIO(text.read(int(head["content-length"])))
        block.readline()
        http = _headers(block)
        text.read(4)
        yield head, http, block.read()


def _headers(stream) -> dict[str, str]:
    out = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the archives in ``files`` (``path``).

    Returns ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest``
    (hex SHA-1), both of the full payload, ``url`` and ``html`` (null for a revisit). A payload
    that doesn't match its digest is an error.
    """
    ship_package(files.sparkSession)

    def row(head: dict[str, str], http: dict[str, str], payload: bytes) -> dict:
        page_id, refers_to = (head.get(k, "").strip("<>").removeprefix(ID) for k in ("warc-record-id", "warc-refers-to"))
        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
        whole = head["warc-type"] == "response"
        if whole and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"page {page_id} doesn't match its digest")
        return {"page_id": int(page_id) if page_id else None, "record_type": head["warc-type"],
                "refers_to": int(refers_to) if refers_to else None, "payload_bytes": int(http["content-length"]),
                "payload_digest": digest, "url": head.get("warc-target-uri"), "html": payload.decode() if whole else None}

    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("url", pa.string()), ("html", pa.string())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                rows = []
                with system.open_input_stream(name, compression=None) as stream:
                    for found in read_records(stream):
                        rows.append(row(*found))
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(tasks, "path").mapInArrow(
        task, "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
              "url string, html string")
