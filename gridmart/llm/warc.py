"""Web archives (WARC 1.1): one gzip member per record, written and read record by record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.storage import kept

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payloads below this size are stored whole each time: a reference would save next to nothing.
LEAST_REVISIT_BYTES = 1000
CHUNK = 1 << 16
# Stores in which tasks can write and read files themselves.
STORES = ("file", "hdfs", "viewfs", "s3", "s3a", "s3n", "gs", "gcs", "abfs", "abfss")
MANIFEST = "path string, records bigint"
RECORD = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint, url string, payload binary"
)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder given as a path or as a URI that Spark uses (``file:/...`` and ``s3a://`` too)."""
    scheme = re.match("([a-z][a-z0-9+.-]*):/", folder)
    if scheme and scheme[1] not in STORES:
        raise ValueError(f"tasks can't write files to {scheme[1]}: the folder must be in one of {', '.join(STORES)}")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", folder)))


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page_id, url, html: str, refers_to, date: str) -> bytes:
    payload = html.encode()
    # The HTTP header keeps the payload's length, so a revisit tells it without its original.
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": _digest(payload),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def with_originals(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: the page whose equal payload is stored.

    Of equal payloads of ``least_bytes`` or more the one with the largest ``page_id`` is stored
    and the others refer to it. Only payloads that occur more than once take part in the join,
    whose large side Spark splits when one payload has many pages.
    """
    html: Column = F.coalesce("html", F.lit(""))
    source = pages.select("page_id", "url", html.alias("html")).withColumn("digest", F.sha1("html"))
    originals = (
        source.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    refers_to = F.when(F.col("original") != F.coalesce("page_id", F.lit(-1)), F.col("original"))
    return source.join(originals, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page into ``folder`` and return ``path`` and ``records`` per archive.

    ``folder`` must be in a store that all executors reach. A NULL ``html`` is an empty payload;
    a NULL ``url`` leaves the field out; repeated rows become repeated records. Each task attempt
    writes a file of its own, and only files in the returned list count, so a task that ran
    twice adds nothing. ``date`` is the capture time to state.
    """
    _open(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        context = TaskContext.get()
        name = f"pages-{context.partitionId():05d}-{context.taskAttemptId()}.warc.gz"
        count, out = 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(member.compress(_record(*row, date)) + member.flush())
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return with_originals(pages).mapInArrow(run, MANIFEST).transform(kept)


def members(stream) -> Iterator[bytes]:
    """The content of each gzip member of a binary stream, read in chunks."""
    rest = b""
    while rest or (rest := stream.read(CHUNK)):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not rest and not (rest := stream.read(CHUNK)):
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(rest))
            rest = member.unused_data
        yield b"".join(parts)


def parse(record: bytes) -> tuple:
    """One record's row; raises ValueError if its length or a digest is wrong."""
    head, _, body = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    block = body[:size]
    if not version.startswith("WARC/") or body[size:] != b"\r\n\r\n" or _digest(block) != fields["WARC-Block-Digest"]:
        raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    digest, kind = fields["WARC-Payload-Digest"], fields["WARC-Type"]
    if kind == "response" and (len(payload) != length or _digest(payload) != digest):
        raise ValueError(f"damaged payload {fields['WARC-Record-ID']}")
    page_id, refers_to = (
        int(value[len("<urn:page:") : -1] or -1) if (value := fields.get(name)) else None
        for name in ("WARC-Record-ID", "WARC-Refers-To")
    )
    return (
        None if fields["WARC-Record-ID"] == "<urn:page:>" else page_id,
        length,
        base64.b32decode(digest.removeprefix("sha1:")).hex(),
        kind,
        refers_to,
        fields.get("WARC-Target-URI"),
        payload if kind == "response" else None,
    )


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """A row per record of the archives that column ``path`` names, each read from start to end.

    Every record's length and digests are verified; a damaged archive fails the job.
    ``payloads=False`` leaves the payload column NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORD.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        schema = pa.schema(list(zip(names, types, strict=True)))

        def made(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema=schema)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, place = _open(path)
                rows: list[tuple] = []
                held = 0
                with store.open_input_stream(place, compression=None) as stream:
                    for record in members(stream):
                        row = parse(record)
                        rows.append(row if payloads else (*row[:-1], None))
                        held += len(record) if payloads else 200
                        if held > 1 << 24:
                            yield made(rows)
                            rows, held = [], 0
                if rows:
                    yield made(rows)

    return archives.select("path").mapInArrow(run, RECORD)
