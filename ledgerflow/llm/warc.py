"""Web archives: one gzip member per record, written and read as a stream.

Pages with equal payloads are stored once; the others become revisit records
that name the first. The reader decompresses a file piece by piece, takes each
record's length from its header, and checks every digest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.files import reader, writer
from ledgerflow.llm.shared import dealt_files, shared_folder, stored

FILE_BYTES = 256 << 20
READ_BYTES = 1 << 20
END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: int | str, url: str | None, payload: bytes, first: int | str | None, date: str) -> bytes:
    """A compressed record: the page as a response, or a revisit of page `first`."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{quote(str(page))}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": digest(payload),
    }
    if first is None:
        block += payload
    else:
        head |= {"WARC-Refers-To": f"<urn:page:{quote(str(first))}>", "WARC-Profile": SAME_PAYLOAD}
    head |= {"WARC-Block-Digest": digest(block), "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + END) + pack.flush()


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {k.lower(): v.strip() for k, _, v in pairs}


def _members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one after the other."""
    data = stream.read(READ_BYTES)
    while data:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpack.decompress(data))
            data = unpack.unused_data if unpack.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def records(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(record header, HTTP header, payload) of each record; raises ValueError where framing or a digest is wrong."""
    for member in _members(stream):
        head, _, rest = member.partition(END)
        fields = _fields(head)
        length = int(fields["content-length"])
        block = rest[:length]
        if not head.startswith(b"WARC/") or rest[length:] != END:
            raise ValueError(f"wrong length in {fields.get('warc-record-id')}")
        http, _, payload = block.partition(END)
        checks = {"warc-block-digest": block} | ({"warc-payload-digest": payload} if fields["warc-type"] == "response" else {})
        for name, data in checks.items():
            if name in fields and fields[name] != digest(data):
                raise ValueError(f"wrong {name} in {fields.get('warc-record-id')}")
        yield fields, _fields(http), payload


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   least: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page below `folder`; returns the paths of the files.

    Of pages with equal payloads of at least `least` bytes, that with the smallest
    `key` is stored and the others revisit it. A null html has an empty payload. Repeated
    rows are records of their own, stored in full; a page without a key is named by nothing.
    A task that runs again writes new files; only returned paths count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, size = None, 0
        for batch in batches:
            for page, address, payload, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file is None:
                    path, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    file = writer(path)
                data = record("" if page is None else page, address, payload, None if first == page else first, date)
                file.write(data)
                size += len(data)
                if size >= FILE_BYTES:
                    file.close()
                    file = None
                    yield pa.RecordBatch.from_pydict({"path": [path]})
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    pages = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    firsts = pages.filter(F.octet_length("payload") >= least).groupBy("digest").agg(F.min("page").alias("first"))
    rows = pages.join(firsts, "digest", "left").select("page", "url", "payload", F.coalesce("first", "page"))
    return stored(rows.mapInArrow(write, "path string"), "archives")


def read_archives(paths: DataFrame, key: str = "page_id", kind: str = "bigint") -> DataFrame:
    """One row per record: `key`, payload_bytes, payload_digest, record_type and refers_to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = lambda field: field and (field[len("<urn:page:"):-1] or None)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with reader(path) as stream:
                    rows = []
                    for fields, http, _ in records(stream):
                        rows.append((name(fields["warc-record-id"]), int(http["content-length"]), fields["warc-payload-digest"][5:],
                                     fields["warc-type"], name(fields.get("warc-refers-to"))))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    names = ["page", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    rows = dealt_files(paths).mapInArrow(read, "page string, payload_bytes bigint, payload_digest string, record_type string, refers_to string")
    return rows.select(F.col("page").cast(kind).alias(key), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def archived(pages: DataFrame) -> DataFrame:
    """Write `pages` (page_id, url, html) as archives in the shared folder and describe each page from them."""
    paths = write_archives(pages, shared_folder(pages.sparkSession, "warc"))
    return read_archives(paths, kind=pages.schema["page_id"].dataType.simpleString())
