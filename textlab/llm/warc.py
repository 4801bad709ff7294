"""WARC archives of web pages: one gzip member per record, repeated payloads stored once.

Writing: of pages with equal payloads the one with the lowest id is a ``response`` record; the others
are ``revisit`` records that name it and hold only its headers. Reading goes through an archive
from front to back in bounded memory and checks every length and digest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.llm.common import file_store, stored
from textlab.session import run_folder
from textlab.sources.tables import read_table

# An archive is closed when it has this many compressed bytes.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Archives carry the time of the crawl; pages without one get the start of the epoch.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def sha1_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed record. Line breaks in a URL are percent-encoded, as they would end the header."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = refers_to is not None
    block = http if revisit else http + payload
    url = url and url.replace("\r", "%0D").replace("\n", "%0A")
    head = _headers("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": UNKNOWN_DATE,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_digest(block)}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _members(source) -> Iterator[Iterator[bytes]]:
    """The gzip members of an open file, each as its decompressed parts."""
    raw = source.read(READ_BYTES)

    def parts() -> Iterator[bytes]:
        nonlocal raw
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            if not raw and not (raw := source.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            part = unpacker.decompress(raw, READ_BYTES)
            raw = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
            if part:
                yield part

    while raw or (raw := source.read(READ_BYTES)):
        yield parts()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(source) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Each record's headers, HTTP headers and payload; fails on a wrong length or digest."""
    for parts in _members(source):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            data += next(parts)
        fields = _fields(data[:end])
        first, size = end + 4, int(fields["content-length"])
        for part in parts:
            data += part
        if len(data) != first + size + 4 or data[-4:] != b"\r\n\r\n":
            raise ValueError(f"record {fields['warc-record-id']} is not as long as it says")
        block = bytes(data[first : first + size])
        if fields["warc-block-digest"] != f"sha1:{sha1_digest(block)}":
            raise ValueError(f"the block of record {fields['warc-record-id']} does not match its digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        if fields["warc-type"] == "response" and fields["warc-payload-digest"] != f"sha1:{sha1_digest(payload)}":
            raise ValueError(f"the payload of record {fields['warc-record-id']} does not match its digest")
        yield fields, _fields(http), payload


def with_first_copy(spark: SparkSession, pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with ``refers_to``: the lowest id with the same payload, where that is another page.

    Payloads under ``least_bytes`` refer to none. Takes and returns ``page_id, url, html``, with a
    null payload as an empty one. Of rows with the same id and payload each counts as the first.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    size = F.octet_length("html")
    copies = pages.where(size >= least_bytes).groupBy(digest.alias("copy_digest"))
    first = copies.agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Stored, so that the join below can split the rows of a payload that many pages share.
    first = stored(spark, first.select("copy_digest", "first_id"), "first_copies")
    joined = pages.withColumn("copy_digest", F.when(size >= least_bytes, digest)).join(first, "copy_digest", "left")
    other = F.col("page_id").isNull() | (F.col("first_id") != F.col("page_id"))
    return joined.select("page_id", "url", "html", F.when(other, F.col("first_id")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` as archives under ``folder`` and list them in ``path``.

    The list names only archives of finished tasks; an empty table gives none.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_store(folder)
        files.create_dir(root, recursive=True)
        out, name, size = None, "", 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    name, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(name, compression=None)
                payload = html.as_py().encode()
                size += out.write(record(page_id.as_py(), url.as_py(), payload, sha1_digest(payload), refers_to.as_py()))
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [name]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string")


def read_archives(listed: DataFrame, folder: str) -> DataFrame:
    """The records of the listed archives.

    ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest`` of the full payload.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"

    def number(urn: str | None) -> int | None:
        digits = urn and urn.strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = file_store(folder)
        names = ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

        for batch in batches:
            for path in batch["path"].to_pylist():
                with files.open_input_stream(path, compression=None) as source:
                    rows, held = [], 0
                    for fields, http, payload in read_records(source):
                        kind = fields["warc-type"]
                        rows.append((number(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, number(fields.get("warc-refers-to")),
                                     payload if kind == "response" else None, int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")))
                        held += len(payload)
                        if held >= 16 * READ_BYTES or len(rows) >= 10_000:
                            yield packed(rows)
                            rows, held = [], 0
                    if rows:
                        yield packed(rows)

    return listed.repartition(max(1, listed.count()), "path").mapInArrow(read, schema)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page as a WARC record, read the archives back and return what each record says."""
    out = f"{run_folder(spark, 'archives')}/files"
    listed = stored(spark, write_archives(with_first_copy(spark, read_table(spark, folder, "pages")), out), "archive_list")
    return read_archives(listed, out).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
