"""Web archives (WARC 1.1): writing pages with payload deduplication, reading in sequence.

Every record is a gzip member of its own, so an archive can be read from any record
on. The reader goes through a file once: it decompresses in blocks, takes the length
of a record from its Content-Length header and checks the SHA-1 digests of block and
payload on the way.

Pages with the same payload are stored once. The page with the smallest id is a
``response``; the others are ``revisit`` records, which keep the HTTP headers and the
digest and refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.files import located, whole_file
from loanlab.llm.texts import new_folder, stored, text_slices

SAME_PAYLOAD = "http://netpreservefoundation.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20
RECORDS = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _named(values: list[tuple[str, str]]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in values).encode()


def record(page_id: object, url: str | None, html: str | None, refers_to: object, date: str) -> bytes:
    """One page as a gzip member: a revisit if ``refers_to`` is given, else a response."""
    payload = (html or "").encode()
    http = b"HTTP/1.1 200 OK\r\n" + _named([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))]) + b"\r\n"
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{quote(json.dumps(page_id), safe='')}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.insert(2, ("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if refers_to is not None:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<urn:page:{quote(json.dumps(refers_to), safe='')}>")]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + _named(fields) + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Member:
    """The decompressed bytes of the gzip members of a file, one after another."""

    def __init__(self, source):
        self.source, self.waiting = source, source.read(READ_BYTES)
        self.unpacker, self.ready = None, bytearray()

    def begin(self) -> bool:
        """Go to the next member; false at the end of the file."""
        if self.ready:
            raise ValueError("a record goes on after its Content-Length")
        self.unpacker = zlib.decompressobj(31)
        self.waiting = self.waiting or self.source.read(READ_BYTES)
        return bool(self.waiting)

    def more(self) -> bool:
        if self.unpacker.eof:
            return False
        self.waiting = self.waiting or self.source.read(READ_BYTES)
        if not self.waiting:
            raise ValueError("the archive ends inside a record")
        self.ready += self.unpacker.decompress(self.waiting, READ_BYTES)
        self.waiting = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
        return True

    def headers(self) -> tuple[str, dict[str, str]]:
        """The first line and the named fields up to the empty line."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                raise ValueError("a record ends inside its headers")
        first, *lines = self.ready[:end].decode().split("\r\n")
        del self.ready[: end + 4]
        return first, {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in blocks."""
        while size:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            part = bytes(self.ready[:size])
            del self.ready[: len(part)]
            size -= len(part)
            yield part


def _page(uri: str) -> str:
    return unquote(uri.removeprefix("<urn:page:").removesuffix(">"))


def read_records(source) -> Iterator[dict]:
    """All records of an open archive, in order, with digests verified."""
    member = _Member(source)
    while member.begin():
        version, fields = member.headers()
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        block = b"".join(member.take(int(fields["content-length"])))
        while member.more():
            pass
        if member.ready != b"\r\n\r\n":
            raise ValueError("a record does not end where its Content-Length says")
        member.ready.clear()
        head, _, payload = block.partition(b"\r\n\r\n")
        lengths = [x.split(b":")[1] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        kind, stated = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
        if digest(block) != fields["warc-block-digest"].removeprefix("sha1:") or kind == "response" and digest(payload) != stated:
            raise ValueError(f"digest of {fields['warc-record-id']} does not match")
        yield {
            "page_id": _page(fields["warc-record-id"]),
            "url": fields.get("warc-target-uri"),
            "record_type": kind,
            "refers_to": _page(fields["warc-refers-to"]) if "warc-refers-to" in fields else None,
            "payload_bytes": len(payload) if kind == "response" else int(lengths[0]),
            "payload_digest": stated,
            "payload": payload if kind == "response" else None,
        }


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Write every page to an archive below ``folder``; returns ``(file, records)``.

    A null page text is an empty payload. Payloads below ``least_bytes`` are stored
    with every page. Pages without an id are never referred to.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    wanted = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("html")).withColumn("digest", F.unhex(F.sha1("html")))
    shared = wanted.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
    # Stored, so the join can split the pages of a payload that very many share.
    shared = stored(shared.where("n > 1 and first is not null").select("digest", "first"), new_folder(pages.sparkSession, "payloads"))
    joined = wanted.join(shared, "digest", "left")
    refers = F.when(~F.col("key").eqNullSafe(F.col("first")) & (F.octet_length("html") >= least_bytes), F.col("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text_slices(batches, "html")
        part = next(slices, None)
        if part is None:
            return
        name, count = f"{folder}/pages-{part.column('part')[0].as_py():05d}.warc.gz", 0
        with whole_file(name) as out:
            while part is not None:
                for row in part.to_pylist():
                    out.write(record(row["key"], row["url"], row["html"], row["refers"], date))
                    count += 1
                part = next(slices, None)
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    rows = joined.select("key", "url", "html", refers.alias("refers"), F.spark_partition_id().alias("part"))
    return stored(rows.mapInArrow(write, "file string, records long"), f"{folder}/files")


def read_archives(files: DataFrame, payload: bool = False) -> DataFrame:
    """The records of all archives named in ``files.file``.

    Page ids come back as JSON text; ``payload_bytes`` and ``payload_digest`` (bare
    base32 SHA-1) are those of the full payload, for revisits as well. With
    ``payload`` the bytes of responses are returned too.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("file").to_pylist():
                system, path = located(name)
                with system.open_input_stream(path, compression=None) as source:
                    rows, held = [], 0
                    for row in read_records(source):
                        held += len(row["payload"] or b"") if payload else 200
                        rows.append(row if payload else {k: v for k, v in row.items() if k != "payload"})
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, shape)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, shape)

    fields = [("payload_bytes", pa.int64()) if n == "payload_bytes" else (n, pa.string()) for n in
              ("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest")]
    shape = pa.schema([*fields, ("payload", pa.binary())] if payload else fields)
    # As many tasks as files: the list is short, so adaptive execution would put it in one.
    return files.select("file").repartition(max(1, files.count())).mapInArrow(read, RECORDS + ", payload binary" * payload)
