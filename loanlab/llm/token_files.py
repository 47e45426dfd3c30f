"""Token ids of documents in files that can be read document by document.

A file is a series of independent zstandard frames, one a document, that hold its
ids as little-endian unsigned 32-bit integers. A skippable frame with the document
keys follows (JSON), then the seek table of the public "zstandard seekable format":
for each frame its compressed size, its size and the low 32 bits of the XXH64 of its
content. A reader finds a document from the end of the file and decompresses only its
frame; any zstandard tool decompresses the whole.

Files hold ascending ranges of the document key: ``part-00000.zst`` the smallest.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlab.llm.files import located, whole_file
from loanlab.llm.pieces import piece_encoder
from loanlab.llm.texts import stored, text_slices

SKIPPABLE = 0x184D2A50
SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def _numbers(*values: int) -> bytes:
    return np.array(values, "<u4").tobytes()


class TokenFileWriter:
    """Writes one file; ``add`` takes a document's key and the bytes of its ids."""

    def __init__(self, out):
        self.out, self.keys, self.entries = out, [], []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, key, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.out.write(frame)
        self.keys.append(key)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def finish(self) -> None:
        keys = json.dumps(self.keys).encode()
        self.out.write(_numbers(SKIPPABLE, len(keys)) + keys)
        self.entries.append((len(keys) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = np.array(self.entries, ENTRY).tobytes()
        footer = _numbers(len(self.entries)) + bytes([CHECKSUMS]) + _numbers(SEEKABLE)
        self.out.write(_numbers(SEEK_TABLE, len(table) + len(footer)) + table + footer)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        system, path = located(uri)
        self.file = system.open_input_file(path)
        end = self.file.size()
        footer = self._read(end - 9, 9)
        count, magic = int.from_bytes(footer[:4], "little"), int.from_bytes(footer[5:], "little")
        if magic != SEEKABLE or not footer[4] & CHECKSUMS:
            raise ValueError(f"{uri} does not end with a seek table with checksums")
        table = end - 9 - count * ENTRY.itemsize
        entries = np.frombuffer(self._read(table, end - 9 - table), ENTRY)
        self.sizes, self.checksums = entries["size"][:-1].tolist(), entries["checksum"].tolist()
        self.starts = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)]).tolist()
        self.keys = json.loads(self._read(self.starts[-2] + 8, self.starts[-1] - self.starts[-2] - 8))
        self.decompressor = zstandard.ZstdDecompressor()

    def _read(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at ``place`` in ``keys``, checked against their checksum."""
        frame = self._read(self.starts[place], self.starts[place + 1] - self.starts[place])
        found = self.decompressor.decompress(frame, self.sizes[place])
        if xxhash.xxh64_intdigest(found) & 0xFFFFFFFF != self.checksums[place]:
            raise ValueError(f"checksum of document {self.keys[place]} does not match")
        return np.frombuffer(found, "<u4")

    def close(self) -> None:
        self.file.close()


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id`` to each, and write the ids below ``folder``.

    Returns ``(part, file, n_docs, n_tokens, start)`` for each file, ``start`` being
    the number of ids in the files before it. Documents are in ascending order of
    ``key``, null first and repeated keys next to each other. A null text is an empty
    one: its only id is ``end_id``. An empty table gives no file.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast(file.read())
    last = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text_slices(batches, "text")
        part = next(slices, None)
        if part is None:
            return
        encoder, number, total = piece_encoder(sent.value), part.column("part")[0].as_py(), 0
        name = f"{folder}/part-{number:05d}.zst"
        with whole_file(name) as out:
            writer = TokenFileWriter(out)
            while part is not None:
                for one, found in zip(part.column("key").to_pylist(), encoder.ids(part.column("text").to_pylist())):
                    ids = found.tobytes() + last
                    total += len(ids) // 4
                    writer.add(one, ids)
                part = next(slices, None)
            writer.finish()
        yield pa.RecordBatch.from_pydict({"part": [number], "file": [name], "n_docs": [len(writer.keys)], "n_tokens": [total]})

    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    written = ordered.withColumn("part", F.spark_partition_id().cast("long")).mapInArrow(
        write, "part long, file string, n_docs long, n_tokens long"
    )
    files = stored(written, f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))


def read_token_files(files: DataFrame, key_type: str = "long") -> DataFrame:
    """``(key, start, n_tokens, ids_crc32)`` for each document, read back from ``files``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32
    of its ids as stored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                source = TokenFile(name)
                lengths, sums = [], []
                for place in range(len(source.keys)):
                    ids = source.ids(place)
                    lengths.append(len(ids))
                    sums.append(zlib.crc32(ids))
                source.close()
                starts = start + np.cumsum([0, *lengths[:-1]], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(source.keys, key_arrow), pa.array(starts), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    names=["key", "start", "n_tokens", "ids_crc32"],
                )

    key_arrow = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[key_type]
    # As many tasks as files: the list is short, so adaptive execution would put it in one.
    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, f"key {key_type}, start long, n_tokens long, ids_crc32 long")
