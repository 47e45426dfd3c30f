"""Shared ground of the text operators: Arrow passes over texts, word arrays, stored results.

Texts are processed in slices of about a megabyte, so the memory a task needs
depends on the longest single text and not on the partition. Inside a slice,
words are runs of bytes found with NumPy; every word or longer span gets a
64-bit hash of its bytes. The hash uses random byte codes, so two different
spans share one with a probability of about 2**-64.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlab.sources.tables import checkpoint_root

SLICE_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_SPACE = ~WHITE_SPACE


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder for one run's files, in the checkpoint folder all executors share."""
    return f"{checkpoint_root(spark)}/loanlab-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back: its lineage ends there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id"
) -> DataFrame:
    """Documents with a value in ``labels.<label>``: ``most`` of them at most, the same ones each time.

    The ids are drawn by hash from the narrow label table; as their number is
    bounded they are broadcast, so only the texts of the sample leave the scan.
    The label comes back as column ``target``. A document id labelled more than
    once keeps its smallest label.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    drawn = known.groupBy(F.col(key).alias("sampled_id")).agg(F.min(label).alias("target"))
    drawn = drawn.orderBy(F.xxhash64("sampled_id"), "sampled_id").limit(most)
    rest = docs.drop("target")
    return rest.join(F.broadcast(drawn), rest[key] == drawn["sampled_id"]).drop(drawn["sampled_id"])


def text_slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``most`` bytes of text, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def with_text_results(
    docs: DataFrame,
    text: str,
    results: str,
    begin: Callable[[], Callable[[pa.Array], list]],
    keep: list[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns ``results`` (a DDL schema), computed from column ``text`` slice by slice.

    ``begin`` runs once a task and returns the function from an array of texts
    (null for null) to one array a result column. ``keep`` names the columns to
    return beside the results (default: all). A result column replaces an input
    column of the same name.
    """
    added = StructType.fromDDL(results)
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in names and (keep is None or f.name in keep)]
    read = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{text}`").alias("__text"))
    count = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = begin()
        for part in text_slices(batches, "__text", slice_bytes):
            made = compute(part.column("__text"))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:count], *made], names=[*part.schema.names[:count], *added.names]
            )

    return read.mapInArrow(run, StructType([*kept, *added]))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and the n + 1 offsets between them. Null is empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64, len(texts) + 1, texts.offset * 8)
    found = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return found[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of the bytes marked in ``wanted`` (256 flags) that do not cross texts.

    Returns their starts and ends, and for each text the index of its first run
    (with the total as last entry).
    """
    inside = wanted[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | border[1:-1]
    closes[:-1] &= ~inside[1:] | border[1:-1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


_CODES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def _grown_powers(n: int) -> np.ndarray:
    """Powers of the hash's base and of its inverse modulo 2**64, n of each at least."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, n + n // 4), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class SpanHasher:
    """64-bit hashes of any spans of ``data``, at a constant cost a span."""

    def __init__(self, data: np.ndarray):
        self.powers = _grown_powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * self.powers[0, : len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.powers[1, starts])


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of a text, and the index of each window's first word."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.ones(len(words), bool)
    for back in range(1, width):
        last = first[1:] - back
        inside[last[last >= first[:-1]]] = False
    at = np.flatnonzero(inside[:count])
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mixed(total[at]), at
