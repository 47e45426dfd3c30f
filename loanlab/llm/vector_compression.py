"""Product codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are trained with Lloyd's rounds over cover trees. Every block of vectors
holds one tree for each vector part (Izbicki and Shelton, "Faster cover trees", 2015): a
node covers its descendants within a radius, and its children keep half of that apart.
Nodes know the sum and number of the parts below them. If the second nearest entry is
further from a node's centre than the nearest by more than twice the radius, the
triangle inequality gives the whole subtree to the nearest one; other nodes descend,
down to single parts, which are compared exactly.

Trees are built once, stored, and searched again in each round. Components are whole
numbers, so sums and distances are exact and do not depend on blocks or partitions.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from loanlab.llm.texts import new_folder, stored

PARTS = 4
ENTRIES = 256
TURNS = 4
SCALE = 1024
BLOCK_ROWS = 2048
LEAF = 16
#: Whole-number components are held to plus and minus this.
MOST = 1 << 26


@dataclass
class CoverTree:
    """Distinct points in tree order, so that the points below a node are a slice."""

    points: np.ndarray  # n x d
    times: np.ndarray  # how many rows have the point
    node: np.ndarray  # nodes x 4: first and last point of the slice, first and last child
    radius: np.ndarray
    place: np.ndarray  # of each row, the index of its point


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the whole-number rows of ``a`` and ``b``."""
    most = max(abs(a).max(initial=0), abs(b).max(initial=0))
    kind = np.float64 if 4 * a.shape[1] * int(most) ** 2 < 2**53 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


def cover_tree(rows: np.ndarray, leaf: int = LEAF) -> CoverTree:
    """The tree of the distinct rows. A node's first point is its centre."""
    points, place, times = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
    order = np.arange(len(points))
    nodes, radii = [[0, len(points), 0, 0]], [0.0]
    at = 0
    while at < len(nodes):
        start, stop = nodes[at][:2]
        own = order[start:stop].copy()
        if len(own) > 1:
            from_centre = np.sqrt(distances(points[own], points[own[:1]])[:, 0])
            radii[at] = float(from_centre.max())
            if len(own) <= leaf:
                groups = [own[k : k + 1] for k in range(len(own))]
            else:
                groups, left = [], own
                while len(left):
                    near = distances(points[left], points[left[:1]])[:, 0] <= (radii[at] / 2) ** 2
                    groups.append(left[near])
                    left = left[~near]
            order[start:stop] = np.concatenate(groups)
            nodes[at][2:] = len(nodes), len(nodes) + len(groups)
            for group in groups:
                nodes.append([start, start + len(group), 0, 0])
                radii.append(0.0)
                start += len(group)
        at += 1
    where = np.empty(len(order), np.int64)
    where[order] = np.arange(len(order))
    return CoverTree(points[order], times[order], np.array(nodes), np.array(radii), where[place.ravel()])


def nearest_entries(tree: CoverTree, entries: np.ndarray) -> np.ndarray:
    """For each point the index of its nearest entry; of equally near ones the first."""
    found = np.zeros(len(tree.points), np.int64)
    front = np.zeros(1, np.int64)
    while len(front):
        node, radius = tree.node[front], tree.radius[front]
        apart = distances(tree.points[node[:, 0]], entries)
        best = apart.argmin(axis=1)
        whole = radius == 0
        if len(entries) > 1:
            first, second = np.sqrt(np.partition(apart, 1, axis=1)[:, :2].astype(float)).T
            whole |= second - first > 2 * radius * (1 + 1e-9) + 1e-6 * (1 + second * 1e-6)
        else:
            whole[:] = True
        sizes = node[whole, 1] - node[whole, 0]
        first_points = np.repeat(node[whole, 0] - np.cumsum(sizes) + sizes, sizes)
        found[first_points + np.arange(sizes.sum())] = np.repeat(best[whole], sizes)
        front = np.concatenate([np.arange(a, b) for a, b in node[~whole, 2:]] or [front[:0]])
    return found


def entry_sums(tree: CoverTree, entries: np.ndarray) -> np.ndarray:
    """For each entry the componentwise sum of its points, and in the last column their number."""
    found = nearest_entries(tree, entries)
    out = np.zeros((len(entries), tree.points.shape[1] + 1), np.int64)
    # Neighbours in the tree share their entry: differences of cumulative sums give each run at once.
    ends = np.flatnonzero(np.diff(found, append=-1))
    totals = np.column_stack([tree.points * tree.times[:, None], tree.times]).cumsum(axis=0)[ends]
    np.add.at(out, found[ends], np.diff(totals, axis=0, prepend=0))
    return out


def _packed(trees: list[CoverTree]) -> bytes:
    out = io.BytesIO()
    np.savez(out, *[x for t in trees for x in (t.points.astype(np.int32), t.times, t.node, t.radius, t.place.astype(np.int32))])
    return out.getvalue()


def _unpacked(data: bytes) -> list[CoverTree]:
    with np.load(io.BytesIO(data)) as found:
        arrays = [found[f"arr_{k}"] for k in range(len(found.files))]
    return [CoverTree(arrays[k].astype(np.int64), *arrays[k + 1 : k + 5]) for k in range(0, len(arrays), 5)]


def whole_numbers(vectors: pa.Array, length: int, parts: int, scale: int) -> np.ndarray:
    """``parts`` x rows x width: floor(scale * x), cut into equal parts, the last one filled up with zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    whole = np.floor(np.clip(values * scale, -MOST, MOST)).astype(np.int64)
    width = -(-length // parts)
    return np.pad(whole, ((0, 0), (0, parts * width - length))).reshape(len(whole), parts, width).transpose(1, 0, 2)


@dataclass
class Codebooks:
    """``entries[part, index]`` is a codebook entry; vectors have ``length`` components."""

    entries: np.ndarray
    length: int
    scale: int

    def components(self) -> list[int]:
        """All components in the order of part, entry and position, without what fills up the last part."""
        parts, _, width = self.entries.shape
        return [int(x) for p in range(parts) for e in self.entries[p] for x in e[: max(0, self.length - p * width)]]


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has components, all of them finite."""
    x = F.col(f"`{vector}`")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(x.isNotNull() & (F.size(x) > 0) & whole)


def compress(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    keep: list[str] | None = None,
    parts: int = PARTS,
    entries: int = ENTRIES,
    turns: int = TURNS,
    scale: int = SCALE,
) -> tuple[DataFrame, Codebooks]:
    """Every usable row's ``codes`` (one index a part) and squared ``error``, and the trained codebooks.

    Components become floor(``scale`` * x), held to 2**26 either way. The codebooks start
    as the vectors with the ``entries`` smallest keys (null keys last, then by value), and
    each of ``turns`` rounds moves every entry to the floored mean of its parts; an entry
    without any stays. Rows are dropped if their vector is null or empty, holds null or
    non-finite components, or has another length than that of the first row by key.
    Repeated rows each count and are returned. ``keep`` names the columns returned beside
    the results (default: ``key``); ``codes`` and ``error`` replace input columns of those
    names. Without usable rows the result is empty and so are the codebooks.
    """
    spark = vectors.sparkSession
    kept = [vectors.schema[c] for c in (keep or [key]) if c not in ("codes", "error")]
    good = usable(vectors, vector).select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{vector}`").cast("array<double>").alias("__vector"), F.col(f"`{key}`").alias("__key"))
    first = [r["__vector"] for r in good.orderBy(F.col("__key").asc_nulls_last(), "__vector").select("__vector").limit(entries).collect()]
    length = len(first[0]) if first else parts
    books = whole_numbers(pa.array([v for v in first if len(v) == length], pa.list_(pa.float64())), length, parts, scale)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                trees = [cover_tree(p) for p in whole_numbers(block.column("__vector"), length, parts, scale)]
                lists = [pa.ListArray.from_arrays([0, block.num_rows], c) for c in block.columns[: len(kept)]]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([_packed(trees)], pa.binary())], names=names)

    names = [*(f.name for f in kept), "__trees"]
    schema = StructType([*(StructField(f.name, ArrayType(f.dataType)) for f in kept), *StructType.fromDDL("__trees binary")])
    same = good.where(F.size("__vector") == length).drop("__key")
    blocks = stored(same.mapInArrow(plant, schema), new_folder(spark, "vector-trees"))

    for _ in range(turns if first else 0):
        now = books

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((parts, now.shape[1], now.shape[2] + 1), np.int64)
            for batch in batches:
                for data in batch.column(0):
                    sums += np.stack([entry_sums(t, b) for t, b in zip(_unpacked(data.as_py()), now)])
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], names=["at", "total"])

        # One row for each number in the codebooks, whatever the number of vectors.
        totals = blocks.select("__trees").mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).collect()
        sums = np.zeros((parts, now.shape[1], now.shape[2] + 1), np.int64)
        np.put(sums, [r["at"] for r in totals], [r["total"] for r in totals])
        number = sums[:, :, -1:]
        books = np.where(number > 0, sums[:, :, :-1] // np.maximum(number, 1), now)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                trees = _unpacked(batch.column("__trees")[k].as_py())
                found = [nearest_entries(t, b) for t, b in zip(trees, books)]
                error = sum(((t.points - b[f]) ** 2).sum(axis=1)[t.place] for t, b, f in zip(trees, books, found))
                codes = np.stack([f[t.place] for t, f in zip(trees, found)], axis=1).astype(np.int32)
                ends = np.arange(0, codes.size + 1, parts, dtype=np.int32)
                columns = [c.slice(k, 1).flatten() for c in batch.columns[: len(kept)]]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(ends, codes.ravel()), pa.array(error)], names=[*names[:-1], "codes", "error"])

    out = StructType([*kept, *StructType.fromDDL("codes array<int>, error long")])
    return blocks.mapInArrow(encode, out), Codebooks(books, length if first else 0, scale)
