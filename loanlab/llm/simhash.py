"""Near-duplicate groups by SimHash, linked by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most 2r bits have a common variant within r
bits of each. So every distinct fingerprint emits all variants within half the
radius (rounded up), equal variants meet in a shuffle, and each meeting is a link
after its bit distance is verified.

A fingerprint has 2081 variants at radius 4. To keep the shuffle small, variants
travel grouped by their leading bits: a bucket receives a fingerprint once and
expands the variants that lie in the bucket. Buckets with many variants are
split by a parity hash into tasks of bounded size. A task returns a spanning
forest of its links, not all pairs.

A fingerprint's bit is set if it is set in more than half of the XXH64 hashes
(seed 42) of the text's word shingles, repeats included. Words are separated by
ASCII white space and lower-cased (A-Z only). A text with fewer words than a
shingle is one shingle; a text without words, or null, has fingerprint 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.texts import new_folder, stored, with_text_results
from loanlab.operators.components import component_of

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BUCKET_VARIANTS = 2_000_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of one text."""
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)]
    ends = ends[shingle - 1 :] or [len(joined)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS, keep=None) -> DataFrame:
    """Add ``fingerprint``: the SimHash as a long with the same 64 bits."""

    def begin() -> Callable[[pa.Array], list]:
        def compute(texts: pa.Array) -> list:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            return [pa.array(prints.view(np.int64), pa.int64())]

        return compute

    return with_text_results(docs, text, "fingerprint long", begin, keep)


def flips(bits: int, most: int) -> list[np.ndarray]:
    """For each count from 0 to ``most``: the masks that flip that many of the low ``bits`` bits."""
    return [
        np.array([sum(1 << b for b in chosen) for chosen in combinations(range(bits), n)], np.uint64)
        for n in range(most + 1)
    ]


def parity_hash(values: np.ndarray, bits: int) -> np.ndarray:
    """A hash with h(a ^ b) = h(a) ^ h(b), from the parities of random bit selections."""
    picks = np.random.default_rng(7).integers(0, 2**64, bits, np.uint64, endpoint=False) if bits else []
    out = np.zeros(len(values), np.int64)
    for k, pick in enumerate(picks):
        out |= (np.bitwise_count(values & pick).astype(np.int64) & 1) << k
    return out


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index connected to each of ``count`` nodes by the edges ``a``-``b``."""
    root = np.arange(count)
    while True:
        x, y = root[a], root[b]
        if not (x != y).any():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != (up := root[root])).any():
            root = up


def bucket_links(prints: np.ndarray, left: np.ndarray, low_bits: int, part: int, split_bits: int, most: int) -> np.ndarray:
    """Links among fingerprints that share a variant in this bucket and part: pairs of a node and its root.

    ``left`` is how many more bits each fingerprint's variants may flip below the
    bucket's leading bits.
    """
    half = (most + 1) // 2
    low = prints & np.uint64((1 << low_bits) - 1)
    own = parity_hash(low, split_bits)
    variants, owners, flipped = [], [], []
    for n, masks in enumerate(flips(low_bits, half)):
        side = parity_hash(masks, split_bits)
        for h in range(1 << split_bits):
            who = np.flatnonzero((left >= n) & (own == h))
            chosen = masks[side == (h ^ part)]
            if len(who) and len(chosen):
                variants.append((low[who][:, None] ^ chosen).ravel())
                owners.append(np.repeat(who.astype(np.int32), len(chosen)))
                if most % 2:
                    flipped.append(np.repeat((half - left[who] + n).astype(np.int8), len(chosen)))
    if not variants:
        return np.zeros((0, 2), np.int64)
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    # With an odd radius, two owners may be a bit too far apart, but never from the closest one: it comes first.
    order = np.lexsort((np.concatenate(flipped), variants)) if most % 2 else np.argsort(variants)
    variants, owners = variants[order], owners[order]
    same = np.flatnonzero(variants[1:] == variants[:-1]) + 1
    heads = np.arange(len(variants))
    heads[same] = 0
    a, b = owners[np.maximum.accumulate(heads)[same]], owners[same]
    pairs = np.unique(np.minimum(a, b).astype(np.int64) * len(prints) + np.maximum(a, b))
    a, b = pairs // len(prints), pairs % len(prints)
    close = np.bitwise_count(prints[a] ^ prints[b]) <= most
    root = local_roots(len(prints), a[close], b[close])
    child = np.flatnonzero(root != np.arange(len(prints)))
    return np.stack([prints[child], prints[root[child]]], axis=1).view(np.int64)


def ball_links(prints: DataFrame, folder: str, most: int = MAX_BITS, bucket_variants: int = BUCKET_VARIANTS) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints within ``most`` bits of each other.

    ``prints`` has distinct non-null longs in column ``fingerprint``. The
    components of the result are those of the full link graph.
    """
    half = (most + 1) // 2
    volume = sum(len(m) for m in flips(64, half))
    lead = int(np.clip(np.ceil(np.log2(max(1, prints.count()) * volume / bucket_variants)), 6, 24))
    low_bits = 64 - lead
    inside = np.cumsum([len(m) for m in flips(low_bits, half)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads = flips(lead, half)
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for n, masks in enumerate(heads):
                goal = ((values >> np.uint64(low_bits))[:, None] ^ masks).ravel()
                order = np.argsort(goal, kind="stable")
                packed = values[order // len(masks)]
                buckets, starts = np.unique(goal[order], return_index=True)
                ends = np.append(starts[1:], len(packed))[: len(starts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(buckets.astype(np.int64)),
                        pa.array(np.full(len(buckets), half - n, np.int32)),
                        pa.array((ends - starts) * inside[half - n]),
                        pa.array([packed[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
                    ],
                    names=["bucket", "left", "variants", "packed"],
                )

    def link(table: pa.Table) -> pa.Table:
        packed = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("packed")]
        left = np.repeat(table.column("left").to_numpy(), [len(x) for x in packed])
        part, split_bits = table.column("part")[0].as_py(), table.column("split_bits")[0].as_py()
        edges = bucket_links(np.concatenate(packed), left, low_bits, part, split_bits, most)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    dealt = stored(
        prints.select("fingerprint").mapInArrow(deal, "bucket long, left int, variants long, packed binary"), f"{folder}/dealt"
    )
    sizes = dealt.groupBy("bucket").agg(F.sum("variants").alias("total"))
    needed = F.greatest(F.lit(0), F.ceil(F.log2(F.col("total") / bucket_variants))).cast("int")
    split = dealt.join(sizes.select("bucket", needed.alias("split_bits")), "bucket")
    parts = split.withColumn("part", F.explode(F.sequence(F.lit(0), F.pow(F.lit(2), "split_bits").cast("int") - 1)))
    return parts.groupBy("bucket", "part").applyInArrow(link, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, most: int = MAX_BITS
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    Texts whose fingerprints differ in at most ``most`` bits are linked, and the
    groups are the components of those links. ``component_id`` is the smallest
    key of the group; null keys are passed over, so it is null only if the group
    has no other. Repeated rows are returned as often as they come.
    """
    return _grouped_rows(docs, key, text, shingle, most, [key]).select(key, "fingerprint", "component_id")


def _grouped_rows(docs: DataFrame, key: str, text: str, shingle: int, most: int, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with its ``fingerprint``, the group's ``root`` fingerprint and ``component_id``."""
    folder = new_folder(docs.sparkSession, "simhash")
    rows = stored(with_fingerprints(docs, text, shingle, keep), f"{folder}/fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(key).alias("first_key")), f"{folder}/distinct")
    edges = stored(ball_links(distinct, folder, most), f"{folder}/links")
    roots = component_of(edges, f"{folder}/components").withColumnRenamed("component", "root")
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    rooted = rooted.select("fingerprint", "first_key", F.coalesce("root", "fingerprint").alias("root"))
    # Stored, so that the join reads both sides afresh and adaptive execution can split a large group.
    named = stored(rooted.groupBy("root").agg(F.min("first_key").alias("component_id")), f"{folder}/named")
    groups = stored(rooted.join(named, "root").select("fingerprint", "root", "component_id"), f"{folder}/groups")
    return rows.join(groups, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, most: int = MAX_BITS
) -> DataFrame:
    """Keep one row of each near-duplicate group: one with the group's smallest key.

    Columns are unchanged. A row with a null key is kept only when its whole
    group has none; of rows that repeat the smallest key, one stays. The rows are
    stored first, so that each has a number of its own, whatever its key.
    """
    numbered = docs.withColumn("__row", F.monotonically_increasing_id())
    rows = stored(numbered, new_folder(docs.sparkSession, "simhash-rows"))
    groups = _grouped_rows(rows, key, text, shingle, most, [key, "__row"])
    first = F.min(F.struct(F.col(key).isNull(), F.col(key), F.col("__row"))).alias("first")
    kept = groups.groupBy("root").agg(first).select("first.__row")
    kept = stored(kept, new_folder(docs.sparkSession, "simhash-kept"))
    # Hash tables of row numbers only; texts are shuffled once and neither sorted nor sent to every executor.
    return rows.join(kept.hint("shuffle_hash"), "__row", "left_semi").select(docs.columns)
