"""Text quality by logistic regression over hashed word n-grams.

A text's features are its word n-grams, hashed into a fixed number of slots, in two
readings: the words themselves, and the kinds of characters in them, with a mark if a
word repeats the one before. The second lets the model judge words it never saw. A
feature's value is its share of the text's n-grams.

Weights are learned with follow-the-regularised-leader updates (McMahan et al., "Ad
click prediction", 2013), which keep rare features at zero. The labelled texts are dealt
to a few learners side by side, as many however Spark partitions them; their weights are
averaged. A score is a sparse dot product.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.texts import NOT_SPACE, SpanHasher, labelled_sample, runs, text_slices, utf8_bytes, window_hashes, with_text_results

SLOT_BITS = 18
LABELLED_TEXTS = 8_000
LEARNERS = 4

_KINDS = np.zeros(256, np.uint8)
_KINDS[0x61:0x7B] = 1
_KINDS[0x41:0x5B] = 2
_KINDS[0x30:0x3A] = 4
_KINDS[0x80:] = 8
_KINDS[[ord(c) for c in ".,;:'\"()-"]] = 16
_KINDS[[ord(c) for c in "!?"]] = 32
_KINDS[[ord(c) for c in "#*$%&|<>@=_/\\{}[]~^+"]] = 64


def features(texts: pa.Array, bits: int = SLOT_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows: the slots and values of all texts, and where each text's begin."""
    data, offsets = utf8_bytes(texts)
    starts, ends, first = runs(data, offsets, NOT_SPACE)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(len(texts) + 1, np.int64)
    words = SpanHasher(data)(starts, ends)
    kinds = np.bitwise_or.reduceat(_KINDS[data], starts).astype(np.uint64)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[first[:-1][first[:-1] < len(words)]] = False
    shapes = kinds | (again.astype(np.uint64) << np.uint64(8))

    slots, owners = [], []
    for view, (codes, widths) in enumerate(((words, (1, 2)), (shapes, (1, 2, 3)))):
        for width in widths:
            hashes, at = window_hashes(codes + np.uint64(1), first, width)
            slots.append(((hashes >> np.uint64(20)) + np.uint64(7919 * view + width)) & np.uint64((1 << bits) - 1))
            owners.append(np.searchsorted(first, at, "right") - 1)
    slots, owners = np.concatenate(slots).astype(np.int64), np.concatenate(owners)
    keys, counts = np.unique((owners << bits) | slots, return_counts=True)
    owners = keys >> bits
    begins = np.searchsorted(owners, np.arange(len(texts) + 1))
    return keys & ((1 << bits) - 1), counts / np.bincount(owners, counts, len(texts))[owners], begins


@dataclass
class Leader:
    """State of the follow-the-regularised-leader updates; the last slot is the constant."""

    slots: int
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def __post_init__(self):
        self.z, self.n = np.zeros(self.slots + 1), np.zeros(self.slots + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0, -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
        grown = self.n[at] + slope**2
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] = grown


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    most: int = LABELLED_TEXTS,
    passes: int = 3,
    bits: int = SLOT_BITS,
) -> np.ndarray:
    """Weights of all slots, with the constant last, from at most ``most`` labelled texts.

    Labels are 0 or 1. Without labelled texts all weights are 0 and every score 0.5.
    """
    sample = labelled_sample(docs, labels, label, most, key).select(
        F.col(text).alias("text"), F.col("target").cast("int").alias("target"), F.xxhash64(key).alias("draw")
    ).withColumn("learner", F.pmod("draw", F.lit(LEARNERS)))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = defaultdict(list)
        for part in text_slices(batches, "text"):
            slots, values, begins = features(part.column("text"), bits)
            for k, (target, learner) in enumerate(zip(part.column("target").to_pylist(), part.column("learner").to_pylist())):
                own = slice(begins[k], begins[k + 1])
                dealt[learner].append((np.append(slots[own], 1 << bits), np.append(values[own], 1.0), target))
        for learner, rows in dealt.items():
            leader = Leader(1 << bits)
            for turn in range(passes):
                for k in np.random.default_rng(turn).permutation(len(rows)):
                    leader.learn(*rows[k])
            yield pa.RecordBatch.from_pydict({"learner": [learner], "weights": [leader.weights().astype("<f4").tobytes()]})

    dealt = sample.repartition(LEARNERS, "learner").sortWithinPartitions("draw", F.xxhash64("text"))
    learned = dealt.mapInArrow(learn, "learner long, weights binary").collect()
    found = [np.frombuffer(r["weights"], "<f4") for r in sorted(learned, key=lambda r: r["learner"])]
    return np.mean(found, axis=0) if found else np.zeros((1 << bits) + 1, np.float32)


def with_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability of label 1. Null and empty texts get that of the constant alone."""
    sent = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    bits = int(np.log2(len(weights)))

    def begin() -> Callable[[pa.Array], list]:
        def compute(texts: pa.Array) -> list:
            slots, values, begins = features(texts, bits)
            sums = np.concatenate([[0.0], np.cumsum(sent.value[slots] * values)])
            return [pa.array(1 / (1 + np.exp(-(np.diff(sums[begins]) + float(sent.value[-1])))))]

        return compute

    return with_text_results(docs, text, "score double", begin, keep)
