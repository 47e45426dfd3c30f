"""Benchmark decontamination with suffix arrays over the training texts.

Every slice of training text is a shard with a suffix array of its own: the
positions at which a benchmark passage could begin, sorted by the words that
follow. Each benchmark suffix is looked up in it by binary search, which gives
all places where its next words occur; places that continue each other join to
the longest verbatim matches.

The array leaves out positions that cannot start a match, because a word that
no benchmark item has comes too early. Only the benchmark is sent to the tasks.
It is taken in blocks of at most ``block_bytes``, so it may have any size; each
further block costs a pass over the texts.

Words are runs of letters, digits and characters beyond ASCII, in lower case
(A-Z only). A match has at least ``window`` words; an item with fewer words
matches as a whole, an item without words never.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.texts import SpanHasher, mixed, runs, utf8_bytes, with_text_results

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 2 << 20

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

MATCHES = "n_words long, n_hit long, item_ids array<string>, matches array<struct<item_id: string, start: long, n_words: long>>"


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and the index of each text's first word."""
    data, offsets = utf8_bytes(texts)
    data = LOWER[data]
    starts, ends, first = runs(data, offsets, WORD_BYTES)
    return SpanHasher(data)(starts, ends), first


def sort_keys(ids: np.ndarray, at: np.ndarray, lengths: np.ndarray, width: int, fill: int = 0) -> np.ndarray:
    """The ``lengths`` word ids from each position as one fixed-width string that sorts like them."""
    keys = np.full((len(at), width), fill, ">u4")
    for k in range(width):
        has = lengths > k
        keys[has, k] = ids[at[has] + k]
    return keys.view(f"S{4 * width}").ravel()


@dataclass
class BenchmarkSuffixes:
    """The suffixes of one block of benchmark items, as the tasks need them."""

    item_ids: list[str | None]
    vocabulary: np.ndarray  # sorted word hashes; a word's id is its place from 1
    shortest: np.ndarray  # by word id: words of the shortest window that begins with it
    low: np.ndarray  # sort keys between which a suffix's continuations lie, distinct
    high: np.ndarray
    lengths: np.ndarray  # words in each distinct window
    owners: np.ndarray  # (item, first word) of all windows, grouped by distinct window
    owner_starts: np.ndarray
    width: int

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], width: int) -> "BenchmarkSuffixes":
        hashes, first = hashed_words(pa.array([text for _, text in items], pa.string()))
        vocabulary = np.unique(hashes) if len(hashes) else np.zeros(1, np.uint64)
        ids = np.searchsorted(vocabulary, hashes) + 1
        counts = np.diff(first)
        windows = np.where(counts > 0, np.maximum(counts - width, 0) + 1, 0)
        item = np.repeat(np.arange(len(items)), windows)
        offset = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        at, lengths = first[:-1][item] + offset, np.minimum(counts[item], width)
        low, one, which = np.unique(sort_keys(ids, at, lengths, width), return_index=True, return_inverse=True)
        shortest = np.full(len(vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(shortest, ids[at], lengths)
        order = np.argsort(which, kind="stable")
        return cls(
            [item_id for item_id, _ in items], vocabulary, shortest, low,
            sort_keys(ids, at[one], lengths[one], width, 0xFFFFFFFF), lengths[one],
            np.stack([item, offset])[:, order], np.searchsorted(which[order], np.arange(len(low) + 1)), width,
        )

    def find(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of a window: the position of its first word, and the distinct window."""
        stops = np.union1d(np.flatnonzero(ids == 0), first)
        clear = stops[np.searchsorted(stops, np.arange(len(ids)), "right")] - np.arange(len(ids))
        clear[ids == 0] = 0
        array = np.flatnonzero((clear > 0) & (clear >= self.shortest[ids]))
        keys = sort_keys(ids, array, np.minimum(clear[array], self.width), self.width)
        order = np.argsort(keys)
        array, keys = array[order], keys[order]
        begin, end = np.searchsorted(keys, self.low), np.searchsorted(keys, self.high, "right")
        window = np.repeat(np.arange(len(self.low)), end - begin)
        place = np.arange(len(window)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin)
        return array[begin[window] + place], window

    def results(self, texts: pa.Array) -> list[pa.Array]:
        hashes, first = hashed_words(texts)
        ids = np.searchsorted(self.vocabulary, hashes) + 1
        ids[self.vocabulary[np.minimum(ids, len(self.vocabulary)) - 1] != hashes] = 0
        at, window = self.find(ids, first)

        cover = np.zeros(len(ids) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + self.lengths[window], -1)
        hit = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])[first]

        spans, owners, heads, passage = self._passages(at, window, first)
        text = np.searchsorted(first, heads, "right") - 1
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        seen: list[set[int]] = [set() for _ in range(len(texts))]
        for t, start, p in zip(text.tolist(), (heads - first[text]).tolist(), passage.tolist()):
            found[t] += [{"item_id": self.item_ids[i], "start": start + s, "n_words": n} for s, n, i in spans[p]]
            seen[t].add(p)
        items = [{self.item_ids[i] for p in own for i in owners[p]} - {None} for own in seen]
        return [
            pa.array(np.diff(first), pa.int64()),
            pa.array(np.diff(hit), pa.int64()),
            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            pa.array(found, pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("n_words", pa.int64())]))),
        ]

    def _passages(self, at: np.ndarray, window: np.ndarray, first: np.ndarray) -> tuple[list, list, np.ndarray, np.ndarray]:
        """The distinct passages among the occurrences, each compared with its items once, however often it comes.

        Returns each passage's longest matches (first word in the passage, words, first
        item) and its items; then where every passage occurs, and which one it is.
        """
        order = np.lexsort((window, at))
        at, window = at[order], window[order]
        fresh = np.ones(len(at), bool)
        fresh[1:] = (np.diff(at) > 1) | (np.diff(np.searchsorted(first, at, "right")) != 0)
        heads, run = at[fresh], np.cumsum(fresh) - 1
        if not len(at):
            return [], [], heads, run
        inside = at - heads[run]
        shapes = mixed(window.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + inside.astype(np.uint64))
        _, one, passage = np.unique(np.add.reduceat(shapes, np.flatnonzero(fresh)), return_index=True, return_inverse=True)
        looked = np.isin(run, one)
        window, inside, own = window[looked], inside[looked], passage[run[looked]]

        # One row for each item that has the window; equal shifts between passage and item continue a match.
        number = self.owner_starts[window + 1] - self.owner_starts[window]
        of = np.repeat(np.arange(len(window)), number)
        entry = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
        item, offset = self.owners[:, self.owner_starts[window[of]] + entry]
        start, length, own = inside[of], self.lengths[window[of]], own[of]
        order = np.lexsort((start, start - offset, item, own))
        own, item, start, length, shift = (x[order] for x in (own, item, start, length, start - offset))
        fresh = np.ones(len(own), bool)
        fresh[1:] = (np.diff(own) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(start) != 1)
        begins = np.flatnonzero(fresh)
        ends = np.append(begins[1:], len(own)) - 1
        matches = np.stack([own[begins], start[begins], start[ends] + length[ends] - start[begins], item[begins]], axis=1)
        spans: list[dict[tuple[int, int], int]] = [{} for _ in one]
        owners: list[set[int]] = [set() for _ in one]
        for p, s, n, i in matches.tolist():
            spans[p][s, n] = min(i, spans[p].get((s, n), i))
            owners[p].add(i)
        return [[(s, n, i) for (s, n), i in sorted(x.items())] for x in spans], owners, heads, passage


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> list[DataFrame]:
    """The benchmark in parts whose texts have about ``block_bytes`` at most."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = size // block_bytes + 1
    part = F.pmod(F.xxhash64(item, text), F.lit(count))
    return [benchmark.where(part == k) if count > 1 else benchmark for k in range(count)]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    keep: list[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add what each document shares with the benchmark.

    ``n_words``; ``n_hit``, its words inside any match; ``item_ids``, the items
    matched, distinct and in string order; ``matches``, the longest verbatim
    matches with the first word's place in the document and the first of the items
    that have them. A null or empty text has
    no words and no match. Items without an id count as matches and hits but are
    not in ``item_ids``. ``keep`` names the input columns to return (default all).
    """
    found = docs
    blocks = benchmark_blocks(benchmark, item, item_text, block_bytes)
    # Every block reads the texts, so they stay until the last one is done.
    carried = keep is not None and text not in keep and len(blocks) > 1
    first_keep = [*keep, text] if carried else keep
    for k, block in enumerate(blocks):
        rows = block.select(F.col(item).cast("string"), item_text).distinct().collect()
        items = sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or "", r[1] or ""))
        found = _match_block(found, text, items, window, first_keep if k == 0 else None, merge=k > 0)
    return found.drop(text) if carried else found


def _match_block(docs, text, items, window, keep, merge) -> DataFrame:
    suffixes = BenchmarkSuffixes.of(items, window)
    sent = docs.sparkSession.sparkContext.broadcast(suffixes)

    def begin() -> Callable[[pa.Array], list]:
        return sent.value.results

    if not merge:
        return with_text_results(docs, text, MATCHES, begin, keep, SHARD_BYTES)
    earlier = docs.withColumnsRenamed({c: f"__{c}" for c in ("n_words", "n_hit", "item_ids", "matches")})
    both = with_text_results(earlier, text, MATCHES, begin, slice_bytes=SHARD_BYTES)
    return both.withColumns(
        {
            "matches": F.concat("__matches", "matches"),
            "item_ids": F.array_sort(F.array_union("__item_ids", "item_ids")),
        }
    ).withColumn("n_hit", covered_words("matches")).drop("__n_words", "__n_hit", "__item_ids", "__matches")


def covered_words(matches: str):
    """Words in the union of the matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], (m["start"] + m["n_words"]).alias("stop"))))
    zero = F.struct(F.lit(0).cast("long").alias("reached"), F.lit(0).cast("long").alias("words"))
    step = lambda s, m: F.struct(
        F.greatest(s["reached"], m["stop"]).alias("reached"),
        (s["words"] + F.greatest(F.lit(0), m["stop"] - F.greatest(s["reached"], m["start"]))).alias("words"),
    )
    return F.aggregate(spans, zero, step, lambda s: s["words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Keep the documents that share no passage with the benchmark, columns unchanged."""
    clash = [c for c in docs.columns if c.lower() in ("n_words", "n_hit", "item_ids", "matches")]
    hidden = docs.withColumnsRenamed({c: f"__own_{c}" for c in clash})
    clean = find_benchmark_passages(hidden, benchmark, **options).where("n_hit = 0")
    return clean.drop("n_words", "n_hit", "item_ids", "matches").withColumnsRenamed({f"__own_{c}": c for c in clash}).select(docs.columns)
