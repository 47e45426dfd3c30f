"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1 (Joshi, Halseth and Kanerva, "Language
geometry using random indexing", 2016). The three letters of a trigram are bound into
one vector: each is rotated by its place and all are multiplied. A text's vector is the
sum of its trigram vectors, a language's prototype the sum of its texts' directions.
The language whose prototype has the largest cosine with the text is predicted.

Upper and lower case are one letter. Any other characters between letters are a single
gap, which takes part in trigrams like a letter.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.texts import with_text_results

DIMENSIONS = 1024
TEXTS_PER_LANGUAGE = 1_500
UNDETERMINED = "und"
UNIT = 1 << 20
_BLOCK = 4096


@cache
def _letter_flags() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@cache
def letter_vector(letter: int, dimensions: int) -> np.ndarray:
    """The fixed random vector of a code point; 0 stands for the gap between words."""
    return np.random.default_rng(letter).choice(np.array([-1, 1], np.int8), dimensions)


def text_vectors(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """One row a text: the sum of its trigram vectors; zeros for a text without letters."""
    lowered = [(t or "").lower() for t in texts]
    ends = np.cumsum([len(t) for t in lowered])
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    letter = _letter_flags()[points]
    # A gap before the first letter of each word, and one after the last of the text.
    word_start = letter.copy()
    word_start[1:] &= ~letter[:-1] | (text[1:] != text[:-1])
    at = np.flatnonzero(letter)
    count = word_start[at] + 1
    place = np.cumsum(count) - 1
    closing = np.flatnonzero(np.diff(text[at], append=-1)) if len(at) else at
    place += np.searchsorted(closing, np.arange(len(at)))
    total = int(place[-1]) + 2 if len(at) else 0
    symbols, owner = np.zeros(total, np.int64), np.zeros(total, np.int64)
    alphabet = np.flatnonzero(np.bincount(points[at])) if len(at) else at
    known = np.zeros(int(alphabet[-1]) + 1 if len(alphabet) else 1, np.int64)
    known[alphabet] = np.arange(1, len(alphabet) + 1)
    symbols[place] = known[points[at]]
    owner[place], owner[place[closing] + 1] = text[at], text[at[closing]]
    gaps = place[word_start[at]] - 1
    owner[gaps] = text[at[word_start[at]]]

    out = np.zeros((len(texts), dimensions), np.float32)
    if total < 3:
        return out
    base = len(alphabet) + 1
    whole = owner[2:] == owner[:-2]
    grams = (symbols[:-2] * base + symbols[1:-1]) * base + symbols[2:]
    keys, times = np.unique(owner[:-2][whole] * base**3 + grams[whole], return_counts=True)
    owners, (distinct, column) = keys // base**3, np.unique(keys % base**3, return_inverse=True)
    letters = np.stack([letter_vector(int(c), dimensions) for c in (0, *alphabet)])
    once, twice = np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)
    for start in range(0, len(distinct), _BLOCK):
        block = distinct[start : start + _BLOCK]
        bound = twice[block // base**2] * once[block // base % base] * letters[block % base]
        here = np.flatnonzero((column >= start) & (column < start + _BLOCK))
        rows, row = np.unique(owners[here], return_inverse=True)
        counts = np.zeros((len(rows), len(block)), np.float32)
        counts[row, column[here] - start] = times[here]
        out[rows] += counts @ bound.astype(np.float32)
    return out


def directions(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zeros stay."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def learn_prototypes(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    per_language: int = TEXTS_PER_LANGUAGE,
    dimensions: int = DIMENSIONS,
) -> dict[str, np.ndarray]:
    """A prototype for each value of ``language``, from about ``per_language`` whole texts of each.

    Rows with a null language or text are passed over. Rows are drawn by the hash of
    ``key`` and text, so the same table gives the same prototypes and copies of a text are
    drawn one by one; the row with the least hash is always in, so no language is left out.
    A row that is repeated with its key counts once. ``language`` should hold a short list
    of languages: each has a prototype on the driver.
    """
    hash_of = F.pmod(F.xxhash64(F.col(key), F.col(text)), F.lit(1 << 40))
    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    known = known.select(F.col(language).alias("of"), F.col(text).alias("text"), hash_of.alias("draw"))
    counts = known.groupBy("of").agg(F.count(F.lit(1)).alias("rows"), F.min("draw").alias("least")).collect()
    if not counts:
        return {}
    limit = {r["of"]: max(r["least"], int(min(1.0, per_language / r["rows"]) * (1 << 40))) for r in counts}
    limits = F.create_map(*[F.lit(x) for k, v in sorted(limit.items()) for x in (k, v)])
    drawn = known.where(F.col("draw") <= limits[F.col("of")]).dropDuplicates(["of", "draw"])

    def add(batches):
        """Whole-number sums of the texts' directions: they do not depend on how rows are dealt to tasks."""
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = np.rint(directions(text_vectors(part.column("text").to_pylist(), dimensions)) * UNIT).astype(np.int64)
                of = np.array(part.column("of").to_pylist(), object)
                for one in set(of):
                    sums[one] = sums.get(one, 0) + found[of == one].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"of": pa.array(sums, pa.string()), "total": pa.array([*sums.values()], pa.list_(pa.int64()))})

    partial = drawn.select("of", "text").mapInArrow(add, "of string, total array<long>").select("of", F.posexplode("total").alias("at", "total"))
    totals = partial.groupBy("of", "at").agg(F.sum("total").alias("total"))
    rows = totals.groupBy("of").agg(F.array_sort(F.collect_list(F.struct("at", "total"))).alias("totals")).collect()
    return {r["of"]: np.array([t["total"] for t in r["totals"]], float) for r in sorted(rows, key=lambda r: r["of"])}


def with_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's prototype (0 at least).

    A null text, or one without letters, is ``und`` with score 0; so is every text if
    there are no prototypes. Of equal cosines the first language by name wins.
    """
    names = list(prototypes)
    dimensions = len(next(iter(prototypes.values()))) if names else DIMENSIONS
    profiles = directions(np.array([prototypes[n] for n in names]).reshape(len(names), dimensions)).astype(np.float32)

    def begin() -> Callable[[pa.Array], list]:
        def compute(texts: pa.Array) -> list:
            vectors = text_vectors(texts.to_pylist(), dimensions)
            seen = vectors.any(axis=1)
            if not names:
                return [pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))]
            cosines = directions(vectors) @ profiles.T
            best = cosines.argmax(axis=1)
            score = np.where(seen, cosines.max(axis=1), 0).clip(0, 1).astype(float)
            return [pa.array([names[b] if s else UNDETERMINED for b, s in zip(best, seen)], pa.string()), pa.array(score)]

        return compute

    return with_text_results(docs, text, "lang_pred string, score double", begin, keep)
