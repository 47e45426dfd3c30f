"""Grouping spelling variants: rare words that are one letter away from a much more frequent one.

Words are compared by how often they use each letter. One replaced letter changes the
squared distance of two letter-count vectors by two, an inserted or deleted one by one,
so near words are never further apart. Their distances come from matrix products of
blocks of words (Gram matrices); pairs at most two apart are then compared letter by
letter.

A block holds the words of one length that use each of a few groups of letters equally
often. A near word lies in the same block or in one that differs by a letter or two, so
every word visits those next to its own and no other blocks are multiplied.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlab.llm.texts import new_folder, stored, text_slices

LEAST_LETTERS = 7
LEAST_COUNT = 2
FREQUENT = 10
GROUPS = 5
BLOCK_WORDS = 8192
COUNTED = 32
_BATCH_PAIRS = 1 << 22
_COUNTER_WORDS = 300_000


def letter_runs(least: int) -> re.Pattern:
    """Runs of ``least`` or more letters, A to Z and U+00C0 to U+00FF."""
    return re.compile(f"[A-Za-zÀ-ÿ]{{{least},}}")


def ascii_lower(text: str) -> str:
    """``text`` with A to Z in lower case and everything else as it was."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def vocabulary(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: every word of ``least_letters`` or more that occurs ``least_count`` times or more."""
    runs = letter_runs(least_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for part in text_slices(batches, "text"):
            for one in part.column("text").to_pylist():
                found.update(runs.findall(ascii_lower(one or "")))
            if len(found) > _COUNTER_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                found.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    counts = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letters(words: np.ndarray, size: int) -> np.ndarray:
    """Latin-1 words of ``size`` letters as a matrix of letters."""
    return words.astype(f"S{size}").view(np.uint8).reshape(len(words), -1)


def letter_counts(matrix: np.ndarray) -> np.ndarray:
    """How often each word has each letter, accented ones folded together, which brings no near words apart."""
    cells = np.arange(len(matrix))[:, None] * COUNTED + matrix % COUNTED
    counts = np.bincount(cells.ravel(), minlength=len(matrix) * COUNTED).reshape(-1, COUNTED)
    return counts.astype(np.float32 if matrix.shape[1] < 2000 else np.float64)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` become those of ``b`` by one replaced letter or, if ``b`` is one longer, by one insertion."""
    size = a.shape[1]
    same = a == b[:, :size]
    if b.shape[1] == size:
        return same.sum(axis=1) == size - 1
    ahead = np.where(same.all(axis=1), size, same.argmin(axis=1))
    shifted = a == b[:, 1:]
    behind = np.where(shifted.all(axis=1), size, shifted[:, ::-1].argmin(axis=1))
    return ahead + behind >= size


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of near words: one from ``a``, the other from ``b``, whose words are as long or one letter longer."""
    left, right = letter_counts(a), letter_counts(b)
    # One product gives minus the squared distance: 2xy - xx - yy.
    ones = np.ones((max(len(a), len(b)), 1), left.dtype)
    left = np.hstack([2 * left, -(left * left).sum(axis=1, keepdims=True), ones[: len(a)]])
    right = np.hstack([right, ones[: len(b)], -(right * right).sum(axis=1, keepdims=True)])
    rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    step = max(1, _BATCH_PAIRS // max(1, len(b)))
    most = max(1, _BATCH_PAIRS // b.shape[1])
    for start in range(0, len(a), step):
        at = np.flatnonzero(left[start : start + step] @ right.T >= -2)
        for k in range(0, len(at), most):
            i, j = start + at[k : k + most] // len(b), at[k : k + most] % len(b)
            near = one_edit(a[i], b[j])
            rows.append(i[near])
            columns.append(j[near])
    return np.concatenate(rows), np.concatenate(columns)


def near_words(words: DataFrame, folder: str, groups: int = GROUPS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(word, n_near, n, near)`` for words of ``words(word, n)`` with near words: their number and the most frequent one.

    Each pair of blocks is multiplied once, in the lesser of the two. Blocks of more than
    ``block_words`` words are cut into parts, each of which meets all visitors.
    """
    steps = [(0,) * groups]
    for k in range(groups):
        steps.append(tuple(-(i == k) for i in range(groups)))
        steps += [tuple((i == j) - (i == k) for i in range(groups)) for j in range(k + 1, groups)]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word with its own block and those it visits: with one letter less, or one exchanged with a later group."""
        for batch in batches:
            latin = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
            sizes = np.array([len(w) for w in latin], np.int64)
            owner = np.repeat(np.arange(len(latin)), sizes)
            letter = np.frombuffer(b"".join(latin), np.uint8) % groups
            own = np.bincount(owner * groups + letter, minlength=len(latin) * groups).reshape(-1, groups)
            for step in steps:
                goal = own + np.array(step)
                there = np.flatnonzero((goal >= 0).all(axis=1))
                blocks = [" ".join(map(str, g)) for g in goal[there].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks, pa.string()), pa.array(np.full(len(there), any(step))), pa.array([latin[k] for k in there], pa.binary()), batch.column("n").take(pa.array(there))],
                    names=["block", "visits", "word", "n"],
                )

    def multiply(table: pa.Table) -> pa.Table:
        visits, part, n = (table.column(c).to_numpy() for c in ("visits", "part", "n"))
        words = np.array(table.column("word").to_pylist(), bytes)
        lengths = np.char.str_len(words)
        here = np.flatnonzero(~visits & (part == table.column("of")[0].as_py()))
        pairs = [np.zeros((0, 2), np.int64)]
        if len(here):
            size = lengths[here[0]]
            host = letters(words[here], size)
            for others in (np.flatnonzero(~visits), np.flatnonzero(visits & (lengths == size)), np.flatnonzero(lengths > size)):
                if len(others):
                    a, b = near_pairs(host, letters(words[others], lengths[others[0]]))
                    i, j = here[a], others[b]
                    # Words of the same block meet in both orders, in the parts of either.
                    once = visits[j] | (words[i] < words[j])
                    pairs.append(np.stack([i[once], j[once]], axis=1))
        both = np.concatenate(pairs)
        both = np.concatenate([both, both[:, ::-1]])
        rank = np.empty(len(words), np.int64)
        rank[np.lexsort((words, -n))] = np.arange(len(words))
        both = both[np.lexsort((rank[both[:, 1]], both[:, 0]))]
        owner, first, number = np.unique(both[:, 0], return_index=True, return_counts=True)
        best = both[first, 1]
        text = [[w.decode("latin-1") for w in words[k].tolist()] for k in (owner, best)]
        return pa.table(
            {"word": pa.array(text[0], pa.string()), "n_near": pa.array(number), "n": pa.array(n[best]), "near": pa.array(text[1], pa.string())}
        )

    dealt = stored(words.mapInArrow(visit, "block string, visits boolean, word binary, n long"), f"{folder}/dealt")
    parts = F.ceil(F.count_if(~F.col("visits")) / block_words).cast("int")
    sizes = dealt.groupBy("block").agg(parts.alias("parts")).where("parts > 0")
    met = dealt.join(sizes, "block").withColumn("part", F.pmod(F.hash("word"), F.col("parts")))
    met = met.withColumn("of", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = met.groupBy("block", "of").applyInArrow(multiply, "word string, n_near long, n long, near string")
    first = F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("first")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first).select("word", "n_near", (-F.col("first.less")).alias("n"), "first.near")


def last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: the last form when one follows another.

    Each turn doubles how many forms are followed. A form is ``frequent`` times as
    frequent as the word, so chains are short.
    """
    now, turn = forms.select("word", F.col("form").alias("root")), 0
    while True:
        now = stored(now, f"{folder}/roots-{turn}")
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(ahead, "root", "left_semi").isEmpty():
            return now
        now = now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        turn += 1


def spelling_variants(docs: DataFrame, text: str = "text", frequent: int = FREQUENT, groups: int = GROUPS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every word of the vocabulary with the more frequent word it may stand for.

    A word is near another if exactly one letter is inserted, deleted or replaced. Its
    ``form`` is its most frequent near word (of equally frequent ones the first), if
    that is at least ``frequent`` times as frequent, else null; ``root`` is where the
    forms lead, the word itself if it has none. ``n`` counts the word, ``n_near`` its near
    words and ``form_n`` the form. Words are runs of letters with A to Z in lower case.
    Null and empty texts have none, repeated rows count each time, and texts without any
    such word give an empty result.
    """
    folder = new_folder(docs.sparkSession, "spelling")
    words = stored(vocabulary(docs, text), f"{folder}/words")
    near = stored(near_words(words, folder, groups, block_words), f"{folder}/near").withColumnRenamed("n", "near_n")
    joined = words.join(near, "word", "left")
    strong = F.col("near_n") >= frequent * F.col("n")
    judged = stored(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(strong, F.col("near")).alias("form"), F.when(strong, F.col("near_n")).alias("form_n"),
        ),
        f"{folder}/judged",
    )
    roots = last_forms(judged.where("form is not null"), folder)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
