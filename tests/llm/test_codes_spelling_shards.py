"""Vector codes, spelling variants and shards against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from loanlab.llm import queries, sharding, spelling, vector_compression

SCALES = ["sf0.001", "odd"]


# Vector codes.


def codes_by_hand(rows: list[tuple[int, list[float]]], entries: int = 256, turns: int = 4):
    """Codes, errors and codebooks of (key, vector) rows, comparing every part with every entry."""
    vectors = np.floor(np.array([v for _, v in sorted(rows)], float) * 1024).astype(np.int64)
    parts = vectors.reshape(len(vectors), 4, -1).transpose(1, 0, 2)
    books = [p[:entries].copy() for p in parts]

    def apart(part: np.ndarray, book: np.ndarray) -> np.ndarray:
        return ((part[:, None] - book) ** 2).sum(axis=2)

    for _ in range(turns):
        for part, book in zip(parts, books):
            best = apart(part, book).argmin(axis=1)
            for e in set(best.tolist()):
                book[e] = part[best == e].sum(axis=0) // (best == e).sum()
    found = [apart(p, b) for p, b in zip(parts, books)]
    codes = np.stack([f.argmin(axis=1) for f in found], axis=1)
    return codes, sum(f.min(axis=1) for f in found), books


def test_a_tree_finds_the_nearest_entries():
    draw = np.random.default_rng(3)
    centres = draw.integers(-900, 900, (12, 5))
    rows = np.concatenate([centres[draw.integers(0, 12, 700)] + draw.integers(-9, 9, (700, 5)), np.repeat(centres[:1], 500, axis=0)])
    tree = vector_compression.cover_tree(rows)
    assert (tree.points[tree.place] == rows).all() and tree.times.sum() == len(rows)
    for count in (1, 2, 40):
        entries = np.concatenate([centres[: count // 2], draw.integers(-900, 900, (count - count // 2, 5))])
        entries = np.concatenate([entries, entries[:3]])
        apart = ((rows[:, None] - entries) ** 2).sum(axis=2)
        assert (vector_compression.nearest_entries(tree, entries)[tree.place] == apart.argmin(axis=1)).all()
        sums = vector_compression.entry_sums(tree, entries)
        assert (sums[:, -1] == np.bincount(apart.argmin(axis=1), minlength=len(entries))).all()
        assert (sums[:, :-1].sum(axis=0) == rows.sum(axis=0)).all()


@pytest.mark.parametrize("scale", SCALES)
def test_vector_codes(spark, scale):
    rows = [r for r in spark.read.parquet(f"{tables_dir(scale)}/embeddings.parquet").collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    rows.sort(key=lambda r: r.vec_id)
    codes, errors, books = codes_by_hand([(r.vec_id, r.embedding) for r in rows])
    by_label: Counter = Counter()
    for r, e in zip(rows, errors.tolist()):
        by_label[r.label] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    want = [(r.vec_id, "".join(f"{c:02x}" for c in code), e, by_label[r.label], digest) for r, code, e in zip(rows, codes.tolist(), errors.tolist())]
    assert sorted(map(tuple, queries.vector_codes(spark, tables_dir(scale)).collect())) == want


def test_vector_codes_of_awkward_rows(spark):
    same = [0.5, -0.25, 0.125, 1.0, 3000.0]
    rows = [(2, same, 1), (2, same, 2), (None, same, 3), (1, [1.0, 2.0, 3.0, 4.0, 5.0], 4), (3, None, 5), (4, [], 6)]
    rows += [(5, [1.0, None, 1.0, 1.0, 1.0], 7), (6, [1.0, float("nan"), 1.0, 1.0, 1.0], 8), (7, [float("inf")] * 5, 9), (8, [1.0], 10)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, codes int")
    coded, books = vector_compression.compress(table)
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (1, 0), (2, 0), (2, 0)]
    assert books.entries.shape == (4, 4, 2) and len(books.components()) == 4 * 5
    none, books = vector_compression.compress(table.where("false"))
    assert none.count() == 0 and books.components() == []


# Spelling variants.

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def variants_by_hand(texts: list[str | None]) -> set[tuple]:
    found = Counter("".join(c.lower() if c.isascii() else c for c in w) for t in texts for w in RUN.findall(t or ""))
    n = {w: c for w, c in found.items() if len(w) >= 7 and c >= 2}
    close = {w: sorted((-n[x], x) for x in n if near(w, x)) for w in n}
    form = {w: c[0][1] for w, c in close.items() if c and -c[0][0] >= 10 * n[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n[w], len(close[w]), n.get(form.get(w))) for w in n}


def made_up_texts(count: int) -> list[str | None]:
    """Made-up texts of words with misspellings of all kinds."""
    draw = random.Random(8)
    base = ["".join(draw.choices("abcdefé", k=draw.randint(6, 10))) for _ in range(30)]
    words = []
    for _ in range(count):
        word = base[min(int(draw.expovariate(0.3)), 29)]
        for _ in range(draw.choice((0, 0, 0, 0, 0, 0, 0, 0, 1, 1, 2))):
            k = draw.randrange(len(word))
            word = word[:k] + draw.choice(("", "b", word[k] + "c")) + word[k + 1 :]
        words.append(draw.choice((word, word.upper(), word)))
    texts = [" ".join(words[k : k + 50]) for k in range(0, count, 50)]
    return [*texts, None, "", "12 - 34", "É" * 5000, "É" * 5000, "É" * 4999 + " x", "É" * 4999, "ççççççç÷ççççççç"]


@pytest.mark.parametrize(("groups", "block_words"), [(5, 8192), (2, 20), (1, 7)])
def test_spelling_variants(spark, groups, block_words):
    texts = made_up_texts(9000)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    found = spelling.spelling_variants(docs, groups=groups, block_words=block_words)
    rows = [tuple(r) for r in found.collect()]
    want = variants_by_hand(texts)
    assert len(rows) == len(want) and set(rows) == want
    assert any(r[1] and r[2] != r[1] for r in rows) and sum(r[4] for r in rows) > 500


def test_no_words_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("short words only",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0 == spelling.spelling_variants(docs.where("false")).count()


# Shards.


@pytest.mark.parametrize("count", [1, 2, 3, 7, 30, 97, 1009])
def test_the_permutation_reaches_every_place(spark, count):
    a, b = sharding.domain(count)
    assert a * b >= count
    places = [r[0] for r in spark.range(count).select(sharding.permuted(F.col("id"), count, seed=5)).collect()]
    assert sorted(places) == list(range(count))
    if count > 500:
        other = [r[0] for r in spark.range(count).select(sharding.permuted(F.col("id"), count, seed=6)).collect()]
        assert np.mean(np.array(places) == other) < 0.02 and abs(np.corrcoef(places, range(count))[0, 1]) < 0.15


def test_ranges_are_hardly_wider_than_needed():
    for count in (10**6, 10**9 + 7, 10**11 + 3):
        a, b = sharding.domain(count)
        assert 0 <= a * b - count < 30 and a < 3 * b


def test_shards_hold_every_row_once(spark):
    rows = [(k % 50, "x" * (k % 7), None if k % 3 else 1.5) for k in range(300)] + [(None, None, None)] * 700
    table = spark.createDataFrame(rows, "doc_id long, text string, slot double")
    found = sharding.dealt(table, 16, seed=9).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(r[:2] for r in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(slots) == 16 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {62, 63}
    again = sharding.dealt(table.repartition(7, "text"), 16, seed=9).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))
    assert sharding.dealt(table.where("false"), 16).count() == 0
    assert sorted((r.shard, r.slot) for r in sharding.dealt(table.limit(3), 16).collect()) == [(0, 0), (1, 0), (2, 0)]


def test_written_shards_are_in_order(spark, scratch_dir):
    table = spark.range(1000).withColumn("text", F.repeat(F.lit("a"), F.col("id").cast("int") % 5))
    sharding.write_shards(table, f"{scratch_dir}/shards", 4, file_rows=100)
    read = spark.read.parquet(f"{scratch_dir}/shards")
    assert Counter(map(tuple, read.select("id", "text", "shard", "slot").collect())) == Counter(map(tuple, sharding.dealt(table, 4).select("id", "text", "shard", "slot").collect()))
    files = read.where("shard = 2").withColumn("file", F.input_file_name()).collect()
    for file in {r.file for r in files}:
        own = [r.slot for r in files if r.file == file]
        assert own == list(range(own[0], own[0] + len(own))) and own[0] % 100 == 0


@pytest.mark.parametrize("scale", SCALES)
def test_document_shards(spark, scale):
    docs = spark.read.parquet(f"{tables_dir(scale)}/documents.parquet").collect()
    found = queries.document_shards(spark, tables_dir(scale)).collect()
    want = Counter((r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in docs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == want
    rows = Counter(r.shard for r in found)
    assert len(rows) == 40 and max(rows.values()) - min(rows.values()) <= 1
    assert {(r.law, r.grown_shard) for r in found} == {("rows", None)}
