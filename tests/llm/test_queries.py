"""What the named corpus queries return, against brute-force versions over whole tables."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from conftest import tables_dir
from test_texts_and_models import lower, strict_by_pattern
from tokenizers import Tokenizer

from loanlab.llm import pii, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCALES = ["sf0.001", "odd"]


@pytest.fixture(params=SCALES)
def folder(request) -> str:
    return tables_dir(request.param)


def table(spark, folder: str, name: str) -> list:
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def held_out(key, parts: int) -> int:
    return zlib.crc32(str(key).encode()) % parts


def test_personal_data(spark, folder):
    want = {}
    for r in table(spark, folder, "documents"):
        spans = strict_by_pattern(r.text or "")
        counts = Counter(k for _, k, _ in spans)
        want[r.doc_id] = (*(counts[k] for k in range(4)), sha256(",".join(f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in spans)))
    found = queries.personal_data(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == want and len(found) == len(want)
    assert all(sum(r[1:5]) <= (r.spans.count(",") + 1 if r.spans else 0) for r in found)


def test_benchmark_overlap(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    windows = defaultdict(set)
    for r in table(spark, folder, "benchmark"):
        own = words(r.text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k : k + 10])].add(str(r.item_id))
    sizes = {len(w) for w in windows}
    want = {}
    for r in table(spark, folder, "documents"):
        own, hit, items = words(r.text), set(), set()
        for k in range(len(own)):
            for n in sizes:
                if k + n <= len(own) and (w := tuple(own[k : k + n])) in windows:
                    hit |= set(range(k, k + n))
                    items |= windows[w]
        want[r.doc_id] = (len(own), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
    assert {r.doc_id: tuple(r)[1:6] for r in queries.benchmark_overlap(spark, folder).collect()} == want


def test_token_counts(spark, folder):
    encoder = tokenizer("byte_bpe_50k.json")
    want = {}
    for r in table(spark, folder, "documents"):
        n = len(encoder.encode(r.text or "", add_special_tokens=False).ids)
        want[r.doc_id] = (len((r.text or "").encode()), n, n > 1024)
    assert {r.doc_id: tuple(r)[1:4] for r in queries.document_token_counts(spark, folder).collect()} == want


def test_quality_verdicts(spark, folder):
    found = {r.doc_id: r for r in queries.quality_verdicts(spark, folder).collect()}
    for r in table(spark, folder, "documents"):
        text = r.text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        grams = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if grams[tuple(words[k : k + 5])] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert tuple(found[r.doc_id])[1:7] == want and not (failed and found[r.doc_id].kept)


def test_archived_pages(spark, folder):
    pages = table(spark, folder, "pages")
    first: dict = {}
    for r in sorted(pages, key=lambda r: r.page_id):
        first.setdefault(r.html or "", r.page_id)
    want = Counter()
    for r in pages:
        payload, of = (r.html or "").encode(), first[r.html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want[(r.page_id, len(payload), digest, "response" if of == r.page_id else "revisit", None if of == r.page_id else of)] += 1
    assert Counter(tuple(r)[:5] for r in queries.archived_pages(spark, folder).collect()) == want


def test_quality_scores(spark):
    folder = tables_dir("sf0.1")
    found = {r.doc_id: r for r in queries.quality_scores(spark, folder).collect()}
    assert all(r.held_out == (held_out(r.doc_id, 5) == 0) and r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1 for r in found.values())
    known = [(found[r.doc_id].score, r.quality) for r in table(spark, folder, "labels") if r.quality is not None and r.doc_id in found and found[r.doc_id].held_out]
    good, bad = ([s for s, q in known if q == x] for x in (1, 0))
    assert len(known) > 100 and np.mean([a > b for a in good for b in bad]) > 0.95


def test_languages(spark):
    folder = tables_dir("sf0.1")
    docs = {r.doc_id: r for r in table(spark, folder, "documents")}
    found = queries.document_languages(spark, folder).collect()
    assert len(found) == len(docs) and all(r.held_out == (held_out(r.doc_id, 4) == 2) and 0 <= r.score <= 1 for r in found)
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, docs[r.doc_id].text or ""))) for r in found)
    right = [r.lang_pred == docs[r.doc_id].lang for r in found if r.held_out and docs[r.doc_id].lang and r.lang_pred != "und"]
    assert len(right) > 100 and np.mean(right) > 0.95


def test_near_duplicates(spark, folder):
    prints = {}
    for r in table(spark, folder, "documents"):
        words = WORD.findall(lower(r.text or ""))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[r.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    keys, values = np.array(sorted(prints)), np.array([prints[k] for k in sorted(prints)], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    group = np.arange(len(keys))
    while (least := np.where(near, group, len(keys)).min(axis=1)).tolist() != group.tolist():
        group = least
    want = {k: (f"{prints[k]:016x}", int(keys[g])) for k, g in zip(keys.tolist(), group.tolist())}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicates(spark, folder).collect()} == want


def test_source_mix(spark, folder):
    sizes = {r.doc_id: (len(WORD.findall(r.text or "")), r.source) for r in table(spark, folder, "documents")}
    total = Counter()
    for n, source in sizes.values():
        total[source] += n
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(total, key=lambda s: (s is None, s or "")))}
    target, left = {}, 1.5 * sum(total.values())
    free = set(total)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > 2 * total[s]}
        done = full or free
        for s in done:
            target[s] = 2.0 * total[s] if full else share * weight[s]
        left, free = left - sum(target[s] for s in done), free - done
    found = queries.source_mix(spark, folder).collect()
    taken = Counter()
    for r in found:
        n, source = sizes[r.doc_id]
        assert (r.size, r.source_size) == (n, total[source]) and r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 2 * n
        taken[source] += r.taken
    longest = {s: max(n for n, x in sizes.values() if x == s) for s in total}
    assert len(found) == len(sizes) and all(abs(taken[s] - target[s]) <= longest[s] / 2 + 1e-6 for s in total)


def test_token_id_files(spark, folder):
    encoder, start, want = tokenizer("word_bpe_49k.json"), 0, {}
    for r in sorted(table(spark, folder, "documents"), key=lambda r: r.doc_id):
        ids = [*encoder.encode(r.text or "", add_special_tokens=False).ids, 1]
        want[r.doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:4] for r in queries.token_id_files(spark, folder).collect()} == want
