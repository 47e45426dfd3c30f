"""Text operators against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import io
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlab.llm import decontamination, language_id, mixing, pii, quality_classifier, quality_rules, simhash, token_files, warc
from loanlab.llm.pieces import PieceEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def drawn(parts: list[str], most: int, count: int, seed: int) -> list[str | None]:
    """Made-up texts from random parts, with null and empty ones."""
    draw = random.Random(seed)
    return [None, "", " ", "\n", *("".join(draw.choices(parts, k=draw.randint(0, most))) for _ in range(count))]


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


# Personal data. All addresses and numbers here are made up for the test.

STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def strict_by_pattern(text: str) -> list[tuple[int, int, int]]:
    def passes(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    return sorted(
        (m.start(), k, m.end()) for k, kind in enumerate(pii.KINDS) for m in re.finditer(STRICT[kind], text) if passes(kind, m[0])
    )


def test_strict_spans_are_those_of_the_plain_patterns():
    parts = [*"0123456789", *"0123456789", ".", " ", "-", "+", "@", "a", "(", ")", "%", "é", "\n", "00"]
    parts += ["4111111111111111", "1.2.3.4", "a@b.c", "+1 (602) 555-9039"]
    for text in drawn(parts, 40, 8000, 1):
        base, _ = pii.find_spans(text)
        assert [(s["start"], s["kind"], s["stop"]) for s in base] == strict_by_pattern(text or "")


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 100_000, "+1" * 100_000, "(1 " * 100_000):
        pii.find_spans(text)


def test_many_strict_spans_and_candidates_take_linear_time():
    text = "+1 (602) 555-0100 x 602 555 0100 x " * 20_000  # made-up phone numbers
    base, made = pii.find_spans(text)
    assert len(base) == 20_000 and len(made) == 20_000


def test_draws_let_the_smallest_through():
    numbers = [random.Random(2).randrange(1000) for _ in range(500)] * 2
    draws = pii.Draws(20)
    passed = [n for n in numbers if draws(n)]
    assert set(sorted(set(numbers))[:20]) <= set(passed) and len(passed) < 150


def test_threshold_keeps_ties_together():
    chances, labels = np.array([0.9, 0.8, 0.8, 0.5]), np.array([1, 1, 0, 1])
    assert pii.threshold(chances, labels, 0.99) == 0.9
    assert pii.threshold(chances, labels, 0.7) == 0.5
    assert pii.threshold(chances, np.zeros(4), 0.5) == float("inf")


def added_spans(spark, texts: list[str]) -> list[set[tuple[str, str]]]:
    """What the trees add to each text, found beside made-up texts with strict addresses and numbers."""
    draw = random.Random(8)
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    filler = "the green boat went down to quiet water and came back with much fish".split()
    strict = []
    for k in range(400):
        card = next(c for c in (f"4{digits(15)}" for _ in range(999)) if pii.luhn(c))
        found = [f"{draw.choice(filler)}.{digits(2)}@mail{k % 9}.example.com", ".".join(str(draw.randint(1, 255)) for _ in range(4)), card, f"+1 ({draw.randint(200, 999)}) 555-{digits(4)}"]
        strict.append(" ".join(draw.choices(filler, k=9) + [found[k % 4]] + draw.choices(filler, k=9)))
    docs = spark.createDataFrame([*enumerate(texts), *enumerate(strict, len(texts))], "doc_id int, text string")
    rows = pii.find_personal_data(docs).where(F.col("doc_id") < len(texts)).orderBy("doc_id").collect()
    return [{(pii.KINDS[s.kind], r.text[s.start : s.stop]) for s in r.spans if s not in r.base} for r in rows]


def test_disguised_addresses_are_added(spark):
    texts = ["write to ann.lee [at] river [dot] org today", "ask bob(at)shop.example.net. Then wait", "they met (at) noon. Then it rained", "sold six (at) 3.50 each"]
    assert added_spans(spark, texts) == [{("email", "ann.lee [at] river [dot] org")}, {("email", "bob(at)shop.example.net")}, set(), set()]


def test_numbers_in_other_formats_are_added(spark):
    texts = [
        "call (602) 555-0143 today", "or 303-555-0177 at night", "paid with 4111/1111/1111/1111 then", "card 5500_0000_0000_0004 was used",
        "server 192:168:77:140 is down", "order 4111/1111/1111/1112 came", "at 12:30:45:120 it rang", "from 1998-1999 2004 on", "cost $12.345.678 in all",
        "+1 (602) 555-0143 4111111111111111 both",
    ]
    want = [
        {("phone", "(602) 555-0143")}, {("phone", "303-555-0177")}, {("card", "4111/1111/1111/1111")}, {("card", "5500_0000_0000_0004")},
        {("ip", "192:168:77:140")}, set(), set(), set(), set(),
        {("phone", "(602) 555-0143"), ("card", "0143 4111111111111111")},
    ]
    assert added_spans(spark, texts) == want


def test_redaction_merges_overlapping_spans():
    assert pii.redacted("call 123 now", [(5, 3, 8)]) == "call [phone] now"
    assert pii.redacted("abcdef", [(1, 0, 3), (2, 1, 5)]) == "a[email]f"


# Benchmark passages.


def overlap_by_sets(texts: list, items: list, width: int) -> list[tuple]:
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = word.findall(lower(text or ""))
        size = min(width, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(item)
    out = []
    for text in texts:
        words, hit, found = word.findall(lower(text or "")), set(), set()
        for k in range(len(words)):
            for size in {len(w) for w in windows}:
                part = tuple(words[k : k + size])
                if len(part) == size and part in windows:
                    hit.update(range(k, k + size))
                    found |= windows[part]
        out.append((len(words), len(hit), sorted(i for i in found if i is not None)))
    return out


@pytest.mark.parametrize("seed", range(40))
def test_benchmark_overlap_is_that_of_all_windows(seed):
    parts = ["a ", "b, ", "Cc ", "é1-", "x\n"]
    items = [(None if k == 5 else str(k), t) for k, t in enumerate(drawn(parts, 14, 6, seed))]
    texts = drawn([*parts, "zz "], 60, 10, seed + 100)
    results = decontamination.BenchmarkSuffixes.of(items, 4).results(pa.array(texts, pa.string()))
    assert list(zip(*(r.to_pylist() for r in results[:3]))) == overlap_by_sets(texts, items, 4)


def test_longest_match_and_its_place():
    items = [("7", "one two three four five six")]
    results = decontamination.BenchmarkSuffixes.of(items, 3).results(pa.array(["zero ONE two, three four five zero"]))
    assert results[3].to_pylist() == [[{"item_id": "7", "start": 1, "n_words": 5}]]


def test_a_repeated_passage_of_many_items_is_looked_into_once():
    passage = " ".join(f"word{k}" for k in range(15))
    items = [(f"{k:03}", f"question {k} asks: {passage}") for k in range(400)]
    results = decontamination.BenchmarkSuffixes.of(items, 10).results(pa.array([f"{passage} and " * 4000, "nothing here"]))
    words, hit, ids, matches = (r.to_pylist() for r in results)
    assert (words, hit) == ([64_000, 2], [60_000, 0]) and ids == [[i for i, _ in items], []]
    assert matches[0] == [{"item_id": "000", "start": 16 * k, "n_words": 15} for k in range(4000)] and matches[1] == []


# Tokens.


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    parts = ["a", "B", "Hello", "\t", " ", "  ", "\n", "<|endoftext|>", "<|startoftext|>", "é", "é", "!!", "'s", "12"]
    parts += ["\x1c", "\x85", " ", " ", "İ", "Σ", "\r\n", "​", "日本", "क़", "."]
    texts = drawn(parts, 14, 6000, 3)
    with open(path, encoding="utf-8") as file:
        encoder = PieceEncoder(file.read(), remembered=300)
    want = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    for start in range(0, len(texts), 50):
        part = texts[start : start + 50]
        assert [i.tolist() for i in encoder.ids(part)] == [e.ids for e in want[start : start + 50]]
        assert encoder.counts(part) == [len(e.ids) for e in want[start : start + 50]]


def test_token_file_round_trip_and_checksum(scratch_dir):
    documents = {5: [1, 2, 3], None: [], 7: list(range(50_000, 50_400)), "x": [9]}
    path = os.path.join(scratch_dir, "a.zst")
    with open(path, "wb") as out:
        writer = token_files.TokenFileWriter(out)
        for key, ids in documents.items():
            writer.add(key, np.array(ids, "<u4").tobytes())
        writer.finish()
    source = token_files.TokenFile(path)
    assert source.keys == list(documents)
    assert [source.ids(k).tolist() for k in (2, 0, 3, 1)] == [documents[k] for k in (7, 5, "x", None)]
    with open(path, "rb") as file:
        data = file.read()
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert np.frombuffer(whole, "<u4").tolist() == [i for ids in documents.values() for i in ids]
    source.checksums[0] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        source.ids(0)


# Quality.


def counts_by_loop(text: str | None) -> tuple:
    text = text or ""
    words, seen, repeated_lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    inside = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside)


def test_text_counts_are_those_of_plain_loops():
    texts = drawn(["a", "b", "\n", " ", "  ", "é", "#", "\x0b", "c d e f g h "], 60, 3000, 4)
    for start in range(0, len(texts), 200):
        part = texts[start : start + 200]
        found = zip(*(c.to_pylist() for c in quality_rules.text_counts(pa.array(part, pa.string()))))
        assert [f[:5] for f in found] == [counts_by_loop(t) for t in part]


def test_decision_list_finds_the_planted_rules():
    draw = np.random.default_rng(1)
    table = {"symbols_per_word": draw.random(2000), "upper_share": draw.random(2000), "words": draw.random(2000)}
    bad = (table["symbols_per_word"] > 0.9) | ((table["upper_share"] > 0.7) & (table["words"] > 0.5))
    rules = quality_rules.learn_decision_list(table, bad)
    caught = np.any([quality_rules.covered(r, table) for r in rules], axis=0)
    assert (caught & ~bad).mean() < 0.01 and (bad & ~caught).sum() < 0.1 * bad.sum()
    assert quality_rules.learn_decision_list(table, np.zeros(2000, bool)) == []
    assert quality_rules.learn_decision_list(table, draw.random(2000) < 0.1) == []


# Languages.


def vector_by_loop(text: str | None) -> np.ndarray:
    points = [0]
    for c in (text or "").lower():
        point = ord(c) if c.isalpha() else 0
        if point or points[-1]:
            points.append(point)
    points += [0] if points[-1] else []
    letter = lambda c: language_id.letter_vector(c, 64).astype(int)
    triples = zip(points, points[1:], points[2:])
    return sum((np.roll(letter(a), 2) * np.roll(letter(b), 1) * letter(c) for a, b, c in triples), np.zeros(64))


def test_text_vectors_are_sums_of_bound_letters():
    texts = drawn(["a", "B", "é", " ", "!", "1", "日", "İ"], 20, 300, 5)
    assert (language_id.text_vectors(texts, 64) == np.array([vector_by_loop(t) for t in texts])).all()


# Near duplicates.


def fingerprint_by_bits(text: str | None, size: int) -> int:
    words = WORD.findall(lower(text or ""))
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_are_majorities_of_shingle_bits():
    for text in drawn(["a", "B ", " c", "é\t", "dd\n", "\x1c"], 30, 400, 6):
        assert simhash.fingerprint(text) == fingerprint_by_bits(text, 4)


# Mixing.


def test_targets_share_by_weight_up_to_the_limit():
    assert mixing.source_targets([100, 100, 100], [3, 1, 2], 1.5, 2.0) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert mixing.source_targets([10, 0, 1000], [1, 1, 1], 1.5, 2.0) == [20, 0, pytest.approx(1495)]
    assert mixing.source_targets([5, 5], [1, 1], 9.0, 2.0) == [10, 10]
    assert mixing.source_targets([], [], 1.5, 2.0) == []


def test_rounding_keeps_the_words_and_the_chances():
    draw = random.Random(2)
    sizes = sorted(draw.randint(1, 400) for _ in range(60))
    chances = [draw.random() for _ in sizes]
    want = sum(s * c for s, c in zip(sizes, chances))
    totals = np.zeros(60)
    for seed in range(1500):
        out = mixing.rounded([str(k) for k in range(60)], sizes, chances, seed)
        assert sum(0 < c < 1 for c in out) <= 1
        assert sum(s * c for s, c in zip(sizes, out)) == pytest.approx(want, abs=1e-6)
        totals += out
    assert np.abs(totals / 1500 - chances).max() < 0.07


# Web archives.


def test_records_are_read_in_sequence(monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 37)
    big = "<p>é</p>" * 5000
    date = "2024-01-01T00:00:00Z"
    rows = [(1, "http://a/ü?x=1", big, None), (2, None, None, None), ("p/3", "http://b/\r\nX: y", big, 1), (None, "u", "\r\n\r\n", None)]
    data = b"".join(warc.record(*row, date) for row in rows)
    found = list(warc.read_records(io.BytesIO(data)))
    assert [r["page_id"] for r in found] == ["1", "2", '"p/3"', "null"]
    assert [r["payload"] for r in found] == [big.encode(), b"", None, b"\r\n\r\n"]
    assert found[2]["refers_to"] == "1" and found[2]["payload_bytes"] == len(big.encode())
    assert found[2]["payload_digest"] == found[0]["payload_digest"] == warc.digest(big.encode())


def test_damaged_archives_are_reported():
    data = warc.record(1, "u", "text", None, "d")
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO(data[:-12])))
    import gzip

    wrong = gzip.compress(gzip.decompress(data).replace(b"text\r\n\r\n", b"next\r\n\r\n"))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(wrong)))
    longer = gzip.compress(gzip.decompress(data).replace(b"text\r\n\r\n", b"text!\r\n\r\n"))
    with pytest.raises(ValueError, match="Content-Length"):
        list(warc.read_records(io.BytesIO(longer)))


def test_quality_weights_do_not_depend_on_partitions(spark, monkeypatch):
    """As many learners are averaged when rows are dealt to more partitions than asked for."""
    docs = spark.range(400).selectExpr("id AS doc_id", "concat_ws(' ', 'word', id % 7, if(id % 2 = 0, 'clear prose', '$$ ## buy')) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2 = 0) AS quality")
    want = quality_classifier.learn_quality(docs, labels)
    dealt = type(docs).repartition
    monkeypatch.setattr(type(docs), "repartition", lambda df, _, *by: dealt(df, 29, *by))
    assert np.array_equal(quality_classifier.learn_quality(docs, labels), want) and want.any()
