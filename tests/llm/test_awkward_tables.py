"""Every text operator on nulls, empty and long texts, repeated rows, clashing columns and empty tables."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlab.llm import (
    decontamination,
    language_id,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    token_counts,
    token_files,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, kept string, score string"
LONG = " ".join(f"w{k % 977}x{k}" for k in range(60_000))
COPIED = "the same text stands here again and again for everyone to read at leisure"
PASSAGE = "seven green boats went down the quiet river before the sun came up that morning"
ROWS = [
    (1, COPIED, "en", "a", 9, "x", "y"),
    (1, COPIED, "en", "a", 9, "x", "y"),
    (2, COPIED, "en", "a", None, None, None),
    (3, None, None, None, None, None, None),
    (4, "", "en", "b", 1, "x", "y"),
    (5, " \n\t ", None, "b", 1, "x", "y"),
    (6, LONG, "en", "b", 1, "x", "y"),
    (7, f"He wrote that {PASSAGE}, and that was all.", "en", None, 1, "x", "y"),
    (None, "no id but words", "en", "c", 1, "x", "y"),
    (None, None, None, "c", 1, "x", "y"),
    (8, "mail a.b@example.com or +1 (602) 555-0100", "en", "c", 1, "x", "y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (1, 0), (6, 0), (8, 1), (None, 1), (4, None)], "doc_id long, quality int")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_personal_data(docs, none):
    found = {(r.doc_id, r.text): r for r in pii.find_personal_data(docs).collect()}
    assert [tuple(s) for s in found[8, ROWS[-1][1]].base] == [(5, 0, 20), (24, 3, 41)]
    assert found[3, None].spans == [] and len(pii.find_personal_data(docs).collect()) == len(ROWS)
    assert pii.find_personal_data(none).count() == 0


def test_decontamination(spark, docs, none):
    items = spark.createDataFrame([("q1", PASSAGE), ("q2", None), (None, PASSAGE), ("q1", PASSAGE)], "item_id string, text string")
    found = decontamination.find_benchmark_passages(docs, items)
    hit = found.where("n_hit > 0").collect()
    assert [(r.doc_id, r.n_hit, r.item_ids) for r in hit] == [(7, 15, ["q1"])]
    in_blocks = decontamination.find_benchmark_passages(docs, items, block_bytes=20).where("n_hit > 0").collect()
    assert [(r.doc_id, r.n_hit, r.item_ids) for r in in_blocks] == [(7, 15, ["q1"])]
    narrow = decontamination.find_benchmark_passages(docs, items, keep=["doc_id"], block_bytes=20)
    assert sorted(narrow.columns) == ["doc_id", "item_ids", "matches", "n_hit", "n_words"]
    assert [(r.doc_id, r.n_hit, r.item_ids) for r in narrow.where("n_hit > 0").collect()] == [(7, 15, ["q1"])]
    clean = decontamination.remove_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert Counter(map(tuple, clean.collect())) == Counter(r for r in ROWS if r[0] != 7)
    assert decontamination.remove_contaminated(docs, items.where("false")).count() == len(ROWS)
    assert decontamination.remove_contaminated(none, items).count() == 0


def test_token_counts_use_the_cache(docs, none, scratch_dir, monkeypatch):
    path = tokenizer("byte_bpe_50k.json")
    first = token_counts.token_counts(docs, path, scratch_dir).collect()
    assert len(first) == len(ROWS)
    by_id = {r.doc_id: r for r in first}
    assert (by_id[3].n_bytes, by_id[3].n_tokens, by_id[4].n_tokens) == (0, 0, 0) and by_id[6].n_bytes == len(LONG)
    cached = docs.sparkSession.read.parquet(os.path.join(scratch_dir, "tokenizer-*"))
    distinct = len({r[1] or "" for r in ROWS})
    assert cached.count() == distinct
    again = token_counts.token_counts(docs, path, scratch_dir).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, first)) and cached.count() == distinct
    assert token_counts.token_counts(none, path, scratch_dir).count() == 0


def test_quality_rules(docs, none, labels):
    rules = quality_rules.learn_quality_rules(docs, labels)
    good = quality_rules.good_documents(docs, rules)
    assert good.columns == docs.columns
    assert {r.doc_id for r in good.collect()} == {1, 2, 6, 7}
    one = (quality_rules.Condition("words", True, 1000.0),)
    judged = quality_rules.judged(docs, [one], keep=["doc_id"]).where("rule = 1").collect()
    assert [(r.doc_id, r.kept) for r in judged] == [(6, False)]
    assert quality_rules.learn_quality_rules(none, labels) == [] and quality_rules.good_documents(none, [one]).count() == 0


def test_quality_scores(docs, none, labels):
    scores = quality_classifier.with_quality(docs, quality_classifier.learn_quality(docs, labels)).collect()
    assert len(scores) == len(ROWS) and all(0 <= r.score <= 1 for r in scores)
    untaught = quality_classifier.learn_quality(none, labels)
    assert {r.score for r in quality_classifier.with_quality(docs, untaught).collect()} == {0.5}


def test_languages(docs, none):
    found = {r.doc_id: r for r in language_id.with_language(docs, language_id.learn_prototypes(docs)).collect()}
    assert found[3].lang_pred == found[4].lang_pred == found[5].lang_pred == "und" and found[6].lang_pred == "en"
    assert {r.lang_pred for r in language_id.with_language(docs, language_id.learn_prototypes(none)).collect()} == {"und"}


def test_near_duplicates(docs, none):
    groups = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert groups[1, 1] == 2 and groups[2, 1] == 1 and groups[4, 3] == groups[5, 3] == 1 and groups[None, 3] == 1
    kept = simhash.drop_near_duplicates(docs.where("doc_id is not null").distinct())
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 6, 7, 8]
    assert simhash.near_duplicate_groups(none).count() == 0 and simhash.drop_near_duplicates(none).count() == 0


def test_one_row_of_each_group_stays(spark, docs):
    kept = Counter(map(tuple, simhash.drop_near_duplicates(docs).collect()))
    assert kept == Counter(ROWS[k] for k in (0, 3, 6, 7, 8, 10))
    rows = [(1, "one text of some words"), (1, COPIED), (0, COPIED), (None, COPIED), (None, LONG), (None, LONG)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[2], rows[4]])


@pytest.mark.parametrize("most", [3, 4])
def test_ball_links_connect_what_brute_force_connects(spark, scratch_dir, most):
    draw = random.Random(4)
    values = {draw.getrandbits(64) for _ in range(100)}
    for start in [*values][:40]:
        for _ in range(8):
            for _ in range(draw.randint(1, 4)):
                start ^= 1 << draw.randrange(64)
            values.add(start)
    hub = draw.getrandbits(64)
    values |= {hub ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)}
    prints = np.array(sorted(values), np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= most
    want = simhash.local_roots(len(prints), *np.nonzero(near))
    table = spark.createDataFrame([(int(v),) for v in prints.view(np.int64)], "fingerprint long")
    links = simhash.ball_links(table, scratch_dir, most, bucket_variants=20_000)
    roots = {r.node: r.component for r in simhash.component_of(links, scratch_dir).collect()}
    groups = defaultdict(set)
    for value, group in zip(prints.view(np.int64).tolist(), want.tolist()):
        groups[roots.get(value, value)].add(group)
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want.tolist()))


def test_mixing(docs, none):
    taken = mixing.mix_copies(docs, weights=(1,), group_docs=2).collect()
    assert len(taken) == len(ROWS) and all(0 <= r.copies <= 2 for r in taken)
    assert Counter(map(tuple, taken)) == Counter(map(tuple, mixing.mix_copies(docs.repartition(5), weights=(1,), group_docs=2).collect()))
    mix = mixing.mixed_documents(docs, weights=(1,), group_docs=2)
    assert mix.columns == docs.columns and mix.count() == sum(r.copies for r in taken)
    assert mixing.mix_copies(none).count() == 0 and mixing.mixed_documents(none).count() == 0


def test_mix_meets_its_targets(spark):
    draw = random.Random(5)
    rows = [(k, "w " * draw.randint(1, 90), "big" if k % 3 else f"s{k % 4}") for k in range(3000)]
    taken = mixing.mix_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"), group_docs=100)
    sums = taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 90 for r in sums.collect())


def test_token_files(docs, none, scratch_dir):
    path = tokenizer("word_bpe_49k.json")
    read = token_files.read_token_files(token_files.write_token_files(docs, path, f"{scratch_dir}/a", 1)).collect()
    assert Counter(r.key for r in read) == Counter(r[0] for r in ROWS)
    ordered = sorted(read, key=lambda r: r.start)
    assert [r.start for r in ordered] == np.cumsum([0, *(r.n_tokens for r in ordered)])[:-1].tolist()
    assert [r.key for r in ordered] == [None, None, 1, 1, 2, 3, 4, 5, 6, 7, 8] and ordered[5].n_tokens == 1
    assert token_files.read_token_files(token_files.write_token_files(none, path, f"{scratch_dir}/b", 1)).count() == 0


def test_web_archives(spark, scratch_dir):
    pages = [(3, "http://x/3", "same"), (2, None, "same"), (2, None, "same"), (None, "u", "same"), (5, "v", None), (9, "w", ""), (7, "z", "other")]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, payload int")
    read = warc.read_archives(warc.write_archives(table, f"{scratch_dir}/a"), payload=True).collect()
    kinds = Counter((r.page_id, r.record_type, r.refers_to) for r in read)
    assert kinds == {
        ("3", "revisit", "2"): 1, ("2", "response", None): 2, ("null", "revisit", "2"): 1,
        ("5", "response", None): 1, ("9", "revisit", "5"): 1, ("7", "response", None): 1,
    }
    alone = warc.read_archives(warc.write_archives(table, f"{scratch_dir}/b", least_bytes=5)).collect()
    assert {r.record_type for r in alone} == {"response"}
    assert warc.read_archives(warc.write_archives(table.where("false"), f"{scratch_dir}/c")).count() == 0


def test_columns_that_clash_with_inner_names(docs, labels):
    """Input columns named like an operator's own intermediate ones come back as they were."""
    own = {"added": F.lit(1), "candidates": F.lit("c"), "examples": F.lit("e"), "sampled_id": F.lit(7), "target": F.lit(3)}
    clashing = docs.withColumns(own)
    found = pii.find_personal_data(clashing).collect()
    assert {(r.added, r.candidates, r.examples) for r in found} == {(1, "c", "e")}
    rules = quality_rules.learn_quality_rules(clashing, labels)
    assert quality_rules.good_documents(clashing, rules).columns == clashing.columns
    scores = quality_classifier.with_quality(clashing, quality_classifier.learn_quality(clashing, labels))
    assert {r.sampled_id for r in scores.collect()} == {7}


def test_copies_of_one_text_teach_their_language(spark):
    texts = {"en": "the green boats of the quiet river", "de": "die schnellen Boote auf dem Fluss", "fr": "les bateaux verts de la riviere"}
    rows = [(k, t, lang) for k, (lang, t) in enumerate([*texts.items()] * 400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for rows in (table, table.withColumn("doc_id", F.lit(1))):
        prototypes = language_id.learn_prototypes(rows, per_language=20)
        assert set(prototypes) == set(texts)
        assert {(r.lang, r.lang_pred) for r in language_id.with_language(rows, prototypes).distinct().collect()} == {(x, x) for x in texts}


def test_prototypes_do_not_depend_on_partitions(docs):
    one, many = (language_id.learn_prototypes(docs.repartition(n, "text")) for n in (1, 7))
    assert one.keys() == many.keys() and all((one[k] == many[k]).all() for k in one)
