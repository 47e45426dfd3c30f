"""Named queries over the corpus tables, one for each operator.

Each takes the session and the folder of Parquet tables, runs its operator over every
row and whole texts, and returns one row for each input row. The result columns are
digests of what the operator finds, small enough to compare between runs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.llm import (
    decontamination,
    language_id,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    token_files,
    vector_compression,
    warc,
)
from loanlab.llm.texts import new_folder, read_text_table, stored

CONTEXT_TOKENS = 1024
LIKELY_GOOD = 0.3
END_OF_DOCUMENT = 1
SHARDS = 40


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_hash(key: str, parts: int) -> Column:
    """CRC-32 of an id's text modulo ``parts``: parts the documents into learned and held-out ones."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts))


def _joined(spans: str) -> Column:
    kinds = F.array(*[F.lit(k) for k in pii.KINDS])
    text = F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["stop"]))
    return F.array_join(text, ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: strict matches by kind, and all spans to redact."""
    docs = read_text_table(spark, tables_dir, "documents")
    found = pii.find_personal_data(docs, keep=["doc_id"])
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    docs, benchmark = (read_text_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.find_benchmark_passages(docs, benchmark, keep=["doc_id"])
    longest = F.coalesce(F.array_max(F.transform("matches", lambda m: m["n_words"])), F.lit(0).cast("long"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        longest.alias("longest_match"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's context.

    The cache is a new one each time, so that every distinct text is encoded here.
    """
    docs = read_text_table(spark, tables_dir, "documents")
    counts = token_counts.token_counts(docs, tokenizer_path("byte_bpe_50k.json"), new_folder(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed limits and the learned decision list applied to every document."""
    docs, labels = (read_text_table(spark, tables_dir, t) for t in ("documents", "labels"))
    rules = quality_rules.learn_quality_rules(docs, labels)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
    return quality_rules.judged(docs, rules, keep=["doc_id"]).select("doc_id", *columns)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    pages = read_text_table(spark, tables_dir, "pages")
    files = warc.write_archives(pages, new_folder(spark, "archives"))
    ids = {c: F.get_json_object(F.concat(F.lit('{"id":'), c, F.lit("}")), "$.id").cast("long").alias(c) for c in ("page_id", "refers_to")}
    return warc.read_archives(files).select(ids["page_id"], "payload_bytes", "payload_digest", "record_type", ids["refers_to"])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is of good quality; a fifth of the ids is never learned from."""
    docs, labels = (read_text_table(spark, tables_dir, t) for t in ("documents", "labels"))
    weights = quality_classifier.learn_quality(docs, labels.where(id_hash("doc_id", 5) != 0))
    scored = quality_classifier.with_quality(docs, weights, keep=["doc_id"])
    predicted = (F.col("score") >= LIKELY_GOOD).cast("int")
    return scored.select("doc_id", (id_hash("doc_id", 5) == 0).alias("held_out"), "score", predicted.alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the ids is never learned from."""
    docs = read_text_table(spark, tables_dir, "documents")
    prototypes = language_id.learn_prototypes(docs.where(id_hash("doc_id", 4) != 2))
    named = language_id.with_language(docs, prototypes, keep=["doc_id"])
    return named.select("doc_id", (id_hash("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near duplicates it is in."""
    groups = simhash.near_duplicate_groups(read_text_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix by source weights takes."""
    copies = mixing.mix_copies(read_text_table(spark, tables_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return copies.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids written to seekable files and read back from them."""
    docs = read_text_table(spark, tables_dir, "documents")
    files = token_files.write_token_files(docs, tokenizer_path("word_bpe_49k.json"), new_folder(spark, "token-files"), END_OF_DOCUMENT)
    return token_files.read_token_files(files).withColumnRenamed("key", "doc_id")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of four bytes, with its error and that of all vectors of its label."""
    vectors = read_text_table(spark, tables_dir, "embeddings")
    coded, books = vector_compression.compress(vectors, keep=["vec_id", "label"])
    coded = stored(coded, new_folder(spark, "vector-codes"))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    digest = hashlib.sha256(",".join(map(str, books.components())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in a repeatable shuffle into 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 16).cast("long").alias("size")
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", size, F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.dealt(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
