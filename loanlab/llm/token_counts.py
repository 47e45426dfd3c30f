"""Token counts of documents through a cache keyed by content and tokenizer version.

The cache is a Parquet folder per tokenizer version with one count for each content
digest. Documents are joined to it by digest; of the contents it lacks, one copy each
is encoded and the counts are appended. A rerun over grown data encodes only new
texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.pieces import piece_encoder
from loanlab.llm.texts import new_folder, stored, with_text_results


def token_counts(
    docs: DataFrame, tokenizer_file: str, cache: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, n_bytes, n_tokens)`` for every row of ``docs``.

    Counts are those of the ``tokenizers`` file for the whole text, without added
    special tokens, truncation or padding. A null text counts as an empty one, with
    0 bytes and 0 tokens. ``cache`` is a folder that this function only adds to.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()[:16]
    counts = f"{cache.rstrip('/')}/tokenizer-{version}"
    spark.createDataFrame([], "digest binary, n_tokens long").write.mode("append").parquet(counts)

    def cached() -> DataFrame:
        return spark.read.schema("digest binary, n_tokens long").parquet(counts)

    folder = new_folder(spark, "token-counts")
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    rows = stored(docs.select(key, F.octet_length(content).cast("long").alias("n_bytes"), digest), f"{folder}/digests")
    distinct = rows.groupBy("digest").agg(F.min(key).alias("first_key"))
    missing = stored(distinct.join(cached(), "digest", "left_anti"), f"{folder}/missing")

    first = missing.select("first_key").distinct().hint("shuffle_hash")
    texts = docs.select(F.col(key), content.alias("content")).join(first, F.col(key).eqNullSafe(F.col("first_key")), "left_semi")
    sent = spark.sparkContext.broadcast(definition)

    def begin() -> Callable[[pa.Array], list]:
        encoder = piece_encoder(sent.value)
        return lambda part: [pa.array(encoder.counts(part.to_pylist()), pa.int64())]

    keyed = texts.select("content", F.unhex(F.sha2("content", 256)).alias("digest"))
    encoded = with_text_results(keyed, "content", "n_tokens long", begin, ["digest"])
    encoded.dropDuplicates(["digest"]).write.mode("append").parquet(counts)

    # Runs that overlap in time may have appended the same digest twice.
    used = cached().join(rows.select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.join(stored(used, f"{folder}/counts"), "digest").select(key, "n_bytes", "n_tokens")
