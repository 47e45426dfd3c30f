"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes what the one before kept, as stored Parquet, and applies one operator
of ``loanlab.llm``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlab.llm import decontamination, mixing, quality_rules, simhash, token_files
from loanlab.llm.queries import END_OF_DOCUMENT, tokenizer_path
from loanlab.llm.texts import new_folder, read_text_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality limits or the learned rules reject."""
    rules = quality_rules.learn_quality_rules(docs, read_text_table(spark, sf_dir, "labels"))
    return quality_rules.good_documents(docs, rules)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of the mix to files and return their index, read from the files."""
    files = token_files.write_token_files(docs, tokenizer_path("word_bpe_49k.json"), new_folder(spark, "corpus-tokens"), END_OF_DOCUMENT)
    return token_files.read_token_files(files).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_text_table(spark, sf_dir, "documents")
    folder = new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
