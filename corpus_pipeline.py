"""From raw documents to token ids: the stages of preparing a training corpus, in order.

Each stage takes what the one before it kept. ``run`` writes every stage's result to
the shared working folder and reads it again, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coverlens.llm import decontaminate, mixing, near_duplicates, quality, token_files
from coverlens.session import stored
from coverlens.sources.tables import Tables

END_ID = 1


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    return quality.good_documents(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out copies and near copies, but for one of each group."""
    return near_duplicates.one_of_each_class(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold a passage of the benchmark."""
    return decontaminate.clean_documents(docs, Tables(spark, sf_dir).read("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents of each source up to its target, some of them twice."""
    return mixing.mix(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the mixed documents to binary files and returns each one's place, length and checksum."""
    return token_files.token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", remove_benchmark_passages),
    ("source_mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; the result of the last one."""
    docs = Tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
