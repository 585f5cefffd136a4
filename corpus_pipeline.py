"""From raw documents to training tokens, in five stages.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark texts go, the sources are mixed to their target
weights, and the mix is written as binary token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from railspark.llm import decontamination, mixing, simhash, token_files, toxicity
from railspark.llm.jobs import END_OF_DOCUMENT, TOXICITY_CATEGORIES
from railspark.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that classifiers fitted to the labels do not reject."""
    chain = toxicity.fit_chain(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), TOXICITY_CATEGORIES)
    return toxicity.drop_toxic(docs, chain)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints nearly agree."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that share no ten consecutive words with a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the weights of their sources ask for, up to twice.
    ``mix_time`` gives their order and replaces a column of that name."""
    return mixing.mix(docs.drop("mix_time"), weights=(3, 1, 2), budget_share=1.5, max_epochs=2, time_col="mix_time")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document of the mix lies in the token files, which keep the order of the mix."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.token_index(docs, vocabulary, END_OF_DOCUMENT, order_by=["mix_time"])


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("source_mix", mixed),
    ("token_files", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is stored in the shared folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
