"""Prepare a training corpus: quality rules, near duplicates, secrets, source mix and packing.

Each stage takes the documents that the one before it has kept. They are written
as Parquet in between, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storelens.llm.common import read_table
from storelens.llm.mixing import mix, take_mix
from storelens.llm.quality import keep_good
from storelens.llm.retrieval_packing import pack_neighbours
from storelens.llm.secrets import find_secrets, labelled_strings, log_ratios, redact
from storelens.llm.simhash import keep_one
from storelens.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules keep, with cutoffs learnt from the labelled ones."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return keep_one(docs, words=4, max_bits=4)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced."""
    return redact(find_secrets(docs, log_ratios(labelled_strings(docs))))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return take_mix(mix(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens, each beside its lexical neighbours."""
    return pack_neighbours(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in turn to the documents of ``sf_dir``; returns what the last one does."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
