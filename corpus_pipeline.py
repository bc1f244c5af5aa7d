"""A pipeline that turns raw documents into token ids for training.

Each stage takes (spark, docs, folder) and returns a DataFrame. `run` writes the result of every
stage to the session's shared folder and reads it again as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardcast.llm import decontamination, language, line_dedup, simhash, tokens
from wardcast.llm.common import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told, such as those without a letter."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    names, log_prob = language.train(docs.where(~language.held_out()), vocabulary)
    return language.keep_identified(docs, names, log_prob, vocabulary)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that many sources share."""
    cleaned = line_dedup.drop_spread_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts that are left: doc_id, n_tokens, ids and the decoded text."""
    return tokens.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's table."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-" + name.replace(" ", "-"))
    return docs
