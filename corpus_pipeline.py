"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept, and its result is written before the next one reads it,
so a lost executor or a failed stage never costs the stages before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeferry.llm import credentials, decontaminate, languages, packing, simhash
from lakeferry.llm.rows import send_few_rows
from lakeferry.session import shared_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language, learned from the labels that documents have; texts without letters go."""
    send_few_rows(spark)
    return languages.keep_known_languages(docs, languages.fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints over three-word shingles differ in up to 3 bits."""
    send_few_rows(spark)
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; documents that are mostly such passages go."""
    send_few_rows(spark)
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return credentials.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 4096 tokens."""
    send_few_rows(spark)
    return packing.pack(docs, packing.Packing(packing.read_vocabulary()))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", remove_benchmarks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages; returns the packed pieces."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
