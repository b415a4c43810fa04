"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns the documents it keeps; the last adds their token ids. ``run`` applies
them to ``<data_dir>/documents.parquet`` and stores each result, so that a
later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipcast.llm import mixing, naming, rules, sentencepieces, simhash
from shipcast.llm.common import stored
from shipcast.llm.queries import tokenizer_file


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the weighted quality rules reject."""
    return rules.keep_good(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return naming.drop_exact_duplicates(docs)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics are evened out."""
    return mixing.sample_mixture(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text."""
    return sentencepieces.encode_documents(docs, sentencepieces.load_model(tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("quality rules", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", no_near_duplicates),
    ("source mixture", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
