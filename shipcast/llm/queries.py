"""The corpus operators applied to the tables of a data folder, with their usual parameters.

Each function takes ``(spark, data_dir)`` and returns one row per document of
``<data_dir>/documents.parquet``. Tokenizer files are looked for in the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcast.llm import (manifest, mixing, naming, passages, perplexity, personal_data, rules, search, sentencepieces, sharding, simhash,
                          token_files, toxicity)
from shipcast.llm.common import ascii_lower, stored
from shipcast.session import run_folder

SHARDS = 16


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its near-duplicate component."""
    return simhash.simhash_components(_table(spark, data_dir, "documents"), shingle=3, max_distance=2)


def trusted_sources(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``source`` of those whose labelled documents are good at least as often as all labelled documents together."""
    rates = stored(docs.select("doc_id", "source").join(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id")
                   .groupBy("source").agg(F.sum("quality").alias("good"), F.count("*").alias("n")), "source-rates")
    every = rates.agg(F.sum("good") / F.sum("n")).first()[0]
    return stored(rates.filter("source is not null").filter(F.col("good") / F.col("n") >= F.lit(every)).select("source"),
                  "trusted-sources")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether its language's threshold keeps it.

    Trusted are the texts of the better sources that hold neither symbols in a row nor words in capitals.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    better = trusted_sources(docs, _table(spark, data_dir, "labels")).withColumn("better", F.lit(True))
    return perplexity.perplexity_verdicts(docs.join(better, "source", "left"), F.col("better") & ~F.col("text").rlike(r"[#*$%&|<>!]{2}| \| |[A-Z]{5}"))


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, written and read back: where each document starts, its size and checksum."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder, with_ids=False)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because a 50-word passage around them stands in an earlier one."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"), window=50)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, in shards whose row counts differ by one at most."""
    sharded = sharding.shard_rows(_table(spark, data_dir, "documents"), "doc_id", SHARDS)
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts each document belongs to, and whether it is the one that stays."""
    return naming.exact_duplicates(_table(spark, data_dir, "documents"))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document: their number and checksum, and whether they decode to the text."""
    encoded = sentencepieces.encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                              sentencepieces.load_model(tokenizer_file("piece_bpe_32k.model")))
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"),
                          F.xxhash64("piece_ids").alias("ids_hash"), "restored")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and the verdict of the weighted rules."""
    return rules.quality_verdicts(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels of two thirds of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    return toxicity.toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), held_out)


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability of each document for evened-out sources, languages and topics."""
    return mixing.mixture(_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their terms."""
    return search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of the plain kinds, their checksum, and all spans as text."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))

    def number_of(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select("doc_id", *map(number_of, BASE_KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of each document, folded again after a third of the texts were lower-cased to show that this is noticed."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = manifest.row_hash([*columns[:-1], ascii_lower(F.col("text"))])
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    built = manifest.build_manifest(_table(spark, data_dir, "documents"), "lang", "doc_id", columns,
                                    {"altered": F.when(chosen, altered)})
    steps = F.array_join(F.transform("steps", lambda s: F.concat(s.before, s.after)), "")
    return built.proofs().select(
        F.col("key").alias("doc_id"), F.col("hash").alias("leaf"), "subroot", "root", F.sha2(steps, 256).alias("proof_sha256"),
        manifest.folded(F.coalesce("altered", "hash"), F.col("steps")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
