"""Exact duplicate documents by deterministic block naming.

A text is cut into blocks of a fixed number of characters. The distinct blocks
are sorted and numbered, so that equal blocks share one integer name. Adjacent
names are then paired and the distinct pairs numbered in turn, which halves the
length of every document per level until one name is left: the identity of the
whole text. Two documents have the same identity only if their texts are equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipcast.llm.common import ascii_lower, stored


def _numbered(keys: DataFrame, *order: str) -> DataFrame:
    """Distinct ``keys`` with a unique integer ``name`` each, numbered in sorted order within each partition."""
    return keys.distinct().sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _first_names(blocks: DataFrame, hash_of: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """``row, at, name`` for ``blocks(row, at, block)``.

    Only the distinct blocks are shuffled whole. The rows look their name up by the
    block's 64-bit hash, which is exact wherever a hash stands for one block; the
    rare hashes that stand for several are told apart by the blocks themselves.
    """
    hashed = blocks.withColumn("hash", hash_of("block"))
    names = stored(_numbered(hashed.select("hash", "block"), "block").select("hash", "name"), "naming-blocks")
    shared = names.groupBy("hash").count().filter("count > 1").select("hash")
    rows = hashed.select("row", "at", "hash")
    if shared.isEmpty():
        return rows.join(names, "hash").select("row", "at", "name")
    shared = stored(shared, "naming-shared-hashes")
    unclear = hashed.join(shared, "hash", "left_semi")
    exact = stored(_numbered(unclear.select("hash", "block"), "block"), "naming-unclear-blocks")
    return (rows.join(names.join(shared, "hash", "left_anti"), "hash").select("row", "at", "name")
            .union(unclear.join(exact, ["hash", "block"]).select("row", "at", (-1 - F.col("name")).alias("name"))))


def document_identities(texts: DataFrame, block_chars: int = 8192) -> DataFrame:
    """``row, level, name`` for ``texts(row, text)``: equal ``level`` and ``name`` mean equal texts.

    ``row`` must be unique and ``texts`` give the same rows each time it is read,
    as a stored table does. Null texts count as empty, which is one block.
    """
    text = F.coalesce("text", F.lit(""))
    starts = F.sequence(F.lit(0), F.greatest(F.length(text) - 1, F.lit(0)), F.lit(block_chars))
    blocks = (texts.select("row", F.coalesce("text", F.lit("")).alias("text"), F.explode(starts).alias("start"))
              .select("row", (F.col("start") / block_chars).cast("long").alias("at"),
                      F.expr(f"substring(text, start + 1, {block_chars})").alias("block")))
    names = stored(_first_names(blocks), "naming-level")
    done, level = None, 0
    while True:
        long_rows = names.filter("at = 1").select("row")
        ended = names.join(long_rows, "row", "left_anti").select("row", F.lit(level).alias("level"), "name")
        done = ended if done is None else done.union(ended)
        if long_rows.isEmpty():
            return done
        side = F.col("at") % 2
        pairs = stored(names.join(long_rows, "row", "left_semi").groupBy("row", F.expr("at div 2").alias("at"))
                       .agg(F.max(F.when(side == 0, F.col("name"))).alias("first"),
                            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(None)).alias("second")),
                       "naming-pairs")
        numbers = stored(_numbered(pairs.select("first", "second"), "first", "second"), "naming-pair-names")
        match: Column = pairs["first"].eqNullSafe(numbers["first"]) & pairs["second"].eqNullSafe(numbers["second"])
        names = stored(pairs.join(numbers, match).select("row", "at", "name"), "naming-level")
        level += 1


def equal_text_groups(rows: DataFrame, block_chars: int = 8192) -> DataFrame:
    """``row, id, keep_id, group_size, kept`` for ``rows(row, id, text)``.

    Of rows with equal texts the one with the largest id stays (null ids come
    last; of equal ids the largest ``row``), so exactly one row per text is kept.
    """
    identity = ["level", "name"]
    known = stored(document_identities(rows.select("row", "text"), block_chars).join(rows.select("row", "id"), "row"),
                   "naming-identities")
    best = F.max(F.struct(F.col("id").isNotNull(), F.col("id").alias("id"), F.col("row").alias("row")))
    groups = stored(known.groupBy(*identity).agg(best.alias("best"), F.count("*").alias("group_size")), "naming-groups")
    return known.join(groups, identity).select(
        "row", "id", F.col("best.id").alias("keep_id"), "group_size", (F.col("best.row") == F.col("row")).alias("kept"))


def exact_duplicates(docs: DataFrame, block_chars: int = 8192) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256``; texts are compared with A to Z lower-cased."""
    text = ascii_lower(F.coalesce("text", F.lit("")))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), text.alias("text")),
                  "naming-texts")
    hashes = rows.select("row", F.sha2("text", 256).alias("text_sha256"))
    return equal_text_groups(rows, block_chars).join(hashes, "row").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, block_chars: int = 8192) -> DataFrame:
    """``docs`` with one row per distinct text (A to Z lower-cased): the one with the largest ``doc_id``."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), whole.alias("doc")), "naming-documents")
    texts = rows.select("row", F.col("doc.doc_id").alias("id"), ascii_lower(F.coalesce("doc.text", F.lit(""))).alias("text"))
    kept = equal_text_groups(texts, block_chars).filter("kept").select("row")
    return rows.join(kept.hint("shuffle_hash"), "row", "left_semi").select("doc.*")
