"""Near-duplicate documents by SimHash fingerprints, found through multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipcast.llm.common import stored, words_of
from shipcast.llm.components import components

BITS = 64
SEED = 42
#: Shingles hashed at a time, which bounds the memory a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: bytes | str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, A to Z lower-cased: a bit is set if over half the shingle hashes set it."""
    words = words_of(text.encode().lower() if isinstance(text, str) else (text or b"").lower())
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, BLOCK):
        part = words[start:min(start + BLOCK, n) + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id, fingerprint`` (signed 64-bit) of every row; null and wordless texts have fingerprint 0."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {kind}, fingerprint long")


def _ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` ones."""
    return [sum(1 << i for i in ones) for r in range(radius + 1) for ones in combinations(range(width), r)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _around(segment: int, value: Column, masks: list[int]) -> Column:
    """Array of ``segment, value`` with each mask applied to the value."""
    return F.transform(F.array(*[F.lit(_signed(m)) for m in masks]), lambda m: F.struct(
        F.lit(segment).alias("segment"), value.bitwiseXOR(m).alias("value")))


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def links(prints: DataFrame, max_distance: int = 2, segments: int = 2, dense: int = 256) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most ``max_distance`` bits apart.

    Each fingerprint is stored in one table per segment of its bits. Since the
    distances of the segments add up, two near fingerprints agree up to a small
    radius in at least one segment; looking up the Hamming ball of that radius
    around each segment finds every near pair, and the complete distance is then
    verified.

    A segment value shared by more than ``dense`` fingerprints would make the
    pairs there grow with its square. Fingerprints that meet such a value are
    linked through the points halfway between them instead: each point has at
    most as many neighbours as its Hamming ball, and all of them link to one.
    """
    prints = prints.select("fingerprint").filter("fingerprint is not null").distinct()
    width = BITS // segments
    share, extra = divmod(max_distance + 1, segments)
    stores, probes = [], []
    for i in range(segments):
        low, size = i * width, (BITS - i * width if i == segments - 1 else width)
        radius = share - 1 + (i < extra)
        if radius >= 0:
            value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(_signed((1 << size) - 1)))
            stores.append(F.struct(F.lit(i).alias("segment"), value.alias("value")))
            probes.append(_around(i, value, _ball(size, radius)))
    table = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*stores)))
    looked = prints.select(F.col("fingerprint").alias("a"), F.inline(F.concat(*probes)))
    key = ["segment", "value"]
    crowded = stored(table.groupBy(*key).count().filter(F.col("count") > dense).select(*key), "simhash-crowded")
    near = (looked.join(table.join(crowded, key, "left_anti"), key)
            .filter((F.col("a") < F.col("b")) & (_distance("a", "b") <= max_distance)).select("a", "b"))
    if crowded.isEmpty():
        return near
    half = max_distance // 2
    points = F.array(*[F.struct(F.lit(_signed(m)).alias("mask"), F.lit(m.bit_count() <= half).alias("inner"))
                       for m in _ball(BITS, max_distance - half)])
    halfway = (looked.join(crowded, key, "left_semi").select("a").distinct()
               .select("a", F.inline(points)).withColumn("point", F.col("a").bitwiseXOR(F.col("mask")))
               .groupBy("point").agg(F.min(F.when(F.col("inner"), F.col("a"))).alias("b"), F.collect_list("a").alias("all"))
               .filter("b is not null and size(all) > 1")
               .select(F.explode("all").alias("a"), "b").filter("a <> b"))
    return near.union(halfway.distinct())


def near_duplicates(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of a stored table ``id, fingerprint``.

    Rows whose fingerprints link, directly or through others, form a component,
    named by its smallest id (null ids count only where there is no other).
    """
    roots = components(links(prints, max_distance))
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    named = (least.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("root", F.coalesce("root", "fingerprint")))
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return (prints.join(named.select("fingerprint", "root").join(names, "root").drop("root"), "fingerprint")
            .select("id", "fingerprint", "component_id"))


def simhash_components(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint`` (hex) and ``component_id`` of every document."""
    prints = stored(fingerprints(docs, shingle=shingle), "simhash-prints")
    return near_duplicates(prints, max_distance).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each near-duplicate component: the row with the smallest ``doc_id``, the first of equal ones."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), whole.alias("doc")), "simhash-documents")
    order = F.struct(F.col("doc.doc_id").isNull().alias("late"), F.col("doc.doc_id").alias("doc"), "row")
    prints = stored(fingerprints(rows.select(order.alias("id"), F.col("doc.text").alias("text")), "id", "text", shingle),
                    "simhash-prints")
    kept = near_duplicates(prints, max_distance).select(F.col("component_id.row").alias("row")).distinct()
    return rows.join(kept.hint("shuffle_hash"), "row", "left_semi").select("doc.*")
