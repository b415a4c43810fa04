"""Token ids of a corpus in compressed segments that a single document can be read from.

A folder holds two Parquet tables, so that any store Spark can write to will do:

- ``dictionary``: one row, the shared zstandard dictionary and its hash.
- ``segments``: about ``SEGMENT`` bytes of documents per row. ``payload`` holds one
  zstandard frame per document, each compressed by itself; document ``i`` of
  ``doc_ids`` takes the bytes from ``offsets[i]`` to ``offsets[i + 1]`` and
  has ``sizes[i]`` ids, little-endian, of ``id_bytes`` bytes each. ``part`` and
  ``start`` give the segment's place: its partition, and the ids before it there.
  ``dictionary`` is the hash of the dictionary that the frames need.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcast.llm.pieces import byte_level_encoder, in_chunks

SEGMENT = 4 << 20
#: The dictionary is trained on at most so many documents, of at most so many bytes each.
SAMPLE_DOCS, SAMPLE_BYTES = 1000, 1 << 15
DICTIONARY_BYTES = 1 << 16
SEGMENT_SCHEMA = ("part int, start long, doc_ids array<long>, sizes array<long>, offsets array<long>, "
                  "id_bytes int, dictionary string, payload binary")


def serialized(ids: np.ndarray, id_bytes: int) -> bytes:
    return ids.astype(f"<u{id_bytes}").tobytes()


def train_dictionary(docs: DataFrame, tokenizer: str, id_bytes: int) -> bytes:
    """A zstandard dictionary from the id arrays of a bounded sample: the documents with the smallest hashes.

    A limit on the hash leaves about twice the sample in the whole table, so that
    what the tasks send to the driver does not grow with their number.
    """
    limit = min((1 << 64) - 1, 2 * SAMPLE_DOCS * (1 << 64) // max(1, docs.count())) - (1 << 63)
    sample = (docs.filter(F.octet_length("text").between(1, SAMPLE_BYTES))
              .select("text", F.xxhash64("doc_id", "text").alias("hash")).filter(F.col("hash") <= limit)
              .orderBy("hash", "text").limit(SAMPLE_DOCS))
    ids = [serialized(x, id_bytes) for x, _ in byte_level_encoder(tokenizer).encode([r.text for r in sample.collect()])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:  # too little to train on: the ids themselves serve as the dictionary
        return b"".join(ids)[-DICTIONARY_BYTES:]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_bytes: int = 2) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``folder`` in ascending ``doc_id`` order.

    Null texts count as empty: only the end id. Null ids come first; rows with equal
    ids are ordered by text. ``id_bytes`` must hold the vocabulary's largest id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    trained = train_dictionary(docs, tokenizer, id_bytes)
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, bytearray(trained))], "hash string, dictionary binary").coalesce(1).write.parquet(
        f"{folder}/dictionary")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        part, start, ids, sizes, frames = TaskContext.get().partitionId(), 0, [], [], []

        def segment() -> pa.RecordBatch:
            row = {"part": part, "start": start, "doc_ids": ids, "sizes": sizes, "id_bytes": id_bytes, "dictionary": name,
                   "offsets": np.cumsum([0, *map(len, frames)]).tolist(), "payload": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            names = iter(batch["doc_id"].to_pylist())
            for texts in in_chunks(batch["text"].to_pylist()):
                ids += islice(names, len(texts))
                for found, _ in encoder.encode(texts):
                    sizes.append(len(found) + 1)
                    frames.append(pack.compress(serialized(np.append(found, np.uint32(end_id)), id_bytes)))
                if sum(map(len, frames)) >= SEGMENT:
                    yield segment()
                    start, ids, sizes, frames = start + sum(sizes), [], [], []
        if ids:
            yield segment()

    longs = pa.list_(pa.int64())
    arrow = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", longs), ("sizes", longs),
                       ("offsets", longs), ("id_bytes", pa.int32()), ("dictionary", pa.string()), ("payload", pa.binary())])
    (docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
     .mapInArrow(encoded, SEGMENT_SCHEMA).write.parquet(f"{folder}/segments"))


def _unpacker(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{folder}/dictionary").first()
    if hashlib.sha256(row.dictionary).hexdigest() != row.hash:
        raise ValueError(f"the dictionary in {folder} is damaged")
    return row.hash, bytes(row.dictionary)


def _decode(payload: bytes, trained: bytes, id_bytes: int) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    return np.frombuffer(unpack.decompress(payload), dtype=f"<u{id_bytes}")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, and its ``ids`` on request.

    ``start`` counts the ids of all documents before it; the checksum is that of all
    ids as little-endian unsigned 32-bit integers.
    """
    name, trained = _unpacker(spark, folder)
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments")
    totals = (segments.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
              .groupBy("part").sum("n").toPandas().sort_values("part").set_index("part")["sum(n)"])
    before = (totals.cumsum() - totals).to_dict()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError(f"a segment needs dictionary {row['dictionary']}, the folder has {name}")
                sizes, view = np.array(row["sizes"]), memoryview(row["payload"])
                starts = before[row["part"]] + row["start"] + np.cumsum(sizes) - sizes
                found = [np.frombuffer(unpack.decompress(view[a:b]), dtype=f"<u{row['id_bytes']}").astype("<u4")
                         for a, b in zip(row["offsets"], row["offsets"][1:], strict=False)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array([len(x) for x in found], pa.int64()),
                           pa.array([zlib.crc32(x) for x in found], pa.int64())]
                if with_ids:
                    ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found).view("<i4"))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    return segments.mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[np.ndarray]:
    """Ids of the documents with this id, unpacking nothing else."""
    trained = _unpacker(spark, folder)[1]
    found = (spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments")
             .filter(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
             .select("id_bytes", "payload", F.posexplode("doc_ids").alias("i", "id"), "offsets").filter(F.col("id") == doc_id)
             .selectExpr("id_bytes", "substring(payload, cast(offsets[i] + 1 as int), cast(offsets[i + 1] - offsets[i] as int)) as frame"))
    return [_decode(bytes(r.frame), trained, r.id_bytes) for r in found.collect()]
