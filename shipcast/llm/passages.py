"""Removing passages that also stand in an earlier document, by hashes of every fixed-length word window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipcast.llm.common import mixed, stored, words_of

#: Odd base of the rolling hash, modulo 2**64; odd, so that it has an inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Words in the sequences that windows are first compared by.
ANCHOR = 10
#: Words hashed at a time.
BLOCK = 1 << 20
#: Windows that a task hands on at a time.
TOGETHER = 1 << 17


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def rolling_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` word ids: a difference of prefix sums, shifted to its own start."""
    n = len(ids) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ids * _powers(BASE, len(ids)), dtype=np.uint64)])
    return mixed((sums[width:] - sums[:-width]) * _powers(INVERSE, n))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` values, by doubling the run."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def window_hashes(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``window`` words: its hash, and its anchor.

    The anchor is the least hash among the short word sequences inside the window.
    It depends only on the window's words, so equal windows have equal anchors, and
    neighbouring windows mostly share one.
    """
    ids = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    short = min(ANCHOR, window)
    hashes, anchors = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for start in range(0, len(ids) - window + 1, BLOCK):
        part = ids[start:start + BLOCK + window - 1]
        hashes.append(rolling_hashes(part, window))
        anchors.append(sliding_least(rolling_hashes(part, short), window - short + 1))
    return np.concatenate(hashes), np.concatenate(anchors)


def covered(starts: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window that begins at one of ``starts``."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change[:-1]) > 0


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate([np.zeros(0, np.int64), *(row.view(np.int64) for row in rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each word covered by a window whose words also begin in a document with a smaller ``doc_id``.

    A window is ``window`` consecutive words of one document. Windows are judged on
    the texts as given, so a passage stays in the first document that has it.
    Returns ``doc_id, n_words, n_removed, spans`` (maximal removed intervals as
    ``first, last`` word positions) and ``text`` (kept words joined by one space).
    Null and short texts lose nothing. Documents without an id come after all
    others; rows with the same id never remove each other's words.

    Windows are compared in two steps, so that few of them are shuffled: anchors
    that occur in one document only rule out all their windows; the hashes of the
    rest are counted. Anchors are stored, so that joining them does not read the texts
    again. All later uses of the texts take the same columns in one query and so share
    one shuffle, and joining on inverted hashes lets adaptive execution split those
    that very many documents have.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    docs = docs.withColumn("key", F.xxhash64(order, "text"))
    rank_and_key = "rank long, key long"

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_hashes(words_of(t.as_py()), window)[1]) for t in batch["text"]]
            rows = np.repeat(np.arange(len(batch)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([batch["rank"].take(pa.array(rows)), batch["key"].take(pa.array(rows)),
                                              _lists(found).flatten()], ["rank", "key", "anchor"])

    held = stored(docs.select(order.alias("rank"), "key", "text").mapInArrow(anchors, f"{rank_and_key}, anchor long"),
                  "passage-anchors")
    shared = (held.groupBy("anchor").agg(F.min("rank").alias("least"), F.max("rank").alias("most"))
              .filter("least < most").select(F.bitwise_not("anchor").alias("inverted")))
    by_doc = (held.select("key", F.bitwise_not("anchor").alias("inverted")).join(shared, "inverted", "left_semi")
              .groupBy("key").agg(F.collect_set("inverted").alias("inverted")))
    dealt = docs.repartition("key")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, hashes, size = [], [], [], 0
            for row, (text, known) in enumerate(zip(batch["text"], batch["inverted"], strict=True), 1):
                found, anchor = window_hashes(words_of(text.as_py()), window)
                starts.append(np.flatnonzero(np.isin(~anchor, known.values.to_numpy().view(np.uint64))))
                hashes.append(found[starts[-1]])
                rows.append(np.full(len(starts[-1]), row - 1))
                size += len(starts[-1])
                if size >= TOGETHER or row == len(batch):
                    of = pa.array(np.concatenate(rows))
                    yield pa.RecordBatch.from_arrays(
                        [batch["rank"].take(of), batch["key"].take(of), pa.array(np.concatenate(starts).astype(np.int32)),
                         pa.array(np.concatenate(hashes).view(np.int64))], ["rank", "key", "start", "hash"])
                    rows, starts, hashes, size = [], [], [], 0

    candidates = (dealt.join(by_doc.hint("shuffle_hash"), "key").select(order.alias("rank"), "key", "text", "inverted")
                  .mapInArrow(windows, f"{rank_and_key}, start int, hash long"))
    first = (candidates.groupBy("hash").agg(F.min("rank").alias("least"), F.max("rank").alias("most"))
             .filter("least < most").select(F.bitwise_not("hash").alias("inverted"), "least"))
    repeated = (candidates.withColumn("inverted", F.bitwise_not("hash")).join(first, "inverted").filter("least < rank")
                .groupBy("key").agg(F.collect_set("start").alias("starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, starts in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "starts")), strict=True):
                words = words_of(text)
                gone = covered(np.array(starts or [], dtype=np.int64), len(words), window)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))).reshape(-1, 2)
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if len(edges) else words)
                out.append({"doc_id": doc_id, "n_words": len(words), "n_removed": int(gone.sum()),
                            "spans": [{"first": int(a), "last": int(b) - 1} for a, b in edges], "text": kept.decode()})
            yield pa.RecordBatch.from_pylist(out, schema=cut_schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    cut_schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                            ("spans", pa.list_(span)), ("text", pa.string())])
    return (dealt.join(repeated.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "starts")
            .mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, spans array<struct<first:long,last:long>>, text string"))


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed`` and the SHA-256 of the kept words, per document."""
    return remove_repeated_passages(docs, window).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
