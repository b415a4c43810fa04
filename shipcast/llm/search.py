"""Ranked lexical search: the best documents for each item of a query set.

A document is a vector of term impacts, an item a vector of term weights; the score
is their product. Each task orders its documents by vector length and takes them in
buckets, longest first. By the Cauchy-Schwarz inequality a bucket cannot hold a better
document once its greatest length times the item's is below the item's worst result.
Inside a bucket, the items' heaviest terms bound each document's score more closely.
What survives is scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipcast.llm.common import stored

#: Letters and digits stand for themselves, A to Z for a to z; bytes of characters beyond ASCII belong to terms too.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Items are searched for in blocks of about so many item terms, which every task is sent.
BLOCK_TERMS = 20_000
#: Documents per bucket, documents ordered at a time, and heaviest terms that bound a score.
BUCKET, TOGETHER, HEAVIEST = 256, 1 << 14, 4
NO_ID = -(1 << 63)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order; null has none."""
    return text.encode().translate(TERM_BYTES).split() if text else []


def item_terms(items: DataFrame, item: str, text: str) -> DataFrame:
    """``item, term`` once for each term of an item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms_of(t))) for t in batch["text"].to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([batch["item"].take(pa.array(rows)), pa.array(chain.from_iterable(found), pa.binary())],
                                             ["item", "term"])

    rows = items.select(F.col(f"`{item}`").cast("long").alias("item"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(split, "item long, term binary").distinct()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id, n`` and, as equally long binaries, the numbers and counts of a document's terms in ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"].to_pylist():
                words = terms_of(text)
                found = [v for v in map(vocabulary.get, words) if v is not None]
                term, number = np.unique(np.array(found, dtype=np.int32), return_counts=True)
                sizes.append(len(words))
                terms.append(term.tobytes())
                counts.append(number.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()),
                                              pa.array(counts, pa.binary())], ["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n long, terms binary, counts binary")


def document_frequencies(counted: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int32), minlength=terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "df"])

    out = np.zeros(terms, dtype=np.int64)
    for row in counted.select("terms").mapInArrow(add, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        out[row.term] = row.df
    return out


class Best:
    """The best documents found so far for every item."""

    def __init__(self, items: int, k: int) -> None:
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(items)]
        #: A document must score at least so much to be among them.
        self.least = np.ones(items, dtype=np.int64)

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.found[item][0], scores]), np.concatenate([self.found[item][1], ids])
        order = np.lexsort((ids, -scores))[:self.k]
        self.found[item] = (scores[order], ids[order])
        if len(order) == self.k:
            self.least[item] = scores[order[-1]]


def search(best: Best, items: list[tuple[np.ndarray, np.ndarray]], vocabulary: int, ids: np.ndarray, rows: np.ndarray,
           terms: np.ndarray, impacts: np.ndarray) -> None:
    """Add the best of some documents; entry ``j`` gives document ``rows[j]`` the impact of one term.

    ``items`` holds each item's terms, heaviest first, and their weights.
    """
    squares = np.bincount(rows, impacts.astype(np.float64) ** 2, len(ids))
    order = np.argsort(-squares, kind="stable")
    place = np.empty(len(ids), dtype=np.int64)
    place[order] = np.arange(len(ids))
    by_place = np.argsort(place[rows], kind="stable")
    places, terms, impacts = place[rows][by_place], terms[by_place], impacts[by_place]
    lengths = [float(np.square(w.astype(np.float64)).sum()) for _, w in items]
    # Bounds are raised a little, so that rounding never costs a result.
    norms, slack = np.sqrt(lengths), 1 + 1e-9
    for start in range(0, len(ids), BUCKET):
        stop = min(start + BUCKET, len(ids))
        bucket = squares[order[start:stop]]
        active = np.flatnonzero(norms * math.sqrt(bucket[0]) * slack >= best.least)
        if not len(active):
            break
        a, b = np.searchsorted(places, (start, stop))
        table = np.zeros((vocabulary, stop - start), dtype=np.int64)
        table[terms[a:b], places[a:b] - start] = impacts[a:b]
        for i in active.tolist():
            own, weights = items[i]
            heavy = table[own[:HEAVIEST]]
            left = lengths[i] - float(np.square(weights[:HEAVIEST].astype(np.float64)).sum())
            rest = np.maximum(bucket - np.square(heavy.astype(np.float64)).sum(axis=0), 0)
            bound = weights[:HEAVIEST] @ heavy + np.sqrt(max(left, 0) * rest)
            likely = np.flatnonzero(bound * slack >= best.least[i])
            if len(likely):
                scores = weights @ table[own][:, likely]
                good = scores >= best.least[i]
                if good.any():
                    best.add(i, scores[good], ids[order[start + likely[good]]])


def rank_block(docs: DataFrame, pairs: list[tuple[int | None, bytes]], k: int) -> DataFrame:
    """``item, id, score``: the best documents of every task for the items of one block."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, t in pairs}))}
    counted = stored(term_counts(docs, vocabulary), "term-counts")
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    df = document_frequencies(counted, len(vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)
    names = sorted({i for i, _ in pairs}, key=lambda i: NO_ID if i is None else i)
    number = {name: i for i, name in enumerate(names)}
    listed: list[list[int]] = [[] for _ in names]
    for name, term in pairs:
        listed[number[name]].append(vocabulary[term])
    items = []
    for own in listed:
        terms = np.array(own, dtype=np.int64)
        terms = terms[np.argsort(-weight[terms], kind="stable")]
        items.append((terms, weight[terms]))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), k)
        for batch in (part for whole in batches for part in (whole.slice(s, TOGETHER) for s in range(0, len(whole), TOGETHER))):
            n = batch["n"].to_numpy()
            terms = np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int32)
            counts = np.frombuffer(b"".join(batch["counts"].to_pylist()), np.int32).astype(np.int64)
            rows = np.repeat(np.arange(len(n)), [len(t) // 4 for t in batch["terms"].to_pylist()])
            m = 50 + (50 * n * total.docs) // max(1, total.terms)
            impacts = 1_000_000_000 * counts // (1000 * counts + 20 * m[rows])
            ids = batch["id"].fill_null(NO_ID).to_numpy()
            search(best, items, len(vocabulary), ids, rows, terms, impacts)
        sizes = [len(s) for s, _ in best.found]
        ids = np.concatenate([ids for _, ids in best.found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.int64()).take(pa.array(np.repeat(np.arange(len(names)), sizes))),
             pa.array(ids, mask=ids == NO_ID), pa.array(np.concatenate([s for s, _ in best.found]))], ["item", "id", "score"])

    return counted.mapInArrow(ranked, "item long, id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", item: str = "item_id",
                   text: str = "text") -> DataFrame:
    """``item, rank, key, score``: the ``k`` best documents of every item, equal scores by ascending key.

    Null texts have no terms and no result. Items with one id are one item with the
    terms of all their texts. A key that occurs twice is ranked twice.
    """
    pairs = stored(item_terms(items, item, text), "item-terms")
    blocks = max(1, math.ceil(pairs.count() / BLOCK_TERMS))
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    found = docs.sparkSession.createDataFrame([], "item long, id long, score long")
    for block in range(blocks):
        own = pairs.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        if own:
            found = found.unionByName(rank_block(rows, [(r.item, bytes(r.term)) for r in own], k))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score"))
