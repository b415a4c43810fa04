"""Toxicity scores from character n-gram vectors, averaged into a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipcast.llm.common import mixed, stored
from shipcast.llm.passages import rolling_hashes

BUCKETS, SIZE = 1 << 17, 8
#: Lengths of the character n-grams; the whole word with its ends counts as one too.
GRAMS = (3, 4, 5)
PUNCTUATION = dict.fromkeys(map(ord, ".,;:!?\"'()|*#$%&"))
#: Words averaged at a time. A text is as toxic as its most toxic stretch.
STRETCH = 5
#: Texts whose new words are looked up together.
TOGETHER = 64


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For all ``words`` at once: buckets of their character n-grams, and the index of the word each belongs to.

    Case and punctuation are ignored; the ends of a word count as characters.
    """
    text = "\n" + "\n".join(words).lower().translate(PUNCTUATION) + "\n"
    letters = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    ends = np.concatenate([[0], np.cumsum(letters == 10)])
    buckets, owners = [], []
    for n in GRAMS:
        hashes = rolling_hashes(letters, n)
        inner = ends[n - 1:n - 1 + len(hashes)] - ends[1:1 + len(hashes)]
        at = np.flatnonzero(inner == 0)
        buckets.append((hashes[at] + np.uint64(n)) % np.uint64(BUCKETS))
        owners.append(ends[1 + at] - 1)
    marks = np.flatnonzero(letters == 10)
    place = np.arange(len(letters)) - np.repeat(marks, np.diff(np.append(marks, len(letters))))
    whole = np.add.reduceat(mixed(letters + (place.astype(np.uint64) << np.uint64(32))), marks[:-1])
    buckets.append(whole % np.uint64(BUCKETS))
    owners.append(np.arange(len(words)))
    return np.concatenate(buckets).astype(np.int32), np.concatenate(owners).astype(np.int32)


class Scorer:
    """Scores texts by the trained ``values`` of the buckets (their vectors times the weights); NaN marks unknown ones."""

    def __init__(self, values: np.ndarray, bias: float) -> None:
        self.values, self.bias = values, bias
        self.known: dict[str, float] = {}

    def words(self, words: list[str]) -> np.ndarray:
        """Mean value of the known n-grams of each word."""
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) > 400_000:
                self.known, new = {}, list(set(words))
            buckets, owners = subwords(new)
            values = self.values[buckets]
            seen = ~np.isnan(values)
            sums = np.bincount(owners[seen], weights=values[seen], minlength=len(new))
            self.known.update(zip(new, (sums / np.maximum(np.bincount(owners[seen], minlength=len(new)), 1)).tolist(),
                                  strict=True))
        return np.array([self.known[w] for w in words])

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic: that of its most toxic stretch."""
        values = self.words(text.split()) if text else np.zeros(0)
        if not len(values):
            return float(1 / (1 + np.exp(-self.bias)))
        starts = np.arange(0, len(values), STRETCH)
        means = np.add.reduceat(values, starts) / np.diff(np.append(starts, len(values)))
        return float(1 / (1 + np.exp(-np.clip(means.max() + self.bias, -50, 50))))


def train(texts: list[str], labels: list[int], rounds: int = 60, rate: float = 0.3, decay: float = 0.004,
          smoothing: float = 1.0) -> Scorer:
    """Train bucket vectors and the linear layer together, by Adam on the texts' log-loss.

    Each text is represented by the stretch that scores highest so far. Both classes weigh
    the same, however rare toxic texts are. Buckets start from how much more often toxic
    texts hold them, with ``smoothing`` texts added to both sides, so that few toxic texts
    suffice and what was hardly ever met starts near 0.
    """
    names: dict[str, int] = {}
    docs = [(np.array([names.setdefault(w, len(names)) for w in t.split()], dtype=np.int32), y)
            for t, y in zip(texts, labels, strict=True) if t and not t.isspace()]
    values, bias = np.full(BUCKETS, np.nan), 0.0
    if not docs or len({y for _, y in docs}) < 2:
        return Scorer(values, bias)
    target = np.array([y for _, y in docs], dtype=float)
    toxic = target.sum()
    clean = len(docs) - toxic
    share = np.where(target > 0, 0.5 / toxic, 0.5 / clean)
    word = np.concatenate([d for d, _ in docs])
    doc = np.repeat(np.arange(len(docs)), [len(d) for d, _ in docs])
    at = np.concatenate([np.arange(len(d)) // STRETCH for d, _ in docs])
    stretch = np.concatenate([[0], np.cumsum((np.diff(doc) != 0) | (np.diff(at) != 0))])
    length, owner = np.bincount(stretch), doc[np.concatenate([[0], np.flatnonzero(np.diff(stretch)) + 1])]
    bucket, of = subwords(list(names))
    holds, named = np.divmod(np.unique(doc * len(names) + word), len(names))
    held = [np.bincount(bucket, weights=np.bincount(named, weights=side, minlength=len(names))[of], minlength=BUCKETS)
            for side in (target[holds], 1 - target[holds])]
    known = held[0] + held[1] > 0
    # One word of a stretch is to count in full, though the stretch is averaged.
    start = STRETCH * np.log((held[0] + smoothing) / toxic / (held[1] / clean + smoothing / toxic))
    size = np.maximum(np.bincount(of, minlength=len(names)), 1)
    rng = np.random.default_rng(0)
    weights = np.full(SIZE, SIZE ** -0.5)
    vectors = rng.normal(0, 0.01, (BUCKETS, SIZE)) + start[:, None] * weights
    mean, square = np.zeros_like(vectors), np.zeros_like(vectors)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1])
    for step in range(1, rounds + 1):
        by_word = np.bincount(of, weights=(vectors @ weights)[bucket], minlength=len(names)) / size
        logits = np.bincount(stretch, weights=by_word[word]) / length + bias
        highest = np.maximum.reduceat(logits, starts)
        error = (1 / (1 + np.exp(-np.clip(highest, -50, 50))) - target) * share
        top = logits == highest[owner]
        back = np.where(top, error[owner], 0) / length
        by_word = np.bincount(word, weights=back[stretch], minlength=len(names)) / size
        by_bucket = np.bincount(bucket, weights=by_word[of], minlength=BUCKETS)
        slope = by_bucket[:, None] * weights + decay * vectors / len(docs)
        weights = weights - rate * (by_bucket @ vectors)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        vectors = vectors - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
        bias -= rate * error.sum()
    return Scorer(np.where(known, vectors @ weights, np.nan), bias)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, longest: int) -> tuple[list[str], list[int]]:
    """Texts and labels to learn from: of each class the ``per_class`` documents with the smallest id hashes.

    Texts over ``longest`` characters are left out, so the sample's size is bounded. Hashes
    alone are joined with the labels; only the texts of the sample leave their partition.
    """
    spark = docs.sparkSession
    known = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rows = docs.filter(F.length("text").between(1, longest)).select("doc_id", F.xxhash64("doc_id", "text").alias("hash"), "text")
    pool = stored(rows.select("doc_id", "hash").join(known, "doc_id").select("hash", "toxic").distinct(), "labelled")
    chosen = []
    for toxic, n in pool.groupBy("toxic").count().collect():
        # About twice the sample lies below this hash, so that what reaches the driver does not grow with the tasks.
        limit = min((1 << 64) - 1, (2 * per_class + 100) * (1 << 64) // n) - (1 << 63)
        chosen += pool.filter((F.col("toxic") == toxic) & (F.col("hash") <= limit)).orderBy("hash").limit(per_class).collect()
    found = (rows.join(F.broadcast(spark.createDataFrame(chosen, "hash long, toxic int")), "hash")
             .groupBy("toxic", "hash").agg(F.first("text").alias("text")).collect())
    found.sort(key=lambda r: (r.toxic, r.hash))
    return [r.text for r in found], [r.toxic for r in found]


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, per_class: int = 2000, longest: int = 10_000,
                    threshold: float = 0.7) -> DataFrame:
    """Per document: ``doc_id, held_out, score`` and ``predicted`` (1 from ``threshold`` on).

    Only labels of documents that are not ``held_out`` are learnt from, at most
    ``per_class`` of either class; the text is the only input of a score. Null and
    empty texts get the score that the bias alone gives.
    """
    texts, known = labelled_sample(docs.filter(~held_out), labels, per_class, longest)
    scorer = train(texts, known)
    values, bias = scorer.values.astype(np.float32), scorer.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Scorer(values, bias)
        for batch in batches:
            scores = []
            for start in range(0, len(batch), TOGETHER):
                texts = batch["text"].slice(start, TOGETHER).to_pylist()
                own.words([w for t in texts if t for w in t.split()])
                scores += map(own.score, texts)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(scores, pa.float64())],
                                             ["doc_id", "held_out", "score"])

    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
