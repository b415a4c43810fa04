"""Quality by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model gives the probability of each word after the two before it, so ordinary words
in no sensible order cost more than prose. Words never seen get the probability of their
characters, so invented, shouted or cluttered ones cost much and words of the trusted
languages little. Its counts are Spark tables at every order. No task or driver ever
holds the whole model: documents are dealt into chunks, the distinct n-grams of each
chunk are joined with the counts, and the chunk is scored with what comes back.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipcast.llm.common import mixed, stored

#: Characters of a word that make an n-gram.
ORDER = 3
#: Bits by which the hash of an earlier word is turned in the key of a word n-gram.
TURN = 21
#: Bytes of text scored together.
CHUNK = 8 << 20


def grams_of(word: str, order: int = ORDER) -> list[str]:
    """One n-gram per character of the word and its end; spaces stand before the word."""
    padded = " " * (order - 1) + word + " "
    return [padded[i:i + order] for i in range(len(word) + 1)]


def trusted_counts(docs: DataFrame, trusted: Column) -> DataFrame:
    """``gram, n``: how often each n-gram occurs in the trusted texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, found = Counter(), Counter()
            for text in batch["text"]:
                words.update(text.as_py().split())
            for word, n in words.items():
                for gram in grams_of(word):
                    found[gram] += n
            yield pa.RecordBatch.from_pydict({"gram": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    return (docs.filter(trusted).filter("text is not null").select("text").mapInArrow(count, "gram string, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def discounts(counts: DataFrame) -> list[float]:
    """Discounts of n-grams seen once, twice and more often, from how many are seen one to four times."""
    seen = {r.n: r["count"] for r in counts.filter("n <= 4").groupBy("n").count().collect()}
    one, two, three, four = (seen.get(i, 0) for i in range(1, 5))
    if not (one and two and three):
        return [0.5, 0.75, 0.9]
    y = one / (one + 2 * two)
    return [min(max(d, 0.05), i - 0.05) for i, d in
            ((1, 1 - 2 * y * two / one), (2, 2 - 3 * y * three / two), (3, 3 - 4 * y * four / three))]


def train(counts: DataFrame) -> tuple[list[DataFrame], list[DataFrame], float]:
    """Per order from 1: ``gram, p`` of the n-grams seen and ``context, rest`` of their contexts; and a new character's p.

    Below the highest order, an n-gram counts once for each character seen before it.
    """
    levels = [stored(counts, "perplexity-counts")]
    for _ in range(ORDER - 1):
        levels.insert(0, stored(levels[0].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n")),
                                "perplexity-counts"))
    known, contexts, floor = [], [], 1 / (levels[0].count() + 1)
    for order, level in enumerate(levels, 1):
        one, two, more = discounts(level)
        cut = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        rows = level.select("gram", "n", cut.alias("cut"), F.expr(f"substring(gram, 1, {order - 1})").alias("context"))
        context = stored(rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("rest")),
                         "perplexity-contexts")
        rows = rows.join(context, "context").withColumn("own", (F.col("n") - F.col("cut")) / F.col("total"))
        if order == 1:
            rows = rows.withColumn("lower", F.lit(floor))
            floor *= (context.first() or {"rest": 1.0})["rest"]
        else:
            lower = known[-1].select(F.col("gram").alias("shorter"), F.col("p").alias("lower"))
            rows = rows.withColumn("shorter", F.expr("substring(gram, 2)")).join(lower, "shorter")
        known.append(stored(rows.select("gram", (F.col("own") + F.col("rest") * F.col("lower")).alias("p")), "perplexity-model"))
        contexts.append(context.select("context", "rest"))
    return known, contexts, floor


def with_probability(rows: DataFrame, model: tuple[list[DataFrame], list[DataFrame], float]) -> DataFrame:
    """``rows`` with ``p``, the probability of the last character of ``gram`` after the others."""
    known, contexts, floor = model
    p = F.lit(floor)
    for order in range(1, ORDER + 1):
        gram = F.expr(f"substring(gram, {ORDER - order + 1})")
        seen = known[order - 1].select(F.col("gram").alias(f"gram{order}"), F.col("p").alias(f"p{order}"))
        rows = rows.join(seen, gram == F.col(f"gram{order}"), "left")
        if order > 1:
            rest = contexts[order - 1].select(F.col("context").alias(f"context{order}"), F.col("rest").alias(f"rest{order}"))
            rows = rows.join(rest, F.expr(f"substring(gram, {ORDER - order + 1}, {order - 1})") == F.col(f"context{order}"), "left")
            p = p * F.coalesce(f"rest{order}", F.lit(1.0))
        p = F.coalesce(F.col(f"p{order}"), p)
    return rows.withColumn("p", p)


def ids_of(words: list[str]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def key_of(*ids: str) -> Column:
    """The key of the n-gram whose word hashes are in the columns ``ids``; `Positions` forms the same."""
    key = F.col(ids[-1])
    for i, name in enumerate(ids[-2::-1], 1):
        key = key.bitwiseXOR(F.shiftleft(name, TURN * i).bitwiseOR(F.shiftrightunsigned(name, 64 - TURN * i)))
    return key


class Positions:
    """Every word of some texts with the two before it: hashes ``a, b, c``, keys ``ab, bc, abc`` and the text's number."""

    def __init__(self, texts: list[np.ndarray]) -> None:
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        begin = np.full(2, xxhash.xxh64_intdigest(""), dtype=np.uint64)
        ids = np.concatenate([np.zeros(0, np.uint64), *(x for t in texts for x in (begin, t))])
        self.text = np.repeat(np.arange(len(texts)), sizes)
        at = np.arange(len(self.text)) + 2 * (self.text + 1)
        self.a, self.b, self.c = ids[at - 2], ids[at - 1], ids[at]
        self.ab, self.bc = turned(self.a, TURN) ^ self.b, turned(self.b, TURN) ^ self.c
        self.abc = turned(self.a, 2 * TURN) ^ self.bc


def trusted_word_counts(docs: DataFrame, trusted: Column) -> DataFrame:
    """``a, b, c, n``: how often each three words follow each other in the trusted texts, across all word boundaries."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = Positions([ids_of(t.as_py().split()) for t in batch["text"]])
            _, first, n = np.unique(at.abc, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x[first].view(np.int64)) for x in (at.a, at.b, at.c)] + [pa.array(n)],
                                             ["a", "b", "c", "n"])

    return (docs.filter(trusted).filter("text is not null").select("text").mapInArrow(count, "a long, b long, c long, n long")
            .groupBy("a", "b", "c").agg(F.sum("n").alias("n")))


def train_words(counts: DataFrame) -> tuple[DataFrame, np.ndarray, tuple[int, float]]:
    """Word n-grams as ``key, n, total, cuts``; discounts per order from 1; and total and cuts of single words.

    A key has one row with its count ``n`` and one as a context, with the ``total`` of
    the counts after it and what the discounts take from them. As with characters, shorter
    n-grams count once for each word seen before them.
    """
    three = stored(counts, "perplexity-words")
    two = stored(three.groupBy("b", "c").agg(F.count("*").alias("n")), "perplexity-words")
    one = stored(two.groupBy("c").agg(F.count("*").alias("n")), "perplexity-words")
    cuts = np.array([[0.0, *discounts(level)] for level in (one, two, three)])

    def sums(order: int) -> list[Column]:
        _, first, second, more = cuts[order - 1].tolist()
        cut = F.when(F.col("n") == 1, first).when(F.col("n") == 2, second).otherwise(more)
        return [F.sum("n").alias("total"), F.sum(cut).alias("cuts")]

    grams = [level.select(key_of(*ids).alias("key"), "n", F.lit(0).cast("long").alias("total"), F.lit(0.0).alias("cuts"))
             for level, ids in ((one, "c"), (two, "bc"), (three, "abc"))]
    contexts = [level.groupBy(*ids).agg(*sums(order)).select(key_of(*ids).alias("key"), F.lit(0).cast("long").alias("n"), "total", "cuts")
                for level, ids, order in ((two, "b", 2), (three, "ab", 3))]
    whole = one.agg(*sums(1)).first()
    return reduce(DataFrame.unionAll, grams + contexts), cuts, (whole.total or 0, whole.cuts or 0.0)


def word_costs(at: Positions, own: np.ndarray, spelled: np.ndarray, found: pa.Table, cuts: np.ndarray,
               whole: tuple[int, float]) -> np.ndarray:
    """Cost (negative log-probability) of each word after the two before it.

    ``spelled`` is the cost of its characters, which stands in for words never seen.
    Where ``own`` is true, the text is part of the model: what it has added to the counts
    is taken off first, or trusted texts would seem better than equally good others.
    """
    keys, n, total, cut = (found[c].to_numpy() for c in ("key", "n", "total", "cuts"))

    def lookup(rows: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        rows = rows[np.argsort(keys[rows])]
        if not len(rows):
            return [np.zeros(len(wanted)) for _ in values]
        place = np.minimum(np.searchsorted(keys[rows], wanted.view(np.int64)), len(rows) - 1)
        hit = keys[rows][place] == wanted.view(np.int64)
        return [np.where(hit, v[rows][place], 0).astype(float) for v in values]

    grams, contexts = np.flatnonzero(n), np.flatnonzero(total)
    n1, n2, n3 = (lookup(grams, k, n)[0] for k in (at.c, at.bc, at.abc))
    (t2, r2), (t3, r3) = (lookup(contexts, k, total, cut) for k in (at.b, at.ab))
    discount = lambda order, n: cuts[order - 1][np.minimum(n, 3).astype(int)]

    mine = np.flatnonzero(own)
    if len(mine):
        salt = mixed(at.text[mine].astype(np.uint64) + np.uint64(1))
        groups = {k: np.unique(getattr(at, k)[mine] ^ salt, return_index=True, return_inverse=True)[1:] for k in ("c", "b", "bc", "ab", "abc")}

        def within(key: str, values: np.ndarray) -> np.ndarray:
            """Sum of ``values`` over the words of the same text with the same ``key``."""
            return np.bincount(groups[key][1], weights=values)[groups[key][1]]

        def once(key: str, values: np.ndarray) -> np.ndarray:
            """``values`` where an n-gram stands first in its text, else 0."""
            first = np.zeros(len(mine))
            first[groups[key][0]] = 1
            return first * values

        ones = np.ones(len(mine))
        left3 = n3[mine] - within("abc", ones)
        gone3 = once("abc", left3 == 0)
        left2 = n2[mine] - within("bc", gone3)
        t3[mine] -= within("ab", ones)
        r3[mine] -= within("ab", once("abc", discount(3, n3[mine]) - discount(3, left3)))
        t2[mine] -= within("b", gone3)
        r2[mine] -= within("b", once("bc", discount(2, n2[mine]) - discount(2, left2)))
        n1[mine] -= within("c", once("bc", left2 == 0))
        n2[mine], n3[mine] = left2, left3

    cost = -spelled
    with np.errstate(divide="ignore", invalid="ignore"):
        for order, n, total, cut in ((1, n1, *(np.full(len(n1), float(x)) for x in whole)), (2, n2, t2, r2), (3, n3, t3, r3)):
            seen = np.logaddexp(np.log((n - discount(order, n)) / total), np.log(np.maximum(cut, 1e-9) / total) + cost)
            cost = np.where(total > 0, seen, cost)
    return -cost


def perplexities(docs: DataFrame, trusted: Column) -> DataFrame:
    """``doc_id, lang, trusted, perplexity`` of every document, per character; 1 for texts without words."""
    model = train(trusted_counts(docs, trusted))
    words_model, cuts, whole = train_words(trusted_word_counts(docs, trusted))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // CHUNK + 1))
    dealt = (docs.select(chunk.alias("chunk"), "doc_id", "lang", F.coalesce(trusted, F.lit(False)).alias("trusted"),
                         F.coalesce("text", F.lit("")).alias("text")).repartition("chunk"))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = defaultdict(set)
        for batch in batches:
            for chunk, text in zip(batch["chunk"].to_pylist(), batch["text"], strict=True):
                words[chunk].update(text.as_py().split())
        for chunk, known in words.items():
            grams = list({g for w in known for g in grams_of(w)})
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk] * len(grams), pa.int64()), "gram": pa.array(grams, pa.string())})

    def distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = defaultdict(list)
        for batch in batches:
            texts = defaultdict(list)
            for chunk, text in zip(batch["chunk"].to_pylist(), batch["text"], strict=True):
                texts[chunk].append(ids_of(text.as_py().split()))
            for chunk, ids in texts.items():
                at = Positions(ids)
                keys[chunk].append(np.unique(np.concatenate([at.b, at.c, at.ab, at.bc, at.abc])))
        for chunk in list(keys):
            found = np.unique(np.concatenate(keys.pop(chunk))).view(np.int64)
            for start in range(0, len(found), 100_000):
                part = found[start:start + 100_000]
                yield pa.RecordBatch.from_pydict({"chunk": pa.array(np.full(len(part), chunk)), "key": pa.array(part)})

    # All columns, though two would do: so all uses of the texts share one shuffle.
    letters = with_probability(dealt.mapInArrow(distinct, "chunk long, gram string"), model).select("chunk", "gram", "p")
    # A chunk asks for an n-gram once, however common it is, so no key gathers more rows than there are chunks.
    sequences = dealt.mapInArrow(distinct_keys, "chunk long, key long").join(words_model, "key")
    needed = letters.unionByName(sequences, allowMissingColumns=True)

    def score(texts: pa.Table, needed: pa.Table) -> pa.Table:
        spelling = pc.is_valid(needed["gram"])
        grams, sequences = needed.filter(spelling), needed.filter(pc.invert(spelling))
        costs = dict(zip(grams["gram"].to_pylist(), (-np.log(grams["p"].to_numpy())).tolist(), strict=True))
        numbers: dict[str, int] = {}
        split = [np.array([numbers.setdefault(w, len(numbers)) for w in t.as_py().split()], dtype=np.int64) for t in texts["text"]]
        ids = ids_of(list(numbers))
        at, number = Positions([ids[x] for x in split]), np.concatenate([np.zeros(0, np.int64), *split])
        spelled = np.array([sum(map(costs.__getitem__, grams_of(w))) for w in numbers])[number]
        own = texts["trusted"].to_numpy()[at.text]
        cost = word_costs(at, own, spelled, sequences, cuts, whole)
        letters = np.bincount(at.text, weights=np.array([len(w) + 1 for w in numbers])[number], minlength=len(split))
        found = np.exp(np.bincount(at.text, weights=cost, minlength=len(split)) / np.maximum(letters, 1))
        return texts.select(["doc_id", "lang", "trusted"]).append_column("perplexity", pa.array(found, pa.float64()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (dealt.groupBy("chunk").cogroup(needed.groupBy("chunk"))
            .applyInArrow(score, f"doc_id {kind}, lang string, trusted boolean, perplexity double"))


def perplexity_verdicts(docs: DataFrame, trusted: Column, quantile: float = 0.99) -> DataFrame:
    """Per document: ``doc_id, lang, perplexity``, its language's ``threshold``, and ``kept`` if it is not above that.

    The threshold is the ``quantile`` of the perplexities of the language's trusted
    documents; languages without any use that of all trusted documents. Null
    languages count as one. Without trusted text, everything is kept.
    """
    scored = stored(perplexities(docs, trusted), "perplexity-scores")
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    overall = scored.filter("trusted").agg(limit).first()[0]
    by_language = (scored.filter("trusted").groupBy(F.coalesce("lang", F.lit("")).alias("language"))
                   .agg(limit.alias("threshold")))
    return (scored.join(by_language, F.coalesce("lang", F.lit("")) == F.col("language"), "left")
            .withColumn("threshold", F.coalesce("threshold", F.lit(overall), F.lit(math.inf)))
            .select("doc_id", "lang", "perplexity", "threshold", (F.col("perplexity") <= F.col("threshold")).alias("kept")))
