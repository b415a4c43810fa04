"""Quality rules under weak supervision: rules vote, their accuracies are estimated, a posterior decides.

No rule rejects a document by itself. Each votes for or against it or abstains;
expectation-maximisation over all documents' votes estimates how often each rule
says what for good and for bad documents, without any labels. The posterior
probability of good quality then weighs the votes by these estimates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipcast.llm.common import stored, words_of
from shipcast.llm.passages import covered, rolling_hashes

SPACE, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
REPEAT = 8
UPPER = re.compile("[A-ZÀ-ÖØ-Þ]")
#: Frequent short words of English, German, French and Spanish.
COMMON = frozenset("the of and to in is that for it with as was on are this der die das und ist nicht mit den von zu ein eine "
                   "le la les de des et un une en que qui dans pour par el los las y que una por con para se".encode().split())
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_common", "n_stutters"]
#: Vote of each rule: against if the first condition holds, for if the second does, else none.
#: Repetition has no rule: ``BASE_FAILED`` judges it, and rules that agree for one cause would be taken for proof.
RULES = {
    "length": ("n_words < 20", "n_words >= 50"),
    "word_length": ("word_chars < 2 * n_words or word_chars > 15 * n_words", "word_chars between 3 * n_words and 10 * n_words"),
    "symbols": ("10 * n_symbols > n_words", "50 * n_symbols <= n_words"),
    "capitals": ("10 * n_upper > 3 * word_chars", "20 * n_upper <= 3 * word_chars"),
    "common_words": ("50 * n_common < n_words", "20 * n_common >= n_words"),
    "stutters": ("10 * n_stutters > n_words", "50 * n_stutters <= n_words"),
}
#: A rule votes against (0), abstains (1) or votes for (2).
OUTCOMES = 3


def measures(text: str | None) -> list[int]:
    """The text's ``MEASURES``; a null text has none of anything."""
    text = text or ""
    words = words_of(text)
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = rolling_hashes(ids, REPEAT)
    order = np.argsort(windows, kind="stable")
    same = np.flatnonzero(windows[order][1:] == windows[order][:-1])
    repeated = covered(np.union1d(order[same], order[same + 1]), len(words), REPEAT).sum() if len(same) else 0
    return [len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            int(repeated), len(lines), len(UPPER.findall(text)), sum(map(COMMON.__contains__, words)),
            int((ids[1:] == ids[:-1]).sum())]


def measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` as the struct ``doc``, beside the measures of each text."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col("text"))
    fields = [rows.schema["doc"], *(T.StructField(m, T.LongType()) for m in MEASURES)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measures(t.as_py()) for t in batch["text"]], dtype=np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch["doc"], *map(pa.array, found.T.copy())], ["doc", *MEASURES])

    return rows.mapInArrow(measure, T.StructType(fields))


def votes() -> dict[str, Column]:
    """Per rule, its vote as a column over the measures."""
    return {name: F.when(F.expr(against), 0).when(F.expr(in_favour), 2).otherwise(1)
            for name, (against, in_favour) in RULES.items()}


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Log-odds of good quality: the prior's, and those each rule's each outcome adds.

    Expectation-maximisation for two hidden classes with independent rules, over the
    distinct vote ``patterns`` and how many documents have each. It starts from the
    majority of votes. A vote for never counts against a document, nor the reverse,
    which keeps the classes from swapping where nearly all documents are alike.
    """
    outcome = np.eye(OUTCOMES)[patterns]
    good = 1 / (1 + np.exp(-2.0 * (patterns - 1).sum(1)))
    for _ in range(rounds):
        share = np.stack([counts * (1 - good), counts * good])
        seen = np.einsum("cp,pro->cro", share, outcome) + 1
        rates = np.log(seen / seen.sum(2, keepdims=True))
        weights = rates[1] - rates[0]
        weights[:, 0], weights[:, 2] = np.minimum(weights[:, 0], 0), np.maximum(weights[:, 2], 0)
        prior = float(np.log(share[1].sum() + 1) - np.log(share[0].sum() + 1))
        before, good = good, 1 / (1 + np.exp(-np.clip(prior + np.einsum("pro,ro->p", outcome, weights), -500, 500)))
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
    return prior, weights


def quality_odds(rows: DataFrame) -> Column:
    """Log-odds of good quality as a column over the measures, estimated from the votes on all ``rows``.

    Only the counts of distinct vote patterns reach the driver, at most three to the power of the number of rules.
    """
    found = rows.select(*[v.alias(k) for k, v in votes().items()]).groupBy(*RULES).count().toPandas()
    prior, weights = estimate(found[list(RULES)].to_numpy(dtype=np.int64), found["count"].to_numpy(dtype=float))
    odds = F.lit(prior)
    for vote, weight in zip(votes().values(), weights.tolist(), strict=True):
        odds = odds + F.element_at(F.array(*map(F.lit, weight)), vote + 1)
    return odds


#: Documents that no vote can save: under 20 words, or over 30 % of them in repeated passages.
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"


def judged(rows: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``base_failed``, the posterior ``quality`` and ``kept`` to measured ``rows``, which are read twice."""
    return (rows.withColumn("quality", 1 / (1 + F.exp(-quality_odds(rows)))).withColumn("base_failed", F.expr(BASE_FAILED))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the measures, ``base_failed``, ``kept`` and the posterior ``quality``."""
    rows = judged(stored(measured(docs, ["doc_id"]), "quality-measures"))
    return rows.select("doc.doc_id", *MEASURES[:5], "base_failed", "kept", "quality")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents whose verdict is to keep them; texts are measured twice rather than stored."""
    return judged(measured(docs, docs.columns)).filter("kept").select("doc.*")
