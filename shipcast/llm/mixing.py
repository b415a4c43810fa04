"""Sampling documents so that the token shares of sources, languages and topics meet set targets."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipcast.llm.common import stored, words_of

SIDES = ("source", "lang", "topic")
TOPICS = 8
#: Cells (combinations of source, language and topic) up to which the driver rakes them; more are raked as a table.
IN_MEMORY = 50_000


def topic_of(words: list[bytes]) -> int:
    """The text's topic: the group of its most frequent word of six bytes or more, -1 without one.

    Ties go to the word that sorts first. Groups are fixed by a hash, so texts about the same term share a topic.
    """
    counts = Counter(w.lower() for w in words if len(w) > 5)
    if not counts:
        return -1
    most = max(counts.values())
    return xxhash.xxh64_intdigest(min(w for w, n in counts.items() if n == most)) % TOPICS


def described(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` as the struct ``doc``, with ``source, lang, topic``, ``n_tokens`` (words) and a sampling ``draw``.

    The draw is a number from 0 to 1 fixed by the document's id and text, so that a
    repeated run samples the same documents.
    """
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("draw")), 11) / float(1 << 53)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.coalesce("source", F.lit("")).alias("source"),
                       F.coalesce("lang", F.lit("")).alias("lang"), draw.alias("draw"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([(len(w), topic_of(w)) for w in (words_of(t.as_py()) for t in batch["text"])]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], batch["source"], batch["lang"], batch["draw"], pa.array(found[:, 1].astype(str).tolist(), pa.string()),
                 pa.array(found[:, 0], pa.int64())], ["doc", "source", "lang", "draw", "topic", "n_tokens"])

    fields = [rows.schema["doc"], *(T.StructField(n, k) for n, k in (
        ("source", T.StringType()), ("lang", T.StringType()), ("draw", T.DoubleType()), ("topic", T.StringType()),
        ("n_tokens", T.LongType())))]
    return rows.mapInArrow(describe, T.StructType(fields))


def wanted_shares(cells: DataFrame, side: str, target: Mapping[str, float] | None, power: float, least: float = 0.01) -> DataFrame:
    """``side, wanted``: target share of every value of ``side`` in ``cells``; they add up to one.

    Without a ``target``, they lie between the present shares (power 1) and equal ones
    (power 0). Values with less than ``least`` of all tokens keep their share then: raising
    them would leave little to sample of all others.
    """
    tokens = cells.groupBy(side).agg(F.sum("n_tokens").cast("double").alias("n"))
    if target:
        given = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in target.items()], f"{side} string, given double")
        rows = tokens.join(given, side, "left").select(side, F.when(F.col("n") > 0, F.col("given")).alias("wanted"))
        every = rows.agg(F.sum("wanted")).first()[0] or 1.0
        return rows.select(side, (F.coalesce("wanted", F.lit(0.0)) / F.lit(every)).alias("wanted"))
    every = tokens.agg(F.sum("n")).first()[0] or 1.0
    rows = tokens.select(side, (F.col("n") / F.lit(every)).alias("share"))
    large = F.col("share") >= least
    sums = rows.filter(large).agg(F.sum("share").alias("share"), F.sum(F.pow("share", F.lit(power))).alias("evened")).first()
    scale = (sums.share or 0.0) / (sums.evened or 1.0)
    return rows.select(side, F.when(large, F.pow("share", F.lit(power)) * scale).otherwise(F.col("share")).alias("wanted"))


def rake(cells: pd.DataFrame, targets: Mapping[str, pd.Series], rounds: int = 1000) -> np.ndarray:
    """Weights of ``cells`` (the sides and ``n_tokens``) by iterative proportional fitting.

    Each round scales the cells to one side's target shares after another, until all
    hold at once. Targets are taken over the values that occur; cells without
    tokens get weight 1.
    """
    tokens = cells["n_tokens"].to_numpy(dtype=float)
    mass = tokens / max(tokens.sum(), 1)
    codes = {}
    for side, target in targets.items():
        code, names = pd.factorize(cells[side])
        wanted = target.reindex(names).fillna(0).to_numpy(dtype=float)
        wanted[np.bincount(code, weights=tokens, minlength=len(names)) == 0] = 0
        codes[side] = code, wanted / max(wanted.sum(), 1e-300)
    for _ in range(rounds):
        worst = 0.0
        for code, wanted in codes.values():
            now = np.bincount(code, weights=mass, minlength=len(wanted)).astype(float)
            worst = max(worst, np.abs(now - wanted).max(initial=0))
            mass = mass * np.divide(wanted, now, out=np.zeros_like(now), where=now > 0)[code]
        if worst < 1e-10:
            break
    return np.divide(mass * tokens.sum(), tokens, out=np.ones_like(tokens), where=tokens > 0)


def rake_table(cells: DataFrame, targets: Mapping[str, DataFrame], rounds: int = 1000) -> DataFrame:
    """``cells`` with their ``weight``, as `rake` gives it, for more cells than the driver can hold.

    Each side's sums are grouped and joined back; a round is stored before the next one starts.
    """
    every = float(cells.agg(F.sum("n_tokens")).first()[0] or 1)
    targets = {side: stored(target, "mixing-targets") for side, target in targets.items()}
    kept = [*SIDES, "n_tokens"]
    now = cells.select(*kept, (F.col("n_tokens") / F.lit(every or 1.0)).alias("mass"))
    for _ in range(rounds):
        off = []
        for side, target in targets.items():
            sums = now.groupBy(side).agg(F.sum("mass").alias("sum")).join(target, side)
            scale = F.when(F.col("sum") > 0, F.col("wanted") / F.col("sum")).otherwise(0.0)
            now = now.join(sums.select(side, scale.alias("scale"), F.abs(F.col("sum") - F.col("wanted")).alias(f"off_{side}")), side)
            off.append(f"off_{side}")
            now = now.select(*kept, (F.col("mass") * F.col("scale")).alias("mass"), *off)
        now = stored(now, "mixing-round")
        if (now.agg(F.max(F.greatest(*off, F.lit(0.0)))).first()[0] or 0.0) < 1e-10:
            break
        now = now.select(*kept, "mass")
    return now.select(*SIDES, F.when(F.col("n_tokens") > 0, F.col("mass") * every / F.col("n_tokens")).otherwise(1.0).alias("weight"))


def probabilities(rows: DataFrame, targets: Mapping[str, Mapping[str, float]] | None, power: float) -> DataFrame:
    """``source, lang, topic, probability`` for described ``rows``: the raked weight of each cell over the largest weight."""
    cells = stored(rows.groupBy(*SIDES).agg(F.sum("n_tokens").alias("n_tokens")), "mixing-cells")
    wanted = {s: wanted_shares(cells, s, (targets or {}).get(s), power) for s in SIDES}
    small = cells.count() <= IN_MEMORY
    if small:
        held = cells.toPandas()
        held["weight"] = rake(held, {s: t.toPandas().set_index(s)["wanted"] for s, t in wanted.items()})
        found = cells.sparkSession.createDataFrame(list(held[[*SIDES, "weight"]].itertuples(index=False, name=None)),
                                                   "source string, lang string, topic string, weight double")
    else:
        found = stored(rake_table(cells, wanted), "mixing-weights")
    largest = found.agg(F.max("weight")).first()[0] or 1.0
    found = found.select(*SIDES, (F.col("weight") / F.lit(largest)).alias("probability"))
    return F.broadcast(found) if small else found


def mixture(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, power: float = 0.9) -> DataFrame:
    """Per document: ``doc_id, source, lang, topic, n_tokens``, its sampling ``probability`` and whether it is ``sampled``.

    ``targets`` gives wanted token shares per value of ``source``, ``lang`` and
    ``topic``; a side without any gets its present shares, evened out by ``power``.
    Null sources and languages count as an empty name. The expected token shares of
    the sample equal the targets wherever targets and data allow it.
    """
    rows = stored(described(docs, ["doc_id"]), "mixing-documents")
    return (rows.join(probabilities(rows, targets, power), list(SIDES))
            .select("doc.doc_id", *SIDES, "n_tokens", "probability", "draw")
            .withColumn("sampled", F.col("draw") < F.col("probability")).drop("draw"))


def sample_mixture(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, power: float = 0.9) -> DataFrame:
    """The sampled documents, in the columns of ``docs``; texts are read twice rather than stored."""
    rows = described(docs, docs.columns)
    return rows.join(probabilities(rows, targets, power), list(SIDES)).filter("draw < probability").select("doc.*")
