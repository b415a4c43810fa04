"""Quality rules, perplexity, toxicity and mixing on made-up texts."""

import math
import os
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shipcast.llm import mixing, perplexity, queries, rules, toxicity
from tests.llm.conftest import SCHEMA, sentence


def test_measures():
    text = "One two three\nOne two three\n\n # | four"
    assert dict(zip(rules.MEASURES, rules.measures(text), strict=True)) == {
        "n_words": 9, "word_chars": 28, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 0, "n_lines": 3, "n_upper": 2,
        "n_common": 0, "n_stutters": 0}
    eight = "a b c d e f g h"
    assert rules.measures(f"{eight} x {eight}")[4] == 16
    assert rules.measures(None) == [0] * len(rules.MEASURES)


def test_rules_find_the_bad_class_without_labels():
    rng = np.random.default_rng(1)
    good = rng.random(20_000) < 0.85
    votes = np.stack([np.where(rng.random(20_000) < 0.9, np.where(good, 2, 0), 1) for _ in range(5)], axis=1)
    wrong = rng.random(votes.shape) < 0.1
    patterns, where, counts = np.unique(np.where(wrong, 2 - votes, votes), axis=0, return_inverse=True, return_counts=True)
    prior, weights = rules.estimate(patterns, counts.astype(float))
    odds = prior + sum(weights[i][patterns[:, i]] for i in range(5))
    assert ((odds[where.ravel()] > 0) == good).mean() > 0.98


def test_quality_verdicts_on_odd_rows(docs, rows, nothing):
    got = rules.quality_verdicts(docs).toPandas()
    assert len(got) == len(rows) and not got[got.n_words < 20].kept.any()
    assert rules.keep_good(docs).columns == docs.columns and rules.keep_good(docs).count() == got.kept.sum()
    assert rules.quality_verdicts(nothing).count() == 0 and rules.keep_good(nothing).count() == 0


def test_perplexity_prefers_texts_like_the_trusted_ones(spark, docs, rows, nothing):
    texts = [sentence(i, 120) for i in range(200)] + ["XQ#ZZ$ KKW%% |||| QQQ " * 20] * 5
    frame = spark.createDataFrame([(i, t, "xx", "s", 1, "", 0, "") for i, t in enumerate(texts)], SCHEMA)
    got = perplexity.perplexity_verdicts(frame, F.col("doc_id") < 160).toPandas().set_index("doc_id")
    assert not got.loc[200:].kept.any() and got.loc[:199].kept.mean() > 0.9
    assert perplexity.perplexity_verdicts(docs, F.col("doc_id") > 20).count() == len(rows)
    assert perplexity.perplexity_verdicts(nothing, F.lit(True)).count() == 0


def test_words_out_of_order_cost_more_than_prose(spark):
    # Made up for the test: sentences of a small grammar, and the same words in another order.
    pick = random.Random(5)
    prose = [" ".join(f"the {pick.choice(('old', 'grey', 'small'))} {pick.choice(('cat', 'dog', 'fox'))} sat on a {pick.choice(('mat', 'log'))} ."
                      for _ in range(15)) for _ in range(120)]
    salad = [" ".join(pick.sample(t.split(), len(t.split()))) for t in prose[100:]]
    frame = spark.createDataFrame(list(enumerate(["en"] * 140)), "doc_id long, lang string").join(
        spark.createDataFrame(list(enumerate(prose + salad)), "doc_id long, text string"), "doc_id")
    got = perplexity.perplexity_verdicts(frame, F.col("doc_id") < 100).toPandas().set_index("doc_id").sort_index()
    assert got.perplexity.loc[120:].min() > 1.5 * got.perplexity.loc[:119].max()
    assert not got.kept.loc[120:].any() and got.kept.loc[:119].mean() > 0.9
    # Texts that the model was made from are no better off than others like them.
    assert math.isclose(got.perplexity.loc[:99].mean(), got.perplexity.loc[100:119].mean(), rel_tol=0.05)


def test_small_sources_are_trusted_by_their_labels_too(spark):
    # Made up for the test: 1,200 sources with one or two labelled documents each, every other source good.
    docs = spark.range(1800).select(F.col("id").alias("doc_id"), F.format_string("s%04d", F.col("id") % 1200).alias("source"))
    labels = docs.select("doc_id", (F.substring("source", 2, 4).cast("int") % 2).alias("quality"))
    got = {r.source for r in queries.trusted_sources(docs, labels).collect()}
    assert got == {f"s{i:04d}" for i in range(1, 1200, 2)}
    assert queries.trusted_sources(docs, labels.limit(0)).count() == 0


def test_probabilities_after_a_context_add_up_to_one(spark):
    counts = perplexity.trusted_counts(spark.createDataFrame([("banana bandana cabana",), ("nab a cab and a ban",)], "text string"), F.lit(True))
    model = perplexity.train(counts)
    letters = [r.gram for r in model[0][0].collect()]
    grams = spark.createDataFrame([(c + x,) for c in (" b", "an", "zz") for x in [*letters, "?"]], "gram string")
    sums = perplexity.with_probability(grams, model).groupBy(F.substring("gram", 1, 2)).sum("p").collect()
    assert len(sums) == 3 and all(math.isclose(r[1], 1, rel_tol=1e-6) for r in sums)


def test_toxicity_is_learnt_and_carries_over_to_misspellings(spark, docs, rows, nothing):
    # Made up for the test: the word that marks a text as toxic, in several spellings.
    texts = [(i, sentence(i, 30) + (f" {('grumkopf', 'grumkopfs', 'grumkopfig')[i // 2 % 3]} " if i % 2 else " ") + sentence(-i, 30))
             for i in range(1000, 1400)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    labels = frame.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    held_out = F.col("doc_id") >= 1300
    got = toxicity.toxicity_scores(frame, labels, held_out).toPandas()
    test = got[got.held_out]
    assert (test.predicted == test.doc_id % 2).mean() > 0.95
    new = spark.createDataFrame([(1, sentence(1, 30) + " grumkopfen " + sentence(2, 20)), (2, sentence(3, 50))], "doc_id long, text string")
    scores = toxicity.toxicity_scores(frame.union(new), labels, F.col("doc_id") < 10).filter("held_out").orderBy("doc_id").collect()
    assert scores[0].score > 0.5 > scores[1].score
    assert toxicity.toxicity_scores(docs, labels, F.lit(False)).count() == len(rows)
    assert toxicity.toxicity_scores(nothing, labels, F.lit(False)).count() == 0


def test_few_toxic_texts_are_enough():
    # Made up for the test: one marked word in long texts, and only 30 texts that hold one.
    marks = ("grumkopf", "zwackel", "plurrig")
    texts = [sentence(i, 60) + (f" {marks[i % 3]} " if i % 10 == 0 else " ") + sentence(-i, 60) for i in range(1, 601)]
    labels = [int(i % 10 == 0) for i in range(1, 601)]
    scorer = toxicity.train(texts[:300], labels[:300])
    scores = [[scorer.score(t) for t, y in zip(texts[300:], labels[300:], strict=True) if y == toxic] for toxic in (0, 1)]
    assert max(scores[0]) < min(scores[1]) and max(scores[0]) < 0.7
    assert sum(s >= 0.7 for s in scores[1]) >= 20


def test_toxic_texts_of_a_small_corpus_are_found(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    got = queries.toxicity_scores(spark, data).filter("held_out").join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").toPandas()
    assert got[got.toxic == 1].predicted.mean() > 0.4 and got[got.toxic == 0].predicted.mean() < 0.02


def test_raked_weights_meet_all_targets():
    cells = pd.DataFrame([(s, x, t, n) for s, a in (("a", 9), ("b", 1)) for x, b in (("en", 5), ("de", 2)) for t, n in (("0", a * b), ("1", a + b))],
                         columns=["source", "lang", "topic", "n_tokens"])
    targets = {"source": pd.Series({"a": 0.5, "b": 0.5}), "lang": pd.Series({"en": 0.3, "de": 0.7}), "topic": pd.Series({"0": 0.6, "1": 0.4})}
    mass = cells.n_tokens * mixing.rake(cells, targets)
    for side, target in targets.items():
        assert np.allclose((mass.groupby(cells[side]).sum() / mass.sum()).sort_index(), target.sort_index(), atol=1e-6)


def test_every_source_keeps_its_own_target(spark, monkeypatch):
    # Made up for the test: 300 sources of falling size in two languages; the smallest is to get a tenth of all tokens.
    docs = spark.createDataFrame([(i * 2 + j, "word " * (320 - i), ("en", "de")[j], f"s{i:03d}") for i in range(300) for j in range(2)],
                                 "doc_id long, text string, lang string, source string")
    wanted = {f"s{i:03d}": 0.9 / 299 for i in range(299)} | {"s299": 0.1}
    found = []
    for limit in (mixing.IN_MEMORY, 0):
        monkeypatch.setattr(mixing, "IN_MEMORY", limit)
        got = mixing.mixture(docs, {"source": wanted, "lang": {"en": 0.7, "de": 0.3}}).toPandas().set_index("doc_id").sort_index()
        mass = got.n_tokens * got.probability
        for side, target in (("source", wanted), ("lang", {"en": 0.7, "de": 0.3})):
            assert np.allclose((mass.groupby(got[side]).sum() / mass.sum()).sort_index(), pd.Series(target).sort_index(), atol=1e-6)
        found.append(got.probability)
    assert len(found[0]) == 600 and np.allclose(*found)


def test_mixture_on_odd_rows(docs, rows, nothing):
    got = mixing.mixture(docs).toPandas()
    assert len(got) == len(rows) and got.probability.between(0, 1).all()
    assert mixing.sample_mixture(docs).count() == got.sampled.sum()
    assert mixing.mixture(nothing).count() == 0 and mixing.sample_mixture(nothing).count() == 0


def test_pipeline_keeps_the_columns(spark, data_root):
    import corpus_pipeline

    found = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "piece_ids", "restored"] and found.count() > 50
