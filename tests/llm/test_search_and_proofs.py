"""Ranked search, personal data and the manifest against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shipcast.llm import manifest, personal_data, queries, search

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranking(rows, items, k):
    texts = [(i, re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(UPPER))) for i, t in rows]
    docs, length = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    df = Counter(w for _, t in texts for w in set(t))
    out = []
    for item, text in items:
        found = []
        for i, terms in texts:
            tf, m = Counter(terms), 100 - 50 + (50 * len(terms) * docs) // length
            score = sum(math.floor(1000 * math.log((2 * docs + 2) / (2 * df[w] + 1))) * ((1000000000 * tf[w]) // (1000 * tf[w] + 20 * m))
                        for w in set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))))
            if score > 0:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [20_000, 30])
def test_ranking_equals_scoring_every_document(spark, rows, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    monkeypatch.setattr(search, "BUCKET", 7)
    rows = [r for r in rows if r[0] is not None] + [(1000 + i, "été ba ba ba", *[None] * 6) for i in range(30)]
    items = [(1, rows[2][1][:400]), (2, "ÉTÉ à été ba, ba-ba"), (3, None), (4, "unheard of"), (5, rows[25][1] + " " + rows[30][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string, rank long, item string")
    got = search.rank_documents(docs.repartition(3), spark.createDataFrame(items, "item_id long, text string"), k=20)
    assert sorted(map(tuple, got.collect())) == plain_ranking([(r[0], r[1]) for r in rows], items, 20)


def test_ranking_of_nothing(spark, docs, nothing):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search.rank_documents(nothing, items).count() == 0
    assert search.rank_documents(docs, items.filter("item_id > 1")).count() == 0
    # "one", "One" and its repeated row.
    assert search.rank_documents(docs, items).count() == 3


def plain_spans(text):
    """The four plain kinds, by searching the whole text with one pattern each."""
    found = []
    for kind, pattern in enumerate((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split(".")) or kind == 3 and 10 <= len(digits) <= 15
                    or kind == 2 and 14 <= len(digits) <= 19
                    and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_anchored_spans_equal_searching_with_patterns():
    pick = random.Random(4)
    # Made-up fragments for the test: addresses, numbers and what lies between them, in any order.
    parts = ["a.b@c.de", "@", "x@y", "+49 (0) 30-12345", "+1", "4111 1111 1111 1111", "4111111111111111", "1.2.3.4", "256.1.1.1", ".", "-", " ",
             "7", "12", "é", "+", "%", "00192.168.0.10", "5-5-5", "..", "a", "\n", "(", "5500 0000 0000 0004", "@b.c.d"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 9)))
        assert [s for s in personal_data.spans_of(text) if s[1] < 4] == plain_spans(text), text


def test_values_announced_by_a_cue():
    # Made-up numbers and tokens for the test.
    text = 'See https://example.org/a?b=1. IBAN: DE89 3704 0044 0532 0130 00, account no. 1234-5678; token = "ab12cd34ef56ab78" accounts 123456'
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.spans_of(text) if k > 3] == [
        ("url", "https://example.org/a?b=1"), ("account", "DE89 3704 0044 0532 0130 00"), ("account", "1234-5678"), ("secret", "ab12cd34ef56ab78")]
    assert personal_data.redact("mail a@b.cd or +49 30 1234567!") == "mail <email> or <phone>!"
    assert personal_data.redact("IBAN DE88 3704 0044 0532 0130 00") == "IBAN DE88 3704 0044 0532 0130 00"


def test_spans_of_a_table(docs, rows, nothing):
    found = personal_data.find_personal_data(docs.withColumn("spans", F.lit("clash")))
    assert found.count() == len(rows) and found.columns == [*docs.columns, "spans"]
    assert personal_data.find_personal_data(nothing).count() == 0


def plain_root(hashes, arity):
    while len(hashes) > 1:
        hashes = [hashlib.sha256("".join(hashes[i:i + arity]).encode()).hexdigest() for i in range(0, len(hashes), arity)]
    return hashes[0]


@pytest.mark.parametrize("arity", [2, 8])
def test_manifest_equals_hashing_in_order(docs, rows, arity):
    columns = ["doc_id", "lang", "text"]
    built = manifest.build_manifest(docs, "lang", "doc_id", columns, arity=arity)

    def leaf(r):
        return hashlib.sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2], r[1])).encode()).hexdigest()

    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, leaf(r)))
    subroots = {lang: plain_root([h for *_, h in sorted(t)], arity) for lang, t in trees.items()}
    root = plain_root([subroots[lang] for lang in sorted(subroots, key=lambda x: (x is not None, x))], arity)
    assert built.root == root
    proofs = built.proofs().withColumn("again", manifest.folded(F.col("hash"), F.col("steps"))).withColumn(
        "changed", manifest.folded(F.sha2(F.lit("other"), 256), F.col("steps"))).collect()
    assert sorted(p.hash for p in proofs) == sorted(map(leaf, rows))
    assert {p.again for p in proofs} == {root} and root not in {p.changed for p in proofs}
    assert {p.subroot for p in proofs} == set(subroots.values())


def test_manifest_of_one_row_and_of_none(spark, docs, nothing):
    one = manifest.build_manifest(docs.filter("doc_id = 5"), "lang", "doc_id", ["text"])
    assert [(p.hash, p.root, p.steps) for p in one.proofs().collect()] == [(one.root, one.root, [])]
    none = manifest.build_manifest(nothing, "lang", "doc_id", ["text"])
    assert none.root is None and none.proofs().count() == 0


def test_queries_over_a_folder(spark, tmp_path):
    # Made-up documents for the test.
    texts = {1: "Mail a.b@c.de, 10.0.0.1!", 2: None, 3: "é +49 30 12345678 4111-1111-1111-1111", 6: "No capitals here", 12: "ALL", 18: ""}
    rows = [(i, t, "en" if i % 2 else None, "s", None) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    assert found[1].spans == "email:5:13,ip:15:23"
    for i, text in texts.items():
        plain = plain_spans(text or "")
        listed = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in plain)
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [found[i][f"n_{kind}"] for kind in queries.BASE_KINDS] == [sum(s[1] == k for s in plain) for k in range(4)]
    proofs = queries.manifest_proofs(spark, str(tmp_path)).collect()
    changed = {i for i, t in texts.items() if zlib.crc32(str(i).encode()) % 3 == 0 and t and t != t.translate(UPPER)}
    assert changed and {p.doc_id for p in proofs if not p.verified} == changed
    assert {p.folded_root == p.root for p in proofs} == {True, False}
