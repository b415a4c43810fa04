"""Duplicate operators against plain brute-force versions."""

import hashlib
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from shipcast.llm import naming, passages, simhash
from shipcast.llm.components import components

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    words = (text or "").translate(UPPER).encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, linked):
    """Union of all linked values, by comparing every pair."""
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if linked(a, b) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    return root


def test_simhash_components(docs, rows):
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows]
    root = groups_of({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= 2)
    least = defaultdict(lambda: 1 << 60)
    for i, p in prints:
        least[root[p]] = min(least[root[p]], 1 << 60 if i is None else i)
    want = sorted((str(i), f"{p:016x}", least[root[p]]) for i, p in prints)
    got = simhash.simhash_components(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == want


def test_crowded_segments_are_linked_the_same_way(spark):
    values = [0, 1, 3, 7, 1 << 40, (1 << 40) | 3, 0xFF, 0xFF00FF, (1 << 63) | 5, 1 << 63, 0xF0F0, 0xF0F3]
    prints = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    want = groups_of(values, lambda a, b: (a ^ b).bit_count() <= 2)
    for dense in (1, 256):
        found = {r.node % (1 << 64): r.root % (1 << 64) for r in components(simhash.links(prints, dense=dense)).collect()}
        for a in values:
            for b in values:
                assert (want[a] == want[b]) == (found.get(a, a) == found.get(b, b))


def test_one_document_of_each_near_duplicate_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == simhash.simhash_components(docs).select("component_id").distinct().count()


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[1] or "").translate(UPPER)].append(r[0])
    want = sorted((str(i), str(max((x for x in ids if x is not None), default=None)), len(ids),
                   hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)
    for size in (64, 8192):
        got = naming.exact_duplicates(docs, size).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
        assert sum(r.kept for r in got) == len(groups) and all(r.doc_id == r.keep_id for r in got if r.kept)
    assert naming.drop_exact_duplicates(docs).count() == len(groups)


def test_blocks_whose_hashes_collide_keep_their_own_names(spark):
    blocks = spark.createDataFrame([(i, 0, b) for i, b in enumerate(["aa", "bb", "aa", "c", "bb", "dd"])], "row long, at long, block string")
    names = {r.row: r.name for r in naming._first_names(blocks, F.length).collect()}
    assert names[0] == names[2] and names[1] == names[4] and len(set(names.values())) == 4


def test_repeated_passages(docs, rows):
    window = 50
    starts = defaultdict(lambda: 1 << 62)
    texts = [(1 << 61 if r[0] is None else r[0], r[0], (r[1] or "").encode().split()) for r in rows]
    for rank, _, words in texts:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            starts[key] = min(starts[key], rank)
    want = []
    for rank, doc_id, words in texts:
        gone = {j for i in range(len(words) - window + 1) if starts[tuple(words[i:i + window])] < rank for j in range(i, i + window)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((str(doc_id), len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    got = passages.repeated_passages(docs, window).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == sorted(want)
    assert sum(r.n_removed for r in got) > 0


def test_empty_tables(nothing):
    assert simhash.simhash_components(nothing).count() == 0
    assert simhash.drop_near_duplicates(nothing).count() == 0
    assert naming.exact_duplicates(nothing).count() == 0
    assert naming.drop_exact_duplicates(nothing).count() == 0
    assert passages.repeated_passages(nothing).count() == 0
