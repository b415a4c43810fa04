"""Token files, SentencePiece ids and shards: round trips and parity with the reference encoders."""

import os
import zlib

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from shipcast.llm import queries, sentencepieces, sharding, token_files
from shipcast.llm.queries import tokenizer_file


def test_token_files_round_trip(spark, docs, rows, nothing, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    want = sorted((str(r[0]), zlib.crc32(np.array([*plain.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4"))) for r in rows)
    folder = os.path.join(tmp_path, "tokens")
    token_files.write_token_files(docs, folder, path)
    got = token_files.read_token_files(spark, folder).toPandas().sort_values("start")
    assert sorted(("None" if i != i else str(int(i)), c) for i, c in zip(got.doc_id, got.ids_crc32, strict=True)) == want
    assert (got.start == got.n_tokens.cumsum() - got.n_tokens).all() and got.doc_id.dropna().is_monotonic_increasing
    assert token_files.read_document(spark, folder, 11)[0].tolist() == list(got[got.doc_id == 11].ids.iloc[0])
    token_files.write_token_files(nothing, f"{folder}-empty", path)
    assert token_files.read_token_files(spark, f"{folder}-empty").count() == 0


def test_sentencepiece_ids_equal_those_of_its_own_library(docs, nothing):
    path = tokenizer_file("piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    model = sentencepieces.load_model(path)
    encoded = sentencepieces.encode_documents(docs, model)
    for row in sentencepieces.decode_documents(encoded, model).collect():
        assert list(row.piece_ids) == own.encode(row.text or "")
        assert row.decoded == own.decode(list(row.piece_ids)) and (not row.restored or row.decoded == (row.text or ""))
    assert sentencepieces.encode_documents(nothing, model).count() == 0


def test_shards_are_even_and_slots_gapless(docs, rows, nothing):
    got = sharding.shard_rows(docs, "doc_id", shards=7).toPandas()
    sizes = got.groupby("shard").slot.agg(["size", "min", "max", "nunique"])
    assert len(got) == len(rows) and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["size"] - 1).all() and (sizes["nunique"] == sizes["size"]).all()
    assert sharding.shard_rows(nothing, "doc_id").count() == 0


def test_whole_documents_are_sharded(spark, docs, rows, tmp_path, monkeypatch):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    given, shard_rows = [], sharding.shard_rows
    monkeypatch.setattr(sharding, "shard_rows", lambda rows, *a: given.append(rows.columns) or shard_rows(rows, *a))
    got = queries.balanced_shards(spark, str(tmp_path)).collect()
    assert given == [docs.columns]
    assert sorted((r.size, r.text_crc32) for r in got) == sorted(
        (len(t) + 1, zlib.crc32(t)) for t in ((r[1] or "").encode() for r in rows))


def test_few_rows_leave_their_own_shard():
    places, owners = sharding.ring(16, 64)
    counts = np.random.default_rng(0).multinomial(100_000, np.full(1025, 1 / 1025))
    own = np.repeat(owners[np.arange(1025) % 1024], counts)
    runs = sharding.fill(counts, owners, 16)
    given = np.repeat([r[1] for r in runs], np.diff([r[0] for r in runs] + [100_000]))
    natural = np.bincount(own, minlength=16)
    assert (own != given).sum() == np.maximum(natural - 6250, 0).sum()
