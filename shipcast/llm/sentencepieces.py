"""Encoding and decoding with a SentencePiece model, rebuilt for the tokenizers library."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from shipcast.llm.pieces import DUMMY_PREFIX, WHOLE, PieceEncoder, in_chunks

SPACE = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM, BPE = 1, 2


def message_fields(message: bytes) -> Iterator[tuple[int, Any]]:
    """Field numbers and raw values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at:at + size]
            at += size


def read_model(data: bytes) -> dict[str, Any]:
    """Pieces (text, score, kind), model type and normaliser settings of a serialized SentencePiece model."""
    model: dict[str, Any] = {"pieces": [], "type": UNIGRAM, "byte_fallback": False, "unknown": 0, "charsmap": b"",
                             "dummy_prefix": True, "one_space": True}
    for number, value in message_fields(data):
        if number == 1:
            piece = dict(message_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model["pieces"].append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(message_fields(value))
            model |= {"type": trainer.get(3, UNIGRAM), "byte_fallback": bool(trainer.get(35, 0)), "unknown": trainer.get(40, 0)}
        elif number == 3:
            spec = dict(message_fields(value))
            model |= {"charsmap": spec.get(2, b""), "dummy_prefix": bool(spec.get(3, 1)), "one_space": bool(spec.get(4, 1))}
    return model


def merges_of(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Merge rules of a BPE model, best first: every way to join two pieces into a third, by the third's score."""
    ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)}
    found = [(-score, ids[p[:i]], ids[p[i:]], p[:i], p[i:]) for p, score, _ in pieces if p in ids
             for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids]
    return [x[3:] for x in sorted(found)]


def build_tokenizer(data: bytes) -> Tokenizer:
    """A tokenizer that gives the ids of the SentencePiece model in ``data``, without sentence marks."""
    model = read_model(data)
    pieces, unknown = model["pieces"], model["unknown"]
    if model["type"] == UNIGRAM:
        tokenizer = Tokenizer(models.Unigram([(p, s) for p, s, _ in pieces], unknown, model["byte_fallback"]))
    elif model["type"] == BPE:
        tokenizer = Tokenizer(models.BPE({p: i for i, (p, _, _) in enumerate(pieces)}, merges_of(pieces), fuse_unk=True,
                                         unk_token=pieces[unknown][0], byte_fallback=model["byte_fallback"]))
    else:
        raise ValueError(f"SentencePiece model type {model['type']} has no counterpart")
    steps = [normalizers.Precompiled(model["charsmap"])] if model["charsmap"] else []
    steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")] if model["one_space"] else []
    steps += [normalizers.Prepend(SPACE)] if model["dummy_prefix"] else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _, _ in pieces):  # no piece goes on across a space
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*"), "isolated")
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *([decoders.Strip(" ", 1, 0)] if model["dummy_prefix"] else [])])
    return tokenizer


@lru_cache(maxsize=1)
def piece_encoder(data: bytes) -> PieceEncoder:
    """Encoder of whole texts that also tells which of them decoding restores."""
    model = read_model(data)
    plain = model["dummy_prefix"] and not model["one_space"] and not model["charsmap"]
    joined = any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _, _ in model["pieces"])
    return PieceEncoder(build_tokenizer(data), DUMMY_PREFIX if plain and not joined else WHOLE, decode=True)


def load_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of each whole text, and ``restored``: whether decoding gives the text back.

    Null texts count as empty and have no ids. Columns of these names are replaced.
    The library encodes each batch of texts on several threads.
    """
    columns = [c for c in docs.columns if c.lower() not in ("piece_ids", "restored")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            start = 0
            for texts in in_chunks(batch["text"].to_pylist()):
                found = encoder.encode(texts)
                ends = pa.array(np.cumsum([0, *(len(x) for x, _ in found)]), pa.int32())
                ids = np.concatenate([np.zeros(0, np.int32), *(x.view(np.int32) for x, _ in found)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(start, len(texts)), pa.ListArray.from_arrays(ends, pa.array(ids)),
                     pa.array([x for _, x in found], pa.bool_())], ["doc", "piece_ids", "restored"])
                start += len(texts)

    fields = [rows.schema["doc"], T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
              T.StructField("restored", T.BooleanType())]
    return rows.mapInArrow(encode, T.StructType(fields)).select("doc.*", "piece_ids", "restored")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``piece_ids`` stand for (null ids: an empty text)."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        tokenizer = build_tokenizer(model)
        return pd.Series(tokenizer.decode_batch([[] if x is None else list(x) for x in ids], skip_special_tokens=False))

    return encoded.withColumn("decoded", decode("piece_ids"))
