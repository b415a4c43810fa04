"""Encoding with the tokenizers library, one distinct piece of text at a time."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count, repeat

import numpy as np
from tokenizers import Tokenizer

#: Pieces given to the library at a time.
TOGETHER = 2000
#: How the vocabularies write a space.
SPACES = ("Ġ", "▁")


@dataclass(frozen=True)
class Cuts:
    """Where a text may be cut at a space so that the ids of the pieces, in a row, are those of the text."""

    #: Texts without a match may be cut at every space.
    unusual: re.Pattern[str]
    #: The spaces at which the others may be cut.
    space: re.Pattern[str]
    #: What stands before a later piece when it is encoded by itself.
    lead: str


#: Byte-level tokenizers split before a space, unless it follows white space.
BYTE_LEVEL = Cuts(re.compile(r"\s "), re.compile(r"(?<!\s) "), " ")
#: With a dummy prefix, each word gets its space mark back by itself; runs of spaces or marks stay whole.
DUMMY_PREFIX = Cuts(re.compile("^ |  | $|▁"), re.compile("(?<=[^ ▁]) (?=[^ ▁])"), "")
#: Never cut.
WHOLE = Cuts(re.compile(""), re.compile("(?!)"), "")


class PieceEncoder:
    """Encodes whole texts, giving the library each distinct piece only once.

    Pieces recur far more often than texts. The ids of the first ``remember`` pieces
    are kept, among them nearly all frequent ones; those of later pieces only until
    the next call. With ``decode``, each piece is also decoded again, to tell which
    texts the ids restore exactly.
    """

    def __init__(self, tokenizer: Tokenizer, cuts: Cuts, decode: bool = False, remember: int = 600_000) -> None:
        self.tokenizer, self.cuts, self.decode, self.remember = tokenizer, cuts, decode, remember
        self.begins = np.zeros(tokenizer.get_vocab_size() + 1, dtype=bool)
        self.begins[[i for token, i in tokenizer.get_vocab().items() if token[:1] in SPACES]] = True
        #: A text's first piece, which may be encoded differently, is known by itself in a tuple.
        self.codes: dict[str | tuple[str], int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)
        self.exact = np.zeros(0, dtype=bool)
        self.passing: list[str | tuple[str]] = []

    def _forget_passing(self) -> None:
        for piece in self.passing:
            del self.codes[piece]
        if self.passing:
            known = len(self.codes)
            self.ends, self.exact = self.ends[:known + 1], self.exact[:known]
            self.ids = self.ids[:self.ends[-1]]
        self.passing = []

    def _ids_of(self, pieces: list[str], joined: bool) -> tuple[list[int], np.ndarray, list[bool]]:
        """Sizes, ids and exactness of ``pieces``, which are encoded as one text if ``joined``.

        There, every piece begins with the one token that holds its space; should the
        count of such tokens be another, the pieces are encoded one by one after all.
        """
        if joined:
            text = self.cuts.lead + " ".join(pieces)
            ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            starts = np.flatnonzero(self.begins[ids])
            back = self.decode and self.tokenizer.decode(ids, skip_special_tokens=False) == text
            if len(starts) == len(pieces) and (back or not self.decode):
                return np.diff(np.append(starts, len(ids))).tolist(), np.array(ids, dtype=np.uint32), [back] * len(pieces)
        pieces = [self.cuts.lead + p for p in pieces] if joined else pieces
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        back = self.tokenizer.decode_batch(found, skip_special_tokens=False) if self.decode else pieces
        return (list(map(len, found)), np.fromiter(chain.from_iterable(found), np.uint32),
                list(map(str.__eq__, pieces, back)))

    def _learn(self, new: list[str | tuple[str]]) -> None:
        plain = [p for p in new if isinstance(p, str) and p and not p[-1].isspace() and " " not in p and "▁" not in p]
        seen = set(plain)
        other = [p for p in new if p not in seen]
        new, sizes, ids, exact = plain + other, [], [], []
        for pieces, joined in ((plain, True), ([p[0] if isinstance(p, tuple) else self.cuts.lead + p for p in other], False)):
            for start in range(0, len(pieces), TOGETHER):
                for all_of, part in zip((sizes, ids, exact), self._ids_of(pieces[start:start + TOGETHER], joined), strict=True):
                    all_of.extend([part] if all_of is ids else part)
        self.codes.update(zip(new, count(len(self.codes))))
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64)])
        self.exact = np.concatenate([self.exact, np.array(exact, dtype=bool)])
        if len(self.codes) > self.remember:
            self.passing = new

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        """Per text: its token ids, without special tokens, and whether they are known to decode to the text."""
        self._forget_passing()
        cut = [self.cuts.space.split(t) if self.cuts.unusual.search(t) else t.split(" ") for t in texts]
        for pieces in cut:
            pieces[0] = (pieces[0],)
        flat = list(chain.from_iterable(cut))
        codes = np.fromiter(map(self.codes.get, flat, repeat(-1)), np.int64, len(flat))
        missing = np.flatnonzero(codes < 0).tolist()
        if missing:
            self._learn(list(dict.fromkeys(flat[i] for i in missing)))
            codes[missing] = [self.codes[flat[i]] for i in missing]
        starts = self.ends[codes]
        sizes = self.ends[codes + 1] - starts
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        last = np.cumsum([len(c) for c in cut]) - 1
        exact = np.logical_and.reduceat(self.exact[codes], last - [len(c) - 1 for c in cut]) if self.decode and cut else last < 0
        return list(zip(np.split(ids, ends[last[:-1]]), exact.tolist(), strict=True)) if cut else []


@lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> PieceEncoder:
    """Encoder for a byte-level tokenizer file; the text of a special token is ordinary text to it.

    A Python worker keeps it, and the pieces it knows, from one task to the next.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return PieceEncoder(tokenizer, BYTE_LEVEL)


def in_chunks(texts: list[str | None], characters: int = 1 << 20) -> list[list[str]]:
    """``texts`` in order, null as empty, in lists of about so many characters."""
    chunks, size = [[]], 0
    for text in texts:
        if size > characters:
            chunks.append([])
            size = 0
        chunks[-1].append(text or "")
        size += len(text or "")
    return chunks
