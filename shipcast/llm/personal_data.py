"""Personal data in texts, found from anchors and widened by small parsers.

One Aho-Corasick pass over a text finds its anchors: at-signs, plus signs and dots
next to digits, neighbouring digits, URL schemes, and words that announce an
account number or a secret. At each anchor a parser for its kind of data finds
where the value begins and ends, and checks it: address labels, byte ranges of
IP numbers, check digits of cards and IBANs. Texts without anchors cost one pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "url", "account", "secret")
SPANS = "array<struct<kind: string, start: int, end: int>>"
DIGITS = "0123456789"

#: Words that announce an account number, or a secret such as an access token.
ACCOUNT_CUES = ("account", "acct", "iban", "ssn", "passport", "konto", "cuenta", "compte")
SECRET_CUES = ("token", "secret", "password", "api_key", "apikey", "access_key")
SCHEMES = ("http://", "https://", "ftp://")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
URL = re.compile(r"[^\s<>\"'`]+")
#: An IBAN, or a plain number of 6 to 18 digits, after the cue and an optional "no." and colon.
ACCOUNT = re.compile(r"(?:[ \t]*(?:no|nr|number)\b\.?)?[ \t]*[:=#]?[ \t]*"
                     r"(?:(?P<iban>[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})|(?P<plain>[0-9](?:[\x20-]?[0-9]){5,17}))(?![A-Za-z0-9])")
SECRET = re.compile(r"[ \t]*[:=][ \t]*[\"']?(?P<value>[A-Za-z0-9_+/.=-]{12,})")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def valid_iban(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def email(text: str, at: int, after: int) -> tuple[int, int, bool] | None:
    domain = DOMAIN.match(text, at + 1)
    start = at
    while domain and start > after and text[start - 1] in LOCAL_PART:
        start -= 1
    return (start, domain.end(), True) if domain and start < at else None


def ip(text: str, at: int, after: int) -> tuple[int, int, bool] | None:
    # The anchor is a digit with its dot; the number it ends may have begun earlier.
    if text[at + 2:at + 3] not in DIGITS or at < after:
        return None
    while at > after and text[at - 1] in DIGITS:
        at -= 1
    found = IP.match(text, at)
    return found and (at, found.end(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found.groups()))


def card(text: str, at: int, after: int) -> tuple[int, int, bool] | None:
    end = CARD.match(text, at).end()
    digits = text[at:end].replace(" ", "").replace("-", "") if end - at >= 14 else ""
    return at, end, 14 <= len(digits) <= 19 and luhn(digits)


def phone(text: str, at: int, after: int) -> tuple[int, int, bool] | None:
    found = PHONE.match(text, at)
    return found and (at, found.end(), 10 <= sum(map(found[0].count, DIGITS)) <= 15)


def url(text: str, at: int, after: int) -> tuple[int, int, bool] | None:
    end = URL.match(text, at).end()
    while text[end - 1] in ".,;:!?)]}":
        end -= 1
    host = text[at:end].partition("://")[2]
    return at, end, bool(host) and host[0].isalnum() and not text[max(0, at - 1):at].isalnum()


def _cue(pattern: re.Pattern[str], cues: tuple[str, ...], check: Callable[[re.Match[str]], bool]):
    word = re.compile("|".join(sorted(cues, key=len, reverse=True)), re.IGNORECASE)

    def parse(text: str, at: int, after: int) -> tuple[int, int, bool] | None:
        found = pattern.match(text, word.match(text, at).end())
        if not found or text[max(0, at - 1):at].isalnum():
            return None
        group = found.lastgroup
        return found.start(group), found.end(group), check(found)

    return parse


account = _cue(ACCOUNT, ACCOUNT_CUES, lambda m: not m["iban"] or valid_iban(m["iban"]))
secret = _cue(SECRET, SECRET_CUES, lambda m: any(map(str.isdigit, m["value"])) and any(map(str.isalpha, m["value"])))
PARSERS = dict(zip(KINDS, (email, ip, card, phone, url, account, secret), strict=True))


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """All anchors, with their kind and length."""
    words = {"email": ["@"], "ip": [d + "." for d in DIGITS], "phone": ["+" + d for d in DIGITS],
             "card": [a + gap + b for a in DIGITS for b in DIGITS for gap in ("", " ", "-")]}
    for kind, cues in (("url", SCHEMES), ("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        words[kind] = sorted({form for c in cues for form in (c, c.upper(), c.capitalize())})
    found = ahocorasick.Automaton()
    for kind, listed in words.items():
        for word in listed:
            found.add_word(word, (KINDS.index(kind), len(word)))
    found.make_automaton()
    return found


def spans_of(text: str) -> list[tuple[int, int, int]]:
    """``start, kind number, end`` of all personal data in ``text``, in order.

    Spans of one kind never overlap: the leftmost wins, and a value that fails its
    check still uses up its characters. Spans of different kinds may overlap.
    """
    found, after = [], [0] * len(KINDS)
    parsers = list(PARSERS.values())
    for last, (kind, length) in anchors().iter(text):
        at = last - length + 1
        if at < after[kind] and kind != 0:
            continue
        hit = parsers[kind](text, at, after[kind])
        if hit:
            after[kind] = hit[1]
            if hit[2]:
                found.append((hit[0], kind, hit[1]))
    return sorted(found)


def find_personal_data(docs: DataFrame, text: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` with ``name``: kind, start and end (code points, end exclusive) of all personal data in ``text``.

    A null or empty text has no spans. A column already called ``name`` is replaced.
    """
    keep = [f"`{c}`" for c in docs.columns if c.lower() != name.lower()]
    rows = docs.select(*keep)
    schema = T.StructType([*rows.schema.fields, T.StructField(name, T._parse_datatype_string(SPANS))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.array(KINDS)
        for batch in batches:
            found = [spans_of(t) if t else [] for t in batch[text].to_pylist()]
            flat = np.array([s for spans in found for s in spans], dtype=np.int32).reshape(-1, 3)
            parts = pa.StructArray.from_arrays([kinds.take(pa.array(flat[:, 1])), pa.array(flat[:, 0]), pa.array(flat[:, 2])],
                                               ["kind", "start", "end"])
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, parts)], [*batch.schema.names, name])

    return rows.mapInArrow(scan, schema)


def redact(text: str | None) -> str | None:
    """``text`` with every piece of personal data replaced by its kind in angle brackets; overlapping ones by the first."""
    if not text:
        return text
    out, done = [], 0
    for start, kind, end in spans_of(text):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(out) + text[done:]
