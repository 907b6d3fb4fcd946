"""Find e-mail addresses, IP addresses, card and phone numbers, also disguised ones.

Plain identifiers are matched in the text as it stands. Disguised ones are
found by a chain of transducers that rewrite look-alike characters, spelled
digits and "at"/"dot" phrases while keeping, for every character written, the
part of the source it came from. Identifiers found in the rewritten text are
mapped back through these, so every span points into the original text.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from termgrid.llm.batches import arrow_schema, slices

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")


def _emails(text: str) -> list[tuple[int, int]]:
    """Extend each @ to both sides, never back into the match before it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        else:
            free = max(free, at + 1)
        at = text.find("@", max(free, at + 1))
    return found


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Leftmost non-overlapping identifiers of each kind that pass their checks."""
    found = {"email": _emails(text), "ip": [], "card": [], "phone": []}
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
            found["ip"].append(m.span())
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() < 40 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found["card"].append(m.span())
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                found["phone"].append(m.span())
    return found


@dataclass
class Rewritten:
    """A text with the source span of each of its characters."""

    text: str
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, text: str) -> Rewritten:
        at = np.arange(len(text))
        return cls(text, at, at + 1)

    def replace(self, edits: list[tuple[int, int, str]]) -> Rewritten:
        """Put new strings in place of spans; each new character stands for its whole span."""
        text, starts, ends, at = [], [], [], 0
        for a, b, new in [*edits, (len(self.text), len(self.text), "")]:
            text += [self.text[at:a], new]
            starts.append(self.start[at:a])
            ends.append(self.end[at:a])
            if new:
                starts.append(np.full(len(new), self.start[a]))
                ends.append(np.full(len(new), self.end[b - 1]))
            at = b
        return Rewritten("".join(text), np.concatenate(starts), np.concatenate(ends))


# Letters of other alphabets that look like Latin ones.
LOOKALIKES = dict(zip("аеорсхуіјѕԁһАВЕКМНОРСТХІЈЅαοιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcxyijsdhABEKMHOPCTXIJSaoiABEZHIKMNOPTYX"))
# Latin letters and digits in the styles of mathematics.
_MATHS = range(0x1D400, 0x1D800)
_INVISIBLE = "­​‌‍⁠﻿"
_DIGITS = dict(zip("zero oh one two three four five six seven eight nine".split(), "00123456789"))


@lru_cache(maxsize=1)
def _lookalikes() -> tuple[re.Pattern, dict[str, str]]:
    """Characters that read as one ASCII character: the table above, and compatibility forms such as full-width ones."""
    table = dict(LOOKALIKES) | dict.fromkeys(_INVISIBLE, "")
    for c in map(chr, [*range(0x600, 0xD7A4), *range(0xFE50, 0xFFEF), *_MATHS]):
        digit = unicodedata.decimal(c, None)
        same = str(digit) if digit is not None else unicodedata.normalize("NFKC", c)
        if len(same) == 1 and "!" <= same <= "~":
            table[c] = same
    table |= dict.fromkeys("‐‑‒–", "-")
    near = "".join(re.escape(c) for c in sorted(table) if ord(c) < _MATHS.start)
    return re.compile(f"[{near}{chr(_MATHS.start)}-{chr(_MATHS.stop - 1)}]"), table


_WORD = "|".join(_DIGITS)
_SPELLED = re.compile(rf"\b(?:plus )?(?:{_WORD}|[0-9])(?:[ .-](?:{_WORD}|[0-9])){{3,}}\b", re.IGNORECASE)
_DIGIT_WORD = re.compile(f"plus |{_WORD}", re.IGNORECASE)
_BRACKETED = re.compile(r"(?<!\s)\s*+[\[({<]\s*+(at|@|dot|\.)\s*+[\])}>]\s*+", re.IGNORECASE)
# After a spoken "at" the domain must end in a name, or "at 5.30" and "at U.S. ports" would be addresses.
_SPOKEN = re.compile(
    r"(?<=[a-z0-9])(?:\s++dot\s++[a-z0-9_-]++)*+"
    r"(?:\s++at\s++(?:[a-z0-9-]++(?:\s++dot\s++|\.))+[a-z][a-z0-9-]++|@[a-z0-9-]++(?:(?:\s++dot\s++|\.)[a-z0-9-]++)++)",
    re.IGNORECASE,
)
# "at" before a written domain names a place ("visit us at example.com") unless an address is announced, or is all there is.
_ANNOUNCED = re.compile(
    r"\b(?:e-?mail|mail|contact|write|reach|address|message)(?:\s++(?:address|me|to|is))*+[\s:=]++"
    r"(?!(?:us|me|him|her|them|it|you|we|is|are)$)[a-z0-9._%+-]++$",
    re.IGNORECASE,
)
_SPOKEN_DOT = re.compile(r"\sdot\s", re.IGNORECASE)
# A spoken "dot" between two groups of digits, written or spelled.
_POINT = re.compile(
    rf"(?=\s)(?:(?<=[0-9])|{'|'.join(rf'(?<=\b{w})' for w in _DIGITS)})\s++dot\s++(?=[0-9]|(?:{_WORD})\b)", re.IGNORECASE
)
# Characters in which an address is announced.
_BEFORE = 100
_PHRASE = re.compile(r"\s+(at|dot)\s+", re.IGNORECASE)
_SIGN = {"at": "@", "@": "@", "dot": ".", ".": "."}
# Quick tests in lower-case text for whether the slower patterns above can match at all.
_MAY_SPELL = re.compile(rf"(?:{_WORD})[ .-](?:{_WORD}|[0-9])")
_MAY_BRACKET = re.compile(r"[\[({<]\s*+(?:at|@|dot|\.)\s*+[\])}>]")
_MAY_SPEAK = re.compile(r"\s(?:dot\s|at\s++[a-z0-9-]++\.)")


def _is_address(text: str, match: re.Match) -> bool:
    """Whether a match of _SPOKEN means an address."""
    if "@" in match[0] or _SPOKEN_DOT.search(match[0]):
        return True
    before, after = text[max(0, match.start() - _BEFORE) : match.start()], text[match.end() :]
    return bool(_ANNOUNCED.search(before)) or (match.start() < _BEFORE and not (after.strip() or re.search(r"\S\s", before)))


def rewrite(text: str) -> Rewritten | None:
    """The text without its disguises; None when it has none."""
    out = Rewritten.of(text) if not text.isascii() else None
    if out:
        pattern, table = _lookalikes()
        edits = [(*m.span(), table.get(m[0], m[0])) for m in pattern.finditer(text)]
        out = out.replace(edits) if edits else None
    lower = (out.text if out else text).lower()
    if _MAY_BRACKET.search(lower):
        out = out or Rewritten.of(text)
        out = out.replace([(*m.span(), _SIGN[m[1].lower()]) for m in _BRACKETED.finditer(out.text)])
    if out or _MAY_SPEAK.search(lower):
        out = out or Rewritten.of(text)
        out = out.replace([(*m.span(), ".") for m in _POINT.finditer(out.text)])
        out = out.replace([(*p.span(), _SIGN[p[1].lower()]) for m in _SPOKEN.finditer(out.text) if _is_address(out.text, m)
                           for p in _PHRASE.finditer(out.text, *m.span())])
        lower = out.text.lower()
    if _MAY_SPELL.search(lower):
        out = out or Rewritten.of(text)
        out = out.replace([(*w.span(), _DIGITS.get(w[0].lower(), "+")) for m in _SPELLED.finditer(out.text)
                           for w in _DIGIT_WORD.finditer(out.text, *m.span())])
    return None if out is None or out.text == text else out


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) by kind, then start, in code points with the end exclusive."""
    found = plain_spans(text)
    spans = [(k, s, e, False) for k in KINDS for s, e in found[k]]
    plain = rewrite(text)
    if plain is not None:
        for kind, more in plain_spans(plain.text).items():
            for s, e in more:
                start, end = int(plain.start[s]), int(plain.end[e - 1])
                if not any(a < end and start < b for a, b in found[kind]):
                    spans.append((kind, start, end, True))
        spans.sort(key=lambda x: (KINDS.index(x[0]), x[1]))
    return spans


def personal_spans(documents: DataFrame) -> DataFrame:
    """doc_id and the spans found in its whole text; a null or empty text has none."""
    schema = f"doc_id long, spans {SPANS}"
    out = arrow_schema(schema)
    names = ("kind", "start", "end", "disguised")

    def run(batches):
        for part in slices(batches):
            found = [[dict(zip(names, s)) for s in find_spans(t or "")] for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, out.field(1).type)], schema=out)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def redact(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in angle brackets.

    Where spans of several kinds overlap, their union is replaced once, under
    the kind that starts first.
    """
    if not text:
        return text
    parts, at = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


@F.pandas_udf(StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """:func:`redact` for a column of texts; null stays null."""
    return texts.map(redact, na_action="ignore")
