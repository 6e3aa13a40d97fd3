"""Finds personal data and credentials by expanding around anchors.

An Aho-Corasick automaton runs over each whole text once and stops at anchors only: the
at-sign, the plus sign, digits, the scheme mark ``://`` and cues such as ``password``.
A small parser for each kind then expands from the anchor to the exact boundaries and
validates what it found (octets of an address, check digits of a card number, digits of
a phone number).  Matches of one kind never overlap; what fails its check is passed over
as a whole.

Positions are code points, the end exclusive.  Odd input: a null text is empty and holds
nothing; repeated rows each get their result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.words import slices

#: In the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone", "account", "link"]
BASE = KINDS[:4]

DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOCAL = frozenset(LETTERS + DIGITS + "._%+-")
LABEL = frozenset(LETTERS + DIGITS + "-")
PHONE = frozenset(DIGITS + " ().-")
#: Words that announce an account secret, in any case, and prefixes that are part of one, as written.
CUES = ["password", "passwd", "token", "secret", "api_key", "apikey"]
PREFIXES = ["AKIA", "ASIA", "ghp_"]
_VALUE = re.compile(r"""[ ]?[=:][ ]?["']?([A-Za-z0-9_+/.-]{8,})""")
_KEY = re.compile(r"[A-Za-z0-9_]{16,}")
_NOT_IN_LINK = re.compile(r"[\s<>\"']|\Z")


def _lower(text: str) -> str:
    """The text with A-Z lower-cased, as bytes are, so that every position stays."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


@lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, anchors in (("@", "@"), ("+", "+"), ("0", DIGITS), ("/", ["://"]), ("=", CUES), ("K", PREFIXES)):
        for anchor in anchors:
            found.add_word(_lower(anchor), (kind, len(anchor)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _run(text: str, at: int, allowed: frozenset | str) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _email(text: str, at: int, free: int) -> tuple[int, int] | None:
    start = at
    while start > free and text[start - 1] in LOCAL:
        start -= 1
    end = _run(text, at + 1, LABEL)
    if start == at or end == at + 1:
        return None
    dotted = False
    while end < len(text) and text[end] == "." and (after := _run(text, end + 1, LABEL)) > end + 1:
        end, dotted = after, True
    return (start, end) if dotted else None


def _addresses(text: str, at: int) -> tuple[list[tuple[int, int]], int]:
    """Valid addresses in the dotted numbers that begin at ``at``, four parts each, and the end of the numbers."""
    parts, end = [(at, _run(text, at, DIGITS))], 0
    end = parts[0][1]
    while end < len(text) and text[end] == "." and (after := _run(text, end + 1, DIGITS)) > end + 1:
        parts.append((end + 1, after))
        end = after
    fours = (parts[i:i + 4] for i in range(0, len(parts) - 3, 4))
    small = lambda a, b: len(text[a:b].lstrip("0")) <= 3 and int(text[a:b].lstrip("0") or 0) <= 255
    return [(f[0][0], f[3][1]) for f in fours if all(small(a, b) for a, b in f)], end


def _card(text: str, at: int) -> tuple[bool, int]:
    """Whether the digits from ``at`` on, with single spaces or hyphens between, are a card number; their end."""
    end = _run(text, at, DIGITS)
    while end + 1 < len(text) and text[end] in " -" and text[end + 1] in DIGITS:
        end = _run(text, end + 1, DIGITS)
    if end - at < 12:
        return False, end
    digits = text[at:end].replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and luhn(digits), end


def _phone(text: str, at: int) -> tuple[bool, int]:
    """Whether the number after the plus sign at ``at`` has 9 to 15 digits; the end of the attempt."""
    if at + 1 >= len(text) or text[at + 1] not in DIGITS:
        return False, at + 1
    end = _run(text, at + 2, PHONE)
    while text[end - 1] not in DIGITS:
        end -= 1
    if end < at + 4:
        return False, at + 1
    return 9 <= sum(c in DIGITS for c in text[at:end]) <= 15, end


def spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all personal data in a text, by start, then as ``KINDS`` are listed."""
    found, free = [], dict.fromkeys(KINDS, 0)
    link_end = 0  # of the link looked at last
    for last, (anchor, size) in automaton().iter(_lower(text)):
        at = last - size + 1
        if anchor == "0":
            if at >= free["ip"]:
                good, free["ip"] = _addresses(text, at)
                found += [(a, b, "ip") for a, b in good]
            if at >= free["card"]:
                good, free["card"] = _card(text, at)
                if good:
                    found.append((at, free["card"], "card"))
        elif anchor == "@":
            if at >= free["email"] and (span := _email(text, at, free["email"])):
                free["email"] = span[1]
                found.append((*span, "email"))
        elif anchor == "+":
            if at >= free["phone"]:
                good, free["phone"] = _phone(text, at)
                if good:
                    found.append((at, free["phone"], "phone"))
        elif anchor == "/":
            if at >= link_end:  # links within a link end where it does
                link_end = _NOT_IN_LINK.search(text, last + 1).start()
            slash = text.find("/", last + 1, link_end)
            if text.find("@", last + 1, link_end if slash < 0 else slash) >= 0:  # a link with credentials
                start = at
                while start > free["link"] and text[start - 1] in LABEL:
                    start -= 1
                if start < at:
                    free["link"] = link_end
                    found.append((start, link_end, "link"))
        elif at >= free["account"] and (anchor == "=" or text[at:last + 1] in PREFIXES):
            if match := _VALUE.match(text, last + 1) if anchor == "=" else _KEY.match(text, at):
                free["account"] = match.end()
                found.append((match.start(anchor == "="), match.end(), "account"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield part, [t or "" for t in part.column("text").to_pylist()]


def find_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` (array of start, end, kind) of every row, in place."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def find(batches):
        for part, texts in _texts(batches):
            rows = [[dict(zip(("start", "end", "kind"), s)) for s in spans(t)] for t in texts]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, kind)], ["doc_id", "found"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, found array<struct<start: bigint, end: bigint, kind: string>>")


def redact(text: str) -> str:
    """The text with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    out, free = [], 0
    for start, end, kind in spans(text):
        if start >= free:
            out += [text[free:start], f"[{kind}]"]
        free = max(free, end)
    return "".join([*out, text[free:]])


def redact_texts(documents: DataFrame) -> DataFrame:
    """All rows and columns, with personal data in ``text`` replaced; null stays null."""
    def clean(batches):
        for part, texts in _texts(batches):
            column = part.column("text")
            new = pa.array([redact(t) if there else None for t, there in zip(texts, column.is_valid().to_pylist())], pa.string())
            yield part.set_column(part.schema.get_field_index("text"), "text", new)

    return documents.mapInArrow(clean, documents.schema)


def personal_data(spark, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(BASE))
    return found.select("doc_id", *(count(k) for k in BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
