"""Recognises licence texts and notices by a digest of their canonical words.

Texts that differ in case, punctuation, line breaks, copyright statements or spelling
(``licence`` and ``license``) have one canonical digest.  A copyright statement is its mark,
years and holder; the holder ends with the sentence or line, or where licence words begin.  The
whole text of each document, and each of its lines, is reduced to a digest and joined to
the digests of known licences; the list of those is fixed and small, so it is broadcast.

Odd input: null and empty texts match nothing; repeated rows each get their result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.words import MULTIPLIER, U64, mix, slices, utf8, word_hashes

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
#: Lines that may stand above a licence whose own text has no title.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License", "BSD License",
                     'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License", "BSD License",
                     'BSD 3-Clause "New" or "Revised" License'],
}
#: Names by which notices call a licence.
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "BSD-2-Clause": ["BSD 2-Clause License"], "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0"], "CC-BY-4.0": ["CC BY 4.0"], "CC-BY-SA-4.0": ["CC BY-SA 4.0"], "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
}
PHRASES = [f"{subject}{verb} under {the}" for subject in ("", "This work is ", "This project is ", "This software is ")
           for verb in ("licensed", "released", "distributed") for the in ("", "the ", "the terms of the ")]
#: Where the Free Software Foundation was or is to be found; its licences name one of these.
ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
             "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
             "675 Mass Ave, Cambridge, MA 02139, USA", "<https://fsf.org/>"]
_ADDRESS = re.compile(r"\s+".join(map(re.escape, ADDRESSES[0].split())))
_END = "END OF TERMS AND CONDITIONS"


def whole_texts() -> Iterator[tuple[str, str]]:
    """Licence identifiers and whole texts in the forms in which they are in use, without added titles."""
    yield from [("MIT", MIT), ("MIT", MIT.replace("permission notice shall", "permission notice (including the next paragraph) shall"))]
    yield from [("ISC", ISC), ("ISC", ISC.replace("and/or", "and"))]
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        if name.startswith("BSD"):
            for by, to in (("REGENTS", "REGENTS"), ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"), ("COPYRIGHT HOLDERS", "COPYRIGHT OWNER"), ("AUTHOR", "AUTHOR")):
                form = text.replace("REGENTS AND", f"{by} AND").replace("REGENTS OR", f"{to} OR")
                yield from [(name, form), (name, re.sub(r"(?m)^\d\. ", "", form))]
            continue
        for address in ADDRESSES if _ADDRESS.search(text) else ADDRESSES[:1]:
            form = _ADDRESS.sub(address, text)
            yield name, form
            if _END in form:  # what follows tells how to apply the licence, and is often left out
                yield from [(name, form.split(_END)[0]), (name, form.split(_END)[0] + _END)]


def known() -> list[tuple[str, str]]:
    """Licence identifiers with whole licence texts and the notices that name them."""
    texts = list(whole_texts())
    return [*texts, *((name, f"{title}\n{text}") for name, text in texts for title in TITLES.get(name, [])),
            *((licence, phrase + name) for licence, names in NAMES.items() for name in names for phrase in PHRASES)]


#: Spellings that count as the word before them.
SPELLINGS = {"license": ["licence"], "licensed": ["licenced"], "sublicense": ["sublicence"], "https": ["http"],
             "merchantability": ["merchantibility"], "authorization": ["authorisation"], "organization": ["organisation"]}
_YEAR = rb"(?:\d{4}|[\[{<]?(?:yyyy|year)\b[\]}>]?)"
_MARK = rb"(?:\(c\)|\xc2\xa9)"
_NAMES = rb"(?-i:(?:[ ,]+(?:by|the|and|of|others|authors|contributors|&|[A-Z][^\s,]*)){1,12}?)"
#: What may begin a copyright statement, or name the owner within a licence.
_CANDIDATE = re.compile(rb"copyright|\(c\)|\xc2\xa9|all\s+rights\s+reserved|neither\s+the\s+names?\s+of", re.IGNORECASE)
#: The beginning of a statement up to its first year or mark; a lone ``(c)`` may number a clause.
_STATEMENT = re.compile(rb"copyright[\s:,-]*(?:" + _MARK + rb"|" + _YEAR + rb")|copyright" + _NAMES + rb"[ ,]+(?:" + _MARK + rb"|" + _YEAR
                        + rb")|\xc2\xa9|\(c\)\s*(?:copyright\b|" + _YEAR + rb")", re.IGNORECASE)
#: A holder without a year; the heading of a clause ends with a full stop, a name only where it is abbreviated.
_ONLY_NAMES = re.compile(rb"\(c\)" + _NAMES + rb"(?-i:(?<![a-z]{4}\.))[ ,\r]*$", re.IGNORECASE)
_RESERVED = re.compile(rb"all\s+rights\s+reserved", re.IGNORECASE)
_OWNER_END = re.compile(rb"\snor\s+the\s+names?\s+of\b", re.IGNORECASE)
#: The end of a sentence, but not of an initial or a common abbreviation.
_SENTENCE = rb"(?<!\b[A-Za-z])(?<!\b(?:Co|Jr|Sr|Dr|St))(?<!\b(?:Inc|Ltd|LTD|INC))(?<!\bCorp)\.\s+(?=[A-Z])"


def _hash(text: str) -> np.uint64:
    return word_hashes(*utf8(pa.array([text]))).hashes[0]


def _openings() -> re.Pattern:
    """Finds the first three words of a licence or notice, or of what follows a copyright line in one."""
    found = set()
    for _, text in known():
        lines = [line for line in text.encode().splitlines() if line.strip()]
        for before, line in zip([b"copyright 2000", *lines], lines):
            words = re.findall(rb"[a-z0-9]+", line.lower())[:3]
            if len(words) == 3 and _STATEMENT.search(before):
                found.add(rb"[^a-z0-9\x80-\xff]+".join(w.replace(b"license", b"licen[cs]e") for w in words))
    return re.compile(rb"(?i:(?<![a-z0-9\x80-\xff])(?:" + b"|".join(sorted(found)) + rb")\b)|" + _SENTENCE)


_OPENING = _openings()
_SPELT = {_hash(other): _hash(word) for word, others in SPELLINGS.items() for other in others}
_NON, _INFRINGEMENT, _NONINFRINGEMENT = map(_hash, ("non", "infringement", "noninfringement"))
_FROM = np.array(sorted(_SPELT), U64)
_TO = np.array([_SPELT[x] for x in _FROM], U64)


def _digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Digest of each run of words, in order; a run without words has 0."""
    power = np.cumprod(np.concatenate([[U64(1)], np.full(len(hashes), MULTIPLIER, U64)]))
    inverse = np.cumprod(np.concatenate([[U64(1)], np.full(len(hashes), pow(MULTIPLIER, -1, 1 << 64), U64)]))
    total = np.concatenate([[U64(0)], np.cumsum(hashes * power[:-1])])
    n = np.diff(bounds)
    return np.where(n > 0, mix((total[bounds[1:]] - total[bounds[:-1]]) * inverse[bounds[:-1]] + n.astype(U64)), U64(0)).view(np.int64)


def _is_statement(raw: bytes, at: int, end: int) -> bool:
    return bool(_STATEMENT.match(raw, at, end) or _RESERVED.match(raw, at, end))


def without_statements(data: np.ndarray, lines: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bytes with copyright statements, and owners that a licence names, blanked."""
    raw, out = data.tobytes(), data.copy()
    found = [m.span() for m in _CANDIDATE.finditer(raw)]
    places = np.array([a for a, _ in found], np.int64)
    line_ends, text_ends = (ends[np.searchsorted(ends, places, "right")].tolist() if found else [] for ends in (lines, offsets))
    found.append((len(raw), len(raw)))
    free = 0
    for i, (line_end, text_end) in enumerate(zip(line_ends, text_ends)):
        at, after = found[i]
        if at < free or after > text_end:
            continue
        if _RESERVED.match(raw, at, text_end):
            free = after
        elif raw[at] in b"Nn":
            if owner := _OWNER_END.search(raw, after, min(text_end, found[i + 1][0])):
                at, free = after, owner.start()
            else:
                continue
        elif begun := _STATEMENT.match(raw, at, line_end):
            free, following = begun.end(), i + 1
            while True:  # the holder, up to what ends it
                while found[following][0] < free:
                    following += 1
                stop = min(found[following][0], line_end)
                if end := _OPENING.search(raw, free, stop):
                    free = end.start()
                    break
                free = stop
                if stop == line_end or _is_statement(raw, stop, text_end):
                    break
                free = min(found[following][1], line_end)
        elif named := _ONLY_NAMES.match(raw, at, line_end):
            free = named.end()
        else:
            continue
        out[at:free] = 32
    return out


def canonical_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest of each whole text; text and digest of each line."""
    data, offsets = utf8(texts)
    breaks = np.flatnonzero(data == 10) + 1
    lines = np.unique(np.concatenate([offsets, breaks]))
    words = word_hashes(without_statements(data, lines, offsets), lines)
    hashes, text = words.hashes, np.searchsorted(offsets, lines[:-1], "right") - 1
    keep = np.ones(len(hashes), bool)
    if len(hashes):
        at = np.minimum(np.searchsorted(_FROM, hashes), len(_FROM) - 1)
        hashes = np.where(_FROM[at] == hashes, _TO[at], hashes)
        of_word = text[words.text_of_word()]
        split = np.flatnonzero((hashes[:-1] == _NON) & (hashes[1:] == _INFRINGEMENT) & (of_word[:-1] == of_word[1:]))
        hashes[split], keep[split + 1] = _NONINFRINGEMENT, False
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
    kept = hashes[keep]
    return _digests(kept, bounds[np.searchsorted(lines, offsets)]), text, _digests(kept, bounds)


def known_digests() -> dict[int, str]:
    """Licence identifiers by the digests of their texts and notices."""
    names, texts = zip(*known())
    return dict(zip(canonical_digests(pa.array(texts))[0].tolist(), names))


def find_licences(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``text_digest``, ``text_licence`` (the whole text is that licence, or null), ``notices``."""
    names = known_digests()
    digests = np.array(sorted(names))

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                whole, text, line = canonical_digests(part.column("text"))
                notices = [set() for _ in range(part.num_rows)]
                for i in np.flatnonzero(digests[np.minimum(np.searchsorted(digests, line), len(digests) - 1)] == line):
                    notices[text[i]].add(names[int(line[i])])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(whole), pa.array(map(sorted, notices), pa.list_(pa.string()))],
                                                 ["doc_id", "text_digest", "notices"])

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, text_digest long, notices array<string>")
    table = documents.sparkSession.createDataFrame(list(names.items()), "text_digest long, text_licence string")
    return rows.join(F.broadcast(table), "text_digest", "left").select("doc_id", "text_digest", "text_licence", "notices")


def licence_scan(spark, folder: str) -> DataFrame:
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
