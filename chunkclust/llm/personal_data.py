"""Personal data in texts: exact patterns, and a tagger for what they miss.

Patterns find emails, IP addresses, payment cards and phone numbers.  A
linear-chain conditional random field over word shapes then tags every word
of every text, and adds spans in other spellings:
phone numbers without a country code, written-out email addresses, cards with
unusual grouping.  It is trained from a small labelled table.

Null and empty texts have no spans.  Repeated rows get equal results; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase, digits
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chunkclust.llm.crf import ChainCRF, Groups
from chunkclust.llm.text import WORD, documents, slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: Labelled examples, all made up: ``{kind|span}`` marks personal data.
EXAMPLES = """
Write to {email|jane.roe (at) example (dot) com} before noon
mail {email|sam [at] mail [dot] example [dot] org} or call the office
contact {email|li.wei(at)example.net} for the list
her address is {email|kim_89 at example dot com} since May
the old form {email|no.reply@example.com} still works
ask {email|ana@localhost} about the logs
write to {email|jane at example dot com} for help
reach {email|peter.long at mail dot example dot net} about it
Call {phone|(212) 555-0147} after six
phone {phone|555-0182} and ask for Mary
tel. {phone|020 7946 0958} in the evening
reach us at {phone|0049 30 901820} or by post
fax {phone|+44 20 7946 0321} on weekdays
mobile {phone|07700 900461} is off today
her number is {phone|212-555-0139} ext
ring {phone|(0) 30 5550 1234} now
numero {phone|01 99 00 12 34} le soir
Telefon {phone|030/5550199} im Haus
the server {ip|10.0.0[.]5} answered late
host {ip|192.0.2.17:8080} was down
from {ip|198.51.100.7} to the north
card {card|4111 1111 1111 1111} was charged
paid by {card|3782 822463 10005} in March
Visa {card|4111.1111.1111.1111} expired
Karte {card|5555-5555-5555-4444} gesperrt
the order 473696257 was shipped on 2024-03-18
version 2.0 of the program and 3.14 of the other
see pages 12 to 19 and table 4.2
in 1998 the town had 12,500 people
it cost 49.99 or 1,200.00 in all
chapter 3 section 12.4.1 line 77
at 10:45 on 12/05/2021 the train left
a key 9f86d081884c7d659a2feaa0c55ad015 was found
id 810992847249404 in the log of 2020
token = "04dbebab91ab85687d33eeaa" here
The licence, version 3 or later
we met at home at 7 and left at 9
part no. 88213-A and 4410-77 are sold out
score 3-2 after 90 minutes
item 0815 at row 17 of 200
la page 14 du tome 2 en 1875
Seite 21 bis 35 im Jahr 1910
look at the dot on the map and at the line
they laughed at him. Then all was quiet at last.
of&&& the,%%% end.*** at%%% it!! a$$$ to###
""".strip().split("\n")

_WORD = re.compile(WORD)
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_SPELLED = re.compile(r"[\w.%+-]+\s*(@|[(\[{]\s*at\s*[)\]}]|\sat\s)\s*[\w-]+(\s*(\.|[(\[{]\s*dot\s*[)\]}]|\sdot\s)\s*[\w-]+)+", re.I)
_SIGN = re.compile(r"[^A-Za-z0-9]")
_RUN = re.compile(r"([xX])\1+")
_CLASSES = {ord(c): to for chars, to in ((ascii_lowercase, "x"), (ascii_uppercase, "X"), (digits, "9")) for c in chars}
_EDGE = ".,;:!?\"'<>|*$%&#="


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[Span]:
    """Each address holds one at sign, so each sign is tried once, in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        host = _HOST.match(text, at) if start < at else None
        free = host.end() if host else at + 1
        if host:
            yield "email", start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by kind and start."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _shape(word: str) -> str:
    return _RUN.sub(r"\1", word[:40].translate(_CLASSES))


@lru_cache(maxsize=1 << 17)
def _word_keys(word: str) -> bytes:
    """Hashes of a word's shape, its short shape, the plain word, and its digits and signs."""
    shape, n, signs = _shape(word), 0, ""
    if not (word.isascii() and word.isalpha()):
        n, signs = len(_digits(word)), "".join(sorted(set(_SIGN.findall(word))))
    keys = shape, re.sub(r"9+", "9", shape) if n else shape, "" if n else word.lower()[:40], str(n), f"{signs}|{min(n, 9)}"
    return pack("=5I", *(zlib.crc32(k.encode("utf-8", "replace")) for k in keys))


def _features(sentences: list[list[str]], bits: int) -> tuple[Groups, np.ndarray]:
    """Shapes of a word and its neighbours, the plain neighbours, and its digits and signs."""
    off = np.concatenate(([0], np.cumsum([len(s) for s in sentences]))).astype(np.int64)
    keys = np.frombuffer(b"".join([_word_keys(w) for s in sentences for w in s]), np.uint32).reshape(-1, 5).astype(np.uint64)
    shape, short, plain, digits, signs = np.ascontiguousarray(keys.T)
    inner = off[(off > 0) & (off < len(keys))]

    def neighbour(values: np.ndarray, step: int) -> np.ndarray:
        out = np.zeros_like(values)
        if step < 0:
            out[1:] = values[:-1]
            out[inner] = 0
        else:
            out[:-1] = values[1:]
            out[inner - 1] = 0
        return out

    before, after = neighbour(shape, -1), neighbour(shape, 1)
    features = ((shape,), (short,), (before, short), (short, after), (before, shape, after), (plain,),
                (neighbour(plain, -1), short), (neighbour(plain, 1), short), (digits,), (signs,))
    groups: Groups = []
    for i, parts in enumerate(features, 1):
        h = np.full(len(keys), i, np.uint64)
        for part in parts:
            h = (h ^ part) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(32)
        groups.append(((h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64), None))
    return groups, off


def train_tagger(examples: list[str] = EXAMPLES) -> ChainCRF:
    """The tagger, fitted to marked examples; the same examples give the same model."""
    model = ChainCRF(["", *KINDS])
    sentences, truth = [], []
    for line in examples:
        words = []
        for part in re.findall(r"\{\w+\|[^}]*\}|[^{]+", line):
            m = re.fullmatch(r"\{(\w+)\|(.*)\}", part)
            inner = _WORD.findall(m[2] if m else part)
            words += inner
            truth += [model.labels.index(m[1]) if m else 0] * len(inner)
        sentences.append(words)
    groups, off = _features(sentences, model.bits)
    return model.fit(groups, np.array(truth), off, epochs=60)


def _plausible(kind: str, found: str) -> bool:
    d = _digits(found)
    return {"email": bool(_SPELLED.fullmatch(found)),
            "ip": len(d) >= 4 and all(int(p[:4]) < 256 for p in re.findall(r"[0-9]+", found)[:4]) and len(re.findall(r"[0-9]+", found)) >= 4,
            "card": 13 <= len(d) <= 19 and passes_luhn(d),
            "phone": 7 <= len(d) <= 15 and bool(re.search(r"[0-9][^0-9]+[0-9]", found))}[kind]


def tagged_spans(model: ChainCRF, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text; it reads every word."""
    groups, off = _features([_WORD.findall(text) for text in texts], model.bits)
    path = model.viterbi(model.emissions(groups), off)
    out: list[list[Span]] = [[] for _ in texts]
    tagged = np.concatenate(([0], np.cumsum(path > 0)))
    for i in np.flatnonzero(tagged[off[1:]] > tagged[off[:-1]]):
        text, labels = texts[i], path[off[i]:off[i + 1]]
        words = [m.span() for m in _WORD.finditer(text)]
        cuts = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
        for j, k in zip(cuts, cuts[1:]):
            if not labels[j]:
                continue
            a, b = words[j][0], words[k - 1][1]
            found = text[a:b]
            a, b = a + len(found) - len(found.lstrip(_EDGE)), b - len(found) + len(found.rstrip(_EDGE))
            if a < b and _plausible(model.labels[labels[j]], text[a:b]):
                out[i].append((model.labels[labels[j]], a, b))
    return out


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find_personal_data(docs: DataFrame, model: ChainCRF) -> DataFrame:
    """All spans of every (doc_id, text) row, with the counts and the hash of the pattern spans.

    Tagged spans that touch a pattern span are left out; pattern spans stay
    as they are.  Offsets count code points, ends are exclusive.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                base = [pattern_spans(t) for t in texts]
                more = [[s for s in new if all(s[2] <= a or b <= s[1] for _, a, b in old)]
                        for new, old in zip(tagged_spans(shared.value, texts), base)]
                counts = [pa.array([sum(s[0] == k for s in old) for old in base], pa.int64()) for k in KINDS]
                digest = [hashlib.sha256(_joined(old).encode()).hexdigest() for old in base]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *counts, pa.array(digest, pa.string()),
                     pa.array([_joined(a + b) for a, b in zip(base, more)], pa.string())],
                    ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, {counts}, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(documents(spark, folder, "doc_id", "text"), train_tagger())
