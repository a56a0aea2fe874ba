"""Quality rules: counts per text, and how far its make-up lies from its language's.

Every language of the corpus gets a reference: the shares of character
classes and of its common words over all its texts.  A word is common if it
makes up 0.4 % or more of a language's words, so a language has 250 at most.  A
text is kept when, for some language, the Jensen-Shannon distances of its own
shares to both stay within their limits.  Short texts have noisy shares, so the limit widens for them
and texts under ``min_words`` are not judged by it.

A null text counts as empty and fails the base rules.  Texts without a
language help no reference but are judged like all others.  Repeated rows get
equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.llm.set_join import save
from chunkclust.llm.text import SpanHasher, documents, shingles, slices, utf8, word_bounds

SYMBOLS = b"#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "space", "stop", "mark", "symbol", "other")
_CLASS = np.full(256, CLASSES.index("other"), np.uint8)
for _name, _bytes in (("lower", bytes(range(97, 123))), ("upper", bytes(range(65, 91))), ("digit", b"0123456789"),
                      ("space", b" \t\n\v\f\r"), ("stop", b".,;:'-"), ("mark", b"!?\"()"),
                      ("symbol", b"#*$%&|<>@[]{}=+_/\\^~`")):
    _CLASS[list(_bytes)] = CLASSES.index(_name)
_CLASS[0x80:0xC0] = 255  # continuation bytes: the first byte stands for the character


def _hist(owner: np.ndarray, kind: np.ndarray, rows: int, kinds: int) -> np.ndarray:
    return np.bincount(owner * kinds + kind, minlength=rows * kinds).reshape(rows, kinds)


def _class_counts(data: np.ndarray, off: np.ndarray) -> np.ndarray:
    n = len(off) - 1
    owner = np.repeat(np.arange(n) * len(CLASSES), np.diff(off))
    kind = _CLASS[data]
    whole = kind != 255
    return np.bincount(owner[whole] + kind[whole], minlength=n * len(CLASSES)).reshape(n, len(CLASSES))


class Reference(NamedTuple):
    """Make-up of a language: counts of character classes and of common words; all other words count last."""

    classes: np.ndarray
    words: np.ndarray  # ascending hashes
    counts: np.ndarray


def language_references(docs: DataFrame, share: float = 0.004) -> dict[str, Reference]:
    """References of all languages of (text, lang), counted over whole texts.

    Words are counted per batch before they are shuffled.  Only the common
    words of each language, ``1 / share`` at most, come to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(pc.is_valid(batch.column("lang"))), limit=8 << 20):
                data, off = utf8(part.column("text"))
                starts, ends, words = word_bounds(data, off)
                h, classes = SpanHasher(data)(starts, ends), _class_counts(data, off)
                lang = part.column("lang").dictionary_encode()
                code = lang.indices.to_numpy()
                for c, name in enumerate(lang.dictionary.to_pylist()):
                    found, n = np.unique(h[np.repeat(code == c, np.diff(words))], return_counts=True)
                    rows = (("class", np.arange(len(CLASSES)), classes[code == c].sum(axis=0)), ("word", found.view(np.int64), n), ("all", [0], [n.sum()]))
                    for kind, item, times in rows:
                        yield pa.RecordBatch.from_arrays([pa.array([name] * len(item), pa.string()), pa.array([kind] * len(item), pa.string()),
                                                          pa.array(item, pa.int64()), pa.array(times, pa.int64())], ["lang", "kind", "item", "n"])

    counts = docs.select("text", "lang").mapInArrow(count, "lang string, kind string, item long, n long") \
        .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    counts = save(counts, "language-counts")
    total = counts.where("kind = 'all'").select("lang", F.col("n").alias("total"))
    found: dict[str, dict[str, dict[int, int]]] = {}
    # One row per language, so no language's words meet in one task.
    for r in counts.join(F.broadcast(total), "lang").where((F.col("kind") != "word") | (F.col("n") >= share * F.col("total"))).collect():
        found.setdefault(r.lang, {}).setdefault(r.kind, {})[r["item"]] = r.n
    out = {}
    for lang, kinds in sorted(found.items()):
        words = np.array(list(kinds.get("word", {})), np.int64).view(np.uint64)
        n = np.array(list(kinds.get("word", {}).values()), np.int64)
        order = np.argsort(words)
        out[lang] = Reference(np.array([kinds["class"][i] for i in range(len(CLASSES))]), words[order], np.append(n[order], kinds["all"][0] - n.sum()))
    return out


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of p to the histogram q."""
    p = p / np.maximum(p.sum(axis=1, keepdims=True), 1)
    q = q / max(q.sum(), 1)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _repeated(h: np.ndarray, words: np.ndarray, window: int = 8) -> np.ndarray:
    """Per text, words that lie in a window of eight words found twice or more in it."""
    n = np.diff(words)
    owner = np.repeat(np.arange(len(n)), np.maximum(n - window + 1, 0))
    long = np.flatnonzero(n >= window)
    out = np.zeros(len(n), np.int64)
    if not len(long):
        return out
    value, off = shingles(h, words, window)
    full = np.repeat(n >= window, np.diff(off))
    value = value[full] ^ (owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(value, kind="stable")
    same = np.zeros(len(value) + 1, bool)
    same[1:-1] = value[order][1:] == value[order][:-1]
    twice = order[same[1:] | same[:-1]]
    at = words[owner[twice]] + twice - (np.cumsum(np.maximum(n - window + 1, 0)) - np.maximum(n - window + 1, 0))[owner[twice]]
    cover = np.zeros(len(h) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + window, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))
    return covered[words[1:]] - covered[words[:-1]]


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _nearest(classes: np.ndarray, h: np.ndarray, owner: np.ndarray, references: list[Reference],
             limits: tuple[float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Distances of characters and words to the one reference that keeps best within both limits."""
    rows = len(classes)
    best = np.zeros((2, rows)) if not references else np.full((2, rows), np.inf)
    common = np.unique(np.concatenate([r.words for r in references])) if references else np.zeros(0, np.uint64)
    at = np.searchsorted(common, h)
    at[np.append(common, np.uint64(0))[at] != h] = len(common)
    limit = np.array(limits)[:, None]
    for r in references:
        rank = np.full(len(common) + 1, len(r.words))
        rank[np.searchsorted(common, r.words)] = np.arange(len(r.words))
        found = np.stack((_distance(classes, r.classes), _distance(_hist(owner, rank[at], rows, len(r.words) + 1), r.counts)))
        best = np.where((found - limit).max(axis=0) < (best - limit).max(axis=0), found, best)
    return best[0], best[1]


def measure(texts: pa.Array, references: list[Reference], limits: tuple[float, float] = (0.15, 0.4)) -> dict[str, np.ndarray]:
    """Counts of every text and its distances to the nearest language reference, for characters and for words."""
    data, off = utf8(texts)
    starts, ends, words = word_bounds(data, off)
    h = SpanHasher(data)(starts, ends)
    n = np.diff(words)
    point = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = np.concatenate(([0], np.cumsum(point[ends] - point[starts])))
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    signs = np.concatenate(([0], np.cumsum(symbol[data])))
    by_class, by_word = _nearest(_class_counts(data, off), h, np.repeat(np.arange(len(n)), n), references, limits)
    return {"n_words": n, "word_chars": chars[words[1:]] - chars[words[:-1]], "n_symbols": signs[off[1:]] - signs[off[:-1]],
            "n_dup_lines": np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64),
            "n_repeat_words": _repeated(h, words), "class_distance": by_class, "word_distance": by_word}


def score_quality(docs: DataFrame, references: dict[str, Reference], min_words: int = 50,
                  max_class_distance: float = 0.15, max_word_distance: float = 0.4) -> DataFrame:
    """Counts, distances and verdict of every (doc_id, text) row.

    The limits hold for long texts and widen by ``1 / sqrt(n_words)``, the
    size of the sampling noise in a histogram of that many words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(list(references.values()))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names = ["doc_id", *counts, "base_failed", "kept", "class_distance", "word_distance"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                m = measure(part.column("text"), shared.value, (max_class_distance, max_word_distance))
                n = m["n_words"]
                failed = (n < 20) | (100 * m["n_repeat_words"] > 30 * n)
                slack = 1 / np.sqrt(np.maximum(n, 1))
                near = (m["class_distance"] <= max_class_distance + slack) & (m["word_distance"] <= max_word_distance + slack)
                columns = [*(m[c].astype(np.int64) for c in counts), failed, ~failed & (near | (n < min_words)),
                           m["class_distance"], m["word_distance"]]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in counts)
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {longs}, base_failed boolean, kept boolean, class_distance double, word_distance double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, against references of the whole corpus."""
    docs = documents(spark, folder, "doc_id", "text", "lang")
    return score_quality(docs, language_references(docs))
