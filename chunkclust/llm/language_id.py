"""Language identification that labels every word of code-switched text.

A linear-chain conditional random field scores each word by its affixes, its
character trigrams and the word itself (the lexicon), and learns how readily
text passes from one language to another.  Forward-backward gives each word's
probabilities; a text's language is the one with the largest mean over its
words that hold letters.

Null texts and texts without letters get the language ``und`` with score 0
and no shares.  Repeated rows get equal results; an empty table gives an
empty result; the input's other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.llm.crf import ChainCRF, Groups
from chunkclust.llm.text import SpanHasher, documents, slices, utf8, word_bounds

UNKNOWN = "und"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(0xC3, 0x100)]] = True


def _word_features(texts: pa.Array, bits: int) -> tuple[Groups, np.ndarray, np.ndarray]:
    """Feature groups of all words, each text's offset, and which words hold letters."""
    data, off = utf8(pc.utf8_lower(texts.cast(pa.large_string())))
    starts, ends, words = word_bounds(data, off)
    span = SpanHasher(data)
    drop = np.uint64(64 - bits)
    groups: Groups = [((span(starts, ends) >> drop).astype(np.int64), None)]
    for n in (2, 4):
        head, tail = np.minimum(starts + n, ends), np.maximum(ends - n, starts)
        groups.append(((span(starts, head) * np.uint64(3) >> drop).astype(np.int64), None))
        groups.append(((span(tail, ends) * np.uint64(5) >> drop).astype(np.int64), None))
    counts = np.maximum(ends - starts - 2, 0)
    at = np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
    wide = data.astype(np.uint32)
    code = wide[at] | wide[at + 1] << np.uint32(8) | wide[at + 2] << np.uint32(16) if len(at) else wide[:0]
    groups.append(((code * np.uint32(2654435761) >> np.uint32(32 - bits)).astype(np.int64), counts))
    letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
    return groups, words, letters[ends] > letters[starts]


def train(labelled: DataFrame, docs_per_language: int = 250, words_per_doc: int = 80, max_languages: int = 200,
          seed: int = 7) -> ChainCRF:
    """Fits the model on a bounded sample of (doc_id, text, lang) rows.

    At most about ``docs_per_language`` texts of each of the
    ``max_languages`` commonest languages are taken, chosen by a hash of
    doc_id, and ``words_per_doc`` consecutive words of each.  Their pieces
    are shuffled into sequences that switch language, so that transitions
    are learned too.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = (labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect())
    if not sizes:
        return ChainCRF([])
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, docs_per_language / r["count"])])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    start = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.greatest(F.lit(1), F.size("w") - words_per_doc))
    rows = (labelled.where(draw < share[F.col("lang")]).select("doc_id", "lang", words.alias("w"))
            .select("doc_id", "lang", F.slice("w", (start + 1).cast("int"), words_per_doc).alias("w")).collect())
    labels = sorted(r.lang for r in sizes)
    number = {x: i for i, x in enumerate(labels)}
    rng = np.random.default_rng(seed)
    pieces = []
    for r in sorted(rows, key=lambda r: (str(r.doc_id), r.lang, r.w)):
        a = 0
        while a < len(r.w):
            b = a + int(rng.integers(4, 30))
            pieces.append((r.w[a:b], number[r.lang]))
            a = b
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    runs = [pieces[i:i + 6] for i in range(0, len(pieces), 6)]
    model = ChainCRF(labels)
    groups, off, _ = _word_features(pa.array([" ".join(w for p, _ in run for w in p) for run in runs]), model.bits)
    truth = np.array([lang for run in runs for p, lang in run for _ in p], np.int64)
    return model.fit(groups, truth, off) if len(truth) else model


def word_probabilities(model: ChainCRF, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of every word of the texts, each text's offset, and which words hold letters."""
    groups, off, lettered = _word_features(texts, model.bits)
    return model.marginals(model.emissions(groups), off), off, lettered


def text_shares(model: ChainCRF, texts: pa.Array) -> np.ndarray:
    """Mean probability of each language over the words of each text; a row of zeros where no letter is."""
    out = np.zeros((len(texts), len(model.labels)))
    if not model.labels:
        return out
    p, off, lettered = word_probabilities(model, texts)
    sums = np.concatenate((np.zeros((1, p.shape[1])), np.cumsum(p * lettered[:, None], axis=0)))
    n = np.concatenate(([0], np.cumsum(lettered)))
    n = n[off[1:]] - n[off[:-1]]
    some = n > 0
    out[some] = ((sums[off[1:]] - sums[off[:-1]])[some]) / n[some, None]
    # Signs beyond ASCII may look like letters above; only texts with no other letters need the slow test.
    plain = pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False).to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(some & ~plain):
        if not any(c.isalpha() for c in texts[i].as_py()):
            out[i] = 0
    return out


def identify(docs: DataFrame, model: ChainCRF) -> DataFrame:
    """Adds lang_pred, score and lang_shares (languages with 5 % of the text or more) to (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.labels, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch):
                shares = np.clip(text_shares(model, part.column("text")), 0, 1)
                score = shares.max(axis=1, initial=0)
                best = np.where(score > 0, shares.argmax(axis=1) if model.labels else 0, len(model.labels))
                mixed = [[(names[j], float(s[j])) for j in np.flatnonzero(s >= 0.05)] for s in shares]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score),
                     pa.array(mixed, pa.map_(pa.string(), pa.float64()))],
                    ["doc_id", "lang_pred", "score", "lang_shares"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        label, f"doc_id {kind}, lang_pred string, score double, lang_shares map<string,double>")


def _held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never sees a third of them.

    ``held_out`` marks that third, on which the accuracy can be measured.
    """
    docs = documents(spark, folder, "doc_id", "text", "lang")
    model = train(docs.where(~_held_out()))
    found = identify(docs, model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "lang_shares")


def keep_identified(docs: DataFrame, model: ChainCRF, min_score: float = 0.3) -> DataFrame:
    """Rows of ``docs`` with letters and a language that covers ``min_score`` of the text; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shares = text_shares(shared.value, part.column("text"))
                yield part.filter(pa.array(shares.max(axis=1, initial=0) >= min_score))

    return docs.mapInArrow(keep, docs.schema)
