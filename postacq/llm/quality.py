"""Quality rules for documents: counts of words, symbols and repetition, and how
much more a document resembles trusted documents than the whole corpus.

Every four consecutive bytes of a text are hashed to one of 65,536 buckets.  The
shares of the buckets over trusted documents and over all documents make two
multinomials.  A document's score is the mean logarithm of their ratio over its
n-grams, so long and short texts compare.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from postacq.llm.common import pieces, prepare, text_buffers
from postacq.session import stored

BUCKETS = 1 << 16
SIZE = 4

# Bytes of one text that are worked on at once.
PART = 1 << 20

# At most so many labelled documents are learned from.
SAMPLE = 20_000

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
# Bytes that start no character.
_INNER = bytes(range(0x80, 0xC0))

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Documents with fewer words, or a larger percentage of repeated ones, are
# rejected whatever they resemble.
LEAST_WORDS = 50
MOST_REPEATED = 50


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


@dataclass
class Model:
    """What each bucket adds to a score, and the lowest score to keep."""

    weights: np.ndarray
    threshold: float


def fit(documents: DataFrame, labels: DataFrame, trusted: Column, id: str = "doc_id", text: str = "text",
        sample: int = SAMPLE) -> Model:
    """Learn from the documents that ``labels`` has rows for.

    ``trusted`` is a condition on ``labels``: the documents where it is true are
    the target.  Rows where it is null are left out.  Of very many labels, the
    ``sample`` with the smallest hash of their ID are used.  The corpus side
    counts every document.  The threshold is the one that tells most labelled
    documents right, both kinds weighing the same, in the middle of the range
    that does so; documents that fail the base rules have no say in it.  Without
    labelled documents of both kinds no score is too low.
    """
    prepare(documents.sparkSession)
    known = labels.select(F.col(id).alias("id"), trusted.alias("trusted")).dropna()
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    learned = stored(texts.join(chosen, "id").select("text", "trusted"), "labelled-documents")
    target, corpus = _counts(learned.filter("trusted")), _counts(texts)
    # One more of each, so that no share is zero.
    weights = np.log((target + 1) / (target + 1).sum()) - np.log((corpus + 1) / (corpus + 1).sum())
    rated = _rated(learned, weights, ["trusted"]).filter(~base_failed()).select("trusted", "score").toArrow()
    return Model(weights, _threshold(rated["score"].to_numpy(), rated["trusted"].to_numpy()))


def judge(documents: DataFrame, model: Model, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The counts of every document, its score and whether to keep it.

    Words are runs of anything but ASCII white space.  ``word_chars`` are the
    characters in them, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    the lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words within any three in a row that occur twice.  ``base_failed`` marks short
    and repetitive documents; the others are ``kept`` if their score reaches the
    threshold.  A null text counts as empty; texts under four bytes score 0.  Each
    row is judged by itself, and columns other than the ID are left out.
    """
    prepare(documents.sparkSession)
    rated = _rated(documents.select(F.col(id).alias("id"), F.col(text).alias("text")), model.weights, ["id"])
    return rated.select(F.col("id").alias(id), *MEASURES, "score", base_failed().alias("base_failed"),
                        (~base_failed() & (F.col("score") >= model.threshold)).alias("kept"))


def _rated(documents: DataFrame, weights: np.ndarray, keep: list[str]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows = [(*counts(raw), score(raw, shared.value)) for raw in _texts(batch)]
            yield pa.record_batch([*[batch.column(c) for c in keep], *map(pa.array, zip(*rows))], [*keep, *MEASURES, "score"])

    kinds = [f"{c} {documents.schema[c].dataType.simpleString()}" for c in keep]
    return documents.mapInArrow(rate, ", ".join([*kinds, *[f"{m} long" for m in MEASURES], "score double"]))


def _counts(documents: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in pieces(batches, "text"):
            for raw in _texts(batch):
                for grams in buckets(raw):
                    np.add.at(found, grams, 1)
        there = np.flatnonzero(found)
        yield pa.record_batch([pa.array(there, pa.int32()), pa.array(found[there])], ["bucket", "n"])

    found = documents.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    data, offsets = text_buffers(batch.column("text"))
    for start, end in zip(offsets, offsets[1:]):
        yield data[start:end].tobytes()


def buckets(raw: bytes) -> Iterator[np.ndarray]:
    """The bucket of every four bytes in a row, part by part."""
    for start in range(0, len(raw) - SIZE + 1, PART):
        part = np.frombuffer(raw, np.uint8, min(PART + SIZE - 1, len(raw) - start), start).astype(np.uint32)
        grams = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        yield grams * np.uint32(0x9E3779B1) >> np.uint32(16)


def score(raw: bytes, weights: np.ndarray) -> float:
    total = sum(float(weights[grams].sum()) for grams in buckets(raw))
    return total / max(1, len(raw) - SIZE + 1)


def counts(raw: bytes) -> tuple[int, int, int, int, int]:
    """The values of ``MEASURES`` for one text."""
    words = _word_codes(raw)
    characters = len(raw.translate(None, SPACE + _INNER))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip(SPACE)]
    return len(words), characters, symbols, len(lines) - len(set(lines)), _repeated(words)


def _word_codes(raw: bytes) -> np.ndarray:
    """A number for each word, equal for equal words."""
    codes: dict[bytes, int] = {}
    out, start = [np.zeros(0, np.int64)], 0
    while start < len(raw):
        # Cut long texts at white space.
        space = re.compile(rb"[ \t-\r]").search(raw, start + PART)
        end = space.start() if space else len(raw)
        out.append(np.array([codes.setdefault(word, len(codes)) for word in raw[start:end].split()], np.int64))
        start = end
    return np.concatenate(out)


def _repeated(words: np.ndarray) -> int:
    """Words within three-word windows that occur more than once."""
    if len(words) < 4:
        return 0
    _, pairs = np.unique(words[:-1] * len(words) + words[1:], return_inverse=True)
    _, window, times = np.unique(pairs[:-1] * len(words) + words[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    hit = np.zeros(len(words), bool)
    for shift in range(3):
        hit[shift:len(again) + shift] |= again
    return int(hit.sum())


def _threshold(scores: np.ndarray, trusted: np.ndarray) -> float:
    """Scores from here on count as trusted."""
    good, bad = np.sort(scores[trusted]), np.sort(scores[~trusted])
    if not len(good) or not len(bad):
        return -np.inf
    cuts = np.unique(scores)
    right = np.searchsorted(bad, cuts) / len(bad) + 1 - np.searchsorted(good, cuts) / len(good)
    best = int(right.argmax())
    return float((cuts[best - 1] + cuts[best]) / 2) if best else float(cuts[0])
