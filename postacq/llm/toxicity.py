"""Toxicity scores from a string-kernel support vector machine.

Two words are alike when they share subsequences of three characters; each
character that lies between them lowers the weight.  So an insult with
letters put in, left out or spread by punctuation stays near its plain form.
Labels are known for documents only, so a document is as toxic as its most
toxic word, and training starts from the words that explain the labels.

The kernel is approximated from landmark words (Nyström).  As every landmark
is a weighted set of subsequences, the trained machine folds into one weight
per subsequence, and scoring needs no kernel evaluations.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from postacq.llm.common import pieces, prepare

# Longest subsequence, gaps included, and the weight lost to each gap.
SPAN = 6
DECAY = 0.5
CODES = 64
LANDMARKS = 300
# Words are scored in stretches of this many characters, half overlapping.
STRETCH = 32
CACHE_SIZE = 500_000

# Offsets of a subsequence's second and third character, and its weight.
GAPS = [(i, j, DECAY ** (j - 2)) for i in range(1, SPAN) for j in range(i + 1, SPAN)]


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For every pair of gaps: the word and the code of each subsequence, and
    their weight."""
    words = [f" {w} " for w in words]  # the ends count as characters
    text = "".join(words)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    # a-z have codes of their own, all others share the rest.
    codes = np.where((points >= 97) & (points < 123), points - 97, 26 + points % (CODES - 26))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    for second, third, weight in GAPS:
        at = np.flatnonzero(left > third)
        yield word[at], (codes[at] * CODES + codes[at + second]) * CODES + codes[at + third], weight


def norms(words: list[str]) -> np.ndarray:
    total = np.full(len(words), 1e-9)
    for word, _, weight in subsequences(words):
        total += weight ** 2 * np.bincount(word, minlength=len(words))
    return np.sqrt(total)


@dataclass
class Model:
    """Weights of subsequences, and the scale from a document's highest word
    to a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def words(self, words: list[str]) -> np.ndarray:
        """The machine's value for each word."""
        parts = [w if len(w) <= STRETCH else None for w in words]
        long = [i for i, p in enumerate(parts) if p is None]
        for i in long:
            parts[i] = words[i][:STRETCH]
        values = self._short(parts)
        for i in long:
            stretches = [words[i][k:k + STRETCH] for k in range(0, len(words[i]), STRETCH // 2)]
            values[i] = self._short(stretches).max()
        return values

    def _short(self, words: list[str]) -> np.ndarray:
        total = np.zeros(len(words))
        for word, code, weight in subsequences(words):
            total += weight * np.bincount(word, self.weights[code], minlength=len(words))
        return total / norms(words) + self.bias

    def probability(self, value: np.ndarray) -> np.ndarray:
        """Of a text whose highest word has this value.  Beyond the margin,
        1, words are all equally toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * np.minimum(value, 1) + self.offset, -30, 30)))


def units(text: str) -> list[str]:
    return text.lower().split()


def _landmark_table(landmarks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The row of each subsequence code (0: in no landmark), and its weight in
    every landmark."""
    found = [(word, code, np.full(len(word), weight)) for word, code, weight in subsequences(landmarks)]
    word, code, weight = (np.concatenate(x) for x in zip(*found))
    used, row = np.unique(code, return_inverse=True)
    rows = np.zeros(CODES ** 3, np.int32)
    rows[used] = np.arange(1, len(used) + 1)
    table = np.zeros((len(used) + 1, len(landmarks)))
    np.add.at(table, (row + 1, word), weight)
    return rows, table / norms(landmarks)


def _kernel(words: list[str], rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Kernel values between words and landmarks."""
    out = np.zeros((len(words), table.shape[1]))
    for start in range(0, len(words), 1000):
        part = words[start:start + 1000]
        for word, code, weight in subsequences(part):
            row = rows[code]
            use = row > 0
            word, row = word[use], row[use]
            if len(word):
                first = np.flatnonzero(np.concatenate([[True], np.diff(word) > 0]))
                out[start + word[first]] += weight * np.add.reduceat(table[row], first, axis=0)
    return out / norms(words)[:, None]


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 20) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps;
    the last column of ``x`` is constant."""
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        active = y * (x @ beta) < 1
        xa = x[active] * cost[active, None]
        new = np.linalg.solve(np.eye(len(beta)) + xa.T @ x[active], xa.T @ y[active])
        if np.allclose(new, beta, atol=1e-6):
            break
        beta = new
    return beta


def _scale(value: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from values to labels."""
    x, beta = np.column_stack([value, np.ones(len(value))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (label - p)) - 1e-2 * beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), gradient)
        beta = beta + np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def _association(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float) -> np.ndarray:
    """Log-likelihood ratio of each word's counts of texts against the same
    frequency under both labels; negative if clean texts have it more."""
    both = toxic + clean
    expected = both * n_toxic / (n_toxic + n_clean), both * n_clean / (n_toxic + n_clean)
    parts = [n * np.log(np.maximum(n, 1e-9) / np.maximum(e, 1e-9)) for n, e in zip((toxic, clean), expected)]
    return np.where(toxic > expected[0], 2, -2) * (parts[0] + parts[1])


def _without_copies(bags: list[np.ndarray], n_words: int) -> list[int]:
    """Texts that are not near copies of earlier ones: else all words of a
    toxic text with many copies would look toxic.  Three triples of minimum
    hashes are compared."""
    ranks = np.random.default_rng(7).permuted(np.tile(np.arange(n_words), (9, 1)), axis=1)
    known: set[tuple] = set()
    kept = []
    for i, bag in enumerate(bags):
        least = ranks[:, bag].min(axis=1).tolist() if len(bag) else [-1] * 9
        bands = {(k, *least[k:k + 3]) for k in (0, 3, 6)}
        if known.isdisjoint(bands):
            kept.append(i)
        known |= bands
    return kept


def _word_places(texts: Iterable[str]) -> tuple[list[str], list[np.ndarray], np.ndarray]:
    """The sorted words of over two letters, each text's places among them, and
    whether a text has other words or none.  Texts are read one by one."""
    index: dict[str, int] = {}
    places, others = [], []
    for text in texts:
        bag = set(units(text or ""))
        places.append(np.array([index.setdefault(w, len(index)) for w in bag if len(w) > 2], np.int32))
        others.append(len(places[-1]) < len(bag) or not bag)
    words = sorted(index)
    rank = np.zeros(len(words), np.int32)
    rank[[index[w] for w in words]] = np.arange(len(words))
    return words, [rank[p] for p in places], np.array(others, bool)


def train(texts: Iterable[str], labels: list[int], share: float | None = None, clean_words: int = 16_000) -> Model:
    """Fit the model to labelled texts.

    ``share`` is the share of toxic texts among those to be scored (default:
    as in the sample).  Words that toxic texts have more often than chance
    allows are the toxic examples; the ``clean_words`` most frequent others
    are the clean ones.  With one label only, or no such word, every text
    gets the same score, near the share of toxic texts.
    """
    label = np.array(labels, float)
    n_toxic, n_clean = label.sum(), (1 - label).sum()
    rate = share if share is not None else (n_toxic + 0.5) / (len(label) + 2)
    constant = Model(np.zeros(CODES ** 3), 0.0, 0.0, float(np.log(rate / (1 - rate))))
    words, places, others = _word_places(texts)
    if not n_toxic or not n_clean or not words:
        return constant
    kept = _without_copies(places, len(words))
    toxic, clean = ([i for i in kept if labels[i] == y] for y in (1, 0))
    seen = np.column_stack([np.bincount(np.concatenate([places[i] for i in side] or [places[0][:0]]), minlength=len(words))
                            for side in (toxic, clean)]).astype(float)
    telling = _association(seen[:, 0], seen[:, 1], len(toxic), len(clean))
    # Chance alone gives the highest of n words about 2 log n.
    bad = np.flatnonzero(telling > 2 * np.log(len(words)) + 4)
    if not len(bad):
        return constant
    bad = bad[np.argsort(-telling[bad], kind="stable")]
    # Words that go along with toxic texts are neither.
    unclear = telling > np.log(len(words))
    good = np.flatnonzero(~unclear)
    good = good[np.argsort(-seen[good].sum(axis=1), kind="stable")][:clean_words]
    # The later passes add the clean words that the one before takes for toxic.
    wrong = good[:0]
    for _ in range(3):
        near = [*wrong[:LANDMARKS // 3], *good[:LANDMARKS // 3]]
        landmarks = [words[i] for i in dict.fromkeys([*bad[:LANDMARKS // 3], *near])]
        rows, table = _landmark_table(landmarks)
        values, vectors = np.linalg.eigh(_kernel(landmarks, rows, table))
        keep = values > 1e-6 * values.max()
        root = vectors[:, keep] / np.sqrt(values[keep])
        chosen = np.concatenate([bad, good])
        x = _kernel([words[i] for i in chosen], rows, table) @ root
        x = np.column_stack([x, np.ones(len(x))])
        y = np.repeat([1.0, -1.0], [len(bad), len(good)])
        cost = np.sqrt(seen[chosen].sum(axis=1))
        for side in (y > 0, y < 0):
            cost[side] *= 0.5 * len(chosen) / max(cost[side].sum(), 1e-9)
        beta = _svm(x, y, 10 * cost)
        weights = np.zeros(CODES ** 3)
        weights[rows > 0] = (table @ (root @ beta[:-1]))[rows[rows > 0]]
        model = Model(weights, float(beta[-1]), 1.0, 0.0)
        found = np.concatenate([model.words(words[i:i + 20_000]) for i in range(0, len(words), 20_000)])
        wrong = np.setdiff1d(np.flatnonzero((found > -0.3) & (seen[:, 1] > 0) & ~unclear), bad)
        wrong = wrong[np.argsort(-found[wrong] * np.sqrt(seen[wrong, 1]), kind="stable")][:clean_words // 4]
        good = np.concatenate([good, np.setdiff1d(wrong, good)])
    top = np.array([found[p].max(initial=-np.inf) for p in places])
    top = np.minimum(np.where(others, np.maximum(top, model.bias), top), 1)
    weight = np.where(label > 0, rate / n_toxic, (1 - rate) / n_clean) * len(label)
    model.slope, model.offset = _scale(top, label, weight)
    return model


def fit(documents: DataFrame, labels: DataFrame, usable: Column | None = None, id_column: str = "doc_id",
        text_column: str = "text", label_column: str = "toxic", per_label: int = 3000, max_chars: int = 20_000) -> Model:
    """Fit the model to at most ``per_label`` texts of each label, none longer
    than ``max_chars`` characters, picked by a hash of their IDs.

    ``usable`` is a condition on the ID column.  Rows without an ID or label
    are not used.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    known = known.filter("id is not null and label in (0, 1)")
    if usable is not None:
        known = known.join(labels.filter(usable).select(F.col(id_column).alias("id")).distinct(), "id", "left_semi")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = texts.filter(F.length("text") <= max_chars)
    sizes = texts.select("id").join(known, "id")
    picked = [sizes.filter(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(per_label) for y in (0, 1)]
    chosen = F.broadcast(picked[0].unionAll(picked[1]).dropDuplicates(["id"]))
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    share = share if 0 < share < 1 else None

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("label", pa.int32())]))
        model = train((t.as_py() for t in sample["text"]), sample["label"].to_pylist(), share)
        yield pa.record_batch([pa.array([pickle.dumps(model)])], ["model"])

    # The sample is bounded; one task learns from it, and the driver gets the model.
    prepare(documents.sparkSession)
    sample = texts.join(chosen, "id").repartition(1).sortWithinPartitions("id").select("text", "label")
    found = sample.mapInArrow(learn, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else train([], [], share)


class _Rater:
    """Scores texts batch by batch and remembers the words' values."""

    def __init__(self, model: Model):
        self.model, self.known = model, {}

    def rate(self, texts: pa.Array) -> tuple[np.ndarray, list[str | None]]:
        """Each text's score and the word that decides it."""
        bags = [units(t or "") for t in texts.to_pylist()]
        new = set().union(*bags)
        if len(self.known) + len(new) > CACHE_SIZE:
            self.known.clear()
        new = list(new - self.known.keys())
        if new:
            self.known.update(zip(new, self.model.words(new).tolist()))
        worst = [max(bag, key=self.known.__getitem__, default=None) for bag in bags]
        top = np.array([self.model.bias if w is None else self.known[w] for w in worst])
        return self.model.probability(top), worst


def score(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the ID column, ``score`` from 0 to 1 and
    ``worst``, the word that decides it.  Whole texts count; a text without
    words (null, empty or blank) has the score of a word unlike any other."""
    prepare(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rater = _Rater(shared.value)
        for batch in pieces(batches, "text", 2 << 20):
            scores, worst = rater.rate(batch.column("text"))
            yield pa.record_batch([batch.column("id"), pa.array(scores), pa.array(worst, pa.string())], ["id", "score", "worst"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(rate, f"id {kind}, score double, worst string").withColumnRenamed("id", id_column)


def remove_toxic(documents: DataFrame, model: Model, text_column: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents, all columns kept, that score below ``limit``.  Each row
    is judged by its own text, whatever its ID."""
    prepare(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rater = _Rater(shared.value)
        for batch in pieces(batches, text_column, 2 << 20):
            yield batch.filter(pa.array(rater.rate(batch.column(text_column))[0] < limit))

    return documents.mapInArrow(keep, documents.schema)
