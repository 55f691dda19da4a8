"""Near-duplicate documents by an inverted join over MinHash signatures.

A document is its set of word shingles.  Each of ``COORDINATES`` hash
functions gives the smallest hash in the set, and the document is posted
under every pair of coordinate and value.  Sets with a Jaccard similarity of
0.8 agree in fewer than ``MATCHES`` coordinates once in a million pairs, so
two documents that may be linked share one of their rarest postings, and the
frequent ones are skipped.  Links are confirmed on the full sets.

Equal sets are one document here, and a group of near copies is compared with
few of its members first: documents that are already connected need no
further comparison.  What long posting lists still hold after that is compared
in blocks: finer signatures, which tell similarities of 0.6 and 0.8 apart, pick
the likely links, and only those that connect something new leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from postacq.llm.common import mix, pieces, prepare, text_buffers, word_hashes
from postacq.llm.components import components
from postacq.session import stored

COORDINATES = 40
MATCHES = 19

# Comparisons with one member per posting list before all the rest.
ROUNDS = 3

# Longer posting lists are compared in blocks of so many documents.
LIST = 40
BLOCK = 2048

# Finer signatures: one byte for each of 256 hash functions.  At a similarity
# of 0.8 they differ too often once in a million pairs.
FINE = 256
FINE_MATCHES = 174

WORD = np.ones(256, bool)
WORD[[32, *range(9, 14)]] = False

_FACTORS = np.random.default_rng(11).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes end to end, and
    where each text's start.  At most 4096 texts: a hash keeps 52 bits."""
    data, offsets = text_buffers(texts)
    rows, _, _, hashes = word_hashes(data, offsets, WORD)
    counts = np.bincount(rows, minlength=len(texts))
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(rows))
    total = np.minimum(left, words).astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    for k in range(words):
        part = padded[k:k + len(rows)] * np.uint64(0x9E3779B97F4A7C15 * (2 * k + 1) % 2**64 | 1)
        total += np.where(left > k, mix(part), np.uint64(0))
    full = (left >= words) | (left == counts[rows])
    keys = (rows[full].astype(np.uint64) << np.uint64(52)) | (mix(total[full]) >> np.uint64(12))
    keys.sort()
    keys = keys[np.concatenate([[True], np.diff(keys) > 0])] if len(keys) else keys
    starts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(52)) if len(texts) < 4096 else \
        np.append(np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << np.uint64(52)), len(keys))
    return keys & np.uint64(2**52 - 1), starts


def _sketch(documents: DataFrame, words: int) -> DataFrame:
    """Per document the size of its set, a 128-bit digest of it and its
    postings (coordinate and value in one number; none for an empty set)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            hashes, starts = shingle_sets(batch.column("text"), words)
            sizes = np.diff(starts)
            some = np.flatnonzero(sizes)
            postings = np.zeros((len(some), COORDINATES), np.int64)
            digests = np.zeros((2, batch.num_rows), np.int64)
            if len(some):
                for k, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat((mix_fast(hashes, factor)), starts[some])
                    postings[:, k] = least.astype(np.int64) | (k << 32)
                for k in (0, 1):
                    digests[k, some] = np.add.reduceat(mix(hashes + np.uint64(k)), starts[some]).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, COORDINATES, 0))])
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests[0]), pa.array(digests[1]),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(postings.ravel()))],
                                  ["id", "size", "d1", "d2", "postings"])

    return documents.mapInArrow(sketch, "id long, size long, d1 long, d2 long, postings array<long>")


def _fine_signatures(sets: DataFrame) -> DataFrame:
    factors = np.random.default_rng(12).integers(0, 2**63, FINE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for shingles in batch.column("shingles"):
                hashes = np.frombuffer(shingles.as_buffer(), np.uint64)
                least = np.array([(hashes * f).min() for f in factors])
                out.append((mix(least) & np.uint64(255)).astype(np.uint8).tobytes())
            yield batch.append_column("fine", pa.array(out, pa.binary()))

    return sets.select("id", "shingles").mapInArrow(build, "id long, shingles binary, fine binary")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two full sets, sorted, have enough in common."""
    both = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
    return 100 * both >= percent * (len(x) + len(y) - both)


def _links_within(table: pa.Table, percent: int) -> pa.Table:
    """Links between two blocks of one posting list, or within one.  Every
    likely pair is confirmed on the full sets unless the links found before
    connect it already, so there are fewer links than documents."""
    ids, component, block = (table[c].to_numpy() for c in ("id", "component", "block"))
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    fine = np.frombuffer(b"".join(table["fine"].to_pylist()), np.uint8).reshape(-1, FINE)
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    across = np.ascontiguousarray(fine[right].T)
    group = np.unique(component, return_inverse=True)[1]
    found = []
    for i in left.tolist():
        same = (across == fine[i][:, None]).view(np.uint8)
        matches = same[:128].sum(axis=0, dtype=np.uint8).astype(np.int16) + same[128:].sum(axis=0, dtype=np.uint8)
        likely = np.flatnonzero((matches >= FINE_MATCHES) & (group[right] != group[i]))
        for j in right[likely[np.argsort(-matches[likely], kind="stable")]].tolist():
            if group[i] != group[j] and _similar(sets[i], sets[j], percent):
                found.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    a, b = zip(*found) if found else ((), ())
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def mix_fast(hashes: np.ndarray, factor: np.uint64) -> np.ndarray:
    """One of the hash functions, to 32 bits."""
    return ((hashes * factor) >> np.uint64(32)).astype(np.uint32)


def _sets(documents: DataFrame, words: int) -> DataFrame:
    """Full shingle sets as sorted 64-bit numbers."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            hashes, starts = shingle_sets(batch.column("text"), words)
            raw = pa.py_buffer(hashes.tobytes())
            yield pa.record_batch([batch.column("id"), pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), batch.num_rows, [None, pa.py_buffer(8 * starts.astype(np.int64)), raw]).cast(pa.binary())],
                ["id", "shingles"])

    return documents.mapInArrow(build, "id long, shingles binary")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("sa"), batch.column("sb")):
                keep.append(_similar(*(np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right)), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"s{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb").mapInArrow(confirm, "a long, b long")


class _Classes:
    """Which documents are known to be connected."""

    def __init__(self, posted: DataFrame, sets: DataFrame, percent: int):
        self.posted, self.sets, self.percent = posted, sets, percent
        self.known: DataFrame | None = None

    def labelled(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Adds the smallest document known to be connected with ``column``."""
        if self.known is None:
            return df.withColumn(name, F.col(column))
        known = self.known.select(F.col("id").alias(column), F.col("component").alias("found"))
        return df.join(known, column, "left").withColumn(name, F.coalesce("found", column)).drop("found")

    def compare(self, pairs: DataFrame) -> None:
        """Confirm pairs and connect the documents of those that hold."""
        self.connect(_linked(pairs, self.sets, self.percent))

    def connect(self, links: DataFrame) -> None:
        """Connect the documents of links (a, b)."""
        links = self.labelled(self.labelled(links, "a", "x"), "b", "y").select("x", "y")
        joined = components(links)
        if self.known is not None:
            new = joined.select(F.col("id").alias("component"), F.col("component").alias("low"))
            moved = self.known.join(new, "component", "left").select("id", F.coalesce("low", "component").alias("component"))
            # Documents that stood alone until now.
            alone = joined.join(self.known.select("id"), "id", "left_anti")
            joined = moved.unionAll(alone)
        self.known = stored(joined, "classes")

    def open_lists(self) -> DataFrame:
        """Postings (``token``, ``id``, ``component``) of the lists that hold
        more than one component, with the most frequent one as ``main``."""
        posted = self.labelled(self.posted, "id", "component")
        sizes = posted.groupBy("token", "component").count()
        mixed = sizes.groupBy("token").agg(F.max_by("component", "count").alias("main"), F.count("*").alias("n"))
        return posted.join(mixed.filter("n > 1").drop("n"), "token")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Per document the size of its shingle set (``n_shingles``) and the
    smallest ID among all documents that links lead to (``component_id``).

    Words end at white space, A-Z count as a-z.  A text with fewer than
    ``words`` words is one shingle; one without words, or a null, is linked
    with nothing.  Documents are linked when their sets have at least
    ``percent`` percent of their union in common.  IDs are integers; rows
    without one are left out.  Rows that repeat an ID count as one set each
    and get a row each.
    """
    prepare(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    sketches = stored(_sketch(texts, words), "sketches")
    same = ["size", "d1", "d2"]
    distinct = sketches.filter("size > 0").groupBy(same).agg(F.min("id").alias("id"), F.first("postings").alias("postings"))
    distinct = stored(distinct, "distinct")

    posted = distinct.select("id", F.explode("postings").alias("token"))
    shared = posted.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1")
    ranked = posted.join(shared, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("list"))
    rarest = F.slice("list", 1, F.greatest(F.size("list") - MATCHES + 1, F.lit(0)))
    posted = stored(ranked.select("id", F.explode(F.transform(rarest, lambda x: x["token"])).alias("token")), "postings")
    useful = posted.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1")
    posted = posted.join(useful.select("token"), "token", "left_semi")
    sets = stored(_sets(texts.join(posted.select("id").distinct(), "id", "left_semi"), words), "sets").dropDuplicates(["id"])

    classes = _Classes(posted, sets, percent)
    for number in range(ROUNDS):
        lists = classes.open_lists()
        if number and lists.isEmpty():
            break
        order = F.xxhash64("id", F.lit(number)) if number else F.col("id")
        pivots = lists.groupBy("token").agg(F.min_by(F.struct(F.col("id").alias("b"), F.col("component").alias("other")), order).alias("p"))
        met = lists.join(pivots.select("token", "p.*"), "token").filter("component <> other")
        best = met.groupBy("id", "b").count().groupBy("id").agg(F.max_by("b", "count").alias("b"))
        classes.compare(best.select(F.col("id").alias("a"), "b"))

    # What is left: every pair across components that may still be linked.
    lists = stored(classes.open_lists(), "lists")
    sizes = lists.groupBy("token").agg(F.count("*").alias("n"))
    short, long = (lists.join(sizes.filter(c), "token") for c in (F.col("n") <= LIST, F.col("n") > LIST))
    few = short.filter("component <> main").select("token", F.col("id").alias("a"), F.col("component").alias("x"))
    every = short.select("token", F.col("id").alias("b"), F.col("component").alias("y"), "main")
    pairs = few.join(every, "token").filter("x <> y and (y = main or a < b)").select("a", "b").distinct()
    for side in "ab":
        pairs = pairs.join(distinct.select(F.col("id").alias(side), F.col("postings").alias(f"p{side}")), side)
    pairs = pairs.filter(F.size(F.array_intersect("pa", "pb")) >= MATCHES).select("a", "b")

    members = stored(_fine_signatures(sets.join(long.select("id").distinct(), "id", "left_semi")), "signatures")
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = long.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).join(members, "id")
    near = dealt.select("token", "low", "high", "block", "id", "component", "shingles", "fine").groupBy(
        "token", "low", "high").applyInArrow(lambda table: _links_within(table, percent), "a long, b long")
    classes.connect(_linked(pairs, sets, percent).unionAll(near))

    first = classes.labelled(distinct.select(*same, "id"), "id", "component").select(*same, "component")
    found = sketches.drop("postings").join(first, same, "left")
    return found.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                        F.coalesce("component", "id").alias("component_id"))


def keep_first(documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, with one of each group of near
    duplicates: that with the smallest ID.  Each row counts as a document,
    also without an ID or with one that repeats."""
    row = F.struct(*documents.columns).alias("row")
    # Stored, so that a document keeps its number.
    rows = stored(documents.select(F.monotonically_increasing_id().alias("number"), row), "numbered-documents")
    texts = rows.select("number", F.col("row")[text_column].alias("text"), F.col("row")[id_column].alias("id"))
    groups = near_duplicates(texts, words, percent, "number", "text").join(texts.select("number", "id"), "number")
    first = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "number")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first.number")
    return rows.join(kept, "number", "left_semi").select("row.*")
