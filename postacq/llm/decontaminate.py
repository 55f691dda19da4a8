"""Find benchmark passages in documents with suffix arrays.

Each task builds a suffix array over the words of its shard of documents and
binary-searches every suffix of the benchmark items in it.  A match counts
when it covers a window: ``window`` consecutive words of an item, or the
whole item if it has fewer.  Neighbouring windows are joined, so each match
is as long as the texts agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from postacq.llm.common import pieces, prepare, text_buffers, word_hashes
from postacq.session import stored

# Letters and digits; every character above ASCII is part of a word.
LETTERS = np.ones(256, bool)
LETTERS[:128] = [chr(b).isalnum() for b in range(128)]

# A broadcast block of benchmark items holds at most this many words, unless
# one item alone has more.
BLOCK_WORDS = 2_000_000

MATCHES = "array<struct<item_id: string, item_word: long, start: long, length: long>>"


class TestSuffixes:
    """The windows of a block of benchmark items, ready to be searched for."""

    def __init__(self, ids: list[str | None], texts: pa.Array, window: int):
        data, offsets = text_buffers(texts)
        rows, _, _, hashes = word_hashes(data, offsets, LETTERS)
        self.ids, self.window = np.array(ids, object), window
        self.words = np.unique(hashes)
        self.near = np.zeros(1 << 20, bool)
        self.near[hashes & np.uint64(len(self.near) - 1)] = True
        ends = np.searchsorted(rows, rows, side="right")
        length = np.bincount(rows, minlength=len(ids))[rows] if len(rows) else np.zeros(0, np.int64)
        left = ends - np.arange(len(rows))
        starts = np.flatnonzero((left >= window) | (left == length))
        self.size = np.minimum(left[starts], window)
        self.item = rows[starts]
        self.word = left[starts] * -1 + length[starts]
        codes = np.searchsorted(self.words, hashes).astype(np.uint32) + np.uint32(1)
        self.low, self.high = (self._keys(codes, starts, self.size, pad) for pad in (0, 2**32 - 1))
        self.shortest = int(self.size.min()) if len(starts) else 0

    def _keys(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, pad: int) -> np.ndarray:
        """The word codes from each start on as one sortable string."""
        steps = np.arange(self.window)
        table = codes[np.minimum(starts[:, None] + steps, max(len(codes) - 1, 0))]
        table[steps >= sizes[:, None]] = pad
        return np.ascontiguousarray(table.astype(">u4")).view(f"S{4 * self.window}").ravel()

    def search(self, rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions and windows that match there.

        The suffix array leaves out suffixes that start with fewer words of
        the benchmark than its shortest window has: none can match.
        """
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        maybe = np.flatnonzero(self.near[hashes & np.uint64(len(self.near) - 1)])
        if not len(maybe) or not self.shortest:
            return none
        place = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
        real = self.words[place] == hashes[maybe]
        maybe, place = maybe[real], place[real]
        if not len(maybe):
            return none
        # Runs of benchmark words within one document.
        breaks = np.flatnonzero((np.diff(maybe) != 1) | (np.diff(rows[maybe]) != 0)) + 1
        run_ends = np.concatenate([breaks, [len(maybe)]])
        left = run_ends[np.searchsorted(run_ends, np.arange(len(maybe)), side="right")] - np.arange(len(maybe))
        starts = np.flatnonzero(left >= self.shortest)
        if not len(starts):
            return none
        keys = self._keys((place + 1).astype(np.uint32), starts, np.minimum(left[starts], self.window), 0)
        order = np.argsort(keys, kind="stable")
        suffixes = keys[order]
        first = np.searchsorted(suffixes, self.low, side="left")
        count = np.searchsorted(suffixes, self.high, side="right") - first
        windows = np.repeat(np.arange(len(first)), count)
        inner = np.arange(len(windows)) - np.repeat(np.cumsum(count) - count, count)
        return maybe[starts[order[first[windows] + inner]]], windows

    def matches(self, rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, item, first word in the item, first word among all and length
        of every longest match."""
        at, windows = self.search(rows, hashes)
        item, word = self.item[windows], self.word[windows]
        order = np.lexsort((at, at - word, item, rows[at]))
        at, windows, item, word = at[order], windows[order], item[order], word[order]
        row = rows[at]
        joined = (np.diff(at) == 1) & (np.diff(word) == 1) & (np.diff(item) == 0) & (np.diff(row) == 0)
        first = np.flatnonzero(np.concatenate([[True], ~joined])) if len(at) else np.zeros(0, np.int64)
        last = np.concatenate([first[1:], [len(at)]])[:len(first)] - 1
        return row[first], item[first], word[first], at[first], at[last] - at[first] + self.size[windows[last]]


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id",
                  text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Per document the number of its words and all its matches.

    A match has the item's ID, its first word in the item and in the document
    (from 0) and its length in words.  Null and empty texts have no words.
    Every document has a row of its own, also without an ID or with one that
    repeats; items without an ID match too.
    """
    spark = documents.sparkSession
    prepare(spark)
    items = benchmark.select(F.col(item_id_column).cast("string").alias("id"),
                             F.coalesce(item_text_column, F.lit("")).alias("text"))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def block(part: DataFrame, rows: DataFrame) -> DataFrame:
        table = part.toArrow()
        texts = table["text"].combine_chunks()
        tests = spark.sparkContext.broadcast(TestSuffixes(table["id"].to_pylist(), texts, window))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            suffixes = tests.value
            for batch in pieces(batches, "text"):
                data, offsets = text_buffers(batch.column("text"))
                words, _, _, hashes = word_hashes(data, offsets, LETTERS)
                counts = np.bincount(words, minlength=batch.num_rows)
                before = np.cumsum(counts) - counts
                row, item, word, start, length = suffixes.matches(words, hashes)
                found = pa.StructArray.from_arrays(
                    [pa.array(suffixes.ids[item].tolist(), pa.string()), pa.array(word, pa.int64()),
                     pa.array(start - before[row], pa.int64()), pa.array(length, pa.int64())],
                    ["item_id", "item_word", "start", "length"])
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)
                yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int64()), lists], ["id", "n_words", "matches"])

        found = StructType.fromDDL(f"n_words long, matches {MATCHES}")
        return rows.mapInArrow(find, StructType([rows.schema["id"], *found]))

    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // (2 * BLOCK_WORDS)
    if blocks == 1:
        return block(items, rows).withColumnRenamed("id", id_column)
    # Stored, so that a document has the same number for every block.
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    texts = rows.select(F.col("row").alias("id"), "text")
    parts = [block(items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k), texts) for k in range(blocks)]
    found = reduce(DataFrame.unionAll, parts).groupBy(F.col("id").alias("row")).agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return rows.select("row", F.col("id").alias(id_column)).join(found, "row").drop("row")


def words_hit(matches: Column) -> Column:
    """How many words of a document lie inside any match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], (m["start"] + m["length"]).alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, zero, lambda a, m: F.struct(
        (a["hit"] + F.greatest(m["end"] - F.greatest(m["start"], a["end"]), F.lit(0))).alias("hit"),
        F.greatest(a["end"], m["end"]).alias("end")))["hit"]


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, without those that hold a passage of
    the benchmark.  Each row is judged by its own text, whatever its ID."""
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col(text_column).alias("text"))
    found = find_passages(rows, benchmark, window, "row", "text")
    return found.filter(F.size("matches") == 0).select("row.*")
