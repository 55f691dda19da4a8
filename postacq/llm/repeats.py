"""Remove passages that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else goes.  Such strings are found by sorting suffixes, but only around
anchors: the smallest hash of a short string within each window of ``length``
bytes.  Equal windows have the same anchor at the same place, so windows are
compared only with those around equal anchors.  The windows that share one
anchor form a block.

* Blocks that occur twice as a whole are repeated throughout.
* Other blocks with a common anchor go through a suffix sort.  Prefix
  polynomial hashes and binary search give the common extension of two
  suffixes, so a merge sort compares them in logarithmic time.  Equal windows
  are neighbours in that order, and their bytes are compared to rule out
  collisions.
* Anchors with very many different blocks would fill one task.  Their windows
  are counted by hash instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from postacq.llm.common import PrefixHash, mix, pieces, prepare, text_buffers
from postacq.session import stored

# Bytes hashed for an anchor.
GRAM = 64

# Longer texts are cut into overlapping segments of this size for hashing.
SEGMENT = 1 << 18

# Different blocks around one anchor that one task sorts, and bytes of blocks
# that are sorted together unless one anchor has more.
SORTED = 16_384
SORTED_BYTES = 2 << 20

BLOCK = "gram long, u1 long, u2 long, id long, start long, lead int, anchor int"


def blocks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first window, number of further windows, place of the anchor after
    the first one, hash of the anchor and of the whole block."""
    none = np.zeros(0, np.int64)
    gram = min(GRAM, length)
    width, last = length - gram + 1, len(data) - length + 1
    if last <= 0:
        return none, none, none, none, none, none, none
    sums = PrefixHash(data), PrefixHash(data, seed=1)
    at = np.arange(len(data) - gram + 1)
    hashes = mix(sums[0].of(at, at + gram))
    keys = (hashes >> np.uint64(23) << np.uint64(23)) | at.astype(np.uint64)
    # Sliding minimum: the end of one chunk and the start of the next.
    padded = np.full(-(-len(keys) // width) * width, 2**64 - 1, np.uint64)
    padded[:len(keys)] = keys
    chunks = padded.reshape(-1, width)
    head = np.minimum.accumulate(chunks, axis=1).ravel()
    tail = np.minimum.accumulate(chunks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(tail[:last], head[width - 1:width - 1 + last]) & np.uint64(2**23 - 1)).astype(np.int64)
    # Windows inside one row.
    starts, ends = offsets[:-1], offsets[1:]
    fits = ends - starts >= length
    inside = np.zeros(last + 1, np.int64)
    np.add.at(inside, starts[fits], 1)
    np.add.at(inside, ends[fits] - length + 1, -1)
    inside = np.cumsum(inside)[:last] > 0
    begins = inside.copy()
    begins[1:] &= (np.diff(anchor) != 0) | ~inside[:-1]
    begins[starts[fits]] = True
    first = np.flatnonzero(begins)
    closing = np.flatnonzero(inside & np.append(begins[1:] | ~inside[1:], True))
    row = np.searchsorted(offsets, first, side="right") - 1
    whole = [s.of(first, closing + length).view(np.int64) for s in sums]
    return row, first - offsets[row], closing - first, anchor[first] - first, hashes[anchor[first]].view(np.int64), *whole


def _find_blocks(rows: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SEGMENT):
            data, offsets = text_buffers(batch.column("text"))
            ids = batch.column("id").to_numpy()
            for base in range(0, max(len(data), 1), SEGMENT):
                part = data[base:base + SEGMENT + length - 1]
                inner = offsets if len(ids) > 1 else np.array([0, len(part)])
                row, start, lead, anchor, gram, u1, u2 = blocks(part, inner, length)
                yield pa.record_batch([pa.array(c) for c in (gram, u1, u2, ids[row], start + base, lead.astype(np.int32), anchor.astype(np.int32))],
                                      ["gram", "u1", "u2", "id", "start", "lead", "anchor"])

    return rows.mapInArrow(find, BLOCK)


class SuffixSorter:
    """Sorts suffixes of one byte string by their prefix hashes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0):
        self.data, self.starts, self.ends = data, starts, ends
        self.hashes = PrefixHash(data, seed)

    def less(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffixes ``a`` come before ``b``; equal ones as ``ties``
        says.  Binary search finds how far two of them agree."""
        x, y = self.starts[a], self.starts[b]
        low, most = np.zeros(len(a), np.int64), np.minimum(self.ends[a] - x, self.ends[b] - y)
        high = most.copy()
        for _ in range(int(most.max(initial=0)).bit_length()):
            middle = (low + high + 1) // 2
            same = self.hashes.of(x, x + middle) == self.hashes.of(y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        end = len(self.data) - 1
        here, there = self.data[np.minimum(x + low, end)], self.data[np.minimum(y + low, end)]
        longer = (self.ends[a] - x) - (self.ends[b] - y)
        return np.where(low < most, here < there, np.where(longer != 0, longer < 0, ties))

    def order(self) -> np.ndarray:
        """Merge sort; all pairs of runs are merged together, each suffix
        finding its place in the other run by binary search."""
        n, width = len(self.starts), 1
        order, place = np.arange(n), np.arange(n)
        while width < n:
            run = place // width
            left = run % 2 == 0
            start = np.minimum(np.where(left, run + 1, run - 1) * width, n)
            low, high = start.copy(), np.minimum(start + width, n)
            for _ in range(width.bit_length()):
                todo = np.flatnonzero(low < high)
                middle = (low[todo] + high[todo]) // 2
                before = self.less(order[middle], order[todo], ~left[todo])
                low[todo] = np.where(before, middle + 1, low[todo])
                high[todo] = np.where(before, high[todo], middle)
            merged = np.empty_like(order)
            merged[np.minimum(run * width, start) + place - run * width + low - start] = order
            order, width = merged, 2 * width
        return order

    def verified_order(self) -> np.ndarray:
        """The order, checked on the bytes; after a collision other hashes
        are used."""
        order, raw = self.order(), self.data.tobytes()
        texts = [raw[a:b] for a, b in zip(self.starts[order].tolist(), self.ends[order].tolist())]
        if all(x <= y for x, y in zip(texts, texts[1:])):
            return order
        return SuffixSorter(self.data, self.starts, self.ends, int(self.hashes.inverse[1] % np.uint64(1000)) + 2).verified_order()


def repeated_windows(data: np.ndarray, offsets: np.ndarray, lead: np.ndarray, anchor: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and windows in them that occur in two of the given blocks.

    First the suffixes from the anchors on are sorted.  Then the window moves
    left byte by byte: sorting by the new first byte alone keeps the order.
    """
    place = offsets[:-1] + anchor
    order = SuffixSorter(data, place, offsets[1:]).verified_order()
    hashes, raw = PrefixHash(data, seed=1), data.tobytes()
    partner = np.full(len(place), -1)
    found = []
    for back in range(int(anchor.max(initial=-1)) + 1):
        if back:
            order = order[anchor[order] >= back]
            order = order[np.argsort(data[place[order] - back], kind="stable")]
        now = order[anchor[order] - back <= lead[order]]
        start = place[now] - back
        value = hashes.of(start, start + length)
        same = np.flatnonzero(value[1:] == value[:-1])
        a, b = now[same], now[same + 1]
        # A pair that held one byte further right needs only its new byte.
        held = (partner[a] == b) & (data[place[a] - back] == data[place[b] - back])
        for k in np.flatnonzero(~held).tolist():
            x, y = int(place[a[k]]) - back, int(place[b[k]]) - back
            held[k] = raw[x:x + length] == raw[y:y + length]
        a, b = a[held], b[held]
        partner[:] = -1
        partner[a] = b
        both = np.union1d(a, b)
        found.append((both, anchor[both] - back))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _runs(block: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows of a block as one range: block, first, last."""
    order = np.lexsort((window, block))
    block, window = block[order], window[order]
    begins = np.concatenate([[True], (np.diff(block) != 0) | (np.diff(window) != 1)]) if len(block) else np.zeros(0, bool)
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(block))[:len(first)] - 1
    return block[first], window[first], window[last]


def repeated_spans(documents: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``start`` and ``end`` of byte ranges that, together, cover all
    repeated strings of ``length`` bytes.  Ranges may overlap."""
    prepare(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    found = stored(_find_blocks(rows, length), "blocks")
    key = ["gram", "u1", "u2"]
    place = F.min(F.struct("id", "start", "lead", "anchor")).alias("at")
    distinct = stored(found.groupBy(key).agg(F.count("*").alias("n"), place), "distinct-blocks")
    whole = found.join(distinct.filter("n > 1").select(key), key, "left_semi").select(
        "id", "start", (F.col("start") + F.col("lead") + length).alias("end"))

    shared = distinct.groupBy("gram").agg(F.count("*").alias("blocks")).filter("blocks > 1")
    open_blocks = distinct.join(shared, "gram").select("gram", "blocks", "n", "at.*")
    wanted = open_blocks.groupBy("id").agg(F.collect_list(F.struct("gram", "blocks", "n", "start", "lead", "anchor")).alias("cuts"))
    columns = ["gram", "blocks", "n", "start", "lead", "anchor"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = text_buffers(batch.column("text"))
            cuts = batch.column("cuts")
            row, fields = cuts.value_parent_indices().to_numpy(), cuts.flatten()
            values = [fields.field(c) for c in columns]
            start, lead = offsets[row] + values[3].to_numpy(), values[4].to_numpy()
            raw = data.tobytes()
            texts = [raw[a:b] for a, b in zip(start.tolist(), (start + lead + length).tolist())]
            yield pa.record_batch([batch.column("id").take(pa.array(row)), *values, pa.array(texts, pa.binary())], ["id", *columns, "text"])

    schema = "id long, gram long, blocks long, n long, start long, lead int, anchor int, text binary"
    texts = stored(rows.join(wanted, "id").mapInArrow(cut, schema), "open-blocks")
    usual, hot = texts.filter(F.col("blocks") <= SORTED), texts.filter(F.col("blocks") > SORTED)

    def sort(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        data, offsets = text_buffers(table["text"].chunk(0))
        block, window = repeated_windows(data, offsets, table["lead"].to_numpy(), table["anchor"].to_numpy(), length)
        once = table["n"].to_numpy()[block] == 1
        block, first, last = _runs(block[once], window[once])
        start = table["start"].to_numpy()[block]
        return pa.table([table["id"].take(pa.array(block)), pa.array(start + first), pa.array(start + last + length)], ["id", "start", "end"])

    groups = 1 + (usual.agg(F.sum(F.length("text"))).first()[0] or 0) // SORTED_BYTES
    part = usual.groupBy(F.pmod(F.xxhash64("gram"), F.lit(groups)).alias("part")).applyInArrow(sort, "id long, start long, end long")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = text_buffers(batch.column("text"))
            count = batch.column("lead").to_numpy() + 1
            row = np.repeat(np.arange(len(count)), count)
            window = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = offsets[row] + window
            h1, h2 = (PrefixHash(data, s).of(start, start + length).view(np.int64) for s in (0, 1))
            yield pa.record_batch([batch.column("id").take(pa.array(row)), pa.array(batch.column("start").to_numpy()[row] + window),
                                   pa.array(h1), pa.array(h2)], ["id", "start", "h1", "h2"])

    each = hot.mapInArrow(windows, "id long, start long, h1 long, h2 long")
    twice = each.groupBy("h1", "h2").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    counted = each.join(twice, ["h1", "h2"], "left_semi").select("id", "start", (F.col("start") + length).alias("end"))
    return whole.unionAll(part).unionAll(counted)


def remove_repeats(documents: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the bytes that are left, which may end inside a character.

    Null texts count as empty.  IDs are whole numbers that don't repeat; rows
    without one keep their text.
    """
    spans = repeated_spans(documents, length, id_column, text_column)
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).join(spans, "id", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = text_buffers(batch.column("text"))
            spans = batch.column("spans")
            change = np.zeros(len(data) + 1, np.int64)
            if len(spans.flatten()):
                row, fields = spans.value_parent_indices().to_numpy(), spans.flatten()
                np.add.at(change, offsets[row] + fields.field("start").to_numpy(), 1)
                np.add.at(change, offsets[row] + fields.field("end").to_numpy(), -1)
            gone = np.cumsum(change)[:-1] > 0
            begins = gone & ~np.concatenate([[False], gone[:-1]])
            edges = offsets[:-1][offsets[:-1] < len(data)]
            begins[edges] = gone[edges]
            removed, runs = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, begins))
            kept = data[~gone].tobytes()
            ends = offsets - np.concatenate([[0], np.cumsum(removed)])
            texts = [kept[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch([batch.column("id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(runs),
                                   pa.array(texts, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    out = rows.mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id_column)
