"""Token IDs in binary files with direct access to every token.

IDs are stored as directly addressable codes: level 0 holds the low byte of
every ID, level 1 the next byte of those that need one, and so on.  A bitmap
per level marks the IDs that continue, and a directory of the marks before
each 512 bits turns a position in one level into the position in the next.
So any ID can be read without decoding those before it.

A file is a row of segments.  Each holds whole documents: their IDs, where
each starts, and the codes.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from postacq.llm.bpe import byte_encoder
from postacq.llm.common import pieces, prepare
from postacq.llm.files import create, open_file
from postacq.session import shared_dir, stored

MAGIC = b"DAC1"
BLOCK = 512

# Stands for a missing document ID.
NO_ID = -2**63

SEGMENT = "part long, segment long, path string, position long, size long, before long, n_docs long, n_tokens long"
DOCUMENT = "doc_id long, start long, n_tokens long, crc32 long"


def pack(ids: np.ndarray) -> list[np.ndarray]:
    """Levels of directly addressable codes: for each the bytes, the bitmap
    of IDs that continue and the marks before each block of the bitmap."""
    out, rest = [], ids.astype(np.uint32)
    while True:
        low, rest = rest.astype(np.uint8), rest >> np.uint32(8)
        more = rest > 0
        counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
        out += [low, np.packbits(more, bitorder="little"), np.concatenate([[0], np.cumsum(counts)]).astype("<u8")]
        rest = rest[more]
        if not len(rest):
            return out


class PackedIds:
    """Reads levels that ``pack`` has made."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = [levels[i:i + 3] for i in range(0, len(levels), 3)]

    def __getitem__(self, position: int) -> int:
        """One ID; no other is decoded."""
        value = 0
        for level, (low, marks, before) in enumerate(self.levels):
            value |= int(low[position]) << 8 * level
            byte, bit = divmod(position, 8)
            if not marks[byte] >> bit & 1:
                break
            block = position // BLOCK
            start = block * BLOCK // 8
            inside = int(np.bitwise_count(marks[start:byte]).sum()) + (int(marks[byte]) & ((1 << bit) - 1)).bit_count()
            position = int(before[block]) + inside
        return value

    def all(self) -> np.ndarray:
        """Every ID, in order."""
        values = np.zeros(0, np.uint32)
        for low, marks, _ in reversed(self.levels):
            more = np.unpackbits(marks, count=len(low), bitorder="little").astype(bool)
            here = low.astype(np.uint32)
            if len(values):
                here[more] |= values << np.uint32(8)
            values = here
        return values


def write_segment(out, docs: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> int:
    """Write whole documents' IDs; returns the number of bytes."""
    parts = [docs.astype("<i8"), ends.astype("<u8"), *pack(ids)]
    sizes = [p.nbytes for p in parts]
    head = MAGIC + struct.pack(f"<I{len(sizes)}Q", len(sizes), *sizes)
    out.write(head)
    for part in parts:
        out.write(part.tobytes())
    return len(head) + sum(sizes)


def read_segment(data: bytes) -> tuple[np.ndarray, np.ndarray, PackedIds]:
    """Document IDs, the end of each among the token IDs, and those."""
    if data[:4] != MAGIC:
        raise ValueError("not a token file")
    count = struct.unpack_from("<I", data, 4)[0]
    sizes = struct.unpack_from(f"<{count}Q", data, 8)
    kinds = ["<i8", "<u8", *["u1", "u1", "<u8"] * ((count - 2) // 3)]
    parts, at = [], 8 + 8 * count
    for size, kind in zip(sizes, kinds):
        parts.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at))
        at += size
    return parts[0], parts[1], PackedIds(parts[2:])


def write_token_files(documents: DataFrame, definition: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode every text with the tokenizer, append ``end_id`` and write the
    IDs to files in ascending order of the document IDs.

    Returns the list of segments, in order of ``part`` and ``segment``.  A
    null text counts as empty and gives the end ID alone; a document without
    an ID comes first; repeated rows are written repeatedly.
    """
    spark = documents.sparkSession
    prepare(spark)
    folder = shared_dir(spark, "token-files")
    shared = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = byte_encoder(shared.value), TaskContext.get().partitionId()
        rows, out, path, position, before = [], None, "", 0, 0
        for batch in pieces(batches, "text", 4 << 20):
            if out is None:
                path, out = create(folder, ".dac")
            ids, ends = encoder.encode_column(batch.column("text"))
            ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
            docs = batch.column("id").fill_null(NO_ID).to_numpy()
            size = write_segment(out, docs, ends, ids)
            rows.append({"part": part, "segment": len(rows), "path": path, "position": position, "size": size,
                         "before": before, "n_docs": len(docs), "n_tokens": int(ends[-1])})
            position, before = position + size, before + int(ends[-1])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist(rows)

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    return stored(ordered.mapInArrow(write, SEGMENT), "token-segments")


def read_token_files(segments: DataFrame) -> DataFrame:
    """Read the files back: per document its ID, the number of token IDs in
    all documents before it (``start``), its own number with the end ID, and
    the unsigned CRC-32 of its IDs as little-endian 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    file.seek(row["position"])
                    docs, ends, ids = read_segment(file.read(row["size"]))
                raw = memoryview(ids.all().astype("<u4").tobytes())
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch([
                    pa.array(docs, mask=docs == NO_ID), pa.array(starts + (row["base"] + row["before"])),
                    pa.array(ends.astype(np.int64) - starts), pa.array(sums, pa.int64()),
                ], ["doc_id", "start", "n_tokens", "crc32"])

    # One row per file: few enough to add up in one task.
    files = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = segments.join(files.select("part", before.alias("base")), "part")
    # As many tasks as files; without a number the short list would end up in one.
    return placed.repartition(max(files.count(), 1)).mapInArrow(read, DOCUMENT)
